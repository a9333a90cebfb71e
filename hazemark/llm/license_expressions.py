"""Licence expressions such as "(MIT OR GPL-2.0 WITH Classpath-exception-2.0) AND CC-BY-4.0".

An expression evaluates to the terms that a user has to meet: the easier side of an OR, the stricter
side of an AND, and with a linking exception, a copyleft that no longer reaches the user's own work.
"""

import re
from collections.abc import Iterable
from typing import NamedTuple

# Ordered from least to most restrictive. Unknown licences must be treated as the most restrictive.
TERMS = (
    "public-domain",
    "permissive",
    "weak-copyleft",
    "copyleft",
    "restricted",
    "unknown",
)

# Maps each licence family's label, which is the prefix of its SPDX identifiers, to its terms.
FAMILIES = {
    "cc0": "public-domain",
    "unlicense": "public-domain",
    "0bsd": "public-domain",
    "public-domain": "public-domain",
    "mit": "permissive",
    "apache": "permissive",
    "bsd": "permissive",
    "isc": "permissive",
    "zlib": "permissive",
    "bsl": "permissive",
    "cc-by": "permissive",
    "lgpl": "weak-copyleft",
    "mpl": "weak-copyleft",
    "epl": "weak-copyleft",
    "cddl": "weak-copyleft",
    "gpl": "copyleft",
    "agpl": "copyleft",
    "gfdl": "copyleft",
    "eupl": "copyleft",
    "odbl": "copyleft",
    "cc-by-sa": "copyleft",
    "cc-by-nc": "restricted",
    "cc-by-nd": "restricted",
    "proprietary": "restricted",
}

# Identifier prefixes of the SPDX exceptions that allow linking.
_LINKING_EXCEPTIONS = (
    "classpath-exception",
    "gcc-exception",
    "llvm-exception",
    "linux-syscall-note",
    "font-exception",
)

_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_OPERAND = 4


class Expression(NamedTuple):
    """A parsed expression. `text` is canonical: lower-case identifiers, upper-case operators, minimal parentheses."""

    text: str
    terms: str
    labels: frozenset[str]
    precedence: int = _OPERAND


def parse_license(identifier: str) -> Expression:
    """Parse a single licence identifier, resolving its family by longest prefix match."""
    base_name = re.sub(r"v?[0-9.]*\+?$", "", identifier)
    matches = [
        label
        for label in FAMILIES
        if label in (identifier, base_name) or identifier.startswith(f"{label}-")
    ]
    family = max(matches, key=len, default=None)
    return Expression(
        identifier, FAMILIES.get(family, "unknown"), frozenset([family or "other"])
    )


def combine(operator: str, first: Expression, *others: Expression) -> Expression:
    """Apply `operator` to all operands at once, avoiding the quadratic copying of combining them pairwise."""
    if not others:
        return first
    precedence = _PRECEDENCE[operator]
    operands = (first, *others)
    texts = (
        operand.text if operand.precedence >= precedence else f"({operand.text})"
        for operand in operands
    )
    text = f" {operator.upper()} ".join(texts)
    if operator == "with":
        relaxes_copyleft = first.terms == "copyleft" and any(
            other.text.startswith(_LINKING_EXCEPTIONS) for other in others
        )
        return Expression(
            text,
            "weak-copyleft" if relaxes_copyleft else first.terms,
            first.labels,
            precedence,
        )
    terms = (min if operator == "or" else max)(
        (operand.terms for operand in operands), key=TERMS.index
    )
    return Expression(
        text, terms, first.labels.union(*(other.labels for other in others)), precedence
    )


def evaluate(tokens: Iterable[str]) -> Expression | None:
    """Evaluate lower-case identifiers, operators and parentheses with the shunting-yard algorithm.

    An expression in free text has no terminator, so parsing stops at the first unexpected token.
    Open parentheses are then closed, and an operator without a right operand is ignored.
    """
    operand_stack: list[Expression] = []
    operator_stack: list[str] = []

    def apply_operators_above(precedence: int) -> None:
        while (
            operator_stack
            and _PRECEDENCE.get(operator := operator_stack[-1], 0) > precedence
        ):
            operands = [operand_stack.pop()]
            while operator_stack and operator_stack[-1] == operator:
                operator_stack.pop()
                operands.append(operand_stack.pop())
            operand_stack.append(combine(operator, *reversed(operands)))

    expects_operand, paren_depth = True, 0
    for token in tokens:
        if expects_operand and token == "(":
            operator_stack.append(token)
            paren_depth += 1
        elif expects_operand and token != ")" and token not in _PRECEDENCE:
            operand_stack.append(parse_license(token))
            expects_operand = False
        elif not expects_operand and token in _PRECEDENCE:
            apply_operators_above(_PRECEDENCE[token])
            operator_stack.append(token)
            expects_operand = True
        elif not expects_operand and token == ")" and paren_depth:
            apply_operators_above(0)
            operator_stack.pop()
            paren_depth -= 1
        else:
            break

    while expects_operand and operator_stack:
        expects_operand = operator_stack.pop() == "("
    operator_stack[:] = [token for token in operator_stack if token != "("]
    apply_operators_above(0)
    return operand_stack[0] if operand_stack else None
