"""Detect and redact credentials.

Three fixed formats are always reported. Any other value found in a credential context is scored by
`guess_cost`: easily guessed values are treated as placeholders, and hard-to-guess values as secrets.
"""

import re
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from hazemark.llm.corpus import apply_arrow_udf, text_or_empty, replace_text
from hazemark.llm.guess_cost import find_min_cost_segmentation, guess_bits

FORMAT_KINDS = ("assign", "access", "hex")
KINDS = (*FORMAT_KINDS, "password", "key")
PLACEHOLDER = "<SECRET>"

# Passwords are user-chosen, so even weak ones can be real. Keys are random, so a low-entropy key is not real.
MIN_PASSWORD_BITS = 14.0
MIN_KEY_BITS = 45.0

# These patterns run on ASCII-lowercased text. Each captures the secret in the `value` group.
_ASSIGNMENT = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?(?P<value>[a-z0-9+/_.=-]+)"""
)
# Quoted values may contain anything. Unquoted values after a colon need a non-letter, to avoid matching prose.
# Templates and calls such as ${NAME}, <name> and read(name) only reference a secret and are not reported.
_NO_PLAIN_WORD = r"(?![a-z]++[.,;!?]?(?:\s|$))"
_UNQUOTED_VALUE = r"""[^\s"'`,;<>()\[\]{}]{4,}+"""
_ASSIGNED_VALUE = (
    rf"""["']?[ \t]*+(?:(?:=>|:=|[:=])[ \t]*+(?P<quote>["'])|=[ \t]*+(?![=>])|:[ \t]*+{_NO_PLAIN_WORD})"""
    r"""(?![$%]?[<{(\[]|\$[a-z_]+\b)"""
    rf"""(?P<value>(?(quote)[^"'\n]{{4,}}+(?=["'])|{_UNQUOTED_VALUE}))(?P<call>[(\[])?"""
)
# Match the body of an ASCII-armoured private key, after any headers. Line breaks are escaped inside JSON strings.
_BREAK = r"(?:\s|\\[nr])"
_KEY_BLOCK = (
    rf"-----begin [a-z ]{{0,20}}private key(?: block)?-----{_BREAK}*+(?:[a-z-]++: .{{0,200}}+\n\s*+)*+"
    rf"(?P<value>[a-z0-9+/=]{{24,}}+(?:{_BREAK}++(?:[a-z0-9+/=]{{24,}}+|[a-z0-9+/=]++(?={_BREAK}*+[-=])))*+)"
)
# Access token prefixes of well-known services.
_TOKEN_PREFIXES = (
    "ghp_",
    "gho_",
    "ghs_",
    "github_pat_",
    "glpat-",
    "xoxb-",
    "xoxp-",
    "sk_live_",
    "rk_live_",
)
# (kind, cue, pattern) tuples. The cue is a substring prefilter: the regex runs only if the text contains it.
_CONTEXT_PATTERNS = [
    (kind, cue, re.compile(pattern))
    for kind, cue, pattern in (
        (
            "password",
            "pass",
            rf"pass(?:word|wd|wort|phrase|code|(?<![a-z]pass)){_ASSIGNED_VALUE}",
        ),
        ("password", "pwd", rf"pwd{_ASSIGNED_VALUE}"),
        (
            "password",
            "--pass",
            rf"--pass(?:word|phrase) ++(?![-$]){_NO_PLAIN_WORD}(?P<value>{_UNQUOTED_VALUE})",
        ),
        (
            "password",
            "</pass",
            r"<pass(?:word|wd|phrase)>(?![$%]?[{(\[])(?P<value>[^\n<>]++)</",
        ),
        ("password", "://", r"://[^\s:/@]++:(?![$<{])(?P<value>[^\s/@]++)@"),
        ("key", "secret", rf"secret{_ASSIGNED_VALUE}"),
        ("key", "token", rf"token{_ASSIGNED_VALUE}"),
        ("key", "credential", rf"credentials?{_ASSIGNED_VALUE}"),
        (
            "key",
            "key",
            rf"(?:api|access|private|secret|auth|signing|encryption)[ _-]?key{_ASSIGNED_VALUE}",
        ),
        (
            "key",
            "authorization",
            r"""authorization["']?: *+["']?(?:bearer|basic) ++(?P<value>[a-z0-9+/_.~=-]++)""",
        ),
        ("key", "-----begin", _KEY_BLOCK),
        ("key", ".eyj", r"(?<![\w-])(?P<value>eyj[\w-]++\.eyj[\w-]++\.[\w-]++)"),
        *(
            ("key", prefix, rf"(?<![\w-]){prefix}(?P<value>[\w-]{{16,}}+)")
            for prefix in _TOKEN_PREFIXES
        ),
    )
]
# These two patterns are case-sensitive and run on the original text.
_ACCESS_KEY = re.compile("AKIA[A-Z0-9]{14,}")
_HEX = re.compile("[0-9a-f][0-9a-f]{15,}")

_FINDINGS_SCHEMA = (
    "array<struct<kind: string, start: bigint, end: bigint, value_start: bigint, guess_bits: double,"
    " patterns: array<string>>>"
)


class Finding(NamedTuple):
    """A detected secret, with offsets in code points and an exclusive `end`.

    An 'assign' finding starts at its keyword, before `value_start`.
    """

    kind: str
    start: int
    end: int
    value_start: int
    guess_bits: float
    patterns: list[str]


def scan_secrets(
    docs_df: DataFrame,
    password_bits: float = MIN_PASSWORD_BITS,
    key_bits: float = MIN_KEY_BITS,
) -> DataFrame:
    """Return `doc_id` and `secrets`, an array of `Finding` sorted by start and then kind, for each input row.

    Null or empty text has no findings. Findings of different kinds may overlap. Rows are processed
    independently, so null and duplicate ids are preserved and no shuffle is needed.
    """
    scan_text = partial(find_secrets, password_bits=password_bits, key_bits=key_bits)
    return docs_df.select(
        "doc_id",
        apply_arrow_udf(scan_text, text_or_empty(), _FINDINGS_SCHEMA).alias("secrets"),
    )


def redact_secrets(
    docs_df: DataFrame,
    password_bits: float = MIN_PASSWORD_BITS,
    key_bits: float = MIN_KEY_BITS,
) -> DataFrame:
    """Replace secret values with `PLACEHOLDER`, merging overlapping spans. All rows are kept; null text stays null."""

    def redact(text: str | None) -> str | None:
        if text is None:
            return None
        findings = find_secrets(text, password_bits, key_bits)
        clean_segments, cursor = [], 0
        for start, end in sorted(
            (finding.value_start, finding.end) for finding in findings
        ):
            if start >= cursor:
                clean_segments.append(text[cursor:start])
            cursor = max(cursor, end)
        return PLACEHOLDER.join([*clean_segments, text[cursor:]])

    return replace_text(
        docs_df.select(struct("*").alias("given")),
        apply_arrow_udf(redact, col("given.text"), "string"),
    )


def find_secrets(
    text: str, password_bits: float = MIN_PASSWORD_BITS, key_bits: float = MIN_KEY_BITS
) -> list[Finding]:
    def score_candidate(kind: str, start: int, value_start: int, end: int) -> Finding:
        segments = find_min_cost_segmentation(text[value_start:end])
        return Finding(
            kind,
            start,
            end,
            value_start,
            guess_bits(segments),
            [segment.pattern for segment in segments],
        )

    # Replace non-ASCII characters with question marks to preserve character offsets.
    lowercase_text = text.encode("ascii", "replace").lower().decode()
    findings = [
        score_candidate(*match) for match in _find_format_matches(text, lowercase_text)
    ]
    seen_spans = {(finding.value_start, finding.end) for finding in findings}
    min_bits = {"password": password_bits, "key": key_bits}
    for kind, start, end in _find_context_values(lowercase_text):
        if (start, end) not in seen_spans and (
            finding := score_candidate(kind, start, start, end)
        ).guess_bits >= min_bits[kind]:
            findings.append(finding)
            seen_spans.add((start, end))
    return sorted(
        findings, key=lambda finding: (finding.start, KINDS.index(finding.kind))
    )


def _find_context_values(lowercase_text: str) -> Iterator[tuple[str, int, int]]:
    for kind, cue, pattern in _CONTEXT_PATTERNS:
        if cue in lowercase_text:
            yield from (
                (kind, *match.span("value"))
                for match in pattern.finditer(lowercase_text)
                if match.lastgroup != "call"
            )


def _find_format_matches(
    text: str, lowercase_text: str
) -> Iterator[tuple[str, int, int, int]]:
    for match in (
        _ASSIGNMENT.finditer(lowercase_text) if ":" in text or "=" in text else ()
    ):
        if len(match["value"]) >= 12:
            yield "assign", match.start(), *match.span("value")
    for kind, pattern in (("access", _ACCESS_KEY), ("hex", _HEX)):
        for match in pattern.finditer(text):
            yield kind, match.start(), *match.span()
