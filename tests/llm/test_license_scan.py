import random
import re

import pytest

from hazemark.llm import queries
from hazemark.llm.license_expressions import TERMS, evaluate
from hazemark.llm.license_scan import CORE_PHRASES, scan_licenses
from tests.builders import collect_sorted_rows
from tests.llm.corpora import (
    LONG,
    make_corpus,
    make_empty_corpus,
    make_edge_case_corpus,
)


@pytest.mark.parametrize(
    ("tokens", "text", "terms"),
    [
        (
            "mit or gpl-3.0 and cc-by-nc-4.0",
            "mit OR gpl-3.0 AND cc-by-nc-4.0",
            "permissive",
        ),
        (
            "( mit or gpl-3.0 ) and cc-by-nc-4.0",
            "(mit OR gpl-3.0) AND cc-by-nc-4.0",
            "restricted",
        ),
        (
            "mit and gpl-2.0+ with classpath-exception-2.0",
            "mit AND gpl-2.0+ WITH classpath-exception-2.0",
            "weak-copyleft",
        ),
        ("gplv2 with some-exception", "gplv2 WITH some-exception", "copyleft"),
        ("( ( mit ) ) and licenseref-own", "mit AND licenseref-own", "unknown"),
        (
            "isc and ( cc0-1.0 or agpl-3.0 and (",
            "isc AND (cc0-1.0 OR agpl-3.0)",
            "permissive",
        ),
        ("mit ) or gpl", "mit", "permissive"),
        ("mit copyright someone", "mit", "permissive"),
    ],
)
def test_evaluate_respects_precedence_and_tolerates_malformed_input(
    tokens, text, terms
):
    assert evaluate(tokens.split())[:2] == (text, terms)


@pytest.mark.parametrize("tokens", ["", "(", "or mit", ") mit"])
def test_evaluate_returns_none_without_leading_license(tokens):
    assert evaluate(tokens.split()) is None


def test_evaluate_handles_very_long_expressions():
    names = [f"licenseref-{i}" for i in range(100_000)]
    expression = evaluate(
        f"( {' or '.join(names)} or mit ) and gpl with own with gcc-exception".split()
    )
    assert (
        expression.text
        == f"({' OR '.join(names)} OR mit) AND gpl WITH own WITH gcc-exception"
    )
    assert (expression.terms, expression.labels) == (
        "weak-copyleft",
        {"other", "mit", "gpl"},
    )


def test_random_expressions_match_python_set_evaluation():
    rng = random.Random(3)
    terms_by_license = dict(
        zip(("unlicense", "mit", "mpl", "gpl", "proprietary", "own"), TERMS)
    )
    # Model each license as the set of terms at least as strict as its own, so OR is union and AND is intersection.
    term_sets = {
        name: set(TERMS[TERMS.index(terms) :])
        for name, terms in terms_by_license.items()
    }

    def generate_expression(depth: int) -> str:
        if not depth:
            return rng.choice(list(terms_by_license))
        operands = [generate_expression(rng.randrange(depth)) for _ in range(2)]
        return rng.choice(["{} or {}", "{} and {}", "( {} or {} )"]).format(*operands)

    for text in (generate_expression(5) for _ in range(300)):
        expected = eval(
            text.replace(" or ", " | ").replace(" and ", " & "), {}, term_sets
        )
        assert evaluate(text.split()).terms == min(expected, key=TERMS.index)


def test_parses_spdx_tags_and_notices_into_expressions(spark):
    cases = {
        "é // SPDX-License-Identifier: (Apache-2.0 OR GPL-2.0-only) */\nor cc0": (
            "apache-2.0 OR gpl-2.0-only",
            "permissive",
        ),
        "Under the Apache License, Version 2.0, or (at your option) the GNU GPL.": (
            "apache OR gpl",
            "permissive",
        ),
        "Use the MIT License. Or else ask us. Data: CC BY-NC 4.0": (
            "mit AND cc-by-nc",
            "restricted",
        ),
        f"{LONG} mit license, again MIT License": ("mit", "permissive"),
        "SPDX-License-Identifier:\nPermit licenses; commit license": (None, None),
    }
    rows = collect_sorted_rows(
        scan_licenses(make_corpus(spark, cases)),
        "doc_id",
        "expression",
        "terms",
        "labels",
        "score",
    )
    assert [row[1:3] for row in rows] == list(cases.values())
    assert rows[2][3] == ["cc-by", "cc-by-nc", "mit"]
    assert [row[4] for row in rows] == pytest.approx([0.95, 0.75, 0.9375, 0.75, 0])


def test_report_matches_brute_force_phrase_search(spark, tmp_path):
    rng = random.Random(4)
    fragments = [
        "CC",
        "by",
        "MIT",
        "License",
        "apache",
        "gnu general",
        "public license",
        "é",
        "_",
        " ",
        "İ",
        "7",
    ]
    texts = [
        "".join(
            rng.choice(fragments) + rng.choice([" ", " ", "-", "\n\t", ""])
            for _ in range(rng.randrange(30))
        )
        for _ in range(400)
    ]

    def search_phrases(text: str) -> tuple:
        words = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
            re.sub("[A-Z]", lambda match: match[0].lower(), text),
        )
        matches = [
            (position, label)
            for position in range(len(words))
            for phrase, label in CORE_PHRASES.items()
            if words[position : position + len(phrase.split())] == phrase.split()
        ]
        position_bounds = (matches[0][0], matches[-1][0]) if matches else (None, None)
        return (
            len(words),
            len(matches),
            *position_bounds,
            ",".join(sorted({label for _, label in matches})),
        )

    make_corpus(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    assert [
        row[1:6]
        for row in collect_sorted_rows(queries.license_scan(spark, str(tmp_path)))
    ] == list(map(search_phrases, texts))


def test_handles_edge_case_rows(spark):
    rows = collect_sorted_rows(
        scan_licenses(make_edge_case_corpus(spark)),
        "doc_id",
        "n_words",
        "labels",
        "terms",
        "score",
    )
    word_counts = [(None, 60), (1, 60), (1, 60), (2, 60), (3, 0), (4, 0), (5, 40_000)]
    assert rows == [(*count, [], None, 0) for count in word_counts]
    assert scan_licenses(make_empty_corpus(spark)).isEmpty()
