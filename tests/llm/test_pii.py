"""All addresses, numbers and dates in this file are synthetic test data."""

import random
import re

import numpy as np
import pytest

from hazemark.llm import boosting, queries
from hazemark.llm.corpus import read_table
from hazemark.llm.pii import detect_pii, fit_span_model, redact_pii
from hazemark.llm.pii_candidates import KINDS
from hazemark.llm.pii_examples import generate_synthetic_examples
from tests.builders import get_executed_plan, make_df, collect_sorted_rows
from tests.llm.corpora import make_corpus, make_empty_corpus, make_edge_case_corpus


@pytest.fixture(scope="module")
def model(spark):
    return fit_span_model(generate_synthetic_examples(spark))


def slow_certain_spans(text: str) -> list[tuple[str, int, int]]:
    def extract_digits(value: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_luhn_valid(value: str) -> bool:
        return (
            sum(
                sum(divmod(digit << i % 2, 10))
                for i, digit in enumerate(extract_digits(value)[::-1])
            )
            % 10
            == 0
        )

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        (
            "card",
            r"[0-9]([ -]?[0-9])+",
            lambda value: 16 <= len(extract_digits(value)) <= 19
            and is_luhn_valid(value),
        ),
        (
            "phone",
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    ]
    return [
        (kind, *match.span())
        for kind, pattern, is_valid in rules
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def test_boosted_trees_learn_feature_interaction_and_sql_scores_match(spark):
    features = np.random.default_rng(9).integers(0, 6, (400, 3))
    labels = (features[:, 0] > 1) ^ (features[:, 1] > 3)
    weights = np.ones(400)
    trees = boosting.fit_trees(
        features[:300], labels[:300], weights[:300], count=15, depth=3
    )
    scores = boosting.score(trees, features)
    assert ((scores > 0) == labels).all()
    features_df = make_df(
        spark, "id bigint, features array<int>", enumerate(features.tolist())
    )
    sql_scores = collect_sorted_rows(
        features_df.selectExpr("id", boosting.score_sql(trees, "features"))
    )
    assert [score for _, score in sql_scores] == pytest.approx(scores)


def test_platt_scaling_recovers_parameters_and_higher_recall_weight_lowers_threshold():
    rng = np.random.default_rng(10)
    scores = rng.normal(0, 4, 20_000)
    weights = np.ones(20_000)
    probabilities = boosting.sigmoid(scores / 2 - 1)
    labels = rng.random(20_000) < probabilities
    assert boosting.fit_platt_scaling(scores, labels, weights) == pytest.approx(
        (0.5, -1), abs=0.06
    )
    recall_threshold, precision_threshold = (
        boosting.find_best_threshold(probabilities, labels, weights, recall_weight)
        for recall_weight in (3, 1 / 3)
    )
    assert recall_threshold < precision_threshold


def test_certain_spans_match_format_rules_on_random_and_very_long_inputs(spark, model):
    rng = random.Random(11)
    fragments = [
        "a@b.c",
        "@",
        "x",
        "_",
        ".",
        "1.2",
        "255",
        "256",
        "007",
        "4111 1111 1111 1111",
        "+4",
        "(",
        "-",
        " ",
        "🌿",
        "\n",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(1500)]
    expected = list(map(slow_certain_spans, texts))
    texts += [
        "a" * 200_000 + " @",
        "1" * 200_000,
        "1 " * 100_000,
        "a@b" + ".c" * 100_000,
        "a@b.c " * 3000,
    ]
    expected += [
        [],
        [],
        [],
        [("email", 0, 200_003)],
        [("email", start, start + 5) for start in range(0, 18_000, 6)],
    ]
    detections = collect_sorted_rows(
        detect_pii(make_corpus(spark, texts).repartition(4), model)
    )
    actual = [
        [
            (span["kind"], span["start"], span["end"])
            for span in spans
            if span["certain"]
        ]
        for _, spans in detections
    ]
    assert actual == expected


def test_model_redacts_unseen_pii_without_false_positives(spark, model):
    cases = {
        "Ring the office on (020) 555-0134 tomorrow.": "Ring the office on <PHONE> tomorrow.",
        "My phone is 0765550123, thanks": "My phone is <PHONE>, thanks",
        "Write to jo.doe [at] example [dot] org soon": "Write to <EMAIL> soon",
        "Paid with 3782 822463 10005 yesterday": "Paid with <CARD> yesterday",
        "Visa 4111 1111 1111 1111 12/29": "Visa <CARD> 12/29",
        "Seen: +1 (202) 555-0143 4012888888881881": "Seen: <PHONE> <CARD>",
        "Send it to GB82 WEST 1234 5698 7654 32 please": "Send it to <IBAN> please",
        "SSN: 219-09-9999; born 1984-03-27.": "SSN: <SSN>; born <BIRTHDATE>.",
        "🌿 from 2001:db8::8a2e:370:7334 and 192.0.2.7": "🌿 from <IP> and <IP>",
        "+1 192.0.2.77 overlaps": "<PHONE> overlaps",
    }
    clean_texts = [
        "Order 0765550123 has left.",
        "The treaty of 1984-03-27 was signed at 12:30:45.",
        "Pi is about 3.14159265, and 1234567890123456 is just a number.",
        "Have a look at example.org for 1914-1918.",
    ]
    redacted_df = redact_pii(
        make_corpus(spark, [*cases, *clean_texts]).repartition(1), model
    )
    assert [text for _, text in collect_sorted_rows(redacted_df)] == [
        *cases.values(),
        *clean_texts,
    ]


def test_handles_edge_case_rows(spark, model):
    docs_df = make_edge_case_corpus(spark)
    assert collect_sorted_rows(detect_pii(docs_df, model)) == [
        (doc_id, []) for doc_id in (None, 1, 1, 2, 3, 4, 5)
    ]
    assert collect_sorted_rows(redact_pii(docs_df, model)) == collect_sorted_rows(
        docs_df
    )
    assert detect_pii(make_empty_corpus(spark), model).isEmpty()
    with pytest.raises(ValueError, match="no candidate"):
        fit_span_model(generate_synthetic_examples(spark, count=0))


def test_report_detects_exactly_the_injected_pii_without_python_udfs_or_shuffle(
    spark, sample_folder
):
    report_df = queries.pii_scan(spark, sample_folder)
    assert not re.search("Python|Exchange", get_executed_plan(report_df))

    def format_expected_spans(text: str) -> str:
        """Serialize the rule-based spans, plus valid card numbers the rules miss because of an adjacent number."""
        card_spans = [
            ("card", *match.span())
            for match in re.finditer(r"\b[0-9]{16}\b", text)
            if slow_certain_spans(match[0])
        ]
        spans = sorted(
            {*slow_certain_spans(text), *card_spans},
            key=lambda span: (KINDS.index(span[0]), span[1]),
        )
        return ",".join(":".join(map(str, span)) for span in spans)

    expected = {
        doc_id: format_expected_spans(text)
        for doc_id, text in collect_sorted_rows(
            read_table(spark, sample_folder), "doc_id", "text"
        )
    }
    assert {row.doc_id: row.spans for row in report_df.collect()} == expected and any(
        expected.values()
    )
