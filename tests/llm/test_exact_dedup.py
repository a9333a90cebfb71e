import random
import re
from collections import defaultdict

from hazemark.llm import queries
from hazemark.llm.exact_dedup import drop_exact_duplicates, find_duplicate_groups
from hazemark.sql import build_sql
from tests.builders import make_df, collect_sorted_rows
from tests.comparison import assert_matches_sql
from tests.llm.corpora import (
    LONG,
    make_corpus,
    make_empty_corpus,
    make_edge_case_corpus,
)


def test_duplicate_groups_match_full_text_comparison(spark):
    rng = random.Random(1)
    base_text = "é" * 3000
    texts = [
        "".join(rng.choices("ab \t\n\x0b ", k=rng.randrange(4))) for _ in range(150)
    ]
    texts += [
        base_text[:index] + "è" + base_text[index + 1 :]
        for index in (0, 31, 32, 33, 2079, 2080, 2081, 2999)
    ] * 2
    texts += [base_text] * 100 + [base_text + "x", base_text[1:] + "\x00\x00"]
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text)].append(doc_id)
    expected = sorted(
        (doc_id, ids[0], len(ids), doc_id == ids[0])
        for ids in groups.values()
        for doc_id in ids
    )

    actual = find_duplicate_groups(make_corpus(spark, texts), first_digit_bytes=1)
    assert collect_sorted_rows(actual) == expected


def test_long_texts_differing_in_last_byte_are_not_duplicates(spark):
    actual = find_duplicate_groups(
        make_corpus(spark, [LONG + "a", LONG + "b", LONG.replace(" ", "\r\n") + "a"])
    )
    assert collect_sorted_rows(actual, "doc_id", "keep_id") == [(0, 0), (1, 1), (2, 0)]


def test_handles_edge_cases(spark):
    assert collect_sorted_rows(find_duplicate_groups(make_edge_case_corpus(spark))) == [
        (None, None, 1, True),
        (1, 1, 3, False),
        (1, 1, 3, True),
        (2, 1, 3, False),
        (3, 3, 2, True),
        (4, 3, 2, False),
        (5, 5, 1, True),
    ]
    assert find_duplicate_groups(make_empty_corpus(spark)).isEmpty()


def test_keeps_distinct_texts_with_same_id(spark):
    docs = make_df(
        spark, "doc_id bigint, text string", [(1, "a"), (1, "b"), (2, "a"), (3, "b")]
    )
    assert collect_sorted_rows(drop_exact_duplicates(docs)) == [(1, "a"), (1, "b")]


def test_exact_dedup_matches_reference_sql(spark, sample_folder):
    sql = build_sql("exact_dedup").replace(
        "FROM documents", f"FROM '{sample_folder}/documents.parquet'"
    )
    assert (
        assert_matches_sql(
            queries.exact_dedup(spark, sample_folder), sql, sample_folder
        )
        > 0
    )
