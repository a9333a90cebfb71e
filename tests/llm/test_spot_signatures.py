import random
from itertools import combinations

import pytest
from pyspark.sql.functions import col

from hazemark.llm import queries
from hazemark.llm.spot_signatures import (
    ANCHORS,
    compare_texts,
    match_documents,
    signatures,
)
from tests.builders import get_executed_plan, make_df, collect_sorted_rows
from tests.llm.corpora import (
    PLAIN,
    make_corpus,
    make_empty_corpus,
    make_edge_case_corpus,
    generate_prose,
)


def reference_signatures(
    text: str, chain_length: int = 2, distance: int = 1
) -> frozenset:
    words = text.lower().split()
    anchor_positions = [
        position for position, word in enumerate(words) if word in ANCHORS
    ]
    boundaries = [-1, *anchor_positions, len(words)]
    gaps = [range(start + 1, end) for start, end in zip(boundaries, boundaries[1:])]
    spot_positions = anchor_positions + [
        position
        for gap in gaps
        if len(gap) >= 40 or not anchor_positions
        for position in gap
    ]

    def build_chain(position: int) -> list[str]:
        return [word for word in words[position + 1 :] if word not in ANCHORS][
            distance - 1 :: distance
        ][:chain_length]

    return frozenset(
        (words[position], *build_chain(position)) for position in spot_positions
    )


def jaccard(left: frozenset, right: frozenset) -> float:
    return len(left & right) / len(left | right) if left | right else 1.0


def generate_near_duplicates(count: int) -> list[str]:
    """Return synthetic base texts plus `count` variants with random word substitutions and truncation."""
    rng = random.Random(7)
    originals = [
        generate_prose(seed, num_words).split()
        for seed, num_words in enumerate((3, 20, 60, 150))
    ]
    originals += [
        [f"item{i}" for i in range(num_words)] + ["the", "end"]
        for num_words in (39, 40, 70)
    ]

    def make_variant(words: list[str]) -> str:
        substitution_rate = rng.choice([0, 0.02, 0.1])
        truncated_words = words[: len(words) - rng.randrange(len(words) // 3 + 1)]
        return " ".join(
            "changed" if rng.random() < substitution_rate else word
            for word in truncated_words
        )

    return [" ".join(words) for words in originals] + [
        make_variant(rng.choice(originals)) for _ in range(count)
    ]


@pytest.mark.parametrize(("chain_length", "distance"), [(2, 1), (3, 2)])
def test_hashed_signature_overlap_matches_reference(spark, chain_length, distance):
    texts = ["", "the", "the of", *generate_near_duplicates(30)]
    signatures_df = make_corpus(spark, texts).select(
        "doc_id", signatures(col("text"), ANCHORS, chain_length, distance)
    )
    actual = [set(hashes) for _, hashes in collect_sorted_rows(signatures_df)]
    expected = [reference_signatures(text, chain_length, distance) for text in texts]
    assert [len(left & right) for left in actual for right in actual] == [
        len(left & right) for left in expected for right in expected
    ]


def test_compare_texts_ignores_case_and_punctuation_without_python_udfs(spark):
    first_half = PLAIN[: len(PLAIN) // 2]
    texts_df = make_df(
        spark,
        "text string, shouted string, half string, missing string",
        [(PLAIN, f"{PLAIN.upper()}!", first_half, None)],
    )
    comparison_df = compare_texts(
        texts_df.repartition(1), "text", ["shouted", "half", "missing"]
    )
    assert "Python" not in get_executed_plan(comparison_df)
    assert [
        (result.similarity, result.match) for result in comparison_df.first()[1:]
    ] == [
        (1, True),
        (
            pytest.approx(
                jaccard(reference_signatures(PLAIN), reference_signatures(first_half))
            ),
            False,
        ),
        (0, False),
    ]


@pytest.mark.parametrize("threshold", [0.8, 0.5])
def test_pruning_preserves_all_matching_pairs(spark, threshold):
    texts = generate_near_duplicates(150)
    signature_sets = [reference_signatures(text) for text in texts]
    class_ids = sorted({signature_sets.index(chains) for chains in signature_sets})
    scored_pairs = [
        (i, j, jaccard(signature_sets[i], signature_sets[j]))
        for i, j in combinations(class_ids, 2)
    ]

    members_df, links_df = match_documents(make_corpus(spark, texts), threshold)
    assert collect_sorted_rows(members_df) == [
        (doc_id, signature_sets.index(chains))
        for doc_id, chains in enumerate(signature_sets)
    ]
    assert (
        collect_sorted_rows(links_df)
        == [pair for pair in scored_pairs if pair[2] >= threshold]
        != []
    )


def test_handles_edge_case_rows(spark):
    members_df, links_df = match_documents(make_edge_case_corpus(spark))
    assert (
        collect_sorted_rows(members_df)
        == [(None, None), (1, 1), (1, 1), (2, 1), (3, 3), (4, 3), (5, 5)]
        and links_df.isEmpty()
    )
    assert all(df.isEmpty() for df in match_documents(make_empty_corpus(spark)))


def test_report_finds_duplicates_and_near_duplicates_among_mostly_unrelated_texts(
    spark, tiny_folder
):
    rows = queries.spot_signature_matches(spark, tiny_folder).collect()
    assert 0 < sum(row.links > 0 for row in rows) < len(rows) / 3
    assert 0 < sum(row.class_id != row.doc_id for row in rows) < len(rows) / 3
