import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from hazemark.llm import queries
from hazemark.llm.corpus import read_table
from hazemark.llm.simhash import (
    build_covering_masks,
    cluster_fingerprints,
    find_near_duplicate_groups,
    simhash,
)
from tests.builders import make_df, collect_sorted_rows
from tests.llm.corpora import make_empty_corpus, make_edge_case_corpus, generate_prose


def reference_simhash(text: str) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda match: match[0].lower(), text)
    )
    shingles = (
        [words[start : start + 4] for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(fingerprints: list[int], radius: int = 4) -> list[int]:
    labels = list(range(len(fingerprints)))
    for i, j in combinations(range(len(fingerprints)), 2):
        if ((fingerprints[i] ^ fingerprints[j]) % 2**64).bit_count() <= radius:
            low, high = sorted((labels[i], labels[j]))
            labels = (
                [low if label == high else label for label in labels]
                if low != high
                else labels
            )
    return labels


@pytest.mark.parametrize(
    "text",
    [
        "",
        " \n",
        "One",
        "a B\x0bc",
        "É é x y z\x1cw",
        "a b c d e",
        "x " * 9,
        generate_prose(1, 300),
    ],
)
def test_simhash_matches_reference_implementation(text):
    assert simhash(text.encode()) % 2**64 == reference_simhash(text)


def test_masks_cover_every_four_bit_difference():
    masks = np.array(build_covering_masks(4)).view(np.uint64)
    differences = (
        np.uint64(1) << np.array(list(combinations(range(64), 4)), np.uint64)
    ).sum(axis=1)
    for mask in masks:
        differences = differences[differences & mask != 0]
    assert len(masks) == 31 and not differences.size
    assert np.bitwise_count(masks).min() >= 32


def test_second_level_masks_have_at_least_48_bits_set():
    refined_masks = np.array(
        [
            mask
            for parent_mask in build_covering_masks(4)
            for mask in build_covering_masks(4, parent_mask)
        ]
    ).view(np.uint64)
    assert np.bitwise_count(refined_masks).min() >= 48


@pytest.mark.parametrize("crowded_bucket", [10_000, 3])
def test_connected_components_match_all_pairs_reference(
    spark, settings, crowded_bucket
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 97})
    rng = random.Random(2)

    def flip_random_bits(value: int, num_bits: int) -> int:
        return (
            value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))
        ) % 2**64

    fingerprints = [rng.getrandbits(64)]
    for _ in range(200):
        fingerprints.append(
            flip_random_bits(fingerprints[-1], rng.choice([0, 4, 4, 4, 5]))
        )
    fingerprints += [flip_random_bits(0, rng.randrange(5)) for _ in range(150)]
    rng.shuffle(fingerprints)
    signed_fingerprints = [value - 2**64 * (value >> 63) for value in fingerprints]

    components_df = cluster_fingerprints(
        make_df(
            spark, "doc_id bigint, fingerprint bigint", enumerate(signed_fingerprints)
        ),
        4,
        crowded_bucket,
    )
    assert [
        component for _, _, component in collect_sorted_rows(components_df)
    ] == reference_components(fingerprints)


def test_handles_edge_case_rows(spark):
    groups_df = find_near_duplicate_groups(make_edge_case_corpus(spark))
    assert collect_sorted_rows(groups_df, "doc_id", "component_id") == [
        (None, None),
        (1, 1),
        (1, 1),
        (2, 1),
        (3, 3),
        (4, 3),
        (5, 5),
    ]
    assert find_near_duplicate_groups(make_empty_corpus(spark)).isEmpty()


def test_report_matches_brute_force(spark, tiny_folder):
    doc_ids, texts = zip(
        *collect_sorted_rows(read_table(spark, tiny_folder), "doc_id", "text")
    )
    fingerprints = [reference_simhash(text) for text in texts]
    expected = [
        (doc_id, f"{value:016x}", doc_ids[root])
        for doc_id, value, root in zip(
            doc_ids, fingerprints, reference_components(fingerprints)
        )
    ]
    assert collect_sorted_rows(queries.simhash_dedup(spark, tiny_folder)) == expected
