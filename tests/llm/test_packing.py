import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from hazemark.llm import queries
from hazemark.llm.corpus import read_table, tokenizer_file
from hazemark.llm.packing import assemble_sequences, pack_pieces
from hazemark.llm.packing_plan import PackingScheme, plan_packing
from hazemark.llm.tokens import build_encoder, tokenize_and_chunk
from tests.builders import make_df, collect_sorted_rows
from tests.llm.corpora import (
    PLAIN,
    make_corpus,
    make_empty_corpus,
    make_edge_case_corpus,
)

BEST_FIT_ONLY = [PackingScheme(large_share=1, size_groups=1)]


@pytest.fixture(scope="module")
def definition():
    return tokenizer_file(queries.BYTE_BPE)


def count_sequences(plan) -> int:
    return sum(run.sequences for run in plan)


def assert_contiguous(placements: list[tuple[int, int, int]], capacity: int) -> int:
    """Assert that sorted (sequence_id, offset, length) rows are contiguous and fit; return the sequence count."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in placements:
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= capacity and sorted(
        sequence_lengths
    ) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


@pytest.mark.parametrize("seed", range(25))
def test_plan_assigns_each_piece_once_within_capacity(seed):
    rng = random.Random(seed)
    capacity = rng.choice([1, 2, 7, 50, 300])
    length_counts = {
        rng.randint(1, capacity): rng.choice([1, 2, 40, 10**10])
        for _ in range(rng.randrange(60))
    }
    assigned_counts = Counter()
    for run in plan_packing(
        length_counts,
        capacity,
        [PackingScheme(rng.choice([1 / 6, 1 / 3]), rng.choice([1, 5, 256]))],
    ):
        assert (
            0
            <= run.free
            == capacity - sum(length * copies for length, copies in run.contents)
        )
        for length, copies in run.contents:
            assigned_counts[length] += copies * run.sequences
    assert assigned_counts == length_counts


def test_default_schemes_outperform_best_fit_on_adversarial_input():
    length_counts = {1034: 6000, 532: 6000, 522: 6000, 492: 12_000}
    assert count_sequences(plan_packing(length_counts, 2048, BEST_FIT_ONLY)) == 11_000
    assert count_sequences(plan_packing(length_counts, 2048)) <= 9000 * 1.01


def test_plan_for_one_billion_pieces_is_compact_and_near_optimal():
    lengths = np.random.default_rng(5).lognormal(6.4, 1, 200_000).astype(int) % 2048 + 1
    length_counts = {
        length: count * 5000 for length, count in Counter(lengths.tolist()).items()
    }
    plan = plan_packing(length_counts, 2048)
    assert len(plan) < 10_000
    assert count_sequences(plan) <= 1.001 * lengths.sum() * 5000 / 2048


@pytest.mark.parametrize("name", [queries.BYTE_BPE, "word_bpe_49k.json"])
def test_token_ids_match_tokenizers_library(name):
    tokenizer = Tokenizer.from_file(str(tokenizer_file(name)))
    encode = build_encoder(tokenizer_file(name).read_bytes())
    rng = random.Random(6)
    alphabet = [*" \t\n\r\x0b\x1c\x85\xa0　'sdmtSé1²٣梦🌿.,", "'ll", "'re", "é", "  "]
    texts = ["".join(rng.choices(alphabet, k=40)) for _ in range(500)]
    texts += ["", PLAIN, "a <|endoftext|> b", "x" * 5000, " " * 5000]
    for text in texts:
        assert (
            encode(text).tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )


def test_splits_only_oversized_documents_and_preserves_tokens_in_sequences(
    spark, definition
):
    texts = [" a" * count for count in (0, 6, 7, 8, 15, 18)]
    packed_df = pack_pieces(
        tokenize_and_chunk(
            make_corpus(spark, texts).coalesce(1), definition, capacity=8
        ),
        capacity=8,
    )
    expected_pieces = [
        (0, 0, 1),
        (1, 0, 7),
        (2, 0, 8),
        (3, 0, 1),
        (3, 1, 8),
        (4, 0, 8),
        (4, 8, 8),
        (5, 0, 3),
        (5, 3, 8),
        (5, 11, 8),
    ]
    assert (
        collect_sorted_rows(packed_df, "doc_id", "start", "length") == expected_pieces
    )

    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert len(sequences) == 8
    for piece in packed_df.collect():
        assert sequences[piece.sequence_id][4 * piece.offset :].startswith(piece.ids)


def test_packs_skewed_lengths_and_rejects_oversized_pieces(spark):
    rows = [(doc_id, 0, 3 if doc_id % 10 else 7, "old") for doc_id in range(3000)]
    pieces_df = make_df(
        spark, "doc_id bigint, piece int, length bigint, offset string", rows
    )
    assert (
        assert_contiguous(
            collect_sorted_rows(
                pack_pieces(pieces_df, capacity=10), "sequence_id", "offset", "length"
            ),
            10,
        )
        == 1100
    )
    with pytest.raises(ValueError, match="300 pieces"):
        pack_pieces(pieces_df, capacity=5)


def test_handles_edge_case_rows(spark, definition):
    packed_df = pack_pieces(
        tokenize_and_chunk(make_edge_case_corpus(spark).coalesce(1), definition)
    )
    assert collect_sorted_rows(packed_df.filter("piece = 0"), "doc_id") == [
        (None,),
        (1,),
        (1,),
        (2,),
        (3,),
        (4,),
        (5,),
    ]
    assert (
        collect_sorted_rows(packed_df.filter("doc_id in (3, 4)"), "ids")
        == [(bytes(4),)] * 2
    )
    assert_contiguous(
        collect_sorted_rows(packed_df, "sequence_id", "offset", "length"), 2048
    )
    assert pack_pieces(
        tokenize_and_chunk(make_empty_corpus(spark), definition)
    ).isEmpty()


def test_report_covers_all_tokens_with_near_optimal_sequence_count(
    spark, tiny_folder, definition
):
    tokenizer = Tokenizer.from_file(str(definition))
    texts = collect_sorted_rows(read_table(spark, tiny_folder), "doc_id", "text")
    token_ids = {
        doc_id: np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"
        )
        for doc_id, text in texts
    }
    report_df = queries.sequence_packing(spark, tiny_folder)
    token_counts = Counter()
    for doc_id, start, length, checksum in collect_sorted_rows(
        report_df, "doc_id", "start", "length", "ids_crc32"
    ):
        assert (start, checksum) == (
            token_counts[doc_id],
            zlib.crc32(token_ids[doc_id][start : start + length]),
        )
        token_counts[doc_id] += length
    assert token_counts == {doc_id: len(tokens) for doc_id, tokens in token_ids.items()}
    assert (
        assert_contiguous(
            collect_sorted_rows(report_df, "sequence_id", "offset", "length"), 2048
        )
        <= token_counts.total() / 2048 + 2
    )
