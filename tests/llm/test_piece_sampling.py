import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql.functions import col

from hazemark.llm import queries
from hazemark.llm.corpus import tokenizer_file
from hazemark.llm.piece_sampling import PieceLattice, decode_piece_ids, encode_pieces
from tests.builders import get_executed_plan, make_df, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    PLAIN,
    make_corpus,
    make_empty_corpus,
    make_edge_case_corpus,
)

EDGE_CASE_TEXTS = [
    " ",
    "  two  spaces \t\r\n",
    "a▁b ▁",
    "<s> <0x41> <unk>",
    "🌿𐍈 梦魘 ﬁ é\x00",
    "ab" * 3000,
    " " * 100,
]


@pytest.fixture(scope="module")
def model_file():
    return tokenizer_file(queries.PIECE_MODEL)


@pytest.fixture(scope="module")
def vocabulary(model_file):
    return sentencepiece.SentencePieceProcessor(model_file=str(model_file))


def test_samples_segmentations_in_proportion_to_weights(model_file, vocabulary):
    def enumerate_segmentations(text: str) -> Iterator[tuple[int, ...]]:
        if not text:
            yield ()
        for end in range(1, len(text) + 1):
            if piece_id := vocabulary.piece_to_id(text[:end]):
                yield from (
                    (piece_id, *rest) for rest in enumerate_segmentations(text[end:])
                )

    lattice = PieceLattice(model_file.read_bytes(), smoothing=0.1)
    num_samples = 200_000
    weights = {
        ids: math.exp(lattice.log_weight[list(ids)].sum())
        for ids in enumerate_segmentations("▁café▁in")
    }
    sample_counts = Counter(
        map(
            tuple,
            lattice.sample(
                pa.array([" café in".encode()] * num_samples),
                np.arange(num_samples) << 20,
            ).to_pylist(),
        )
    )
    assert set(sample_counts) <= set(weights) and len(weights) > 30
    for ids, weight in weights.items():
        expected = num_samples * weight / sum(weights.values())
        assert abs(sample_counts[ids] - expected) < 4.5 * math.sqrt(expected)


def test_long_word_sampling_is_independent_of_batch_size(model_file):
    lattice = PieceLattice(model_file.read_bytes(), smoothing=0.5)
    words = pa.array([b" " * length for length in range(2000, 2020)])
    unbatched_ids, batched_ids = (
        lattice.sample(words[:batch_size], np.arange(batch_size))[0]
        for batch_size in (1, 20)
    )
    assert unbatched_ids == batched_ids


@pytest.mark.parametrize("stretch", [1, 7, 1000])
def test_single_word_sampling_is_independent_of_chunk_size(
    model_file, monkeypatch, stretch
):
    monkeypatch.setattr("hazemark.llm.piece_sampling._STRETCH", stretch)
    lattice = PieceLattice(model_file.read_bytes(), smoothing=0.5)
    texts = pa.array([f"{' ' * 300}🌿{'é' * 100} {'=' * 500}".encode()] * 20)
    seeds = np.full(20, np.iinfo(np.int64).max)
    assert lattice.sample(texts[:1], seeds[:1])[0] == lattice.sample(texts, seeds)[0]


def test_ids_depend_on_key_and_seed_but_not_on_partitions_or_batches(
    spark, settings, model_file
):
    docs_df = make_corpus(spark, [PLAIN] * 12)
    baseline = collect_sorted_rows(encode_pieces(docs_df.coalesce(1), model_file))
    assert len({tuple(ids) for _, ids in baseline}) == 12
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 5})
    assert (
        collect_sorted_rows(encode_pieces(docs_df.repartition(2), model_file))
        == baseline
    )
    assert (
        collect_sorted_rows(encode_pieces(docs_df.coalesce(1), model_file, seed=1))
        != baseline
    )


def test_decoding_is_lossless_and_matches_sentencepiece(spark, model_file, vocabulary):
    encoded_df = encode_pieces(
        make_corpus(spark, EDGE_CASE_TEXTS).coalesce(1), model_file
    )
    rows = collect_sorted_rows(
        encoded_df.withColumn("text", decode_piece_ids(col("ids"), model_file))
    )
    assert [text for *_, text in rows] == EDGE_CASE_TEXTS
    assert [vocabulary.decode(ids) for _, ids, _ in rows] == EDGE_CASE_TEXTS


def test_decoding_drops_control_tokens_and_replaces_invalid_utf8(
    spark, model_file, vocabulary
):
    ids = [
        vocabulary.bos_id(),
        *vocabulary.encode("Hi there"),
        vocabulary.piece_to_id("<0xE2>"),
        vocabulary.eos_id(),
    ]
    decoded_df = make_df(spark, "ids array<int>", [(ids,)]).select(
        decode_piece_ids(col("ids"), model_file)
    )
    assert collect_sorted_rows(decoded_df) == [("Hi there�",)]


def test_handles_edge_case_rows(spark, model_file):
    encoded_df = encode_pieces(make_edge_case_corpus(spark).coalesce(1), model_file)
    decoded_rows = collect_sorted_rows(
        encoded_df.select("doc_id", decode_piece_ids(col("ids"), model_file))
    )
    assert decoded_rows == [
        row[:2] for row in EDGE_CASE_ROWS[-1:] + EDGE_CASE_ROWS[:-1]
    ]
    assert collect_sorted_rows(
        encode_pieces(make_corpus(spark, [None, ""]).coalesce(1), model_file)
    ) == [(0, None), (1, [])]
    assert encode_pieces(make_empty_corpus(spark), model_file).isEmpty()


def test_report_samples_once_and_is_lossless(spark, tiny_folder):
    report_df = queries.sampled_pieces(spark, tiny_folder)
    assert get_executed_plan(report_df).count("sample(") == 1
    assert all(
        row.lossless and row.n_pieces == len(row.ids) for row in report_df.collect()
    )
