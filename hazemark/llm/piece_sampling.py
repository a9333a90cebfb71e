"""Sample and decode SentencePiece segmentations for subword regularisation (Kudo, 2018).

Forward filtering sums the weights of all paths to each position in a text's piece lattice. Backward
sampling then draws pieces from the end, so a segmentation's probability is proportional to the product of
its piece weights. Each random draw depends only on the row key and position, not on batching or retries.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    lit,
    make_valid_utf8,
    when,
    xxhash64,
)

from hazemark.llm.corpus import WorkerResource

SMOOTHING = 0.5

_NONE = -1

# Below this many words, vectorising across words is slower than processing them one at a time.
_SMALL_BATCH_WORDS = 8
# Chunk size in bytes when sampling a single word.
_STRETCH = 1 << 15


def encode_pieces(
    docs: DataFrame, model_file: str | Path, seed: int = 0, smoothing: float = SMOOTHING
) -> DataFrame:
    """Return `doc_id` and `ids` for each input row, using `sample_piece_ids` with `doc_id` as the key."""
    return docs.select(
        "doc_id",
        sample_piece_ids(col("text"), col("doc_id"), model_file, seed, smoothing).alias(
            "ids"
        ),
    )


def sample_piece_ids(
    text: Column,
    key: Column,
    model_file: str | Path,
    seed: int = 0,
    smoothing: float = SMOOTHING,
) -> Column:
    """Return the piece ids of a segmentation sampled in proportion to its probability raised to `smoothing`.

    The result is deterministic for a given text, `key` and `seed`, including a null key. Null text returns
    null and empty text returns an empty array. Text is not normalised and out-of-vocabulary characters use
    byte fallback, so `decode_piece_ids` restores it exactly.
    """
    lattice = WorkerResource(model_file, partial(PieceLattice, smoothing=smoothing))

    @arrow_udf("array<int>")
    def sample(texts: pa.Array, seeds: pa.Array) -> pa.Array:
        return lattice.get().sample(texts, seeds.to_numpy())

    # The model expects a leading space on every word, including the first.
    prefixed_text = when(text == "", text).otherwise(concat(lit(" "), text))
    return sample(prefixed_text.cast("binary"), xxhash64(key, lit(seed)))


def decode_piece_ids(ids: Column, model_file: str | Path) -> Column:
    """Decode piece ids to text, dropping control pieces and replacing invalid UTF-8 with U+FFFD."""
    piece_bytes = WorkerResource(
        model_file,
        lambda model: pa.array(_get_piece_bytes(_load_processor(model)), pa.binary()),
    )

    @arrow_udf("binary")
    def decode(pieces: pa.Array) -> pa.Array:
        decoded = pa.ListArray.from_arrays(
            pieces.offsets, piece_bytes.get().take(pieces.values), mask=pieces.is_null()
        )
        joined = pc.binary_join(decoded, b"")
        return pc.if_else(
            pc.starts_with(joined, " "),
            pc.binary_replace_slice(joined, 0, 1, b""),
            joined,
        )

    return make_valid_utf8(decode(ids).cast("string"))


def _load_processor(model: bytes) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=model)


def _get_piece_bytes(processor: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    def piece_to_bytes(piece: int) -> bytes:
        token = processor.id_to_piece(piece)
        if processor.is_byte(piece):
            return bytes([int(token.strip("<>"), 16)])
        return (
            b""
            if processor.is_control(piece) or processor.is_unknown(piece)
            else token.replace("▁", " ").encode()
        )

    return [piece_to_bytes(piece) for piece in range(len(processor))]


def _flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values, and their start offsets followed by the final end offset."""
    _, offsets_buffer, data = (values := values.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _splitmix64_uniform(counters: np.ndarray) -> np.ndarray:
    """Hash each counter to a uniform value in [0, 1) using the SplitMix64 constants."""
    mixed = counters.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return (mixed >> 11).view(np.int64) / 2.0**53


class PieceLattice:
    """An array-backed vocabulary for vectorised filtering and sampling across all words in a batch.

    The pieces ending at a position are the longest match and its suffixes, linked through `_shorter`.
    """

    def __init__(self, model: bytes, smoothing: float):
        processor = _load_processor(model)
        piece_bytes = _get_piece_bytes(processor)
        fallback_pieces = {
            text: piece
            for piece, text in enumerate(piece_bytes)
            if processor.is_byte(piece)
        }
        if len(fallback_pieces) < 256:
            raise ValueError("Lossless encoding needs a model with byte fallback")
        pieces = {
            text: piece
            for piece, text in enumerate(piece_bytes)
            if text and not processor.is_byte(piece)
        }

        self.length = np.array([len(text) for text in piece_bytes])
        self.log_weight = smoothing * self._log_probabilities(
            processor, list(pieces.values())
        )
        self._byte_piece = np.array(
            [fallback_pieces[bytes([byte])] for byte in range(256)]
        )
        self._shorter = np.full(len(piece_bytes), _NONE)
        self._inside_a_piece = np.zeros(256 * 256, bool)
        # Trie of reversed pieces. Edges are keyed by node * 256 + byte, and edge n leads to node n + 1.
        edges: dict[int, int] = {}
        piece_by_node = {}
        for text, piece in pieces.items():
            suffixes = (text[start:] for start in range(1, len(text)))
            self._shorter[piece] = next(
                (pieces[suffix] for suffix in suffixes if suffix in pieces), _NONE
            )
            self._inside_a_piece[
                [first * 256 + second for first, second in pairwise(text)]
            ] = True
            node = 0
            for byte in reversed(text):
                node = edges.setdefault(node * 256 + byte, len(edges) + 1)
            piece_by_node[node] = piece
        self._chains: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        self._edges = pd.Index(list(edges))
        self._piece_at = np.array(
            [piece_by_node.get(node, _NONE) for node in range(len(edges) + 1)]
        )

    @staticmethod
    def _log_probabilities(
        processor: sentencepiece.SentencePieceProcessor, pieces: list[int]
    ) -> np.ndarray:
        """Return piece log probabilities: unigram scores as is, or BPE scores (integer ranks) mapped by Zipf's law."""
        scores = np.array([processor.get_score(piece) for piece in pieces])
        if (scores == scores.round()).all():
            zipf_weights = 1 / np.arange(1, len(pieces) + 1)
            scores = np.log(zipf_weights / zipf_weights.sum())
        log_probs = np.full(len(processor), scores.min())
        log_probs[pieces] = scores
        return log_probs

    def sample(self, texts: pa.Array, seeds: np.ndarray) -> pa.ListArray:
        """Sample one segmentation for each binary text.

        The lattice splits into independent words wherever a pair of adjacent bytes occurs in no piece.
        Forward filtering runs once per distinct word, and each occurrence is sampled independently.
        """
        data, text_offsets = _flatten_bytes(texts)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._inside_a_piece[
            data[:-1].astype(np.uint16) * 256 + data[1:]
        ]
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(word_offsets) - 1, buffers
        ).dictionary_encode()

        longest, log_alpha, last_cells = self._filter_forward(
            *_flatten_bytes(words.dictionary)
        )
        rng_streams = np.repeat(
            seeds - text_offsets[:-1],
            np.diff(np.searchsorted(word_offsets, text_offsets)),
        )
        piece_by_end = np.full(len(data), _NONE, np.int32)
        cells = last_cells[words.indices.to_numpy()]
        positions = word_offsets[1:] - 1
        while cells.size >= _SMALL_BATCH_WORDS:
            piece_by_end[positions] = sampled = self._draw(
                cells, longest, log_alpha, _splitmix64_uniform(rng_streams + positions)
            )
            lengths = self.length[sampled]
            cells = cells - lengths
            positions = positions - lengths
            active = np.flatnonzero(longest[cells] != _NONE)
            cells = cells[active]
            positions = positions[active]
            rng_streams = rng_streams[active]
        for cell, position, rng_stream in zip(cells, positions, rng_streams):
            for distances, sampled in self._draw_alone(
                cell, position, rng_stream, longest, log_alpha
            ):
                piece_by_end[position - distances] = sampled

        ends = np.flatnonzero(piece_by_end != _NONE)
        offsets = np.searchsorted(ends, text_offsets).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, piece_by_end[ends], mask=texts.is_null()
        )

    def _longest_pieces(self, data: np.ndarray, word_offsets: np.ndarray) -> np.ndarray:
        """Return the longest piece ending at each byte within its word, defaulting to the byte fallback piece."""
        longest = self._byte_piece[data]
        ends = np.arange(len(data))
        max_lengths = ends + 1 - np.repeat(word_offsets[:-1], np.diff(word_offsets))
        nodes, depth = np.zeros_like(ends), 0
        while ends.size:
            nodes = self._edges.get_indexer(nodes * 256 + data[ends - depth]) + 1
            depth += 1
            matches = self._piece_at[nodes]
            longest[ends] = np.where(matches != _NONE, matches, longest[ends])
            active = np.flatnonzero((nodes > 0) & (max_lengths[ends] > depth))
            ends, nodes = ends[active], nodes[active]
        return longest

    def _filter_forward(
        self, data: np.ndarray, word_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run the forward pass over a lattice with one start cell per word and one cell per byte.

        Returns each cell's longest piece, the log total weight of all paths to each cell, and each word's last cell.
        """
        longest = np.insert(
            self._longest_pieces(data, word_offsets), word_offsets, _NONE
        )
        start_cells = word_offsets + np.arange(len(word_offsets))
        log_alpha = np.zeros(len(longest))
        frontier = start_cells[:-1] + 1
        while frontier.size >= _SMALL_BATCH_WORDS:
            cells, pieces = frontier, longest[frontier]
            log_alpha[cells] = self._log_paths(cells, pieces, log_alpha)
            while (
                active := np.flatnonzero((pieces := self._shorter[pieces]) != _NONE)
            ).size:
                cells, pieces = cells[active], pieces[active]
                log_alpha[cells] = np.logaddexp(
                    log_alpha[cells], self._log_paths(cells, pieces, log_alpha)
                )
            frontier = frontier[longest[frontier + 1] != _NONE] + 1
        for start, end in zip(
            frontier, start_cells[np.searchsorted(start_cells, frontier)]
        ):
            for cell, piece in enumerate(longest[start:end].tolist(), start):
                lengths, log_weights = self._chain(piece)
                log_alpha[cell] = np.logaddexp.reduce(
                    log_alpha[cell - lengths] + log_weights
                )
        return longest, log_alpha, start_cells[1:] - 1

    def _chain(self, piece: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the lengths and log weights of a piece and its suffix pieces, caching the result."""
        if piece not in self._chains:
            pieces = [piece]
            while (suffix := self._shorter[pieces[-1]]) != _NONE:
                pieces.append(suffix)
            self._chains[piece] = self.length[pieces], self.log_weight[pieces]
        return self._chains[piece]

    def _log_paths(
        self, cells: np.ndarray, pieces: np.ndarray, log_alpha: np.ndarray
    ) -> np.ndarray:
        """Return the log total weight of all paths to `cells` that end with `pieces`."""
        return log_alpha[cells - self.length[pieces]] + self.log_weight[pieces]

    def _draw(
        self,
        cells: np.ndarray,
        longest: np.ndarray,
        log_alpha: np.ndarray,
        uniforms: np.ndarray,
    ) -> np.ndarray:
        """Select the piece ending at each cell by inverse CDF sampling over its suffix chain, using `uniforms`."""
        sampled = longest[cells]
        rows, pieces = np.arange(len(cells)), sampled
        while rows.size:
            uniforms = uniforms - np.exp(
                self._log_paths(cells, pieces, log_alpha) - log_alpha[cells]
            )
            pieces = self._shorter[pieces]
            active = np.flatnonzero((uniforms >= 0) & (pieces != _NONE))
            rows = rows[active]
            cells = cells[active]
            pieces = pieces[active]
            uniforms = uniforms[active]
            sampled[rows] = pieces
        return sampled

    def _draw_alone(
        self,
        cell: int,
        position: int,
        rng_stream: np.int64,
        longest: np.ndarray,
        log_alpha: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Sample one word backwards from `cell`, yielding (distances from `cell` to piece ends, piece ids) per chunk.

        Each draw depends only on its position, so a whole chunk is sampled at once and off-path draws are discarded.
        """
        bytes_consumed = 0
        while longest[cell - bytes_consumed] != _NONE:
            distances = np.arange(bytes_consumed, min(bytes_consumed + _STRETCH, cell))
            distances = distances[
                np.logical_and.accumulate(longest[cell - distances] != _NONE)
            ]
            sampled = self._draw(
                cell - distances,
                longest,
                log_alpha,
                _splitmix64_uniform(rng_stream + (position - distances)),
            )
            lengths = self.length[sampled].tolist()
            path = []
            offset = 0
            while offset < len(lengths):
                path.append(offset)
                offset += lengths[offset]
            yield distances[path], sampled[path]
            bytes_consumed += offset
