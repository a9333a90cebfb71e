"""Tokenize documents and split them into chunks that fit a training sequence."""

import json
import re
from collections.abc import Callable
from pathlib import Path

import numpy as np
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import posexplode
from tokenizers import Tokenizer

from hazemark.llm.corpus import WorkerResource, apply_arrow_udf, text_or_empty

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0

# The regex that a byte-level pre-tokenizer uses to split text into words.
_PRETOKENIZER_PATTERN = (
    r"'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Bytes that map to themselves in a byte-level vocabulary. The rest map to code points starting at U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

# The tiktoken fast path requires a word ending in every window of this many characters.
_WORD_WINDOW = 1024
_WORD_END = re.compile(r"\S\s")


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_file: str | Path,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_OF_DOCUMENT,
) -> DataFrame:
    """Return one row per chunk of each input row: `doc_id`, `piece` (zero-based), `start`, `length` and `ids`.

    `end_id` is appended to each document's token ids, so null or empty text yields one token. Only
    documents longer than `capacity` are split; the first chunk holds the remainder and the rest are full.
    `ids` is binary, four little-endian bytes per id. Null and duplicate document ids are preserved.
    """
    encoder = WorkerResource(tokenizer_file, build_encoder)

    def chunk_text(text: str) -> list[tuple[int, int, bytes]]:
        ids = np.append(encoder.get()(text), end_id).astype("<u4")
        end_offsets = range(len(ids) % capacity or capacity, len(ids) + 1, capacity)
        return [
            (start := max(end - capacity, 0), end - start, ids[start:end].tobytes())
            for end in end_offsets
        ]

    chunks = apply_arrow_udf(
        chunk_text,
        text_or_empty(),
        "array<struct<start: bigint, length: bigint, ids: binary>>",
    )
    return docs.select("doc_id", posexplode(chunks).alias("piece", "cut")).select(
        "doc_id", "piece", "cut.*"
    )


def build_encoder(definition: bytes) -> Callable[[str], np.ndarray]:
    """Build a function that encodes text to ids using a `tokenizers` JSON file, without adding special tokens.

    For a plain byte-level BPE, `tiktoken` gives the same ids five times as fast. It is skipped for texts that
    contain a special token, and for very long words or whitespace runs, on which it is slow or fails.
    """
    tokenizer = Tokenizer.from_buffer(definition)
    config = json.loads(definition)
    special_tokens = [token["content"] for token in config["added_tokens"]]
    fast_encoder = _as_tiktoken(config)

    def encode(text: str) -> np.ndarray:
        window_starts = range(0, len(text) - _WORD_WINDOW, _WORD_WINDOW)
        has_word_breaks = all(
            _WORD_END.search(text, start, start + _WORD_WINDOW)
            for start in window_starts
        )
        if (
            fast_encoder
            and has_word_breaks
            and not any(token in text for token in special_tokens)
        ):
            return fast_encoder.encode_to_numpy(text, disallowed_special=())
        return np.array(tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)

    return encode


def _as_tiktoken(config: dict) -> tiktoken.Encoding | None:
    """Convert a plain byte-level BPE with ids in merge order to `tiktoken`. Return None for any other tokenizer."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config[step] for step in ("normalizer", "truncation", "padding")
    ]
    unsupported_options += [
        model.get(option)
        for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]
    is_plain_byte_level = (
        pre_tokenizer.items()
        >= {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}.items()
    )
    if model["type"] != "BPE" or not is_plain_byte_level or any(unsupported_options):
        return None
    merged_ids = [
        model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]
    ]
    if merged_ids != list(range(256, 256 + len(merged_ids))):
        return None
    non_printable_bytes = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
    codepoint_to_byte = {0x100 + i: byte for i, byte in enumerate(non_printable_bytes)}
    ranks = {
        token.translate(codepoint_to_byte).encode("latin-1"): rank
        for token, rank in model["vocab"].items()
        if rank < 256 + len(merged_ids)
    }
    return tiktoken.Encoding(
        "byte-level",
        pat_str=_PRETOKENIZER_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )
