"""Near-duplicate detection with SimHash fingerprints and covering locality-sensitive hashing (LSH).

A covering family (Pagh, "Locality-sensitive hashing without false negatives", 2016) guarantees that, for
any pair within the Hamming radius, some mask clears all differing bits. Every such pair therefore shares
a bucket, and the connected components are identical to those of an all-pairs comparison.
"""

from collections.abc import Iterator
from functools import partial
from itertools import count, cycle, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, explode, expr, lit, xxhash64

from hazemark.llm.corpus import keep_representatives, apply_arrow_udf, text_or_empty
from hazemark.operators.components import (
    MAX_EDGES_PER_BATCH,
    connected_components,
    find_local_components,
)
from hazemark.operators.joins import join_lookup
from hazemark.session import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HOT_BUCKET_THRESHOLD = 16_384

_HASH_SEED = 42

# Bucket sizes are estimated from a sample in which a bucket at the threshold has about this many members.
# A wrong estimate only affects run time, since both search strategies find every edge.
_SAMPLES_PER_HOT_BUCKET = 64


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a signed 64-bit SimHash fingerprint by bitwise majority vote over the word shingle hashes."""
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def build_covering_masks(radius: int, agreed: int = 0) -> list[int]:
    """Build signed 64-bit masks that all include the `agreed` bits, with any `radius` other bits cleared by some mask.

    Each free bit is assigned a non-zero binary vector of length radius + 1, and a mask clears the bits whose
    vector is orthogonal to its own. No `radius` vectors span that space, so some mask's is orthogonal to all of them.
    """
    vectors = range(1, 2 ** (radius + 1))
    free_bits = [bit for bit in range(64) if not agreed >> bit & 1]
    masks = {
        agreed
        | sum(
            1 << bit
            for bit, vector in zip(free_bits, cycle(vectors))
            if (vector & mask_vector).bit_count() % 2
        )
        for mask_vector in vectors
    }
    return sorted((mask + 2**63) % 2**64 - 2**63 for mask in masks)


def find_near_duplicate_groups(
    docs_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return `doc_id`, a bigint `fingerprint` and the `component_id` from `cluster_fingerprints` for each input row.

    Only ASCII letters are lowercased, and words are split on ASCII whitespace. Text shorter than the shingle
    size forms a single shingle. Null or blank text has fingerprint zero and is clustered like any other.
    """
    fingerprint = apply_arrow_udf(
        partial(simhash, shingle_words=shingle_words),
        text_or_empty().cast("binary"),
        "bigint",
    )
    return cluster_fingerprints(
        docs_df.select("doc_id", fingerprint.alias("fingerprint")), max_distance
    )


def drop_near_duplicates(
    docs_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the smallest id in each component, plus rows with a null id. Rows are not modified."""
    groups_df = find_near_duplicate_groups(docs_df, shingle_words, max_distance)
    return keep_representatives(
        docs_df, groups_df.selectExpr("doc_id", "doc_id = component_id as kept")
    )


def cluster_fingerprints(
    fingerprints_df: DataFrame,
    max_distance: int = MAX_DISTANCE,
    hot_bucket_threshold: int = HOT_BUCKET_THRESHOLD,
) -> DataFrame:
    """Add `component_id`, the smallest `doc_id` in each row's connected component.

    Edges connect fingerprints within Hamming distance `max_distance`. Fingerprints are deduplicated before
    the search. Rows with a null id are clustered like any other, and `component_id` is null only when
    every id in the component is null.
    """
    fingerprints_df = materialize(
        fingerprints_df.select("doc_id", "fingerprint"), "fingerprints"
    )
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")),
        "classes",
    )
    edges_df = (
        _assign_buckets(
            distinct_df.select("fingerprint"), max_distance, hot_bucket_threshold
        )
        .repartition("mask", expr("fingerprint & mask"))
        .sortWithinPartitions("mask", expr("fingerprint & mask"))
        .mapInArrow(
            partial(_link_buckets, max_distance=max_distance), "a bigint, b bigint"
        )
    )
    components_df = connected_components(edges_df).withColumnRenamed(
        "node", "fingerprint"
    )
    labelled_df = distinct_df.join(components_df.hint("merge"), "fingerprint", "left")
    labelled_df = materialize(
        labelled_df.withColumn("component", coalesce("component", "fingerprint")),
        "labelled",
    )
    component_ids_df = labelled_df.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    lookup_df = join_lookup(
        labelled_df, component_ids_df, ["component"], ["fingerprint"]
    ).select("fingerprint", "component_id")
    return join_lookup(fingerprints_df, lookup_df, ["fingerprint"], ["doc_id"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def _assign_buckets(
    distinct_df: DataFrame, radius: int, hot_bucket_threshold: int
) -> DataFrame:
    """Pair each `fingerprint` with the `mask` of every LSH table it is assigned to.

    Members of a hot bucket share half of their bits, so a second covering family splits the bucket on the
    other half. This leaves about 16 free bits, which bounds the number of distinct fingerprints per bucket.
    """
    masks = build_covering_masks(radius)

    def explode_bucket_keys(df: DataFrame) -> DataFrame:
        exploded_masks = explode(lit(masks).cast("array<bigint>"))
        return df.withColumn("mask", exploded_masks).withColumn(
            "key", expr("fingerprint & mask")
        )

    downsample_factor = max(1, hot_bucket_threshold // _SAMPLES_PER_HOT_BUCKET)
    sample_counts_df = (
        explode_bucket_keys(
            distinct_df.filter(xxhash64("fingerprint") % downsample_factor == 0)
        )
        .groupBy("mask", "key")
        .count()
    )
    hot_buckets_df = sample_counts_df.filter(
        col("count") * downsample_factor > hot_bucket_threshold
    )
    if hot_buckets_df.isEmpty():
        return explode_bucket_keys(distinct_df).drop("key")
    refined_masks_df = distinct_df.sparkSession.createDataFrame(
        [(mask, build_covering_masks(radius, agreed=mask)) for mask in masks],
        "mask bigint, finer array<bigint>",
    )
    hot_buckets_df = hot_buckets_df.join(broadcast(refined_masks_df), "mask")
    bucketed_df = join_lookup(
        explode_bucket_keys(distinct_df),
        hot_buckets_df,
        ["mask", "key"],
        ["fingerprint"],
        "left",
    )
    return bucketed_df.selectExpr(
        "fingerprint", "explode(coalesce(finer, array(mask))) as mask"
    )


def _align_batches_to_buckets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Realign sorted batches to bucket boundaries, yielding fingerprints and how many rows follow each in its bucket."""
    buffer = np.empty((2, 0), np.int64)
    for batch in batches:
        fingerprints, masks = buffer = np.hstack(
            [buffer, [batch["fingerprint"].to_numpy(), batch["mask"].to_numpy()]]
        )
        bucket_ends = np.flatnonzero(np.diff(masks) | np.diff(fingerprints & masks)) + 1
        if bucket_ends.size:
            yield fingerprints[: bucket_ends[-1]], np.repeat(
                bucket_ends, np.diff(bucket_ends, prepend=0)
            ) - 1 - np.arange(bucket_ends[-1])
            buffer = buffer[:, bucket_ends[-1] :]
    yield buffer[0], np.arange(buffer.shape[1])[::-1]


def _link_buckets(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare all pairs in each bucket and yield at most one edge per member, enough to connect the near duplicates."""
    for fingerprints, remaining_in_bucket in _align_batches_to_buckets(batches):
        edges = [np.empty((0, 2), np.int64)]
        pending_count = 0
        left_indices = np.arange(len(fingerprints))
        for offset in count(1):
            left_indices = left_indices[remaining_in_bucket[left_indices] >= offset]
            if not left_indices.size:
                break
            differing_bits = (
                fingerprints[left_indices] ^ fingerprints[left_indices + offset]
            ).view(np.uint64)
            match_indices = left_indices[
                np.bitwise_count(differing_bits) <= max_distance
            ]
            edges.append(
                np.column_stack(
                    [fingerprints[match_indices], fingerprints[match_indices + offset]]
                )
            )
            pending_count += match_indices.size
            if pending_count > MAX_EDGES_PER_BATCH:
                edges = [find_local_components(np.concatenate(edges))]
                pending_count = 0
        nodes, roots = find_local_components(np.concatenate(edges)).T
        yield pa.record_batch({"a": nodes[nodes != roots], "b": roots[nodes != roots]})
