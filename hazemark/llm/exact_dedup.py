"""Exact deduplication by most-significant-digit radix partitioning.

A text's key is its length followed by its bytes. Documents are partitioned by successive chunks (radix
digits) of that key until a group has one document left or its key is exhausted. Equality is checked
on the bytes themselves, so there is no risk of hash collisions.
"""

from collections.abc import Iterator, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    isnull,
    min_by,
    monotonically_increasing_id,
    regexp_replace,
    struct,
    substring,
)

from hazemark.llm.corpus import keep_representatives, filter_by_ids, text_or_empty
from hazemark.operators.joins import salted_join
from hazemark.session import materialize

# The first chunk is small, because it is taken from every document and distinguishes most of them. Texts
# that share it are mostly duplicates, so later chunks grow quickly, up to a cap on the grouping key size.
INITIAL_CHUNK_BYTES = 64
_CHUNK_GROWTH_FACTOR = 64
_MAX_CHUNK_BYTES = 1 << 20

# Large groups are salted so that each task receives about this many bytes of chunk data.
_CHUNK_BYTES_PER_TASK = 32 << 20

_BUCKET_KEYS = ["group", "digit"]


def normalised_text() -> Column:
    """Collapse each run of ASCII whitespace to one space. The pattern skips single spaces, which need no change."""
    return regexp_replace(
        text_or_empty(), r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]++|(?<!\x20))", " "
    )


def find_duplicate_groups(
    docs: DataFrame,
    carry: Sequence[str] = (),
    first_digit_bytes: int = INITIAL_CHUNK_BYTES,
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and the small pass-through columns in `carry` per input row.

    Texts are duplicates if they are identical after normalisation; null is treated as empty. `keep_id` is
    the smallest id in the group, and exactly one row per group is marked `kept`, even if rows are repeated.
    A row with a null id cannot be referenced as a duplicate or an original, so it forms its own group.
    """

    def build_radix_keys(df: DataFrame) -> DataFrame:
        keys = df.select(
            struct("doc_id", *carry).alias("given"),
            normalised_text().cast("binary").alias("rest"),
        )
        return keys.selectExpr(
            "given.doc_id", "given", "rest", "bigint(length(rest)) as group"
        )

    # The first level shuffles only prefixes. Full texts are re-read for documents that share a prefix.
    prefixes = materialize(
        _split_next_chunk(build_radix_keys(docs), first_digit_bytes).drop("rest"),
        "first-digits",
    )
    shared_buckets = prefixes.groupBy(*_BUCKET_KEYS).count().filter("count > 1")
    candidate_ids = _join_buckets(
        prefixes, shared_buckets, "doc_id", first_digit_bytes
    ).select("doc_id")
    candidate_ids = materialize(candidate_ids, "alike")
    singletons = filter_by_ids(prefixes, candidate_ids, "left_anti").selectExpr(
        "given", "doc_id as keep_id", "1L as group_size", "true as kept"
    )

    unresolved = build_radix_keys(
        filter_by_ids(docs.select("doc_id", "text", *carry), candidate_ids, "left_semi")
    )
    unresolved = materialize(
        unresolved.withColumn("row", monotonically_increasing_id()), "undecided"
    )
    resolved = reduce(
        DataFrame.unionByName, _refine_groups(unresolved, first_digit_bytes), singletons
    )
    passthrough_columns = [col("given")[name].alias(name) for name in carry]
    return resolved.select(
        "given.doc_id", "keep_id", "group_size", "kept", *passthrough_columns
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Keep the document with the smallest id in each group from `find_duplicate_groups`, unchanged."""
    return keep_representatives(docs, find_duplicate_groups(docs))


def _split_next_chunk(df: DataFrame, chunk_bytes: int) -> DataFrame:
    return df.withColumns(
        {
            "digit": substring("rest", 1, chunk_bytes),
            "rest": expr(f"substring(rest, {chunk_bytes + 1})"),
        }
    )


def _join_buckets(
    df: DataFrame, buckets: DataFrame, salt_column: str, chunk_bytes: int
) -> DataFrame:
    return salted_join(
        df,
        buckets,
        _BUCKET_KEYS,
        [salt_column],
        rows_per_salt=_CHUNK_BYTES_PER_TASK // chunk_bytes,
    )


def _refine_groups(unresolved: DataFrame, chunk_bytes: int) -> Iterator[DataFrame]:
    """Yield the rows resolved at each radix level. A group is identified by the `row` id of its representative."""
    while True:
        chunk_bytes = min(chunk_bytes * _CHUNK_GROWTH_FACTOR, _MAX_CHUNK_BYTES)
        chunked = _split_next_chunk(unresolved, chunk_bytes)
        buckets = chunked.groupBy(*_BUCKET_KEYS).agg(
            min_by("row", "doc_id").alias("keeper"),
            F.min("doc_id").alias("keep_id"),
            count("*").alias("group_size"),
        )
        refined = _join_buckets(chunked, buckets, "row", chunk_bytes).selectExpr(
            "doc_id",
            "given",
            "row",
            "keeper as group",
            "keep_id",
            "group_size",
            "if(group_size > 1 and length(rest) > 0, rest, null) as rest",
        )
        refined = materialize(
            refined.withColumn("decided", isnull("rest")), "radix-level"
        )
        yield refined.filter("decided").selectExpr(
            "given", "keep_id", "group_size", "row = group as kept"
        )
        unresolved = refined.filter("not decided").select(
            "doc_id", "given", "row", "group", "rest"
        )
        if unresolved.isEmpty():
            return
