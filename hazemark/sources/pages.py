"""Parse raw JSON pages from the landing zone into records, entirely in the JVM.

A fetch is the set of pages that share a requested id and `fetched_at`. It fails if any page has an
error or a body that is not a single JSON object, in which case all of its records are discarded.
"""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat,
    count,
    expr,
    from_json,
    isnotnull,
    isnull,
    lit,
    max_by,
    regexp_replace,
    struct,
    when,
    zip_with,
)

from hazemark.defaults import PAGE_SIZE
from hazemark.operators.joins import drop_matching

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}

# The field name is random so that a response body cannot spoof it.
_ENVELOPE = f"envelope_{uuid.uuid4().hex}"

_STRING_CONTENT_PATTERN = r'(?:[^"\\]++|\\.)*+'
# Captures the text before a number that is near or over the parser's length limit, then the number itself.
_UP_TO_LONG_NUMBER_PATTERN = (
    rf'\G((?:"{_STRING_CONTENT_PATTERN}"|[^"0-9-]++|[0-9.eE+-]{{1,900}}+(?![0-9.eE+-]))*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)"
)
# Matches any JSON string, capturing its content only if it is a field name.
_STRING_PATTERN = (
    rf'"(?:({_STRING_CONTENT_PATTERN})"(?=\s*+:)|{_STRING_CONTENT_PATTERN}")'
)


def get_fetch_key(pages: DataFrame) -> list[str]:
    """Return the columns that identify a fetch. They precede `page` in every page table."""
    return pages.columns[: pages.columns.index("page")]


def decode_pages(pages: DataFrame, record_schema: str) -> DataFrame:
    """Convert `body` and `error` into a `failed` flag and an array of `records` with the given schema."""

    # Spark's parser stops after the first object and ignores trailing content. Wrap the body in an envelope
    # with a sentinel, which is the second element only if the body is exactly one well-formed value.
    def parse_with_envelope(body_column: str, results_schema: str) -> Column:
        envelope = concat(
            lit(f'{{"{_ENVELOPE}":['), body_column, lit(f',{{"{_ENVELOPE}":true}}]}}')
        )
        envelope_schema = f"{_ENVELOPE} array<struct<results: {results_schema}, {_ENVELOPE}: boolean>>, misfit string"
        return from_json(envelope, envelope_schema, _STRICT_JSON_OPTIONS)

    def is_single_object(parsed_column: str) -> Column:
        values = f"{parsed_column}.{_ENVELOPE}"
        return expr(
            f"{parsed_column}.misfit is null and get({values}, 0) is not null and get({values}, 1).{_ENVELOPE}"
        )

    def extract_raw_records(body: Column) -> Column:
        return from_json(body, "results array<string>", _STRICT_JSON_OPTIONS)["results"]

    # A single schema mismatch or oversized number makes the parser drop the whole array. Reparse only
    # the affected pages, record by record, with oversized numbers quoted.
    repaired_body = when(
        isnotnull("_typed.misfit"),
        regexp_replace("body", _UP_TO_LONG_NUMBER_PATTERN, '$1"$2"'),
    )
    parsed_pages = (
        pages.withColumn(
            "_typed", parse_with_envelope("body", f"array<{record_schema}>")
        )
        .withColumn("_mended", repaired_body)
        .withColumn("_loose", parse_with_envelope("_mended", "string"))
    )
    # Once extracted as text, a string containing JSON looks like an object. Blanking string values tells them apart.
    fallback_records = zip_with(
        extract_raw_records(col("_mended")),
        extract_raw_records(regexp_replace("_mended", _STRING_PATTERN, '"$1"')),
        lambda raw, masked: when(
            masked.startswith("{"), from_json(raw, record_schema, _STRICT_JSON_OPTIONS)
        ),
    )
    is_valid = isnull("error") & (
        is_single_object("_typed") | is_single_object("_loose")
    )
    records = when(
        isnull("_loose"), expr(f"get(_typed.{_ENVELOPE}, 0).results")
    ).otherwise(fallback_records)
    return parsed_pages.select(
        *get_fetch_key(pages),
        "page",
        (~is_valid.eqNullSafe(True)).alias("failed"),
        records.alias("records"),
    )


def explode_page_records(decoded_pages: DataFrame) -> DataFrame:
    """Return one row per `record`, with its `record_index` in the page. An empty page yields one row with both null.

    Duplicate pages produce duplicate records. Callers that already deduplicate by key remove them
    at no extra cost.
    """
    return decoded_pages.selectExpr(
        *get_fetch_key(decoded_pages),
        "page",
        "failed",
        "posexplode_outer(records) as (record_index, record)",
    )


def filter_successful_fetch_records(records: DataFrame) -> DataFrame:
    """Drop failed fetches and empty-page placeholder rows from the output of `explode_page_records`.

    Materialize `records` first: it is read more than once, and parsing is the most expensive step of a load.
    """
    fetch_key = get_fetch_key(records)
    failed_fetches = records.filter("failed").select(fetch_key).distinct()
    data_records = records.filter("record_index is not null").drop("failed")
    return drop_matching(
        data_records, failed_fetches, fetch_key, ["page", "record_index"]
    )


def summarise_fetches(decoded_pages: DataFrame) -> DataFrame:
    """Return one row per fetch with `failed`, `page_count`, `record_count` and `unfinished` (its last page is full)."""
    fetch_key = get_fetch_key(decoded_pages)
    page_sizes = decoded_pages.selectExpr(
        *fetch_key, "page", "failed", "coalesce(array_size(records), 0) as size"
    ).distinct()
    return page_sizes.groupBy(*fetch_key).agg(
        bool_or("failed").alias("failed"),
        count("*").alias("page_count"),
        F.sum("size").alias("record_count"),
        (max_by("size", "page") == PAGE_SIZE).alias("unfinished"),
    )


def latest_fetches(decoded_pages: DataFrame, id_column: str) -> DataFrame:
    """Return the `fetched_at` and `failed` flag of the latest fetch for each value of `id_column`."""
    # Taking the max of a struct makes Spark sort all rows, so pre-aggregate to one row per fetch.
    fetches = decoded_pages.groupBy(id_column, "fetched_at").agg(
        bool_or("failed").alias("failed")
    )
    latest_df = fetches.groupBy(id_column).agg(
        F.max(struct("fetched_at", "failed")).alias("latest")
    )
    return latest_df.select(id_column, "latest.*")
