"""Shared helpers for corpus operators: reading tables, applying Python UDFs, and filtering documents.

A corpus is a DataFrame with a bigint `doc_id` and a string `text`. Operators that annotate documents
return only `doc_id` and their own output columns, and operators that filter or rewrite documents
preserve the input columns. Additional columns can therefore have any name without colliding.
"""

import os
from collections.abc import Callable
from pathlib import Path
from typing import Generic, TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bool_or,
    coalesce,
    col,
    inline,
    length,
    lit,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from hazemark.session import configure

Built = TypeVar("Built")


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return configure(spark).read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by the empty string."""
    return coalesce(col("text"), lit(""))


def tokenizer_file(name: str) -> Path:
    """Return the path of a vocabulary file under `TOKENIZER_DIR`."""
    return Path(os.environ["TOKENIZER_DIR"]) / name


def apply_arrow_udf(func: Callable, column: Column, return_type: str) -> Column:
    """Apply `func` to each value of `column` through an Arrow UDF. `return_type` is a DDL type string."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    @arrow_udf(spark_type)
    def apply(values: pa.Array) -> pa.Array:
        return pa.array([func(value.as_py()) for value in values], arrow_type)

    return apply(column)


class WorkerResource(Generic[Built]):
    """An object built lazily, once per Python worker, from a broadcast file that only has to exist on the driver."""

    def __init__(self, path: str | Path, build: Callable[[bytes], Built]):
        self._shared = SparkSession.active().sparkContext.broadcast(
            {"file": Path(path).read_bytes()}
        )
        self._build = build

    def get(self) -> Built:
        cache = self._shared.value
        if "built" not in cache:
            cache["built"] = self._build(cache["file"])
        return cache["built"]


def filter_by_ids(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Return the `docs` whose id is (`left_semi`) or is not (`left_anti`) in `ids`.

    The ids grow with the corpus, so they are never broadcast. Per partition they are much smaller
    than the texts, though, so a shuffle hash join is used to avoid sorting the texts.
    """
    return docs.join(ids.select("doc_id").hint("shuffle_hash"), "doc_id", how).select(
        docs["*"]
    )


def keep_representatives(docs: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Remove the documents that appear in `keep_flags` (`doc_id`, `kept`) but are never marked `kept`.

    Rows are deduplicated on id and text. Rows with a null id match no flag and are retained.
    """
    dropped_ids = (
        keep_flags.groupBy("doc_id")
        .agg(bool_or("kept").alias("kept"))
        .where("not kept")
    )
    retained_docs = filter_by_ids(docs, dropped_ids, "left_anti")
    ids_are_unique = (
        docs.select("doc_id").groupBy("doc_id").count().where("count > 1").isEmpty()
    )
    return (
        retained_docs
        if ids_are_unique
        else retained_docs.dropDuplicates(["doc_id", "text"])
    )


def replace_text(df: DataFrame, new_text: Column) -> DataFrame:
    """Unpack the `given` struct with its text replaced, updating `n_chars` (if present) where the text changed."""
    original = col("given")
    doc_schema = df.schema["given"].dataType
    updated = original.withField("text", col("text"))
    if "n_chars" in doc_schema.names:
        updated = updated.withField(
            "n_chars", length("text").cast(doc_schema["n_chars"].dataType)
        )
    row = when(original.text.eqNullSafe(col("text")), original).otherwise(updated)
    return df.select(original, new_text.alias("text")).select(inline(array(row)))
