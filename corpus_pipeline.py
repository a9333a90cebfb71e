"""Five-stage pipeline that converts raw documents into packed training sequences.

    spark-submit corpus_pipeline.py FOLDER_WITH_DOCUMENTS OUTPUT_FOLDER

Each stage consumes the output of the previous one. The first four preserve the input columns,
and empty input produces empty output. See each operator for how it handles edge cases.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from hazemark.llm.corpus import read_table, tokenizer_file
from hazemark.llm.exact_dedup import drop_exact_duplicates
from hazemark.llm.language_id import drop_unidentified, fit_language_model
from hazemark.llm.packing import pack_pieces
from hazemark.llm.queries import BYTE_BPE, is_held_out
from hazemark.llm.secret_scan import redact_secrets
from hazemark.llm.simhash import drop_near_duplicates
from hazemark.llm.tokens import tokenize_and_chunk
from hazemark.session import build_session, configure, new_scratch_path, scratch_scope


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on the corpus labels and drop documents with no letters or no matching language."""
    configure(spark)
    return drop_unidentified(docs, fit_language_model(docs.filter(~is_held_out())))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ at most in whitespace, keeping the smallest id. Null is treated as empty."""
    configure(spark)
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (SimHash Hamming distance <= 4), keeping the smallest id per connected component."""
    configure(spark)
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder. No rows are dropped, and text without credentials is unchanged."""
    configure(spark)
    return redact_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids, their checksum, and its position in a packed sequence."""
    configure(spark)
    chunks = tokenize_and_chunk(docs, tokenizer_file(BYTE_BPE))
    return pack_pieces(chunks).select(
        "doc_id",
        "piece",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "sequence_id",
        "offset",
        "ids",
    )


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_copies),
    ("simhash_dedup", drop_near_copies),
    ("secret_scan", remove_secrets),
    ("sequence_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`.

    Each stage's output is materialized to shared storage for the next stage, then its scratch files are deleted.
    """
    docs = read_table(spark, sf_dir)
    for name, stage in PIPELINE_STAGES:
        output_path = new_scratch_path(spark, name)
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(output_path)
        docs = spark.read.parquet(output_path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument("folder", help="holds documents.parquet")
    parser.add_argument("output", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session(), arguments.folder).write.parquet(arguments.output)
