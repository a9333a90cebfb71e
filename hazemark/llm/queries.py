"""Report queries that run the corpus operators on a directory's `documents` table, one row per document or chunk."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    count,
    crc32,
    explode,
    lower,
    lpad,
    sha2,
    size,
)

from hazemark.llm.arrays import format_spans
from hazemark.llm.corpus import read_table, tokenizer_file
from hazemark.llm.exact_dedup import find_duplicate_groups, normalised_text
from hazemark.llm.language_id import fit_language_model, identify_languages
from hazemark.llm.license_scan import scan_licenses
from hazemark.llm.packing import pack_pieces
from hazemark.llm.piece_sampling import decode_piece_ids, sample_piece_ids
from hazemark.llm.pii import detect_pii, fit_span_model
from hazemark.llm.pii_candidates import FORMAT_VERIFIED_KINDS
from hazemark.llm.pii_examples import generate_synthetic_examples
from hazemark.llm.secret_scan import FORMAT_KINDS, scan_secrets
from hazemark.llm.simhash import find_near_duplicate_groups
from hazemark.llm.spot_signatures import match_documents
from hazemark.llm.tokens import tokenize_and_chunk
from hazemark.operators.joins import join_lookup

BYTE_BPE = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def is_held_out() -> Column:
    """Return whether a document is in the 25% holdout set, excluded from language ID training to measure accuracy."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def _build_span_report(
    findings_df: DataFrame,
    spans_col: str,
    verified_spans: Column,
    kinds: tuple[str, ...],
    *extra_cols: Column,
) -> DataFrame:
    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(verified_spans, lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    digest = sha2(format_spans(verified_spans), 256).alias("base_sha256")
    return findings_df.select(
        "doc_id",
        *map(count_spans, kinds),
        digest,
        format_spans(col(spans_col)).alias("spans"),
        *extra_cols,
    )


def secret_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report secrets per document: counts and a digest of fixed-format matches, all spans, and the max guess cost."""
    fixed_format_secrets = F.filter(
        "secrets", lambda secret: secret.kind.isin(*FORMAT_KINDS)
    )
    max_guess_bits = array_max("secrets.guess_bits").alias("max_guess_bits")
    return _build_span_report(
        scan_secrets(read_table(spark, sf_dir)),
        "secrets",
        fixed_format_secrets,
        FORMAT_KINDS,
        max_guess_bits,
    )


def exact_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's exact-duplicate group, with a digest of its normalised text for auditing."""
    docs_df = read_table(spark, sf_dir).withColumn(
        "text_sha256", sha2(normalised_text(), 256)
    )
    return find_duplicate_groups(docs_df, carry=["text_sha256"])


def spot_signature_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's spot-signature equivalence class and how many other classes have similarity >= 0.8."""
    members_df, links_df = match_documents(read_table(spark, sf_dir))
    class_stats_df = (
        links_df.selectExpr(
            "explode(array(class_id, other_class_id)) as class_id", "similarity"
        )
        .groupBy("class_id")
        .agg(count("*").alias("links"), F.max("similarity").alias("best_similarity"))
    )
    joined_df = join_lookup(
        members_df, class_stats_df, ["class_id"], ["doc_id"], "left"
    )
    return joined_df.selectExpr(
        "doc_id", "class_id", "coalesce(links, 0) as links", "best_similarity"
    )


def sampled_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's sampled piece ids and whether they decode back to the original text."""
    model_file = tokenizer_file(PIECE_MODEL)
    # Explode a single-element array so Spark does not re-evaluate the sampling expression for the decoder.
    ids = explode(array(sample_piece_ids(col("text"), col("doc_id"), model_file)))
    encoded_df = read_table(spark, sf_dir).select(
        "doc_id", sha2("text", 256).alias("text_sha256"), ids.alias("ids")
    )
    decoded_df = encoded_df.withColumn(
        "decoded_sha256", sha2(decode_piece_ids(col("ids"), model_file), 256)
    )
    return decoded_df.selectExpr(
        "doc_id",
        "ids",
        "bigint(array_size(ids)) as n_pieces",
        "decoded_sha256",
        "decoded_sha256 <=> text_sha256 as lossless",
    )


def language_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the documents outside the holdout set."""
    docs_df = read_table(spark, sf_dir)
    predictions_df = identify_languages(
        docs_df, fit_language_model(docs_df.filter(~is_held_out()))
    )
    return predictions_df.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "rejected"
    )


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report where each document mentions the most common licences, along with every licence it declares."""
    scanned_df = scan_licenses(read_table(spark, sf_dir))
    return scanned_df.withColumn(
        "core", F.filter("mentions", lambda mention: mention.kind == "core")
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(core)) as n_base",
        "array_min(core.first_word) as first_word",
        "array_max(core.first_word) as last_word",
        "array_join(array_sort(array_distinct(core.label)), ',') as base_labels",
        "array_join(labels, ',') as labels",
        "score",
        "expression",
        "terms",
    )


def pii_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report PII per document: counts and a digest of format-verified matches, plus all detected spans."""
    docs_df = read_table(spark, sf_dir)
    findings_df = detect_pii(
        docs_df, fit_span_model(generate_synthetic_examples(spark))
    )
    return _build_span_report(
        findings_df,
        "spans",
        F.filter("spans", lambda span: span.certain),
        FORMAT_VERIFIED_KINDS,
    )


def sequence_packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each chunk's position in the packed 2,048-token sequences, with a checksum instead of its token ids."""
    chunks_df = tokenize_and_chunk(read_table(spark, sf_dir), tokenizer_file(BYTE_BPE))
    return pack_pieces(chunks_df.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def simhash_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    groups_df = find_near_duplicate_groups(read_table(spark, sf_dir))
    return groups_df.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )
