"""Nearest-centroid language identification with several centroids per language.

Each text is represented as an L2-normalised TF-IDF vector of hashed letter n-grams. Each language is
clustered into a few centroids, so that prose, lists and snippets can be modelled separately. A text is
rejected if it is much further from its nearest centroid than training texts of similar length are.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    count,
    desc,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    sqrt,
    xxhash64,
)

from hazemark.llm.corpus import apply_arrow_udf, text_or_empty
from hazemark.session import materialize

UNDETERMINED = "und"

_FEATURE_BITS = 15
_NUM_FEATURES = 1 << _FEATURE_BITS
_MAX_NGRAM_LENGTH = 3
# The odd number nearest to 2^32 divided by the golden ratio, for multiplicative hashing.
_HASH_FACTOR = np.uint32(0x9E3779B9)

# Lower bound on the add-one smoothing term for document frequencies, so an unseen word cannot dominate its text.
_MIN_FREQUENCY = 0.001

_KMEANS_ITERATIONS = 12
# Smaller clusters are more likely to be outliers than a variety of the language.
_MIN_CLUSTER_FRACTION = 0.05

# A text is rejected only if its similarity is both below this fraction of the mean and this many
# standard deviations below the mean.
_REJECTED_SHARE, _REJECTED_DEVIATIONS = 0.5, 4.0


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return hashed n-gram indices and counts, empty if the text has no letters. Non-letters are word boundaries."""
    characters = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<U1")
    is_letter = np.char.isalpha(characters)
    if not is_letter.any():
        return np.empty(0, np.uint32), np.empty(0, np.int64)
    symbols = (characters.view("<u4") * is_letter + 1)[
        is_letter | np.append(True, is_letter[:-1])
    ]
    hashes = [symbols * _HASH_FACTOR]
    for offset in range(1, _MAX_NGRAM_LENGTH):
        prefix_hashes = hashes[-1][:-1]
        hashes.append(
            (prefix_hashes ^ (prefix_hashes >> 15) ^ symbols[offset:]) * _HASH_FACTOR
        )
    return np.unique(np.concatenate(hashes) >> (32 - _FEATURE_BITS), return_counts=True)


def _normalised_tfidf(
    features: np.ndarray, counts: np.ndarray, idf: np.ndarray
) -> np.ndarray:
    weights = (1 + np.log(counts, dtype=np.float32)) * idf[features]
    return weights / np.linalg.norm(weights)


@dataclass(frozen=True)
class Centroids:
    """Unit-length centroids, one per column of `vectors`, and the IDF weights used to vectorise texts."""

    idf: np.ndarray
    vectors: np.ndarray

    def nearest(self, text: str) -> tuple[int | None, float, int]:
        """Return the nearest centroid's index (or None), its cosine similarity, and the text's n-gram count."""
        features, counts = ngram_counts(text)
        if not features.size or not self.vectors.size:
            return None, 0.0, int(counts.sum())
        similarities = _normalised_tfidf(
            features, counts, self.idf
        ) @ self.vectors.take(features, axis=0)
        return (
            int(similarities.argmax()),
            min(float(similarities.max()), 1.0),
            int(counts.sum()),
        )


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier. `languages` holds the label of each centroid.

    `floors` holds, per language, the similarity threshold at or below which a text is rejected, as points
    over the square root of the text's n-gram count. Similarity grows roughly in proportion to that root
    and then plateaus, so linear interpolation between the points errs towards keeping the text.
    """

    centroids: Centroids
    languages: list[str]
    floors: dict[str, np.ndarray]

    def predict(self, text: Column) -> Column:
        return apply_arrow_udf(
            self._predict_one,
            text,
            "struct<lang_pred: string, score: double, rejected: boolean>",
        )

    def _predict_one(self, text: str) -> tuple[str, float, bool]:
        centroid_id, score, num_ngrams = self.centroids.nearest(text)
        if centroid_id is None:
            return UNDETERMINED, score, not num_ngrams
        language = self.languages[centroid_id]
        return (
            language,
            score,
            bool(score <= np.interp(num_ngrams**0.5, *self.floors[language])),
        )


def fit_language_model(
    labelled: DataFrame,
    centroids_per_language: int = 4,
    sample_per_language: int = 1000,
    max_languages: int = 200,
) -> LanguageModel:
    """Fit a model on the `text` and `lang` of the rows that have a label and at least one letter.

    Document frequencies, centroid labels and rejection thresholds are computed from all those rows. The
    centroids are fitted to at most `sample_per_language` distinct texts for each of the `max_languages`
    most frequent labels, which also bounds the model size: 128 KB per centroid.
    """
    labelled = labelled.select("lang", "text").where(
        isnotnull("lang") & col("text").rlike(r"\p{L}")
    )
    labelled = labelled.withColumn("draw", xxhash64("text") / 2.0**64 + 0.5)
    language_counts = labelled.groupBy("lang").agg(
        count("*").alias("rows"), approx_count_distinct("draw").alias("texts")
    )
    top_languages = materialize(
        language_counts.orderBy(desc("texts"), "lang").limit(max_languages), "languages"
    )
    labelled = labelled.join(broadcast(top_languages), "lang", "left")
    idf = _inverse_document_frequencies(labelled)

    def fit_centroids(sample: pd.DataFrame) -> pd.DataFrame:
        return _fit_spherical_kmeans(
            sample.nsmallest(sample_per_language, "draw"), idf, centroids_per_language
        )

    sample = _sample_ngrams(labelled, sample_per_language)
    centroid_rows = sorted(
        sample.groupBy("lang")
        .applyInPandas(fit_centroids, "lang string, centroid binary")
        .collect()
    )
    vectors = np.frombuffer(
        b"".join(row.centroid for row in centroid_rows), np.float32
    ).reshape(-1, _NUM_FEATURES)
    return _calibrate(
        Centroids(idf, np.ascontiguousarray(vectors.T)),
        [row.lang for row in centroid_rows],
        labelled,
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, the nearest language `lang_pred`, its cosine similarity `score` and `rejected` per input row.

    Null texts and texts without letters are labelled 'und', score 0 and are rejected. Ties are broken
    alphabetically. A model with no centroids predicts 'und' for every text and rejects no additional texts.
    """
    predictions = docs.select("doc_id", model.predict(text_or_empty()).alias("nearest"))
    return predictions.select(
        "doc_id", "nearest.lang_pred", "nearest.score", "nearest.rejected"
    )


def drop_unidentified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return the rows that `identify_languages` does not reject, unchanged."""
    return docs.where(~model.predict(text_or_empty()).rejected)


def _inverse_document_frequencies(labelled: DataFrame) -> np.ndarray:
    """Compute IDF with equal total weight per language, split evenly across its `rows`.

    Without this balancing, mixed-language texts would never be assigned to the most frequent language.
    """

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Two extra slots after the features hold the total weight and the number of texts.
        weighted_counts = np.zeros(_NUM_FEATURES + 2, np.int64)
        for batch in batches:
            for text, weight in zip(batch["text"], batch["share"].to_pylist()):
                weighted_counts[ngram_counts(text.as_py())[0]] += weight
                weighted_counts[_NUM_FEATURES:] += weight, 1
        yield pa.record_batch(
            {
                "feature": np.flatnonzero(weighted_counts),
                "say": weighted_counts[weighted_counts > 0],
            }
        )

    # Use integer weights so that the sums do not depend on row order.
    weighted_texts = labelled.selectExpr(
        "text", f"coalesce({1 << 40} div rows, 1) as share"
    )
    partial_counts = weighted_texts.mapInArrow(
        aggregate_partition, "feature bigint, say bigint"
    )
    totals = np.zeros(_NUM_FEATURES + 2)
    for feature, total in partial_counts.groupBy("feature").sum("say").collect():
        totals[feature] = total
    total_weight, num_texts = totals[_NUM_FEATURES:]
    frequencies = totals[:_NUM_FEATURES] / max(total_weight, 1) + max(
        1 / (1 + num_texts), _MIN_FREQUENCY
    )
    return (1 - np.log(frequencies)).astype(np.float32)


def _sample_ngrams(labelled: DataFrame, sample_size: int) -> DataFrame:
    """Return n-grams for slightly over `sample_size` texts per language, sampled by hash so duplicates count once."""
    sampled = labelled.where(col("draw") * col("texts") <= 1.2 * sample_size)
    ngrams = apply_arrow_udf(
        ngram_counts,
        col("text"),
        "struct<features: array<bigint>, counts: array<bigint>>",
    )
    deduplicated = sampled.select(
        "lang", "draw", ngrams.alias("ngrams")
    ).dropDuplicates(["lang", "draw"])
    return deduplicated.select("lang", "draw", "ngrams.*")


def _fit_spherical_kmeans(
    sample: pd.DataFrame, idf: np.ndarray, num_clusters: int
) -> pd.DataFrame:
    """Fit spherical k-means for one language, initialising the clusters by text length."""
    active_features = np.unique(np.concatenate(sample["features"].to_list()))
    vectors = np.zeros((len(sample), len(active_features)), np.float32)
    for vector, features, counts in zip(vectors, sample["features"], sample["counts"]):
        vector[np.searchsorted(active_features, features)] = _normalised_tfidf(
            features, counts, idf
        )

    assignments = (
        np.count_nonzero(vectors, axis=1).argsort(kind="stable").argsort()
        * num_clusters
        // len(vectors)
    )
    for _ in range(_KMEANS_ITERATIONS):
        cluster_sizes = np.bincount(assignments)
        large_clusters = np.flatnonzero(
            cluster_sizes
            >= min(_MIN_CLUSTER_FRACTION * len(vectors), cluster_sizes.max())
        )
        centres = (assignments == large_clusters[:, None]).astype(np.float32) @ vectors
        centres /= np.linalg.norm(centres, axis=1, keepdims=True)
        assignments = (vectors @ centres.T).argmax(axis=1)

    centroids = np.zeros((len(centres), _NUM_FEATURES), np.float32)
    centroids[:, active_features] = centres
    return pd.DataFrame(
        {
            "lang": sample["lang"].iloc[0],
            "centroid": [centroid.tobytes() for centroid in centroids],
        }
    )


def _calibrate(
    centroids: Centroids, initial_labels: list[str], labelled: DataFrame
) -> LanguageModel:
    """Label the centroids and compute the rejection thresholds from all labelled texts.

    Each centroid is labelled by majority vote of its assigned texts, so one fitted to mislabelled texts is
    reassigned to their true language. Thresholds come from correctly classified texts, bucketed by log2 length.
    """
    nearest = apply_arrow_udf(
        centroids.nearest,
        col("text"),
        "struct<centroid: int, score: double, ngrams: bigint>",
    )
    score_stats = materialize(
        labelled.select("lang", nearest.alias("nearest"))
        .selectExpr("lang", "nearest.*", "floor(log2(nearest.ngrams)) as band")
        .groupBy("centroid", "lang", "band")
        .agg(
            count("*").alias("texts"),
            F.sum(sqrt("ngrams")).alias("root_lengths"),
            F.sum("score").alias("scores"),
            F.sum(col("score") ** 2).alias("squares"),
        ),
        "language-cells",
    )
    votes = score_stats.groupBy("centroid", "lang").agg(F.sum("texts").alias("votes"))
    majority_labels = votes.groupBy("centroid").agg(
        expr("min_by(lang, (-votes, lang)) as lang")
    )
    mean = F.sum("scores") / F.sum("texts")
    stddev = sqrt(greatest(F.sum("squares") / F.sum("texts") - mean**2, lit(0.0)))
    threshold = greatest(
        least(_REJECTED_SHARE * mean, mean - _REJECTED_DEVIATIONS * stddev), lit(0.0)
    )
    length_buckets = (
        score_stats.join(broadcast(majority_labels), ["centroid", "lang"])
        .groupBy("lang", "band")
        .agg(
            (F.sum("root_lengths") / F.sum("texts")).alias("root_length"),
            threshold.alias("floor"),
        )
    )

    label_by_centroid = dict(majority_labels.collect())
    languages = [
        label_by_centroid.get(centroid_id, language)
        for centroid_id, language in enumerate(initial_labels)
    ]
    points = {language: [(0.0, 0.0)] for language in languages}
    for bucket in length_buckets.collect():
        points[bucket.lang].append((bucket.root_length, bucket.floor))
    return LanguageModel(
        centroids,
        languages,
        {language: np.array(sorted(points[language])).T for language in points},
    )
