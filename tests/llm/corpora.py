"""Small corpora for tests. All texts are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import make_df

# Names that collide with the operators' intermediate or output columns.
CLASHING_COLUMNS = (
    "given",
    "row",
    "rest",
    "group",
    "digit",
    "count",
    "kept",
    "keep_id",
    "fingerprint",
    "component_id",
    "score",
    "nearest",
    "draw",
    "spans",
    "secrets",
    "signatures",
    "set",
    "ids",
    "piece",
    "length",
    "offset",
    "_key",
    "_salt",
    "message",
    "id",
    "parent",
    "position",
    "a.b",
)


def generate_prose(
    seed: int, num_words: int, syllables: str = "th er on an re he in ed nd ha"
) -> str:
    """Generate random pseudo-words mixed with English stop words."""
    rng = random.Random(seed)
    syllable_list = syllables.split()

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(["the", "of", "and", "to"])
        return "".join(rng.choices(syllable_list, k=rng.randint(2, 4)))

    return " ".join(generate_word() for _ in range(num_words))


def make_corpus(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame with sequential ids starting at 0."""
    return make_df(spark, "doc_id bigint, text string", enumerate(texts))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *[lit("extra").alias(name) for name in CLASHING_COLUMNS])


PLAIN = generate_prose(1, 60)
LONG = generate_prose(2, 40_000)
UNNAMED = generate_prose(3, 60)
EDGE_CASE_ROWS = [
    (1, PLAIN, "en", "web", len(PLAIN)),
    (1, PLAIN, "en", "web", len(PLAIN)),
    (2, PLAIN, None, None, None),
    (3, None, "en", "web", None),
    (4, "", "en", "web", 0),
    (5, LONG, "en", "web", len(LONG)),
    (None, UNNAMED, "en", "web", len(UNNAMED)),
]
DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def make_edge_case_corpus(spark: SparkSession) -> DataFrame:
    """Build a corpus with duplicate rows and texts; null, empty and very long texts; a null id; and extra columns."""
    return with_clashing_columns(make_df(spark, DOCUMENT_SCHEMA, EDGE_CASE_ROWS))


def make_empty_corpus(spark: SparkSession) -> DataFrame:
    return make_df(spark, DOCUMENT_SCHEMA, [])
