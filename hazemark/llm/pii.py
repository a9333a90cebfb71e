"""Detect and redact PII by scoring candidate spans with boosted trees.

Detection is a single per-row expression of built-in Spark functions, with the trees compiled into it,
so it needs neither Python workers nor a shuffle.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_position,
    coalesce,
    col,
    concat,
    create_map,
    format_string,
    get,
    greatest,
    inline,
    lit,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from hazemark.llm import boosting
from hazemark.llm.arrays import let, prefix_scan
from hazemark.llm.corpus import text_or_empty, replace_text
from hazemark.llm.pii_candidates import KINDS, candidates


@dataclass(frozen=True)
class SpanModel:
    """Boosted trees with Platt scaling parameters and a probability threshold for each PII kind."""

    trees: list[boosting.Tree]
    slope: float
    shift: float
    thresholds: dict[str, float]


def fit_span_model(
    labelled_df: DataFrame,
    n_trees: int = 40,
    depth: int = 4,
    recall_weight: float = 1.0,
    max_examples: int = 50_000,
) -> SpanModel:
    """Train on `text` and ground-truth `spans` (`kind`, `start`, `end`), e.g. from `generate_synthetic_examples`.

    A candidate is positive if it exactly matches a ground-truth span. Spark counts candidates per
    combination of features and label, and at most `max_examples` combinations are sampled by hash. A
    quarter of the texts is held out from tree fitting to calibrate probabilities and tune thresholds,
    with recall weighted `recall_weight` times as much as precision.
    """
    candidates_df = labelled_df.select(
        (xxhash64("text") % 4 == 0).alias("held_out"),
        "spans",
        inline(candidates(text_or_empty())),
    ).selectExpr(
        "kind",
        "held_out",
        "features",
        "coalesce(exists(spans, span -> span.kind = kind and span.start = start and span.end = `end`), false) as right",
    )
    counts_df = (
        candidates_df.groupBy(*candidates_df.columns)
        .count()
        .orderBy(xxhash64(*candidates_df.columns))
        .limit(max_examples)
    )
    if not (examples := counts_df.collect()):
        raise ValueError("The labelled texts hold no candidate to learn from")
    kinds, held_out, features, labels, weights = map(np.array, zip(*examples))

    trees = boosting.fit_trees(features, labels, weights * ~held_out, n_trees, depth)
    scores = boosting.score(trees, features)
    slope, intercept = boosting.fit_platt_scaling(scores, labels, weights * held_out)
    probabilities = boosting.sigmoid(slope * scores + intercept)
    thresholds = {
        kind: boosting.find_best_threshold(
            probabilities, labels, weights * (held_out & (kinds == kind)), recall_weight
        )
        for kind in KINDS
    }
    return SpanModel(trees, slope, intercept, thresholds)


def detect_pii(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Return `doc_id` and the PII `spans` for each input row, sorted by kind (in `KINDS` order) and then start.

    Each span has a `kind`, `start` and `end` offsets in code points, a `probability`, and a `certain` flag
    set when its format alone confirms it. Such spans are always kept. Any other span is kept if it meets
    its kind's threshold and is not nested in another qualifying span; for identical ranges, the most
    probable is kept. Null or empty text has no spans, and null and duplicate ids are preserved.
    """

    def add_kind_sort_key(span: Column) -> Column:
        return struct(array_position(lit(list(KINDS)), span.kind), span.alias("span"))

    spans_df = _with_spans(docs.select("doc_id", "text"), model)
    return spans_df.select(
        "given.doc_id",
        sort_array(transform("spans", add_kind_sort_key)).span.alias("spans"),
    )


def redact_pii(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Replace each span or overlapping group with its kind, e.g. <EMAIL>. All rows are kept; null text stays null."""
    text, spans = col("given.text"), col("spans")

    def redact(characters: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return array_join(
                F.slice(characters, (start + 1).cast("int"), (end - start).cast("int")),
                "",
            )

        def render_segment(span: Column, index: Column) -> Column:
            prev_end = coalesce(get(max_ends, index - 1), lit(0))
            return when(
                span.start >= prev_end,
                format_string("%s<%S>", slice_text(prev_end, span.start), span.kind),
            )

        return concat(
            array_join(transform(spans, render_segment), ""),
            slice_text(array_max(max_ends), size(characters)),
        )

    # Slice a character array for constant-time indexing; substring would scan from the start of the text.
    running_max_ends = prefix_scan(spans.end, greatest)
    redacted = let(
        split(text, ""),
        lambda characters: let(running_max_ends, lambda ends: redact(characters, ends)),
    )
    return replace_text(
        _with_spans(docs, model), when(size(spans) > 0, redacted).otherwise(text)
    )


def _with_spans(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Return each input row as the struct `given`, with its detected `spans` sorted by start."""
    log_odds = f"{model.slope!r}D * ({boosting.score_sql(model.trees, 'span.features')}) + {model.shift!r}D"
    scored_df = docs.select(
        struct("*").alias("given"), candidates(text_or_empty()).alias("spans")
    ).selectExpr(
        "given",
        f"""transform(spans, span -> named_struct(
            'kind', span.kind, 'start', span.start, 'end', span.end, 'certain', span.certain,
            'probability', if(span.certain, 1D, 1 / (1 + exp(-({log_odds}))))
        )) as spans""",
    )
    thresholds = create_map(
        *[lit(entry) for pair in model.thresholds.items() for entry in pair]
    )
    accepted_spans = F.filter(
        "spans", lambda span: span.certain | (span.probability >= thresholds[span.kind])
    )

    def add_position_sort_key(span: Column) -> Column:
        return struct(
            span.start, -span.end, ~span.certain, -span.probability, span.alias("span")
        )

    def drop_nested_spans(spans: Column) -> Column:
        def filter_spans(max_ends: Column) -> Column:
            def is_outermost(span: Column, index: Column) -> Column:
                return span.end > coalesce(get(max_ends, index - 1), lit(0))

            return F.filter(
                spans, lambda span, index: span.certain | is_outermost(span, index)
            )

        return let(prefix_scan(spans.end, greatest), filter_spans)

    sorted_spans = sort_array(transform(accepted_spans, add_position_sort_key)).span
    return scored_df.select(
        "given", let(sorted_spans, drop_nested_spans).alias("spans")
    )
