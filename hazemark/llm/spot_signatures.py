"""Spot signatures (Theobald, Siddharth and Paepcke, 2008): text fingerprints anchored at stopwords.

Each stopword anchors a chain of the content words that follow it. An edit affects only the chains
that overlap it, so the Jaccard similarity of two signature sets measures how much prose two texts share.
Implemented entirely with built-in Spark functions.
"""

from collections.abc import Sequence
from math import log
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_join,
    array_remove,
    array_union,
    coalesce,
    col,
    count,
    desc,
    expr,
    first,
    flatten,
    floor,
    get,
    greatest,
    least,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    row_number,
    sequence,
    sha2,
    sort_array,
    struct,
    to_json,
    transform,
    unhex,
    when,
    xxhash64,
)

from hazemark.llm.arrays import let
from hazemark.operators.joins import join_lookup, tiled_join
from hazemark.session import materialize

# The most common stopwords in English, German, French and Spanish, one language per line.
ANCHORS = """
the of and to a an in is are was were be been it that this for on with as by at from or have has had not but will can
der die das den dem des und ein eine einer ist sind war von zu mit sich auf für im nicht als auch aus bei nach wird
le la les de du un une et en est sont que qui pour par dans avec pas sur au aux ce il elle ne se
el los las del y una por con no su para es al lo como más pero
""".split()

CHAIN_LENGTH = 2
SPOT_DISTANCE = 1
THRESHOLD = 0.8

# In a gap of at least this many words without an anchor (e.g. a list or an unknown language), every word is an anchor.
# Otherwise two different lists under the same heading would be flagged as duplicates.
_MAX_GAP = 40

# Tolerance on the pruning bounds, so that rounding error never drops a pair that is exactly at the threshold.
_EPSILON = 1e-9


class Matches(NamedTuple):
    """`members` has `doc_id` and `class_id`; `links` has `class_id`, a larger `other_class_id` and `similarity`."""

    members: DataFrame
    links: DataFrame


def signatures(
    text: Column,
    anchors: Sequence[str] = ANCHORS,
    chain_length: int = CHAIN_LENGTH,
    distance: int = SPOT_DISTANCE,
) -> Column:
    """Return the sorted set of 64-bit hashes of each anchor and its chain (every `distance`-th content word after it).

    Words are case-insensitive runs of letters and digits. Chains are truncated at the end of the text. If the
    text has no anchors, every word is used as one. Text that is null or has no words yields no signatures.
    """

    def build_signatures(words: Column, positions: Column, content: Column) -> Column:
        def hash_chain(anchor: Column, content_index: Column) -> Column:
            chain_words = (
                get(content, content_index + (i * distance - 1))
                for i in range(1, chain_length + 1)
            )
            return xxhash64(anchor, *chain_words)

        def gap_start(gap: Column) -> Column:
            return coalesce(get(positions, gap - 1) + 1, lit(0))

        def gap_length(gap: Column) -> Column:
            return coalesce(get(positions, gap), F.size(words)) - gap_start(gap)

        def hash_gap(gap: Column) -> Column:
            fallback_anchors = F.slice(words, gap_start(gap) + 1, gap_length(gap))
            return transform(
                fallback_anchors,
                lambda word, i: hash_chain(word, gap_start(gap) - gap + i + 1),
            )

        # Anchor i is preceded by i anchors, so the other pos - i preceding words are content words.
        anchor_hashes = transform(
            positions, lambda pos, i: hash_chain(words[pos], pos - i)
        )
        gaps = sequence(lit(0), F.size(positions))
        long_gaps = F.filter(
            gaps, lambda gap: (gap_length(gap) >= _MAX_GAP) | (F.size(positions) == 0)
        )
        return sort_array(
            array_union(anchor_hashes, flatten(transform(long_gaps, hash_gap)))
        )

    def build_from_words(words: Column) -> Column:
        markers = transform(
            words, lambda word, pos: when(word.isin(*anchors), pos).otherwise(-1)
        )

        def build_from_markers(markers: Column) -> Column:
            anchor_positions = array_remove(markers, -1)
            content_words = F.filter(words, lambda _, pos: markers[pos] < 0)
            return let(
                anchor_positions,
                lambda positions: let(
                    content_words,
                    lambda content: build_signatures(words, positions, content),
                ),
            )

        return let(markers, build_from_markers)

    return let(
        regexp_extract_all(
            lower(coalesce(text, lit(""))), lit(r"[\p{L}\p{N}\p{M}]+"), 0
        ),
        build_from_words,
    )


def signatures_to_hex(signature_set: Column) -> Column:
    """Encode a signature set as one string, 16 hex digits per signature, to store or compare as a fingerprint."""
    return lower(
        array_join(
            transform(signature_set, lambda signature: lpad(F.hex(signature), 16, "0")),
            "",
        )
    )


def length_partition(size: Column, threshold: float = THRESHOLD) -> Column:
    """Bucket set sizes so that sets with similarity of at least `threshold` fall in the same or adjacent buckets."""
    return floor(F.log(greatest(size, lit(1))) / -log(threshold - _EPSILON))


def pruned_jaccard(left: Column, right: Column, threshold: float = 0.0) -> Column:
    """Return the Jaccard similarity of two signature sets, or 0 if it is below `threshold`. Two empty sets give 1.

    The size ratio is an upper bound on the similarity, so the intersection is skipped if the sizes differ too much.
    """
    min_size = least(F.size(left), F.size(right))
    max_size = greatest(F.size(left), F.size(right))

    def compute_similarity(intersection_size: Column) -> Column:
        similarity = intersection_size / (min_size + max_size - intersection_size)
        return when(similarity >= threshold, similarity).otherwise(0.0)

    exact_similarity = let(F.size(array_intersect(left, right)), compute_similarity)
    return (
        when(max_size == 0, 1.0)
        .when(min_size / max_size < threshold, 0.0)
        .otherwise(exact_similarity)
    )


def compare_texts(
    df: DataFrame,
    text_col: str,
    other_cols: Sequence[str],
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Replace the given text columns with signature structs, leaving the remaining columns unchanged.

    Each struct has the `signatures` and their length `partition`. The structs for `other_cols` also have their
    `similarity` to `text_col` and a `match` flag: same or adjacent partition, and similarity of at least `threshold`.
    """
    signatures_df = df.withColumns(
        {name: signatures(col(name)) for name in (text_col, *other_cols)}
    )

    def get_partition(name: str) -> Column:
        return length_partition(F.size(name), threshold)

    def build_struct(name: str, *extra_fields: Column) -> Column:
        return struct(
            col(name).alias("signatures"),
            get_partition(name).alias("partition"),
            *extra_fields,
        )

    def compare_column(name: str) -> Column:
        is_similar_length = F.abs(get_partition(name) - get_partition(text_col)) <= 1

        def build_match_struct(similarity: Column) -> Column:
            is_match = is_similar_length & (similarity >= threshold)
            return build_struct(
                name, similarity.alias("similarity"), is_match.alias("match")
            )

        return let(pruned_jaccard(col(text_col), col(name)), build_match_struct)

    return signatures_df.withColumns(
        {name: compare_column(name) for name in other_cols}
    ).withColumn(text_col, build_struct(text_col))


def match_documents(
    docs: DataFrame, threshold: float = THRESHOLD, anchors: Sequence[str] = ANCHORS
) -> Matches:
    """Find all pairs of distinct signature sets with similarity of at least `threshold`, which must be positive.

    Documents with identical sets form an equivalence class, identified by its smallest id and searched once.
    `members` has one row per input row. Texts that are null or have no words form one class with no links.
    `class_id` is null only if every id in the class is null.
    """
    signatures_df = docs.select(
        "doc_id", signatures(col("text"), anchors).alias("signatures")
    )
    signatures_df = materialize(
        signatures_df.withColumn("set", unhex(sha2(to_json("signatures"), 256))),
        "signatures",
    )
    classes = signatures_df.groupBy("set").agg(
        F.min("doc_id").alias("class_id"), first("signatures").alias("signatures")
    )
    classes = materialize(classes, "signature-classes")
    members = join_lookup(
        signatures_df.select("doc_id", "set"),
        classes.select("set", "class_id"),
        ["set"],
        ["doc_id"],
    )

    other_classes = classes.toDF(*[f"other_{name}" for name in classes.columns])
    pairs = materialize(
        _generate_candidate_pairs(classes, threshold), "candidate-pairs"
    )
    pairs = join_lookup(
        join_lookup(pairs, classes, ["set"], ["other_set"]),
        other_classes,
        ["other_set"],
        ["set"],
    )
    ids = sort_array(array("class_id", "other_class_id"))
    similarity = pruned_jaccard(col("signatures"), col("other_signatures"), threshold)
    links = pairs.select(
        ids[0].alias("class_id"),
        ids[1].alias("other_class_id"),
        similarity.alias("similarity"),
    )
    return Matches(members.select("doc_id", "class_id"), links.filter("similarity > 0"))


def _generate_candidate_pairs(classes: DataFrame, threshold: float) -> DataFrame:
    """Return the (`set`, `other_set`) pairs that pass all pruning bounds, where `other_set` is at least as large.

    Uses prefix filtering: with signatures ordered rarest first, two similar sets must overlap in their prefixes.
    Boilerplate therefore generates candidates only for texts that contain little else.
    """
    bound = threshold - _EPSILON
    postings = classes.selectExpr(
        "set", "size(signatures) as size", "explode(signatures) as signature"
    )
    shared_signatures = (
        postings.groupBy("signature")
        .agg(count("*").alias("holders"))
        .filter("holders > 1")
    )
    frequency_window = Window.partitionBy("set").orderBy(
        desc("holders"), desc("signature")
    )
    prefixes = materialize(
        join_lookup(postings, shared_signatures, ["signature"], ["set"])
        .withColumn("remaining", row_number().over(frequency_window))
        .filter(col("remaining") >= bound * col("size"))
        .select(
            "signature",
            length_partition(col("size"), threshold).alias("partition"),
            "set",
            "size",
            "remaining",
        ),
        "rarest-signatures",
    )
    # The overlap must cover a larger fraction of the smaller set, so a shorter prefix is enough on that side.
    smaller_sets = prefixes.filter(
        col("remaining") >= 2 * bound / (1 + bound) * col("size")
    )
    smaller_sets = smaller_sets.withColumn(
        "partition", expr("explode(array(partition, partition + 1))")
    )
    larger_sets = prefixes.toDF(
        "signature", "partition", "other_set", "other_size", "other_remaining"
    )
    max_overlap = least("remaining", "other_remaining")
    return (
        tiled_join(smaller_sets, larger_sets, ["signature", "partition"])
        .filter("size < other_size or (size = other_size and set < other_set)")
        .filter(max_overlap >= bound * (col("size") + col("other_size") - max_overlap))
        .select("set", "other_set")
        .distinct()
    )
