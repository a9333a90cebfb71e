"""Convert threads with quoted replies into clean chat transcripts, using only built-in Spark functions.

Quoted passages are hashed and joined to their source messages. This identifies each message's parent,
so the quotes can be stripped and each reply ordered after its parent.
No step collects a long conversation into a single task.
"""

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    array_sort,
    array_union,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    expr,
    flatten,
    format_string,
    inline,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha2,
    size,
    split,
    struct,
    to_json,
    transform,
    unhex,
    when,
    xxhash64,
)

from hazemark.llm.arrays import let
from hazemark.llm.corpus import text_or_empty
from hazemark.operators.joins import join_lookup
from hazemark.operators.keys import add_row_numbers
from hazemark.operators.ordered import BLOCK, BLOCK_ROWS, add_preceding_max
from hazemark.session import materialize

MESSAGE_TEMPLATE = "<|%s|>\n%s<|end|>\n"
MESSAGES_PER_PART = 256

# Conversations with at most this many messages are sorted within one row. The threshold does not affect the order.
SHORT_CONVERSATION_THRESHOLD = 512

_CODE_FENCE = r"(?dm)^(?=```)"
_QUOTED_LINE = r"[ \t]*+>.*+"
# Attribution lines such as "On Monday, Ada wrote:" in English, German, French and Spanish.
_ATTRIBUTION = r"(?=.{1,300}+(?<=:[ \t\r]{0,8})\n).*?(?:wrote|writes|said|schrieb|a écrit|escribió).*+\n\s*+"
_QUOTATION = rf"(?dm)^(?:{_ATTRIBUTION})?(?:{_QUOTED_LINE}\n?)++(?:[ \t\r]*+\n)*+"


def _split_on_code_fences(text: Column) -> Column:
    """Split text on code fences. Odd-indexed segments are code, where `>` is a prompt rather than a quote marker."""
    return split(concat(lit("\n"), text), _CODE_FENCE)


def strip_quotes(text: Column) -> Column:
    """Remove quoted lines and their attributions. Text without quotes is returned unchanged."""

    def strip_segment(segment: Column, index: Column) -> Column:
        return when(index % 2 == 0, regexp_replace(segment, _QUOTATION, "")).otherwise(
            segment
        )

    # Splitting prepends a newline, so the result is longer than the input if nothing was removed.
    return let(
        array_join(transform(_split_on_code_fences(text), strip_segment), ""),
        lambda stripped: when(length(stripped) > length(text), text).otherwise(
            btrim(stripped, lit("\r\n"))
        ),
    )


def passages(text: Column, unquoted_text: Column | None = None) -> Column:
    """Extract `(level, hash, weight)` passages. Level 0 is unquoted text, 1 a quote and 2 a nested quote.

    Both lines and sentences count as passages, so a quote still matches after trimming or rewrapping.
    Case, whitespace and punctuation are ignored, and a passage's weight is its length. Pass
    `unquoted_text` to reuse a precomputed result of `strip_quotes`.
    """

    def hash_passages(block: Column, level: Column) -> Column:
        def split_passages(normalised: Column) -> Column:
            unwrapped = replace(replace(normalised, lit("\n\n"), lit(".")), lit("\n"))
            return array_union(
                split(replace(normalised, lit(".")), "\n"), split(unwrapped, r"\.")
            )

        # Use literal replacements for most of the cleanup to avoid per-match regex overhead.
        unspaced = replace(
            replace(replace(block, lit(" ")), lit("!"), lit(".")), lit("?"), lit(".")
        )
        return transform(
            array_remove(
                let(
                    regexp_replace(lower(unspaced), r"[^\p{L}\p{N}.\n]+", ""),
                    split_passages,
                ),
                "",
            ),
            lambda passage: struct(
                level.alias("level"),
                xxhash64(passage).alias("hash"),
                length(passage).alias("weight"),
            ),
        )

    def parse_quoted_line(line: Column) -> Column:
        level = regexp_count(regexp_extract(line, r"^[ \t>]*+", 0), lit(">"))
        return struct(
            level.alias("level"), regexp_replace(line, r"^[ \t>]*+", "").alias("words")
        )

    def hash_quoted_passages(lines: Column) -> Column:
        def hash_level(level: Column) -> Column:
            return hash_passages(
                array_join(
                    F.filter(lines, lambda line: line.level == level).words, "\n"
                ),
                level,
            )

        return flatten(transform(array_distinct(lines.level), hash_level))

    prose = array_join(
        F.filter(_split_on_code_fences(text), lambda _, index: index % 2 == 0), ""
    )
    quoted_lines = transform(
        regexp_extract_all(prose, lit(f"(?dm)^{_QUOTED_LINE}"), 0), parse_quoted_line
    )
    return concat(
        hash_passages(
            strip_quotes(text) if unquoted_text is None else unquoted_text, lit(0)
        ),
        let(quoted_lines, hash_quoted_passages),
    )


def link_replies(
    messages_df: DataFrame,
    short_conversation_threshold: int = SHORT_CONVERSATION_THRESHOLD,
) -> DataFrame:
    """Build reply threads from `messages_df` (`conv_id`, `turn`, `role`, `text`) and strip quotes from `text`.

    A passage's source is the first message in the conversation that contains it unquoted. A message's
    parent is the earlier message it quotes most at the shallowest quote level, with ties going to the
    latest; such messages are marked `linked`. If no quote matches, the parent is the previous message.
    `position` is the zero-based preorder index, with siblings ordered oldest first. `reply_to` is the
    parent's turn, and `depth` is the distance from the root.

    Identical rows are deduplicated. Distinct messages with the same turn are all kept, in deterministic order.
    Null text is treated as empty, null turns sort first, and rows with a null `conv_id` form one conversation.
    """
    parsed_df = materialize(_parse_messages(messages_df), "messages")
    dedup_keys = ["conversation", "turn", "digest"]
    numbered_df = add_row_numbers(
        parsed_df.groupBy(dedup_keys).agg(F.min("message").alias("message")),
        dedup_keys,
        "id",
    )
    tree_df = materialize(
        _build_reply_tree(
            numbered_df, _resolve_quoted_messages(numbered_df, parsed_df)
        ),
        "reply-tree",
    )
    is_short = col("size") <= short_conversation_threshold
    ordered_df = _order_by_paths(tree_df.filter(is_short))
    if not tree_df.filter(~is_short).isEmpty():
        ordered_df = ordered_df.unionByName(
            _order_by_euler_tour(tree_df.filter(~is_short))
        )
    return parsed_df.join(ordered_df.hint("merge"), "message").select(
        "conversation.conv_id",
        "position",
        "turn",
        "role",
        "reply_to",
        "linked",
        "depth",
        "text",
    )


def format_chats(
    threaded_df: DataFrame,
    template: str = MESSAGE_TEMPLATE,
    messages_per_part: int = MESSAGES_PER_PART,
) -> DataFrame:
    """Format the output of `link_replies` as one `chat` per conversation, or per `part` of a long conversation.

    `template` takes the role ('unknown' if null) and the text. The `turns` and `reply_to` arrays are in
    chat order, and `linked` counts the messages whose parent was resolved from a quote.
    """
    sorted_messages = array_sort(
        collect_list(struct("position", "turn", "reply_to", "written"))
    )
    return (
        threaded_df.withColumn(
            "written", format_string(template, coalesce("role", lit("unknown")), "text")
        )
        .groupBy("conv_id", expr(f"position div {messages_per_part}").alias("part"))
        .agg(sorted_messages.alias("messages"), count_if("linked").alias("linked"))
        .selectExpr(
            "conv_id",
            "part",
            "messages.turn as turns",
            "messages.reply_to as reply_to",
            "linked",
            "array_join(messages.written, '') as chat",
        )
    )


def _parse_messages(messages_df: DataFrame) -> DataFrame:
    """Return each row with a unique `message` id, a `digest` for deduplication, unquoted `text` and its passages."""
    input_df = messages_df.select(
        "conv_id", "turn", "role", text_or_empty().alias("text")
    )
    digest = unhex(sha2(to_json(struct(*input_df.columns)), 256))
    return (
        input_df.withColumns({"digest": digest, "own": strip_quotes(col("text"))})
        .withColumn("passages", passages(col("text"), col("own")))
        .selectExpr(
            "monotonically_increasing_id() as message",
            # Wrap the id in a struct to make the join key null-safe.
            "struct(conv_id) as conversation",
            "turn",
            "role",
            "digest",
            "own as text",
            "filter(passages, passage -> passage.level = 0) as own_passages",
            "filter(passages, passage -> passage.level > 0) as quoted_passages",
        )
    )


def _resolve_quoted_messages(numbered_df: DataFrame, parsed_df: DataFrame) -> DataFrame:
    """Return the parent id, as `quoted`, for each `id` that quotes earlier messages."""

    def explode_passages(passages_col: str) -> DataFrame:
        non_empty_df = parsed_df.select("message", passages_col).filter(
            size(passages_col) > 0
        )
        return numbered_df.join(non_empty_df.hint("merge"), "message").select(
            "conversation", "id", inline(passages_col)
        )

    quotes_df = materialize(explode_passages("quoted_passages"), "quotes")
    # Most passages are never quoted and are filtered out right after this aggregation.
    originals_df = (
        explode_passages("own_passages")
        .unionByName(quotes_df)
        .groupBy("conversation", "hash")
        .agg(
            expr("min(id) filter (where level = 0) as original"),
            expr("bool_or(level > 0) as is_quoted"),
        )
        .filter("is_quoted and original is not null")
    )
    return (
        join_lookup(quotes_df, originals_df, ["conversation", "hash"], ["id"])
        .filter("original < id")
        .groupBy("id", "level", "original")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("id")
        .agg(expr("max_by(original, (-level, weight, original)) as quoted"))
    )


def _build_reply_tree(numbered_df: DataFrame, quoted_df: DataFrame) -> DataFrame:
    """Add each message's `parent` and its conversation's `first_id` and `size`. A conversation's ids are consecutive."""
    conversation_stats_df = numbered_df.groupBy("conversation").agg(
        F.min("id").alias("first_id"), count("*").alias("size")
    )
    return (
        join_lookup(numbered_df, conversation_stats_df, ["conversation"], ["id"])
        .join(quoted_df.hint("merge"), "id", "left")
        .selectExpr(
            "id",
            "message",
            "turn",
            "first_id",
            "size",
            "quoted is not null as linked",
            "coalesce(quoted, if(id > first_id, id - 1, null)) as parent",
        )
    )


def _order_by_paths(tree_df: DataFrame) -> DataFrame:
    """Compute `position`, `depth` and `reply_to` for each `message` by sorting the root-to-node paths."""
    return (
        tree_df.groupBy("first_id")
        .agg(
            expr(
                "sort_array(collect_list(struct(id, parent, message, turn, linked))) as nodes"
            )
        )
        .selectExpr(
            "first_id",
            "nodes",
            """sort_array(aggregate(nodes, cast(array() as array<array<int>>), (paths, node) -> concat(
                paths, array(concat(coalesce(paths[int(node.parent - first_id)], array()), array(size(paths))))
            ))) as paths""",
        )
        .selectExpr("""inline(transform(paths, (path, position) -> named_struct(
                'message', nodes[array_max(path)].message,
                'linked', nodes[array_max(path)].linked,
                'reply_to', nodes[get(path, size(path) - 2)].turn,
                'position', bigint(position),
                'depth', size(path) - 1L
            )))""")
    )


def _order_by_euler_tour(tree_df: DataFrame) -> DataFrame:
    """Compute the same result as `_order_by_paths` with an Euler tour, which scales to any conversation size."""
    parents_df = tree_df.selectExpr("id as parent", "turn as reply_to")
    positions_df = reduce(
        DataFrame.unionByName,
        _compute_tour_prefix_sums(
            _build_euler_tour(tree_df.select("id", "parent", "size"))
        ),
    )
    ordered_df = join_lookup(tree_df, parents_df, ["parent"], ["id"], "left").join(
        positions_df.hint("merge"), "id"
    )
    return ordered_df.select("message", "linked", "reply_to", "position", "depth")


def _build_euler_tour(tree_df: DataFrame) -> DataFrame:
    """Build each tree's Euler tour as a list linked by `before`: `step` 2n enters message n, and 2n + 1 exits it."""
    replies_df = tree_df.filter("parent is not null").selectExpr(
        "id", "parent", f"id div {BLOCK_ROWS} as {BLOCK}"
    )
    prev_sibling_df = add_preceding_max(
        replies_df, ["parent"], ["id"], col("id"), "elder"
    ).select("id", "elder")
    last_child_df = replies_df.groupBy(col("parent").alias("id")).agg(
        F.max("id").alias("youngest")
    )
    return (
        tree_df.join(prev_sibling_df.hint("merge"), "id", "left")
        .join(last_child_df.hint("merge"), "id", "left")
        .selectExpr(
            "size",
            """stack(2,
                2 * id, coalesce(2 * elder + 1, 2 * parent), 1L, 1L,
                2 * id + 1, coalesce(2 * youngest + 1, 2 * id), 0L, -1L
            ) as (step, before, entered, descended)""",
        )
    )


def _compute_tour_prefix_sums(steps_df: DataFrame) -> Iterator[DataFrame]:
    """Compute prefix sums over each Euler tour by pointer jumping, doubling the stride on each iteration.

    Each step is the predecessor (`before`) of at most one other, so the joins have no hot key. A conversation
    is yielded and dropped from later iterations as soon as the stride covers its tour.
    """
    steps_df = materialize(steps_df, "tour")
    max_tour_length = 2 * (steps_df.agg(F.max("size")).first()[0] or 0)
    stride = 1
    while stride < max_tour_length:
        predecessors_df = steps_df.selectExpr(
            "step as reached", "struct(before, entered, descended) as earlier"
        )
        # Steps that have reached the start of their tour get unique non-matching join keys to avoid null-key skew.
        joined_df = steps_df.join(
            predecessors_df.hint("merge"),
            expr("coalesce(before, -step) = reached"),
            "left",
        )
        steps_df = materialize(
            joined_df.selectExpr(
                "size",
                "step",
                "earlier.before",
                "entered + coalesce(earlier.entered, 0) as entered",
                "descended + coalesce(earlier.descended, 0) as descended",
            ),
            "tour",
        )
        stride *= 2
        finished_df = steps_df.filter(f"2 * size <= {stride} and step % 2 = 0")
        yield finished_df.selectExpr(
            "step div 2 as id", "entered - 1 as position", "descended - 1 as depth"
        )
        steps_df = steps_df.filter(f"2 * size > {stride}")
