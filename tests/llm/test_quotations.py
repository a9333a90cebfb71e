"""All conversations in this file are synthetic test data."""

import random

import pytest
from pyspark.sql.functions import col, udf

from hazemark.llm.quotations import format_chats, link_replies, strip_quotes
from tests.builders import get_executed_plan, make_df, collect_sorted_rows
from tests.llm.corpora import LONG, make_corpus, with_clashing_columns

MESSAGE_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def test_strips_quotes_and_attributions_but_preserves_code_and_prose(spark):
    cases = {
        "On Monday, Ada wrote:\r\n\r\n> Tea?\r\n> > Hello\r\n\r\nYes.": "Yes.",
        "First.\n  > one\nSecond.\n> two": "First.\nSecond.",
        "> only a quote": "",
        "> Code?\n```\n>>> 1 + 1\n```\n> More?\nNo.": "```\n>>> 1 + 1\n```\nNo.",
        "```\n> prompt\n```": "```\n> prompt\n```",
        "\nShe wrote:\nthat 2 > 1.\n": "\nShe wrote:\nthat 2 > 1.\n",
        "> q\n" * 20_000 + "end": "end",
    }
    stripped_df = make_corpus(spark, cases).select("doc_id", strip_quotes(col("text")))
    assert [text for _, text in collect_sorted_rows(stripped_df)] == list(
        cases.values()
    )


def test_links_replies_to_quoted_messages_regardless_of_line_wrapping(spark):
    texts = [
        "Shall we meet at the old mill on Friday? I can bring the maps.",
        "Has anyone seen my boots",
        "Ada wrote:\n> SHALL we meet at the old\n> mill on Friday?\n\nFriday suits me.",
        "> Has anyone seen my boots\nUnder the stairs.",
        "> > Shall we meet at the old mill on Friday? I can bring the maps.\n> Friday suits me.\nMe too.",
        "> Words from a book that nobody here said.\nFood for thought.",
    ]
    rows = [(1, turn, "user", text) for turn, text in enumerate(texts)] + [
        (2, 0, None, "> Friday suits me.\nWho?")
    ]
    threaded_df = link_replies(make_df(spark, MESSAGE_SCHEMA, rows))
    assert collect_sorted_rows(
        threaded_df.filter("conv_id = 1"),
        "position",
        "turn",
        "reply_to",
        "linked",
        "depth",
        "text",
    ) == [
        (0, 0, None, False, 0, texts[0]),
        (1, 1, 0, False, 1, texts[1]),
        (2, 3, 1, True, 2, "Under the stairs."),
        (3, 2, 0, True, 1, "Friday suits me."),
        (4, 4, 2, True, 2, "Me too."),
        (5, 5, 4, False, 3, "Food for thought."),
    ]
    chats_df = format_chats(threaded_df, "%s: %s\n", messages_per_part=4)
    assert collect_sorted_rows(chats_df)[1:] == [
        (1, 1, [4, 5], [2, 4], 1, "user: Me too.\nuser: Food for thought.\n"),
        (2, 0, [0], [None], 0, "unknown: Who?\n"),
    ]
    assert "Python" not in get_executed_plan(chats_df)


@pytest.mark.parametrize("short_conversation", [1, 100])
def test_order_and_depth_match_depth_first_traversal_of_random_trees(
    spark, without_broadcasts, short_conversation
):
    rng, rows, expected = random.Random(8), [], []
    for conv_id, size in enumerate([1, 2, 4, 5, 8, 9, 60]):
        parents = [None] + [
            rng.choice([0, turn - 1, rng.randrange(turn)]) for turn in range(1, size)
        ]
        rows += [
            (conv_id, turn, "user", f"> Point {parent}.\nPoint {turn}.")
            for turn, parent in enumerate(parents)
        ]
        stack, position = [(0, 0)], 0
        while stack:
            turn, depth = stack.pop()
            expected.append((conv_id, position, turn, parents[turn], depth))
            stack += [
                (reply, depth + 1)
                for reply in reversed(range(size))
                if parents[reply] == turn
            ]
            position += 1
    rng.shuffle(rows)
    threaded_df = link_replies(make_df(spark, MESSAGE_SCHEMA, rows), short_conversation)
    assert (
        collect_sorted_rows(
            threaded_df, "conv_id", "position", "turn", "reply_to", "depth"
        )
        == expected
    )


def test_input_messages_are_evaluated_only_once(spark):
    call_count = spark.sparkContext.accumulator(0)

    @udf("string")
    def count_calls(text):
        call_count.add(1)
        return text

    messages_df = make_df(
        spark,
        MESSAGE_SCHEMA,
        [(1, 0, "user", "Tea?"), (1, 1, "assistant", "> Tea?\nYes.")],
    )
    threaded_df = link_replies(messages_df.withColumn("text", count_calls("text")))
    assert collect_sorted_rows(threaded_df, "position", "linked", "text") == [
        (0, False, "Tea?"),
        (1, True, "Yes."),
    ]
    assert call_count.value == 2


def test_handles_edge_case_rows(spark):
    rows = [(1, 0, "user", LONG)] * 2 + [
        (1, 1, "user", "tie"),
        (1, 1, "assistant", "tie"),
        (1, None, None, None),
    ]
    rows += [
        (None, 0, "user", ""),
        (None, 1, "user", "> later\nearly"),
        (None, 2, "user", "later"),
    ]
    threaded_df = link_replies(
        with_clashing_columns(make_df(spark, MESSAGE_SCHEMA, rows))
    )
    assert collect_sorted_rows(
        threaded_df, "conv_id", "position", "turn", "linked", "text"
    ) == [
        (None, 0, 0, False, ""),
        (None, 1, 1, False, "early"),
        (None, 2, 2, False, "later"),
        (1, 0, None, False, ""),
        (1, 1, 0, False, LONG),
        (1, 2, 1, False, "tie"),
        (1, 3, 1, False, "tie"),
    ]
    assert format_chats(link_replies(make_df(spark, MESSAGE_SCHEMA, []))).isEmpty()
