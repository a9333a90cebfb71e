import random
import statistics
from itertools import accumulate, groupby, pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from hazemark.operators import merge, ordered
from hazemark.operators.components import connected_components
from hazemark.operators.constraints import find_orphan_keys
from hazemark.operators.joins import join_lookup, salted_join, tiled_join
from hazemark.operators.keys import assign_keys, add_row_numbers
from hazemark.operators.medians import lower_median
from tests.builders import at, get_executed_plan, make_df, collect_sorted_rows

INPUT_SCHEMA = "id int, name string, place string"


@pytest.fixture
def stored(spark):
    return make_df(spark, INPUT_SCHEMA, [(1, "one", "here"), (2, "two", "here")])


@pytest.fixture
def incoming(spark):
    return make_df(spark, INPUT_SCHEMA, [(2, None, "there"), (3, "three", "there")])


class TestMerge:
    def test_select_where_is_null_safe_and_empty_criteria_match_all(self, incoming):
        assert collect_sorted_rows(
            merge.select_where(incoming, {"name": None, "place": "there"}), "id"
        ) == [(2,)]
        assert collect_sorted_rows(merge.select_where(incoming, {}), "id") == [
            (2,),
            (3,),
        ]

    def test_upsert_overwrites_only_listed_columns_even_with_null(
        self, stored, incoming
    ):
        assert collect_sorted_rows(
            merge.upsert(stored, incoming, ["id"], ["name"])
        ) == [
            (1, "one", "here", "kept"),
            (2, None, "here", "updated"),
            (3, "three", "there", "inserted"),
        ]

    def test_upsert_rejects_duplicate_source_keys(self, stored, incoming):
        with pytest.raises(Exception, match="several rows for one key"):
            merge.upsert(stored, incoming.union(incoming), ["id"], ["name"]).collect()

    def test_update_never_inserts_and_skips_columns_missing_from_source(
        self, stored, incoming
    ):
        updated_df = merge.update_matching(
            stored, incoming.drop("name"), ["id"], ["name", "place"]
        )
        assert collect_sorted_rows(updated_df) == [
            (1, "one", "here", "kept"),
            (2, "two", "there", "updated"),
        ]

    def test_insert_if_absent_preserves_existing_rows(self, stored, incoming):
        merged_df = merge.insert_if_absent(stored, incoming, ["id"])
        assert collect_sorted_rows(merged_df, "name", "action") == [
            ("one", "kept"),
            ("three", "inserted"),
            ("two", "kept"),
        ]

    def test_strict_append_rejects_existing_and_duplicate_keys(self, stored, incoming):
        new_df = incoming.filter("id = 3")
        assert merge.append_strict(stored, new_df, ["id"]).count() == 3
        for conflicting_df in (incoming, new_df.union(new_df)):
            with pytest.raises(merge.KeyClashError):
                merge.append_strict(stored, conflicting_df, ["id"])

    def test_affected_rows_include_unchanged_matches(self, stored, incoming):
        affected_df = merge.get_affected_rows(
            stored, incoming.union(stored.filter("id = 1")), ["id"], ["name"]
        )
        assert collect_sorted_rows(
            affected_df, "id", "old_name", "action", "changed"
        ) == [
            (1, "one", "updated", False),
            (2, "two", "updated", True),
            (3, None, "inserted", True),
        ]

    def test_deduplication_keeps_one_entire_row_per_key(self, stored, incoming):
        duplicates_df = stored.union(incoming).filter("id = 2")
        assert collect_sorted_rows(
            merge.first_row_per_key(duplicates_df, ["id"], ["place"])
        ) == [(2, "two", "here")]
        assert collect_sorted_rows(
            merge.last_row_per_key(duplicates_df, ["id"], ["place"])
        ) == [(2, None, "there")]

    def test_orphan_check_ignores_null_foreign_keys(self, spark, stored):
        child_df = make_df(spark, "id int", [(1,), (None,), (9,), (9,)])
        assert collect_sorted_rows(find_orphan_keys(child_df, stored, "id")) == [(9, 2)]


class TestKeys:
    def test_row_numbers_are_consecutive_across_partitions(self, spark, settings):
        settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
        ids = random.Random(2).sample(range(-(2**61), 2**61), 500)
        numbered_df = add_row_numbers(
            make_df(spark, "id bigint", [(value,) for value in ids]),
            ["id"],
            "number",
            start=2**40,
        )
        assert len(numbered_df.inputFiles()) > 1
        assert collect_sorted_rows(numbered_df) == [
            (value, 2**40 + index) for index, value in enumerate(sorted(ids))
        ]

    @pytest.mark.parametrize("few_members", [0, 100])
    def test_reuses_lowest_existing_surrogate_key_without_filling_gaps(
        self, spark, few_members
    ):
        existing_df = make_df(
            spark, "sk bigint, name string", [(3, "b"), (9, "b"), (5, "gone")]
        )
        members_df = make_df(spark, "name string", [("c",), ("b",), ("a",)])
        keyed_df = assign_keys(members_df, existing_df, ["name"], "sk", few_members)
        assert collect_sorted_rows(keyed_df) == [
            ("a", 10, True),
            ("b", 3, False),
            ("c", 11, True),
        ]
        assert collect_sorted_rows(
            assign_keys(members_df, existing_df.limit(0), ["name"], "sk"), "sk"
        ) == [(1,), (2,), (3,)]


class TestJoins:
    @pytest.fixture
    def skewed(self, spark):
        """Return a skewed DataFrame where a third of the rows have key 0 and some keys are null."""
        key_expr = "case when id % 3 = 0 then 0 when id % 50 = 1 then null else id % 400 end as key"
        return spark.range(6000).selectExpr("id", key_expr)

    @pytest.fixture
    def lookup(self, spark):
        return spark.range(310).selectExpr("id % 300 as key", "id as label")

    @pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
    def test_salted_join_matches_unsalted_join(self, skewed, lookup, how):
        salted_df = salted_join(skewed, lookup, ["key"], ["id"], how, rows_per_salt=50)
        assert collect_sorted_rows(salted_df) == collect_sorted_rows(
            skewed.join(lookup, "key", how)
        )

    def test_salted_join_handles_mixed_int_and_bigint_keys(self, skewed, lookup):
        int_lookup_df = lookup.withColumn("key", col("key").cast("int"))
        salted_df = salted_join(
            skewed, int_lookup_df, ["key"], ["id"], rows_per_salt=50
        )
        assert collect_sorted_rows(salted_df) == collect_sorted_rows(
            skewed.join(int_lookup_df, "key")
        )

    def test_salted_join_distributes_hot_key_across_partitions(
        self, skewed, lookup, settings
    ):
        settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
        salted_df = salted_join(
            skewed, lookup, ["key"], ["id"], "left_semi", rows_per_salt=50
        )
        partition_sizes = [
            row["count"]
            for row in salted_df.groupBy(spark_partition_id()).count().collect()
        ]
        assert max(partition_sizes) < sum(partition_sizes) / 4

    def test_lookup_is_broadcast_only_within_threshold(self, skewed, lookup, settings):
        assert "_salt" not in get_executed_plan(
            join_lookup(skewed, lookup, ["key"], ["id"])
        )
        settings({"spark.sql.autoBroadcastJoinThreshold": 100})
        assert "_salt" in get_executed_plan(
            join_lookup(skewed, lookup, ["key"], ["id"])
        )

    def test_tiled_join_distributes_hot_key_pairs_across_partitions(
        self, spark, settings
    ):
        settings({"spark.sql.adaptive.enabled": False})
        left_df, right_df = (
            spark.range(260).selectExpr("if(id < 200, 0, id) as key", f"id as {side}")
            for side in "ab"
        )
        pairs_df = tiled_join(left_df, right_df, ["key"], tile_rows=20)
        assert collect_sorted_rows(pairs_df) == collect_sorted_rows(
            left_df.join(right_df, "key")
        )
        assert (
            max(
                count
                for _, count in pairs_df.groupBy(spark_partition_id()).count().collect()
            )
            < 200 * 200 / 4
        )


class TestOrdered:
    @pytest.fixture
    def timelines(self) -> dict[int, list[tuple]]:
        """Return time series by key: dense, sparse with nulls, constant, single-row, and a burst in a sparse day."""
        rng = random.Random(3)

        def make_timeline(
            num_rows: int, span_s: int, values: list, resample_prob: float
        ) -> list[tuple]:
            timestamps = [
                at("1969-12-30", seconds=second)
                for second in sorted(rng.sample(range(span_s), num_rows))
            ]
            sampled_values = accumulate(
                timestamps,
                lambda previous, _: (
                    rng.choice(values) if rng.random() < resample_prob else previous
                ),
                initial=1,
            )
            return list(zip(timestamps, sampled_values))

        return {
            1: make_timeline(900, 3 * 86400, [1, 2], 0.15),
            2: make_timeline(80, 30 * 86400, [1, 2, None], 0.5),
            3: make_timeline(100, 86400, [1], 0),
            4: make_timeline(1, 10, [1], 0),
            5: [*make_timeline(300, 400, [1, 2], 0.1), (at("1969-12-30T23:00"), 2)],
        }

    @pytest.fixture
    def blocks(self, spark, timelines):
        rows = [(key, *row) for key, timeline in timelines.items() for row in timeline]
        return ordered.assign_time_blocks(
            make_df(spark, "key int, time timestamp, value int", rows),
            ["key"],
            "time",
            20,
        )

    def test_dense_days_are_split_into_blocks_within_row_limit(self, blocks):
        assert (
            blocks.groupBy("key", ordered.BLOCK).count().agg(F.max("count")).first()[0]
            <= 20
        )

    def test_running_aggregates_cross_block_boundaries(self, blocks, timelines):
        result_df = ordered.add_preceding_sum(
            blocks, ["key"], ["time"], col("value"), "total"
        )
        result_df = ordered.add_preceding_max(
            result_df, ["key"], ["time"], col("time"), "previous"
        )
        result_df = ordered.add_following_min(
            result_df, ["key"], ["time"], col("time"), "next"
        )
        expected = []
        for key, timeline in timelines.items():
            timestamps = [timestamp for timestamp, _ in timeline]
            totals = accumulate((value or 0 for _, value in timeline), initial=0)
            expected += [
                (key, *row)
                for row in zip(
                    timestamps, totals, [None, *timestamps], [*timestamps[1:], None]
                )
            ]
        assert (
            collect_sorted_rows(result_df, "key", "time", "total", "previous", "next")
            == expected
        )

    def test_spacings_match_reference_implementation(self, blocks, timelines):
        assert collect_sorted_rows(ordered.spacings(blocks, ["key"], "time")) == [
            (key, earlier, (later - earlier).total_seconds() * 10**6)
            for key, timeline in timelines.items()
            for (earlier, _), (later, _) in pairwise(timeline)
        ]

    @pytest.mark.parametrize("min_rows", [1, 2, 6])
    def test_constant_runs_match_reference_implementation(
        self, blocks, timelines, min_rows
    ):
        runs = [
            (key, list(run))
            for key, rows in timelines.items()
            for _, run in groupby(rows, lambda row: row[1])
        ]
        expected = [
            (key, run[0][0], *run[-1], len(run))
            for key, run in runs
            if len(run) >= min_rows
        ]
        runs_df = ordered.find_constant_runs(blocks, ["key"], "time", "value", min_rows)
        assert (
            collect_sorted_rows(
                runs_df, "key", "run_start", "run_end", "value", "row_count"
            )
            == expected
        )

    def test_ties_share_a_rank_and_leave_a_gap(self, spark):
        scores = [
            ("a", 7.5),
            ("a", 7.5),
            ("a", 7.25),
            ("a", -0.5),
            ("a", 300),
            ("b", 1),
        ]
        ranked_df = ordered.rank_descending(
            make_df(spark, "key string, score double", scores), ["key"], "score", "rank"
        )
        assert [rank for *_, rank in collect_sorted_rows(ranked_df)] == [
            5,
            4,
            2,
            2,
            1,
            1,
        ]


def test_weighted_medians_are_exact(spark):
    rng = random.Random(4)
    groups = {
        key: [(rng.randint(-spread, spread), rng.randint(1, 4)) for _ in range(size)]
        for key, (size, spread) in enumerate(
            [(1, 5), (2, 10**10), (40, 3), (300, 10**6), (301, 10**10)]
        )
    }
    histogram_df = make_df(
        spark,
        "key int, value bigint, n bigint",
        [(key, *row) for key in groups for row in groups[key]],
    )
    assert collect_sorted_rows(
        lower_median(histogram_df, ["key"], "value", "n", "median")
    ) == [
        (
            key,
            statistics.median_low(
                [value for value, weight in rows for _ in range(weight)]
            ),
        )
        for key, rows in groups.items()
    ]


def test_connected_components_handle_chain_and_star_graphs_across_partitions(spark):
    nodes = random.Random(5).sample(range(-(10**12), 10**12), 900)
    chain = nodes[:600]
    star = nodes[600:898]
    pair = nodes[898:]
    edges = [
        *pairwise(chain),
        *[(star[0], spoke) for spoke in star],
        tuple(pair),
        tuple(pair),
    ]
    components: dict[int, set] = {}
    labels_df = connected_components(
        make_df(spark, "a bigint, b bigint", edges), partitions=4, links_at_once=20
    )
    for node, label in collect_sorted_rows(labels_df):
        components.setdefault(label, set()).add(node)
    assert sorted(components.values(), key=len) == [set(pair), set(star), set(chain)]
    assert all(label in members for label, members in components.items())
