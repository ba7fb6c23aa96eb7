"""Test the generic operators against brute-force implementations, with and without hot keys."""

import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from claimhouse.operators import ordered
from claimhouse.operators.changes import upsert_latest, find_new_rows, update_where
from claimhouse.operators.latest import get_latest_rows, get_min_row_per_key
from claimhouse.operators.numbering import SLICE_ID, number_rows, range_partition_rows
from claimhouse.operators.quantiles import exact_percentiles
from claimhouse.operators.sampling import random_sample
from claimhouse.operators.skew import (
    HOT_KEY_ROWS_SETTING,
    NO_HOT_KEYS,
    find_hot_keys,
    skew_join,
    join_small_table,
    repartition_hot_duplicates,
    with_group_aggregates,
)
from claimhouse.runtime.scans import estimate_size_bytes, get_row_count_upper_bound
from claimhouse.runtime.scratch import materialize
from tests.support import assert_same_rows, make_df, rows_of, session_settings

pytestmark = pytest.mark.usefixtures("like_a_cluster")


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame: 40% of keys are 1, 20% are null, and most values are null."""
    rng = random.Random(1)
    keys = [1] * 240 + [None] * 120 + [rng.randrange(2, 80) for _ in range(240)]
    rng.shuffle(keys)
    values = [rng.randrange(-9, 99) if rng.random() < 0.06 else None for _ in keys]
    return make_df(
        spark, key=keys, turn=list(range(len(keys))), value=values
    ).repartition(8, "turn")


def max_partition_fraction(df):
    sizes = Counter(
        row[-1] for row in df.withColumn("task", F.spark_partition_id()).collect()
    )
    return max(sizes.values()) / sizes.total()


def test_find_hot_keys_returns_only_keys_above_threshold(skewed):
    hot_keys = find_hot_keys(skewed, "key")
    assert set(rows_of(skewed.filter(hot_keys.include(["key"])).select("key"))) == {
        (1,),
        (None,),
    }


def test_sampling_detects_hot_key_at_default_threshold(spark):
    df = spark.range(3_000_000).select(
        F.when(F.col("id") >= 1_000_000, F.col("id")).alias("key")
    )
    with session_settings(spark, {HOT_KEY_ROWS_SETTING: "100000"}):
        assert len(find_hot_keys(df, "key").hashes) == 1
        assert not find_hot_keys(spark.range(3_000_000), "id")


@pytest.mark.parametrize("how", ["left", "inner", "left_anti"])
def test_salted_join_matches_plain_join(spark, skewed, how):
    lookup_df = make_df(
        spark, key=pa.array([1, 2, 3, None], pa.int32()), label=list("abcd")
    )
    salted_df = skew_join(skewed, [lookup_df], "key", find_hot_keys(skewed, "key"), how)
    assert_same_rows(salted_df, rows_of(skewed.join(lookup_df, "key", how)))


@pytest.mark.parametrize("how", ["left", "left_anti"])
def test_skew_join_distributes_hot_null_keys_without_matching_or_salting(
    spark, capsys, how
):
    ids_df = spark.range(6400, numPartitions=64)
    df = ids_df.select(F.when(F.col("id") >= 3200, F.col("id") - 3200).alias("key"))
    lookup_df = spark.range(100).groupBy(F.col("id").alias("key")).count()
    joined_df = skew_join(df, [lookup_df], "key", find_hot_keys(df, "key"), how)
    joined_df.explain()
    assert "_salt" not in capsys.readouterr().out
    assert max_partition_fraction(joined_df) < 0.25
    assert_same_rows(joined_df, rows_of(df.join(lookup_df, "key", how)))


@pytest.mark.parametrize(("table_rows", "broadcast"), [(100, True), (2_000_000, False)])
def test_lookup_table_is_broadcast_only_when_small(
    spark, skewed, capsys, table_rows, broadcast
):
    lookup_df = spark.range(table_rows).select(
        F.col("id").alias("key"), (-F.col("id")).alias("minus")
    )
    joined_df = join_small_table(skewed, lookup_df, "key")
    joined_df.explain()
    assert ("BroadcastHashJoin" in capsys.readouterr().out) == broadcast
    assert_same_rows(
        joined_df.select("turn", "minus"), rows_of(skewed.select("turn", -F.col("key")))
    )


def test_skew_join_distributes_duplicate_rows_across_partitions(spark):
    df = spark.range(6400, numPartitions=64).select(
        F.least("id", F.lit(0)).alias("key")
    )
    lookup_df = make_df(spark, key=[0], label=["a"])
    assert max_partition_fraction(skew_join(df, [lookup_df], "key", NO_HOT_KEYS)) == 1
    assert (
        max_partition_fraction(
            skew_join(df, [lookup_df], "key", find_hot_keys(df, "key"))
        )
        < 0.3
    )


def test_skew_join_partitioning_is_deterministic_when_retry_reorders_rows(
    spark, skewed
):
    lookup_df = make_df(spark, key=[1], label=["a"])
    hot_keys = find_hot_keys(skewed, "key")
    first_df, retried_df = (
        skew_join(
            skewed.sortWithinPartitions(order), [lookup_df], "key", hot_keys
        ).select("turn", F.spark_partition_id())
        for order in (F.asc("turn"), F.desc("turn"))
    )
    assert_same_rows(retried_df, rows_of(first_df))


def test_colocated_duplicates_are_repartitioned_unchanged(spark):
    key_col = F.greatest("id", F.lit(1002))
    df = spark.range(3000, numPartitions=3).select(
        key_col.alias("key"), F.lit(None).alias("gap")
    )
    repartitioned_df = repartition_hot_duplicates(df, find_hot_keys(df, "key"))
    assert max_partition_fraction(repartitioned_df.filter("key = 1002")) < 0.13
    assert_same_rows(repartitioned_df, rows_of(df))


def test_group_aggregates_with_hot_keys_match_window_aggregates(skewed):
    result_df = with_group_aggregates(
        skewed, "key", find_hot_keys(skewed, "key"), top=F.max("value")
    )
    expected_df = skewed.withColumn(
        "top", F.max("value").over(Window.partitionBy("key"))
    )
    assert_same_rows(result_df, rows_of(expected_df))


@pytest.mark.parametrize("sliced", [False, True])
def test_ordered_window_functions_match_brute_force(skewed, sliced):
    hot_keys = find_hot_keys(skewed, "key") if sliced else NO_HOT_KEYS
    result = ordered.OrderedGroups.of(skewed, ["key"], [F.desc("turn")], hot_keys).add(
        place=ordered.row_number(),
        so_far=ordered.running_sum("value"),
        whole=ordered.group_sum("value"),
        before=ordered.previous_non_null("value"),
        after=ordered.next_non_null("value"),
    )

    def get_non_nulls(rows):
        return [row.value for row in rows if row.value is not None]

    rows = sorted(skewed.collect(), key=lambda row: -row.turn)
    expected = []
    for key in {row.key for row in rows}:
        group = [row for row in rows if row.key == key]
        for i, row in enumerate(group):
            sums = [
                sum(v) if v else None
                for v in (get_non_nulls(group[: i + 1]), get_non_nulls(group))
            ]
            before = [None, *get_non_nulls(group[:i])][-1]
            after = [*get_non_nulls(group[i + 1 :]), None][0]
            expected.append((*row, i + 1, *sums, before, after))
    assert_same_rows(result.rows(), expected)


def test_hot_group_is_split_across_partitions(skewed):
    groups = ordered.OrderedGroups.of(
        skewed, ["key"], ["turn"], find_hot_keys(skewed, "key")
    )
    assert max_partition_fraction(groups.add(place=ordered.row_number()).rows()) < 0.2


def test_range_partitioning_splits_duplicate_rows_evenly(spark):
    duplicates_df = spark.range(8000, numPartitions=16).select(
        F.lit("same").alias("text")
    )
    sizes = (
        range_partition_rows(duplicates_df, ["text"])
        .groupBy(SLICE_ID)
        .count()
        .collect()
    )
    assert max(size for _, size in sizes) <= 2000


def test_range_partitioning_balances_weighted_rows_by_expanded_count(spark):
    weights = [1] * 50 + [32, 33, 64, 100_000]
    partitioned_df = range_partition_rows(
        make_df(spark, key=list(range(54)), copies=weights), ["key"]
    )
    assert_same_rows(partitioned_df.groupBy("key").count(), list(enumerate(weights)))
    assert (
        max(size for _, size in partitioned_df.groupBy(SLICE_ID).count().collect())
        < 20_000
    )


def test_row_numbers_match_global_window(skewed):
    order = [F.asc_nulls_last("key"), F.desc("turn")]
    numbered_df, row_count = number_rows(skewed, order, "n", first=101)
    expected_df = skewed.select(F.row_number().over(Window.orderBy(*order)) + 100, "*")
    assert row_count == 600
    assert_same_rows(numbered_df, rows_of(expected_df))


def test_exact_percentiles_use_nearest_rank(spark):
    groups = {size: [n // 2 for n in range(size)] for size in (1, 2, 3, 4, 10, 11, 200)}
    keys, values = zip(
        *((key, v) for key, group in groups.items() for v in [*group, None])
    )
    df = make_df(spark, key=keys, value=values)
    hot_keys = find_hot_keys(df, "key")
    result_df = exact_percentiles(df, ["key"], "value", {"a": 25, "b": 90}, hot_keys)

    def percentile(group, percent):
        return min(
            v for v in group if sum(x <= v for x in group) * 100 >= percent * len(group)
        )

    assert_same_rows(
        result_df,
        [
            (k, k, sum(g) / k, percentile(g, 25), percentile(g, 90))
            for k, g in groups.items()
        ],
    )


@pytest.mark.parametrize(
    ("nulls_latest", "winner"), [(True, (None, "a")), (False, (2, "c"))]
)
def test_get_latest_rows_takes_all_columns_from_one_row(spark, nulls_latest, winner):
    df = make_df(
        spark, key=[1] * 5, time=[1, 2, 2, 2, None], text=["z", "b", "c", None, "a"]
    )
    latest_df = get_latest_rows(
        df, ["key"], ["time"], ["text"], nulls_latest=nulls_latest
    )
    assert rows_of(latest_df) == [(1, *winner)]


def test_update_where_skips_rows_with_false_or_null_condition(spark):
    df = make_df(spark, size=[1, 5, None], label=["a", "b", "c"])
    updated_df = update_where(
        df, F.col("size") > 2, {"size": F.lit(0), "label": F.lit("big")}
    )
    assert rows_of(updated_df) == [(1, "a"), (0, "big"), (None, "c")]


def test_scd_type_0_inserts_all_rows_for_new_keys_and_is_null_safe(spark):
    existing_df = make_df(spark, key=[1, None], text=["old", "old"])
    incoming_df = make_df(spark, key=[1, None, 2, 2], text=["new"] * 4)
    assert rows_of(find_new_rows(existing_df, incoming_df, "key")) == [(2, "new")] * 2


def test_scd_type_1_upsert_is_independent_of_arrival_order(spark):
    first_df = make_df(spark, key=[1, 2, 3], time=[5, 5, 5], text=["a", "b", "c"])
    second_df = make_df(
        spark, key=[1, 2, 4], time=[4, 6, 1], text=["older", "newer", "new"]
    )
    expected = [(1, 5, "a"), (2, 6, "newer"), (3, 5, "c"), (4, 1, "new")]
    assert_same_rows(upsert_latest(first_df, second_df, "key", ["time"]), expected)
    assert_same_rows(upsert_latest(second_df, first_df, "key", ["time"]), expected)


def test_random_sample_depends_on_seed_but_not_partitioning(skewed):
    sampled_rows = rows_of(random_sample(skewed, 70, seed=1))
    assert len(set(sampled_rows)) == 70
    assert set(sampled_rows) <= set(rows_of(skewed))
    assert_same_rows(random_sample(skewed.repartition(3), 70, seed=1), sampled_rows)
    assert set(rows_of(random_sample(skewed, 70, seed=2))) != set(sampled_rows)


def test_random_sample_is_unbiased_on_periodic_input(spark):
    df = make_df(spark, x=[n // 2 for n in range(4000)], y=[0, 1] * 2000)
    assert random_sample(df, 2000).agg(F.avg("y")).first()[0] == pytest.approx(
        0.5, abs=0.04
    )


@pytest.mark.parametrize(("size", "drawn"), [(0, 0), (2, 2), (3, 3), (9, 3)])
def test_random_sample_counts_duplicate_rows_separately(spark, size, drawn):
    assert rows_of(random_sample(make_df(spark, x=[1, 1, 1]), size)) == [(1,)] * drawn


def test_hot_key_is_detected_in_highly_compressed_data(spark):
    lines_df = materialize(spark.range(2_000_000).select(F.lit(7).alias("claimid")))
    assert estimate_size_bytes(lines_df) < 100_000
    assert find_hot_keys(lines_df, "claimid")


def test_footer_row_count_bounds_only_plans_that_cannot_add_rows(spark):
    materialized_df = materialize(make_df(spark, x=[1, 2, 3]))
    assert get_row_count_upper_bound(materialized_df.filter("x > 1").distinct()) == 3
    assert (
        get_row_count_upper_bound(materialized_df.select(F.explode(F.array("x", "x"))))
        is None
    )
    assert get_row_count_upper_bound(materialized_df.union(materialized_df)) is None


def test_get_min_row_per_key_sorts_nulls_last(spark):
    df = make_df(spark, key=[None, None, None], a=[None, 2, 2], b=["a", None, "z"])
    assert rows_of(get_min_row_per_key(df, "key")) == [(None, 2, "z")]
