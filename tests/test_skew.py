"""Tests that skew-aware operators match native Spark results and keep partitions balanced."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    lag,
    lead,
    lit,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from ledgergate.operators import sliced_window as sliced
from ledgergate.operators.components import connected_components
from ledgergate.operators.skew import flag_first_per_key, skew_join
from ledgergate.operators.sliced_window import SlicedWindow
from ledgergate.session import using
from tests.builders import to_multiset, make_df, collect_records

ROWS, TASKS = 30_000, 16


@pytest.fixture
def many_tasks(spark, no_broadcast):
    """Disable AQE so shuffle partitions are not coalesced, as they would be too large to merge on a cluster."""
    settings = {
        "spark.sql.shuffle.partitions": TASKS,
        "spark.sql.adaptive.enabled": False,
    }
    with using(spark, settings):
        yield


@pytest.fixture
def skewed(spark) -> DataFrame:
    """Return skewed data: a third of the rows have key 0, a sixth have a null key, and half share one time."""
    row_id = col("id")
    key = when(row_id % 3 == 0, 0).when(row_id % 6 != 1, row_id % 997 + 1)
    time = when(row_id % 2 == 0, 5).when(row_id % 7 != 0, F.hash(row_id) % 1000)
    return spark.range(ROWS, numPartitions=8).withColumns(
        {"key": key, "time": time, "value": row_id % 11}
    )


def assert_balanced(df: DataFrame) -> None:
    records = collect_records(
        df.select(spark_partition_id().alias("task"), F.hash("*")).toDF("task", "hash")
    )
    max_partition_size = max(
        sum(row["task"] == partition_id for row in records)
        for partition_id in range(TASKS)
    )
    assert max_partition_size < 2.5 * len(records) / TASKS


def test_flag_first_per_key_matches_row_number_and_is_balanced(skewed, many_tasks):
    flagged_df = flag_first_per_key(
        skewed, [col("key")], [col("time"), col("id")], "first"
    )
    expected_flag = (
        row_number().over(Window.partitionBy("key").orderBy("time", "id")) == 1
    )
    assert to_multiset(flagged_df) == to_multiset(
        skewed.withColumn("first", expected_flag)
    )
    assert_balanced(flagged_df)


def test_flag_first_per_key_balances_identical_rows(spark, many_tasks):
    duplicates_df = spark.range(ROWS, numPartitions=64).select(
        greatest("id", lit(2 * ROWS // 3)).alias("high")
    )
    duplicates_df = duplicates_df.select((col("high") * 2).alias("key"))
    flagged_df = flag_first_per_key(duplicates_df, [col("key")], [col("key")], "first")
    assert flagged_df.where("first").count() == duplicates_df.distinct().count()
    assert_balanced(flagged_df)


@pytest.mark.parametrize("how", ["left", "inner"])
def test_skew_join_matches_native_join_and_is_balanced(spark, skewed, many_tasks, how):
    lookup_df = spark.range(0, 1000, 2).select(
        col("id").alias("key"), (col("id") * 10).alias("found")
    )
    joined_df = skew_join(skewed, lookup_df, ["key"], ["id"], how)
    assert to_multiset(joined_df) == to_multiset(skewed.join(lookup_df, "key", how))
    assert_balanced(joined_df)


@pytest.mark.parametrize("sampled", ["true", "id < 2000", "false"])
def test_sliced_window_matches_native_window_for_any_slice_boundaries(
    skewed, many_tasks, sampled
):
    value = col("value")
    ordered_window = Window.partitionBy("key").orderBy("time", "id")
    key_window = Window.partitionBy("key")
    cases = {
        "place": (sliced.position(), row_number().over(ordered_window)),
        "size": (sliced.key_row_count(), count("*").over(key_window)),
        "so_far": (sliced.running_sum(value), F.sum(value).over(ordered_window)),
        "peak": (sliced.running_max(col("time")), F.max("time").over(ordered_window)),
        "least": (
            sliced.aggregate_over_key(F.min, col("time")),
            F.min("time").over(key_window),
        ),
        "before": (
            sliced.previous("id", "time"),
            lag(struct("id", "time")).over(ordered_window),
        ),
        "after": (sliced.lead_row("id"), lead(struct("id")).over(ordered_window)),
    }
    sliced_window = SlicedWindow(skewed.where(sampled), ["key"], ["time", "id"])
    actual_df = sliced_window.measure(
        skewed, **{name: case[0] for name, case in cases.items()}
    )
    expected_df = skewed.withColumns({name: case[1] for name, case in cases.items()})
    assert Counter(actual_df.select(*expected_df.columns).collect()) == Counter(
        expected_df.collect()
    )
    if sampled == "true":
        assert_balanced(actual_df)


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = Random(0)
    chain_edges = [(n, n + 1) for n in range(500)]
    star_edges = [(1000, 1001 + n) for n in range(300)]
    random_edges = [
        (rng.randrange(2000, 2400), rng.randrange(2400, 2800)) for _ in range(300)
    ]
    edges = chain_edges + star_edges + random_edges

    expected = {}
    for a, b in edges:
        merged = expected.get(a, {a}) | expected.get(b, {b})
        expected.update(dict.fromkeys(merged, merged))
    actual = {}
    for row in collect_records(
        connected_components(
            make_df(spark, [{"a": a, "b": b} for a, b in edges], "a int, b int")
        )
    ):
        actual.setdefault(row["component"], set()).add(row["vertex"])
    assert set(map(frozenset, actual.values())) == set(
        map(frozenset, expected.values())
    )
