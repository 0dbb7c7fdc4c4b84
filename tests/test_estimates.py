"""Tests that compare sketch estimates and samples with exact results."""

from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col, lit, md5, timestamp_seconds, when

from ledgergate.jobs.summaries import DailySketches, IdBloomFilter
from ledgergate.operators import gate
from ledgergate.plans import ledger, quality, topic
from ledgergate.reports import routing, verdicts
from ledgergate.sources.tables import FEED, HISTORY, LANDED, MESSAGES
from tests.builders import to_multiset, collect_records


@pytest.fixture(params=["data_dir", "awkward_dir", "empty_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_distinct_counts_are_within_five_percent(spark, folder):
    rows_by_day = defaultdict(list)
    for row in collect_records(LANDED.read(spark, folder)):
        rows_by_day[row["kafka_timestamp"].date()].append(row)

    def count_distinct(field: str, end_date: date, window_days: int = 1) -> int:
        return len(
            {
                row[field]
                for n in range(window_days)
                for row in rows_by_day.get(end_date - timedelta(n), [])
            }
            - {None}
        )

    estimates = collect_records(topic.approx_distinct_counts(spark, folder))
    assert {row["landed_day"]: row["row_count"] for row in estimates} == {
        day: len(rows) for day, rows in rows_by_day.items()
    }
    for row in estimates:
        day = row["landed_day"]
        exact = [
            count_distinct("event_id", day),
            count_distinct("account_id", day),
            count_distinct("account_id", day, 7),
        ]
        assert [row["event_ids"], row["accounts"], row["accounts_7d"]] == pytest.approx(
            exact, rel=0.05, abs=2
        )


def test_daily_sketches_estimate_counts_for_date_range(spark, tmp_path):
    landed_df = spark.range(300_000).select(
        timestamp_seconds(col("id") % 3 * 86_400).alias("kafka_timestamp"),
        col("id").cast("string").alias("event_id"),
        lit(None).cast("string").alias("account_id"),
    )
    sketches = DailySketches(str(tmp_path / "days"))
    sketches.write(landed_df)
    [row] = collect_records(sketches.between(spark, date(1970, 1, 2), date(1970, 1, 9)))
    assert row == {
        "row_count": 200_000,
        "event_ids": pytest.approx(200_000, rel=0.05),
        "accounts": 0,
    }
    assert sum(path.stat().st_size for path in tmp_path.rglob("*.parquet")) < 50_000


def test_quantile_rank_error_is_within_tolerance(spark, folder):
    amounts_by_group = defaultdict(list)
    for row in collect_records(HISTORY.read(spark, folder).distinct()):
        amounts_by_group[row["event_type"], row["source"]].append(row["amount"])
    estimates = collect_records(ledger.approx_amount_quantiles(spark, folder))
    assert len(estimates) == len(amounts_by_group)
    for row in estimates:
        amounts = amounts_by_group[row["event_type"], row["source"]]
        assert (row["entries"], row["min_amount"], row["max_amount"]) == (
            len(amounts),
            min(amounts),
            max(amounts),
        )
        for name, quantile in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            assert row[name] in amounts
            assert (
                sum(amount < row[name] for amount in amounts)
                <= (quantile + 0.001) * len(amounts) + 1
            )
            assert (
                sum(amount <= row[name] for amount in amounts)
                >= (quantile - 0.001) * len(amounts) - 1
            )


def assert_heavy_keys(estimates_df, messages_df) -> None:
    exact_counts = Counter(
        row["msg_key"].decode()
        for row in collect_records(messages_df.select("msg_key").dropna())
    )
    estimates_by_key = {
        row["account_key"]: row for row in collect_records(estimates_df)
    }
    keyed_count = exact_counts.total()
    assert {
        key for key, count in exact_counts.items() if count >= 0.01 * keyed_count
    } <= set(estimates_by_key)
    for key, row in estimates_by_key.items():
        assert (
            exact_counts[key] >= 0.005 * keyed_count
            and row["keyed_messages"] == keyed_count
        )
        assert abs(row["messages"] - exact_counts[key]) <= 0.0025 * keyed_count


def test_finds_heavy_keys_in_topic(spark, folder):
    assert_heavy_keys(
        topic.approx_heavy_keys(spark, folder), MESSAGES.read(spark, folder)
    )


def test_finds_heavy_keys_when_cardinality_exceeds_sketch_capacity(spark):
    id_col = col("id")
    key = (
        when(id_col % 100 < 30, id_col % 100)
        .when(id_col % 250 == 99, -1)
        .otherwise(id_col + 100)
    )
    messages_df = spark.range(200_000, numPartitions=7).select(
        key.cast("string").cast("binary").alias("msg_key")
    )
    assert_heavy_keys(routing.estimate_heavy_keys(messages_df), messages_df)


def test_no_heavy_keys_for_empty_topic_or_null_keys(spark, empty_dir):
    assert topic.approx_heavy_keys(spark, empty_dir).isEmpty()
    assert routing.estimate_heavy_keys(
        spark.range(3).select(lit(None).cast("binary").alias("msg_key"))
    ).isEmpty()


def test_bloom_filter_has_no_false_negatives(spark, folder):
    accepted_ids = {
        row["event_id"] for row in collect_records(HISTORY.read(spark, folder))
    }
    results = collect_records(quality.seen_id_screen(spark, folder))
    assert all(row["maybe_seen"] for row in results if row["event_id"] in accepted_ids)
    new_id_flags = [
        row["maybe_seen"] for row in results if row["event_id"] not in accepted_ids
    ]
    assert sum(new_id_flags) <= 0.01 * len(new_id_flags) + 10


def test_bloom_filter_is_compact_with_low_false_positive_rate(
    spark, no_broadcast, tmp_path
):
    def make_ids(start: int):
        return spark.range(start, start + 100_000).select(
            md5(col("id").cast("string")).alias("event_id")
        )

    bloom_filter = IdBloomFilter(str(tmp_path))
    bloom_filter.write(make_ids(0))
    assert bloom_filter.screen(make_ids(0)).where("not maybe_seen").isEmpty()
    assert bloom_filter.screen(make_ids(100_000)).where("maybe_seen").count() < 300
    assert (
        sum(path.stat().st_size for path in tmp_path.rglob("*.parquet")) < 3 * 100_000
    )


def test_review_sample_has_exact_stratum_sizes_and_correct_reasons(spark, folder):
    rejected_by_id = {
        row["row_id"]: row
        for row in collect_records(
            gate.split_events(FEED.read(spark, folder), ["row_id"])[1]
        )
    }
    reason_counts = Counter(row["reason_code"] for row in rejected_by_id.values())
    sample = collect_records(quality.reject_review_sample(spark, folder))
    assert Counter(row["reason_code"] for row in sample) == {
        code: min(n, 50) for code, n in reason_counts.items()
    }
    for row in sample:
        assert row["reason_detail"] == rejected_by_id[row["row_id"]]["reason_detail"]
        assert row["weight"] == reason_counts[row["reason_code"]] / min(
            row["reason_rows"], 50
        )


def test_review_sample_is_unbiased_and_deterministic(spark):
    rejected_df = spark.range(10_000).select(
        col("id").alias("row_id"),
        lit("A").alias("reason_code"),
        lit("a").alias("reason_detail"),
    )
    sample_df = verdicts.sample_rejected_rows(rejected_df, size=400)
    assert to_multiset(sample_df) == to_multiset(
        verdicts.sample_rejected_rows(rejected_df.repartition(7), size=400)
    )
    assert 150 < sample_df.where("row_id < 5000").count() < 250
