"""Tests that the accepted-ID index stays in sync with its table and is joined without being shuffled."""

import pytest
from pyspark.sql import DataFrameWriter

from ledgergate import GateRules, model
from ledgergate.jobs.gating import gate_against_accepted
from ledgergate.session import using
from ledgergate.sources.accepted_ids import LOOKUP_SETTINGS, accepted_ids
from tests.builders import column, event, feed, typed_event, uuid, write_file
from tests.stops import stopped_at_move


def accept(table_dir, name: str, entries: dict[int, int]) -> None:
    """Write a file of accepted rows from a mapping of entry ID to event number."""
    write_file(
        table_dir,
        name,
        [typed_event(n, entry_id=entry_id) for entry_id, n in entries.items()],
        model.HISTORY_SCHEMA,
    )


def known(spark, table_dir, **options) -> tuple[dict[str, int], int | None]:
    lookup_df = feed(spark, [*map(event, (1, 1, 2, 3, 4)), event(event_id=None)])
    with accepted_ids(spark, table_dir, **options) as index:
        matches = index.first_entries(lookup_df).collect()
    assert len(matches) == len(dict(matches))
    return dict(matches), index.last_entry_id


def list_index_files(table_dir) -> set:
    return set(table_dir.glob("_ids/*/*.parquet"))


@pytest.mark.parametrize(
    "buckets", [3, 4, 9], ids=["fewer", "as many as partitions", "more"]
)
def test_lookup_does_not_shuffle_history(spark, no_broadcast, tmp_path, buckets):
    accept(tmp_path, "first", {n: n for n in range(100)})
    with accepted_ids(spark, tmp_path, buckets) as index:
        matches_df = index.first_entries(feed(spark, [event(1), event(200)]))
        plan = matches_df._jdf.queryExecution().executedPlan().toString()
        assert dict(matches_df.collect()) == {uuid(1): 1}
    plan_above_scan, _, plan_from_scan = plan.partition("FileScan parquet")
    assert "SortMergeJoin" in plan_above_scan and "Exchange" not in plan_above_scan
    assert "Bucketed: true" in plan_from_scan.splitlines()[0]
    assert not [
        table
        for table in spark.catalog.listTables()
        if table.name.startswith("accepted")
    ]


def test_index_update_reads_only_new_files(spark, tmp_path):
    accept(tmp_path, "first", {7: 1, 8: 1, 9: 2})
    assert known(spark, tmp_path) == ({uuid(1): 7, uuid(2): 9}, 9)
    files_before = list_index_files(tmp_path)
    # Corrupt the file so that any attempt to re-read it fails.
    (tmp_path / "first.parquet").write_bytes(b"no longer Parquet")
    assert known(spark, tmp_path)[1] == 9 and list_index_files(tmp_path) == files_before
    accept(tmp_path, "second", {3: 2, 4: 3})
    assert known(spark, tmp_path) == ({uuid(1): 7, uuid(2): 3, uuid(3): 4}, 9)


def test_deleting_file_removes_its_ids_from_index(spark, tmp_path):
    accept(tmp_path, "first", {1: 1})
    accept(tmp_path, "second", {2: 2})
    known(spark, tmp_path)
    (tmp_path / "second.parquet").unlink()
    assert known(spark, tmp_path) == ({uuid(1): 1}, 1)


def test_interrupted_append_is_safe_to_retry(spark, monkeypatch, tmp_path):
    accept(tmp_path, "first", {1: 1})
    known(spark, tmp_path)
    accept(tmp_path, "second", {2: 2})
    with stopped_at_move(monkeypatch, 0):
        known(spark, tmp_path)
    assert known(spark, tmp_path) == ({uuid(1): 1, uuid(2): 2}, 2)


def test_index_is_compacted_after_too_many_appends(spark, monkeypatch, tmp_path):
    monkeypatch.setattr("ledgergate.sources.accepted_ids.MAX_ADDITIONS", 2)
    row_and_file_counts = []
    for n in range(3):
        accept(tmp_path, f"run-{n}", {n: n})
        with accepted_ids(spark, tmp_path, buckets=1) as index:
            row_and_file_counts.append(
                (index.rows.count(), len(index.rows.inputFiles()))
            )
    assert row_and_file_counts == [(1, 1), (2, 2), (3, 1)]


def test_compaction_avoids_history_scan_and_shuffle_and_recovers_from_crash(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr("ledgergate.sources.accepted_ids.MAX_ADDITIONS", 1)
    plans = []
    original_insert = DataFrameWriter.insertInto

    def capture_plan_and_insert(writer, table):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_insert(writer, table)

    monkeypatch.setattr(DataFrameWriter, "insertInto", capture_plan_and_insert)
    accept(tmp_path, "first", {n: n % 40 for n in range(100, 180)})
    known(spark, tmp_path, buckets=3)
    # Corrupt the file so that any attempt to re-read it fails.
    (tmp_path / "first.parquet").write_bytes(b"no longer Parquet")
    accept(tmp_path, "second", {5: 1, 200: 2, 201: 40})
    with stopped_at_move(monkeypatch, 0):
        known(spark, tmp_path)
    assert known(spark, tmp_path) == (
        {uuid(1): 5, uuid(2): 122, uuid(3): 123, uuid(4): 124},
        201,
    )
    assert "Bucketed: true" in plans[-1] and "Exchange" not in plans[-1]
    with accepted_ids(spark, tmp_path) as index:
        assert (index.rows.count(), len(index.rows.inputFiles())) == (41, 3)


def test_first_run_creates_accepted_table(spark, tmp_path):
    accepted_dir = tmp_path / "accepted"
    for run, event_numbers in enumerate([(1, 2), (2, 3)]):
        gate_against_accepted(
            feed(spark, list(map(event, event_numbers))),
            accepted_dir,
            tmp_path / f"rejected-{run}",
        )
    assert column(spark.read.parquet(str(accepted_dir)), "event_id", "entry_id") == [
        uuid(1),
        uuid(2),
        uuid(3),
    ]


@pytest.mark.parametrize(
    "limit, join", [(None, "ShuffledHashJoin"), ("1b", "SortMergeJoin")]
)
def test_history_is_sorted_only_when_lookup_is_too_large_for_hash_join(
    spark, no_broadcast, tmp_path, limit, join
):
    accept(tmp_path, "first", {n: n for n in range(100)})
    with using(
        spark, dict.fromkeys(LOOKUP_SETTINGS, limit) if limit else {}
    ), accepted_ids(spark, tmp_path) as index:
        matches_df = index.first_entries(feed(spark, list(map(event, range(98, 120)))))
        assert dict(matches_df.collect()) == {uuid(98): 98, uuid(99): 99}
    plan_above_scan = (
        matches_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("FileScan parquet")[0]
    )
    assert join in plan_above_scan and "Exchange" not in plan_above_scan
    assert ("Sort [" in plan_above_scan) == bool(limit)


def test_bucket_count_doubles_as_index_grows_unless_set_explicitly(
    spark, monkeypatch, tmp_path
):
    accept(tmp_path, "first", {n: n for n in range(2, 2000)})
    known(spark, tmp_path, buckets=3)
    index_bytes = sum(path.stat().st_size for path in list_index_files(tmp_path))
    monkeypatch.setattr(
        "ledgergate.sources.accepted_ids.MAX_BUCKET_BYTES", index_bytes // 8
    )
    # Corrupt the file so that any attempt to re-read it fails.
    (tmp_path / "first.parquet").write_bytes(b"no longer Parquet")
    for entry_id, num_buckets, expected in [(2000, 3, (3, 4)), (2001, None, (12, 12))]:
        accept(tmp_path, f"run-{entry_id}", {entry_id: 1})
        with accepted_ids(spark, tmp_path, num_buckets) as index:
            assert (index.buckets, len(index.rows.inputFiles())) == expected
    with using(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}), accepted_ids(
        spark, tmp_path
    ) as index:
        matches = dict(
            index.first_entries(feed(spark, list(map(event, range(2100))))).collect()
        )
    assert matches == {uuid(1): 2000} | {uuid(n): n for n in range(2, 2000)}


def test_ignore_id_case_matches_accepted_ids_case_insensitively(spark, tmp_path):
    accepted_dir = tmp_path / "accepted"
    history = [
        typed_event(event_id=uuid(1).upper(), entry_id=5),
        typed_event(2, entry_id=6),
    ]
    write_file(accepted_dir, "first", history, model.HISTORY_SCHEMA)
    events_df = feed(
        spark,
        [
            event(1),
            event(event_id=uuid(2).upper()),
            event(3),
            event(event_id=uuid(3).upper()),
        ],
    )
    result_df = gate_against_accepted(
        events_df,
        accepted_dir,
        tmp_path / "rejected",
        rules=GateRules(ignore_id_case=True),
    )
    assert column(result_df, "known_entry_id", "row_id") == [5, 6, None, None]
    assert column(result_df.where("reason_code is null"), "row_id", "row_id") == [2]
    assert known(spark, accepted_dir) == ({uuid(2): 6, uuid(3): 9}, 9)
