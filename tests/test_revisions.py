"""Tests for output revisions: reader compatibility, file-level rewrites and crash recovery."""

import duckdb
import pytest

from ledgergate import GateOutputs, GateRules, model
from ledgergate.jobs.corrections import replay_corrections
from ledgergate.jobs.gating import run_gate
from ledgergate.jobs.withdrawals import withdraw_deliveries
from ledgergate.sources import files
from ledgergate.sources.outputs import ChangeSet, StoredOutputs, read_table
from ledgergate.sources.revisions import RevisionConflict, write_once
from tests.builders import column, event, feed, make_df, write_file
from tests.stops import overtaken, stopped_at_move


def read_raw_row_ids(spark, outputs: GateOutputs) -> list[list[int]]:
    """Return the valid and rejected row IDs as seen by a plain Parquet reader unaware of revisions."""
    paths = (outputs.valid_path, outputs.rejected_path)
    return [column(spark.read.parquet(path), "row_id", "row_id") for path in paths]


def make_rows_with_ids(spark, *row_ids: int):
    rows = [
        {"row_id": n, "shelf": f"a b:{'xy'[n % 2]}%", "memo": 'say "hi",\n'}
        for n in row_ids
    ]
    return make_df(spark, rows, "row_id long, memo string, shelf string").coalesce(1)


def test_plain_readers_see_withdrawal_replay_and_later_append(spark, tmp_path):
    outputs = GateOutputs.under(tmp_path)
    events_df = feed(
        spark,
        [event(n, batch_id=n // 2, amount="x" if n % 2 else "1") for n in range(8)],
    )
    run_gate(events_df.where("batch_id = 0"), outputs, tie_break=["row_id"])
    initial_files = set(tmp_path.glob("*/*.parquet"))
    stored = run_gate(
        events_df.where("batch_id in (1, 2)"), outputs, tie_break=["row_id"]
    )

    withdraw_deliveries(stored, [1])
    assert read_raw_row_ids(spark, outputs) == [[0, 4], [1, 5]]
    correction = {
        "correction_id": 0,
        "row_id": 5,
        "field_name": "amount",
        "new_value": "2",
    }
    replay_corrections(
        events_df, make_df(spark, [correction], model.CORRECTIONS_SCHEMA), outputs
    )
    run_gate(events_df.where("batch_id = 3"), outputs, tie_break=["row_id"])

    assert read_raw_row_ids(spark, outputs) == [[0, 4, 5, 6], [1, 7]]
    duckdb_result = duckdb.sql(
        f"SELECT list(row_id ORDER BY row_id) FROM '{outputs.valid_path}/*.parquet'"
    )
    assert duckdb_result.fetchall()[0][0] == column(
        outputs.open(spark).valid(), "row_id", "row_id"
    )
    assert initial_files < set(tmp_path.glob("*/*.parquet"))


def test_noop_replay_commits_no_revision(spark, tmp_path):
    events_df = feed(spark, [event(0), event(1, amount="x")])
    outputs = GateOutputs.under(tmp_path)
    stored = run_gate(events_df, outputs, tie_break=["row_id"])
    correction = {
        "correction_id": 0,
        "row_id": 1,
        "field_name": "amount",
        "new_value": "y",
    }
    for _ in ("replay", "repeat"):
        replay_corrections(
            events_df, make_df(spark, [correction], model.CORRECTIONS_SCHEMA), outputs
        )
        assert len(outputs.revisions(spark).committed()) == 1
    assert column(stored.rejected(), "reason_detail", "row_id") == ["invalid amount: y"]


def test_replay_applies_id_matching_rules_when_two_runs_accepted_same_id(
    spark, tmp_path
):
    rules = GateRules(ignore_id_case=True)
    outputs = GateOutputs.under(tmp_path)
    invalid_events = [
        event(1, amount="x"),
        event(event_id=event(1)["event_id"].upper(), event_ts="2025", amount="x"),
    ]
    events_df = feed(spark, [event(1), event(1), *invalid_events])
    for predicate in ("row_id = 0", "row_id = 1", "row_id > 1"):
        run_gate(events_df.where(predicate), outputs, tie_break=["row_id"], rules=rules)
    corrections = [
        {"correction_id": n, "row_id": n, "field_name": "amount", "new_value": "2"}
        for n in (2, 3)
    ]
    result_df = replay_corrections(
        events_df, make_df(spark, corrections, model.CORRECTIONS_SCHEMA), outputs, rules
    )
    assert column(result_df, "reason_code", "row_id") == [model.DUPLICATE_ID_CODE] * 2
    assert read_raw_row_ids(spark, outputs) == [[0, 1], [2, 3]]


@pytest.mark.parametrize("stop", range(7))
def test_revision_is_atomic_when_interrupted_at_any_file_move(
    spark, monkeypatch, tmp_path, stop
):
    outputs = GateOutputs.under(tmp_path)
    stored = outputs.write(
        make_rows_with_ids(spark, 1, 2), make_rows_with_ids(spark, 3, 4)
    )
    deleted_ids_df = make_rows_with_ids(spark, 2, 3).select("row_id")
    with stopped_at_move(monkeypatch, stop):
        stored.revise(
            valid=ChangeSet(deleted_ids_df, make_rows_with_ids(spark, 3)),
            rejected=ChangeSet(deleted_ids_df),
            withdrawn=ChangeSet(added=make_rows_with_ids(spark, 2)),
        )
    # The plan file is moved first, before the commit, so a failure there changes nothing.
    expected = [[1, 3], [4], [2]] if stop else [[1, 2], [3, 4], []]
    withdrawn_ids = column(outputs.open(spark).withdrawn(), "row_id", "row_id")
    assert [*read_raw_row_ids(spark, outputs), withdrawn_ids] == expected


def test_later_concurrent_revision_conflicts_and_changes_nothing(
    spark, monkeypatch, tmp_path
):
    outputs = GateOutputs.under(tmp_path)
    stored = outputs.write(
        make_rows_with_ids(spark, 1, 2, 3), make_rows_with_ids(spark, 4)
    )

    def delete_row(row_id: int) -> None:
        stored.revise(
            valid=ChangeSet(make_rows_with_ids(spark, row_id).select("row_id"))
        )

    with overtaken(monkeypatch, files, "move", lambda: delete_row(2)), pytest.raises(
        RevisionConflict
    ):
        delete_row(1)
    assert read_raw_row_ids(spark, outputs) == [[1, 3], [4]]
    delete_row(1)
    assert read_raw_row_ids(spark, outputs) == [[3], [4]] and stored.version() == 2


def test_withdrawal_based_on_stale_version_raises_conflict(
    spark, monkeypatch, tmp_path
):
    outputs = GateOutputs.under(tmp_path)
    stored = run_gate(
        feed(spark, [event(1, batch_id=n) for n in range(3)]),
        outputs,
        tie_break=["row_id"],
    )
    with (
        overtaken(
            monkeypatch,
            StoredOutputs,
            "revise",
            lambda: withdraw_deliveries(stored, [1]),
        ),
        pytest.raises(RevisionConflict, match="from 0 to 1"),
    ):
        withdraw_deliveries(stored, [0])
    assert read_raw_row_ids(spark, outputs) == [[0], [2]]


@pytest.mark.parametrize("move", range(1, 5))
def test_reader_can_complete_revision_while_writer_is_publishing(
    spark, monkeypatch, tmp_path, move
):
    outputs = GateOutputs.under(tmp_path)
    stored = outputs.write(
        make_rows_with_ids(spark, 1, 2), make_rows_with_ids(spark, 3, 4)
    )
    deletions = ChangeSet(make_rows_with_ids(spark, 2, 3).select("row_id"))
    with overtaken(monkeypatch, files, "move", stored.valid, move):
        stored.revise(valid=deletions, rejected=deletions)
    assert read_raw_row_ids(spark, outputs) == [[1], [4]]


def test_revision_recovery_fails_when_staged_file_is_missing(
    spark, monkeypatch, tmp_path
):
    stored = GateOutputs.under(tmp_path).write(
        make_rows_with_ids(spark, 1), make_rows_with_ids(spark, 2)
    )
    with stopped_at_move(monkeypatch, 1):
        stored.revise(valid=ChangeSet(added=make_rows_with_ids(spark, 3)))
    [staged_file] = tmp_path.glob("valid/_revisions/*/new/part-*")
    staged_file.unlink()
    with pytest.raises(FileNotFoundError, match=staged_file.name):
        stored.valid()


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_revision_rewrites_only_affected_file_and_retains_original(
    spark, tmp_path, file_format
):
    valid_dir = tmp_path / "odd name 100%"
    outputs = GateOutputs(
        str(valid_dir), str(tmp_path / "rejected"), file_format, ["shelf"]
    )
    stored = outputs.write(
        make_rows_with_ids(spark, 1, 2, 3, 4), make_rows_with_ids(spark, 5)
    )
    original_contents = {
        path.name: path.read_bytes() for path in valid_dir.glob("shelf=*x*/part-*")
    }
    unaffected_files = set(valid_dir.glob("shelf=*y*/part-*"))
    stored.revise(valid=ChangeSet(make_rows_with_ids(spark, 2).select("row_id")))

    rows = (
        read_table(spark, valid_dir, stored.valid_schema, file_format)
        .orderBy("row_id")
        .collect()
    )
    assert rows == make_rows_with_ids(spark, 1, 3, 4).collect()
    assert set(valid_dir.glob("shelf=*y*/part-*")) == unaffected_files != set()
    superseded_files = valid_dir.glob("_revisions/*/superseded-*/*/part-*")
    assert (
        {path.name: path.read_bytes() for path in superseded_files}
        == original_contents
        != {}
    )


def test_revision_with_mismatched_partitioning_raises(spark, tmp_path):
    paths = str(tmp_path / "valid"), str(tmp_path / "rejected")
    GateOutputs(*paths, partition_by=["shelf"]).write(
        make_rows_with_ids(spark, 1), make_rows_with_ids(spark, 2)
    )
    with pytest.raises(ValueError, match="not partitioned by"):
        GateOutputs(*paths).open(spark).revise(
            valid=ChangeSet(make_rows_with_ids(spark, 1).select("row_id"))
        )


@pytest.mark.parametrize("stop", range(3))
def test_write_once_recovers_from_crash_at_any_file_move(
    spark, monkeypatch, tmp_path, stop
):
    input_df = make_rows_with_ids(spark, 1)
    write_calls = []

    def write_tables(folder: str) -> None:
        write_calls.append(folder)
        for table in ("one", "other"):
            files.touch(spark, f"{folder}/{table}/part-{len(write_calls)}")

    with stopped_at_move(monkeypatch, stop):
        write_once(tmp_path, [input_df], "settings", write_tables)
    for _ in ("rerun", "repeat"):
        write_once(tmp_path, [input_df], "settings", write_tables)
    assert len(write_calls) == (1 if stop else 2)
    assert [path.name for path in tmp_path.glob("*/part-*")] == [
        f"part-{len(write_calls)}"
    ] * 2
    with pytest.raises(FileExistsError, match="other settings"):
        write_once(tmp_path, [input_df], "other settings", write_tables)
    with pytest.raises(FileExistsError, match="not empty"):
        write_once(tmp_path / "one", [input_df], "settings", write_tables)


def test_write_once_raises_when_input_has_changed(spark, tmp_path):
    def run(*row_ids: int) -> None:
        write_file(
            tmp_path / "an input",
            "rows",
            [{"row_id": n} for n in row_ids],
            model.FEED_SCHEMA,
        )
        write_once(
            tmp_path / "output",
            [read_table(spark, tmp_path / "an input")],
            None,
            lambda _: None,
        )

    run(1)
    with pytest.raises(FileExistsError, match="other input"):
        run(1, 2)
