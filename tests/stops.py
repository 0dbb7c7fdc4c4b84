"""Fault injection helpers that simulate job crashes, race conditions and restarts."""

from contextlib import contextmanager
from itertools import count
from pathlib import Path

import pytest

from ledgergate.sources import files
from ledgergate.sources.tables import stream_parquet
from ledgergate.streaming.runner import await_all
from tests.builders import write_file


@contextmanager
def stopped_at_move(monkeypatch, number: int):
    """Interrupt a job just before the file rename with zero-based index `number`."""
    call_counter, original_move = count(), files.move

    def move_or_raise(*args):
        if next(call_counter) == number:
            raise InterruptedError
        original_move(*args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "move", move_or_raise)
        yield


@contextmanager
def overtaken(monkeypatch, owner, name: str, rival, number: int = 0):
    """Simulate a race by running the competing job `rival` just before a call to `name` on `owner` (`number`, zero-based)."""
    call_counter = count()
    original_func = getattr(owner, name)

    def wrapper(*args, **kwargs):
        if next(call_counter) == number:
            rival()
        return original_func(*args, **kwargs)

    with monkeypatch.context() as patch:
        patch.setattr(owner, name, wrapper)
        yield
    assert next(call_counter) > number


def delete_last_commit(checkpoint: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash between a micro-batch's writes and its commit."""
    for commits_dir in checkpoint.glob("**/commits"):
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def run_with_restarts(
    spark, start_job, batches, schema, work_dir: Path, crash_after: int | None = None
) -> None:
    """Restart the streaming job from its checkpoint for each input batch."""
    for batch_index, rows in enumerate(batches):
        write_file(work_dir / "inbox", f"part-{batch_index}", rows, schema)
        queries = start_job(
            stream_parquet(spark, work_dir / "inbox", schema),
            str(work_dir / "checkpoint"),
        )
        await_all(*(queries if isinstance(queries, tuple) else [queries]))
        if batch_index == crash_after:
            delete_last_commit(work_dir / "checkpoint")
