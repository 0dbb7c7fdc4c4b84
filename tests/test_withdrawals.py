"""Tests that outputs after withdrawals and reinstatements match a full rerun on the remaining deliveries."""

import random
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from ledgergate import GateOutputs, GateRules, Rule, model, split_events
from ledgergate.jobs.gating import run_gate
from ledgergate.jobs.withdrawals import (
    WITHDRAWN,
    reinstate_deliveries,
    withdraw_deliveries,
)
from ledgergate.operators.gate import union_valid_and_rejected
from tests.builders import to_multiset, column, event, feed, collect_records, uuid
from tests.stops import stopped_at_move

CUSTOM_RULES = GateRules(
    amount_precision=14,
    invalid_rows_compete=False,
    ignore_id_case=True,
    order_by_instant=True,
    own_rules=[Rule("NO_TELLER", "source = 'teller'", "closed")],
)


def make_duplicate_events() -> list[dict]:
    """Build events with few IDs (one hot key) in mixed case, and timestamps whose string order is not chronological."""
    rng = random.Random(3)
    timestamps = [
        "2026-03-01T09:00:00+08:00",
        "2026-03-01T02:00:00Z",
        "2026-03-01T00:00:00-05:00",
        None,
    ]
    return [
        event(
            batch_id=rng.randrange(4),
            event_id=rng.choice([str.lower, str.upper])(
                uuid(max(rng.randrange(-20, 40), 0))
            ),
            event_ts=rng.choice(timestamps),
            amount=rng.choice(["1.00", "22.50", "300.00", "123456789012.00", "x"]),
            source=rng.choice(["atm", "api", "teller"]),
        )
        for _ in range(300)
    ] + [event(event_id=None, batch_id=batch_id) for batch_id in range(4)]


def collect_row_ids(stored) -> list[list[int]]:
    return [
        column(df, "row_id", "row_id")
        for df in (stored.valid(), stored.rejected(), stored.withdrawn())
    ]


@pytest.mark.parametrize(
    "rules", [GateRules(), CUSTOM_RULES], ids=["default rules", "other rules"]
)
def test_outputs_match_full_rerun_on_remaining_deliveries(spark, tmp_path, rules):
    events_df = feed(spark, make_duplicate_events())
    outputs = GateOutputs.under(tmp_path)
    stored = run_gate(events_df, outputs, tie_break=["row_id"], rules=rules)
    balance = sum(column(stored.valid(), "amount", "row_id"))
    for job, batch_ids, withdrawn_batch_ids in [
        (withdraw_deliveries, [0, 2], [0, 2]),
        (reinstate_deliveries, [2, 3, 9], [0]),
    ]:
        balance += sum(column(job(stored, batch_ids, rules), "amount_change", "row_id"))
        is_withdrawn = col("batch_id").isin(withdrawn_batch_ids)
        output_dfs = [
            spark.read.parquet(path)
            for path in (outputs.valid_path, outputs.rejected_path)
        ]
        assert to_multiset(union_valid_and_rejected(*output_dfs)) == to_multiset(
            union_valid_and_rejected(
                *split_events(events_df.where(~is_withdrawn), ["row_id"], rules)
            )
        )
        assert column(stored.withdrawn(), "row_id", "row_id") == column(
            events_df.where(is_withdrawn), "row_id", "row_id"
        )
        assert balance == sum(column(output_dfs[0], "amount", "row_id"))


def test_reinstatement_demotes_promoted_duplicates_and_recovers_after_crash(
    spark, monkeypatch, tmp_path
):
    events_df = feed(
        spark,
        [event(1, batch_id=7), event(2, batch_id=7, status="X"), event(1), event(2)],
    )
    stored = run_gate(events_df, GateOutputs.under(tmp_path), tie_break=["row_id"])
    original_verdicts = to_multiset(stored.verdicts())
    withdraw_deliveries(stored, [7])
    assert collect_row_ids(stored) == [[2, 3], [], [0, 1]]
    with stopped_at_move(monkeypatch, 2):
        reinstate_deliveries(stored, [7])
    assert reinstate_deliveries(stored, [7]).count() == 0
    assert (
        collect_row_ids(stored) == [[0], [1, 2, 3], []]
        and to_multiset(stored.verdicts()) == original_verdicts
    )


def test_partitioned_outputs_can_be_emptied_and_repopulated(spark, tmp_path):
    outputs = GateOutputs(
        str(tmp_path / "valid"), str(tmp_path / "rejected"), partition_by=["batch_id"]
    )
    with pytest.raises(FileNotFoundError):
        outputs.open(spark)
    run_gate(feed(spark, [event(1)]), outputs, tie_break=["row_id"])
    withdraw_deliveries(outputs.open(spark), [1])
    assert collect_row_ids(outputs.open(spark)) == [[], [], [0]]
    [change] = collect_records(reinstate_deliveries(outputs.open(spark), [1]))
    assert list(change.values()) == [
        0,
        1,
        uuid(1),
        WITHDRAWN,
        model.VALID,
        Decimal("10.00"),
    ]
    assert collect_row_ids(outputs.open(spark)) == [[0], [], []]


def test_reprocessed_delivery_cannot_be_reinstated(spark, tmp_path):
    events_df = feed(spark, [event(1)])
    outputs = GateOutputs.under(tmp_path)
    withdraw_deliveries(run_gate(events_df, outputs, tie_break=["row_id"]), [1])
    stored = run_gate(events_df, outputs, tie_break=["row_id"])
    with pytest.raises(ValueError, match="delivery 1 was gated again"):
        reinstate_deliveries(stored, [1])
