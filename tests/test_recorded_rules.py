"""Tests that validation rules are persisted with the outputs and reused for corrections and withdrawals."""

import pytest

from ledgergate import GateOutputs, GateRules, Rule, model
from ledgergate.cli import build_parser
from ledgergate.jobs.corrections import replay_corrections
from ledgergate.jobs.gating import run_gate
from tests.builders import column, event, feed, make_df, uuid

CAPPED_AMOUNT_RULES = GateRules(
    sources=("atm", "fax"),
    ignore_id_case=True,
    own_rules=(Rule("TOO_MUCH", "amount > 100", "too much: {amount}"),),
)


def test_rules_round_trip_through_json():
    assert GateRules.parse(CAPPED_AMOUNT_RULES.as_json()) == CAPPED_AMOUNT_RULES
    assert GateRules.parse("{}") == GateRules()
    rules_from_lists = GateRules(
        sources=["atm", "fax"],
        ignore_id_case=True,
        own_rules=[CAPPED_AMOUNT_RULES.own_rules[0][:3]],
    )
    assert rules_from_lists.as_json() == CAPPED_AMOUNT_RULES.as_json()


@pytest.mark.parametrize(
    "text, complaint",
    [
        ('{"ignore_case": true}', "no setting ignore_case"),
        ('{"ignore_id_case": "false"}', "ignore_id_case must be like false"),
        ('{"sources": "atm"}', "sources must be like"),
        ('{"own_rules": [{"code": "X"}]}', "its fields must be"),
    ],
)
def test_invalid_settings_raise_descriptive_errors(text, complaint):
    with pytest.raises(ValueError, match=complaint):
        GateRules.parse(text)


def test_persisted_rules_respect_the_save_mode(spark, tmp_path):
    outputs = GateOutputs.under(tmp_path)
    df = spark.range(1)
    assert outputs.rules(spark) == GateRules()
    for mode, rules in [
        ("ignore", CAPPED_AMOUNT_RULES),
        ("append", CAPPED_AMOUNT_RULES),
        ("ignore", GateRules()),
    ]:
        outputs.write(df, df, mode, rules)
        assert outputs.rules(spark) == CAPPED_AMOUNT_RULES
    outputs.write(df, df, "append", GateRules())
    with pytest.raises(ValueError, match="different rules"):
        outputs.rules(spark)
    outputs.write(df, df, "overwrite", GateRules())
    assert outputs.rules(spark) == GateRules()


def test_corrections_are_validated_against_persisted_rules(spark, tmp_path):
    events_df = feed(spark, [event(n, amount="x", source="fax") for n in (0, 1)])
    outputs = GateOutputs.under(tmp_path)
    run_gate(events_df, outputs, tie_break=["row_id"], rules=CAPPED_AMOUNT_RULES)
    corrections = [
        {"correction_id": n, "row_id": n, "field_name": "amount", "new_value": amount}
        for n, amount in enumerate(["50", "500"])
    ]
    validated_df = replay_corrections(
        events_df, make_df(spark, corrections, model.CORRECTIONS_SCHEMA), outputs
    )
    assert column(validated_df, "reason_code", "row_id") == [None, "TOO_MUCH"]


def test_withdraw_command_reuses_persisted_gate_settings(spark, tmp_path):
    def run_cli(*arguments) -> list[int]:
        output_args = [
            "--valid",
            tmp_path / "valid",
            "--rejected",
            tmp_path / "rejected",
        ]
        args = build_parser().parse_args(list(map(str, [*arguments, *output_args])))
        args.run(spark, args)
        return column(spark.read.parquet(args.valid), "row_id", "row_id")

    duplicates = [
        event(1, batch_id=7),
        event(1, event_ts="2026-03-01T02:00:00Z"),
        event(event_id=uuid(1).upper(), event_ts="2026-03-01T09:00:00+08:00"),
    ]
    feed(spark, duplicates).write.parquet(str(tmp_path / "feed"))
    settings_path = tmp_path / "settings.json"
    settings_path.write_text('{"ignore_id_case": true, "order_by_instant": true}')
    assert run_cli(
        "gate",
        "--input",
        tmp_path / "feed",
        "--settings",
        settings_path,
        "--tie-break",
        "row_id",
    ) == [0]
    assert run_cli("withdraw", 7) == [2]
