"""Apply new validation rules retroactively to previously accepted events."""

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from ledgergate.operators.gate import is_rejected
from ledgergate.operators.rules import (
    VIOLATION_COLUMNS,
    rules_from_rows,
    compile_rules,
    with_rule_violations,
)
from ledgergate.session import require_utc
from ledgergate.sources import files
from ledgergate.sources.outputs import computed_once, read_table, write_table
from ledgergate.sources.revisions import write_once


class SweepResult(NamedTuple):
    """The output tables of `sweep`, each stored in a directory named after its field."""

    kept: DataFrame
    quarantine: DataFrame


def sweep(
    spark: SparkSession,
    table_path: str,
    rules: Iterable[Sequence | Mapping],
    target_dir: str,
) -> SweepResult:
    """Copy a table to the new directory `target_dir`, quarantining rows that violate a rule.

    Valid rows are unchanged. Quarantined rows keep all their columns and gain `VIOLATION_COLUMNS`.
    Every row, including duplicates, goes to exactly one of the two tables, with no shuffle. Invalid
    rules fail before any row is read. The job is idempotent, even after an interrupted run.
    """
    files.require_disjoint_paths(spark, table_path, target_dir)
    source_df = read_table(require_utc(spark), table_path)
    rules = rules_from_rows(rules)
    if conflicting_columns := sorted(
        set(VIOLATION_COLUMNS) & {name.lower() for name in source_df.columns}
    ):
        raise ValueError(
            f"the table has the columns {', '.join(conflicting_columns)} already"
        )
    validated_df = with_rule_violations(source_df, compile_rules(rules, source_df))

    def write_outputs(output_dir: str) -> None:
        # Rules may depend on the current time, so both tables must come from a single evaluation.
        with computed_once(validated_df) as materialized_df:
            write_table(
                materialized_df.where(~is_rejected()).drop(*VIOLATION_COLUMNS),
                files.child(output_dir, "kept"),
            )
            write_table(
                materialized_df.where(is_rejected()),
                files.child(output_dir, "quarantine"),
            )

    write_once(target_dir, [source_df], rules, write_outputs)
    return SweepResult(
        read_table(spark, files.child(target_dir, "kept"), source_df.schema),
        read_table(spark, files.child(target_dir, "quarantine"), validated_df.schema),
    )
