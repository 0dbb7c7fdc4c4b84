"""Withdraw validated deliveries as if they had never been processed, or reinstate them.

`GateRules` defines the deduplication key and which duplicate is kept. Both jobs default to the
rules that produced the outputs. Fields are not revalidated.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_and, col, count_if, lit, min_by, struct, when

from ledgergate import model
from ledgergate.operators import gate
from ledgergate.operators.gate import GateRules
from ledgergate.operators.skew import skew_join
from ledgergate.sources.outputs import ChangeSet, StoredOutputs
from ledgergate.sources.scratch import ScratchTable, materialize
from ledgergate.sources.tables import create_values_df

WITHDRAWN = "WITHDRAWN"
BatchIds = Iterable[int] | DataFrame


def withdraw_deliveries(
    stored: StoredOutputs, batch_ids: BatchIds, rules: GateRules | None = None
) -> DataFrame:
    """Move the given deliveries from both outputs to the quarantine table, `stored.withdrawn()`.

    A row rejected only as a duplicate of a withdrawn row becomes valid if it now ranks first for
    its id. All changes are committed as one revision, so after an interruption and a retry each
    row is in exactly one of the three tables. The job is idempotent. Only the affected ids are
    aggregated, and only files containing changed rows are rewritten.

    Returns the rows whose outcome changed, each with its effect on the total valid amount.
    """
    rules = rules or stored.outputs.rules(stored.spark)
    version = stored.version()
    validated_df = _read_validated_rows(stored)
    candidates_df = _build_dedup_candidates(validated_df, rules)
    withdrawn_df = _filter_by_batch_ids(candidates_df, batch_ids)
    remaining_df = _find_candidates_with_same_id(candidates_df, withdrawn_df).join(
        withdrawn_df, "row_id", "left_anti"
    )
    first_per_id_df = remaining_df.groupBy("id").agg(
        _first(candidates_df), bool_and(gate.is_rejected()).alias("free")
    )
    promoted_df = first_per_id_df.where(
        col("free") & (col("first.reason_code") == model.DUPLICATE_ID_CODE)
    )
    withdrawals_df = _build_outcome_changes(
        withdrawn_df, gate.outcome(), lit(WITHDRAWN)
    )
    promotions_df = _build_outcome_changes(
        promoted_df.select("first.*"), gate.outcome(), lit(model.VALID)
    )
    return _apply_outcome_changes(
        stored, version, validated_df, withdrawals_df.union(promotions_df)
    )


def reinstate_deliveries(
    stored: StoredOutputs, batch_ids: BatchIds, rules: GateRules | None = None
) -> DataFrame:
    """Restore the given deliveries from quarantine as if they had never been withdrawn.

    A reinstated row that failed field validation keeps its reason code. Any other becomes valid if
    it ranks first for its id among all rows now in the outputs, and a duplicate otherwise. A valid
    row outranked by a reinstated row is demoted to a duplicate. Deliveries not in quarantine are
    ignored, and those reprocessed since their withdrawal raise `ValueError`.

    Commits one revision, with the same cost, guarantees and return value as `withdraw_deliveries`.
    """
    rules = rules or stored.outputs.rules(stored.spark)
    version = stored.version()
    validated_df = _read_validated_rows(stored)
    quarantine_df = stored.withdrawn()
    candidates_df = _build_dedup_candidates(validated_df, rules)
    reinstated_df = _filter_by_batch_ids(
        _build_dedup_candidates(quarantine_df, rules), batch_ids
    )
    if (
        reprocessed_row := candidates_df.join(reinstated_df, "row_id", "left_semi")
        .select("batch_id")
        .first()
    ):
        raise ValueError(
            f"delivery {reprocessed_row.batch_id} was gated again after its withdrawal"
        )

    same_id_df = materialize(
        _find_candidates_with_same_id(candidates_df, reinstated_df)
    )
    combined_df = same_id_df.withColumn("returns", lit(False))
    combined_df = combined_df.unionByName(
        reinstated_df.withColumn("returns", lit(True))
    )
    first_per_id_df = (
        combined_df.groupBy("id").agg(_first(combined_df)).select("first.*")
    )
    first_reinstated_df = materialize(
        first_per_id_df.where("returns").select("id", "row_id", "returns")
    )
    flagged_df = reinstated_df.join(first_reinstated_df.drop("id"), "row_id", "left")
    dedup_outcome = when(col("returns"), model.VALID).otherwise(model.DUPLICATE_ID_CODE)
    new_outcome = when(_has_rule_violation(), col("reason_code")).otherwise(
        dedup_outcome
    )
    demoted_df = same_id_df.where(~gate.is_rejected()).join(
        first_reinstated_df, "id", "left_semi"
    )
    reinstatements_df = _build_outcome_changes(flagged_df, lit(WITHDRAWN), new_outcome)
    demotions_df = _build_outcome_changes(
        demoted_df, lit(model.VALID), lit(model.DUPLICATE_ID_CODE)
    )
    return _apply_outcome_changes(
        stored,
        version,
        validated_df.unionByName(quarantine_df),
        reinstatements_df.union(demotions_df),
    )


def _read_validated_rows(stored: StoredOutputs) -> DataFrame:
    valid_df = stored.valid().withColumn("amount", col("amount").cast("string"))
    return stored.rejected().unionByName(valid_df, allowMissingColumns=True)


def _has_rule_violation() -> Column:
    return ~gate.outcome().isin(model.VALID, model.DUPLICATE_ID_CODE)


def _build_dedup_candidates(df: DataFrame, rules: GateRules) -> DataFrame:
    """Select the columns that describe a change, plus the dedup key `id` and sort key `place`."""
    sort_keys = gate.dedup_order_for_rules(df, ["row_id"], rules)
    if not rules.invalid_rows_compete:
        sort_keys = [_has_rule_violation(), *sort_keys]
    return df.select(
        *("row_id", "batch_id", "event_id", "amount", "reason_code"),
        gate.dedup_key(rules).alias("id"),
        struct(*sort_keys).alias("place"),
    )


def _filter_by_batch_ids(candidates_df: DataFrame, batch_ids: BatchIds) -> DataFrame:
    if not isinstance(batch_ids, DataFrame):
        batch_ids = create_values_df(
            candidates_df.sparkSession, "batch_id", list(batch_ids)
        )
    batch_ids_df = batch_ids.select(col("batch_id").cast("long")).distinct()
    return materialize(
        skew_join(candidates_df, batch_ids_df, ["batch_id"], ["row_id"], "inner")
    )


def _find_candidates_with_same_id(
    candidates_df: DataFrame, affected_df: DataFrame
) -> DataFrame:
    return skew_join(
        candidates_df, affected_df.select("id").distinct(), ["id"], ["row_id"], "inner"
    )


def _first(candidates_df: DataFrame) -> Column:
    return min_by(struct(*candidates_df.columns), "place").alias("first")


def _build_outcome_changes(
    candidates_df: DataFrame, old_outcome: Column, new_outcome: Column
) -> DataFrame:
    outcome_columns = old_outcome.alias("old_outcome"), new_outcome.alias("new_outcome")
    return candidates_df.select(
        "row_id", "batch_id", "event_id", *outcome_columns, "amount"
    )


def _table_for_outcome(outcome_column: str) -> Column:
    is_valid, is_withdrawn = (
        col(outcome_column) == outcome for outcome in (model.VALID, WITHDRAWN)
    )
    return when(is_valid, "valid").when(is_withdrawn, "withdrawn").otherwise("rejected")


def _apply_outcome_changes(
    stored: StoredOutputs, version: int, df: DataFrame, changes_df: DataFrame
) -> DataFrame:
    """Move each changed row to the table for its new outcome and add its `amount_change`."""
    amount_type = stored.valid_schema["amount"].dataType
    tables = list(stored.outputs.folders)
    source_table = _table_for_outcome("old_outcome")
    target_table = _table_for_outcome("new_outcome")
    amount = col("amount").try_cast(amount_type)
    amount_change = (
        when(target_table == "valid", amount)
        .when(source_table == "valid", -amount)
        .otherwise(0)
    )
    staged_changes = ScratchTable(
        changes_df.withColumn("amount_change", amount_change.cast(amount_type)).drop(
            "amount"
        ),
        **{f"from_{table}": count_if(source_table == table) for table in tables},
        **{f"to_{table}": count_if(target_table == table) for table in tables},
    )

    def build_inserts(table: str) -> DataFrame:
        inserts_df = df.join(
            staged_changes.rows.where(target_table == table), "row_id", "left_semi"
        )
        if table == "valid":
            cleared_df = inserts_df.withColumn("reason_code", lit(None).cast("string"))
            return gate.valid_rows(
                cleared_df, GateRules(amount_precision=amount_type.precision)
            )
        return gate.reject_as_duplicate(inserts_df, lit(table == "rejected"))

    def build_change_set(table: str) -> ChangeSet:
        deletes_df = staged_changes.rows.where(source_table == table).select("row_id")
        return ChangeSet(
            deletes_df if staged_changes.measured[f"from_{table}"] else None,
            build_inserts(table) if staged_changes.measured[f"to_{table}"] else None,
        )

    if any(staged_changes.measured.values()):
        stored.revise(version, **{table: build_change_set(table) for table in tables})
    return staged_changes.rows
