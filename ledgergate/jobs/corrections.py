"""Apply manual corrections to rejected rows and revalidate them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, struct, when

from ledgergate.model import EVENT_FIELDS, REASON_COLUMNS
from ledgergate.operators import gate
from ledgergate.operators.gate import GateRules
from ledgergate.operators.skew import skew_join
from ledgergate.sources.outputs import ChangeSet, GateOutputs, StoredOutputs
from ledgergate.sources.scratch import ScratchTable, materialize


def apply_corrections(raw_df: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return the raw rows that have corrections, with the latest correction applied to each field.

    Adds `fields_corrected`. A correction with a null timestamp is treated as the oldest, and a
    null `new_value` sets the field to null.
    """
    correction = struct("corrected_at", "correction_id", "new_value")
    latest_aggs = [
        F.max(when(col("field_name") == field, correction)).alias(field)
        for field in EVENT_FIELDS
    ]
    latest_df = (
        corrections.where(col("field_name").isin(*EVENT_FIELDS))
        .groupBy("row_id")
        .agg(struct(*latest_aggs).alias("_fixes"))
    )
    correction_by_field = {field: col("_fixes")[field] for field in EVENT_FIELDS}
    updates = {
        field: when(correction.isNotNull(), correction["new_value"]).otherwise(
            col(field)
        )
        for field, correction in correction_by_field.items()
    }
    updates["fields_corrected"] = sum(
        correction.isNotNull().cast("int")
        for correction in correction_by_field.values()
    )
    return raw_df.join(latest_df, "row_id").withColumns(updates).drop("_fixes")


def replay_corrections(
    feed: DataFrame,
    corrections: DataFrame,
    outputs: GateOutputs,
    rules: GateRules | None = None,
) -> DataFrame:
    """Apply corrections to a feed's rejected rows and recover those that now pass validation.

    A single revision adds the recovered rows to the valid output and leaves only failing rows in
    the rejected output, so each row is in exactly one of them, even after an interrupted run is
    retried. Only files containing a changed row are rewritten, and a repeated replay rewrites none.
    The feed is required because corrections replace raw values. `rules` defaults to the rules the
    outputs were validated with, so a correction cannot bypass them.

    Returns the corrected rows with their validation results, `fields_corrected` and `old_reason`.
    """
    spark = feed.sparkSession
    rules = rules or outputs.rules(spark)
    validated_df = gate.validate_fields(gate.clean_events(feed), rules)
    stored_outputs = StoredOutputs(
        spark, outputs, gate.valid_rows(validated_df, rules).schema, validated_df.schema
    )
    version = stored_outputs.version()

    row_content = struct(*EVENT_FIELDS, *REASON_COLUMNS)
    reason = col("reason_code")
    rejected_df = stored_outputs.rejected().select(
        "row_id", reason.alias("old_reason"), row_content.alias("_before")
    )
    corrected_df = materialize(
        apply_corrections(feed, corrections).join(rejected_df, "row_id")
    )
    # Appended runs are not deduplicated against each other, so valid rows can have duplicate ids.
    event_id = gate.dedup_key(rules).alias("_id")
    existing_ids = (
        stored_outputs.valid()
        .select(event_id)
        .distinct()
        .withColumn("_taken", lit(True))
    )
    revalidated_df = gate.judge(corrected_df, ["row_id"], rules).select("*", event_id)
    lookup_ids = gate.clean_events(corrected_df).select(event_id)
    revalidated_df = skew_join(
        revalidated_df, existing_ids, ["_id"], ["row_id"], like=lookup_ids
    )

    is_changed = ~row_content.eqNullSafe(col("_before"))
    results = ScratchTable(
        gate.reject_as_duplicate(revalidated_df, col("_taken")),
        changes=count_if(is_changed),
    )
    if results.measured["changes"]:
        changed_df = results.rows.where(is_changed)
        stored_outputs.revise(
            version,
            valid=ChangeSet(added=gate.valid_rows(changed_df, rules)),
            rejected=ChangeSet(
                changed_df.select("row_id"), gate.rejected_rows(changed_df)
            ),
        )
    return results.rows.drop("_before", "_id", "_taken")
