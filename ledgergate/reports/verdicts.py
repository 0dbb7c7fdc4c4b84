"""Reports on the gate's validation outcomes for a feed."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    desc,
    first,
    least,
    lit,
    nullif,
    row_number,
    to_date,
    try_divide,
    unix_date,
    when,
)

from ledgergate import model
from ledgergate.functions.cleaning import source_or_other
from ledgergate.functions.draws import SeededRandom
from ledgergate.functions.money import total
from ledgergate.functions.times import parse_event_timestamp
from ledgergate.operators import gate
from ledgergate.operators.gate import GateRules
from ledgergate.sources.scratch import materialize
from ledgergate.sources.tables import create_values_df


def summarize_outcomes(validated: DataFrame) -> DataFrame:
    """Return the row count, row share and account count per outcome, including those with no rows."""
    outcomes = validated.select(
        gate.outcome().alias("outcome"),
        lit(True).alias("is_row"),
        nullif("account_id", lit("")).alias("account_id"),
        gate.valid_amount().alias("amount"),
    )
    all_outcomes = create_values_df(
        validated.sparkSession, "outcome", [model.VALID, *model.REASON_CODES]
    )
    counts = (
        outcomes.unionByName(all_outcomes, allowMissingColumns=True)
        .groupBy("outcome")
        .agg(
            F.count("is_row").alias("row_count"),
            count_distinct("account_id").alias("accounts"),
            total("amount").alias("amount"),
        )
    )
    # The unpartitioned window is safe: it holds only the nine rows of the report.
    share = try_divide("row_count", F.sum("row_count").over(Window.partitionBy()))
    return counts.select(
        "outcome",
        "row_count",
        coalesce(share, lit(0.0)).alias("row_share"),
        "accounts",
        when(col("outcome") == model.VALID, col("amount")).alias("total_amount"),
    )


def reject_rate_spikes(
    validated: DataFrame,
    factor: Fraction = Fraction(3, 2),
    min_rows: int = 20,
    baseline_days: int = 7,
) -> DataFrame:
    """Compute daily rejection rates per source, flagging any above `factor` times the baseline."""
    daily = validated.groupBy(
        source_or_other(col("source")).alias("source"),
        to_date("received_at").alias("received_day"),
    ).agg(
        F.count("*").alias("input_rows"),
        count_if(gate.is_rejected()).alias("rejected_rows"),
    )

    source_window = Window.partitionBy("source").orderBy(unix_date("received_day"))
    baseline_window = source_window.rangeBetween(-baseline_days, -1)
    rows = col("input_rows")
    rejected = col("rejected_rows")
    baseline_rows, baseline_rejected = (
        F.sum(count).over(baseline_window) for count in (rows, rejected)
    )
    # Cross-multiply as decimals to keep the comparison exact and avoid overflow.
    decimal_type = "decimal(16,0)"
    exceeds_threshold = (
        rejected.cast(decimal_type)
        * baseline_rows.cast(decimal_type)
        * factor.denominator
        > baseline_rejected.cast(decimal_type)
        * rows.cast(decimal_type)
        * factor.numerator
    )
    return daily.withColumns(
        {
            "reject_rate": rejected / rows,
            "baseline_rate": baseline_rejected / baseline_rows,
            "spike": (rows >= min_rows) & coalesce(exceeds_threshold, lit(False)),
        }
    )


def top_rejected_values(validated: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the most frequent `reason_detail` values per reason, with their share of that reason.

    Each reason's subtotal is computed in the same aggregation and ranks first. Each task can then
    drop all but its top groups before the shuffle, and the shares are still exact.
    """
    is_total = col("reason_detail").isNull()
    groups = (
        gate.rejected_rows(validated)
        .groupingSets([model.REASON_COLUMNS, ["reason_code"]], *model.REASON_COLUMNS)
        .agg(
            F.count("*").alias("row_count"),
            count_distinct("batch_id").alias("batches"),
            F.min("row_id").alias("example_row_id"),
        )
    )
    rank_window = Window.partitionBy("reason_code").orderBy(
        desc("row_count"), "reason_detail"
    )
    share = col("row_count") / first("row_count").over(rank_window)
    return (
        groups.withColumn("rank", row_number().over(rank_window))
        .where(col("rank") <= top_n + 1)
        .withColumns({"place": col("rank") - 1, "reason_share": share})
        .where(~is_total)
        .select("reason_code", "place", *groups.columns[1:], "reason_share")
    )


def sample_rejected_rows(
    validated: DataFrame, size: int = 50, seed: int = 0
) -> DataFrame:
    """Return a uniform sample of up to `size` rejected rows per reason, with sampling weights."""
    rejected = materialize(
        gate.rejected_rows(validated).select("row_id", *model.REASON_COLUMNS)
    )
    random_key = SeededRandom(col("row_id"), seed).bits("review")
    sample_window = Window.partitionBy("reason_code").orderBy(random_key, "row_id")
    # Spark applies the row number filter in each task before the shuffle.
    sampled = rejected.withColumn("draw", row_number().over(sample_window)).where(
        col("draw") <= size
    )
    counts = rejected.groupBy("reason_code").agg(F.count("*").alias("reason_rows"))
    weight = col("reason_rows") / least("reason_rows", lit(size))
    return sampled.join(counts, "reason_code").select(
        "row_id", *model.REASON_COLUMNS, "reason_rows", weight.alias("weight")
    )


def rule_change_impact(
    feed: DataFrame, new_rules: GateRules, old_rules: GateRules = gate.DEFAULT_RULES
) -> DataFrame:
    """Count rows for each combination of outcomes under `old_rules` and `new_rules`."""
    df = cleaned = gate.clean_events(feed)
    # Validate fields before deduplicating, so that only the resulting reason codes are shuffled.
    for name, rules in (("old_outcome", old_rules), ("new_outcome", new_rules)):
        df = gate.validate_fields(df, rules).withColumn(name, col("reason_code"))
    for name, rules in (("old_outcome", old_rules), ("new_outcome", new_rules)):
        df = df.withColumn("reason_code", col(name))
        order = gate.dedup_order(
            ["row_id"], parse_event_timestamp(feed) if rules.order_by_instant else None
        )
        df = gate.reject_duplicate_ids(df, order, rules, like=cleaned)
        df = df.withColumn(name, gate.outcome())
    return df.groupBy("old_outcome", "new_outcome").agg(
        F.count("*").alias("row_count"), F.min("row_id").alias("example_row_id")
    )
