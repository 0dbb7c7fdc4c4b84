"""Field-level data quality reports for a feed, independent of duplicate ids."""

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    inline,
    length,
    levenshtein,
    lit,
    size,
    struct,
    transform,
    trim,
    try_divide,
    when,
)

from ledgergate.functions import checks
from ledgergate.functions.cleaning import clean_field
from ledgergate.model import EVENT_FIELDS, ALLOWED_VALUES
from ledgergate.operators import gate
from ledgergate.sources.tables import create_values_df


def collect_field_errors(feed: DataFrame) -> DataFrame:
    """Return cleaned rows with their `missing_fields`, `invalid_fields` and a `passes` flag."""
    events = gate.clean_events(feed)
    missing = gate.missing_fields()
    valid = gate.field_validity_checks(events)
    invalid = {field: ~missing[field] & ~valid[field] for field in EVENT_FIELDS}
    return (
        events.withColumn("missing_fields", checks.matching_condition_names(missing))
        .withColumn("invalid_fields", checks.matching_condition_names(invalid))
        .withColumn("passes", size("missing_fields") + size("invalid_fields") == 0)
    )


def rule_overlap(feed: DataFrame) -> DataFrame:
    """For each ordered pair of fields, count the rows where both fail and where only those fail.

    Rows are grouped by a bitmask of their failed fields, which has at most 128 values, and the 49
    pairs are derived from those counts.
    """
    events = gate.clean_events(feed)
    valid = gate.field_validity_checks(events)
    bits = {field: 1 << index for index, field in enumerate(EVENT_FIELDS)}
    error_mask = sum(
        when(valid[field], 0).otherwise(bits[field]) for field in EVENT_FIELDS
    )
    zero_row = create_values_df(feed.sparkSession, "faults", [0]).withColumn(
        "count", lit(0)
    )
    counts = events.groupBy(error_mask.alias("faults")).count().unionByName(zero_row)

    pairs = [
        _named_struct(field_a=lit(a), field_b=lit(b), pair=lit(bits[a] | bits[b]))
        for a, b in product(EVENT_FIELDS, repeat=2)
    ]
    pair_mask = col("pair")
    error_mask = col("faults")
    overlaps = (
        counts.select("*", inline(array(*pairs)))
        .groupBy("field_a", "field_b")
        .agg(
            _sum_counts_where(error_mask.bitwiseAND(pair_mask) == pair_mask).alias(
                "both_rows"
            ),
            _sum_counts_where(error_mask == pair_mask).alias("only_rows"),
        )
    )
    rows_failing_a = F.max("both_rows").over(Window.partitionBy("field_a"))
    return overlaps.withColumn("share_of_a", try_divide("both_rows", rows_failing_a))


def field_profile(feed: DataFrame) -> DataFrame:
    """Profile each field's completeness, cardinality, length and rows changed by cleaning."""
    raw = col("raw")
    clean = col("clean")
    count = col("count")
    values = [
        _named_struct(field_name=lit(field), raw=col(field), clean=clean_field(field))
        for field in EVENT_FIELDS
    ]
    all_fields = create_values_df(
        feed.sparkSession, "field_name", EVENT_FIELDS
    ).withColumn("count", lit(0))
    # All raw variants of a cleaned value go to one task, so pre-aggregate them first.
    raw_counts = (
        feed.select(inline(array(*values))).groupBy("field_name", clean, raw).count()
    )
    per_value = (
        raw_counts.unionByName(all_fields, allowMissingColumns=True)
        .groupBy("field_name", "clean")
        .agg(
            F.sum(count).alias("count"),
            F.count(raw).alias("spellings"),
            F.max(length(raw)).alias("max_length"),
            _sum_counts_where(trim(raw) == "").alias("blank_rows"),
            _sum_counts_where(raw != clean).alias("changed_rows"),
        )
    )
    most_frequent = F.min(
        when(clean.isNotNull(), struct((-count).alias("rarity"), clean))
    )
    return per_value.groupBy("field_name").agg(
        _sum_counts_where(clean.isNull()).alias("null_rows"),
        F.sum("blank_rows").alias("blank_rows"),
        F.sum("spellings").alias("distinct_raw"),
        F.max("max_length").alias("max_length"),
        F.sum("changed_rows").alias("changed_rows"),
        F.count(clean).alias("distinct_cleaned"),
        most_frequent["clean"].alias("top_value"),
        coalesce(-most_frequent["rarity"], lit(0)).alias("top_rows"),
    )


def vocabulary_fixes(feed: DataFrame, max_distance: int = 2) -> DataFrame:
    """List unknown types, sources and statuses with the closest allowed value in `max_distance`."""
    value = col("bad_value")
    unknown_values = [
        _named_struct(
            field_name=lit(field),
            bad_value=when(~col(field).isin("", *allowed), col(field)),
        )
        for field, allowed in ALLOWED_VALUES.items()
    ]
    value_counts = (
        gate.clean_events(feed)
        .select(inline(array(*unknown_values)))
        .dropna()
        .groupBy("field_name", value)
        .agg(F.count("*").alias("row_count"))
    )

    def score_candidate(candidate: Column) -> Column:
        # Check lengths first to avoid computing the edit distance of long garbage values.
        similar_length = F.abs(length(value) - length(candidate)) <= max_distance
        distance = when(similar_length, levenshtein(value, candidate))
        return when(
            distance <= max_distance, _named_struct(distance=distance, word=candidate)
        )

    allowed_by_field = [
        when(col("field_name") == field, lit(list(allowed)))
        for field, allowed in ALLOWED_VALUES.items()
    ]
    nearest = array_min(transform(coalesce(*allowed_by_field), score_candidate))
    return value_counts.withColumn("nearest", nearest).select(
        *value_counts.columns,
        col("nearest.word").alias("suggestion"),
        "nearest.distance"
    )


def _named_struct(**fields: Column) -> Column:
    return struct(*[value.alias(name) for name, value in fields.items()])


def _sum_counts_where(condition: Column) -> Column:
    """Sum `count` over the groups that meet the condition."""
    return F.sum(when(condition, col("count")).otherwise(0))
