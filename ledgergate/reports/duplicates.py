"""Reports on duplicate event ids, resent batches and payments duplicated under a new id."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    lower,
    octet_length,
    struct,
    when,
    xxhash64,
)

from ledgergate.functions import checks
from ledgergate.functions.times import (
    MICROS_PER_SECOND,
    parse_event_timestamp,
    micros_between,
)
from ledgergate.model import AMOUNT, EVENT_FIELDS
from ledgergate.operators import gate
from ledgergate.operators import sliced_window as sliced
from ledgergate.operators.components import connected_components
from ledgergate.operators.skew import salted_join, skew_join, materialize_with_hot_keys
from ledgergate.operators.sliced_window import SlicedWindow
from ledgergate.sources.scratch import ScratchTable, materialize

NON_KEY_FIELDS = [field for field in EVENT_FIELDS if field != "event_id"]
UUID_LENGTH = 36
PAYMENT_KEYS = ("account_id", "event_type", "amount")


def rank_duplicate_rows(feed_df: DataFrame) -> DataFrame:
    """Rank the rows of each duplicated UUID in the gate's deduplication order.

    Also returns the row the gate ranks first and the row with the earliest parsed timestamp.
    The two can differ when time zones or timestamp formats are mixed.
    """
    parsed_ts = parse_event_timestamp(feed_df)
    text_sort_key = struct("undated", "event_ts", "row_id")
    timestamp_sort_key = struct(parsed_ts.isNull(), parsed_ts, "row_id")
    duplicates_df = _find_duplicate_rows(
        feed_df,
        copy_number=sliced.position(),
        first=sliced.aggregate_over_key(F.min, text_sort_key),
        earliest=sliced.aggregate_over_key(F.min, timestamp_sort_key),
    )
    return duplicates_df.select(
        "row_id",
        "event_id",
        "copies",
        "copy_number",
        col("first.row_id").alias("first_row_id"),
        col("earliest.row_id").alias("earliest_row_id"),
    )


def find_duplicate_conflicts(feed_df: DataFrame) -> DataFrame:
    """Count the distinct versions of each duplicated UUID and list the conflicting fields."""
    # Wrap each field in a struct so that min and max do not skip nulls.
    conflict_checks = {
        field: F.min(struct(field)) != F.max(struct(field)) for field in NON_KEY_FIELDS
    }
    return (
        _find_duplicate_rows(feed_df)
        .groupBy("event_id", "copies")
        .agg(
            count_distinct("batch_id").alias("batches"),
            count_distinct(struct(*NON_KEY_FIELDS)).alias("versions"),
            checks.matching_condition_names(conflict_checks).alias("differing_fields"),
        )
    )


def shadowed_events(feed_df: DataFrame) -> DataFrame:
    """Find event ids whose valid rows are all rejected as duplicates of an invalid first row."""
    validated_df = gate.validate_fields(gate.clean_events(feed_df))
    order_cols = gate.dedup_order(["row_id"])
    is_valid = ~gate.is_rejected()
    return (
        validated_df.groupBy("event_id")
        .agg(
            F.min(struct(*order_cols, "reason_code")).alias("first"),
            count_if(is_valid).alias("good_copies"),
            F.min(when(is_valid, struct(*order_cols, "account_id", "amount"))).alias(
                "rescue"
            ),
        )
        .where(col("first.reason_code").isNotNull() & (col("good_copies") > 0))
        .select(
            "event_id",
            col("first.row_id").alias("blocking_row_id"),
            col("first.reason_code").alias("blocking_reason"),
            "good_copies",
            col("rescue.row_id").alias("rescue_row_id"),
            "rescue.account_id",
            col("rescue.amount").try_cast(AMOUNT).alias("amount"),
        )
    )


def resent_batches(feed_df: DataFrame) -> DataFrame:
    """Map each batch to the first batch with the same multiset of raw rows.

    A batch's fingerprint is its row count and the sums of two 64-bit row hashes. Sums are
    order-independent, account for duplicate rows and allow partial aggregation before the shuffle.
    """
    # xxhash64 skips nulls, so hash each field's null indicator as well.
    hash_inputs = [*EVENT_FIELDS, *[col(field).isNull() for field in EVENT_FIELDS]]
    row_hashes = {name: xxhash64(lit(name), *hash_inputs) for name in ("left", "right")}
    hash_sums = [
        F.sum(row_hash.cast("decimal(20,0)")).alias(name)
        for name, row_hash in row_hashes.items()
    ]
    fingerprint_cols = ["row_count", *row_hashes]
    batches_df = materialize(
        feed_df.groupBy("batch_id").agg(count("*").alias("row_count"), *hash_sums)
    )
    originals_df = batches_df.groupBy(*fingerprint_cols).agg(
        F.min("batch_id").alias("original_batch_id")
    )
    is_resent = col("batch_id") != col("original_batch_id")
    return skew_join(batches_df, originals_df, fingerprint_cols, ["batch_id"]).select(
        "batch_id", "row_count", "original_batch_id", is_resent.alias("resent")
    )


def cluster_duplicate_payments(
    history_df: DataFrame, max_gap_micros: int = 60 * MICROS_PER_SECOND
) -> DataFrame:
    """Cluster event ids that probably refer to the same payment.

    Ids are linked if they differ only in case, or if they have entries with the same account,
    type and amount at most `max_gap_micros` apart. Links are transitive. To avoid pairwise
    comparison, each burst of nearby entries is one vertex, and only ids that appear in multiple
    bursts create edges.
    """
    entries_df = history_df.select(
        *PAYMENT_KEYS, "event_ts", lower("event_id").alias("folded_id")
    )
    members_table = ScratchTable(
        _assign_bursts(entries_df, max_gap_micros), total=count("*")
    )
    id_summary_df = members_table.rows.groupBy("folded_id").agg(
        F.min("burst").alias("vertex"), count("*").alias("entries")
    )
    id_vertices_df, hot_ids = materialize_with_hot_keys(
        id_summary_df, "folded_id", "entries", **members_table.measured
    )
    multi_entry_ids_df = id_vertices_df.where("entries > 1")
    edges_df = salted_join(
        members_table.rows,
        multi_entry_ids_df,
        ["folded_id"],
        ["burst"],
        hot_ids,
        "inner",
    )
    labels_df = connected_components(edges_df.select("burst", "vertex").toDF("a", "b"))
    components_df = skew_join(
        id_vertices_df, labels_df, ["vertex"], ["folded_id"]
    ).select("folded_id", coalesce("component", "vertex").alias("component"))

    # The window runs after deduplication, so each partition holds only an id's few case variants.
    variant_count = count("*").over(Window.partitionBy("folded_id"))
    cluster_key = struct("component", when(col("component").isNull(), col("folded_id")))
    clustered_table = ScratchTable(
        history_df.select("event_id", lower("event_id").alias("folded_id"))
        .distinct()
        .withColumn("spellings", variant_count)
        .join(components_df, "folded_id", "left")
        .where(col("component").isNotNull() | (col("spellings") > 1))
        .select("event_id", cluster_key.alias("cluster")),
        total=count("*"),
    )
    clusters_df = clustered_table.rows.groupBy("cluster").agg(
        F.min("event_id").alias("cluster_id"), count("*").alias("cluster_size")
    )
    duplicate_clusters_df, hot_clusters = materialize_with_hot_keys(
        clusters_df.where("cluster_size > 1"),
        "cluster",
        "cluster_size",
        **clustered_table.measured
    )
    duplicates_df = salted_join(
        clustered_table.rows,
        duplicate_clusters_df,
        ["cluster"],
        ["event_id"],
        hot_clusters,
        "inner",
    )
    return duplicates_df.drop("cluster")


def _assign_bursts(entries_df: DataFrame, max_gap_micros: int) -> DataFrame:
    """Return `folded_id` and `burst` for entries within `max_gap_micros` of a matching entry."""
    window = SlicedWindow(entries_df, PAYMENT_KEYS, ["event_ts", "folded_id"])
    neighbours_df = window.measure(
        entries_df.distinct(),
        before=sliced.previous("event_ts"),
        after=sliced.lead_row("event_ts"),
    )
    is_near_previous = checks.holds(
        micros_between("before.event_ts", "event_ts") <= max_gap_micros
    )
    is_near_next = checks.holds(
        micros_between("event_ts", "after.event_ts") <= max_gap_micros
    )
    burst_start = sliced.running_max(when(~is_near_previous, col("event_ts")))
    bursts_df = window.measure(
        neighbours_df.where(is_near_previous | is_near_next), start=burst_start
    )
    return bursts_df.select("folded_id", struct(*PAYMENT_KEYS, "start").alias("burst"))


def _find_duplicate_rows(
    feed_df: DataFrame, **measures: sliced.WindowMeasure
) -> DataFrame:
    """Return cleaned rows whose UUID occurs more than once, with the occurrence count in `copies`."""
    cleaned_df = gate.clean_events(feed_df).withColumn(
        "undated", col("event_ts").isNull()
    )
    valid_uuid_df = cleaned_df.where(checks.is_uuid(col("event_id")))
    sample_df = cleaned_df.where(octet_length("event_id") == UUID_LENGTH)
    window = SlicedWindow(sample_df, ["event_id"], ["undated", "event_ts", "row_id"])
    return window.measure(
        valid_uuid_df, copies=sliced.key_row_count(), **measures
    ).where("copies > 1")
