"""Generate synthetic transactions at any scale and inject faults into a fraction of them.

Every value is a deterministic function of the seed and the row's key, so no shuffle is needed
and the same expressions work for both batch and streaming DataFrames.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    lit,
    raise_error,
    timestamp_micros,
    unix_micros,
    when,
)

from ledgergate.functions.draws import SeededRandom
from ledgergate.functions.json_text import to_json_object
from ledgergate.model import (
    AMOUNT,
    DEFAULT_SCHEMA_VERSION,
    EVENT_FIELDS,
    ALLOWED_VALUES,
)
from ledgergate.operators import encode
from ledgergate.operators.contract import event_violations

# Ranges for generated account numbers and amounts in cents.
ACCOUNT_PREFIX = "ACCT-"
ACCOUNT_NUMBER_RANGE = (10_000_000, 99_999_999)
AMOUNT_CENTS_RANGE = (100, 500_000)

# Injectable fault types, and the invalid values written by BAD_STATUS and BAD_AMOUNT.
DROPPED_FIELD = "dropped_field"
BAD_STATUS = "bad_status"
BAD_AMOUNT = "bad_amount_type"
FAULT_TYPES = (DROPPED_FIELD, BAD_STATUS, BAD_AMOUNT)
BAD_VALUES = {
    BAD_STATUS: ("status", "CANCELLED"),
    BAD_AMOUNT: ("amount", "Not a number"),
}


@dataclass(frozen=True)
class Traffic:
    """Traffic generation settings. Event `seq` has the timestamp `start + seq * interval`."""

    accounts: int = 10
    start: datetime = datetime(2026, 1, 1, tzinfo=timezone.utc)
    interval: timedelta = timedelta(milliseconds=500)
    seed: int = 0

    def __post_init__(self):
        if self.accounts < 1:
            raise ValueError(
                f"the pool needs at least one account, not {self.accounts}"
            )
        if self.interval <= timedelta(0):
            raise ValueError(
                f"the interval between events must be positive, not {self.interval}"
            )


@dataclass(frozen=True)
class Damage:
    """Each event gets one of `faults`, chosen uniformly, with probability `rate`."""

    rate: float = 0.2
    seed: int = 0
    faults: Sequence[str] = FAULT_TYPES

    def __post_init__(self):
        if not 0 <= self.rate <= 1:
            raise ValueError(
                f"the fault rate must lie between 0 and 1, not {self.rate}"
            )
        if not self.faults or not set(self.faults) <= set(FAULT_TYPES):
            raise ValueError(f"faults must be chosen from {', '.join(FAULT_TYPES)}")

    def fault(self, key: Column) -> Column:
        """Return the fault type for the event with this key, or null if none is injected."""
        rng = SeededRandom(key, self.seed)
        return when(rng.chance("damaged", self.rate), rng.choice("fault", self.faults))


def generate_sequence_numbers(
    spark: SparkSession, count: int, start: int = 0
) -> DataFrame:
    if count < 0:
        raise ValueError(f"the number of events cannot be negative: {count}")
    return spark.range(start, start + count).toDF("seq")


def generate_account_pool(spark: SparkSession, traffic_config: Traffic) -> DataFrame:
    """Return the accounts used by generated events. Two indexes can map to the same account ID."""
    index_df = spark.range(traffic_config.accounts).toDF("pool_index")
    return index_df.withColumn(
        "account_id", _account_id_for_index(col("pool_index"), traffic_config.seed)
    )


def generate_events(
    seq_df: DataFrame, traffic_config: Traffic = Traffic()
) -> DataFrame:
    """Generate one valid event per `seq` in a batch or streaming DataFrame."""
    seq = col("seq")
    rng = SeededRandom(seq, traffic_config.seed)
    interval_micros = traffic_config.interval // timedelta(microseconds=1)
    values = {
        "event_id": rng.uuid("event_id"),
        "event_ts": timestamp_micros(
            unix_micros(lit(traffic_config.start)) + seq * interval_micros
        ),
        "account_id": _account_id_for_index(
            rng.integer("account", 0, traffic_config.accounts - 1), traffic_config.seed
        ),
        "amount": (rng.integer("amount", *AMOUNT_CENTS_RANGE).cast(AMOUNT) / 100).cast(
            AMOUNT
        ),
        **{
            field: rng.choice(field, choices)
            for field, choices in ALLOWED_VALUES.items()
        },
    }
    return seq_df.select(seq, *[values[field].alias(field) for field in EVENT_FIELDS])


def inject_faults(
    events_df: DataFrame, key: str, fault_config: Damage = Damage()
) -> DataFrame:
    """Format event fields as strings, corrupt some events, and record the fault type in `fault`."""
    fault = col("fault")
    dropped_field = when(
        fault == DROPPED_FIELD,
        SeededRandom(col(key), fault_config.seed).choice("drop", EVENT_FIELDS),
    )
    values = encode.format_fields_as_text()
    for fault_type, (field, bad_value) in BAD_VALUES.items():
        values[field] = when(fault == fault_type, bad_value).otherwise(values[field])
    output_columns = {
        field: when(~dropped_field.eqNullSafe(field), value)
        for field, value in values.items()
    }
    return events_df.withColumn("fault", fault_config.fault(col(key))).withColumns(
        output_columns
    )


def produce_messages(
    seq_df: DataFrame, traffic_config: Traffic, fault_config: Damage
) -> DataFrame:
    """Return `seq`, `fault`, `msg_key` and `msg_value` for each `seq` in a batch or stream.

    Events without a fault are validated against the contract, and a violation fails the job.
    Corrupted events skip validation and have no schema version. The message key is null if
    `account_id` was dropped.
    """
    events_df = generate_events(seq_df, traffic_config).withColumn(
        "violations", event_violations()
    )
    text_columns = {field: col(field) for field in EVENT_FIELDS}
    invalid_fields = array_join("violations", ", ")
    error_message = concat(lit("generated event breaks the contract: "), invalid_fields)
    payload = (
        when(col("fault").isNotNull(), to_json_object(text_columns))
        .when(
            encode.conforms(),
            encode.build_canonical_payload(text_columns, lit(DEFAULT_SCHEMA_VERSION)),
        )
        .otherwise(raise_error(error_message))
    )
    return inject_faults(events_df, "seq", fault_config).select(
        "seq",
        "fault",
        text_columns["account_id"].alias("msg_key"),
        payload.alias("msg_value"),
    )


def _account_id_for_index(pool_index: Column, seed: int) -> Column:
    """Derive the account ID from its pool index, which avoids joining events to the pool."""
    account_number = SeededRandom(pool_index.cast("long"), seed).integer(
        "account_number", *ACCOUNT_NUMBER_RANGE
    )
    return concat(lit(ACCOUNT_PREFIX), account_number.cast("string"))
