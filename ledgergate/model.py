"""Transaction event data model: fields, allowed values, reason codes and table schemas."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VariantType,
)

# Required event fields, in the order in which validation errors are reported.
EVENT_FIELDS = (
    "event_id",
    "event_type",
    "event_ts",
    "source",
    "account_id",
    "amount",
    "status",
)
PAYLOAD_KEYS = ("schema_version", *EVENT_FIELDS)
DEFAULT_SCHEMA_VERSION = "1.0"

# Allowed values for the three categorical fields.
EVENT_TYPES = (
    "deposit",
    "withdrawal",
    "transfer",
    "purchase",
    "fee charge",
    "reversal",
)
STATUSES = ("PENDING", "POSTED", "FAILED", "REVERSED")
SOURCES = (
    "mobile app",
    "web banking",
    "atm",
    "teller",
    "point of sale",
    "api",
    "wire transfer",
    "check",
    "third party",
)
ALLOWED_VALUES = {"event_type": EVENT_TYPES, "source": SOURCES, "status": STATUSES}

# Status transitions in the normal transaction lifecycle.
EXPECTED_STATUS_TRANSITIONS = (
    ("PENDING", "POSTED"),
    ("PENDING", "FAILED"),
    ("POSTED", "REVERSED"),
)

CREDIT_TYPES = ("deposit", "reversal")
DEBIT_TYPES = ("withdrawal", "transfer", "purchase", "fee charge")

# Rejection reason codes, in order of precedence.
MISSING_FIELD_CODE = "MISSING_REQUIRED_FIELD"
INVALID_FIELD_CODES = {
    "event_id": "INVALID_EVENT_ID",
    "event_ts": "INVALID_EVENT_TS",
    "amount": "INVALID_AMOUNT",
    "event_type": "INVALID_EVENT_TYPE",
    "source": "INVALID_SOURCE",
    "status": "INVALID_STATUS",
}
DUPLICATE_ID_CODE = "DUPLICATE_EVENT_ID"
REASON_CODES = (MISSING_FIELD_CODE, *INVALID_FIELD_CODES.values(), DUPLICATE_ID_CODE)
REASON_COLUMNS = ("reason_code", "reason_detail")
VALID = "VALID"

# The partition and offset columns that identify a message, on the topic and in the raw table.
MESSAGE_POSITION_COLUMNS = ("msg_partition", "msg_offset")
LANDED_POSITION_COLUMNS = ("kafka_partition", "kafka_offset")

AMOUNT = DecimalType(10, 2)
TOTAL_AMOUNT_TYPE = DecimalType(20, 2)


def schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


TEXT_EVENT_FIELD_TYPES = dict.fromkeys(PAYLOAD_KEYS, StringType())
TYPED_EVENT_FIELD_TYPES = {
    **TEXT_EVENT_FIELD_TYPES,
    "event_ts": TimestampType(),
    "amount": AMOUNT,
}

EVENT_SCHEMA = schema(
    **{field: TYPED_EVENT_FIELD_TYPES[field] for field in EVENT_FIELDS}
)
# Message payload schema. Producers send timestamps and amounts as either strings or numbers.
WIRE_EVENT_SCHEMA = schema(
    **{**TEXT_EVENT_FIELD_TYPES, "event_ts": VariantType(), "amount": VariantType()}
)
MESSAGES_SCHEMA = schema(
    msg_offset=LongType(),
    msg_partition=IntegerType(),
    topic=StringType(),
    msg_key=BinaryType(),
    msg_value=BinaryType(),
    msg_timestamp=TimestampType(),
    timestamp_type=IntegerType(),
)
# Messages are stored in full so that undeclared payload keys can be used later.
STORED_MESSAGES_SCHEMA = schema(
    msg_partition=IntegerType(),
    msg_offset=LongType(),
    msg_timestamp=TimestampType(),
    msg_key=BinaryType(),
    body=VariantType(),
    verbatim=BinaryType(),
)
LANDED_SCHEMA = schema(
    **TYPED_EVENT_FIELD_TYPES,
    kafka_timestamp=TimestampType(),
    kafka_partition=IntegerType(),
    kafka_offset=LongType(),
)
FEED_SCHEMA = schema(
    row_id=LongType(),
    batch_id=LongType(),
    received_at=TimestampType(),
    **TEXT_EVENT_FIELD_TYPES,
    memo=StringType(),
)
CORRECTIONS_SCHEMA = schema(
    correction_id=LongType(),
    row_id=LongType(),
    field_name=StringType(),
    new_value=StringType(),
    corrected_at=TimestampType(),
)
HISTORY_SCHEMA = schema(
    entry_id=LongType(), loaded_at=TimestampType(), **TYPED_EVENT_FIELD_TYPES
)
OUTBOX_SCHEMA = schema(
    outbox_id=LongType(), **{**TYPED_EVENT_FIELD_TYPES, "amount": DecimalType(18, 4)}
)
ACCOUNTS_SCHEMA = schema(
    account_id=StringType(),
    opened_at=TimestampType(),
    closed_at=TimestampType(),
    opening_balance=DecimalType(14, 2),
)
