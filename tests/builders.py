"""Builders for small test tables. All values are synthetic, and many are deliberately invalid."""

import json
from collections import Counter
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgergate import model

START = datetime(2026, 3, 1, tzinfo=timezone.utc)


def at(**offset) -> datetime:
    return START + timedelta(**offset)


def uuid(number: int) -> str:
    return f"{number:08x}-abcd-4000-8000-00000000beef"


def event(number: int = 1, **changes) -> dict:
    """Build a valid event with string fields, overridden by `changes`."""
    defaults = {
        "event_id": uuid(number),
        "event_type": "deposit",
        "event_ts": "2026-03-01T00:00:00Z",
        "source": "atm",
        "account_id": "acct-1",
        "amount": "10.00",
        "status": "POSTED",
    }
    return {**defaults, **changes}


def typed_event(number: int = 1, **changes) -> dict:
    return event(number, **{"event_ts": START, "amount": Decimal("10.00"), **changes})


def message(offset: int, payload: dict | str | bytes | None, **changes) -> dict:
    serialized = json.dumps(payload) if isinstance(payload, dict) else payload
    envelope = {
        "msg_offset": offset,
        "msg_partition": 0,
        "topic": "transactions",
        "msg_key": b"acct-1",
        "msg_value": serialized.encode() if isinstance(serialized, str) else serialized,
        "msg_timestamp": at(seconds=offset),
        "timestamp_type": 0,
    }
    return {**envelope, **changes}


def make_arrow_table(rows: list[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: list[dict], schema: StructType | str
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def feed(spark: SparkSession, events: list[dict]) -> DataFrame:
    """Build a feed DataFrame with sequential row ids and a default `batch_id` of 1."""
    rows = [
        {"row_id": n, "batch_id": 1, "received_at": START, **e}
        for n, e in enumerate(events)
    ]
    return make_df(spark, rows, model.FEED_SCHEMA)


def messages(spark: SparkSession, payloads: list) -> DataFrame:
    return make_df(
        spark,
        [message(n, payload) for n, payload in enumerate(payloads)],
        model.MESSAGES_SCHEMA,
    )


def write_file(
    directory: Path | str, name: str, rows: list[dict], schema: StructType
) -> None:
    Path(directory).mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), Path(directory) / f"{name}.parquet")


def collect_records(df: DataFrame, *order_by: str) -> list[dict]:
    records = df.toArrow().to_pylist()
    return (
        sorted(records, key=lambda row: [row[name] for name in order_by])
        if order_by
        else records
    )


def column(df: DataFrame, name: str, order_by: str) -> list:
    return [row[name] for row in collect_records(df, order_by)]


def to_multiset(df: DataFrame) -> Counter:
    """Collect the rows as a multiset for order-insensitive comparison."""
    return Counter(repr(sorted(row.items())) for row in collect_records(df))
