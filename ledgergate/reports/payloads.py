"""Reports on message payloads: decoding loss, contract conformance and schema drift."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    map_keys,
    struct,
    when,
)

from ledgergate.model import EVENT_FIELDS, MESSAGE_POSITION_COLUMNS, PAYLOAD_KEYS
from ledgergate.operators import contract, decode, gate

# Columns required for deduplication.
DEDUP_COLUMNS = ("event_id", "event_ts", "reason_code")


def audit_decode_loss(messages: DataFrame) -> DataFrame:
    """Compare message outcomes after typed decoding with their outcomes on the original text.

    Also counts the amounts and timestamps that were sent but that typed decoding turns into null.
    """
    decoders = {
        "typed_outcome": decode.decode_typed,
        "text_outcome": decode.decode_text,
    }
    df = messages
    # Validate both decodings in one pass, so that only DEDUP_COLUMNS need to be shuffled.
    for name, decoder in decoders.items():
        df = gate.validate_fields(gate.clean_events(decoder(df)))
        df = df.withColumn(name, struct(*DEDUP_COLUMNS, "amount"))
    typed, text = map(col, decoders)
    nulled_flags = {
        name: typed[field].isNull() & text[field].isNotNull()
        for name, field in (("nulled_amounts", "amount"), ("nulled_times", "event_ts"))
    }
    df = df.withColumns(nulled_flags)
    approx_ids = decode.extract_approx_event_ids(messages)
    for name in decoders:
        df = df.withColumns({column: col(name)[column] for column in DEDUP_COLUMNS})
        df = gate.reject_duplicate_ids(
            df, gate.dedup_order(MESSAGE_POSITION_COLUMNS), like=approx_ids
        )
        df = df.withColumn(name, gate.outcome())
    return df.groupBy(*decoders).agg(
        count("*").alias("messages"),
        *[count_if(name).alias(name) for name in nulled_flags]
    )


def compare_contract_to_gate(messages: DataFrame) -> DataFrame:
    """Count, per field, the JSON objects that the strict contract and the gate accept or reject."""
    contract_checks = [
        check.alias(field)
        for field, check in contract.field_conformance_checks().items()
    ]
    parsed = decode.parse_payloads(messages).withColumns(
        {
            "is_object": decode.is_object(),
            "contract": struct(*contract_checks),
            **decode.extract_text_fields(),
        }
    )
    events = gate.clean_events(parsed)
    gate_checks = [
        check.alias(field)
        for field, check in gate.field_validity_checks(events).items()
    ]
    results = events.select("is_object", "contract", struct(*gate_checks).alias("gate"))

    def count_cases(field: str):
        passes_contract = col("contract")[field]
        passes_gate = col("gate")[field]
        cases = {
            "both_accept": passes_contract & passes_gate,
            "contract_only": passes_contract & ~passes_gate,
            "gate_only": ~passes_contract & passes_gate,
            "both_refuse": ~passes_contract & ~passes_gate,
        }
        is_object = col("is_object")
        counts = [
            count_if(is_object & case).alias(name) for name, case in cases.items()
        ]
        return struct(lit(field).alias("field_name"), *counts)

    return results.agg(array(*map(count_cases, EVENT_FIELDS)).alias("fields")).select(
        inline("fields")
    )


def schema_drift(messages: DataFrame) -> DataFrame:
    """List the keys and JSON types sent under each schema version, with first and last seen times."""
    is_string = decode.json_type("schema_version") == "string"
    version = coalesce(when(is_string, col("entries")["schema_version"]), lit("(none)"))
    key = col("key_name")
    return (
        decode.parse_payloads(messages)
        .withColumn("declared_version", version)
        .withColumn("key_name", explode(map_keys("entries")))
        .groupBy("declared_version", key, decode.json_type(key).alias("json_type"))
        .agg(
            count("*").alias("messages"),
            F.min("msg_timestamp").alias("first_seen"),
            F.max("msg_timestamp").alias("last_seen"),
        )
        .withColumn("known", key.isin(*PAYLOAD_KEYS))
    )
