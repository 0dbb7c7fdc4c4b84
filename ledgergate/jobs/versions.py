"""Handle schema evolution: validate messages by schema version and upgrade stored rows."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit

from ledgergate import model
from ledgergate.operators.json_schema import SchemaRegistry
from ledgergate.operators.upgrade import Upgrades, upgrade_events
from ledgergate.sources import files
from ledgergate.sources.outputs import computed_once, read_table, write_table
from ledgergate.sources.revisions import write_once
from ledgergate.sources.tables import read_parquet

VERSION_COLUMN = "version"
UPGRADED_DIR = "events"


class ValidationResult(NamedTuple):
    """The output tables of `validate_messages`, each stored in a directory named after its field."""

    conforming: DataFrame
    quarantine: DataFrame


def load_registry(spark: SparkSession, schema_dir: str) -> SchemaRegistry:
    """Load a registry from a directory of JSON schemas named by version, such as `1.1.json`."""
    filenames = sorted(
        name for name in files.list_names(spark, schema_dir) if name.endswith(".json")
    )
    if not filenames:
        raise FileNotFoundError(f"{schema_dir} holds no schema document")
    schema_texts = [
        files.read_text(spark, files.child(schema_dir, name)) for name in filenames
    ]
    return SchemaRegistry(
        {
            name.removesuffix(".json"): text
            for name, text in zip(filenames, schema_texts)
        }
    )


def validate_messages(
    messages_df: DataFrame, registry: SchemaRegistry, target_dir: str
) -> ValidationResult:
    """Validate each message against its schema version and write it under a new `target_dir`.

    Conforming messages are partitioned by version, as in `conforming/version=v1.1`. The rest are
    quarantined with their `violations`. Both tables preserve the original lineage and payload.
    The job is idempotent, even after an interrupted run.
    """
    spark = messages_df.sparkSession
    validated_df = registry.check(messages_df)

    def split_by_conformance(df: DataFrame) -> ValidationResult:
        # The "v" prefix stops partition type inference from reading versions as numbers.
        versioned_df = df.withColumn(VERSION_COLUMN, concat(lit("v"), "schema_version"))
        conforming_df = versioned_df.where("conforms").drop("violations", "conforms")
        return ValidationResult(
            conforming_df, df.where("not conforms").drop("conforms")
        )

    def write_outputs(output_dir: str) -> None:
        with computed_once(validated_df) as materialized_df:
            conforming_df, quarantine_df = split_by_conformance(materialized_df)
            write_table(
                conforming_df,
                files.child(output_dir, "conforming"),
                partition_by=[VERSION_COLUMN],
            )
            write_table(quarantine_df, files.child(output_dir, "quarantine"))

    write_once(
        target_dir,
        [messages_df],
        (registry.documents, registry.default_version),
        write_outputs,
    )
    tables = split_by_conformance(validated_df)._asdict().items()
    output_dfs = [
        read_table(spark, files.child(target_dir, name), df.schema)
        for name, df in tables
    ]
    return ValidationResult(*(df.drop(VERSION_COLUMN) for df in output_dfs))


def upgrade_stored_messages(
    spark: SparkSession, stored_path: str, upgrades: Upgrades, target_dir: str
) -> DataFrame:
    """Upgrade the events in stored messages and write them to `UPGRADED_DIR` in a new `target_dir`.

    Reads only stored rows, never the topic. The job is idempotent, even after an interrupted run.
    """
    files.require_disjoint_paths(spark, stored_path, target_dir)
    messages_df = read_parquet(spark, stored_path, model.STORED_MESSAGES_SCHEMA)
    upgraded_df = upgrade_events(messages_df, upgrades)

    def write_output(output_dir: str) -> None:
        write_table(upgraded_df, files.child(output_dir, UPGRADED_DIR))

    write_once(target_dir, [messages_df], upgrades, write_output)
    return read_parquet(
        spark, files.child(target_dir, UPGRADED_DIR), upgraded_df.schema
    )
