"""Build training batches from raw documents: clean, deduplicate, pseudonymise, mix and pack.

Each stage takes `(spark, docs, sf_dir)`. All but the last return the `documents` schema.
See the operator docstrings for handling of nulls, empty and long texts, duplicates and empty tables.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from ledgergate.llm import mixing, packing, pii, quality, queries, simhash
from ledgergate.llm.queries import (
    MAX_BIT_DISTANCE,
    SHINGLE_WORDS,
    get_pseudonym_key,
    read_table,
)
from ledgergate.llm.tokens import Vocabulary
from ledgergate.session import build_session
from ledgergate.sources.scratch import ScratchTable


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines and documents that fail the quality rules, including null and empty documents."""
    passed_df = quality.clean_documents(docs).where("kept")
    return _to_document_schema(passed_df, text="clean_text")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, the one with the smallest id, per group of exact or near duplicates."""
    return simhash.drop_near_duplicates(
        _to_document_schema(docs), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )


def pseudonymise_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with pseudonyms. No rows are dropped, and null text stays null."""
    return _to_document_schema(pii.pseudonymise(docs, get_pseudonym_key(spark)))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones, returning one row per sampled copy.

    Null is treated as its own source. Null or empty text counts as one token, and long text is
    counted in full. Duplicate rows are sampled independently. Empty input gives empty output,
    and extra columns are dropped.
    """
    mix = mixing.mix_sources(
        _to_document_schema(docs), Vocabulary.load(), queries.MIX_TARGET
    )
    return _to_document_schema(mix.documents)


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise every row, including duplicates, and distribute the sequences evenly across batches.

    Null or empty text yields only the end token, and long text spans multiple sequences.
    Empty input produces no batches, and extra columns are ignored.
    """
    return packing.pack_documents(docs, Vocabulary.load()).sequences


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_dedup", remove_near_duplicates),
    ("pii", pseudonymise_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materialising each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    previous_table = None
    for _, stage in STAGES:
        stage_table = ScratchTable(stage(spark, docs, sf_dir))
        if previous_table:
            previous_table.release()
        docs = stage_table.rows
        previous_table = stage_table
    return docs


def _to_document_schema(df: DataFrame, text: str = "text") -> DataFrame:
    """Project to the `documents` schema, recomputing `n_chars` from the text."""
    n_chars = length(text).cast("long").alias("n_chars")
    return df.select("doc_id", col(text).alias("text"), "lang", "source", n_chars)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the packed sequences")
    parser.add_argument(
        "--trial", action="store_true", help="allow pseudonyms by a public key"
    )
    args = parser.parse_args(argv)
    spark = build_session("corpus-pipeline")
    if not args.trial and not spark.conf.get(queries.PSEUDONYM_KEY_CONFIG, None):
        parser.error(
            f"set {queries.PSEUDONYM_KEY_CONFIG}, or ask for a --trial that anyone can undo"
        )
    run(spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
