"""Named queries that run each operator with production settings on a directory of Parquet tables."""

import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bitwise_not,
    call_function,
    coalesce,
    col,
    crc32,
    decode,
    format_string,
    length,
    lit,
    lower,
    lpad,
    regexp_extract,
    sha2,
    size,
    transform,
    when,
)

from ledgergate.llm import (
    chat,
    language,
    mixing,
    negatives,
    packing,
    periodic,
    pii,
    quality,
    search,
    sharding,
    simhash,
    warc,
)
from ledgergate.llm.archives import read_archives
from ledgergate.llm.tokens import Vocabulary
from ledgergate.llm.url_filter import UrlRule, apply_url_rules
from ledgergate.sources import files
from ledgergate.sources.scratch import create_scratch_folder

SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 2
SHARDS, RECORD_OVERHEAD_BYTES = 40, 16
PAGE_ID_HEADER = "X-Page-Id"
MIX_TARGET = mixing.MixTarget(entropy=0.95, gap_closed=0.75)

SITE_PRIORITY = 1
SITE_RULES = (
    UrlRule("allow", "com", "/", SITE_PRIORITY),
    UrlRule("block", "example.com", "/en/", SITE_PRIORITY),
    UrlRule("allow", "www.example.com", "/en/", SITE_PRIORITY),
    UrlRule("block", "net", "/es/", SITE_PRIORITY),
    UrlRule("block", "net", "/fr/", SITE_PRIORITY),
)
# Fallbacks when no site rule matches: block gambling, adult and spam hostnames, and downloads.
GENERIC_RULES = (
    *(UrlRule("block", host) for host in ("*casino*", "*porn*", "adult-*", "spam-*")),
    *(UrlRule("block", "*", f"*.{suffix}$") for suffix in ("apk", "exe", "iso", "zip")),
)

PSEUDONYM_KEY_CONFIG = "spark.ledgergate.pseudonym.secret"
DEMO_KEY = "a public key for trial runs"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(files.child(data_dir, f"{name}.parquet"))


def get_pseudonym_key(spark: SparkSession) -> bytes:
    """Read the pseudonymisation key from the session config, or warn and use DEMO_KEY if unset.

    Spark redacts config entries with `secret` in their name.
    """
    key = spark.conf.get(PSEUDONYM_KEY_CONFIG, None)
    if not key:
        warnings.warn(
            f"{PSEUDONYM_KEY_CONFIG} is not set: anyone can undo these pseudonyms",
            stacklevel=2,
        )
    return (key or DEMO_KEY).encode()


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours of every twentieth embedding by quantised inner product."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.withColumn("embedding", search.quantize(col("embedding"), 64))
    return search.top_k(vectors, vectors.where(col("vec_id") % 20 == 0), k=20)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on two thirds and marking the rest `held_out`."""
    is_held_out = crc32(col("doc_id").cast("string").cast("binary")) % 3 == 1
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", is_held_out)
    model = language.train_language_model(
        docs.where(~col("held_out")), Vocabulary.load()
    )
    predictions = language.identify_language(docs, model)
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    docs = read_table(spark, data_dir, "documents")
    groups = simhash.find_near_duplicate_groups(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page based on the longest site `rule` that matches its raw URL.

    If none matches, fall back to `canonical_rule`: the site or generic rule that matches the
    canonicalised URL.
    """
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    canonical_verdicts = apply_url_rules(
        pages, SITE_RULES + GENERIC_RULES
    ).withColumnsRenamed({"rule": "canonical_rule", "verdict": "canonical_verdict"})
    is_unmatched = col("rule").isNull()
    return apply_url_rules(canonical_verdicts, SITE_RULES, canonical=False).select(
        *("page_id", "host", "path", "rule"),
        when(is_unmatched, col("canonical_verdict"))
        .otherwise(col("verdict"))
        .alias("verdict"),
        when(is_unmatched, col("canonical_rule")).alias("canonical_rule"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into token sequences, each with its bucket and batch position."""
    docs = read_table(spark, data_dir, "documents")
    return packing.pack_documents(docs, Vocabulary.load()).sequences


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to 40 shards and return each one's current and 41-shard assignment."""
    docs = read_table(spark, data_dir, "documents")
    output_dir = files.child(create_scratch_folder(spark, "shards"), "documents")
    sharded_docs = sharding.write_shards(
        docs, output_dir, sharding.equal_weights(SHARDS)
    )
    payload = coalesce("text", lit("")).cast("binary")
    return sharded_docs.select(
        "doc_id",
        (length(payload).cast("long") + RECORD_OVERHEAD_BYTES).alias("size"),
        crc32(payload).alias("text_crc32"),
        lit("key").alias("law"),
        "shard",
        "slot",
        sharding.shard_for_key("doc_id", sharding.equal_weights(SHARDS + 1)).alias(
            "grown_shard"
        ),
    )


def audit_chat_format(turns: DataFrame) -> DataFrame:
    """Format plain-text conversations and compute a digest of each from the formatted output."""
    turns_with_parts = turns.withColumn("parts", chat.text_parts("text"))
    return chat.digest_conversations(
        chat.format_conversations(turns_with_parts, Vocabulary.load())
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, `kept` flag and cleaned text."""
    return quality.clean_documents(read_table(spark, data_dir, "documents")).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "lost_share", "removed_lines", "clean_text"),
    )


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the corpus at its original size, rebalancing sources according to MIX_TARGET."""
    docs = read_table(spark, data_dir, "documents")
    return mixing.mix_sources(docs, Vocabulary.load(), MIX_TARGET).documents


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII replaced by pseudonyms, and the pseudonyms' spans."""
    pseudonymised = pii.pseudonymise(
        read_table(spark, data_dir, "documents"), get_pseudonym_key(spark)
    )
    return pseudonymised.select(
        "doc_id", "text", size("pii_spans").alias("n_pii"), "pii_spans"
    )


def audit_periodic_runs(docs: DataFrame) -> DataFrame:
    """Return each document's longest periodic run, plus digests of its runs and collapsed text."""
    longest = periodic.longest_run("runs")
    fields = ("start", "length", "period")
    serialized_runs = transform(
        "runs", lambda run: format_string("%d,%d,%d\n", *(run[name] for name in fields))
    )
    return periodic.find_periodic_runs(docs.select("doc_id", "text")).select(
        "doc_id",
        size("runs").cast("long").alias("n_runs"),
        *(longest[name].alias(name) for name in fields),
        call_function("div", 1000 * longest["length"], longest["period"]).alias(
            "exponent_milli"
        ),
        sha2(array_join(serialized_runs, ""), 256).alias("runs_sha256"),
        sha2("collapsed_text", 256).alias("collapsed_sha256"),
        "n_words",
        "n_dropped",
    )


def audit_arc_conversion(arc_files: DataFrame) -> DataFrame:
    """Convert ARC files to WARC, read them back and return the pages they contain.

    Each capture carries its page id in PAGE_ID_HEADER. Among duplicate payloads, the page with
    the highest id keeps the payload and the others become revisit records.
    """
    spark = arc_files.sparkSession
    headers = decode("http_headers", "ISO-8859-1")
    page_id = regexp_extract(headers, rf"\n{PAGE_ID_HEADER}: (-?\d+)", 1).try_cast(
        "long"
    )
    output_dir = files.child(create_scratch_folder(spark, "warc"), "archives")
    warc.convert_arc(
        arc_files, output_dir, revisit_from_bytes=0, precedence=bitwise_not(page_id)
    )
    records = warc.parse_warc_records(read_archives(spark, output_dir)).withColumn(
        "page_id", page_id
    )
    return warc.resolve_revisits(records, "page_id", "intact").select(
        *("page_id", "payload_bytes", "payload_digest", "record_type"),
        col("original.page_id").alias("refers_to"),
        "intact",
    )


def hard_negatives(embeddings: DataFrame) -> DataFrame:
    """Mine hard negatives for every hundredth embedding.

    Each query has five positives, and each positive gets five negatives within a 20% margin.
    """
    vectors = embeddings.withColumn("embedding", search.quantize(col("embedding"), 256))
    return negatives.mine_hard_negatives(
        vectors, vectors.where(col("vec_id") % 100 == 0)
    )
