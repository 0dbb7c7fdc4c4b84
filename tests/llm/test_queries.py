"""Check the named queries against their reference SQL and test the pipeline end to end."""

from collections import Counter

import duckdb
import pytest

import corpus_pipeline
from ledgergate.llm import queries, queries_sql
from ledgergate.llm.packing import token_ids
from ledgergate.session import using
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    documents,
    edge_case_documents,
    random_prose,
    with_conflicting_columns,
)


@pytest.fixture(autouse=True)
def made_up_key(spark):
    with using(spark, {queries.PSEUDONYM_KEY_CONFIG: "made-up test key"}):
        yield


@pytest.mark.parametrize(
    ("query", "sql", "table"),
    [
        (queries.nearest_vectors, queries_sql.NEAREST_VECTORS_SQL, "embeddings"),
        (queries.url_verdicts, queries_sql.URL_VERDICTS_SQL, "pages"),
    ],
    ids=["nearest_vectors", "url_verdicts"],
)
def test_query_matches_reference_sql(spark, data_dir, query, sql, table):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected = conn.sql(sql).fetchall()
    assert Counter(map(tuple, query(spark, data_dir).collect())) == Counter(expected)


def test_pipeline_applies_every_stage(spark, vocabulary, tmp_path):
    # The email address is synthetic test data.
    address = "jo.bloggs@example.org"
    body = random_prose(0, 100)
    rows = [
        (1, f"Home | News | Sport\n{body}", "en", "web"),
        (2, body.upper(), "en", "web"),
        (3, "Too short.", "en", "web"),
        (4, f"{random_prose(4, 100)} Write to {address} today.", "en", "rare"),
        *((n, random_prose(n, 100), "en", "web") for n in range(10, 16)),
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    sequences = corpus_pipeline.run(spark, str(tmp_path))
    packed = sequences.withColumn(
        "token_ids", token_ids("tokens", vocabulary)
    ).collect()
    sample_counts = Counter(row.doc_id for row in packed)
    texts = {
        row.doc_id: b"".join(
            vocabulary.pieces[token] for token in row.token_ids[:-1]
        ).decode()
        for row in packed
    }
    assert (
        not {2, 3} & set(sample_counts)
        and sample_counts[4] > 1
        and len(sample_counts) < 8
    )
    assert texts.get(1, body) == body
    assert address not in texts[4] and len(texts[4]) == len(rows[3][1])


def test_main_exits_without_pseudonym_key(spark, capsys):
    with using(spark, {queries.PSEUDONYM_KEY_CONFIG: ""}), pytest.raises(SystemExit):
        corpus_pipeline.main(["tables", "output"])
    assert queries.PSEUDONYM_KEY_CONFIG in capsys.readouterr().err


@pytest.mark.parametrize("rows", [edge_case_documents(), []], ids=["odd", "empty"])
def test_stages_handle_edge_cases_and_conflicting_columns(spark, rows):
    docs = with_conflicting_columns(
        documents(spark, rows), "kept", "clean_text", "epoch", "pii_spans", "id"
    )
    counts = {}
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, "unused")
        counts[name] = result.count()
        if name != "packing":
            assert result.dtypes == spark.createDataFrame([], DOCUMENT_SCHEMA).dtypes
    if rows:
        assert [counts[name] for name in ("quality_rules", "near_dedup", "pii")] == [
            6,
            7,
            10,
        ]
        packed = result.where("token_start = 0").select("doc_id").collect()
        assert Counter(row.doc_id for row in packed) == Counter(row[0] for row in rows)
    assert all(counts.values()) if rows else not any(counts.values())
