from collections import Counter, defaultdict
from math import log
from zlib import crc32

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when
from xxhash import xxh64_intdigest

from ledgergate.llm import queries
from ledgergate.llm.sharding import (
    assign_shards,
    equal_weights,
    find_moved_rows,
    shard_for_key,
    write_shards,
)
from ledgergate.session import using
from tests.llm.corpus import documents, edge_case_documents, with_conflicting_columns

WEIGHTS = {0: 1.0, 1: 1.0, 2: 2.0, 5: 4.0, 6: 0.0}


def reference_shard(key: int, weights: dict) -> int:
    def rendezvous_score(shard: int) -> float:
        hash_value = xxh64_intdigest(
            shard.to_bytes(4, "little"), xxh64_intdigest(str(key), 42)
        )
        return -weights[shard] / log(((hash_value >> 12) + 0.5) / 2**52)

    return max((shard for shard in weights if weights[shard]), key=rendezvous_score)


def assert_contiguous_slots(rows) -> None:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@pytest.fixture(scope="module")
def keys(spark):
    return spark.range(8000).select(col("id").alias("doc_id"))


def test_assignment_matches_weighted_rendezvous_hashing(keys, no_broadcast):
    rows = assign_shards(keys, WEIGHTS).collect()
    assert all(row.shard == reference_shard(row.doc_id, WEIGHTS) for row in rows)
    expected = {shard: 1000 * weight for shard, weight in WEIGHTS.items() if weight}
    assert Counter(row.shard for row in rows) == pytest.approx(expected, rel=0.1)
    assert_contiguous_slots(rows)


def test_rebalancing_moves_only_affected_rows(keys):
    moved_rows = find_moved_rows(keys, equal_weights(9), equal_weights(10)).collect()
    assert {row.to_shard for row in moved_rows} == {9} and len(
        moved_rows
    ) == pytest.approx(800, rel=0.15)
    assert {
        row.from_shard
        for row in find_moved_rows(keys, WEIGHTS, WEIGHTS | {2: 0}).collect()
    } == {2}
    assert {
        row.to_shard
        for row in find_moved_rows(keys, WEIGHTS, WEIGHTS | {1: 3}).collect()
    } == {1}


def test_slots_are_independent_of_partitioning(spark, keys):
    with using(spark, {"spark.sql.shuffle.partitions": "13"}):
        repartitioned_rows = set(assign_shards(keys.repartition(5), WEIGHTS).collect())
    assert repartitioned_rows == set(assign_shards(keys, WEIGHTS).collect())


@pytest.mark.parametrize("hot_key", [7, None])
def test_hot_key_slot_assignment_is_spread_across_tasks(spark, no_broadcast, hot_key):
    key = when(col("id") % 3 == 0, lit(hot_key).cast("long")).otherwise(col("id") + 100)
    skewed_df = with_conflicting_columns(
        spark.range(9000).select(key.alias("doc_id")), "salt"
    )
    with using(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        rows = (
            assign_shards(skewed_df, WEIGHTS)
            .withColumn("task", spark_partition_id())
            .collect()
        )
    hot_key_rows = [row for row in rows if row.doc_id == hot_key]
    assert (len(rows), len(hot_key_rows), len({row.shard for row in hot_key_rows})) == (
        9000,
        3000,
        1,
    )
    assert len({row.task for row in hot_key_rows}) > 2
    assert_contiguous_slots(rows)


def test_hot_key_slots_are_deterministic(spark):
    skewed_df = spark.range(3000).selectExpr(
        "if(id % 3 = 0, 7, id) as doc_id", "id % 50 as content"
    )
    first, second = (
        set(assign_shards(df, WEIGHTS).collect())
        for df in (skewed_df, skewed_df.repartition(7))
    )
    assert first == second and len(first) == 3000


def test_write_shards_round_trips_edge_case_rows(spark, tmp_path):
    docs = with_conflicting_columns(
        documents(spark, edge_case_documents()), "shard", "slot"
    )
    rows = write_shards(docs, str(tmp_path / "shards"), equal_weights(3)).collect()
    assert Counter(tuple(row)[:4] for row in rows) == Counter(edge_case_documents())
    assert len({(row.doc_id, row.shard) for row in rows}) == len(
        {row.doc_id for row in rows}
    )
    assert_contiguous_slots(rows)
    assert (
        write_shards(
            documents(spark, []), str(tmp_path / "none"), equal_weights(3)
        ).count()
        == 0
    )


@pytest.mark.parametrize("weights", [{}, {0: 0}, {0: -1, 1: 1}, {0: float("nan")}])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError, match="weights"):
        shard_for_key("doc_id", weights)


def test_document_shards_contain_every_document(spark, data_dir):
    docs = queries.read_table(spark, data_dir, "documents").collect()
    rows = queries.document_shards(spark, data_dir).collect()
    assert Counter((row.doc_id, row.size, row.text_crc32) for row in rows) == Counter(
        (doc.doc_id, len(doc.text.encode()) + 16, crc32(doc.text.encode()))
        for doc in docs
    )
    assert all(row.grown_shard in (row.shard, 40) for row in rows)
    assert_contiguous_slots(rows)
