"""Exact top-k search with a KD-tree per shard.

Vectors are hash-partitioned into shards of bounded size, and each shard's tree is built and
materialized once. Queries are broadcast in bounded blocks, so trees are never shuffled. Each task
reuses a query's k-th best score as a pruning threshold across its trees. A first pass searches a
few shards and broadcasts its thresholds to the rest, where they prune the trees and filter out
most candidates before the shuffle.
"""

import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    floor,
    forall,
    greatest,
    lit,
    pmod,
    row_number,
    size,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from ledgergate.llm.blocks import (
    BroadcastFn,
    run_queries_in_blocks,
    group_by_dimension,
    downcast_integers,
)
from ledgergate.llm.kd_tree import METRICS, NO_ID, KDTree, TopKSearch
from ledgergate.operators.skew import get_split_count
from ledgergate.sources.scratch import ScratchTable, materialize

# The first pass searches one in this many shards.
FIRST_PASS_STRIDE = 16
TREE_SCHEMA = "is_first boolean, tree binary"


@dataclass(frozen=True)
class SearchLayout:
    """Partitioning and batch sizes. They bound per-task memory and never affect results."""

    shard_values: int = 2**19
    block_values: int = 2**22
    packet_queries: int = 256
    leaf_size: int = 128


def quantize(vector: Column, scale: int) -> Column:
    """Map each component x to floor(scale * x); return null if any is null or non-finite."""
    scaled = transform(vector, lambda x: floor(scale * x.cast("double")))
    return when(_is_valid_vector(vector), scaled)


def top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    metric: str = "inner_product",
    exclude_own_id: bool = True,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    layout: SearchLayout = SearchLayout(),
) -> DataFrame:
    """Return up to k best vectors per query, as `query_id`, `rank`, the id column and `score`.

    Both inputs need an integer id and a vector column. The score is the inner product, or the
    negative squared distance for the `euclidean` metric. Ranks start at 1, and ties go to the
    smaller id. Integer vectors get exact long scores; an error is raised if these could overflow.

    Rows with a null id, a null vector, or a null or non-finite component are skipped. Shorter
    vectors are zero-padded. Duplicate rows in `vectors` are separate candidates, while queries are
    deduplicated by id, keeping the lexicographically smallest vector. If either input is empty,
    so is the result. Other columns are ignored.
    """
    if k < 1 or metric not in METRICS:
        raise ValueError(f"k must be positive, and the metric one of {sorted(METRICS)}")
    is_integral = all(
        isinstance(df.schema[vector_column].dataType.elementType, IntegralType)
        for df in (vectors, queries)
    )
    value_type = "long" if is_integral else "double"

    def select_valid_rows(df: DataFrame) -> DataFrame:
        values = col(vector_column).cast(f"array<{value_type}>")
        values = when(size(values) == 0, array(lit(0))).otherwise(values)
        rows = df.select(
            col(id_column).cast("long").alias("id"), values.alias("values")
        )
        return rows.where(col("id").isNotNull() & _is_valid_vector(col("values")))

    def build_trees(key: tuple, shard: pa.Table) -> pa.Table:
        """Build one KD-tree for each vector dimensionality in the shard."""
        shard_trees = [
            KDTree.build(
                rows["id"].to_numpy(), downcast_integers(points), layout.leaf_size
            )
            for rows, points in group_by_dimension(shard)
        ]
        is_first_pass = [key[0].as_py() % FIRST_PASS_STRIDE == 0] * len(shard_trees)
        pickled = [pickle.dumps(vars(tree)) for tree in shard_trees]
        return pa.table({"is_first": is_first_pass, "tree": pickled})

    def find_candidates(
        trees_df: DataFrame, block_bc: Broadcast, thresholds_bc: Broadcast
    ) -> DataFrame:
        def search_partition(
            tree_batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            query_batches = _iter_query_batches(
                block_bc.value, layout.packet_queries, *thresholds_bc.value
            )
            searches = [
                (
                    ids,
                    TopKSearch(
                        METRICS[metric],
                        points,
                        ids if exclude_own_id else None,
                        threshold,
                        k,
                    ),
                )
                for ids, points, threshold in query_batches
            ]
            return _search_trees(searches, tree_batches)

        return trees_df.mapInArrow(
            search_partition, f"query_id long, id long, score {value_type}"
        )

    def keep_top_k(candidates: DataFrame) -> DataFrame:
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "id")
        )
        return candidates.withColumn("rank", rank).where(col("rank") <= k)

    def search_block(block: pa.Table, broadcast: BroadcastFn) -> DataFrame:
        block_bc = broadcast(block)
        min_score = -NO_ID if is_integral else -np.inf
        no_thresholds_bc = broadcast((min_score, None))
        first_pass = materialize(
            keep_top_k(
                find_candidates(
                    trees.rows.where("is_first"), block_bc, no_thresholds_bc
                )
            )
        )
        thresholds_bc = broadcast(
            (min_score, first_pass.where(col("rank") == k).toArrow())
        )
        second_pass = find_candidates(
            trees.rows.where("not is_first"), block_bc, thresholds_bc
        )
        return keep_top_k(second_pass.union(first_pass.drop("rank")))

    n_values = vectors.agg(F.sum(greatest(size(vector_column), lit(1)))).first()[0] or 1
    n_shards = ceil(n_values / layout.shard_values)
    # Include the id in the hash so that identical vectors do not skew one shard.
    shard_id = pmod(xxhash64("id", "values"), lit(n_shards))
    # Building a tree is CPU-heavy for its input size, so Spark must not coalesce partitions by size.
    sharded = (
        select_valid_rows(vectors)
        .withColumn("shard", shard_id)
        .repartition(get_split_count(vectors), "shard")
    )
    trees = ScratchTable(
        sharded.groupBy("shard").applyInArrow(build_trees, TREE_SCHEMA)
    )
    unique_queries = (
        select_valid_rows(queries).groupBy("id").agg(F.min("values").alias("values"))
    )
    result_schema = f"query_id long, rank int, id long, score {value_type}"
    results = run_queries_in_blocks(
        unique_queries, search_block, result_schema, layout.block_values
    )
    trees.release()
    return results.withColumnRenamed("id", id_column)


def _is_valid_vector(vector: Column) -> Column:
    """Check that every component is non-null and finite.

    Spark orders NaN above infinity, so one comparison excludes both.
    """
    return forall(
        vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf"))
    )


def _iter_query_batches(
    block: pa.Table, batch_size: int, min_score: float, kth_results: pa.Table | None
) -> Iterator[tuple]:
    """Yield the ids, vectors and pruning thresholds for batches of similar queries.

    Similar queries are batched because they visit the same nodes first. A threshold is the score
    and id of the query's k-th result so far, or the worst possible values if it has none.
    """
    for rows, points in group_by_dimension(block):
        ids = rows["id"].to_numpy()
        threshold_scores = np.full(len(rows), min_score)
        threshold_ids = np.full(len(rows), NO_ID)
        if kth_results is not None:
            _, query_idx, kth_idx = np.intersect1d(
                ids, kth_results["query_id"], return_indices=True
            )
            threshold_scores[query_idx], threshold_ids[query_idx] = (
                kth_results[name].to_numpy()[kth_idx] for name in ("score", "id")
            )
        query_tree = KDTree.build(np.arange(len(rows)), points, batch_size)
        for leaf in query_tree.leaves():
            indices = query_tree.ids[leaf]
            yield ids[indices], query_tree.points[leaf], (
                threshold_scores[indices],
                threshold_ids[indices],
            )


def _search_trees(
    searches: list[tuple[np.ndarray, TopKSearch]],
    tree_batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Search all trees in a partition and yield each query's top-k candidates."""
    for batch in tree_batches:
        for pickled in batch["tree"]:
            tree = KDTree(**pickle.loads(pickled.as_buffer()))
            for _, search in searches:
                search.run(tree)
    for ids, search in searches:
        hits = np.nonzero(search.found)
        columns = [ids[hits[0]], search.ids[hits], search.scores[hits]]
        yield pa.record_batch(columns, ["query_id", "id", "score"])
