from itertools import zip_longest

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col

from ledgergate.llm.kd_tree import METRICS, NO_ID, KDTree, TopKSearch
from ledgergate.llm.search import SearchLayout, quantize, top_k
from tests.llm.corpus import with_conflicting_columns

# Small sizes force two rounds of shards, multiple blocks and query batches, and deep trees.
SMALL_LAYOUT = SearchLayout(
    shard_values=120, block_values=1600, packet_queries=4, leaf_size=4
)


def table(spark, rows, element_type: str = "long"):
    return spark.createDataFrame(rows, f"vec_id long, embedding array<{element_type}>")


def brute_force_top_k(
    points: list, queries: list, k: int, metric: str = "inner_product"
) -> list:
    def score(q, p):
        pairs = zip_longest(q, p, fillvalue=0)
        return sum(
            a * b if metric == "inner_product" else -((a - b) ** 2) for a, b in pairs
        )

    return [
        (query_id, rank, vec_id, -neg_score)
        for query_id, q in queries
        for rank, (neg_score, vec_id) in enumerate(
            sorted(
                (-score(q, p), vec_id) for vec_id, p in points if vec_id != query_id
            )[:k],
            1,
        )
    ]


def collect_top_k(*args, **kwargs) -> list:
    return sorted(map(tuple, top_k(*args, **kwargs).collect()))


@pytest.mark.parametrize("metric", METRICS)
def test_matches_brute_force_with_ties_and_skew(spark, no_broadcast, metric):
    values = np.random.default_rng(0).integers(-3, 4, (450, 3))
    values[::3] = 3
    points = list(enumerate(values.tolist()))
    actual = collect_top_k(
        table(spark, points), table(spark, points[::11]), 7, metric, layout=SMALL_LAYOUT
    )
    assert actual == brute_force_top_k(points, points[::11], 7, metric)


def test_float_vectors_match_brute_force(spark):
    points = list(enumerate(np.random.default_rng(1).normal(size=(200, 4)).tolist()))
    vectors = table(spark, points, "double")
    actual = collect_top_k(
        vectors, vectors.where("vec_id < 20"), 5, layout=SMALL_LAYOUT
    )
    assert np.array(actual) == pytest.approx(
        np.array(brute_force_top_k(points, points[:20], 5))
    )


def test_integer_scores_are_exact_beyond_double_precision(spark):
    points = [(n, [2**29 + n % 3, 2**29 - n]) for n in range(12)]
    vectors = table(spark, points)
    assert collect_top_k(vectors, vectors, 3) == brute_force_top_k(points, points, 3)


@pytest.mark.parametrize("metric", METRICS.values())
def test_bounding_boxes_and_score_threshold_prune_most_nodes(metric):
    points = np.random.default_rng(2).uniform(-1, 1, (20_000, 3))
    tree = KDTree.build(np.arange(len(points)), points, leaf_size=32)
    for node in (0, 5, len(tree.child) - 1):
        node_points = tree.points[tree.start[node] : tree.stop[node]]
        assert (tree.low[node] == node_points.min(0)).all() and (
            tree.high[node] == node_points.max(0)
        ).all()

    def count_scored_pairs(min_score: float) -> int:
        search = TopKSearch(
            metric, points[:1], None, (np.array([min_score]), np.array([NO_ID])), k=5
        )
        search.run(tree)
        return search.scored_pairs

    assert (
        0 == count_scored_pairs(10.0) < count_scored_pairs(-np.inf) < len(points) / 50
    )


def test_handles_edge_cases_and_conflicting_columns(spark):
    nan, inf = float("nan"), float("inf")
    rows = [
        (1, [0.5, -0.01]),
        (2, [1.0]),
        (2, [1.0]),
        (3, []),
        (4, None),
        (5, [None, 1.0]),
    ]
    rows += [(6, [nan, 1.0]), (7, [-inf, 1.0]), (None, [1.0, 1.0])]
    vectors = table(spark, rows, "float").withColumn(
        "embedding", quantize(col("embedding"), 64)
    )
    vectors = with_conflicting_columns(vectors, "id", "values", "score", "shard")
    assert collect_top_k(vectors, vectors, 20) == [
        *((1, 1, 2, 2048), (1, 2, 2, 2048), (1, 3, 3, 0)),
        *((2, 1, 1, 2048), (2, 2, 3, 0)),
        *((3, 1, 1, 0), (3, 2, 2, 0), (3, 3, 2, 0)),
    ]


@pytest.mark.parametrize("metric", METRICS)
def test_high_dimensional_outlier_does_not_pad_other_vectors(spark, metric):
    points = [
        (0, [1] * 100_000),
        *((n, [n % 5, -n][: 1 + n % 2]) for n in range(1, 60)),
    ]
    actual = collect_top_k(table(spark, points), table(spark, points[:3]), 59, metric)
    assert actual == brute_force_top_k(points, points[:3], 59, metric)


def test_raises_on_potential_score_overflow(spark):
    vectors = table(spark, [(1, [2**32]), (2, [2**32])])
    with pytest.raises(PythonException, match="overflow"):
        collect_top_k(vectors, vectors, 1)


def test_handles_empty_input(spark):
    single_row_df = table(spark, [(1, [1])])
    empty_df = table(spark, [])
    assert (
        collect_top_k(single_row_df, empty_df, 3)
        == collect_top_k(empty_df, single_row_df, 3)
        == []
    )
    assert collect_top_k(single_row_df, single_row_df, 3, exclude_own_id=False) == [
        (1, 1, 1, 1)
    ]
