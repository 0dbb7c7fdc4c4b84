"""Test hard negative mining against brute force, and check that the score bounds are valid and prune well."""

from fractions import Fraction

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import array_repeat

from ledgergate.llm import angles
from ledgergate.llm.blocks import QUERY_OVERHEAD, run_queries_in_blocks
from ledgergate.llm.negatives import MiningLayout, mine_hard_negatives
from tests.llm.corpus import with_conflicting_columns

VECTOR_SCHEMA = "vec_id long, label string, embedding array<long>"
SMALL_LAYOUT = MiningLayout(
    references=3, sample_rows=20, block_values=900, packet_anchors=4, tile_rows=16
)


def brute_force_triplets(
    rows, anchors, positives=5, negatives=5, window=(Fraction(4, 5), 1)
) -> list[tuple]:
    triplets = []
    for anchor_id, anchor_label, anchor_vector in anchors:
        scored = [
            (sum(x * y for x, y in zip(anchor_vector, vector)), vec_id, label)
            for vec_id, label, vector in rows
        ]
        ranked = sorted(
            (row for row in scored if row[1] != anchor_id), key=lambda r: (-r[0], r[1])
        )
        top_positives = [row for row in ranked if row[2] == anchor_label][:positives]
        for positive_rank, (positive_score, positive_id, _) in enumerate(
            top_positives, start=1
        ):
            low, high = (ratio * positive_score for ratio in window)
            candidates = [
                row
                for row in ranked
                if row[2] != anchor_label and low <= row[0] <= high
            ]
            for negative_rank, (negative_score, negative_id, _) in enumerate(
                candidates[:negatives], start=1
            ):
                triplets.append(
                    (
                        anchor_id,
                        positive_id,
                        negative_rank,
                        negative_id,
                        positive_score,
                        negative_score,
                        positive_rank,
                    )
                )
    return sorted(triplets)


def collect_mined_triplets(spark, rows, anchors, **options) -> list[tuple]:
    dfs = (spark.createDataFrame(data, VECTOR_SCHEMA) for data in (rows, anchors))
    conflicting_dfs = (
        with_conflicting_columns(df, "id", "values", "norm", "rank") for df in dfs
    )
    return sorted(
        map(tuple, mine_hard_negatives(*conflicting_dfs, **options).collect())
    )


def make_tile(
    points: np.ndarray, references: np.ndarray, label: int, first_id: int = 0
) -> angles.Tile:
    ids = first_id + np.arange(len(points))
    labels = np.full(len(points), label)
    return angles.Tile(
        ids, labels, points, *angles.compute_norms_and_angles(points, references)
    )


@pytest.mark.parametrize(
    "layout", [SMALL_LAYOUT, MiningLayout()], ids=["many blocks", "one block"]
)
def test_matches_brute_force_with_ties_and_skewed_vectors_and_labels(spark, layout):
    rng = np.random.default_rng(1)
    points = rng.integers(-4, 5, (300, 5))
    points[::3] = points[0]
    labels = rng.choice(["a", "a", "a", "b", "c"], 300).tolist()
    rows = list(zip(range(-150, 150), labels, points.tolist()))
    assert (
        collect_mined_triplets(spark, rows, rows[::10], layout=layout)
        == brute_force_triplets(rows, rows[::10])
        != []
    )


def test_custom_counts_and_window_with_scores_beyond_double_precision(spark):
    points = 2**28 + np.random.default_rng(2).integers(-3, 4, (80, 4))
    rows = [(n, str(n % 3), point) for n, point in enumerate(points.tolist())]
    options = {
        "positives": 2,
        "negatives": 7,
        "window": (Fraction(1, 2), 1 - Fraction(1, 2**29)),
    }
    assert (
        collect_mined_triplets(spark, rows, rows[:6], **options)
        == brute_force_triplets(rows, rows[:6], **options)
        != []
    )


def test_window_bounds_are_inclusive(spark):
    rows = [
        (0, "a", [1]),
        (1, "a", [100]),
        *((n, "b", [n]) for n in (79, 80, 100, 101)),
    ]
    assert [row[3] for row in collect_mined_triplets(spark, rows, rows[:1])] == [
        100,
        80,
    ]


def test_handles_edge_case_rows(spark):
    valid_rows = [
        (1, "a", [3, 4]),
        (2, "a", [3, 4]),
        (2, "a", [3, 4]),
        (3, "b", [8]),
        (4, "b", [4, 3, *[9] * 50_000]),
        (5, "a", [0, 0]),
        (6, "", []),
        (7, "a", [-3, -4]),
        (8, "b", [-3, -4]),
    ]
    invalid_rows = [
        (None, "a", [3, 4]),
        (9, None, [3, 4]),
        (10, "b", None),
        (11, "b", [8, None]),
    ]
    anchors = [*valid_rows, (1, "b", [1, 1]), *invalid_rows]
    assert collect_mined_triplets(
        spark, valid_rows + invalid_rows, anchors
    ) == brute_force_triplets(valid_rows, valid_rows[:2] + valid_rows[3:])


def test_handles_empty_inputs(spark):
    rows = [(1, "a", [1]), (2, "a", [1]), (3, "b", [1])]
    assert (
        collect_mined_triplets(spark, rows, [])
        == collect_mined_triplets(spark, [], rows)
        == []
    )


def test_rejects_invalid_inputs(spark):
    overflow_rows = [(n, "a", [2**32, 2**32]) for n in range(2)]
    with pytest.raises(PythonException, match="overflow"):
        collect_mined_triplets(spark, overflow_rows, overflow_rows)
    with pytest.raises(ValueError, match="positive"):
        collect_mined_triplets(spark, overflow_rows, overflow_rows, negatives=0)
    float_df = spark.createDataFrame(
        [], "vec_id long, label int, embedding array<float>"
    )
    with pytest.raises(TypeError, match="integers"):
        mine_hard_negatives(float_df, float_df)


@pytest.mark.parametrize("scale", [1, 300, 10**8])
@pytest.mark.parametrize("width", [1, 2, 64])
def test_bounds_hold_for_vectors_parallel_and_antiparallel_to_references(scale, width):
    rng = np.random.default_rng(width)
    base = rng.integers(-scale, scale + 1, (40, width))
    points = np.vstack(
        [base, -base, 3 * base, base + rng.integers(-1, 2, base.shape), 0 * base]
    )
    tile = make_tile(points, angles.fit_reference_vectors(base[:8].tolist(), 8), 0)
    lower, upper = angles.compute_score_bounds(tile, tile)
    scores = points @ points.T
    assert (lower <= scores).all() and (scores <= upper).all()


def test_prunes_most_pairs_on_clustered_data():
    rng = np.random.default_rng(3)
    points = rng.integers(-100, 100, (16, 64)).repeat(100, 0) + rng.integers(
        -9, 10, (1600, 64)
    )
    references = angles.fit_reference_vectors(points[::5].tolist(), 16)
    anchors = make_tile(points[::100], references, 0, first_id=-16)
    high = (anchors.points**2).sum(axis=1, keepdims=True)
    search = angles.WindowSearch(anchors, high * 4 // 5, high, 5, same_label=False)
    search.visit(make_tile(points, references, 1))
    scores = anchors.points @ points.T
    in_window = (high * 4 // 5 <= scores) & (scores <= high)
    top_scores = [
        sorted(row[mask], reverse=True)[:5] for row, mask in zip(scores, in_window)
    ]
    assert search.scores.tolist() == [score for row in top_scores for score in row]
    assert search.pairs_scored <= scores.size / 10


def test_bounds_are_as_tight_as_triangle_inequality_for_each_reference():
    points = np.random.default_rng(4).integers(-300, 301, (60, 12))
    tile = make_tile(points, angles.fit_reference_vectors(points.tolist(), 5), 0)
    lower, upper = angles.compute_score_bounds(tile, tile)
    left_angles = tile.angles[:, None, :-1]
    right_angles = tile.angles[None, :, :-1]
    norm_products = np.outer(tile.norms, tile.norms)
    tolerance = 1e-3
    assert (
        upper / norm_products
        <= np.cos(left_angles - right_angles).min(axis=2) + tolerance
    ).all()
    assert (
        lower / norm_products
        >= np.cos(left_angles + right_angles).max(axis=2) - tolerance
    ).all()


def test_bounds_hold_for_degenerate_sample_and_mismatched_dimensions():
    points = np.random.default_rng(5).integers(-(10**6), 10**6, (50, 9))
    references = angles.fit_reference_vectors([[1, 2, 3, 4, 5, 6]] * 20, 48)
    for width in (3, 6, 9):
        bounds = angles.compute_score_bounds(
            make_tile(points[:, :width], references, 0),
            make_tile(points, references, 1),
        )
        scores = points[:, :width] @ points[:, :width].T
        assert (bounds[0] <= scores).all() and (scores <= bounds[1]).all()


def test_prunes_most_pairs_on_unclustered_data():
    points = np.random.default_rng(6).integers(-100, 101, (8000, 64))
    references = angles.fit_reference_vectors(
        points[:500].tolist(), MiningLayout().references
    )
    anchors = make_tile(points[:16], references, 0)
    candidates = make_tile(points[16:], references, 1, first_id=16)
    scores = anchors.points @ candidates.points.T
    high = scores.max(axis=1, keepdims=True)
    search = angles.WindowSearch(anchors, high * 9 // 10, high, 1, same_label=False)
    search.visit(candidates)
    assert search.scores.tolist() == high.ravel().tolist()
    assert search.pairs_scored <= scores.size / 5


def test_query_blocks_respect_size_limit(spark):
    queries_df = spark.range(50, numPartitions=2).withColumn(
        "values", array_repeat("id", 6)
    )
    block_sizes = []

    def process_block(block, fraction):
        block_sizes.append(len(block))
        return spark.createDataFrame(block.select(["id"]))

    result_df = run_queries_in_blocks(
        queries_df, process_block, "id long", 20 * (6 + QUERY_OVERHEAD)
    )
    assert (
        sorted(row.id for row in result_df.collect()) == list(range(50))
        and max(block_sizes) <= 20
    )
