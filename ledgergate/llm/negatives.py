"""Mine hard negatives for contrastive training: high-scoring rows with a different label.

Each row is indexed once with its norm and its angles to a few reference vectors. These bound its
score against any anchor, so only rows whose bounds overlap a target score window are scored.
Anchors are broadcast to the index in size-limited blocks. Rows are never grouped by label or
shuffled, so the search tolerates heavy skew towards a single label or vector.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from math import ceil, floor

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, forall, row_number, xxhash64
from pyspark.sql.types import IntegralType

from ledgergate.llm.angles import (
    Tile,
    WindowSearch,
    fit_reference_vectors,
    compute_norms_and_angles,
)
from ledgergate.llm.blocks import (
    BroadcastFn,
    run_queries_in_blocks,
    group_by_dimension,
    downcast_integers,
)
from ledgergate.operators.skew import first_per_key
from ledgergate.sources.scratch import ScratchTable

INDEX_SCHEMA = (
    "id long, label string, values array<long>, norm double, angles array<float>"
)
MATCH_SCHEMA = "anchor_id long, slot long, id long, score long"
TRIPLET_SCHEMA = (
    "anchor_id long, positive_id long, rank int, negative_id long, "
    "positive_score long, negative_score long, positive_rank int"
)
LEAST, GREATEST = -(2**63), 2**63 - 1


@dataclass(frozen=True)
class MiningLayout:
    """Batching and pruning settings. They bound memory usage and never affect the result.

    The `references` are fitted on the `sample_rows` rows with the lowest id hashes. Each reference
    adds four bytes per row. For unclustered vectors, pruning is only effective when the number of
    references exceeds half the vector dimension.
    """

    references: int = 48
    sample_rows: int = 2048
    block_values: int = 2**22
    packet_anchors: int = 64
    tile_rows: int = 2048


def mine_hard_negatives(
    vectors: DataFrame,
    anchors: DataFrame,
    positives: int = 5,
    negatives: int = 5,
    window: tuple[Fraction, Fraction] = (Fraction(4, 5), Fraction(1)),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
    layout: MiningLayout = MiningLayout(),
) -> DataFrame:
    """Return (anchor, positive, negative) triplets found by exact search, as TRIPLET_SCHEMA rows.

    Both inputs need an integer id, a label and an integer vector; see `search.quantize`. A row's
    score is its inner product with the anchor. Rows are ranked by descending score, with ties
    broken by ascending id. An anchor's positives are the top-ranked rows with the same label. A
    positive's negatives are the top-ranked rows with a different label whose score lies between
    the two `window` multiples of the positive's score, inclusive. A positive without negatives,
    which includes any with a score below zero, produces no output.

    A row is skipped if its id, label or vector is null or the vector contains a null, and is never
    paired with an anchor that has the same id. Shorter vectors are treated as zero-padded, and
    scores that could overflow a long raise an error. Duplicate rows are separate candidates, while
    anchors are deduplicated by id, keeping the smallest label and vector. If either input is
    empty, the result is empty. Other columns are ignored.
    """
    if min(positives, negatives) < 1 or window[0] >= window[1]:
        raise ValueError(
            "the counts must be positive, and the window's lower end come first"
        )

    def select_valid_rows(df: DataFrame) -> DataFrame:
        if not isinstance(df.schema[vector_column].dataType.elementType, IntegralType):
            raise TypeError(f"{vector_column} must hold integers; quantise it first")
        selected_df = df.select(
            col(id_column).cast("long").alias("id"),
            col(label_column).cast("string").alias("label"),
            col(vector_column).cast("array<long>").alias("values"),
        )
        return selected_df.dropna().where(forall("values", lambda x: x.isNotNull()))

    candidates_df = select_valid_rows(vectors)
    anchors_df = first_per_key(select_valid_rows(anchors), ["id"], ["label"])
    sample = (
        candidates_df.orderBy(xxhash64("id")).select("values").take(layout.sample_rows)
    )
    references = fit_reference_vectors(
        [row["values"] for row in sample], layout.references
    )
    index = ScratchTable(with_angles(candidates_df, references))

    def mine_block(block: pa.Table, broadcast: BroadcastFn) -> DataFrame:
        block = block.sort_by("id")
        block_bc = broadcast(block)
        unbounded = [np.full((len(block), 1), n) for n in (LEAST, GREATEST)]
        top_positives = ScratchTable(
            _top_k_per_window(
                index.rows, block_bc, broadcast(unbounded), positives, True, layout
            )
        )
        windows = _compute_score_windows(
            block, top_positives.rows.toArrow(), positives, window
        )
        negatives_df = _top_k_per_window(
            index.rows, block_bc, broadcast(windows), negatives, False, layout
        )
        positives_df = top_positives.rows.selectExpr(
            "anchor_id",
            "rank - 1 as slot",
            "id as positive_id",
            "score as positive_score",
        )
        return negatives_df.join(positives_df, ["anchor_id", "slot"]).selectExpr(
            *(
                "anchor_id",
                "positive_id",
                "rank",
                "id as negative_id",
                "positive_score",
            ),
            *("score as negative_score", "int(slot + 1) as positive_rank"),
        )

    queries_df = with_angles(anchors_df, references)
    triplets_df = run_queries_in_blocks(
        queries_df, mine_block, TRIPLET_SCHEMA, layout.block_values
    )
    index.release()
    return triplets_df


def with_angles(df: DataFrame, references: np.ndarray) -> DataFrame:
    """Add the `norm` and the `angles` to the reference vectors to (id, label, values) rows."""

    def append_norms_and_angles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group, vectors in group_by_dimension(pa.table(batch)):
                norms, angles = compute_norms_and_angles(vectors, references)
                angle_lists = pa.FixedSizeListArray.from_arrays(
                    angles.ravel(), angles.shape[1]
                )
                result = group.append_column("norm", pa.array(norms))
                result = result.append_column(
                    "angles", angle_lists.cast(pa.list_(pa.float32()))
                )
                yield from result.to_batches()

    return df.mapInArrow(append_norms_and_angles, INDEX_SCHEMA)


def _top_k_per_window(
    index_df: DataFrame,
    block_bc: Broadcast,
    windows_bc: Broadcast,
    k: int,
    same_label: bool,
    layout: MiningLayout,
) -> DataFrame:
    """Return the top k rows per anchor and score window (`slot`). Tasks emit only a local top k."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors, (low, high) = block_bc.value, windows_bc.value
        ids = anchors["id"].to_numpy()
        labels = pc.unique(anchors["label"])
        searches = []
        for anchor_tile in _iter_tiles(anchors, labels, layout.packet_anchors):
            indices = np.searchsorted(ids, anchor_tile.ids)
            searches.append(
                WindowSearch(anchor_tile, low[indices], high[indices], k, same_label)
            )
        for batch in batches:
            for tile in _iter_tiles(pa.table(batch), labels, layout.tile_rows):
                for search in searches:
                    if (
                        not same_label
                        or np.isin(search.anchors.labels, tile.labels).any()
                    ):
                        search.visit(tile)
        yield from (pa.record_batch(search.found()) for search in searches)

    rank_window = Window.partitionBy("anchor_id", "slot").orderBy(desc("score"), "id")
    ranked_df = index_df.mapInArrow(search_partition, MATCH_SCHEMA).withColumn(
        "rank", row_number().over(rank_window)
    )
    return ranked_df.where(col("rank") <= k)


def _iter_tiles(
    table: pa.Table, anchor_labels: pa.Array, tile_size: int
) -> Iterator[Tile]:
    """Yield label-sorted tiles of up to `tile_size` rows. Labels not in `anchor_labels` map to -1."""
    for group, vectors in group_by_dimension(table.sort_by("label")):
        full_tile = Tile(
            group["id"].to_numpy(),
            pc.index_in(group["label"], anchor_labels).fill_null(-1).to_numpy(),
            downcast_integers(vectors),
            group["norm"].to_numpy(),
            pc.list_flatten(group["angles"]).to_numpy().reshape(len(group), -1),
        )
        for start in range(0, len(group), tile_size):
            yield Tile(*(values[start : start + tile_size] for values in full_tile))


def _compute_score_windows(
    block: pa.Table,
    positives: pa.Table,
    n_slots: int,
    window: tuple[Fraction, Fraction],
) -> list[np.ndarray]:
    """Return the lower and upper score bounds per positive. Unused slots get an empty range."""
    anchor_idx = np.searchsorted(
        block["id"].to_numpy(), positives["anchor_id"].to_numpy()
    )
    slot = positives["rank"].to_numpy() - 1
    scores = positives["score"].to_pylist()
    bounds = [
        np.full((len(block), n_slots), sentinel) for sentinel in (GREATEST, LEAST)
    ]
    for bound, round_fn, multiplier in zip(bounds, (ceil, floor), window):
        scaled_scores = (round_fn(multiplier * score) for score in scores)
        bound[anchor_idx, slot] = [
            min(max(score, LEAST), GREATEST) for score in scaled_scores
        ]
    return bounds
