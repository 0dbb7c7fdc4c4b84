"""Near-duplicate detection using SimHash fingerprints and BK-trees.

1. Documents with equal fingerprints collapse into one vertex, so duplicates add no search cost.
2. Each fingerprint is split into `max_distance + 2` blocks. Fingerprints within that Hamming
   distance agree on at least two blocks, so each is sent to one shard per pair of blocks, chosen
   by hashing those blocks' bits.
3. Each shard is indexed by BK-trees of bounded size, and each tree is probed with the fingerprints
   of its own shard. An oversized shard has several trees, which are searched by different tasks.
4. Each search emits a spanning forest of its matches. The connected components of these forests
   are the near-duplicate groups.
"""

from collections.abc import Iterator
from itertools import combinations, islice, repeat
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from ledgergate.llm.batches import runs
from ledgergate.llm.bk_tree import BKTree
from ledgergate.llm.columns import private
from ledgergate.operators.components import connected_components
from ledgergate.operators.skew import salted_join, materialize_with_hot_keys
from ledgergate.session import get_shuffle_partitions
from ledgergate.sources.scratch import ScratchTable

FINGERPRINT_BITS = 64
HASH_SEED = 42
MAX_SHINGLES_PER_CHUNK = 2**15
# Maximum number of (probe, node) pairs that a search holds in memory at once.
MAX_PAIRS_PER_CHUNK = 2**22


def fingerprint(text: str | Column, shingle_words: int = 3) -> Column:
    """Return the full text's SimHash as a long: the bitwise majority of its shingles' XXH64 hashes.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A text shorter than one
    shingle is treated as a single shingle. Null text or text without words has fingerprint zero.
    """

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        fingerprints = (_simhash(text.as_py() or b"", shingle_words) for text in texts)
        return pa.array(np.fromiter(fingerprints, np.int64, len(texts)))

    return simhash((col(text) if isinstance(text, str) else text).cast("binary"))


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
    tree_size: int = 4096,
) -> DataFrame:
    """Return each input row's id, `fingerprint`, `component_id` and `component_size`.

    Fingerprints match if their Hamming distance is at most `max_distance`, and no match is missed.
    `component_id` is the smallest id in the connected component, and is null only if all its ids
    are null. Null and empty texts share fingerprint zero and match like any other. Identical rows
    count as duplicates of each other, empty input gives no rows, and other columns are ignored.
    """
    groups = _assign_components(
        docs, col(id_column), col(text_column), shingle_words, max_distance, tree_size
    )
    return groups.select(
        col("document.id").alias(id_column),
        "fingerprint",
        col("keeper.id").alias("component_id"),
        "component_size",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
    tree_size: int = 4096,
) -> DataFrame:
    """Keep the row with the smallest id in each group from `find_near_duplicate_groups`.

    Exactly one row per group is kept, with all its columns, even if ids are null or entire rows
    are duplicated.
    """
    ids = col(id_column)
    texts = col(text_column)
    key_col = private("identity")
    groups = _assign_components(
        docs, ids, texts, shingle_words, max_distance, tree_size
    )
    representatives = groups.where(col("document") == col("keeper"))
    # With the same key type on both sides, the join reuses the shuffle from dropDuplicates.
    join_key = _document_key(ids, texts).cast(groups.schema["keeper"].dataType)
    return (
        docs.withColumn(key_col, join_key)
        .dropDuplicates([key_col])
        .join(
            representatives.select(col("keeper").alias(key_col)), key_col, "left_semi"
        )
        .drop(key_col)
    )


def find_similarity_edges(
    fingerprints: DataFrame, max_fingerprints: int, max_distance: int, tree_size: int
) -> DataFrame:
    """Return edges (`a`, `b`) with the same connected components as the full similarity graph.

    The input fingerprints must be distinct. `max_fingerprints` is an upper bound on their count
    and only affects partitioning.
    """
    masks = _block_pair_masks(max_distance)
    n_partitions = get_shuffle_partitions(fingerprints.sparkSession)
    n_shards = max(ceil(2 * len(masks) * max_fingerprints / tree_size), n_partitions)
    shard_ids = [
        pmod(xxhash64(lit(mask), col("fingerprint").bitwiseAND(mask)), lit(n_shards))
        for mask in masks
    ]
    sharded = fingerprints.select(
        explode(array_distinct(array(*shard_ids))).alias("shard"), "fingerprint"
    )
    oversized_shards, hot_shards = materialize_with_hot_keys(
        sharded.groupBy("shard").count().where(col("count") > tree_size),
        key="shard",
        size="count",
        total=len(masks) * max_fingerprints,
    )
    n_parts = coalesce(F.ceil(col("count") / tree_size), lit(1))
    trees = ScratchTable(
        salted_join(sharded, oversized_shards, ["shard"], ["fingerprint"], hot_shards)
        .withColumns({"parts": n_parts, "part": pmod(xxhash64("fingerprint"), n_parts)})
        .groupBy("shard", "part", "parts")
        .agg(collect_list("fingerprint").alias("members"))
        .repartition(n_partitions, "shard", "part")
        .mapInArrow(
            _build_trees,
            "shard long, part long, parts long, nodes binary, edges binary",
        )
    ).rows

    # Matches are symmetric, so replicate each tree only to its own part and later parts.
    replicated_trees = trees.withColumn(
        "to", explode(sequence("part", col("parts") - 1))
    )
    probes = trees.select(
        "shard", col("part").alias("to"), col("nodes").alias("probes")
    )
    searches = replicated_trees.join(probes, ["shard", "to"]).repartition(
        n_partitions, "shard", "part", "to"
    )
    return searches.select("nodes", "edges", "probes").mapInArrow(
        lambda batches: _search_trees(batches, max_distance), "a long, b long"
    )


def _assign_components(
    docs, ids, texts, shingle_words, max_distance, tree_size
) -> DataFrame:
    """Return each row's `document` key and `fingerprint`, with its connected component's details.

    `keeper` is the key of the component's representative, and `component_size` is its row count.
    """
    if shingle_words < 1 or not 0 <= max_distance <= FINGERPRINT_BITS - 2:
        raise ValueError(
            f"shingles need a word, and the distance must be from 0 to {FINGERPRINT_BITS - 2}"
        )
    fingerprints = ScratchTable(
        docs.select(
            _document_key(ids, texts).alias("document"),
            fingerprint(texts, shingle_words).alias("fingerprint"),
        ),
        total=count("*"),
    )
    n_docs = fingerprints.measured["total"]
    vertices, hot_fingerprints = materialize_with_hot_keys(
        fingerprints.rows.groupBy("fingerprint").agg(
            F.min("document").alias("first"), count("*").alias("copies")
        ),
        key="fingerprint",
        size="copies",
        total=n_docs,
    )
    labels = connected_components(
        find_similarity_edges(vertices, n_docs, max_distance, tree_size)
    )
    labelled = vertices.join(
        labels.toDF("fingerprint", "component"), "fingerprint", "left"
    )
    labelled = labelled.withColumn("component", coalesce("component", "fingerprint"))
    components, hot_components = materialize_with_hot_keys(
        labelled.groupBy("component").agg(
            F.min("first").alias("keeper"), F.sum("copies").alias("component_size")
        ),
        key="component",
        size="component_size",
        total=n_docs,
    )
    groups = salted_join(
        labelled, components, ["component"], ["fingerprint"], hot_components
    )
    groups = groups.select("fingerprint", "keeper", "component_size")
    return salted_join(
        fingerprints.rows, groups, ["fingerprint"], ["document"], hot_fingerprints
    )


def _document_key(ids: Column, texts: Column) -> Column:
    """Build a key that sorts by id, nulls last, and distinguishes different texts with one id."""
    return struct(
        ids.isNull().alias("unnamed"), ids.alias("id"), xxhash64(texts).alias("hash")
    )


def _block_pair_masks(max_distance: int) -> list[int]:
    """Return the bitmask for each pair of blocks, as a signed long."""
    n_blocks = max_distance + 2
    blocks = [
        sum(1 << bit for bit in range(offset, FINGERPRINT_BITS, n_blocks))
        for offset in range(n_blocks)
    ]
    return [
        int(np.uint64(left | right).view(np.int64))
        for left, right in combinations(blocks, 2)
    ]


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(islice(words, k, None) for k in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), MAX_SHINGLES_PER_CHUNK):
        bits = np.unpackbits(
            hashes[start : start + MAX_SHINGLES_PER_CHUNK].view(np.uint8)
        )
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0]


def _build_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        trees = [
            BKTree.build(np.sort(members.values.to_numpy()))
            for members in batch["members"]
        ]
        nodes = pa.array([tree.values.tobytes() for tree in trees], pa.binary())
        edges = pa.array([tree.edges.tobytes() for tree in trees], pa.binary())
        tree_keys = batch.drop_columns("members")
        yield tree_keys.append_column("nodes", nodes).append_column("edges", edges)


def _search_trees(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in zip(batch["nodes"], batch["edges"], batch["probes"]):
            nodes, edges, probes = (
                np.frombuffer(value.as_py(), np.int64) for value in row
            )
            yield _spanning_forest(BKTree(nodes, edges), probes, radius)


def _spanning_forest(tree: BKTree, probes: np.ndarray, radius: int) -> pa.RecordBatch:
    """Return edges linking each matched fingerprint to the smallest one in its local component."""
    vertices, inverse = np.unique(
        np.concatenate([probes, tree.values]), return_inverse=True
    )
    probe_vertices = inverse[: len(probes)]
    node_vertices = inverse[len(probes) :]
    roots = np.arange(len(vertices))
    for chunk in runs(np.full(len(probes), len(tree.values)), MAX_PAIRS_PER_CHUNK):
        for probe_idx, node_idx in tree.within(probes[chunk], radius):
            roots = _union_pairs(
                roots, probe_vertices[chunk][probe_idx], node_vertices[node_idx]
            )
    has_parent = roots != np.arange(len(vertices))
    return pa.record_batch(
        {"a": vertices[roots[has_parent]], "b": vertices[has_parent]}
    )


def _union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge pairs with vectorized union-find, mapping each vertex to the smallest one in its set."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
