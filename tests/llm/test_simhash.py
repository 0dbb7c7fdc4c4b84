import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import coalesce, lit
from xxhash import xxh64_intdigest

from ledgergate.llm import queries, simhash
from ledgergate.llm.bk_tree import BKTree, hamming_distance
from ledgergate.operators.components import connected_components
from tests.llm.corpus import (
    documents,
    edge_case_documents,
    get_physical_plan,
    random_prose,
    with_conflicting_columns,
)


def reference_fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall("[^\x20\x09-\x0d]+", lowered)
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_groups(fingerprints: dict, radius: int = 2) -> dict:
    component_ids = {}
    for root in sorted(fingerprints):
        stack = [] if root in component_ids else [root]
        while stack:
            component_ids[node := stack.pop()] = root
            stack += [
                other
                for other, value in fingerprints.items()
                if other not in component_ids
                and ((value ^ fingerprints[node]) % 2**64).bit_count() <= radius
            ]
    return component_ids


def clustered_fingerprints(seed: int) -> np.ndarray:
    """Generate random fingerprints, chains of near-duplicates and a dense cluster around one value."""
    rng = random.Random(seed)
    values = [rng.getrandbits(64) for _ in range(100)]
    for _ in range(300):
        values.append(values[-1] ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64))
        if rng.random() < 0.05:
            values.append(values[-1] ^ 0b111 << rng.randrange(60))
    values += [
        values[0] ^ sum(1 << bit for bit in rng.sample(range(64), 3))
        for _ in range(300)
    ]
    return np.unique(np.array(values, np.uint64).view(np.int64))


def test_fingerprints_match_reference(spark):
    texts = ["One", "one TWO", "a b c d", "É é\x0bx\u00a0y z", "a a a a b"]
    texts += [row[1] for row in edge_case_documents()]
    df = documents(spark, list(enumerate(texts))).select(
        "text", simhash.fingerprint("text")
    )
    assert all(
        value % 2**64 == reference_fingerprint(text) for text, value in df.collect()
    )


@pytest.mark.parametrize("radius", [0, 2, 5])
def test_bk_tree_search_matches_brute_force(radius):
    values = clustered_fingerprints(0)
    probes = clustered_fingerprints(0)[::3] ^ 1
    tree = BKTree.build(values)
    actual = {
        (probes[p], tree.values[n])
        for level in tree.within(probes, radius)
        for p, n in zip(*level)
    }
    match_indices = np.nonzero(hamming_distance(probes[:, None], values) <= radius)
    assert actual == set(zip(probes[match_indices[0]], values[match_indices[1]]))


@pytest.mark.parametrize("radius", [2, 3])
def test_skewed_shards_preserve_connected_components(spark, no_broadcast, radius):
    values = clustered_fingerprints(radius).tolist()
    df = spark.createDataFrame([(value,) for value in values], "fingerprint long")
    edges = simhash.find_similarity_edges(df, len(values), radius, tree_size=16)
    component_ids = dict(connected_components(edges).collect())
    min_by_component = {}
    actual = {
        value: min_by_component.setdefault(component_ids.get(value, value), value)
        for value in sorted(values)
    }
    assert actual == reference_groups({value: value for value in values}, radius)


def test_near_duplicates_query_matches_brute_force(spark, data_dir):
    texts = dict(
        queries.read_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = {doc_id: reference_fingerprint(text) for doc_id, text in texts.items()}
    rows = queries.near_duplicates(spark, data_dir).collect()
    assert {row.doc_id: row.fingerprint for row in rows} == {
        doc_id: f"{value:016x}" for doc_id, value in expected.items()
    }
    assert {row.doc_id: row.component_id for row in rows} == reference_groups(expected)


def test_handles_edge_cases_and_large_duplicate_group(spark, no_broadcast):
    duplicates = [
        (doc_id, random_prose(9, 60).upper(), "en", "web") for doc_id in range(100, 400)
    ]
    docs = with_conflicting_columns(
        documents(spark, edge_case_documents() + duplicates),
        "fingerprint",
        "keeper",
        "id",
    )
    groups = simhash.find_near_duplicate_groups(docs)
    sizes = groups.groupBy("component_id", "component_size").count().collect()
    assert sorted(map(tuple, sizes), key=str) == sorted(
        [
            (1, 2, 2),
            (2, 1, 2),
            (None, 1, 1),
            (5, 3, 3),
            (7, 1, 1),
            (8, 1, 1),
            (100, 300, 300),
        ],
        key=str,
    )
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    ids = deduplicated_df.select(coalesce("doc_id", lit(-1))).toPandas().iloc[:, 0]
    assert sorted(ids) == [-1, 1, 2, 2, 5, 7, 8, 100]


def test_document_text_is_shuffled_once(spark, no_broadcast):
    deduplicated_df = simhash.drop_near_duplicates(
        documents(spark, [(1, "one text"), (2, "one text")])
    )
    assert (
        len(
            re.findall(
                r"Exchange hashpartitioning\(\D*_identity",
                get_physical_plan(deduplicated_df),
            )
        )
        == 2
    )
    assert "cast(_identity" not in get_physical_plan(deduplicated_df)


def test_handles_empty_input(spark):
    assert simhash.drop_near_duplicates(documents(spark, [])).count() == 0
