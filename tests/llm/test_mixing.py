from collections import Counter, defaultdict
from itertools import count
from math import ceil

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from ledgergate.llm import queries
from ledgergate.llm.mixing import MixTarget, find_exponent, mix_sources
from tests.llm.corpus import (
    documents,
    edge_case_documents,
    random_prose,
    with_conflicting_columns,
)

SIZES = np.array([1e3, 1e5, 1e7])
COUNTS = np.array([5.0, 2.0, 1.0])


def mixing_weights(exponent: float) -> np.ndarray:
    powers = np.repeat(SIZES, COUNTS.astype(int)) ** exponent
    return powers / powers.sum()


def spark_xxhash64(*values: str | np.integer) -> np.int64:
    """Reproduce Spark's `xxhash64`, which uses each value's hash as the seed for the next."""
    state = 42
    for value in values:
        state = xxh64_intdigest(
            value if isinstance(value, str) else value.tobytes(), state
        )
    return np.uint64(state).view(np.int64)


def uniform(*values: str | np.integer) -> float:
    return ((int(spark_xxhash64(*values)) % 2**64 >> 12) + 0.5) / 2**52


def reference_mix(
    docs: list, encode, target: MixTarget, block_tokens: int = 2**18
) -> tuple[float, list]:
    """Compute the mix sequentially and return the exponent and each sample's (doc_id, epoch, position)."""
    seed = np.int32(0)
    docs_by_source = defaultdict(list)
    for doc in docs:
        doc_hash = spark_xxhash64(
            spark_xxhash64(seed, doc.source, np.int64(doc.doc_id), doc.text),
            np.int64(0),
        )
        docs_by_source[f"={doc.source}"].append(
            (doc_hash, doc.doc_id, len(encode(doc.text)) + 1)
        )
    token_counts = np.array(
        [
            sum(n_tokens for *_, n_tokens in source_docs)
            for source_docs in docs_by_source.values()
        ],
        float,
    )
    exponent = find_exponent(
        *np.unique(token_counts, return_counts=True), token_counts.sum(), target
    )
    budgets = np.round(
        token_counts**exponent / (token_counts**exponent).sum() * token_counts.sum()
    )

    def cycle_shuffled_docs(key: str, n_blocks: int):
        for epoch in map(np.int32, count()):
            sort_keys = [
                (
                    uniform(seed, key, epoch, doc[0] % n_blocks),
                    spark_xxhash64(doc[0], epoch),
                )
                for doc in docs_by_source[key]
            ]
            yield from (
                (epoch, *doc) for _, doc in sorted(zip(sort_keys, docs_by_source[key]))
            )

    samples = []
    for key, source_tokens, budget in zip(docs_by_source, token_counts, budgets):
        tokens_read = 0
        for epoch, doc_hash, doc_id, n_tokens in cycle_shuffled_docs(
            key, ceil(source_tokens / block_tokens)
        ):
            if tokens_read + n_tokens / 2 >= budget:
                break
            token_offset = tokens_read + min(n_tokens, budget - tokens_read) * uniform(
                "point", doc_hash, epoch
            )
            samples.append((doc_id, epoch, token_offset / budget))
            tokens_read += n_tokens
    return exponent, sorted(samples)


@pytest.fixture(scope="module")
def corpus(spark):
    sources = ["big"] * 400 + ["middle"] * 80 + ["small"] * 20
    return documents(
        spark,
        [(n, random_prose(n, 10 + n % 30), "en", s) for n, s in enumerate(sources)],
    )


def test_bisection_meets_entropy_target():
    weights = mixing_weights(find_exponent(SIZES, COUNTS, 1e3, MixTarget(entropy=0.8)))
    assert -weights @ np.log(weights) == pytest.approx(0.8 * np.log(8))
    assert find_exponent(SIZES, COUNTS, 1e3, MixTarget(entropy=0)) == 1
    assert find_exponent(SIZES, COUNTS, 1e3, MixTarget(entropy=1)) == pytest.approx(
        0, abs=1e-6
    )


def test_max_epochs_takes_precedence_over_entropy_target():
    exponent = find_exponent(SIZES, COUNTS, 1e7, MixTarget(entropy=0.8, max_epochs=3))
    assert mixing_weights(exponent)[0] * 1e7 / 1e3 == pytest.approx(3)
    with pytest.raises(ValueError, match="epochs"):
        find_exponent(SIZES, COUNTS, 1e9, MixTarget())


def test_sources_fill_token_budgets_epoch_by_epoch(corpus, vocabulary, no_broadcast):
    mix = mix_sources(corpus, vocabulary, block_tokens=300)
    samples = mix.documents.collect()
    sources = mix.sources.collect()
    assert 0 < mix.exponent < 1 and sum(
        source.weight for source in sources
    ) == pytest.approx(1)
    max_doc_tokens = max(row.n_tokens for row in samples)
    for source in sources:
        source_rows = [row for row in samples if row.source == source.source]
        assert (
            abs(sum(row.n_tokens for row in source_rows) - source.budget)
            <= max_doc_tokens / 2
        )
        assert len({(row.doc_id, row.epoch) for row in source_rows}) == len(source_rows)
        sample_counts = Counter(row.doc_id for row in source_rows)
        assert set(sample_counts.values()) <= {
            int(source.epochs),
            int(source.epochs) + 1,
        }
        first_half_tokens = sum(
            row.n_tokens for row in source_rows if row.position < 0.5
        )
        assert first_half_tokens == pytest.approx(source.budget / 2, rel=0.15)

    small_source_rows = sorted(
        (row for row in samples if row.source == "small"), key=lambda row: row.position
    )
    ids_by_epoch = [
        [row.doc_id for row in small_source_rows if row.epoch == epoch]
        for epoch in (0, 1)
    ]
    assert (
        sorted(ids_by_epoch[0]) == sorted(ids_by_epoch[1])
        and ids_by_epoch[0] != ids_by_epoch[1]
    )


def test_documents_table_mix_matches_reference(spark, data_dir, vocabulary):
    docs = queries.read_table(spark, data_dir, "documents").collect()
    exponent, expected = reference_mix(docs, vocabulary.encoder(), queries.MIX_TARGET)
    samples = (
        queries.mixed_documents(spark, data_dir)
        .select("doc_id", "epoch", "position")
        .collect()
    )
    assert np.array(sorted(samples)) == pytest.approx(np.array(expected))
    sample_counts = Counter(row.doc_id for row in samples)
    assert (
        0 < exponent < 1
        and len(sample_counts) < len(docs)
        and max(sample_counts.values()) > 1
    )
    assert len({row.position for row in samples}) == len(samples)


def test_multi_block_mix_matches_reference(corpus, vocabulary):
    _, expected = reference_mix(
        corpus.collect(), vocabulary.encoder(), MixTarget(), block_tokens=300
    )
    samples_df = mix_sources(corpus, vocabulary, block_tokens=300).documents.select(
        "doc_id", "epoch", "position"
    )
    assert np.array(sorted(samples_df.collect())) == pytest.approx(np.array(expected))


def test_mix_depends_on_seed_but_not_partitioning(corpus, vocabulary):
    def collect_samples(docs_df, seed: int) -> set:
        mix = mix_sources(docs_df, vocabulary, block_tokens=300, seed=seed)
        return set(mix.documents.select("doc_id", "epoch", "position").collect())

    assert (
        collect_samples(corpus, 0)
        == collect_samples(corpus.repartition(7), 0)
        != collect_samples(corpus, 1)
    )


def test_duplicate_rows_are_distributed_across_blocks(spark, vocabulary, no_broadcast):
    rows = [(0, random_prose(0, 10))] * 200 + [
        (n, random_prose(n, 10)) for n in range(1, 401)
    ]

    def collect_samples(docs_df) -> Counter:
        mix = mix_sources(docs_df, vocabulary, block_tokens=600)
        return Counter(mix.documents.select("doc_id", "position").collect())

    samples = collect_samples(documents(spark, rows))
    duplicates_per_block = Counter(
        int(row.position * 25) for row in samples.elements() if row.doc_id == 0
    ).values()
    assert (
        samples.total() == 600
        and sum(duplicates_per_block) == 200
        and max(duplicates_per_block) < 30
    )
    assert samples == collect_samples(documents(spark, rows).repartition(7))


def test_proportional_mix_returns_each_edge_case_row_once(spark, vocabulary):
    docs_df = with_conflicting_columns(
        documents(spark, edge_case_documents()),
        "epoch",
        "position",
        "key",
        "block",
        "weight",
    )
    mix = mix_sources(docs_df, vocabulary, MixTarget(entropy=0))
    samples = mix.documents.collect()
    assert Counter(tuple(row)[:4] for row in samples) == Counter(edge_case_documents())
    assert {(row.epoch, row.key, row.weight) for row in samples} == {
        (0, "extra", "extra")
    }
    assert {row.n_tokens for row in samples if not row.text} == {1}
    assert {row.source for row in mix.sources.collect()} == {None, "", "web", "books"}


def test_handles_empty_input(spark, vocabulary):
    assert mix_sources(documents(spark, []), vocabulary).documents.count() == 0
