import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
import tiktoken

from ledgergate.llm import queries
from ledgergate.llm.packing import (
    collate,
    find_optimal_boundaries,
    pack_documents,
    token_ids,
)
from ledgergate.llm.tokens import Vocabulary
from tests.llm.corpus import (
    documents,
    edge_case_documents,
    random_prose,
    with_conflicting_columns,
)

SMALL_OPTIONS = {"max_length": 64, "n_buckets": 4, "batch_tokens": 256}
# The pre-tokenization regex published with the vocabulary.
PUBLISHED_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def padded_size(histogram: dict[int, int], boundaries) -> int:
    return sum(
        n * min(b for b in boundaries if b >= length) for length, n in histogram.items()
    )


@pytest.fixture(scope="module")
def corpus(spark):
    return documents(spark, [(n, random_prose(n, 1 + n * n % 70)) for n in range(300)])


@pytest.mark.parametrize("seed", range(40))
def test_bucket_boundaries_minimize_padding(seed):
    rng = random.Random(seed)
    histogram = {
        rng.randint(1, 60): rng.choice([1, 1, 5, 100])
        for _ in range(rng.randint(1, 11))
    }
    n_buckets, (*shorter_lengths, max_length) = rng.randint(1, 5), sorted(histogram)
    candidates = combinations(shorter_lengths, min(n_buckets - 1, len(shorter_lengths)))
    boundaries = find_optimal_boundaries(histogram, n_buckets)
    assert boundaries == sorted(set(boundaries)) and len(boundaries) <= n_buckets
    assert padded_size(histogram, boundaries) == min(
        padded_size(histogram, (*c, max_length)) for c in candidates
    )


def test_long_text_tokenization_matches_reference_encoder(vocabulary):
    ranks = {piece: rank for rank, piece in enumerate(vocabulary.pieces)}
    reference_encoder = tiktoken.Encoding(
        "whole", pat_str=PUBLISHED_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    whitespace = " \n\u3000" * 30_000
    encode = vocabulary.encoder()
    texts = [
        random_prose(0, 30_000)
        .replace("a ", "a  \n ")
        .replace("e ", "é's <|endoftext|> ")
    ]
    texts += [
        "international\n" * 3000,
        "没有空格的长文本" * 9000,
        f"{whitespace}a{whitespace} b{whitespace}\x1c{whitespace}",
        "",
    ]
    for text in texts:
        assert encode(text).tolist() == reference_encoder.encode_ordinary(text)
    for text in (" " * 1_100_000, "x" * 1_100_000):
        assert (
            b"".join(vocabulary.pieces[token] for token in encode(text)).decode()
            == text
        )


def test_unset_tokenizer_dir_raises_clear_error(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="set TOKENIZER_DIR"):
        Vocabulary.load()


def test_ties_prefer_smaller_boundary():
    assert find_optimal_boundaries({1: 1, 2: 1, 3: 1}, 2) == [1, 3]


def test_buckets_are_filled_in_position_order(corpus, vocabulary):
    positioned_df = corpus.selectExpr("*", "1 - (doc_id + 0.5) / 300 as position")
    sequences_df = pack_documents(
        positioned_df, vocabulary, order="position", **SMALL_OPTIONS
    ).sequences
    rows = [
        (row.bucket, -row.doc_id)
        for row in sequences_df.orderBy("batch_id", "slot").collect()
    ]
    assert rows == sorted(rows)


def test_documents_table_round_trips_through_packing(spark, data_dir, vocabulary):
    decoded_texts = defaultdict(bytes)
    for row in (
        queries.packed_sequences(spark, data_dir)
        .orderBy("doc_id", "token_start")
        .collect()
    ):
        ids = np.frombuffer(row.tokens, vocabulary.id_type)
        decoded_texts[row.doc_id] += b"".join(
            vocabulary.pieces[n] for n in ids if n != vocabulary.end_of_text
        )
    docs = queries.read_table(spark, data_dir, "documents").collect()
    assert decoded_texts == {doc.doc_id: doc.text.encode() for doc in docs}


def test_batches_are_full_and_contain_each_token_once(corpus, vocabulary, no_broadcast):
    packing = pack_documents(corpus, vocabulary, **SMALL_OPTIONS)
    unpacked_df = packing.sequences.withColumn(
        "token_ids", token_ids("tokens", vocabulary)
    )
    rows = unpacked_df.orderBy("doc_id", "token_start").collect()
    tokens_by_doc = defaultdict(list)
    batches = defaultdict(list)
    for row in rows:
        assert row.token_start == len(
            tokens_by_doc[row.doc_id]
        ) and row.n_tokens == len(row.token_ids)
        tokens_by_doc[row.doc_id] += row.token_ids
        batches[row.batch_id].append(row)
    for doc in corpus.collect():
        *text_tokens, last_token = tokens_by_doc[doc.doc_id]
        assert (
            b"".join(vocabulary.pieces[token] for token in text_tokens).decode()
            == doc.text
        )
        assert last_token == vocabulary.end_of_text

    boundaries = [bucket.padded_length for bucket in packing.buckets]
    assert boundaries == find_optimal_boundaries(
        Counter(row.n_tokens for row in rows), 4
    )
    assert all(
        r.padded_length == min(b for b in boundaries if b >= r.n_tokens) for r in rows
    )
    assert sorted(batches) == list(range(len(batches)))
    for batch_id, batch in batches.items():
        [(bucket, padded_length)] = {(row.bucket, row.padded_length) for row in batch}
        is_last = (
            batch_id + 1 not in batches or batches[batch_id + 1][0].bucket != bucket
        )
        assert sorted(row.slot for row in batch) == list(range(len(batch)))
        assert (
            len(batch) == 256 // padded_length
            or is_last
            and len(batch) < 256 // padded_length
        )

    for collated in collate(packing.sequences, vocabulary, pad_id=-1).collect():
        batch_rows = sorted(batches[collated.batch_id], key=lambda row: row.slot)
        assert collated.lengths == [row.n_tokens for row in batch_rows]
        assert collated.input_ids == [
            (r.token_ids + [-1] * 64)[: r.padded_length] for r in batch_rows
        ]


def test_packing_is_independent_of_partitioning(corpus, vocabulary):
    def collect_assignments(docs_df) -> set:
        return set(
            pack_documents(docs_df, vocabulary, **SMALL_OPTIONS)
            .sequences.drop("tokens")
            .collect()
        )

    assert collect_assignments(corpus) == collect_assignments(corpus.repartition(7))


def test_handles_edge_case_rows_and_conflicting_columns(spark, vocabulary):
    docs_df = with_conflicting_columns(
        documents(spark, edge_case_documents()), "id", "row", "bucket", "n_tokens"
    )
    rows = pack_documents(docs_df, vocabulary).sequences.collect()
    encode = vocabulary.encoder()
    assert sum(r.n_tokens for r in rows) == sum(
        len(encode(d[1] or "")) + 1 for d in edge_case_documents()
    )
    first_sequence_counts = Counter(row.doc_id for row in rows if row.token_start == 0)
    assert first_sequence_counts == Counter(doc[0] for doc in edge_case_documents())
    assert len({(row.batch_id, row.slot) for row in rows}) == len(rows)


def test_handles_empty_input(spark, vocabulary):
    packing = pack_documents(documents(spark, []), vocabulary)
    assert (packing.buckets, packing.sequences.count()) == ([], 0)
