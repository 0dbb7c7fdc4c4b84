import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from ledgergate.llm import queries
from ledgergate.llm.language import (
    identify_language,
    log_likelihoods,
    train_language_model,
)
from ledgergate.llm.lattice import Lattice, PieceTrie, ChunkedLattice
from ledgergate.llm.tokens import Vocabulary
from tests.llm.corpus import documents, edge_case_documents, with_conflicting_columns

PIECES = [bytes([byte]) for byte in range(256)] + [
    b"ab",
    b"ba",
    b"aba",
    b"abab",
    b"bbbb",
    "é".encode(),
]
WORDS = ["a", "abab", "ababababa", "bbbbb", "aéb", "c"]
# Synthetic training sentences.
TRAINING_DOCS = [
    (1, "The weather is nice and the children are playing in the garden.", "en", "a"),
    (2, "Das Wetter ist schön und die Kinder spielen in dem Garten.", "de", "a"),
    (3, "Погода хорошая, и дети играют в саду.", "ru", "a"),
    (4, "This text has no label.", None, "a"),
    (5, None, "en", None),
]


def enumerate_segmentations(word: bytes):
    if not word:
        yield []
    for piece_id, piece in enumerate(PIECES):
        if word.startswith(piece):
            yield from (
                [piece_id, *rest]
                for rest in enumerate_segmentations(word[len(piece) :])
            )


@pytest.fixture(scope="module")
def probs() -> np.ndarray:
    return np.random.default_rng(0).dirichlet(np.ones(len(PIECES)), 3).T


@pytest.fixture(scope="module")
def model(spark, vocabulary):
    return train_language_model(
        with_conflicting_columns(documents(spark, TRAINING_DOCS), "language"),
        vocabulary,
    )


def test_forward_algorithm_sums_over_all_segmentations(probs):
    actual = Lattice(PieceTrie(PIECES), pa.array(WORDS)).log_likelihoods(np.log(probs))
    expected_probs = [
        sum(probs[path].prod(0) for path in enumerate_segmentations(word.encode()))
        for word in WORDS
    ]
    assert actual == pytest.approx(np.log(expected_probs))


def test_expected_counts_weight_segmentations_by_probability(probs):
    counts = np.arange(1, len(WORDS) + 1)
    expected = np.zeros(len(PIECES))
    for word, count in zip(WORDS, counts):
        paths = list(enumerate_segmentations(word.encode()))
        weights = np.array([probs[path, 0].prod() for path in paths])
        for path, weight in zip(paths, weights):
            np.add.at(expected, path, count * weight / weights.sum())
    lattice = Lattice(PieceTrie(PIECES), pa.array(WORDS))
    assert lattice.expected_counts(np.log(probs[:, 0]), counts) == pytest.approx(
        expected
    )


def test_text_log_likelihood_is_sum_over_words(model):
    assert np.exp(model.log_probs).sum(axis=0, dtype=float) == pytest.approx(
        1, abs=1e-5
    )
    text_scores, empty_scores, *word_scores = log_likelihoods(
        model, pa.array([" The\tKinder\n", "", "the", "kinder"])
    )
    assert text_scores == pytest.approx(sum(word_scores)) and not empty_scores.any()


def test_chunked_lattice_matches_unchunked_lattice(probs, monkeypatch):
    monkeypatch.setattr("ledgergate.llm.lattice.STRETCH_BYTES", 8)
    rng, trie = random.Random(0), PieceTrie(PIECES)
    words = pa.array(
        ["b" * 50, *("".join(rng.choices("aabbé", k=size)) for size in range(1, 80))]
    )
    chunked = ChunkedLattice(trie, words)
    unchunked = Lattice(trie, words)
    counts = np.arange(len(words)) + 1
    assert chunked.log_likelihoods(np.log(probs)) == pytest.approx(
        unchunked.log_likelihoods(np.log(probs))
    )
    log_probs = np.log(probs[:, 0])
    assert chunked.expected_counts(log_probs, counts) == pytest.approx(
        unchunked.expected_counts(log_probs, counts)
    )


def test_long_words_are_scored_without_truncation(model):
    long_word = "thechildrenare" * 280 + "天气很好" * 100
    expected = Lattice(model.trie, pa.array([f" {long_word}"])).log_likelihoods(
        model.log_probs
    )
    assert log_likelihoods(model, pa.array([long_word])) == pytest.approx(
        expected, rel=1e-9
    )
    scores_1k, scores_2k, scores_1m = log_likelihoods(
        model, pa.array(["x" * 1000 * n for n in (1, 2, 1000)])
    )
    assert scores_1m == pytest.approx(
        scores_1k + 999 * (scores_2k - scores_1k), rel=1e-4
    )


def test_training_and_prediction_match_brute_force(spark):
    texts = {"a": "abab aba ab", "b": "bbbbb ba bbbb"}

    def score_paths(word: str, probs: np.ndarray) -> list[tuple[list[int], float]]:
        return [
            (path, probs[path].prod())
            for path in enumerate_segmentations(f" {word}".encode())
        ]

    def train_reference(text: str) -> np.ndarray:
        probs = np.full(len(PIECES), 1 / len(PIECES))
        for _ in range(3):
            piece_counts = np.zeros(len(PIECES))
            for weighted_paths in (score_paths(word, probs) for word in text.split()):
                for path, weight in weighted_paths:
                    np.add.at(
                        piece_counts, path, weight / sum(w for _, w in weighted_paths)
                    )
            probs = 0.99 * piece_counts / piece_counts.sum() + 0.01 / len(PIECES)
        return probs

    likelihoods = [
        sum(weight for _, weight in score_paths("abba", train_reference(text)))
        for text in texts.values()
    ]
    docs_df = documents(
        spark, [(0, text, language, "web") for language, text in texts.items()]
    )
    trained_model = train_language_model(docs_df, Vocabulary(tuple(PIECES)))
    row = identify_language(documents(spark, [(1, "abba")]), trained_model).first()
    assert (row.lang_pred, row.score) == (
        "ab"[np.argmax(likelihoods)],
        pytest.approx(max(likelihoods) / sum(likelihoods), rel=1e-4),
    )


def test_rejects_too_many_labels(spark, vocabulary):
    with pytest.raises(ValueError, match="more than 256"):
        train_language_model(
            documents(spark, [(n, "a", str(n), "web") for n in range(257)]), vocabulary
        )


def test_classifies_unseen_sentences_and_texts_without_letters(spark, model):
    texts = [
        "THE CHILDREN ARE NICE",
        "die kinder und das wetter",
        "дети в саду",
        "12 + 3 …",
        "",
        None,
    ]
    rows = identify_language(documents(spark, list(enumerate(texts))), model).collect()
    assert [row.lang_pred for row in rows] == ["en", "de", "ru", "und", "und", "und"]
    assert [row.score > 0.9 for row in rows] == [True] * 3 + [False] * 3


def test_handles_edge_case_rows_and_conflicting_columns(spark, model):
    docs_df = with_conflicting_columns(
        documents(spark, edge_case_documents()), "score", "lang_pred"
    )
    rows = identify_language(docs_df, model).collect()
    assert [row.lang_pred == "und" for row in rows] == [False] * 5 + [True] * 3 + [
        False
    ] * 2
    assert all(0 <= row.score <= 1 for row in rows) and rows[0] == rows[1]


def test_breaks_language_ties_alphabetically(spark, vocabulary):
    docs_df = documents(
        spark, [(1, "same words", "zz", "a"), (2, "same words", "aa", "a")]
    )
    row = identify_language(
        docs_df, train_language_model(docs_df, vocabulary, iterations=1)
    ).first()
    assert (row.lang_pred, row.score) == ("aa", pytest.approx(0.5))


def test_model_trained_on_empty_input_predicts_undetermined(spark, vocabulary):
    model = train_language_model(documents(spark, []), vocabulary, iterations=1)
    assert (
        identify_language(documents(spark, [(1, "words")]), model).first().lang_pred
        == "und"
    )
    assert identify_language(documents(spark, []), model).count() == 0


def test_accuracy_on_held_out_documents(spark, data_dir):
    labels_df = queries.read_table(spark, data_dir, "documents").select(
        "doc_id", "lang"
    )
    rows = (
        queries.document_languages(spark, data_dir).join(labels_df, "doc_id").collect()
    )
    match_counts = Counter(row.lang_pred == row.lang for row in rows if row.held_out)
    assert (
        len(rows) == labels_df.count()
        and match_counts[True] >= 0.98 * match_counts.total() > 250
    )
