"""Test periodic run detection against a brute-force search. All texts are synthetic."""

import random
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgergate.llm import periodic
from ledgergate.llm.batches import sizes_to_offsets
from ledgergate.llm.grammar import Grammar
from tests.llm.corpus import (
    documents,
    edge_case_documents,
    get_physical_plan,
    random_prose,
    with_conflicting_columns,
)


def brute_force_runs(words: list, min_length: int = 12) -> list[tuple[int, int, int]]:
    """Return the (start, length, period) of each run by checking every period at every position."""
    _, ids = np.unique(np.array(words, object), return_inverse=True)
    min_period_by_span = {}
    for period in range(1, len(ids) // 2 + 1):
        matches = np.concatenate([[False], ids[period:] == ids[:-period], [False]])
        for start, stop in (
            np.flatnonzero(matches[1:] != matches[:-1]).reshape(-1, 2).tolist()
        ):
            if stop - start + period >= max(min_length, 2 * period):
                min_period_by_span.setdefault((start, stop - start + period), period)
    runs = [(*span, period) for span, period in min_period_by_span.items()]
    return sorted(runs, key=lambda run: (run[0], run[2]))


def collapse_runs(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    dropped_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return " ".join(word for i, word in enumerate(words) if i not in dropped_indices)


def detect_runs(
    texts: list[list[int]], min_length: int
) -> list[list[tuple[int, int, int]]]:
    id_by_word = {}
    word_ids = [
        id_by_word.setdefault((n, word), len(id_by_word))
        for n, text in enumerate(texts)
        for word in text
    ]
    offsets = sizes_to_offsets(np.array([len(text) for text in texts], int))
    runs = np.transpose(
        periodic.find_maximal_runs(np.array(word_ids, int), offsets, min_length)
    ).tolist()
    return [
        [
            (start - text_start, end - start, period)
            for start, end, period in runs
            if text_start <= start < text_end
        ]
        for text_start, text_end in pairwise(offsets.tolist())
    ]


def fibonacci_word(length: int) -> list[int]:
    previous, current = [0], [0, 1]
    while len(current) < length:
        previous, current = current, current + previous
    return current[:length]


NESTED_LOOPS = st.recursive(
    st.lists(st.integers(0, 3), max_size=6),
    lambda inner: st.lists(st.tuples(inner, st.integers(1, 5)), max_size=3).map(
        lambda parts: [word for part, repeats in parts for word in part * repeats][:300]
    ),
    max_leaves=8,
)


@settings(max_examples=400, deadline=None, database=None)
@given(st.lists(NESTED_LOOPS, max_size=4), st.sampled_from([2, 3, 12]))
def test_nested_repetitions_match_brute_force(texts, min_length):
    assert detect_runs(texts, min_length) == [
        brute_force_runs(text, min_length) for text in texts
    ]


@pytest.mark.parametrize(
    "words",
    [
        fibonacci_word(2500),
        [number.bit_count() % 2 for number in range(2500)],
        random.Random(1).choices(range(2), k=2500),
        [word for size in range(1, 70) for word in [*[0] * size, 1]],
        [*range(1200), *range(1200), 0],
    ],
    ids=["fibonacci", "thue-morse", "coin", "growing", "one long square"],
)
def test_highly_repetitive_texts_match_brute_force(words, monkeypatch):
    monkeypatch.setattr(periodic, "PERIODS_AT_ONCE", 100)
    assert detect_runs([words], 4) == [brute_force_runs(words, 4)]


def test_grammar_has_one_node_per_word_boundary_and_consistent_rule_expansions():
    words = np.array(random.Random(2).choices(range(4), k=600))
    grammar = Grammar.build(words, np.array([0, 600]))
    assert sorted(grammar.boundaries) == list(range(1, 600))
    for rule, (left, right) in enumerate(zip(grammar.left_words, grammar.right_words)):
        boundaries = grammar.all_boundaries(np.array([rule]))
        assert (
            len(
                {
                    tuple(words[boundary - left : boundary + right])
                    for boundary in boundaries
                }
            )
            == 1
        )


def test_most_frequent_pair_is_replaced_first():
    words = np.array([0, 1, 2, 3, 0, 1, 2, 4, 1, 2])
    grammar = Grammar.build(words, np.array([0, 10]))
    assert grammar.uses[:3].tolist() == [3, 2, 1]
    assert grammar.boundaries[:5].tolist() == [2, 6, 9, 1, 5]


def test_long_run_compresses_to_few_rules():
    words = np.tile(np.arange(7), 2**14)
    assert len(Grammar.build(words, np.array([0, len(words)])).uses) < 50
    assert detect_runs([words.tolist()], 12) == [[(0, len(words), 7)]]


def test_detects_and_collapses_runs(spark):
    rows = [
        (1, "so " + "on and\t" * 6 + "on\n\nit  goes"),
        (2, "no " * 11),
        (3, "a " * 12 + "b " * 12),
        (4, "Ja ja " * 6 + "非 常 " * 12),
    ]
    runs_df = periodic.find_periodic_runs(documents(spark, rows))
    result = (
        runs_df.withColumn("longest", periodic.longest_run("runs"))
        .orderBy("doc_id")
        .collect()
    )
    assert [
        (list(map(tuple, row.runs)), row.collapsed_text, row.n_dropped)
        for row in result
    ] == [
        ([(1, 13, 2)], "so on and it goes", 11),
        ([], ("no " * 11).strip(), 0),
        ([(0, 12, 1), (12, 12, 1)], "a b", 22),
        ([(0, 12, 2), (12, 12, 1)], "Ja ja 非 常", 21),
    ]
    assert [row.longest and row.longest.start for row in result] == [1, None, 0, 0]
    assert (
        "Exchange" not in get_physical_plan(runs_df)
        and get_physical_plan(runs_df).count("ArrowEvalPython") == 1
    )


def test_keep_layout_preserves_whitespace(spark):
    rng = random.Random(4)

    def generate_repetitive_text() -> str:
        parts = [
            rng.choices(["a", "né", "非常", "x\xa0y"], k=rng.randrange(4))
            for _ in range(3)
        ]
        words = [word for part in parts for word in part * rng.randrange(9)]
        separators = [" ", "  ", "\n", "\r\n\t", "\v\f"]
        text = rng.choice(["", "\n "]) + "".join(
            word + rng.choice(separators) for word in words
        )
        return rng.choice([text, text.rstrip()])

    def collapse_preserving_whitespace(text: str) -> str:
        tokens = re.findall(r"(\s*)(\S*)", text, re.ASCII)
        runs = brute_force_runs([word for _, word in tokens if word])
        dropped_indices = {
            i
            for start, length, period in runs
            for i in range(start + period, start + length)
        }
        return "".join(
            "".join(token) for i, token in enumerate(tokens) if i not in dropped_indices
        )

    texts = [
        "Menu\n" + "  buy now\n" * 9 + "\nThe end.\n",
        None,
        " \n",
        *(generate_repetitive_text() for _ in range(300)),
    ]
    runs_df = periodic.find_periodic_runs(
        documents(spark, list(enumerate(texts))), keep_layout=True
    )
    collapsed_texts = [
        row.collapsed_text for row in runs_df.orderBy("doc_id").collect()
    ]
    assert collapsed_texts[:3] == ["Menu\n  buy now\n\nThe end.\n", "", " \n"]
    assert collapsed_texts == [
        collapse_preserving_whitespace(text or "") for text in texts
    ]
    assert (
        periodic.find_periodic_runs(documents(spark, [(1, None)]), keep_layout=True)
        .first()
        .collapsed_text
        == ""
    )


def test_handles_edge_case_rows_long_texts_and_conflicting_columns(spark):
    passage = random_prose(9, 70_000)
    rows = [*edge_case_documents(), (9, f"first {passage} {passage} last", "en", "web")]
    result = periodic.find_periodic_runs(
        with_conflicting_columns(documents(spark, rows), "runs", "n_words")
    ).collect()
    assert Counter(row.doc_id for row in result) == Counter(row[0] for row in rows)
    for row in result:
        words = (row.text or "").split()
        expected_runs = [(1, 140_000, 70_000)] if row.doc_id == 9 else []
        assert (row.n_words, list(map(tuple, row.runs))) == (len(words), expected_runs)
        assert (
            row.collapsed_text == collapse_runs(words, expected_runs)
            and row["odd.name"] == "extra"
        )


def test_handles_empty_input_and_rejects_invalid_min_length(spark):
    assert periodic.find_periodic_runs(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="two words"):
        periodic.find_periodic_runs(documents(spark, []), min_length=1)
