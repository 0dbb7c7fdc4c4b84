import random
import re
from collections import Counter

from ledgergate.llm import queries
from ledgergate.llm.quality import (
    BOILERPLATE_PHRASES,
    NAVIGATION_LABELS,
    QualityRules,
    clean_documents,
)
from tests.llm.corpus import (
    documents,
    edge_case_documents,
    get_physical_plan,
    random_prose,
    with_conflicting_columns,
)

MEASURES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_metrics(text: str | None) -> tuple:
    words = re.findall("[^\x20\x09-\x0d]+", text or "")
    lines = [
        line for line in (text or "").split("\n") if re.search("[^\x20\x09-\x0d]", line)
    ]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def reference_clean(text: str) -> tuple[str, bool]:
    def should_drop(line: str, previous_lines: list[str]) -> bool:
        words, lowered = line.split(), line.lower()
        stripped = lowered.strip("".join(c for c in lowered if not c.isalnum()))
        is_boilerplate = (
            any(phrase in lowered for phrase in BOILERPLATE_PHRASES) or "© 2026" in line
        )
        n_sentence_ends = sum(
            word.rstrip(")»").endswith((".", "!", "?")) for word in words
        ) + line.count("。")
        return bool(words) and (
            sum(word in "|»" for word in words[1:]) > max(1, 0.15 * len(words))
            or len(line) <= 200
            and (stripped in NAVIGATION_LABELS or is_boilerplate)
            or sum(len(word) for word in words if word.startswith("http://"))
            > len(line) / 2
            or line in previous_lines
            or 200 * n_sentence_ends < len(words)
            or sum(map(line.count, [*"#*$%&|<>", "!!"])) > len(words) / 2
        )

    lines = text.split("\n")
    retained_lines = [
        line for i, line in enumerate(lines) if not should_drop(line, lines[:i])
    ]
    within_loss_limit = 2 * sum(map(len, retained_lines)) >= sum(map(len, lines))
    return (
        "\n".join(retained_lines),
        within_loss_limit and not reference_metrics(text)[-1],
    )


def judged(spark, *texts: str, rules: QualityRules = QualityRules()) -> list:
    docs = documents(spark, list(enumerate(texts)))
    return clean_documents(docs, rules).orderBy("doc_id").collect()


def test_metrics_match_reference(spark):
    rng = random.Random(0)
    fragments = [
        "a",
        "b",
        "A",
        "é",
        "😀",
        "#",
        "<|",
        "\u00a0",
        " ",
        " ",
        " ",
        "\n",
        "\t",
        "\r",
        "\x0b",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 300))) for _ in range(200)]
    texts += ["a", "a b", "a b c", "a a a a", "a b c a b c", "a b " * 30_000]
    texts += [row[1] for row in edge_case_documents()]
    for row in judged(spark, *texts):
        assert tuple(row[name] for name in MEASURES) == reference_metrics(row.text)


def test_cleaned_text_and_kept_flag_match_reference(spark):
    rng = random.Random(1)
    noise_tokens = [
        "Home",
        "Главная",
        "首页。",
        "|",
        "»",
        "read more",
        "Privacy Policy",
        "© 2026",
        "$$",
        "so!!",
        "(end.)",
    ]
    noise_tokens += ["http://example.org/a/b/c", "end."]

    def random_line() -> str:
        words = (
            random_prose(rng.randrange(60), rng.choice([0, 0, 2, 25, 40]), 50)
            .rstrip(".")
            .split()
        )
        return " ".join(words + rng.choices(noise_tokens, k=rng.randrange(5)))

    rows = judged(
        spark,
        *(
            "\n".join(random_line() for _ in range(rng.randrange(12)))
            for _ in range(300)
        ),
    )
    assert [(row.clean_text, row.kept) for row in rows] == [
        reference_clean(row.text) for row in rows
    ]
    assert 30 < sum(row.kept for row in rows) < 270


def test_line_rules_remove_only_matching_lines(spark):
    body = random_prose(0, 200).split("\n")
    failing = {
        "navigation": [
            "Home | News | Sport | Weather",
            "« Read more »",
            "See https://example.org/a/long/path.",
        ],
        "boilerplate": [
            "© 2026 Example. All Rights Reserved.",
            "© 2026 Пример.",
            body[0],
        ],
        "punctuation": [
            "a heading without a mark",
            "buy$$$ now### please.",
            "WOW!! SO!! CHEAP!!",
        ],
    }
    passing = [
        "",
        "  ",
        'She said: "It costs $5."',
        "A sentence. And a trailing tag",
        "完成了。",
    ]
    passing += [
        "按下Home键即可返回手机的主屏幕。",
        "Нажмите Home, чтобы вернуться.",
        "It is all told at www.a.org.",
    ]
    lines = [
        *body[:5],
        *(line for rule_lines in failing.values() for line in rule_lines),
        *passing,
        "",
        *body[5:],
    ]
    [row] = judged(spark, "\n".join(lines))
    assert row.clean_text == "\n".join([*body[:5], *passing, "", *body[5:]])
    assert row.removed_lines.asDict() == {
        rule: len(rule_lines) for rule, rule_lines in failing.items()
    }
    assert row.kept


def test_lost_share_threshold_is_inclusive(spark):
    valid_line = random_prose(0, 60, line_words=60)
    at_limit, over_limit = judged(
        spark, *(f"{valid_line}\n{'x' * (len(valid_line) + extra)}" for extra in (0, 1))
    )
    assert (at_limit.lost_share, at_limit.kept) == (0.5, True)
    assert (over_limit.base_failed, over_limit.kept) == (False, False)


def test_minimum_word_count_is_fifty(spark):
    assert [
        row.kept for row in judged(spark, random_prose(0, 49), random_prose(0, 50))
    ] == [False, True]


def test_handles_edge_cases_and_conflicting_columns(spark):
    docs = with_conflicting_columns(
        documents(spark, edge_case_documents()), "kept", "N_WORDS", "words", "lines"
    )
    rows = clean_documents(docs).collect()
    assert [row.kept for row in rows] == [True] * 5 + [False] * 3 + [True, False]
    assert [row.clean_text for row in rows[5:8]] == [None, "", " \t\n"]
    assert all(row.words == row["odd.name"] == "extra" for row in rows)
    assert clean_documents(documents(spark, [])).count() == 0


def test_plan_has_no_python_udf_shuffle_or_repeated_evaluation(spark, data_dir):
    plan = get_physical_plan(queries.quality_verdicts(spark, data_dir).where("kept"))
    assert not re.search("Python|Arrow|Exchange", plan)
    assert plan.count("arrays_zip") == 1


def test_verdicts_agree_with_stored_labels(spark, data_dir):
    labelled_df = queries.quality_verdicts(spark, data_dir).join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    )
    base_passed_counts = dict(
        labelled_df.where("not base_failed")
        .groupBy("quality")
        .agg({"*": "count"})
        .collect()
    )
    kept_counts = dict(labelled_df.where("kept").groupBy("quality").count().collect())
    assert kept_counts[1] == base_passed_counts[1]
    assert kept_counts.get(0, 0) <= 0.2 * base_passed_counts[0]
