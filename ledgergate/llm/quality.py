"""Line-level quality filtering: classify each line, drop failing lines, then assess the document.

Everything is computed with per-row array expressions, so there are no shuffles or Python UDFs.
A text of n words takes O(n log n) time.
"""

from dataclasses import dataclass
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_remove,
    arrays_zip,
    coalesce,
    col,
    flatten,
    get,
    length,
    lit,
    lower,
    octet_length,
    regexp_count,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from ledgergate.functions.once import with_pushdown_barrier
from ledgergate.llm.columns import let, with_struct_fields

WHITESPACE_CHARS = r"\x20\x09-\x0D"
WORD_CHAR_PATTERN = f"[^{WHITESPACE_CHARS}]"
SYMBOL_PATTERN = "[#*$%&|<>]"
# Matches a symbol or `!!`. The single leading character class rejects other characters quickly.
NOISE_PATTERN = "[#*$%&|<>!](?:(?<!!)|!)"
WINDOW = 3
# Each n-gram is packed into one long for sorting: hash in the high bits, position in these low bits.
POSITION_MASK = 2**31 - 1

# Sentence terminators in Latin, CJK, Arabic and Indic scripts; quotes and brackets may follow.
SENTENCE_END_PATTERN = r"""[.!?…:][)\]"'»”’]*+(?!\S)|[。！？؟।]"""
MENU_SEPARATOR_PATTERN = r"\s[|»›>·•](?!\S)"
LINK_PATTERN = r"(?:https?://|www\.)\S++"
COPYRIGHT_PATTERN = r"(?:©|\(c\)|copyright) ?(?:19|20)\d\d"
DECORATION_PATTERN = r"[^\p{L}\p{N}]*+"
# Navigation link labels, filtered only when they make up the whole line.
NAVIGATION_LABELS = (
    "back to top",
    "click here",
    "contact us",
    "home",
    "log in",
    "main menu",
    "next page",
    "previous page",
    "read more",
    "share this",
    "sign in",
    "sign up",
    "skip to content",
    "inicio",
    "leer más",
    "accueil",
    "lire la suite",
    "startseite",
    "weiterlesen",
)
# Notices that sites repeat on every page, in English, Spanish, French and German.
BOILERPLATE_PHRASES = (
    "accept cookies",
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "lorem ipsum",
    "privacy policy",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "uses cookies",
    "todos los derechos reservados",
    "política de privacidad",
    "tous droits réservés",
    "politique de confidentialité",
    "alle rechte vorbehalten",
    "datenschutzerklärung",
)


@dataclass(frozen=True)
class QualityRules:
    """Line-level and document-level quality thresholds. Shares are fractions from 0 to 1."""

    max_sentence_words: int = 200
    max_symbols_per_word: float = 0.5
    max_separators_per_word: float = 0.15
    max_link_share: float = 0.5
    max_notice_chars: int = 200
    navigation_labels: tuple[str, ...] = NAVIGATION_LABELS
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES

    min_words: int = 50
    max_repeated_share: float = 0.5
    max_lost_share: float = 0.5


def clean_documents(
    docs: DataFrame, rules: QualityRules = QualityRules(), text_column: str = "text"
) -> DataFrame:
    """Add cleaned text, quality metrics and a `kept` flag to each document, without dropping rows.

    A removed line is attributed to the first rule it violates. Blank lines are always retained.

    - navigation: a link label, too many menu separators, or mostly URLs;
    - boilerplate: a short notice with a boilerplate phrase or copyright, or a duplicate line;
    - punctuation: too few sentence terminators for its word count, or too many symbols or `!!`.

    `clean_text` holds the remaining lines, `removed_lines` counts removals by rule, and
    `lost_share` is the fraction of characters in non-blank lines that was removed. The metrics
    `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` and `n_repeat_words` (words covered by a
    duplicate trigram) describe the original text. `base_failed` is true if that text is too short
    or too repetitive. `kept` is true if it is neither and `lost_share` is within the threshold.

    Null text is treated as empty, yields a null `clean_text` and is not kept. Texts are never
    truncated. Rows are evaluated independently, so duplicate rows get identical results and empty
    input gives empty output. Other columns pass through, including nulls, unless an output column
    has the same name.
    """
    text = coalesce(col(text_column), lit(""))
    words = array_remove(split(text, f"[{WHITESPACE_CHARS}]"), "")
    combined_metrics = struct(
        let(words, _compute_word_metrics).alias("words"),
        let(_classify_lines(text, rules), _compute_line_metrics).alias("lines"),
    )

    def assess_quality(metrics: Column) -> Column:
        word_metrics = metrics["words"]
        line_metrics = metrics["lines"]
        base_failed = (word_metrics["count"] < rules.min_words) | (
            word_metrics["repeated"] > rules.max_repeated_share * word_metrics["count"]
        )
        return struct(
            when(col(text_column).isNotNull(), line_metrics["text"]).alias(
                "clean_text"
            ),
            line_metrics["removed"].alias("removed_lines"),
            line_metrics["lost_share"].alias("lost_share"),
            word_metrics["count"].alias("n_words"),
            word_metrics["chars"].alias("word_chars"),
            regexp_count(text, lit(SYMBOL_PATTERN)).cast("long").alias("n_symbols"),
            line_metrics["repeats"].alias("n_dup_lines"),
            word_metrics["repeated"].alias("n_repeat_words"),
            base_failed.alias("base_failed"),
            (~base_failed & (line_metrics["lost_share"] <= rules.max_lost_share)).alias(
                "kept"
            ),
        )

    return with_struct_fields(
        docs, with_pushdown_barrier(let(combined_metrics, assess_quality))
    )


def _compute_word_metrics(words: Column) -> Column:
    n_words = size(words)
    n_ngrams = n_words - (WINDOW - 1)
    shifted = [F.slice(words, k + 1, n_ngrams).alias(f"word{k}") for k in range(WINDOW)]

    def pack_sort_key(ngram: Column, pos: Column) -> Column:
        return xxhash64(ngram).bitwiseAND(~POSITION_MASK).bitwiseOR(pos)

    def ngram_at(pos: Column) -> Column:
        return struct(
            *[words[pos + k].alias(f"word{k}") for k in range(WINDOW)], pos.alias("at")
        )

    sorted_keys = sort_array(transform(arrays_zip(*shifted), pack_sort_key))
    candidates = sort_array(
        transform(let(sorted_keys, _positions_with_duplicate_hashes), ngram_at)
    )
    n_repeated = when(
        n_ngrams > 1, let(candidates, _words_in_duplicate_ngrams)
    ).otherwise(0)
    return struct(
        n_words.cast("long").alias("count"),
        length(array_join(words, "")).cast("long").alias("chars"),
        n_repeated.cast("long").alias("repeated"),
    )


def _positions_with_duplicate_hashes(keys: Column) -> Column:
    """Return the positions of n-grams that share a hash, given their sorted keys.

    Only these n-grams can be duplicates, and longs are cheaper to sort than strings.
    """

    def positions_if_same_hash(key: Column, next_key: Column) -> Column:
        positions = [
            packed.bitwiseAND(POSITION_MASK).cast("int") for packed in (key, next_key)
        ]
        return when(next_key <= key.bitwiseOR(POSITION_MASK), array(*positions))

    pairs = zip_with(keys, F.slice(keys, 2, size(keys)), positions_if_same_hash)
    return array_distinct(flatten(array_compact(pairs)))


def _words_in_duplicate_ngrams(windows: Column) -> Column:
    """Count the words covered by duplicate n-grams.

    `windows` must be sorted so that equal n-grams are adjacent. The words themselves are
    compared, so hash collisions do not affect the count.
    """

    def equals_previous(index: Column) -> Column:
        current = windows[index]
        previous = windows[index - 1]
        matches = [
            current[f"word{k}"] == previous[f"word{k}"] for k in reversed(range(WINDOW))
        ]
        return reduce(and_, matches)

    def covered_positions(index: Column) -> Column:
        return array(
            *[windows[i]["at"] + k for i in (index - 1, index) for k in range(WINDOW)]
        )

    duplicate_indices = F.filter(sequence(lit(1), size(windows) - 1), equals_previous)
    n_covered = size(
        array_distinct(flatten(transform(duplicate_indices, covered_positions)))
    )
    return when(size(windows) > 1, n_covered).otherwise(0)


def _classify_lines(text: Column, rules: QualityRules) -> Column:
    """Return the lines in order, each with `blank` and `repeat` flags and the `rule` it violates."""

    def with_index(line: Column, index: Column) -> Column:
        return struct(line.alias("line"), index.alias("index"))

    def classify_sorted_lines(lines: Column) -> Column:
        def classify_line(entry: Column, rank: Column) -> Column:
            line = entry["line"]
            is_blank = ~line.rlike(WORD_CHAR_PATTERN)
            is_duplicate = line.eqNullSafe(get(lines, rank - 1)["line"]) & ~is_blank
            return struct(
                entry["index"].alias("index"),
                line.alias("line"),
                is_blank.alias("blank"),
                is_duplicate.alias("repeat"),
                when(~is_blank, _first_violated_rule(line, is_duplicate, rules)).alias(
                    "rule"
                ),
            )

        return sort_array(transform(lines, classify_line))

    return let(
        sort_array(transform(split(text, "\n"), with_index)), classify_sorted_lines
    )


def _first_violated_rule(
    line: Column, is_duplicate: Column, rules: QualityRules
) -> Column:
    def count_matches(pattern: str) -> Column:
        return regexp_count(line, lit(pattern))

    # Counting words is expensive, so each rule short-circuits on a cheaper check first.
    n_words = count_matches(f"{WORD_CHAR_PATTERN}++")

    def exceeds_ratio(pattern: str, max_per_word: float, tolerance: int = 0) -> Column:
        return let(
            count_matches(pattern),
            lambda n: (n > tolerance) & (n > max_per_word * n_words),
        )

    def exceeds_word_limit(max_words: Column) -> Column:
        return (octet_length(line) > 2 * max_words) & (n_words > max_words)

    def contains_boilerplate(lowercased: Column) -> Column:
        matches = [
            lowercased.contains(phrase.lower()) for phrase in rules.boilerplate_phrases
        ]
        return reduce(or_, matches, lowercased.rlike(COPYRIGHT_PATTERN))

    is_menu = exceeds_ratio(
        MENU_SEPARATOR_PATTERN, rules.max_separators_per_word, tolerance=1
    )
    label_pattern = (
        "|".join(rf"\Q{label}\E" for label in rules.navigation_labels) or "(?!)"
    )
    is_short = length(line) <= rules.max_notice_chars
    is_label = is_short & line.rlike(
        rf"(?iu)\A{DECORATION_PATTERN}(?:{label_pattern}){DECORATION_PATTERN}\z"
    )
    link_chars = length(line) - length(regexp_replace(line, LINK_PATTERN, ""))
    has_link = line.contains("://") | line.contains("www.")
    is_mostly_links = has_link & (link_chars > rules.max_link_share * length(line))
    is_notice = is_short & let(lower(line), contains_boilerplate)
    fits_one_sentence = octet_length(line) <= 2 * rules.max_sentence_words
    has_terminator = line.rlike(SENTENCE_END_PATTERN).cast("int")
    n_terminators = when(fits_one_sentence, has_terminator).otherwise(
        count_matches(SENTENCE_END_PATTERN)
    )
    is_run_on = let(n_terminators * rules.max_sentence_words, exceeds_word_limit)
    is_noisy = exceeds_ratio(NOISE_PATTERN, rules.max_symbols_per_word)
    return (
        when(is_menu | is_label | is_mostly_links, "navigation")
        .when(is_duplicate | is_notice, "boilerplate")
        .when(is_run_on | is_noisy, "punctuation")
    )


def _compute_line_metrics(lines: Column) -> Column:
    def count_lines(predicate) -> Column:
        return size(F.filter(lines, predicate)).cast("long")

    def count_chars(predicate) -> Column:
        return length(array_join(F.filter(lines, predicate)["line"], ""))

    def count_violations(rule: str) -> Column:
        return count_lines(lambda line: line["rule"] == rule).alias(rule)

    lost_share = try_divide(
        count_chars(lambda line: line["rule"].isNotNull()),
        count_chars(lambda line: ~line["blank"]),
    )
    retained_lines = F.filter(lines, lambda line: line["rule"].isNull())
    return struct(
        array_join(retained_lines["line"], "\n").alias("text"),
        struct(
            *map(count_violations, ("navigation", "boilerplate", "punctuation"))
        ).alias("removed"),
        coalesce(lost_share, lit(0.0)).alias("lost_share"),
        count_lines(lambda line: line["repeat"]).alias("repeats"),
    )
