"""Language identification with unigram models marginalised over segmentations.

Each language assigns a probability to every piece of a fixed public vocabulary. The probability
of a text is the sum over all of its segmentations, computed with the forward algorithm. Piece
probabilities are learned by expectation-maximisation, as in Kudo, "Subword regularization"
(2018), but the vocabulary itself is never changed.

Texts are lowercased and split on whitespace, and each word is prefixed with a space. Pieces never
span words, so a text's probability is the product of its word probabilities. Training and scoring
therefore process each distinct word once, regardless of its length.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from ledgergate.llm.batches import byte_lengths, runs
from ledgergate.llm.columns import to_valid_utf8, with_struct_fields
from ledgergate.llm.lattice import PieceTrie, ChunkedLattice
from ledgergate.llm.tokens import Vocabulary
from ledgergate.sources.scratch import ScratchTable

UNDETERMINED_LANGUAGE = "und"
# Caps the size of the model shipped to every task: 256 languages and 50,000 pieces take 51 MB.
MAX_LANGUAGES = 256
MAX_TEXT_BYTES_PER_CHUNK = 2**24


@dataclass(frozen=True)
class LanguageModel:
    """Per-language unigram models.

    `log_probs` has one row per piece and one column per entry in the sorted `languages`.
    """

    trie: PieceTrie
    languages: list[str]
    log_priors: np.ndarray
    log_probs: np.ndarray


def train_language_model(
    docs: DataFrame,
    vocabulary: Vocabulary,
    iterations: int = 3,
    smoothing: float = 0.01,
    label: str = "lang",
    text: str = "text",
) -> LanguageModel:
    """Train a language identification model on the full text of every labelled document.

    One pass computes word counts per language, and each EM iteration scans those counts.
    A fraction `smoothing` of each language's probability mass is spread uniformly over all pieces,
    so no text has zero probability. Rows with a null label are skipped, null and empty texts only
    contribute to their language's prior, and duplicate rows are each counted. If no rows are
    labelled, the model has no languages. More than MAX_LANGUAGES labels raise a ValueError.
    """
    labelled_df = docs.where(col(label).isNotNull()).select(
        col(label).cast("string").alias("language"), to_valid_utf8(text).alias("text")
    )
    docs_per_language = dict(
        labelled_df.groupBy("language").count().take(MAX_LANGUAGES + 1)
    )
    if len(docs_per_language) > MAX_LANGUAGES:
        raise ValueError(f"{label} has more than {MAX_LANGUAGES} different values")
    languages = sorted(docs_per_language)
    trie = PieceTrie(vocabulary.pieces)
    doc_counts = np.array(
        [docs_per_language[language] for language in languages], float
    )
    log_probs = np.full(
        (trie.n_pieces, len(languages)), -np.log(trie.n_pieces), np.float32
    )

    word_counts = ScratchTable(
        labelled_df.mapInArrow(_count_words, "language string, word string, count long")
        .groupBy("language", "word")
        .agg(F.sum("count").alias("count"))
    )
    for _ in range(iterations):
        counts = _compute_expected_counts(
            word_counts.rows, LanguageModel(trie, languages, doc_counts, log_probs)
        )
        probs = counts / np.maximum(counts.sum(axis=0), 1)
        log_probs = np.log(
            (1 - smoothing) * probs + smoothing / trie.n_pieces, dtype=np.float32
        )
    word_counts.release()
    return LanguageModel(
        trie, languages, np.log(doc_counts / max(doc_counts.sum(), 1)), log_probs
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add `lang_pred`, the most probable language of the full text, and `score`, its posterior.

    Texts that are null or contain no letters get `und` and score 0, as do all texts if the model
    has no languages. Ties go to the language that sorts first. Rows are scored independently with
    no shuffle, so duplicate rows get identical results and empty input gives empty output. Other
    columns pass through unread, except that existing `lang_pred` and `score` columns are replaced.
    """
    labels = pa.array([*model.languages, UNDETERMINED_LANGUAGE])
    # Every distinct word needs a score per language, so use smaller chunks for more languages.
    max_chunk_bytes = MAX_TEXT_BYTES_PER_CHUNK // (1 + len(model.languages) // 32)

    @arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        label_idx = np.full(len(texts), len(model.languages))
        score = np.zeros(len(texts))
        for chunk in (
            runs(byte_lengths(texts), max_chunk_bytes) if model.languages else ()
        ):
            log_joint = log_likelihoods(model, texts[chunk]) + model.log_priors
            has_letter = pc.match_substring_regex(texts[chunk], r"\pL").to_numpy(
                zero_copy_only=False
            )
            posterior = 1 / np.exp(
                log_joint - log_joint.max(axis=1, keepdims=True)
            ).sum(axis=1)
            label_idx[chunk][has_letter], score[chunk][has_letter] = (
                log_joint.argmax(axis=1)[has_letter],
                posterior[has_letter],
            )
        return pa.record_batch(
            {"lang_pred": labels.take(label_idx), "score": score}
        ).to_struct_array()

    return with_struct_fields(docs, predict(to_valid_utf8(text)))


def log_likelihoods(model: LanguageModel, texts: pa.Array) -> np.ndarray:
    """Return a matrix of log-likelihoods with one row per text and one column per language."""
    word_lists = _split_words(texts)
    encoded = word_lists.flatten().dictionary_encode()
    words = encoded.dictionary
    word_index = encoded.indices.to_numpy()
    word_scores = (
        _to_space_prefixed_words(model.trie, words)
        .log_likelihoods(model.log_probs)
        .T.copy()
    )
    # Ignore the empty words produced by leading or trailing whitespace and by empty texts.
    word_scores[:, byte_lengths(words) == 0] = 0
    starts = word_lists.offsets.to_numpy()[:-1]
    return np.stack(
        [np.add.reduceat(row[word_index], starts, dtype=float) for row in word_scores],
        1,
    )


def _split_words(texts: pa.Array) -> pa.ListArray:
    return pc.ascii_split_whitespace(pc.utf8_lower(texts))


def _to_space_prefixed_words(trie: PieceTrie, words: pa.Array) -> ChunkedLattice:
    space = pa.scalar(" ", words.type)
    separator = pa.scalar("", words.type)
    return ChunkedLattice(trie, pc.binary_join_element_wise(space, words, separator))


def _group_by_language(batch: pa.RecordBatch) -> Iterator[tuple[str, pa.RecordBatch]]:
    for language in batch["language"].unique():
        yield language.as_py(), batch.filter(pc.equal(batch["language"], language))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language, docs in _group_by_language(batch):
            for chunk in runs(byte_lengths(docs["text"]), MAX_TEXT_BYTES_PER_CHUNK):
                words, counts = (
                    _split_words(docs["text"][chunk]).flatten().value_counts().flatten()
                )
                columns = [pa.repeat(language, len(words)), words, counts]
                word_counts = pa.record_batch(columns, ["language", "word", "count"])
                yield word_counts.filter(byte_lengths(words) > 0)


def _compute_expected_counts(
    word_counts_df: DataFrame, model: LanguageModel
) -> np.ndarray:
    """Run the E-step: compute expected piece counts per language over all segmentations."""
    language_to_column = {
        language: column for column, language in enumerate(model.languages)
    }

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(model.log_probs.shape)
        for batch in batches:
            for language, group in _group_by_language(batch):
                column = language_to_column[language]
                weights = group["count"].to_numpy()
                log_probs = model.log_probs[:, column].copy()
                lattice = _to_space_prefixed_words(model.trie, group["word"])
                totals[:, column] += lattice.expected_counts(log_probs, weights)
        cells = np.flatnonzero(totals)
        yield pa.record_batch({"cell": cells, "uses": totals.ravel()[cells]})

    partial_counts_df = word_counts_df.mapInArrow(
        count_partition, "cell long, uses double"
    )
    # Collects at most one row per (piece, language) to the driver.
    aggregated = (
        partial_counts_df.groupBy("cell").agg(F.sum("uses").alias("uses")).toArrow()
    )
    counts = np.zeros(model.log_probs.shape)
    counts.flat[aggregated["cell"].to_numpy()] = aggregated["uses"].to_numpy()
    return counts
