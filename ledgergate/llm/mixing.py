"""Temperature sampling: flatten the token distribution over sources, then sample to match it.

A source's weight is its fraction of all tokens raised to an exponent, then normalised. Exponent 1
keeps the natural distribution, and 0 weights all sources equally. Lower exponents increase the
entropy of the mix and upsample small sources more.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    explode,
    first,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    try_divide,
    xxhash64,
)

from ledgergate.llm.columns import private
from ledgergate.llm.ordering import (
    with_exclusive_prefix_sum,
    uniform,
    with_duplicate_index,
)
from ledgergate.llm.tokens import Vocabulary, token_count
from ledgergate.operators.skew import skew_join
from ledgergate.sources.scratch import materialize

BISECTION_ITERATIONS = 50
BLOCKS_PER_RANGE = 4096


@dataclass(frozen=True)
class MixTarget:
    """Entropy targets and size limits for a mix.

    `entropy` is the minimum entropy as a fraction of the maximum (uniform weights); 0 disables it.
    `gap_closed` is the fraction of the gap from natural to maximum entropy that must also be closed.
    `max_epochs` caps the passes over any source and takes precedence over both entropy targets.
    `budget_tokens` is the size of the mix and defaults to the size of the corpus.
    """

    entropy: float = 0.95
    max_epochs: float = 4.0
    budget_tokens: int | None = None
    gap_closed: float = 0.0


@dataclass(frozen=True)
class MixResult:
    """A sampled mix. `sources` lists each `source` with `tokens`, `weight`, `budget`, `epochs`."""

    exponent: float
    sources: DataFrame
    documents: DataFrame


def mix_sources(
    docs: DataFrame,
    vocabulary: Vocabulary,
    target: MixTarget = MixTarget(),
    block_tokens: int = 2**18,
    seed: int = 0,
    id_column: str = "doc_id",
    source: str = "source",
    text: str = "text",
) -> MixResult:
    """Sample documents so that each source fills its share of the token budget.

    Each source is hashed into blocks of about `block_tokens` tokens. Every epoch reorders the
    blocks and the documents within them, and reading stops once the source's budget is spent.
    The budget is met to within half a document, and no document repeats until its whole source
    has been sampled. The result depends on the seed, but not on how the input is partitioned.

    `documents` has one row per sample: the input columns, `n_tokens` (including the end-of-document
    token), `epoch`, `source_weight` and `position`. `position` is the fraction of the source's
    budget consumed at a pseudo-random offset in the document, which avoids ties. Sorting by it
    preserves each source's order and gives every contiguous range of the stream the target mix.

    Null is treated as its own source. Null and empty texts count as one token, and long texts are
    not truncated. Duplicate rows and rows with duplicate or null ids are separate documents, spread
    across blocks like any others. Empty input gives an empty mix. Input columns with the same names
    as the new ones are replaced. Raises ValueError if the budget cannot be met within `max_epochs`.
    """
    key_col, hash_col, size_col, block_col = map(
        private, ("source", "identity", "size", "block")
    )
    row_id_col = private("row")
    dup_index_col = private("copy")
    counted_df = materialize(
        docs.withColumns(
            {
                key_col: coalesce(
                    concat(lit("="), col(source).cast("string")), lit("null")
                ),
                hash_col: xxhash64(lit(seed), source, id_column, text),
                size_col: token_count(text, vocabulary) + 1,
                row_id_col: monotonically_increasing_id(),
            }
        )
    )
    totals_df = counted_df.groupBy(col(key_col).alias("key")).agg(
        first(source).alias("source"), F.sum(size_col).alias("tokens")
    )
    exponent, sources_df = _compute_source_weights(materialize(totals_df), target)

    n_blocks_col = private("blocks")
    schedule_col = private("visit")
    block_counts_df = sources_df.select(
        col("key").alias(key_col),
        ceil(col("tokens") / block_tokens).alias(n_blocks_col),
    )
    hashed_df = with_duplicate_index(counted_df, dup_index_col, hash_col, row_id_col)
    hashed_df = hashed_df.withColumn(hash_col, xxhash64(hash_col, dup_index_col)).drop(
        row_id_col, dup_index_col
    )
    bucketed_df = _with_block_counts(
        hashed_df, block_counts_df, key_col, hash_col, n_blocks_col
    )
    bucketed_df = bucketed_df.withColumn(block_col, pmod(hash_col, n_blocks_col)).drop(
        n_blocks_col
    )
    blocks_df = bucketed_df.groupBy(
        col(key_col).alias("key"), col(block_col).alias("block")
    ).agg(F.sum(size_col).alias("block_tokens"))
    schedule_df = _schedule_block_reads(
        materialize(blocks_df), sources_df, block_tokens, seed
    ).select(
        col("key").alias(key_col),
        col("block").alias(block_col),
        struct("epoch", "start", "block_tokens", "budget", "weight").alias(
            schedule_col
        ),
    )

    schedule = col(schedule_col)
    epoch = schedule["epoch"]
    block_window = Window.partitionBy(key_col, block_col, epoch).orderBy(
        xxhash64(hash_col, epoch)
    )
    cumulative_tokens = F.sum(size_col).over(
        block_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    offset_col = private("begin")
    tokens_in_budget = least(col(size_col), schedule["budget"] - col(offset_col))
    jittered_offset = col(offset_col) + tokens_in_budget * uniform(
        lit("point"), col(hash_col), epoch
    )
    sampled_df = (
        bucketed_df.join(schedule_df, [key_col, block_col])
        .withColumn(offset_col, schedule["start"] + cumulative_tokens - col(size_col))
        .where(col(offset_col) + col(size_col) / 2 < schedule["budget"])
        .withColumns(
            {
                "n_tokens": col(size_col),
                "epoch": epoch,
                "source_weight": schedule["weight"],
                "position": jittered_offset / schedule["budget"],
            }
        )
    )
    return MixResult(
        exponent,
        sources_df.drop("key"),
        sampled_df.drop(
            key_col, hash_col, size_col, block_col, schedule_col, offset_col
        ),
    )


def find_exponent(
    sizes: np.ndarray, counts: np.ndarray, budget: float, target: MixTarget
) -> float:
    """Find the sampling exponent, given `counts[i]` sources of `sizes[i]` tokens each.

    Both the entropy and the smallest source's epoch count decrease as the exponent grows. Return
    the largest exponent that meets the entropy target or, if that exceeds the epoch limit, the
    smallest exponent within the limit.
    """

    def weights(exponent: float) -> np.ndarray:
        return sizes**exponent / (counts @ sizes**exponent)

    def entropy(exponent: float) -> float:
        return -counts @ (weights(exponent) * np.log(weights(exponent)))

    natural_entropy = entropy(1.0)
    max_entropy = np.log(counts.sum())
    target_entropy = max(
        target.entropy * max_entropy,
        natural_entropy + target.gap_closed * (max_entropy - natural_entropy),
    )

    def is_below_target_entropy(exponent: float) -> bool:
        return entropy(exponent) < target_entropy

    def is_within_epoch_limit(exponent: float) -> bool:
        return (weights(exponent) * budget / sizes).max() <= target.max_epochs

    if budget > target.max_epochs * (counts @ sizes):
        raise ValueError(
            f"{budget:.0f} tokens are over {target.max_epochs} epochs of all data"
        )
    return max(
        _bisect_threshold(is_below_target_entropy)[0],
        _bisect_threshold(is_within_epoch_limit)[1],
    )


def _bisect_threshold(predicate: Callable[[float], bool]) -> tuple[float, float]:
    """Return the exponents in [0, 1] just below and above the point where `predicate` turns true."""
    if predicate(0.0):
        return 0.0, 0.0
    if not predicate(1.0):
        return 1.0, 1.0
    low, high = 0.0, 1.0
    for _ in range(BISECTION_ITERATIONS):
        middle = (low + high) / 2
        low, high = (low, middle) if predicate(middle) else (middle, high)
    return low, high


def _compute_source_weights(
    totals_df: DataFrame, target: MixTarget
) -> tuple[float, DataFrame]:
    # Weights depend only on source size, so collect a histogram: at most sqrt(2T) rows for T tokens.
    histogram = totals_df.groupBy("tokens").count().orderBy("tokens").toArrow()
    sizes, counts = (column.to_numpy().astype(float) for column in histogram.columns)
    budget = float(
        counts @ sizes if target.budget_tokens is None else target.budget_tokens
    )
    exponent = find_exponent(sizes, counts, budget, target) if len(sizes) else 1.0
    weight = try_divide(F.pow("tokens", exponent), lit(float(counts @ sizes**exponent)))
    max_tokens = floor(col("tokens") * target.max_epochs)
    return exponent, (
        totals_df.withColumn("weight", weight)
        .withColumn(
            "budget", least(F.round(col("weight") * budget).cast("long"), max_tokens)
        )
        .withColumn("epochs", col("budget") / col("tokens"))
    )


def _with_block_counts(
    docs: DataFrame,
    block_counts_df: DataFrame,
    key_col: str,
    hash_col: str,
    n_blocks_col: str,
) -> DataFrame:
    """Add the block count of each document's source, defaulting to 1.

    Only multi-block sources need a lookup row, and the largest are salted to avoid join skew.
    """
    multi_block_df = block_counts_df.where(col(n_blocks_col) > 1)
    joined_df = skew_join(docs, multi_block_df, [key_col], spread_by=[hash_col])
    return joined_df.withColumn(n_blocks_col, coalesce(n_blocks_col, lit(1)))


def _schedule_block_reads(
    blocks_df: DataFrame, sources_df: DataFrame, block_tokens: int, seed: int
) -> DataFrame:
    """Return one row per block read within budget, with its token offset in the source's stream."""
    last_epoch = greatest(ceil("epochs").cast("int") - 1, lit(0))
    reads_df = skew_join(blocks_df, sources_df, ["key"], ["block"]).withColumn(
        "epoch", explode(sequence(lit(0), last_epoch))
    )
    permuted_df = with_exclusive_prefix_sum(
        reads_df,
        "in_epoch",
        amount=col("block_tokens"),
        group=["key", "epoch"],
        draw=uniform(lit(seed), col("key"), col("epoch"), col("block")),
        stretches=ceil(col("tokens") / (block_tokens * BLOCKS_PER_RANGE)),
        ties=[col("block")],
    )
    start = col("epoch") * col("tokens") + col("in_epoch")
    return permuted_df.withColumn("start", start).where(col("start") < col("budget"))
