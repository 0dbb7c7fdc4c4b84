"""Bucket sequences by length to minimise padding, then batch them under a fixed token budget."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    floor,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    xxhash64,
)

from ledgergate.llm.batches import byte_lengths, flatten_bytes, sizes_to_offsets, runs
from ledgergate.llm.columns import to_valid_utf8
from ledgergate.llm.ordering import (
    with_exclusive_prefix_sum,
    uniform,
    with_duplicate_index,
)
from ledgergate.llm.tokens import Vocabulary
from ledgergate.operators.skew import get_split_count
from ledgergate.sources.scratch import materialize

SEQUENCE_SCHEMA = "place double, token_start long, n_tokens int, tokens binary"
MAX_BYTES_PER_CHUNK = 2**22


@dataclass(frozen=True)
class LengthBucket:
    """A bucket of sequences too long for the previous bucket, up to `padded_length` tokens."""

    padded_length: int
    sequences: int
    batch_rows: int
    first_batch: int


@dataclass(frozen=True)
class PackingResult:
    buckets: list[LengthBucket]
    sequences: DataFrame


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    max_length: int = 4096,
    n_buckets: int = 16,
    batch_tokens: int = 65_536,
    seed: int = 0,
    id_column: str = "doc_id",
    text: str = "text",
    order: str | None = None,
) -> PackingResult:
    """Tokenise the documents and assign each sequence to a batch and a slot within it.

    Each document gets a trailing end-of-text token. Documents longer than `max_length` are split
    into multiple sequences rather than truncated. Bucket boundaries minimise the total padding for
    `n_buckets` buckets. Each batch takes as many sequences from one bucket, in pseudo-random
    order, as fit in `batch_tokens` including padding; only a bucket's last batch can be partial.
    Ties between boundaries favour the shorter length, from the last bucket backwards. `order` may
    name a column of sort keys uniformly distributed from 0 to 1, such as a data mix's `position`;
    each bucket is then filled in that order.

    `sequences` contains the id, `token_start` (offset in the document), `n_tokens`, `tokens`,
    `bucket`, `padded_length`, `batch_id` (consecutive from 0) and `slot` (index in the batch). It
    depends on the seed, but not on the input partitioning. `tokens` holds the ids in the binary
    format training loaders read, packed as `vocabulary.id_type`; `token_ids` unpacks them.

    A null or empty text produces only the end-of-text token. Duplicate rows and duplicate or null
    ids are all packed, and duplicates are ordered pseudo-randomly like any other rows. An empty
    input produces no buckets and no rows. Other columns are ignored.
    """
    if not 1 <= max_length <= batch_tokens or n_buckets < 1:
        raise ValueError(
            "there must be a bucket, and a batch must fit a sequence of max_length"
        )
    sort_key = (col(order) if order else lit(None)).cast("double").alias("place")
    texts_df = docs.select(
        col(id_column).alias("id"), sort_key, to_valid_utf8(text).alias("text")
    )
    tokenized_df = texts_df.mapInArrow(
        lambda batches: _tokenize_to_sequences(batches, vocabulary, max_length),
        f"id {texts_df.schema['id'].dataType.simpleString()}, {SEQUENCE_SCHEMA}",
    )
    # Order by a compact row id and content hash, so that the tokens stay out of the sort.
    materialized_df = materialize(
        tokenized_df.withColumns(
            {
                "row": monotonically_increasing_id(),
                "content": xxhash64(lit(seed), "id", "token_start", "tokens"),
            }
        )
    )
    histogram = dict(materialized_df.groupBy("n_tokens").count().collect())
    buckets = _build_buckets(histogram, n_buckets, batch_tokens)
    positions_df = _assign_batch_positions(
        materialized_df.select("row", "content", "place", "n_tokens"), buckets
    )
    sequences = materialized_df.join(positions_df, "row").select(
        col("id").alias(id_column),
        *(
            "token_start",
            "n_tokens",
            "tokens",
            "bucket",
            "padded_length",
            "batch_id",
            "slot",
        ),
    )
    return PackingResult(buckets, sequences)


def token_ids(tokens: str | Column, vocabulary: Vocabulary) -> Column:
    """Unpack a binary token column into an array of token ids."""
    id_type = vocabulary.id_type

    @arrow_udf("array<int>")
    def unpack(packed: pa.Array) -> pa.Array:
        data, byte_offsets = flatten_bytes(packed)
        token_offsets = (byte_offsets // id_type.itemsize).astype(np.int32)
        return pa.ListArray.from_arrays(
            token_offsets, data.view(id_type).astype(np.int32)
        )

    return unpack(tokens)


def collate(sequences: DataFrame, vocabulary: Vocabulary, pad_id: int) -> DataFrame:
    """Return one row per batch, with the padded `input_ids` matrix and the unpadded `lengths`.

    A batch never exceeds the token budget, so the size of each collected list is bounded.
    """
    padding = array_repeat(lit(pad_id), col("padded_length") - col("n_tokens"))
    batches_df = (
        sequences.withColumn("ids", concat(token_ids("tokens", vocabulary), padding))
        .groupBy("batch_id", "bucket", "padded_length")
        .agg(sort_array(collect_list(struct("slot", "n_tokens", "ids"))).alias("rows"))
    )
    return batches_df.withColumns(
        {"input_ids": col("rows.ids"), "lengths": col("rows.n_tokens")}
    ).drop("rows")


def find_optimal_boundaries(histogram: dict[int, int], n_buckets: int) -> list[int]:
    """Return up to `n_buckets` ascending padded lengths that minimise the total padding.

    Uses dynamic programming. If `cost[j]` is the minimum padded size of the j shortest lengths,
    adding a bucket gives `min(cost[i] + lengths[j] * (cum_counts[j] - cum_counts[i]))` over i < j.
    The optimal i is non-decreasing in j, so divide and conquer over j finds them all in
    O(n log n) for n distinct lengths.
    """
    lengths = np.array([0, *sorted(histogram)], np.int64)
    cum_counts = sizes_to_offsets([histogram[length] for length in lengths[1:]])
    n_lengths = len(histogram)
    cost = lengths * cum_counts
    splits = []
    for n_used in range(1, min(n_buckets, n_lengths)):
        next_cost = cost.copy()
        split = np.zeros(n_lengths + 1, np.int64)
        stack = [(n_used + 1, n_lengths, n_used, n_lengths - 1)]
        while stack:
            low, high, min_split, max_split = stack.pop()
            if low <= high:
                mid = (low + high) // 2
                candidates = slice(min_split, min(max_split, mid - 1) + 1)
                totals = cost[candidates] + lengths[mid] * (
                    cum_counts[mid] - cum_counts[candidates]
                )
                next_cost[mid], split[mid] = totals.min(), min_split + totals.argmin()
                stack += [
                    (low, mid - 1, min_split, split[mid]),
                    (mid + 1, high, split[mid], max_split),
                ]
        cost = next_cost
        splits.append(split)
    bucket_ends = [n_lengths] if n_lengths else []
    for split in reversed(splits):
        bucket_ends.append(split[bucket_ends[-1]])
    return lengths[bucket_ends[::-1]].tolist()


def _build_buckets(
    histogram: dict[int, int], n_buckets: int, batch_tokens: int
) -> list[LengthBucket]:
    buckets, first_batch = [], 0
    for prev_length, padded_length in pairwise(
        [0, *find_optimal_boundaries(histogram, n_buckets)]
    ):
        n_sequences = sum(
            n
            for length, n in histogram.items()
            if prev_length < length <= padded_length
        )
        buckets.append(
            LengthBucket(
                padded_length, n_sequences, batch_tokens // padded_length, first_batch
            )
        )
        first_batch += ceil(n_sequences / buckets[-1].batch_rows)
    return buckets


def _assign_batch_positions(df: DataFrame, buckets: list[LengthBucket]) -> DataFrame:
    def to_literal_array(field: str) -> Column:
        return lit([getattr(bucket, field) for bucket in buckets]).cast("array<bigint>")

    def get_bucket_field(field: str) -> Column:
        return to_literal_array(field)[col("bucket")]

    smaller_boundaries = F.filter(
        to_literal_array("padded_length"), lambda length: length < col("n_tokens")
    )
    total_sequences = sum(bucket.sequences for bucket in buckets) or 1
    ranked_df = with_exclusive_prefix_sum(
        with_duplicate_index(df, "copy", "content", "row").withColumn(
            "bucket", size(smaller_boundaries)
        ),
        "rank",
        amount=lit(1),
        group=["bucket"],
        draw=coalesce("place", uniform(col("content"), col("copy"))),
        stretches=F.ceil(
            get_bucket_field("sequences") * (get_split_count(df) / total_sequences)
        ),
        ties=[col("content"), col("copy")],
    )
    return ranked_df.select(
        "row",
        "bucket",
        get_bucket_field("padded_length").cast("int").alias("padded_length"),
        (
            get_bucket_field("first_batch")
            + floor(col("rank") / get_bucket_field("batch_rows"))
        ).alias("batch_id"),
        (col("rank") % get_bucket_field("batch_rows")).cast("int").alias("slot"),
    )


def _tokenize_to_sequences(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, max_length: int
) -> Iterator[pa.RecordBatch]:
    encode = vocabulary.encoder()
    end_token = np.uint32([vocabulary.end_of_text])
    for batch in batches:
        for chunk in runs(byte_lengths(batch["text"]), MAX_BYTES_PER_CHUNK):
            doc_indices, starts, sequences = [], [], []
            for index, text in enumerate(batch["text"][chunk]):
                ids = np.concatenate([encode(text.as_py()), end_token]).astype(
                    vocabulary.id_type
                )
                for start in range(0, len(ids), max_length):
                    doc_indices.append(index)
                    starts.append(start)
                    sequences.append(ids[start : start + max_length])
            yield pa.record_batch(
                {
                    "id": batch["id"][chunk].take(doc_indices),
                    "place": batch["place"][chunk].take(doc_indices),
                    "token_start": starts,
                    "n_tokens": pa.array(map(len, sequences), pa.int32()),
                    "tokens": pa.array(
                        [sequence.tobytes() for sequence in sequences], pa.binary()
                    ),
                }
            )
