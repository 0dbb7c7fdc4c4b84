"""Format multimodal conversations as training text, and parse that text back into turns.

A turn is rendered as `<|turn|>role<|says|>content<|end|>`. Within the content, each image, audio
or document part is replaced by a numbered placeholder such as `<|image:0|>`.
"""

import re
from collections.abc import Collection, Iterable, Iterator
from hashlib import sha256
from itertools import batched, chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count,
    lag,
    lead,
    length,
    lit,
    size,
    struct,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructField, StructType

from ledgergate.llm.chat_parts import (
    PART_SCHEMA,
    ROLE_END,
    TURN_END,
    TURN_START,
    ChatTemplateRenderer,
    MediaTokenCosts,
    unescape,
)
from ledgergate.llm.columns import to_valid_utf8
from ledgergate.llm.tokens import Vocabulary
from ledgergate.sources.scratch import ScratchTable, materialize

SEGMENT_SCHEMA = """
    block long, piece int, is_whole boolean, text_start long,
    text string, loss_spans array<struct<start: long, end: long>>,
    attachments array<struct<
        kind: string, uri: string, offset: long, token_start: long, n_tokens: long
    >>,
    n_turns long, n_tokens long
"""
DIGEST_SCHEMA = """
    n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long,
    n_tokens long, n_attachments long
"""
TURN_PATTERN = re.compile(
    "(.*?)".join(map(re.escape, (TURN_START, ROLE_END, TURN_END))), re.DOTALL
)
LAST_BLOCK = 2**63 - 1
ROWS_PER_BATCH = 64


def text_parts(text: str | Column) -> Column:
    """Build the `parts` array for a plain-text turn."""
    fields = DataType.fromDDL(PART_SCHEMA).fields
    values = {"type": lit("text"), "text": to_valid_utf8(text)}
    part_columns = [
        values.get(f.name, lit(None)).cast(f.dataType).alias(f.name) for f in fields
    ]
    return array(struct(*part_columns))


def format_conversations(
    turns_df: DataFrame,
    vocabulary: Vocabulary,
    trained_roles: Collection[str] = ("assistant",),
    costs: MediaTokenCosts = MediaTokenCosts(),
    block_turns: int = 1024,
    segment_chars: int = 2**20,
    id_column: str = "conv_id",
) -> DataFrame:
    """Render rows of ID, `turn`, `role` and `parts` (an array of PART_SCHEMA) as training text.

    Each output row has the ID, `text`, the `loss_spans` covering the text parts of trained roles,
    `attachments` in placeholder order, `n_turns`, and `n_tokens` with attachments expanded. A
    typical conversation produces one row. A very long one is split at turn boundaries into
    segments ordered by `block` and `piece`: each block covers `block_turns` turn numbers and is
    processed independently, and a segment ends once it reaches `segment_chars` characters.
    Placeholder numbers, spans, offsets and token starts are relative to the whole conversation, so
    concatenating the segments gives the unsplit result. `text_start` is the offset of a row's
    text, and `is_whole` marks an unsplit conversation.

    Turns are sorted by number (nulls last), then by role and content; duplicate rows are kept. A
    null role, text or parts array is treated as empty, and null IDs form one conversation. Text is
    never truncated. An attachment of unknown type or size counts as `costs.unmeasured_tokens`.
    Empty input produces empty output, and other columns are ignored.
    """
    turn_number = col("turn").cast("long")
    block = coalesce(
        call_function("div", turn_number, lit(block_turns)), lit(LAST_BLOCK)
    )
    normalized_df = turns_df.select(
        col(id_column).alias("id"),
        block.alias("block"),
        turn_number.alias("turn"),
        to_valid_utf8("role").alias("role"),
        col("parts").cast(f"array<{PART_SCHEMA}>").alias("parts"),
    )

    def render_segments(sorted_rows: Iterator[dict]) -> Iterator[tuple]:
        encode = vocabulary.encoder()
        for block_key, block_rows in groupby(sorted_rows, itemgetter("id", "block")):
            first_row, segment_idx = next(block_rows), 0
            is_only_block = first_row["first_number"] is None
            renderer = ChatTemplateRenderer(
                lambda text: len(encode(text)), costs, first_row["first_number"] or 0
            )
            while first_row:
                text_start = renderer.n_chars
                token_start = renderer.n_tokens
                for row in chain([first_row], block_rows):
                    renderer.turn(
                        row["role"], row["parts"], row["role"] in trained_roles
                    )
                    if renderer.n_chars - text_start >= segment_chars:
                        break
                first_row = next(block_rows, None)
                position = (
                    segment_idx,
                    is_only_block and not segment_idx and not first_row,
                    text_start,
                )
                yield *block_key, *position, *renderer.hand_over(), renderer.n_tokens - token_start
                segment_idx += 1

    def format_blocks(df: DataFrame) -> DataFrame:
        sorted_df = df.repartition("id", "block").sortWithinPartitions(
            *normalized_df.columns
        )
        return _map_partition_rows(sorted_df, render_segments, "id", SEGMENT_SCHEMA)

    attachment_types = F.filter("parts.type", lambda kind: ~kind.isin("", "text"))
    placeholder_offsets_df = _sum_preceding_blocks(
        normalized_df, first_number=size(coalesce(attachment_types, array()))
    )
    multi_block = ScratchTable(placeholder_offsets_df, blocks=count("*"))
    unnumbered_df = normalized_df.withColumn("first_number", lit(None).cast("long"))
    if not multi_block.measured["blocks"]:
        return format_blocks(unnumbered_df).withColumnRenamed("id", id_column)
    segments_df = materialize(
        format_blocks(_join_blocks(normalized_df, multi_block.rows, "inner"))
    )
    combined_df = format_blocks(
        _join_blocks(unnumbered_df, multi_block.rows, "anti")
    ).union(_to_conversation_offsets(segments_df))
    return combined_df.withColumnRenamed("id", id_column)


def parse_turns(text: str) -> list[tuple[str, str]]:
    """Parse formatted text into `(role, content)` pairs, leaving placeholders intact."""
    return [
        (unescape(role), unescape(content))
        for role, content in TURN_PATTERN.findall(text)
    ]


def digest_conversations(
    formatted_df: DataFrame, id_column: str = "conv_id"
) -> DataFrame:
    """Compute digests of formatted conversations to audit for data loss or incorrect loss masks.

    Returns, per conversation: `n_turns` and `turns_sha256` over `role\\ncontent\\n` of the parsed
    turns, `loss_chars` and `loss_sha256` of the unescaped text in the loss spans,
    `formatted_chars`, `n_tokens` and `n_attachments`. Unsplit conversations are hashed before the
    shuffle. SHA-256 is sequential, so a split conversation's segments are streamed through one task.
    """
    segment_struct = struct(*formatted_df.drop(id_column).columns)
    segments_df = formatted_df.select(
        col(id_column).alias("id"), segment_struct.alias("piece")
    )

    def digest_unsplit(rows: Iterator[dict]) -> Iterator[tuple]:
        for row in rows:
            segment = row["piece"]
            yield (
                (row["id"], None, _compute_digest([segment]))
                if segment["is_whole"]
                else (row["id"], segment, None)
            )

    def digest_split(sorted_rows: Iterator[dict]) -> Iterator[tuple]:
        for conversation_id, group in groupby(sorted_rows, itemgetter("id")):
            first_row = next(group)
            segments = (row["piece"] for row in chain([first_row], group))
            yield conversation_id, *(
                first_row["digest"].values()
                if first_row["digest"]
                else _compute_digest(segments)
            )

    partial_ddl = f"piece {segments_df.schema['piece'].dataType.simpleString()}, digest struct<{DIGEST_SCHEMA}>"
    partial_df = _map_partition_rows(segments_df, digest_unsplit, "id", partial_ddl)
    sorted_df = partial_df.repartition("id").sortWithinPartitions(
        "id", "piece.block", "piece.piece"
    )
    return _map_partition_rows(sorted_df, digest_split, id_column, DIGEST_SCHEMA)


def _compute_digest(segments: Iterable[dict]) -> tuple:
    turns_hash, loss_hash = sha256(), sha256()
    n_turns = loss_chars = n_chars = n_tokens = n_attachments = 0
    for segment in segments:
        for role, content in parse_turns(segment["text"]):
            turns_hash.update(f"{role}\n{content}\n".encode())
            n_turns += 1
        for span in segment["loss_spans"]:
            loss_text = unescape(
                segment["text"][span["start"] - n_chars : span["end"] - n_chars]
            )
            loss_hash.update(loss_text.encode())
            loss_chars += len(loss_text)
        n_chars += len(segment["text"])
        n_tokens += segment["n_tokens"]
        n_attachments += len(segment["attachments"])
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        n_chars,
        n_tokens,
        n_attachments,
    )


def _sum_preceding_blocks(df: DataFrame, **metrics: Column) -> DataFrame:
    """For each block of a multi-block conversation, sum each metric over the preceding blocks."""
    totals_df = df.groupBy("id", "block").agg(
        *[F.sum(metric).alias(name) for name, metric in metrics.items()]
    )
    window = Window.partitionBy("id").orderBy("block")
    prefix_sums = {name: F.sum(name).over(window) - col(name) for name in metrics}
    adjacent_block = coalesce(lag("block").over(window), lead("block").over(window))
    multi_block_df = totals_df.withColumns(
        {**prefix_sums, "other": adjacent_block}
    ).where("other is not null")
    return multi_block_df.drop("other").withColumnsRenamed(
        {"id": "its_id", "block": "its_block"}
    )


def _join_blocks(df: DataFrame, blocks_df: DataFrame, how: str) -> DataFrame:
    join_condition = col("id").eqNullSafe(col("its_id")) & (
        col("block") == col("its_block")
    )
    return df.join(blocks_df, join_condition, how).drop("its_id", "its_block")


def _to_conversation_offsets(segments_df: DataFrame) -> DataFrame:
    """Convert block-relative offsets to conversation-relative offsets."""
    char_offset = col("chars")
    token_offset = col("tokens")

    def shift_offsets(array_column: str, **deltas: Column) -> Column:
        def shift_entry(entry: Column) -> Column:
            for name, delta in deltas.items():
                entry = entry.withField(name, entry[name] + delta)
            return entry

        return transform(array_column, shift_entry)

    block_offsets_df = _sum_preceding_blocks(
        segments_df, chars=length("text"), tokens=col("n_tokens")
    )
    shifted_columns = {
        "text_start": col("text_start") + char_offset,
        "loss_spans": shift_offsets("loss_spans", start=char_offset, end=char_offset),
        "attachments": shift_offsets(
            "attachments", offset=char_offset, token_start=token_offset
        ),
    }
    return (
        _join_blocks(segments_df, block_offsets_df, "inner")
        .withColumns(shifted_columns)
        .select(*segments_df.columns)
    )


def _map_partition_rows(
    df: DataFrame, map_fn, id_column: str, output_ddl: str
) -> DataFrame:
    """Apply a generator function to each partition's rows, in small batches to bound memory."""
    id_field = StructField(id_column, df.schema["id"].dataType)
    schema = StructType([id_field, *DataType.fromDDL(output_ddl).fields])
    row_type = pa.struct(to_arrow_schema(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for start in range(0, len(batch), ROWS_PER_BATCH)
            for row in batch.slice(start, ROWS_PER_BATCH).to_pylist()
        )
        for output_rows in batched(map_fn(rows), ROWS_PER_BATCH):
            yield pa.RecordBatch.from_struct_array(pa.array(output_rows, row_type))

    return df.mapInArrow(map_partition, schema)
