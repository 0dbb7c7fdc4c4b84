"""Run an arbitrarily large query set against stored rows without moving those rows.

Queries are broadcast in blocks of bounded size. Each block takes one scan of the stored rows, so
the rows are never shuffled or replicated.
"""

from collections.abc import Callable, Iterator
from contextlib import ExitStack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from ledgergate.llm.batches import runs
from ledgergate.sources import files
from ledgergate.sources.scratch import create_scratch_folder

# Per-query overhead for its ID and intermediate results, measured in vector components.
QUERY_OVERHEAD = 64
BroadcastFn = Callable[[object], Broadcast]


def run_queries_in_blocks(
    queries_df: DataFrame,
    process_block: Callable[[pa.Table, BroadcastFn], DataFrame],
    schema: str,
    block_values: int,
) -> DataFrame:
    """Run the queries, whose vectors are in `values`, and return the materialized results.

    A block's size is at most `block_values` components, unless it holds a single query.
    `process_block` receives each block and a function that creates broadcast variables, which are
    destroyed once that block has been processed.
    """
    spark = queries_df.sparkSession
    folder = create_scratch_folder(queries_df.sparkSession, "answers")
    for block in _blocks(queries_df, block_values):
        with ExitStack() as cleanup:

            def broadcast(value: object) -> Broadcast:
                broadcast_var = spark.sparkContext.broadcast(value)
                cleanup.callback(broadcast_var.destroy)
                return broadcast_var

            process_block(block, broadcast).write.mode("append").parquet(folder)
    return spark.read.schema(schema).parquet(folder)


def group_by_dimension(table: pa.Table) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Yield the rows of each vector dimension with their `values` as a matrix, to avoid padding."""
    dims = pc.list_value_length(table["values"]).to_numpy()
    for dim in np.unique(dims):
        group = table.filter(dims == dim)
        yield group, pc.list_flatten(group["values"]).to_numpy().reshape(
            len(group), dim
        )


def downcast_integers(matrix: np.ndarray) -> np.ndarray:
    """Cast a signed integer matrix to the smallest signed dtype that fits its values."""
    if matrix.dtype.kind != "i":
        return matrix
    return matrix.astype(
        np.min_scalar_type(min(matrix.min(initial=0), ~matrix.max(initial=0)))
    )


def _blocks(queries_df: DataFrame, block_values: int) -> Iterator[pa.Table]:
    """Stage the queries in Parquet files that each fit in a block, then yield blocks of whole files."""
    spark = queries_df.sparkSession
    query_size = size("values") + QUERY_OVERHEAD
    max_query_size = queries_df.agg(F.max(query_size)).first()[0]
    if max_query_size is None:
        return
    folder = files.child(create_scratch_folder(spark, "queries"), "rows")
    queries_df.write.option(
        "maxRecordsPerFile", max(block_values // max_query_size, 1)
    ).parquet(folder)
    file_sizes_df = (
        spark.read.parquet(folder).groupBy("_metadata.file_name").agg(F.sum(query_size))
    )
    names, sizes = zip(*sorted(file_sizes_df.collect()))
    for file_slice in runs(np.array(sizes), block_values):
        yield spark.read.parquet(
            *(files.child(folder, name) for name in names[file_slice])
        ).toArrow()
