"""Start and await streaming queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ledgergate.session import using_defaults, using

AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"
# State is never evicted, so keep it on disk in RocksDB rather than on the executor heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def configure_writer(
    stream: DataFrame, checkpoint: str, every: str | None
) -> DataStreamWriter:
    """Return a writer triggered at interval `every` (e.g. "10 seconds"), or `availableNow` if unset."""
    writer = stream.writeStream.option("checkpointLocation", str(checkpoint))
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )


def start_foreach_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Call `process_batch` with each micro-batch's new or updated rows and its batch id.

    After a restart, the last batch may be replayed with the same id and rows.
    """
    aqe_conf = {AQE_ENABLED_KEY: stream.sparkSession.conf.get(AQE_ENABLED_KEY)}

    def process_with_aqe(batch_df: DataFrame, batch_id: int) -> None:
        # Spark disables AQE for stateful streams. The micro-batch is already planned at this
        # point, so restore the setting to benefit the downstream joins and writes.
        with using(batch_df.sparkSession, aqe_conf):
            process_batch(batch_df, batch_id)

    writer = configure_writer(stream, checkpoint, every).outputMode("update")
    # A query copies the session config when it starts.
    with using_defaults(stream.sparkSession, STATE_SETTINGS):
        return writer.foreachBatch(process_with_aqe).start()


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails or the wait is interrupted, stop them all."""
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def run_until_idle(query: StreamingQuery) -> None:
    """Process all available data, then stop the query."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()
