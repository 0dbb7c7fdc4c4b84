"""Replay a message archive through a streaming job in send-time order.

Archive files are unordered, so a job that depends on arrival order needs this to produce the same
results as it would on the live topic.
"""

from collections.abc import Callable
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame
from pyspark.sql.functions import unix_millis
from pyspark.sql.streaming import StreamingQuery

from ledgergate.operators.instalments import compute_chunk_boundaries, instalments
from ledgergate.sources.topics import FolderTopic
from ledgergate.streaming.runner import await_all

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def replay(
    archive: DataFrame,
    num_chunks: int,
    topic_path: str,
    start_job: Callable[[DataFrame], StreamingQuery],
) -> None:
    """Append the archive to `topic_path` in `num_chunks` chunks, running the job after each.

    The job is restarted for each chunk and processes it as a single micro-batch.
    """
    boundaries_ms = compute_chunk_boundaries(
        archive, unix_millis("msg_timestamp"), num_chunks
    )
    boundaries = [EPOCH + timedelta(milliseconds=ms) for ms in boundaries_ms]
    topic = FolderTopic(topic_path, max_bytes_per_batch=None)
    stream = topic.create(archive.sparkSession).stream(archive.sparkSession)
    for chunk in instalments(archive, "msg_timestamp", boundaries):
        topic.append(chunk)
        await_all(start_job(stream))
