"""Read and write web archives, uncompressed or gzipped per record, on any Spark file system."""

import gzip
import io
import re
import zlib
from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress
from itertools import chain, groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgergate.sources import files

GZIP_MAGIC = b"\x1f\x8b"
# A gzip member starts with the magic bytes, the deflate method ID, and flags with the high bits unset.
MEMBER_START = re.compile(rb"\x1f\x8b\x08[\x00-\x1f]")
NOT_PADDING = re.compile(rb"[^\x00]")
GZIP_WBITS = zlib.MAX_WBITS | 16
READ_BYTES = 2**14
BATCH_BYTES = 2**22
RECORD_OVERHEAD = 512
# The blank line that terminates HTTP response headers. Legacy servers used bare LF line endings.
HEADERS_END_PATTERN = re.compile(rb"\n\r?\n")
RecordParser = Callable[[io.BufferedReader], Iterator[dict]]


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Load the `path` and `content` of each file in a folder. Spark rejects files over 2 GiB."""
    return spark.read.format("binaryFile").load(str(path)).select("path", "content")


def split_records(
    archives_df: DataFrame,
    parser: RecordParser,
    record_ddl: str,
    if_corrupt: dict | None = None,
) -> DataFrame:
    """Split each archive into records using `parser`, adding the source path as `archive`.

    A task holds one file in memory in its stored form and decompresses it as a stream. Records,
    whose payload is in `block`, are emitted in batches of bounded size. `header_bytes` is the
    length of the block's leading HTTP headers, or 0 if it has none. Null content yields no records.

    Corrupt gzip members are never parsed. By default they raise an error that names the file. If
    `if_corrupt` is given, their compressed bytes are emitted as records with those fields, and
    parsing restarts at the next valid member.
    """
    schema = StructType.fromDDL(f"archive string, header_bytes int, {record_ddl}")
    arrow_schema = to_arrow_schema(schema)

    def split_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, buffered_bytes = [], 0
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                for record in _iter_records(
                    path, content.as_buffer() or b"", parser, if_corrupt
                ):
                    record.update(
                        archive=path, header_bytes=_header_length(record["block"])
                    )
                    records.append(record)
                    buffered_bytes += len(record["block"]) + RECORD_OVERHEAD
                    if buffered_bytes >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(records, arrow_schema)
                        records, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, arrow_schema)

    return archives_df.select("path", "content").mapInArrow(split_partition, schema)


def read_up_to(stream: io.BufferedReader, length: int) -> bytes:
    """Read up to `length` bytes, in chunks so that a bogus length cannot cause a huge allocation."""
    chunks = []
    while length and (chunk := stream.read(min(length, BATCH_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def write_archives(
    records_df: DataFrame, folder: str, suffix: str, level: int = 6
) -> None:
    """Write serialized records to a new folder, one file per task and one gzip member per record.

    Uses Spark's text writer so that retried tasks leave no partial files. That writer requires a
    line separator, so each member's trailing zero byte (the most significant byte of its length
    field) serves as one. For records of 16 MiB or more, where that byte can be nonzero, an empty
    member is appended to supply it.
    """

    @arrow_udf("binary")
    def compress_records(records: pa.Array) -> pa.Array:
        members = (
            gzip.compress(record.as_buffer(), level, mtime=0) for record in records
        )
        zero_terminated = (
            data + gzip.compress(b"", mtime=0) if data[-1] else data for data in members
        )
        return pa.array([data[:-1] for data in zero_terminated], pa.binary())

    spark = records_df.sparkSession
    lines = compress_records("record").cast("string")
    records_df.toDF("record").select(lines).write.text(str(folder), lineSep="\0")
    for name in files.list_names(spark, folder):
        if name.endswith(".txt"):
            new_name = name.removesuffix(".txt") + suffix
            files.move(spark, files.child(folder, name), files.child(folder, new_name))


def _header_length(block: bytes) -> int:
    if not block.startswith(b"HTTP/"):
        return 0
    match = HEADERS_END_PATTERN.search(block)
    return match.end() if match else len(block)


def _iter_records(
    path: str, content: pa.Buffer | bytes, parser: RecordParser, if_corrupt: dict | None
) -> Iterator[dict]:
    data, offset = memoryview(content).cast("B"), 0
    segments = _members(data) if data[:2] == GZIP_MAGIC else [(True, [data])]
    for is_valid, group in groupby(segments, key=lambda segment: segment[0]):
        chunks = chain.from_iterable(chunks for _, chunks in group)
        stream = io.BufferedReader(_ChunkStream(chunks, offset))
        if is_valid:
            yield from parser(stream)
        elif if_corrupt is None:
            raise ValueError(
                f"the compressed data of {path} is corrupt after {offset} bytes"
            )
        else:
            while block := stream.read(BATCH_BYTES):
                yield {
                    **if_corrupt,
                    "offset": stream.tell() - len(block),
                    "block": block,
                }
        offset = stream.tell()


def _members(data: memoryview) -> Iterator[tuple[bool, Iterable[bytes | memoryview]]]:
    """Yield `(is_valid, chunks)` per gzip member: decompressed bytes if valid, raw bytes if not.

    Unlike Python's gzip reader, this also yields the recoverable data of a truncated file.
    """
    start, is_valid = 0, True
    while non_padding := NOT_PADDING.search(data, start):
        remaining = data[non_padding.start() :]
        member = _GzipMember(remaining)
        if member.is_cut_off and is_valid:
            # A corrupt length also looks like truncation, but would consume the subsequent members.
            later_members = (
                _GzipMember(remaining[match.start() :])
                for match in MEMBER_START.finditer(remaining, 1)
            )
            is_valid = not any(candidate.size for candidate in later_members)
        else:
            is_valid = bool(member.size)
        next_header = None if is_valid else MEMBER_START.search(remaining, 1)
        size = member.size or (next_header.start() if next_header else len(remaining))
        yield is_valid, member.chunks if is_valid else [remaining[:size]]
        start = non_padding.start() + size


class _GzipMember:
    """The first gzip member in a buffer. `size` is its compressed size, or 0 if validation fails.

    To bound memory, a large member is decompressed twice: once to validate it and once for `chunks`.
    """

    def __init__(self, data: memoryview):
        self.size = 0
        self.is_cut_off = False
        buffered_chunks = []
        decompressed_size = 0
        with suppress(zlib.error):
            for chunk in self._unpack(data):
                decompressed_size += len(chunk)
                if decompressed_size <= BATCH_BYTES:
                    buffered_chunks.append(chunk)
        self.chunks = (
            buffered_chunks if decompressed_size <= BATCH_BYTES else self._unpack(data)
        )

    def _unpack(self, data: memoryview) -> Iterator[bytes]:
        decompressor = zlib.decompressobj(GZIP_WBITS)
        for start in range(0, len(data), READ_BYTES):
            compressed = data[start : start + READ_BYTES]
            yield decompressor.decompress(compressed)
            if decompressor.eof:
                self.size = start + len(compressed) - len(decompressor.unused_data)
                return
        self.is_cut_off = True


class _ChunkStream(io.RawIOBase):
    """A readable stream over an iterator of byte chunks, with offsets starting at `position`."""

    def __init__(self, chunks: Iterator[bytes | memoryview], position: int):
        self._chunks = filter(len, chunks)
        self._rest = b""
        self._position = position

    def readable(self) -> bool:
        return True

    def tell(self) -> int:
        return self._position

    def readinto(self, buffer: memoryview) -> int:
        chunk = self._rest or memoryview(next(self._chunks, b""))
        size = min(len(buffer), len(chunk))
        buffer[:size], self._rest = chunk[:size], chunk[size:]
        self._position += size
        return size
