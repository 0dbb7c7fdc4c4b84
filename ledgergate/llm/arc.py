"""Read ARC files, the web archive format that preceded WARC.

A record is a header line of space-separated fields followed by a block whose byte length is given
by the last field. A file starts with a `filedesc://` record whose block declares the format version.
"""

import io
import re
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, lit, rpad, try_to_timestamp

from ledgergate.llm.archives import BATCH_BYTES, read_up_to, split_records

# Header fields by format version.
VERSION_FIELDS = {
    1: ("url", "ip_address", "date", "content_type", "length"),
    2: (
        *("url", "ip_address", "date", "content_type"),
        *(
            "result_code",
            "checksum",
            "location",
            "declared_offset",
            "file_name",
            "length",
        ),
    ),
}
# Legacy crawlers left spaces in URLs and content types, and wrote dates of 8 to 17 digits.
FIELD_PATTERNS = {
    "url": r"\S.*?",
    "date": r"\d{8,17}",
    "content_type": r"\S*(?:(?<=;) \S+)*",
    "declared_offset": r"\d+|-",
    "length": r"\d{1,18}",
}
HEADER_PATTERNS = {
    version: re.compile(
        " ".join(f"(?P<{name}>{FIELD_PATTERNS.get(name, r'\S+')})" for name in names)
        + r"\r?\n",
        re.ASCII,
    )
    for version, names in VERSION_FIELDS.items()
}
ALL_VERSIONS = sorted(VERSION_FIELDS, reverse=True)
FILEDESC_SCHEME = "filedesc://"
NULL_MARKERS = ("", "-")
NEWLINE_BYTES = b"\r\n"
TRUNCATED = "truncated"
OVERSTATED = "overstated"
UNREADABLE = "unreadable"
ARC_RECORD_SCHEMA = (
    "offset long, version int, header_line string, url string, ip_address string, date string, "
    "content_type string, result_code string, checksum string, location string, "
    "declared_offset string, file_name string, length long, block binary, problem string"
)


def parse_arc_records(archives_df: DataFrame) -> DataFrame:
    """Parse ARC files, given as `path` and `content` columns, into one row per record.

    Each row has the source `archive`, the `offset` in the decompressed file, the header fields for
    its version (with `-` read as null), the `captured_at` timestamp in UTC (null for an invalid
    date), and the `block`. No data is dropped: bytes without a preceding header become rows with
    `problem` set to UNREADABLE, and parsing resumes at the next header line. A corrupt gzip member
    is UNREADABLE in its entirety. Its block holds the compressed bytes, later offsets count it at
    its compressed size, and parsing resumes at the next member.

    A declared length is trusted if the block is followed by a line break and a header, or by EOF.
    Otherwise the record is OVERSTATED if other records start inside the block and extend past its
    end. The block is then trimmed to its first embedded header line, where parsing resumes. A block
    that is cut short by EOF, or whose declared length ends mid-line, is TRUNCATED.
    """
    timestamp_str = concat(rpad("date", 14, "0"), lit("Z"))
    captured_at = try_to_timestamp(timestamp_str, lit("yyyyMMddHHmmssX"))
    records_df = split_records(
        archives_df, parse_arc, ARC_RECORD_SCHEMA, if_corrupt={"problem": UNREADABLE}
    )
    return records_df.withColumn("captured_at", captured_at)


def parse_arc(source: io.BufferedReader) -> Iterator[dict]:
    """Yield the records of an ARC file, or of concatenated files that may differ in version."""
    stream = _PushbackStream(source)
    versions = ALL_VERSIONS
    unparsed = bytearray()
    while line := stream.readline():
        offset = stream.tell() - len(line)
        header = _parse_header(line, versions)
        if unparsed and (header or len(unparsed) >= BATCH_BYTES):
            yield _unreadable(unparsed, offset)
            unparsed.clear()
        if header:
            expected_versions = ALL_VERSIONS if _is_filedesc_line(line) else versions
            block, problem = _read_block(stream, header["length"], expected_versions)
            if _is_filedesc_line(line):
                declared_versions = [
                    version
                    for version in ALL_VERSIONS
                    if block.startswith(b"%d " % version)
                ]
                versions = declared_versions or [header["version"]]
            yield {**header, "offset": offset, "block": block, "problem": problem}
        elif unparsed or line.strip(NEWLINE_BYTES):
            unparsed += line
    if unparsed:
        yield _unreadable(unparsed, stream.tell())


class _PushbackStream:
    """A stream that can push back the most recently read bytes. Lines are capped at BATCH_BYTES."""

    def __init__(self, source: io.BufferedReader):
        self._source = source
        self._again = io.BytesIO()
        self._size = 0

    def read(self, size: int) -> bytes:
        return self._again.read(size) or self._source.read(size)

    def readline(self) -> bytes:
        line = self._again.readline(BATCH_BYTES)
        if line.endswith(b"\n"):
            return line
        return line + self._source.readline(BATCH_BYTES - len(line))

    def tell(self) -> int:
        return self._source.tell() - self._size + self._again.tell()

    def unread(self, data: bytes) -> None:
        if len(data) <= self._again.tell() < self._size:
            self._again.seek(-len(data), io.SEEK_CUR)
        else:
            data += self._again.read()
            self._again, self._size = io.BytesIO(data), len(data)

    def peek(self) -> bytes:
        """Return the bytes through the end of the next non-empty line without consuming them."""
        buffer = bytearray()
        while len(buffer) < BATCH_BYTES and (line := self.readline()):
            buffer += line
            if line.strip(NEWLINE_BYTES):
                break
        self.unread(lookahead := bytes(buffer))
        return lookahead


def _read_block(
    stream: _PushbackStream, length: int, versions: Sequence[int]
) -> tuple[bytes, str | None]:
    """Read a block of the declared length and return it with its problem code, if any."""
    block = read_up_to(stream, length)
    lookahead = stream.peek()
    next_line = lookahead.lstrip(NEWLINE_BYTES)
    at_line_end = not lookahead or next_line != lookahead
    at_record_boundary = not next_line or _parse_header(next_line, versions)
    if len(block) == length and at_line_end and at_record_boundary:
        return block, None
    if (start := _find_embedded_header(block, lookahead, versions)) is not None:
        stream.unread(block[start:])
        return block[:start].removesuffix(b"\n"), OVERSTATED
    return block, (
        None
        if len(block) == length and (at_line_end or at_record_boundary)
        else TRUNCATED
    )


def _find_embedded_header(
    block: bytes, lookahead: bytes, versions: Sequence[int]
) -> int | None:
    """Return the first embedded header's offset if a record overruns the block or ends at EOF."""
    buffer = io.BytesIO(block + lookahead)
    first_offset = None
    in_record = False
    while (start := buffer.tell()) < len(block):
        line = buffer.readline()
        if header := _parse_header(line, versions):
            first_offset = start if first_offset is None else first_offset
            in_record = True
            buffer.seek(header["length"], io.SEEK_CUR)
        elif line.strip(NEWLINE_BYTES):
            in_record = False
    return (
        first_offset
        if in_record and (buffer.tell() > len(block) or not lookahead)
        else None
    )


def _is_filedesc_line(line: bytes) -> bool:
    return line.startswith(FILEDESC_SCHEME.encode())


def _parse_header(line: bytes, versions: Sequence[int]) -> dict | None:
    """Parse a header line in one of the given versions. A filedesc line may use any version."""
    text = _decode_line(line)
    for version in ALL_VERSIONS if _is_filedesc_line(line) else versions:
        if match := HEADER_PATTERNS[version].fullmatch(text):
            fields = {
                name: value
                for name, value in match.groupdict().items()
                if value not in NULL_MARKERS
            }
            metadata = {"version": version, "header_line": text.rstrip("\r\n")}
            return {**fields, **metadata, "length": int(match["length"])}
    return None


def _decode_line(line: bytes) -> str:
    """Decode a line as UTF-8, falling back to percent-encoding its non-ASCII bytes."""
    try:
        return line.decode()
    except UnicodeDecodeError:
        return re.sub(
            rb"[\x80-\xff]", lambda match: b"%%%02X" % match[0][0], line
        ).decode()


def _unreadable(unparsed: bytearray, end_offset: int) -> dict:
    return {
        "offset": end_offset - len(unparsed),
        "block": bytes(unparsed),
        "problem": UNREADABLE,
    }
