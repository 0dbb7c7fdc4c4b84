"""Tests for ARC parsing and ARC-to-WARC conversion, using hand-built ARC files with synthetic captures."""

import gzip
import io
import re
import zlib
from base64 import b32encode
from collections import Counter
from datetime import datetime
from hashlib import sha1
from uuid import UUID

import pytest
from pyspark.errors import AnalysisException, PythonException

from ledgergate.llm import arc, warc
from ledgergate.llm.archives import read_archives
from tests.llm.corpus import with_conflicting_columns

HTTP_HEADER = b"HTTP/1.0 200 OK\r\nServer: caf\xe9\r\n\r\n"


def record(
    url: str, block: bytes, date="19961104142103", kind="text/html", version=1
) -> bytes:
    v2_fields = "200 fac069150613fe55 - 209 old.arc " if version == 2 else ""
    return (
        f"{url} 192.0.2.7 {date} {kind} {v2_fields}{len(block)}\n".encode()
        + block
        + b"\n"
    )


def description(version: int) -> bytes:
    block = f"{version} 0 Somebody\nURL IP-address and so on\n".encode()
    return record("filedesc://old.arc", block, kind="text/plain", version=version)


def archives(spark, *contents: bytes | None):
    rows = [(f"/crawl/{i}.arc", content) for i, content in enumerate(contents)]
    return with_conflicting_columns(
        spark.createDataFrame(rows, "path string, content binary"), "block", "url"
    )


def digest(data: bytes) -> str:
    return b32encode(sha1(data).digest()).decode()


def read_records_strictly(warc_dir) -> list[tuple[dict, bytes]]:
    """Parse WARC files independently, asserting that each non-empty gzip member is exactly one well-formed record."""
    records = []
    for file in warc_dir.glob("*.warc.gz"):
        remaining = file.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(31)
            data = decompressor.decompress(remaining)
            remaining = decompressor.unused_data
            assert decompressor.eof
            if data:
                header, _, tail = data.partition(b"\r\n\r\n")
                version, *lines = header.decode().split("\r\n")
                fields = dict(line.split(": ", 1) for line in lines)
                block = tail[:-4]
                assert (version, tail[-4:]) == ("WARC/1.1", b"\r\n\r\n")
                assert int(fields["Content-Length"]) == len(block)
                assert fields["WARC-Block-Digest"] == f"sha1:{digest(block)}"
                records.append((fields, block))
    return sorted(
        records, key=lambda rec: (rec[0]["ARC-File"], int(rec[0]["ARC-Offset"]))
    )


def test_parses_v1_and_v2_headers_in_concatenated_files(spark):
    embedded_record = b"\n" + record("http://inner.example/", b"not a record")
    parts = [
        description(1),
        record(
            "http://a.example/two words",
            embedded_record,
            "199611041421",
            "text/html; charset=x",
        ),
        description(2),
        record("http://b.example/", b"", "19960230000000", version=2),
    ]
    uncompressed = b"".join(parts)
    compressed = b"".join(map(gzip.compress, parts))
    rows = arc.parse_arc_records(
        archives(spark, uncompressed, compressed + b"\0\0")
    ).orderBy("archive", "offset")
    rows = rows.drop("archive").collect()
    assert rows[:4] == rows[4:] and [row.version for row in rows[:4]] == [1, 1, 2, 2]
    assert [row.offset for row in rows[:4]] == [
        uncompressed.index(part) for part in parts
    ]
    v1_row, v2_row = rows[1], rows[3]
    assert (v1_row.url, v1_row.content_type) == (
        "http://a.example/two words",
        "text/html; charset=x",
    )
    assert (v1_row.block, v1_row.captured_at) == (
        embedded_record,
        datetime(1996, 11, 4, 14, 21),
    )
    assert (v2_row.result_code, v2_row.location, v2_row.file_name) == (
        "200",
        None,
        "old.arc",
    )
    assert (v2_row.block, v2_row.captured_at, v2_row.problem) == (b"", None, None)


def test_conversion_sets_record_ids_dates_types_and_digests(spark, tmp_path):
    body = bytes(range(256)) + b"\r\n\r\nWARC/1.1\r\n"
    lf_header = b"HTTP/1.0 200 OK\n\n"
    blocks = [HTTP_HEADER + body, lf_header + b"x\r\n\r\ny", b"a plain file"]
    urls = ["http://a.example/a b", "-", "ftp://a.example/file"]
    arc_df = archives(spark, description(1) + b"".join(map(record, urls, blocks)))
    warc.convert_arc(arc_df, tmp_path / "once")
    warc.convert_arc(arc_df.repartition(3), tmp_path / "twice")
    records = read_records_strictly(tmp_path / "once")
    assert (
        records == read_records_strictly(tmp_path / "twice")
        and [b for _, b in records[1:]] == blocks
    )

    def get_field_values(name: str) -> list:
        return [fields.get(name) for fields, _ in records]

    assert get_field_values("WARC-Type") == [
        "warcinfo",
        "response",
        "response",
        "resource",
    ]
    assert get_field_values("WARC-Target-URI") == [
        None,
        "http://a.example/a%20b",
        "about:blank",
        urls[2],
    ]
    assert set(get_field_values("WARC-Date")) == {"1996-11-04T14:21:03Z"}
    payloads = [body, b"x\r\n\r\ny", blocks[2]]
    assert get_field_values("WARC-Payload-Digest")[1:] == [
        f"sha1:{digest(data)}" for data in payloads
    ]
    record_ids = {
        UUID(re.fullmatch("<urn:uuid:(.*)>", urn)[1])
        for urn in get_field_values("WARC-Record-ID")
    }
    assert [record_id.version for record_id in record_ids] == [5] * 4

    rows = (
        warc.parse_warc_records(read_archives(spark, tmp_path / "once"))
        .orderBy("offset")
        .collect()
    )
    assert [row.payload for row in rows[1:]] == payloads and all(
        row.intact for row in rows
    )
    assert (rows[1].http_headers, rows[1].captured_at) == (
        HTTP_HEADER,
        datetime(1996, 11, 4, 14, 21, 3),
    )


@pytest.mark.parametrize(("least", "revisits"), [(0, 598), (5, 299), (None, 0)])
def test_duplicate_payloads_become_revisits_of_earliest_capture(
    spark, no_broadcast, tmp_path, least, revisits
):
    def build_arc_file(version: int) -> bytes:
        years = range(1700 + version, 2001, 2)
        return description(version) + b"".join(
            record(
                f"http://a.example/{year}",
                HTTP_HEADER + body,
                f"{year}0101000000",
                version=version,
            )
            for year in years
            for body in (b"", b"hello")
        )

    warc.convert_arc(
        archives(spark, build_arc_file(2), build_arc_file(1)), tmp_path / "new", least
    )
    revisit_records = [
        rec
        for rec in read_records_strictly(tmp_path / "new")
        if rec[0]["WARC-Type"] == "revisit"
    ]
    assert len(revisit_records) == revisits
    for fields, block in revisit_records:
        assert (block, fields["WARC-Refers-To-Date"]) == (
            HTTP_HEADER,
            "1701-01-01T00:00:00Z",
        )
    records_df = warc.parse_warc_records(read_archives(spark, tmp_path / "new"))
    resolved = warc.resolve_revisits(records_df, "target_uri").collect()
    payload_counts = Counter(
        (row.payload_bytes, row.payload_digest) for row in resolved
    )
    assert payload_counts == {(0, digest(b"")): 300, (5, digest(b"hello")): 300}
    original_uris = [row.original.target_uri for row in resolved if row.original]
    assert original_uris == ["http://a.example/1701"] * revisits


def test_corrupt_data_is_preserved_and_flagged_without_stopping_parsing(
    spark, tmp_path
):
    # Deliberately corrupt input: garbage bytes, a header from the wrong ARC version, and truncated files.
    garbage = b"\xff\xfe stray\n" + record("http://b.example/", b"other", version=2)
    valid = record("http://a.example/", HTTP_HEADER + b"whole")
    overstated = valid.replace(
        b" %d\n" % len(HTTP_HEADER + b"whole"), b" 999999999999999\n"
    )[:-1]
    truncated = gzip.compress(description(1) + valid, 0)[:-11]
    arc_df = archives(spark, description(1) + garbage + valid + overstated, truncated)
    warc.convert_arc(arc_df, tmp_path / "new")
    records = read_records_strictly(tmp_path / "new")
    actual = [
        (fields["WARC-Type"], "WARC-Truncated" in fields, block)
        for fields, block in records
    ]
    assert [rec for rec in actual if rec[0] != "warcinfo"] == [
        ("metadata", False, garbage),
        ("response", False, HTTP_HEADER + b"whole"),
        ("response", True, HTTP_HEADER + b"whole"),
        ("response", True, HTTP_HEADER + b"who"),
    ]


def record_with_wrong_length(record_bytes: bytes, delta: int) -> bytes:
    """Return the record with its declared length off by `delta` bytes."""
    return re.sub(
        rb"\d+(?=\n)",
        lambda match: b"%d" % (int(match[0]) + delta),
        record_bytes,
        count=1,
    )


def parse_parts(*parts: bytes) -> list[tuple]:
    records = arc.parse_arc(io.BufferedReader(io.BytesIO(b"".join(parts))))
    return [
        (rec["offset"], rec.get("url"), rec["block"], rec["problem"]) for rec in records
    ]


@pytest.mark.parametrize("version", [1, 2])
def test_overstated_length_does_not_consume_subsequent_records(version):
    urls = [f"http://a.example/{i}" for i in range(4)]
    blocks = [HTTP_HEADER + b"line\n\n" * i + b"end" for i in range(4)]
    first, *subsequent = (
        record(url, block, version=version) for url, block in zip(urls, blocks)
    )
    # Skip lengths that end exactly on a later record boundary: such a block is parsed as a nested archive.
    boundary_deltas = {
        len(b"".join(subsequent[:count])) + sep_len
        for count in range(4)
        for sep_len in (0, 1)
    }
    for delta in set(range(max(boundary_deltas) + 9)) - boundary_deltas | {10**17}:
        parts = [
            description(version),
            record_with_wrong_length(first, delta),
            *subsequent,
        ]
        offsets = [len(b"".join(parts[:count])) for count in range(1, 5)]
        assert parse_parts(*parts)[1:] == list(
            zip(offsets, urls, blocks, [arc.OVERSTATED, None, None, None])
        )


def test_understated_length_flags_record_and_preserves_remaining_bytes():
    understated = record_with_wrong_length(
        record("http://a.example/", HTTP_HEADER + b"whole"), -2
    )
    valid = record("http://b.example/", HTTP_HEADER)
    actual = [rec[2:] for rec in parse_parts(understated, valid)]
    assert actual == [
        (HTTP_HEADER + b"who", arc.TRUNCATED),
        (b"le\n", arc.UNREADABLE),
        (HTTP_HEADER, None),
    ]


@pytest.mark.parametrize("separator", [b"", b"\n", b"\r\n\n", b"\nstray\n"])
def test_nested_archive_is_not_split_regardless_of_separator(separator):
    inner = HTTP_HEADER + description(1) + record("http://inner.example/", HTTP_HEADER)
    outer = record("http://a.example/old.arc", inner).removesuffix(b"\n")
    records = parse_parts(outer, separator, record("http://b.example/", HTTP_HEADER))
    assert [rec[2:] for rec in records if rec[1]] == [
        (inner, None),
        (HTTP_HEADER, None),
    ]


def test_converts_all_records_despite_multiple_overstated_lengths(spark, tmp_path):
    blocks = [HTTP_HEADER + b"page %d" % i for i in range(300)]
    length_deltas = {0: 10**12, 1: 20, 150: 10**12, 200: 500}
    parts = [
        record_with_wrong_length(
            record("http://a.example/", block), length_deltas.get(n, 0)
        )
        for n, block in enumerate(blocks)
    ]
    warc.convert_arc(
        archives(spark, b"".join(map(gzip.compress, parts))), tmp_path / "new"
    )
    records = read_records_strictly(tmp_path / "new")
    assert [(fields["WARC-Type"], block) for fields, block in records] == [
        ("response", b) for b in blocks
    ]
    assert not any("WARC-Truncated" in fields for fields, _ in records)


def corrupt_byte(data: bytes, position: int) -> bytes:
    return data[:position] + bytes([data[position] ^ 0x55]) + data[position + 1 :]


@pytest.mark.parametrize("level", [0, 6], ids=["stored", "deflated"])
def test_corrupt_byte_in_gzip_member_does_not_affect_other_records(spark, level):
    blocks = [HTTP_HEADER + label * 9 for label in (b"before ", b"spoiled ", b"after ")]
    parts = [
        description(2),
        *(record("http://a.example/", block, version=2) for block in blocks),
    ]
    file_header, before, middle, after = (
        gzip.compress(part, level, mtime=0) for part in parts
    )
    corrupt_members = [
        corrupt_byte(middle, position) for position in range(len(middle))
    ]
    arc_df = archives(
        spark, *(file_header + before + member + after for member in corrupt_members)
    )
    rows = arc.parse_arc_records(arc_df).where("offset > 0").orderBy("offset").collect()
    for position, member in enumerate(corrupt_members):
        actual = [
            (row.block, row.problem)
            for row in rows
            if row.archive == f"/crawl/{position}.arc"
        ]
        # Bytes 4 to 9 of the gzip header (MTIME, XFL and OS) are not covered by a checksum.
        expected = (blocks[1], None) if 4 <= position <= 9 else (member, arc.UNREADABLE)
        assert actual == [(blocks[0], None), expected, (blocks[2], None)]


def test_large_corrupt_gzip_member_is_written_as_metadata_only(spark, tmp_path):
    large_member = gzip.compress(
        record("http://a.example/", HTTP_HEADER + b"long " * 2_000_000)
    )
    corrupt = corrupt_byte(large_member, len(large_member) - 6)
    valid = gzip.compress(record("http://b.example/", HTTP_HEADER))
    warc.convert_arc(
        archives(spark, corrupt + valid + b"trailing junk"), tmp_path / "new"
    )
    actual = [
        (fields["WARC-Type"], block)
        for fields, block in read_records_strictly(tmp_path / "new")
    ]
    assert actual == [
        ("metadata", corrupt),
        ("response", HTTP_HEADER),
        ("metadata", b"trailing junk"),
    ]


def test_handles_large_record_and_null_empty_and_duplicate_archives(spark, tmp_path):
    large_block = HTTP_HEADER + b"long " * 3_500_000
    duplicate_df = archives(spark, record("http://a.example/", HTTP_HEADER))
    arc_df = archives(
        spark, None, b"", description(1) + record("http://b.example/", large_block)
    )
    warc.convert_arc(arc_df.union(duplicate_df).union(duplicate_df), tmp_path / "new")
    blocks = [
        data
        for fields, data in read_records_strictly(tmp_path / "new")
        if "WARC-Target-URI" in fields
    ]
    assert blocks == [HTTP_HEADER, HTTP_HEADER, large_block]
    records_df = warc.parse_warc_records(read_archives(spark, tmp_path / "new"))
    assert records_df.where("intact").count() == 4


def test_handles_empty_input_and_rejects_existing_output_dir(spark, tmp_path):
    warc.convert_arc(archives(spark), tmp_path / "new")
    records_df = warc.parse_warc_records(read_archives(spark, tmp_path / "new"))
    assert warc.resolve_revisits(records_df).collect() == []
    with pytest.raises(AnalysisException, match="already exists"):
        warc.convert_arc(archives(spark), tmp_path / "new")


def test_reader_detects_corrupt_blocks_and_rejects_non_warc_files(spark):
    # A hand-built record, followed by deliberately modified and truncated copies.
    header = f"WARC/1.0\r\nwarc-type: resource\r\nNote: a\r\n b\r\nWARC-Block-Digest: sha1:{digest(b'abc')}"
    valid = f"{header}\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n".encode()
    records_df = warc.parse_warc_records(
        archives(spark, valid + valid.replace(b"abc", b"abd") + valid[:-5])
    )
    rows = records_df.orderBy("offset").collect()
    assert [row.intact for row in rows] == [True, False, False] and rows[0].fields[
        "note"
    ] == "a b"
    for content, message in (
        (b"<html>", "expected a WARC"),
        (b"\x1f\x8b" + b"junk" * 9, "0.arc"),
    ):
        with pytest.raises(PythonException, match=message):
            warc.parse_warc_records(archives(spark, content)).collect()
