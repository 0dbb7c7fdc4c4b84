"""Convert legacy ARC files to WARC 1.1 with payload deduplication, and read WARC files.

Python is only used to split files into records and compress them. IDs, types, dates, digests and
revisit detection are computed with Spark expressions and joins.
"""

import io
from collections.abc import Iterator, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    isnull,
    length,
    lit,
    lpad,
    regexp_extract_all,
    regexp_replace,
    replace,
    rpad,
    sha1,
    struct,
    substring,
    substring_index,
    transform,
    translate,
    when,
)

from ledgergate.llm import arc
from ledgergate.llm.archives import (
    BATCH_BYTES,
    read_up_to,
    split_records,
    write_archives,
)
from ledgergate.operators.skew import first_per_key, skew_join
from ledgergate.sources.scratch import ScratchTable, materialize

# Values defined by the WARC 1.1 standard.
VERSION_LINE, CRLF = "WARC/1.1", "\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_RESPONSE = "application/http;msgtype=response"
ANY_BYTES = "application/octet-stream"
# The base32 alphabets of Spark's `conv` and of RFC 4648.
SPARK_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
UNKNOWN_DATE = "1970-01-01T00:00:00Z"
UNKNOWN_URI = "about:blank"
ARC_INPUT_COLUMNS = (
    *(
        "archive",
        "offset",
        "header_line",
        "ip_address",
        "content_type",
        "problem",
        "precedence",
    ),
    *("record_id", "record_type", "warc_date", "target_uri"),
    *("http_headers", "payload", "payload_bytes", "payload_digest"),
)
# Maps output columns of `parse_warc_records` to the header fields they are read from.
WARC_HEADER_FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "target_uri": "warc-target-uri",
    "refers_to": "warc-refers-to",
}


def convert_arc(
    archives_df: DataFrame,
    output_dir: str,
    revisit_from_bytes: int | None = 0,
    precedence: Column | None = None,
) -> None:
    """Convert ARC files, given as rows of `path` and `content`, to WARC files in a new directory.

    Each ARC record produces one WARC record; see `add_warc_columns`. Complete responses with
    identical payloads of at least `revisit_from_bytes` are deduplicated: one remains a response
    and the rest become revisits, which keep their HTTP headers and refer to it. Pass None to
    disable deduplication. The retained response is the one with the lowest `precedence`, an
    expression over the output of `add_warc_columns` that defaults to the capture time. Nulls sort
    last, and ties are broken by the lowest record ID.

    The files are parsed once, into a scratch table. Only digests are grouped, regardless of how
    often a payload occurs. Payloads are shuffled at most once, by record ID, and only if there are
    too many revisits to broadcast. Null or empty archives and empty input produce no records.
    Duplicate archives produce duplicate records, very large records are not truncated, and other
    columns are ignored.
    """
    sort_key = col("captured_at") if precedence is None else precedence
    warc_df = add_warc_columns(arc.parse_arc_records(archives_df)).withColumn(
        "precedence", sort_key
    )
    records_table = ScratchTable(warc_df.select(*ARC_INPUT_COLUMNS))
    is_complete = (col("record_type") == "response") & col("problem").isNull()
    meets_min_size = col("payload_bytes") >= lit(revisit_from_bytes)
    revisits_table = ScratchTable(
        _find_revisits(records_table.rows.where(is_complete & meets_min_size))
    )
    joined_df = records_table.rows.join(revisits_table.rows, "record_id", "left")
    write_archives(
        joined_df.select(_serialize_converted_record()), output_dir, ".warc.gz"
    )
    revisits_table.release()
    records_table.release()


def add_warc_columns(records_df: DataFrame) -> DataFrame:
    """Add `record_id`, `record_type`, `warc_date`, `target_uri` and the payload columns.

    ARC file descriptions map to `warcinfo`, HTTP responses to `response`, other captures to
    `resource`, and unreadable bytes to `metadata`. The ID is a name-based UUID of the record's
    file, offset and header, so it is stable across runs. WARC requires a date and a URI, so
    missing values default to UNKNOWN_DATE and UNKNOWN_URI.
    """
    record_hash = sha1(concat_ws(" ", "archive", "offset", "header_line"))
    uuid = regexp_replace(
        record_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12}).*", "$1-$2-5$3-8$4-$5"
    )
    date_digits = when(col("captured_at").isNotNull(), rpad("date", 14, "0"))
    iso_date = regexp_replace(
        date_digits, "(....)(..)(..)(..)(..)(..)", "$1-$2-$3T$4:$5:$6Z"
    )
    record_type = (
        when(col("problem") == arc.UNREADABLE, "metadata")
        .when(col("url").startswith(arc.FILEDESC_SCHEME), "warcinfo")
        .when(col("header_bytes") > 0, "response")
        .otherwise("resource")
    )
    warc_columns = {
        "record_id": concat(lit("<urn:uuid:"), uuid, lit(">")),
        "record_type": record_type,
        "warc_date": coalesce(iso_date, lit(UNKNOWN_DATE)),
        "target_uri": coalesce(replace("url", lit(" "), lit("%20")), lit(UNKNOWN_URI)),
    }
    return _with_payload(records_df.withColumns(warc_columns))


def parse_warc_records(archives_df: DataFrame) -> DataFrame:
    """Parse WARC files, given as rows of `path` and `content`, into one row per record.

    Each row has `archive`, `offset`, a `fields` map of all headers keyed by lowercase name, the
    WARC_HEADER_FIELDS columns, `captured_at`, and the `block` with its `http_headers` and
    `payload`. `payload_bytes` and `payload_digest` are computed from the bytes actually read. A
    record is `intact` if its block matches the declared length and, if present, the declared
    base32 SHA-1 digest. A file that is not in WARC format raises an error.
    """
    fields = col("fields")
    declared_digest = col("fields")["warc-block-digest"]
    has_sha1_digest = coalesce(declared_digest.rlike("^sha1:[A-Z2-7]{32}$"), lit(False))
    length_matches = length("block").eqNullSafe(
        fields["content-length"].try_cast("long")
    )
    derived_columns = {
        **{column: fields[name] for column, name in WARC_HEADER_FIELDS.items()},
        "captured_at": fields["warc-date"].try_cast("timestamp"),
        "intact": length_matches
        & (
            ~has_sha1_digest
            | (declared_digest == _add_sha1_prefix(sha1_base32("block")))
        ),
    }
    record_schema = "offset long, fields map<string, string>, block binary"
    return _with_payload(
        split_records(archives_df, parse_warc, record_schema).withColumns(
            derived_columns
        )
    )


def resolve_revisits(records_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the responses and revisits from `parse_warc_records`, without their binary content.

    Each revisit gets the `payload_bytes` and `payload_digest` of the response it refers to, plus
    that response's `extra_columns` in the `original` struct. All are null if the response is
    missing.
    """
    payload_columns = ("payload_bytes", "payload_digest")
    selected_columns = dict.fromkeys(
        ["record_id", "record_type", "refers_to", *payload_columns, *extra_columns]
    )
    captures_df = materialize(
        records_df.where("record_type in ('response', 'revisit')").select(
            *selected_columns
        )
    )
    responses_df = captures_df.where("record_type = 'response'").select(
        col("record_id").alias("_holder"),
        struct(*payload_columns, *extra_columns).alias("original"),
    )
    is_revisit = col("record_type") == "revisit"
    revisits_df = captures_df.where(is_revisit).withColumn("_holder", col("refers_to"))
    originals_df = first_per_key(responses_df, ["_holder"], ["original"])
    resolved_df = skew_join(revisits_df, originals_df, ["_holder"], ["record_id"]).drop(
        "_holder"
    )
    resolved_df = resolved_df.withColumns(
        {name: col("original")[name] for name in payload_columns}
    )
    return resolved_df.unionByName(
        captures_df.where(~is_revisit), allowMissingColumns=True
    )


def sha1_base32(data: Column | str) -> Column:
    """Return the SHA-1 digest in uppercase base32. Every 10 hex digits map to 8 base32 digits."""
    hex_chunks = regexp_extract_all(sha1(data), lit(".{10}"), 0)
    base32_chunks = transform(
        hex_chunks, lambda chunk: lpad(conv(chunk, 16, 32), 8, "0")
    )
    return translate(array_join(base32_chunks, ""), SPARK_DIGITS, BASE32_DIGITS)


def serialize_warc_record(fields: Mapping[str, Column], block: Column) -> Column:
    """Serialize a record to bytes, omitting null fields and replacing CR/LF in values with spaces."""
    fields_with_digest = {
        **fields,
        "WARC-Block-Digest": _add_sha1_prefix(sha1_base32(block)),
    }
    lines = [
        concat(lit(f"{name}: "), translate(value.cast("string"), CRLF, "  "))
        for name, value in {
            **fields_with_digest,
            "Content-Length": length(block),
        }.items()
    ]
    header = concat_ws(CRLF, lit(VERSION_LINE), *lines, lit(CRLF))
    return concat(header.cast("binary"), block, lit((2 * CRLF).encode()))


def parse_warc(stream: io.BufferedReader) -> Iterator[dict]:
    """Yield the records of one WARC file, joining folded header lines and repeated fields."""
    while line := stream.readline(BATCH_BYTES):
        if not line.strip():
            continue
        offset = stream.tell() - len(line)
        fields = {}
        name = None
        if not line.startswith(b"WARC/"):
            raise ValueError(
                f"expected a WARC record at byte {offset}, but found {line[:60]!r}"
            )
        while line := stream.readline().decode(errors="replace").rstrip(CRLF):
            if name and line[0] in " \t":
                fields[name] += " " + line.strip()
                continue
            raw_name, _, value = map(str.strip, line.partition(":"))
            name = raw_name.lower()
            fields[name] = f"{fields[name]}, {value}" if name in fields else value
        block = read_up_to(stream, max(int(fields.get("content-length") or 0), 0))
        yield {"offset": offset, "fields": fields, "block": block}


def _find_revisits(responses_df: DataFrame) -> DataFrame:
    """Return the ID of each duplicate response and the `original` response with the same payload."""
    candidate = struct(
        isnull("precedence"), "precedence", "record_id", "target_uri", "warc_date"
    )
    original = F.min(candidate).alias("original")
    has_duplicates = (count("*") > 1).alias("is_shared")
    payload_keys = ["payload_digest", "payload_bytes"]
    duplicate_groups_df = (
        responses_df.groupBy(*payload_keys)
        .agg(original, has_duplicates)
        .where("is_shared")
    )
    digests_df = responses_df.select("record_id", *payload_keys)
    matched_df = skew_join(
        digests_df, duplicate_groups_df, payload_keys, ["record_id"], "inner"
    )
    revisits_df = matched_df.where(col("record_id") != col("original.record_id"))
    return revisits_df.select("record_id", "original").distinct()


def _serialize_converted_record() -> Column:
    record_type = col("record_type")
    original = col("original")
    is_revisit = original.isNotNull()
    is_capture = record_type.isin("response", "resource")
    is_mime_type = col("content_type").contains("/")
    content_type = when(record_type == "response", HTTP_RESPONSE).when(
        is_mime_type, col("content_type")
    )
    has_ip_address = is_capture & ~col("ip_address").isin("0", "0.0.0.0")
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise(record_type),
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": col("warc_date"),
        "WARC-Target-URI": when(is_capture, col("target_uri")),
        "WARC-IP-Address": when(has_ip_address, col("ip_address")),
        "WARC-Payload-Digest": when(
            is_capture, _add_sha1_prefix(col("payload_digest"))
        ),
        "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": original["record_id"],
        "WARC-Refers-To-Target-URI": original["target_uri"],
        "WARC-Refers-To-Date": original["warc_date"],
        "WARC-Truncated": when(col("problem") == arc.TRUNCATED, "unspecified"),
        "ARC-File": substring_index("archive", "/", -1),
        "ARC-Offset": col("offset"),
        "ARC-Header-Line": col("header_line"),
        "Content-Type": content_type.otherwise(ANY_BYTES),
    }
    block = when(is_revisit, col("http_headers")).otherwise(
        concat("http_headers", "payload")
    )
    return serialize_warc_record(fields, block)


def _with_payload(records_df: DataFrame) -> DataFrame:
    """Split HTTP responses into headers and payload after the first blank line.

    For other record types, the entire block is the payload.
    """
    is_http_response = col("record_type").isin("response", "revisit")
    block_length = length("block")
    header_length = when(is_http_response, col("header_bytes")).otherwise(0)
    payload_columns = {
        "http_headers": substring("block", 1, header_length),
        "payload": substring("block", header_length + 1, block_length),
        "payload_bytes": (block_length - header_length).cast("long"),
    }
    return records_df.withColumns(payload_columns).withColumn(
        "payload_digest", sha1_base32("payload")
    )


def _add_sha1_prefix(digest: Column) -> Column:
    return concat(lit("sha1:"), digest)
