"""WARC 1.1 reader and writer, with payload deduplication.

A record is a row of `record_id`, `record_type`, `date`, `target_uri`, `ip_address`, `content_type`,
`payload_digest` (hexadecimal SHA-1), `refers_to` (the id, URI and date of a revisit's original),
`truncated`, `http_head` and `payload`. Its content block is `http_head` followed by `payload`.
"""

import base64
import hashlib
import re
from collections.abc import Iterator
from typing import BinaryIO

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    lit,
    lpad,
    regexp_replace,
    replace,
    sha1,
    struct,
    timestamp_add,
    translate,
    try_element_at,
    unix_micros,
    when,
)

from cardwatch.functions.planning import let
from cardwatch.llm.archive_files import (
    read_block,
    read_records,
    split_block,
    write_records,
)
from cardwatch.llm.bounded import lookup_join

HTTP_RESPONSE = "application/http;msgtype=response"
UNKNOWN_TYPE = "application/octet-stream"
REFERENCE = "STRUCT<record_id: STRING, target_uri: STRING, date: TIMESTAMP>"
COLUMNS = (
    *("record_id", "record_type", "date", "target_uri", "ip_address", "content_type"),
    *("payload_digest", "refers_to", "truncated", "http_head", "payload"),
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_MAX_LINE_BYTES = 4 << 20
_VERSION_LINE = re.compile(rb"WARC/\d+\.\d+\r?\n")
# The base32 alphabets used by Spark's `conv` and by RFC 4648, respectively.
_CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def with_revisits(
    records: DataFrame, min_bytes: int = 1_000, precedence: Column | None = None
) -> DataFrame:
    """Replace responses that duplicate a payload of at least `min_bytes` with empty revisit records.

    Among duplicates, the response with the highest `precedence` is kept, by default the earliest.
    Nulls rank last and the record id breaks ties. Originals are found by aggregating digests, so
    payloads are shuffled only if the table of duplicates is too large to broadcast.
    """
    precedence = -unix_micros("date") if precedence is None else precedence
    is_eligible = (col("record_type") == "response") & (
        F.length("payload") >= min_bytes
    )
    record_ref = struct("record_id", "target_uri", "date").alias("record")
    candidates = records.filter(is_eligible).select(
        "payload_digest", struct(precedence.alias("rank"), record_ref).alias("ranked")
    )
    originals = candidates.groupBy("payload_digest").agg(
        F.max("ranked")["record"].alias("original"), count("*").alias("copies")
    )
    duplicated = originals.filter(col("copies") > 1).drop("copies")
    joined = lookup_join(
        records.select(*COLUMNS), duplicated, "payload_digest", "left", "record_id"
    )
    is_revisit = is_eligible & (col("original.record_id") != col("record_id"))
    overrides = {
        "record_type": lit("revisit"),
        "refers_to": col("original"),
        "payload": lit(b""),
    }
    updates = {
        name: when(is_revisit, value).otherwise(col(name))
        for name, value in overrides.items()
    }
    return joined.withColumns(updates).select(*COLUMNS)


def write_warc(records: DataFrame, folder: str, file_bytes: int = 64 << 20) -> None:
    """Write records into a new folder of `.warc.gz` files, without a shuffle.

    Null fields are omitted from the header, a null `http_head` or `payload` is written as empty, and
    line breaks within a field become spaces. Empty input produces a folder with no records.
    """
    block = concat(*(coalesce(part, lit(b"")) for part in ("http_head", "payload")))
    fields = {
        "WARC-Type": col("record_type"),
        "WARC-Record-ID": _wrap_in_angle_brackets(col("record_id")),
        "WARC-Date": _format_iso_timestamp(col("date")),
        "WARC-Target-URI": col("target_uri"),
        "WARC-IP-Address": col("ip_address"),
        "WARC-Profile": when(col("record_type") == "revisit", _REVISIT_PROFILE),
        "WARC-Refers-To": _wrap_in_angle_brackets(col("refers_to.record_id")),
        "WARC-Refers-To-Target-URI": col("refers_to.target_uri"),
        "WARC-Refers-To-Date": _format_iso_timestamp(col("refers_to.date")),
        "WARC-Truncated": col("truncated"),
        "WARC-Payload-Digest": _format_digest(col("payload_digest")),
        "WARC-Block-Digest": let(sha1("block"), _format_digest),
        "Content-Type": col("content_type"),
        "Content-Length": F.length("block").cast("string"),
    }
    lines = (
        concat(lit(f"{name}: "), regexp_replace(value, r"[\r\n]", " "))
        for name, value in fields.items()
    )
    header = concat_ws("\r\n", lit("WARC/1.1"), *lines)
    separator = lit(b"\r\n\r\n")
    record = concat(header.cast("binary"), separator, "block", separator).alias(
        "record"
    )
    serialized = records.select(*COLUMNS, block.alias("block")).select(record)
    write_records(serialized, folder, ".warc.gz", file_bytes=file_bytes)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read all WARC records under `path`, adding `archive`, `offset`, `headers` and `fault`.

    `headers` maps every lowercased field name to its value. `fault` is `bad_digest` if a block fails
    its SHA-1 check, `truncated` if it is shorter than declared, and `bad_header` for data that
    cannot be parsed as a record, in which case reading resumes at the next record.
    """
    extra_schema = "headers MAP<STRING, STRING>, payload_digest STRING"

    def get_header(name: str) -> Column:
        return try_element_at("headers", lit(name))

    def parse_reference(
        id_header: str, uri_header: str, date_header: str
    ) -> list[Column]:
        return [
            btrim(get_header(id_header), lit("<>")).alias("record_id"),
            regexp_replace(get_header(uri_header), "^<(.*)>$", "$1").alias(
                "target_uri"
            ),
            get_header(date_header).try_cast("timestamp").alias("date"),
        ]

    original = parse_reference(
        "warc-refers-to", "warc-refers-to-target-uri", "warc-refers-to-date"
    )
    has_reference = coalesce(*original[:2]).isNotNull()
    parsed = read_records(spark, path, parse_warc, extra_schema).select(
        "*",
        *parse_reference("warc-record-id", "warc-target-uri", "warc-date"),
        get_header("warc-type").alias("record_type"),
        get_header("warc-ip-address").alias("ip_address"),
        get_header("content-type").alias("content_type"),
        when(has_reference, struct(*original)).alias("refers_to"),
        get_header("warc-truncated").alias("truncated"),
    )
    return parsed.select(*COLUMNS, "archive", "offset", "headers", "fault")


def parse_warc(stream: BinaryIO) -> Iterator[dict]:
    is_resyncing = False
    while line := stream.readline(_MAX_LINE_BYTES):
        if not line.strip():
            continue
        offset = stream.tell() - len(line)
        headers = _read_headers(stream) if _VERSION_LINE.fullmatch(line) else {}
        if not re.fullmatch("[0-9]{1,18}", headers.get("content-length", "")):
            if not is_resyncing:
                yield {"offset": offset, "payload": line, "fault": "bad_header"}
            is_resyncing = True
            continue
        length = int(headers["content-length"])
        is_resyncing = False
        block, fault = read_block(stream, length), None
        if len(block) < length:
            fault = "truncated"
        elif expected_digest := _parse_sha1(headers.get("warc-block-digest", "")):
            fault = (
                None
                if expected_digest == hashlib.sha1(block).hexdigest()
                else "bad_digest"
            )
        is_http = headers.get("content-type", "").lower().startswith("application/http")
        parts = split_block(block, is_http)
        digest = _parse_sha1(headers.get("warc-payload-digest", ""))
        yield dict(
            parts, offset=offset, headers=headers, payload_digest=digest, fault=fault
        )


def _read_headers(stream: BinaryIO) -> dict[str, str]:
    headers, name = {}, None
    while (
        line := stream.readline(_MAX_LINE_BYTES).decode(errors="replace").rstrip("\r\n")
    ):
        if line[0] in " \t" and name is not None:
            headers[name] += f" {line.strip()}"
        else:
            name, _, value = line.partition(":")
            headers[name := name.lower()] = value.strip()
    return headers


def _parse_sha1(field: str) -> str | None:
    """Parse a hex or base32 SHA-1 digest field and return it as hex, or None if invalid."""
    if re.fullmatch("sha1:[a-z2-7]{32}", field.lower()):
        return base64.b32decode(field[5:].lower(), casefold=True).hex()
    return (
        field[5:].lower() if re.fullmatch("sha1:[0-9a-f]{40}", field.lower()) else None
    )


def _format_digest(hex_digits: Column) -> Column:
    # Every 10 hex digits convert to 8 base32 digits.
    groups = (conv(hex_digits.substr(start, 10), 16, 32) for start in range(1, 40, 10))
    digits = concat(*(lpad(group, 8, "0") for group in groups))
    return concat(lit("sha1:"), translate(digits, _CONV_DIGITS, _BASE32_DIGITS))


def _wrap_in_angle_brackets(uri: Column) -> Column:
    return concat(lit("<"), uri, lit(">"))


def _format_iso_timestamp(timestamp: Column) -> Column:
    """Format as ISO 8601 in UTC regardless of session time zone, omitting zero fractional seconds."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    utc_string = timestamp_add("MICROSECOND", unix_micros(timestamp), epoch).cast(
        "string"
    )
    return concat(replace(utc_string, lit(" "), lit("T")), lit("Z"))
