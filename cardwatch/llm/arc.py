"""Read legacy ARC web archives (versions 1 and 2) and convert them to WARC.

An ARC file starts with a version block. Each subsequent capture has a version-specific header line
ending in the content length, followed by that many bytes. The length is the only reliable way to
find the record boundary, since the content may itself look like a header line.
"""

import re
import uuid
from collections.abc import Iterator
from typing import BinaryIO

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    format_string,
    lit,
    nullif,
    regexp_replace,
    replace,
    rpad,
    sha1,
    timestamp_seconds,
    translate,
    when,
)

from cardwatch.llm import warc
from cardwatch.llm.archive_files import read_block, read_records, split_block

_FIELDS = (
    "version INT, url STRING, ip_address STRING, archive_date STRING, content_type STRING, "
    "result_code STRING, checksum STRING, location STRING"
)
_VERSION_BLOCK = "filedesc:"
_MAX_HEADER_BYTES = 1 << 20

# Header line patterns by version. Crawlers wrote spaces into URLs and content types, so those two
# are delimited by the surrounding fields.
_HEADER_PREFIX = rb"(?>(?P<url>.+?) (?P<ip_address>\S+) (?P<archive_date>\d{8,17}) )(?P<content_type>.*?) "
_HEADER_V2_FIELDS = (
    rb"(?P<result_code>\d{1,3}|-) (?P<checksum>\S+) (?P<location>\S+) \d+ \S+ "
)
_HEADER_SUFFIX = rb"(?P<length>\d{1,18})\r?\n"
_HEADER_PATTERNS = {
    1: re.compile(_HEADER_PREFIX + _HEADER_SUFFIX),
    2: re.compile(_HEADER_PREFIX + _HEADER_V2_FIELDS + _HEADER_SUFFIX),
}


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """Read the version blocks and captures of all ARC files under `path`.

    A "-" header value becomes null. HTTP responses are split into `http_head` and `payload`; other
    content goes entirely into `payload`. Consecutive lines that are not valid headers for the
    file's version produce one row with the fault `bad_header`, and parsing resumes at the next
    valid header. A capture shorter than its declared length has the fault `truncated`.
    """
    return read_records(spark, path, parse_arc, _FIELDS)


def parse_arc(stream: BinaryIO) -> Iterator[dict]:
    version, position, is_resyncing = 1, 0, False
    while line := stream.readline(_MAX_HEADER_BYTES):
        offset, position = position, position + len(line)
        if not line.strip():
            continue
        is_version_block = line.startswith(_VERSION_BLOCK.encode())
        if is_version_block:
            header = _HEADER_PATTERNS[2].fullmatch(line) or _HEADER_PATTERNS[
                1
            ].fullmatch(line)
        else:
            header = _HEADER_PATTERNS[version].fullmatch(line)
        if header is None:
            if not is_resyncing:
                yield {"offset": offset, "payload": line, "fault": "bad_header"}
            is_resyncing = True
            continue
        length = int(header["length"])
        content = read_block(stream, length)
        position = position + len(content)
        is_resyncing = False
        if is_version_block:
            version = 2 if content.startswith(b"2 ") else 1
        fields = {
            name: None if value in (b"-", b"") else value.decode(errors="replace")
            for name, value in header.groupdict().items()
        }
        parts = split_block(content, is_http=content.startswith(b"HTTP/"))
        fault = "truncated" if len(content) < length else None
        yield fields | parts | {"offset": offset, "version": version, "fault": fault}


def as_warc_records(captures: DataFrame) -> DataFrame:
    """Convert each `read_arc` row with a valid header to the equivalent WARC record.

    A version block becomes `warcinfo`, an HTTP or DNS response becomes `response`, and anything
    else becomes `resource`. Record IDs are deterministic name-based UUIDs derived from the file and
    offset. Dates are UTC; invalid dates fall back to the Unix epoch.
    """
    url = coalesce("url", lit("about:blank"))
    is_http = F.length("http_head") > 0
    is_capture = ~url.startswith(_VERSION_BLOCK)
    record_type = when(~is_capture, "warcinfo").when(
        is_http | url.startswith("dns:"), "response"
    )
    padded_date = rpad("archive_date", 14, "0")
    iso_date = regexp_replace(
        padded_date, "(....)(..)(..)(..)(..)(..)", "$1-$2-$3T$4:$5:$6Z"
    )
    media_type = coalesce(
        nullif("content_type", lit("no-type")), lit(warc.UNKNOWN_TYPE)
    )
    return captures.filter(col("version").isNotNull()).select(
        _uuid_urn(concat_ws("#", "archive", "offset")).alias("record_id"),
        record_type.otherwise("resource").alias("record_type"),
        coalesce(iso_date.try_cast("timestamp"), timestamp_seconds(lit(0))).alias(
            "date"
        ),
        when(is_capture, replace(url, lit(" "), lit("%20"))).alias("target_uri"),
        when(is_capture, nullif("ip_address", lit("0.0.0.0"))).alias("ip_address"),
        when(is_http, warc.HTTP_RESPONSE).otherwise(media_type).alias("content_type"),
        when(is_capture, sha1("payload")).alias("payload_digest"),
        lit(None).cast(warc.REFERENCE).alias("refers_to"),
        when(col("fault") == "truncated", "unspecified").alias("truncated"),
        "http_head",
        "payload",
    )


def convert_to_warc(
    spark: SparkSession,
    arc_path: str,
    output_dir: str,
    min_revisit_bytes: int | None = 1_000,
    precedence: Column | None = None,
) -> DataFrame:
    """Convert ARC files to WARC files in a new directory and return a report of parse errors.

    Payloads are deduplicated with `warc.with_revisits` unless `min_revisit_bytes` is None. The
    report has `archive`, `offset` and `fault` columns; evaluating it re-reads the ARC files.
    """
    captures = read_arc(spark, arc_path)
    records = as_warc_records(captures)
    if min_revisit_bytes is not None:
        records = warc.with_revisits(records, min_revisit_bytes, precedence)
    warc.write_warc(records, output_dir)
    return captures.filter(col("fault").isNotNull()).select(
        "archive", "offset", "fault"
    )


def _uuid_urn(name: Column) -> Column:
    digest = sha1(concat(lit(uuid.NAMESPACE_URL.bytes), name.cast("binary")))
    variant = translate(digest.substr(17, 1), "0123456789abcdef", "89ab" * 4)
    parts = [
        digest.substr(start, length) for start, length in ((1, 8), (9, 4), (14, 3))
    ]
    parts += [variant, digest.substr(18, 3), digest.substr(21, 12)]
    return format_string("urn:uuid:%s-%s-5%s-%s%s-%s", *parts)
