"""Read and write web archive files on any Spark file system, with one gzip member per record.

All I/O goes through Spark's built-in readers and writers, so a failed or retried task leaves no
partial or duplicate files. Each file is read by a single task and must be under Spark's 2 GB limit.
"""

import gzip
import io
import re
import zlib
from collections.abc import Callable, Iterable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cardwatch.llm.batches import use_small_batches
from cardwatch.sources import folders

_BUNDLE_BYTES = 2 << 20
_BYTES_PER_RECORD = 256
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_FORMAT = 31
_BLANK_LINE = re.compile(rb"\n\r?\n|\Z")


def read_records(
    spark: SparkSession,
    path: str,
    parse: Callable[[BinaryIO], Iterator[dict]],
    fields_ddl: str,
) -> DataFrame:
    """Read records from every plain or gzipped file under `path`, using `parse`.

    The output columns are `archive` (the file path), `offset` (into the uncompressed file), the
    columns in `fields_ddl`, `http_head`, `payload` and `fault` (null for valid records). A file
    with corrupt compression ends with a row whose `fault` is `bad_compression`.
    """
    use_small_batches(spark)
    schema = StructType.fromDDL(
        f"archive STRING, offset BIGINT, {fields_ddl}, http_head BINARY, payload BINARY, fault STRING"
    )
    arrow_schema = to_arrow_schema(schema)

    def iter_records(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for archive_path, content in zip(
                batch["path"].to_pylist(), batch["content"]
            ):
                try:
                    for record in parse(_open_stream(content.as_py())):
                        yield record | {"archive": archive_path}
                except (EOFError, gzip.BadGzipFile, zlib.error):
                    yield {"archive": archive_path, "fault": "bad_compression"}

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bundle in _iter_bundles(
            iter_records(batches), lambda record: len(record.get("payload", b""))
        ):
            yield pa.RecordBatch.from_pylist(bundle, arrow_schema)

    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return files_df.select("path", "content").mapInArrow(parse_batches, schema)


def write_records(
    records_df: DataFrame,
    output_dir: str,
    suffix: str,
    preamble: bytes = b"",
    file_bytes: int = 64 << 20,
    compression_level: int = 1,
) -> None:
    """Write the binary `record` column to a new directory as gzipped files of about `file_bytes`.

    Each file consists of bundles of records, and every bundle starts with `preamble`.
    """
    use_small_batches(records_df.sparkSession)

    def to_gzip_member(record: bytes) -> bytes:
        return zlib.compress(record, compression_level, _GZIP_FORMAT)

    def compress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = (
            to_gzip_member(record)
            for batch in batches
            for record in batch["record"].to_pylist()
        )
        for bundle in _iter_bundles(members, len):
            data = b"".join([to_gzip_member(preamble), *bundle] if preamble else bundle)
            # The text writer appends a separator to each row, here a zero byte. A gzip member ends
            # with its uncompressed size, whose last byte is zero below 16 MiB, so drop that byte
            # and let the separator restore it.
            data += b"" if data.endswith(b"\0") else to_gzip_member(b"")
            yield pa.record_batch({"bundle": pa.array([data[:-1]], pa.binary())})

    bundles_df = records_df.select("record").mapInArrow(
        compress_batches, "bundle BINARY"
    )
    writer = bundles_df.select(col("bundle").cast("string")).write
    writer.option("maxRecordsPerFile", max(1, file_bytes // _BUNDLE_BYTES))
    writer.text(output_dir, compression="none", lineSep="\0")
    folders.replace_suffix(records_df.sparkSession, output_dir, ".txt", suffix)


def read_block(stream: BinaryIO, length: int) -> bytes:
    """Read up to `length` bytes in chunks, to avoid preallocating an unverified declared length."""
    chunks = []
    while length > 0 and (chunk := stream.read(min(length, _BUNDLE_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def split_block(block: bytes, is_http: bool) -> dict[str, bytes]:
    """Split an HTTP message into `http_head` (including the trailing blank line) and `payload`."""
    header_end = _BLANK_LINE.search(block).end() if is_http else 0
    return {"http_head": block[:header_end], "payload": block[header_end:]}


def _open_stream(content: bytes) -> BinaryIO:
    stream = io.BytesIO(content)
    return gzip.GzipFile(fileobj=stream) if content.startswith(_GZIP_MAGIC) else stream


def _iter_bundles(items: Iterable, size_fn: Callable) -> Iterator[list]:
    bundle, size = [], 0
    for item in items:
        bundle.append(item)
        size += size_fn(item) + _BYTES_PER_RECORD
        if size >= _BUNDLE_BYTES:
            yield bundle
            bundle, size = [], 0
    if bundle:
        yield bundle
