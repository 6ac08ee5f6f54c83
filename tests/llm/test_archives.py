"""Tests for ARC and WARC handling. All archives, including the corrupt ones, are synthetic."""

import base64
import gzip
import hashlib
import uuid
import zlib
from collections import Counter
from datetime import UTC, datetime

from pyspark.sql.functions import length, lit, md5

from cardwatch.llm import arc, warc
from tests.llm.corpus import with_conflicting_columns
from tests.support.compare import assert_same_rows, rows_of

HTTP_HEADER = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"
FAKE_HEADER_PAYLOAD = b"\nhttp://fake.example/ 1.1.1.1 19990101000000 text/html 3\nWARC/1.1\r\n\r\n\x00\xff"


def make_arc_record(
    url: str, content: bytes, version=1, date="19961104142103", kind="text/html"
) -> bytes:
    v2_fields = (
        " 200 fac069150613fe55599cc7fa88aa089d - 209 a.arc" if version == 2 else ""
    )
    return (
        f"{url} 192.0.2.7 {date} {kind}{v2_fields} {len(content)}\n".encode()
        + content
        + b"\n"
    )


def make_version_block(version: int) -> bytes:
    content = f"{version} 0 Example\nURL IP-address ... Archive-length\n".encode()
    return make_arc_record("filedesc://a.arc", content, version, kind="text/plain")


def convert_and_read(
    spark, folder, files: dict[str, bytes]
) -> tuple[list[dict], list[dict]]:
    (folder / "arc").mkdir()
    for name, content in files.items():
        (folder / "arc" / name).write_bytes(content)
    faults = arc.convert_to_warc(spark, f"{folder}/arc", f"{folder}/warc")
    return rows_of(warc.read_warc(spark, f"{folder}/warc")), rows_of(faults)


def split_gzip_members(data: bytes) -> list[bytes]:
    members = []
    while data:
        decompressor = zlib.decompressobj(31)
        members.append(decompressor.decompress(data))
        assert decompressor.eof
        data = decompressor.unused_data
    return members


def test_converts_arc_v1_and_v2_to_equivalent_warc_records(spark, tmp_path):
    v1_records = [
        make_version_block(1),
        make_arc_record(
            "http://a.example/with space",
            HTTP_HEADER + FAKE_HEADER_PAYLOAD,
            kind="text/html; charset=x",
        ),
        make_arc_record(
            "dns:a.example", b"a.example. 60 IN A 192.0.2.7", kind="text/dns"
        ),
        make_arc_record(
            "ftp://a.example/empty", b"", date="199602311200", kind="no-type"
        ),
    ]
    v2_records = [
        make_version_block(2),
        make_arc_record("http://b.example/é", b"HTTP/1.0 200\n\nhi", 2, "20010203"),
    ]
    files = {
        "a.arc": b"".join(v1_records),
        "b.arc.gz": b"".join(map(gzip.compress, v2_records)),
    }
    records, faults = convert_and_read(spark, tmp_path, files)
    capture_time = datetime(1996, 11, 4, 14, 21, 3, tzinfo=UTC)
    captures = [record for record in records if record["record_type"] != "warcinfo"]
    assert {
        r["target_uri"]: (r["record_type"], r["date"], r["payload"]) for r in captures
    } == {
        "http://a.example/with%20space": (
            "response",
            capture_time,
            FAKE_HEADER_PAYLOAD,
        ),
        "dns:a.example": ("response", capture_time, b"a.example. 60 IN A 192.0.2.7"),
        "ftp://a.example/empty": ("resource", datetime(1970, 1, 1, tzinfo=UTC), b""),
        "http://b.example/é": ("response", datetime(2001, 2, 3, tzinfo=UTC), b"hi"),
    }
    assert all(
        r["payload_digest"] == hashlib.sha1(r["payload"]).hexdigest() for r in captures
    )
    assert len({record["record_id"] for record in records}) == 6
    assert not faults and not any(record["fault"] for record in records)


def test_writes_standard_warc_with_one_gzip_member_per_record(spark, tmp_path):
    convert_and_read(
        spark,
        tmp_path,
        {
            "a.arc": make_version_block(1)
            + make_arc_record("http://a/", HTTP_HEADER + b"body")
        },
    )
    (path,) = (tmp_path / "warc").glob("*.warc.gz")
    source_uri = f"file:{tmp_path}/arc/a.arc#{len(make_version_block(1))}"
    digests = [
        base64.b32encode(hashlib.sha1(header + b"body").digest())
        for header in (b"", HTTP_HEADER)
    ]
    lines = [
        "WARC/1.1",
        "WARC-Type: response",
        f"WARC-Record-ID: <{uuid.uuid5(uuid.NAMESPACE_URL, source_uri).urn}>",
        "WARC-Date: 1996-11-04T14:21:03Z",
        "WARC-Target-URI: http://a/",
        "WARC-IP-Address: 192.0.2.7",
        f"WARC-Payload-Digest: sha1:{digests[0].decode()}",
        f"WARC-Block-Digest: sha1:{digests[1].decode()}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(HTTP_HEADER) + 4}",
    ]
    expected = "\r\n".join(lines).encode() + b"\r\n\r\n" + HTTP_HEADER + b"body\r\n\r\n"
    assert split_gzip_members(path.read_bytes())[1:] == [expected]


def test_large_duplicate_payloads_become_revisits_of_earliest_record(
    spark, tmp_path, nothing_fits_a_broadcast
):
    arc_records = [make_version_block(1)]
    for i in range(150):
        arc_records.append(
            make_arc_record(
                f"http://large/{i}", HTTP_HEADER + b"x" * 1000, date=f"{2200 - i}0101"
            )
        )
        arc_records.append(make_arc_record("http://small/", HTTP_HEADER + b"x" * 999))
    records, _ = convert_and_read(spark, tmp_path, {"a.arc": b"".join(arc_records)})
    (original,) = [record for record in records if len(record["payload"]) == 1000]
    revisits = [record for record in records if record["record_type"] == "revisit"]
    assert original["target_uri"] == "http://large/149" and len(revisits) == 149
    for revisit in revisits:
        assert revisit["refers_to"] == {
            name: original[name] for name in revisit["refers_to"]
        }
        assert (revisit["http_head"], revisit["payload"]) == (HTTP_HEADER, b"")
        assert revisit["payload_digest"] == original["payload_digest"]


def test_reports_corruption_and_converts_remaining_records(spark, tmp_path):
    valid_record = make_arc_record("http://good/", HTTP_HEADER + b"fine", 2)
    files = {
        "junk.arc": make_version_block(2)
        + b"junk\n"
        + make_arc_record("http://version-1/", b"x")
        + valid_record,
        "short.arc": make_version_block(2) + valid_record[:-3],
        "cut.arc.gz": gzip.compress(make_version_block(2) + valid_record)
        + gzip.compress(valid_record)[:15],
    }
    records, faults = convert_and_read(spark, tmp_path, files)
    assert sorted(row["fault"] for row in faults) == [
        "bad_compression",
        "bad_header",
        "truncated",
    ]
    responses = Counter(
        (r["payload"], r["truncated"]) for r in records if r["target_uri"]
    )
    assert responses == {(b"fine", None): 2, (b"fi", "unspecified"): 1}


def test_edge_case_and_very_large_records_round_trip(spark, tmp_path):
    large_record = make_arc_record(
        "http://large/", HTTP_HEADER + bytes(range(256)) * 70_000
    )
    convert_and_read(
        spark,
        tmp_path,
        {"a.arc": make_version_block(1) + make_arc_record("-", b"") + large_record},
    )
    records = warc.read_warc(spark, f"{tmp_path}/warc").select(*warc.COLUMNS)
    null_date_df = records.withColumn("date", lit(None).cast("timestamp"))
    input_df = records.union(null_date_df).union(null_date_df)
    warc.write_warc(
        with_conflicting_columns(input_df).withColumn("block", lit(1)),
        f"{tmp_path}/again",
    )
    reloaded_df = warc.read_warc(spark, f"{tmp_path}/again").select(*warc.COLUMNS)
    hashed_dfs = [
        df.withColumn("payload", md5("payload")) for df in (reloaded_df, input_df)
    ]
    assert_same_rows(hashed_dfs[0], rows_of(hashed_dfs[1]))
    assert reloaded_df.filter(length("payload") == 256 * 70_000).count() == 3


def test_reader_reports_bad_digest_bad_header_and_truncation(spark, tmp_path):
    digest = "sha1:" + "0" * 40
    record = f"WARC/1.0\r\nWARC-Block-Digest: {digest}\r\nContent-Length: 2\r\n\r\nab\r\n\r\n"
    (tmp_path / "a.warc").write_bytes(f"{record}stray\nlines\n{record[:-5]}".encode())
    faults = [row["fault"] for row in rows_of(warc.read_warc(spark, str(tmp_path)))]
    assert faults == ["bad_digest", "bad_header", "truncated"]


def test_handles_empty_directory(spark, tmp_path):
    assert convert_and_read(spark, tmp_path, {}) == ([], [])
