import base64
import gzip
import hashlib
import random
import zlib
from datetime import UTC, datetime

import pytest
from pyspark.errors import PythonException

from halfspace.frames import create_small_dataframe
from halfspace.llm.warc import read_archives, resolve_revisits, write_archives
from tests.helpers import assert_same_rows

SCHEMA = "page_id bigint, url string, html string"


@pytest.mark.usefixtures("either_join")
def test_payloads_round_trip_with_deduplication(spark, tmp_path):
    # One synthetic payload and one URL embed WARC headers to check that they do not break parsing.
    embedded_record = (
        "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 0\r\n\r\n\x00"
    )
    hot = "é" * 500
    tied = "t" * 2000
    small = "s" * 999
    cases = [(i, hot, 59 if i < 59 else None) for i in range(60)] + [(None, hot, 59)]
    cases += [
        (70, tied, 71),
        (71, tied, None),
        (71, tied, None),
        (80, small, None),
        (81, small, None),
    ]
    cases += [
        (90, None, None),
        (91, "", None),
        (92, embedded_record, None),
        (93, "long " * 2_000_000, None),
    ]
    urls = {90: None, 91: "http://a/ b\r\nWARC-Type: revisit"}
    pages = create_small_dataframe(
        spark, [(i, urls.get(i, f"http://a/{i}"), html) for i, html, _ in cases], SCHEMA
    )
    write_archives(
        pages.selectExpr("*", "1 AS digest", "2 AS id"),
        f"{tmp_path}/out",
        file_bytes=4000,
    )

    records = read_archives(spark, f"{tmp_path}/out")
    index = resolve_revisits(records).collect()
    stored = {(row.file, row.position): row.payload for row in records.collect()}
    payloads = [
        (i, (html or "").encode(), original_id) for i, html, original_id in cases
    ]
    expected = [
        (
            i,
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            "revisit" if original_id else "response",
            original_id,
            payload,
        )
        for i, payload, original_id in payloads
    ]
    assert_same_rows(
        [(*row[:5], stored[row.payload_file, row.payload_position]) for row in index],
        expected,
    )
    assert list(stored.values()).count(hot.encode()) == 1
    sanitized_urls = {row.url for row in index if row.page_id in urls}
    assert sanitized_urls == {"about:blank", "http://a/%20b%0D%0AWARC-Type:%20revisit"}


def test_records_conform_to_warc_format(spark, tmp_path):
    rows = [(i, f"http://a/{i}", b"\xff\xfe") for i in (1, 2)]
    pages = create_small_dataframe(spark, rows, "page_id int, url string, html binary")
    date = datetime(2025, 3, 1, tzinfo=UTC)
    write_archives(
        pages, f"{tmp_path}/out", min_revisit_bytes=1, date=date, compression="none"
    )
    content = b"".join(file.read_bytes() for file in (tmp_path / "out").glob("part-*"))
    assert (
        content.count(b"WARC/1.1\r\nWARC-Type: ")
        == content.count(b"\r\nWARC-Date: 2025-03-01T00:00:00Z\r\n")
        == 2
    )
    assert (
        b"Content-Length: 40\r\n\r\nHTTP/1.1 200 OK\r\nContent-Length: 2\r\n\r\n\xff\xfe\r\n\r\n"
        in content
    )
    headers = {
        row.headers["warc-type"]: row.headers
        for row in read_archives(spark, f"{tmp_path}/out").collect()
    }
    assert headers["revisit"]["warc-refers-to"] == headers["response"]["warc-record-id"]
    assert headers["revisit"]["warc-refers-to-target-uri"] == "http://a/2"


def test_writes_one_gzip_member_per_record_and_rolls_files_by_size(spark, tmp_path):
    rows = [(i, "http://a/", random.Random(i).randbytes(1000).hex()) for i in range(30)]
    pages = create_small_dataframe(
        spark, [*rows, (30, "http://a/", "x" * (17 << 20))], SCHEMA
    ).coalesce(1)
    write_archives(pages, f"{tmp_path}/out", file_bytes=5000)
    records = []
    for file in (tmp_path / "out").glob("part-*"):
        remaining = file.read_bytes()
        while remaining:
            offset = file.stat().st_size - len(remaining)
            decompressor = zlib.decompressobj(wbits=31)
            if record := decompressor.decompress(remaining):
                assert offset < 5000
                records.append(record)
            assert decompressor.eof
            remaining = decompressor.unused_data
    assert len(records) == read_archives(spark, f"{tmp_path}/out").count() == 31
    assert all(
        record.startswith(b"WARC/1.1\r\n") and record.endswith(b"\r\n\r\n")
        for record in records
    )


def test_reads_external_archives_with_orphan_revisits_and_rejects_truncated_files(
    spark, tmp_path
):
    info = b"WARC/1.0\r\nwarc-type: warcinfo\r\nNote: one\r\n two\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
    orphan = b"WARC/1.0\r\nWARC-Type: revisit\r\nWARC-Payload-Digest: sha1:ab\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
    (tmp_path / "a.warc.gz").write_bytes(gzip.compress(info) + gzip.compress(orphan))
    records = read_archives(spark, str(tmp_path))
    assert records.filter("position = 0").select(
        "headers.note", "payload"
    ).collect() == [("one two", b"hi")]
    assert [row[:5] for row in resolve_revisits(records).collect()] == [
        (None, None, "ab", "revisit", None)
    ]
    # This file is intentionally truncated.
    (tmp_path / "cut.warc").write_bytes(info[:-5])
    with pytest.raises(PythonException, match="cut.warc is not a whole WARC file"):
        read_archives(spark, str(tmp_path)).collect()


@pytest.mark.usefixtures("either_join")
def test_external_revisits_resolve_by_digest_with_record_id_fallback(spark, tmp_path):
    def make_record(record_type: str, page_id: int, field: str, body: str = "") -> str:
        header = f"WARC/1.0\r\nWARC-Type: {record_type}\r\nWARC-Page-ID: {page_id}\r\n{field}\r\nContent-Length: {len(body)}"
        return f"{header}\r\n\r\n{body}\r\n\r\n"

    # This payload's digest has a leading zero.
    sha1 = hashlib.sha1(b"9")
    revisit_headers = [
        f"WARC-Payload-Digest: sha1:{base64.b32encode(sha1.digest()).decode()}",
        f"WARC-Payload-Digest: SHA-1:{sha1.hexdigest().upper()}\r\nWARC-Refers-To: <lost>",
        "WARC-Payload-Digest: md5:ff\r\nWARC-Refers-To: <1>",
        "Note: points nowhere",
        "WARC-Refers-To:",
    ]
    records = [
        make_record("response", i, f"WARC-Record-ID: <{i}>", "9") for i in (1, 2)
    ]
    records += [
        make_record("revisit", i, field)
        for i, field in enumerate(revisit_headers, start=3)
    ] * 3
    (tmp_path / "a.warc").write_bytes("".join(records).encode())

    index = resolve_revisits(read_archives(spark, str(tmp_path))).filter(
        "record_type = 'revisit'"
    )
    resolved = [
        (i, 1, sha1.hexdigest(), "revisit", original_id)
        for i, original_id in ((3, 2), (4, 2), (5, 1))
    ]
    unresolved = [(i, None, None, "revisit", None) for i in (6, 7)]
    assert_same_rows([row[:5] for row in index.collect()], (resolved + unresolved) * 3)


def test_empty_input_produces_no_records(spark, tmp_path):
    write_archives(create_small_dataframe(spark, [], SCHEMA), f"{tmp_path}/out")
    assert resolve_revisits(read_archives(spark, f"{tmp_path}/out")).collect() == []
