"""Test WACZ package writing and reading against Python's zipfile and gzip modules."""

import base64
import gzip
import hashlib
import io
import json
import zipfile
import zlib

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from tests.llm.corpora import shared_dir, read_shared_rows
from tests.support import assert_same_rows, rows
from tillhouse.errors import DataQualityError
from tillhouse.llm import jobs
from tillhouse.llm.archive_reader import (
    list_packages,
    read_index,
    read_records,
    read_responses,
    resolve_revisits,
)
from tillhouse.llm.archive_writer import write_packages
from tillhouse.llm.http_body import decode_http_response
from tillhouse.llm.warc import WarcRecord
from tillhouse.llm.zip_directory import decompress_chunks, read_central_directory
from tillhouse.operators.frames import create_small_dataframe

# Synthetic pages, including a body that resembles a WARC record and a URL that attempts header injection.
PAGES = [
    (4, "http://example.org/a", "<p>é漢</p>"),
    (2, "http://example.org/ü b\r\nWARC-Type: revisit", "<p>é漢</p>"),
    (2, "http://example.org/again", "<p>é漢</p>"),
    (None, None, "<p>é漢</p>"),
    (None, "", "alone"),
    (-1, "http://example.org/empty", ""),
    (5, "http://example.org/null", None),
    (5, "http://example.org/null", None),
    (
        5,
        "http://example.org/nested",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\nPK\x05\x06",
    ),
    (6, "http://example.org/long", "".join(map(str, range(1_000_000)))),
]
HTML = b"<p>Made up for the test.</p>\r\n" * 5


def pages(spark):
    df = create_small_dataframe(spark, PAGES, "page_id long, url string, html string")
    return df.selectExpr("*", "1 AS payload", "2 AS original").repartition(2)


def response(headers, body):
    return b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n%s\r\n\r\n%s" % (
        headers,
        body,
    )


def chunked(body):
    return b"3;note=x\r\n%s\r\n%X\r\n%s\r\n0\r\n\r\n" % (
        body[:3],
        len(body) - 3,
        body[3:],
    )


def expected_records(page_rows):
    for page_id, _, html in page_rows:
        payload = (html or "").encode()
        original_id = min(
            {key for key, _, body in page_rows if (body or "") == (html or "")}
            - {None},
            default=None,
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        yield page_id, payload, digest, *(
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )


def test_round_trip_job_reports_every_page(spark):
    records = expected_records(read_shared_rows("pages", "page_id", "url", "html"))
    expected = [(page_id, len(payload), *rest) for page_id, payload, *rest in records]
    assert_same_rows(jobs.web_archive_round_trip(spark, shared_dir()), expected)


def test_edge_case_pages_round_trip_through_stdlib_readable_packages(
    spark, many_partitions, tmp_path
):
    output_dir = tmp_path / "100% of it"
    packages_df = write_packages(pages(spark), str(output_dir), package_records=3)
    records_df = resolve_revisits(read_records(read_index(packages_df)))
    columns = ("page_id", "payload", "payload_digest", "record_type", "refers_to")
    assert_same_rows(records_df.select(*columns), expected_records(PAGES))
    assert_same_rows(list_packages(spark, str(output_dir)), packages_df.select("path"))

    for path in output_dir.glob("*.wacz"):
        with zipfile.ZipFile(path) as package:
            assert gzip.decompress(package.read("archive/data.warc.gz")).startswith(
                b"WARC/1.1\r\n"
            )
            for resource in json.loads(package.read("datapackage.json"))["resources"]:
                assert (
                    resource["hash"]
                    == f"sha256:{hashlib.sha256(package.read(resource['path'])).hexdigest()}"
                )


def test_small_payloads_skip_deduplication_and_index_filter_selects_records(
    spark, tmp_path
):
    index_df = read_index(
        write_packages(pages(spark), str(tmp_path), min_revisit_bytes=1)
    )
    filtered_df = read_records(index_df.filter("url LIKE '%/null' OR url LIKE '%/a'"))
    assert_same_rows(
        filtered_df.select("page_id", "record_type"),
        [(4, "revisit"), (5, "response"), (5, "response")],
    )


@pytest.mark.parametrize("zip64_from", [0, 60, 2**31])
def test_locates_members_in_zip_and_zip64_central_directories(monkeypatch, zip64_from):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", zip64_from)
    contents = {
        "é.txt": b"stored" * 20,
        "empty": b"",
        "b/deflated": b"abc" * 1000,
        "last": b"x",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.comment = (
            b"PK\x05\x06 is also in this comment, followed by enough bytes for a record"
        )
        for name, content in contents.items():
            archive.writestr(
                name,
                content,
                zipfile.ZIP_DEFLATED if "deflated" in name else zipfile.ZIP_STORED,
            )
    assert (b"PK\x06\x06" in buffer.getvalue()) == (zip64_from < 100)
    file = pa.BufferReader(buffer.getvalue())
    assert {
        member.name: b"".join(member.content(file))
        for member in read_central_directory(file)
    } == contents


def test_reads_third_party_package_with_multiple_archives_and_compressed_index(
    spark, tmp_path
):
    record = b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Target-URI:\r\n urn:x\r\ncontent-length: 2\r\n\r\nhi\r\n\r\n"
    archives = {"one.warc": record, "two.warc.gz": gzip.compress(record)}
    entries = (
        {"filename": name, "offset": "4", "length": str(len(data))}
        for name, data in archives.items()
    )
    lines = ["!meta 0 {}\n", *(f"x)/ 2020 {json.dumps(entry)}\n" for entry in entries)]
    with zipfile.ZipFile(tmp_path / "foreign.wacz", "w") as package:
        package.writestr(
            "indexes/index.cdx.gz",
            b"".join(gzip.compress(line.encode()) for line in lines),
        )
        for name, data in archives.items():
            package.writestr(f"archive/{name}", b"skip" + data + b"never read")
    records_df = read_records(read_index(list_packages(spark, str(tmp_path))))
    assert (
        rows(records_df.select("record_type", "url", "page_id", "payload"))
        == [("resource", "urn:x", None, b"hi")] * 2
    )


def test_corrupt_warc_or_zip_raises_data_quality_error():
    compressed = WarcRecord({"WARC-Type": "resource"}, b"content").compressed(1)
    for corrupt_record in (
        compressed[:-9],
        gzip.decompress(compressed)[:-9],
        b"elsewhere",
    ):
        with pytest.raises(DataQualityError):
            WarcRecord.parse(corrupt_record)
    with pytest.raises(DataQualityError, match="no ZIP directory"):
        read_central_directory(pa.BufferReader(b"PK\x03\x04 cut off"))


@pytest.mark.parametrize(
    "complaint", ["cut off", "checksum", "locates no record", "points outside"]
)
def test_corrupt_index_error_includes_package_name(spark, tmp_path, complaint):
    # Simulate index corruption that would drop or duplicate records if it went undetected.
    line = b'x)/ 2020 {"filename": "a.warc", "offset": %d, "length": 1}\n'
    name, index = {
        "cut off": (
            "index.cdx.gz",
            gzip.compress(line % 0) + gzip.compress(line % 1)[:12],
        ),
        "checksum": ("index.cdxj", line % 0 + line % 1),
        "locates no record": ("index.cdxj", line % 0 + b"x)/ 2020 {}\n"),
        "points outside": ("index.cdxj", line % 2),
    }[complaint]
    path = tmp_path / "damaged.wacz"
    with zipfile.ZipFile(path, "w") as package:
        package.writestr(name, index)
        package.writestr("archive/a.warc", b"ab")
    path.write_bytes(path.read_bytes().replace(line % 1, line % 0))
    with pytest.raises(PythonException, match=f"damaged.wacz: .*{complaint}"):
        read_index(list_packages(spark, str(tmp_path))).collect()


@pytest.mark.parametrize("size", [0, 2**20, 2**20 + 100, 5 * 2**20])
def test_highly_compressible_content_decompresses_in_bounded_chunks(size):
    chunk_sizes = list(
        map(
            len,
            decompress_chunks(
                [zlib.compress(bytes(size), wbits=-zlib.MAX_WBITS)], -zlib.MAX_WBITS
            ),
        )
    )
    assert sum(chunk_sizes) == size and max(chunk_sizes) <= 2**20


def test_read_records_skips_index_rows_with_nulls_and_keeps_duplicates(spark, tmp_path):
    compressed = WarcRecord({"WARC-Type": "resource"}, b"hi").compressed(1)
    path = tmp_path / "one.warc.gz"
    path.write_bytes(compressed)
    valid_row = (str(path), 0, len(compressed))
    index = [
        valid_row,
        valid_row,
        (None, 0, 1),
        (str(path), None, 1),
        (str(path), 0, None),
    ]
    records_df = read_records(
        create_small_dataframe(spark, index, "path string, offset long, length long")
    )
    assert rows(records_df.select("payload")) == [(b"hi",)] * 2


def test_revisit_without_record_reference_is_resolved_by_digest(spark):
    schema = "page_id long, record_id string, record_type string, refers_to_record string, payload_digest string"
    records = [
        (None, "a", "response", None, "SAME", b"hi"),
        (1, "b", "response", None, "SAME", b"hi"),
        (2, "c", "response", None, "SAME", b"hi"),
        (3, None, "response", None, None, b"nameless"),
        (4, "d", "revisit", None, "SAME", None),
        (5, "e", "revisit", "c", "SAME", None),
        (6, "f", "revisit", None, "ELSEWHERE", None),
        (7, "g", "revisit", None, None, None),
    ]
    resolved_df = resolve_revisits(
        create_small_dataframe(spark, records, f"{schema}, payload binary")
    )
    revisits = [(4, 1, b"hi"), (5, 2, b"hi"), (6, None, None), (7, None, None)]
    responses = [(row[0], None, row[-1]) for row in records[:4]]
    assert_same_rows(
        resolved_df.select("page_id", "refers_to", "payload"), responses + revisits
    )


@pytest.mark.parametrize(
    ("fields", "sent", "body"),
    [
        (b"Server: plain", HTML, HTML),
        (b"Transfer-Encoding: chunked", chunked(HTML), HTML),
        (b"Transfer-Encoding: chunked", HTML, HTML),
        (
            b"transfer-encoding: Chunked\r\nContent-Encoding: gzip",
            chunked(gzip.compress(HTML)),
            HTML,
        ),
        (b"Content-Encoding: deflate, gzip", gzip.compress(zlib.compress(HTML)), HTML),
        (
            b"Content-Encoding: deflate",
            zlib.compress(HTML, wbits=-zlib.MAX_WBITS),
            HTML,
        ),
        (b"Content-Encoding: br", pa.compress(HTML, "brotli", asbytes=True), HTML),
        (b"Content-Encoding: zstd", pa.compress(HTML, "zstd", asbytes=True), HTML),
        (b"Content-Encoding: gzip", b"", b""),
        (b"Transfer-Encoding: chunked", chunked(HTML)[:-20], None),
        (b"Transfer-Encoding: chunked", b"F" * 40 + b"\r\nshort", None),
        (b"Content-Encoding: gzip", gzip.compress(HTML)[:-9], None),
        (b"Content-Encoding: zstd", HTML, None),
        (b"Content-Encoding: unheard-of", HTML, None),
        (b"Content-Encoding: gzip", gzip.compress(bytes(1001)), None),
    ],
    ids=lambda value: "",
)
def test_http_decoding_returns_decoded_body_or_none(fields, sent, body):
    assert decode_http_response(response(fields, sent), max_body_bytes=1000) == (
        200,
        "text/html",
        body,
    )


def test_responses_and_revisits_include_decoded_body(spark, tmp_path):
    base_headers = {"Content-Type": "application/http"}
    message = response(b"Content-Encoding: gzip", gzip.compress(HTML))
    records = [
        WarcRecord(
            {**base_headers, "WARC-Type": "response", "WARC-Record-ID": "<a>"}, message
        ),
        WarcRecord(
            {**base_headers, "WARC-Type": "revisit", "WARC-Refers-To": "<a>"},
            b"HTTP/1.1 304 Not Modified\r\n\r\n",
        ),
        WarcRecord({**base_headers, "WARC-Type": "request"}, b"GET / HTTP/1.1\r\n\r\n"),
    ]
    paths = [tmp_path / f"{number}.warc.gz" for number in range(len(records))]
    index = [
        (str(path), 0, path.write_bytes(record.compressed(1)))
        for path, record in zip(paths, records)
    ]
    actual_df = resolve_revisits(
        read_responses(
            create_small_dataframe(spark, index, "path string, offset int, length int")
        ),
        ["body"],
    )
    expected = [
        ("response", 200, HTML),
        ("revisit", 304, HTML),
        ("request", None, None),
    ]
    assert_same_rows(actual_df.select("record_type", "status", "body"), expected)
