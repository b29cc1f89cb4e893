"""Write web pages as ZIP-packaged web archives (WACZ) with payload deduplication."""

import hashlib
import json
import uuid
import zipfile
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import cached_property
from itertools import chain, islice
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, sha2, struct, unhex

from tillhouse.llm.archive_reader import PAGE_ID_FIELD
from tillhouse.llm.tasks import (
    Columns,
    map_batches,
    resolve_file_system,
    slice_by_bytes,
    sanitize_text,
)
from tillhouse.llm.warc import (
    WarcRecord,
    format_cdxj_line,
    sha1_base32,
    encode_target_uri,
)
from tillhouse.operators.joins import lookup_join
from tillhouse.scratch import short_lived_stages, stage
from tillhouse.sources import files

_Page = dict[str, Any]

_WARC_NAME = "data.warc.gz"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_PACKAGE_SCHEMA = "path string, records long"


def write_packages(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    package_records: int = 100_000,
    gzip_level: int = 3,
) -> DataFrame:
    """Write a WARC record for each row of ``page_id``, ``url`` and ``html``, and return each package's ``path``.

    The payload is the UTF-8 encoded HTML, or empty if it is null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: rows with the smallest id (nulls last) are written as responses and the
    rest as revisits. A null URL becomes ``about:blank``. Other columns are ignored, and empty input writes no packages.

    The returned manifest is also committed to the folder as ``packages.parquet``, which must not already exist.
    Retried tasks write under new file names, so only the packages listed in the manifest are valid.
    """
    spark = pages.sparkSession
    folder = files.qualify_path(spark, folder)
    files.make_folder(spark, folder)
    payload = sanitize_text("html").cast("binary").alias("payload")
    sanitized = pages.select(
        col("page_id").cast("long"), sanitize_text("url").alias("url"), payload
    )
    hashed = sanitized.withColumn("content_id", unhex(sha2("payload", 256)))
    writer = _PackageWriter(
        folder, captured_at or datetime.now(UTC), package_records, gzip_level
    )
    with short_lived_stages(spark):
        with_originals = lookup_join(
            hashed, _find_revisits(hashed, min_revisit_bytes), ["page_id", "content_id"]
        )
        map_batches(with_originals, writer.write, _PACKAGE_SCHEMA).write.parquet(
            f"{folder}/packages.parquet"
        )
    return spark.read.schema(_PACKAGE_SCHEMA).parquet(f"{folder}/packages.parquet")


def _find_revisits(df: DataFrame, min_bytes: int) -> DataFrame:
    """Map each duplicate's ``page_id`` and ``content_id`` to its ``original``. Shuffles hashes, not payloads."""
    pages = stage(df.filter(octet_length("payload") >= min_bytes).drop("payload"))
    original = F.min(struct("page_id", "url")).alias("original")
    originals = pages.dropna(subset=["page_id"]).groupBy("content_id").agg(original)
    joined = lookup_join(pages.drop("url"), originals, ["content_id"], "inner")
    return stage(
        joined.filter(~col("page_id").eqNullSafe(col("original.page_id"))).distinct()
    )


@dataclass(frozen=True)
class _PackageWriter:
    folder: str
    captured_at: datetime
    package_records: int
    gzip_level: int

    def write(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """Stream a partition's pages into packages of at most ``package_records`` records each."""
        chunks = (
            batch[row_slice]
            for batch in batches
            for row_slice in slice_by_bytes(batch["payload"])
        )
        pages = chain.from_iterable(chunk.to_pylist() for chunk in chunks)
        for first_page in pages:
            path = f"{self.folder}/{uuid.uuid4().hex}.wacz"
            file_system, fs_path = resolve_file_system(path)
            with file_system.open_output_stream(
                f"{fs_path}.open", compression=None, buffer_size=1 << 20
            ) as stream:
                num_records = self._write_package(
                    stream, chain([first_page], islice(pages, self.package_records - 1))
                )
            file_system.move(f"{fs_path}.open", fs_path)
            yield [path], [num_records]

    @cached_property
    def _date(self) -> str:
        return f"{self.captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def _write_package(self, stream: pa.NativeFile, pages: Iterable[_Page]) -> int:
        index = []
        page_list = [{"format": "json-pages-1.0", "id": "pages"}]
        timestamp = "".join(filter(str.isdigit, self._date))

        def serialize_records() -> Iterator[bytes]:
            offset = 0
            for record in map(self._record, pages):
                compressed = record.compressed(self.gzip_level)
                uri = record.get("WARC-Target-URI")
                entry = {
                    "mime": (
                        "text/html"
                        if record.get("WARC-Type") == "response"
                        else "warc/revisit"
                    ),
                    "status": 200,
                    "digest": record.get("WARC-Payload-Digest"),
                    "filename": _WARC_NAME,
                    "offset": offset,
                    "length": len(compressed),
                }
                index.append(format_cdxj_line(uri, timestamp, entry))
                page_list.append({"url": uri, "ts": self._date})
                offset += len(compressed)
                yield compressed

        with zipfile.ZipFile(stream, "w") as package:
            resources = [
                _write_member(
                    package,
                    f"archive/{_WARC_NAME}",
                    serialize_records(),
                    zipfile.ZIP_STORED,
                ),
                _write_member(
                    package, "indexes/index.cdxj", map(str.encode, sorted(index))
                ),
                _write_member(
                    package,
                    "pages/pages.jsonl",
                    (f"{json.dumps(page)}\n".encode() for page in page_list),
                ),
            ]
            descriptor = {
                "profile": "data-package",
                "wacz_version": "1.1.1",
                "resources": resources,
            }
            _write_member(
                package, "datapackage.json", [json.dumps(descriptor).encode()]
            )
        return len(index)

    def _record(self, page: _Page) -> WarcRecord:
        payload = page["payload"]
        original = page["original"]
        headers = {
            "WARC-Type": "revisit" if original else "response",
            "WARC-Record-ID": _record_id(
                page["page_id"], page["url"], page["content_id"]
            ),
            "WARC-Date": self._date,
            "WARC-Target-URI": encode_target_uri(page["url"]),
            "WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}",
            "Content-Type": "application/http;msgtype=response",
        }
        if page["page_id"] is not None:
            headers[PAGE_ID_FIELD] = str(page["page_id"])
        if not original:
            return WarcRecord(headers, _HTTP_HEAD % len(payload) + payload)
        revisit_headers = {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(
                original["page_id"], original["url"], page["content_id"]
            ),
            "WARC-Refers-To-Target-URI": encode_target_uri(original["url"]),
            "WARC-Refers-To-Date": self._date,
        }
        return WarcRecord(headers | revisit_headers, _HTTP_HEAD % len(payload))


def _record_id(page_id: int | None, url: str, content_id: bytes) -> str:
    # The id is deterministic so that a revisit can reference a response written by another task.
    return (
        f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {content_id.hex()} {url}').urn}>"
    )


def _write_member(
    package: zipfile.ZipFile,
    path: str,
    chunks: Iterable[bytes],
    compression: int = zipfile.ZIP_DEFLATED,
) -> dict[str, Any]:
    """Stream a ZIP member into the package and return its resource entry for ``datapackage.json``."""
    member = zipfile.ZipInfo(path)
    digest = hashlib.sha256()
    member.compress_type = compression
    with package.open(member, "w", force_zip64=True) as stream:
        for chunk in chunks:
            stream.write(chunk)
            digest.update(chunk)
    name = path.rpartition("/")[2]
    return {
        "name": name,
        "path": path,
        "hash": f"sha256:{digest.hexdigest()}",
        "bytes": member.file_size,
    }
