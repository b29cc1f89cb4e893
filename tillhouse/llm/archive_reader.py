"""Read ZIP-packaged web archives (WACZ) without extracting them.

Each package's central directory and indexes are loaded into a DataFrame of byte ranges. Filtering that DataFrame
limits which ranges are read, and many tasks can read one large package in parallel::

    captures = read_index(packages).filter(F.col("url").contains("example.org"))
    records = read_records(captures)
"""

import posixpath
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    explode,
    floor,
    isnull,
    min_by,
    struct,
)

from tillhouse.errors import DataQualityError
from tillhouse.llm.http_body import decode_http_response
from tillhouse.llm.tasks import Columns, map_batches, resolve_file_system
from tillhouse.llm.warc import WarcRecord, index_entry, sha1_base32
from tillhouse.llm.zip_directory import (
    STORED,
    decompress_chunks,
    read_central_directory,
)
from tillhouse.operators.frames import spread
from tillhouse.operators.joins import lookup_join
from tillhouse.scratch import stage

# WARC header field that stores the record's page id.
PAGE_ID_FIELD = "WARC-Page-ID"

_INDEX_SUFFIXES = (".cdxj", ".cdx", ".cdxj.gz", ".cdx.gz")
_RECORD_SCHEMA = (
    "record_id string, record_type string, url string, date string, page_id long, refers_to_record string, "
    "payload_digest string, payload binary"
)
_ENTRIES_PER_BATCH = 10_000
_READ_BYTES = 2 << 20
_BATCH_BYTES = 4 << 20
_MAX_GAP_BYTES = 64 << 10


def list_packages(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the ``path`` of every ``.wacz`` file in a folder, without reading file contents."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.wacz", recursiveFileLookup=True
    )
    return reader.load(folder).select("path")


def read_index(packages: DataFrame) -> DataFrame:
    """Return the package ``path``, ``url``, byte ``offset`` and ``length`` of each indexed record.

    Null paths are ignored and duplicate paths are read once. If a package is corrupt, has no index, or
    double-compresses its WARC files, the job fails with an error naming that package.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            with _open_file(path) as file:
                for entries in batched(_read_index_entries(file), _ENTRIES_PER_BATCH):
                    yield [path] * len(entries), *zip(*entries)

    paths = spread(packages.select("path").dropna(), "path").distinct()
    return map_batches(
        paths, read_partition, "path string, url string, offset long, length long"
    )


def read_records(captures: DataFrame) -> DataFrame:
    """Range-read the record for each index row, coalescing nearby ranges into a single read.

    Returns ``record_id``, ``record_type``, ``url``, ``date``, ``page_id``, ``refers_to_record``, ``payload_digest``
    and ``payload``; missing fields are null. The digest is computed from the payload, except for revisits, which
    have no payload and use their declared digest. Rows with a null path, offset or length are ignored. Rows are
    not deduplicated.
    """
    return _range_read(captures, _record_to_row, _RECORD_SCHEMA)


def read_responses(captures: DataFrame, max_body_bytes: int = 64 << 20) -> DataFrame:
    """Return the ``read_records`` columns plus each HTTP response's ``status``, ``content_type`` and decoded ``body``.

    The body is null for revisits. It is also null if ``decode_http_response`` can't decode it, in which case the
    raw payload is still available.
    """

    def response_to_row(record: WarcRecord) -> tuple:
        status, content_type, body = decode_http_response(record.block, max_body_bytes)
        return (
            *_record_to_row(record),
            status,
            content_type,
            None if record.get("WARC-Type") == "revisit" else body,
        )

    return _range_read(
        captures,
        response_to_row,
        f"{_RECORD_SCHEMA}, status int, content_type string, body binary",
    )


def resolve_revisits(
    records: DataFrame, copy_cols: Sequence[str] = ("payload",)
) -> DataFrame:
    """Fill each revisit's ``copy_cols`` from its original response, and add that response's page id as ``refers_to``.

    Many crawlers omit the referenced record id. Such revisits resolve to the response with the same payload digest
    and the smallest page id. The columns are null if the response isn't in ``records``.
    """
    records = stage(records)
    is_revisit, is_response = (
        col("record_type").eqNullSafe(record_type)
        for record_type in ("revisit", "response")
    )
    revisits = records.filter(is_revisit).withColumn(
        "_key", coalesce("refers_to_record", "payload_digest")
    )
    all_have_record_refs = revisits.filter(isnull("refers_to_record")).isEmpty()
    key_cols = (
        ["record_id"] if all_have_record_refs else ["record_id", "payload_digest"]
    )
    responses = records.filter(is_response).withColumn(
        "_key", explode(array_compact(array(*key_cols)))
    )
    original = min_by(
        struct("page_id", *copy_cols), struct(isnull("page_id"), "page_id")
    )
    joined = lookup_join(
        revisits, responses.groupBy("_key").agg(original.alias("_original")), ["_key"]
    )
    updates = {
        "refers_to": col("_original.page_id"),
        **{name: col("_original")[name] for name in copy_cols},
    }
    resolved = joined.withColumns(updates).drop("_key", "_original")
    return records.filter(~is_revisit).unionByName(resolved, allowMissingColumns=True)


def _range_read(
    captures: DataFrame, to_row: Callable[[WarcRecord], tuple], schema: str
) -> DataFrame:
    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        ranges = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        return _batch_by_bytes(map(to_row, _read_records_at(ranges)))

    valid_ranges = captures.select("path", "offset", "length").dropna()
    partitioned_ranges = spread(
        valid_ranges, "path", floor(col("offset") / _READ_BYTES)
    )
    return map_batches(
        partitioned_ranges.sortWithinPartitions("path", "offset"),
        read_partition,
        schema,
    )


def _read_records_at(ranges: Iterable[tuple[str, int, int]]) -> Iterator[WarcRecord]:
    """Yield the record at each ``(path, offset, length)`` range. Ranges must be sorted by path and offset."""
    for path, file_ranges in groupby(ranges, itemgetter(0)):
        with _open_file(path) as file:
            for spans in _coalesce_ranges(
                (offset, offset + length) for _, offset, length in file_ranges
            ):
                base_offset = spans[0][0]
                content = file.read_at(
                    max(end for _, end in spans) - base_offset, base_offset
                )
                yield from (
                    WarcRecord.parse(content[start - base_offset : end - base_offset])
                    for start, end in spans
                )


def _batch_by_bytes(rows: Iterable[tuple]) -> Iterator[Columns]:
    """Group rows into columnar batches by decompressed size, which can be 1,000 times the bytes read."""
    batch, batch_bytes = [], 0
    for row in rows:
        batch.append(row)
        batch_bytes += sum(len(value) for value in row if isinstance(value, bytes))
        if batch_bytes >= _BATCH_BYTES or len(batch) == _ENTRIES_PER_BATCH:
            yield list(zip(*batch))
            batch, batch_bytes = [], 0
    if batch:
        yield list(zip(*batch))


@contextmanager
def _open_file(path: str) -> Iterator[pa.NativeFile]:
    file_system, fs_path = resolve_file_system(path)
    with file_system.open_input_file(fs_path) as file:
        try:
            yield file
        except DataQualityError as error:
            raise DataQualityError(f"{path}: {error}") from error


def _read_index_entries(file: pa.NativeFile) -> Iterator[tuple[str, int, int]]:
    members = read_central_directory(file)
    indexes = [member for member in members if member.name.endswith(_INDEX_SUFFIXES)]
    if not indexes:
        raise DataQualityError("the package has no index")
    archives = (
        member
        for member in members
        if ".warc" in member.name and member.method == STORED
    )
    ranges = {
        posixpath.basename(member.name): (member.data_offset(file), member.stored_size)
        for member in archives
    }
    for index in indexes:
        content = index.content(file)
        lines = _split_lines(
            decompress_chunks(content, 16 + zlib.MAX_WBITS)
            if index.name.endswith(".gz")
            else content
        )
        for entry in filter(None, map(index_entry, lines)):
            name = posixpath.basename(entry.filename)
            if name not in ranges:
                raise DataQualityError(
                    f"{name} is missing from the package, or isn't stored as it is"
                )
            start, size = ranges[name]
            if not 0 <= entry.offset < entry.offset + entry.length <= size:
                raise DataQualityError(f"the index points outside {name}")
            yield entry.url, start + entry.offset, entry.length


def _split_lines(chunks: Iterable[bytes]) -> Iterator[bytes]:
    remainder = b""
    for chunk in chunks:
        *lines, remainder = (remainder + chunk).split(b"\n")
        yield from lines
    yield remainder


def _coalesce_ranges(
    spans: Iterable[tuple[int, int]],
) -> Iterator[list[tuple[int, int]]]:
    """Group sorted byte ranges that are close enough to fetch in a single read."""
    group = []
    for start, end in spans:
        if group and (
            start - group[-1][1] > _MAX_GAP_BYTES or end - group[0][0] > _READ_BYTES
        ):
            yield group
            group = []
        group.append((start, end))
    yield group


def _record_to_row(record: WarcRecord) -> tuple:
    record_type = record.get("WARC-Type")
    page_id = record.get(PAGE_ID_FIELD) or ""
    if record_type == "revisit":
        payload = None
        digest = (record.get("WARC-Payload-Digest") or "").removeprefix("sha1:") or None
    else:
        payload = record.payload
        digest = sha1_base32(payload)
    return (
        record.get("WARC-Record-ID"),
        record_type,
        record.get("WARC-Target-URI"),
        record.get("WARC-Date"),
        int(page_id) if page_id.removeprefix("-").isdecimal() else None,
        record.get("WARC-Refers-To"),
        digest,
        payload,
    )
