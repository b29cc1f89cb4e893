"""Read Latin-1 sales CSV files with one record per line.

Columns are mapped using each file's own header. Every line is either accepted or retained with a rejection reason.
Files are read in blocks, so a large file is split across multiple tasks.

Lines can also be stored in an archive table with ``file_name``, ``line_no`` and ``line_bytes`` columns, which
``restore_files`` writes back to files.
"""

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_max,
    array_position,
    array_sort,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_if,
    decode,
    first,
    get,
    isnotnull,
    isnull,
    lit,
    lower,
    map_filter,
    map_from_arrays,
    min_by,
    monotonically_increasing_id,
    raise_error,
    regexp_extract,
    replace,
    size,
    substring_index,
    to_json,
    transform,
    transform_values,
    url_decode,
    url_encode,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from tillhouse.errors import DataQualityError
from tillhouse.functions import csv_fields
from tillhouse.functions.calendar import parse_invoice_date
from tillhouse.functions.lines import first_matching_condition
from tillhouse.functions.text import lower_case, strip
from tillhouse.operators.frames import quoted, create_small_dataframe, union_all
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ordered import Ordered, running_sum, with_source_order
from tillhouse.rules import Rules
from tillhouse.schemas import LINE_FIELDS
from tillhouse.scratch import stage
from tillhouse.sources import files
from tillhouse.sources.csv_export import BYTE_ORDER_MARK

# CSV header for each field, trimmed and lowercased. A sales file must have exactly these columns, in any order.
HEADERS = {
    "invoice_id": "invoice",
    "stock_code": "stockcode",
    "description": "description",
    "quantity": "quantity",
    "invoice_date": "invoicedate",
    "unit_price": "price",
    "customer_id": "customer id",
    "country": "country",
}

ENCODING = "ISO-8859-1"

_VALIDATION_COLUMNS = ("header_ok", "reason", "line_text")


def read_sales_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read valid, typed lines from a sales file or directory. ``src_order`` follows file name and line number."""
    return get_accepted_lines(validate_files(spark, path)).select(
        "src_order", *LINE_FIELDS
    )


def read_multi_line_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read sales files like ``read_sales_csv``, but allow extra columns and line breaks in quoted fields.

    Multiline files are not splittable, so each is read by a single task. All files must have the same header.
    Extra columns are kept as strings, and a malformed record or number raises an error.
    """
    options = {
        "header": True,
        "multiLine": True,
        "encoding": ENCODING,
        "escape": '"',
        "enforceSchema": False,
    }
    raw_df = spark.read.csv(path, mode="FAILFAST", recursiveFileLookup=True, **options)
    field_by_header = {header: name for name, header in HEADERS.items()}
    header_by_field = {
        field_by_header.get(header.strip().lower(), header): header
        for header in raw_df.columns
    }
    if missing_headers := [
        header for name, header in HEADERS.items() if name not in header_by_field
    ]:
        raise DataQualityError(f"{path} lacks the columns {', '.join(missing_headers)}")

    def cast_field(name: str) -> Column:
        raw_value = csv_fields.null_if_missing(col(quoted(header_by_field[name])))
        typed_value = raw_value.try_cast(LINE_FIELDS.get(name, "string"))
        cast_error = raise_error(concat(lit(f"bad {name}: "), raw_value))
        return when(raw_value.isNotNull(), coalesce(typed_value, cast_error)).alias(
            name
        )

    return with_source_order(raw_df.select(*map(cast_field, header_by_field)))


def validate_files(
    spark: SparkSession, path: str, extra_columns: bool = False
) -> DataFrame:
    """Read, validate and number all lines in the files under ``path``.

    Spark skips files whose names start with an underscore. Each is reported as one failed line with
    the reason ``hidden_name``.
    """
    validated_df = validate_scanned_lines(
        scan_files(spark.read, path), paths=[path], extra_columns=extra_columns
    )
    hidden_paths = files.list_hidden_paths(spark, path)
    hidden_rows = [
        (entry.rpartition("/")[2], False, False, "hidden_name", entry)
        for entry in hidden_paths
    ]
    schema = "file_name string, is_header boolean, header_ok boolean, reason string, line_text string"
    return (
        union_all([validated_df, create_small_dataframe(spark, hidden_rows, schema)])
        if hidden_rows
        else validated_df
    )


def scan_files(
    reader: DataFrameReader | DataStreamReader, path: str | list[str]
) -> DataFrame:
    """Read the lines of all files under ``path`` as raw bytes, with their file path and block offset."""
    return reader.text(path, recursiveFileLookup=True).select(
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_block_start").alias("block"),
        col("value").cast("binary").alias("line_bytes"),
    )


def validate_scanned_lines(
    raw_df: DataFrame,
    max_broadcast_files: int = 200_000,
    paths: list[str] | None = None,
    extra_columns: bool = False,
) -> DataFrame:
    """Parse, validate and number lines that come directly from a file scan.

    Returns one row per line, with ``file_name``, ``line_no``, ``is_header`` and the file's ``header_ok``.
    Accepted lines have the eight typed fields and a consecutive ``src_order`` starting at 1. Rejected lines have
    their ``line_text`` and the first failed check as ``reason``.

    If ``extra_columns`` is set, headers may include additional columns, whose non-missing values are stored by
    name in the JSON string ``extras``. If the scanned ``paths`` are not provided, as in a streaming micro-batch,
    they are collected from ``raw_df``.

    Lines are numbered sequentially within each block as they are read, so only the blocks need sorting. Lines
    are shuffled only if there are too many files to broadcast their headers.
    """
    numbered_df = raw_df.withColumn("serial", monotonically_increasing_id())
    if paths is None:
        paths = [
            files.escape_glob(unquote(row.path))
            for row in raw_df.select("path").distinct().collect()
        ]
    layouts = _parse_header_layouts(_get_file_headers(raw_df, paths), extra_columns)
    if layouts.count() <= max_broadcast_files:
        parsed_df = _parse_lines(numbered_df, broadcast(layouts), "path")
    else:
        parsed_df = (
            _parse_lines(numbered_df, layouts, "path")
            .repartition("path", "block")
            .sortWithinPartitions("serial")
        )
    # This second ID only increments on rows where it is evaluated, so it skips rejected lines.
    lines_df = stage(
        parsed_df.withColumn(
            "accepted_serial", when(isnull("reason"), monotonically_increasing_id())
        )
    )
    line_no = col("serial") + col("to_line_no")
    return lookup_join(
        lines_df, stage(_compute_block_offsets(lines_df)), ["path", "block"]
    ).select(
        (col("accepted_serial") + col("to_src_order")).alias("src_order"),
        "file_name",
        line_no.alias("line_no"),
        (line_no == 1).alias("is_header"),
        *_VALIDATION_COLUMNS,
        *LINE_FIELDS,
        *["extras"] * extra_columns,
    )


def validate_archived_lines(archive_df: DataFrame) -> DataFrame:
    """Validate archived lines like ``validate_scanned_lines``, but keep stored line numbers and omit ``src_order``."""
    headers_df = _get_first_lines(archive_df, "file_name", "line_no").withColumnRenamed(
        "line_no", "header_no"
    )
    parsed_df = _parse_lines(archive_df, _parse_header_layouts(headers_df), "file_name")
    return parsed_df.withColumn("is_header", col("line_no") == col("header_no")).drop(
        "header_no"
    )


def get_accepted_lines(validated_df: DataFrame) -> DataFrame:
    """Return the source position and typed fields of the data lines that passed validation."""
    return validated_df.filter(isnull("reason")).drop("is_header", *_VALIDATION_COLUMNS)


def failed_lines(validated_df: DataFrame) -> DataFrame:
    """Return the source position, rejection reason and text of the data lines that failed validation."""
    return validated_df.filter(_is_invalid_line()).select(
        "file_name", "line_no", "reason", "line_text"
    )


def build_file_report(validated_df: DataFrame) -> DataFrame:
    """Return one row per file with its header status and counts of loaded and failed data lines."""
    return validated_df.groupBy("file_name", "header_ok").agg(
        count_if(isnull("reason")).alias("loaded_lines"),
        count_if(_is_invalid_line()).alias("failed_lines"),
    )


def parse_timestamps_per_file(
    lines_df: DataFrame, timestamp_formats: Sequence[str]
) -> DataFrame:
    """Add ``invoice_time`` using the format that parses the most lines in each file. Ties go to the first format."""
    timestamps = [
        parse_invoice_date(rules=Rules(timestamp_format=pattern))
        for pattern in timestamp_formats
    ]
    counts = array(*map(count, timestamps))
    formats_df = lines_df.groupBy("file_name").agg(
        array_position(counts, array_max(counts)).alias("format_no")
    )
    invoice_time = coalesce(
        *(when(col("format_no") == i, ts) for i, ts in enumerate(timestamps, start=1))
    )
    return (
        lookup_join(lines_df, stage(formats_df), ["file_name"])
        .withColumn("invoice_time", invoice_time)
        .drop("format_no")
    )


def restore_files(
    archive_df: DataFrame, output_dir: str, partition_cols: Sequence[str] = ()
) -> None:
    """Write archived lines back to files, byte for byte, appending to ``output_dir``.

    Each file becomes a ``file_name=...`` partition of numbered part files, so a large file can be written in
    parallel. The readers in this module treat each such partition as one file. ``partition_cols`` lists
    additional columns to partition the output by.
    """
    (
        archive_df.select(
            url_encode("file_name").alias("file_name"),
            "line_no",
            "line_bytes",
            *partition_cols,
        )
        .repartitionByRange(*partition_cols, "file_name", "line_no")
        .sortWithinPartitions(*partition_cols, "file_name", "line_no")
        .select(*partition_cols, "file_name", col("line_bytes").cast("string"))
        .write.mode("append")
        .partitionBy(*partition_cols, "file_name")
        .option("maxRecordsPerFile", 0)
        .text(output_dir)
    )


def _is_invalid_line() -> Column:
    return isnotnull("reason") & ~col("is_header")


def _parse_lines(lines_df: DataFrame, layouts: DataFrame, file_col: str) -> DataFrame:
    """Replace ``line_bytes`` with typed fields and validation results. Headers fail like any other non-numeric line."""
    split_df = lines_df.withColumn(
        "line_text", decode("line_bytes", ENCODING)
    ).withColumn("fields", csv_fields.split_fields(col("line_text")))
    mapped_df = lookup_join(
        split_df.drop("line_bytes"), layouts, [file_col]
    ).withColumns({name: get("fields", name) for name in HEADERS})
    normalized_df = mapped_df.withColumns(
        {name: csv_fields.null_if_missing(col(name)) for name in HEADERS}
    )
    typed_df = normalized_df.withColumnsRenamed(
        {"quantity": "quantity_text", "unit_price": "price_text"}
    ).withColumns(
        {
            "quantity": csv_fields.parse_integer(col("quantity_text")),
            "unit_price": csv_fields.parse_decimal(col("price_text")),
        }
    )
    rejection_conditions = {
        "bad_header": ~col("header_ok"),
        "empty_line": col("line_text") == "",
        "open_quote": isnull("fields"),
        "field_count": size("fields") != col("width"),
        "bad_quantity": isnotnull("quantity_text") & isnull("quantity"),
        "bad_price": isnotnull("price_text") & isnull("unit_price"),
    }
    if "extra_places" in layouts.columns:
        extras = transform_values(
            "extra_places",
            lambda _, index: csv_fields.null_if_missing(get("fields", index)),
        )
        typed_df = typed_df.withColumn(
            "extras", to_json(map_filter(extras, lambda _, value: value.isNotNull()))
        )
    return (
        typed_df.withColumn("reason", first_matching_condition(rejection_conditions))
        .withColumn("line_text", when(isnotnull("reason"), col("line_text")))
        .drop("fields", "quantity_text", "price_text", "width", "extra_places")
    )


def _parse_header_layouts(
    headers_df: DataFrame, extra_columns: bool = False
) -> DataFrame:
    """Replace ``header`` with ``header_ok``, the column count ``width``, and one column per field holding its index."""

    def get_column_index(header: Column | str) -> Column:
        return array_position("names", header).cast("int") - 1

    header_names = transform(
        csv_fields.split_fields(col("header")), lambda name: lower_case(strip(name))
    )
    expected_names = lit(list(HEADERS.values()))
    extra_names = (
        array_sort(array_except("names", expected_names)) if extra_columns else array()
    )
    layout_columns = {
        "header_ok": coalesce(
            array_sort("names") == array_sort(concat(expected_names, extra_names)),
            lit(False),
        ),
        "width": size("names"),
        **{name: get_column_index(header) for name, header in HEADERS.items()},
    }
    if extra_columns:
        layout_columns["extra_places"] = map_from_arrays(
            extra_names, transform(extra_names, get_column_index)
        )
    return stage(
        headers_df.withColumn("names", header_names)
        .withColumns(layout_columns)
        .drop("header", "names")
    )


def _get_first_lines(lines_df: DataFrame, file_col: str, order_col: str) -> DataFrame:
    """Return each file's minimum ``order_col`` and that line's text as ``header`` (null if it cannot be a header).

    ``min_by`` on a string requires a sort, so lines that cannot be headers are first aggregated into one row
    per file, without being decoded.
    """
    is_header_candidate = lower(col("line_bytes").cast("string")).contains(
        HEADERS["stock_code"]
    )
    header = when(is_header_candidate, decode("line_bytes", ENCODING)).alias("header")
    candidates_df = lines_df.groupBy(file_col, header).agg(
        F.min(order_col).alias(order_col)
    )
    return candidates_df.groupBy(file_col).agg(
        min_by("header", order_col).alias("header"), F.min(order_col).alias(order_col)
    )


def _get_file_headers(raw_df: DataFrame, paths: list[str]) -> DataFrame:
    """Return the ``header`` for each ``path``. All parts of a restored file use the first part's header."""
    first_blocks_df = raw_df.filter(col("block") == 0).withColumn(
        "serial", monotonically_increasing_id()
    )
    normalized_path = replace("path", lit(":///"), lit(":/"))
    bom_files_df = _find_files_with_bom(raw_df.sparkSession, paths).select(
        normalized_path.alias("marked_path")
    )
    first_lines_df = _get_first_lines(first_blocks_df, "path", "serial").join(
        bom_files_df, normalized_path == col("marked_path"), "left"
    )
    parts_df = first_lines_df.withColumns(_parse_file_path(col("path")))
    header = first(when(isnull("marked_path"), col("header"))).over(
        Window.partitionBy("file").orderBy("part")
    )
    return parts_df.select("path", header.alias("header"))


def _find_files_with_bom(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Return the ``path`` of each file that starts with a UTF-8 byte order mark (BOM) and is therefore not Latin-1.

    Hadoop's line reader silently strips the BOM. With the BOM as the line separator, only these files have an
    empty first line. Long lines in other files are skipped without being buffered.
    """
    reader = spark.read.options(
        lineSep=BYTE_ORDER_MARK,
        **{"mapreduce.input.linerecordreader.line.maxlength": 4},
    )
    return (
        scan_files(reader, paths)
        .filter("block = 0 AND length(line_bytes) = 0")
        .select("path")
        .distinct()
    )


def _compute_block_offsets(lines_df: DataFrame) -> DataFrame:
    """Compute the per-block offsets that convert serial numbers to ``line_no`` and ``src_order``."""
    accepted_serial = col("accepted_serial")
    has_gaps = F.max(accepted_serial) - F.min(accepted_serial) >= count(accepted_serial)
    last_accepted = when(
        has_gaps, raise_error("a block's lines were not read in turn")
    ).otherwise(F.max(accepted_serial))
    blocks_df = lines_df.groupBy("path", "block").agg(
        count("serial").alias("lines"),
        F.max("serial").alias("last_serial"),
        count(accepted_serial).alias("accepted"),
        last_accepted.alias("last_accepted"),
    )
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file").orderBy("part", "block")
    )
    cumulative_df = blocks_df.withColumns(_parse_file_path(col("path"))).withColumn(
        "lines_so_far", cumulative_lines
    )
    window = Ordered.of(cumulative_df, [], ["file_name", "file", "part", "block"])
    return window.with_columns(accepted_so_far=running_sum("accepted")).rows.select(
        "path",
        "block",
        "file_name",
        (col("lines_so_far") - col("last_serial")).alias("to_line_no"),
        (col("accepted_so_far") - col("last_accepted")).alias("to_src_order"),
    )


def _parse_file_path(path: Column) -> dict[str, Column]:
    part_pattern = r"\A(.*/file_name=([^/]*))/part-(\d+)[^/]*\z"
    is_part = path.rlike(part_pattern)
    # A restored file's name is URL-encoded three times: by restore_files, as a partition value, and as a URI.
    restored_name = url_decode(
        url_decode(url_decode(regexp_extract(path, part_pattern, 2)))
    )
    base_name = url_decode(
        replace(substring_index(path, "/", -1), lit("+"), lit("%2B"))
    )
    return {
        "file": when(is_part, regexp_extract(path, part_pattern, 1)).otherwise(path),
        "file_name": when(is_part, restored_name).otherwise(base_name),
        "part": when(
            is_part, regexp_extract(path, part_pattern, 3).cast("int")
        ).otherwise(0),
    }
