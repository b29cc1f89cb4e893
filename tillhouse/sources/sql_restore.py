"""Parse the MySQL script written by ``sql_dump`` into DataFrames, without a database server.

The INSERT files are read in parallel, block by block. String literals may contain newlines, so a line starts a
statement only if the preceding quotes in its file are balanced, which is tracked with a running count. The count is
computed per chunk of lines, so only chunks that overlap a multiline literal are shuffled.
"""

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    floor,
    get,
    inline,
    isnull,
    left,
    lit,
    nullif,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    struct,
    substr,
    unhex,
    when,
)

from tillhouse.errors import DataQualityError
from tillhouse.operators.frames import row_index_in_partition, union_all
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ordered import Ordered, running_sum
from tillhouse.scratch import short_lived_stages, stage
from tillhouse.sources import files
from tillhouse.sources.catalog import write_warehouse
from tillhouse.sources.sql_dump import MYSQL_TYPES, SCHEMA_FILE, build_insert_prefix

ColumnTypes = dict[str, str]

_IDENTIFIER_PATTERN = r"`((?:[^`]|``)+)`"
_COLUMN_PATTERN = re.compile(
    rf"\s*{_IDENTIFIER_PATTERN} ([A-Z]+(?:\([\d,]+\))?)(?:,|\s*)"
)
_CREATE_TABLE_PATTERN = re.compile(
    rf"CREATE TABLE {_IDENTIFIER_PATTERN} \(((?:{_COLUMN_PATTERN.pattern})+)\) ENGINE=InnoDB;"
)
_IGNORED_LINE_PATTERN = r"--[^\n]*|SET NAMES \w+;|[ \t\r]*"
_VALUE_PATTERN = r"X?'(?:[^'\\]++|\\(?s:.))*+'|[^\s,;'()]++"
_SPARK_TYPES = {mysql: spark for spark, mysql in MYSQL_TYPES.items()}
_LINES_PER_CHUNK = 256


def read_sql_dump(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """All tables of a dump by name. It is an error if any statement is cut off or doesn't fit its table."""
    if not files.exists(spark, f"{folder}/{SCHEMA_FILE}"):
        raise FileNotFoundError(
            f"{folder} has no {SCHEMA_FILE}, so it holds no complete dump"
        )
    schemas = _parse_table_schemas(files.read_text(spark, f"{folder}/{SCHEMA_FILE}"))
    inserts = _parse_inserts(_read_dump_lines(spark, folder, schemas), schemas)
    is_valid = coalesce(
        *(
            when(col("table_name") == name, _matches_schema(columns))
            for name, columns in schemas.items()
        )
    )
    if invalid_row := inserts.filter(~is_valid.eqNullSafe(True)).first():
        snippet = (
            invalid_row.opening
            or f"{', '.join(invalid_row['values'])[:200]} in {invalid_row.table_name}"
        )
        raise DataQualityError(
            f"{folder} has a statement that is cut off or doesn't fit its table: {snippet}"
        )

    def build_table(name: str) -> DataFrame:
        typed_columns = (
            _cast_value(position, data_type)
            for position, data_type in enumerate(schemas[name].values())
        )
        return (
            inserts.filter(col("table_name") == name)
            .select(*typed_columns)
            .toDF(*schemas[name])
        )

    return {name: build_table(name) for name in schemas}


def restore_dump(
    spark: SparkSession, folder: str, database: str
) -> dict[str, DataFrame]:
    """Read the entire dump, then overwrite the database's tables with its contents and return them."""
    with short_lived_stages(spark):
        return write_warehouse(spark, read_sql_dump(spark, folder), database)


def _parse_table_schemas(script: str) -> dict[str, ColumnTypes]:
    schemas = {}
    for name, columns, *_ in _CREATE_TABLE_PATTERN.findall(script):
        types = {
            column.replace("``", "`"): _to_spark_type(mysql_type)
            for column, mysql_type in _COLUMN_PATTERN.findall(columns)
        }
        schemas[name.replace("``", "`")] = types
    unparsed = [
        line
        for line in _CREATE_TABLE_PATTERN.sub("", script).split("\n")
        if not re.fullmatch(_IGNORED_LINE_PATTERN, line)
    ]
    if unparsed or not schemas:
        raise DataQualityError(
            f"{SCHEMA_FILE} is cut off, or holds more than tables: {' '.join(unparsed)[:200]}"
        )
    return schemas


def _to_spark_type(mysql_type: str) -> str:
    if mysql_type not in _SPARK_TYPES and not mysql_type.startswith("DECIMAL"):
        raise DataQualityError(f"{SCHEMA_FILE} has the unknown type {mysql_type}")
    return _SPARK_TYPES.get(mysql_type, mysql_type)


def _read_dump_lines(
    spark: SparkSession, folder: str, schemas: dict[str, ColumnTypes]
) -> DataFrame:
    """Read every line outside the schema file with its position, and parse it as a standalone statement."""
    line = col("value")
    scan = spark.read.text(folder, lineSep="\n").filter(
        col("_metadata.file_name") != SCHEMA_FILE
    )
    quote_count = regexp_count(regexp_replace(line, r"\\(?s:.)", ""), lit("'"))
    # Ignore quotes on a comment-like line unless it ends a statement, in which case it continues a multiline literal.
    is_unbalanced = (quote_count % 2 == 1) & (
        ~line.startswith("--") | line.rlike(r"\);\r?\z")
    )
    lines = scan.select(
        "_metadata.file_path",
        "_metadata.file_block_start",
        row_index_in_partition(),
        line,
        is_unbalanced,
    )
    chunked_lines = lines.toDF(
        "path", "block", "serial", "statement", "is_unbalanced"
    ).withColumns(
        {
            "stretch": floor(col("serial") / _LINES_PER_CHUNK),
            "serial": col("serial") % _LINES_PER_CHUNK,
        }
    )
    # Store the raw statement only if it can't be rebuilt from the parsed values.
    raw_statement = nullif(col("statement"), _rebuild_insert_statement(schemas))
    return stage(
        _split_statements(chunked_lines, schemas).withColumn("statement", raw_statement)
    )


def _parse_inserts(lines: DataFrame, schemas: dict[str, ColumnTypes]) -> DataFrame:
    """Return each statement's ``table_name`` and raw ``values``, or an ``opening`` snippet if it isn't a complete INSERT."""
    chunk_keys = ["path", "block", "stretch"]
    sort_keys = ["block", "stretch", "serial"]
    statement = col("statement")
    chunk_counts = stage(
        lines.groupBy(*chunk_keys).agg(count_if("is_unbalanced").alias("own"))
    )
    running_totals = (
        Ordered.of(chunk_counts, chunk_keys[:1], chunk_keys[1:])
        .with_columns(total=running_sum("own"))
        .rows
    )
    multiline_chunks = stage(
        running_totals.filter("own > 0 OR total % 2 = 1").selectExpr(
            *chunk_keys, "total - own AS before"
        )
    )
    count_in_chunk = count_if("is_unbalanced").over(
        Window.partitionBy(*chunk_keys).orderBy("serial")
    )
    candidates = lookup_join(
        lookup_join(lines, multiline_chunks.select(*chunk_keys), chunk_keys, "semi"),
        multiline_chunks,
        chunk_keys,
    )
    candidates = stage(candidates.withColumn("so_far", col("before") + count_in_chunk))

    # In a multiline statement, the first and last lines have unbalanced quotes, and no others do.
    is_fragment = col("is_unbalanced") | (col("so_far") % 2 == 1)
    fragment = struct(
        *sort_keys,
        coalesce(statement, _rebuild_insert_statement(schemas)).alias("text"),
    )
    reassembled = array_join(sort_array(collect_list(fragment))["text"], "\n").alias(
        "statement"
    )
    multiline = (
        candidates.filter(is_fragment)
        .groupBy("path", ceil(col("so_far") / 2))
        .agg(reassembled)
        .select(statement)
    )
    standalone = union_all(
        [
            lookup_join(lines, multiline_chunks, chunk_keys, "anti"),
            candidates.filter(~is_fragment),
        ]
    )
    single_line = standalone.filter(
        statement.isNull() | ~statement.rlike(rf"\A(?:{_IGNORED_LINE_PATTERN})\z")
    )
    snippet = when(isnull("values"), left(statement, lit(200))).alias("opening")
    return union_all(
        [stage(_split_statements(multiline, schemas)), single_line]
    ).select("table_name", "values", snippet)


def _split_statements(
    statements: DataFrame, schemas: dict[str, ColumnTypes]
) -> DataFrame:
    """Add each statement's ``table_name``, and its raw ``values`` if it is a complete INSERT."""
    statement = col("statement")
    remainder = col("rest")
    prefixes = {
        name: build_insert_prefix(name, columns) for name, columns in schemas.items()
    }
    prefix_matches = (
        when(
            statement.startswith(prefix),
            struct(lit(name), substr(statement, lit(len(prefix) + 1))),
        )
        for name, prefix in prefixes.items()
    )
    parsed = statements.select(
        "*", inline(array(coalesce(*prefix_matches))).alias("table_name", "rest")
    )
    is_complete = remainder.rlike(
        rf"\A(?:{_VALUE_PATTERN})(?:, (?:{_VALUE_PATTERN}))*+\);\r?\z"
    )
    return parsed.withColumn(
        "values",
        when(is_complete, regexp_extract_all(remainder, lit(_VALUE_PATTERN), 0)),
    ).drop("rest")


def _rebuild_insert_statement(schemas: dict[str, ColumnTypes]) -> Column:
    """Rebuild the INSERT statement from a row's ``values``, or return null if it has none."""
    prefixes = (
        when(col("table_name") == name, build_insert_prefix(name, columns))
        for name, columns in schemas.items()
    )
    return concat(coalesce(*prefixes), array_join("values", ", "), lit(");"))


def _cast_value(position: int, data_type: str) -> Column:
    """Cast the value at ``position`` to ``data_type``. Return null for SQL NULL or a type mismatch."""
    value = get("values", position)
    unquoted = regexp_replace(value, r"\AX?'|'\z|\\((?s:.))", "$1")
    if data_type == "binary":
        return when(value.startswith("X'"), unhex(unquoted))
    is_quoted = data_type in ("string", "date", "timestamp_ntz")
    return when(
        value.startswith("'") == is_quoted,
        (unquoted if is_quoted else value).try_cast(data_type),
    )


def _matches_schema(columns: ColumnTypes) -> Column:
    is_valid = size("values") == len(columns)
    for position, data_type in enumerate(columns.values()):
        is_valid &= (get("values", position) == "NULL") | _cast_value(
            position, data_type
        ).isNotNull()
    return is_valid
