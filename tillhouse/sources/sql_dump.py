"""Export tables as a MySQL dump, with one CREATE TABLE per table and one INSERT per row.

The dump is a directory of UTF-8 files to be run in file name order. The schema file comes first; the INSERT
files are written by the executors and can also be run in parallel.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, concat_ws, lit, replace, when
from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tillhouse.operators.frames import quoted, row_index_in_partition, union_all
from tillhouse.schemas import Tables
from tillhouse.sources import files

SCHEMA_FILE = "00-schema.sql"
DUMP_HEADER = "-- Sales warehouse dump for MySQL\n-- Run the schema file first, then the other files.\nSET NAMES utf8mb4;\n"

MYSQL_TYPES = {
    "string": "LONGTEXT",
    "binary": "LONGBLOB",
    "boolean": "BOOLEAN",
    "tinyint": "TINYINT",
    "smallint": "SMALLINT",
    "int": "INT",
    "bigint": "BIGINT",
    "float": "FLOAT",
    "double": "DOUBLE",
    "date": "DATE",
    "timestamp": "DATETIME(6)",
    "timestamp_ntz": "DATETIME(6)",
}


def to_sql_literal(value: Column, data_type: DataType) -> Column:
    """Format a value as a MySQL literal. NaN and infinite values become NULL because MySQL cannot store them."""
    if isinstance(data_type, StringType):
        escaped = replace(replace(value, lit("\\"), lit("\\\\")), lit("'"), lit("\\'"))
        literal = _quote_string(escaped)
    elif isinstance(data_type, (DateType, TimestampType, TimestampNTZType)):
        literal = _quote_string(value.cast("string"))
    elif isinstance(data_type, BinaryType):
        literal = concat(lit("X"), _quote_string(F.hex(value)))
    elif isinstance(data_type, (DoubleType, FloatType)):
        literal = when(F.abs(value) < float("inf"), value.cast("string"))
    else:
        literal = value.cast("string")
    return coalesce(literal, lit("NULL"))


def build_create_statement(table_name: str, schema: StructType) -> str:
    """Build a CREATE TABLE statement without keys or constraints."""
    column_defs = ",\n".join(
        f"  {quoted(field.name)} {_to_mysql_type(field)}" for field in schema
    )
    return f"CREATE TABLE {quoted(table_name)} (\n{column_defs}\n) ENGINE=InnoDB;"


def build_insert_statements(tables: Tables) -> DataFrame:
    """Return the ``table_name`` and an INSERT ``statement`` for each row of each table."""
    return union_all(_build_table_inserts(name, df) for name, df in tables.items())


def write_sql_dump(spark: SparkSession, tables: Tables, folder: str) -> None:
    """Write the dump to ``folder``, overwriting any previous dump. Does not shuffle."""
    if not tables:
        raise ValueError("there are no tables to dump")
    schema_ddl = "\n\n".join(
        build_create_statement(name, df.schema) for name, df in tables.items()
    )
    files.validate_overwrite_target(spark, folder, SCHEMA_FILE)
    # Each task writes one file, so prepend the dump header to the first statement in each partition.
    sql_text = concat(
        when(row_index_in_partition() == 0, DUMP_HEADER).otherwise(""), "statement"
    )
    build_insert_statements(tables).select(sql_text).write.mode("overwrite").option(
        "maxRecordsPerFile", 0
    ).text(folder)
    files.create_text_file(
        spark, f"{folder}/{SCHEMA_FILE}", f"{DUMP_HEADER}\n{schema_ddl}\n"
    )


def build_insert_prefix(table_name: str, columns: Iterable[str]) -> str:
    """Build the part of an INSERT statement that precedes the values."""
    return (
        f"INSERT INTO {quoted(table_name)} ({', '.join(map(quoted, columns))}) VALUES ("
    )


def _build_table_inserts(table_name: str, df: DataFrame) -> DataFrame:
    values = (
        to_sql_literal(col(quoted(field.name)), field.dataType) for field in df.schema
    )
    statement = concat(
        lit(build_insert_prefix(table_name, df.columns)),
        concat_ws(", ", *values),
        lit(");"),
    )
    return df.select(lit(table_name).alias("table_name"), statement.alias("statement"))


def _to_mysql_type(field: StructField) -> str:
    type_name = field.dataType.simpleString()
    if isinstance(field.dataType, DecimalType):
        return type_name.upper()
    if type_name not in MYSQL_TYPES:
        raise TypeError(
            f"column {field.name} has the type {type_name}, which MySQL lacks"
        )
    return MYSQL_TYPES[type_name]


def _quote_string(text: Column) -> Column:
    return concat(lit("'"), text, lit("'"))
