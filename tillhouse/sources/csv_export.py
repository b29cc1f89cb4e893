"""Export tables as CSV for dashboard and spreadsheet tools, with one directory per table."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, nullif
from pyspark.sql.types import StructType

from tillhouse.schemas import Tables
from tillhouse.session import map_concurrently
from tillhouse.sources import files

# Spreadsheet tools only detect UTF-8 if the file starts with a byte order mark (BOM).
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(spark: SparkSession, tables: Tables, csv_dir: str) -> None:
    """Overwrite each table's subdirectory with CSV files, each starting with a BOM and a header row."""

    def export_table(name: str) -> None:
        first_column, *other_columns = tables[name].columns
        bom_df = tables[name].toDF(BYTE_ORDER_MARK + first_column, *other_columns)
        bom_df.write.mode("overwrite").options(**_CSV_OPTIONS, emptyValue="").csv(
            f"{csv_dir}/{name}"
        )

    validate_overwrite_targets(spark, tables, csv_dir)
    map_concurrently(spark, export_table, tables)


def validate_overwrite_targets(
    spark: SparkSession, table_names: Iterable[str], csv_dir: str
) -> None:
    """Raise if any table's subdirectory contains anything other than a previous export."""
    for name in table_names:
        files.validate_overwrite_target(spark, f"{csv_dir}/{name}")


def read_csv(
    spark: SparkSession, csv_dir: str, name: str, schema: StructType | str
) -> DataFrame:
    """Read an exported table, failing on records that do not match the schema."""
    return (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS, multiLine=True, mode="FAILFAST")
        .csv(f"{csv_dir}/{name}")
    )


def normalize_for_csv(df: DataFrame) -> DataFrame:
    """Replace empty strings with null to match a CSV round trip, which writes both as an empty field."""
    return df.withColumns(
        {
            name: nullif(name, lit(""))
            for name, data_type in df.dtypes
            if data_type == "string"
        }
    )
