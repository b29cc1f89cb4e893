"""Read and write the tables used by jobs.

A job's ``data_dir`` is one of:

* a folder in which table ``name`` is the Parquet file or folder ``name.parquet``;
* the folder of a published warehouse, which is read as of its latest release;
* ``catalog:`` followed by a database name, such as the database written by the load job.
"""

from collections.abc import Iterable, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col

from tillhouse.errors import DataQualityError
from tillhouse.schemas import TABLE_SCHEMAS, WAREHOUSE_SCHEMAS, to_ddl
from tillhouse.scratch import new_scratch_dir
from tillhouse.sources import files
from tillhouse.sources.journal import Journal

CATALOG_PREFIX = "catalog:"

# Either a Parquet path, or a dict whose "without" key lists the URIs of logically deleted files in those paths.
TablePart = str | dict[str, list[str]]


def get_table_path(folder: str, name: str) -> str:
    """Return a table's Parquet path within a plain folder."""
    return f"{folder}/{name}.parquet"


def resolve_table_paths(
    spark: SparkSession, data_dir: str, names: Iterable[str] = WAREHOUSE_SCHEMAS
) -> dict[str, list[TablePart]]:
    """Return the Parquet paths and file exclusions for each named table."""
    if data_dir.startswith(CATALOG_PREFIX):
        tables = read_tables(spark, data_dir, names)
        return {
            name: [unquote(uri) for uri in table.inputFiles()]
            for name, table in tables.items()
        }
    published_paths = Journal(spark, data_dir).state.get("tables", {})
    return {
        name: published_paths.get(name, [get_table_path(data_dir, name)])
        for name in names
    }


def read_parts(reader: DataFrameReader, parts: Sequence[TablePart]) -> DataFrame:
    """Read a table's Parquet paths. Logically deleted files are pruned from the listing and never opened."""
    scan = reader.parquet(*(part for part in parts if isinstance(part, str)))
    excluded_uris = [
        uri for part in parts if not isinstance(part, str) for uri in part["without"]
    ]
    return (
        scan.filter(~col("_metadata.file_path").isin(excluded_uris))
        if excluded_uris
        else scan
    )


def read_tables(
    spark: SparkSession, data_dir: str, names: Iterable[str] = WAREHOUSE_SCHEMAS
) -> dict[str, DataFrame]:
    """Read tables with their declared schemas. Defaults to the five warehouse tables."""
    if data_dir.startswith(CATALOG_PREFIX):
        return {
            name: spark.table(f"{data_dir.removeprefix(CATALOG_PREFIX)}.{name}")
            for name in names
        }
    paths = resolve_table_paths(spark, data_dir, names)
    return {
        name: read_parts(spark.read.schema(to_ddl(TABLE_SCHEMAS[name])), paths[name])
        for name in paths
    }


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    return read_tables(spark, data_dir, [name])[name]


def read_validated_tables(
    spark: SparkSession, data_dir: str, names: Iterable[str]
) -> dict[str, DataFrame]:
    """Read tables, raising if a declared column is missing from the files or has the wrong type."""
    tables = {
        name: read_parts(spark.read, paths)
        for name, paths in resolve_table_paths(spark, data_dir, names).items()
    }
    for name, table in tables.items():
        actual_types = dict(table.dtypes)
        mismatches = [
            f"{column} should be {data_type} but is {actual_types.get(column, 'missing')}"
            for column, data_type in TABLE_SCHEMAS[name].items()
            if actual_types.get(column) != data_type
        ]
        if mismatches:
            raise DataQualityError(
                f"{name} has the wrong schema: {'; '.join(mismatches)}"
            )
    return {name: table.select(*TABLE_SCHEMAS[name]) for name, table in tables.items()}


def resolve_output_folder(spark: SparkSession, folder: str | None) -> str:
    """Return the given output folder, or a new scratch folder if none is given."""
    return folder or new_scratch_dir(spark, "output")


def write_table(df: DataFrame, folder: str | None, name: str) -> DataFrame:
    """Overwrite a table in the folder returned by ``resolve_output_folder``, and read it back."""
    path = get_table_path(resolve_output_folder(df.sparkSession, folder), name)
    files.validate_overwrite_target(df.sparkSession, path)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
