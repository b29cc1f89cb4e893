"""Read and write warehouse tables in a Spark catalog database."""

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.operators.frames import quoted
from tillhouse.schemas import FACT, WAREHOUSE_SCHEMAS, Tables, to_ddl
from tillhouse.session import map_concurrently
from tillhouse.sources import files
from tillhouse.sources.tables import (
    CATALOG_PREFIX,
    resolve_output_folder,
    read_parts,
    resolve_table_paths,
)

logger = logging.getLogger(__name__)

# Suffix of the staging table that holds a new version until it is swapped in.
_STAGING_SUFFIX = "__next"
# Table property listing the tables in an in-progress swap. Set on the staging table that is renamed last.
_SWAP_PROPERTY = "tillhouse.swap"


def get_or_create_database(
    spark: SparkSession, database: str | None = None, output_dir: str | None = None
) -> str:
    """Create the database if it does not exist and return its name.

    If no name is given, create a uniquely named database under the path returned by ``resolve_output_folder``.
    """
    if database:
        spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)", {"name": database})
        return database
    database = f"tillhouse_{uuid.uuid4().hex[:16]}"
    location = files.qualify_path(
        spark, f"{resolve_output_folder(spark, output_dir)}/{database}.db"
    )
    spark.sql(
        "CREATE DATABASE IDENTIFIER(:name) LOCATION :location",
        {"name": database, "location": location},
    )
    return database


def save_table(database: str, name: str, df: DataFrame) -> DataFrame:
    """Overwrite a catalog table and return the saved table."""
    qualified_name = f"{database}.{quoted(name)}"
    df.write.mode("overwrite").format("parquet").saveAsTable(qualified_name)
    return df.sparkSession.table(qualified_name)


class TableSwap:
    """Replaces multiple tables via staging tables, leaving the existing ones unchanged until ``swap`` is called.

    Any interrupted swap is completed first, since its staging tables may be the only remaining copies.
    """

    def __init__(self, spark: SparkSession, database: str) -> None:
        self._spark = spark
        self._database = get_or_create_database(spark, database)
        self._names: list[str] = []
        resume_swap(spark, self._database)

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` to the staging table for ``name`` and return the saved table."""
        self._names.append(name)
        return save_table(self._database, name + _STAGING_SUFFIX, df)

    def swap(self) -> dict[str, DataFrame]:
        """Promote the staging tables by renaming them, and return the promoted tables.

        The fact table is dropped first and promoted last, so it never coexists with dimensions from another version.
        """
        names = sorted(self._names, key=FACT.__eq__)
        if names:
            last_table = f"{self._database}.{quoted(names[-1] + _STAGING_SUFFIX)}"
            self._spark.sql(
                f"ALTER TABLE {last_table} SET TBLPROPERTIES ('{_SWAP_PROPERTY}' = :names)",
                {"names": " ".join(names)},
            )
            _promote_staged_tables(self._spark, self._database, names)
        return {
            name: self._spark.table(f"{self._database}.{quoted(name)}")
            for name in names
        }


def resume_swap(spark: SparkSession, database: str) -> list[str]:
    """Complete an interrupted swap and return the names of the tables promoted by this call.

    Staging tables whose swap never started are left untouched, as they may be incomplete or unverified.
    """
    staging_tables = spark.sql(
        f"SHOW TABLES IN {database} LIKE '*{_STAGING_SUFFIX}'"
    ).collect()
    pending_tables = {
        table.tableName for table in staging_tables if not table.isTemporary
    }
    for table in pending_tables:
        if swap_marker := dict(
            spark.sql(f"SHOW TBLPROPERTIES {database}.{quoted(table)}").collect()
        ).get(_SWAP_PROPERTY):
            names = [
                name
                for name in swap_marker.split()
                if name.lower() + _STAGING_SUFFIX in pending_tables
            ]
            _promote_staged_tables(spark, database, names)
            return names
    return []


def register_database(spark: SparkSession, data_dir: str) -> str:
    """Return the warehouse's database name. If ``data_dir`` is a directory, register its tables in a new database.

    A table stored at a single path is registered as external. A table split across multiple paths by merges is copied.
    """
    if data_dir.startswith(CATALOG_PREFIX):
        return data_dir.removeprefix(CATALOG_PREFIX)
    database = get_or_create_database(spark)
    for name, paths in resolve_table_paths(spark, data_dir).items():
        schema = StructType.fromDDL(to_ddl(WAREHOUSE_SCHEMAS[name]))
        if len(paths) == 1:
            spark.catalog.createTable(
                f"{database}.{name}",
                files.qualify_path(spark, paths[0]),
                "parquet",
                schema,
            )
        else:
            save_table(database, name, read_parts(spark.read.schema(schema), paths))
    return database


def write_warehouse(
    spark: SparkSession, tables: Tables, database: str
) -> dict[str, DataFrame]:
    """Write each DataFrame to a staging table, swap them in once all writes finish, and return the new tables."""
    table_swap = TableSwap(spark, database)
    map_concurrently(spark, lambda name: table_swap.write(name, tables[name]), tables)
    return table_swap.swap()


def read_warehouse(spark: SparkSession, database: str) -> dict[str, DataFrame]:
    """Return all user tables in a database, keyed by name.

    Excludes views, temporary views, staging tables and system tables (names starting with an underscore).
    """
    return {
        table.name: spark.table(f"{database}.`{table.name}`")
        for table in spark.catalog.listTables(database)
        if not table.isTemporary and table.tableType != "VIEW"
        if not table.name.startswith("_") and not table.name.endswith(_STAGING_SUFFIX)
    }


def _promote_staged_tables(
    spark: SparkSession, database: str, names: list[str]
) -> None:
    for name in reversed(names):
        spark.sql(f"DROP TABLE IF EXISTS {database}.{quoted(name)}")
    for name in names:
        spark.sql(
            f"ALTER TABLE {database}.{quoted(name + _STAGING_SUFFIX)} RENAME TO {database}.{quoted(name)}"
        )
    logger.info("Replaced %s in %s", ", ".join(names), database)
