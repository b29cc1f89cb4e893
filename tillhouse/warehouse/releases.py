"""Versioned releases of a warehouse directory, whose five tables are replaced atomically.

A release is one record in the directory's journal, listing the Parquet paths of each table. Releases are numbered
from 1, and earlier ones stay readable.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse.schemas import WAREHOUSE_SCHEMAS, to_ddl
from tillhouse.sources import files
from tillhouse.sources.journal import Journal
from tillhouse.sources.tables import TablePart, read_parts, resolve_table_paths


def read_tables_at_paths(
    journal: Journal, paths: Mapping[str, Sequence[TablePart]]
) -> dict[str, DataFrame]:
    """Read the warehouse tables from the given paths."""
    return {
        name: read_parts(
            journal.spark.read.schema(to_ddl(WAREHOUSE_SCHEMAS[name])), paths[name]
        )
        for name in paths
    }


def read_latest_release(journal: Journal) -> dict[str, DataFrame]:
    """Read the five tables of the journal's latest release."""
    if "tables" not in journal.state:
        raise FileNotFoundError(f"no warehouse has been published in {journal.folder}")
    return read_tables_at_paths(journal, journal.state["tables"])


def read_published(
    spark: SparkSession, warehouse_dir: str, release: int | None = None
) -> dict[str, DataFrame]:
    """Read the five tables of the given release, defaulting to the latest."""
    journal = Journal(spark, warehouse_dir)
    return (
        read_latest_release(journal)
        if release is None
        else read_tables_at_paths(journal, journal.record(release)["tables"])
    )


def roll_back(spark: SparkSession, warehouse_dir: str, release: int) -> None:
    """Republish the tables of an earlier release, for example after loading bad data. No data is moved."""
    journal = Journal(spark, warehouse_dir)
    journal.commit(tables=journal.record(release)["tables"])


def clone_warehouse(spark: SparkSession, data_dir: str, warehouse_dir: str) -> None:
    """Publish a writable shallow clone of a warehouse, unless ``warehouse_dir`` already contains a warehouse.

    The clone references the source's files until a change replaces them, so no data is copied. The source is never
    written to, and must remain unchanged until the clone has been compacted.
    """

    def qualify_paths(parts: Sequence[TablePart]) -> list[TablePart]:
        return [
            files.qualify_path(spark, part) if isinstance(part, str) else part
            for part in parts
        ]

    journal = Journal(spark, warehouse_dir)
    if "tables" not in journal.state:
        journal.commit(
            tables={
                name: qualify_paths(parts)
                for name, parts in resolve_table_paths(spark, data_dir).items()
            }
        )
