"""Atomic commits across multiple Parquet tables on a non-transactional file system."""

import json
import logging
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.scratch import unique_path
from tillhouse.sources import files

logger = logging.getLogger(__name__)


class Journal:
    """A directory of immutable data files with a transaction log of numbered JSON commit records.

    A job writes to new paths and then commits a single record that references them. Readers use the latest record,
    so changes become visible atomically and an interrupted job leaves only orphaned files.
    Concurrent writers to the same directory are not supported.

    Attributes:
        number: The number of committed records.
        state: The latest record; empty if nothing has been committed.
    """

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        self.spark = spark
        self.folder = files.qualify_path(spark, base_dir)
        commit_files = [
            name
            for name in files.list_names(spark, f"{base_dir}/journal")
            if name.endswith(".json")
        ]
        self.number = int(commit_files[-1].removesuffix(".json")) if commit_files else 0
        self.state = self.record(self.number) if commit_files else {}

    def record(self, commit_number: int) -> dict[str, Any]:
        """Return the state as of the given commit."""
        if not 1 <= commit_number <= self.number:
            raise ValueError(
                f"{self.folder} has {self.number} records, and none numbered {commit_number}"
            )
        return json.loads(files.read_text(self.spark, self._record_path(commit_number)))

    def write(
        self, df: DataFrame, prefix: str, partition_by: Sequence[str] = ()
    ) -> str:
        """Write ``df`` to a new path and return the path. The data becomes visible once a commit references it."""
        path = unique_path(f"{self.folder}/data", prefix)
        df.write.partitionBy(*partition_by).parquet(path)
        return path

    def read(self, paths: Sequence[str], schema: StructType | str) -> DataFrame:
        """Read the given Parquet paths, or return an empty DataFrame if there are none."""
        if not paths:
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.schema(schema).parquet(*paths)

    def commit(self, **changes: Any) -> None:
        """Commit a new record with ``changes`` applied to the current state."""
        state = {**self.state, **changes}
        files.create_text_file(
            self.spark, self._record_path(self.number + 1), json.dumps(state, indent=1)
        )
        self.number += 1
        self.state = state
        logger.info(
            "Committed record %d in %s, changing %s",
            self.number,
            self.folder,
            ", ".join(changes),
        )

    def _record_path(self, commit_number: int) -> str:
        return f"{self.folder}/journal/{commit_number:012d}.json"
