"""Helpers for running this package's Arrow and NumPy code in Spark tasks, in batches of a few megabytes."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, explode, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.llm.arrays import slices_by_size
from tillhouse.scratch import new_scratch_dir
from tillhouse.sources import files

# One Arrow array, NumPy array or list per column.
Columns = Sequence[Sequence]

_SLICE_BYTES = 2 << 20

_shipped_to: set[str] = set()
_shipping_lock = threading.Lock()


def sanitize_text(column_name: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings and invalid UTF-8 replaced by U+FFFD."""
    return coalesce(make_valid_utf8(column_name), lit(""))


def slice_by_bytes(
    values: pa.Array, slice_bytes: int = _SLICE_BYTES
) -> Iterator[slice]:
    """Split a string or binary array into slices of about ``slice_bytes`` bytes."""
    return slices_by_size(pc.binary_length(values).to_numpy(), slice_bytes)


def with_computed(
    df: DataFrame,
    input_col: Column,
    compute_fn: Callable[..., Columns],
    schema: str,
    slice_bytes: int = _SLICE_BYTES,
    more: Sequence[Column] = (),
) -> DataFrame:
    """Add or replace columns by applying ``compute_fn`` to a non-null string or binary column in an Arrow UDF.

    Only ``input_col`` and the extra arguments in ``more`` are serialized to Python; other columns stay in the JVM.
    """
    _ship_library(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    @arrow_udf(spark_schema)
    def compute_udf(*arrays: pa.Array) -> pa.Array:
        results = (
            compute_fn(*(array[row_slice] for array in arrays))
            for row_slice in slice_by_bytes(arrays[0], slice_bytes)
        )
        return pa.concat_arrays(
            [
                _to_record_batch(columns, arrow_schema).to_struct_array()
                for columns in results
            ]
        )

    # The explode blocks predicate pushdown, so the UDF is evaluated once regardless of how its output is used.
    temp_col = _unique_column_name(df, "_computed")
    exploded_df = df.select(
        "*", explode(F.array(compute_udf(input_col, *more))).alias(temp_col)
    )
    return (
        exploded_df.drop(*spark_schema.names)
        .select("*", f"{temp_col}.*")
        .drop(temp_col)
    )


def map_batches(
    df: DataFrame,
    map_fn: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``map_fn`` to the Arrow batches of each partition."""
    _ship_library(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (_to_record_batch(columns, arrow_schema) for columns in map_fn(batches))

    return df.mapInArrow(process_partition, schema)


def map_shards(
    df: DataFrame,
    num_partitions: int,
    map_fn: Callable[[pa.Table], Iterator[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``map_fn`` to all rows of each ``shard``. Shards are assigned to partitions round-robin to avoid skew."""
    _ship_library(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _to_record_batch(columns, arrow_schema)
            for columns in map_fn(pa.Table.from_batches(batches))
        )

    return (
        df.repartitionById(num_partitions, "shard")
        .groupBy("shard")
        .applyInArrow(process_shard, schema)
    )


def resolve_file_system(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-qualified path to a PyArrow file system and a path within it, for use in tasks."""
    return fs.FileSystem.from_uri(quote(path.replace("s3a://", "s3://", 1), safe="/:@"))


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.record_batch(arrays, schema=schema)


def _unique_column_name(df: DataFrame, name: str) -> str:
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def _ship_library(spark: SparkSession) -> None:
    """Distribute the package to executors, unless it was imported from an archive that Spark already distributed."""
    package_dir = Path(__file__).resolve().parent.parent
    with _shipping_lock:
        if spark.sparkContext.applicationId in _shipped_to or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for module_path in package_dir.rglob("*.py"):
                archive.writestr(
                    module_path.relative_to(package_dir.parent).as_posix(),
                    module_path.read_bytes(),
                )
        archive_path = files.qualify_path(
            spark, f"{new_scratch_dir(spark, 'library')}.zip"
        )
        files.create_binary_file(spark, archive_path, buffer.getvalue())
        spark.sparkContext.addPyFile(archive_path)
        _shipped_to.add(spark.sparkContext.applicationId)
