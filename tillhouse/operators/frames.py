"""General-purpose DataFrame helpers."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType, StructType

# monotonically_increasing_id stores the row index within a partition in its low 33 bits.
MAX_ROWS_PER_PARTITION = 1 << 33


def quoted(name: str) -> str:
    """Quote an identifier with backticks, so that Spark or MySQL reads it literally, including any dots."""
    return "`" + name.replace("`", "``") + "`"


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few rows through Arrow, so that it has a known size and needs no Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their 1-based row number in ``place``.

    Spark applies the limit in every input partition before the shuffle, so a large group costs no more in
    its final task than a small one.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", row_number).filter(col("place") <= limit)


def spread(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition to the shuffle partition count, or else the core count, before a step that multiplies rows.

    Adaptive query execution sizes partitions by bytes, and would otherwise coalesce such work into very few tasks.
    """
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, or the default parallelism if it is unset."""
    return int(
        spark.conf.get("spark.sql.shuffle.partitions", None)
        or spark.sparkContext.defaultParallelism
    )


def row_index_in_partition() -> Column:
    """Return the row's 0-based index within its partition."""
    return monotonically_increasing_id() % MAX_ROWS_PER_PARTITION


def decimals_as_doubles(df: DataFrame) -> DataFrame:
    """Cast all decimal columns to double, as the last step of a report."""
    decimal_columns = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: col(name).cast("double") for name in decimal_columns})
