"""Shared helpers for holdout evaluation: day offsets from the latest sale and a common metrics report format."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import datediff

from tillhouse.analytics.trends import last_sale_date


def with_days_ago(df: DataFrame) -> DataFrame:
    """Add ``days_ago``, the number of days between each row's ``date`` and the latest date."""
    return df.withColumn("days_ago", datediff(last_sale_date(df), "date"))


def report(df: DataFrame, **metrics: Column) -> DataFrame:
    """Compute the named aggregate metrics over the test set, as rows of ``measure`` and ``value``."""
    aggregated = df.agg(
        *(expr.cast("double").alias(name) for name, expr in metrics.items())
    )
    return aggregated.unpivot([], list(metrics), "measure", "value")
