"""Registry of streaming jobs, each of which watches an input folder for new files."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.rules import DEFAULT_RULES, Rules
from tillhouse.schemas import CUSTOMERS, FACT, PRODUCTS, REGIONS, Tables
from tillhouse.streaming import activity, figures, intake
from tillhouse.streaming.runner import Job, read_feed, read_sales_files

_FEED_JOBS: dict[str, Callable[..., DataStreamWriter]] = {
    "daily_country_kpis": figures.daily_country_kpis,
    "invoice_tickets": figures.invoice_tickets,
    "trending_products": figures.trending_products,
    "hourly_close": figures.hourly_close,
    "feed_health": figures.feed_health,
    "customer_sessions": activity.customer_sessions,
    "return_checks": activity.return_checks,
}

_WAREHOUSE_JOBS: dict[str, Callable[[Tables, Rules], Job]] = {
    "clean_lines": lambda tables, rules: partial(
        intake.clean_lines, fact=tables[FACT], rules=rules
    ),
    "upsert_customers": lambda tables, _: partial(
        intake.upsert_customers, stored=tables[CUSTOMERS]
    ),
    "look_up_keys": lambda tables, rules: partial(
        intake.look_up_keys,
        dimensions={name: tables[name] for name in (PRODUCTS, CUSTOMERS, REGIONS)},
        rules=rules,
    ),
}

STREAM_NAMES = ("ingest_csv", *_WAREHOUSE_JOBS, *_FEED_JOBS)


def create_stream_writer(
    spark: SparkSession,
    job_name: str,
    input_folder: str,
    output_folder: str,
    warehouse: Tables | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataStreamWriter:
    """Build the named job's writer without starting it. ``ingest_csv`` reads sales CSVs; the others read Parquet feed files."""
    if job_name == "ingest_csv":
        return intake.ingest_csv(read_sales_files(spark, input_folder), output_folder)
    if job_name in _FEED_JOBS:
        return _FEED_JOBS[job_name](
            read_feed(spark, input_folder), output_folder, rules
        )
    if warehouse is None:
        raise ValueError(f"{job_name} needs the stored warehouse")
    return _WAREHOUSE_JOBS[job_name](warehouse, rules)(
        read_feed(spark, input_folder), output_folder
    )
