"""Input readers shared across jobs."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics.returns import stock_movements
from tillhouse.rules import DEFAULT_RULES, Rules
from tillhouse.schemas import DATES, FACT
from tillhouse.sources.tables import read_table, read_tables
from tillhouse.warehouse import cleaning, star


def raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw sales export."""
    return read_table(spark, data_dir, "invoice_lines")


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived feed of incoming invoice lines."""
    return read_table(spark, data_dir, "invoice_feed")


def read_cleaned_sales(
    spark: SparkSession, data_dir: str, rules: Rules, *text_columns: str
) -> DataFrame:
    """Read the valid sales lines, cleaned and normalized, omitting text columns not listed in ``text_columns``."""
    return cleaning.prepare_sales_lines(raw_lines(spark, data_dir), rules, text_columns)


def read_movements(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Read deduplicated sales and returns from the raw export."""
    return stock_movements(
        cleaning.drop_exact_duplicates(raw_lines(spark, data_dir)), rules
    )


def fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored fact table."""
    return read_table(spark, data_dir, FACT)


def read_dated_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored fact table, inner-joined to the date dimension."""
    return star.join_sales_to_dates(read_tables(spark, data_dir, [FACT, DATES]))
