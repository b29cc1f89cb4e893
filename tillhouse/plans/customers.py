"""Customer and returns analytics jobs."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import customers, returns
from tillhouse.plans import inputs
from tillhouse.rules import DEFAULT_RULES, Rules


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every customer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return customers.rfm_scores(inputs.read_dated_sales(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for each monthly acquisition cohort across all later months."""
    return customers.cohort_retention(inputs.read_dated_sales(spark, data_dir))


def customer_monthly_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down month-over-month revenue change by new, reactivated, growing, shrinking, flat and lapsed customers."""
    return customers.monthly_movements(inputs.read_dated_sales(spark, data_dir))


def purchase_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute purchase interval statistics per customer, and flag those overdue for a purchase."""
    return customers.purchase_intervals(inputs.read_dated_sales(spark, data_dir))


def rolling_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily counts of active customers over rolling 1, 7, 30 and 365-day windows."""
    return customers.rolling_active_customers(inputs.read_dated_sales(spark, data_dir))


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated each year's revenue is among the top customers."""
    return customers.revenue_concentration(inputs.read_dated_sales(spark, data_dir))


def customer_ledger(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """List every customer's sales and returns in chronological order, with a running balance."""
    return returns.customer_ledger(inputs.raw_lines(spark, data_dir), rules)


def match_returns_to_sales(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Match each return to the most recent prior sale for the same customer and product."""
    return returns.match_returns_to_sales(
        returns.movements_with_returns(inputs.raw_lines(spark, data_dir), rules)
    )


def allocate_returns_fifo(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Allocate returned units to open purchases in FIFO order, so that no unit is credited twice."""
    return returns.allocate_returns_fifo(
        returns.movements_with_returns(inputs.raw_lines(spark, data_dir), rules)
    )
