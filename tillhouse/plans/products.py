"""Product sales, pricing and market basket analysis jobs."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import baskets, products, returns
from tillhouse.plans import inputs
from tillhouse.rules import DEFAULT_RULES, Rules
from tillhouse.schemas import PRODUCTS
from tillhouse.sources.tables import read_table


def net_revenue_by_product(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute each product's return rate and revenue net of returns."""
    return returns.net_revenue_by_product(inputs.raw_lines(spark, data_dir), rules)


def top_products_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue for each region and year."""
    return products.top_products_by_region(
        inputs.read_dated_sales(spark, data_dir), read_table(spark, data_dir, PRODUCTS)
    )


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by gross profit and assign ABC classes."""
    return products.abc_classes(inputs.fact(spark, data_dir))


def price_volume_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each product's year-over-year revenue change into price, volume, launch and exit effects."""
    return products.price_volume_bridge(inputs.read_dated_sales(spark, data_dir))


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each product's price history from its transaction prices."""
    return products.price_history(inputs.read_dated_sales(spark, data_dir))


def promotion_effects(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Detect each product's temporary price cuts and estimate their sales uplift and profit impact."""
    return products.promotion_effects(inputs.read_dated_sales(spark, data_dir), rules)


def product_sales_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each product's long runs of trading days without sales, which may indicate stock-outs or dead stock."""
    return products.sales_gaps(inputs.read_dated_sales(spark, data_dir))


def product_price_outliers(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Detect outliers per product to find mistyped prices without dropping expensive products."""
    return products.price_outliers(inputs.raw_lines(spark, data_dir), rules)


def product_repeat_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's repeat purchase rate and median days to repurchase."""
    return products.repeat_rates(inputs.read_dated_sales(spark, data_dir))


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's price elasticity from line-level quantities and prices."""
    return products.price_elasticity(inputs.fact(spark, data_dir))


def product_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute support, confidence and lift for product pairs purchased together."""
    return baskets.pair_affinity(inputs.fact(spark, data_dir))


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine all frequent itemsets as candidates for product bundles."""
    return baskets.frequent_sets(inputs.fact(spark, data_dir))


def next_purchase_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each product, rank the products its buyers most often purchase in their next order."""
    return baskets.next_purchases(inputs.read_dated_sales(spark, data_dir))
