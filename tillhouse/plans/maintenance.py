"""Maintenance jobs that update a stored warehouse without a full rebuild."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.profile import require_same_rows
from tillhouse.plans import inputs
from tillhouse.rules import DEFAULT_RULES, Rules
from tillhouse.schemas import CUSTOMERS, DATES, FACT, PRODUCTS
from tillhouse.scratch import short_lived_stages
from tillhouse.sources.tables import (
    resolve_output_folder,
    read_table,
    read_tables,
    write_table,
)
from tillhouse.warehouse import costs, erasure, history, merge, star, upkeep
from tillhouse.warehouse.quality import require_unique_keys
from tillhouse.warehouse.releases import clone_warehouse, read_published


def warehouse_incremental_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Merge the feed's new and corrected invoices into a copy of the warehouse, and return its fact table."""
    warehouse_dir = _copy_warehouse(spark, data_dir, output_dir)
    merge.merge_feed(inputs.read_feed(spark, data_dir), warehouse_dir, rules)
    return read_published(spark, warehouse_dir)[FACT]


def warehouse_repair(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Repair derived amounts and missing dimension members in a warehouse copy, and return its denormalized rows."""
    warehouse_dir = _copy_warehouse(spark, data_dir, output_dir)
    upkeep.repair_warehouse(spark, warehouse_dir)
    return star.star_join(read_published(spark, warehouse_dir))


def warehouse_compaction(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compact a warehouse copy into sorted files for data skipping on date filters, and return its fact table."""
    warehouse_dir = _copy_warehouse(spark, data_dir, output_dir)
    upkeep.compact_warehouse(spark, warehouse_dir)
    return read_published(spark, warehouse_dir)[FACT]


def resent_invoice_changes(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """List the changes a merge would make to invoices resent in the feed."""
    tables = read_tables(spark, data_dir, [FACT, PRODUCTS])
    return merge.diff_resent_invoices(inputs.read_feed(spark, data_dir), tables, rules)


def product_dimension_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Upsert the feed into a copy of the product dimension: insert new products and update placeholder descriptions."""
    existing = read_table(spark, data_dir, PRODUCTS)
    upserted = merge.upsert_products(inputs.read_feed(spark, data_dir), existing, rules)
    written = write_table(upserted.drop("action"), output_dir, PRODUCTS)
    require_unique_keys({PRODUCTS: written})
    require_same_rows(
        *({PRODUCTS: df.filter("stock_code IS NULL")} for df in (existing, written))
    )
    return upserted


def customer_country_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Write each customer's country history as effective-dated versions (SCD Type 2)."""
    versions = history.customer_country_history(
        inputs.raw_lines(spark, data_dir), rules
    )
    return write_table(versions, output_dir, "customer_country_history")


def restate_daily_revenue(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Load the feed in monthly batches into a daily revenue table, recording restatements from late-arriving lines."""
    revenue_dir = f"{resolve_output_folder(spark, output_dir)}/daily_revenue"
    return history.restate_daily_revenue(
        inputs.read_feed(spark, data_dir), revenue_dir, rules
    )


def restate_margin(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    margin: float = 0.35,
) -> DataFrame:
    """Write a fact table with cost and profit recomputed from a new margin, and report the monthly impact."""
    fact = inputs.fact(spark, data_dir)
    restated = write_table(
        history.restate_margin(fact, margin), output_dir, f"{FACT}_restated"
    )
    return history.build_margin_impact_report(
        fact, restated, read_table(spark, data_dir, DATES)
    )


def actual_cost_margins(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a fact table with cost and profit recomputed from the unit cost in effect on each sale date."""
    tables = read_tables(spark, data_dir, [FACT, PRODUCTS, DATES])
    product_costs = read_table(spark, data_dir, "product_costs")
    write_table(
        costs.validate_costs(product_costs).filter("reason IS NOT NULL"),
        output_dir,
        "cost_quarantine",
    )
    with short_lived_stages(spark):
        restated = write_table(
            costs.with_actual_costs(tables, product_costs),
            output_dir,
            f"{FACT}_restated",
        )
    write_table(
        costs.build_cost_impact_report(tables[FACT], restated, tables[DATES]),
        output_dir,
        "cost_report",
    )
    return restated


def erase_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish and export a warehouse copy with customer erasure requests applied, and return its fact rows."""
    base_dir = resolve_output_folder(spark, output_dir)
    warehouse_dir = f"{base_dir}/erased_warehouse"
    requests = read_table(spark, data_dir, "erasure_requests")
    write_table(
        erasure.erase_customers(read_tables(spark, data_dir), requests, warehouse_dir),
        base_dir,
        "receipts",
    )
    tables = read_published(spark, warehouse_dir)
    return star.with_attributes(tables[FACT], tables, [CUSTOMERS])


def _copy_warehouse(spark: SparkSession, data_dir: str, output_dir: str | None) -> str:
    warehouse_dir = f"{resolve_output_folder(spark, output_dir)}/maintained_warehouse"
    clone_warehouse(spark, data_dir, warehouse_dir)
    return warehouse_dir
