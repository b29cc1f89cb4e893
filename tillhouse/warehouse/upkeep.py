"""Repair and compaction jobs for a published warehouse. Each job publishes one new release and is safe to rerun."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, lit, try_divide, when

from tillhouse.operators.joins import lookup_join
from tillhouse.operators.profile import require_same_rows
from tillhouse.rules import DEFAULT_RULES, Rules
from tillhouse.schemas import (
    CUSTOMERS,
    FACT,
    PRODUCTS,
    REGIONS,
    WAREHOUSE_SCHEMAS,
    Tables,
    get_natural_key,
    surrogate_key,
)
from tillhouse.scratch import short_lived_stages
from tillhouse.session import map_concurrently
from tillhouse.sources.journal import Journal
from tillhouse.sources.tables import TablePart
from tillhouse.warehouse import quality
from tillhouse.warehouse.releases import read_latest_release, read_tables_at_paths


def repair_warehouse(
    spark: SparkSession, warehouse_dir: str, rules: Rules = DEFAULT_RULES
) -> None:
    """Repair the integrity violations that can be resolved from existing data.

    Recorded quantities, revenue and cost are the source of truth, so their totals don't change. A missing invoice
    ID or date can't be inferred, and is still reported by the integrity check.
    """
    journal = Journal(spark, warehouse_dir)
    tables = read_latest_release(journal)
    paths = journal.state["tables"]

    def repair_table(name: str) -> list[TablePart]:
        if name == FACT:
            return [journal.write(with_consistent_amounts(tables[FACT]), FACT)]
        return [
            *paths[name],
            journal.write(build_placeholder_members(tables, name, rules), name),
        ]

    with short_lived_stages(spark):
        journal.commit(
            tables=paths
            | map_concurrently(
                spark, repair_table, (FACT, PRODUCTS, CUSTOMERS, REGIONS)
            )
        )


def with_consistent_amounts(fact: DataFrame) -> DataFrame:
    """Recompute unit price, gross profit and ticket value where they are inconsistent with revenue."""
    violations = quality.build_line_checks()
    corrections = {
        "unit_price": when(
            violations["revenue_mismatch"], try_divide("revenue", "quantity")
        ),
        "gross_profit": when(
            violations["profit_mismatch"], col("revenue") - col("cogs")
        ),
        "ticket_value": when(violations["ticket_mismatch"], col("invoice_total")),
    }
    corrected_columns = {
        name: coalesce(correction, name) for name, correction in corrections.items()
    }
    return (
        quality.with_invoice_total(fact)
        .withColumns(corrected_columns)
        .select(*fact.columns)
    )


def build_placeholder_members(
    tables: Tables, dimension: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build a dimension row such as ``UNKNOWN 17`` for each orphan foreign key, so joins don't drop fact rows."""
    key = surrogate_key(dimension)
    dimension_df = tables[dimension]
    orphan_keys = lookup_join(
        tables[FACT].select(key).distinct(), dimension_df.select(key), [key], "anti"
    )
    unknown_label = lit(rules.unknown_description)
    placeholders = {
        "description": unknown_label,
        "country": lit(None),
        get_natural_key(dimension): concat_ws(" ", unknown_label, key),
    }
    return orphan_keys.select(
        key,
        *(
            placeholders[name].cast("string").alias(name)
            for name in dimension_df.columns[1:]
        )
    )


def compact_warehouse(spark: SparkSession, warehouse_dir: str) -> None:
    """Compact the tables into a few sorted files, and publish them after verifying their checksums.

    Merges leave many small files, with each day's rows spread across all of them. Sorting the fact table by date key
    lets a date range filter skip most files, and a merge of recent invoices rewrite only the last ones.
    """
    journal = Journal(spark, warehouse_dir)
    tables = read_latest_release(journal)

    def compact_table(name: str) -> list[str]:
        sort_columns = (
            ["fecha_key", "invoice_id", "producto_key"]
            if name == FACT
            else [surrogate_key(name)]
        )
        return [journal.write(tables[name].orderBy(*sort_columns), name)]

    paths = map_concurrently(spark, compact_table, WAREHOUSE_SCHEMAS)
    require_same_rows(tables, read_tables_at_paths(journal, paths))
    journal.commit(tables=paths)
