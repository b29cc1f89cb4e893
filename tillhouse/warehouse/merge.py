"""Upsert a feed of new and corrected invoices into an existing warehouse, preserving its surrogate keys."""

from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, min_by, when

from tillhouse.functions import text
from tillhouse.functions.calendar import parse_invoice_date
from tillhouse.functions.lines import (
    first_matching_condition,
    is_internal_code,
    is_valid_description,
    sale_rejection_conditions,
)
from tillhouse.functions.money import line_amount, money_sum
from tillhouse.operators.frames import decimals_as_doubles
from tillhouse.operators.joins import lookup_join
from tillhouse.rules import DEFAULT_RULES, Rules
from tillhouse.schemas import (
    DIMENSION_SCHEMAS,
    FACT,
    PRODUCTS,
    WAREHOUSE_SCHEMAS,
    Tables,
    to_ddl,
)
from tillhouse.scratch import short_lived_stages, stage
from tillhouse.session import map_concurrently
from tillhouse.sources import files
from tillhouse.sources.journal import Journal
from tillhouse.sources.tables import TablePart
from tillhouse.warehouse import cleaning, star
from tillhouse.warehouse.releases import read_latest_release, read_tables_at_paths


def merge_feed(
    feed: DataFrame, warehouse_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Merge the feed into a published warehouse and return the quarantined feed lines.

    An invoice in the feed replaces all of its existing lines. Dimensions are append-only, and only fact files
    containing a replaced invoice are rewritten. All changes are committed in one release, so an interrupted
    merge is safe to retry. Outliers are not filtered, as a feed is too small to compute IQR fences.
    """
    warehouse = Journal(feed.sparkSession, warehouse_dir)
    existing_tables = read_latest_release(warehouse)
    existing_parts = warehouse.state["tables"]
    with short_lived_stages(feed.sparkSession):
        validated = _validate_feed(feed, rules)
        lines = validated.filter(isnull("reason")).withColumn(
            "invoice_date", col("invoice_time")
        )
        quarantined = validated.filter(isnotnull("reason")).drop("invoice_time")

        def write_table_changes(name: str) -> list[TablePart]:
            if name == FACT:
                return [
                    *existing_parts[FACT],
                    *_plan_invoice_deletes(
                        warehouse, existing_tables[FACT], lines.select("invoice_id")
                    ),
                ]
            return [
                *existing_parts[name],
                warehouse.write(
                    star.build_new_members(lines, existing_tables[name], name), name
                ),
            ]

        updated_parts = map_concurrently(
            feed.sparkSession, write_table_changes, WAREHOUSE_SCHEMAS
        )
        dimensions = read_tables_at_paths(
            warehouse, {name: updated_parts[name] for name in DIMENSION_SCHEMAS}
        )
        key_lookups = {
            name: star.build_key_lookup(dimension, name)
            for name, dimension in dimensions.items()
        }
        updated_parts[FACT].append(
            warehouse.write(
                star.fact_table(lines, key_lookups, rules).drop("src_order"), FACT
            )
        )
        warehouse.commit(
            tables=updated_parts, quarantine=warehouse.write(quarantined, "quarantine")
        )
    return warehouse.read([warehouse.state["quarantine"]], quarantined.schema)


def diff_resent_invoices(
    feed: DataFrame, tables: Tables, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the products whose units or revenue would change, for invoices in both the feed and the warehouse."""
    valid_lines = cleaning.drop_exact_duplicates(
        cleaning.filter_positive(cleaning.drop_missing_customers(feed))
    )
    new_totals = stage(
        cleaning.product_lines(valid_lines.filter(isnotnull("invoice_id")), rules)
        .groupBy("invoice_id", "stock_code")
        .agg(
            F.sum("quantity").alias("new_units"),
            money_sum(line_amount()).alias("new_revenue"),
        )
    )
    old_totals = stage(
        lookup_join(
            tables[FACT],
            new_totals.select("invoice_id").distinct(),
            ["invoice_id"],
            "semi",
        )
        .transform(star.with_attributes, tables, [PRODUCTS], "inner")
        .filter(isnotnull("stock_code"))
        .groupBy("invoice_id", "stock_code")
        .agg(
            F.sum("quantity").alias("old_units"),
            money_sum("revenue").alias("old_revenue"),
        )
    )
    resent_totals = lookup_join(
        new_totals, old_totals.select("invoice_id").distinct(), ["invoice_id"], "semi"
    )
    change_conditions = {
        "added": isnull("old_units"),
        "removed": isnull("new_units"),
        "changed": (col("old_units") != col("new_units"))
        | (col("old_revenue") != col("new_revenue")),
    }
    return decimals_as_doubles(
        old_totals.join(resent_totals, ["invoice_id", "stock_code"], "full")
        .withColumn("change", first_matching_condition(change_conditions))
        .filter(isnotnull("change"))
        .select(
            "invoice_id",
            "stock_code",
            "change",
            "old_units",
            "new_units",
            "old_revenue",
            "new_revenue",
        )
    )


def upsert_products(
    feed: DataFrame, products: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the product dimension with the feed's new stock codes inserted and placeholder descriptions updated.

    Uses each code's first valid description in the feed. ``action`` marks rows as inserted, updated or unchanged.
    """
    description_variants = (
        feed.groupBy("stock_code", "description")
        .agg(F.min("src_order").alias("first_seen"))
        .transform(cleaning.product_lines, rules)
        .withColumn("description", text.normalize_description(rules=rules))
    )
    has_valid_description = is_valid_description(col("description"), rules)
    feed_products = stage(
        description_variants.groupBy("stock_code").agg(
            min_by("description", when(has_valid_description, col("first_seen"))).alias(
                "feed_description"
            ),
            F.min("first_seen").alias("first_seen"),
        )
    )
    is_updated = ~has_valid_description & isnotnull("feed_description")
    existing_products = products.join(feed_products, "stock_code", "left").select(
        "producto_key",
        "stock_code",
        when(is_updated, col("feed_description"))
        .otherwise(col("description"))
        .alias("description"),
        when(is_updated, "updated").otherwise("unchanged").alias("action"),
    )
    new_products = feed_products.join(products, "stock_code", "anti").select(
        "stock_code",
        coalesce("feed_description", lit(rules.unknown_description)).alias(
            "description"
        ),
        lit("inserted").alias("action"),
        "first_seen",
    )
    return existing_products.unionByName(
        star.assign_surrogate_keys(
            new_products, PRODUCTS, star.get_max_key(products, PRODUCTS)
        )
    )


def _validate_feed(feed: DataFrame, rules: Rules) -> DataFrame:
    """Deduplicate the feed and add a rejection ``reason``. Normalize valid lines and leave rejected lines unchanged."""
    rejection_conditions = {
        "no_invoice": isnull("invoice_id"),
        "bad_date": isnull("invoice_time"),
        **sale_rejection_conditions(rules),
        "internal_code": is_internal_code(text.normalize_stock_code(), rules),
    }
    parsed = cleaning.drop_exact_duplicates(feed).withColumn(
        "invoice_time", parse_invoice_date(rules=rules)
    )
    validated = parsed.withColumn(
        "reason", first_matching_condition(rejection_conditions)
    )
    return stage(cleaning.normalize_text(validated, rules, only=isnull("reason")))


def _plan_invoice_deletes(
    warehouse: Journal, fact: DataFrame, invoices: DataFrame
) -> list[TablePart]:
    """Return the parts for a copy-on-write delete of the invoices: files to exclude and their rewritten remaining lines.

    Only the invoice column is scanned to find the affected files, and only their paths are collected and recorded.
    """
    invoices = invoices.distinct()
    invoice_files = fact.select("invoice_id", col("_metadata.file_path").alias("uri"))
    affected_uris = [
        row.uri
        for row in lookup_join(invoice_files, invoices, ["invoice_id"], "semi")
        .select("uri")
        .distinct()
        .collect()
    ]
    if not affected_uris:
        return []
    existing_lines = warehouse.read(
        [files.escape_glob(unquote(uri)) for uri in affected_uris],
        to_ddl(WAREHOUSE_SCHEMAS[FACT]),
    )
    return [
        {"without": sorted(affected_uris)},
        warehouse.write(
            lookup_join(existing_lines, invoices, ["invoice_id"], "anti"), FACT
        ),
    ]
