"""Track changes after a load: customer country history and restatements of daily revenue and the assumed margin."""

from typing import Any

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    collect_set,
    count,
    isnull,
    min_by,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from tillhouse.functions.calendar import calendar_date, month_start
from tillhouse.functions.money import MONEY, cost_columns, line_amount, money_sum
from tillhouse.functions.text import normalize_country, normalize_customer_id
from tillhouse.operators.frames import decimals_as_doubles
from tillhouse.operators.ordered import Ordered, lead_value, position, lag_value
from tillhouse.rules import DEFAULT_RULES, Rules
from tillhouse.scratch import short_lived_stages, stage
from tillhouse.sources.journal import Journal
from tillhouse.warehouse import cleaning

_DAILY_SCHEMA = (
    f"date date, load_month date, version int, added_lines bigint, added_revenue {MONEY},"
    f" line_count bigint, revenue {MONEY}"
)


def customer_country_history(
    lines: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build an SCD Type 2 history with a new version whenever a customer's country changes, ordered by sale time.

    If a customer has several lines with the same timestamp, the first in source order is used.
    """
    raw_countries = (
        lines.dropna(subset=["customer_id", "country"])
        .groupBy("customer_id", "invoice_date", "country")
        .agg(F.min("src_order").alias("src_order"))
    )
    normalized_countries = (
        cleaning.filter_valid_invoice_times(raw_countries, rules)
        .groupBy(
            normalize_customer_id().alias("customer_id"),
            col("invoice_time").alias("valid_from"),
        )
        .agg(normalize_country(min_by("country", "src_order")).alias("country"))
    )
    country_changes = (
        Ordered.of(normalized_countries, ["customer_id"], ["valid_from"])
        .with_columns(country_before=lag_value("country"))
        .rows.filter(~col("country").eqNullSafe(col("country_before")))
    )
    versions = Ordered.of(
        country_changes, ["customer_id"], ["valid_from"]
    ).with_columns(version=position(), valid_to=lead_value("valid_from"))
    return versions.rows.select(
        "customer_id",
        "version",
        "country",
        "valid_from",
        "valid_to",
        isnull("valid_to").alias("is_current"),
    )


def restate_daily_revenue(
    feed: DataFrame, table_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Incrementally load the feed into the stored daily table, one arrival month at a time, and return the table.

    Each load adds a version for every sale date it contains. It rewrites only the affected sale-month partitions
    and is committed with those months and a content checksum. Unchanged loads are skipped and changed loads
    replace their previous output, so the feed must include all lines received so far for each month it covers.
    """
    sales = cleaning.filter_valid_invoice_times(
        cleaning.drop_exact_duplicates(cleaning.filter_valid_sales(feed, rules)), rules
    )
    daily = sales.groupBy(
        calendar_date(col("invoice_time")).alias("date"),
        month_start(calendar_date(col("received_at"))).alias("load_month"),
    ).agg(
        count("*").alias("added_lines"), money_sum(line_amount()).alias("added_revenue")
    )
    journal = Journal(feed.sparkSession, table_dir)
    with short_lived_stages(feed.sparkSession):
        increments = stage(daily)
        metadata_expr = struct(
            F.sum("added_lines").alias("lines"),
            bit_xor(xxhash64(*increments.columns)).alias("checksum"),
            sort_array(collect_set(month_start("date").cast("string"))).alias(
                "sale_months"
            ),
        )
        for load_month, load_metadata in sorted(
            increments.groupBy(col("load_month").cast("string"))
            .agg(metadata_expr)
            .collect()
        ):
            if journal.state.get("loads", {}).get(load_month) != load_metadata.asDict():
                _apply_load(
                    journal,
                    load_month,
                    load_metadata.asDict(),
                    increments.filter(col("load_month") == load_month),
                )
    return decimals_as_doubles(
        journal.read(list(journal.state.get("months", {}).values()), _DAILY_SCHEMA)
    )


def restate_margin(fact: DataFrame, margin: float) -> DataFrame:
    """Recompute cost, profit and margin from the stored revenue. Fail if ``margin`` is outside 0 to 1."""
    return fact.withColumns(cost_columns(col("revenue"), Rules(margin=margin)))


def build_margin_impact_report(
    fact: DataFrame, restated: DataFrame, dates: DataFrame
) -> DataFrame:
    """Return monthly profit before and after a restatement. Lines with no date dimension row have a null month."""
    old_totals = fact.groupBy("fecha_key").agg(
        money_sum("gross_profit").alias("old_gross_profit")
    )
    new_totals = restated.groupBy("fecha_key").agg(
        count("*").alias("line_count"),
        money_sum("revenue").alias("revenue"),
        money_sum("cogs").alias("new_cogs"),
        money_sum("gross_profit").alias("new_gross_profit"),
    )
    measures = (
        "line_count",
        "revenue",
        "old_gross_profit",
        "new_cogs",
        "new_gross_profit",
    )
    daily = old_totals.join(new_totals, "fecha_key").join(dates, "fecha_key", "left")
    return decimals_as_doubles(
        daily.groupBy("year", "month").agg(
            *(F.sum(name).alias(name) for name in measures)
        )
    )


def _apply_load(
    journal: Journal,
    load_month: str,
    load_metadata: dict[str, Any],
    increments: DataFrame,
) -> None:
    partition_paths, loads = journal.state.get("months", {}), journal.state.get(
        "loads", {}
    )
    sale_months = {
        *load_metadata["sale_months"],
        *loads.get(load_month, load_metadata)["sale_months"],
    }
    existing = journal.read(
        [partition_paths[month] for month in sale_months if month in partition_paths],
        _DAILY_SCHEMA,
    )
    cumulative_window = Window.partitionBy("sale_month", "date").orderBy("load_month")
    versions = (
        existing.filter(col("load_month") != load_month)
        .select(*increments.columns)
        .unionByName(increments)
        .withColumn("sale_month", month_start("date"))
        .repartition(len(sale_months), "sale_month")
        .withColumns(
            {
                "version": row_number().over(cumulative_window),
                "line_count": F.sum("added_lines").over(cumulative_window),
                "revenue": F.sum("added_revenue").over(cumulative_window).cast(MONEY),
            }
        )
    )
    path = journal.write(versions, f"load-{load_month}", partition_by=["sale_month"])
    loads = loads | {load_month: load_metadata}
    partition_paths = partition_paths | {
        month: f"{path}/sale_month={month}" for month in sale_months
    }
    journal.commit(
        loads=loads,
        months={
            month: partition_paths[month]
            for load in loads.values()
            for month in load["sale_months"]
        },
    )
