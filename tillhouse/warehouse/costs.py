"""Restate cost and profit using the actual unit cost on each sale date instead of the assumed margin."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    last,
    lit,
    max_by,
    when,
)

from tillhouse.functions.lines import first_matching_condition, is_positive
from tillhouse.functions.money import money_sum, ratio
from tillhouse.functions.text import normalize_stock_code
from tillhouse.operators.frames import decimals_as_doubles, union_all
from tillhouse.operators.joins import lookup_join
from tillhouse.schemas import DATES, FACT, PRODUCTS, WAREHOUSE_SCHEMAS, Tables
from tillhouse.scratch import stage
from tillhouse.warehouse.star import with_attributes

_PRODUCT_DATE_KEYS = ["producto_key", "fecha_key"]


def validate_costs(costs: DataFrame) -> DataFrame:
    """Add a ``reason`` column with the first check that each cost record fails, or null if it is valid."""
    rejection_conditions = {
        "no_date": isnull("valid_from"),
        "bad_cost": ~(is_positive("unit_cost") & (col("unit_cost") < math.inf)),
        "no_code": coalesce(normalize_stock_code(), lit("")) == "",
    }
    return costs.withColumn("reason", first_matching_condition(rejection_conditions))


def with_actual_costs(tables: Tables, costs: DataFrame) -> DataFrame:
    """Add the ``cost_id`` and ``unit_cost`` effective on each fact line's date, and recompute cost and profit.

    A cost is effective from its ``valid_from`` until the product's next cost. Within a day, the highest ``cost_id``
    takes precedence. Lines with no effective cost, product or date keep their estimated values.
    """
    fact = tables[FACT].select(*WAREHOUSE_SCHEMAS[FACT])
    valid_costs = validate_costs(costs).filter(isnull("reason"))
    cost_changes = valid_costs.groupBy(
        normalize_stock_code().alias("stock_code"), col("valid_from").alias("date")
    ).agg(
        F.max("cost_id").alias("cost_id"),
        max_by("unit_cost", "cost_id").alias("unit_cost"),
    )
    product_dates = with_attributes(
        fact.select(*_PRODUCT_DATE_KEYS).distinct(), tables, [PRODUCTS, DATES], "inner"
    )
    valid_product_dates = product_dates.select(
        *_PRODUCT_DATE_KEYS, "stock_code", "date"
    ).dropna()
    # Each window partition has at most two rows per day, regardless of the number of sales or cost records.
    product_window = Window.partitionBy("stock_code").orderBy("date")
    forward_fill_columns = {
        name: last(name, ignorenulls=True).over(product_window)
        for name in ("cost_id", "unit_cost")
    }
    daily_costs = (
        union_all([cost_changes, valid_product_dates])
        .withColumns(forward_fill_columns)
        .select(*_PRODUCT_DATE_KEYS, *forward_fill_columns)
        .dropna()
    )

    cogs = col("quantity") * col("unit_cost")
    profit = col("revenue") - cogs
    actual_measures = {
        "cogs": cogs,
        "gross_profit": profit,
        "gross_margin_pct": ratio(profit, "revenue"),
    }
    return lookup_join(fact, stage(daily_costs), _PRODUCT_DATE_KEYS).withColumns(
        {
            name: when(isnotnull("cost_id"), value).otherwise(col(name))
            for name, value in actual_measures.items()
        }
    )


def build_cost_impact_report(
    fact: DataFrame, restated: DataFrame, dates: DataFrame
) -> DataFrame:
    """Return monthly assumed and restated profit, and the share of revenue that has an actual cost."""
    combined = union_all(
        [fact.select("fecha_key", col("gross_profit").alias("assumed")), restated]
    )
    amounts = {
        "assumed_profit": "assumed",
        "restated_profit": "gross_profit",
        "revenue": "revenue",
        "costed_revenue": when(isnotnull("cost_id"), col("revenue")),
    }
    daily = combined.groupBy("fecha_key").agg(
        *(money_sum(amount).alias(name) for name, amount in amounts.items())
    )
    by_month = daily.join(dates, "fecha_key", "left").groupBy("year", "month")
    monthly = by_month.agg(*(F.sum(name).alias(name) for name in amounts))
    return decimals_as_doubles(
        monthly.withColumn("costed_share", ratio("costed_revenue", "revenue"))
    )
