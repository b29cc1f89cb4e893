"""The star schema: four dimensions, and a fact table with one row per sales line.

The builders take cleaned, normalized lines. Surrogate keys follow the order in which members first appear in the
source, or chronological order for dates, so they don't depend on how the data is partitioned.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, min_by, row_number

from tillhouse.functions.calendar import calendar_attributes, month_name
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ordered import with_surrogate_key
from tillhouse.rules import DEFAULT_RULES, Rules
from tillhouse.schemas import (
    CUSTOMERS,
    DATES,
    DIMENSION_SCHEMAS,
    FACT,
    WAREHOUSE_SCHEMAS,
    Tables,
    get_natural_key,
    surrogate_key,
)
from tillhouse.scratch import stage
from tillhouse.session import map_concurrently
from tillhouse.warehouse.enrichment import (
    invoice_totals,
    with_calendar,
    with_money,
    with_ticket_value,
)

TableWriter = Callable[[str, DataFrame], DataFrame]


def members(lines: DataFrame, dimension: str) -> DataFrame:
    """Extract a dimension's distinct members, without surrogate keys, with a ``first_seen`` column for ordering.

    Attributes come from a member's first line, even if they are null. A null natural key also counts as a member.
    """
    if dimension == DATES:
        dates = with_calendar(lines).select("date").distinct()
        return dates.withColumns(
            {
                **calendar_attributes("date"),
                "month_name": month_name("date"),
                "first_seen": col("date"),
            }
        )
    _, natural_key, *attributes = DIMENSION_SCHEMAS[dimension]
    # min_by on strings needs a sort, so first hash-aggregate to one row per natural key and attribute combination.
    variants = lines.groupBy(natural_key, *attributes).agg(
        F.min("src_order").alias("first_seen")
    )
    if not attributes:
        return variants
    first_values = (min_by(name, "first_seen").alias(name) for name in attributes)
    return variants.groupBy(natural_key).agg(
        *first_values, F.min("first_seen").alias("first_seen")
    )


def assign_surrogate_keys(
    members_df: DataFrame, dimension: str, after: Column | int = 0
) -> DataFrame:
    """Assign consecutive surrogate keys in ``first_seen`` order, starting at ``after + 1``."""
    key = surrogate_key(dimension)
    if dimension != DATES:
        return with_surrogate_key(members_df, key, ["first_seen"], after).drop(
            "first_seen"
        )
    # There is at most one row per calendar day, so a single-partition window is safe.
    key_expr = row_number().over(Window.orderBy("first_seen")).cast("long") + after
    return members_df.select(key_expr.alias(key), "*").drop("first_seen")


def get_max_key(stored: DataFrame, dimension: str) -> Column:
    """Return a scalar subquery for a stored dimension's maximum surrogate key, or 0 if it is empty."""
    return stored.agg(coalesce(F.max(surrogate_key(dimension)), lit(0))).scalar()


def build_dimension(lines: DataFrame, dimension: str) -> DataFrame:
    """Build a dimension table with surrogate keys starting at 1. The date dimension omits days without sales."""
    return assign_surrogate_keys(members(lines, dimension), dimension).select(
        *DIMENSION_SCHEMAS[dimension]
    )


def build_new_members(lines: DataFrame, stored: DataFrame, dimension: str) -> DataFrame:
    """Build rows for members missing from a stored dimension, with surrogate keys continuing from its maximum."""
    natural_key = get_natural_key(dimension)
    new_members = lookup_join(
        members(lines, dimension), stored.select(natural_key), [natural_key], "anti"
    )
    return assign_surrogate_keys(
        new_members, dimension, get_max_key(stored, dimension)
    ).select(*DIMENSION_SCHEMAS[dimension])


def build_key_lookup(stored: DataFrame, dimension: str) -> DataFrame:
    """Map each natural key to its surrogate key, using the lowest if manual edits introduced duplicates."""
    key = surrogate_key(dimension)
    return stored.groupBy(get_natural_key(dimension)).agg(F.min(key).alias(key))


def with_dimension_keys(lines: DataFrame, dimensions: Tables) -> DataFrame:
    """Add the surrogate key from each given dimension or key lookup. Unmatched lines get a null key."""
    for name, dimension_df in dimensions.items():
        lines = lookup_join(
            lines,
            dimension_df.select(get_natural_key(name), surrogate_key(name)),
            [get_natural_key(name)],
        )
    return lines


def fact_table(
    lines: DataFrame, dimensions: Tables, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build one fact row per line, with ``src_order`` followed by the twelve fact columns.

    To keep shuffled rows narrow, keys replace strings before the invoice totals join, and amounts are added after it.
    """
    keyed_lines = with_dimension_keys(with_calendar(lines), dimensions)
    facts = with_money(
        with_ticket_value(keyed_lines, invoice_totals(with_money(lines, rules))), rules
    )
    return facts.select("src_order", *WAREHOUSE_SCHEMAS[FACT])


def build_dimensions(
    lines: DataFrame, store: TableWriter | None = None
) -> dict[str, DataFrame]:
    """Build the four dimensions concurrently. If given, ``store`` writes each one and returns the written table."""

    def build(name: str) -> DataFrame:
        dimension_df = build_dimension(lines, name)
        return store(name, dimension_df) if store else dimension_df

    return map_concurrently(lines.sparkSession, build, DIMENSION_SCHEMAS)


def build_star_schema(
    lines: DataFrame, rules: Rules = DEFAULT_RULES
) -> dict[str, DataFrame]:
    """Build all five tables, keyed by name and ready to pass to any writer."""
    lines = stage(lines)
    dimensions = build_dimensions(lines)
    return {**dimensions, FACT: fact_table(lines, dimensions, rules).drop("src_order")}


def with_attributes(
    rows: DataFrame, tables: Tables, dimensions: Iterable[str], how: str = "left"
) -> DataFrame:
    """Add the attributes of the named dimensions by joining on their surrogate keys.

    ``country`` is the country of sale; the customer's country is renamed to ``customer_country``.
    """
    for name in dimensions:
        dimension_df = tables[name]
        if name == CUSTOMERS:
            dimension_df = dimension_df.withColumnRenamed("country", "customer_country")
        rows = lookup_join(rows, dimension_df, [surrogate_key(name)], how)
    return rows


def star_join(tables: Tables) -> DataFrame:
    """One wide row per fact line. A key without a dimension row gives nulls, and the line stays."""
    wide_df = with_attributes(tables[FACT], tables, DIMENSION_SCHEMAS).drop(
        *map(surrogate_key, DIMENSION_SCHEMAS)
    )
    measures = [
        name
        for name in wide_df.columns
        if name in WAREHOUSE_SCHEMAS[FACT] and name != "invoice_id"
    ]
    return wide_df.select(
        *(name for name in wide_df.columns if name not in measures), *measures
    )


def join_sales_to_dates(tables: Tables) -> DataFrame:
    """Inner join the fact table to the date dimension."""
    return tables[FACT].join(tables[DATES], "fecha_key")
