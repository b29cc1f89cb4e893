"""Post-load metrics and integrity checks for the warehouse, since its storage layer enforces no constraints."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count_distinct,
    explode,
    greatest,
    isnan,
    isnotnull,
    isnull,
    lit,
    posexplode,
    struct,
    to_json,
    when,
)

from tillhouse.errors import DataQualityError
from tillhouse.functions.display import format_count, format_money, format_percent
from tillhouse.functions.money import line_amount, money_sum, ratio, sum_or_zero
from tillhouse.operators.frames import create_small_dataframe, union_all
from tillhouse.operators.joins import lookup_join
from tillhouse.schemas import (
    CUSTOMERS,
    DATES,
    DIMENSION_SCHEMAS,
    FACT,
    PRODUCTS,
    REGIONS,
    Tables,
    get_natural_key,
    surrogate_key,
)
from tillhouse.scratch import stage
from tillhouse.warehouse.enrichment import invoice_totals

# Amounts that differ by more than this are reported as a mismatch.
AMOUNT_TOLERANCE = 0.001

_DIMENSION_LABELS = {
    PRODUCTS: "product",
    CUSTOMERS: "customer",
    DATES: "date",
    REGIONS: "region",
}


def null_cell_count(table: DataFrame) -> Column:
    """Return an aggregate expression that counts null or NaN cells across all of the table's columns."""
    null_flags = (
        isnull(name) | isnan(name) if data_type == "double" else isnull(name)
        for name, data_type in table.dtypes
    )
    return sum_or_zero(sum(flag.cast("int") for flag in null_flags))


def build_kpi_summary(fact: DataFrame) -> DataFrame:
    """Compute the six fact table KPIs. Ticket value is averaged over lines, so invoices are weighted by line count."""
    # Sum exactly in millionths so a constant margin is preserved; averaging doubles accumulates rounding error.
    mean_margin = ratio(
        money_sum(col("gross_margin_pct") * 1e6), F.count("gross_margin_pct") * 1e6
    )
    return fact.agg(
        F.count("*").alias("line_count"),
        money_sum("revenue").cast("double").alias("revenue"),
        money_sum("gross_profit").cast("double").alias("gross_profit"),
        mean_margin.alias("mean_margin"),
        ratio(money_sum("ticket_value"), F.count("ticket_value")).alias(
            "line_weighted_ticket"
        ),
        null_cell_count(fact).alias("null_cells"),
    )


def quality_report(fact: DataFrame) -> DataFrame:
    """Return a single row with the KPIs as numeric values and formatted strings."""
    return build_kpi_summary(fact).withColumns(
        {
            "line_count_text": format_count(col("line_count")),
            "revenue_text": format_money(col("revenue")),
            "gross_profit_text": format_money(col("gross_profit")),
            "margin_text": format_percent(col("mean_margin")),
            "ticket_text": format_money(col("line_weighted_ticket")),
        }
    )


def count_table_rows(tables: Tables) -> DataFrame:
    """Return the row count of each table."""
    row_markers = [
        table.select(lit(name).alias("table_name"), lit(1).alias("rows"))
        for name, table in tables.items()
    ]
    zero_counts = create_small_dataframe(
        row_markers[0].sparkSession,
        ((name, 0) for name in tables),
        "table_name string, rows int",
    )
    return (
        union_all([*row_markers, zero_counts])
        .groupBy("table_name")
        .agg(F.sum("rows").alias("row_count"))
    )


def summarize_tables(tables: Tables) -> DataFrame:
    """Return each table's row count and null cell count, plus total revenue for the fact table."""
    return union_all(
        table.agg(
            lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            null_cell_count(table).alias("null_cells"),
            (money_sum("revenue") if name == FACT else lit(None))
            .cast("double")
            .alias("revenue"),
        )
        for name, table in tables.items()
    )


def require_no_orphans(tables: Tables) -> None:
    """Fail if a foreign key in the fact table is null or has no dimension row. Only distinct keys are shuffled."""
    dimension_names = list(DIMENSION_SCHEMAS)
    fact_keys = tables[FACT].select(
        posexplode(array(*map(surrogate_key, dimension_names))).alias(
            "dimension", "key"
        )
    )
    dimension_keys = (
        tables[name]
        .select(lit(index), surrogate_key(name), lit(True))
        .toDF("dimension", "key", "is_known")
        for index, name in enumerate(dimension_names)
    )
    match_counts = (
        union_all([fact_keys, *dimension_keys])
        .groupBy("dimension", "key")
        .agg(F.count("is_known").alias("members"))
    )
    if orphan := match_counts.filter("members = 0 OR key IS NULL").first():
        raise DataQualityError(
            f"{FACT} has keys without a dimension row, such as {orphan.key} in {dimension_names[orphan[0]]}"
        )


def require_unique_keys(dimensions: Tables, without_gaps: bool = False) -> None:
    """Fail on duplicate surrogate or non-null natural keys. With ``without_gaps``, surrogate keys must be 1 to n."""
    keys = union_all(
        table.select(
            lit(name).alias("name"),
            col(surrogate_key(name)).alias("key"),
            col(get_natural_key(name)).cast("string").alias("member"),
        )
        for name, table in dimensions.items()
    )
    key_stats = keys.groupBy("name").agg(
        F.count("*"),
        F.count("*") - count_distinct("key"),
        F.count("member") - count_distinct("member"),
        F.min("key"),
        F.max("key"),
    )
    for (
        name,
        row_count,
        duplicate_keys,
        duplicate_members,
        min_key,
        max_key,
    ) in key_stats.collect():
        if duplicate_keys or duplicate_members:
            raise DataQualityError(
                f"{name} repeats {duplicate_keys} keys and {duplicate_members} members"
            )
        if without_gaps and (min_key, max_key) != (1, row_count):
            raise DataQualityError(
                f"the {row_count} keys of {name} run from {min_key} to {max_key}"
            )


def with_invoice_total(fact: DataFrame) -> DataFrame:
    """Add ``invoice_total``, the expected ``ticket_value`` for each line."""
    return lookup_join(
        fact,
        stage(invoice_totals(fact).withColumnRenamed("ticket_value", "invoice_total")),
        ["invoice_id"],
    )


def build_line_checks() -> dict[str, Column]:
    """Return the failure conditions for fact lines, keyed by check name. They require the ``invoice_total`` column."""

    def is_mismatch(column_name: str, expected: Column) -> Column:
        return isnull(column_name) | (
            F.abs(col(column_name) - expected) > AMOUNT_TOLERANCE
        )

    return {
        "missing_invoice": isnull("invoice_id"),
        "revenue_mismatch": is_mismatch("revenue", line_amount()),
        "profit_mismatch": is_mismatch("gross_profit", col("revenue") - col("cogs")),
        "ticket_mismatch": isnotnull("invoice_id")
        & is_mismatch("ticket_value", col("invoice_total")),
    }


def integrity_findings(tables: Tables) -> DataFrame:
    """Return one finding per row and failed check, with the row serialized as JSON. A row may fail several checks."""
    fact = tables[FACT]
    flagged_fact, orphan_checks = _mark_orphans(
        {**tables, FACT: with_invoice_total(fact)}
    )
    checks = {**orphan_checks, **build_line_checks()}
    failed_checks = array_compact(
        array(*(when(condition, name) for name, condition in checks.items()))
    )
    invalid_lines = flagged_fact.filter(greatest(*checks.values()))
    findings = [
        _format_findings(invalid_lines, explode(failed_checks), FACT, fact.columns)
    ]
    for name in DIMENSION_SCHEMAS:
        key = surrogate_key(name)
        unused_members = tables[name].join(fact.select(key).distinct(), key, "anti")
        findings.append(
            _format_findings(
                unused_members,
                lit(f"unused_{_DIMENSION_LABELS[name]}"),
                name,
                unused_members.columns,
            )
        )
    return union_all(findings)


def build_integrity_report(tables: Tables, findings: DataFrame) -> DataFrame:
    """Return one row per check with the number of rows checked and the number of violations."""
    row_count = F.count("*")
    fact_checks = [f"orphan_{label}" for label in _DIMENSION_LABELS.values()] + list(
        build_line_checks()
    )
    count_exprs = {
        FACT: {
            **dict.fromkeys(fact_checks, row_count),
            "ticket_mismatch": F.count("invoice_id"),
        }
    }
    count_exprs |= {
        name: {f"unused_{label}": row_count}
        for name, label in _DIMENSION_LABELS.items()
    }
    checked_counts = [
        tables[name]
        .agg(*(count.alias(check) for check, count in counts.items()))
        .unpivot([], list(counts), "check_name", "checked")
        for name, counts in count_exprs.items()
    ]
    return (
        union_all(
            [*checked_counts, findings.select("check_name", lit(1).alias("violations"))]
        )
        .groupBy("check_name")
        .agg(
            F.sum("checked").alias("checked"), F.count("violations").alias("violations")
        )
        .withColumn("passed", col("violations") == 0)
    )


def _mark_orphans(tables: Tables) -> tuple[DataFrame, dict[str, Column]]:
    flagged_fact, orphan_checks = tables[FACT], {}
    for name, label in _DIMENSION_LABELS.items():
        key = surrogate_key(name)
        flagged_fact = lookup_join(
            flagged_fact,
            tables[name].select(key, lit(True).alias(f"has_{label}")),
            [key],
        )
        orphan_checks[f"orphan_{label}"] = isnull(f"has_{label}")
    return flagged_fact, orphan_checks


def _format_findings(
    failed_rows: DataFrame, check_name: Column, table_name: str, columns: list[str]
) -> DataFrame:
    row_json = to_json(struct(*columns), {"ignoreNullFields": "false"})
    return failed_rows.select(
        check_name.alias("check_name"),
        lit(table_name).alias("table_name"),
        row_json.alias("row"),
    )
