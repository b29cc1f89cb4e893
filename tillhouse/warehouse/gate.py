"""Data quality gate: dry-run the load on each sales file to detect unusable files before any table changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, isnull, when

from tillhouse.errors import DataQualityError
from tillhouse.functions.calendar import calendar_date
from tillhouse.functions.lines import first_matching_condition
from tillhouse.functions.money import line_amount, money_sum
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.quantiles import compute_grouped_quantiles
from tillhouse.rules import DEFAULT_RULES, Rules
from tillhouse.scratch import stage
from tillhouse.warehouse import cleaning

USABLE = "usable"


def assess_file_quality(
    lines: DataFrame, file_report: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Report the outcome of loading each file in isolation, with deduplication and quartiles computed per file.

    ``lines`` and ``file_report`` are the accepted lines and the file report of an input batch. A file's ``verdict`` is
    ``bad_header``, ``no_lines``, ``nothing_kept`` or ``usable``. It is ``strict_ok`` if it is usable and has no invalid
    date on a line that passes the earlier rules.
    """
    validated = stage(
        cleaning.apply_row_rules(lines, rules).drop(
            "invoice_date", *cleaning.TEXT_FIELDS
        )
    )
    is_quantity_outlier = expr("quantity > quantity_fence")
    is_price_outlier = expr("unit_price > unit_price_fence")
    sales = validated.filter(isnull("reason"))
    quantity_fences = _compute_file_fences(sales, "quantity", rules)
    price_fences = _compute_file_fences(
        lookup_join(sales, quantity_fences, ["file_name"]).filter(~is_quantity_outlier),
        "unit_price",
        rules,
    )
    lines_with_fences = lookup_join(
        validated, quantity_fences.join(price_fences, "file_name"), ["file_name"]
    )

    is_valid = isnull("reason")
    valid_sale_date = when(is_valid, calendar_date(col("invoice_time")))
    file_stats = (
        cleaning.apply_outlier_rules(
            lines_with_fences, is_quantity_outlier, is_price_outlier
        )
        .groupBy("file_name")
        .agg(
            count_if(col("reason") == "bad_date").alias("bad_dates"),
            count_if(is_valid).alias("kept_lines"),
            money_sum(when(is_valid, line_amount())).cast("double").alias("revenue"),
            F.min(valid_sale_date).alias("first_date"),
            F.max(valid_sale_date).alias("last_date"),
        )
    )
    is_usable = col("kept_lines") > 0
    verdict_conditions = {
        "bad_header": ~col("header_ok"),
        "no_lines": col("loaded_lines") == 0,
        "nothing_kept": ~is_usable,
        USABLE: is_usable,
    }
    all_files = file_report.join(file_stats, "file_name", "left").fillna(0)
    return all_files.withColumn(
        "verdict", first_matching_condition(verdict_conditions)
    ).select(
        "file_name",
        "verdict",
        ((col("verdict") == USABLE) & (col("bad_dates") == 0)).alias("strict_ok"),
        (col("loaded_lines") + col("failed_lines")).alias("data_lines"),
        col("loaded_lines").alias("parsed_lines"),
        *file_stats.columns[1:],
    )


def admit(lines: DataFrame, verdicts: DataFrame, strict: bool = False) -> DataFrame:
    """Return the lines of usable files. Fail if no file is usable or, with ``strict``, if any isn't ``strict_ok``."""
    usable_files = verdicts.filter(col("verdict") == USABLE)
    if usable_files.isEmpty():
        raise DataQualityError("nothing was loaded, as no delivered file is usable")
    if strict and (
        failed_file := verdicts.filter("NOT strict_ok").orderBy("file_name").first()
    ):
        reason = (
            f"{failed_file.bad_dates} bad dates"
            if failed_file.verdict == USABLE
            else f"the verdict {failed_file.verdict}"
        )
        raise DataQualityError(
            f"nothing was loaded, as {failed_file.file_name} has {reason}"
        )
    return lookup_join(lines, usable_files.select("file_name"), ["file_name"], "semi")


def _compute_file_fences(lines: DataFrame, measure: str, rules: Rules) -> DataFrame:
    quartiles = compute_grouped_quantiles(
        lines, ["file_name"], measure, {"q1": 0.25, "q3": 0.75}
    )
    fence = col("q3") + rules.iqr_multiplier * (col("q3") - col("q1"))
    return stage(quartiles.select("file_name", fence.alias(f"{measure}_fence")))
