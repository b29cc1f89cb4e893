"""Data quality audits of the raw export: revenue reconciliation, distribution drift and duplicate customer IDs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    isnan,
    isnotnull,
    isnull,
    last,
    lit,
    log,
    log2,
    min_by,
    regexp_extract,
    sequence,
    stack,
    struct,
    when,
)

from tillhouse.functions.calendar import calendar_date, month_start, parse_invoice_date
from tillhouse.functions.lines import is_positive, is_return
from tillhouse.functions.money import line_amount, money_sum, sum_or_zero
from tillhouse.functions.text import normalize_country
from tillhouse.operators.frames import decimals_as_doubles, union_all
from tillhouse.operators.joins import lookup_join
from tillhouse.rules import DEFAULT_RULES, Rules
from tillhouse.scratch import stage

# By convention, a population stability index (PSI) above this value indicates a major distribution shift.
DRIFT_ALERT_THRESHOLD = 0.25


def revenue_reconciliation(validated_lines: DataFrame) -> DataFrame:
    """Return monthly line counts and signed amounts for retained lines and those removed by each cleaning rule.

    Each month's rows sum to the raw export totals, and its ``kept`` row matches the warehouse. Lines without a
    valid date have a null month.
    """
    month = month_start(calendar_date(col("invoice_time"))).alias("month_start")
    totals = validated_lines.groupBy(month, "reason", "copies").agg(
        count("*").alias("lines"),
        money_sum(when(~isnan("unit_price"), line_amount())).alias("total"),
    )
    duplicate_count = col("copies") - 1
    original_cols = (
        coalesce("reason", lit("kept")),
        "lines",
        col("total") * lit(1).cast("long"),
    )
    duplicate_cols = (
        lit("duplicate"),
        col("lines") * duplicate_count,
        col("total") * duplicate_count,
    )
    return decimals_as_doubles(
        totals.select(
            "month_start",
            stack(lit(2), *original_cols, *duplicate_cols).alias(
                "outcome", "lines", "total"
            ),
        )
        .filter(col("lines") > 0)
        .groupBy("month_start", "outcome")
        .agg(F.sum("lines").alias("line_count"), F.sum("total").alias("amount"))
    )


def monthly_drift(lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Measure each month's drift in quantity, price, country and line type against the previous non-empty month.

    Drift is measured with the population stability index (PSI). Numeric values are grouped into log2 buckets.
    Each bucket count is smoothed by adding 0.5, so the PSI stays finite when a bucket is empty in either month.

    The result includes every month in the date range, and empty months raise an alert. Lines without a valid date
    are grouped under a null month and raise an alert when their count reaches half the average of non-empty months.
    """
    line_type = (
        when(is_return(rules), "return")
        .when(isnull("customer_id"), "anonymous")
        .otherwise("sale")
    )
    features = {
        "quantity": _log2_bucket("quantity"),
        "unit_price": _log2_bucket("unit_price"),
        "kind": line_type,
    }
    month = month_start(calendar_date(parse_invoice_date(rules=rules))).alias(
        "month_start"
    )
    counts = stage(
        lines.groupBy(
            month, "country", *(value.alias(name) for name, value in features.items())
        )
        .count()
        .withColumns(
            {
                "country": normalize_country(),
                **{name: col(name).cast("string") for name in features},
            }
        )
        .unpivot(["month_start", "count"], None, "trait", "band")
    )
    months = stage(_monthly_totals_with_previous(counts.filter(col("trait") == "kind")))
    month_pairs = months.filter(col("line_count") > 0).select(
        "month_start", "previous_month"
    )
    previous_counts = counts.withColumnsRenamed(
        {"month_start": "previous_month", "count": "before"}
    )
    baseline_counts = previous_counts.join(month_pairs, "previous_month")
    bucket_counts = (
        union_all([counts, baseline_counts])
        .groupBy("month_start", "trait", "band")
        .agg(sum_or_zero("count").alias("now"), sum_or_zero("before").alias("before"))
    )
    # Each window partition has only one row per bucket or country.
    feature_window = Window.partitionBy("month_start", "trait")
    share, prev_share = (
        (col(name) + 0.5) / F.sum(col(name) + 0.5).over(feature_window)
        for name in ("now", "before")
    )
    psi_terms = bucket_counts.withColumn(
        "shift", (share - prev_share) * log(share / prev_share)
    )
    psi_scores = psi_terms.groupBy("month_start", "trait").agg(
        F.sum("shift").alias("stability_index")
    )
    month_feature_grid = months.withColumn(
        "trait", explode(lit([*features, "country"]))
    )
    psi = when(isnotnull("previous_month"), col("stability_index"))
    return lookup_join(month_feature_grid, psi_scores, ["month_start", "trait"]).select(
        "month_start",
        "trait",
        "line_count",
        "previous_month",
        "previous_line_count",
        psi.alias("stability_index"),
        coalesce(psi > DRIFT_ALERT_THRESHOLD, "lacks_dates").alias("alert"),
    )


def split_customer_ids(sales_lines: DataFrame) -> DataFrame:
    """Find duplicate customers whose IDs format the same number differently, such as ``12`` and ``12.0``.

    Return one row per ID with its sales totals and the ``surviving_id`` to merge it into, which is the first seen.
    """
    id_stats = stage(
        sales_lines.groupBy("customer_id")
        .agg(
            F.min("src_order").alias("first_seen"),
            count("*").alias("line_count"),
            money_sum(line_amount()).cast("double").alias("revenue"),
        )
        .withColumn("number", regexp_extract("customer_id", r"\A0*(\d+)(?:\.0*)?\z", 1))
        .filter(col("number") != "")
    )
    canonical_ids = (
        id_stats.groupBy("number")
        .agg(
            min_by("customer_id", "first_seen").alias("surviving_id"),
            count("*").alias("ids"),
        )
        .filter(col("ids") > 1)
    )
    return lookup_join(id_stats, canonical_ids, ["number"], "inner").select(
        "customer_id", "surviving_id", "line_count", "revenue"
    )


def _monthly_totals_with_previous(counts: DataFrame) -> DataFrame:
    """Return line counts for each month and its previous non-empty month.

    The unpartitioned windows process only one row per month.
    """
    month = col("month_start")
    line_count = col("line_count")
    month_range = counts.agg(
        sequence(F.min(month), F.max(month), expr("INTERVAL 1 MONTH")).alias("months")
    )
    gap_filled = union_all(
        [counts, month_range.select(explode("months").alias("month_start"))]
    )
    month_window = Window.orderBy(month)
    non_empty_month = when(
        month.isNotNull() & (line_count > 0), struct(month, line_count)
    )
    previous = last(non_empty_month, ignorenulls=True).over(
        month_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    unbounded_window = month_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    average = avg(non_empty_month["line_count"]).over(unbounded_window)
    return (
        gap_filled.groupBy(month)
        .agg(sum_or_zero("count").alias("line_count"))
        .withColumns(
            {
                "previous_month": previous["month_start"],
                "previous_line_count": previous["line_count"],
                "lacks_dates": when(
                    month.isNull(), 2 * line_count >= coalesce(average, lit(0))
                ).otherwise(line_count == 0),
            }
        )
    )


def _log2_bucket(column: str) -> Column:
    """Return ``floor(log2(value))`` for positive values, and null otherwise."""
    # The epsilon prevents floating-point error from putting an exact power of two in the bucket below.
    return when(is_positive(column), floor(log2(column) + 1e-9))
