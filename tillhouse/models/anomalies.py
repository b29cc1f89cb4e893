"""Invoice anomaly scoring against each customer's purchase history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    greatest,
    isnotnull,
    lit,
    log,
    log1p,
    sqrt,
    struct,
    var_pop,
)

from tillhouse.functions.money import line_amount, money_sum
from tillhouse.functions.text import normalize_customer_id
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.quantiles import compute_grouped_quantiles
from tillhouse.rules import DEFAULT_RULES, Rules
from tillhouse.scratch import stage
from tillhouse.warehouse import cleaning

ANOMALY_FEATURES = ("value", "length", "quantity", "price", "novelty")

# Weight of the global prior, in invoices. Prevents a short history from understating a customer's variance.
_PRIOR_INVOICES = 5


def score_invoices(lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return one row per customer and sales invoice, with its ``anomaly_score`` and ``main_reason``.

    Uses five features: invoice value, line count, maximum quantity, maximum deviation from a product's median
    price, and the share of products that appear on none of the customer's other invoices. Each ``*_z`` column
    holds the feature's z-score against the customer's other invoices, and the anomaly score is their root mean
    square. A typical invoice scores about 1.
    """
    invoices = stage(_build_invoice_features(lines, rules))
    global_stats = invoices.agg(
        *(
            array(avg(feature), var_pop(feature)).alias(feature)
            for feature in ANOMALY_FEATURES
        )
    ).first()
    customer_stats = invoices.groupBy("customer_id").agg(
        count("*").alias("invoices"),
        *(F.sum(feature).alias(f"{feature}_sum") for feature in ANOMALY_FEATURES),
        *(
            F.sum(col(feature) ** 2).alias(f"{feature}_squares")
            for feature in ANOMALY_FEATURES
        ),
    )
    z_scores = lookup_join(invoices, customer_stats, ["customer_id"]).select(
        "invoice_id",
        "customer_id",
        "line_count",
        "total",
        *(
            _smoothed_z_score(feature, *global_stats[feature]).alias(f"{feature}_z")
            for feature in ANOMALY_FEATURES
        ),
    )
    top_feature = greatest(
        *(
            struct(F.abs(f"{feature}_z").alias("z"), lit(feature).alias("trait"))
            for feature in ANOMALY_FEATURES
        )
    )
    score = sqrt(
        sum(col(f"{feature}_z") ** 2 for feature in ANOMALY_FEATURES)
        / len(ANOMALY_FEATURES)
    )
    return z_scores.withColumns(
        {"anomaly_score": score, "main_reason": top_feature["trait"]}
    )


def _build_invoice_features(lines: DataFrame, rules: Rules) -> DataFrame:
    deduplicated = cleaning.drop_exact_duplicates(
        cleaning.filter_valid_sales(lines.filter(isnotnull("invoice_id")), rules)
    )
    sales = stage(
        cleaning.product_lines(deduplicated, rules).select(
            "invoice_id",
            normalize_customer_id().alias("customer_id"),
            "stock_code",
            "quantity",
            "unit_price",
        )
    )
    median_prices = compute_grouped_quantiles(
        sales, ["stock_code"], "unit_price", {"usual_price": 0.5}
    )
    one_off_flags = sales.groupBy("customer_id", "stock_code").agg(
        (count_distinct("invoice_id") == 1).alias("is_one_off")
    )
    enriched = lookup_join(
        lookup_join(sales, median_prices, ["stock_code"]),
        one_off_flags,
        ["customer_id", "stock_code"],
    )
    total = money_sum(line_amount()).cast("double")
    return enriched.groupBy("invoice_id", "customer_id").agg(
        count("*").alias("line_count"),
        total.alias("total"),
        log1p(total).alias("value"),
        log(count("*")).alias("length"),
        log(F.max("quantity")).alias("quantity"),
        F.max(F.abs(log("unit_price") - log("usual_price"))).alias("price"),
        avg(col("is_one_off").cast("int")).alias("novelty"),
    )


def _smoothed_z_score(
    feature: str, global_mean: float | None, global_variance: float | None
) -> Column:
    """Compute the feature's leave-one-out z-score per customer, using the global distribution as a prior."""
    if not global_variance:
        return lit(0.0)
    value = col(feature)
    weight = col("invoices") - 1 + _PRIOR_INVOICES
    mean = (col(f"{feature}_sum") - value + _PRIOR_INVOICES * global_mean) / weight
    mean_square = (
        col(f"{feature}_squares")
        - value**2
        + _PRIOR_INVOICES * (global_variance + global_mean**2)
    ) / weight
    return (value - mean) / sqrt(
        greatest(mean_square - mean**2, _PRIOR_INVOICES * global_variance / weight)
    )
