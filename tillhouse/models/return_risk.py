"""Predict the probability that the customer returns a sale line's product within 30 days.

Features are the sale quantity and the return history of the customer, the product and the customer-product pair.
To match inference and avoid leakage, training features use only outcomes known before the training period began.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    datediff,
    isnotnull,
    lit,
    log,
    log1p,
)

from tillhouse.analytics.returns import (
    PURCHASE_KEY,
    RETURN_WINDOW_HOURS,
    returned_sales,
)
from tillhouse.functions.calendar import calendar_date
from tillhouse.models.classifier import compute_roc_auc, fit_logistic_regression
from tillhouse.models.evaluation import report
from tillhouse.operators.joins import lookup_join
from tillhouse.scratch import stage

TEST_DAYS = 90
TRAINING_DAYS = 150

_RETURN_WINDOW_DAYS = RETURN_WINDOW_HOURS // 24
_HISTORY_KEYS = {
    "customer": ["customer_id"],
    "product": ["stock_code"],
    "purchase": PURCHASE_KEY,
}

# Historical return rates are smoothed with a prior of this many sales at the global return rate.
_PRIOR_SALES = 30


def predict_returns(movements: DataFrame, last_date: Column) -> DataFrame:
    """Return the label and predicted probability for each sale in the 90 days ending 30 days before ``last_date``."""
    staged_movements = stage(
        movements.withColumn(
            "days_ago", datediff(last_date, calendar_date(col("invoice_time")))
        )
    )
    labels = returned_sales(staged_movements).withColumn("returned", lit(True))
    sales = stage(
        staged_movements.filter(~col("is_return"))
        .join(labels, "src_order", "left")
        .select(
            "src_order",
            *PURCHASE_KEY,
            "units",
            "days_ago",
            isnotnull("returned").alias("returned"),
        )
    )
    test_start = _RETURN_WINDOW_DAYS + TEST_DAYS
    # Train only on sales whose return window closed before the test period starts.
    train_end = test_start + _RETURN_WINDOW_DAYS
    features = [
        log("units"),
        *(
            col(f"{name}_{suffix}")
            for name in _HISTORY_KEYS
            for suffix in ("risk", "volume")
        ),
    ]
    probability = fit_logistic_regression(
        _with_history_features(sales, train_end, train_end + TRAINING_DAYS),
        features,
        col("returned"),
    )
    test_df = _with_history_features(sales, _RETURN_WINDOW_DAYS, test_start)
    return test_df.select(
        "src_order", "returned", probability.alias("return_probability")
    )


def evaluate_return_predictions(predictions: DataFrame) -> DataFrame:
    """Report ROC AUC and calibration (mean predicted probability versus the observed return rate)."""
    calibration = report(
        predictions,
        mean_probability=avg("return_probability"),
        share_returned=avg(col("returned").cast("int")),
    )
    return compute_roc_auc(
        predictions, "returned", {"roc_auc": "return_probability"}
    ).unionByName(calibration)


def _with_history_features(
    sales: DataFrame, min_days_ago: int, max_days_ago: int
) -> DataFrame:
    """Return sales in ``[min_days_ago, max_days_ago)`` with return history features as of the period start."""
    history = sales.filter(col("days_ago") >= max_days_ago + _RETURN_WINDOW_DAYS)
    sale_count, return_count, oldest_days_ago = history.agg(
        count("*"), count_if("returned"), F.max("days_ago")
    ).first()
    global_rate = (return_count + 1) / (sale_count + 2)
    history_years = (
        (oldest_days_ago - max_days_ago - _RETURN_WINDOW_DAYS + 1) / 365
        if sale_count
        else 1
    )
    log_relative_risk = log(
        (count_if("returned") / global_rate + _PRIOR_SALES)
        / (count("*") + _PRIOR_SALES)
    )
    period_sales = sales.filter(col("days_ago").between(min_days_ago, max_days_ago - 1))
    for name, keys in _HISTORY_KEYS.items():
        history_features = history.groupBy(*keys).agg(
            log_relative_risk.alias(f"{name}_risk"),
            log1p(count("*") / history_years).alias(f"{name}_volume"),
        )
        period_sales = lookup_join(period_sales, history_features, keys)
    return period_sales.fillna(0.0)
