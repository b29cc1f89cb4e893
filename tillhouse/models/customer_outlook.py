"""Customer churn and revenue prediction.

Both models train on two historical customer snapshots whose labels were known by the cutoff: one horizon before
the cutoff, for the most recent data, and one year before it, to match the season.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count_if,
    explode,
    greatest,
    lit,
    log1p,
    var_pop,
    when,
)

from tillhouse.functions.money import money_sum, sum_or_zero
from tillhouse.models.classifier import compute_roc_auc, fit_logistic_regression
from tillhouse.models.evaluation import report, with_days_ago
from tillhouse.operators.frames import decimals_as_doubles
from tillhouse.rules import DEFAULT_RULES, Rules
from tillhouse.scratch import stage

_DAYS_PER_YEAR = 365

# Rates are computed over at least this many days so that a single purchase doesn't inflate a new customer's rate.
_WARMUP_DAYS = 90

# Search grid for the revenue forecast's scale factor.
_SCALES = [step / 20 for step in range(41)]


def predict_churn(sales: DataFrame, horizon_days: int = 90) -> DataFrame:
    """Predict the probability of no further purchase for customers known ``horizon_days`` before the latest sale."""
    train_df, test_df = _build_snapshots(sales, horizon_days)
    churned = ~col("buys_again")
    return test_df.select(
        "cliente_key",
        "recency_days",
        "purchase_days",
        churned.alias("churned"),
        fit_logistic_regression(train_df, _feature_columns(), churned).alias(
            "churn_probability"
        ),
    )


def churn_report(predictions: DataFrame) -> DataFrame:
    """Report ROC AUC against a recency-only baseline, and mean squared error against the best constant predictor."""
    label = col("churned").cast("int")
    errors = report(
        predictions,
        mean_squared_error=avg((col("churn_probability") - label) ** 2),
        constant_mean_squared_error=var_pop(label),
    )
    score_cols = {"roc_auc": "churn_probability", "recency_roc_auc": "recency_days"}
    return compute_roc_auc(predictions, "churned", score_cols).unionByName(errors)


def predict_value(
    sales: DataFrame, horizon_days: int = 180, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Predict revenue over the horizon for each customer known ``horizon_days`` before the latest sale.

    The forecast targets the median, which minimizes absolute error. It is 0 when the repurchase probability is
    below 0.5, and increases with that probability towards the customer's historical spend rate, multiplied by
    the scale factor with the lowest training error.
    """
    train_df, test_df = _build_snapshots(sales, horizon_days)
    repurchase_probability = fit_logistic_regression(
        train_df, _feature_columns(), col("buys_again")
    )
    run_rate_revenue = (
        col("revenue") * horizon_days / (col("tenure_days") + _WARMUP_DAYS)
    )
    unscaled = greatest(2 * repurchase_probability - 1, lit(0.0)) * run_rate_revenue
    error_exprs = (
        sum_or_zero(F.abs(col("unscaled") * scale - col("actual_revenue")))
        for scale in _SCALES
    )
    total_errors = train_df.withColumn("unscaled", unscaled).agg(*error_exprs).first()
    _, scale = min(
        zip(total_errors, _SCALES),
        key=lambda candidate: (candidate[0], abs(candidate[1] - 1)),
    )
    return test_df.select(
        "cliente_key",
        "previous_revenue",
        "actual_revenue",
        (unscaled * scale).alias("predicted_revenue"),
    ).withColumn("predicted_profit", col("predicted_revenue") * rules.margin)


def evaluate_value_predictions(predictions: DataFrame) -> DataFrame:
    """Report mean absolute error for the model and for the previous-period and zero baselines."""
    actual = col("actual_revenue")
    return report(
        predictions,
        mean_absolute_error=avg(F.abs(col("predicted_revenue") - actual)),
        previous_period_error=avg(F.abs(col("previous_revenue") - actual)),
        zero_error=avg(actual),
    )


def _build_snapshots(
    sales: DataFrame, horizon_days: int
) -> tuple[DataFrame, DataFrame]:
    """Build customer snapshots at the training dates and at the cutoff, labelled with the next horizon's outcomes."""
    purchases = stage(
        sales.groupBy("cliente_key", "date").agg(money_sum("revenue").alias("revenue"))
    )
    snapshot_offsets = sorted(
        {
            horizon_days,
            2 * horizon_days,
            horizon_days + max(horizon_days, _DAYS_PER_YEAR),
        }
    )
    age_days = col("days_ago") - col("moment")
    is_past = age_days >= 0
    snapshots = stage(
        with_days_ago(purchases)
        .withColumn("moment", explode(lit(snapshot_offsets)))
        .filter(age_days >= -horizon_days)
        .groupBy("moment", "cliente_key")
        .agg(
            F.min(when(is_past, age_days)).alias("recency_days"),
            F.max(age_days).alias("tenure_days"),
            count_if(is_past).alias("purchase_days"),
            count_if(is_past & (age_days < 90)).alias("days_in_quarter"),
            count_if(is_past & (age_days < _DAYS_PER_YEAR)).alias("days_in_year"),
            F.sum(when(is_past, col("revenue"))).alias("revenue"),
            sum_or_zero(
                when(is_past & (age_days < horizon_days), col("revenue"))
            ).alias("previous_revenue"),
            bool_or(~is_past).alias("buys_again"),
            sum_or_zero(when(~is_past, col("revenue"))).alias("actual_revenue"),
        )
        .filter(col("purchase_days") > 0)
        .transform(decimals_as_doubles)
    )
    return snapshots.filter(col("moment") > horizon_days), snapshots.filter(
        col("moment") == horizon_days
    )


def _feature_columns() -> list[Column]:
    recency = col("recency_days")
    purchase_rate = col("purchase_days") / (col("tenure_days") - recency + _WARMUP_DAYS)
    missed_purchases = recency * purchase_rate
    count_features = (
        recency,
        "purchase_days",
        "tenure_days",
        "days_in_quarter",
        "days_in_year",
        missed_purchases,
    )
    return [recency / _DAYS_PER_YEAR, *map(log1p, count_features)]
