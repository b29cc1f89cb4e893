"""Four-week forecasts for multiple time series, such as revenue by region or units by product.

Individual series are too noisy to estimate seasonality, so they share trend, month and weekday effects fitted to
their daily total. Only the level is estimated per series, from its recent sales relative to those shared effects.
"""

import datetime
import logging

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    date_add,
    datediff,
    least,
    lit,
    posexplode,
    when,
)

from tillhouse.functions.money import money_sum, sum_or_zero
from tillhouse.models.evaluation import report
from tillhouse.operators.frames import create_small_dataframe
from tillhouse.operators.joins import lookup_join
from tillhouse.scratch import stage

logger = logging.getLogger(__name__)

HORIZON_DAYS = 28

# Half-life of the exponential decay applied to past sales when estimating the level.
HALF_LIFE_DAYS = 120


def forecast_daily_revenue(sales: DataFrame) -> DataFrame:
    """Return daily forecast, actual and baseline revenue per region for the last 28 days."""
    return _backtest(
        sales, "region_key", money_sum("revenue").cast("double"), 1
    ).select(
        "region_key",
        "date",
        *(
            col(name).alias(f"{name}_revenue")
            for name in ("actual", "baseline", "forecast")
        ),
    )


def forecast_weekly_units(sales: DataFrame) -> DataFrame:
    """Return weekly forecast, actual and baseline units per product for the last four weeks."""
    return _backtest(sales, "producto_key", F.sum("quantity"), 7).select(
        "producto_key",
        col("step").alias("week_no"),
        *(
            col(name).alias(f"{name}_units")
            for name in ("actual", "baseline", "forecast")
        ),
    )


def evaluate_forecasts(forecasts: DataFrame, target: str) -> DataFrame:
    """Report the sum of squared errors in ``revenue`` or ``units`` for the model, baseline and zero forecasts."""
    actual = col(f"actual_{target}")
    return report(
        forecasts,
        squared_error=F.sum((col(f"forecast_{target}") - actual) ** 2),
        baseline_squared_error=F.sum((col(f"baseline_{target}") - actual) ** 2),
        zero_squared_error=F.sum(actual**2),
    )


def _backtest(sales: DataFrame, key: str, amount: Column, step_days: int) -> DataFrame:
    """Forecast the last 28 days from earlier data, in steps of ``step_days``. Day 0 is the cutoff."""
    series_totals = stage(sales.groupBy(key, "date").agg(amount.alias("amount")))
    # Collects only one row per calendar day.
    daily_totals = dict(series_totals.groupBy("date").agg(F.sum("amount")).collect())
    cutoff = max(daily_totals, default=datetime.date(1970, 1, 1)) - datetime.timedelta(
        days=HORIZON_DAYS
    )
    past_factors, future_factors = _fit_seasonality(
        {date: total for date, total in daily_totals.items() if date <= cutoff}, cutoff
    )
    decay = 0.5 ** (1 / HALF_LIFE_DAYS)
    exposure_by_age = np.cumsum(
        past_factors[::-1] * decay ** np.arange(len(past_factors))
    )
    exposures = create_small_dataframe(
        sales.sparkSession, enumerate(exposure_by_age), "age int, exposure double"
    )

    day = datediff("date", lit(cutoff))
    # Start the exposure period four weeks before a series' first sale so that a single sale doesn't inflate its level.
    age = least(HORIZON_DAYS - F.min(day), lit(len(past_factors) - 1))
    series_stats = (
        series_totals.filter(day <= 0)
        .groupBy(key)
        .agg(
            F.sum(col("amount") * F.pow(lit(decay), -day)).alias("recent"),
            (
                sum_or_zero(when(day > -HORIZON_DAYS, col("amount")))
                / (HORIZON_DAYS // step_days)
            ).alias("baseline"),
            age.alias("age"),
        )
    )
    step_factors = posexplode(
        lit(future_factors.reshape(-1, step_days).sum(axis=1).tolist())
    ).alias("index", "pattern")
    forecasts = (
        lookup_join(series_stats, exposures, ["age"])
        .select(
            key,
            "baseline",
            (col("recent") / col("exposure")).alias("level"),
            step_factors,
        )
        .select(
            key,
            (col("index") + 1).alias("step"),
            date_add(lit(cutoff), col("index") * step_days + 1).alias("date"),
            "baseline",
            (col("level") * col("pattern")).alias("forecast"),
        )
    )
    step = ceil(day / step_days).cast("int").alias("step")
    actuals = (
        series_totals.filter(day > 0)
        .groupBy(key, step)
        .agg(F.sum("amount").alias("actual"))
    )
    return forecasts.join(actuals, [key, "step"], "left").fillna({"actual": 0})


def _fit_seasonality(
    daily_totals: dict[datetime.date, float], cutoff: datetime.date
) -> tuple[np.ndarray, np.ndarray]:
    """Return daily trend and seasonality factors up to the cutoff and over the forecast horizon.

    Fits a Poisson regression with one row per calendar day. The ridge penalty keeps unseen months neutral.
    """
    days = pd.period_range(
        min(daily_totals, default=cutoff),
        cutoff + datetime.timedelta(days=HORIZON_DAYS),
        freq="D",
    )
    train_days = len(days) - HORIZON_DAYS
    observed = np.zeros(train_days)
    observed[[train_days - 1 - (cutoff - date).days for date in daily_totals]] = list(
        daily_totals.values()
    )
    observed /= observed.mean() or 1
    years = (np.arange(len(days)) - train_days) / 365
    design_matrix = np.column_stack(
        [np.ones(len(days)), years, np.eye(7)[days.weekday], np.eye(12)[days.month - 1]]
    )
    x_train = design_matrix[:train_days]
    weights = np.zeros(design_matrix.shape[1])
    for _ in range(100):
        expected = np.exp(x_train @ weights)
        hessian = (x_train.T * expected) @ x_train + np.eye(len(weights))
        step = np.linalg.solve(hessian, x_train.T @ (observed - expected) - weights)
        weights += step / max(1, np.abs(step).max())
        if np.abs(step).max() < 1e-10:
            break
    else:
        logger.warning(
            "The calendar pattern was still changing by %g when its fit was stopped",
            np.abs(step).max(),
        )
    factors = np.exp(design_matrix @ weights)
    return factors[:train_days], factors[train_days:]
