"""Model training jobs. Jobs that evaluate on holdout data also write an evaluation report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.calendar import calendar_date, parse_invoice_date
from tillhouse.models import (
    anomalies,
    categories,
    customer_outlook,
    forecast,
    recommendations,
    segments,
)
from tillhouse.models.return_risk import predict_returns, evaluate_return_predictions
from tillhouse.plans import inputs
from tillhouse.rules import DEFAULT_RULES, Rules
from tillhouse.schemas import PRODUCTS
from tillhouse.sources.tables import read_table, write_table


def customer_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value (RFM)."""
    customers = segments.segment_customers(inputs.read_dated_sales(spark, data_dir))
    write_table(segments.segment_report(customers), output_dir, "segment_report")
    return customers


def churn_prediction(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict customer churn (no purchase in the next 90 days) and evaluate on the latest period."""
    predictions = customer_outlook.predict_churn(
        inputs.read_dated_sales(spark, data_dir)
    )
    write_table(customer_outlook.churn_report(predictions), output_dir, "churn_report")
    return predictions


def customer_value_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Predict each customer's revenue and profit over the next 180 days and evaluate on the latest period."""
    predictions = customer_outlook.predict_value(
        inputs.read_dated_sales(spark, data_dir), rules=rules
    )
    write_table(
        customer_outlook.evaluate_value_predictions(predictions),
        output_dir,
        "customer_value_report",
    )
    return predictions


def product_recommendations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recommend ten products each customer hasn't purchased and evaluate on the customer's last visit."""
    recommended_products, report = recommendations.recommend(
        inputs.read_dated_sales(spark, data_dir)
    )
    write_table(report, output_dir, "recommendation_report")
    return recommended_products


def daily_revenue_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast each region's daily revenue four weeks ahead and backtest on the latest four weeks."""
    forecasts = forecast.forecast_daily_revenue(
        inputs.read_dated_sales(spark, data_dir)
    )
    forecasts = write_table(forecasts, output_dir, "revenue_forecast")
    write_table(
        forecast.evaluate_forecasts(forecasts, "revenue"),
        output_dir,
        "revenue_forecast_report",
    )
    return forecasts


def product_demand_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast each product's weekly unit sales four weeks ahead and backtest on the latest four weeks."""
    forecasts = forecast.forecast_weekly_units(inputs.read_dated_sales(spark, data_dir))
    forecasts = write_table(forecasts, output_dir, "demand_forecast")
    write_table(
        forecast.evaluate_forecasts(forecasts, "units"),
        output_dir,
        "demand_forecast_report",
    )
    return forecasts


def return_risk(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Predict which sale lines will be followed by a return within 30 days and evaluate on a later period."""
    valid_lines = (
        inputs.raw_lines(spark, data_dir)
        .dropna(subset=["customer_id", "stock_code"])
        .filter("quantity != 0")
    )
    last_date = valid_lines.agg(
        calendar_date(F.max(parse_invoice_date(rules=rules)))
    ).scalar()
    movements = inputs.read_movements(spark, data_dir, rules)
    predictions = write_table(
        predict_returns(movements, last_date), output_dir, "return_risk"
    )
    write_table(
        evaluate_return_predictions(predictions), output_dir, "return_risk_report"
    )
    return predictions


def invoice_anomaly_scores(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Score invoices by how anomalous their size, prices and products are for the customer."""
    return anomalies.score_invoices(inputs.raw_lines(spark, data_dir), rules)


def product_categories_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer product categories from descriptions, since the product dimension has no category column."""
    return categories.categorize_products(read_table(spark, data_dir, PRODUCTS))
