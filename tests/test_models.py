"""Test model evaluation sets and labels, holdout performance against baselines, and absence of data leakage."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, desc, lit

from tests import brute_force
from tests.samples import make_df, line
from tests.support import assert_same_rows, query, rows
from tillhouse.models import (
    anomalies,
    categories,
    customer_outlook,
    forecast,
    recommendations,
    return_risk,
)
from tillhouse.plans import inputs
from tillhouse.plans.inputs_sql import (
    DATED_SALES_CTE,
    DISTINCT_LINES_CTE,
    MOVEMENTS_CTE,
    money_sum,
)


def _sales_with_age_sql(cutoff_days):
    """Return SQL for dated sales with an ``age`` column: days before the cutoff, negative after it."""
    return f"WITH {DATED_SALES_CTE}, aged AS (SELECT *, (max(date) OVER () - date - {cutoff_days})::INT AS age FROM sales)"


@pytest.mark.job("customer_segments")
def test_segments_form_compact_clusters(outcome, data_dir):
    result = outcome.rows
    sql = f"""{_sales_with_age_sql(0)}
        SELECT cliente_key, min(age), count(DISTINCT invoice_id), {money_sum("revenue")} FROM aged GROUP BY ALL"""
    assert_same_rows([row[:4] for row in result], query(data_dir, sql))
    sizes = outcome.written("segment_report", "segment, customer_count")
    assert_same_rows(sizes, Counter(row[4] for row in result).items())
    if result:
        points, labels = np.log1p([row[1:4] for row in result]), np.array(
            [row[4] for row in result]
        )
        points = (points - points.mean(axis=0)) / points.std(axis=0)
        assert set(labels) == set(range(5))
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in range(5)]
        )
        assert (
            ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
        ).mean() >= 0.95
        assert ((points - centroids[labels]) ** 2).sum() <= 0.35 * (points**2).sum()


@pytest.mark.job("churn_prediction")
def test_churn_features_and_labels_match_sql(outcome, data_dir):
    result = outcome.rows
    sql = f"""{_sales_with_age_sql(90)}
        SELECT cliente_key, min(age) FILTER (age >= 0), count(DISTINCT date) FILTER (age >= 0), min(age) >= 0
        FROM aged GROUP BY ALL HAVING max(age) >= 0"""
    assert_same_rows([row[:4] for row in result], query(data_dir, sql))
    assert all(0 <= row[4] <= 1 for row in result)


@pytest.mark.job("customer_value_forecast")
def test_customer_value_actuals_and_baseline_match_sql(outcome, data_dir):
    result = outcome.rows
    sql = f"""{_sales_with_age_sql(180)}
        SELECT cliente_key, {money_sum("if(age BETWEEN 0 AND 179, revenue, 0)")}, {money_sum("if(age < 0, revenue, 0)")}
        FROM aged GROUP BY ALL HAVING max(age) >= 0"""
    assert_same_rows([row[:3] for row in result], query(data_dir, sql))
    assert all(
        0 <= revenue < math.inf and profit == revenue * 0.4
        for *_, revenue, profit in result
    )


@pytest.mark.job("daily_revenue_forecast")
def test_revenue_forecast_actuals_and_baseline_match_sql(outcome, data_dir):
    result = outcome.rows
    sql = f"""{_sales_with_age_sql(28)}
        SELECT region_key, date + age + step::INT, {money_sum("if(age = -step, revenue, 0)")},
               {money_sum("if(age BETWEEN 0 AND 27, revenue, 0)")} / 28
        FROM aged, range(1, 29) t(step) GROUP BY ALL HAVING max(age) >= 0"""
    assert_same_rows([row[:4] for row in result], query(data_dir, sql))
    assert all(0 <= row[4] < math.inf for row in result)


@pytest.mark.job("product_demand_forecast")
def test_demand_forecast_actuals_and_baseline_match_sql(outcome, data_dir):
    result = outcome.rows
    sql = f"""{_sales_with_age_sql(28)}
        SELECT producto_key, step, sum(if(-age BETWEEN 7 * step - 6 AND 7 * step, quantity, 0)),
               sum(if(age BETWEEN 0 AND 27, quantity, 0)) / 4
        FROM aged, range(1, 5) t(step) GROUP BY ALL HAVING max(age) >= 0"""
    assert_same_rows([row[:4] for row in result], query(data_dir, sql))
    assert all(0 <= row[4] < math.inf for row in result)


@pytest.mark.job("return_risk")
def test_return_risk_labels_match_sql(outcome, data_dir):
    result = outcome.rows
    sql = f"""WITH {DISTINCT_LINES_CTE}, {MOVEMENTS_CTE}
        SELECT src_order, EXISTS (
            FROM moves back
            WHERE back.is_return AND back.buyer = sale.buyer AND back.code = sale.code
              AND back.sold_at BETWEEN sale.sold_at AND sale.sold_at + INTERVAL 720 HOUR)
        FROM moves sale
        WHERE NOT is_return
          AND (SELECT max(sold_at)::DATE FROM lines WHERE buyer NOTNULL AND code NOTNULL AND quantity <> 0)
              - sold_at::DATE BETWEEN 30 AND 119"""
    assert_same_rows([row[:2] for row in result], query(data_dir, sql))
    assert all(0 <= row[2] <= 1 for row in result)


@pytest.mark.job("product_recommendations")
def test_recommendations_are_unseen_complete_and_correctly_evaluated(outcome, data_dir):
    purchases = query(
        data_dir,
        f"""WITH {DATED_SALES_CTE}
        SELECT cliente_key, producto_key, date = max(date) OVER own AND date > min(date) OVER own
        FROM sales WINDOW own AS (PARTITION BY cliente_key)""",
    )
    train_purchases = brute_force.sets_by_key(
        row[:2] for row in purchases if not row[2]
    )
    held_out = {row[:2] for row in purchases if row[2]}
    buyer_counts = Counter(
        product for products in train_purchases.values() for product in products
    )
    ranking = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    result = outcome.rows
    by_customer = brute_force.sets_by_key((row[0], row[1:]) for row in result)
    baseline_hits = 0
    for customer, purchased in train_purchases.items():
        baseline = [
            product
            for product in ranking[: len(purchased) + 10]
            if product not in purchased
        ][:10]
        baseline_hits += sum((customer, product) in held_out for product in baseline)
        recommended = sorted(by_customer[customer])
        assert [row[0] for row in recommended] == list(range(1, len(baseline) + 1))
        assert len(
            {row[1] for row in recommended if row[1] in buyer_counts} - purchased
        ) == len(baseline)
        assert [row[2] for row in recommended] == sorted(
            (row[2] for row in recommended), reverse=True
        )
    assert all(
        is_hit == ((customer, product) in held_out)
        for customer, _, product, _, is_hit in result
    )
    expected = {"hits": sum(row[4] for row in result), "baseline_hits": baseline_hits}
    assert dict(outcome.written("recommendation_report")) == expected


@pytest.mark.job("invoice_anomaly_scores")
def test_every_sale_invoice_is_scored(outcome, data_dir):
    sql = f"""WITH {DISTINCT_LINES_CTE}
        SELECT invoice_id, buyer, count(*), {money_sum("amount")}
        FROM lines WHERE invoice_id NOTNULL AND is_sale AND code NOTNULL AND NOT is_internal GROUP BY ALL"""
    assert_same_rows([row[:4] for row in outcome.rows], query(data_dir, sql))
    assert all(
        0 <= score < math.inf and reason in anomalies.ANOMALY_FEATURES
        for *_, score, reason in outcome.rows
    )


@pytest.mark.job("product_categories_from_text")
def test_categorization_preserves_all_product_rows(outcome, data_dir):
    assert_same_rows(
        [row[:3] for row in outcome.rows], query(data_dir, "FROM dim_producto")
    )


@pytest.mark.job("churn_prediction", tables="sf0.1")
def test_churn_beats_recency_and_constant_baselines(outcome):
    _, recency, _, churned, probabilities = zip(*outcome.rows)
    metrics = {
        "roc_auc": brute_force.area_under_roc(probabilities, churned),
        "recency_roc_auc": brute_force.area_under_roc(recency, churned),
        "mean_squared_error": np.mean(np.subtract(probabilities, churned) ** 2),
        "constant_mean_squared_error": np.var(churned),
    }
    assert dict(outcome.written("churn_report")) == pytest.approx(metrics)
    assert metrics["roc_auc"] > metrics["recency_roc_auc"]
    assert metrics["mean_squared_error"] < 0.8 * metrics["constant_mean_squared_error"]


@pytest.mark.job(tables="sf0.1")
@pytest.mark.parametrize(
    ("name", "report"),
    [
        ("daily_revenue_forecast", "revenue_forecast_report"),
        ("product_demand_forecast", "demand_forecast_report"),
    ],
)
def test_forecasts_beat_both_baselines(outcome, name, report):
    actual, baseline, predicted = np.array([row[2:] for row in outcome.rows]).T
    model_error, *baseline_errors = errors = [
        np.sum((estimate - actual) ** 2) for estimate in (predicted, baseline, 0)
    ]
    metric_names = ("squared_error", "baseline_squared_error", "zero_squared_error")
    assert dict(outcome.written(report)) == pytest.approx(
        dict(zip(metric_names, errors))
    )
    assert model_error < 0.9 * min(baseline_errors)


@pytest.mark.job("customer_value_forecast", tables="sf0.1")
def test_customer_value_beats_both_baselines(outcome):
    previous, actual, predicted = np.array([row[1:4] for row in outcome.rows]).T
    model_error, *baseline_errors = errors = [
        np.mean(abs(estimate - actual)) for estimate in (predicted, previous, 0)
    ]
    metric_names = ("mean_absolute_error", "previous_period_error", "zero_error")
    assert dict(outcome.written("customer_value_report")) == pytest.approx(
        dict(zip(metric_names, errors))
    )
    assert model_error < 0.9 * min(baseline_errors)


@pytest.mark.job("product_recommendations", tables="sf0.1")
def test_recommendations_beat_popularity_baseline(outcome):
    report = dict(outcome.written("recommendation_report"))
    assert report["hits"] > 1.2 * report["baseline_hits"]


@pytest.mark.job("return_risk", tables="sf0.1")
def test_return_risk_meets_auc_and_calibration_thresholds(outcome):
    _, returned, probabilities = zip(*outcome.rows)
    auc = brute_force.area_under_roc(probabilities, returned)
    metrics = {
        "roc_auc": auc,
        "mean_probability": np.mean(probabilities),
        "share_returned": np.mean(returned),
    }
    assert dict(outcome.written("return_risk_report")) == pytest.approx(metrics)
    assert auc > 0.6 and 0.5 < np.mean(probabilities) / np.mean(returned) < 2


@pytest.mark.parametrize(
    ("model", "days", "columns"),
    [
        (customer_outlook.predict_churn, 90, ["cliente_key", "churn_probability"]),
        (customer_outlook.predict_value, 180, ["cliente_key", "predicted_revenue"]),
        (
            forecast.forecast_daily_revenue,
            28,
            ["region_key", "date", "forecast_revenue"],
        ),
        (
            forecast.forecast_weekly_units,
            28,
            ["producto_key", "week_no", "forecast_units"],
        ),
    ],
)
def test_sales_after_cutoff_do_not_leak_into_predictions(
    spark, folder_of, model, days, columns
):
    sales = inputs.read_dated_sales(spark, folder_of("sf0.001"))
    age = datediff(lit(sales.agg(F.max("date")).first()[0]), "date")
    full_predictions, filtered_predictions = (
        {row[:-1]: row[-1] for row in rows(model(df).select(*columns))}
        for df in (sales, sales.filter((age == 0) | (age >= days)))
    )
    assert filtered_predictions == pytest.approx(full_predictions, rel=1e-6)


def test_held_out_purchases_do_not_leak_into_recommendations(spark, folder_of):
    sales = inputs.read_dated_sales(spark, folder_of("sf0.001")).select(
        "cliente_key", "producto_key", "date"
    )
    holdout_df = sales.withColumn("date", lit("2030-01-01").cast("date"))
    first, second = (
        recommendations.recommend(
            sales.union(holdout_df.withColumn("producto_key", lit(key)))
        )[0].drop("is_hit")
        for key in (1, 30)
    )
    assert_same_rows(first, second)


def test_recent_returns_do_not_leak_into_return_probabilities(spark, folder_of):
    movements = inputs.read_movements(spark, folder_of("sf0.001"))
    last_date = lit(movements.agg(F.max("invoice_time").cast("date")).first()[0])
    is_recent_return = col("is_return") & (
        datediff(last_date, col("invoice_time").cast("date")) < 120
    )
    full_predictions, filtered_predictions = (
        dict(rows(return_risk.predict_returns(df, last_date).drop("returned")))
        for df in (movements, movements.filter(~is_recent_return))
    )
    assert filtered_predictions == pytest.approx(full_predictions, rel=1e-6)


def test_anomaly_scores_are_relative_to_customer_history(spark):
    def make_invoice(invoice_id, customer, quantity, price=2.0, products=range(4)):
        fields = {
            "invoice_id": invoice_id,
            "customer_id": customer,
            "quantity": quantity,
            "unit_price": price,
        }
        return [fields | {"stock_code": f"P{product}"} for product in products]

    base_units = {"shop": 2, "trade": 200}
    normal = [
        make_invoice(f"{customer}{n}", customer, units + n % 3)
        for customer, units in base_units.items()
        for n in range(60)
    ]
    outliers = [
        make_invoice("bulk", "shop", 200),
        make_invoice("typo", "shop", 2, price=9.0),
        make_invoice("new", "trade", 200, products=range(4, 8)),
    ]
    lines = [
        line(n, **fields)
        for n, fields in enumerate(
            fields for invoice in normal + outliers for fields in invoice
        )
    ]
    top = (
        anomalies.score_invoices(make_df(spark, lines, "invoice_lines"))
        .orderBy(desc("anomaly_score"))
        .take(4)
    )
    reasons = {row.invoice_id: row.main_reason for row in top[:3]}
    assert reasons.pop("bulk") in ("value", "quantity") and reasons == {
        "typo": "price",
        "new": "novelty",
    }
    assert top[3].anomaly_score < 1 < top[2].anomaly_score


def test_categorization_ignores_colour_material_and_suffix(spark):
    templates = [
        "RED GLASS {}",
        "BLUE {}, SET OF 4",
        "RED WOOL {}",
        "GLASS {} (BOXED)",
        "{} MAKER'S CHOICE",
    ]
    expected = {
        template.format(kind.upper()): kind
        for template in templates
        for kind in ("mug", "scarf", "piñata")
    }
    expected |= dict.fromkeys(["UNKNOWN", "", "RED ODDITY"])
    products = make_df(
        spark,
        [(key, f"P{key}", text) for key, text in enumerate(expected)],
        "dim_producto",
    )
    assert (
        dict(
            rows(
                categories.categorize_products(products).select(
                    "description", "category"
                )
            )
        )
        == expected
    )
