"""Test analytics against hand-calculated results on small inputs with boundary values."""

import datetime as dt
import math

from tests.samples import make_df, line
from tests.support import assert_same_rows, rows
from tillhouse.analytics import audits, products, returns
from tillhouse.warehouse import cleaning

MARCH = dt.date(2023, 3, 1)
APRIL = dt.date(2023, 4, 1)
OFFER_DAYS = dt.date(2023, 3, 3), dt.date(2023, 3, 5)


def _make_invoice_lines(spark, *overrides):
    return make_df(
        spark,
        [line(number, **fields) for number, fields in enumerate(overrides, start=1)],
        "invoice_lines",
    )


def test_reconciliation_accounts_for_all_raw_amounts(spark):
    raw = _make_invoice_lines(
        spark,
        {},
        {},
        {},
        {"invoice_id": "C1", "quantity": -1},
        {"invoice_date": "pending"},
    )
    assert_same_rows(
        audits.revenue_reconciliation(cleaning.get_validation_results(raw)),
        [
            (MARCH, "kept", 1, 3.0),
            (MARCH, "duplicate", 2, 6.0),
            (MARCH, "return", 1, -1.5),
            (None, "bad_date", 1, 3.0),
        ],
    )


def test_prices_that_switch_to_cents_raise_a_drift_alert(spark):
    in_cents = {"invoice_date": "2023-04-01 10:00:00", "unit_price": 150.0}
    drift = audits.monthly_drift(
        _make_invoice_lines(spark, *[{}] * 20, *[in_cents] * 20)
    )
    assert rows(drift.filter("alert").select("month_start", "trait")) == [
        (APRIL, "unit_price")
    ]


def test_drift_alerts_on_month_with_unparseable_dates_and_next_month_shift(spark):
    april = {"invoice_date": "4/1/2023 10:00"}
    may = {"invoice_date": "2023-05-01 10:00:00", "unit_price": 150.0}
    drift = (
        audits.monthly_drift(_make_invoice_lines(spark, *[{}, april, may] * 20))
        .filter("trait = 'unit_price'")
        .drop("trait")
    )
    # Two buckets: one's smoothed share falls from 20.5/21 to 0.5/21, and the other's does the reverse.
    expected_psi = 2 * 20 / 21 * math.log(41)
    assert_same_rows(
        drift,
        [
            (MARCH, 20, None, None, None, False),
            (APRIL, 0, MARCH, 20, None, True),
            (dt.date(2023, 5, 1), 20, MARCH, 20, expected_psi, True),
            (None, 20, None, None, None, True),
        ],
    )


def test_equivalent_customer_ids_map_to_first_seen_id(spark):
    lines = _make_invoice_lines(
        spark,
        *(
            {"customer_id": text}
            for text in ("12.0", "012", "12.0", "12.5", "120", "", "x")
        ),
    )
    assert_same_rows(
        audits.split_customer_ids(lines),
        [("12.0", "12.0", 2, 6.0), ("012", "12.0", 1, 3.0)],
    )


def _run_promotion_effects(spark, daily_sales):
    sales = [
        (1, MARCH + dt.timedelta(day), price, units)
        for day, (price, units) in enumerate(daily_sales)
    ]
    schema = "producto_key bigint, date date, unit_price double, quantity bigint"
    return products.promotion_effects(make_df(spark, sales, schema))


def test_promotion_breaks_even_at_half_margin_and_double_volume(spark):
    daily_sales = [
        (10.0, 5),
        (10.0, 5),
        (8.0, 10),
        (8.0, 10),
        (10.0, 5),
        (7.0, 5),
        (7.0, 5),
    ]
    assert_same_rows(
        _run_promotion_effects(spark, daily_sales),
        [(1, *OFFER_DAYS, 10.0, 8.0, 20, 10.0, 2.0, 0.0)],
    )


def test_promotion_baseline_includes_last_price_period(spark):
    daily_sales = [(10.0, 2)] * 2 + [(8.0, 10)] * 2 + [(10.0, 20)] * 100
    baseline = 2 * (4 + 2000) / 102
    assert_same_rows(
        _run_promotion_effects(spark, daily_sales),
        [
            (
                1,
                *OFFER_DAYS,
                10.0,
                8.0,
                20,
                baseline,
                20 / baseline,
                20 * 2 - baseline * 4,
            )
        ],
    )


def test_fifo_never_allocates_returns_to_later_sales(spark):
    movements = [("1", 2), ("2", 3), ("C1", -4), ("C2", -3), ("3", 5), ("C3", 1)]
    overrides = (
        {
            "invoice_id": invoice_id,
            "quantity": units,
            "invoice_date": f"2023-03-0{day} 10:00:00",
        }
        for day, (invoice_id, units) in enumerate(movements, start=1)
    )
    allocated = returns.allocate_returns_fifo(
        returns.movements_with_returns(_make_invoice_lines(spark, *overrides))
    )
    assert_same_rows(
        allocated, [(3, 1, 2), (3, 2, 2), (4, 2, 1), (4, None, 2), (6, 5, 1)]
    )


def test_return_window_bounds_are_inclusive(spark):
    times = [
        "2023-03-01 09:59:59",
        "2023-03-01 10:00:00",
        "2023-03-31 10:00:00",
        "2023-03-31 10:00:01",
    ]
    return_line = {"invoice_id": "C1", "quantity": -5, "invoice_date": times[2]}
    lines = _make_invoice_lines(
        spark, return_line, *({"invoice_date": time} for time in times)
    )
    validated = returns.check_returns(returns.stock_movements(lines))
    assert rows(validated) == [(1, 5, 2, 4, dt.datetime(2023, 3, 31, 10), False)]
