"""DuckDB reference queries for the dashboard jobs."""

from tillhouse.plans.inputs_sql import (
    DATED_SALES_CTE,
    VALID_LINES_CTE,
    exact_sum,
    money_sum,
)

_MEASURES = f"""
    count(quantity) AS line_count, count(DISTINCT invoice_id) AS invoice_count,
    coalesce(sum(quantity), 0)::BIGINT AS units,
    {money_sum("revenue")} AS revenue, {money_sum("cogs")} AS cogs, {money_sum("gross_profit")} AS gross_profit,
    {money_sum("gross_profit")} / nullif({money_sum("revenue")}, 0) AS margin,
    {money_sum("revenue")} / nullif(count(DISTINCT invoice_id), 0) AS avg_ticket"""

_SALES_DATE_REGION_JOIN = "fact_ventas LEFT JOIN dim_fecha USING (fecha_key) LEFT JOIN dim_region USING (region_key)"

COUNTRY_KPIS_FROM_RAW = f"""
    WITH {VALID_LINES_CTE}
    SELECT land AS country, count(*) AS line_count, count(DISTINCT invoice_id) AS invoice_count,
           sum(quantity)::BIGINT AS units, {money_sum("amount")} AS revenue,
           ({exact_sum("amount")} * 0.4)::DOUBLE AS gross_profit, revenue / nullif(invoice_count, 0) AS avg_ticket
    FROM kept GROUP BY land"""

DASHBOARD_REFRESH = f"""
    SELECT grouping(country) = 0 AS by_country, grouping(year) = 0 AS by_year, grouping(month) = 0 AS by_month,
           country, year, month, {_MEASURES}
    FROM {_SALES_DATE_REGION_JOIN} GROUP BY CUBE (country, year, month) HAVING count(*) > 0"""

STAR_JOIN = f"""
    SELECT invoice_id, stock_code, description, customer_id, dim_cliente.country AS customer_country,
           date, year, month, quarter, week, day_of_week, month_name, dim_region.country,
           quantity, unit_price, revenue, cogs, gross_profit, gross_margin_pct, ticket_value
    FROM {_SALES_DATE_REGION_JOIN} LEFT JOIN dim_producto USING (producto_key) LEFT JOIN dim_cliente USING (cliente_key)"""

SLICED_KPIS = f"""
    SELECT choice_id, {_MEASURES}
    FROM slicer_choices LEFT JOIN (FROM {_SALES_DATE_REGION_JOIN})
      ON (coalesce(len(countries), 0) = 0 OR list_contains(countries, country))
     AND (coalesce(len(years), 0) = 0 OR list_contains(years, year))
     AND (coalesce(len(months), 0) = 0 OR list_contains(months, month))
    GROUP BY choice_id"""

FILTERED_KPIS = f"""
    WITH chosen AS (
        FROM {_SALES_DATE_REGION_JOIN} WHERE country IN ('Norvane Isles', 'Veldoria') AND year = 2022 AND month >= 10)
    SELECT 'total' AS panel, 'all' AS label, {_MEASURES} FROM chosen
    UNION ALL SELECT 'country', country, {_MEASURES} FROM chosen GROUP BY country
    UNION ALL SELECT 'date', date::VARCHAR, {_MEASURES} FROM chosen GROUP BY date
    UNION ALL SELECT 'product', producto_key::VARCHAR, {_MEASURES} FROM chosen GROUP BY producto_key"""

KPIS_BY_REGION = f"""
    WITH countries AS (
        SELECT country, {_MEASURES}, count(DISTINCT cliente_key) AS customer_count
        FROM fact_ventas LEFT JOIN dim_region USING (region_key) GROUP BY country)
    SELECT *, revenue / (SELECT {money_sum("revenue")} FROM fact_ventas) AS revenue_share,
           (rank() OVER (ORDER BY revenue DESC))::INT AS revenue_rank
    FROM countries"""

KPIS_BY_PERIOD = f"""
    WITH {DATED_SALES_CTE},
    periods AS (
        SELECT *, unnest(['year', 'quarter', 'month', 'week', 'weekday', 'date']) AS grain,
               unnest([year::VARCHAR, year || '-Q' || quarter, strftime(date, '%Y-%m'),
                       strftime(date_trunc('week', date), '%Y-%m-%d'), dayname(date), date::VARCHAR]) AS period
        FROM sales)
    SELECT grain, period, {_MEASURES} FROM periods GROUP BY grain, period"""

CROSS_BORDER_REVENUE = f"""
    WITH flows AS (
        SELECT dim_cliente.country AS customer_country, dim_region.country AS sale_country,
               dim_cliente.country <> dim_region.country AS is_abroad, count(*) AS line_count,
               count(DISTINCT cliente_key) AS customer_count, count(DISTINCT invoice_id) AS invoice_count,
               {exact_sum("revenue")} AS total
        FROM fact_ventas LEFT JOIN dim_cliente USING (cliente_key) LEFT JOIN dim_region USING (region_key)
        GROUP BY ALL)
    SELECT * EXCLUDE (total), total::DOUBLE AS revenue,
           total::DOUBLE / (sum(total) OVER (PARTITION BY customer_country))::DOUBLE AS revenue_share
    FROM flows"""


def _time_series_cte(period: str, interval_unit: str) -> str:
    return f"""
    calendar AS (
        SELECT unnest(generate_series(min({period}), max({period}), INTERVAL 1 {interval_unit}))::DATE AS {period} FROM sales),
    series AS (
        SELECT region_key, {period}, {exact_sum("revenue")} AS total
        FROM (FROM (SELECT DISTINCT region_key FROM sales), calendar) LEFT JOIN sales USING (region_key, {period})
        GROUP BY ALL)"""


MONTHLY_GROWTH = f"""
    WITH {DATED_SALES_CTE}, {_time_series_cte("month_start", "MONTH")}
    SELECT region_key, month_start, total::DOUBLE AS revenue,
           (sum(total) OVER (PARTITION BY region_key, year(month_start) ORDER BY month_start))::DOUBLE AS ytd_revenue,
           (lag(total, 1) OVER in_turn)::DOUBLE AS previous_month_revenue,
           (lag(total, 12) OVER in_turn)::DOUBLE AS previous_year_revenue,
           revenue / nullif(previous_month_revenue, 0) AS month_ratio,
           revenue / nullif(previous_year_revenue, 0) AS year_ratio
    FROM series WINDOW in_turn AS (PARTITION BY region_key ORDER BY month_start)"""

ROLLING_DAILY_REVENUE = f"""
    WITH {DATED_SALES_CTE}, {_time_series_cte("date", "DAY")},
    compared AS (
        SELECT *, CASE WHEN count(*) OVER earlier = 8 THEN sum(total) OVER earlier END AS usual_total
        FROM series
        WINDOW earlier AS (
            PARTITION BY region_key, isodow(date) ORDER BY date ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING))
    SELECT region_key, date, total::DOUBLE AS revenue,
           (sum(total) OVER (in_turn ROWS 6 PRECEDING))::DOUBLE AS revenue_7d,
           (sum(total) OVER (in_turn ROWS 27 PRECEDING))::DOUBLE AS revenue_28d,
           usual_total::DOUBLE / 8 AS usual_revenue,
           coalesce(usual_total > 0 AND total * 4 > usual_total, false) AS is_peak
    FROM compared WINDOW in_turn AS (PARTITION BY region_key ORDER BY date)"""

TICKET_DISTRIBUTION = f"""
    WITH {DATED_SALES_CTE},
    tickets AS (
        SELECT region_key, year, invoice_id, {money_sum("revenue")} AS ticket, count(*) AS n
        FROM sales WHERE invoice_id IS NOT NULL GROUP BY ALL)
    SELECT region_key, year, count(*) AS invoice_count, {money_sum("ticket")} / count(*) AS avg_ticket,
           sum(ticket * n) / sum(n) AS line_weighted_ticket,
           quantile_cont(ticket, 0.25) AS p25, quantile_cont(ticket, 0.5) AS p50,
           quantile_cont(ticket, 0.75) AS p75, quantile_cont(ticket, 0.99) AS p99, max(ticket) AS max_ticket
    FROM tickets GROUP BY ALL"""

_WEEKDAY_SUMS = ", ".join(
    money_sum(f"if(lower(dayname(date)) = '{day}', amount, 0)") + f" AS {day}"
    for day in (
        "monday",
        "tuesday",
        "wednesday",
        "thursday",
        "friday",
        "saturday",
        "sunday",
    )
)

WEEKDAY_HOUR_PROFILE = f"""
    WITH {VALID_LINES_CTE}
    SELECT clock::INT AS hour, count(sold_at) AS line_count, {_WEEKDAY_SUMS}
    FROM range(24) t(clock) LEFT JOIN kept ON hour(sold_at) = clock GROUP BY clock"""
