"""DuckDB reference queries for the customer jobs."""

from tillhouse.plans.inputs_sql import (
    DATED_SALES_CTE,
    DISTINCT_LINES_CTE,
    MOVEMENTS_CTE,
    exact_sum,
    money_sum,
)

_MONTHLY_SPEND_CTE = f"""
    {DATED_SALES_CTE},
    spend AS (
        SELECT cliente_key, month_start, {exact_sum("revenue")} AS total,
               min(month_start) OVER (PARTITION BY cliente_key) AS cohort_month
        FROM sales GROUP BY cliente_key, month_start)"""

CUSTOMER_RFM = f"""
    WITH {DATED_SALES_CTE},
    activity AS (
        SELECT cliente_key, ((SELECT max(date) FROM sales) - max(date))::INT AS recency_days,
               count(DISTINCT invoice_id) AS frequency, {money_sum("revenue")} AS monetary
        FROM sales GROUP BY cliente_key)
    SELECT *,
           (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
           (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f_score,
           (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INT AS m_score
    FROM activity"""

COHORT_RETENTION = f"""
    WITH {_MONTHLY_SPEND_CTE},
    cohorts AS (SELECT cohort_month, count(DISTINCT cliente_key) AS cohort_size FROM spend GROUP BY ALL),
    calendar AS (
        SELECT *, unnest(generate_series(cohort_month, (SELECT max(date) FROM sales), INTERVAL 1 MONTH))::DATE
                  AS month_start
        FROM cohorts),
    activity AS (
        SELECT cohort_month, date_diff('month', cohort_month, month_start)::INT AS month_offset, cohort_size,
               count(cliente_key) AS active_customers, coalesce(sum(total), 0) AS total
        FROM calendar LEFT JOIN spend USING (cohort_month, month_start) GROUP BY ALL)
    SELECT * EXCLUDE (total), active_customers / cohort_size AS retention, total::DOUBLE AS revenue,
           (sum(total) OVER (PARTITION BY cohort_month ORDER BY month_offset))::DOUBLE / cohort_size
               AS revenue_per_customer
    FROM activity"""

CUSTOMER_MONTHLY_MOVEMENTS = f"""
    WITH {_MONTHLY_SPEND_CTE},
    earlier AS (SELECT cliente_key, (month_start + INTERVAL 1 MONTH)::DATE AS month_start, total AS prior FROM spend)
    SELECT month_start,
           CASE WHEN total IS NULL THEN 'lapsed' WHEN month_start = cohort_month THEN 'new'
                WHEN prior IS NULL THEN 'reactivated' WHEN total > prior THEN 'grown'
                WHEN total < prior THEN 'shrunk' ELSE 'flat' END AS movement,
           count(*) AS customer_count, {money_sum("total")} AS revenue, {money_sum("prior")} AS previous_revenue
    FROM spend FULL JOIN earlier USING (cliente_key, month_start)
    WHERE month_start <= (SELECT max(date) FROM sales) GROUP BY ALL"""

PURCHASE_INTERVALS = f"""
    WITH {DATED_SALES_CTE},
    gaps AS (
        SELECT cliente_key, date, date - lag(date) OVER (PARTITION BY cliente_key ORDER BY date) AS gap
        FROM sales GROUP BY cliente_key, date)
    SELECT cliente_key, count(*) AS purchase_days, min(date) AS first_date, max(date) AS last_date,
           avg(gap) AS mean_gap, median(gap) AS median_gap, max(gap)::INT AS max_gap,
           (max(max(date)) OVER () - max(date))::INT AS idle_days, idle_days > 2 * median_gap AS is_overdue
    FROM gaps GROUP BY cliente_key"""

ROLLING_ACTIVE_CUSTOMERS = f"""
    WITH {DATED_SALES_CTE},
    calendar AS (SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS today FROM sales),
    idle AS (
        SELECT today, cliente_key, today - max(date) AS idle_days
        FROM calendar JOIN (SELECT DISTINCT cliente_key, date FROM sales) ON date <= today GROUP BY today, cliente_key)
    SELECT today AS date, count(*) FILTER (idle_days < 1) AS active_1d, count(*) FILTER (idle_days < 7) AS active_7d,
           count(*) FILTER (idle_days < 30) AS active_30d, count(*) FILTER (idle_days < 365) AS active_365d,
           count(*) AS customers_to_date
    FROM idle GROUP BY today"""

REVENUE_CONCENTRATION = f"""
    WITH {DATED_SALES_CTE},
    spends AS (SELECT year, cliente_key, {exact_sum("revenue")} AS spend FROM sales GROUP BY ALL),
    ranked AS (
        SELECT *, row_number() OVER falling AS place, sum(spend) OVER falling AS so_far,
               count(*) OVER (PARTITION BY year) AS n, sum(spend) OVER (PARTITION BY year) AS total
        FROM spends WINDOW falling AS (PARTITION BY year ORDER BY spend DESC, cliente_key))
    SELECT year, n AS customer_count, total::DOUBLE AS revenue, max(spend)::DOUBLE / revenue AS top_customer_share,
           (sum(spend) FILTER (place <= ceil(n / 10)))::DOUBLE / revenue AS top_tenth_share,
           min(place) FILTER (so_far * 10 >= total * 8) AS customers_for_80pct,
           sum((n + 1 - 2 * place) * spend)::DOUBLE / (n * total)::DOUBLE AS gini
    FROM ranked GROUP BY year, n, total"""

CUSTOMER_LEDGER = f"""
    WITH {DISTINCT_LINES_CTE},
    entries AS (
        SELECT src_order, buyer, sold_at, if(is_return, -abs(quantity), quantity) * unit_price AS amount
        FROM lines
        WHERE buyer IS NOT NULL AND quantity IS NOT NULL AND is_priced AND sold_at IS NOT NULL
          AND (is_return OR quantity > 0))
    SELECT src_order, buyer AS customer_id, sold_at AS invoice_time, row_number() OVER account AS entry_no, amount,
           (sum(amount::DECIMAL(28, 6)) OVER account)::DOUBLE AS balance
    FROM entries WINDOW account AS (PARTITION BY buyer ORDER BY sold_at, src_order)"""

MATCH_RETURNS_TO_SALES = f"""
    WITH {DISTINCT_LINES_CTE}, {MOVEMENTS_CTE}
    SELECT back.src_order AS return_order, back.units AS returned_units, sale.src_order AS sale_order,
           sale.invoice_id AS sale_invoice_id, sale.units AS sold_units,
           (back.sold_at::DATE - sale.sold_at::DATE)::INT AS days_since_sale, back.units > sale.units AS exceeds_sale
    FROM (FROM moves WHERE is_return) back
    LEFT JOIN (FROM moves WHERE NOT is_return) sale
      ON sale.buyer = back.buyer AND sale.code = back.code AND sale.sold_at <= back.sold_at
    QUALIFY row_number() OVER (PARTITION BY back.src_order ORDER BY sale.sold_at DESC, sale.src_order DESC) = 1"""
