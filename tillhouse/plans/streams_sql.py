"""Expected final results of the streaming jobs as DuckDB SQL batch queries over the entire feed."""

from tillhouse.plans.inputs_sql import (
    DELIVERED_FEED_CTE,
    DISTINCT_FEED_CTE,
    MOVEMENTS_CTE,
    exact_sum,
    upper_fence,
    money_sum,
)

STREAM_CLEAN_LINES = f"""
    WITH {DISTINCT_FEED_CTE}
    SELECT invoice_id, code AS stock_code, label AS description, quantity, sold_at AS invoice_date, unit_price,
           buyer AS customer_id, land AS country, amount AS revenue
    FROM lines
    WHERE is_sale AND sold_at IS NOT NULL AND NOT is_internal
      AND coalesce(quantity <= (SELECT {upper_fence("quantity")} FROM fact_ventas), true)
      AND coalesce(unit_price <= (SELECT {upper_fence("unit_price")} FROM fact_ventas), true)"""

STREAM_KEY_LOOKUP = f"""
    WITH {DELIVERED_FEED_CTE},
    keyed AS (
        SELECT src_order,
               (SELECT min(producto_key) FROM dim_producto d WHERE d.stock_code IS NOT DISTINCT FROM code)
                   AS producto_key,
               (SELECT min(cliente_key) FROM dim_cliente d WHERE d.customer_id = buyer) AS cliente_key,
               (SELECT min(region_key) FROM dim_region d WHERE d.country IS NOT DISTINCT FROM land) AS region_key
        FROM lines)
    SELECT *, producto_key + cliente_key + region_key IS NOT NULL AS is_resolved FROM keyed"""

STREAM_DAILY_COUNTRY_KPIS = f"""
    WITH {DISTINCT_FEED_CTE}
    SELECT sold_at::DATE AS date, land AS country, count(*) AS line_count, count(DISTINCT invoice_id) AS invoice_count,
           sum(quantity)::BIGINT AS units, {money_sum("amount")} AS revenue,
           ({exact_sum("amount")} * 0.4)::DOUBLE AS gross_profit, revenue / nullif(invoice_count, 0) AS avg_ticket
    FROM lines WHERE is_sale AND sold_at IS NOT NULL GROUP BY sold_at::DATE, land"""

STREAM_INVOICE_TICKETS = f"""
    WITH {DISTINCT_FEED_CTE}
    SELECT invoice_id, count(*) AS line_count, sum(quantity)::BIGINT AS units, {money_sum("amount")} AS ticket_value
    FROM lines WHERE invoice_id IS NOT NULL AND is_sale AND NOT is_internal GROUP BY ALL"""

STREAM_TRENDING_PRODUCTS = f"""
    WITH {DISTINCT_FEED_CTE},
    totals AS (
        SELECT sold_at::DATE - back::INT AS window_start, code, sum(quantity)::BIGINT AS units,
               {money_sum("amount")} AS revenue
        FROM lines, range(7) t(back)
        WHERE is_sale AND sold_at IS NOT NULL AND code IS NOT NULL AND NOT is_internal GROUP BY ALL)
    SELECT window_start, (row_number() OVER (PARTITION BY window_start ORDER BY units DESC, code))::INT AS place,
           code AS stock_code, units, revenue
    FROM totals QUALIFY place <= 10"""

STREAM_HOURLY_SALES_CLOSE = f"""
    WITH {DELIVERED_FEED_CTE},
    timed AS (
        SELECT *, date_trunc('hour', sold_at) AS hour_start, received_at >= hour_start + INTERVAL 49 HOUR AS is_late
        FROM lines WHERE is_sale AND sold_at IS NOT NULL)
    SELECT hour_start, count(*) FILTER (NOT is_late) AS line_count, sum(if(is_late, 0, quantity))::BIGINT AS units,
           {money_sum("if(is_late, 0, amount)")} AS revenue, count(*) FILTER (is_late) AS late_lines,
           {money_sum("if(is_late, amount, 0)")} AS late_revenue
    FROM timed GROUP BY ALL"""

STREAM_FEED_HEALTH = f"""
    WITH {DELIVERED_FEED_CTE},
    timed AS (
        SELECT *, floor(date_diff('microsecond', sold_at, received_at) / 1e6)::BIGINT AS delay
        FROM lines JOIN (SELECT src_order, count(*) AS deliveries FROM invoice_feed GROUP BY ALL) USING (src_order))
    SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS line_count,
           sum(deliveries - 1)::BIGINT AS redelivered, count(*) FILTER (customer_id IS NULL) AS no_customer,
           count(*) FILTER (NOT is_positive) AS not_positive, count(*) FILTER (sold_at IS NULL) AS bad_date,
           count(*) FILTER (delay > 86400) AS late_lines, max(delay) AS max_lag_seconds,
           late_lines + bad_date > line_count / 5 AS alert
    FROM timed GROUP BY hour_start"""

STREAM_CUSTOMER_SESSIONS = f"""
    WITH {DISTINCT_FEED_CTE},
    paused AS (
        SELECT *, sold_at > lag(sold_at) OVER (PARTITION BY buyer ORDER BY sold_at) + INTERVAL 30 MINUTE AS is_start
        FROM lines WHERE is_sale AND sold_at IS NOT NULL),
    numbered AS (SELECT *, count(*) FILTER (is_start) OVER (PARTITION BY buyer ORDER BY sold_at) AS visit FROM paused)
    SELECT buyer AS customer_id, min(sold_at) AS session_start, max(sold_at) AS session_end, count(*) AS line_count,
           count(DISTINCT invoice_id) AS invoice_count, {money_sum("amount")} AS revenue
    FROM numbered GROUP BY buyer, visit"""

STREAM_RETURN_CHECKS = f"""
    WITH {DELIVERED_FEED_CTE}, {MOVEMENTS_CTE}
    SELECT back.src_order AS return_order, back.units AS returned_units, count(sale.units) AS sale_count,
           coalesce(sum(sale.units), 0)::BIGINT AS sold_units, max(sale.sold_at) AS last_sale_time,
           sold_units >= back.units AS is_covered
    FROM (FROM moves WHERE is_return) back
    LEFT JOIN (FROM moves WHERE NOT is_return) sale
      ON sale.buyer = back.buyer AND sale.code = back.code
     AND sale.sold_at BETWEEN back.sold_at - INTERVAL 720 HOUR AND back.sold_at
    GROUP BY back.src_order, back.units"""
