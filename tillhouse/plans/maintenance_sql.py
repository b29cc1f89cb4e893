"""Expected results of the maintenance jobs as DuckDB SQL queries."""

from tillhouse.plans.inputs_sql import (
    ALL_LINES_CTE,
    DELIVERED_FEED_CTE,
    DISTINCT_FEED_CTE,
    MONEY_COLUMNS,
    exact_sum,
    money_sum,
    strip,
)


def _extend_dimension_sql(
    dim_table: str, key_col: str, dim_col: str, source_col: str, order_col: str
) -> str:
    return f"""
        SELECT min({key_col}) AS {key_col}, {dim_col} AS member FROM {dim_table} GROUP BY ALL
        UNION ALL
        SELECT (SELECT coalesce(max({key_col}), 0) FROM {dim_table}) + row_number() OVER (ORDER BY min({order_col})), {source_col}
        FROM kept ANTI JOIN {dim_table} stored ON kept.{source_col} IS NOT DISTINCT FROM stored.{dim_col}
        GROUP BY {source_col}"""


WAREHOUSE_INCREMENTAL_MERGE = f"""
    WITH {DISTINCT_FEED_CTE},
    kept AS (
        SELECT *, sold_at::DATE AS date FROM lines
        WHERE invoice_id IS NOT NULL AND is_sale AND sold_at IS NOT NULL AND NOT is_internal),
    products AS ({_extend_dimension_sql("dim_producto", "producto_key", "stock_code", "code", "src_order")}),
    customers AS ({_extend_dimension_sql("dim_cliente", "cliente_key", "customer_id", "buyer", "src_order")}),
    dates AS ({_extend_dimension_sql("dim_fecha", "fecha_key", "date", "date", "date")}),
    regions AS ({_extend_dimension_sql("dim_region", "region_key", "country", "land", "src_order")})
    SELECT * FROM fact_ventas ANTI JOIN kept USING (invoice_id)
    UNION ALL
    SELECT invoice_id, producto_key, cliente_key, fecha_key, region_key, quantity, unit_price, {MONEY_COLUMNS}
    FROM kept
    JOIN products ON code IS NOT DISTINCT FROM products.member
    JOIN customers ON buyer = customers.member
    JOIN dates ON date = dates.member
    JOIN regions ON land IS NOT DISTINCT FROM regions.member"""

RESENT_INVOICE_CHANGES = f"""
    WITH {DISTINCT_FEED_CTE},
    sent AS (
        SELECT invoice_id, code AS stock_code, sum(quantity)::BIGINT AS new_units, {money_sum("amount")} AS new_revenue
        FROM lines WHERE customer_id IS NOT NULL AND is_positive AND code IS NOT NULL AND NOT is_internal
        GROUP BY invoice_id, code),
    stored AS (
        SELECT invoice_id, stock_code, sum(quantity)::BIGINT AS old_units, {money_sum("revenue")} AS old_revenue
        FROM fact_ventas JOIN dim_producto USING (producto_key) WHERE stock_code IS NOT NULL GROUP BY ALL)
    SELECT invoice_id, stock_code,
           CASE WHEN old_units IS NULL THEN 'added' WHEN new_units IS NULL THEN 'removed' ELSE 'changed' END AS change,
           old_units, new_units, old_revenue, new_revenue
    FROM stored FULL JOIN sent USING (invoice_id, stock_code)
    WHERE invoice_id IN (SELECT invoice_id FROM sent INTERSECT SELECT invoice_id FROM stored)
      AND (old_units IS DISTINCT FROM new_units OR old_revenue IS DISTINCT FROM new_revenue)"""

PRODUCT_DIMENSION_UPSERT = f"""
    WITH {DELIVERED_FEED_CTE},
    seen AS (
        SELECT code, min(src_order) AS first_seen,
               first(label ORDER BY src_order) FILTER (label NOT IN ('', 'UNKNOWN')) AS first_label
        FROM lines WHERE code IS NOT NULL AND NOT is_internal GROUP BY code),
    stored AS (
        SELECT *, description IN ('', 'UNKNOWN') AND first_label IS NOT NULL AS is_updated
        FROM dim_producto LEFT JOIN seen ON code = stock_code)
    SELECT producto_key, stock_code, if(is_updated, first_label, description) AS description,
           if(is_updated, 'updated', 'unchanged') AS action
    FROM stored
    UNION ALL
    SELECT (SELECT coalesce(max(producto_key), 0) FROM dim_producto) + row_number() OVER (ORDER BY first_seen),
           code, coalesce(first_label, 'UNKNOWN'), 'inserted'
    FROM seen ANTI JOIN dim_producto ON code = stock_code"""

CUSTOMER_COUNTRY_HISTORY = f"""
    WITH {ALL_LINES_CTE},
    sightings AS (
        SELECT buyer, sold_at, first(land ORDER BY src_order) AS land
        FROM lines WHERE buyer IS NOT NULL AND country IS NOT NULL AND sold_at IS NOT NULL GROUP BY ALL),
    moves AS (FROM sightings QUALIFY land IS DISTINCT FROM lag(land) OVER (PARTITION BY buyer ORDER BY sold_at))
    SELECT buyer AS customer_id, row_number() OVER versions AS version, land AS country, sold_at AS valid_from,
           lead(sold_at) OVER versions AS valid_to, valid_to IS NULL AS is_current
    FROM moves WINDOW versions AS (PARTITION BY buyer ORDER BY sold_at)"""

RESTATE_DAILY_REVENUE = f"""
    WITH {DISTINCT_FEED_CTE},
    loads AS (
        SELECT sold_at::DATE AS date, date_trunc('month', received_at)::DATE AS load_month,
               count(*) AS added_lines, {exact_sum("amount")} AS added
        FROM lines WHERE is_sale AND sold_at IS NOT NULL GROUP BY ALL)
    SELECT date, load_month, (row_number() OVER so_far)::INT AS version, added_lines, added::DOUBLE AS added_revenue,
           (sum(added_lines) OVER so_far)::BIGINT AS line_count, (sum(added) OVER so_far)::DOUBLE AS revenue
    FROM loads WINDOW so_far AS (PARTITION BY date ORDER BY load_month)"""

RESTATE_MARGIN = f"""
    WITH restated AS (SELECT *, revenue * (1 - 0.35::DOUBLE) AS cost FROM fact_ventas)
    SELECT year, month, count(*) AS line_count, {money_sum("revenue")} AS revenue,
           {money_sum("gross_profit")} AS old_gross_profit, {money_sum("cost")} AS new_cogs,
           {money_sum("revenue - cost")} AS new_gross_profit
    FROM restated LEFT JOIN dim_fecha USING (fecha_key) GROUP BY ALL"""

WAREHOUSE_REPAIR = f"""
    WITH totals AS (SELECT invoice_id, {money_sum("revenue")} AS total FROM fact_ventas GROUP BY ALL)
    SELECT invoice_id, if(product.producto_key IS NULL, 'UNKNOWN ' || producto_key, stock_code) AS stock_code,
           coalesce(description, 'UNKNOWN') AS description,
           coalesce(customer_id, 'UNKNOWN ' || cliente_key) AS customer_id, customer.country AS customer_country,
           date, year, month, quarter, week, day_of_week, month_name,
           if(region.region_key IS NULL, 'UNKNOWN ' || region_key, region.country) AS country, quantity,
           if(abs(revenue - quantity * unit_price) <= 0.001, unit_price, revenue / quantity) AS unit_price,
           revenue, cogs,
           if(abs(gross_profit - (revenue - cogs)) <= 0.001, gross_profit, revenue - cogs) AS gross_profit,
           gross_margin_pct,
           if(invoice_id IS NULL OR abs(ticket_value - total) <= 0.001, ticket_value, total) AS ticket_value
    FROM fact_ventas LEFT JOIN totals USING (invoice_id) LEFT JOIN dim_fecha USING (fecha_key)
    LEFT JOIN dim_producto product USING (producto_key) LEFT JOIN dim_cliente customer USING (cliente_key)
    LEFT JOIN dim_region region USING (region_key)"""

WAREHOUSE_COMPACTION = "SELECT * FROM fact_ventas"

ACTUAL_COST_MARGINS = f"""
    WITH usable AS (
        SELECT cost_id, upper({strip("stock_code")}) AS code, valid_from, unit_cost FROM product_costs
        WHERE valid_from IS NOT NULL AND isfinite(unit_cost) AND unit_cost > 0 AND code <> ''
        QUALIFY cost_id = max(cost_id) OVER (PARTITION BY code, valid_from)),
    sales AS (FROM fact_ventas LEFT JOIN dim_producto USING (producto_key) LEFT JOIN dim_fecha USING (fecha_key)),
    costed AS (
        SELECT *, revenue - quantity * unit_cost AS profit
        FROM sales ASOF LEFT JOIN usable ON stock_code = code AND date >= valid_from)
    SELECT invoice_id, producto_key, cliente_key, fecha_key, region_key, quantity, unit_price, revenue,
           coalesce(quantity * unit_cost, cogs) AS cogs, coalesce(profit, gross_profit) AS gross_profit,
           if(cost_id IS NULL, gross_margin_pct, profit / nullif(revenue, 0)) AS gross_margin_pct,
           ticket_value, cost_id, unit_cost
    FROM costed"""

ERASE_CUSTOMERS = f"""
    WITH members AS (
        SELECT *, customer_id NOT IN ('', 'ERASED')
                  AND customer_id IN (SELECT {strip("customer_id")} FROM erasure_requests) AS is_named
        FROM dim_cliente),
    shared AS (
        SELECT coalesce(min(cliente_key) FILTER (customer_id = 'ERASED'),
                        greatest(max(cliente_key), (SELECT max(cliente_key) FROM fact_ventas)) + 1)
        FROM dim_cliente)
    SELECT fact_ventas.* REPLACE (if(is_named, (FROM shared), cliente_key) AS cliente_key),
           if(is_named, 'ERASED', customer_id) AS customer_id,
           if(is_named, (SELECT country FROM dim_cliente WHERE cliente_key = (FROM shared)), country)
               AS customer_country
    FROM fact_ventas LEFT JOIN members USING (cliente_key)"""
