"""Expected results of the data quality jobs as DuckDB SQL queries."""

from tillhouse.plans.inputs_sql import (
    ALL_LINES_CTE,
    DISTINCT_LINES_CTE,
    FIELDS,
    VALID_LINES_CTE,
    upper_fence,
    money_sum,
    strip,
)

RAW_COLUMN_PROFILE = f"""
    WITH texts AS (
        SELECT column_name, text, count(*) AS n
        FROM invoice_lines UNPIVOT INCLUDE NULLS (
            text FOR column_name IN (invoice_id, stock_code, description, invoice_date, customer_id, country))
        GROUP BY ALL),
    numbers AS (
        SELECT 'quantity' AS column_name, quantity::DOUBLE AS number, count(*) AS n FROM invoice_lines GROUP BY quantity
        UNION ALL
        SELECT 'unit_price', if(isnan(unit_price), NULL, unit_price), count(*) FROM invoice_lines GROUP BY unit_price)
    SELECT column_name, coalesce(sum(n) FILTER (text IS NULL), 0)::BIGINT AS missing_count,
           count(text) AS distinct_count, coalesce(max(n) FILTER (text IS NOT NULL), 0) AS top_count,
           first(text ORDER BY n DESC, text) FILTER (text IS NOT NULL) AS top_value,
           coalesce(sum(n) FILTER ({strip("text")} = ''), 0)::BIGINT AS blank_count,
           coalesce(sum(n) FILTER ({strip("text")} <> text), 0)::BIGINT AS padded_count,
           max(length(text))::INT AS max_length, NULL::DOUBLE AS min_value, NULL::DOUBLE AS max_value
    FROM unnest(['invoice_id', 'stock_code', 'description', 'invoice_date', 'customer_id', 'country']) t(column_name)
    LEFT JOIN texts USING (column_name) GROUP BY column_name
    UNION ALL
    SELECT column_name, coalesce(sum(n) FILTER (number IS NULL), 0)::BIGINT, count(number),
           coalesce(max(n) FILTER (number IS NOT NULL), 0), NULL, NULL, NULL, NULL, min(number), max(number)
    FROM unnest(['quantity', 'unit_price']) t(column_name) LEFT JOIN numbers USING (column_name) GROUP BY column_name"""

CLEANING_AUDIT = f"""
    WITH {VALID_LINES_CTE},
    steps(step, rule) AS (
        VALUES (1, 'duplicate'), (2, 'return'), (3, 'no_customer'), (4, 'not_positive'), (5, 'quantity_outlier'),
               (6, 'price_outlier'), (7, 'bad_date'), (8, 'internal_code')),
    drops AS (SELECT step, rule, count(reason) AS dropped FROM steps LEFT JOIN judged ON reason = rule GROUP BY ALL),
    balances AS (
        SELECT *, ((SELECT count(*) FROM invoice_lines) - sum(dropped) OVER (ORDER BY step))::BIGINT AS lines_out
        FROM drops)
    SELECT step, rule, lines_out + dropped AS lines_in, dropped, lines_out FROM balances"""

REJECTED_LINES = f"""
    WITH {VALID_LINES_CTE}
    SELECT src_order, reason, nullif(first_copy, src_order) AS duplicate_of, {FIELDS}
    FROM judged WHERE reason IS NOT NULL"""

OUTLIER_FENCES = f"""
    WITH {VALID_LINES_CTE}
    SELECT 'quantity' AS measure, count(*) AS line_count, quantile_cont(quantity, 0.25) AS q1,
           quantile_cont(quantity, 0.75) AS q3, {upper_fence("quantity")} AS upper_fence,
           count(*) FILTER (quantity > (FROM quantity_fence)) AS outlier_count
    FROM candidates
    UNION ALL
    SELECT 'unit_price', count(*), quantile_cont(unit_price, 0.25), quantile_cont(unit_price, 0.75),
           {upper_fence("unit_price")}, count(*) FILTER (unit_price > (FROM price_fence))
    FROM candidates WHERE quantity <= (FROM quantity_fence)"""

INVOICE_HEADERS = f"""
    WITH {DISTINCT_LINES_CTE}
    SELECT invoice_id, is_return, count(*) AS line_count, {money_sum("if(isnan(amount), NULL, amount)")} AS total,
           min(sold_at) AS first_time, max(sold_at) AS last_time,
           count(DISTINCT buyer) AS customer_count, count(DISTINCT land) AS country_count,
           customer_count > 1 OR country_count > 1 OR first_time IS DISTINCT FROM last_time AS conflicting
    FROM lines WHERE invoice_id IS NOT NULL GROUP BY invoice_id, is_return"""

DUPLICATE_INVOICES = f"""
    WITH {ALL_LINES_CTE},
    items AS (
        SELECT invoice_id, (buyer, code, quantity, unit_price) AS item, amount, min(sold_at) AS sold_at
        FROM lines
        WHERE invoice_id IS NOT NULL AND NOT is_return AND code IS NOT NULL AND is_positive AND sold_at IS NOT NULL
        GROUP BY ALL),
    invoices AS (
        SELECT invoice_id, list(item ORDER BY item) AS content, min(sold_at) AS sold_at, {money_sum("amount")} AS amount
        FROM items GROUP BY ALL)
    SELECT invoice_id, lag(invoice_id) OVER equals AS previous_invoice_id,
           date_diff('second', lag(sold_at) OVER equals, sold_at) AS gap_seconds, len(content) AS item_count, amount
    FROM invoices
    WINDOW equals AS (PARTITION BY content ORDER BY sold_at, invoice_id)
    QUALIFY gap_seconds <= 1800"""

RECODED_PRODUCT_GROUPS = f"""
    WITH RECURSIVE {ALL_LINES_CTE},
    labels AS (SELECT DISTINCT code, label FROM lines WHERE is_priced AND code IS NOT NULL AND NOT is_internal),
    links AS (
        SELECT DISTINCT a.code, b.code AS other FROM labels a JOIN labels b USING (label)
        WHERE label NOT IN ('', 'UNKNOWN')),
    reached AS (
        SELECT code AS stock_code, code FROM labels
        UNION
        SELECT stock_code, other FROM reached JOIN links USING (code))
    SELECT stock_code, min(code) AS group_code, count(*) AS group_size FROM reached GROUP BY ALL"""

QUALITY_REPORT = f"""
    WITH metrics AS (
        SELECT count(*) AS line_count, {money_sum("revenue")} AS revenue, {money_sum("gross_profit")} AS gross_profit,
               avg(gross_margin_pct) AS mean_margin,
               {money_sum("ticket_value")} / nullif(count(ticket_value), 0) AS line_weighted_ticket,
               2 * count(*) - count(invoice_id) - count(ticket_value) AS null_cells
        FROM fact_ventas)
    SELECT *, format('{{:,}}', line_count) AS line_count_text, format('${{:,.2f}}', revenue) AS revenue_text,
           format('${{:,.2f}}', gross_profit) AS gross_profit_text,
           format('{{:.1f}}%', mean_margin * 100) AS margin_text,
           format('${{:,.2f}}', line_weighted_ticket) AS ticket_text
    FROM metrics"""

TABLE_ROW_COUNTS = """
    SELECT 'fact_ventas' AS table_name, count(*) AS row_count FROM fact_ventas
    UNION ALL SELECT 'dim_producto', count(*) FROM dim_producto
    UNION ALL SELECT 'dim_cliente', count(*) FROM dim_cliente
    UNION ALL SELECT 'dim_fecha', count(*) FROM dim_fecha
    UNION ALL SELECT 'dim_region', count(*) FROM dim_region"""

_INTEGRITY_CHECKS = (
    (
        "orphan_product",
        "fact_ventas",
        "producto_key NOT IN (SELECT producto_key FROM dim_producto)",
    ),
    (
        "orphan_customer",
        "fact_ventas",
        "cliente_key NOT IN (SELECT cliente_key FROM dim_cliente)",
    ),
    (
        "orphan_date",
        "fact_ventas",
        "fecha_key NOT IN (SELECT fecha_key FROM dim_fecha)",
    ),
    (
        "orphan_region",
        "fact_ventas",
        "region_key NOT IN (SELECT region_key FROM dim_region)",
    ),
    ("missing_invoice", "fact_ventas", "invoice_id IS NULL"),
    ("revenue_mismatch", "fact_ventas", "abs(revenue - quantity * unit_price) > 0.001"),
    ("profit_mismatch", "fact_ventas", "abs(gross_profit - (revenue - cogs)) > 0.001"),
    (
        "ticket_mismatch",
        "invoiced",
        "ticket_value IS NULL OR abs(ticket_value - total) > 0.001",
    ),
    (
        "unused_product",
        "dim_producto",
        "producto_key NOT IN (SELECT producto_key FROM fact_ventas)",
    ),
    (
        "unused_customer",
        "dim_cliente",
        "cliente_key NOT IN (SELECT cliente_key FROM fact_ventas)",
    ),
    (
        "unused_date",
        "dim_fecha",
        "fecha_key NOT IN (SELECT fecha_key FROM fact_ventas)",
    ),
    (
        "unused_region",
        "dim_region",
        "region_key NOT IN (SELECT region_key FROM fact_ventas)",
    ),
)

WAREHOUSE_INTEGRITY_CHECK = """
    WITH invoiced AS (
        SELECT *, sum(revenue) OVER (PARTITION BY invoice_id) AS total FROM fact_ventas WHERE invoice_id IS NOT NULL)
    """ + " UNION ALL ".join(
    f"""SELECT '{check_name}' AS check_name, count(*) AS checked, count(*) FILTER ({failure_condition}) AS violations,
               violations = 0 AS passed FROM {table}"""
    for check_name, table, failure_condition in _INTEGRITY_CHECKS
)

REVENUE_RECONCILIATION = f"""
    WITH {VALID_LINES_CTE}
    SELECT date_trunc('month', sold_at)::DATE AS month_start, coalesce(reason, 'kept') AS outcome,
           count(*) AS line_count, {money_sum("if(isnan(unit_price), NULL, judged.amount)")} AS amount
    FROM judged GROUP BY ALL"""

RAW_MONTHLY_DRIFT = f"""
    WITH {ALL_LINES_CTE},
    banded AS (
        SELECT date_trunc('month', sold_at)::DATE AS month,
               unnest(['quantity', 'unit_price', 'kind', 'country']) AS trait,
               unnest([if(quantity > 0, floor(log2(quantity) + 1e-9)::INT::TEXT, NULL),
                       if(is_priced, floor(log2(unit_price) + 1e-9)::INT::TEXT, NULL),
                       if(is_return, 'return', if(customer_id IS NULL, 'anonymous', 'sale')),
                       land]) AS band
        FROM lines WHERE sold_at IS NOT NULL),
    filled AS (SELECT month, count(*) AS n FROM banded WHERE trait = 'kind' GROUP BY ALL),
    calendar AS (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS start FROM filled),
    months AS (
        SELECT start AS month_start, coalesce(max(n) FILTER (month = start), 0) AS line_count,
               max(month) FILTER (month < start) AS previous_month,
               arg_max(n, month) FILTER (month < start) AS previous_line_count
        FROM calendar JOIN filled ON month <= start GROUP BY start
        UNION ALL
        SELECT NULL, count(*), NULL, NULL FROM lines WHERE sold_at IS NULL HAVING count(*) > 0),
    counts AS (
        SELECT month_start, trait, band, count_if(month = month_start) AS n, count_if(month < month_start) AS m
        FROM months JOIN banded ON month BETWEEN previous_month AND month_start WHERE line_count > 0 GROUP BY ALL),
    shares AS (
        SELECT *, (n + 0.5) / sum(n + 0.5) OVER bands AS p, (m + 0.5) / sum(m + 0.5) OVER bands AS q
        FROM counts WINDOW bands AS (PARTITION BY month_start, trait)),
    indexes AS (SELECT month_start, trait, sum((p - q) * ln(p / q)) AS stability_index FROM shares GROUP BY ALL)
    SELECT month_start, trait, line_count, previous_month, previous_line_count, stability_index,
           CASE WHEN month_start IS NULL THEN 2 * line_count >= (SELECT coalesce(avg(n), 0) FROM filled)
                ELSE coalesce(stability_index > 0.25, line_count = 0) END AS alert
    FROM (SELECT *, unnest(['quantity', 'unit_price', 'kind', 'country']) AS trait FROM months)
    LEFT JOIN indexes USING (month_start, trait)"""

SPLIT_CUSTOMER_IDS = rf"""
    WITH {VALID_LINES_CTE},
    ids AS (
        SELECT buyer, min(src_order) AS first_seen, count(*) AS line_count, {money_sum("amount")} AS revenue
        FROM kept WHERE regexp_full_match(buyer, '\d+(\.0*)?') GROUP BY ALL)
    SELECT buyer AS customer_id, arg_min(buyer, first_seen) OVER same_number AS surviving_id, line_count, revenue
    FROM ids WINDOW same_number AS (PARTITION BY ltrim(split_part(buyer, '.', 1), '0'))
    QUALIFY count(*) OVER same_number > 1"""
