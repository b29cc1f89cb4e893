"""DuckDB reference queries for the load jobs."""

from tillhouse.plans.inputs_sql import (
    ALL_LINES_CTE,
    FIELDS,
    VALID_LINES_CTE,
    MONEY_COLUMNS,
    money_sum,
)

_CALENDAR_COLUMNS = """
    year(date)::INT AS year, month(date)::INT AS month, quarter(date)::INT AS quarter, week(date)::INT AS week,
    dayname(date) AS day_of_week"""

_STAR_SCHEMA_CTE = f"""
    {VALID_LINES_CTE},
    products AS (
        SELECT row_number() OVER (ORDER BY min(src_order)) AS producto_key, code AS stock_code,
               first(label ORDER BY src_order) AS description
        FROM kept GROUP BY code),
    customers AS (
        SELECT row_number() OVER (ORDER BY min(src_order)) AS cliente_key, buyer AS customer_id,
               first(land ORDER BY src_order) AS country
        FROM kept GROUP BY buyer),
    dates AS (
        SELECT row_number() OVER (ORDER BY date) AS fecha_key, date, {_CALENDAR_COLUMNS}, monthname(date) AS month_name
        FROM kept GROUP BY date),
    regions AS (
        SELECT row_number() OVER (ORDER BY min(src_order)) AS region_key, land AS country FROM kept GROUP BY land),
    facts AS (
        SELECT src_order, invoice_id, producto_key, cliente_key, fecha_key, region_key, quantity, unit_price,
               {MONEY_COLUMNS}
        FROM kept
        JOIN products ON code IS NOT DISTINCT FROM products.stock_code
        JOIN customers ON buyer = customers.customer_id
        JOIN dates USING (date)
        JOIN regions ON land IS NOT DISTINCT FROM regions.country)"""

BUILD_STAR_SCHEMA = f"WITH {_STAR_SCHEMA_CTE} FROM facts"
PRODUCT_DIMENSION = f"WITH {_STAR_SCHEMA_CTE} FROM products"
CUSTOMER_DIMENSION = f"WITH {_STAR_SCHEMA_CTE} FROM customers"
DATE_DIMENSION = f"WITH {_STAR_SCHEMA_CTE} FROM dates"
REGION_DIMENSION = f"WITH {_STAR_SCHEMA_CTE} FROM regions"

# Expected output of the CSV load, assuming invoice_lines holds the accepted lines.
FACTS_WITH_ATTRIBUTES = f"""
    WITH {_STAR_SCHEMA_CTE}
    SELECT facts.* EXCLUDE (src_order), stock_code, description, customer_id, customers.country AS customer_country,
           date, regions.country
    FROM facts
    JOIN products USING (producto_key) JOIN customers USING (cliente_key)
    JOIN dates USING (fecha_key) JOIN regions USING (region_key)"""

ETL_RESUME_AFTER_STOP = f"""
    WITH {_STAR_SCHEMA_CTE}
    SELECT 'fact_ventas' AS table_name, count(*) AS row_count, 2 * (count(*) - count(invoice_id)) AS null_cells,
           {money_sum("revenue")} AS revenue
    FROM facts
    UNION ALL SELECT 'dim_producto', count(*), count(*) - count(stock_code), NULL FROM products
    UNION ALL SELECT 'dim_cliente', count(*), count(*) - count(country), NULL FROM customers
    UNION ALL SELECT 'dim_fecha', count(*), 0, NULL FROM dates
    UNION ALL SELECT 'dim_region', count(*), count(*) - count(country), NULL FROM regions"""

CLEAN_LINES = f"""
    WITH {VALID_LINES_CTE}
    SELECT src_order, invoice_id, stock_code, description, quantity, sold_at AS invoice_date, unit_price,
           customer_id, country
    FROM judged WHERE reason IS NULL OR reason = 'internal_code'"""

DROP_EXACT_DUPLICATES = f"""
    FROM invoice_lines QUALIFY row_number() OVER (PARTITION BY {FIELDS} ORDER BY src_order) = 1"""

NORMALIZE_LINES = f"""
    WITH {ALL_LINES_CTE}
    SELECT src_order, invoice_id, code AS stock_code, label AS description, quantity, invoice_date, unit_price,
           buyer AS customer_id, land AS country
    FROM lines WHERE NOT is_internal"""

ENRICH_LINES = f"WITH {VALID_LINES_CTE} SELECT src_order, invoice_id, {MONEY_COLUMNS}, date, {_CALENDAR_COLUMNS} FROM kept"

INVOICE_TOTALS = f"""
    WITH {VALID_LINES_CTE}
    SELECT invoice_id, {money_sum("amount")} AS ticket_value FROM kept WHERE invoice_id IS NOT NULL GROUP BY ALL"""
