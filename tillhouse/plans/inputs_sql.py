"""DuckDB SQL fragments for rules shared across jobs. The ``*_CTE`` constants belong in a WITH clause."""

FIELDS = "invoice_id, stock_code, description, quantity, invoice_date, unit_price, customer_id, country"


def strip(expr: str) -> str:
    """Return SQL that trims leading and trailing Unicode whitespace."""
    whitespace = r"[\t-\r\x1c-\x1f\x85\p{Z}]+"
    return f"regexp_replace({expr}, '^{whitespace}|{whitespace}$', '', 'g')"


def title(expr: str) -> str:
    """Return SQL that trims a string and title-cases each run of letters."""
    runs = rf"regexp_extract_all({strip(expr)}, '\pL+|\PL+')"
    title_cased = (
        f"array_to_string([upper(run[1]) || lower(run[2:]) FOR run IN {runs}], '')"
    )
    return f"CASE WHEN {expr} IS NOT NULL THEN coalesce({title_cased}, '') END"


def exact_sum(amount: str) -> str:
    """Return SQL for the exact sum of amounts rounded to six decimal places, defaulting to 0."""
    return f"coalesce(sum(CAST({amount} AS DECIMAL(28, 6))), 0)"


def money_sum(amount: str) -> str:
    """Return SQL for the exact sum cast to a double."""
    return f"{exact_sum(amount)}::DOUBLE"


def upper_fence(column: str) -> str:
    """Return SQL for a column's upper outlier fence, Q3 + 3 * IQR."""
    q1, q3 = (f"quantile_cont({column}, {p})" for p in (0.25, 0.75))
    return f"{q3} + 3 * ({q3} - {q1})"


def parse_lines_sql(source: str) -> str:
    """Return SQL that adds a parsed timestamp, normalized text columns and validation flags to raw lines."""
    return rf"""
    SELECT *,
           coalesce(invoice_id LIKE 'C%', false) AS is_return,
           coalesce(unit_price > 0 AND NOT isnan(unit_price), false) AS is_priced,
           coalesce(quantity > 0, false) AND is_priced AS is_positive,
           NOT is_return AND customer_id IS NOT NULL AND is_positive AS is_sale,
           CASE WHEN regexp_full_match(invoice_date, '\d{{4}}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d')
                THEN try_strptime(invoice_date, '%Y-%m-%d %H:%M:%S') END AS sold_at,
           upper({strip("stock_code")}) AS code,
           coalesce(code IN ('POST', 'D', 'M', 'BANK CHARGES', 'PADS', 'DOT', 'CRUK'), false) AS is_internal,
           upper({strip("coalesce(description, 'UNKNOWN')")}) AS label,
           {strip("customer_id")} AS buyer,
           {title("country")} AS land,
           quantity * unit_price AS amount
    FROM {source}"""


def cleaning_ctes(source: str) -> str:
    """Return CTEs ending in ``judged`` (every raw line with any rejection reason) and ``kept`` (the valid lines)."""
    return f"""
    copies AS (SELECT *, min(src_order) OVER (PARTITION BY {FIELDS}) AS first_copy FROM ({parse_lines_sql(source)})),
    candidates AS (SELECT * FROM copies WHERE src_order = first_copy AND is_sale),
    quantity_fence AS (SELECT {upper_fence("quantity")} FROM candidates),
    price_fence AS (SELECT {upper_fence("unit_price")} FROM candidates WHERE quantity <= (FROM quantity_fence)),
    judged AS (
        SELECT *, CASE WHEN src_order > first_copy THEN 'duplicate'
                       WHEN is_return THEN 'return'
                       WHEN customer_id IS NULL THEN 'no_customer'
                       WHEN NOT is_positive THEN 'not_positive'
                       WHEN quantity > (FROM quantity_fence) THEN 'quantity_outlier'
                       WHEN unit_price > (FROM price_fence) THEN 'price_outlier'
                       WHEN sold_at IS NULL THEN 'bad_date'
                       WHEN is_internal THEN 'internal_code' END AS reason
        FROM copies),
    kept AS (SELECT *, sold_at::DATE AS date FROM judged WHERE reason IS NULL)"""


VALID_LINES_CTE = cleaning_ctes("invoice_lines")

ALL_LINES_CTE = f"lines AS ({parse_lines_sql('invoice_lines')})"

DISTINCT_LINES_CTE = f"""
    lines AS ({parse_lines_sql(f"(SELECT min(src_order) AS src_order, {FIELDS} FROM invoice_lines GROUP BY ALL)")})"""

DISTINCT_FEED_CTE = f"""
    first_arrivals AS (
        SELECT min(src_order) AS src_order, min(received_at) AS received_at, {FIELDS} FROM invoice_feed GROUP BY ALL),
    lines AS ({parse_lines_sql("first_arrivals")})"""

DELIVERED_FEED_CTE = (
    f"lines AS ({parse_lines_sql('(SELECT DISTINCT * FROM invoice_feed)')})"
)

MOVEMENTS_CTE = """
    moves AS (
        SELECT src_order, invoice_id, buyer, code, sold_at, is_return, abs(quantity) AS units
        FROM lines
        WHERE buyer IS NOT NULL AND code IS NOT NULL AND sold_at IS NOT NULL
          AND quantity <> 0 AND (is_return OR quantity > 0))"""

DATED_SALES_CTE = """
    sales AS (
        SELECT *, date_trunc('month', date)::DATE AS month_start FROM fact_ventas JOIN dim_fecha USING (fecha_key))"""

BASKETS_CTE = """
    baskets AS (SELECT DISTINCT invoice_id, producto_key FROM fact_ventas WHERE invoice_id IS NOT NULL)"""

MONEY_COLUMNS = """
    amount AS revenue, amount * 0.6::DOUBLE AS cogs, amount - amount * 0.6::DOUBLE AS gross_profit,
    0.4::DOUBLE AS gross_margin_pct,
    CASE WHEN invoice_id IS NOT NULL
         THEN (sum(amount::DECIMAL(28, 6)) OVER (PARTITION BY invoice_id))::DOUBLE END AS ticket_value"""
