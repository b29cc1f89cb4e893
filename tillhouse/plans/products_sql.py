"""Expected results of the product jobs as DuckDB SQL queries."""

from tillhouse.plans.inputs_sql import (
    BASKETS_CTE,
    DATED_SALES_CTE,
    DISTINCT_LINES_CTE,
    exact_sum,
    upper_fence,
    money_sum,
)

NET_REVENUE_BY_PRODUCT = f"""
    WITH {DISTINCT_LINES_CTE},
    moves AS (
        SELECT code, unit_price, if(is_return, 0, quantity) AS sold, if(is_return, abs(quantity), 0) AS returned
        FROM lines
        WHERE quantity <> 0 AND (is_return OR quantity > 0) AND is_priced AND code IS NOT NULL AND NOT is_internal)
    SELECT code AS stock_code, sum(sold)::BIGINT AS sold_units, sum(returned)::BIGINT AS returned_units,
           {money_sum("sold * unit_price")} AS gross_revenue, {money_sum("returned * unit_price")} AS returned_revenue,
           {money_sum("(sold - returned) * unit_price")} AS net_revenue,
           returned_units / nullif(sold_units, 0) AS return_rate
    FROM moves GROUP BY code"""

TOP_PRODUCTS_BY_REGION = f"""
    WITH {DATED_SALES_CTE},
    sold AS (
        SELECT region_key, year, producto_key, sum(quantity)::BIGINT AS units, {exact_sum("revenue")} AS total
        FROM sales GROUP BY ALL)
    SELECT region_key, year,
           (row_number() OVER (PARTITION BY region_key, year ORDER BY total DESC, producto_key))::INT AS place,
           producto_key, stock_code, description, units, total::DOUBLE AS revenue,
           revenue / (sum(total) OVER (PARTITION BY region_key, year))::DOUBLE AS revenue_share
    FROM sold LEFT JOIN dim_producto USING (producto_key) QUALIFY place <= 10"""

PRODUCT_ABC_CLASSES = f"""
    WITH profits AS (SELECT producto_key, {exact_sum("gross_profit")} AS profit FROM fact_ventas GROUP BY ALL),
    ranked AS (
        SELECT *, row_number() OVER falling AS place, sum(profit) OVER falling AS so_far, sum(profit) OVER () AS total
        FROM profits WINDOW falling AS (ORDER BY profit DESC, producto_key))
    SELECT producto_key, profit::DOUBLE AS gross_profit, place,
           so_far::DOUBLE / nullif(total::DOUBLE, 0) AS cumulative_share,
           CASE WHEN (so_far - profit) * 100 < total * 80 THEN 'A'
                WHEN (so_far - profit) * 100 < total * 95 THEN 'B' ELSE 'C' END AS abc_class
    FROM ranked"""

PRICE_VOLUME_BRIDGE = f"""
    WITH {DATED_SALES_CTE},
    yearly AS (
        SELECT year, producto_key, sum(quantity)::BIGINT AS units, {exact_sum("revenue")} AS total FROM sales GROUP BY ALL),
    compared AS (
        SELECT year, producto_key, coalesce(this.units, 0) AS u1, coalesce(this.total, 0) AS r1,
               coalesce(prior.units, 0) AS u0, coalesce(prior.total, 0) AS r0
        FROM yearly this FULL JOIN (SELECT * REPLACE (year + 1 AS year) FROM yearly) prior USING (year, producto_key)
        WHERE year > (SELECT min(year) FROM sales) AND year <= (SELECT max(year) FROM sales))
    SELECT year, producto_key, u1 AS units, r1::DOUBLE AS revenue, u0 AS previous_units, r0::DOUBLE AS previous_revenue,
           if(u0 > 0 AND u1 > 0, ((u1 - u0) * r0)::DOUBLE / u0, 0) AS volume_effect,
           if(u0 > 0 AND u1 > 0, (r1 * u0 - r0 * u1)::DOUBLE / u0, 0) AS price_effect,
           if(u0 = 0, r1, 0)::DOUBLE AS launch_effect, if(u1 = 0, -r0, 0)::DOUBLE AS exit_effect
    FROM compared"""

PRODUCT_PRICE_HISTORY = f"""
    WITH {DATED_SALES_CTE},
    offers AS (SELECT producto_key, date, unit_price, sum(quantity) AS sold FROM sales GROUP BY ALL),
    daily AS (
        SELECT producto_key, date, first(unit_price ORDER BY sold DESC, unit_price DESC) AS price, sum(sold) AS units
        FROM offers GROUP BY ALL),
    runs AS (
        SELECT *, row_number() OVER (PARTITION BY producto_key ORDER BY date)
                  - row_number() OVER (PARTITION BY producto_key, price ORDER BY date) AS run
        FROM daily)
    SELECT producto_key, min(date) AS valid_from, lead(min(date)) OVER in_turn AS valid_to, price AS unit_price,
           lag(price) OVER in_turn AS previous_price, count(*) AS selling_days, sum(units)::BIGINT AS units
    FROM runs GROUP BY producto_key, price, run WINDOW in_turn AS (PARTITION BY producto_key ORDER BY min(date))"""

PRODUCT_SALES_GAPS = f"""
    WITH {DATED_SALES_CTE},
    calendar AS (SELECT date, row_number() OVER (ORDER BY date) AS day_no FROM sales GROUP BY date),
    idle AS (
        SELECT producto_key, date, day_no - row_number() OVER (PARTITION BY producto_key ORDER BY date) AS run
        FROM (SELECT producto_key, min(date) AS launch FROM sales GROUP BY ALL)
        JOIN calendar ON date > launch
        ANTI JOIN sales USING (producto_key, date))
    SELECT producto_key, min(date) AS gap_start, max(date) AS gap_end, count(*) AS trading_days,
           max(date) = (SELECT max(date) FROM sales) AS is_open
    FROM idle GROUP BY producto_key, run HAVING count(*) >= 20"""

PRODUCT_PRICE_OUTLIERS = f"""
    WITH {DISTINCT_LINES_CTE},
    prices AS (SELECT src_order, code AS stock_code, unit_price FROM lines WHERE is_sale AND code IS NOT NULL),
    fences AS (
        SELECT stock_code, quantile_cont(unit_price, 0.25) AS q1, quantile_cont(unit_price, 0.75) AS q3,
               {upper_fence("unit_price")} AS upper_fence
        FROM prices GROUP BY ALL)
    FROM prices JOIN fences USING (stock_code) WHERE unit_price - upper_fence > 0.000001"""

PRODUCT_REPEAT_RATES = f"""
    WITH {DATED_SALES_CTE},
    aged AS (SELECT *, date - min(date) OVER (PARTITION BY producto_key, cliente_key) AS age FROM sales),
    buyers AS (
        SELECT producto_key, cliente_key, min(nullif(age, 0)) AS wait, {exact_sum("if(age > 0, revenue, 0)")} AS total
        FROM aged GROUP BY ALL)
    SELECT producto_key, count(*) AS buyers, count(wait) AS repeat_buyers, count(wait) / count(*) AS repeat_rate,
           median(wait) AS median_days_to_repeat, sum(total)::DOUBLE AS repeat_revenue
    FROM buyers GROUP BY producto_key"""

PRICE_ELASTICITY = """
    WITH fits AS (
        SELECT producto_key, count(*) AS line_count, count(DISTINCT unit_price) AS price_count,
               regr_slope(ln(quantity), ln(unit_price)) AS slope, regr_intercept(ln(quantity), ln(unit_price)) AS base,
               if(min(quantity) < max(quantity), regr_r2(ln(quantity), ln(unit_price)), NULL) AS explained
        FROM fact_ventas WHERE quantity > 0 AND unit_price > 0
        GROUP BY producto_key HAVING line_count >= 10 AND price_count >= 2)
    SELECT producto_key, line_count, price_count, if(abs(slope) < 1e-9, 0, slope) AS elasticity,
           if(abs(base) < 1e-9, 0, base) AS intercept, if(explained < 1e-9, 0, explained) AS r_squared
    FROM fits"""

PRODUCT_PAIR_AFFINITY = f"""
    WITH {BASKETS_CTE},
    items AS (
        SELECT *, count(*) OVER (PARTITION BY producto_key) AS held, count(DISTINCT invoice_id) OVER () AS n
        FROM baskets)
    SELECT a.producto_key AS product_a, b.producto_key AS product_b, count(*) AS pair_baskets,
           a.held AS baskets_a, b.held AS baskets_b, count(*) / a.n AS support, count(*) / a.held AS confidence_ab,
           count(*) / b.held AS confidence_ba, count(*) * a.n / (a.held * b.held) AS lift
    FROM items a JOIN items b ON a.invoice_id = b.invoice_id AND a.producto_key < b.producto_key
    GROUP BY a.producto_key, b.producto_key, a.held, b.held, a.n HAVING count(*) >= 3"""

FREQUENT_PRODUCT_SETS = f"""
    WITH RECURSIVE {BASKETS_CTE},
    basket_total AS (SELECT count(DISTINCT invoice_id) AS n FROM baskets),
    occurrences AS (
        SELECT invoice_id, [producto_key] AS products FROM baskets
        QUALIFY count(*) OVER (PARTITION BY producto_key) >= (SELECT greatest(10, n / 1000) FROM basket_total)
        UNION ALL
        SELECT invoice_id, list_append(products, producto_key) FROM occurrences JOIN baskets USING (invoice_id)
        WHERE producto_key > products[-1]
        QUALIFY count(*) OVER (PARTITION BY products, producto_key)
                >= (SELECT greatest(10, n / 1000) FROM basket_total)),
    frequent AS (SELECT products, count(*) AS basket_count FROM occurrences GROUP BY ALL)
    SELECT products, len(products)::INT AS set_size, basket_count, basket_count / (FROM basket_total) AS support,
           NOT EXISTS (
               FROM frequent larger
               WHERE len(larger.products) > len(own.products) AND list_has_all(larger.products, own.products)
           ) AS is_maximal
    FROM frequent own"""

NEXT_PURCHASE_PRODUCTS = f"""
    WITH {DATED_SALES_CTE},
    purchases AS (
        SELECT cliente_key, list(DISTINCT producto_key) AS items, min(date) AS first_date, invoice_id
        FROM sales WHERE invoice_id IS NOT NULL GROUP BY ALL),
    steps AS (
        SELECT items, lead(items) OVER (PARTITION BY cliente_key ORDER BY first_date, invoice_id) AS next_items
        FROM purchases QUALIFY next_items IS NOT NULL),
    origins AS (SELECT unnest(items) AS from_product, next_items FROM steps),
    counted AS (
        SELECT from_product, to_product, count(*) AS step_count
        FROM (SELECT from_product, unnest(next_items) AS to_product FROM origins) GROUP BY ALL HAVING step_count >= 2)
    SELECT from_product,
           (row_number() OVER (PARTITION BY from_product ORDER BY step_count DESC, to_product))::INT AS place,
           to_product, step_count, step_count / n AS probability
    FROM counted JOIN (SELECT from_product, count(*) AS n FROM origins GROUP BY ALL) USING (from_product)
    QUALIFY place <= 5"""

PROMOTION_EFFECTS = f"""
    WITH periods AS ({PRODUCT_PRICE_HISTORY}),
    ends AS (
        SELECT producto_key, max(date) + 1 AS sold_until
        FROM fact_ventas JOIN dim_fecha USING (fecha_key) GROUP BY ALL),
    ended AS (
        SELECT own.*, coalesce(own.valid_to, sold_until) - own.valid_from AS days,
               coalesce(own.unit_price <= own.previous_price * 0.9::DOUBLE AND later.unit_price > own.unit_price
                        AND own.selling_days >= 2, false) AS is_promotion
        FROM periods own JOIN ends USING (producto_key)
        LEFT JOIN periods later ON own.producto_key = later.producto_key AND own.valid_to = later.valid_from),
    rates AS (SELECT producto_key, sum(units) / sum(days) AS per_day FROM ended WHERE NOT is_promotion GROUP BY ALL)
    SELECT producto_key, valid_from, valid_to, previous_price AS regular_price, unit_price AS offer_price, units,
           per_day * days AS expected_units, units / expected_units AS uplift,
           units * (unit_price - 0.6 * previous_price) - expected_units * 0.4 * previous_price AS profit_effect
    FROM ended LEFT JOIN rates USING (producto_key) WHERE is_promotion"""
