"""How products sell: rankings, prices, gaps and repeat purchases.

``sales`` are fact lines with their date attributes. Plain windows here see at most one row per product and day.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    covar_pop,
    date_add,
    datediff,
    desc,
    isnotnull,
    lag,
    lead,
    lit,
    log,
    max_by,
    median,
    struct,
    var_pop,
    when,
)

from tillhouse.analytics.trends import last_sale_date
from tillhouse.functions.money import money_sum, ratio, sum_or_zero
from tillhouse.functions.text import normalize_stock_code
from tillhouse.operators.frames import decimals_as_doubles, top_per_group, union_all
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ordered import (
    Ordered,
    lead_value,
    group_sum,
    position,
    lag_value,
    running_sum,
)
from tillhouse.operators.quantiles import compute_grouped_quantiles
from tillhouse.rules import DEFAULT_RULES, Rules
from tillhouse.scratch import stage
from tillhouse.warehouse import cleaning
from tillhouse.warehouse.outliers import FENCE_TOLERANCE

# The percentages of total profit at which classes A and B end.
CLASS_A_PERCENT = 80
CLASS_B_PERCENT = 95

# Regression figures nearer to zero than this are rounding noise.
_EPSILON = 1e-9


def top_products_by_region(
    sales: DataFrame, products: DataFrame, limit: int = 10
) -> DataFrame:
    """The products with the highest revenue in each region and year, with their share of all its revenue."""
    group = ["region_key", "year"]
    sold = sales.groupBy(*group, "producto_key").agg(
        F.sum("quantity").alias("units"), money_sum("revenue").alias("revenue")
    )
    totals = sales.groupBy(*group).agg(money_sum("revenue").alias("total"))
    return decimals_as_doubles(
        top_per_group(sold, group, [desc("revenue"), "producto_key"], limit)
        .join(totals, group)
        .join(products, "producto_key", "left")
        .withColumn("revenue_share", ratio("revenue", "total"))
        .select(*group, "place", *products.columns, "units", "revenue", "revenue_share")
    )


def abc_classes(fact: DataFrame) -> DataFrame:
    """Rank all products by gross profit and class them. The product that crosses a limit has the better class."""
    profits = fact.groupBy("producto_key").agg(
        money_sum("gross_profit").alias("gross_profit")
    )
    ranked = Ordered.of(
        profits.withColumn("loss", -col("gross_profit")), [], ["loss", "producto_key"]
    ).with_columns(
        place=position(),
        so_far=running_sum("gross_profit"),
        total=group_sum("gross_profit"),
    )
    earlier_percent = (col("so_far") - col("gross_profit")) * 100
    abc_class = (
        when(earlier_percent < col("total") * CLASS_A_PERCENT, "A")
        .when(earlier_percent < col("total") * CLASS_B_PERCENT, "B")
        .otherwise("C")
    )
    return decimals_as_doubles(
        ranked.rows.select(
            *profits.columns,
            "place",
            ratio("so_far", "total").alias("cumulative_share"),
            abc_class.alias("abc_class")
        )
    )


def price_volume_bridge(sales: DataFrame) -> DataFrame:
    """Split each product's change in revenue from year to year into volume, price, launch and exit effects."""
    yearly = stage(
        sales.groupBy("year", "producto_key").agg(
            F.sum("quantity").alias("units"), money_sum("revenue").alias("revenue")
        )
    )
    year_before = yearly.withColumn("year", col("year") + 1).withColumnsRenamed(
        {"units": "previous_units", "revenue": "previous_revenue"}
    )
    figures = ("units", "revenue", "previous_units", "previous_revenue")
    compared = (
        union_all([yearly, year_before])
        .filter(
            col("year").between(
                yearly.agg(F.min("year") + 1).scalar(),
                yearly.agg(F.max("year")).scalar(),
            )
        )
        .groupBy("year", "producto_key")
        .agg(*(sum_or_zero(name).alias(name) for name in figures))
    )
    units, revenue, old_units, old_revenue = map(col, figures)
    continued = (units > 0) & (old_units > 0)
    effects = {
        "volume_effect": when(
            continued, ratio((units - old_units) * old_revenue, old_units)
        ),
        "price_effect": when(
            continued, ratio(revenue * old_units - old_revenue * units, old_units)
        ),
        "launch_effect": when(old_units == 0, revenue),
        "exit_effect": when(units == 0, -old_revenue),
    }
    return decimals_as_doubles(
        compared.withColumns(
            {name: effect.otherwise(0) for name, effect in effects.items()}
        )
    )


def price_history(sales: DataFrame) -> DataFrame:
    """Each product's periods of unchanged price. A day's price is the one at which the most units sold."""
    return _price_periods(sales).drop("last_sale")


def promotion_effects(
    sales: DataFrame,
    rules: Rules = DEFAULT_RULES,
    min_discount: float = 0.1,
    min_selling_days: int = 2,
) -> DataFrame:
    """Each temporary price cut, with the extra units that it sold and what it did to gross profit.

    A promotion is a price period at least ``min_discount`` below the one before, after which the price rises
    again. It is set against the product's units per day outside promotions, from its first sale to its last. The
    warehouse takes cost as a share of revenue, as if a discount made goods cheaper to buy; here a unit costs what
    it does at the regular price.
    """
    price, regular, units, days = map(
        col, ("unit_price", "previous_price", "units", "days")
    )
    product = Window.partitionBy("producto_key")
    is_cut = (price <= regular * (1 - min_discount)) & (
        lead(price).over(product.orderBy("valid_from")) > price
    )
    is_promotion = coalesce(
        is_cut & (col("selling_days") >= min_selling_days), lit(False)
    )
    is_ordinary = ~col("is_promotion")
    ordinary_units, ordinary_days = (
        F.sum(when(is_ordinary, each)).over(product) for each in (units, days)
    )
    expected = col("expected_units")
    unit_cost = regular * (1 - rules.margin)
    end = coalesce("valid_to", date_add("last_sale", 1))
    return (
        _price_periods(sales)
        .withColumns(
            {"is_promotion": is_promotion, "days": datediff(end, "valid_from")}
        )
        .withColumn("expected_units", ratio(ordinary_units * days, ordinary_days))
        .filter("is_promotion")
        .select(
            "producto_key",
            "valid_from",
            "valid_to",
            regular.alias("regular_price"),
            price.alias("offer_price"),
            units,
            expected,
            ratio(units, expected).alias("uplift"),
            (units * (price - unit_cost) - expected * (regular - unit_cost)).alias(
                "profit_effect"
            ),
        )
    )


def sales_gaps(sales: DataFrame, min_trading_days: int = 20) -> DataFrame:
    """Long runs of trading days on which a product that had sold before didn't sell."""
    selling_days = stage(sales.select("producto_key", "date").distinct())
    calendar = Ordered.of(
        selling_days.select("date").distinct(), [], ["date"]
    ).with_columns(
        day_no=position(),
        day_count=group_sum(lit(1)),
        day_before=lag_value("date"),
        day_after=lead_value("date"),
    )
    days = Window.partitionBy("producto_key").orderBy("day_no")
    next_sale = lead("day_no").over(days)
    gaps = lookup_join(selling_days, calendar.rows, ["date"]).select(
        "producto_key",
        col("day_after").alias("gap_start"),
        lead("day_before").over(days).alias("gap_end"),
        (coalesce(next_sale - 1, "day_count") - col("day_no")).alias("trading_days"),
        next_sale.isNull().alias("is_open"),
    )
    return gaps.filter(col("trading_days") >= min_trading_days).withColumn(
        "gap_end", coalesce("gap_end", last_sale_date(calendar.rows))
    )


def price_outliers(lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Raw sale lines whose price lies above the outlier fence of their own product."""
    distinct = cleaning.drop_exact_duplicates(
        cleaning.filter_valid_sales(lines.filter(isnotnull("stock_code")), rules)
    )
    prices = stage(
        distinct.select(
            "src_order", normalize_stock_code().alias("stock_code"), "unit_price"
        )
    )
    fences = compute_grouped_quantiles(
        prices, ["stock_code"], "unit_price", {"q1": 0.25, "q3": 0.75}
    ).withColumn(
        "upper_fence", col("q3") + rules.iqr_multiplier * (col("q3") - col("q1"))
    )
    fenced = lookup_join(prices, fences, ["stock_code"], "inner")
    return fenced.filter(col("unit_price") - col("upper_fence") > FENCE_TOLERANCE)


def repeat_rates(sales: DataFrame) -> DataFrame:
    """Per product, how many of its buyers bought it again on a later day, how soon, and for how much."""
    buyer = ("producto_key", "cliente_key")
    purchases = (
        sales.groupBy(*buyer, "date")
        .agg(money_sum("revenue").alias("revenue"))
        .withColumn(
            "days", datediff("date", F.min("date").over(Window.partitionBy(*buyer)))
        )
    )
    is_repeat = col("days") > 0
    buyers = purchases.groupBy(*buyer).agg(
        F.min(when(is_repeat, col("days"))).alias("days"),
        F.sum(when(is_repeat, col("revenue"))).alias("revenue"),
    )
    # The median keeps one count per distinct number of days, which the calendar bounds.
    return decimals_as_doubles(
        buyers.groupBy("producto_key").agg(
            count("*").alias("buyers"),
            count("days").alias("repeat_buyers"),
            ratio(count("days"), count("*")).alias("repeat_rate"),
            median("days").alias("median_days_to_repeat"),
            sum_or_zero("revenue").alias("repeat_revenue"),
        )
    )


def price_elasticity(fact: DataFrame, min_lines: int = 10) -> DataFrame:
    """Per product that sold at several prices, the least squares line of ln(quantity) on ln(unit_price)."""
    x, y = log("unit_price"), log("quantity")
    moments = (
        cleaning.filter_positive(fact)
        .groupBy("producto_key")
        .agg(
            count("*").alias("line_count"),
            count_distinct("unit_price").alias("price_count"),
            (F.min("quantity") < F.max("quantity")).alias("quantity_varies"),
            avg(x).alias("mean_x"),
            avg(y).alias("mean_y"),
            var_pop(x).alias("variance_x"),
            var_pop(y).alias("variance_y"),
            covar_pop(x, y).alias("covariance"),
        )
        .filter((col("line_count") >= min_lines) & (col("price_count") >= 2))
    )
    slope = when(col("quantity_varies"), ratio("covariance", "variance_x")).otherwise(
        0.0
    )
    return moments.select(
        "producto_key",
        "line_count",
        "price_count",
        _zero_if_negligible(slope).alias("elasticity"),
        _zero_if_negligible(col("mean_y") - slope * col("mean_x")).alias("intercept"),
        when(
            col("quantity_varies"),
            _zero_if_negligible(slope * ratio("covariance", "variance_y")),
        ).alias("r_squared"),
    )


def _zero_if_negligible(figure: Column) -> Column:
    return when(F.abs(figure) < _EPSILON, 0.0).otherwise(figure)


def _price_periods(sales: DataFrame) -> DataFrame:
    daily = (
        sales.groupBy("producto_key", "date", "unit_price")
        .agg(F.sum("quantity").alias("units"))
        .groupBy("producto_key", "date")
        .agg(
            max_by("unit_price", struct("units", "unit_price")).alias("unit_price"),
            F.sum("units").alias("units"),
        )
    )
    days = Window.partitionBy("producto_key").orderBy("date")
    periods = (
        daily.withColumn(
            "is_change", ~col("unit_price").eqNullSafe(lag("unit_price").over(days))
        )
        .withColumn("period", count_if("is_change").over(days))
        .groupBy("producto_key", "period", "unit_price")
        .agg(
            F.min("date").alias("valid_from"),
            F.max("date").alias("last_sale"),
            count("*").alias("selling_days"),
            F.sum("units").alias("units"),
        )
    )
    in_turn = Window.partitionBy("producto_key").orderBy("valid_from")
    return periods.select(
        "producto_key",
        "valid_from",
        lead("valid_from").over(in_turn).alias("valid_to"),
        "unit_price",
        lag("unit_price").over(in_turn).alias("previous_price"),
        "selling_days",
        "units",
        "last_sale",
    )
