"""Customer analytics: RFM scores, retention, purchase frequency and revenue concentration.

``sales`` holds fact rows with their date attributes. Each customer's rows are aggregated by day or month before
applying window functions, so even the largest customer's window partition has at most one row per calendar day.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    explode,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    median,
    row_number,
    sequence,
    stack,
    when,
)

from tillhouse.analytics.trends import last_sale_date
from tillhouse.functions.calendar import month_start, months_apart
from tillhouse.functions.lines import first_matching_condition
from tillhouse.functions.money import MONEY, money_sum, ratio, sum_or_zero
from tillhouse.operators.frames import decimals_as_doubles, union_all
from tillhouse.operators.ordered import Ordered, group_sum, position, running_sum
from tillhouse.scratch import stage

RFM_SCORES = 5
ACTIVE_WINDOWS = (1, 7, 30, 365)
OVERDUE_FACTOR = 2


def customer_activity(sales: DataFrame) -> DataFrame:
    """Return each customer's days since last purchase, invoice count and exact total spend."""
    customers = stage(
        sales.groupBy("cliente_key").agg(
            F.max("date").alias("date"),
            count_distinct("invoice_id").alias("frequency"),
            money_sum("revenue").alias("monetary"),
        )
    )
    recency_days = datediff(last_sale_date(customers), "date")
    return customers.select(
        "cliente_key", recency_days.alias("recency_days"), "frequency", "monetary"
    )


def rfm_scores(sales: DataFrame) -> DataFrame:
    """Score recency, frequency and monetary value from 1 to 5 by the share of customers ranked strictly lower.

    A score increases by one for each quintile boundary that the value exceeds. The four boundaries therefore
    determine all scores, which avoids joining ranks back to the customers.
    """
    customers = customer_activity(sales)
    metrics = {
        "r_score": -col("recency_days"),
        "f_score": col("frequency"),
        "m_score": col("monetary"),
    }
    counts = (
        customers.unpivot(
            [],
            [metric.cast(MONEY).alias(score) for score, metric in metrics.items()],
            "score",
            "merit",
        )
        .groupBy("score", "merit")
        .count()
    )
    ranked = Ordered.of(counts, ["score"], ["merit"]).with_columns(
        reached=running_sum("count"), n=group_sum("count")
    )
    quintile_exprs = (
        F.min(when(col("reached") * RFM_SCORES >= col("n") * quintile, col("merit")))
        for quintile in range(1, RFM_SCORES)
    )
    thresholds = dict(
        ranked.rows.groupBy("score").agg(array(*quintile_exprs)).collect()
    )
    scores = {
        score: sum(
            (
                (metric > threshold).cast("int")
                for threshold in thresholds.get(score, [])
            ),
            lit(1),
        )
        for score, metric in metrics.items()
    }
    return decimals_as_doubles(customers.withColumns(scores))


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Compute monthly retention and cumulative revenue per customer for each monthly acquisition cohort."""
    cohort_month = F.min("month_start").over(Window.partitionBy("cliente_key"))
    activity = stage(
        _monthly_spend(sales)
        .withColumn("cohort_month", cohort_month)
        .groupBy("cohort_month", "month_start")
        .agg(count("*").alias("active_customers"), F.sum("revenue").alias("revenue"))
    )
    month_spine = (
        activity.filter(col("month_start") == col("cohort_month"))
        .withColumn(
            "last_offset",
            months_apart("cohort_month", activity.agg(F.max("month_start")).scalar()),
        )
        .select(
            "cohort_month",
            explode(sequence(lit(0), "last_offset")).alias("month_offset"),
            col("active_customers").alias("cohort_size"),
        )
        .withColumn("month_start", add_months("cohort_month", "month_offset"))
    )
    cumulative_window = Window.partitionBy("cohort_month").orderBy("month_offset")
    return decimals_as_doubles(
        month_spine.join(activity, ["cohort_month", "month_start"], "left")
        .fillna(0)
        .select(
            "cohort_month",
            "month_offset",
            "cohort_size",
            "active_customers",
            ratio("active_customers", "cohort_size").alias("retention"),
            "revenue",
            ratio(F.sum("revenue").over(cumulative_window), "cohort_size").alias(
                "revenue_per_customer"
            ),
        )
    )


def monthly_movements(sales: DataFrame) -> DataFrame:
    """Aggregate monthly customer counts and revenue by movement: new, reactivated, grown, shrunk, flat or lapsed."""
    customer_window = Window.partitionBy("cliente_key").orderBy("month_start")
    month = col("month_start")
    revenue = col("revenue")
    prev_revenue = col("previous_revenue")
    spend = _monthly_spend(sales).withColumns(
        {
            "is_first": lag(month).over(customer_window).isNull(),
            "previous_revenue": when(
                lag(month).over(customer_window) == add_months(month, -1),
                lag(revenue).over(customer_window),
            ),
            "lapses": ~lead(month)
            .over(customer_window)
            .eqNullSafe(add_months(month, 1)),
        }
    )
    movement = first_matching_condition(
        {
            "new": col("is_first"),
            "reactivated": prev_revenue.isNull(),
            "grown": revenue > prev_revenue,
            "shrunk": revenue < prev_revenue,
            "flat": lit(True),
        }
    )
    current_month_row = (month, movement, revenue, prev_revenue)
    next_month_row = (
        add_months(month, 1),
        when(col("lapses"), "lapsed"),
        lit(None),
        revenue,
    )
    columns = ("month_start", "movement", "revenue", "previous_revenue")
    return decimals_as_doubles(
        spend.select(stack(lit(2), *current_month_row, *next_month_row).alias(*columns))
        .filter(isnotnull("movement") & (month <= last_sale_date(sales)))
        .groupBy("month_start", "movement")
        .agg(
            count("*").alias("customer_count"),
            sum_or_zero(revenue).alias("revenue"),
            sum_or_zero(prev_revenue).alias("previous_revenue"),
        )
    )


def purchase_intervals(sales: DataFrame) -> DataFrame:
    """Summarize the gaps between each customer's purchase dates and flag whether the next purchase is overdue."""
    customers = (
        _purchase_days(sales)
        .groupBy("cliente_key")
        .agg(
            count("*").alias("purchase_days"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            avg("gap").alias("mean_gap"),
            median("gap").alias("median_gap"),
            F.max("gap").alias("max_gap"),
        )
    )
    return customers.withColumn(
        "idle_days", datediff(last_sale_date(sales), "last_date")
    ).withColumn("is_overdue", col("idle_days") > col("median_gap") * OVERDUE_FACTOR)


def rolling_active_customers(sales: DataFrame) -> DataFrame:
    """Compute exact daily counts of distinct active customers, for each rolling window and to date.

    Each purchase date adds a +1 delta, followed by a -1 when the window expires or the customer buys again,
    whichever is first. The counts are running sums of the deltas, which avoids exploding purchases into daily rows.
    """
    is_first = row_number().over(Window.partitionBy("cliente_key").orderBy("date")) == 1
    purchases = stage(
        _purchase_days(sales)
        .withColumn("is_first", is_first)
        .groupBy("date", least("gap", lit(max(ACTIVE_WINDOWS))).alias("gap"))
        .agg(
            count("*").alias("customers"),
            count_if("is_first").alias("customers_to_date"),
        )
    )
    window_sizes = {f"active_{days}d": days for days in ACTIVE_WINDOWS}
    count_cols = [*window_sizes, "customers_to_date"]
    increments = purchases.withColumns(dict.fromkeys(window_sizes, col("customers")))
    decrements = (
        purchases.select(
            date_add("date", least("gap", lit(days))).alias("date"),
            (-col("customers")).alias(name),
        )
        for name, days in window_sizes.items()
    )
    date_spine = purchases.agg(
        sequence(F.min("date"), F.max("date")).alias("dates")
    ).select(explode("dates").alias("date"), lit(True).alias("is_reported"))
    deltas = (
        union_all([increments, *decrements, date_spine])
        .groupBy("date")
        .agg(
            bool_or("is_reported").alias("is_reported"),
            *(sum_or_zero(name).alias(name) for name in count_cols),
        )
        .filter("is_reported")
        .drop("is_reported")
    )
    return (
        Ordered.of(deltas, [], ["date"])
        .with_columns(**{name: running_sum(name) for name in count_cols})
        .rows
    )


def revenue_concentration(sales: DataFrame) -> DataFrame:
    """Compute yearly top-customer and top-decile shares, customers needed for 80% of revenue, and Gini coefficient."""
    customer_spend = sales.groupBy("year", "cliente_key").agg(
        money_sum("revenue").alias("spend")
    )
    ranked = Ordered.of(
        customer_spend, ["year"], ["spend", "cliente_key"]
    ).with_columns(
        i=position(),
        n=group_sum(lit(1)),
        spend_so_far=running_sum("spend"),
        total=group_sum("spend"),
    )
    i = col("i")
    n = col("n")
    spend = col("spend")
    revenue = F.sum("spend")
    # A customer counts if higher-ranked customers total under 80%, i.e. the ascending running sum exceeds 20%.
    is_in_top_80pct = col("spend_so_far") * 5 > col("total")
    return decimals_as_doubles(
        ranked.rows.groupBy("year").agg(
            count("*").alias("customer_count"),
            revenue.alias("revenue"),
            ratio(F.max(spend), revenue).alias("top_customer_share"),
            ratio(F.sum(when((n - i) * 10 < n, spend)), revenue).alias(
                "top_tenth_share"
            ),
            count_if(is_in_top_80pct).alias("customers_for_80pct"),
            ratio(F.sum((2 * i - n - 1) * spend), count("*") * revenue).alias("gini"),
        )
    )


def _monthly_spend(sales: DataFrame) -> DataFrame:
    by_month = sales.groupBy("cliente_key", month_start("date").alias("month_start"))
    return by_month.agg(money_sum("revenue").alias("revenue"))


def _purchase_days(sales: DataFrame) -> DataFrame:
    """Return one row per customer and purchase date, with the ``gap`` in days until their next purchase."""
    next_date = lead("date").over(Window.partitionBy("cliente_key").orderBy("date"))
    return (
        sales.select("cliente_key", "date")
        .distinct()
        .withColumn("gap", datediff(next_date, "date"))
    )
