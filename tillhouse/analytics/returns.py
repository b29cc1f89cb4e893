"""Match returns, which the sales-only warehouse excludes, to their original sales.

A return has no reference to its sale, so the two are matched by customer, product and time. Sales and returns
are processed as one ordered sequence instead of being joined, which keeps the cost linear even when a customer
buys and returns the same product many times.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    explode,
    isnotnull,
    least,
    lit,
    struct,
    when,
)

from tillhouse.functions.calendar import calendar_date, epoch_seconds
from tillhouse.functions.lines import is_positive, is_return
from tillhouse.functions.money import MONEY, line_amount, money_sum, ratio, sum_or_zero
from tillhouse.functions.text import normalize_customer_id, normalize_stock_code
from tillhouse.operators.frames import decimals_as_doubles, union_all
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ordered import (
    Ordered,
    last_non_null,
    position,
    running_max,
    running_sum,
)
from tillhouse.rules import DEFAULT_RULES, Rules
from tillhouse.scratch import stage
from tillhouse.warehouse import cleaning

PURCHASE_KEY = ["customer_id", "stock_code"]
RETURN_WINDOW_HOURS = 720


def stock_movements(lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Select sales and returns with a customer, a product and a valid timestamp. ``units`` is always positive."""
    movements = _select_movement_lines(lines.dropna(subset=PURCHASE_KEY), rules)
    return cleaning.filter_valid_invoice_times(movements, rules).select(
        "src_order",
        "invoice_id",
        normalize_customer_id().alias("customer_id"),
        normalize_stock_code().alias("stock_code"),
        "invoice_time",
        "unit_price",
        "is_return",
        "units",
    )


def movements_with_returns(lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Select deduplicated ``stock_movements`` for customer-product pairs with at least one return.

    Few pairs have returns, so filtering first avoids deduplicating most of the input.
    """
    join_keys = {
        "_customer": normalize_customer_id(),
        "_product": normalize_stock_code(),
    }
    keyed_lines = lines.dropna(subset=PURCHASE_KEY).withColumns(join_keys)
    return_keys = stage(
        keyed_lines.filter(is_return(rules)).select(*join_keys).distinct()
    )
    matched_lines = lookup_join(keyed_lines, return_keys, list(join_keys), "semi").drop(
        *join_keys
    )
    return stock_movements(cleaning.drop_exact_duplicates(matched_lines), rules)


def customer_ledger(lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Build each customer's chronological ledger of sales and returns, with entry numbers and a running net balance."""
    is_valid_entry = (
        isnotnull("quantity")
        & is_positive("unit_price")
        & (is_return(rules) | is_positive("quantity"))
    )
    deduplicated = cleaning.drop_exact_duplicates(
        cleaning.drop_missing_customers(lines).filter(is_valid_entry)
    )
    signed_units = when(is_return(rules), -F.abs("quantity")).otherwise(col("quantity"))
    entries = cleaning.filter_valid_invoice_times(deduplicated, rules).select(
        "src_order",
        normalize_customer_id().alias("customer_id"),
        "invoice_time",
        line_amount(signed_units).alias("amount"),
    )
    ledger = Ordered.of(
        entries, ["customer_id"], ["invoice_time", "src_order"]
    ).with_columns(entry_no=position(), balance=running_sum(col("amount").cast(MONEY)))
    return decimals_as_doubles(
        ledger.rows.select(
            "src_order", "customer_id", "invoice_time", "entry_no", "amount", "balance"
        )
    )


def match_returns_to_sales(movements: DataFrame) -> DataFrame:
    """Match each return to the latest sale at or before it for the same customer and product (as-of match)."""
    sale = when(
        ~col("is_return"), struct("src_order", "invoice_id", "units", "invoice_time")
    )
    returns = (
        _order_by_purchase_history(movements)
        .with_columns(sale=last_non_null(sale))
        .rows.filter("is_return")
    )
    days_since_sale = datediff(
        calendar_date(col("invoice_time")), calendar_date(col("sale.invoice_time"))
    )
    return returns.select(
        col("src_order").alias("return_order"),
        col("units").alias("returned_units"),
        col("sale.src_order").alias("sale_order"),
        col("sale.invoice_id").alias("sale_invoice_id"),
        col("sale.units").alias("sold_units"),
        days_since_sale.alias("days_since_sale"),
        (col("units") > col("sale.units")).alias("exceeds_sale"),
    )


def allocate_returns_fifo(movements: DataFrame) -> DataFrame:
    """Allocate returned units to earlier sales in FIFO order. Unallocated units get a null ``sale_order``.

    Each sale and return maps to an interval of the cumulative units sold for its customer and product.
    The allocations are the overlaps between sale intervals and return intervals.
    """
    intervals = stage(_unit_intervals(_order_by_purchase_history(movements)))
    interval = struct("src_order", "end")
    # An overlap begins at the start of one of its two intervals. If the starts are equal, the return row emits it.
    ordered_intervals = Ordered.of(
        intervals.filter(col("start") < col("end")),
        PURCHASE_KEY,
        ["start", "is_return"],
    )
    overlaps = ordered_intervals.with_columns(
        sale=last_non_null(when(~col("is_return"), interval)),
        taken=last_non_null(when(col("is_return"), interval)),
    ).rows.select(
        col("taken.src_order").alias("return_order"),
        col("sale.src_order").alias("sale_order"),
        (least("sale.end", "taken.end") - col("start")).alias("units"),
    )
    unallocated = intervals.filter("is_return").select(
        col("src_order").alias("return_order"),
        (col("units") - (col("end") - col("start"))).alias("units"),
    )
    return union_all([overlaps, unallocated]).filter(
        isnotnull("return_order") & (col("units") > 0)
    )


def check_returns(movements: DataFrame, hours: int = RETURN_WINDOW_HOURS) -> DataFrame:
    """Aggregate matching sales in the ``hours`` before each return and flag whether they cover the returned units.

    Window totals are the difference between the running sums at the return and just before the window starts.
    """
    window_start, sale_event, window_end = 0, 1, 2
    event = col("event")
    event_types = when(col("is_return"), lit([window_start, window_end])).otherwise(
        lit([sale_event])
    )
    events = (
        movements.withColumn("event", explode(event_types))
        .withColumn("lead_time", when(event == window_start, hours * 3600).otherwise(0))
        .withColumn("second", epoch_seconds(col("invoice_time")) - col("lead_time"))
        .select(*PURCHASE_KEY, "second", "event", "src_order", "units", "invoice_time")
    )
    running_totals = Ordered.of(
        events, PURCHASE_KEY, ["second", "event", "src_order"]
    ).with_columns(
        sales_so_far=running_sum((event == sale_event).cast("long")),
        units_so_far=running_sum(when(event == sale_event, col("units")).otherwise(0)),
        sale_time=last_non_null(when(event == sale_event, col("invoice_time"))),
    )
    sale_count = F.max("sales_so_far") - F.min("sales_so_far")
    return (
        running_totals.rows.filter(event != sale_event)
        .groupBy(
            col("src_order").alias("return_order"), col("units").alias("returned_units")
        )
        .agg(
            sale_count.alias("sale_count"),
            (F.max("units_so_far") - F.min("units_so_far")).alias("sold_units"),
            when(sale_count > 0, F.max("sale_time")).alias("last_sale_time"),
        )
        .withColumn("is_covered", col("sold_units") >= col("returned_units"))
    )


def returned_sales(movements: DataFrame, hours: int = RETURN_WINDOW_HOURS) -> DataFrame:
    """Select the ``src_order`` of each sale followed by a matching return within ``hours``."""
    negated_epoch = -epoch_seconds(col("invoice_time"))
    events = _filter_to_returned_products(movements).select(
        *PURCHASE_KEY,
        negated_epoch.alias("countdown"),
        (~col("is_return")).alias("is_sale"),
        "src_order"
    )
    events_desc = Ordered.of(
        events, PURCHASE_KEY, ["countdown", "is_sale", "src_order"]
    ).with_columns(next_return=last_non_null(when(~col("is_sale"), col("countdown"))))
    is_within_window = col("countdown") - col("next_return") <= hours * 3600
    return events_desc.rows.filter(col("is_sale") & is_within_window).select(
        "src_order"
    )


def net_revenue_by_product(lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute each product's sold and returned units and revenue, net revenue and return rate."""
    priced_lines = cleaning.drop_exact_duplicates(
        cleaning.filter_positive(lines, ["unit_price"])
    )
    movements = cleaning.product_lines(
        _select_movement_lines(priced_lines, rules), rules
    )
    sold_units = when(~col("is_return"), col("units"))
    returned_units = when(col("is_return"), col("units"))
    totals = movements.groupBy("stock_code").agg(
        sum_or_zero(sold_units).alias("sold_units"),
        sum_or_zero(returned_units).alias("returned_units"),
        money_sum(line_amount(sold_units)).alias("gross_revenue"),
        money_sum(line_amount(returned_units)).alias("returned_revenue"),
    )
    return decimals_as_doubles(
        totals.withColumns(
            {
                "net_revenue": col("gross_revenue") - col("returned_revenue"),
                "return_rate": ratio("returned_units", "sold_units"),
            }
        )
    )


def _select_movement_lines(lines: DataFrame, rules: Rules) -> DataFrame:
    movements = lines.filter(
        (col("quantity") > 0) | (is_return(rules) & (col("quantity") < 0))
    )
    return movements.withColumns(
        {"is_return": is_return(rules), "units": F.abs("quantity")}
    )


def _filter_to_returned_products(movements: DataFrame) -> DataFrame:
    """Keep only customer-product pairs with at least one return, which filters out most sales."""
    return lookup_join(
        movements,
        stage(movements.filter("is_return").select(*PURCHASE_KEY).distinct()),
        PURCHASE_KEY,
        "semi",
    )


def _order_by_purchase_history(movements: DataFrame) -> Ordered:
    return Ordered.of(
        movements, PURCHASE_KEY, ["invoice_time", "is_return", "src_order"]
    )


def _unit_intervals(ordered_movements: Ordered) -> DataFrame:
    """Compute start and end offsets in cumulative units sold for each sale and the allocated part of each return.

    The cumulative unallocated quantity is the running maximum of units returned minus units sold,
    because a return is never allocated to a later sale.
    """
    is_return_row = col("is_return")
    units = col("units")
    running_totals = ordered_movements.with_columns(
        sold=running_sum(when(is_return_row, 0).otherwise(units)),
        returned=running_sum(when(is_return_row, units).otherwise(0)),
    )
    sold_before = col("sold") - when(is_return_row, 0).otherwise(units)
    returned_before = col("returned") - when(is_return_row, units).otherwise(0)
    rows = running_totals.with_columns(
        uncovered_before=running_max(returned_before - sold_before)
    ).rows
    start = when(is_return_row, returned_before - col("uncovered_before")).otherwise(
        sold_before
    )
    return rows.select(
        *PURCHASE_KEY,
        "src_order",
        "is_return",
        "units",
        start.alias("start"),
        least(start + units, "sold").alias("end")
    )
