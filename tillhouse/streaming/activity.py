"""Streaming jobs that correlate a customer's lines over time: sessionization and return checks.

Late data can change results of any age, so Spark's watermarked session windows and stream-stream joins would drop
lines. These jobs store the history in a table instead, and recompute only the results affected by each batch.
The history is partitioned by sale time into ``partition_days`` ranges, so even a very late line only reprocesses nearby days.
"""

import math
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    floor,
    lag,
    posexplode,
    sequence,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.analytics.returns import (
    PURCHASE_KEY,
    RETURN_WINDOW_HOURS,
    check_returns,
    stock_movements,
)
from tillhouse.functions.calendar import epoch_seconds, seconds_between
from tillhouse.functions.money import line_amount, money_sum
from tillhouse.functions.text import normalize_customer_id
from tillhouse.operators.joins import lookup_join
from tillhouse.rules import DEFAULT_RULES, Rules
from tillhouse.scratch import stage
from tillhouse.session import run_concurrently
from tillhouse.streaming.runner import (
    distinct_lines,
    for_each_batch,
    without_redeliveries,
)
from tillhouse.streaming.tables import StreamTable
from tillhouse.warehouse import cleaning

_SECONDS_PER_DAY = 24 * 3600
_CUSTOMER_SLOT_KEYS = ["customer_id", "slot"]

_SESSION_SCHEMA = (
    "customer_id string, session_start timestamp_ntz, session_end timestamp_ntz,"
    " line_count bigint, invoice_count bigint, revenue double, first_slot bigint, last_slot bigint"
)

_RETURN_CHECK_SCHEMA = (
    "return_order bigint, returned_units bigint, sale_count bigint, sold_units bigint,"
    " last_sale_time timestamp_ntz, is_covered boolean"
)


def customer_sessions(
    feed: DataFrame,
    folder: str,
    rules: Rules = DEFAULT_RULES,
    max_pause_seconds: int = 1800,
    partition_days: int = 7,
) -> DataStreamWriter:
    """Maintain the ``sessions`` table. A gap over ``max_pause_seconds`` starts a new session; late data may merge two.

    Event time is bucketed into slots of ``max_pause_seconds``, so a customer's lines within one slot always share a
    session, and a line only needs to look back one slot. The stream pre-aggregates lines per slot and invoice,
    and sessions are built from those partial aggregates.
    """
    spark = feed.sparkSession
    sales = cleaning.filter_valid_invoice_times(
        distinct_lines(cleaning.filter_valid_sales(feed, rules)), rules
    )
    slot = floor(epoch_seconds(col("invoice_time")) / max_pause_seconds)
    totals = sales.groupBy(
        normalize_customer_id().alias("customer_id"), slot.alias("slot"), "invoice_id"
    ).agg(
        F.min("invoice_time").alias("first_time"),
        F.max("invoice_time").alias("last_time"),
        count("*").alias("line_count"),
        money_sum(line_amount()).alias("revenue"),
    )
    slots_per_partition = math.ceil(
        partition_days * _SECONDS_PER_DAY / max_pause_seconds
    )
    partial_aggregates = StreamTable.create(
        spark,
        f"{folder}/pieces",
        totals.schema,
        [*_CUSTOMER_SLOT_KEYS, "invoice_id"],
        f"floor(slot / {slots_per_partition})",
    )
    sessions = StreamTable.create(
        spark,
        f"{folder}/sessions",
        _SESSION_SCHEMA,
        ["customer_id", "session_start"],
        partition=f"floor(first_slot / {slots_per_partition})",
        track="last_slot - first_slot",
    )

    def rebuild_sessions(batch: DataFrame, batch_id: int) -> None:
        updates = stage(batch, spark)
        updated_slots = updates.select(*_CUSTOMER_SLOT_KEYS)
        stale_sessions, _ = run_concurrently(
            spark,
            partial(_find_adjacent_sessions, sessions, updated_slots),
            partial(partial_aggregates.write, updates, batch_id),
        )
        affected_slots = updated_slots.union(
            _explode_slots(stale_sessions).select(*_CUSTOMER_SLOT_KEYS)
        )
        affected_aggregates = stage(
            partial_aggregates.read(affected_slots, near=affected_slots)
        )
        sessions.write(
            _merge_sessions(affected_aggregates, max_pause_seconds),
            batch_id,
            deleted=stale_sessions,
        )

    return for_each_batch(totals, folder, rebuild_sessions)


def return_checks(
    feed: DataFrame, folder: str, rules: Rules = DEFAULT_RULES, partition_days: int = 7
) -> DataStreamWriter:
    """Maintain the ``checked_returns`` table, which reconciles each return with the preceding 30 days of sales."""
    spark = feed.sparkSession
    period = col("period")
    window_periods = math.ceil(RETURN_WINDOW_HOURS / 24 / partition_days)
    movements = without_redeliveries(
        stock_movements(feed, rules).drop("invoice_id", "unit_price")
    )
    with_period = movements.withColumn(
        "period",
        floor(epoch_seconds(col("invoice_time")) / (partition_days * _SECONDS_PER_DAY)),
    )
    history = StreamTable.create(
        spark, f"{folder}/movements", with_period.schema, partition="period"
    )
    checked_returns = StreamTable.create(
        spark, f"{folder}/checked_returns", _RETURN_CHECK_SCHEMA, ["return_order"]
    )

    def update_return_checks(batch: DataFrame, batch_id: int) -> None:
        new_movements = stage(batch, spark)
        # A sale can affect returns up to one window later, and each of those needs one window of lookback.
        last_affected_period = when(col("is_return"), period).otherwise(
            period + window_periods
        )
        period_range = posexplode(
            sequence(period - window_periods, last_affected_period)
        ).alias("step", "period")
        periods = (
            new_movements.select(*PURCHASE_KEY, "period", "is_return")
            .distinct()
            .select(*PURCHASE_KEY, period_range)
        )
        required_periods = periods.groupBy(*PURCHASE_KEY, "period").agg(
            (F.max("step") >= window_periods).alias("is_due")
        )
        staged_periods, _ = run_concurrently(
            spark,
            partial(stage, required_periods),
            partial(history.write, new_movements, batch_id),
        )
        relevant_movements = lookup_join(
            history.read(near=staged_periods),
            staged_periods,
            [*PURCHASE_KEY, "period"],
            "inner",
        )
        checked_returns.write(
            check_returns(relevant_movements.filter("is_due OR NOT is_return")),
            batch_id,
        )

    return for_each_batch(with_period, folder, update_return_checks)


def _explode_slots(sessions: DataFrame, margin: int = 0) -> DataFrame:
    """Explode each session into one row per ``slot``, including ``margin`` extra slots on each side."""
    return sessions.withColumn(
        "slot", explode(sequence(col("first_slot") - margin, col("last_slot") + margin))
    )


def _find_adjacent_sessions(sessions: StreamTable, touched: DataFrame) -> DataFrame:
    """Find stored sessions that overlap or are adjacent to an updated slot. The longest session bounds the lookback."""
    slot = col("slot")
    max_slot_span = sessions.highest or 0
    start_slots = (
        touched.select("slot")
        .distinct()
        .select(explode(sequence(slot - max_slot_span - 1, slot + 1)))
    )
    candidates = sessions.read(
        touched.select("customer_id"), near=start_slots.toDF("first_slot")
    )
    return stage(
        lookup_join(
            _explode_slots(candidates, 1),
            touched.distinct(),
            _CUSTOMER_SLOT_KEYS,
            "semi",
        )
        .drop("slot")
        .distinct()
    )


def _merge_sessions(partial_aggregates: DataFrame, max_pause_seconds: int) -> DataFrame:
    """Merge partial aggregates into sessions. The window has one row per slot, regardless of a customer's line count."""
    slots = partial_aggregates.groupBy("customer_id", "slot").agg(
        F.min("first_time").alias("start"), F.max("last_time").alias("end")
    )
    customer_window = Window.partitionBy("customer_id").orderBy("slot")
    is_same_session = (
        seconds_between(lag("end").over(customer_window), col("start"))
        <= max_pause_seconds
    )
    session_starts = slots.withColumn(
        "new_start", when(is_same_session, None).otherwise(col("start"))
    ).select(
        "customer_id",
        "slot",
        F.max("new_start").over(customer_window).alias("session_start"),
    )
    return (
        lookup_join(partial_aggregates, session_starts, ["customer_id", "slot"])
        .groupBy("customer_id", "session_start")
        .agg(
            F.max("last_time").alias("session_end"),
            F.sum("line_count").alias("line_count"),
            count_distinct("invoice_id").alias("invoice_count"),
            F.sum("revenue").cast("double").alias("revenue"),
            F.min("slot").alias("first_slot"),
            F.max("slot").alias("last_slot"),
        )
    )
