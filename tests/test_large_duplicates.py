"""Test deduplication of inputs whose scan partitions are too large to fit in task memory."""

from unittest import mock

from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    length,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from tests.samples import make_df, line
from tests.support import assert_same_rows, final_plan
from tests.usage import measured
from tillhouse.analytics.audits import revenue_reconciliation
from tillhouse.scratch import stage
from tillhouse.sources import files
from tillhouse.warehouse import cleaning


def _make_staged_lines(spark):
    prices = [0.0, -0.0, float("nan"), float("nan"), None, None, 2.0, 2.0, 3.0]
    edge_cases_df = make_df(
        spark,
        [line(-i, unit_price=price) for i, price in enumerate(prices, start=1)],
        "invoice_lines",
    )
    repeated_df = make_df(spark, [line(0)], "invoice_lines").withColumn(
        "src_order", expr("explode(sequence(0L, 60000L))")
    )
    invoice_id = when(
        col("src_order") < 500, col("src_order").cast("string")
    ).otherwise("hot")
    return stage(edge_cases_df.union(repeated_df.withColumn("invoice_id", invoice_id)))


def _patch_size_threshold():
    return mock.patch.object(cleaning, "_BYTES_PER_PART", 10_000, create=True)


def test_large_input_aggregates_only_hot_keys_before_shuffle(spark):
    raw_df = _make_staged_lines(spark)
    with _patch_size_threshold():
        deduplicated_df = cleaning.drop_exact_duplicates(raw_df)
    _, regular_plan, hot_key_plan = final_plan(deduplicated_df).split("Exchange")
    assert (
        "Aggregate" not in regular_plan.partition("FileScan")[0]
        and "partial_min" in hot_key_plan
    )
    assert_same_rows(deduplicated_df, cleaning.drop_exact_duplicates(raw_df))


def test_partitioned_reconciliation_of_large_input_preserves_totals(spark):
    raw_df = _make_staged_lines(spark)
    with _patch_size_threshold():
        assert (
            "shufflepartitionid" in final_plan(cleaning.apply_row_rules(raw_df)).lower()
        )
        partitioned_totals = revenue_reconciliation(
            cleaning.get_validation_results(raw_df)
        )
    assert_same_rows(
        partitioned_totals,
        revenue_reconciliation(cleaning.get_validation_results(raw_df)),
    )


def test_partition_count_scales_with_input_without_src_order(spark):
    max_partition_sizes = []
    for row_count in (20_000, 80_000):
        lines_df = stage(
            spark.range(row_count).select(
                xxhash64(col("id") % (row_count - 10)).alias("invoice_id")
            )
        )
        with _patch_size_threshold():
            deduplicated_df = cleaning.drop_exact_duplicates(lines_df)
        partition_sizes = [
            size
            for _, size in deduplicated_df.groupBy(spark_partition_id())
            .count()
            .collect()
        ]
        assert (deduplicated_df.columns, sum(partition_sizes)) == (
            ["invoice_id"],
            row_count - 10,
        )
        max_partition_sizes.append(max(partition_sizes))
    assert max_partition_sizes[1] < 1.5 * max_partition_sizes[0]


def test_highly_compressible_input_is_reconciled_within_partition_memory_budget(spark):
    repeated_df = make_df(spark, [line(0)], "invoice_lines").withColumn(
        "src_order", expr("explode(sequence(1L, 40000L))")
    )
    invoice_id = (col("src_order") % 39_990).cast("string")
    raw_df = stage(
        repeated_df.withColumns(
            {"invoice_id": invoice_id, "description": lit("MUG " * 250)}
        )
    )
    expected = revenue_reconciliation(cleaning.get_validation_results(raw_df))
    memory_budget = 3_000_000
    size_limits = {
        "_BYTES_PER_PART": files.estimate_input_bytes(raw_df) // 2,
        "_MEMORY_PER_PART": memory_budget,
    }
    with mock.patch.multiple(cleaning, create=True, **size_limits):
        validated_df = cleaning.apply_row_rules(raw_df)
        assert_same_rows(
            revenue_reconciliation(cleaning.get_validation_results(raw_df)), expected
        )
    partition_bytes = [
        size
        for _, size in validated_df.groupBy(spark_partition_id())
        .agg(F.sum(length("description")))
        .collect()
    ]
    assert (
        sum(partition_bytes) == 39_990 * 1000
        and max(partition_bytes) < 1.5 * memory_budget
    )


def test_scan_does_not_buffer_rows_when_input_needs_hundreds_of_partitions(spark):
    lines_df = stage(
        spark.range(0, 20_000, 1, 2).select(
            xxhash64(col("id") % 19_990).alias("invoice_id")
        )
    )
    with mock.patch.object(
        cleaning, "_BYTES_PER_PART", files.estimate_input_bytes(lines_df) // 250
    ), measured(spark) as usage:
        deduplicated_rows = cleaning.drop_exact_duplicates(lines_df).collect()
    assert usage.shuffled_rows >= 20_000 and usage.shuffle_memory == 0
    assert_same_rows(deduplicated_rows, lines_df.distinct())
