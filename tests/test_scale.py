"""Test cluster scalability: predicate pushdown, shuffle counts, skew handling and shared scratch storage."""

from collections import Counter
from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, rand, spark_partition_id, when

from tests.support import final_plan, rows, settings
from tillhouse import scratch
from tillhouse.operators.ordered import Ordered, running_sum
from tillhouse.plans import inputs, load
from tillhouse.sources import sql_dump
from tillhouse.sources.tables import read_tables
from tillhouse.warehouse import cleaning


def _make_skewed_invoices(spark):
    invoice_id = when(col("id") % 2 == 0, "hot").otherwise(col("id").cast("string"))
    return spark.range(0, 40_000, 1, 16).withColumns(
        {"invoice_id": invoice_id, "revenue": rand(1)}
    )


def test_row_wise_jobs_use_no_shuffles_or_python_udfs(spark, awkward_dir):
    for df in (
        load.normalize_lines(spark, awkward_dir),
        sql_dump.build_insert_statements(read_tables(spark, awkward_dir)),
    ):
        plan = final_plan(df)
        assert "Exchange" not in plan and "Python" not in plan


def test_cleaning_pushes_down_filters_and_partially_aggregates_before_single_shuffle(
    spark, awkward_dir
):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = final_plan(
            cleaning.drop_exact_duplicates(
                cleaning.filter_valid_sales(inputs.raw_lines(spark, awkward_dir))
            )
        )
    _, map_side_plan = plan.split("Exchange")
    assert "partial_min" in map_side_plan
    assert (
        "IsNotNull(customer_id)" in map_side_plan
        and "GreaterThan(quantity,0)" in map_side_plan
    )


def test_sliced_window_splits_hot_key_across_tasks(spark, many_partitions):
    summed = Ordered.of(
        _make_skewed_invoices(spark), ["invoice_id"], ["id"]
    ).with_columns(total=running_sum("revenue"))
    rows_per_task = Counter(
        task for task, _ in rows(summed.rows.select(spark_partition_id(), "total"))
    )
    assert max(rows_per_task.values()) < rows_per_task.total() / 5


def test_checkpointer_uses_shared_dir_and_removes_old_checkpoints(spark, tmp_path):
    checkpointer = scratch.Relay()
    with mock.patch.object(
        type(spark.conf), "get", return_value=str(tmp_path)
    ) as mock_conf_get:
        checkpoints = [checkpointer.stage(spark.range(1)) for _ in range(2)]
    old_path, new_path = (Path(urlparse(df.inputFiles()[0]).path) for df in checkpoints)
    mock_conf_get.assert_any_call("spark.checkpoint.dir", None)
    assert (
        new_path.is_relative_to(tmp_path)
        and new_path.exists()
        and not old_path.exists()
    )


@pytest.mark.parametrize(
    ("job", "most_jobs", "kept"),
    [(load.build_star_schema, 43, 1), (load.etl_csv_to_warehouse, 80, 0)],
)
def test_load_stays_within_spark_job_limit_and_cleans_up_staging(
    spark, awkward_dir, tmp_path, job, most_jobs, kept
):
    scratch_dir = Path(urlparse(scratch.new_scratch_dir(spark, "any")).path).parent
    existing_paths = set(scratch_dir.iterdir())
    job_group = job.__name__
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        job(spark, awkward_dir, str(tmp_path)).collect()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert (
        0
        < len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group))
        <= most_jobs
    )
    assert len(set(scratch_dir.iterdir()) - existing_paths) == kept


def test_cluster_without_checkpoint_dir_raises():
    mock_spark = mock.Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_scratch_dir(mock_spark, "stage")
