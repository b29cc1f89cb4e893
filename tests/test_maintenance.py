"""Test warehouse maintenance for key stability, crash recovery, idempotency and rollback."""

import datetime as dt
from math import inf
from unittest import mock

import pyarrow.parquet as pq
import pytest

from tests.samples import date_row, fact_row, feed_row, make_df, write_tables
from tests.support import assert_same_rows, query, rows
from tillhouse.plans import maintenance_sql
from tillhouse.plans.inputs_sql import money_sum
from tillhouse.schemas import (
    CUSTOMERS,
    DATES,
    DIMENSION_SCHEMAS,
    FACT,
    PRODUCTS,
    REGIONS,
)
from tillhouse.sources.journal import Journal
from tillhouse.sources.tables import read_tables, write_table
from tillhouse.warehouse import costs, erasure, history, merge, quality, upkeep
from tillhouse.warehouse.releases import clone_warehouse, read_published, roll_back

STORED = {
    PRODUCTS: [(7, "P1", "UNKNOWN")],
    CUSTOMERS: [(3, "1.0", "Eskar")],
    DATES: [date_row(5, dt.date(2023, 3, 1))],
    REGIONS: [(2, "Eskar")],
    FACT: [
        fact_row(invoice_id, 7, 3, 5, 2) for invoice_id in ("1", "1", "2", "2", None)
    ],
}

FEED = [
    feed_row(10, invoice_id="1", quantity=4, unit_price=2.0),
    feed_row(
        11,
        invoice_id="3",
        stock_code="p2 ",
        customer_id="9",
        country=None,
        invoice_date="2023-02-01 09:00:00",
    ),
    feed_row(12, invoice_id=None),
    feed_row(13, invoice_id="2", invoice_date="pending"),
]

MERGED = {
    PRODUCTS: [*STORED[PRODUCTS], (8, "P2", "TEA CUP")],
    CUSTOMERS: [*STORED[CUSTOMERS], (4, "9", None)],
    DATES: [*STORED[DATES], date_row(6, dt.date(2023, 2, 1))],
    REGIONS: [*STORED[REGIONS], (3, None)],
    FACT: [
        *STORED[FACT][2:],
        fact_row("1", 7, 3, 5, 2, quantity=4),
        fact_row("3", 8, 4, 6, 3, quantity=2, price=1.5),
    ],
}


def _assert_tables_equal(tables, expected):
    for name, df in tables.items():
        assert_same_rows(df, expected[name])


def test_merge_is_atomic_idempotent_and_supports_rollback(spark, tmp_path):
    source_dir = write_tables(tmp_path / "source", **STORED)
    warehouse_dir = str(tmp_path / "live warehouse")
    clone_warehouse(spark, source_dir, warehouse_dir)
    feed_df = make_df(spark, FEED, "invoice_feed")
    with mock.patch.object(
        Journal, "commit", side_effect=OSError("stopped")
    ), pytest.raises(OSError):
        merge.merge_feed(feed_df, warehouse_dir)
    _assert_tables_equal(read_published(spark, warehouse_dir), STORED)

    for _ in range(2):
        quarantined_df = merge.merge_feed(feed_df, warehouse_dir)
        _assert_tables_equal(read_published(spark, warehouse_dir), MERGED)
        assert_same_rows(
            quarantined_df.select("src_order", "reason"),
            [(12, "no_invoice"), (13, "bad_date")],
        )
    _assert_tables_equal(read_tables(spark, source_dir), STORED)

    roll_back(spark, warehouse_dir, release=1)
    _assert_tables_equal(read_published(spark, warehouse_dir), STORED)
    _assert_tables_equal(read_published(spark, warehouse_dir, release=2), MERGED)


def test_merge_does_not_rewrite_files_without_resent_invoices(spark, tmp_path):
    warehouse_dir = str(tmp_path / "warehouse")
    clone_warehouse(spark, write_tables(tmp_path / "source", **STORED), warehouse_dir)
    original_files = set(read_published(spark, warehouse_dir)[FACT].inputFiles())
    merge.merge_feed(make_df(spark, FEED[1:], "invoice_feed"), warehouse_dir)
    assert original_files < set(read_published(spark, warehouse_dir)[FACT].inputFiles())


def test_merge_records_only_rewritten_files_in_journal(spark, tmp_path):
    source_dir = tmp_path / "source"
    warehouse_dir = str(tmp_path / "warehouse")
    for name in DIMENSION_SCHEMAS:
        write_table(make_df(spark, STORED[name], name), str(source_dir), name)
    fact_df = make_df(spark, [fact_row(str(i), 7, 3, 5, 2) for i in range(20)], FACT)
    fact_df.write.option("maxRecordsPerFile", 1).parquet(f"{source_dir}/{FACT}.parquet")
    clone_warehouse(spark, str(source_dir), warehouse_dir)
    merge.merge_feed(make_df(spark, FEED[:1], "invoice_feed"), warehouse_dir)
    assert str(Journal(spark, warehouse_dir).state["tables"]).count("part-") == 1
    assert_same_rows(
        read_tables(spark, warehouse_dir)[FACT].groupBy("quantity").count(),
        [(1, 19), (4, 1)],
    )


@pytest.mark.job("product_dimension_upsert")
def test_upserted_products_are_written(outcome):
    assert_same_rows(outcome.written(PRODUCTS), [row[:-1] for row in outcome.rows])


def test_product_upsert_is_idempotent(spark):
    feed_df = make_df(spark, FEED, "invoice_feed")
    first_df = merge.upsert_products(
        feed_df, make_df(spark, STORED[PRODUCTS], PRODUCTS)
    )
    assert_same_rows(
        first_df, [(7, "P1", "TEA CUP", "updated"), (8, "P2", "TEA CUP", "inserted")]
    )
    second_df = merge.upsert_products(feed_df, first_df.drop("action"))
    assert_same_rows(
        second_df,
        [(7, "P1", "TEA CUP", "unchanged"), (8, "P2", "TEA CUP", "unchanged")],
    )


def test_repair_leaves_only_unrecoverable_integrity_violations(
    spark, awkward_dir, tmp_path
):
    clone_warehouse(spark, awkward_dir, str(tmp_path))
    for _ in range(2):
        upkeep.repair_warehouse(spark, str(tmp_path))
    tables = read_published(spark, str(tmp_path))
    assert {
        row[0]
        for row in rows(quality.integrity_findings(tables))
        if "unused" not in row[0]
    } == {
        "missing_invoice",
        "orphan_date",
    }
    quality.require_unique_keys({name: tables[name] for name in DIMENSION_SCHEMAS})


def test_compacted_files_are_range_partitioned_by_date_key(
    spark, awkward_dir, tmp_path, many_partitions
):
    clone_warehouse(spark, awkward_dir, str(tmp_path))
    upkeep.compact_warehouse(spark, str(tmp_path))
    scan_sql = f"read_parquet('{tmp_path}/data/{FACT}-*/*.parquet', filename = true)"
    ranges = query(
        awkward_dir,
        f"SELECT min(fecha_key), max(fecha_key) FROM {scan_sql} GROUP BY filename ORDER BY ALL",
    )
    assert len(ranges) > 1 and all(
        earlier[1] <= later[0] for earlier, later in zip(ranges, ranges[1:])
    )


@pytest.mark.job("actual_cost_margins")
def test_actual_costs_are_reported_monthly_and_invalid_costs_quarantined(
    outcome, data_dir
):
    sql = f"""
        WITH restated AS ({maintenance_sql.ACTUAL_COST_MARGINS})
        SELECT year, month, {money_sum("assumed")}, {money_sum("gross_profit")},
               {money_sum("if(cost_id IS NULL, 0, revenue)")} / {money_sum("revenue")}
        FROM (FROM restated UNION ALL BY NAME SELECT fecha_key, gross_profit AS assumed FROM fact_ventas)
        LEFT JOIN dim_fecha USING (fecha_key) GROUP BY ALL"""
    report = outcome.written(
        "cost_report", "year, month, assumed_profit, restated_profit, costed_share"
    )
    assert_same_rows(report, query(data_dir, sql))
    cost_rows = query(data_dir, "FROM product_costs")
    invalid_ids = {
        key
        for key, code, day, cost in cost_rows
        if not (day and (code or "").strip() and 0 < (cost or 0) < inf)
    }
    assert {
        key
        for key, reason in outcome.written("cost_quarantine", "cost_id, reason")
        if reason
    } == invalid_ids


def test_applying_actual_costs_is_idempotent(spark, awkward_dir):
    tables = read_tables(spark, awkward_dir, [FACT, PRODUCTS, DATES, "product_costs"])
    restated_df = costs.with_actual_costs(tables, tables["product_costs"])
    assert_same_rows(
        costs.with_actual_costs(tables | {FACT: restated_df}, tables["product_costs"]),
        restated_df,
    )


def test_erasure_is_retryable_idempotent_and_purges_customer_ids(spark, tmp_path):
    # These customer records are synthetic.
    customers = [
        (3, "forget-me", "Eskar"),
        (4, "stays", "Eskar"),
        (8, "ERASED", None),
        (6, "ERASED", "Nowhere"),
    ]
    facts = [fact_row("1", 7, customer_key, 5, 2) for customer_key in (3, 3, 4, 99)]
    source_dir = write_tables(
        tmp_path / "source", **STORED | {CUSTOMERS: customers, FACT: facts}
    )
    tables = read_tables(spark, source_dir)
    output_dir = tmp_path / "erased"

    def erase(*customer_ids):
        requests = [
            (i, customer_id, dt.datetime(2024, 1, 1))
            for i, customer_id in enumerate(customer_ids)
        ]
        return erasure.erase_customers(
            tables, make_df(spark, requests, "erasure_requests"), str(output_dir)
        )

    with mock.patch.object(
        Journal, "commit", side_effect=OSError("stopped")
    ), pytest.raises(OSError):
        erase(" forget-me", "ERASED")
    for _ in range(2):
        assert_same_rows(erase(" forget-me", "ERASED"), [(0, 1, 2), (1, 0, 0)])
    remapped_facts = [
        fact_row("1", 7, customer_key, 5, 2) for customer_key in (6, 6, 4, 99)
    ]
    _assert_tables_equal(
        read_published(spark, str(output_dir)),
        STORED | {CUSTOMERS: customers[1:], FACT: remapped_facts},
    )
    exported = b"".join(
        file.read_bytes()
        for file in output_dir.rglob("*")
        if file.suffix in (".csv", ".txt")
    )
    stored_ids = [
        customer_id
        for file in output_dir.glob(f"data/{CUSTOMERS}*")
        for customer_id in pq.read_table(file)[1].to_pylist()
    ]
    assert (
        exported.count(b"stays") == 2
        and b"forget-me" not in exported
        and set(stored_ids) == {"stays", "ERASED"}
    )
    with pytest.raises(FileExistsError, match="new folder"):
        erase("stays")


def test_monthly_load_rewrites_only_affected_months_and_is_idempotent(spark, tmp_path):
    feed = [
        feed_row(1, "2023-02-10 08:00:00", invoice_date="2023-01-31 10:00:00"),
        feed_row(2, "2023-02-10 08:00:00", invoice_date="2023-02-09 10:00:00"),
        feed_row(3, "2023-03-02 08:00:00", invoice_date="2023-02-09 11:00:00"),
    ]
    month_states = []
    for feed_rows in (feed[:2], feed, feed):
        revenue_df = history.restate_daily_revenue(
            make_df(spark, feed_rows, "invoice_feed"), str(tmp_path)
        )
        month_states.append(Journal(spark, str(tmp_path)).state["months"])
    assert [
        month
        for month in month_states[1]
        if month_states[1][month] != month_states[0][month]
    ] == ["2023-02-01"]
    assert month_states[2] == month_states[1]
    assert_same_rows(
        revenue_df.select("version", "line_count", "revenue"),
        [(1, 1, 3.0), (1, 1, 3.0), (2, 2, 6.0)],
    )


def test_monthly_load_is_reprocessed_when_input_changes(spark, tmp_path):
    first_row = feed_row(1, "2023-03-02 08:00:00")
    second_row = feed_row(2, "2023-03-20 08:00:00", invoice_id="2")
    deleted_row = feed_row(3, "2023-03-03 08:00:00", invoice_date="2023-01-05 10:00:00")
    april_row = feed_row(4, "2023-04-01 08:00:00", invoice_id="4")
    for feed_rows in (
        [first_row, deleted_row, april_row],
        [first_row, second_row, april_row],
    ):
        revenue_df = history.restate_daily_revenue(
            make_df(spark, feed_rows, "invoice_feed"), str(tmp_path)
        )
    assert_same_rows(
        revenue_df.select("version", "line_count", "revenue"),
        [(1, 2, 6.0), (2, 3, 9.0)],
    )


def test_restate_margin_is_idempotent(spark):
    fact_df = make_df(spark, [fact_row("1", 1, price=10.0)], FACT)
    restated_df = history.restate_margin(history.restate_margin(fact_df, 0.35), 0.35)
    assert_same_rows(
        restated_df.select("revenue", "cogs", "gross_profit", "gross_margin_pct"),
        [(10.0, 6.5, 3.5, 0.35)],
    )
    with pytest.raises(ValueError, match="margin"):
        history.restate_margin(fact_df, 35)


def test_journal_rejects_conflicting_concurrent_commit(spark, tmp_path):
    first_writer = Journal(spark, str(tmp_path))
    second_writer = Journal(spark, str(tmp_path))
    first_writer.commit(writer="first")
    with pytest.raises(FileExistsError):
        second_writer.commit(writer="second")
    assert Journal(spark, str(tmp_path)).state == {"writer": "first"}
