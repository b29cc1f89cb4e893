"""Test the warehouse load on a small sales file against hand-computed results."""

import datetime as dt
import re
import uuid
from unittest import mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error

from tests.samples import HEADER, SALES_FILE, date_row, make_df, line
from tests.support import assert_same_rows, query, rows
from tillhouse import Rules
from tillhouse.errors import DataQualityError
from tillhouse.plans.inputs_sql import FIELDS, VALID_LINES_CTE
from tillhouse.schemas import (
    CUSTOMERS,
    DATES,
    FACT,
    PRODUCTS,
    REGIONS,
    WAREHOUSE_SCHEMAS,
)
from tillhouse.sources import catalog, csv_export, sales_csv
from tillhouse.warehouse import cleaning, outliers, quality, resumable, star
from tillhouse.warehouse.load import InputOptions, load_warehouse, run_etl
from tillhouse.warehouse.releases import read_published

EXPECTED = {
    PRODUCTS: [(1, "20B", "KID'S 7\" MUG, RED"), (2, "10A", "UNKNOWN")],
    CUSTOMERS: [(1, "12.0", "Eire"), (2, "11.0", "Guinea-Bissau")],
    DATES: [
        date_row(key, dt.date(2010, *month_day))
        for key, month_day in enumerate([(1, 3), (1, 4), (4, 1)], start=1)
    ],
    REGIONS: [(1, "Eire"), (2, "Guinea-Bissau"), (3, "France")],
    FACT: [
        ("1001", 1, 1, 2, 1, 2, 2.5, 5.0, 3.0, 2.0, 0.4, 11.0),
        ("1001", 2, 1, 2, 1, 4, 1.5, 6.0, 3.6, 2.4, 0.4, 11.0),
        ("1006", 1, 2, 1, 2, 3, 2.0, 6.0, 3.6, 2.4, 0.4, 6.0),
        ("1007", 2, 1, 3, 3, 5, 2.0, 10.0, 6.0, 4.0, 0.4, 10.0),
    ],
}


@pytest.fixture
def sales_file(tmp_path):
    (tmp_path / "sales.csv").write_text(SALES_FILE, encoding="latin-1")
    return str(tmp_path / "sales.csv")


@pytest.fixture
def database():
    return f"test_{uuid.uuid4().hex}"


def _assert_expected_warehouse(tables):
    assert tables.keys() == EXPECTED.keys()
    for name, df in tables.items():
        assert df.dtypes == list(WAREHOUSE_SCHEMAS[name].items())
        assert_same_rows(df, EXPECTED[name])


def test_load_overwrites_tables_and_exports_and_returns_reports(
    spark, sales_file, database, tmp_path
):
    stale_tables = dict.fromkeys(WAREHOUSE_SCHEMAS, spark.range(3))
    catalog.write_warehouse(spark, stale_tables, database)
    csv_export.write_csv(spark, stale_tables, f"{tmp_path}/csv")

    reports = run_etl(spark, sales_file, database, f"{tmp_path}/csv").reports

    tables = catalog.read_warehouse(spark, database)
    _assert_expected_warehouse(tables)
    _assert_expected_warehouse(
        {
            name: csv_export.read_csv(spark, f"{tmp_path}/csv", name, df.schema)
            for name, df in tables.items()
        }
    )
    assert [row[-1] for row in sorted(rows(reports["cleaning_audit"]))] == [
        12,
        11,
        9,
        7,
        6,
        5,
        5,
        4,
    ]
    assert dict(rows(reports["row_counts"])) == {
        name: len(expected) for name, expected in EXPECTED.items()
    }
    formatted_metrics = ("4", "$27.00", "$10.80", "40.0%", "$9.50")
    assert_same_rows(
        reports["quality_report"], [(4, 27.0, 10.8, 0.4, 9.5, 0, *formatted_metrics)]
    )


def test_failed_load_leaves_warehouse_and_export_intact(
    spark, sales_file, database, tmp_path
):
    csv_dir = f"{tmp_path}/csv"
    input_file = tmp_path / "next.csv"
    run_etl(spark, sales_file, database, csv_dir)

    input_file.write_text(SALES_FILE.replace("Invoice,", "InvoiceNo,"))
    with pytest.raises(DataQualityError, match="none could be read"):
        run_etl(spark, str(input_file), database, csv_dir)
    with pytest.raises(DataQualityError, match="no delivered file is usable"):
        run_etl(
            spark, str(input_file), database, csv_dir, delivery=InputOptions(gated=True)
        )
    input_file.write_text(SALES_FILE.replace("2010-", "2010/"))
    with pytest.raises(DataQualityError, match="5 for bad_date"):
        run_etl(spark, str(input_file), database, csv_dir)

    input_file.write_text(SALES_FILE.replace("EIRE", "Eskar"))
    failing_df = spark.range(1).select(
        raise_error("crash").cast("long").alias("quantity")
    )
    with mock.patch.object(star, "fact_table", return_value=failing_df), pytest.raises(
        PySparkException, match="crash"
    ):
        run_etl(spark, str(input_file), database, csv_dir)

    tables = catalog.read_warehouse(spark, database)
    _assert_expected_warehouse(tables)
    _assert_expected_warehouse(
        {
            name: csv_export.read_csv(spark, csv_dir, name, df.schema)
            for name, df in tables.items()
        }
    )


@pytest.mark.parametrize(
    "fatal",
    [f"DROP .*`{FACT}`", f"DROP .*`{PRODUCTS}`", f"TO .*`{REGIONS}`", f"TO .*`{FACT}`"],
)
def test_interrupted_table_swap_completes_before_next_load_writes(
    spark, database, fatal
):
    table_names = [FACT, PRODUCTS, REGIONS]
    original_sql = spark.sql

    def fail_on_matching_sql(statement, *args):
        if re.search(fatal, statement):
            raise OSError("crash")
        return original_sql(statement, *args)

    catalog.write_warehouse(spark, dict.fromkeys(table_names, spark.range(1)), database)
    with mock.patch.object(spark, "sql", fail_on_matching_sql), pytest.raises(
        OSError, match="crash"
    ):
        catalog.write_warehouse(
            spark, dict.fromkeys(table_names, spark.range(2)), database
        )

    catalog.TableSwap(spark, database).write(FACT, spark.range(3))
    assert catalog.resume_swap(spark, database) == []
    row_counts = {
        name: df.count() for name, df in catalog.read_warehouse(spark, database).items()
    }
    assert row_counts == dict.fromkeys(table_names, 2)


def test_gated_load_ingests_usable_files_and_quarantines_malformed_lines(
    spark, sales_file, database, tmp_path
):
    # If loaded, these lines would raise the quantity fence above the outlier in the usable file.
    bad_date_lines = "".join(
        f"{i},10A,lamp,600,soon,60.0,12.0,EIRE\n" for i in range(9)
    )
    (tmp_path / "undated.csv").write_text(f"{HEADER}\n{bad_date_lines}cut off\n")
    with pytest.raises(
        DataQualityError, match="undated.csv has the verdict nothing_kept"
    ):
        run_etl(
            spark,
            str(tmp_path),
            database,
            delivery=InputOptions(gated=True),
            strict=True,
        )
    assert not catalog.read_warehouse(spark, database)
    result = run_etl(spark, str(tmp_path), database, delivery=InputOptions(gated=True))
    _assert_expected_warehouse(result.tables)
    assert rows(spark.table(f"{database}._failed_lines")) == [
        ("undated.csv", 11, "field_count", "cut off")
    ]


def test_load_accepts_files_with_different_columns_and_date_formats(
    spark, database, tmp_path
):
    format_sale = "{},P1,mug,1,{},2.0,1.0,Eskar".format
    iso_date = "2023-03-01 10:00:00"
    us_date = "3/2/2023 9:30"
    files = {
        "a.csv": [HEADER, format_sale("twice", iso_date), format_sale("tie", us_date)],
        "b.csv": [
            f"Till,{HEADER}",
            *(f"{till},{format_sale('tills', us_date)}" for till in "121"),
            f"1,{format_sale('odd', iso_date)}",
        ],
        "c.csv": [
            f"{HEADER}, TILL,Note",
            f"{format_sale('tills', us_date)},2,NA",
            f"{format_sale('tie', us_date)},,",
        ],
        "d.csv": [
            f"{HEADER},Note",
            f"{format_sale('twice', iso_date)},",
            f"{format_sale('twice', iso_date)},again",
            format_sale("short", iso_date),
        ],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines))
    input_options = InputOptions(
        extra_columns=True, timestamp_formats=["yyyy-MM-dd HH:mm:ss", "M/d/yyyy H:mm"]
    )
    result = run_etl(
        spark, str(tmp_path), database, rules=Rules(margin=0.35), delivery=input_options
    )
    expected = [
        ("twice", dt.date(2023, 3, 1), 1.3),
        ("tills", dt.date(2023, 3, 2), 1.3),
    ] * 2
    assert_same_rows(
        star.star_join(result.tables).select("invoice_id", "date", "cogs"), expected
    )
    assert_same_rows(
        result.reports["bad_dates"].select("invoice_id"), [("tie",), ("odd",)]
    )


@pytest.mark.job("clean_lines")
def test_cleaning_quarantines_lines_that_fail_only_date_validation(outcome, data_dir):
    sql = f"WITH {VALID_LINES_CTE} SELECT src_order, {FIELDS} FROM judged WHERE reason = 'bad_date'"
    assert_same_rows(outcome.written("bad_dates"), query(data_dir, sql))


def test_chained_stages_build_expected_warehouse(spark, sales_file, many_partitions):
    export_headers_df = sales_csv.read_sales_csv(spark, sales_file).toDF(
        "src_order", *HEADER.split(",")
    )
    lines_df = (
        export_headers_df.repartition(5)
        .transform(cleaning.clean)
        .transform(cleaning.normalize)
    )
    _assert_expected_warehouse(star.build_star_schema(lines_df))


def test_price_quartiles_are_computed_after_dropping_quantity_outliers(spark):
    values = [(2, 2.5), (4, 1.5), (1, 3.0), (3, 2.0), (5, 2.0), (3, 9.0), (500, 50.0)]
    assert_same_rows(
        outliers.drop_iqr_outliers(
            make_df(spark, values, "quantity bigint, unit_price double")
        ),
        values[:5],
    )


def test_value_equal_to_iqr_fence_is_retained(spark):
    df = make_df(spark, [(1,), (1,), (1,), (1,), (2,)], "quantity bigint")
    assert rows(outliers.drop_iqr_outliers(df, ["quantity"])) == [(1,)] * 4


def test_extra_columns_are_part_of_deduplication_key(spark):
    raw_df = make_df(spark, [line(1), line(2), line(3)], "invoice_lines").withColumn(
        "Till No.", col("src_order") % 2
    )
    assert sorted(rows(cleaning.clean(raw_df).select("src_order", "`till_no.`"))) == [
        (1, 1),
        (2, 0),
    ]


def test_business_rules_are_configurable(spark):
    rules = Rules(
        return_prefix="R", internal_codes=("FEE",), unknown_description="?", margin=0.25
    )
    valid_line = line(1, invoice_id="C1", stock_code="POST", description=None)
    raw_lines = [valid_line, line(2, invoice_id="R1"), line(3, stock_code="fee")]
    tables = star.build_star_schema(
        cleaning.prepare_sales_lines(make_df(spark, raw_lines, "invoice_lines"), rules),
        rules,
    )
    assert rows(tables[PRODUCTS]) == [(1, "POST", "?")]
    assert rows(tables[FACT].select("cogs", "gross_profit", "gross_margin_pct")) == [
        (2.25, 0.75, 0.25)
    ]


@pytest.mark.parametrize(
    "setting", [{"margin": 1.5}, {"margin": float("nan")}, {"iqr_multiplier": -1}]
)
def test_invalid_rules_are_rejected(setting):
    with pytest.raises(ValueError, match=next(iter(setting))):
        Rules(**setting)


def test_bad_date_is_quarantined_unchanged_or_fails_strict_load(spark, database):
    bad_date_line = line(2, invoice_date="pending", country=" eskar")
    raw_df = make_df(spark, [line(1), bad_date_line], "invoice_lines")
    with pytest.raises(DataQualityError, match="pending"):
        load_warehouse(raw_df, database, strict=True)
    assert not spark.catalog.databaseExists(database)
    assert rows(load_warehouse(raw_df, database).reports["bad_dates"]) == [
        bad_date_line
    ]


def test_strict_mode_ignores_bad_dates_on_dropped_lines(spark):
    valid_lines = [line(i, invoice_id=str(i)) for i in range(8)]
    dropped_lines = [
        line(8, invoice_id="C1", invoice_date=None),
        line(9, quantity=900, invoice_date="pending"),
    ]
    assert cleaning.clean(
        make_df(spark, valid_lines + dropped_lines, "invoice_lines"), strict=True
    ).count() == len(valid_lines)


def test_staged_load_resumes_and_publishes_atomically(spark, sales_file, tmp_path):
    warehouse_dir = str(tmp_path / "warehouse")
    resumable.run_staged_load(
        make_df(spark, [line(1)], "invoice_lines"), warehouse_dir, "old"
    )
    raw_df = sales_csv.read_sales_csv(spark, sales_file)
    assert resumable.run_staged_load(
        raw_df, warehouse_dir, "new", stop_after="clean"
    ) == ["clean"]
    # Completed stages are skipped on resume, so the input is ignored from here on.
    assert resumable.run_staged_load(
        raw_df.limit(0), warehouse_dir, "new", stop_after=CUSTOMERS
    ) == [PRODUCTS, CUSTOMERS]
    assert [df.count() for df in read_published(spark, warehouse_dir).values()] == [
        1
    ] * 5
    assert resumable.run_staged_load(raw_df.limit(0), warehouse_dir, "new") == [
        DATES,
        REGIONS,
        FACT,
        "publish",
    ]
    assert resumable.run_staged_load(raw_df.limit(0), warehouse_dir, "new") == []
    _assert_expected_warehouse(read_published(spark, warehouse_dir))


def test_corrupt_stage_output_is_not_published(spark, tmp_path):
    raw_df = make_df(spark, [line(1), line(2, country="Veldoria")], "invoice_lines")
    resumable.run_staged_load(raw_df, str(tmp_path), "run", stop_after=FACT)
    (regions_dir,) = tmp_path.glob(f"runs/run/data/{REGIONS}-*")
    make_df(spark, [(1, "Eskar")], REGIONS).write.mode("overwrite").parquet(
        str(regions_dir)
    )
    with pytest.raises(DataQualityError, match="without a dimension row"):
        resumable.run_staged_load(raw_df, str(tmp_path), "run")
    with pytest.raises(FileNotFoundError):
        read_published(spark, str(tmp_path))


@pytest.mark.parametrize(
    ("second", "complaint"),
    [((1, "B"), "1 keys"), ((2, "A"), "1 members"), ((3, "B"), "1 to 3")],
)
def test_invalid_dimension_keys_are_detected(spark, second, complaint):
    with pytest.raises(DataQualityError, match=complaint):
        quality.require_unique_keys(
            {REGIONS: make_df(spark, [(1, "A"), second], REGIONS)}, without_gaps=True
        )
