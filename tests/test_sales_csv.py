"""Test reading, validating and loading sales CSV files. The malformed lines are synthetic test data."""

import gzip
from collections import Counter
from pathlib import Path
from urllib.parse import unquote, unquote_plus

import pytest
from pyspark.errors import PySparkException

from tests import brute_force
from tests.samples import HEADER, write_tables
from tests.support import assert_matches_sql, assert_same_rows, query, rows, settings
from tillhouse.errors import DataQualityError
from tillhouse.plans import load_sql
from tillhouse.plans.inputs_sql import VALID_LINES_CTE, money_sum
from tillhouse.sources import sales_csv
from tillhouse.sources.tables import read_table


def _parse_with_reference(data_dir):
    return brute_force.read_csv_archive(query(data_dir, "FROM invoice_csv"))


@pytest.mark.job("ingest_sales_csv")
def test_ingest_matches_reference_parser(outcome, data_dir):
    accepted, rejected, _ = _parse_with_reference(data_dir)
    assert_same_rows(outcome.rows, accepted)
    quarantine = outcome.written("csv_quarantine", "file_name, reason, line_text")
    assert_same_rows(
        quarantine, [(name, reason, text) for name, _, reason, text in rejected]
    )


@pytest.mark.job("quarantine_csv_lines")
def test_quarantines_rejected_lines_and_reports_per_file(outcome, data_dir):
    accepted, rejected, headers = _parse_with_reference(data_dir)
    assert_same_rows(outcome.rows, rejected)
    accepted_counts = Counter(row[1] for row in accepted)
    rejected_counts = Counter(row[0] for row in rejected)
    report = outcome.written("csv_file_report")
    assert_same_rows(
        report,
        [
            (name, is_ok, accepted_counts[name], rejected_counts[name])
            for name, is_ok in headers.items()
        ],
    )


def test_edge_case_files_cover_all_rejection_reasons(awkward_dir):
    reasons = {reason for _, _, reason, _ in _parse_with_reference(awkward_dir)[1]}
    assert reasons == {
        "bad_header",
        "empty_line",
        "open_quote",
        "field_count",
        "bad_quantity",
        "bad_price",
    }


@pytest.mark.job("etl_csv_to_warehouse")
def test_end_to_end_load_matches_star_schema_of_accepted_lines(
    outcome, data_dir, tmp_path
):
    lines = [
        (src_order, *fields)
        for src_order, _, *fields in _parse_with_reference(data_dir)[0]
    ]
    parsed_dir = write_tables(tmp_path / "parsed", invoice_lines=lines)
    assert_matches_sql(outcome, load_sql.FACTS_WITH_ATTRIBUTES, parsed_dir)


@pytest.mark.job("csv_delivery_gate")
def test_each_file_is_validated_as_a_standalone_load(outcome, data_dir, tmp_path):
    accepted, rejected, headers = _parse_with_reference(data_dir)
    sql = f"""WITH {VALID_LINES_CTE}
        SELECT (SELECT count(*) FROM judged WHERE reason = 'bad_date'),
               count(*), {money_sum("amount")}, min(date), max(date)
        FROM kept"""
    expected = []
    for name, is_ok in headers.items():
        lines = [
            (src_order, *fields)
            for src_order, file_name, *fields in accepted
            if file_name == name
        ]
        ((bad_dates, valid_count, *stats),) = query(
            write_tables(tmp_path, invoice_lines=lines), sql
        )
        status = (
            "usable"
            if valid_count
            else "nothing_kept" if lines else "no_lines" if is_ok else "bad_header"
        )
        line_count = len(lines) + sum(row[0] == name for row in rejected)
        expected.append(
            (
                name,
                status,
                valid_count > 0 == bad_dates,
                line_count,
                len(lines),
                bad_dates,
                valid_count,
                *stats,
            )
        )
    assert_same_rows(outcome.rows, expected)
    assert_same_rows(outcome.written("csv_verdicts"), expected)


def test_reports_files_with_bom_or_hidden_name(spark, tmp_path):
    content = f"{HEADER}\n1,P1,mug \ufeff,1,2023-03-01 10:00:00,1.5,1.0,Eskar\n"
    (tmp_path / "shop").mkdir()
    for name in ("a.csv", "shop/_b.csv", "_SUCCESS"):
        (tmp_path / name).write_text(content, encoding="utf-8")
    (tmp_path / "c.csv").write_text(content, encoding="utf-8-sig")
    (tmp_path / "d.csv.gz").write_bytes(gzip.compress(content.encode("utf-8-sig")))
    validated = sales_csv.validate_files(spark, str(tmp_path))
    assert rows(sales_csv.get_accepted_lines(validated).select("file_name")) == [
        ("a.csv",)
    ]
    reasons = dict(
        rows(sales_csv.failed_lines(validated).select("file_name", "reason"))
    )
    assert reasons == {
        "_b.csv": "hidden_name",
        "c.csv": "bad_header",
        "d.csv.gz": "bad_header",
    }


def test_restored_files_match_archived_bytes(
    spark, awkward_dir, tmp_path, many_partitions
):
    sales_csv.restore_files(
        read_table(spark, awkward_dir, "invoice_csv"), str(tmp_path)
    )
    restored = {
        unquote_plus(unquote(partition_dir.name.removeprefix("file_name="))): b"".join(
            map(Path.read_bytes, sorted(partition_dir.glob("part-*")))
        )
        for partition_dir in tmp_path.glob("file_name=*")
    }
    archived = query(
        awkward_dir,
        "SELECT file_name, list(line_bytes ORDER BY line_no) FROM invoice_csv GROUP BY ALL",
    )
    assert restored == {name: b"\n".join(lines) + b"\n" for name, lines in archived}
    assert len(list(tmp_path.glob("*/part-*"))) > len(restored)


@pytest.mark.parametrize("max_broadcast_files", [0, 2])
def test_line_order_is_preserved_across_blocks(
    spark, tmp_path, many_partitions, max_broadcast_files
):
    for name, line_ending in [("a b+c.csv", "\r\n"), ("Z.csv", "\n")]:
        records = (
            f"{n},P1,£ mug,1,2023-03-01 10:00:00,1.5,1.0,Eskar" if n % 7 else "cut off"
            for n in range(2, 200)
        )
        (tmp_path / name).write_bytes(
            line_ending.join([HEADER, *records]).encode("latin-1")
        )
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "3000",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        validated = sales_csv.validate_scanned_lines(
            sales_csv.scan_files(spark.read, str(tmp_path)), max_broadcast_files
        )
    lines = sales_csv.get_accepted_lines(validated).select(
        "src_order", "file_name", "line_no", "invoice_id", "description"
    )
    positions = [
        (name, n) for name in ("Z.csv", "a b+c.csv") for n in range(2, 200) if n % 7
    ]
    assert_same_rows(
        lines,
        [
            (order, name, n, str(n), "£ mug")
            for order, (name, n) in enumerate(positions, start=1)
        ],
    )


def test_headers_of_same_named_files_are_validated_separately(spark, tmp_path):
    for folder, header in [("north", HEADER), ("south", "StockCode,Counted")]:
        (tmp_path / folder).mkdir()
        (tmp_path / folder / "sales.csv").write_text(
            f"{header}\n{folder},P1,mug,1,2023-03-01 10:00:00,1.5,1.0,Eskar\n"
        )
    assert rows(
        sales_csv.read_sales_csv(spark, str(tmp_path)).select("invoice_id")
    ) == [("north",)]


def test_multi_line_reader_preserves_line_breaks_and_extra_columns(spark, tmp_path):
    for name in "ba":
        records = (
            f'{name}{n},P1,"two\nlines ""£""",NA,2023-03-01 10:00:00,1.5,1.0,Eskar,{n}\n'
            for n in (1, 2)
        )
        (tmp_path / f"{name}.csv").write_text(
            f"{HEADER},Till\n{''.join(records)}", encoding="latin-1"
        )
    lines = sales_csv.read_multi_line_csv(spark, str(tmp_path)).orderBy("src_order")
    assert rows(
        lines.select("invoice_id", "description", "quantity", "unit_price", "Till")
    ) == [
        (f"{name}{n}", 'two\nlines "£"', None, 1.5, str(n))
        for name in "ab"
        for n in (1, 2)
    ]


@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        ("Invoice,Counted\n1,2\n", "lacks the columns stockcode"),
        (f"{HEADER}\n1,P1,,3 pcs,,1.5,,\n", "quantity: 3 pcs"),
    ],
)
def test_multi_line_reader_raises_on_invalid_input(spark, tmp_path, content, complaint):
    (tmp_path / "sales.csv").write_text(content)
    with pytest.raises((DataQualityError, PySparkException), match=complaint):
        sales_csv.read_multi_line_csv(spark, str(tmp_path)).collect()
