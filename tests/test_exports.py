"""Test the CSV export, SQL dump and database load, reading the output back without Spark where possible."""

import codecs
import csv
import datetime as dt
import io
import re

import pytest

from tests.samples import make_df
from tests.support import assert_same_rows, query, rows, settings
from tillhouse.errors import DataQualityError
from tillhouse.schemas import REGIONS, WAREHOUSE_SCHEMAS
from tillhouse.sources import catalog, csv_export, sql_dump, sql_restore
from tillhouse.sources.tables import read_tables, read_validated_tables, write_table

_PARSERS = {
    "string": str,
    "int": int,
    "bigint": int,
    "double": float,
    "date": dt.date.fromisoformat,
}
_SQL_VALUE = r"'(?:[^'\\]|\\.)*'|[^ ,')]+"


def _parse_row(table_name, fields):
    return [
        None if field is None else _PARSERS[data_type](field)
        for data_type, field in zip(WAREHOUSE_SCHEMAS[table_name].values(), fields)
    ]


def _parse_sql_literal(value):
    if value.startswith("'"):
        return re.sub(r"\\(.)", r"\1", value[1:-1])
    return None if value == "NULL" else value


def _read_repartitioned(spark, data_dir):
    return {
        name: df.repartition(3) for name, df in read_tables(spark, data_dir).items()
    }


def test_csv_export_round_trips_with_standard_reader_after_overwrite(
    spark, awkward_dir, tmp_path
):
    for _ in range(2):
        csv_export.write_csv(
            spark, _read_repartitioned(spark, awkward_dir), str(tmp_path)
        )
    for name, columns in WAREHOUSE_SCHEMAS.items():
        restored = []
        for file in tmp_path.glob(f"{name}/*.csv"):
            assert file.read_bytes().startswith(
                codecs.BOM_UTF8 + ",".join(columns).encode() + b"\n"
            )
            _, *records = csv.reader(
                io.StringIO(file.read_bytes().decode(), newline="")
            )
            restored += [
                _parse_row(name, [field or None for field in record])
                for record in records
            ]
        source_rows = query(awkward_dir, f"FROM {name}")
        assert_same_rows(
            restored,
            [[None if value == "" else value for value in row] for row in source_rows],
        )


def test_sql_dump_round_trips_after_overwrite(spark, awkward_dir, tmp_path):
    for _ in range(2):
        sql_dump.write_sql_dump(
            spark, _read_repartitioned(spark, awkward_dir), str(tmp_path)
        )
    ddl, *inserts = (
        file.read_bytes().decode() for file in sorted(tmp_path.glob("[!._]*"))
    )
    assert all(text.startswith("-- ") for text in (ddl, *inserts))
    assert re.findall(r"CREATE TABLE `(\w+)` \([^;]*\) ENGINE=InnoDB;", ddl) == list(
        WAREHOUSE_SCHEMAS
    )
    for name in WAREHOUSE_SCHEMAS:
        insert_pattern = rf"^INSERT INTO `{name}` \([^)]*\) VALUES \(((?:(?:{_SQL_VALUE})(?:, )?)*+)\);$"
        value_lists = re.findall(insert_pattern, "".join(inserts), re.MULTILINE)
        restored = [
            _parse_row(name, map(_parse_sql_literal, re.findall(_SQL_VALUE, values)))
            for values in value_lists
        ]
        assert sorted(map(repr, map(tuple, restored))) == sorted(
            map(repr, query(awkward_dir, f"FROM {name}"))
        )


def test_strings_containing_sql_syntax_are_restored_unchanged(
    spark, tmp_path, many_partitions
):
    texts = ["NULL", "", None, "'", "\\", "a\n-- it's no comment\n\nb\n--');", "\r\n"]
    texts.append(f");\n{sql_dump.build_insert_prefix('t', 'abcd')}")
    source_rows = [
        (text, i / 7e6, b"\xff'", i % 2 == 0) for i, text in enumerate(texts * 40)
    ]
    tables = {
        "t": make_df(spark, source_rows, "a string, b double, c binary, d boolean"),
        "empty": spark.range(0),
    }
    sql_dump.write_sql_dump(spark, tables, str(tmp_path))
    (tmp_path / "part-notes").write_text("-- the shop's own remark\n\n")
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        restored = sql_restore.read_sql_dump(spark, str(tmp_path))
    assert sorted(map(repr, rows(restored["t"]))) == sorted(map(repr, source_rows))
    assert (restored["empty"].dtypes, restored["empty"].count()) == (
        [("id", "bigint")],
        0,
    )


def test_restoring_corrupt_dump_leaves_tables_unchanged(spark, tmp_path):
    database = catalog.get_or_create_database(spark)
    prefix = sql_dump.build_insert_prefix(REGIONS, WAREHOUSE_SCHEMAS[REGIONS])
    sql_dump.write_sql_dump(
        spark, {REGIONS: make_df(spark, [(1, "Eskar")], REGIONS)}, str(tmp_path)
    )
    sql_restore.restore_dump(spark, str(tmp_path), database)
    # These statements are intentionally invalid.
    for statement in (
        f"{prefix}2, 'cut\noff",
        f"{prefix}2);",
        f"{prefix}2.5, 'x');",
        f"{prefix}2, 3);",
        "DROP TABLE `a`;",
    ):
        (tmp_path / "part-more").write_text(f"{prefix}3, 'Veldoria');\n{statement}")
        with pytest.raises(DataQualityError, match="cut off or doesn't fit"):
            sql_restore.restore_dump(spark, str(tmp_path), database)
    assert rows(spark.table(f"{database}.{REGIONS}")) == [(1, "Eskar")]


def test_values_are_written_as_mysql_literals(spark):
    row = ("a'b\\", None, dt.date(2010, 1, 3), float("nan"), b"\x00\xff")
    df = make_df(spark, [row], "a string, b int, c date, d double, e binary")
    values = r"'a\'b\\', NULL, '2010-01-03', NULL, X'00FF'"
    statement = f"INSERT INTO `odd``name` (`a`, `b`, `c`, `d`, `e`) VALUES ({values});"
    assert rows(sql_dump.build_insert_statements({"odd`name": df})) == [
        ("odd`name", statement)
    ]


@pytest.mark.parametrize("export", [csv_export.write_csv, sql_dump.write_sql_dump])
def test_export_does_not_overwrite_unrelated_files(spark, tmp_path, export):
    (tmp_path / "numbers").mkdir()
    (tmp_path / "numbers" / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        export(spark, {"numbers": spark.range(1)}, str(tmp_path))
    assert (tmp_path / "numbers" / "notes.txt").read_text() == "keep"


def test_read_warehouse_excludes_views_and_internal_tables(spark):
    database = catalog.get_or_create_database(spark)
    catalog.write_warehouse(
        spark, dict.fromkeys(["sales", "_audit"], spark.range(1)), database
    )
    spark.sql(f"CREATE VIEW {database}.shortcut AS SELECT 1 AS one")
    spark.range(1).createOrReplaceTempView("passing")
    assert list(catalog.read_warehouse(spark, database)) == ["sales"]


def test_table_with_schema_mismatch_is_rejected(spark, tmp_path):
    write_table(make_df(spark, [("1",)], "region_key string"), str(tmp_path), REGIONS)
    with pytest.raises(
        DataQualityError,
        match="region_key should be bigint but is string; country .* missing",
    ):
        read_validated_tables(spark, str(tmp_path), [REGIONS])
