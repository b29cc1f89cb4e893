"""Test that restoring a SQL dump shuffles only the lines near multiline string values."""

from tests.samples import make_df
from tests.support import assert_same_rows
from tests.usage import measured
from tillhouse.sources import sql_dump, sql_restore


def test_single_line_inserts_are_restored_without_shuffle(spark, tmp_path):
    # These synthetic values mimic INSERT statements. The first spans more lines than fit in one chunk.
    prefix = sql_dump.build_insert_prefix("t", "ab")
    values = [(str(number), "plain") for number in range(30_000)]
    values[700] = (
        "\n".join(["", *[f"{prefix}1, 2);", f"{prefix}3, 4);\r"] * 400, ""]),
        None,
    )
    values[900] = (f"\n{prefix}", ");\n")
    sql_dump.write_sql_dump(
        spark, {"t": make_df(spark, values, "a string, b string")}, str(tmp_path)
    )
    with measured(spark) as usage:
        assert_same_rows(sql_restore.read_sql_dump(spark, str(tmp_path))["t"], values)
    assert 0 < usage.shuffled_rows < len(values) / 4
