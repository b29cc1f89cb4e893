"""Test that column expressions match plain Python regardless of session time zone, locale and ANSI mode."""

import datetime as dt
import itertools
import random
import sys
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, concat_ws

from tests import brute_force
from tests.samples import make_df
from tests.support import rows, settings
from tillhouse import Rules
from tillhouse.functions import calendar, csv_fields, display, text
from tillhouse.functions.money import money_sum


@pytest.fixture(autouse=True, params=["true", "false"], ids=["ansi", "lenient"])
def ansi_mode(spark, request):
    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


def _apply(spark, column_fn, values, data_type="string"):
    df = make_df(spark, [(value,) for value in values], f"value {data_type}")
    return [result for (result,) in rows(df.select(column_fn(col("value"))))]


def test_strip_matches_python_whitespace_handling(spark):
    whitespace = [chr(code) for code in range(sys.maxunicode) if chr(code).isspace()]
    templates = ("{0}", "{0}a", "a{0}", "{0}é{0}", "~a{0}b!")
    values = [
        "",
        *(
            template.format(char)
            for template in templates
            for char in [*whitespace, "\N{ZERO WIDTH SPACE}", "\0"]
        ),
    ]
    assert _apply(spark, text.strip, values) == [value.strip() for value in values]


def test_case_normalization_matches_python(spark):
    rng = random.Random(1)
    values = [
        "".join(rng.choices("aiIZéÎßÿǆж .'-4\t\U0001f375", k=rng.randrange(7)))
        for _ in range(3000)
    ]
    values += ["u.r.t.", "COSTA D'UMBRA", "Île Dorvan ", "iceland", "ΕΛΛΑΣ"]
    assert _apply(spark, text.normalize_country, values) == [
        value.strip().title() for value in values
    ]
    assert _apply(spark, text.normalize_stock_code, values) == [
        value.strip().upper() for value in values
    ]


def test_only_null_description_is_replaced_with_placeholder(spark):
    assert _apply(spark, text.normalize_description, [None, " ", " mug"]) == [
        "UNKNOWN",
        "",
        "MUG",
    ]


def test_parses_only_valid_timestamps_in_default_format(spark):
    valid = ["2024-02-29 23:59:59", "2023-03-12 02:30:00", "0001-01-01 00:00:00"]
    out_of_range = [
        "2023-02-29 10:00:00",
        "2023-03-01 24:00:00",
        "2023-03-01 10:00:60",
        "0000-01-01 00:00:00",
    ]
    malformed = [
        None,
        "2023-03-01",
        "2023-03-01T10:00:00",
        "2023-3-1 10:00:00",
        "2023-03-01 10:00:00\n",
    ]
    parsed = _apply(
        spark, calendar.parse_invoice_date, valid + out_of_range + malformed
    )
    assert parsed == [*map(dt.datetime.fromisoformat, valid), *[None] * 9]


def test_timestamp_format_is_configurable(spark):
    rules = Rules(timestamp_format="M/d/yyyy H:mm")
    values = [
        "3/12/2023 2:30",
        "2/30/2023 9:00",
        "3/12/2023 2:30:15",
        "2023-03-12 02:30:00",
    ]
    parsed = _apply(
        spark, lambda column: calendar.parse_invoice_date(column, rules), values
    )
    assert parsed == [dt.datetime(2023, 3, 12, 2, 30), None, None, None]


def test_calendar_attributes_use_iso_week_and_calendar_year(spark):
    def format_attributes(date):
        return concat_ws(
            " ", *calendar.calendar_attributes(date).values(), calendar.month_name(date)
        )

    formatted = _apply(
        spark, format_attributes, [dt.date(2010, 1, 3), dt.date(2024, 12, 30)], "date"
    )
    assert formatted == ["2010 1 1 53 Sunday January", "2024 12 4 1 Monday December"]


def test_money_sum_is_exact_regardless_of_partitioning(spark):
    rng = random.Random(2)
    lines = [
        (rng.randint(-9000, 9000), Decimal(rng.randrange(10**6)) / 1000)
        for _ in range(5000)
    ]
    amounts_df = make_df(
        spark,
        [(units * float(price),) for units, price in lines] + [(None,)],
        "amount double",
    )
    totals = {
        amounts_df.repartition(num_partitions).agg(money_sum("amount")).first()[0]
        for num_partitions in (1, 7)
    }
    assert totals == {sum(units * price for units, price in lines)}
    assert amounts_df.limit(0).agg(money_sum("amount")).first()[0] == 0


def test_display_formatting_is_locale_independent(spark):
    assert _apply(spark, display.format_count, [1234567], "bigint") == ["1,234,567"]
    assert _apply(spark, display.format_money, [1234.5, None], "double") == [
        "$1,234.50",
        None,
    ]
    assert _apply(spark, display.format_percent, [0.4], "double") == ["40.0%"]


def test_split_fields_matches_reference_parser_on_all_short_lines(spark):
    lines = [
        "".join(characters)
        for length in range(8)
        for characters in itertools.product('a,"', repeat=length)
    ]
    assert _apply(spark, csv_fields.split_fields, lines) == [
        brute_force.split_csv(line) for line in lines
    ]


def test_very_long_quoted_field_is_not_truncated(spark):
    field = 'a,"' * 100_000
    assert _apply(
        spark, csv_fields.split_fields, ['"' + field.replace('"', '""') + '",b']
    ) == [[field, "b"]]
