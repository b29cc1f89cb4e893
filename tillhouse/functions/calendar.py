"""Timestamp parsing and calendar attributes. All timestamps are timezone-naive (``timestamp_ntz``)."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    floor,
    get,
    hour,
    lit,
    make_dt_interval,
    month,
    quarter,
    to_timestamp_ntz,
    trunc,
    try_to_timestamp,
    weekday,
    weekofyear,
    when,
    year,
)

from tillhouse.rules import DEFAULT_RULES, Rules

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
MONTHS = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)

STANDARD_FORMAT = "yyyy-MM-dd HH:mm:ss"

_STANDARD_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def parse_invoice_date(
    text: Column | str = "invoice_date", rules: Rules = DEFAULT_RULES
) -> Column:
    """Parse an invoice timestamp, returning null if it doesn't match the format or isn't a valid date and time."""
    if rules.timestamp_format not in (None, STANDARD_FORMAT):
        pattern = lit(rules.timestamp_format)
        return when(
            try_to_timestamp(text, pattern).isNotNull(), to_timestamp_ntz(text, pattern)
        )
    text = col(text) if isinstance(text, str) else text
    return when(text.rlike(_STANDARD_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def epoch_seconds(timestamp: Column) -> Column:
    """Return whole seconds since 1970-01-01, unaffected by daylight saving time."""
    return (timestamp - lit("1970-01-01").cast("timestamp_ntz")).cast("long")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end``, rounded down."""
    return floor((end - start).cast("decimal(18,6)")).cast("long")


def hour_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour. Avoids ``date_trunc``, which converts through the session time zone."""
    return calendar_date(timestamp).cast("timestamp_ntz") + make_dt_interval(
        hours=hour(timestamp)
    )


def calendar_date(timestamp: Column) -> Column:
    """Cast a timestamp to a date."""
    return timestamp.cast("date")


def month_start(date: Column | str) -> Column:
    """Return the first day of the month."""
    return trunc(date, "month")


def week_start(date: Column | str) -> Column:
    """Return the Monday of the week."""
    return trunc(date, "week")


def months_apart(start: Column | str, end: Column | str) -> Column:
    """Return the number of calendar months from ``start`` to ``end``, ignoring the day of the month."""
    return (year(end) - year(start)) * 12 + month(end) - month(start)


def weekday_name(date: Column | str) -> Column:
    """Return the full English weekday name."""
    return get(lit(list(WEEKDAYS)), weekday(date))


def month_name(date: Column | str) -> Column:
    """Return the full English month name."""
    return get(lit(list(MONTHS)), month(date) - 1)


def calendar_attributes(date: Column | str) -> dict[str, Column]:
    """Return year, month, quarter, week and weekday columns. Uses the ISO week but the calendar year."""
    return {
        "year": year(date),
        "month": month(date),
        "quarter": quarter(date),
        "week": weekofyear(date),
        "day_of_week": weekday_name(date),
    }
