"""Number formatting for display, using US separators regardless of locale."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, format_number, lit, replace


def format_count(count: Column) -> Column:
    """Format a count with thousands separators, e.g. ``12345`` as ``12,345``."""
    return format_number(count, 0)


def format_money(amount: Column) -> Column:
    """Format an amount in dollars, e.g. ``1234.5`` as ``$1,234.50``."""
    return concat(lit("$"), format_number(amount, 2))


def format_percent(fraction: Column) -> Column:
    """Format a fraction as a percentage, e.g. ``0.4`` as ``40.0%``."""
    return concat(replace(format_number(fraction * 100, 1), lit(",")), lit("%"))
