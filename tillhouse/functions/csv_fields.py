"""Column expressions for splitting a CSV line into fields and parsing typed values.

Spark's CSV reader repairs or drops malformed lines. These expressions parse each line independently, so a load can
report exactly why a line is invalid.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    split,
    transform,
    when,
)

# Tokens that spreadsheets and data tools write for missing values.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_FIELD = r'(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+'
# Matches a quoted field's opening quote, an escaped (doubled) quote, or the closing quote and any trailing text.
_QUOTE = r'(?s)\A"|"(")|"(.*)'
_INTEGER = r"\A[+-]?\d+\z"
_DECIMAL = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"


def split_fields(line: Column) -> Column:
    """Split a CSV line into an array of fields, returning null if a quoted field is unterminated.

    Quotes are literal unless the field starts with one. Text after the closing quote is preserved.
    """
    terminated_line = concat(line, lit(","))
    fields = transform(
        regexp_extract_all(terminated_line, lit(rf"({_FIELD}),")), _unquote
    )
    return when(~line.contains('"'), split(line, ",")).when(
        terminated_line.rlike(rf"\A(?:{_FIELD},)*+\z"), fields
    )


def null_if_missing(text: Column) -> Column:
    """Replace missing-value tokens with null."""
    return when(~text.isin(*NULL_TOKENS), text)


def parse_integer(text: Column) -> Column:
    """Parse a 64-bit integer, returning null for invalid input."""
    return when(text.rlike(_INTEGER), text.try_cast("long"))


def parse_decimal(text: Column) -> Column:
    """Parse a decimal number as a double, returning null for invalid or non-finite input."""
    number = text.try_cast("double")
    return when(text.rlike(_DECIMAL) & (F.abs(number) < float("inf")), number)


def _unquote(field: Column) -> Column:
    return when(field.startswith('"'), regexp_replace(field, _QUOTE, "$1$2")).otherwise(
        field
    )
