"""Text normalization for product, customer and country columns."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    col,
    collate,
    concat,
    initcap,
    lit,
    lower,
    regexp_extract_all,
    substr,
    substring,
    transform,
    upper,
    when,
)

from tillhouse.rules import DEFAULT_RULES, Rules

# Unicode whitespace, plus the four information separators that Python's str.strip also removes.
WHITE_SPACE = (
    "\t\n\v\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

# Matches capitalized Latin-1 words separated by spaces or common punctuation, with no surrounding whitespace.
_TITLE_CASE_PATTERN = r"\A(?:[A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ]*+(?:[ .'-]++|\z))*+(?<! )\z"


def strip(text: Column | str) -> Column:
    """Remove leading and trailing whitespace, including tabs, line breaks and non-breaking spaces.

    Trimming a character set is slow, so it is skipped for text that starts and ends with visible ASCII characters.
    """
    text = col(text) if isinstance(text, str) else text
    last_byte = substring(text.cast("binary"), -1, 1)
    return when(text.between("!", "~") & last_byte.between(b"!", b"~"), text).otherwise(
        _trim(text)
    )


def upper_case(text: Column | str) -> Column:
    """Convert to uppercase using the Unicode root locale. Plain ``upper`` depends on the JVM locale."""
    return upper(collate(text, "UNICODE")).cast("string")


def lower_case(text: Column | str) -> Column:
    """Convert to lowercase using the Unicode root locale."""
    return lower(collate(text, "UNICODE")).cast("string")


def title_case(text: Column) -> Column:
    """Convert each run of letters to title case, e.g. ``u.r.t.`` to ``U.R.T.``."""
    tokens = regexp_extract_all(text, lit(r"\p{L}++|\P{L}++"), 0)
    return array_join(transform(tokens, _capitalize), "")


def normalize_description(
    text: Column | str = "description", rules: Rules = DEFAULT_RULES
) -> Column:
    """Trim and uppercase a description. Null becomes the placeholder, and blank text becomes an empty string."""
    return coalesce(upper_case(strip(text)), lit(rules.unknown_description))


def normalize_stock_code(text: Column | str = "stock_code") -> Column:
    """Trim and uppercase a stock code."""
    return upper_case(strip(text))


def normalize_country(text: Column | str = "country") -> Column:
    """Trim and title-case a country name, with a fast path for the common case of an already normalized value."""
    text = col(text) if isinstance(text, str) else text
    return when(text.rlike(_TITLE_CASE_PATTERN), text).otherwise(
        title_case(_trim(text))
    )


def normalize_customer_id(text: Column | str = "customer_id") -> Column:
    """Trim a customer id. Ids are strings, so ``12`` and ``12.0`` remain distinct."""
    return strip(text)


def _trim(text: Column) -> Column:
    return btrim(text, lit(WHITE_SPACE))


def _capitalize(word: Column) -> Column:
    # initcap supports title case in every script, but it is slow and depends on the JVM locale for the letter i.
    capitalized = concat(
        upper_case(substring(word, 1, 1)), lower_case(substr(word, lit(2)))
    )
    return when(word < "\x80", capitalized).otherwise(initcap(word))
