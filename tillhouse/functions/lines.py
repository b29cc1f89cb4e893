"""Predicates on invoice lines. They never evaluate to null, so they are safe to negate."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, isnan, isnotnull, isnull, lit, when

from tillhouse.rules import DEFAULT_RULES, Rules


def is_return(rules: Rules = DEFAULT_RULES) -> Column:
    """Check whether the invoice id starts with the exact return prefix: ``c1`` and `` C1`` count as sales."""
    invoice_id = col("invoice_id")
    return invoice_id.isNotNull() & invoice_id.cast("string").startswith(
        rules.return_prefix
    )


def is_positive(*columns: str) -> Column:
    """Check whether all columns are positive. NaN is excluded explicitly because Spark orders it above every number."""
    condition = lit(True)
    for name in columns:
        condition &= isnotnull(name) & (col(name) > 0) & ~isnan(name)
    return condition


def is_internal_code(stock_code: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Check whether a normalized stock code is an internal (non-product) code."""
    return coalesce(stock_code.isin(*rules.internal_codes), lit(False))


def is_valid_description(description: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Check that a normalized description is not null, empty or the placeholder."""
    return coalesce(~description.isin("", rules.unknown_description), lit(False))


def sale_rejection_conditions(rules: Rules = DEFAULT_RULES) -> dict[str, Column]:
    """Return the row-level conditions that reject a line as a sale, keyed by reason in evaluation order."""
    return {
        "return": is_return(rules),
        "no_customer": isnull("customer_id"),
        "not_positive": ~is_positive("quantity", "unit_price"),
    }


def first_matching_condition(conditions: dict[str, Column]) -> Column:
    """Return the name of the first true condition, or null if none is true."""
    return coalesce(*(when(condition, name) for name, condition in conditions.items()))
