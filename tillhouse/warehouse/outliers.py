"""IQR outlier detection: a value above the upper fence ``Q3 + k * (Q3 - Q1)`` is not considered a valid sale.

There is no lower fence. Columns are filtered sequentially, with each fence computed on the lines that pass
the previous fences.
"""

import logging
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, inline, lit, struct, when

from tillhouse.functions.money import sum_or_zero
from tillhouse.operators.frames import create_small_dataframe
from tillhouse.operators.quantiles import (
    Quantiles,
    approximate_quantiles,
    exact_quantiles,
)
from tillhouse.rules import DEFAULT_RULES, Rules
from tillhouse.scratch import stage

logger = logging.getLogger(__name__)

MEASURES = ("quantity", "unit_price")

# Prevents floating-point rounding from flagging a value exactly on the fence as an outlier.
FENCE_TOLERANCE = 0.000001

QuantileMethod = Callable[[DataFrame, str, Sequence[float]], Quantiles]

_PASS_SCHEMA = (
    "round_no int, lines_in bigint, quantity_fence double, quantity_dropped bigint,"
    " price_fence double, price_dropped bigint"
)

_weighted_quantiles = partial(exact_quantiles, weight="lines")


class Fence(NamedTuple):
    """The quartiles and upper fence of one column. They are None if ``line_count`` is zero."""

    measure: str
    line_count: int
    q1: float | None
    q3: float | None
    upper_fence: float | None

    def is_exceeded(self, tolerance: float = 0.0) -> Column:
        """Return a predicate that is true for lines above the upper fence."""
        if self.upper_fence is None:
            return lit(False)
        return col(self.measure) > self.upper_fence + tolerance


def compute_iqr_fence(
    lines: DataFrame,
    measure: str,
    rules: Rules = DEFAULT_RULES,
    method: QuantileMethod = exact_quantiles,
) -> Fence:
    """Compute the quartiles and upper IQR fence of one column."""
    line_count, (q1, q3) = method(lines, measure, (0.25, 0.75))
    return Fence(
        measure,
        line_count,
        q1,
        q3,
        q3 + rules.iqr_multiplier * (q3 - q1) if line_count else None,
    )


def compute_sequential_fences(
    lines: DataFrame,
    measures: Sequence[str] = MEASURES,
    rules: Rules = DEFAULT_RULES,
    method: QuantileMethod = exact_quantiles,
) -> list[Fence]:
    """Compute each column's fence on the lines that pass the previous fences. ``lines`` is scanned per column."""
    fences = []
    for measure in measures:
        fences.append(compute_iqr_fence(lines, measure, rules, method))
        logger.info("Measured %s", fences[-1])
        lines = lines.filter(~fences[-1].is_exceeded())
    return fences


def drop_iqr_outliers(
    lines: DataFrame, measures: Sequence[str] = MEASURES, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Drop the lines that exceed any of the sequential fences."""
    lines = stage(lines)
    for fence in compute_sequential_fences(lines, measures, rules):
        lines = lines.filter(~fence.is_exceeded())
    return lines


def build_fence_report(lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return one row per measure with its exact quartiles, upper fence and outlier count."""
    counts = _value_counts(lines)
    return _summarize_fences(
        counts,
        compute_sequential_fences(counts, rules=rules, method=_weighted_quantiles),
    )


def build_approximate_fence_report(
    lines: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Like ``build_fence_report``, but with approximate quartiles from a bounded-size sketch. Counts remain exact."""
    values = stage(lines.select(*MEASURES))
    fences = compute_sequential_fences(
        values, rules=rules, method=approximate_quantiles
    )
    return _summarize_fences(values.withColumn("lines", lit(1)), fences)


def trim_until_stable(lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Apply the outlier filter iteratively until no more lines are dropped, and report each pass.

    The input is scanned once. Each pass operates on the counts of distinct quantity and price pairs.
    """
    counts = _value_counts(lines)
    tightest_fences: dict[str, Fence] = {}

    def compute_next_fence(measure: str) -> Fence:
        remaining = counts
        for previous_fence in tightest_fences.values():
            remaining = remaining.filter(~previous_fence.is_exceeded(FENCE_TOLERANCE))
        fence = compute_iqr_fence(remaining, measure, rules, _weighted_quantiles)
        if fence.line_count and (
            measure not in tightest_fences
            or fence.upper_fence < tightest_fences[measure].upper_fence
        ):
            tightest_fences[measure] = fence
        return fence

    passes = []
    quantity_fence = compute_next_fence("quantity")
    while True:
        price_fence = compute_next_fence("unit_price")
        next_quantity_fence = compute_next_fence("quantity")
        quantity_dropped = quantity_fence.line_count - price_fence.line_count
        price_dropped = price_fence.line_count - next_quantity_fence.line_count
        passes.append(
            (
                len(passes) + 1,
                quantity_fence.line_count,
                quantity_fence.upper_fence,
                quantity_dropped,
                price_fence.upper_fence,
                price_dropped,
            )
        )
        if not quantity_dropped and not price_dropped:
            return create_small_dataframe(lines.sparkSession, passes, _PASS_SCHEMA)
        quantity_fence = next_quantity_fence


def _value_counts(lines: DataFrame) -> DataFrame:
    return stage(lines.groupBy(*MEASURES).agg(count("*").alias("lines")))


def _summarize_fences(counts: DataFrame, fences: Sequence[Fence]) -> DataFrame:
    rows = []
    within_previous_fences = lit(True)
    for fence in fences:
        rows.append(
            struct(
                lit(fence.measure).alias("measure"),
                lit(fence.line_count).cast("long").alias("line_count"),
                *(
                    lit(getattr(fence, name)).cast("double").alias(name)
                    for name in ("q1", "q3", "upper_fence")
                ),
                sum_or_zero(
                    when(within_previous_fences & fence.is_exceeded(), col("lines"))
                ).alias("outlier_count"),
            )
        )
        within_previous_fences &= ~fence.is_exceeded()
    return counts.agg(array(*rows).alias("rows")).select(inline("rows"))
