"""Exact, linearly interpolated quantiles that never collect all of a column's values on one node.

With ``n`` values sorted and indexed from 0, quantile ``p`` is the value at position ``(n - 1) * p``. Spark's
``percentile`` gives the same result, but holds all distinct values of a group in one task's memory.
"""

import math
from bisect import bisect_right
from collections.abc import Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    floor,
    isnan,
    isnotnull,
    lit,
    log1p,
    percentile_approx,
    signum,
    when,
)

from tillhouse.operators.ordered import Ordered, group_sum, running_sum

# ln(1 + |x|) stays below 710 for any double, which bounds the number of bins in the first scan.
_BINS_PER_LOG_UNIT = 128
_BINS_PER_REFINEMENT = 4096


class Quantiles(NamedTuple):
    """The number of input values, and one quantile per probability; all None if there are no values."""

    size: int
    values: list[float | None]


class _Bin(NamedTuple):
    low: float
    high: float
    size: int


def exact_quantiles(
    df: DataFrame,
    column: str,
    probabilities: Sequence[float],
    weight: str | None = None,
) -> Quantiles:
    """Compute exact quantiles of a column of finite numbers, without sorting or shuffling it.

    One scan builds a histogram with narrow bins. If a target rank falls in a bin with several distinct values,
    only that bin is subdivided and counted again. Prices and quantities usually need just the first scan.
    Nulls and NaN are skipped. ``weight`` names a column of frequency weights.
    """
    value = col("value")
    values = df.select(
        col(column).cast("double").alias("value"),
        (col(weight) if weight else lit(1)).alias("size"),
    ).filter(value.isNotNull() & ~isnan(value))
    bins = _compute_histogram(
        values, signum(value) * floor(log1p(F.abs(value)) * _BINS_PER_LOG_UNIT)
    )
    total_count = sum(bin_.size for bin_ in bins)
    if not total_count:
        return Quantiles(0, [None] * len(probabilities))

    positions = [(total_count - 1) * probability for probability in probabilities]
    ranks = {
        round_func(position)
        for position in positions
        for round_func in (math.floor, math.ceil)
    }
    while True:
        cumulative_counts = list(accumulate(bin_.size for bin_ in bins))
        bin_by_rank = {
            rank: bins[bisect_right(cumulative_counts, rank)] for rank in ranks
        }
        bins_to_refine = {bin_ for bin_ in bin_by_rank.values() if bin_.low < bin_.high}
        if not bins_to_refine:
            break
        bins = sorted(
            [bin_ for bin_ in bins if bin_ not in bins_to_refine]
            + _compute_histogram(values, _subdivide_bins(bins_to_refine))
        )

    def interpolate(position: float) -> float:
        lower = bin_by_rank[math.floor(position)].low
        upper = bin_by_rank[math.ceil(position)].low
        return lower + (upper - lower) * (position % 1)

    return Quantiles(total_count, [interpolate(position) for position in positions])


def approximate_quantiles(
    df: DataFrame,
    column: str,
    probabilities: Sequence[float],
    rank_error: float = 0.0001,
) -> Quantiles:
    """Estimate quantiles in one scan with a bounded-size sketch, accurate to within ``rank_error * n`` ranks."""
    estimate = percentile_approx(
        col(column).cast("double"), list(probabilities), round(1 / rank_error)
    )
    total_count, values = df.agg(count(column), estimate).first()
    return Quantiles(total_count, values or [None] * len(probabilities))


def compute_grouped_quantiles(
    df: DataFrame, keys: Sequence[str], column: str, probabilities: Mapping[str, float]
) -> DataFrame:
    """Return one row per group that has a non-null value, with one quantile column per named probability."""
    counts = (
        df.filter(isnotnull(column))
        .groupBy(*keys, column)
        .agg(count("*").alias("size"))
    )
    ranked = Ordered.of(counts, keys, [column]).with_columns(
        reached=running_sum("size"), n=group_sum("size")
    )

    def quantile(probability: float) -> Column:
        position = (col("n") - 1) * probability
        lower, upper = (
            F.min(when(col("reached") > rank, col(column).cast("double")))
            for rank in (floor(position), ceil(position))
        )
        return lower + (upper - lower) * F.max(position % 1)

    return ranked.rows.groupBy(*keys).agg(
        *(quantile(p).alias(name) for name, p in probabilities.items())
    )


def _compute_histogram(values: DataFrame, bin_id: Column) -> list[_Bin]:
    binned = values.withColumn("bin", bin_id).filter(isnotnull("bin"))
    histogram = binned.groupBy("bin").agg(F.min("value"), F.max("value"), F.sum("size"))
    return sorted(_Bin(*row[1:]) for row in histogram.collect())


def _subdivide_bins(bins: set[_Bin]) -> Column:
    value = col("value")
    bin_ids = []
    for index, bin_ in enumerate(bins):
        sub_bin = floor(
            (value - bin_.low) / (bin_.high - bin_.low) * _BINS_PER_REFINEMENT
        )
        bin_ids.append(
            when(value.between(bin_.low, bin_.high), sub_bin * len(bins) + index)
        )
    return coalesce(*bin_ids)
