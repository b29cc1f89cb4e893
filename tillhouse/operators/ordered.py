"""Ordered window functions for groups of any size, including a single group of all rows.

A plain window sorts each group in one task. Here the rows are range-partitioned by (group, order) into slices of
about equal size, so a large group spans many slices. Each slice is windowed independently, and the state it needs
from the other slices of its group is joined from a table of at most two rows per slice::

    ledger = Ordered.of(lines, keys=["customer_id"], order=["time", "src_order"]).with_columns(
        entry_no=position(), balance=running_sum("amount")
    ).rows
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    get,
    greatest,
    isnotnull,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from tillhouse.operators.frames import (
    MAX_ROWS_PER_PARTITION,
    quoted,
    row_index_in_partition,
)
from tillhouse.operators.joins import lookup_join
from tillhouse.scratch import stage

_SLICE_COLUMN = "_slice"


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function, decomposed so that it can be computed slice by slice.

    Attributes:
        within: Computes a row's slice-local value, given the window over that slice.
        summary: Aggregates one slice of a group, given the sort key as a struct.
        across: Computes the value a slice inherits, given the summary and the window over the group's slices.
        combine: Merges the slice-local value and the inherited value into the final result.
    """

    within: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    across: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


@dataclass(frozen=True)
class Ordered:
    """Grouped rows, ordered within each group and range-partitioned into slices."""

    _sliced: DataFrame
    _keys: Sequence[str]
    _order: Sequence[str]
    _first_keys: DataFrame | None
    _slice_count: int

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> Self:
        """Partition ``df`` into slices. ``order`` is an ascending sort key that must be unique within each group."""
        # Range bounds come from a sample, so the slices are staged: all later steps must see the same ones.
        sliced = stage(
            df.repartitionByRange(*keys, *order).withColumn(
                _SLICE_COLUMN, spark_partition_id()
            )
        )
        slice_count = _slice_count(sliced)
        first_keys = None
        if keys and slice_count > 1:
            first_keys = (
                sliced.groupBy(_SLICE_COLUMN)
                .agg(F.min(struct(*keys)).alias("first"))
                .select("first.*")
            )
        return cls(sliced, keys, order, first_keys, slice_count)

    @property
    def rows(self) -> DataFrame:
        """The underlying DataFrame, including the columns added so far."""
        return self._sliced.drop(_SLICE_COLUMN)

    def with_columns(self, **window_functions: SlicedWindowFunction) -> Self:
        """Add one column per window function."""
        slice_window = Window.partitionBy(_SLICE_COLUMN, *self._keys).orderBy(
            *self._order
        )
        # Hash partitioning would assign several slices to some tasks.
        repartitioned = self._sliced.repartitionById(self._slice_count, _SLICE_COLUMN)
        df = repartitioned.withColumns(
            {name: func.within(slice_window) for name, func in window_functions.items()}
        )
        inherited_names = {name: f"_carried_{name}" for name in window_functions}
        if self._slice_count > 1:
            inherited = self._inherited(window_functions).withColumnsRenamed(
                inherited_names
            )
            df = lookup_join(df, broadcast(inherited), [_SLICE_COLUMN, *self._keys])
        else:
            df = df.withColumns(dict.fromkeys(inherited_names.values(), lit(None)))
        combined = {
            name: func.combine(col(name), col(inherited_names[name]))
            for name, func in window_functions.items()
        }
        return replace(
            self, _sliced=df.withColumns(combined).drop(*inherited_names.values())
        )

    def _inherited(
        self, window_functions: dict[str, SlicedWindowFunction]
    ) -> DataFrame:
        # A group that spans slices is the first group of some slice, so only those groups are summarized.
        df = self._sliced
        if self._first_keys is not None:
            df = lookup_join(df, broadcast(self._first_keys), self._keys, "semi")
        order = struct(*self._order)
        summaries = df.groupBy(_SLICE_COLUMN, *self._keys).agg(
            *(
                func.summary(order).alias(name)
                for name, func in window_functions.items()
            )
        )
        group_window = Window.partitionBy(*self._keys).orderBy(_SLICE_COLUMN)
        return summaries.withColumns(
            {
                name: func.across(col(name), group_window)
                for name, func in window_functions.items()
            }
        )


def position() -> SlicedWindowFunction:
    """Compute the 1-based row number within each group."""
    return replace(
        running_sum(lit(1)),
        within=lambda window: row_number().over(window).cast("long"),
    )


def running_sum(column: Column | str) -> SlicedWindowFunction:
    """Compute the sum of a non-null column up to and including the current row."""
    return SlicedWindowFunction(
        within=lambda window: F.sum(column).over(_cumulative_frame(window, 0)),
        summary=lambda _: F.sum(column),
        across=lambda summary, window: F.sum(summary).over(
            _cumulative_frame(window, -1)
        ),
        combine=_add_offset,
    )


def group_sum(column: Column | str) -> SlicedWindowFunction:
    """Compute the sum of a non-null column over the whole group."""
    return SlicedWindowFunction(
        within=lambda window: F.sum(column).over(
            _cumulative_frame(window, Window.unboundedFollowing)
        ),
        summary=lambda _: F.sum(column),
        across=lambda summary, window: F.sum(summary).over(
            _cumulative_frame(window, Window.unboundedFollowing)
        )
        - summary,
        combine=_add_offset,
    )


def running_max(column: Column | str) -> SlicedWindowFunction:
    """Compute the maximum value up to and including the current row."""
    return SlicedWindowFunction(
        within=lambda window: F.max(column).over(_cumulative_frame(window, 0)),
        summary=lambda _: F.max(column),
        across=lambda summary, window: F.max(summary).over(
            _cumulative_frame(window, -1)
        ),
        combine=greatest,
    )


def last_non_null(column: Column | str) -> SlicedWindowFunction:
    """Forward-fill with the last non-null value up to and including the current row."""
    return SlicedWindowFunction(
        within=lambda window: last(column, ignorenulls=True).over(
            _cumulative_frame(window, 0)
        ),
        summary=lambda order: max_by(column, when(isnotnull(column), order)),
        across=lambda summary, window: last(summary, ignorenulls=True).over(
            _cumulative_frame(window, -1)
        ),
        combine=coalesce,
    )


def lag_value(column: str) -> SlicedWindowFunction:
    """Return the previous row's value, or null on the group's first row."""
    return _adjacent_value(column, lag, max_by)


def lead_value(column: str) -> SlicedWindowFunction:
    """Return the next row's value, or null on the group's last row."""
    return _adjacent_value(column, lead, min_by)


def with_surrogate_key(
    df: DataFrame, name: str, order: Sequence[str], after: Column | int = 0
) -> DataFrame:
    """Prepend a surrogate key that numbers all rows without gaps, in the given order, starting at ``after + 1``.

    Rows are numbered within each sorted slice, then offset by the total size of the preceding slices.
    """
    numbered = stage(
        df.orderBy(*order).withColumns(
            {_SLICE_COLUMN: spark_partition_id(), name: row_index_in_partition()}
        )
    )
    slice_sizes = (
        dict(numbered.groupBy(_SLICE_COLUMN).count().collect())
        if _slice_count(numbered) > 1
        else {}
    )
    offsets = accumulate(
        (
            slice_sizes.get(slice_id, 0)
            for slice_id in range(max(slice_sizes, default=0))
        ),
        initial=1,
    )
    key = get(lit(np.fromiter(offsets, np.int64)), _SLICE_COLUMN) + col(name) + after
    return numbered.select(key.alias(name), *df.columns)


def with_source_order(source_df: DataFrame) -> DataFrame:
    """Prepend a ``src_order`` column that increases, with gaps, by file path and position within the file.

    ``source_df`` must come directly from a file reader, in any format.
    """
    block_columns = {
        "_path": col("_metadata.file_path"),
        "_start": col("_metadata.file_block_start"),
    }
    staged = stage(
        source_df.withColumns({**block_columns, "_row": row_index_in_partition()})
    )
    blocks = with_surrogate_key(
        staged.select(*block_columns).distinct(), "_block", list(block_columns)
    )
    src_order = col("_block") * MAX_ROWS_PER_PARTITION + col("_row")
    return lookup_join(staged, blocks, list(block_columns)).select(
        src_order.alias("src_order"), *map(quoted, source_df.columns)
    )


def _slice_count(staged: DataFrame) -> int:
    # The first task always writes a file; the others do so only if they have rows.
    return len(staged.inputFiles())


def _adjacent_value(
    column: str, offset_func: Callable[..., Column], boundary_agg: Callable[..., Column]
) -> SlicedWindowFunction:
    # Wrap the value in a struct to distinguish a null value from a missing adjacent row.
    wrapped = struct(column)
    return SlicedWindowFunction(
        within=lambda window: offset_func(wrapped).over(window),
        summary=lambda order: boundary_agg(wrapped, order),
        across=lambda summary, window: offset_func(summary).over(window),
        combine=lambda own, inherited: coalesce(own, inherited)[column],
    )


def _cumulative_frame(window: WindowSpec, frame_end: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, frame_end)


def _add_offset(own: Column, inherited: Column) -> Column:
    return own + coalesce(inherited, lit(0))
