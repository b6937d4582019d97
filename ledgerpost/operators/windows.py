"""Skew-tolerant window functions for groups of any size.

A standard window processes each group in a single task. Here, large groups are split into ordered slices:
the window is evaluated per slice, then combined with one-row summaries of the group's other slices.
The results are identical to those of a standard window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ledgerpost.operators.joins import find_hot_keys
from ledgerpost.session import get_group_row_limit
from ledgerpost.workspace import StagedTable, stage

_SLICE = "_slice"

# Aggregates that can be reapplied to their partial results, and the merge function for each.
Aggregate = Callable[[Column], Column]
_COMBINE = {
    F.sum: lambda partial, carry: F.coalesce(partial + carry, partial, carry),
    F.min: F.least,
    F.max: F.greatest,
}


@dataclass(frozen=True)
class WindowFunction:
    """A window function decomposed into steps so that slices can be processed independently."""

    within: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    across: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]
    finish: Callable[[Column], Column] = lambda value: value


def running(aggregate: Aggregate, value: Column) -> WindowFunction:
    """Build a cumulative ``F.sum``, ``F.min`` or ``F.max`` over the group, including the current row."""
    return WindowFunction(
        within=lambda window: aggregate(value).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ),
        summary=lambda _sort_key: aggregate(value),
        across=lambda summary, window: aggregate(summary).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        combine=_COMBINE[aggregate],
    )


def overall(aggregate: Aggregate, value: Column) -> WindowFunction:
    """Build an ``F.sum``, ``F.min`` or ``F.max`` over all rows in the group."""
    frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    return WindowFunction(
        within=lambda window: aggregate(value).over(window.rowsBetween(*frame)),
        summary=lambda _sort_key: aggregate(value),
        across=lambda summary, window: aggregate(summary).over(
            window.rowsBetween(*frame)
        ),
        combine=lambda partial, carry: F.coalesce(carry, partial),
    )


def lag(value: Column) -> WindowFunction:
    """Return the previous row's value, or null for the first row in the group."""
    return _offset_function(value, F.lag, F.max_by)


def lead(value: Column) -> WindowFunction:
    """Return the next row's value, or null for the last row in the group."""
    return _offset_function(value, F.lead, F.min_by)


def _offset_function(
    value: Column,
    offset_fn: Callable[[Column], Column],
    boundary_fn: Callable[[Column, Column], Column],
) -> WindowFunction:
    # Wrap the value in a struct to distinguish an adjacent row with a null value from no adjacent row.
    wrapped = F.struct(value.alias("value"))
    return WindowFunction(
        within=lambda window: offset_fn(wrapped).over(window),
        summary=lambda sort_key: boundary_fn(wrapped, sort_key),
        across=lambda summary, window: offset_fn(summary).over(window),
        combine=F.coalesce,
        finish=lambda result: result["value"],
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Grouped rows, sorted ascending by columns that uniquely identify each row within its group.

    Rows in unsliced groups have no slice ID.
    """

    numbered: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    any_sliced: bool

    @property
    def rows(self) -> DataFrame:
        return self.numbered.drop(_SLICE)

    def where(self, condition: Column) -> Self:
        return replace(self, numbered=self.numbered.where(condition))

    def with_columns(self, **window_fns: WindowFunction) -> Self:
        """Add a column for each named window function."""
        partition_cols = [*self.keys, _SLICE] if self.any_sliced else list(self.keys)
        window = Window.partitionBy(*partition_cols).orderBy(*self.order)
        df = self.numbered.withColumns(
            {name: fn.within(window) for name, fn in window_fns.items()}
        )
        values = {name: F.col(name) for name in window_fns}
        if self.any_sliced:
            df = df.join(self._carried(window_fns), partition_cols, "left")
            values = {
                name: window_fns[name].combine(partial, F.col("_carried")[name])
                for name, partial in values.items()
            }
        result = df.withColumns(
            {name: window_fns[name].finish(value) for name, value in values.items()}
        )
        return replace(self, numbered=result.drop("_carried"))

    def _carried(self, window_fns: dict[str, WindowFunction]) -> DataFrame:
        """Return one row per slice with the values carried over from the group's other slices."""
        summaries = (
            self.numbered.where(F.col(_SLICE).isNotNull())
            .groupBy(*self.keys, _SLICE)
            .agg(
                *(
                    fn.summary(F.struct(*self.order)).alias(name)
                    for name, fn in window_fns.items()
                )
            )
        )
        slice_window = Window.partitionBy(*self.keys).orderBy(_SLICE)
        carry = F.struct(
            *(
                fn.across(F.col(name), slice_window).alias(name)
                for name, fn in window_fns.items()
            )
        )
        return summaries.select(*self.keys, _SLICE, carry.alias("_carried"))


def build_ordered_groups(
    table: StagedTable, keys: Sequence[str], order_cols: Sequence[str]
) -> OrderedGroups:
    """Prepare rows for window functions, slicing groups that are too large for one task and have non-null keys."""
    df = table.rows
    row_limit = get_group_row_limit(table.rows.sparkSession)
    if table.count > row_limit:
        hot_keys = find_hot_keys(df, keys, row_limit)
        if hot_keys.count:
            sliced = _slice_by_range(
                df.join(hot_keys.join_side(), list(keys), "left_semi"),
                [*keys, *order_cols],
            )
            unsliced = df.join(hot_keys.join_side(), list(keys), "left_anti")
            return OrderedGroups(
                sliced.unionByName(unsliced, allowMissingColumns=True),
                keys,
                order_cols,
                any_sliced=True,
            )
    return build_unsliced_groups(df, keys, order_cols)


def build_unsliced_groups(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> OrderedGroups:
    """Like ``build_ordered_groups``, for when every group is known to fit in one task."""
    return OrderedGroups(df, keys, order_cols, any_sliced=False)


def build_global_group(df: DataFrame, order_cols: Sequence[str]) -> OrderedGroups:
    """Prepare a whole table for window functions as a single sliced group."""
    return OrderedGroups(
        _slice_by_range(df, order_cols), [], order_cols, any_sliced=True
    )


def build_presliced_groups(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], slice_id: Column
) -> OrderedGroups:
    """Like ``build_ordered_groups``, but ``slice_id`` gives each row's slice. Keys must be non-null."""
    return OrderedGroups(
        df.withColumn(_SLICE, F.coalesce(slice_id, F.lit(-1))),
        keys,
        order_cols,
        any_sliced=True,
    )


def _slice_by_range(df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    # Range partition bounds can differ between evaluations, so materialize the rows to keep slice IDs stable.
    return stage(
        df.repartitionByRange(*order_cols).withColumn(_SLICE, F.spark_partition_id())
    ).rows
