"""Skew-tolerant window functions over ordered groups.

Spark processes each window partition in a single task. That is the cheapest option for groups
without skew, so they use a standard window. Groups with hot keys are range-partitioned into sorted
slices. Each slice is windowed separately, then combined with one-row summaries of the other slices.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from claimhouse.functions.naming import quoted
from claimhouse.operators.numbering import POSITION, SLICE_ID, range_partition_rows
from claimhouse.operators.skew import HotKeys
from claimhouse.runtime.session import get_shuffle_partitions

_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class WindowMeasure:
    """A window calculation that can be computed per slice and then merged.

    ``within`` evaluates the window over one slice, and ``summary`` aggregates a slice to one value.
    ``across`` derives each slice's carry-over value from the summary column, and ``combine`` merges
    that with the local result from ``within``.
    """

    within: Callable[[WindowSpec], Column]
    summary: Column
    across: Callable[[str, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def row_number() -> WindowMeasure:
    """Return a measure for the 1-based row number within each group."""
    return running_sum(F.lit(1))


def running_sum(value: Column | str) -> WindowMeasure:
    """Return a measure for the group's cumulative sum through the current row, ignoring nulls."""
    return WindowMeasure(
        within=lambda window: F.sum(value).over(window.rowsBetween(*_CUMULATIVE_FRAME)),
        summary=F.sum(value),
        across=lambda summary_column, window: F.sum(summary_column).over(
            window.rowsBetween(*_PRECEDING_FRAME)
        ),
        combine=lambda local_sum, offset: F.coalesce(
            local_sum + offset, local_sum, offset
        ),
    )


def group_sum(value: Column | str) -> WindowMeasure:
    """Return a measure for the sum over the entire group, ignoring nulls."""
    return WindowMeasure(
        within=lambda window: F.sum(value).over(window.rowsBetween(*_UNBOUNDED_FRAME)),
        summary=F.sum(value),
        across=lambda summary_column, window: group_sum(summary_column).within(window),
        combine=lambda local_sum, group_total: group_total,
    )


def previous_non_null(column: str) -> WindowMeasure:
    """Return a measure for the nearest preceding non-null value of ``column`` in the group."""
    return WindowMeasure(
        within=lambda window: F.last(column, True).over(
            window.rowsBetween(*_PRECEDING_FRAME)
        ),
        summary=F.max_by(column, _position_if_not_null(column)),
        across=lambda summary_column, window: previous_non_null(summary_column).within(
            window
        ),
        combine=F.coalesce,
    )


def next_non_null(column: str) -> WindowMeasure:
    """Return a measure for the nearest following non-null value of ``column`` in the group."""
    return WindowMeasure(
        # Use lead() because an unbounded following frame would be rescanned for every row.
        within=lambda window: F.expr(f"lead({quoted(column)}) IGNORE NULLS").over(
            window
        ),
        summary=F.min_by(column, _position_if_not_null(column)),
        across=lambda summary_column, window: next_non_null(summary_column).within(
            window
        ),
        combine=F.coalesce,
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by key and ordered within each group. Null keys form a group of their own."""

    keys: Sequence[str]
    order: Sequence[Column | str]
    ordinary: DataFrame
    sliced: DataFrame | None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[Column | str],
        hot_keys: HotKeys,
    ) -> OrderedGroups:
        """Group rows by ``keys``, range-partitioning the groups in ``hot_keys`` into slices."""
        if not hot_keys:
            return cls(keys, order_by, df, None)
        is_hot = hot_keys.include(keys)
        sliced = range_partition_rows(df.filter(is_hot), [*keys, *order_by])
        return cls(keys, order_by, df.filter(~is_hot), sliced)

    def add(self, **measures: WindowMeasure) -> OrderedGroups:
        """Add one column per measure. Subsequent calls can reference these columns."""
        window = Window.partitionBy(*self.keys).orderBy(*self.order)
        columns = {name: measure.within(window) for name, measure in measures.items()}
        sliced = (
            None
            if self.sliced is None
            else _add_measures_by_slice(self.sliced, self.keys, measures)
        )
        return replace(self, ordinary=self.ordinary.withColumns(columns), sliced=sliced)

    def rows(self) -> DataFrame:
        """Return all rows, including the measure columns added so far."""
        if self.sliced is None:
            return self.ordinary
        return self.ordinary.unionByName(self.sliced.drop(SLICE_ID, POSITION))


def _add_measures_by_slice(
    sliced: DataFrame, keys: Sequence[str], measures: dict[str, WindowMeasure]
) -> DataFrame:
    slice_keys = [*keys, SLICE_ID]
    slice_window = Window.partitionBy(*slice_keys).orderBy(POSITION)
    group_window = Window.partitionBy(*keys).orderBy(SLICE_ID)
    summaries = sliced.groupBy(*slice_keys).agg(
        *(m.summary.alias(name) for name, m in measures.items())
    )
    carry_over = summaries.select(
        F.struct(*slice_keys).alias("_part"),
        *(
            m.across(name, group_window).alias(f"_carried_{name}")
            for name, m in measures.items()
        ),
    )
    # Hash partitioning on the slice id would put several slices in one task and leave others empty.
    repartitioned = sliced.repartitionById(
        get_shuffle_partitions(sliced.sparkSession), SLICE_ID
    )
    local_results = repartitioned.withColumns(
        {name: m.within(slice_window) for name, m in measures.items()}
    )
    # Safe to broadcast: slices are ranges, so summary rows < hot keys + shuffle partitions.
    return local_results.join(
        F.broadcast(carry_over), F.struct(*slice_keys) == F.col("_part")
    ).select(
        *sliced.columns,
        *(
            measure.combine(F.col(name), F.col(f"_carried_{name}")).alias(name)
            for name, measure in measures.items()
        ),
    )


def _position_if_not_null(column: str) -> Column:
    return F.when(F.col(column).isNotNull(), F.col(POSITION))
