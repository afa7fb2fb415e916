"""Skew-tolerant window functions that do not need all rows of a key in one task.

A Spark window sorts each key in a single task. Here non-hot keys use a standard window, while the
rows of a hot key are range-partitioned into slices. Each slice is windowed independently and merged
with a carry value from the preceding or following slices, so the result matches a standard window exactly.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    element_at,
    greatest,
    lag,
    last,
    lead,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    split,
    struct,
    when,
)
from pyspark.sql.types import ArrayType

from martwright.functions.columns import ColumnOrName, ColumnNames, as_column, as_list
from martwright.operators.skew import (
    with_hot_key_totals,
    join_lookup,
    split_hot_keys,
    with_window_totals,
)
from martwright.session import get_shuffle_partitions
from martwright.storage.scratch import materialize

WindowFunction = Callable[[Column, WindowSpec], Column]
CombineFunction = Callable[[Column, Column], Column]

_SLICE_COLUMN = "_slice"
# monotonically_increasing_id() is the partition ID followed by 33 bits of row position.
_POSITION_BITS = 33


@dataclass(frozen=True)
class Scan:
    """A window function over ``value``, decomposed so that it can be computed per slice.

    ``over`` applies the function over an ordered window. ``condense`` aggregates a slice, given its
    values and sort key, to the single value that other slices need. ``across`` computes each slice's
    carry from those aggregates, and ``merge`` combines the slice-local result with that carry.
    """

    value: Column
    over: WindowFunction
    condense: CombineFunction
    across: WindowFunction
    merge: CombineFunction


def lag_scan(value: ColumnOrName) -> Scan:
    """Build a scan for the previous row's value. Values must be non-null; wrap nullable ones in a struct."""
    return _offset_scan(value, lag, max_by)


def lead_scan(value: ColumnOrName) -> Scan:
    """Build a scan for the next row's value. Values must be non-null; wrap nullable ones in a struct."""
    return _offset_scan(value, lead, min_by)


def running_sum(value: ColumnOrName) -> Scan:
    return _cumulative_scan(
        value, F.sum, merge=lambda local, carry: coalesce(local + carry, local, carry)
    )


def running_count() -> Scan:
    """Build a scan for the 1-based row number within each key."""
    return running_sum(lit(1))


def running_min(value: ColumnOrName) -> Scan:
    return _cumulative_scan(value, F.min, merge=least)


def running_max(value: ColumnOrName, include_own: bool = True) -> Scan:
    scan = _cumulative_scan(value, F.max, merge=greatest)
    return scan if include_own else replace(scan, over=scan.across)


def last_non_null(value: ColumnOrName) -> Scan:
    """Build a forward-fill scan: the last non-null value up to and including the current row."""
    scan = _cumulative_scan(value, partial(last, ignorenulls=True), merge=coalesce)
    return replace(
        scan,
        condense=lambda values, sort_key: max_by(
            values, when(values.isNotNull(), sort_key)
        ),
    )


def _offset_scan(
    value: ColumnOrName,
    offset_fn: Callable[[Column], Column],
    boundary_fn: CombineFunction,
) -> Scan:
    def apply_offset(values: Column, window: WindowSpec) -> Column:
        return offset_fn(values).over(window)

    return Scan(
        as_column(value),
        apply_offset,
        condense=boundary_fn,
        across=apply_offset,
        merge=coalesce,
    )


def _cumulative_scan(
    value: ColumnOrName, agg_fn: Callable[[Column], Column], merge: CombineFunction
) -> Scan:
    def agg_up_to(frame_end: int) -> WindowFunction:
        return lambda values, window: agg_fn(values).over(
            window.rowsBetween(Window.unboundedPreceding, frame_end)
        )

    return Scan(
        as_column(value),
        agg_up_to(0),
        lambda values, _: agg_fn(values),
        across=agg_up_to(-1),
        merge=merge,
    )


@dataclass(frozen=True)
class OrderedRows:
    """Rows in ascending order within each key, created by ``order_within_key``. Chained steps share one shuffle."""

    key: list[str]
    order: list[str]
    ordinary: DataFrame
    sliced: DataFrame | None

    def scan(self, **scans: Scan) -> "OrderedRows":
        """Add or replace one column per scan."""
        window = Window.partitionBy(*self.key).orderBy(*self.order)
        non_hot_df = self.ordinary.withColumns(
            {name: s.over(s.value, window) for name, s in scans.items()}
        )
        sliced_df = None if self.sliced is None else self._scan_slices(scans)
        return replace(self, ordinary=non_hot_df, sliced=sliced_df)

    def totals(self, **agg_exprs: Column) -> "OrderedRows":
        """Add aggregates computed over all rows with the same key."""
        sliced_df = (
            None
            if self.sliced is None
            else with_hot_key_totals(self.sliced, self.key, agg_exprs)
        )
        return replace(
            self,
            ordinary=with_window_totals(self.ordinary, self.key, agg_exprs),
            sliced=sliced_df,
        )

    def join(self, lookup_df: DataFrame) -> "OrderedRows":
        """Inner-join a table with one row per key, broadcasting its few hot-key rows to avoid a reshuffle."""
        sliced_df = self.sliced
        if sliced_df is not None:
            hot_keys_df = broadcast(sliced_df.select(*self.key).distinct())
            sliced_df = sliced_df.join(
                broadcast(lookup_df.join(hot_keys_df, self.key, "left_semi")), self.key
            )
        return replace(
            self, ordinary=self.ordinary.join(lookup_df, self.key), sliced=sliced_df
        )

    def where(self, condition: Column | str) -> "OrderedRows":
        """Filter rows by ``condition``; subsequent scans see only the matching rows."""
        sliced_df = None if self.sliced is None else self.sliced.where(condition)
        return replace(self, ordinary=self.ordinary.where(condition), sliced=sliced_df)

    def rows(self) -> DataFrame:
        if self.sliced is None:
            return self.ordinary
        return self.ordinary.unionByName(self.sliced.drop(_SLICE_COLUMN))

    def _scan_slices(self, scans: Mapping[str, Scan]) -> DataFrame:
        carry_scans = {f"_carry_{name}": scan for name, scan in scans.items()}
        sort_key = struct(*self.order)
        carry_window = Window.partitionBy(*self.key).orderBy(_SLICE_COLUMN)
        carry_df = (
            self.sliced.groupBy(*self.key, _SLICE_COLUMN)
            .agg(
                *(
                    scan.condense(scan.value, sort_key).alias(carry)
                    for carry, scan in carry_scans.items()
                )
            )
            .withColumns(
                {
                    carry: scan.across(col(carry), carry_window)
                    for carry, scan in carry_scans.items()
                }
            )
        )
        slice_window = Window.partitionBy(*self.key, _SLICE_COLUMN).orderBy(*self.order)
        merge_exprs = {
            name: scan.merge(scan.over(scan.value, slice_window), col(carry))
            for (name, scan), carry in zip(scans.items(), carry_scans)
        }
        # Safe to broadcast: each key spans contiguous slices, so there are at most (hot keys + slices) carry rows.
        joined_df = join_lookup(
            self.sliced, broadcast(carry_df), [*self.key, _SLICE_COLUMN]
        )
        return joined_df.withColumns(merge_exprs).drop(*carry_scans)


def order_within_key(
    df: DataFrame, key: ColumnNames, order_by: ColumnNames, distinct: bool = False
) -> OrderedRows:
    """Prepare ``df`` for scans over each ``key``, sorted by ``order_by`` ascending with nulls first.

    With ``distinct``, rows are also deduplicated; for non-hot keys this reuses the same shuffle.
    """
    key, order_by = as_list(key), as_list(order_by)
    non_hot_df, hot_df = split_hot_keys(df, key)
    if distinct:
        non_hot_df = non_hot_df.repartition(*key).distinct()
    if hot_df is not None:
        hot_df = hot_df.distinct() if distinct else hot_df
        partitioned_df = hot_df.repartitionByRange(
            get_shuffle_partitions(df.sparkSession), *key, *order_by
        )
        # Range bounds are sampled, so materialize the slices to keep them stable across multiple reads.
        hot_df = materialize(
            partitioned_df.withColumn(_SLICE_COLUMN, spark_partition_id())
        )
    return OrderedRows(key, order_by, non_hot_df, hot_df)


def add_row_numbers(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    output_col: str,
    after: int = 0,
    running: str | None = None,
) -> DataFrame:
    """Number all rows from ``after + 1`` in the total order ``order_by``, without a single-task sort.

    Each range partition of a distributed sort is numbered locally, and only one summary row per
    partition is collected. ``running`` names a non-null column to sum in the same order, which adds
    ``running_<column>`` and ``total_<column>``.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    position = monotonically_increasing_id().bitwiseAND(2**_POSITION_BITS - 1)
    indexed_df = materialize(
        sorted_df.withColumns(
            {_SLICE_COLUMN: spark_partition_id(), output_col: position}
        )
    )
    stats_df = indexed_df.groupBy(_SLICE_COLUMN).agg(
        count("*").alias("size"), F.sum(running or lit(0)).alias("sum")
    )
    stats = {row[_SLICE_COLUMN]: row for row in stats_df.collect()}

    def build_offsets(field: str, start: int) -> Column:
        """Return an array of the prefix sums of ``field`` before each partition, followed by the grand total."""
        values = (
            stats[n][field] if n in stats else 0
            for n in range(max(stats, default=0) + 1)
        )
        offsets_csv = ",".join(
            str(total) for total in accumulate(values, initial=start)
        )
        return split(lit(offsets_csv), ",").cast(
            ArrayType(stats_df.schema[field].dataType)
        )

    new_columns = {
        output_col: build_offsets("size", after + 1)[col(_SLICE_COLUMN)]
        + col(output_col)
    }
    if running:
        prefix_sums = build_offsets("sum", 0)
        local_sum = F.sum(running).over(
            Window.partitionBy(_SLICE_COLUMN).orderBy(output_col)
        )
        new_columns[f"running_{running}"] = prefix_sums[col(_SLICE_COLUMN)] + local_sum
        new_columns[f"total_{running}"] = element_at(prefix_sums, -1)
    return indexed_df.withColumns(new_columns).drop(_SLICE_COLUMN)
