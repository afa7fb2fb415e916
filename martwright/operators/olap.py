"""OLAP queries over a data mart: slices, subtotals, rankings, shares and period comparisons."""

from collections.abc import Mapping, Sequence
from decimal import Decimal
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    desc,
    expr,
    grouping_id,
    inline,
    lit,
    max_by,
    min_by,
    rank,
    row_number,
    struct,
    try_divide,
    when,
)

from martwright.functions.calendar import Period, period_index, truncate_to_period
from martwright.functions.columns import ColumnNames, alias_columns, as_list, union_all
from martwright.operators.model import Measure, Star
from martwright.operators.ordered import (
    order_within_key,
    add_row_numbers,
    running_count,
)
from martwright.operators.skew import join_lookup, with_group_totals
from martwright.storage.scratch import materialize

TOTAL_MASK = "total_mask"


def star_query(
    star: Star,
    by: ColumnNames,
    measures: Mapping[str, Measure],
    where: Mapping[str, Sequence[object] | Column] | None = None,
    having: Column | str | None = None,
) -> DataFrame:
    """Aggregate a star schema's fact table by any of its attributes.

    ``where`` maps each attribute to its allowed values or a predicate; ``having`` filters the
    aggregated groups. Spark pushes attribute filters down to the dimension scans.
    """
    by, where = as_list(by), where or {}
    df = star.select(
        *by,
        *where,
        *(measure.column for measure in measures.values() if measure.column),
    )
    for attribute, criterion in where.items():
        df = df.where(
            criterion
            if isinstance(criterion, Column)
            else col(attribute).isin(*criterion)
        )
    agg_df = df.groupBy(*by).agg(
        *(measure.over_detail().alias(name) for name, measure in measures.items())
    )
    return agg_df if having is None else agg_df.where(having)


def subtotals(
    df: DataFrame, grouping_sets: Sequence[ColumnNames], measures: Mapping[str, Column]
) -> DataFrame:
    """Aggregate over multiple grouping sets in one pass.

    ``total_mask`` distinguishes a subtotal from a null member. It has one bit per column, set when the
    column is rolled up; the first column in ``grouping_sets`` has the most significant bit.
    """
    grouping_sets = [as_list(columns) for columns in grouping_sets]
    columns = list(dict.fromkeys(name for level in grouping_sets for name in level))
    return df.groupingSets(grouping_sets, *columns).agg(
        grouping_id().alias(TOTAL_MASK), *alias_columns(measures)
    )


def named_subtotals(
    df: DataFrame, levels: Mapping[str, ColumnNames], measures: Mapping[str, Column]
) -> DataFrame:
    """Compute ``subtotals``, labeling each level in ``level_name`` instead of returning the bitmask."""
    columns = list(
        dict.fromkeys(name for level in levels.values() for name in as_list(level))
    )
    label_exprs = []
    for name, level in levels.items():
        mask = sum(
            1 << bit
            for bit, column in enumerate(reversed(columns))
            if column not in as_list(level)
        )
        label_exprs.append(when(col(TOTAL_MASK) == mask, name))
    totals_df = subtotals(df, list(levels.values()), measures)
    return totals_df.select(
        coalesce(*label_exprs).alias("level_name"), *columns, *measures
    )


def subtotals_with_distinct(
    df: DataFrame,
    levels: Mapping[str, ColumnNames],
    sums: ColumnNames,
    distinct: str,
    count_name: str,
) -> DataFrame:
    """Compute named subtotals of the ``sums`` columns, with a distinct count of the ``distinct`` column.

    Rows are pre-aggregated per distinct value and level. If ``df`` is partitioned by ``distinct``, that
    step needs no shuffle, whereas grouping sets would shuffle every row once per level.
    """
    columns = list(
        dict.fromkeys(name for level in levels.values() for name in as_list(level))
    )
    level_structs = [
        struct(
            lit(name).alias("level_name"),
            *(
                when(lit(column in as_list(level)), df[column]).alias(column)
                for column in columns
            ),
        )
        for name, level in levels.items()
    ]
    sum_exprs = [F.sum(name).alias(name) for name in as_list(sums)]
    exploded_df = df.select(distinct, *as_list(sums), inline(array(*level_structs)))
    per_value_df = exploded_df.groupBy(distinct, "level_name", *columns).agg(*sum_exprs)
    return per_value_df.groupBy("level_name", *columns).agg(
        *sum_exprs, count(distinct).alias(count_name)
    )


def crosstab(
    df: DataFrame,
    by: ColumnNames,
    pivot_col: str,
    values: Sequence[str],
    measure: str,
    total: str | None = None,
) -> DataFrame:
    """Pivot the sum of ``measure`` into one column per entry in ``values``; empty cells are null.

    ``total`` names an extra column that sums over all values, including those not listed.
    """
    agg_exprs = {
        value: F.sum(when(col(pivot_col) == value, col(measure))) for value in values
    }
    if total:
        agg_exprs[total] = F.sum(measure)
    return df.groupBy(*as_list(by)).agg(*alias_columns(agg_exprs))


def drill_across(
    facts: Sequence[tuple[Star, Mapping[str, Measure]]], by: ColumnNames
) -> DataFrame:
    """Combine measures from multiple star schemas on their conformed attributes.

    Each fact table is aggregated separately first to avoid fan-out. Null attributes match each other,
    and a fact table with no rows in a group has null measures for that group.
    """
    union_df = union_all(star_query(star, by, measures) for star, measures in facts)
    measure_names = [name for _, measures in facts for name in measures]
    return union_df.groupBy(*as_list(by)).agg(
        *(F.max(name).alias(name) for name in measure_names)
    )


def aggregate_semi_additive(
    snapshot_df: DataFrame,
    by: ColumnNames,
    ts: str,
    period: Period,
    balance: str,
    aggregations: Mapping[str, Literal["first", "last", "average"]],
) -> DataFrame:
    """Aggregate a balance per group and ``period_start``, summing across entities but never across time.

    ``snapshot_df`` must have a row for every entity at every ``ts``, as a periodic snapshot does.
    """
    by = as_list(by)
    time_aggs = {
        "first": min_by(balance, "_at"),
        "last": max_by(balance, "_at"),
        "average": avg(balance),
    }
    return (
        snapshot_df.groupBy(*by, col(ts).alias("_at"))
        .agg(F.sum(balance).alias(balance))
        .groupBy(*by, truncate_to_period("_at", period).alias("period_start"))
        .agg(*(time_aggs[method].alias(name) for name, method in aggregations.items()))
    )


def top_n(
    df: DataFrame,
    by: ColumnNames,
    measure: str,
    n: int,
    tie_break: ColumnNames = (),
    ties: bool = False,
) -> DataFrame:
    """Return the top ``n`` rows per group by ``measure``, or with ``ties``, all rows with ``rank <= n``.

    ``place`` is the row number, with ties ordered by ``tie_break``. Spark applies the limit in each task
    before the shuffle, so no single task receives all of a large group. The number of rows tied for
    last place is unbounded, so they are found with a join and numbered in range-partitioned slices.
    """
    by, tie_break = as_list(by), as_list(tie_break)
    df = materialize(df) if ties else df
    window = Window.partitionBy(*by)
    top_df = df.withColumn(
        "place", row_number().over(window.orderBy(desc(measure), *tie_break))
    )
    top_df = top_df.where(col("place") <= n).withColumn(
        "rank", rank().over(window.orderBy(desc(measure)))
    )
    if not ties:
        return top_df
    join_keys = [*by, measure]
    tied_df = join_lookup(
        df,
        top_df.where(col("place") == n).select(*join_keys, "rank"),
        join_keys,
        "inner",
    )
    tied_df = (
        order_within_key(tied_df, join_keys, [*tie_break, "rank"])
        .scan(place=running_count())
        .rows()
    )
    return top_df.unionByName(
        tied_df.withColumn("place", expr("rank + place - 1")).where(col("place") > n)
    )


def compare_periods(
    df: DataFrame,
    keys: ColumnNames,
    ts: str,
    measure: str,
    offset: int,
    period: Period = "month",
) -> DataFrame:
    """Add ``prior_<measure>`` from ``offset`` calendar periods earlier, plus ``difference`` and ``growth``.

    ``df`` must have one row per key and period, so the number of periods bounds the window size.
    A missing period yields null rather than an adjacent period's value.
    """
    window = Window.partitionBy(*as_list(keys)).orderBy(period_index(ts, period))
    prior_col = f"prior_{measure}"
    return (
        df.withColumn(
            prior_col, F.max(measure).over(window.rangeBetween(-offset, -offset))
        )
        .withColumn("difference", col(measure) - col(prior_col))
        .withColumn("growth", safe_divide("difference", prior_col))
    )


def running_measure(
    df: DataFrame,
    keys: ColumnNames,
    ts: str,
    measure: str,
    output_col: str,
    period: Period = "month",
    reset: Period | None = None,
    span: int | None = None,
) -> DataFrame:
    """Add a running total that restarts each ``reset`` period, or a rolling total over ``span`` periods.

    ``df`` must have one row per key and period, so the number of periods bounds the window size.
    ``span`` counts calendar periods rather than rows, so gaps never extend the window to older periods.
    """
    partition_cols = [
        *as_list(keys),
        *([truncate_to_period(ts, reset)] if reset else []),
    ]
    frame_start = Window.unboundedPreceding if span is None else 1 - span
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(period_index(ts, period))
        .rangeBetween(frame_start, 0)
    )
    return df.withColumn(output_col, F.sum(measure).over(window))


def share_of_parent(
    df: DataFrame, parents: Mapping[str, ColumnNames], measure: str
) -> DataFrame:
    """Add each row's share of its parent's total, or null if that total is zero.

    ``parents`` maps each output column to the key columns of its parent group.
    """
    result_df = df
    for name, parent_key in parents.items():
        totals_df = with_group_totals(result_df, parent_key, _total=F.sum(measure))
        result_df = totals_df.withColumn(name, safe_divide(measure, "_total")).drop(
            "_total"
        )
    return result_df


def pareto_classes(
    df: DataFrame,
    measure: str,
    tie_break: ColumnNames,
    classes: Mapping[str, Decimal | None],
    output_col: str,
) -> DataFrame:
    """Rank rows by a positive ``measure`` and classify them by cumulative share of its total.

    Each row gets the first of ``classes`` whose threshold exceeds the cumulative share of the preceding
    rows; the last class has a threshold of None. Also adds ``place`` and ``cumulative_share``.
    """
    ranked_df = add_row_numbers(
        df, [desc(measure), *as_list(tie_break)], "place", running=measure
    )
    running_col = f"running_{measure}"
    total_col = f"total_{measure}"
    preceding_sum = col(running_col) - col(measure)
    label_exprs = [
        (
            lit(label)
            if threshold is None
            else when(preceding_sum < col(total_col) * lit(threshold), label)
        )
        for label, threshold in classes.items()
    ]
    share = safe_divide(running_col, total_col).alias("cumulative_share")
    return ranked_df.select(
        *df.columns, "place", share, coalesce(*label_exprs).alias(output_col)
    )


def safe_divide(numerator: str, denominator: str) -> Column:
    """Divide two exact totals as doubles, returning null if the denominator is zero."""
    return try_divide(col(numerator).cast("double"), col(denominator).cast("double"))
