"""Build, incrementally refresh, roll up and select summary tables."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import combinations
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, try_divide

from martwright.functions.columns import ColumnNames, alias_columns, as_list, union_all
from martwright.functions.sketches import (
    combination_sketch,
    distinct_estimate,
    value_hash,
)
from martwright.operators.model import Measure
from martwright.operators.skew import broadcast_if_fits, join_lookup
from martwright.storage.scratch import materialize
from martwright.storage.sizes import estimate_task_count

ROW_COUNT = "row_count"


class SelectedAggregate(NamedTuple):
    """A selected summary table: its size, the row reads it saves across all grains, and the resulting total cost."""

    grain: str
    row_count: int
    benefit: int
    total_cost: int


def build_aggregate(
    df: DataFrame, grain: ColumnNames, measures: ColumnNames
) -> DataFrame:
    """Build a mergeable summary with ``row_count`` and each measure's ``_count``, ``_sum``, ``_min`` and ``_max``."""
    agg_exprs = [
        expr(f"{stat}(`{name}`) AS `{name}_{stat}`")
        for name in as_list(measures)
        for stat in ("count", "sum", "min", "max")
    ]
    return df.groupBy(*as_list(grain)).agg(count("*").alias(ROW_COUNT), *agg_exprs)


def refresh_aggregate(
    summary_df: DataFrame,
    inserted_df: DataFrame,
    deleted_df: DataFrame | None,
    base_df: DataFrame | None,
    grain: ColumnNames,
    measures: ColumnNames,
) -> DataFrame:
    """Incrementally apply inserted and deleted detail rows to a summary, dropping groups that become empty.

    Counts and sums are updated from the deltas alone. Min and max cannot be, so only groups whose min
    or max was deleted are recomputed from ``base_df``, the detail table after the changes. If there
    are no deletes, ``deleted_df`` and ``base_df`` may be None.
    """
    grain, measures = as_list(grain), as_list(measures)
    partial_dfs = [summary_df, build_aggregate(inserted_df, grain, measures)]
    merge_exprs = {ROW_COUNT: F.sum(ROW_COUNT)}
    for name in measures:
        merge_exprs[f"{name}_count"] = F.sum(f"{name}_count")
        for stat in ("sum", "min", "max"):
            value = expr(f"IF(sum(`{name}_count`) > 0, {stat}(`{name}_{stat}`), NULL)")
            merge_exprs[f"{name}_{stat}"] = value.cast(
                summary_df.schema[f"{name}_{stat}"].dataType
            )
    if deleted_df is None:
        return union_all(partial_dfs).groupBy(*grain).agg(*alias_columns(merge_exprs))

    additive_cols = [
        ROW_COUNT,
        *(f"{name}_{stat}" for name in measures for stat in ("count", "sum")),
    ]
    min_max_aliases = {
        f"{name}_{stat}": f"_gone_{name}_{stat}"
        for name in measures
        for stat in ("min", "max")
    }
    deleted_agg_df = build_aggregate(deleted_df, grain, measures).withColumnsRenamed(
        min_max_aliases
    )
    partial_dfs.append(
        deleted_agg_df.withColumns({name: -col(name) for name in additive_cols})
    )
    needs_recompute = reduce(
        or_,
        (
            F.max(alias) == merge_exprs[column]
            for column, alias in min_max_aliases.items()
        ),
    )
    merged_df = materialize(
        union_all(partial_dfs)
        .groupBy(*grain)
        .agg(
            *alias_columns(merge_exprs),
            needs_recompute.eqNullSafe(True).alias("_lost_extreme"),
        )
        .where(col(ROW_COUNT) > 0)
    )
    stale_groups_df = broadcast_if_fits(merged_df.where("_lost_extreme").select(*grain))
    recomputed_df = build_aggregate(
        join_lookup(base_df, stale_groups_df, grain, "left_semi"), grain, measures
    )
    return (
        merged_df.where("NOT _lost_extreme")
        .drop("_lost_extreme")
        .unionByName(recomputed_df)
    )


def rollup_aggregate(
    summary_df: DataFrame, by: ColumnNames, measures: Mapping[str, Measure]
) -> DataFrame:
    """Roll up a summary to a coarser grain, with the same result as aggregating the detail rows."""
    return summary_df.groupBy(*as_list(by)).agg(
        *(_rollup_measure(m).alias(name) for name, m in measures.items())
    )


def enumerate_grains(dimensions: Sequence[str]) -> list[tuple[str, ...]]:
    """Return every non-empty subset of the dimensions."""
    return [
        grain
        for size in range(len(dimensions))
        for grain in combinations(dimensions, size + 1)
    ]


def grain_name(grain: Sequence[str]) -> str:
    return ",".join(sorted(grain))


def compute_aggregate_sizes(
    df: DataFrame,
    grains: Sequence[Sequence[str]],
    exact: bool = True,
    large: ColumnNames = (),
) -> DataFrame:
    """Return the summary's ``row_count``, ``fact_rows`` and the ``reduction`` ratio for each ``grain``.

    Null is treated as a value. If ``exact`` is False, counts come from sketches in one scan that shuffles no rows.
    Exact counts shuffle much less if ``large`` lists the dimensions whose cardinality grows with the data.
    """
    counts_df = (
        _compute_exact_sizes(df, grains, as_list(large))
        if exact
        else _estimate_sizes(df, grains)
    )
    stack_args = ", ".join(
        f"'{grain_name(grain)}', _size_{index}" for index, grain in enumerate(grains)
    )
    sizes_df = counts_df.selectExpr(
        f"stack({len(grains)}, {stack_args}) AS (grain, row_count)", "fact_rows"
    )
    return sizes_df.withColumn("reduction", try_divide("fact_rows", ROW_COUNT))


def choose_aggregates(
    sizes_df: DataFrame, max_aggregates: int
) -> list[SelectedAggregate]:
    """Greedily select the summaries that save the most row reads, given the result of ``compute_aggregate_sizes``.

    A grain's query cost is the row count of the smallest table that covers it: the fact table, or a selected
    summary with all its dimensions. This is the method of Harinarayan, Rajaraman and Ullman (SIGMOD 1996).
    """
    candidates = sorted(sizes_df.select("grain", ROW_COUNT, "fact_rows").collect())
    sizes = {grain: row_count for grain, row_count, _ in candidates}
    cost = {grain: fact_rows for grain, _, fact_rows in candidates}
    coverage = {
        grain: [g for g in sizes if set(g.split(",")) <= set(grain.split(","))]
        for grain in sizes
    }
    selected = []
    for _ in range(min(max_aggregates, len(sizes))):
        benefit = {
            grain: sum(max(cost[g] - sizes[grain], 0) for g in coverage[grain])
            for grain in coverage
        }
        best_grain = max(benefit, key=benefit.get)
        cost.update(
            {
                grain: min(cost[grain], sizes[best_grain])
                for grain in coverage.pop(best_grain)
            }
        )
        selected.append(
            SelectedAggregate(
                best_grain, sizes[best_grain], benefit[best_grain], sum(cost.values())
            )
        )
    return selected


def _rollup_measure(measure: Measure) -> Column:
    name = measure.column
    match measure.aggregate:
        case "count":
            return F.sum(f"{name}_count" if name else ROW_COUNT)
        case "sum" | "min" | "max" as stat:
            return expr(f"{stat}(`{name}_{stat}`)")
        case "avg":
            return try_divide(
                F.sum(f"{name}_sum").cast("double"), F.sum(f"{name}_count")
            )
    raise ValueError(
        f"{measure.aggregate} of {name} cannot be rolled up; use the detail or a sketch."
    )


def _compute_exact_sizes(
    df: DataFrame, grains: Sequence[Sequence[str]], large: list[str]
) -> DataFrame:
    """Compute exact row counts per grain, batching grains that have the same high-cardinality dimensions.

    Each batch's distinct rows are partitioned once by those dimensions, which co-locates rows that are
    equal at any of its grains. The low-cardinality dimensions bound the distinct rows per partition key.
    """
    dimensions = list(dict.fromkeys(name for grain in grains for name in grain))
    small_dims = [name for name in dimensions if name not in large]
    grain_batches = defaultdict(dict)
    for index, grain in enumerate(grains):
        grain_batches[tuple(name for name in large if name in grain)][index] = grain

    finest_grain_df = materialize(
        df.groupBy(*dimensions).agg(count("*").alias("_rows"))
    )
    count_dfs = [finest_grain_df.agg(F.sum("_rows").alias("fact_rows"))]
    for shared_dims, batch in grain_batches.items():
        batch_df = finest_grain_df.select(*shared_dims, *small_dims)
        if len(batch_df.columns) < len(dimensions):
            batch_df = batch_df.distinct()
        if shared_dims:
            # Scale the task count because each task holds one copy of its rows per grain.
            num_tasks = estimate_task_count(*[finest_grain_df] * len(batch))
            batch_df = (
                batch_df.repartition(num_tasks, *shared_dims)
                if num_tasks
                else batch_df.repartition(*shared_dims)
            )
        stack_args = ", ".join(
            ", ".join(
                [
                    str(index),
                    *(f"`{name}`" if name in grain else "NULL" for name in small_dims),
                ]
            )
            for index, grain in batch.items()
        )
        groups_df = batch_df.selectExpr(
            *shared_dims, f"stack({len(batch)}, {stack_args})"
        ).distinct()
        count_dfs.append(groups_df.groupBy(col("col0").alias("_number")).count())
    size_exprs = [
        expr(f"coalesce(max(IF(_number = {n}, count, NULL)), 0) AS _size_{n}")
        for n in range(len(grains))
    ]
    return union_all(count_dfs).agg(
        expr("coalesce(max(fact_rows), 0) AS fact_rows"), *size_exprs
    )


def _estimate_sizes(df: DataFrame, grains: Sequence[Sequence[str]]) -> DataFrame:
    dimensions = dict.fromkeys(name for grain in grains for name in grain)
    size_exprs = [
        distinct_estimate(combination_sketch(*g)).alias(f"_size_{n}")
        for n, g in enumerate(grains)
    ]
    hashed_df = df.select(*(value_hash(name).alias(name) for name in dimensions))
    return hashed_df.agg(count("*").alias("fact_rows"), *size_exprs)
