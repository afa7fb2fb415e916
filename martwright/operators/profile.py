"""Data profiling: column statistics, functional dependencies, frequent values and sampling."""

from collections.abc import Mapping, Sequence
from itertools import combinations, permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    inline,
    lit,
    rpad,
    split_part,
    struct,
    substring_index,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType, TimestampNTZType

from martwright.functions.columns import ColumnNames, as_list, union_all
from martwright.functions.sketches import distinct_estimate, distinct_sketch


def profile_columns(
    df: DataFrame, columns: Sequence[str] | None = None, exact: bool = True
) -> DataFrame:
    """Return each column's ``row_count``, ``null_count``, ``distinct_count``, and min and max as strings.

    If ``exact`` is False, distinct counts are estimated from sketches, and profiling takes a single
    scan that shuffles no input rows.
    """
    columns = list(columns or df.columns)
    agg_exprs = [count("*").alias("_rows")]
    column_structs = []
    for index, name in enumerate(columns):
        data_type = df.schema[name].dataType
        agg_exprs += [count(name).alias(f"_filled_{index}")]
        agg_exprs += [
            F.min(name).alias(f"_min_{index}"),
            F.max(name).alias(f"_max_{index}"),
        ]
        fields = [
            lit(name).alias("column_name"),
            col("_rows").alias("row_count"),
            expr(f"_rows - _filled_{index} AS null_count"),
            _cast_to_string(col(f"_min_{index}"), data_type).alias("min_value"),
            _cast_to_string(col(f"_max_{index}"), data_type).alias("max_value"),
        ]
        if not exact:
            agg_exprs.append(
                distinct_estimate(distinct_sketch(name)).alias(f"_distinct_{index}")
            )
            fields.append(col(f"_distinct_{index}").alias("distinct_count"))
        column_structs.append(struct(*fields))
    profile_df = df.agg(*agg_exprs).select(inline(array(*column_structs)))
    if not exact:
        return profile_df
    long_df = df.select(*(col(name).cast("string") for name in columns)).unpivot(
        [], columns, "column_name", "_value"
    )
    counts_df = (
        long_df.dropna()
        .distinct()
        .groupBy("column_name")
        .agg(count("*").alias("distinct_count"))
    )
    return profile_df.join(counts_df, "column_name", "left").fillna(0, "distinct_count")


def measure_dependencies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Measure violations of the functional dependency ``lhs_column -> rhs_column`` for each ordered pair.

    ``lhs_values`` counts distinct left values, ``violating_values`` counts those with multiple right
    values, and ``rows_to_remove`` is the fewest rows to delete for the dependency to hold. Null is
    treated as a value. Each column pair is counted once and reused for both directions.
    """
    stack_args = ", ".join(
        f"'{a}', '{b}', `{a}`, `{b}`" for a, b in combinations(columns, 2)
    )
    pair_count = len(columns) * (len(columns) - 1) // 2
    lhs_stats_df = (
        df.select(*(col(name).cast("string") for name in columns))
        .selectExpr(f"stack({pair_count}, {stack_args}) AS (a, b, a_value, b_value)")
        .groupBy("a", "b", "a_value", "b_value")
        .count()
        .selectExpr(
            "stack(2, a, b, a_value, b, a, b_value) AS (lhs_column, rhs_column, lhs_value)",
            "count",
        )
        .groupBy("lhs_column", "rhs_column", "lhs_value")
        .agg(expr("count(*) AS variants"), expr("sum(count) - max(count) AS surplus"))
    )
    # Add a placeholder row with null counts so that every pair appears even if the input is empty.
    pairs_sql = ", ".join(f"('{a}', '{b}')" for a, b in permutations(columns, 2))
    all_pairs_df = df.sparkSession.sql(
        f"VALUES {pairs_sql} AS pairs(lhs_column, rhs_column)"
    )
    return (
        union_all([lhs_stats_df, all_pairs_df])
        .groupBy("lhs_column", "rhs_column")
        .agg(
            expr("count(variants) AS lhs_values"),
            expr("count_if(variants > 1) AS violating_values"),
            expr("coalesce(sum(surplus), 0) AS rows_to_remove"),
        )
        .withColumn("holds", col("rows_to_remove") == 0)
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_support: float
) -> DataFrame:
    """Find values, including null, with a relative frequency of at least ``min_support`` in same-typed columns.

    Returns ``key_column``, ``key_value``, ``value_rows`` and ``table_rows``, all exact. The first pass
    uses ``2 / min_support`` counters per column to find candidates with no false negatives; the second
    counts only those candidates. The shuffle stays minimal even with billions of distinct values.
    """
    df = df.select(*columns)
    candidates = df.freqItems(columns, min_support / 2).first()
    column_structs = []
    for name, values in zip(columns, candidates):
        is_candidate = col(name).isNull() | col(name).isin(
            [v for v in values if v is not None]
        )
        value = when(is_candidate, col(name)).alias("key_value")
        column_structs.append(
            struct(
                lit(name).alias("key_column"), is_candidate.alias("_candidate"), value
            )
        )
    return (
        df.select(inline(array(*column_structs)))
        .groupBy("key_column", "_candidate", "key_value")
        .agg(count("*").alias("value_rows"))
        .withColumn(
            "table_rows", expr("sum(value_rows) OVER (PARTITION BY key_column)")
        )
        .where(
            col("_candidate") & (col("value_rows") >= col("table_rows") * min_support)
        )
        .drop("_candidate")
    )


def sample_groups(
    df: DataFrame, key: ColumnNames, inverse_rate: int, seed: int = 0
) -> DataFrame:
    """Sample whole key groups with probability ``1 / inverse_rate``, adding ``inverse_rate`` as ``weight``.

    Selection depends only on a hash of the key and seed, so the sample is deterministic, needs no
    shuffle, and selects the same keys in every table that shares them.
    """
    hash_threshold = 2**64 // inverse_rate - 2**63 - 1
    sampled_df = df.where(xxhash64(lit(seed), *as_list(key)) <= hash_threshold)
    return sampled_df.withColumn("weight", lit(inverse_rate))


def _cast_to_string(value: Column, data_type: DataType) -> Column:
    """Cast to string, padding timestamps to six fractional digits because a plain cast trims trailing zeros."""
    text = value.cast("string")
    if isinstance(data_type, TimestampNTZType):
        fraction = rpad(split_part(text, lit("."), lit(2)), 6, "0")
        return concat(substring_index(text, ".", 1), lit("."), fraction)
    return text


def measure_column_overlaps(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``child_column`` and ``parent_column`` pairs, named ``table.column``, that share a non-null value.

    Each pair has the distinct counts ``child_values``, ``parent_values`` and ``shared_values``, the child's
    ``orphan_rows``, and ``parent_unique``. All columns must have the same type. Values are pre-aggregated by
    the set of columns containing them, so pairs are generated from those few aggregates rather than per value.
    """
    long_df = union_all(
        df.unpivot([], df.columns, "name", "value").withColumn(
            "name", concat(lit(f"{table}."), "name")
        )
        for table, df in tables.items()
    )
    counts_df = long_df.dropna().groupBy("value", "name").count()
    col_sets_df = counts_df.groupBy("value").agg(
        array_sort(collect_list(struct("name", "count"))).alias("holders")
    )
    exploded_df = col_sets_df.selectExpr(
        "holders.name AS parents", "inline(holders) AS (child_column, rows)"
    )
    totals_df = exploded_df.groupBy("parents", "child_column").agg(
        count("*").alias("values"), F.sum("rows").alias("rows")
    )
    grouped_pairs = totals_df.withColumn("parent_column", explode("parents")).groupBy(
        "child_column", "parent_column"
    )
    # A column's largest overlap is with itself, so the window maximum gives the column's own totals.
    child_window = "OVER (PARTITION BY child_column)"
    parent_window = "OVER (PARTITION BY parent_column)"
    return (
        grouped_pairs.agg(
            F.sum("values").alias("shared_values"), F.sum("rows").alias("rows")
        )
        .selectExpr(
            "child_column",
            "parent_column",
            "shared_values",
            f"max(shared_values) {child_window} AS child_values",
            f"max(shared_values) {parent_window} AS parent_values",
            f"max(rows) {child_window} - rows AS orphan_rows",
            f"max(child_column = parent_column AND rows = shared_values) {parent_window} AS parent_unique",
        )
        .where("child_column != parent_column")
    )
