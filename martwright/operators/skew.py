"""Skew-tolerant joins and aggregations for data with hot keys."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, lit, octet_length
from pyspark.sql.types import AtomicType, BinaryType, StringType

from martwright.functions.columns import ColumnNames, alias_columns, as_list, union_all
from martwright.session import get_shuffle_partitions
from martwright.settings import BROADCAST_BYTES, HOT_KEY_ROWS
from martwright.storage.scratch import materialize, materialize_with_metrics
from martwright.storage.sizes import requires_exchange, estimate_task_count

# A hot key has more than 1/N of all rows, where N is the larger of this value and the shuffle partition count.
_HOT_KEY_SHARE_DIVISOR = 1000
# Expected number of sampled rows for a key exactly at the hot-key threshold.
_SAMPLE_HITS = 100
_WORD_BYTES = 8


def broadcast_if_fits(side: DataFrame) -> DataFrame:
    """Materialize and measure a derived join input, adding a broadcast hint only if it is small enough.

    Spark cannot predict that, for example, a batch changes only a few keys, and would shuffle the entire
    other side before finding out. An input above the size threshold uses a regular shuffle join.
    """
    row_bytes = lit(_WORD_BYTES * (len(side.columns) + 1))
    for field in side.schema:
        if isinstance(field.dataType, StringType | BinaryType) or not isinstance(
            field.dataType, AtomicType
        ):
            row_bytes += coalesce(octet_length(col(field.name).cast("string")), lit(0))
    side, metrics = materialize_with_metrics(side, size=F.sum(row_bytes))
    return (
        broadcast(side)
        if (metrics["size"] or 0) <= BROADCAST_BYTES.of(side.sparkSession)
        else side
    )


def hint_shuffle_join(side: DataFrame) -> DataFrame:
    """Hint a sort-merge join to avoid broadcasting an exploded input; Spark knows only its pre-explode size."""
    return side.hint("merge")


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, on: ColumnNames, how: str = "left"
) -> DataFrame:
    """Join detail rows to a lookup table with one row per key, using null-safe equality.

    Prefer this to a plain join when ``lookup_df`` was just aggregated by the join key. A plain join
    reuses that shuffle, and adaptive query execution splits a skewed partition only if both sides are
    shuffled for the join itself, as they are for a null-safe condition.
    """
    key_aliases = {name: f"_other_{name}" for name in as_list(on)}
    condition = " AND ".join(
        f"`{name}` <=> `{alias}`" for name, alias in key_aliases.items()
    )
    return df.join(
        lookup_df.withColumnsRenamed(key_aliases), F.expr(condition), how
    ).drop(*key_aliases.values())


def find_missing_keys(
    df: DataFrame, reference_df: DataFrame, key: ColumnNames
) -> DataFrame:
    """Return the distinct non-null keys in ``df`` that are missing from ``reference_df``.

    Uses a single aggregation because Spark may push an anti join below the deduplication step
    and then shuffle every row of a hot key.
    """
    key = as_list(key)
    flagged_df = df.select(*key, lit(False).alias("_is_known")).union(
        reference_df.select(*key, lit(True))
    )
    keys_df = (
        flagged_df.dropna().groupBy(*key).agg(F.max("_is_known").alias("_is_known"))
    )
    return keys_df.where("NOT _is_known").select(*key)


def find_hot_keys(df: DataFrame, key: ColumnNames) -> DataFrame | None:
    """Return the keys with too many rows for one task, or None if there are none.

    A hot key must exceed a fixed share of all rows, which bounds the number of hot keys. Detection
    samples the key columns; sampling error affects only how a key is processed and never drops it.
    """
    key = as_list(key)
    row_threshold = HOT_KEY_ROWS.of(df.sparkSession)
    fraction = min(1.0, _SAMPLE_HITS / row_threshold)
    counts_df = (
        df.select(*key)
        .sample(fraction, seed=0)
        .groupBy(*key)
        .agg(count("*").alias("_hits"))
    )
    candidates_df = counts_df.where(col("_hits") > row_threshold * fraction)
    if candidates_df.isEmpty():
        return None
    cutoff = counts_df.agg(
        F.sum("_hits")
        / max(_HOT_KEY_SHARE_DIVISOR, get_shuffle_partitions(df.sparkSession))
    ).scalar()
    hot_keys_df, metrics = materialize_with_metrics(
        candidates_df.where(col("_hits") > cutoff).select(*key), keys=count("*")
    )
    return hot_keys_df if metrics["keys"] else None


def split_hot_keys(
    df: DataFrame, key: ColumnNames
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into non-hot-key rows and hot-key rows; the latter is None if there are no hot keys."""
    hot_keys_df = find_hot_keys(df, key)
    if hot_keys_df is None:
        return df, None
    # Both outputs read the input, so materialize it to avoid recomputing upstream joins and aggregations.
    df = materialize(df) if requires_exchange(df) else df
    hot_keys_df = broadcast(hot_keys_df)
    return join_lookup(df, hot_keys_df, key, "left_anti"), join_lookup(
        df, hot_keys_df, key, "left_semi"
    )


def repartition_by_key(
    key: ColumnNames, *dfs: DataFrame, origin: DataFrame | None = None
) -> list[DataFrame]:
    """Repartition by ``key`` so that deduplication and a subsequent join or aggregation share one shuffle.

    If any key is hot, the inputs are returned unchanged, so each step's own shuffle can distribute its rows.
    Pass ``origin`` to detect hot keys in a cheaper source from which the inputs were derived row by row.
    Steps that share a shuffle also share task memory, so the partition count scales with the input size.
    """
    key, source_dfs = as_list(key), dfs if origin is None else [origin]
    if find_hot_keys(union_all(df.select(*key) for df in source_dfs), key) is not None:
        return list(dfs)
    num_partitions = estimate_task_count(*dfs)
    return [
        df.repartition(num_partitions, *key) if num_partitions else df.repartition(*key)
        for df in dfs
    ]


def deduplicate_for_join(df: DataFrame, key: ColumnNames) -> DataFrame:
    """Drop duplicate rows ahead of a join or aggregation on ``key``."""
    return repartition_by_key(key, df)[0].distinct()


def with_group_totals(
    df: DataFrame, key: ColumnNames, **agg_exprs: Column
) -> DataFrame:
    """Add per-key aggregates to each row, equivalent to ``expr.over(Window.partitionBy(key))``."""
    non_hot_df, hot_df = split_hot_keys(df, key)
    result_df = with_window_totals(non_hot_df, key, agg_exprs)
    return (
        result_df
        if hot_df is None
        else result_df.unionByName(with_hot_key_totals(hot_df, key, agg_exprs))
    )


def with_window_totals(
    non_hot_df: DataFrame, key: ColumnNames, agg_exprs: dict[str, Column]
) -> DataFrame:
    window = Window.partitionBy(*as_list(key))
    return non_hot_df.withColumns(
        {name: expr.over(window) for name, expr in agg_exprs.items()}
    )


def with_hot_key_totals(
    hot_df: DataFrame, key: ColumnNames, agg_exprs: dict[str, Column]
) -> DataFrame:
    """Add per-key aggregates to hot rows from ``split_hot_keys``. Hot keys are few, so a broadcast avoids a shuffle."""
    return join_lookup(
        hot_df,
        broadcast(hot_df.groupBy(*as_list(key)).agg(*alias_columns(agg_exprs))),
        key,
    )
