"""Temporal joins whose cost scales with the output size instead of quadratically with the rows per key.

Spark has no range join optimization: given an equi-join key and a range condition, it compares every pair
of rows for that key. Here, points are matched to non-overlapping versions by sorting both into one sequence.
Overlapping periods of a hot key are split into aligned (dyadic) blocks of 1, 2, 4, ... ticks. A point lies
in exactly one block of each size, so joining on the block yields no false positives or duplicates.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    least,
    length,
    lit,
    struct,
    unix_date,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    AtomicType,
    DataType,
    DateType,
    TimestampNTZType,
    TimestampType,
)

from martwright.functions.calendar import epoch_micros
from martwright.functions.columns import (
    ColumnOrName,
    ColumnNames,
    as_column,
    as_list,
    columns_except,
    union_all,
)
from martwright.operators.ordered import (
    lead_scan,
    order_within_key,
    last_non_null,
    lag_scan,
)
from martwright.operators.skew import hint_shuffle_join, with_group_totals
from martwright.session import get_shuffle_partitions
from martwright.storage.scratch import materialize

VALID_FROM = "valid_from"
VALID_TO = "valid_to"
IS_CURRENT = "is_current"
IS_NOT_EMPTY = "valid_to IS NULL OR valid_to > valid_from"

# A key with at most this many periods is matched directly, as a single block.
_SMALL_KEY_MAX_PERIODS = 32
_STARTS_PER_SHARE = 100


def is_valid_at(timestamp: Column) -> Column:
    """Return whether a row's validity interval contains ``timestamp``."""
    return (col(VALID_FROM) <= timestamp) & (
        col(VALID_TO).isNull() | (timestamp < col(VALID_TO))
    )


def as_of_join(
    df: DataFrame,
    history: DataFrame,
    on: ColumnNames,
    event_time: ColumnOrName,
    effective_from: str,
    output_column: str,
    distinct: bool = False,
) -> DataFrame:
    """Add the key's latest ``history`` row with ``effective_from <= event_time`` as the struct ``output_column``.

    The struct is null if there is no match, or if the row's join key or event time is null. ``history``
    must have one row per key and ``effective_from``; a null ``effective_from`` means no lower bound.
    With ``distinct``, duplicate rows are removed.
    """
    on = as_list(on)
    versions = history.dropna(subset=on).select(
        *on,
        col(effective_from).alias("_at"),
        struct(*columns_except(history, on)).alias(output_column),
    )
    # Versions have a null tie-breaker, so they sort first. It lets rows with the same key and time span slices.
    atomic_columns = [
        column.name for column in df.schema if isinstance(column.dataType, AtomicType)
    ]
    probes = df.withColumns(
        {"_at": as_column(event_time), "_tie": xxhash64(*atomic_columns)}
    )
    return (
        order_within_key(union_all([probes, versions]), on, ["_at", "_tie"], distinct)
        .scan(**{output_column: last_non_null(output_column)})
        .rows()
        .where("_tie IS NOT NULL")
        .select(
            *df.columns,
            when(col("_at").isNotNull(), col(output_column)).alias(output_column),
        )
    )


def lookup_version_as_of(
    df: DataFrame,
    history: DataFrame,
    on: ColumnNames,
    event_time: ColumnOrName,
    output_column: str,
    distinct: bool = False,
) -> DataFrame:
    """Add the version valid at ``event_time``, or null, as the struct ``output_column``. Versions must not overlap."""
    valid_to = col(output_column)[VALID_TO]
    joined = as_of_join(
        df, history, on, event_time, VALID_FROM, output_column, distinct
    )
    return joined.withColumn(
        output_column,
        when(
            valid_to.isNull() | (as_column(event_time) < valid_to), col(output_column)
        ),
    )


def temporal_join(left: DataFrame, right: DataFrame, key: ColumnNames) -> DataFrame:
    """Return one row per pair of overlapping periods with the same key, valid for their intersection.

    Periods on the same side may overlap each other. Apart from the join key and the interval, the two
    sides must have different column names.
    """
    key = as_list(key)
    shared_columns = [*key, VALID_FROM, VALID_TO]

    def pack_join_side(df: DataFrame, side_name: str) -> DataFrame:
        values = struct(*columns_except(df, shared_columns)).alias(side_name)
        return df.select(
            *shared_columns, values, lit(side_name == "_left").alias("_is_left")
        )

    both_sides = union_all(
        [pack_join_side(left, "_left"), pack_join_side(right, "_right")]
    )
    periods = _with_block_grid(both_sides, key, _left_periods=count_if("_is_left"))
    # Two periods overlap if one starts within the other, so join each start to the other side's periods.
    # Equal starts would match from both sides, so only the match within a left period is kept.
    start_points = _explode_points_to_blocks(periods, VALID_FROM).withColumn(
        "_is_left", ~col("_is_left")
    )
    # A large block of a hot key produces many pairs, so salt its start points to spread them across tasks.
    starts_per_key = "IF(_is_left, _periods - _left_periods, _left_periods)"
    starts_per_block = f"greatest({starts_per_key} * pow(2, _level - _top_level), 1)"
    num_salts = f"least(ceil({starts_per_block} / {_STARTS_PER_SHARE}), {get_shuffle_partitions(left.sparkSession)})"
    replicated_blocks = _explode_periods_to_blocks(periods).withColumn(
        "_share", expr(f"explode(sequence(0, {num_salts} - 1))")
    )
    pairs = (
        start_points.withColumn(
            "_share", expr(f"pmod(xxhash64(valid_from, _left, _right), {num_salts})")
        )
        .alias("starting")
        .join(
            hint_shuffle_join(replicated_blocks).alias("running"),
            [*key, "_is_left", "_level", "_block", "_share"],
        )
        .where("running.valid_to IS NULL OR starting.valid_from < running.valid_to")
        .where(
            "starting.valid_from > running.valid_from OR (starting.valid_from = running.valid_from AND _is_left)"
        )
    )
    return pairs.select(
        *key,
        "starting.valid_from",
        least("starting.valid_to", "running.valid_to").alias(VALID_TO),
        coalesce("starting._left", "running._left").alias("_left"),
        coalesce("starting._right", "running._right").alias("_right"),
    ).select(*shared_columns, "_left.*", "_right.*")


def resolve_overlaps(
    periods: DataFrame,
    key: ColumnNames,
    value_columns: ColumnNames,
    precedence: ColumnNames,
) -> DataFrame:
    """Flatten overlapping periods into a history with at most one row per key at any time.

    At each point in time, ``value_columns`` come from the covering period that sorts last by ``precedence``,
    so an overridden period resumes when the overriding one ends. Adjacent periods with equal values are
    merged, and gaps are preserved. The key must not be null.
    """
    key, value_columns = as_list(key), as_list(value_columns)
    ranked_state = struct(
        struct(*as_list(precedence)).alias("rank"),
        struct(*value_columns).alias("state"),
    )
    periods = _with_block_grid(
        periods.select(*key, VALID_FROM, VALID_TO, ranked_state.alias("_claim")), key
    )

    # Pre-aggregate: among periods covering the same range, only the highest precedence can apply.
    blocks = (
        _explode_periods_to_blocks(periods)
        .groupBy(*key, "_level", "_block", "_first_tick", "_end_tick")
        .agg(F.max("_claim").alias("_claim"))
    )
    endpoints = explode(array(VALID_FROM, VALID_TO)).alias("_at")
    boundaries = (
        periods.select(*key, "_origin", "_top_level", endpoints)
        .dropna(subset="_at")
        .distinct()
    )
    same_block = [
        col(f"point.{name}") == col(f"stretch.{name}")
        for name in (*key, "_level", "_block")
    ]
    in_range = expr("_tick >= _first_tick AND _tick < _end_tick")
    boundary_states = (
        _explode_points_to_blocks(boundaries, "_at")
        .alias("point")
        .join(
            hint_shuffle_join(blocks).alias("stretch"), [*same_block, in_range], "left"
        )
        .groupBy(*(f"point.{name}" for name in key), "_at")
        .agg(struct(F.max("_claim")["state"].alias("state")).alias("_winner"))
    )
    return (
        order_within_key(boundary_states, key, "_at")
        .scan(_before=lag_scan("_winner"))
        .where("NOT _winner <=> _before")
        .scan(valid_to=lead_scan("_at"))
        .rows()
        .where("_winner.state IS NOT NULL")
        .select(*key, col("_at").alias(VALID_FROM), VALID_TO, "_winner.state.*")
    )


def _with_block_grid(
    periods: DataFrame, key: Sequence[str], **extra_aggregates: Column
) -> DataFrame:
    """Drop empty periods and add the columns that define each key's block grid.

    ``_origin`` is the key's first tick and ``_span`` is the number of ticks through its last boundary.
    Its largest block has ``2 ** _top_level`` ticks. ``_top_level`` is null for keys with too few
    ``_periods`` to benefit from splitting into blocks.
    """
    time_type = periods.schema[VALID_FROM].dataType
    periods_with_stats = with_group_totals(
        periods.where(IS_NOT_EMPTY),
        key,
        _periods=count("*"),
        _origin=F.min(_to_ticks(col(VALID_FROM), time_type)),
        _last=F.max(_to_ticks(coalesce(VALID_TO, VALID_FROM), time_type)),
        **extra_aggregates,
    ).withColumn("_span", expr("_last - _origin + 1"))
    top_level = when(
        col("_periods") > _SMALL_KEY_MAX_PERIODS, length(F.bin("_span")) - 1
    )
    return materialize(
        periods_with_stats.withColumn("_top_level", top_level).drop("_last")
    )


def _explode_points_to_blocks(points: DataFrame, time_column: str) -> DataFrame:
    """Return one row per point and block size, with the index of the block containing the point."""
    tick = _to_ticks(col(time_column), points.schema[time_column].dataType) - col(
        "_origin"
    )
    block = expr("IF(_top_level IS NULL, 0, shiftright(_tick, _level))")
    return _explode_levels(points.withColumn("_tick", tick)).withColumn("_block", block)


def _explode_periods_to_blocks(periods: DataFrame) -> DataFrame:
    """Return one row per block of each period. The blocks cover it exactly, with at most two of each size."""
    time_type = periods.schema[VALID_FROM].dataType
    tick_ranges = periods.withColumns(
        {
            "_first_tick": _to_ticks(col(VALID_FROM), time_type) - col("_origin"),
            "_end_tick": coalesce(
                _to_ticks(col(VALID_TO), time_type) - col("_origin"), "_span"
            ),
        }
    )
    # Blocks in [_low, _high) lie inside the period. They merge into blocks of the next size,
    # except for an unpaired block at either end.
    block_ranges = _explode_levels(tick_ranges).selectExpr(
        "*",
        "-shiftright(-_first_tick, _level) AS _low",
        "shiftright(_end_tick, _level) AS _high",
    )
    unpaired_blocks = expr("""CASE WHEN _top_level IS NULL THEN array(0L)
                WHEN _low < _high THEN array(IF(_low % 2 = 1, _low, NULL), IF(_high % 2 = 1, _high - 1, NULL))
           END""")
    block_bounds = {
        "_first_tick": expr(
            "IF(_top_level IS NULL, _first_tick, shiftleft(_block, _level))"
        ),
        "_end_tick": expr(
            "IF(_top_level IS NULL, _end_tick, shiftleft(_block + 1, _level))"
        ),
    }
    return (
        block_ranges.withColumn("_block", explode(unpaired_blocks))
        .where("_block IS NOT NULL")
        .withColumns(block_bounds)
    )


def _explode_levels(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "_level", expr("explode(sequence(0, coalesce(_top_level, 0)))")
    )


def _to_ticks(time_column: Column, time_type: DataType) -> Column:
    """Convert a time value to an integer count of its type's smallest unit."""
    if isinstance(time_type, DateType):
        return unix_date(time_column).cast("long")
    if isinstance(time_type, TimestampNTZType):
        return epoch_micros(time_column)
    return (
        unix_micros(time_column)
        if isinstance(time_type, TimestampType)
        else time_column.cast("long")
    )
