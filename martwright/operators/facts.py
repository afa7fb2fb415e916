"""Build fact tables: transactions, snapshots, coverage and allocated amounts."""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    date_sub,
    explode,
    expr,
    greatest,
    lag,
    lead,
    least,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_element_at,
    when,
)

from martwright.functions.calendar import (
    TimestampLike,
    Period,
    date_key,
    truncate_to_day,
    timestamp_literal,
    period_index,
    period_start,
    seconds_between,
)
from martwright.functions.columns import (
    ColumnOrName,
    ColumnNames,
    alias_columns,
    as_column,
    as_list,
    columns_except,
)
from martwright.operators.intervals import (
    IS_NOT_EMPTY,
    VALID_FROM,
    VALID_TO,
    lookup_version_as_of,
)
from martwright.operators.model import UNKNOWN_KEY, Dimension
from martwright.operators.ordered import (
    order_within_key,
    lag_scan,
    running_count,
    running_sum,
)
from martwright.operators.skew import broadcast_if_fits

PERIOD_START = "period_start"


def lookup_keys(
    facts: DataFrame,
    dimension: Dimension,
    on: str | None = None,
    ts: str | None = None,
    role: str | None = None,
    carry: ColumnNames = (),
) -> DataFrame:
    """Look up each fact's surrogate key using the join key ``on``. Unmatched facts get -1.

    With ``ts``, the lookup uses the version valid at that time. ``carry`` lists additional dimension
    columns to include, and ``role`` prefixes all added columns to support role-playing dimensions.
    """
    on = on or dimension.natural_key
    lookup_cols = [dimension.key, *as_list(carry)]
    natural_key = col(dimension.natural_key).alias(on)
    if ts is None:
        joined = facts.join(
            dimension.rows.select(natural_key, struct(*lookup_cols).alias("_member")),
            on,
            "left",
        )
    else:
        versions = dimension.rows.select(
            natural_key, *dict.fromkeys([*lookup_cols, VALID_FROM, VALID_TO])
        )
        joined = lookup_version_as_of(facts, versions, on, ts, "_member")
    output_cols = {name: col("_member")[name] for name in lookup_cols}
    output_cols[dimension.key] = coalesce(output_cols[dimension.key], lit(UNKNOWN_KEY))
    prefix = f"{role}_" if role else ""
    return joined.withColumns(
        {prefix + name: value for name, value in output_cols.items()}
    ).drop("_member")


def lookup_role_playing_keys(
    facts: DataFrame,
    dimension: Dimension,
    grain: ColumnNames,
    roles: Mapping[str, str],
    ts: str,
    carry: ColumnNames = (),
) -> DataFrame:
    """Return one row per ``grain``, with the columns that ``lookup_keys`` adds for each role.

    ``roles`` maps each role to its fact column. Roles are unpivoted into one lookup, which also deduplicates facts.
    """
    grain = as_list(grain)
    natural_key = dimension.natural_key
    lookup_cols = [dimension.key, *as_list(carry)]
    unpivoted = facts.unpivot([*grain, ts], alias_columns(roles), "_role", natural_key)
    versions = dimension.rows.select(
        natural_key, *dict.fromkeys([*lookup_cols, VALID_FROM, VALID_TO])
    )
    joined = lookup_version_as_of(
        unpivoted, versions, natural_key, ts, "_member", distinct=True
    )
    output_cols = {
        f"{role}_{name}": F.max(when(col("_role") == role, col("_member")[name]))
        for role in roles
        for name in lookup_cols
    }
    return (
        joined.groupBy(*grain)
        .agg(*alias_columns(output_cols))
        .fillna(UNKNOWN_KEY, [f"{role}_{dimension.key}" for role in roles])
    )


def get_earliest_changes(changes: DataFrame, natural_key: str, ts: str) -> DataFrame:
    """Return a lookup of each member's earliest change time, ``changed_from``. Earlier facts are unaffected."""
    return broadcast_if_fits(
        changes.groupBy(natural_key).agg(F.min(ts).alias("changed_from"))
    )


def find_stale_facts(
    facts: DataFrame,
    dimension: Dimension,
    changes: DataFrame,
    ts: str,
    changed_at: str,
    carry: ColumnNames = (),
) -> DataFrame:
    """Return facts whose key or ``carry`` columns are stale after loading ``changes`` into an SCD Type 2 dimension.

    Corrected values are added with the prefix ``new_``. Only facts for changed members are compared,
    starting from each member's earliest ``changed_at``.
    """
    natural_key = dimension.natural_key
    compare_cols = [dimension.key, *as_list(carry)]
    earliest_changes = get_earliest_changes(changes, natural_key, changed_at)
    versions = Dimension(
        dimension.rows.join(earliest_changes, natural_key, "left_semi"),
        dimension.key,
        natural_key,
    )
    candidates = (
        facts.join(earliest_changes, natural_key)
        .where(col(ts) >= col("changed_from"))
        .select(*facts.columns)
    )
    rekeyed = lookup_keys(candidates, versions, ts=ts, role="new", carry=carry)
    return rekeyed.where(
        " OR ".join(f"NOT `new_{name}` <=> `{name}`" for name in compare_cols)
    )


def build_transaction_fact(
    events: DataFrame,
    grain: ColumnNames,
    dimensions: Sequence[Dimension],
    dates: Mapping[str, str],
    measures: Mapping[str, ColumnOrName],
    ts: str | None = None,
) -> DataFrame:
    """Return one row per event, with its ``grain`` columns, dimension keys, date keys and measures.

    ``dates`` maps each date key to its source column. Dimensions with history are looked up
    as of ``ts``. Null or unmatched references get the key -1. When writing the fact table, pass
    ``require_unique`` on the grain as the audit.
    """
    for dimension in dimensions:
        events = lookup_keys(
            events, dimension, ts=ts if VALID_FROM in dimension.attributes else None
        )
    date_keys = {
        name: coalesce(date_key(source_col), lit(UNKNOWN_KEY))
        for name, source_col in dates.items()
    }
    keys = [dimension.key for dimension in dimensions]
    return events.select(
        *as_list(grain), *keys, *alias_columns(date_keys), *alias_columns(measures)
    )


def sessionize_events(
    events: DataFrame, key: ColumnNames, ts: str, gap: timedelta
) -> DataFrame:
    """Deduplicate events and add a 1-based ``session_no`` per key. Inactivity over ``gap`` starts a new session."""
    # Order by every column so both scans break timestamp ties the same way.
    order = [ts, *columns_except(events, [*as_list(key), ts])]
    is_session_start = coalesce(col(ts) - col("_before") > lit(gap), lit(True)).cast(
        "long"
    )
    lagged_events = order_within_key(events, key, order, distinct=True).scan(
        _before=lag_scan(ts)
    )
    return (
        lagged_events.scan(session_no=running_sum(is_session_start))
        .rows()
        .drop("_before")
    )


def build_periodic_snapshot(
    df: DataFrame,
    keys: ColumnNames,
    ts: str,
    period: Period,
    start: TimestampLike,
    end: TimestampLike,
    balances: Mapping[str, ColumnOrName],
    flows: Mapping[str, ColumnOrName] | None = None,
) -> DataFrame:
    """Return one row per entity in ``df`` and ``period_start`` from ``start`` through ``end``.

    ``flows`` are summed within each period and are 0 in periods with no activity. ``balances`` are
    running totals as of the end of each period, including rows before ``start``.
    """
    keys, flows = as_list(keys), flows or {}
    first_period = period_index(timestamp_literal(start), period)
    last_period = period_index(timestamp_literal(end), period)
    # Clamp out-of-range rows to the period just before or after the range, so the number of
    # periods collected per entity is bounded regardless of its row count.
    clamped_period = least(
        greatest(period_index(ts, period), first_period - 1), last_period + 1
    )
    sums = struct(
        *(F.sum(value).alias(name) for name, value in {**flows, **balances}.items())
    )
    entity_sums = (
        df.dropna(subset=ts)
        .groupBy(*keys, clamped_period.alias("_period"))
        .agg(sums.alias("_sums"))
        .groupBy(*keys)
        .agg(
            map_from_entries(collect_list(struct("_period", "_sums"))).alias(
                "_by_period"
            )
        )
    )
    period_sums = try_element_at("_by_period", col("_period"))
    dense_periods = entity_sums.withColumn(
        "_period", explode(sequence(first_period - 1, last_period))
    ).select(
        *keys,
        "_period",
        *(
            coalesce(period_sums[name], lit(0)).alias(name)
            for name in (*flows, *balances)
        ),
    )
    cumulative_window = (
        Window.partitionBy(*keys)
        .orderBy("_period")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        dense_periods.withColumns(
            {name: F.sum(name).over(cumulative_window) for name in balances}
        )
        .where(col("_period") >= first_period)
        .select(
            *keys,
            period_start("_period", period).alias(PERIOD_START),
            *flows,
            *balances,
        )
    )


def find_balance_intervals(
    df: DataFrame,
    keys: ColumnNames,
    ts: str,
    delta_col: str,
    predicate: Callable[[Column], Column],
) -> DataFrame:
    """Return the maximal validity intervals in which an entity's daily closing balance satisfies ``predicate``.

    This is equivalent to a daily snapshot that stores only state changes. Rows are aggregated by day
    first, so each window partition has at most one row per day.
    """
    keys = as_list(keys)
    window = Window.partitionBy(*keys).orderBy(VALID_FROM)
    return (
        df.groupBy(*keys, truncate_to_day(ts).alias(VALID_FROM))
        .agg(F.sum(delta_col).alias("_change"))
        .withColumn("_holds", predicate(F.sum("_change").over(window)))
        .withColumn("_held", lag("_holds").over(window))
        .where("NOT _holds <=> _held")
        .withColumn(VALID_TO, lead(VALID_FROM).over(window))
        .where("_holds")
        .select(*keys, VALID_FROM, VALID_TO)
    )


def build_accumulating_snapshot(
    events: DataFrame,
    key: ColumnNames,
    ts: str,
    milestones: Mapping[str, Column],
    lags: Mapping[str, tuple[str, str]] | None = None,
) -> DataFrame:
    """Return one row per process, with the earliest timestamp at which an event met each milestone's condition.

    Each entry in ``lags`` adds the signed duration in seconds between two milestones.
    """
    milestone_times = {
        name: F.min(when(condition, col(ts))) for name, condition in milestones.items()
    }
    snapshot = events.groupBy(*as_list(key)).agg(*alias_columns(milestone_times))
    return snapshot.withColumns(
        {name: seconds_between(*endpoints) for name, endpoints in (lags or {}).items()}
    )


def explode_covered_periods(
    history: DataFrame,
    key: ColumnNames,
    period: Period,
    start: TimestampLike,
    end: TimestampLike,
) -> DataFrame:
    """Return each key and ``period_start`` from ``start`` through ``end`` whose period overlaps a date interval."""
    first_period = greatest(
        period_index(VALID_FROM, period), period_index(timestamp_literal(start), period)
    )
    last_period = least(
        period_index(date_sub(VALID_TO, 1), period),
        period_index(timestamp_literal(end), period),
    )
    return (
        history.where(IS_NOT_EMPTY)
        .select(
            *as_list(key),
            explode(
                when(first_period <= last_period, sequence(first_period, last_period))
            ).alias("_period"),
        )
        .select(*as_list(key), period_start("_period", period).alias(PERIOD_START))
        .distinct()
    )


def build_coverage_fact(
    eligible: DataFrame, activity: DataFrame, keys: ColumnNames, flag: str
) -> DataFrame:
    """Build a factless fact table of ``eligible`` rows, with ``flag`` marking those that have matching ``activity``."""
    keys = as_list(keys)
    active_keys = activity.select(*keys).distinct().withColumn(flag, lit(True))
    return eligible.join(active_keys, keys, "left").fillna(False, flag)


def allocate(
    headers: DataFrame,
    lines: DataFrame,
    key: ColumnNames,
    amount: str,
    weight: ColumnOrName,
    order: ColumnNames,
) -> DataFrame:
    """Allocate each header's ``amount`` across its lines as ``allocated_<amount>``, exact to the cent.

    Each line gets its truncated cumulative share minus that of the previous line, so allocations always
    sum to the header amount. Weights must be integers; null and negative weights are treated as 0,
    and if all are 0 the amount is split equally. Lines are deduplicated, and those without
    a matching header are dropped.
    """
    key = as_list(key)
    weighted_lines = (
        order_within_key(
            lines.withColumn("_weight", greatest(as_column(weight), lit(0))),
            key,
            order,
            distinct=True,
        )
        .scan(_weight_so_far=running_sum("_weight"), _lines_so_far=running_count())
        .totals(_all_weight=F.sum("_weight"), _all_lines=count("*"))
        .join(headers.select(*key, col(amount).alias("_amount")))
        .rows()
        .selectExpr(
            "*",
            "CAST(_amount * 100 AS DECIMAL(18, 0)) AS _cents",
            "IF(_all_weight = 0, _all_lines, _all_weight) AS _whole",
            "IF(_all_weight = 0, _lines_so_far, _weight_so_far) AS _through",
            "IF(_all_weight = 0, _lines_so_far - 1, _weight_so_far - _weight) AS _before",
        )
    )
    # DIV truncates toward zero, so negative and positive amounts are allocated symmetrically.
    allocation = expr(
        "((_cents * _through) DIV _whole - (_cents * _before) DIV _whole) * 0.01"
    )
    return weighted_lines.select(
        *lines.columns,
        allocation.cast(headers.schema[amount].dataType).alias(f"allocated_{amount}"),
    )


def compute_fifo_aging(
    movements: DataFrame,
    keys: ColumnNames,
    quantity_col: str,
    age: Column,
    age_buckets: Mapping[str, int | None],
) -> DataFrame:
    """Split each positive ``on_hand`` balance into age buckets, assuming FIFO consumption.

    ``age_buckets`` maps each output column to its maximum age, in ascending order, with None for the last.
    Stock on hand comes from the latest receipts, so per-bucket sums suffice and movements need no sorting.
    """
    received = greatest(col(quantity_col), lit(0))
    cumulative_receipts = {
        name: F.sum(
            received if max_age is None else when(age <= max_age, received).otherwise(0)
        )
        for name, max_age in age_buckets.items()
    }
    totals = movements.groupBy(*as_list(keys)).agg(
        F.sum(quantity_col).alias("on_hand"), *alias_columns(cumulative_receipts)
    )
    cumulative_on_hand = [least(name, "on_hand") for name in age_buckets]
    bucket_quantities = {
        name: current - previous
        for name, current, previous in zip(
            age_buckets, cumulative_on_hand, [0, *cumulative_on_hand]
        )
    }
    return totals.where("on_hand > 0").withColumns(bucket_quantities)
