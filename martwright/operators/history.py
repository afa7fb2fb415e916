"""Build SCD Type 2 history tables from change logs and query them at a point in time."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    isnull,
    lit,
    raise_error,
    struct,
    when,
)

from martwright.errors import DataQualityError
from martwright.functions.calendar import TimestampLike
from martwright.functions.columns import (
    ColumnNames,
    as_list,
    matching_condition_names,
    union_all,
)
from martwright.operators.intervals import IS_CURRENT, VALID_FROM, VALID_TO, is_valid_at
from martwright.operators.load import DELETE, INSERT, OP, UPDATE, latest_per_key
from martwright.operators.ordered import (
    OrderedRows,
    lead_scan,
    order_within_key,
    lag_scan,
    running_count,
    running_max,
    running_min,
)
from martwright.operators.skew import join_lookup
from martwright.operators.validate import require_unique
from martwright.storage.scratch import materialize_with_metrics


def deduplicate_changes(
    change_log: DataFrame,
    key: ColumnNames,
    tracked_columns: ColumnNames,
    ts: str,
    seq: str,
) -> DataFrame:
    """Return the change with the highest ``seq`` for each key and timestamp."""
    key = as_list(key)
    return latest_per_key(
        change_log.select(*key, ts, seq, OP, *as_list(tracked_columns)), [*key, ts], seq
    )


def deduplicate_and_order_changes(
    change_log: DataFrame,
    key: ColumnNames,
    tracked_columns: ColumnNames,
    ts: str,
    seq: str,
) -> OrderedRows:
    """Return the same changes as ``deduplicate_changes``, ordered so further scans reuse the same shuffle.

    Evaluating the result fails if two different changes share a key, timestamp and ``seq``, as the tie cannot be broken.
    """
    changes = change_log.select(*as_list(key), ts, seq, OP, *as_list(tracked_columns))
    sort_key = struct(ts, seq)
    change_id = struct(*as_list(key), ts, seq).cast("string")
    conflict_message = concat(
        lit("Different changes share the key, time and number "), change_id
    )
    is_latest_for_timestamp = when(
        sort_key == col("_next"), raise_error(conflict_message)
    ).otherwise(~col(ts).eqNullSafe(col("_next")[ts]))
    return (
        order_within_key(changes, key, [ts, seq], distinct=True)
        .scan(_next=lead_scan(sort_key))
        .where(is_latest_for_timestamp)
    )


def historize(
    change_log: DataFrame,
    key: ColumnNames,
    tracked_columns: ColumnNames,
    ts: str,
    seq: str,
) -> DataFrame:
    """Build an SCD Type 2 history from a change log, with one row per version of ``tracked_columns``.

    Changes that leave those columns unchanged create no version. A delete closes the current version,
    and the next insert or update opens a new one.
    """
    key = as_list(key)
    tracked_columns = as_list(tracked_columns)
    is_upsert = col(OP) != DELETE
    state = struct(when(is_upsert, struct(*tracked_columns)).alias("values"))
    return (
        deduplicate_and_order_changes(change_log, key, tracked_columns, ts, seq)
        .scan(_before=lag_scan(state))
        .where(~state.eqNullSafe(col("_before")))
        .scan(valid_to=lead_scan(ts))
        .rows()
        .where(is_upsert)
        .select(
            *key,
            col(ts).alias(VALID_FROM),
            VALID_TO,
            col(VALID_TO).isNull().alias(IS_CURRENT),
            *tracked_columns,
        )
    )


def audit_changes(
    change_log: DataFrame,
    key: ColumnNames,
    tracked_columns: ColumnNames,
    ts: str,
    seq: str,
    logged: str,
) -> DataFrame:
    """Return one row per anomaly in a change log, with the change's key, its ``seq`` and the ``finding``.

    A change is ``redelivered`` if it has duplicates, ``backdated`` if a later change was ``logged`` before it,
    and ``outranked`` if a higher ``seq`` exists at its timestamp. The other findings check its operation
    against the previous change. Raises ``DataQualityError`` if a key, timestamp or ``seq`` is null, or if
    different changes share all three.
    """
    key, unique_key = as_list(key), [*as_list(key), ts, seq]
    change_counts = change_log.groupBy(*change_log.columns).agg(
        count("*").alias("_copies")
    )
    changes, null_counts = materialize_with_metrics(
        change_counts, **{name: count_if(isnull(name)) for name in unique_key}
    )
    if any(null_counts.values()):
        raise DataQualityError(
            f"Changes lack their key, time or number: {null_counts}."
        )
    require_unique(changes, unique_key)

    op = col(OP)
    values = struct(*as_list(tracked_columns))
    key_exists = coalesce(col("_before")[OP] != DELETE, lit(False))
    findings = {
        "redelivered": col("_copies") > 1,
        "outranked": col("_next_ts") == col(ts),
        "unknown_op": ~op.isin(INSERT, UPDATE, DELETE),
        "insert_of_present": (op == INSERT) & key_exists,
        "update_of_absent": (op == UPDATE) & ~key_exists,
        "delete_of_absent": (op == DELETE) & ~key_exists,
        "no_change": (op == UPDATE) & key_exists & (values == col("_before")["values"]),
    }
    by_event_time = order_within_key(changes, key, [ts, seq])
    by_event_time = by_event_time.scan(
        _before=lag_scan(struct(OP, values.alias("values"))), _next_ts=lead_scan(ts)
    ).rows()
    by_log_time = (
        order_within_key(changes.select(*unique_key, logged), key, [logged, ts, seq])
        .scan(_latest=running_max(ts))
        .rows()
    )
    backdated = by_log_time.where(col("_latest") > col(ts)).select(
        *key, seq, lit("backdated").alias("finding")
    )
    return by_event_time.select(
        *key, seq, explode(matching_condition_names(findings)).alias("finding")
    ).unionByName(backdated)


def advance_history(
    current: DataFrame, changes: DataFrame, key: ColumnNames, at: Column
) -> DataFrame:
    """Apply changes with a single effective time, ``at``, to the current versions of a history.

    Returns those versions, closed if they changed, plus the new versions. Previously closed versions
    are not processed, so the cost does not grow with the age of the history.
    """
    changed_keys = changes.select(*as_list(key), at.alias(VALID_TO))
    existing_versions = join_lookup(current.drop(VALID_TO), changed_keys, key)
    new_versions = changes.where(col(OP) != DELETE).withColumn(VALID_FROM, at)
    versions = union_all([existing_versions, new_versions]).withColumn(
        IS_CURRENT, col(VALID_TO).isNull()
    )
    return versions.select(*current.columns)


def as_of(history: DataFrame, *timestamps: TimestampLike) -> DataFrame:
    """Return the versions valid at each timestamp, adding that timestamp as the ``as_of`` column."""
    time_type = history.schema[VALID_FROM].dataType
    timestamp_literals = [
        lit(str(timestamp)).cast(time_type) for timestamp in timestamps
    ]
    candidates = history.where(col(VALID_FROM) <= array_max(array(*timestamp_literals)))
    return candidates.withColumn("as_of", explode(array(*timestamp_literals))).where(
        is_valid_at(col("as_of"))
    )


def bitemporal_history(
    change_log: DataFrame,
    key: ColumnNames,
    value_columns: ColumnNames,
    ts: str,
    seq: str,
    known_at: str,
) -> DataFrame:
    """Build a bitemporal history from a change log, with valid-time and system-time intervals per version.

    A change is known from its ``known_at`` onward. Each deduplicated change other than a delete is
    valid from its ``ts`` until the key's next known ``ts``. A version's system time runs from
    ``known_from`` until ``known_to``, when a higher ``seq`` supersedes it or a backdated change shortens
    its validity. The history is not replayed per arrival: a key with n changes costs O(n log n) rows.
    """
    key = as_list(key)
    value_columns = as_list(value_columns)
    changes = change_log.select(
        *key,
        col(ts).alias(VALID_FROM),
        col(known_at).alias("known_from"),
        struct(seq, OP, *value_columns).alias("_change"),
    )
    version_updates = (
        union_all([changes, _derive_valid_to_bounds(changes, key)])
        .groupBy(*key, VALID_FROM, "known_from")
        .agg(F.max("_change").alias("_change"), F.min(VALID_TO).alias(VALID_TO))
    )
    version_state = struct(col("_change")[seq].alias("seq"), VALID_TO)
    return (
        order_within_key(version_updates, [*key, VALID_FROM], "known_from")
        .scan(_change=running_max("_change"), valid_to=running_min(VALID_TO))
        .scan(_before=lag_scan(version_state))
        .where(~version_state.eqNullSafe(col("_before")))
        .scan(known_to=lead_scan("known_from"))
        .rows()
        .select(*key, VALID_FROM, VALID_TO, "known_from", "known_to", "_change.*")
        .where(col(OP) != DELETE)
        .drop(OP)
    )


def _derive_valid_to_bounds(changes: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return upper bounds on ``valid_to`` for each ``valid_from``, effective from ``known_from``.

    The bounds cover every pair of a key's timestamps that were ever adjacent. The timestamps are ranked
    and recursively bisected. Each adjacent pair falls into opposite halves of exactly one block, and
    when the second timestamp arrives, the first is the nearest known timestamp across that split.
    """
    timestamps = changes.groupBy(*key, VALID_FROM).agg(
        F.min("known_from").alias("known_from")
    )
    block_assignments = (
        order_within_key(timestamps, key, VALID_FROM)
        .scan(_rank=running_count())
        .totals(_times=count("*"))
        .rows()
        .where("_times > 1")
        .withColumn("_level", expr("explode(sequence(1, length(bin(_times - 1))))"))
        .select(
            *key,
            VALID_FROM,
            "known_from",
            "_level",
            expr("shiftright(_rank - 1, _level) AS _block"),
            expr("getbit(_rank - 1, _level - 1) = 0 AS _in_first_half"),
        )
    )
    in_first_half = col("_in_first_half")
    return (
        order_within_key(
            block_assignments, [*key, "_level", "_block"], ["known_from", VALID_FROM]
        )
        .scan(
            _last_before_split=running_max(when(in_first_half, col(VALID_FROM))),
            _first_after_split=running_min(when(~in_first_half, col(VALID_FROM))),
        )
        .rows()
        .select(
            *key,
            "known_from",
            col("_last_before_split").alias("_start"),
            col("_first_after_split").alias(VALID_TO),
            col(VALID_FROM).alias("_arrived"),
        )
        .where(
            "_start IS NOT NULL AND valid_to IS NOT NULL AND _arrived IN (_start, valid_to)"
        )
        .select(*key, "known_from", col("_start").alias(VALID_FROM), VALID_TO)
    )
