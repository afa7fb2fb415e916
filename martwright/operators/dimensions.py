"""Build and update dimension tables while keeping surrogate keys stable."""

from collections.abc import Mapping
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    date_add,
    dayofmonth,
    desc,
    explode,
    extract,
    lit,
    make_date,
    max_by,
    month,
    quarter,
    sequence,
    struct,
    weekday,
    weekofyear,
    when,
    year,
)

from martwright.errors import DataQualityError
from martwright.functions.calendar import date_key, truncate_to_day, truncate_to_period
from martwright.functions.columns import (
    ColumnNames,
    alias_columns,
    as_list,
    columns_except,
    union_all,
)
from martwright.operators.history import deduplicate_and_order_changes, historize
from martwright.operators.intervals import IS_CURRENT, VALID_FROM
from martwright.operators.load import DELETE, OP, latest_per_key
from martwright.operators.model import Dimension, Star
from martwright.operators.ordered import (
    lead_scan,
    order_within_key,
    add_row_numbers,
    lag_scan,
)
from martwright.operators.skew import broadcast_if_fits, join_lookup, find_missing_keys

IS_INFERRED = "is_inferred"


class JunkDimension(NamedTuple):
    """A junk dimension and the input rows with their attributes replaced by its surrogate key."""

    dimension: DataFrame
    keyed: DataFrame


def get_max_surrogate_key(dimension: DataFrame | None, surrogate: str) -> int:
    """Return the highest surrogate key in use, or 0 if there is none."""
    max_row = (
        None
        if dimension is None
        else dimension.select(surrogate).orderBy(desc(surrogate)).first()
    )
    return max_row[0] if max_row else 0


def assign_surrogate_keys(
    members: DataFrame,
    natural_key: ColumnNames,
    surrogate: str,
    existing: DataFrame | None = None,
) -> DataFrame:
    """Return the ``members`` not in ``existing``, with surrogate keys assigned in natural-key order.

    Keys are consecutive, starting at 1 or after the highest existing key. ``members`` must have one row per
    natural key. A null in a natural key raises ``DataQualityError``, since no fact could reference that member.
    """
    new_members = _assign_new_member_keys(
        members, as_list(natural_key), surrogate, existing
    )
    if not new_members.where(
        " OR ".join(f"`{name}` IS NULL" for name in as_list(natural_key))
    ).isEmpty():
        raise DataQualityError(f"A member has a null in its natural key {natural_key}.")
    return new_members


def keyed_dimension(members: DataFrame, natural_key: str, surrogate: str) -> Dimension:
    """Build a dimension from ``members``, with surrogate keys starting at 1."""
    return Dimension(
        assign_surrogate_keys(members, natural_key, surrogate), surrogate, natural_key
    )


def date_dimension(
    spark: SparkSession, start: date, end: date, fiscal_start_month: int = 1
) -> DataFrame:
    """Build a date dimension with one row per day from ``start`` to ``end``, inclusive."""
    days = spark.range((end - start).days + 1, numPartitions=1)
    return _build_date_attributes(
        days, date_add(lit(start), col("id").cast("int")), fiscal_start_month
    )


def derive_date_dimension(
    df: DataFrame, ts: str, fiscal_start_month: int = 1
) -> DataFrame:
    """Build a date dimension of full calendar years, spanning the earliest to the latest ``ts`` in ``df``."""
    first_day = truncate_to_period(F.min(ts), "year")
    last_day = make_date(year(truncate_to_day(F.max(ts))), lit(12), lit(31))
    days = df.agg(sequence(first_day, last_day).alias("_days")).select(
        explode("_days").alias("_day")
    )
    return _build_date_attributes(days, col("_day"), fiscal_start_month)


def flatten_dimension(base: DataFrame, lookups: Mapping[str, Dimension]) -> DataFrame:
    """Denormalize a snowflaked dimension into ``base``, with one output row per base row.

    ``lookups`` maps each foreign key column to its parent table, ordered from child to parent.
    """
    attributes = [name for parent in lookups.values() for name in parent.attributes]
    return Star(base, lookups).select(*base.columns, *attributes)


def scd1(
    dimension: DataFrame | None,
    updates: DataFrame,
    key: ColumnNames,
    surrogate: str,
    order_by: ColumnNames = (),
    fixed: ColumnNames = (),
) -> DataFrame:
    """Apply an SCD Type 1 upsert: overwrite existing attributes, even with null, and insert new members.

    ``fixed`` attributes keep their original value, and members absent from ``updates`` are unchanged. With
    ``order_by``, a member may have several updates and the latest is applied. ``dimension`` is None on the
    initial load.
    """
    key = as_list(key)
    if order_by:
        updates = latest_per_key(updates, key, order_by)
    if dimension is None:
        return assign_surrogate_keys(updates, key, surrogate)
    update_cols = columns_except(updates, [*key, *as_list(fixed)])
    update = col("_update")
    update_exprs = {
        name: when(update.isNull(), col(name)).otherwise(update[name])
        for name in update_cols
    }
    existing_members = dimension.join(
        updates.select(*key, struct(*update_cols).alias("_update")), key, "left"
    )
    new_members = assign_surrogate_keys(updates, key, surrogate, dimension)
    return union_all([existing_members.withColumns(update_exprs), new_members]).select(
        *dimension.columns
    )


def scd2(
    dimension: DataFrame | None,
    change_log: DataFrame | None,
    batch: DataFrame,
    key: ColumnNames,
    surrogate: str,
    tracked_cols: ColumnNames,
    ts: str,
    seq: str,
    last_issued_key: int | None = None,
) -> DataFrame:
    """Apply SCD Type 2 changes, with one row and surrogate key per version. Only members in ``batch`` are rebuilt.

    Their history is replayed from ``change_log``, which holds all earlier batches, because a no-op change can
    take effect when a late-arriving change precedes it. A version keeps its key as long as its ``valid_from``
    is unchanged. New keys start after ``last_issued_key``; pass it to avoid reusing the keys of
    removed versions. ``dimension`` and ``change_log`` are None on the initial load.
    """
    key = as_list(key)
    if last_issued_key is None:
        last_issued_key = get_max_surrogate_key(dimension, surrogate)
    if dimension is None:
        return assign_version_keys(
            historize(batch, key, tracked_cols, ts, seq),
            None,
            key,
            surrogate,
            last_issued_key,
        )

    changed_keys = broadcast_if_fits(batch.select(*key).distinct())
    versions = historize(
        union_all([join_lookup(change_log, changed_keys, key, "left_semi"), batch]),
        key,
        tracked_cols,
        ts,
        seq,
    )
    rebuilt = assign_version_keys(
        versions,
        join_lookup(dimension, changed_keys, key, "left_semi"),
        key,
        surrogate,
        last_issued_key,
    )
    return union_all([join_lookup(dimension, changed_keys, key, "left_anti"), rebuilt])


def assign_version_keys(
    versions: DataFrame,
    existing: DataFrame | None,
    key: ColumnNames,
    surrogate: str,
    last_issued_key: int,
) -> DataFrame:
    """Reuse ``existing`` keys matched on ``key`` and ``valid_from``; number new versions after ``last_issued_key``."""
    version_key = [*as_list(key), VALID_FROM]
    if existing is None:
        return add_row_numbers(versions, version_key, surrogate, last_issued_key)
    versions = versions.join(
        existing.select(*version_key, surrogate), version_key, "left"
    )
    # Null surrogate keys sort first, so one pass numbers the new versions and retains the existing ones.
    numbered = add_row_numbers(
        versions, [surrogate, *version_key], "_number", last_issued_key
    )
    return numbered.withColumn(surrogate, coalesce(surrogate, "_number")).drop(
        "_number"
    )


def scd3(
    change_log: DataFrame, key: ColumnNames, attribute: str, ts: str, seq: str
) -> DataFrame:
    """Build an SCD Type 3 table with each member's current value, ``previous_<attribute>`` and ``changed_at``.

    Deleted members are excluded. Repeating a value, even after a delete, does not count as a change.
    """
    key = as_list(key)
    is_delete = col(OP) == DELETE
    value = struct(col(attribute).alias("value"))
    last_change = (
        deduplicate_and_order_changes(change_log, key, attribute, ts, seq)
        .totals(_is_deleted=max_by(is_delete, ts))
        .where(~col("_is_deleted") & ~is_delete)
        .scan(_before=lag_scan(value))
        .where(~value.eqNullSafe(col("_before")))
        .scan(_next_change=lead_scan(ts))
        .rows()
        .where("_next_change IS NULL")
    )
    return last_change.select(
        *key,
        attribute,
        col("_before.value").alias(f"previous_{attribute}"),
        when(col("_before").isNotNull(), col(ts)).alias("changed_at"),
    )


def scd6(history: DataFrame, key: ColumnNames, attribute: str) -> DataFrame:
    """Add the SCD Type 6 columns ``previous_<attribute>`` and ``current_<attribute>`` to each version.

    Facts that reference a version can then be grouped by the historical or the current value without
    another join. The current value is null for members with no open version.
    """
    value = struct(col(attribute).alias("value"))
    return (
        order_within_key(history, key, VALID_FROM)
        .scan(_before=lag_scan(value))
        .totals(_now=F.max(when(col(IS_CURRENT), col(attribute))))
        .rows()
        .selectExpr(
            *history.columns,
            f"_before.value AS `previous_{attribute}`",
            f"_now AS `current_{attribute}`",
        )
    )


def build_junk_dimension(
    df: DataFrame,
    attributes: ColumnNames,
    surrogate: str,
    existing: DataFrame | None = None,
) -> JunkDimension:
    """Replace flags or banded values with one key per combination that occurs; null is a value."""
    attributes = as_list(attributes)
    new_members = _assign_new_member_keys(
        df.select(*attributes).distinct(), attributes, surrogate, existing
    )
    dimension = new_members if existing is None else existing.unionByName(new_members)
    keyed = join_lookup(df, broadcast_if_fits(dimension), attributes)
    return JunkDimension(dimension, keyed.drop(*attributes))


def infer_members(
    dimension: DataFrame,
    facts: DataFrame,
    key: ColumnNames,
    surrogate: str,
    last_issued_key: int | None = None,
) -> DataFrame:
    """Return a placeholder member for each key in ``facts`` that is missing from ``dimension``.

    Placeholders are flagged ``is_inferred``, and their attributes are null until a later load populates them
    under the same surrogate key. Keys start after ``last_issued_key``, which defaults to the highest existing key.
    """
    key = as_list(key)
    if last_issued_key is None:
        last_issued_key = get_max_surrogate_key(dimension, surrogate)
    missing_keys = find_missing_keys(facts, dimension, key)
    placeholders = add_row_numbers(
        missing_keys, key, surrogate, last_issued_key
    ).withColumn(IS_INFERRED, lit(True))
    return union_all([dimension.limit(0), placeholders])


def _assign_new_member_keys(
    members: DataFrame, key_cols: list[str], surrogate: str, existing: DataFrame | None
) -> DataFrame:
    if existing is not None:
        members = join_lookup(
            members, existing.select(*key_cols), key_cols, "left_anti"
        )
    return add_row_numbers(
        members, key_cols, surrogate, get_max_surrogate_key(existing, surrogate)
    )


def _build_date_attributes(
    days: DataFrame, day: Column, fiscal_start_month: int
) -> DataFrame:
    # A fiscal year is named for the year it ends in, so shift its first month to January of that year.
    fiscal_day = add_months(day, (13 - fiscal_start_month) % 12)
    attributes = {
        "date_key": date_key(day),
        "calendar_date": day,
        "calendar_year": year(day),
        "calendar_quarter": quarter(day),
        "calendar_month": month(day),
        "day_of_month": dayofmonth(day),
        "iso_year": extract(lit("YEAROFWEEK"), day),
        "iso_week": weekofyear(day),
        "iso_weekday": weekday(day) + 1,
        "fiscal_year": year(fiscal_day),
        "fiscal_quarter": quarter(fiscal_day),
    }
    return days.select(*alias_columns(attributes))
