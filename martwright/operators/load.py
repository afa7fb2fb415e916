"""Incremental extraction, cleaning and change data capture (CDC) for warehouse loads."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, first, greatest, lit, max_by, size, struct, when

from martwright.functions.columns import (
    ColumnNames,
    alias_columns,
    as_list,
    matching_condition_names,
    columns_except,
    union_all,
)
from martwright.functions.text import strip_to_null
from martwright.operators.skew import broadcast_if_fits, join_lookup
from martwright.storage.scratch import materialize

OP = "op"
INSERT, UPDATE, DELETE = "I", "U", "D"
FAILED_RULES = "failed_rules"
# Watermark for a source that has not been loaded yet.
INITIAL_WATERMARK = "0000-01-01 00:00:00"


class ValidationResult(NamedTuple):
    """The rows that passed validation and the rows that were rejected."""

    rows: DataFrame
    rejects: DataFrame


@dataclass(frozen=True)
class CleaningRule:
    """A rule for parsing the raw text in ``source`` into a typed column.

    ``parse`` receives the stripped text and returns null if it is invalid, which fails the rule.
    If null is a valid result, ``parse`` returns a struct and the value is read from its ``field``.
    Missing text passes unless the column is ``required``.
    """

    source: str
    parse: Callable[[Column], Column]
    required: bool = False
    field: str | None = None


def extract_increment(
    df: DataFrame,
    column: str,
    low_watermark: object = None,
    high_watermark: object = None,
    date_column: str | None = None,
) -> DataFrame:
    """Filter to ``low_watermark < column <= high_watermark``, so consecutive loads cover each row once.

    An omitted watermark leaves that side unbounded. Spark does not push TIMESTAMP_NTZ filters down to
    Parquet. If the source is partitioned or sorted by the date of ``column``, pass that column as
    ``date_column`` to prune other dates.
    """
    data_type = df.schema[column].dataType
    if low_watermark is not None:
        df = df.where(col(column) > lit(str(low_watermark)).cast(data_type))
        df = (
            df.where(col(date_column) >= lit(str(low_watermark)).cast("date"))
            if date_column
            else df
        )
    if high_watermark is not None:
        df = df.where(col(column) <= lit(str(high_watermark)).cast(data_type))
        df = (
            df.where(col(date_column) <= lit(str(high_watermark)).cast("date"))
            if date_column
            else df
        )
    return df


def advance_marks(
    df: DataFrame, marks: Mapping[str, str], before: object = None
) -> dict[str, str]:
    """Advance each time column's watermark to its latest value before the cutoff. Watermarks never decrease.

    Watermarks come from observed values rather than the cutoff, so no rows are missed if the source lags.
    """
    new_watermarks = {}
    for column, watermark in marks.items():
        data_type = df.schema[column].dataType
        value = col(column)
        if before is not None:
            value = when(value < lit(str(before)).cast(data_type), value)
        new_watermarks[column] = greatest(
            F.max(value), lit(watermark).cast(data_type)
        ).cast("string")
    return df.agg(*alias_columns(new_watermarks)).first().asDict()


def extract_window(
    df: DataFrame, column: str, since: object = None, before: object = None
) -> DataFrame:
    """Filter to ``since <= column < before``, for loads bounded by a cutoff rather than a watermark."""
    data_type = df.schema[column].dataType
    if since is not None:
        df = df.where(col(column) >= lit(str(since)).cast(data_type))
    if before is not None:
        df = df.where(col(column) < lit(str(before)).cast(data_type))
    return df


def standardize(
    df: DataFrame, rules: Mapping[str, CleaningRule], padding: str = " \t"
) -> ValidationResult:
    """Replace raw text columns with the typed columns defined by ``rules``.

    Rejected rows keep their successfully parsed values and also include ``failed_rules`` and a
    ``raw`` struct with the original text.
    """
    source_columns = list(dict.fromkeys(rule.source for rule in rules.values()))
    stripped_columns = {
        f"_text_{name}": strip_to_null(rule.source, padding)
        for name, rule in rules.items()
    }
    parsed_columns = {
        name: rule.parse(col(f"_text_{name}")) for name, rule in rules.items()
    }
    failure_conditions = {
        name: col(name).isNull() & (col(f"_text_{name}").isNotNull() | rule.required)
        for name, rule in rules.items()
    }
    validated = materialize(
        df.withColumns({**stripped_columns, "raw": struct(*source_columns)})
        .drop(*source_columns)
        .withColumns(parsed_columns)
        .withColumn(FAILED_RULES, matching_condition_names(failure_conditions))
        .withColumns(
            {name: col(name)[rule.field] for name, rule in rules.items() if rule.field}
        )
        .drop(*stripped_columns)
    )
    is_valid = size(FAILED_RULES) == 0
    return ValidationResult(
        validated.where(is_valid).drop("raw", FAILED_RULES), validated.where(~is_valid)
    )


def latest_per_key(df: DataFrame, key: ColumnNames, order_by: ColumnNames) -> DataFrame:
    """Return the latest row for each key according to ``order_by``, with nulls sorting first.

    Uses an aggregation rather than a window, so hot keys are partially aggregated before the shuffle.
    """
    key = as_list(key)
    latest = max_by(struct(*columns_except(df, key)), struct(*as_list(order_by)))
    return (
        df.groupBy(*key)
        .agg(latest.alias("_latest"))
        .select(*key, "_latest.*")
        .select(*df.columns)
    )


def snapshot_diff(old: DataFrame, new: DataFrame, key: ColumnNames) -> DataFrame:
    """Return the changes between two full snapshots. Each must have one row per key, apart from exact duplicates.

    ``op`` is I, U or D. Non-key columns hold the new values, or null for a delete. A single aggregation
    both deduplicates and matches the rows.
    """
    key = as_list(key)
    values = struct(*columns_except(new, key))
    paired = (
        union_all(
            [
                old.select(*key, values.alias("_old")),
                new.select(*key, values.alias("_new")),
            ]
        )
        .groupBy(*key)
        .agg(*(first(side, ignorenulls=True).alias(side) for side in ("_old", "_new")))
    )
    op = (
        when(col("_old").isNull(), INSERT)
        .when(col("_new").isNull(), DELETE)
        .otherwise(UPDATE)
    )
    return paired.where("NOT _old <=> _new").select(*key, op.alias(OP), "_new.*")


def apply_changes(
    target: DataFrame, changes: DataFrame, key: ColumnNames, order_by: ColumnNames = ()
) -> DataFrame:
    """Upsert and delete rows of ``target``. Deleting an unknown key does nothing.

    With ``order``, a key may have several changes and the last one wins. Changes without an ``op``
    column are all upserts.
    """
    if order_by:
        changes = latest_per_key(changes, key, order_by)
    upserts = changes.where(col(OP) != DELETE) if OP in changes.columns else changes
    changed_keys = broadcast_if_fits(changes.select(*as_list(key)))
    return join_lookup(target, changed_keys, key, "left_anti").unionByName(
        upserts.select(*target.columns)
    )


def merge_changes(
    state: DataFrame, changes: DataFrame, key: ColumnNames, order_by: ColumnNames
) -> DataFrame:
    """Merge changes into a state table that holds the latest change per key, including deletes.

    Deletes are kept as tombstones, so a late-arriving older change can neither overwrite a newer one
    nor restore a deleted key. Merging a batch is idempotent.
    """
    return latest_per_key(
        union_all([state, changes.select(*state.columns)]), key, order_by
    )


def load_partitions(df: DataFrame, path: str, partition_by: ColumnNames) -> None:
    """Overwrite only the partitions of a plain Parquet table that have rows in ``df``."""
    partition_by = as_list(partition_by)
    writer = df.hint("rebalance", *partition_by).write.partitionBy(*partition_by)
    writer.option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(path)
