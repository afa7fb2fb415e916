"""Build the normalized, integrated core layer of the warehouse."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, first, lit, struct, when

from martwright.functions.calendar import (
    TimestampLike,
    Period,
    timestamp_literal,
    truncate_to_period,
)
from martwright.functions.columns import (
    ColumnNames,
    alias_columns,
    as_list,
    columns_except,
)
from martwright.operators.load import ValidationResult
from martwright.operators.skew import with_group_totals


@dataclass(frozen=True)
class Entity:
    """An entity in a denormalized extract: its key and the columns that should functionally depend on it."""

    key: str
    attributes: tuple[str, ...]


def normalize(
    df: DataFrame, entities: Mapping[str, Entity]
) -> dict[str, ValidationResult]:
    """Split a denormalized extract into one table per entity, each with a unique key.

    If a key has conflicting attribute values, all of its variants are rejected.
    ``source_rows`` counts the input rows for each variant. Rows with a null key are dropped.
    """
    tables = {}
    for name, entity in entities.items():
        variants = (
            df.dropna(subset=entity.key)
            .groupBy(entity.key, *entity.attributes)
            .agg(count("*").alias("source_rows"))
        )
        variant_counts = with_group_totals(variants, entity.key, _variants=count("*"))
        tables[name] = ValidationResult(
            variant_counts.where("_variants = 1").drop("_variants"),
            variant_counts.where("_variants > 1").drop("_variants"),
        )
    return tables


def integrate_sources(
    records: DataFrame, key: ColumnNames, source_col: str, priority: Sequence[str]
) -> DataFrame:
    """Merge records from the source systems named in ``source_col`` into one record per key.

    Each attribute takes the first non-null value in ``priority`` order, and ``<attribute>_source`` records
    which system supplied it. ``source_count`` counts the systems that contain the key; unlisted systems are
    ignored. Expects at most one record per system and key, apart from exact duplicates.
    """
    key = as_list(key)
    attributes = columns_except(records, [*key, source_col])
    record_cols = {system: f"_record_{rank}" for rank, system in enumerate(priority)}
    source_aggs = [
        first(
            when(col(source_col) == system, struct(*attributes)), ignorenulls=True
        ).alias(record_col)
        for system, record_col in record_cols.items()
    ]
    output_cols = {}
    for name in attributes:
        candidates = {
            system: col(record_col)[name] for system, record_col in record_cols.items()
        }
        output_cols[name] = coalesce(*candidates.values())
        output_cols[f"{name}_source"] = coalesce(
            *(when(v.isNotNull(), system) for system, v in candidates.items())
        )
    output_cols["source_count"] = sum(
        col(record_col).isNotNull().cast("int") for record_col in record_cols.values()
    )
    pivoted = (
        records.where(col(source_col).isin(*priority)).groupBy(*key).agg(*source_aggs)
    )
    return pivoted.select(*key, *alias_columns(output_cols))


def rolling_summary(
    df: DataFrame,
    ts: str,
    keys: ColumnNames,
    measures: Mapping[str, Column],
    tiers: Mapping[Period, TimestampLike | None],
) -> DataFrame:
    """Aggregate recent rows at a fine time grain and older rows at coarser grains.

    ``tiers`` maps each period length to its start timestamp, newest first. The last tier covers
    all older rows, so its start must be None. Adds the columns ``tier`` and ``period_start``.
    """
    *recent_tiers, (oldest_period, oldest_start) = tiers.items()
    if oldest_start is not None:
        raise ValueError(
            "The last tier must have no start, or the rows before it would be lost."
        )
    tier = lit(oldest_period)
    period_start = truncate_to_period(ts, oldest_period)
    for period, tier_start in reversed(recent_tiers):
        in_tier = col(ts) >= timestamp_literal(tier_start)
        tier = when(in_tier, period).otherwise(tier)
        period_start = when(in_tier, truncate_to_period(ts, period)).otherwise(
            period_start
        )
    grouped = df.groupBy(
        tier.alias("tier"), period_start.alias("period_start"), *as_list(keys)
    )
    return grouped.agg(*alias_columns(measures))
