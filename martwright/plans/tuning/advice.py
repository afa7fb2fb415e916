"""Profiling jobs that inform the choice of aggregate tables and table layouts."""

from pyspark.sql import DataFrame, SparkSession

from martwright.functions.columns import union_all
from martwright.operators.profile import find_frequent_values
from martwright.operators.summaries import (
    ROW_COUNT,
    compute_aggregate_sizes,
    enumerate_grains,
    choose_aggregates,
)
from martwright.plans.job import job, create_literal_df
from martwright.plans.order_star import build_order_star
from martwright.sources.tables import Sources

_STAR_COLUMNS = {
    "account": "account_id",
    "branch": "branch_id",
    "channel": "channel",
    "day": "booked_date",
    "month": "month_start",
    "product": "product_id",
}
_JOIN_KEYS = {
    "order_lines": ["product_id", "order_id"],
    "order_headers": ["account_id", "branch_id"],
}


@job("grain string, row_count bigint, reduction double", key="grain")
def summary_sizes(
    spark: SparkSession,
    source_dir: str,
    dimensions: tuple[str, ...] = ("product", "account", "branch", "month"),
) -> DataFrame:
    """Return the exact aggregate row count for each subset of the dimensions."""
    return _compute_grain_sizes(Sources(spark, source_dir), dimensions, exact=True)


@job("grain string, fact_rows bigint, estimated_rows bigint", key="grain")
def approx_summary_sizes(
    spark: SparkSession,
    source_dir: str,
    dimensions: tuple[str, ...] = ("product", "account", "day", "branch", "channel"),
) -> DataFrame:
    """Estimate the aggregate row count for each subset of the dimensions, without grouping by them."""
    return _compute_grain_sizes(
        Sources(spark, source_dir), dimensions, exact=False
    ).withColumnRenamed(ROW_COUNT, "estimated_rows")


@job(
    "round_no int, grain string, row_count bigint, benefit bigint, total_cost bigint",
    key="round_no",
)
def choose_summaries(
    spark: SparkSession,
    source_dir: str,
    dimensions: tuple[str, ...] = ("product", "account", "branch", "month", "channel"),
    how_many: int = 5,
) -> DataFrame:
    """Greedily select the aggregates that most reduce the rows scanned across all possible groupings."""
    selections = choose_aggregates(
        _compute_grain_sizes(Sources(spark, source_dir), dimensions, exact=True),
        how_many,
    )
    return create_literal_df(
        spark,
        [
            {"round_no": round_no, **selection._asdict()}
            for round_no, selection in enumerate(selections, 1)
        ],
    )


@job(
    "key_column string, key_value bigint, table_rows bigint, estimated_rows bigint",
    key="key_column, key_value",
)
def find_skewed_keys(
    spark: SparkSession, source_dir: str, share: float = 0.015
) -> DataFrame:
    """Return the join key values that account for at least ``share`` of an order table's rows."""
    sources = Sources(spark, source_dir)
    return union_all(
        find_frequent_values(sources.read(table), keys, share).selectExpr(
            f"'{table}.' || key_column AS key_column",
            "key_value",
            "table_rows",
            "value_rows AS estimated_rows",
        )
        for table, keys in _JOIN_KEYS.items()
    )


def _compute_grain_sizes(
    sources: Sources, dimensions: tuple[str, ...], exact: bool
) -> DataFrame:
    star = build_order_star(
        sources.sized_for("order_lines", "order_headers"),
        ["product_id", "booked_at"],
        "order",
    )
    fact = star.select(*(_STAR_COLUMNS[name] for name in dimensions)).toDF(*dimensions)
    return compute_aggregate_sizes(
        fact, enumerate_grains(dimensions), exact, large=["product", "account"]
    )
