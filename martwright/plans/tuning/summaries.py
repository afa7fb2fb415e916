"""Storing, refreshing and using summary tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, hll_union_agg, year

from martwright.functions.calendar import timestamp_literal, truncate_to_month
from martwright.functions.sketches import distinct_estimate, distinct_sketch
from martwright.operators.load import INITIAL_WATERMARK, advance_marks
from martwright.operators.model import Measure, Star
from martwright.operators.olap import named_subtotals
from martwright.operators.summaries import (
    ROW_COUNT,
    build_aggregate,
    refresh_aggregate,
    rollup_aggregate,
)
from martwright.plans.job import job
from martwright.plans.order_star import branch_dimension, build_order_star
from martwright.sources.tables import Sources
from martwright.storage.scratch import scratch_scope
from martwright.storage.tables import StoredTable
from martwright.storage.warehouse import Warehouse


@job(
    """branch_id bigint, category_id bigint, month_start date, line_count bigint, amount_count bigint,
    amount_sum decimal(38,2), amount_min decimal(14,2), amount_max decimal(14,2), quantity_count bigint,
    quantity_sum bigint, quantity_min int, quantity_max int""",
    key="branch_id, category_id, month_start",
)
def build_revenue_summary(
    spark: SparkSession, source_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Write a mergeable aggregate of the active (non-voided) lines by branch, category and month."""
    grain = ["branch_id", "category_id", "month_start"]
    measures = ["amount", "quantity"]
    star = build_order_star(
        Sources(spark, source_dir),
        ["product_id", "booked_at", *measures],
        "order",
        "product",
    )
    summary = build_aggregate(star.select(*grain, *measures), grain, measures)
    stored_summary = Warehouse(spark, warehouse).store(
        "revenue_by_branch_category_month", summary
    )
    return stored_summary.withColumnRenamed(ROW_COUNT, "line_count")


@job(
    """product_id bigint, month_start date, line_count bigint, amount_count bigint, amount_sum decimal(38,2),
    amount_min decimal(14,2), amount_max decimal(14,2)""",
    key="product_id, month_start",
)
def refresh_revenue_summary(
    spark: SparkSession,
    source_dir: str,
    warehouse: str | None = None,
    cutoff: str = "2024-07-01",
) -> DataFrame:
    """Write an aggregate by product and month as of ``cutoff``, then merge in later inserts and voids.

    Only changed month partitions are rewritten. The ``logged_at`` and ``voided_at`` watermarks are saved
    in the same commit as the data, so each subsequent run processes only the changes past those watermarks.
    """
    lines = (
        Sources(spark, source_dir)
        .read("order_lines")
        .withColumn("month_start", truncate_to_month("booked_at"))
    )
    summary = Warehouse(spark, warehouse).table(
        "revenue_by_product_month", "month_start"
    )
    if not summary.exists:
        _refresh_summary(summary, lines, cutoff)
    _refresh_summary(summary, lines, None)
    return summary.read().withColumnRenamed(ROW_COUNT, "line_count")


@job(
    """territory string, booked_year int, line_count bigint, revenue decimal(38,2), min_amount decimal(14,2),
    max_amount decimal(14,2), avg_amount double""",
    key="territory, booked_year",
)
def answer_from_summary(
    spark: SparkSession, source_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Write an aggregate by branch and month, then roll it up to territory and year without rescanning the lines."""
    sources = Sources(spark, source_dir)
    lines = build_order_star(sources, ["booked_at", "amount"], "order").select(
        "branch_id", "month_start", "amount"
    )
    summary = build_aggregate(lines, ["branch_id", "month_start"], "amount")
    stored_summary = Warehouse(spark, warehouse).store(
        "revenue_by_branch_month", summary
    )
    return rollup_aggregate(
        _with_territory(stored_summary, sources).withColumn(
            "booked_year", year("month_start")
        ),
        by=["territory", "booked_year"],
        measures={
            "line_count": Measure("count"),
            "revenue": Measure("sum", "amount"),
            "min_amount": Measure("min", "amount"),
            "max_amount": Measure("max", "amount"),
            "avg_amount": Measure("avg", "amount"),
        },
    )


@job(
    "level_name string, territory string, order_year int, order_count bigint, account_estimate bigint",
    key="level_name, territory, order_year",
)
def distinct_accounts_summary(
    spark: SparkSession, source_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Write HLL sketches of ordering accounts by branch and month, and estimate distinct counts at coarser grains.

    Distinct counts are not additive, but their sketches can be merged.
    """
    sources = Sources(spark, source_dir)
    summary = (
        sources.distinct("order_headers", "branch_id", "ordered_at", "account_id")
        .groupBy("branch_id", truncate_to_month("ordered_at").alias("month_start"))
        .agg(
            count("*").alias("orders"), distinct_sketch("account_id").alias("accounts")
        )
    )
    stored_summary = Warehouse(spark, warehouse).store(
        "accounts_by_branch_month", summary
    )
    return named_subtotals(
        _with_territory(stored_summary, sources).withColumn(
            "order_year", year("month_start")
        ),
        levels={
            "territory_year": ["territory", "order_year"],
            "year": ["order_year"],
            "total": [],
        },
        measures={
            "order_count": F.sum("orders"),
            "account_estimate": distinct_estimate(hll_union_agg("accounts")),
        },
    )


def _with_territory(summary: DataFrame, sources: Sources) -> DataFrame:
    return Star(summary, {"branch_id": branch_dimension(sources)}).select(
        *summary.columns, "territory"
    )


@scratch_scope()
def _refresh_summary(
    summary: StoredTable, lines: DataFrame, cutoff: str | None
) -> None:
    """Incrementally refresh the product-month aggregate from its stored watermarks up to ``cutoff``."""
    grain = ["product_id", "month_start"]
    old_watermarks = summary.notes.get(
        "marks", {"logged_at": INITIAL_WATERMARK, "voided_at": INITIAL_WATERMARK}
    )
    new_watermarks = advance_marks(lines, old_watermarks, cutoff)
    was_active = _is_active_at(old_watermarks)
    is_active = _is_active_at(new_watermarks)
    inserted_lines, deleted_lines, active_lines = (
        lines.where(condition)
        .select("order_id", "line_no", *grain, "amount")
        .distinct()
        for condition in (is_active & ~was_active, was_active & ~is_active, is_active)
    )
    if not summary.exists:
        summary.write(
            build_aggregate(active_lines, grain, "amount"), marks=new_watermarks
        )
    elif new_watermarks != old_watermarks:
        changed_months = summary.partitions_of(lines.where(was_active != is_active))
        refreshed = refresh_aggregate(
            summary.read(changed_months),
            inserted_lines,
            deleted_lines,
            active_lines,
            grain,
            "amount",
        )
        summary.replace(refreshed, changed_months, marks=new_watermarks)


def _is_active_at(watermarks: dict[str, str]) -> Column:
    """Return a predicate matching lines that were logged and not yet voided as of ``watermarks``."""
    is_not_voided = col("voided_at").isNull() | (
        col("voided_at") > timestamp_literal(watermarks["voided_at"])
    )
    return (
        col("logged_at") <= timestamp_literal(watermarks["logged_at"])
    ) & is_not_voided
