"""Inventory fact tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import date_diff, expr, lit

from martwright.functions.calendar import truncate_to_day
from martwright.operators.facts import (
    PERIOD_START,
    compute_fifo_aging,
    find_balance_intervals,
    build_periodic_snapshot,
)
from martwright.plans.job import job
from martwright.sources.tables import Sources

AGE_BANDS = {
    "units_0_30": 30,
    "units_31_90": 90,
    "units_91_365": 365,
    "units_over_365": None,
}


@job(
    """branch_id bigint, product_id bigint, month_start date, move_count bigint, quantity_in bigint,
    quantity_out bigint, closing_balance bigint""",
    key="branch_id, product_id, month_start",
)
def monthly_stock_snapshot(
    spark: SparkSession,
    source_dir: str,
    start: str = "2023-01-01",
    end: str = "2024-12-31",
) -> DataFrame:
    """Return stock flows and closing balances per branch, product and month, including months with no movements."""
    snapshot = build_periodic_snapshot(
        Sources(spark, source_dir).read("stock_moves"),
        keys=["branch_id", "product_id"],
        ts="moved_at",
        period="month",
        start=start,
        end=end,
        balances={"closing_balance": "quantity"},
        flows={
            "move_count": lit(1),
            "quantity_in": expr("greatest(quantity, 0)"),
            "quantity_out": expr("-least(quantity, 0L)"),
        },
    )
    return snapshot.withColumnRenamed(PERIOD_START, "month_start")


@job(
    """branch_id bigint, product_id bigint, on_hand bigint, units_0_30 bigint, units_31_90 bigint,
    units_91_365 bigint, units_over_365 bigint""",
    key="branch_id, product_id",
)
def stock_age_bands(
    spark: SparkSession, source_dir: str, on: str = "2024-12-31"
) -> DataFrame:
    """Return stock on hand at the end of day ``on``, bucketed by age in days on a FIFO basis."""
    age_days = date_diff(truncate_to_day(lit(on)), truncate_to_day("moved_at"))
    moves = Sources(spark, source_dir).read("stock_moves").where(age_days >= 0)
    return compute_fifo_aging(
        moves, ["branch_id", "product_id"], "quantity", age_days, AGE_BANDS
    )


@job(
    "branch_id bigint, product_id bigint, out_from date, back_on date, days_out int",
    key="branch_id, product_id, out_from",
)
def stockout_spells(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find stockout intervals per branch and product, based on daily closing balances.

    ``back_on`` is null for ongoing stockouts. Days before the product's first movement at the branch are excluded.
    """
    moves = Sources(spark, source_dir).read("stock_moves")
    stockouts = find_balance_intervals(
        moves,
        ["branch_id", "product_id"],
        "moved_at",
        "quantity",
        lambda balance: balance <= 0,
    )
    return stockouts.selectExpr(
        "*",
        "valid_from AS out_from",
        "valid_to AS back_on",
        "date_diff(valid_to, valid_from) AS days_out",
    )
