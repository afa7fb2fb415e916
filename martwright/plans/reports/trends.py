"""Time series reports for revenue and stock."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from martwright.functions.calendar import truncate_to_day
from martwright.operators.facts import PERIOD_START, build_periodic_snapshot
from martwright.operators.model import Measure
from martwright.operators.olap import (
    compare_periods,
    running_measure,
    aggregate_semi_additive,
    star_query,
)
from martwright.plans.job import job
from martwright.plans.order_star import build_order_star
from martwright.sources.tables import Sources


@job(
    """account_id bigint, month_start date, revenue decimal(38,2), prior_revenue decimal(38,2),
    difference decimal(38,2), growth double""",
    key="account_id, month_start",
)
def revenue_year_over_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare each account's monthly revenue with the same calendar month of the prior year."""
    star = build_order_star(
        Sources(spark, source_dir), ["booked_at", "amount"], "order"
    )
    monthly_revenue = star_query(
        star,
        by=["account_id", "month_start"],
        measures={"revenue": Measure("sum", "amount")},
        where={"amount": col("amount").isNotNull()},
    )
    return compare_periods(
        monthly_revenue, "account_id", "month_start", "revenue", offset=12
    )


@job(
    """product_id bigint, month_start date, revenue decimal(38,2), year_to_date decimal(38,2),
    moving_3_months decimal(38,2)""",
    key="product_id, month_start",
)
def running_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each product's monthly revenue with year-to-date and three-month moving totals."""
    star = build_order_star(
        Sources(spark, source_dir), ["product_id", "booked_at", "amount"]
    )
    monthly_revenue = star_query(
        star,
        by=["product_id", "month_start"],
        measures={"revenue": Measure("sum", "amount")},
        where={"amount": col("amount").isNotNull()},
    )
    moving_totals = running_measure(
        monthly_revenue,
        "product_id",
        "month_start",
        "revenue",
        "moving_3_months",
        span=3,
    )
    return running_measure(
        moving_totals,
        "product_id",
        "month_start",
        "revenue",
        "year_to_date",
        reset="year",
    )


@job(
    """branch_id bigint, month_start date, first_day_balance bigint, last_day_balance bigint,
    average_balance double, products_in_stock bigint""",
    key="branch_id, month_start",
)
def semi_additive_stock(
    spark: SparkSession, source_dir: str, year: int = 2024
) -> DataFrame:
    """Compute the first, last and average daily stock balance and in-stock product count per branch and month.

    Balances are additive across products, so the daily snapshot is built at branch grain. Only the
    in-stock count needs product-level balances, and a monthly snapshot is sufficient for that.
    """
    stock_moves = (
        Sources(spark, source_dir)
        .read("stock_moves")
        .withColumn("moved_on", truncate_to_day("moved_at"))
    )
    snapshot_kwargs = {
        "start": f"{year}-01-01",
        "end": f"{year}-12-31",
        "balances": {"balance": "quantity"},
    }
    daily_snapshot = build_periodic_snapshot(
        stock_moves, "branch_id", "moved_on", "day", **snapshot_kwargs
    )
    balances = aggregate_semi_additive(
        daily_snapshot,
        "branch_id",
        PERIOD_START,
        "month",
        "balance",
        {
            "first_day_balance": "first",
            "last_day_balance": "last",
            "average_balance": "average",
        },
    )
    in_stock_counts = (
        build_periodic_snapshot(
            stock_moves,
            ["branch_id", "product_id"],
            "moved_on",
            "month",
            **snapshot_kwargs,
        )
        .groupBy("branch_id", PERIOD_START)
        .agg(count_if(col("balance") > 0).alias("products_in_stock"))
    )
    return balances.join(
        in_stock_counts, ["branch_id", PERIOD_START]
    ).withColumnRenamed(PERIOD_START, "month_start")
