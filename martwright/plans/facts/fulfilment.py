"""Order fulfilment fact tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from martwright.functions.columns import union_all
from martwright.operators.facts import (
    PERIOD_START,
    build_accumulating_snapshot,
    build_periodic_snapshot,
)
from martwright.plans.job import job
from martwright.plans.order_star import get_first_milestone
from martwright.sources.tables import Sources

MILESTONES = ("picked", "shipped", "delivered", "returned", "cancelled")


@job(
    """order_id bigint, ordered_at timestamp_ntz, picked_at timestamp_ntz, shipped_at timestamp_ntz,
    delivered_at timestamp_ntz, returned_at timestamp_ntz, cancelled_at timestamp_ntz, seconds_to_ship bigint,
    seconds_in_transit bigint""",
    key="order_id",
)
def fulfilment_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build an accumulating snapshot with each order's earliest milestone timestamps and the lags between them.

    Order headers are unioned with the milestone events, so a single aggregation is enough and no join is needed.
    """
    sources = Sources(spark, source_dir)
    header_events = sources.read("order_headers").selectExpr(
        "order_id", "ordered_at AS occurred_at", "true AS is_header"
    )
    return build_accumulating_snapshot(
        union_all([sources.read("order_milestones"), header_events]),
        key="order_id",
        ts="occurred_at",
        milestones={
            "ordered_at": col("is_header"),
            **{f"{m}_at": col("milestone") == m for m in MILESTONES},
        },
        lags={
            "seconds_to_ship": ("ordered_at", "shipped_at"),
            "seconds_in_transit": ("shipped_at", "delivered_at"),
        },
    )


@job(
    "branch_id bigint, calendar_date date, open_orders bigint, overdue_orders bigint",
    key="branch_id, calendar_date",
)
def daily_order_backlog(
    spark: SparkSession, source_dir: str, year: int = 2024
) -> DataFrame:
    """Count open and overdue orders per branch for each day of ``year``.

    An order is open from its order date until it is shipped, delivered or cancelled. To avoid exploding
    orders into one row per open day, the count is a running sum of deltas: +1 when an order opens and -1
    when it closes. Overdue orders are counted the same way.
    """
    sources = Sources(spark, source_dir)
    close_times = get_first_milestone(
        sources, "closed_at", "shipped", "delivered", "cancelled"
    )
    # If an order closes before it opens or becomes overdue, its +1 and -1 share a date and cancel out.
    deltas = (
        sources.distinct("order_headers", "branch_id", "ordered_at", "due_date")
        .join(close_times, "order_id", "left")
        .selectExpr(
            "branch_id",
            "due_date",
            "date(ordered_at) AS opened_on",
            "date(closed_at) AS closed_on",
        )
        .withColumn(
            "overdue_from",
            expr("IF(due_date < opened_on, opened_on, date_add(due_date, 1))"),
        )
        .selectExpr(
            "branch_id",
            """stack(4,
                opened_on, 1, 0,
                IF(closed_on < opened_on, opened_on, closed_on), -1, 0,
                overdue_from, 0, 1,
                CASE WHEN closed_on < overdue_from THEN overdue_from
                     WHEN closed_on >= overdue_from THEN closed_on END, 0, -1
            ) AS (day, open, overdue)""",
        )
    )
    backlog = build_periodic_snapshot(
        deltas,
        keys="branch_id",
        ts="day",
        period="day",
        start=f"{year}-01-01",
        end=f"{year}-12-31",
        balances={"open_orders": "open", "overdue_orders": "overdue"},
    )
    return backlog.withColumnRenamed(PERIOD_START, "calendar_date")
