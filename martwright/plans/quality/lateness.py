"""Measure late-arriving data and its impact on previously published figures."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    asc_nulls_last,
    coalesce,
    col,
    count,
    date_add,
    lit,
    when,
)

from martwright.functions.calendar import truncate_to_month, seconds_between
from martwright.functions.columns import union_all
from martwright.plans.job import job
from martwright.sources.tables import Sources

EVENT_TIME_COLUMNS = {
    "account_log": "effective_at",
    "order_headers": "ordered_at",
    "order_lines": "booked_at",
    "order_milestones": "occurred_at",
    "stock_moves": "moved_at",
}
# 1 hour, 1 day, 1 week, 30 days and 1 year.
LATENESS_THRESHOLD_HOURS = (1, 24, 168, 720, 8760)


@job(
    "source_table string, within_hours int, row_count bigint, share_arrived double",
    key="source_table, within_hours",
)
def profile_arrival_delays(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute, per source, the cumulative share of rows logged within each threshold of their event time.

    Use this to choose a load's watermark delay or lookback window. ``row_count`` is per delay bucket,
    not cumulative, and ``within_hours`` is null for rows that exceed the largest threshold.
    """
    sources = Sources(spark, source_dir)
    delays = union_all(
        sources.distinct(table, event_time_col, "logged_at")
        .dropna(subset=event_time_col)
        .select(
            lit(table).alias("source_table"),
            seconds_between(event_time_col, "logged_at").alias("delay"),
        )
        for table, event_time_col in EVENT_TIME_COLUMNS.items()
    )
    delay_bucket = coalesce(
        *(
            when(col("delay") <= hours * 3600, hours)
            for hours in LATENESS_THRESHOLD_HOURS
        )
    )
    counts = delays.groupBy("source_table", delay_bucket.alias("within_hours")).agg(
        count("*").alias("row_count")
    )
    source_window = Window.partitionBy("source_table")
    cumulative_count = F.sum("row_count").over(
        source_window.orderBy(asc_nulls_last("within_hours"))
    )
    return counts.withColumn(
        "share_arrived", cumulative_count / F.sum("row_count").over(source_window)
    )


@job(
    """month_start date, first_reported decimal(38,2), logged_since decimal(38,2), voided_since decimal(38,2),
    restated decimal(38,2)""",
    key="month_start",
)
def explain_revenue_restatements(
    spark: SparkSession, source_dir: str, closing_days: int = 5
) -> DataFrame:
    """Reconcile each month's revenue as reported at month-end close with its current value.

    A month closes ``closing_days`` after it ends. Restated revenue is the originally reported revenue,
    plus non-voided lines logged since the close, minus reported lines voided since the close.
    """
    lines = Sources(spark, source_dir).distinct(
        "order_lines", "booked_at", "logged_at", "voided_at", "amount"
    )
    closed_at = date_add(
        add_months(truncate_to_month("booked_at"), 1), closing_days
    ).cast("timestamp_ntz")
    is_active = col("voided_at").isNull()
    was_reported = (col("logged_at") < closed_at) & (
        is_active | (col("voided_at") >= closed_at)
    )
    filters = {
        "first_reported": was_reported,
        "logged_since": is_active & ~was_reported,
        "voided_since": was_reported & ~is_active,
        "restated": is_active,
    }
    totals = [
        coalesce(F.sum(when(cond, col("amount"))), lit(0)).alias(name)
        for name, cond in filters.items()
    ]
    return lines.groupBy(truncate_to_month("booked_at").alias("month_start")).agg(
        *totals
    )
