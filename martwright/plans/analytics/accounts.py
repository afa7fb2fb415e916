"""Account behavior analytics: cohort retention and RFM clustering."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, date_diff, lit

from martwright.functions.calendar import (
    truncate_to_day,
    truncate_to_month,
    period_index,
)
from martwright.operators.learning import assign_behavior_clusters
from martwright.plans.job import job
from martwright.plans.order_star import compute_order_revenue
from martwright.sources.tables import Sources


@job(
    """cohort_month date, months_since int, order_count bigint, active_accounts bigint, cohort_size bigint,
    retention double""",
    key="cohort_month, months_since",
)
def account_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute monthly retention for cohorts of accounts, grouped by the month of their first order.

    Both windows run on monthly aggregates, so their partition size is bounded by the number of months.
    """
    orders = Sources(spark, source_dir).distinct(
        "order_headers", "account_id", "ordered_at"
    )
    months_since = period_index("month_start", "month") - period_index(
        "cohort_month", "month"
    )
    return (
        orders.dropna(subset="account_id")
        .groupBy("account_id", truncate_to_month("ordered_at").alias("month_start"))
        .agg(count("*").alias("orders"))
        .withColumn(
            "cohort_month", F.min("month_start").over(Window.partitionBy("account_id"))
        )
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(F.sum("orders").alias("order_count"), count("*").alias("active_accounts"))
        .withColumn(
            "cohort_size",
            F.max("active_accounts").over(Window.partitionBy("cohort_month")),
        )
        .withColumn("retention", col("active_accounts") / col("cohort_size"))
    )


@job(
    "account_id bigint, recency_days int, order_count bigint, revenue decimal(38,2), cluster_id int",
    key="account_id",
)
def cluster_account_behavior(
    spark: SparkSession, source_dir: str, clusters: int = 5
) -> DataFrame:
    """Cluster accounts by recency, frequency and revenue; a higher ``cluster_id`` means higher revenue."""
    sources = Sources(spark, source_dir)
    last_order_date = (
        sources.read("order_headers")
        .agg(truncate_to_day(F.max("ordered_at")))
        .first()[0]
    )
    account_features = (
        sources.distinct("order_headers", "account_id", "ordered_at")
        .dropna(subset="account_id")
        .join(compute_order_revenue(sources), "order_id", "left")
        .groupBy("account_id")
        .agg(
            date_diff(lit(last_order_date), truncate_to_day(F.max("ordered_at"))).alias(
                "recency_days"
            ),
            count("*").alias("order_count"),
            coalesce(F.sum("revenue"), lit(0)).alias("revenue"),
        )
    )
    return assign_behavior_clusters(
        account_features, ["recency_days", "order_count", "revenue"], clusters
    )
