"""Order analytics: delivery times, late delivery prediction and sampling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, percentile_approx

from martwright.functions.calendar import seconds_between
from martwright.operators.learning import score_probability
from martwright.operators.load import extract_window
from martwright.operators.profile import sample_groups
from martwright.plans.job import job
from martwright.plans.order_star import get_first_milestone
from martwright.sources.tables import Sources


@job(
    "branch_id bigint, order_count bigint, p50_seconds bigint, p90_seconds bigint, p99_seconds bigint",
    key="branch_id",
)
def delivery_time_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 order-to-delivery times per branch, with a rank error of at most 0.1%."""
    sources = Sources(spark, source_dir)
    quantiles = percentile_approx(
        seconds_between("ordered_at", "delivered_at"), [0.5, 0.9, 0.99], accuracy=1000
    )
    return (
        sources.distinct("order_headers", "branch_id", "ordered_at")
        .join(get_first_milestone(sources, "delivered_at", "delivered"), "order_id")
        .groupBy("branch_id")
        .agg(count("*").alias("order_count"), quantiles.alias("q"))
        .selectExpr(
            "*", "q[0] AS p50_seconds", "q[1] AS p90_seconds", "q[2] AS p99_seconds"
        )
    )


@job("order_id bigint, was_late boolean, late_probability double", key="order_id")
def predict_late_delivery(
    spark: SparkSession, source_dir: str, cutoff: str = "2024-01-01"
) -> DataFrame:
    """Train a late delivery model on orders placed before ``cutoff``, and score orders placed on or after it.

    Features use only the header fields available when the order is placed. ``was_late`` is the actual
    outcome, where known, for evaluating the predictions.
    """
    sources = Sources(spark, source_dir)
    orders = (
        sources.distinct(
            "order_headers", "ordered_at", "due_date", "branch_id", "channel", "is_rush"
        )
        .join(
            get_first_milestone(sources, "delivered_at", "delivered"),
            "order_id",
            "left",
        )
        .selectExpr(
            "*",
            "date(delivered_at) > due_date AS was_late",
            "date_diff(due_date, date(ordered_at)) AS days_promised",
            "coalesce(sign(days_promised) * log1p(abs(days_promised)), 0) AS log_days_promised",
            "weekday(date(ordered_at)) AS weekday",
            "month(ordered_at) AS month",
        )
    )
    return score_probability(
        training=extract_window(orders, "ordered_at", before=cutoff),
        scored=extract_window(orders, "ordered_at", since=cutoff),
        label="was_late",
        categories=[
            "days_promised",
            "branch_id",
            "channel",
            "is_rush",
            "weekday",
            "month",
        ],
        numbers=["log_days_promised"],
        name="late_probability",
    )


@job(
    """order_id bigint, line_no int, product_id bigint, quantity int, amount decimal(14,2),
    booked_at timestamp_ntz, voided_at timestamp_ntz, weight int""",
    key="order_id, line_no",
)
def sample_whole_orders(
    spark: SparkSession, source_dir: str, one_in: int = 10
) -> DataFrame:
    """Return a deterministic sample of orders with all their lines; multiply by ``weight`` to estimate totals."""
    columns = ["product_id", "quantity", "amount", "booked_at", "voided_at"]
    return sample_groups(
        Sources(spark, source_dir).distinct("order_lines", *columns), "order_id", one_in
    )
