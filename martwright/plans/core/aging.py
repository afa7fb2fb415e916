"""Rollup of detail rows to coarser time grains as they age."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from martwright.operators.core import rolling_summary
from martwright.plans.job import job
from martwright.sources.tables import Sources


@job(
    "tier string, period_start date, product_id bigint, line_count bigint, quantity bigint, revenue decimal(38,2)",
    key="tier, period_start, product_id",
)
def age_into_rolling_summary(
    spark: SparkSession,
    source_dir: str,
    daily_from: str = "2024-10-01",
    monthly_from: str = "2023-07-01",
) -> DataFrame:
    """Aggregate recent product sales by day, older sales by month and the oldest by year, preserving totals."""
    return rolling_summary(
        Sources(spark, source_dir).standing_lines(
            "product_id", "booked_at", "quantity", "amount"
        ),
        ts="booked_at",
        keys="product_id",
        measures={
            "line_count": count("*"),
            "quantity": F.sum("quantity"),
            "revenue": F.sum("amount"),
        },
        tiers={"day": daily_from, "month": monthly_from, "year": None},
    )
