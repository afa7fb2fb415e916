"""Volume and data quality monitoring for a streaming feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from martwright.functions.calendar import truncate_to_day
from martwright.operators.load import merge_changes
from martwright.plans.job import job
from martwright.session import clone_session
from martwright.sources.tables import Sources
from martwright.storage.warehouse import Warehouse
from martwright.streaming.feed import BACKFILL_CUTOFFS, Feed

# A few shuffle partitions are enough: counts are pre-aggregated map-side, and the state is one row per day.
_MONITOR_SETTINGS = {"spark.sql.shuffle.partitions": 4}


def daily_intake(lines: DataFrame) -> DataFrame:
    """Count streaming order lines by logged date.

    No watermark is set, so files are counted no matter how late they arrive.
    """
    return lines.groupBy(truncate_to_day("logged_at").alias("logged_date")).agg(
        expr("count(*) AS rows_received"),
        expr("count_if(logged_at > booked_at + INTERVAL 1 DAY) AS late_rows"),
        expr("count_if(amount IS NULL) AS rows_without_amount"),
    )


@job(
    "logged_date date, rows_received bigint, late_rows bigint, rows_without_amount bigint",
    key="logged_date",
)
def stream_monitor_line_feed(
    spark: SparkSession,
    source_dir: str,
    warehouse: str | None = None,
    cuts: tuple[str, ...] = BACKFILL_CUTOFFS,
) -> DataFrame:
    """Maintain daily counts of lines received, lines more than a day late and lines with a null amount."""
    store = Warehouse(spark, warehouse).area("line_monitor_stream")
    intake = store.table("intake")

    def upsert_daily_counts(batch_df: DataFrame) -> None:
        intake.write(
            merge_changes(
                intake.read_or(batch_df), batch_df, "logged_date", "rows_received"
            )
        )

    feed = Feed(
        Warehouse(clone_session(spark, _MONITOR_SETTINGS), store.path),
        "order_lines",
        daily_intake,
    )
    feed.backfill(Sources(spark, source_dir), upsert_daily_counts, cuts)
    return intake.read()
