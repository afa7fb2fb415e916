"""Streaming jobs that stage order lines and aggregate them by day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from martwright.functions.calendar import Period
from martwright.operators.model import Star
from martwright.operators.summaries import build_aggregate, refresh_aggregate
from martwright.plans.facts.sales import LINE_GRAIN
from martwright.plans.job import job
from martwright.plans.order_star import product_dimension, with_booking_periods
from martwright.sources.schemas import SOURCE_TABLES
from martwright.sources.tables import Sources
from martwright.storage.warehouse import Warehouse
from martwright.streaming.feed import BACKFILL_CUTOFFS, Feed
from martwright.streaming.sinks import DeduplicatedTable


class DailyRevenue:
    """A streaming sink that incrementally aggregates non-voided order lines into ``daily_revenue``."""

    grain = ("booked_date", "department_id")
    measures = ("quantity", "amount")

    def __init__(self, sources: Sources, store: Warehouse, period: Period = "day"):
        self.products = product_dimension(sources)
        self.lines = DeduplicatedTable(store, "counted_lines", LINE_GRAIN, period)
        self.summary = store.table("daily_revenue")

    def add(self, batch_df: DataFrame) -> None:
        non_voided = batch_df.where(col("voided_at").isNull())
        self.lines.add(
            non_voided.select(
                *LINE_GRAIN, "logged_at", "booked_at", "product_id", *self.measures
            )
        )
        new_lines = with_booking_periods(
            self.lines.since(self.summary.notes.get("load_no", 0))
        )
        inserted = Star(new_lines, {"product_id": self.products}).select(
            *self.grain, *self.measures
        )
        if self.summary.exists:
            summary = refresh_aggregate(
                self.summary.read(), inserted, None, None, self.grain, self.measures
            )
        else:
            summary = build_aggregate(inserted, self.grain, self.measures)
        self.summary.write(summary, load_no=self.lines.last_load)


@job(SOURCE_TABLES["order_lines"].columns, key="order_id, line_no")
def stream_stage_order_lines(
    spark: SparkSession,
    source_dir: str,
    warehouse: str | None = None,
    cuts: tuple[str, ...] = BACKFILL_CUTOFFS,
    period: Period = "month",
) -> DataFrame:
    """Stream order lines into a staging table exactly once, deduplicating redelivered rows."""
    sources = Sources(spark, source_dir)
    store = Warehouse(spark, warehouse).area("line_staging_stream")
    staging_table = DeduplicatedTable(store, "staged_order_lines", LINE_GRAIN, period)
    Feed(store, "order_lines").backfill(sources, staging_table.add, cuts)
    return staging_table.read()


@job(
    "booked_date date, department_id bigint, line_count bigint, quantity bigint, revenue decimal(38,2)",
    key="booked_date, department_id",
)
def stream_daily_revenue(
    spark: SparkSession,
    source_dir: str,
    warehouse: str | None = None,
    cuts: tuple[str, ...] = BACKFILL_CUTOFFS,
    period: Period = "month",
) -> DataFrame:
    """Incrementally aggregate revenue by day and department. Late-arriving lines count toward their booked date."""
    sources = Sources(spark, source_dir)
    store = Warehouse(spark, warehouse).area("daily_revenue_stream")
    revenue = DailyRevenue(sources, store, period)
    Feed(store, "order_lines").backfill(sources, revenue.add, cuts)
    return revenue.summary.read().selectExpr(
        *revenue.grain,
        "row_count AS line_count",
        "quantity_sum AS quantity",
        "amount_sum AS revenue"
    )
