"""Streaming join of order lines to order headers."""

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from martwright.functions.calendar import Period, timestamp_literal
from martwright.functions.columns import union_all
from martwright.plans.facts.sales import LINE_GRAIN
from martwright.plans.job import job
from martwright.sources.tables import Sources
from martwright.storage.scratch import materialize
from martwright.storage.warehouse import Warehouse, run_concurrently
from martwright.streaming.feed import BACKFILL_CUTOFFS, SOURCE_TABLE, Feed
from martwright.streaming.sinks import DeduplicatedTable

_LINE_COLUMNS = [*LINE_GRAIN, "product_id", "amount", "logged_at"]
_HEADER_COLUMNS = ["account_id", "branch_id", "ordered_at"]


class LineHeaderJoiner:
    """A sink for both streams that appends each line to ``matched_lines`` once its header has arrived.

    A header matches if it was logged at most ``within`` before or after the line. Unmatched lines are buffered
    in ``held_lines``. Once the header high-water mark passes a line's join window, it stays there for repair.

    Spark's built-in stream-stream join would shuffle all rows of an order, including duplicates, to one task.
    Joining per micro-batch deduplicates before the shuffle and lets a skewed order be split across tasks.
    """

    def __init__(
        self,
        store: Warehouse,
        period: Period = "day",
        within: timedelta = timedelta(hours=24),
    ):
        self.headers = DeduplicatedTable(store, "arrived_headers", "order_id", period)
        self.matched = DeduplicatedTable(store, "matched_lines", LINE_GRAIN, period)
        self.held = store.table(
            "held_lines", partition_by="is_waiting", rebalance=False
        )
        self.within = within

    def add(self, batch_df: DataFrame) -> None:
        lines, headers = (
            batch_df.where(col(SOURCE_TABLE) == table)
            for table in ("order_lines", "order_headers")
        )
        lines = lines.select(*_LINE_COLUMNS)
        if self.held.exists:
            lines = lines.unionByName(self.held.read([True]).drop("is_waiting"))
        _, header_watermark = run_concurrently(
            partial(
                self.headers.add,
                headers.select("order_id", "logged_at", *_HEADER_COLUMNS),
            ),
            partial(self._latest_logged, headers),
        )

        joined = materialize(self._with_headers(lines))
        has_header = col("header_id").isNotNull()
        is_waiting = col("logged_at") + self.within >= timestamp_literal(
            header_watermark
        )
        unmatched = joined.where(~has_header).select(
            *_LINE_COLUMNS, is_waiting.alias("is_waiting")
        )
        # Commit matched lines to the fact table before removing them from the buffer, so a failure cannot lose them.
        self.matched.add(
            joined.where(has_header).select(*_LINE_COLUMNS, *_HEADER_COLUMNS)
        )
        self.held.replace(unmatched, [True], headers_upto=str(header_watermark))

    def read(self) -> DataFrame:
        """Return all received lines, deduplicated, with a ``matched`` flag. Pending lines count as unmatched."""
        matched = self.matched.read()
        unmatched = (
            self.held.read()
            .drop("is_waiting")
            .distinct()
            .join(matched, LINE_GRAIN, "left_anti")
        )
        return union_all(
            [
                matched.withColumn("matched", lit(True)),
                unmatched.withColumn("matched", lit(False)),
            ]
        )

    def _with_headers(self, lines: DataFrame) -> DataFrame:
        headers = self.headers.logged_near(lines, self.within)
        headers = headers.selectExpr(
            "order_id AS header_id", "logged_at AS header_logged_at", *_HEADER_COLUMNS
        )
        in_join_window = (
            F.abs(col("header_logged_at") - col("logged_at")) <= self.within
        )
        return lines.distinct().join(
            headers, (col("order_id") == col("header_id")) & in_join_window, "left"
        )

    def _latest_logged(self, new_headers: DataFrame) -> datetime:
        previous_watermark = datetime.fromisoformat(
            self.held.notes.get("headers_upto", str(datetime.min))
        )
        return max(
            previous_watermark,
            new_headers.agg(F.max("logged_at")).first()[0] or previous_watermark,
        )


@job(
    """order_id bigint, line_no int, product_id bigint, amount decimal(14,2), matched boolean, account_id bigint,
    branch_id bigint, ordered_at timestamp_ntz""",
    key="order_id, line_no",
)
def stream_join_lines_to_orders(
    spark: SparkSession,
    source_dir: str,
    warehouse: str | None = None,
    cuts: tuple[str, ...] = BACKFILL_CUTOFFS,
    period: Period = "month",
) -> DataFrame:
    """Join the line and header streams, leaving a line unmatched if its header is not logged within a day of it."""
    sources = Sources(spark, source_dir)
    store = Warehouse(spark, warehouse).area("order_join_stream")
    joiner = LineHeaderJoiner(store, period)
    Feed(store, ["order_lines", "order_headers"]).backfill(sources, joiner.add, cuts)
    return joiner.read()
