"""Streaming aggregation of fulfilment events into per-order state."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from martwright.functions.calendar import Period
from martwright.plans.job import job
from martwright.sources.tables import Sources
from martwright.storage.sizes import estimate_bucket_count
from martwright.storage.warehouse import Warehouse
from martwright.streaming.feed import BACKFILL_CUTOFFS, Feed
from martwright.streaming.sinks import DeduplicatedTable

_TRACKED_MILESTONES = ("picked", "shipped", "delivered")


class FulfilmentState:
    """A streaming sink that maintains ``fulfilment_state``, an accumulating snapshot with one row per order.

    Each row holds only count, min and max aggregates, so new events can be merged in any order
    without rereading earlier events.
    """

    def __init__(self, store: Warehouse, buckets: int, period: Period = "day"):
        self.events = DeduplicatedTable(store, "counted_events", "event_id", period)
        self.snapshot = store.keyed_table("fulfilment_state", "order_id", buckets)

    def add(self, batch_df: DataFrame) -> None:
        self.events.add(batch_df.drop("carrier"))
        updates = self.events.since(self.snapshot.notes.get("load_no", 0)).selectExpr(
            "order_id",
            "1L AS event_count",
            *(
                f"IF(milestone = '{name}', occurred_at, NULL) AS {name}_at"
                for name in _TRACKED_MILESTONES
            ),
            "struct(occurred_at, event_id, milestone) AS last_event",
        )
        self.snapshot.upsert(
            updates, _merge_partial_states, load_no=self.events.last_load
        )

    def read(self) -> DataFrame:
        return (
            self.snapshot.read()
            .withColumn("status", col("last_event.milestone"))
            .drop("last_event")
        )


@job(
    """order_id bigint, event_count bigint, picked_at timestamp_ntz, shipped_at timestamp_ntz,
    delivered_at timestamp_ntz, status string""",
    key="order_id",
)
def stream_fulfilment_state(
    spark: SparkSession,
    source_dir: str,
    warehouse: str | None = None,
    cuts: tuple[str, ...] = BACKFILL_CUTOFFS,
    period: Period = "month",
    buckets: int | None = None,
) -> DataFrame:
    """Maintain each order's milestones and status from events that may arrive out of order."""
    sources = Sources(spark, source_dir)
    store = Warehouse(spark, warehouse).area("fulfilment_stream")
    state = FulfilmentState(
        store,
        buckets or estimate_bucket_count(sources.read("order_milestones")),
        period,
    )
    Feed(store, "order_milestones").backfill(sources, state.add, cuts)
    return state.read()


def _merge_partial_states(partial_rows: DataFrame) -> DataFrame:
    return partial_rows.groupBy("order_id").agg(
        F.sum("event_count").alias("event_count"),
        *(F.min(f"{name}_at").alias(f"{name}_at") for name in _TRACKED_MILESTONES),
        F.max("last_event").alias("last_event"),
    )
