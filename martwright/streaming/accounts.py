"""Streaming jobs that maintain current accounts and account history from the change log."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from martwright.operators.load import DELETE, OP
from martwright.plans.core.accounts import ACCOUNT_ATTRIBUTES, account_history
from martwright.plans.job import job
from martwright.plans.loading.changes import merge_account_batch
from martwright.sources.tables import Sources
from martwright.storage.sizes import estimate_bucket_count
from martwright.storage.warehouse import Warehouse
from martwright.streaming.feed import BACKFILL_CUTOFFS, Feed


class SegmentHistory:
    """A streaming sink that maintains the SCD Type 2 table ``segment_history`` from all changes received.

    Every change is retained in ``segment_changes``, because a no-op change can become significant when a
    backdated one is inserted just before it. Each micro-batch rebuilds history only for the accounts it contains.
    """

    def __init__(self, store: Warehouse, buckets: int):
        self.changes = store.keyed_table("segment_changes", "account_id", buckets)
        self.history = store.history_table(
            "segment_history", "account_id", self.changes.buckets
        )

    def add(self, batch_df: DataFrame) -> None:
        self.changes.append(
            batch_df.select("account_id", "effective_at", "seq", OP, "segment")
        )
        affected = self.changes.touched_by(batch_df)
        self.history.revise(
            affected, account_history(self.changes.rows_of(affected), ("segment",))
        )


@job(
    """account_id bigint, seq bigint, effective_at timestamp_ntz, is_deleted boolean, account_name string,
    segment string, city string, credit_limit decimal(12,2)""",
    key="account_id",
)
def stream_merge_accounts(
    spark: SparkSession,
    source_dir: str,
    warehouse: str | None = None,
    cuts: tuple[str, ...] = BACKFILL_CUTOFFS,
    buckets: int | None = None,
) -> DataFrame:
    """Upsert the change stream into the current accounts table, applying deletes as soft deletes."""
    sources = Sources(spark, source_dir)
    store = Warehouse(spark, warehouse).area("account_stream")
    accounts = store.keyed_table(
        "current_accounts",
        "account_id",
        buckets or estimate_bucket_count(sources.read("account_log")),
    )
    Feed(store, "account_log").backfill(
        sources, partial(merge_account_batch, accounts), cuts
    )
    is_deleted = col(OP) == DELETE
    attributes = {name: when(~is_deleted, col(name)) for name in ACCOUNT_ATTRIBUTES}
    return accounts.read().withColumns({"is_deleted": is_deleted, **attributes})


@job(
    "account_id bigint, valid_from timestamp_ntz, valid_to timestamp_ntz, is_current boolean, segment string",
    key="account_id, valid_from",
)
def stream_account_history(
    spark: SparkSession,
    source_dir: str,
    warehouse: str | None = None,
    cuts: tuple[str, ...] = BACKFILL_CUTOFFS,
    buckets: int | None = None,
) -> DataFrame:
    """Maintain account segment history from the change stream, including backdated changes."""
    sources = Sources(spark, source_dir)
    store = Warehouse(spark, warehouse).area("segment_history_stream")
    sink = SegmentHistory(
        store, buckets or estimate_bucket_count(sources.read("account_log"))
    )
    Feed(store, "account_log").backfill(sources, sink.add, cuts)
    return sink.history.read()
