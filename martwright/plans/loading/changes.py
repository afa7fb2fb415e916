"""Change data capture (CDC): diff full extracts and derive current state from change logs."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, lag, lead

from martwright.operators.load import (
    DELETE,
    OP,
    extract_window,
    latest_per_key,
    snapshot_diff,
)
from martwright.operators.skew import broadcast_if_fits
from martwright.plans.job import job
from martwright.sources.tables import Sources
from martwright.storage.keyed import BucketedTable
from martwright.storage.sizes import estimate_bucket_count
from martwright.storage.warehouse import Warehouse


def merge_account_batch(accounts: BucketedTable, batch: DataFrame) -> None:
    """Upsert a batch of account log rows, keeping the latest change per account."""
    accounts.upsert(
        batch,
        lambda changes: latest_per_key(changes, "account_id", ["effective_at", "seq"]),
    )


@job(
    "order_id bigint, event_id bigint, milestone string, occurred_at timestamp_ntz, carrier string",
    key="order_id",
)
def latest_order_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each order's current fulfilment status, which is its latest event by event time."""
    events = Sources(spark, source_dir).read("order_milestones").drop("logged_at")
    return latest_per_key(events, "order_id", ["occurred_at", "event_id"])


@job(
    """source_system string, extract_date date, account_id bigint, op string, account_name string, email string,
    phone string, segment string, city string, credit_limit string, opened_on string, extra string""",
    key="source_system, extract_date, account_id",
)
def diff_account_extracts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the inserts, updates and deletes between consecutive full extracts of each source system.

    Each extract is also relabelled with the next extract's date, so all pairs are compared in one pass.
    """
    accounts = Sources(spark, source_dir).read("account_extracts")
    extract_keys = ["source_system", "extract_date"]
    system_window = Window.partitionBy("source_system").orderBy("extract_date")
    extract_dates = (
        accounts.select(*extract_keys)
        .distinct()
        .withColumns(
            {
                "earlier": lag("extract_date").over(system_window),
                "later": lead("extract_date").over(system_window),
            }
        )
    )
    accounts_with_dates = accounts.join(broadcast_if_fits(extract_dates), extract_keys)
    old_snapshots = (
        accounts_with_dates.dropna(subset="later")
        .withColumn("extract_date", col("later"))
        .select(*accounts.columns)
    )
    new_snapshots = accounts_with_dates.dropna(subset="earlier").select(
        *accounts.columns
    )
    return snapshot_diff(old_snapshots, new_snapshots, [*extract_keys, "account_id"])


@job(
    """account_id bigint, seq bigint, effective_at timestamp_ntz, account_name string, segment string,
    city string, credit_limit decimal(12,2)""",
    key="account_id",
)
def merge_account_changes(
    spark: SparkSession,
    source_dir: str,
    warehouse: str | None = None,
    cutoff: str = "2024-01-01",
) -> DataFrame:
    """Load current accounts from changes logged before ``cutoff``, then upsert the remaining changes as one batch.

    Deletes are retained as tombstones so that a late-arriving older change cannot restore a deleted account.
    Returns the accounts that are not deleted.
    """
    change_log = Sources(spark, source_dir).read("account_log")
    accounts = Warehouse(spark, warehouse).keyed_table(
        "current_accounts", "account_id", estimate_bucket_count(change_log)
    )
    merge_account_batch(
        accounts, extract_window(change_log, "logged_at", before=cutoff)
    )
    merge_account_batch(accounts, extract_window(change_log, "logged_at", since=cutoff))
    return accounts.read().where(col(OP) != DELETE)
