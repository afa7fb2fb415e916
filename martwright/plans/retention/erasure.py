"""Erase accounts from every stored table that references them."""

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, isnotnull, isnull, lit, when

from martwright.errors import DataQualityError
from martwright.functions.calendar import timestamp_literal
from martwright.functions.columns import union_all
from martwright.operators.load import DELETE, OP, latest_per_key
from martwright.operators.skew import broadcast_if_fits, join_lookup
from martwright.plans.job import job
from martwright.sources.tables import Sources
from martwright.storage.scratch import scratch_scope
from martwright.storage.tables import StoredTable
from martwright.storage.warehouse import Warehouse, run_concurrently


@dataclass(frozen=True)
class AccountReferences:
    """The columns of a table that reference accounts.

    A row is deleted if its ``owner`` is erased. Any ``links`` column referencing an erased account is set
    to null, along with that row's ``free_text`` columns, which may mention the account.
    """

    owner: str | None = None
    links: tuple[str, ...] = ()
    free_text: tuple[str, ...] = ()


# Process the account log last so that an interrupted erasure can still identify the closed accounts on retry.
ACCOUNT_TABLES = {
    "order_headers": AccountReferences(
        links=("account_id", "ship_account_id"), free_text=("note",)
    ),
    "account_owners": AccountReferences("account_id", links=("parent_id",)),
    "account_extracts": AccountReferences("account_id"),
    "account_log": AccountReferences("account_id"),
}


@scratch_scope()
def erase_accounts(store: Warehouse, accounts: DataFrame) -> list[str]:
    """Erase each ``account_id`` in ``accounts`` from the tables under ``store``. Rerun if interrupted.

    Each table is validated before its new version is committed, and records cumulative ``rows_deleted``
    and ``rows_changed`` in its metadata. Superseded versions written by this run are deleted. The library
    never deletes files from earlier runs: their directories are returned, and the erasure is complete only
    once the caller deletes them.
    """
    erased_ids = broadcast_if_fits(accounts.select("account_id").dropna().distinct())
    stale_paths = []
    for name, refs in ACCOUNT_TABLES.items():
        table = store.table(name)
        _erase_from(table, refs, erased_ids)
        stale_paths += table.remove_own_superseded()
    return stale_paths


@job(
    """table_name string, account_id bigint, row_count bigint, link_count bigint, note_count bigint,
    freight decimal(38,2)""",
    key="table_name, account_id",
)
def erase_closed_accounts(
    spark: SparkSession,
    source_dir: str,
    warehouse: str | None = None,
    closed_before: str = "2024-07-01",
) -> DataFrame:
    """Erase accounts closed before ``closed_before`` from stored copies of the account tables.

    All orders and their totals are preserved, and the sources are not modified. Returns control totals
    per table and remaining account.
    """
    sources = Sources(spark, source_dir)
    store = Warehouse(spark, warehouse).area("account_copies")
    run_concurrently(
        *(
            partial(_copy_if_missing, sources, store.table(name), name)
            for name in ACCOUNT_TABLES
        )
    )
    changes = store.read("account_log").select("account_id", "effective_at", "seq", OP)
    latest_changes = latest_per_key(changes, "account_id", ["effective_at", "seq"])
    closed = latest_changes.where(
        (col(OP) == DELETE) & (col("effective_at") < timestamp_literal(closed_before))
    )
    if stale_paths := erase_accounts(store, closed):
        logging.getLogger(__name__).warning(
            "Remove these older versions to complete the erasure: %s", stale_paths
        )

    table_dfs = (
        store.read(name).withColumn("table_name", lit(name)) for name in ACCOUNT_TABLES
    )
    all_rows = union_all(df.drop("credit_limit") for df in table_dfs)
    return all_rows.groupBy("table_name", "account_id").agg(
        expr("count(*) AS row_count"),
        expr("count(parent_id) + count(ship_account_id) AS link_count"),
        expr("count(note) AS note_count"),
        expr("coalesce(sum(freight), 0) AS freight"),
    )


def _copy_if_missing(sources: Sources, table: StoredTable, name: str) -> None:
    if not table.exists:
        table.write(sources.read(name), rows_deleted=0, rows_changed=0)


def _erase_from(
    table: StoredTable, refs: AccountReferences, erased_ids: DataFrame
) -> None:
    def validate_erasure(written: DataFrame) -> None:
        if (
            not _flag_for_erasure(written, refs, erased_ids)
            .where("is_deleted OR is_changed")
            .isEmpty()
        ):
            raise DataQualityError(f"{table.path} would still name an erased account.")

    existing = table.read()
    flagged = _flag_for_erasure(existing, refs, erased_ids)
    counts = flagged.selectExpr(
        "count_if(is_deleted) AS rows_deleted", "count_if(is_changed) AS rows_changed"
    ).first()
    if any(counts):
        redacted_cols = {
            name: when(isnull(f"erased_{name}"), col(name)) for name in refs.links
        }
        redacted_cols |= {
            name: when(~col("is_changed"), col(name)) for name in refs.free_text
        }
        totals = {
            name: table.notes.get(name, 0) + count
            for name, count in counts.asDict().items()
        }
        remaining = (
            flagged.where("NOT is_deleted")
            .withColumns(redacted_cols)
            .select(*existing.columns)
        )
        table.write(remaining, validate_erasure, **totals)


def _flag_for_erasure(
    df: DataFrame, refs: AccountReferences, erased_ids: DataFrame
) -> DataFrame:
    for name in filter(None, (refs.owner, *refs.links)):
        df = join_lookup(
            df,
            erased_ids.select(
                col("account_id").alias(name), lit(True).alias(f"erased_{name}")
            ),
            name,
        )
    is_deleted = isnotnull(f"erased_{refs.owner}") if refs.owner else lit(False)
    has_erased_link = coalesce(*(f"erased_{name}" for name in refs.links), lit(False))
    return df.withColumns(
        {"is_deleted": is_deleted, "is_changed": has_erased_link & ~is_deleted}
    )
