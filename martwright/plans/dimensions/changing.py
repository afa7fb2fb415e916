"""Slowly changing account dimensions, including late-arriving members and fact rekeying."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, min_by

from martwright.functions.calendar import truncate_to_month
from martwright.functions.columns import union_all
from martwright.operators.dimensions import IS_INFERRED, infer_members, scd1, scd3
from martwright.operators.facts import lookup_keys, find_stale_facts
from martwright.operators.load import (
    DELETE,
    INITIAL_WATERMARK,
    OP,
    apply_changes,
    extract_window,
)
from martwright.operators.model import Dimension
from martwright.plans.dimensions.account_dimension import AccountDimension
from martwright.plans.job import job
from martwright.sources.tables import Sources
from martwright.storage.scratch import scratch_scope
from martwright.storage.sizes import estimate_bucket_count
from martwright.storage.tables import StoredTable
from martwright.storage.warehouse import Warehouse

# Account version columns stored on each order in addition to the surrogate key.
_VERSION_COLUMNS = ("valid_from", "segment")


@job(
    "account_id bigint, account_key bigint, account_name string, segment string, city string, opened_on string",
    key="account_id",
)
def scd1_accounts(
    spark: SparkSession,
    source_dir: str,
    warehouse: str | None = None,
    system: str = "crm",
) -> DataFrame:
    """Load a system's extracts, oldest first, into an SCD Type 1 dimension, skipping those already loaded.

    Name, segment and city are overwritten, ``opened_on`` keeps its first value, and accounts
    missing from an extract are left unchanged.
    """
    extracts = (
        Sources(spark, source_dir)
        .read("account_extracts")
        .where(col("source_system") == system)
    )
    attributes = ["account_id", "account_name", "segment", "city", "opened_on"]
    table = Warehouse(spark, warehouse).table("dim_account_type1")
    extract_dates = sorted(
        str(row[0]) for row in extracts.select("extract_date").distinct().collect()
    )
    for extract_date in (
        day for day in extract_dates if day > table.notes.get("extract_date", "")
    ):
        extract = (
            extracts.where(col("extract_date") == extract_date)
            .select(*attributes)
            .distinct()
        )
        existing = table.read() if table.exists else None
        with scratch_scope():
            table.write(
                scd1(existing, extract, "account_id", "account_key", fixed="opened_on"),
                extract_date=extract_date,
            )
    return (
        table.read()
        if table.exists
        else scd1(None, extracts.select(*attributes), "account_id", "account_key")
    )


@job(
    """account_id bigint, valid_from timestamp_ntz, valid_to timestamp_ntz, is_current boolean,
    account_key bigint, segment string, city string""",
    key="account_id, valid_from",
)
def scd2_accounts(
    spark: SparkSession,
    source_dir: str,
    warehouse: str | None = None,
    cutoff: str = "2024-01-01",
) -> DataFrame:
    """Load the account change log into an SCD Type 2 dimension in two batches, split by ``logged_at`` at ``cutoff``.

    Late-arriving changes split, shift or remove versions. A version keeps its surrogate key as long as
    its ``valid_from`` is unchanged.
    """
    change_log = Sources(spark, source_dir).read("account_log")
    accounts = AccountDimension(
        Warehouse(spark, warehouse).area("type2"), estimate_bucket_count(change_log)
    )
    accounts.load(extract_window(change_log, "logged_at", before=cutoff))
    accounts.load(extract_window(change_log, "logged_at", since=cutoff))
    return accounts.dimension().rows


@job(
    "account_id bigint, segment string, previous_segment string, changed_at timestamp_ntz",
    key="account_id",
)
def scd3_account_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build an SCD Type 3 dimension with each account's current segment, previous segment and change time."""
    return scd3(
        Sources(spark, source_dir).read("account_log"),
        "account_id",
        "segment",
        "effective_at",
        "seq",
    )


@job(
    """account_id bigint, account_key bigint, was_inferred boolean, is_inferred boolean, account_name string,
    segment string""",
    key="account_id",
)
def infer_late_members(
    spark: SparkSession,
    source_dir: str,
    warehouse: str | None = None,
    cutoff: str = "2024-01-01",
) -> DataFrame:
    """Create inferred members for accounts with orders but no master data, and populate them when it arrives.

    The dimension is built in three loads: changes logged before ``cutoff``, inferred members for the other
    accounts that have orders, and the remaining changes. ``was_inferred`` marks members that were
    initially inferred, and ``is_inferred`` those that still are. Deletes are ignored.
    """
    sources = Sources(spark, source_dir)
    change_log = sources.read("account_log").where(col(OP) != DELETE)
    table = Warehouse(spark, warehouse).table("dim_account_with_placeholders")
    _upsert_members(table, extract_window(change_log, "logged_at", before=cutoff))
    inferred = infer_members(
        table.read(), sources.read("order_headers"), "account_id", "account_key"
    )
    table.append(inferred.withColumn("was_inferred", lit(True)))
    _upsert_members(table, extract_window(change_log, "logged_at", since=cutoff))
    return table.read()


@job(
    """order_id bigint, account_id bigint, old_valid_from timestamp_ntz, new_valid_from timestamp_ntz,
    old_segment string, new_segment string""",
    key="order_id",
)
def rekey_facts_after_late_changes(
    spark: SparkSession,
    source_dir: str,
    warehouse: str | None = None,
    cutoff: str = "2024-01-01",
) -> DataFrame:
    """Rekey stored orders to the correct account version after backdated changes.

    The dimension and fact table are first built from rows logged before ``cutoff``. Later account changes
    are then loaded, and the month partitions containing stale orders are rewritten. Each load records
    those orders in the audit table ``rekeyed_orders``. Returns the orders whose account version now
    differs from the one originally assigned.
    """
    sources = Sources(spark, source_dir)
    store = Warehouse(spark, warehouse).area("rekeying")
    accounts = AccountDimension(
        store, estimate_bucket_count(sources.read("account_log"))
    )
    fact = store.table("fact_order", "month_start")
    audit = store.table("rekeyed_orders", "load_no", rebalance=False)
    if not fact.exists:
        watermark = sources.next_mark("account_log", INITIAL_WATERMARK, cutoff)
        accounts.load(sources.increment("account_log", upto=watermark))
        headers = extract_window(
            sources.read("order_headers"), "logged_at", before=cutoff
        )
        orders = headers.select(
            "order_id",
            "account_id",
            "ordered_at",
            truncate_to_month("ordered_at").alias("month_start"),
        )
        fact.write(
            lookup_keys(
                orders.distinct(),
                accounts.dimension(),
                ts="ordered_at",
                carry=_VERSION_COLUMNS,
            ),
            mark=watermark,
        )

    watermark = sources.next_mark("account_log", fact.notes["mark"])
    if watermark != fact.notes["mark"] or not audit.exists:
        late_changes = sources.increment("account_log", fact.notes["mark"], watermark)
        accounts.load(late_changes)
        _rekey_fact(fact, audit, accounts.dimension(), late_changes, watermark)
    original_values = [
        min_by(name, "load_no").alias(f"old_{name}") for name in _VERSION_COLUMNS
    ]
    latest_values = [
        max_by(f"new_{name}", "load_no").alias(f"new_{name}")
        for name in _VERSION_COLUMNS
    ]
    rekeyed_orders = (
        audit.read()
        .groupBy("order_id", "account_id")
        .agg(*original_values, *latest_values)
    )
    return rekeyed_orders.where("NOT old_valid_from <=> new_valid_from")


@scratch_scope()
def _rekey_fact(
    fact: StoredTable,
    record: StoredTable,
    accounts: Dimension,
    changes: DataFrame,
    mark: str,
) -> None:
    """Write stale orders to the audit table ``record``, then rekey them in ``fact``.

    Audit rows are partitioned by fact table version, so only an incomplete load's rows are ever overwritten.
    """
    stale = find_stale_facts(
        fact.read(),
        accounts,
        changes,
        "ordered_at",
        "effective_at",
        carry=_VERSION_COLUMNS,
    )
    record.replace(stale.withColumn("load_no", lit(fact.version)), [fact.version])
    stale = record.read([fact.version])
    corrected = stale.withColumns(
        {name: col(f"new_{name}") for name in ("account_key", *_VERSION_COLUMNS)}
    )
    partitions = fact.partitions_of(stale)
    fact.replace(
        apply_changes(fact.read(partitions), corrected, "order_id"),
        partitions,
        mark=mark,
    )


@scratch_scope()
def _upsert_members(table: StoredTable, batch: DataFrame) -> None:
    """Upsert change log rows. Members store their effective time, so older changes cannot overwrite newer values."""
    updates = batch.select(
        "account_id", "effective_at", "seq", "account_name", "segment"
    ).withColumns({IS_INFERRED: lit(False), "was_inferred": lit(False)})
    members = table.read() if table.exists else None
    if members is not None:
        updates = union_all(
            [updates, members.where(~col(IS_INFERRED)).drop("account_key")]
        )
    table.write(
        scd1(
            members,
            updates,
            "account_id",
            "account_key",
            ["effective_at", "seq"],
            fixed="was_inferred",
        )
    )
