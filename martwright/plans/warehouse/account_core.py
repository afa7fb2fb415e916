"""Load the integrated account entity from the full extracts of three source systems."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, size

from martwright.errors import LoadOrderError
from martwright.functions.text import strip_to_null
from martwright.operators.core import integrate_sources
from martwright.operators.history import advance_history
from martwright.operators.intervals import IS_CURRENT
from martwright.operators.load import FAILED_RULES, snapshot_diff
from martwright.operators.validate import Check, flag_violations
from martwright.plans.core.accounts import SYSTEM_PRIORITY
from martwright.plans.job import job
from martwright.sources.tables import Sources
from martwright.storage.warehouse import Warehouse, run_concurrently

HISTORY_COLUMNS = """account_id bigint, valid_from date, valid_to date, is_current boolean, account_name string,
    email string, city string"""

_ATTRIBUTES = ("account_name", "email", "city")
_RULES = {
    "name_present": Check("coalesce(trim(account_name), '') != ''"),
    "system_known": Check(f"source_system IN {SYSTEM_PRIORITY}"),
}


class AccountCore:
    """Manages the ``staged``, ``quarantine``, ``changes`` and ``history`` tables under ``store``.

    The first three are partitioned by batch, and a retry overwrites its partition. The history table is
    written last and records the batch as loaded in the same commit.
    """

    def __init__(self, store: Warehouse):
        self.staged, self.quarantine, self.changes = (
            store.table(name, "extract_date", rebalance=False)
            for name in ("staged", "quarantine", "changes")
        )
        self.history = store.table("history", IS_CURRENT, rebalance=False)
        self.history.declare(HISTORY_COLUMNS)

    @property
    def loaded(self) -> list[date]:
        return [
            date.fromisoformat(batch_date)
            for batch_date in self.history.notes.get("batches", [])
        ]

    def load(self, extracts: DataFrame, batch: date) -> None:
        """Load the extracts dated ``batch``. No-op if the batch is already loaded."""
        if batch in self.loaded:
            return
        if self.loaded and batch < self.loaded[-1]:
            raise LoadOrderError(
                f"The batch of {batch} is older than the last one loaded, {self.loaded[-1]}."
            )

        self.staged.replace(
            extracts.where(col("extract_date") == batch).distinct(), [batch]
        )
        checked_records = flag_violations(self.staged.read([batch]), _RULES)
        is_valid = size(FAILED_RULES) == 0
        valid_records = checked_records.where(is_valid).select(
            "account_id",
            "source_system",
            *(strip_to_null(name).alias(name) for name in _ATTRIBUTES),
        )
        accounts = integrate_sources(
            valid_records, "account_id", "source_system", SYSTEM_PRIORITY
        )
        current_versions = self.history.read([True])
        changes = snapshot_diff(
            current_versions, accounts.select("account_id", *_ATTRIBUTES), "account_id"
        )
        run_concurrently(
            partial(self.quarantine.replace, checked_records.where(~is_valid), [batch]),
            partial(
                self.changes.replace,
                changes.withColumn("extract_date", lit(batch)),
                [batch],
            ),
        )
        updated_versions = advance_history(
            current_versions, self.changes.read([batch]), "account_id", at=lit(batch)
        )
        self.history.replace(
            updated_versions,
            [True],
            batches=[str(batch_date) for batch_date in (*self.loaded, batch)],
        )


@job(HISTORY_COLUMNS, key="account_id, valid_from")
def load_account_core(
    spark: SparkSession,
    source_dir: str,
    warehouse: str | None = None,
    batch: str | None = None,
) -> DataFrame:
    """Load the source extracts, oldest first, into one validated account entity with SCD Type 2 history.

    If ``batch`` is given, only the extracts for that date are loaded. Returns the history table.
    """
    extracts = Sources(spark, source_dir).read("account_extracts")
    core = AccountCore(Warehouse(spark, warehouse).area("account_core"))
    if batch:
        extract_dates = [date.fromisoformat(batch)]
    else:
        extract_dates = sorted(
            row[0] for row in extracts.select("extract_date").distinct().collect()
        )
    for extract_date in extract_dates:
        core.load(extracts, extract_date)
    return core.history.read()
