"""The persisted SCD Type 2 account dimension."""

from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from martwright.operators.dimensions import (
    IS_INFERRED,
    get_max_surrogate_key,
    infer_members,
    assign_version_keys,
)
from martwright.operators.history import deduplicate_changes
from martwright.operators.intervals import IS_CURRENT, VALID_FROM
from martwright.operators.load import DELETE, OP
from martwright.operators.model import Dimension
from martwright.operators.skew import join_lookup, find_missing_keys
from martwright.plans.core.accounts import account_history
from martwright.storage.scratch import scratch_scope
from martwright.storage.warehouse import Warehouse, run_concurrently


class AccountDimension:
    """The ``dim_account`` table, with one row and surrogate key per version of an account's segment and city.

    The companion table ``account_changes`` stores every change loaded so far, and is used to rebuild an
    account's versions when a change arrives late. Reloading a batch leaves the versions unchanged.
    """

    tracked = ("segment", "city")

    def __init__(self, store: Warehouse, buckets: int):
        self.changes = store.keyed_table("account_changes", "account_id", buckets)
        self.versions = store.history_table(
            "dim_account", "account_id", self.changes.buckets
        )

    def dimension(self) -> Dimension:
        return Dimension(self.versions.read(), "account_key", natural_key="account_id")

    @scratch_scope()
    def load(self, batch: DataFrame, **metadata: Any) -> None:
        """Load a batch of account change log rows, which may arrive out of order."""
        batch = batch.select("account_id", "effective_at", "seq", OP, *self.tracked)
        affected, changes, existing = None, batch, None
        if self.versions.exists:
            affected = self.versions.touched_by(batch)
            changes = self.changes.rows_of(affected).unionByName(batch)
            existing = self.versions.rows_of(affected)
        if self.versions.notes.get("has_placeholders"):
            existing = self._date_placeholders(existing, batch)
        # Commit the changes before the versions, so every stored version is backed by its change records.
        _, versions = run_concurrently(
            partial(self.changes.append, batch),
            partial(self._rebuilt, changes, existing),
        )
        self.versions.revise(
            affected,
            versions,
            last_issued=self._last_issued_after(versions),
            **metadata
        )

    @scratch_scope()
    def add_placeholders(self, facts: DataFrame) -> None:
        """Add an inferred member with unbounded validity for each account in ``facts`` with no change records."""
        affected = self.changes.touched_by(facts)
        missing_keys = find_missing_keys(
            affected.keys, self.changes.rows_of(affected), "account_id"
        )
        inferred = infer_members(
            self.versions.rows_of(affected),
            missing_keys,
            "account_id",
            "account_key",
            self._last_issued,
        )
        metadata = {
            "has_placeholders": True,
            "last_issued": self._last_issued_after(inferred),
        }
        self.versions.append(inferred.withColumn(IS_CURRENT, lit(True)), **metadata)

    @property
    def _last_issued(self) -> int:
        """The highest surrogate key ever assigned, even if its version has since been removed."""
        return self.versions.notes.get("last_issued", 0)

    def _last_issued_after(self, new_versions: DataFrame) -> int:
        return max(
            self._last_issued, get_max_surrogate_key(new_versions, "account_key")
        )

    def _rebuilt(self, changes: DataFrame, existing: DataFrame | None) -> DataFrame:
        history = account_history(changes, self.tracked)
        versions = assign_version_keys(
            history, existing, "account_id", "account_key", self._last_issued
        )
        return versions.withColumn(IS_INFERRED, col(VALID_FROM).isNull())

    def _date_placeholders(self, existing: DataFrame, batch: DataFrame) -> DataFrame:
        """Align each inferred member's ``valid_from`` with its first real version, so that version inherits its key."""
        upserts = deduplicate_changes(
            batch, "account_id", (), "effective_at", "seq"
        ).where(col(OP) != DELETE)
        starts = upserts.groupBy("account_id").agg(
            F.min("effective_at").alias("first_start")
        )
        updated = join_lookup(existing, starts, "account_id").withColumn(
            VALID_FROM, coalesce(VALID_FROM, "first_start")
        )
        return updated.drop("first_start")
