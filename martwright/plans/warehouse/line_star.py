"""Order line star schema, built incrementally from the normalized core layer."""

from collections.abc import Iterable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, struct, when

from martwright.functions.calendar import date_key, truncate_to_day
from martwright.functions.columns import union_all
from martwright.operators.dimensions import (
    derive_date_dimension,
    flatten_dimension,
    get_max_surrogate_key,
    assign_version_keys,
    scd1,
)
from martwright.operators.facts import get_earliest_changes, lookup_keys
from martwright.operators.load import DELETE, OP, UPDATE, apply_changes
from martwright.operators.model import Dimension, Star
from martwright.operators.skew import broadcast_if_fits
from martwright.operators.validate import require_unique
from martwright.plans.dimensions.static import FISCAL_START_MONTH
from martwright.plans.facts.sales import LINE_GRAIN
from martwright.storage.scratch import materialize
from martwright.storage.tables import StoredTable
from martwright.storage.warehouse import Warehouse, run_concurrently

_NATURAL_KEYS = {
    "date": "calendar_date",
    "account": "account_id",
    "product": "product_id",
    "branch": "branch_id",
}
_SURROGATE_KEYS = ("account_key", "branch_key", "product_key")
# Keep product_id on each line so the surrogate key of a late-arriving product can be resolved later.
_LINE_COLUMNS = (
    *LINE_GRAIN,
    "date_key",
    "month_key",
    "product_id",
    "quantity",
    "amount",
)


class LineStar:
    """Monthly partitioned ``fact_order_line`` and its date, account, product and branch dimensions in ``mart``."""

    def __init__(self, core: Warehouse, mart: Warehouse):
        self.core = core
        self.mart = mart

    def fact(self) -> StoredTable:
        return self.mart.table("fact_order_line", partition_by="month_key")

    def dimension(self, name: str) -> Dimension:
        return Dimension(
            self.mart.read(f"dim_{name}"), f"{name}_key", _NATURAL_KEYS[name]
        )

    def star(self, months: Iterable[object] | None = None) -> Star:
        return Star(
            self.fact().read(months),
            {f"{name}_key": self.dimension(name) for name in _NATURAL_KEYS},
        )

    def update(self, load_id: int, account_changes: DataFrame) -> None:
        """Apply a core load to the dimensions, preserving their surrogate keys, and then to the fact table."""
        lines = (
            self.core.table("order_lines")
            .read([load_id])
            .withColumn("date_key", date_key("booked_at"))
        )
        lines = lines.withColumn("month_key", expr("date_key DIV 100"))
        parents = {
            f"{name}_id": Dimension(self.core.read(name), f"{name}_id")
            for name in ("category", "department")
        }
        run_concurrently(
            partial(self._extend_calendar, lines.where("voided_at IS NULL")),
            partial(self._update_accounts, account_changes),
            partial(
                self._update_members,
                "product",
                flatten_dimension(self.core.read("product"), parents),
                load_id,
            ),
            partial(self._update_members, "branch", self.core.read("branch"), load_id),
        )

        fact = self.fact()
        validate_grain = partial(require_unique, grain=LINE_GRAIN)
        new_lines = lines.where("voided_at IS NULL").select(*_LINE_COLUMNS)
        orders = self.core.read("orders").select(
            "order_id", "account_id", "branch_id", "ordered_at"
        )
        if not fact.exists:
            fact.write(
                self._keyed(new_lines, orders, self.dimension("account")),
                validate_grain,
                load_id=load_id,
            )
        elif fact.notes["load_id"] != load_id:
            candidates = self._open_to_change(
                lines.where("voided_at IS NOT NULL"), account_changes, load_id
            )
            orders = self.core.read("orders").selectExpr(
                *orders.columns, f"load_id = {load_id} AS is_new_order"
            )
            changes = self._changes(
                materialize(union_all([new_lines, candidates])), orders
            )
            months = fact.partitions_of(changes)
            # Most lines in a load belong to new orders. They are insert-only, so they skip the join to existing rows.
            is_insert = expr("is_new_order <=> true AND stored_keys IS NULL")
            merged = apply_changes(
                fact.read(months), changes.where(~is_insert), LINE_GRAIN
            )
            replacement_rows = merged.unionByName(
                changes.where(is_insert).select(*merged.columns)
            )
            fact.replace(replacement_rows, months, validate_grain, load_id=load_id)

    def _extend_calendar(self, lines: DataFrame) -> None:
        dim_date = self.mart.table("dim_date")
        days = lines.select(truncate_to_day("booked_at").alias("calendar_date"))
        days = days.union(dim_date.read_or(days).select("calendar_date"))
        dim_date.write(derive_date_dimension(days, "calendar_date", FISCAL_START_MONTH))

    def _update_members(self, name: str, members: DataFrame, load_id: int) -> None:
        table = self.mart.table(f"dim_{name}")
        members = members.withColumn("first_load", lit(load_id))
        existing = table.read() if table.exists else None
        table.write(
            scd1(
                existing,
                members,
                _NATURAL_KEYS[name],
                f"{name}_key",
                fixed="first_load",
            )
        )

    def _update_accounts(self, account_changes: DataFrame) -> None:
        history = self.core.history_table("account_history", "account_id")
        table = self.mart.history_table("dim_account", "account_id", history.buckets)
        affected = table.touched_by(account_changes) if table.exists else None
        versions, existing = (
            (history.rows_of(affected), table.rows_of(affected))
            if affected
            else (history.read(), None)
        )
        max_key = table.notes.get("last_issued", 0)
        keyed = assign_version_keys(
            versions, existing, "account_id", "account_key", max_key
        )
        table.revise(
            affected,
            keyed,
            last_issued=max(max_key, get_max_surrogate_key(keyed, "account_key")),
        )

    def _open_to_change(
        self, voided: DataFrame, account_changes: DataFrame, load_id: int
    ) -> DataFrame:
        """Return existing lines affected by a void, an account change or a new dimension member."""

        def get_new_members(name: str) -> DataFrame:
            new_members = self.dimension(name).rows.where(col("first_load") == load_id)
            return new_members.select(
                _NATURAL_KEYS[name], lit(True).alias(f"{name}_is_new")
            )

        orders = (
            self.core.read("orders")
            .where(col("load_id") < load_id)
            .join(
                get_earliest_changes(account_changes, "account_id", "effective_at"),
                "account_id",
                "left",
            )
            .join(get_new_members("branch"), "branch_id", "left")
            .where("ordered_at >= changed_from OR branch_is_new")
        )
        flag_dfs = [
            voided.select(*LINE_GRAIN, lit(True).alias("is_voided")),
            orders.select("order_id", lit(True).alias("order_changed")),
            get_new_members("product"),
        ]
        existing = self.fact().read()
        for flag_df in run_concurrently(
            *(partial(broadcast_if_fits, df) for df in flag_dfs)
        ):
            existing = existing.join(flag_df, flag_df.columns[:-1], "left")
        candidates = existing.where("is_voided OR order_changed OR product_is_new")
        return candidates.select(
            *_LINE_COLUMNS, "is_voided", struct(*_SURROGATE_KEYS).alias("stored_keys")
        )

    def _changes(self, lines: DataFrame, orders: DataFrame) -> DataFrame:
        """Return the lines to insert, rekey or delete, looking up only the orders and accounts they reference."""
        order_ids = broadcast_if_fits(lines.select("order_id").distinct())
        orders = materialize(orders.join(order_ids, "order_id", "left_semi"))
        accounts = self.dimension("account")
        account_ids = broadcast_if_fits(orders.select("account_id").distinct())
        keyed = self._keyed(
            lines,
            orders,
            replace(
                accounts,
                rows=accounts.rows.join(account_ids, "account_id", "left_semi"),
            ),
        )
        changed = keyed.where(
            col("is_voided") | ~struct(*_SURROGATE_KEYS).eqNullSafe(col("stored_keys"))
        )
        return materialize(
            changed.withColumn(OP, when(col("is_voided"), DELETE).otherwise(UPDATE))
        )

    def _keyed(
        self, lines: DataFrame, orders: DataFrame, accounts: Dimension
    ) -> DataFrame:
        """Look up surrogate keys, resolving account and branch at the order grain, which has far fewer rows."""
        orders = lookup_keys(
            lookup_keys(orders, accounts, ts="ordered_at"), self.dimension("branch")
        )
        lines = lines.join(
            orders.drop("account_id", "branch_id", "ordered_at"), "order_id", "left"
        )
        return lookup_keys(lines, self.dimension("product"))
