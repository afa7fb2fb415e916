"""Order star schema, refreshed incrementally from new and late-arriving rows."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, struct

from martwright.functions.calendar import TimestampLike, truncate_to_month
from martwright.functions.columns import union_all
from martwright.operators.dimensions import get_max_surrogate_key, scd1
from martwright.operators.facts import get_earliest_changes, lookup_keys
from martwright.operators.load import INITIAL_WATERMARK, apply_changes
from martwright.operators.model import UNKNOWN_KEY, Dimension, Star
from martwright.operators.validate import require_unique
from martwright.plans.dimensions.account_dimension import AccountDimension
from martwright.plans.job import job
from martwright.sources.tables import Sources
from martwright.storage.scratch import materialize, scratch_scope
from martwright.storage.sizes import estimate_bucket_count
from martwright.storage.warehouse import Warehouse, run_concurrently

_ORDER_COLUMNS = ("order_id", "account_id", "branch_id", "ordered_at", "freight")
# Dimension attributes can change without a new surrogate key, so each order stores those the summary needs.
_DENORMALIZED_COLUMNS = ("segment", "is_inferred")


class OrderMart:
    """Account and branch dimensions, monthly partitioned ``fact_order``, and ``order_summary`` in ``warehouse``.

    Each table commits its input watermarks atomically with its data. A refresh resumes each table from
    its own watermarks, so an interrupted run neither repeats completed steps nor skips incomplete ones.
    """

    def __init__(self, sources: Sources, warehouse: Warehouse):
        self.sources = sources
        self.accounts = AccountDimension(
            warehouse, estimate_bucket_count(sources.read("account_log"))
        )
        self.branches = warehouse.table("dim_branch")
        self.fact = warehouse.table("fact_order", partition_by="month_start")
        self.summary = warehouse.table("order_summary")

    @scratch_scope()
    def refresh(self, cutoff: TimestampLike | None = None) -> None:
        """Load rows logged before ``cutoff``, or all available rows by default."""
        if self.fact.exists:
            self.update_summary()
        old_watermarks = self.fact.notes.get("inputs", {"headers": INITIAL_WATERMARK})
        header_watermark, account_watermark, max_branch_key = run_concurrently(
            partial(
                self.sources.next_mark,
                "order_headers",
                old_watermarks["headers"],
                cutoff,
            ),
            partial(self.update_accounts, cutoff),
            self.update_branches,
        )
        new_watermarks = {
            "headers": header_watermark,
            "accounts": account_watermark,
            "branches": max_branch_key,
        }
        if new_watermarks != old_watermarks:
            self.update_fact(old_watermarks, new_watermarks)
            self.update_summary()

    def report(self) -> DataFrame:
        """Aggregate the summary by territory, joining at query time to use each branch's current territory."""
        star = Star(self.summary.read(), {"branch_key": self._branch_dimension()})
        group_columns = ["month_start", "territory", "segment", "member_state"]
        totals = [F.sum(name).alias(name) for name in ("order_count", "freight")]
        return (
            star.select(*group_columns, "order_count", "freight")
            .groupBy(*group_columns)
            .agg(*totals)
        )

    def update_branches(self) -> int:
        """Upsert the branch dimension (SCD Type 1) and return its maximum surrogate key."""
        existing = self.branches.read() if self.branches.exists else None
        self.branches.write(
            scd1(existing, self.sources.read("branches"), "branch_id", "branch_key")
        )
        return get_max_surrogate_key(self.branches.read(), "branch_key")

    def update_accounts(self, cutoff: TimestampLike | None) -> str:
        """Load new account log rows into the account dimension and return the new watermark."""
        old_watermark = self.accounts.versions.notes.get("mark", INITIAL_WATERMARK)
        new_watermark = self.sources.next_mark("account_log", old_watermark, cutoff)
        if new_watermark != old_watermark or not self.accounts.versions.exists:
            self.accounts.load(
                self.sources.increment("account_log", old_watermark, new_watermark),
                mark=new_watermark,
            )
        return new_watermark

    def update_fact(self, old_watermarks: dict, new_watermarks: dict) -> None:
        """Upsert new and restated orders, rewriting only the affected month partitions."""
        new_orders = self.sources.increment(
            "order_headers", old_watermarks["headers"], new_watermarks["headers"]
        )
        self.accounts.add_placeholders(new_orders)
        orders = (
            new_orders.select(*_ORDER_COLUMNS)
            .distinct()
            .withColumn("month_start", truncate_to_month("ordered_at"))
        )
        validate_grain = partial(require_unique, grain="order_id")
        if not self.fact.exists:
            self.fact.write(
                self._keyed(orders, self.accounts.versions.read()),
                validate_grain,
                inputs=new_watermarks,
            )
            return

        members = struct("account_key", "branch_key", *_DENORMALIZED_COLUMNS)
        candidates = self._open_to_change(old_watermarks, new_watermarks).select(
            *orders.columns, members.alias("stored_members")
        )
        orders = materialize(union_all([orders, candidates]))
        keyed = self._keyed(
            orders,
            self.accounts.versions.rows_of(self.accounts.versions.touched_by(orders)),
        )
        changed = materialize(
            keyed.where(~members.eqNullSafe(col("stored_members"))).drop(
                "stored_members"
            )
        )
        months = self.fact.partitions_of(changed)
        replacement_rows = apply_changes(self.fact.read(months), changed, "order_id")
        self.fact.replace(
            replacement_rows, months, validate_grain, inputs=new_watermarks
        )

    def update_summary(self) -> None:
        """Reaggregate the fact partitions rewritten since the last summary update."""
        months = self.fact.changed_since(self.summary.notes.get("fact_version", 0))
        if self.summary.exists and not months:
            return
        member_state = expr(
            "CASE is_inferred WHEN false THEN 'known' WHEN true THEN 'inferred' ELSE 'unknown' END"
        )
        recomputed = (
            self.fact.read(months)
            .groupBy(
                "month_start",
                "branch_key",
                "segment",
                member_state.alias("member_state"),
            )
            .agg(count("*").alias("order_count"), F.sum("freight").alias("freight"))
        )
        unchanged = self.summary.read_or(recomputed).where(
            ~col("month_start").cast("string").isin(months)
        )
        self.summary.write(
            unchanged.unionByName(recomputed), fact_version=self.fact.version
        )

    def _open_to_change(self, old_watermarks: dict, new_watermarks: dict) -> DataFrame:
        """Return existing orders that an account change, a resolved inferred member or a new branch may affect.

        Uses the summary to prune month partitions that cannot contain such orders.
        """
        changes = self.sources.increment(
            "account_log", old_watermarks["accounts"], new_watermarks["accounts"]
        )
        earliest_changes = get_earliest_changes(changes, "account_id", "effective_at")
        first_month = earliest_changes.agg(
            truncate_to_month(F.min("changed_from"))
        ).scalar()
        needs_branch_lookup = (col("branch_key") == UNKNOWN_KEY) & lit(
            new_watermarks["branches"] != old_watermarks["branches"]
        )
        needs_scan = (
            (col("month_start") >= first_month)
            | (col("member_state") == "inferred")
            | needs_branch_lookup
        )
        existing = self.fact.read(
            self.fact.partitions_of(self.summary.read().where(needs_scan))
        )
        account_changed = expr(
            "ordered_at >= changed_from OR is_inferred AND changed_from IS NOT NULL"
        )
        return existing.join(earliest_changes, "account_id", "left").where(
            account_changed | needs_branch_lookup
        )

    def _keyed(self, orders: DataFrame, account_versions: DataFrame) -> DataFrame:
        accounts = Dimension(account_versions, "account_key", natural_key="account_id")
        return lookup_keys(
            lookup_keys(orders, accounts, ts="ordered_at", carry=_DENORMALIZED_COLUMNS),
            self._branch_dimension(),
        )

    def _branch_dimension(self) -> Dimension:
        return Dimension(self.branches.read(), "branch_key", natural_key="branch_id")


@job(
    """month_start date, territory string, segment string, member_state string, order_count bigint,
    freight decimal(38,2)""",
    key="month_start, territory, segment, member_state",
)
def refresh_order_mart(
    spark: SparkSession,
    source_dir: str,
    warehouse: str | None = None,
    cutoffs: tuple[str | None, ...] = ("2024-01-01", None),
) -> DataFrame:
    """Refresh the order mart up to each of the ``cutoffs`` in turn; None loads all rows.

    Late-arriving account changes restate existing orders. Returns order count and freight by month, territory,
    account segment at order time, and whether the account was ``known``, ``inferred`` or ``unknown``.
    """
    mart = OrderMart(
        Sources(spark, source_dir), Warehouse(spark, warehouse).area("order_mart")
    )
    for cutoff in cutoffs:
        mart.refresh(cutoff)
    return mart.report()
