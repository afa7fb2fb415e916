"""The end-to-end order warehouse, with each layer loaded incrementally from the previous one."""

import json
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from martwright.functions.calendar import timestamp_literal, truncate_to_month
from martwright.functions.columns import columns_except, union_all
from martwright.operators.core import Entity, normalize
from martwright.operators.load import INITIAL_WATERMARK, advance_marks
from martwright.operators.model import UNKNOWN_KEY, Star
from martwright.operators.skew import broadcast_if_fits, repartition_by_key
from martwright.operators.summaries import build_aggregate
from martwright.plans.core.accounts import account_history
from martwright.plans.core.catalog import CATALOG_ENTITIES
from martwright.plans.job import job
from martwright.plans.warehouse.line_star import LineStar
from martwright.sources.tables import Sources
from martwright.storage.files import Folder
from martwright.storage.scratch import scratch_scope
from martwright.storage.sizes import estimate_bucket_count
from martwright.storage.tables import StoredTable
from martwright.storage.warehouse import Warehouse, run_concurrently

LAYERS = ("staging", "core", "mart", "summary")

_INCREMENTAL_TABLES = ("order_lines", "order_headers", "account_log")
_FULL_LOAD_TABLES = ("product_catalog", "branches")
_INITIAL_WATERMARKS = dict.fromkeys([*_INCREMENTAL_TABLES, "voids"], INITIAL_WATERMARK)
_PRODUCT_ENTITIES = CATALOG_ENTITIES | {
    "product": Entity("product_id", ("product_name", "brand", "category_id"))
}
_QUARANTINE = None


class OrderWarehouse:
    """The order warehouse under ``store``. The initial load builds it, and subsequent loads are incremental.

    A load first records its target watermarks, then writes a completion marker after each layer.
    Every step of an unfinished layer is idempotent, so an interrupted load can be resumed.

    Staging tables and the core orders and lines are append-only, with one partition per load. A line voided
    after loading is ingested again, flagged ``is_late_void``. The null ``load_id`` partition is the
    quarantine, so a single commit both releases quarantined lines and adds new ones.
    """

    def __init__(self, sources: Sources, store: Warehouse):
        self.sources = sources
        self.staging, self.core, mart, self.summary = map(store.area, LAYERS)
        self.mart = LineStar(self.core, mart)
        self.loads = Folder(store.spark, store.folder("loads"))

    def build(self, through: str = LAYERS[-1]) -> None:
        """Resume the latest load, or start a full load if none exists, running layers up to and including ``through``."""
        if not self._plans():
            self._begin_load(None)
        self._finish_load(through)

    def refresh(self, cutoff: str | None = None) -> None:
        """Ingest rows logged and lines voided before ``cutoff``, or all available changes by default."""
        if self._plans():
            self._finish_load()
        self._begin_load(cutoff)
        self._finish_load()

    def star(self) -> Star:
        return self.mart.star()

    def control_totals(self) -> DataFrame:
        """Return the line count, quantity and amount per layer and month, as read from storage."""
        staged_lines, core_lines = (
            area.read("order_lines").where("NOT is_late_void")
            for area in (self.staging, self.core)
        )
        facts = (
            self.star()
            .select("calendar_date", "quantity", "amount")
            .toDF("booked_at", "quantity", "amount")
        )
        lines_by_layer = {
            "'staging'": staged_lines,
            "IF(load_id IS NULL, 'quarantine', 'core')": core_lines,
            "'mart'": facts,
        }
        detail_dfs = [
            lines.select(
                expr(layer_expr).alias("layer"),
                truncate_to_month("booked_at").alias("month_start"),
                "quantity",
                "amount",
            )
            for layer_expr, lines in lines_by_layer.items()
        ]
        summary_df = self.summary.read("sales_by_month_branch").selectExpr(
            "'summary' AS layer",
            "month_start",
            "row_count",
            "quantity_sum AS quantity",
            "amount_sum AS amount",
        )
        return (
            union_all([*detail_dfs, summary_df])
            .groupBy("layer", "month_start")
            .agg(
                expr("sum(coalesce(row_count, 1)) AS line_count"),
                F.sum("quantity").alias("quantity"),
                F.sum("amount").alias("amount"),
            )
        )

    def totals_by_load(self) -> DataFrame:
        """Return the summary snapshot taken after each load, with the branch natural key added."""
        snapshots = self.summary.read("sales_by_load")
        return Star(snapshots, {"branch_key": self.mart.dimension("branch")}).select(
            *snapshots.columns, "branch_id"
        )

    def _plans(self) -> list[str]:
        return [name for name in self.loads.names() if name.endswith(".json")]

    def _plan(self, load_id: int) -> dict:
        """Return a load's plan: its target watermarks (``marks``) and the ``cutoffs`` of all loads so far."""
        return (
            json.loads(self.loads.read_text(f"{load_id}.json"))
            if load_id
            else {"marks": _INITIAL_WATERMARKS, "cutoffs": []}
        )

    def _begin_load(self, cutoff: str | None) -> None:
        """Write the next load's plan, unless this cutoff was already loaded and no source has new data."""
        load_id = len(self._plans()) + 1
        previous_plan = self._plan(load_id - 1)
        *table_watermarks, void_watermarks = run_concurrently(
            *(
                partial(
                    self.sources.next_mark, name, previous_plan["marks"][name], cutoff
                )
                for name in _INCREMENTAL_TABLES
            ),
            partial(
                advance_marks,
                self.sources.read("order_lines"),
                {"voided_at": previous_plan["marks"]["voids"]},
                cutoff,
            ),
        )
        plan = {
            "marks": dict(
                zip(_INCREMENTAL_TABLES, table_watermarks),
                voids=void_watermarks["voided_at"],
            ),
            "cutoffs": list(dict.fromkeys([*previous_plan["cutoffs"], cutoff])),
        }
        if plan != previous_plan:
            self.loads.create_file(f"{load_id}.json", json.dumps(plan).encode())

    def _finish_load(self, through: str = LAYERS[-1]) -> None:
        load_id = len(self._plans())
        steps = dict(
            zip(
                LAYERS,
                (
                    self._stage,
                    self._update_core,
                    self._update_mart,
                    self._update_summary,
                ),
            )
        )
        for layer in LAYERS[: LAYERS.index(through) + 1]:
            if not self.loads.has(f"{load_id}.{layer}"):
                with scratch_scope():
                    steps[layer](load_id)
                self.loads.create_file(f"{load_id}.{layer}", b"")

    def _stage(self, load_id: int) -> None:
        old_watermarks, new_watermarks = (
            self._plan(plan_id)["marks"] for plan_id in (load_id - 1, load_id)
        )
        extracts = {
            name: self.sources.increment(
                name, old_watermarks[name], new_watermarks[name]
            )
            for name in _INCREMENTAL_TABLES
        }
        extracts |= {name: self.sources.read(name) for name in _FULL_LOAD_TABLES}
        is_voided = col("voided_at") <= timestamp_literal(new_watermarks["voids"])
        extracts["order_lines"] = extracts["order_lines"].withColumns(
            {"voided_at": when(is_voided, col("voided_at")), "is_late_void": lit(False)}
        )
        if load_id > 1:
            loaded_lines = self.sources.increment(
                "order_lines", upto=old_watermarks["order_lines"]
            )
            late_voids = loaded_lines.where(
                is_voided
                & (col("voided_at") > timestamp_literal(old_watermarks["voids"]))
            )
            extracts["order_lines"] = extracts["order_lines"].unionByName(
                late_voids.withColumn("is_late_void", lit(True))
            )
        run_concurrently(
            *(
                partial(_write_load_partition, self.staging, name, rows, load_id)
                for name, rows in extracts.items()
            )
        )

    def _staged(self, name: str, load_id: int) -> DataFrame:
        return self.staging.table(name).read([load_id]).drop("load_id")

    def _update_core(self, load_id: int) -> None:
        steps = (
            self._update_orders,
            self._update_account_history,
            self._update_master_data,
        )
        run_concurrently(*(partial(step, load_id) for step in steps))

    def _update_orders(self, load_id: int) -> None:
        _write_load_partition(
            self.core,
            "orders",
            self._staged("order_headers", load_id).distinct(),
            load_id,
        )
        lines_table = _get_load_partitioned_table(self.core, "order_lines")
        if lines_table.notes.get("load_id") != load_id:
            pending_lines = self._staged("order_lines", load_id)
            orders = self.core.read("orders")
            if lines_table.exists:
                pending_lines = pending_lines.unionByName(
                    lines_table.read([_QUARANTINE]).drop("load_id")
                )
                orders = orders.join(
                    broadcast_if_fits(pending_lines.select("order_id").distinct()),
                    "order_id",
                    "left_semi",
                )
            lines_table.replace(
                assign_lines_to_load(pending_lines, orders, load_id),
                [_QUARANTINE],
                load_id=load_id,
            )

    def _update_account_history(self, load_id: int) -> None:
        account_log = self.staging.read("account_log")
        affected_accounts = None
        history = self.core.history_table(
            "account_history", "account_id", estimate_bucket_count(account_log)
        )
        if history.exists:
            affected_accounts = history.touched_by(self._staged("account_log", load_id))
            account_log = account_log.join(
                affected_accounts.keys, "account_id", "left_semi"
            )
        history.revise(affected_accounts, account_history(account_log))

    def _update_master_data(self, load_id: int) -> None:
        entities = normalize(
            self._staged("product_catalog", load_id), _PRODUCT_ENTITIES
        )
        accepted = {
            name: table.rows.drop("source_rows") for name, table in entities.items()
        }
        rejected = union_all(
            table.rejects.withColumn("entity", lit(name))
            for name, table in entities.items()
        )
        self.core.store_all(
            {
                **accepted,
                "branch": self._staged("branches", load_id),
                "catalog_quarantine": rejected,
            }
        )

    def _update_mart(self, load_id: int) -> None:
        self.mart.update(load_id, self._staged("account_log", load_id))

    def _update_summary(self, load_id: int) -> None:
        """Re-aggregate the fact table's rewritten month partitions and snapshot the summary for this load."""
        summary = self.summary.table("sales_by_month_branch")
        fact = self.mart.fact()
        changed_months = fact.changed_since(summary.notes.get("fact_version", 0))
        measures = ["quantity", "amount"]
        lines = self.mart.star(changed_months).select(
            "month_key", "calendar_date", "branch_key", "account_key", *measures
        )
        unknown_account_flag = (col("account_key") == UNKNOWN_KEY).cast("int")
        lines = lines.withColumns(
            {
                "month_start": truncate_to_month("calendar_date"),
                "lacks_account": unknown_account_flag,
            }
        )
        recomputed = build_aggregate(
            lines,
            ["month_key", "month_start", "branch_key"],
            [*measures, "lacks_account"],
        )
        unchanged = summary.read_or(recomputed).where(
            ~col("month_key").cast("string").isin(changed_months)
        )
        summary.write(unchanged.unionByName(recomputed), fact_version=fact.version)
        _write_load_partition(self.summary, "sales_by_load", summary.read(), load_id)


def assign_lines_to_load(
    lines: DataFrame, orders: DataFrame, load_id: int
) -> DataFrame:
    """Deduplicate lines and set ``load_id`` on those with a matching header.

    A line is voided if any of its duplicates is. The lines are shuffled only once.
    """
    (lines,) = repartition_by_key("order_id", lines)
    grouped_lines = lines.groupBy(*columns_except(lines, ["voided_at", "is_late_void"]))
    deduplicated_lines = grouped_lines.agg(
        F.max("voided_at").alias("voided_at"),
        F.min("is_late_void").alias("is_late_void"),
    )
    return deduplicated_lines.join(
        orders.select("order_id", lit(load_id).alias("load_id")), "order_id", "left"
    )


def _open_warehouse(
    spark: SparkSession, source_dir: str, warehouse: str | None, build: str
) -> OrderWarehouse:
    sources = Sources(spark, source_dir).sized_for(*_INCREMENTAL_TABLES)
    return OrderWarehouse(sources, Warehouse(sources.spark, warehouse).area(build))


def _get_load_partitioned_table(area: Warehouse, name: str) -> StoredTable:
    return area.table(name, partition_by="load_id", rebalance=False)


def _write_load_partition(
    area: Warehouse, name: str, rows: DataFrame, load_id: int
) -> None:
    _get_load_partitioned_table(area, name).replace(
        rows.withColumn("load_id", lit(load_id)), [load_id]
    )


@job(
    "layer string, month_start date, line_count bigint, quantity bigint, amount decimal(38,2)",
    key="layer, month_start",
)
def build_warehouse(
    spark: SparkSession,
    source_dir: str,
    warehouse: str | None = None,
    build: str = "build",
) -> DataFrame:
    """Build the staging, normalized core, star schema and summary layers, and return control totals per layer.

    Lines without a header are quarantined. Rerunning the same ``build`` resumes after its last
    completed layer; a new name starts a separate build from scratch.
    """
    order_warehouse = _open_warehouse(spark, source_dir, warehouse, build)
    order_warehouse.build()
    return order_warehouse.control_totals()


@job(
    """load_id int, month_start date, branch_id bigint, line_count bigint, quantity bigint, amount decimal(38,2),
    unknown_account_lines bigint""",
    key="load_id, month_start, branch_id",
)
def refresh_line_mart(
    spark: SparkSession,
    source_dir: str,
    warehouse: str | None = None,
    build: str = "build",
    cutoffs: tuple[str | None, ...] = ("2024-01-01", "2024-01-02", "2024-10-01", None),
) -> DataFrame:
    """Incrementally load new, late-arriving and voided lines up to each of the ``cutoffs``; None loads everything.

    Continues from the output of ``build_warehouse``, or initializes a new warehouse. Quarantined lines are released
    when their header arrives, and late account changes rekey existing lines. Returns the summary after each load.
    """
    order_warehouse = _open_warehouse(spark, source_dir, warehouse, build)
    for cutoff in cutoffs:
        order_warehouse.refresh(cutoff)
    column_renames = {
        "row_count": "line_count",
        "quantity_sum": "quantity",
        "amount_sum": "amount",
    }
    return order_warehouse.totals_by_load().withColumnsRenamed(
        {**column_renames, "lacks_account_sum": "unknown_account_lines"}
    )
