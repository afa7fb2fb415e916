"""Move completed, inactive orders from the live tables to an archive."""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, greatest, lit

from martwright.errors import DataQualityError
from martwright.functions.calendar import timestamp_literal, truncate_to_month
from martwright.functions.columns import union_all
from martwright.operators.skew import deduplicate_for_join
from martwright.plans.job import job
from martwright.sources.tables import Sources
from martwright.storage.tables import StoredTable
from martwright.storage.warehouse import Warehouse, run_concurrently

ORDER_TABLES = ("order_headers", "order_lines", "order_milestones")
FINAL_MILESTONES = ("delivered", "cancelled")


class OrderArchive:
    """Manage the three order tables under ``live`` and ``archive``, and the per-run ``moved_orders`` manifest.

    Live tables are partitioned by ``order_month``, so a run rewrites only the affected partitions. A run
    writes its manifest, copies the rows, deletes them from the live tables and is then marked finished.
    Every step reads the stored manifest, so an interrupted run resumes with exactly the same orders.
    """

    def __init__(self, store: Warehouse):
        self.live = {
            name: store.area("live").table(name, "order_month") for name in ORDER_TABLES
        }
        archive_area = store.area("archive")
        self.archived = {
            name: archive_area.table(name, "archive_run", rebalance=False)
            for name in ORDER_TABLES
        }
        self.moved = store.table("moved_orders", "archive_run", rebalance=False)

    def load(self, sources: Sources) -> None:
        """Create any missing live tables from deduplicated source rows."""
        headers = self.live["order_headers"]
        if not headers.exists:
            headers.write(
                sources.distinct("order_headers").withColumn(
                    "order_month", truncate_to_month("ordered_at")
                )
            )

        def load_if_missing(name: str) -> None:
            if not self.live[name].exists:
                months = headers.read().select("order_id", "order_month")
                self.live[name].write(
                    deduplicate_for_join(sources.read(name), "order_id").join(
                        months, "order_id", "left"
                    )
                )

        run_concurrently(*(partial(load_if_missing, name) for name in ORDER_TABLES))

    def archive(self, cutoff: str) -> None:
        """Archive completed orders with no rows logged or voided at or after ``cutoff``."""
        self.copy_out(cutoff)
        self._finish_run()

    def copy_out(self, cutoff: str) -> None:
        """Start a run and copy its rows to the archive, unless a previous run already covered ``cutoff``."""
        self._finish_run()
        cutoffs = self.moved.notes.get("cutoffs", [])
        if not cutoffs or datetime.fromisoformat(cutoffs[-1]) < datetime.fromisoformat(
            cutoff
        ):
            orders = self._dormant_orders(cutoff).withColumn(
                "archive_run", lit(len(cutoffs) + 1)
            )
            self.moved.append(orders, cutoffs=[*cutoffs, cutoff], is_finished=False)
            self._for_each_table(self._copy)

    def read(self, name: str) -> DataFrame:
        """Return a table's live and archived rows with their ``archive_run``, which is 0 for live rows."""
        live_rows = self.live[name].read().withColumn("archive_run", lit(0))
        return live_rows.unionByName(self.archived[name].read_or(live_rows))

    def _finish_run(self) -> None:
        if not self.moved.notes.get("is_finished", True):
            self._for_each_table(self._copy)
            self._for_each_table(self._remove)
            self.moved.note(is_finished=True)

    def _dormant_orders(self, cutoff: str) -> DataFrame:
        live_rows = union_all(table.read() for table in self.live.values()).where(
            "order_month IS NOT NULL"
        )
        is_completed = F.max(col("milestone").isin(*FINAL_MILESTONES))
        is_inactive = F.max(greatest("logged_at", "voided_at")) < timestamp_literal(
            cutoff
        )
        orders = live_rows.groupBy("order_id", "order_month").agg(
            (is_completed & is_inactive).alias("moves")
        )
        return orders.where("moves").drop("moves")

    def _for_each_table(self, step: Callable[..., None]) -> None:
        run_id = len(self.moved.notes["cutoffs"])
        orders = self.moved.read([run_id])
        months = self.live["order_headers"].partitions_of(orders)
        table_pairs = zip(self.live.values(), self.archived.values())
        run_concurrently(
            *(
                partial(step, live, archived, run_id, orders, months)
                for live, archived in table_pairs
            )
        )

    @staticmethod
    def _copy(
        live: StoredTable,
        archived: StoredTable,
        run_id: int,
        orders: DataFrame,
        months: list,
    ) -> None:
        if archived.notes.get("run") != run_id:
            rows_to_archive = live.read(months).join(orders, "order_id", "left_semi")
            archived.append(
                rows_to_archive.withColumn("archive_run", lit(run_id)), run=run_id
            )

    @staticmethod
    def _remove(
        live: StoredTable,
        archived: StoredTable,
        run_id: int,
        orders: DataFrame,
        months: list,
    ) -> None:
        def validate_row_counts(remaining: DataFrame) -> None:
            num_removed = live.read(months).count() - remaining.count()
            num_copied = archived.read([run_id]).count()
            if num_removed != num_copied:
                raise DataQualityError(
                    f"{num_removed} rows would leave {live.path}, but the archive got {num_copied}."
                )

        if live.notes.get("run") != run_id:
            live.replace(
                live.read(months).join(orders, "order_id", "left_anti"),
                months,
                validate_row_counts,
                run=run_id,
            )


@job(
    "table_name string, archive_run int, month_start date, row_count bigint, order_count bigint, amount decimal(38,2)",
    key="table_name, archive_run, month_start",
)
def archive_finished_orders(
    spark: SparkSession,
    source_dir: str,
    warehouse: str | None = None,
    cutoffs: tuple[str, ...] = ("2023-01-01", "2024-01-01"),
    stop_in_run: int | None = 2,
) -> DataFrame:
    """For each cutoff, archive all rows of delivered or cancelled orders with no activity since that cutoff.

    To exercise crash recovery, run ``stop_in_run`` is interrupted between its copy and delete steps, then
    resumed from persisted state alone. Returns control totals for the live and archived rows.
    """
    sources = Sources(spark, source_dir).sized_for(*ORDER_TABLES)
    store = Warehouse(sources.spark, warehouse).area("order_archive")
    OrderArchive(store).load(sources)
    for run_id, cutoff in enumerate(cutoffs, 1):
        if run_id == stop_in_run:
            OrderArchive(store).copy_out(cutoff)
        OrderArchive(store).archive(cutoff)

    archive = OrderArchive(store)
    all_rows = union_all(
        archive.read(name).withColumn("table_name", lit(name)) for name in ORDER_TABLES
    )
    return all_rows.groupBy(
        "table_name", "archive_run", col("order_month").alias("month_start")
    ).agg(
        count("*").alias("row_count"),
        count_distinct("order_id").alias("order_count"),
        F.sum("amount").alias("amount"),
    )
