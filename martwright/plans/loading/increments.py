"""Incremental loads and partition reloads for late-arriving data."""

from datetime import datetime
from itertools import filterfalse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from martwright.functions.calendar import TimestampLike, truncate_to_month
from martwright.operators.load import extract_window, load_partitions
from martwright.plans.job import job
from martwright.sources.tables import Sources
from martwright.storage.files import Folder
from martwright.storage.tables import StoredTable
from martwright.storage.warehouse import Warehouse

_FIRST_LOAD_DONE = "_first_load_done"


class IncrementalLoad:
    """Loads a source into a table partitioned by ``batch_id``, using a high watermark on ``logged_at``.

    A batch is committed only once ``record`` has saved its watermark. Until then, restaging it
    overwrites its partition, so a failure at any point neither loses nor duplicates rows.
    """

    def __init__(self, sources: Sources, source_name: str, table: StoredTable):
        self.sources = sources
        self.source = source_name
        self.table = table

    @property
    def batches(self) -> list[dict]:
        """The ``batch_id``, ``mark`` (watermark) and ``row_count`` of each committed batch."""
        return self.table.notes.get("batches", [])

    @property
    def mark(self) -> str | None:
        return self.batches[-1]["mark"] if self.batches else None

    @property
    def next_batch(self) -> int:
        return len(self.batches) + 1

    def has_reached(self, watermark: TimestampLike) -> bool:
        return self.mark is not None and datetime.fromisoformat(
            self.mark
        ) >= datetime.fromisoformat(str(watermark))

    def stage(self, upper_bound: TimestampLike | None = None) -> None:
        """Write rows after the stored watermark, up to and including ``upper_bound``, as the next batch."""
        batch_df = self.sources.increment(
            self.source, after=self.mark, upto=upper_bound
        )
        self.table.replace(
            batch_df.withColumn("batch_id", lit(self.next_batch)), [self.next_batch]
        )

    def record(self, upper_bound: TimestampLike | None = None) -> None:
        """Commit the staged batch with ``upper_bound`` as its watermark.

        Without ``upper_bound``, the watermark is the batch's latest ``logged_at`` and an empty batch is skipped.
        """
        staged_df = self.table.read([self.next_batch])
        row_count, max_logged_at = staged_df.agg(
            count("*"), F.max("logged_at").cast("string")
        ).first()
        if upper_bound or row_count:
            batch = {
                "batch_id": self.next_batch,
                "mark": str(upper_bound or max_logged_at),
                "row_count": row_count,
            }
            self.table.note(batches=[*self.batches, batch])


@job(
    """move_id bigint, batch_id int, branch_id bigint, product_id bigint, reason string, quantity int,
    moved_at timestamp_ntz, logged_at timestamp_ntz""",
    key="move_id",
)
def incremental_load_with_restart(
    spark: SparkSession,
    source_dir: str,
    warehouse: str | None = None,
    marks: tuple[str, ...] = ("2023-01-01", "2024-01-01", "2024-07-01"),
    stop_in_batch: int | None = 3,
) -> DataFrame:
    """Stage stock movements by ``logged_at``: one batch per ascending watermark in ``marks``, plus one for the rest.

    To exercise recovery, a failure is simulated in batch ``stop_in_batch`` after its rows are written
    but before its watermark is committed. The load then resumes using only persisted state.
    """
    sources = Sources(spark, source_dir)
    store = Warehouse(spark, warehouse)

    def run_load(abort_batch_id: int | None) -> StoredTable:
        load = IncrementalLoad(
            sources,
            "stock_moves",
            store.table("staged_stock_moves", "batch_id", rebalance=False),
        )
        for watermark in [*filterfalse(load.has_reached, marks), None]:
            load.stage(watermark)
            if load.next_batch == abort_batch_id:
                break
            load.record(watermark)
        return load.table

    if stop_in_batch is not None:
        run_load(stop_in_batch)
    return run_load(None).read()


@job(
    "month_start date, load_id int, line_count bigint, amount decimal(38,2)",
    key="month_start",
)
def reload_late_partitions(
    spark: SparkSession,
    source_dir: str,
    warehouse: str | None = None,
    cutoff: str = "2024-10-01",
) -> DataFrame:
    """Write order lines partitioned by booking month, then overwrite only the partitions with late-arriving rows.

    Load 1 writes the lines logged before ``cutoff`` and is skipped if it has already completed. Load 2
    rewrites each month with lines logged at or after ``cutoff``. Returns control totals per partition.
    """
    lines = (
        Sources(spark, source_dir)
        .read("order_lines")
        .withColumn("month_start", truncate_to_month("booked_at"))
    )
    path = Warehouse(spark, warehouse).folder("order_lines_by_month")
    first_load = (
        extract_window(lines, "logged_at", before=cutoff)
        .distinct()
        .withColumn("load_id", lit(1))
    )
    if not Folder(spark, path).has(_FIRST_LOAD_DONE):
        load_partitions(first_load, path, "month_start")
        Folder(spark, path).create_file(_FIRST_LOAD_DONE, b"")

    late_lines = extract_window(lines, "logged_at", since=cutoff)
    affected_months = [
        row.month_start for row in late_lines.select("month_start").distinct().collect()
    ]
    second_load = lines.where(col("month_start").isin(affected_months)).distinct()
    load_partitions(second_load.withColumn("load_id", lit(2)), path, "month_start")

    stored_lines = spark.read.schema(first_load.schema).parquet(path)
    return stored_lines.groupBy("month_start", "load_id").agg(
        count("*").alias("line_count"), F.sum("amount").alias("amount")
    )
