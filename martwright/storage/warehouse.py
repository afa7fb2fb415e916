"""Named tables under a common warehouse directory."""

import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from martwright.functions.columns import ColumnNames
from martwright.storage.keyed import HistoryTable, BucketedTable
from martwright.storage.scratch import new_scratch_path
from martwright.storage.tables import StoredTable

Result = TypeVar("Result")


class Warehouse:
    """A collection of tables under ``path``, which defaults to a new location in the checkpoint directory."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = path.rstrip("/") if path else new_scratch_path(spark, "warehouse")

    def folder(self, name: str) -> str:
        return f"{self.path}/{name}"

    def unused_folder(self, name: str) -> str:
        """Return a unique path, so a full rewrite of a table does not overwrite earlier copies."""
        return self.folder(f"{name}/{uuid.uuid4().hex}")

    def area(self, name: str) -> "Warehouse":
        """Return a warehouse rooted at the subdirectory ``name``."""
        return Warehouse(self.spark, self.folder(name))

    def table(
        self, name: str, partition_by: str | None = None, rebalance: bool = True
    ) -> StoredTable:
        return StoredTable(self.spark, self.folder(name), partition_by, rebalance)

    def keyed_table(self, name: str, key: ColumnNames, buckets: int) -> BucketedTable:
        return BucketedTable(self.spark, self.folder(name), key, buckets)

    def history_table(
        self, name: str, key: ColumnNames, buckets: int = 1
    ) -> HistoryTable:
        return HistoryTable(self.spark, self.folder(name), key, buckets)

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def store(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Overwrite a table with ``df`` and read it back from storage."""
        table = self.table(name, partition_by)
        table.write(df)
        return table.read()

    def store_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write independent tables concurrently."""
        stored = run_concurrently(
            *(partial(self.store, name, df) for name, df in tables.items())
        )
        return dict(zip(tables, stored))


def run_concurrently(*actions: Callable[[], Result]) -> list[Result]:
    """Run independent Spark actions concurrently, so a small job does not leave the cluster idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        inherit_job_group = inheritable_thread_target(SparkSession.active())
        futures = [
            pool.submit(copy_context().run, inherit_job_group(action))
            for action in actions
        ]
        return [future.result() for future in futures]
