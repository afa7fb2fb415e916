"""An append-only, deduplicated table whose write cost scales with batch size rather than table size."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, explode, lit, sequence

from martwright.functions.calendar import (
    Period,
    timestamp_literal,
    period_index,
    period_start,
    seconds_between,
    truncate_to_period,
)
from martwright.functions.columns import ColumnOrName, ColumnNames, as_list
from martwright.operators.skew import join_lookup
from martwright.storage.warehouse import Warehouse


class DeduplicatedTable:
    """A table with idempotent appends: rows already stored are skipped, however late or often they arrive.

    Duplicates of a row share its ``logged_at``, so a batch is compared only with the stored rows in
    its own time range. The table is partitioned by ``logged_at`` truncated to ``period``, which is fixed
    on the first write. Each row records the ``load_no`` that inserted it, so consumers can read incrementally.
    """

    def __init__(
        self, warehouse: Warehouse, name: str, key: ColumnNames, period: Period
    ):
        self.table = warehouse.table(name, partition_by="logged_period")
        self.key = as_list(key)
        self.period = self.table.notes.get("period", period)

    @property
    def last_load(self) -> int:
        return self.table.version

    def add(self, batch_df: DataFrame) -> None:
        new_df = batch_df.distinct()
        if self.table.exists:
            new_df = join_lookup(
                new_df,
                self.logged_near(batch_df).select(*self.key),
                self.key,
                "left_anti",
            )
        metadata_columns = {
            "load_no": lit(self.last_load + 1),
            "logged_period": truncate_to_period("logged_at", self.period),
            # Spark can prune Parquet row groups with range filters on numbers, but not on TIMESTAMP_NTZ.
            "logged_second": _to_epoch_seconds("logged_at"),
        }
        self.table.append(new_df.withColumns(metadata_columns), period=self.period)

    def read(self) -> DataFrame:
        return self.table.read().drop("load_no", "logged_period", "logged_second")

    def since(self, load_no: int) -> DataFrame:
        """Return the rows inserted by loads after ``load_no``."""
        return self.table.read(self.table.changed_since(load_no)).where(
            col("load_no") > load_no
        )

    def logged_near(self, df: DataFrame, margin: timedelta = timedelta(0)) -> DataFrame:
        """Return a superset of the stored rows logged within ``margin`` of any row in ``df``."""
        lower_bound = col("logged_at") - margin
        upper_bound = col("logged_at") + margin
        period_indexes = sequence(
            period_index(lower_bound, self.period),
            period_index(upper_bound, self.period),
        )
        partitions, min_second, max_second = (
            df.select("logged_at", explode(period_indexes).alias("number"))
            .agg(
                collect_set(period_start("number", self.period)),
                _to_epoch_seconds(F.min(lower_bound)),
                _to_epoch_seconds(F.max(upper_bound)),
            )
            .first()
        )
        return self.table.read(partitions).where(
            col("logged_second").between(min_second, max_second)
        )


def _to_epoch_seconds(timestamp: ColumnOrName) -> Column:
    return seconds_between(timestamp_literal("1970-01-01"), timestamp)
