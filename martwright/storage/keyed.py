"""Hash-bucketed tables that support updates by key."""

from collections.abc import Callable, Iterable
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, pmod, when, xxhash64

from martwright.functions.columns import ColumnNames, as_list
from martwright.operators.intervals import IS_CURRENT, VALID_FROM
from martwright.operators.skew import broadcast_if_fits, join_lookup
from martwright.storage.scratch import materialize_with_metrics
from martwright.storage.tables import StoredTable

_BUCKET_COLUMN = "bucket"


class AffectedKeys(NamedTuple):
    """The distinct keys in a batch and the buckets they hash to."""

    keys: DataFrame
    buckets: list[int]


class BucketedTable:
    """A stored table partitioned into hash buckets of ``key``, so an update rewrites only the affected buckets.

    The number of buckets is fixed by the first write.
    """

    def __init__(self, spark: SparkSession, path: str, key: ColumnNames, buckets: int):
        self.table = StoredTable(spark, path, _BUCKET_COLUMN)
        self.key = as_list(key)
        self.buckets = self.table.notes.get("buckets", buckets)

    @property
    def exists(self) -> bool:
        return self.table.exists

    @property
    def notes(self) -> dict[str, Any]:
        return self.table.notes

    def read(self, buckets: Iterable[int] | None = None) -> DataFrame:
        return self.table.read(buckets).drop(_BUCKET_COLUMN)

    def touched_by(self, batch_df: DataFrame) -> AffectedKeys:
        keys = broadcast_if_fits(batch_df.select(*self.key).distinct())
        return AffectedKeys(keys, self._buckets_of(keys))

    def rows_of(self, affected: AffectedKeys) -> DataFrame:
        """Return the stored rows for the affected keys, reading only their buckets."""
        return join_lookup(
            self.read(affected.buckets), affected.keys, self.key, "left_semi"
        )

    def append(self, df: DataFrame, **notes: Any) -> None:
        self._replace(df, [], notes)

    def upsert(
        self, df: DataFrame, merge: Callable[[DataFrame], DataFrame], **notes: Any
    ) -> None:
        """Rewrite the buckets that ``df`` hashes to, applying ``merge`` to the union of their rows and ``df``."""
        buckets = self._buckets_of(df) if self.exists else []
        self._replace(
            merge(self.read(buckets).unionByName(df) if self.exists else df),
            buckets,
            notes,
        )

    def _buckets_of(self, df: DataFrame) -> list[int]:
        return self.table.partitions_of(
            df.withColumn(_BUCKET_COLUMN, self._key_bucket())
        )

    def _replace(
        self, df: DataFrame, buckets: Iterable[int], notes: dict[str, Any]
    ) -> None:
        self.table.replace(
            df.withColumn(_BUCKET_COLUMN, self._row_bucket()),
            buckets,
            **notes,
            buckets=self.buckets
        )

    def _key_bucket(self) -> Column:
        return pmod(xxhash64(*self.key), lit(self.buckets)).cast("int")

    def _row_bucket(self) -> Column:
        return self._key_bucket()


class HistoryTable(BucketedTable):
    """A bucketed SCD Type 2 table that stores closed versions separately, under negative bucket IDs.

    Closed versions make up most of the history. They are append-only unless a backdated change modifies one.
    """

    def rows_of(self, affected: AffectedKeys) -> DataFrame:
        closed_buckets = [-1 - bucket for bucket in affected.buckets]
        return super().rows_of(
            AffectedKeys(affected.keys, [*affected.buckets, *closed_buckets])
        )

    def revise(self, affected: AffectedKeys, versions: DataFrame, **notes: Any) -> None:
        """Replace the affected keys' history with ``versions``, rewriting only buckets with updates or deletes."""
        if not self.exists:
            self.append(versions, **notes)
            return
        existing = self.rows_of(affected).withColumn("_sign", lit(-1))
        signed = versions.withColumn("_sign", lit(1)).unionByName(existing)
        diff = (
            signed.groupBy(*versions.columns)
            .agg(F.sum("_sign").alias("_sign"))
            .where("_sign != 0")
        )
        is_outdated = col("_sign") < 0
        stale_buckets = collect_set(when(is_outdated, self._row_bucket()))
        diff, metrics = materialize_with_metrics(diff, stale=stale_buckets)
        version_key = [*self.key, VALID_FROM]
        outdated = diff.where(is_outdated).select(*version_key)
        unchanged = join_lookup(
            self.read(metrics["stale"]), outdated, version_key, "left_anti"
        )
        self._replace(
            unchanged.unionByName(diff.where(~is_outdated).drop("_sign")),
            metrics["stale"],
            notes,
        )

    def _row_bucket(self) -> Column:
        return when(col(IS_CURRENT), self._key_bucket()).otherwise(
            -1 - self._key_bucket()
        )
