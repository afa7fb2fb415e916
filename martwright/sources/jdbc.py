"""Parallel reads and writes of relational database tables over JDBC."""

import math
import tempfile
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager, suppress
from dataclasses import dataclass, field
from itertools import pairwise

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from martwright.errors import ConfigurationError, DataQualityError
from martwright.functions.sketches import checksum
from martwright.session import is_local
from martwright.storage.scratch import materialize

URL_SETTING = "spark.martwright.jdbcUrl"

_OPTIONS = {"preferTimestampNTZ": "true", "fetchsize": "10000", "batchsize": "10000"}
# Use a prime so IDs with a fixed stride are still distributed evenly.
_HASH_BUCKETS = 1009
_MAX_RETRIES = 5


@dataclass(frozen=True)
class Database:
    """A JDBC database that uses ANSI identifier quoting. ``options`` are passed to Spark's JDBC source."""

    spark: SparkSession
    url: str
    options: Mapping[str, str] = field(default_factory=dict)

    def write(
        self, df: DataFrame, table: str, spread_by: str, connections: int
    ) -> None:
        """Overwrite ``table`` with ``df``, split into hash buckets by the integer column ``spread_by``.

        A task retried after executor loss may insert duplicate rows, so row counts are reconciled
        per bucket after the write. Mismatched buckets are deleted and reinserted.
        """
        source_bucket_sql, target_bucket_sql = (
            f"MOD(COALESCE({name}, 0), {_HASH_BUCKETS})"
            for name in (f"`{spread_by}`", f'"{spread_by}"')
        )
        bucket = expr(source_bucket_sql)
        expected = dict(df.groupBy(bucket).count().collect())
        self._insert(df.repartition(connections, bucket), table, "overwrite")
        for _ in range(_MAX_RETRIES):
            count_sql = f"SELECT lot, COUNT(*) n FROM (SELECT {target_bucket_sql} lot FROM {table}) lots GROUP BY lot"
            mismatched = sorted(
                {
                    bucket_id
                    for bucket_id, _ in dict(self._query(count_sql)).items()
                    ^ expected.items()
                }
            )
            if not mismatched:
                return
            self._execute(
                f"DELETE FROM {table} WHERE {target_bucket_sql} IN ({', '.join(map(str, mismatched))})"
            )
            self._insert(
                df.where(bucket.isin(mismatched)).repartition(connections, bucket),
                table,
                "append",
            )
        raise DataQualityError(
            f"Rows kept being lost or doubled on their way into {table}."
        )

    def read(
        self,
        table: str,
        partition_column: str,
        ranges: int,
        tie_break: str | None = None,
    ) -> DataFrame:
        """Read ``table`` in parallel, range-partitioned on the integer ``partition_column``, including nulls.

        A skewed value with more rows than the average range is read separately, range-partitioned on
        the integer column ``tie_break``.
        """
        partition_sql = f'"{partition_column}"'
        tie_break_sql = f'"{tie_break or partition_column}"'
        row_count, lower_bound, upper_bound = self._query(
            f"SELECT COUNT(*) n, MIN({partition_sql}) lo, MAX({partition_sql}) hi FROM {table}"
        )[0]
        skewed_values = self._query(
            f"SELECT {partition_sql}, COUNT(*) n, MIN({tie_break_sql}) lo, MAX({tie_break_sql}) hi FROM {table} "
            f"GROUP BY {partition_sql} HAVING COUNT(*) > {row_count // ranges}"
        )
        predicates, exclusions = [], []
        for value, value_count, tie_break_min, tie_break_max in skewed_values:
            value_predicate = (
                f"{partition_sql} IS NULL"
                if value is None
                else f"{partition_sql} IS NOT NULL AND {partition_sql} = {value}"
            )
            range_predicates = _build_range_predicates(
                tie_break_sql,
                tie_break_min,
                tie_break_max,
                math.ceil(value_count * ranges / row_count),
            )
            predicates += [
                f"{value_predicate} AND {predicate}" for predicate in range_predicates
            ]
            exclusions.append(f"NOT ({value_predicate})")
        predicates += [
            " AND ".join([predicate, *exclusions])
            for predicate in _build_range_predicates(
                partition_sql, lower_bound, upper_bound, ranges
            )
        ]
        return self.spark.read.jdbc(
            self.url,
            table,
            predicates=predicates,
            properties={**_OPTIONS, **self.options},
        )

    def _insert(self, df: DataFrame, table: str, mode: str) -> None:
        column_types = ", ".join(
            f"`{column.name}` {column.dataType.simpleString()}" for column in df.schema
        )
        df.write.jdbc(
            self.url,
            table,
            mode,
            {**_OPTIONS, "createTableColumnTypes": column_types, **self.options},
        )

    def _execute(self, sql: str) -> None:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.putAll(dict(self.options))
        with closing(
            java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            connection.createStatement().executeUpdate(sql)

    def _query(self, sql: str) -> list[Row]:
        return self.spark.read.jdbc(
            self.url, f"({sql}) answer", properties=dict(self.options)
        ).collect()


@contextmanager
def open_database(spark: SparkSession, url: str | None = None) -> Iterator[Database]:
    """Yield the database at ``url``, falling back to ``spark.martwright.jdbcUrl``.

    If neither is set, local mode uses an embedded Derby database, which needs no server and lasts
    until the context exits. Remote executors cannot reach an embedded database, so a URL is
    required on a cluster.
    """
    url = url or spark.conf.get(URL_SETTING, None)
    if url:
        yield Database(spark, url)
    elif is_local(spark):
        with _embedded_derby(spark) as embedded_url:
            yield Database(spark, embedded_url)
    else:
        raise ConfigurationError(
            f"Set {URL_SETTING} to a database that all executors can reach."
        )


def transfer_jdbc(
    df: DataFrame,
    database: Database,
    table: str,
    partition_column: str,
    ranges: int,
    tie_break: str | None = None,
) -> DataFrame:
    """Write ``df`` to a database table and read it back, raising if row counts or checksums differ.

    Writes use at most ``ranges`` connections. The extract is materialized, so the database is read only once.
    """
    database.write(
        df, table, spread_by=tie_break or partition_column, connections=ranges
    )
    extracted = materialize(database.read(table, partition_column, ranges, tie_break))
    control_totals = [
        F.count("*").alias("rows"),
        checksum(df.columns).alias("checksum"),
    ]
    expected, actual = (
        dataset.agg(*control_totals).first().asDict() for dataset in (df, extracted)
    )
    if expected != actual:
        raise DataQualityError(f"{expected} went to {table}, but {actual} came back.")
    return extracted


@contextmanager
def _embedded_derby(spark: SparkSession) -> Iterator[str]:
    # The database is temporary, so disable disk syncs and error logging.
    properties = spark._jvm.java.lang.System.getProperties()
    properties.putIfAbsent("derby.system.durability", "test")
    properties.putIfAbsent(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    with tempfile.TemporaryDirectory(prefix="martwright-derby-") as temp_dir:
        try:
            yield f"jdbc:derby:{temp_dir}/database;create=true"
        finally:
            # Derby reports even a clean shutdown as an exception.
            with suppress(Py4JJavaError):
                spark._jvm.java.sql.DriverManager.getConnection(
                    f"jdbc:derby:{temp_dir}/database;shutdown=true"
                )


def _build_range_predicates(
    column: str, lower_bound: int | None, upper_bound: int | None, count: int
) -> list[str]:
    """Build predicates that partition all values of an integer column, including null, into about ``count`` ranges."""
    if lower_bound is None or lower_bound == upper_bound or count < 2:
        return ["1 = 1"]
    boundaries = sorted(
        {
            lower_bound + (upper_bound + 1 - lower_bound) * i // count
            for i in range(1, count)
        }
    )
    inner_predicates = [
        f"{column} >= {start} AND {column} < {end}"
        for start, end in pairwise(boundaries)
    ]
    return [
        f"({column} < {boundaries[0]} OR {column} IS NULL)",
        *inner_predicates,
        f"{column} >= {boundaries[-1]}",
    ]
