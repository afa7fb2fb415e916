"""DataFrame cost estimates based on file sizes and the query plan, without running a Spark job."""

import math

from pyspark.sql import DataFrame, SparkSession

from martwright.session import clone_session, get_shuffle_partitions
from martwright.settings import BUCKET_BYTES, TASK_BYTES

_MIN_BUCKETS = 4
_UNKNOWN_SIZE = 2**63 - 1
# Above this task count, shuffle blocks get too small. Only a higher session shuffle partition count raises the cap.
_MAX_TASKS = 20_000


def input_bytes(df: DataFrame) -> int:
    """Return the total input size of ``df`` in bytes. Spark reports an unknown size as a very large value."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )


def requires_exchange(df: DataFrame) -> bool:
    """Return whether ``df`` requires a shuffle or broadcast, which costs much more than a scan."""
    return "Exchange" in df._jdf.queryExecution().executedPlan().toString()


def estimate_bucket_count(df: DataFrame) -> int:
    """Estimate the number of buckets for a table from the input size of ``df``."""
    return max(
        math.ceil(input_bytes(df) / BUCKET_BYTES.of(df.sparkSession)), _MIN_BUCKETS
    )


def estimate_task_count(*tables: DataFrame) -> int | None:
    """Estimate the number of tasks needed to process ``tables`` with a bounded amount of data per task.

    Return None to use Spark's default, when one task per core is enough or the input size is unknown.
    """
    spark = tables[0].sparkSession
    total_bytes = sum(map(input_bytes, tables))
    num_tasks = math.ceil(total_bytes / TASK_BYTES.of(spark))
    num_partitions = get_shuffle_partitions(spark)
    if total_bytes >= _UNKNOWN_SIZE or num_tasks <= min(
        spark.sparkContext.defaultParallelism, num_partitions
    ):
        return None
    return min(num_tasks, max(_MAX_TASKS, num_partitions))


def get_sized_session(*tables: DataFrame) -> SparkSession:
    """Return a session that scales task count, rather than task size, with the size of ``tables``.

    Intended for high-cardinality aggregations, with about as many groups as rows. Spark sizes tasks by compressed
    bytes, which for narrow rows means millions of hash table entries per task. Unlike a repartition, this preserves
    map-side partial aggregation and skew join handling. The original session is not modified.
    """
    spark = tables[0].sparkSession
    num_tasks = estimate_task_count(*tables)
    if num_tasks is None:
        return spark
    conf_overrides = {
        "spark.sql.shuffle.partitions": max(num_tasks, get_shuffle_partitions(spark)),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": TASK_BYTES.of(spark),
        # Allow larger input splits, since a scan rarely reads all columns.
        "spark.sql.files.maxPartitionBytes": 2 * TASK_BYTES.of(spark),
    }
    return clone_session(spark, conf_overrides)
