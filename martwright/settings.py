"""Size thresholds for tuning the library. Each can be overridden in the Spark session configuration."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

MEBIBYTE = 2**20


@dataclass(frozen=True)
class Setting:
    """An integer session setting with a default value."""

    name: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.name, str(self.default)))


# A key is hot if its row count exceeds both this and the partition average. Ordered operations on it run in slices.
HOT_KEY_ROWS = Setting("spark.martwright.hotKeyRows", 100_000)

# A join side is broadcast only if its measured size is within this threshold.
BROADCAST_BYTES = Setting("spark.martwright.broadcastBytes", 32 * MEBIBYTE)

# Target input bytes per bucket when creating a table.
BUCKET_BYTES = Setting("spark.martwright.bucketBytes", 32 * MEBIBYTE)

# Target compressed bytes per task for large aggregations and joins. The in-memory size is many times larger.
TASK_BYTES = Setting("spark.martwright.taskBytes", 6 * MEBIBYTE)

# Target input bytes per micro-batch when a stream processes a backlog. Limits reprocessing after a failure.
STREAM_BATCH_BYTES = Setting("spark.martwright.streamBatchBytes", 16 * 1024 * MEBIBYTE)
