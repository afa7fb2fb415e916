"""Cluster and bucket large tables to reduce scans and shuffles in downstream queries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from martwright.functions.columns import ColumnNames, as_list
from martwright.storage.files import Folder


def cluster_table(
    df: DataFrame,
    path: str,
    partition_by: ColumnNames,
    sort_by: ColumnNames,
    rows_per_file: int,
    tie_break: ColumnNames = (),
) -> None:
    """Write ``df`` to the new directory ``path`` as partitioned, sorted files of bounded size.

    Files hold disjoint ranges of ``sort_by``, so Parquet statistics let filters on its leading
    column skip most of them. A frequent value spans several files. The ``tie_break`` columns,
    which are not stored, spread rows with equal ``sort_by`` values across write tasks.
    """
    partition_by = as_list(partition_by)
    tie_break = as_list(tie_break)
    sort_columns = [*partition_by, *as_list(sort_by)]
    clustered = (
        df.repartitionByRange(*sort_columns, *tie_break)
        .drop(*tie_break)
        .sortWithinPartitions(*sort_columns)
    )
    clustered.write.partitionBy(*partition_by).option(
        "maxRecordsPerFile", rows_per_file
    ).parquet(path)


def bucket_table(
    df: DataFrame, name: str, path: str, key: ColumnNames, buckets: int
) -> DataFrame:
    """Save ``df`` to the new directory ``path`` as the catalog table ``name``, bucketed and sorted by ``key``.

    Tables with the same bucketing can be joined and grouped by the key without a shuffle. An existing
    table with that name is replaced in the catalog. Returns the saved table.
    """
    if Folder(df.sparkSession, path).names():
        raise FileExistsError(f"{path} is not empty.")
    key = as_list(key)
    # This matches Spark's bucket ID. Rebalancing on it produces one file for a typical bucket and
    # splits a skewed bucket across several tasks.
    rebalanced = df.withColumn("_bucket", pmod(F.hash(*key), lit(buckets))).hint(
        "rebalance", "_bucket"
    )
    writer = rebalanced.drop("_bucket").write.bucketBy(buckets, *key).sortBy(*key)
    writer.saveAsTable(name, format="parquet", mode="overwrite", path=path)
    return df.sparkSession.table(name)
