"""Stage payment files from banks and payment gateways."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import (
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from martwright.functions.columns import union_all
from martwright.operators.load import ValidationResult
from martwright.operators.skew import broadcast_if_fits, join_lookup
from martwright.plans.job import job
from martwright.sources.tables import Sources
from martwright.sources.text import parse_csv_lines, parse_json_lines
from martwright.storage.scratch import scratch_scope
from martwright.storage.tables import StoredTable
from martwright.storage.warehouse import Warehouse, run_concurrently

_UNSIGNED_METADATA = {"pattern": "[0-9]+"}

CSV_PAYMENT_SCHEMA = StructType(
    [
        StructField(
            "payment_id", LongType(), nullable=False, metadata=_UNSIGNED_METADATA
        ),
        StructField("order_id", LongType(), metadata=_UNSIGNED_METADATA),
        StructField("paid_at", TimestampNTZType(), nullable=False),
        StructField("amount", DecimalType(12, 2), nullable=False),
        StructField("memo", StringType()),
    ]
)

# ``charges`` exists only in the newer schema version; older records omit it.
JSON_PAYMENT_SCHEMA = StructType(
    [
        StructField("payment_id", LongType(), nullable=False),
        StructField("order_id", LongType()),
        StructField("paid_at", TimestampNTZType(), nullable=False),
        StructField("amount", DecimalType(12, 2), nullable=False),
        StructField("memo", StringType()),
        StructField("charges", StructType([StructField("fee", DecimalType(12, 2))])),
    ]
)


def read_payment_lines(sources: Sources, extension: str) -> DataFrame:
    """Read the raw lines of payment files with the given extension."""
    return sources.read("payment_files").where(col("file_name").endswith(extension))


def parse_csv_payments(lines: DataFrame) -> ValidationResult:
    return parse_csv_lines(lines, "body", CSV_PAYMENT_SCHEMA)


def parse_json_payments(lines: DataFrame) -> ValidationResult:
    payments, rejects = parse_json_lines(lines, "body", JSON_PAYMENT_SCHEMA)
    return ValidationResult(
        payments.withColumn("fee", col("charges.fee")).drop("charges"), rejects
    )


@job(
    """file_name string, accepted boolean, payment_id bigint, order_id bigint, paid_at timestamp_ntz,
    amount decimal(12,2), memo string, raw_record string"""
)
def stage_csv_payments(
    spark: SparkSession, source_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Stage the CSV payment files, and quarantine malformed records with their raw text.

    Returns the union of the staging and quarantine tables. Restaging a file replaces its existing rows.
    """
    lines = read_payment_lines(Sources(spark, source_dir), ".csv")
    return _stage(
        Warehouse(spark, warehouse).area("csv_payments"), lines, parse_csv_payments
    )


@job(
    """file_name string, accepted boolean, payment_id bigint, order_id bigint, paid_at timestamp_ntz,
    amount decimal(12,2), memo string, fee decimal(12,2), raw_record string"""
)
def stage_json_payments(
    spark: SparkSession, source_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Stage JSON Lines payment files in either schema version, and quarantine malformed records.

    Returns the union of the staging and quarantine tables. Restaging a file replaces its existing rows.
    """
    lines = read_payment_lines(Sources(spark, source_dir), ".jsonl")
    return _stage(
        Warehouse(spark, warehouse).area("json_payments"), lines, parse_json_payments
    )


@scratch_scope()
def _stage(
    area: Warehouse, lines: DataFrame, parse: Callable[[DataFrame], ValidationResult]
) -> DataFrame:
    parsed = parse(lines)
    staged, quarantine = (
        area.table(name, "load_id", rebalance=False)
        for name in ("staged", "quarantine")
    )
    files = lines.select("file_name").distinct()
    run_concurrently(
        partial(_replace_files, staged, files, parsed.rows),
        partial(_replace_files, quarantine, files, parsed.rejects),
    )
    return union_all([staged.read(), quarantine.read()]).withColumn(
        "accepted", col("raw_record").isNull()
    )


def _replace_files(table: StoredTable, files: DataFrame, records: DataFrame) -> None:
    """Add ``records`` as a new load and delete existing rows for ``files``, rewriting only the affected partitions."""
    records = records.withColumn("load_id", lit(table.version + 1))
    if not table.exists:
        table.write(records)
        return
    files = broadcast_if_fits(files)
    affected_load_ids = table.partitions_of(
        join_lookup(table.read(), files, "file_name", "left_semi")
    )
    table.replace(
        join_lookup(
            table.read(affected_load_ids), files, "file_name", "left_anti"
        ).unionByName(records),
        affected_load_ids,
    )
