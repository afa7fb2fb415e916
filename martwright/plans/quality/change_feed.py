"""Audit a change data capture (CDC) feed before building history from it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from martwright.operators.history import audit_changes
from martwright.plans.core.accounts import ACCOUNT_ATTRIBUTES
from martwright.plans.job import job
from martwright.sources.tables import Sources

BENIGN_FINDINGS = ("redelivered", "backdated", "outranked", "no_change")


@job(
    "seq bigint, finding string, account_id bigint, severity string", key="seq, finding"
)
def audit_change_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Audit the account log, reporting invalid operations as ``error`` and benign anomalies as ``info``."""
    change_log = Sources(spark, source_dir).read("account_log")
    findings = audit_changes(
        change_log,
        "account_id",
        ACCOUNT_ATTRIBUTES,
        "effective_at",
        "seq",
        logged="logged_at",
    )
    return findings.withColumn(
        "severity",
        when(col("finding").isin(*BENIGN_FINDINGS), "info").otherwise("error"),
    )
