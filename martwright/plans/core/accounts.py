"""Account integration across source systems, and account history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from martwright.operators.core import integrate_sources
from martwright.operators.history import as_of, bitemporal_history, historize
from martwright.plans.job import job
from martwright.sources.tables import Sources

SYSTEM_PRIORITY = ("crm", "billing", "shop")
ACCOUNT_ATTRIBUTES = ("account_name", "segment", "city", "credit_limit")


def account_history(
    change_log: DataFrame, tracked_cols: tuple[str, ...] = ACCOUNT_ATTRIBUTES
) -> DataFrame:
    """Build the version history of ``tracked_cols`` from the account change log."""
    return historize(
        change_log, "account_id", tracked_cols, ts="effective_at", seq="seq"
    )


@job(
    """account_id bigint, account_name string, email string, phone string, city string, name_source string,
    email_source string, phone_source string, city_source string, source_count int""",
    key="account_id",
)
def integrate_account_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge each system's latest extract into one record per account, recording the source of each value."""
    extracts = (
        Sources(spark, source_dir)
        .read("account_extracts")
        .where(col("source_system").isin(*SYSTEM_PRIORITY))
    )
    is_latest = lit(False)
    for system, extract_date in (
        extracts.groupBy("source_system").agg(F.max("extract_date")).collect()
    ):
        is_latest |= (col("source_system") == system) & (
            col("extract_date") == extract_date
        )
    records = extracts.where(is_latest).select(
        "account_id", "source_system", "account_name", "email", "phone", "city"
    )
    accounts = integrate_sources(
        records, "account_id", "source_system", SYSTEM_PRIORITY
    )
    return accounts.withColumnRenamed("account_name_source", "name_source")


@job(
    """account_id bigint, valid_from timestamp_ntz, valid_to timestamp_ntz, is_current boolean,
    account_name string, segment string, city string, credit_limit decimal(12,2)""",
    key="account_id, valid_from",
)
def historize_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Convert the account change log to validity intervals, ignoring no-op changes."""
    return account_history(Sources(spark, source_dir).read("account_log"))


@job(
    """as_of timestamp_ntz, account_id bigint, account_name string, segment string, city string,
    credit_limit decimal(12,2)""",
    key="as_of, account_id",
)
def accounts_as_of(
    spark: SparkSession,
    source_dir: str,
    instants: tuple[str, ...] = (
        "2022-01-01",
        "2023-01-01",
        "2024-01-01",
        "2025-01-01",
    ),
) -> DataFrame:
    """Return a point-in-time snapshot of accounts at each of ``instants``, including late-arriving changes."""
    return as_of(
        account_history(Sources(spark, source_dir).read("account_log")), *instants
    )


@job(
    """seq bigint, known_from timestamp_ntz, known_to timestamp_ntz, account_id bigint, valid_from timestamp_ntz,
    valid_to timestamp_ntz, segment string, credit_limit decimal(12,2)""",
    key="seq, known_from",
)
def bitemporal_account_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build account history with both valid time and system time, so past reports can be reproduced."""
    change_log = Sources(spark, source_dir).read("account_log")
    return bitemporal_history(
        change_log,
        "account_id",
        ["segment", "credit_limit"],
        ts="effective_at",
        seq="seq",
        known_at="logged_at",
    )
