"""Hybrid account dimensions: SCD Type 6 and the Type 4 mini-dimension."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from martwright.operators.dimensions import build_junk_dimension, scd6
from martwright.plans.core.accounts import account_history
from martwright.plans.job import job
from martwright.sources.tables import Sources
from martwright.storage.scratch import materialize
from martwright.storage.warehouse import Warehouse


@job(
    """account_id bigint, valid_from timestamp_ntz, valid_to timestamp_ntz, segment string,
    previous_segment string, current_segment string""",
    key="account_id, valid_from",
)
def scd6_account_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build an SCD Type 6 dimension with each version of an account's segment, plus its previous and current values."""
    history = account_history(
        Sources(spark, source_dir).read("account_log"), ("segment",)
    )
    return scd6(history, "account_id", "segment")


@job(
    """account_id bigint, valid_from timestamp_ntz, valid_to timestamp_ntz, profile_key bigint, segment string,
    credit_band string""",
    key="account_id, valid_from",
)
def account_mini_dimension(
    spark: SparkSession, source_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Move the rapidly changing segment and credit limit into a mini-dimension (SCD Type 4).

    Banding the limit keeps ``dim_account_profile``, which has one row per combination, small. It also means
    most limit changes create no new version in ``account_profile_history``. Returns the two tables joined.
    """
    credit_band = expr(
        """CASE WHEN credit_limit < 2500 THEN 'small' WHEN credit_limit < 10000 THEN 'medium'
                WHEN credit_limit >= 10000 THEN 'large' END"""
    )
    profile_cols = ("segment", "credit_band")
    change_log = (
        Sources(spark, source_dir)
        .read("account_log")
        .withColumn("credit_band", credit_band)
    )
    profiles, history = build_junk_dimension(
        materialize(account_history(change_log, profile_cols)),
        profile_cols,
        "profile_key",
    )
    tables = {"dim_account_profile": profiles, "account_profile_history": history}
    profiles, history = Warehouse(spark, warehouse).store_all(tables).values()
    return history.join(profiles, "profile_key", "left")
