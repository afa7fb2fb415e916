"""Role-playing dimension lookups for bill-to and ship-to accounts."""

from pyspark.sql import DataFrame, SparkSession

from martwright.operators.dimensions import assign_surrogate_keys
from martwright.operators.facts import lookup_role_playing_keys
from martwright.operators.model import Dimension
from martwright.plans.core.accounts import account_history
from martwright.plans.job import job
from martwright.sources.tables import Sources

_TRACKED_ATTRIBUTES = ("segment", "city", "credit_limit")


@job(
    """order_id bigint, bill_account_key bigint, bill_valid_from timestamp_ntz, ship_account_key bigint,
    ship_valid_from timestamp_ntz""",
    key="order_id",
)
def lookup_account_roles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Look up the surrogate keys of the bill-to and ship-to account versions valid when each order was placed.

    An account that is null, unknown or not valid at that time gets the key -1.
    """
    sources = Sources(spark, source_dir)
    versions = account_history(sources.read("account_log"), _TRACKED_ATTRIBUTES).select(
        "account_id", "valid_from", "valid_to"
    )
    keyed_versions = assign_surrogate_keys(
        versions, ["account_id", "valid_from"], "account_key"
    )
    account_dim = Dimension(keyed_versions, "account_key", natural_key="account_id")
    roles = {"bill": "account_id", "ship": "ship_account_id"}
    return lookup_role_playing_keys(
        sources.read("order_headers"),
        account_dim,
        "order_id",
        roles,
        ts="ordered_at",
        carry="valid_from",
    )
