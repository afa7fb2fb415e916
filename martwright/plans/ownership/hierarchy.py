"""Jobs over the ragged account ownership hierarchy."""

from pyspark.sql import DataFrame, SparkSession

from martwright.operators.hierarchy import (
    build_hierarchy_bridge,
    compute_subtree_totals,
    trace_roots,
)
from martwright.operators.model import Measure
from martwright.operators.olap import star_query
from martwright.plans.job import job
from martwright.plans.order_star import build_order_star
from martwright.sources.tables import Sources
from martwright.storage.warehouse import Warehouse


@job("account_id bigint, status string, root_id bigint, depth int", key="account_id")
def ownership_roots_and_cycles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the root owner of each account, flagging broken parent chains and cycles in ``status``."""
    return trace_roots(
        Sources(spark, source_dir).read("account_owners"), "account_id", "parent_id"
    )


@job(
    "ancestor_id bigint, descendant_id bigint, depth int, effective_stake double",
    key="ancestor_id, descendant_id",
)
def ownership_bridge(
    spark: SparkSession, source_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Build a bridge table of all ancestor-descendant pairs with their effective ownership stake.

    Accounts in or below a cycle are excluded from the bridge and written to ``cyclic_ownership``.
    """
    owners = Sources(spark, source_dir).read("account_owners")
    bridge, cyclic = build_hierarchy_bridge(
        owners, "account_id", "parent_id", weight="stake"
    )
    Warehouse(spark, warehouse).table("cyclic_ownership").write(cyclic)
    return bridge.withColumnRenamed("weight", "effective_stake")


@job(
    "account_id bigint, own_revenue decimal(38,2), group_size bigint, group_revenue decimal(38,2)",
    key="account_id",
)
def ownership_revenue_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each account's own revenue, plus the account count and total revenue of its subtree."""
    sources = Sources(spark, source_dir)
    revenue = star_query(
        build_order_star(sources, ["amount"], "order"),
        "account_id",
        {"revenue": Measure("sum", "amount")},
    )
    accounts = (
        sources.read("account_owners")
        .join(revenue, "account_id", "left")
        .selectExpr(
            "account_id",
            "parent_id",
            "coalesce(revenue, 0) AS revenue",
            "1L AS accounts",
        )
    )
    totals = compute_subtree_totals(
        accounts, "account_id", "parent_id", ["revenue", "accounts"]
    )
    return totals.selectExpr(
        "account_id",
        "revenue AS own_revenue",
        "total_accounts AS group_size",
        "total_revenue AS group_revenue",
    )
