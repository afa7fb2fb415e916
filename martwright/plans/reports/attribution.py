"""Revenue attribution by category, tag and customer segment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    count,
    expr,
    max_by,
    transform,
    year,
)

from martwright.functions.text import lower_ascii, strip_to_null
from martwright.operators.bridges import build_weighted_bridge
from martwright.operators.history import deduplicate_changes
from martwright.operators.intervals import as_of_join
from martwright.operators.model import Measure
from martwright.operators.olap import share_of_parent, star_query
from martwright.plans.job import job
from martwright.plans.order_star import compute_order_revenue, build_order_star
from martwright.sources.tables import Sources
from martwright.storage.warehouse import Warehouse


@job(
    """booked_year int, department_id bigint, category_id bigint, revenue decimal(38,2),
    share_of_department double, share_of_year double""",
    key="booked_year, department_id, category_id",
)
def category_share_of_department(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each category's share of annual revenue, within its department and overall."""
    star = build_order_star(
        Sources(spark, source_dir), ["product_id", "booked_at", "amount"], "product"
    )
    revenue = star_query(
        star,
        by=["booked_year", "department_id", "category_id"],
        measures={"revenue": Measure("sum", "amount")},
        where={"amount": col("amount").isNotNull()},
    )
    parent_keys = {
        "share_of_year": "booked_year",
        "share_of_department": ["booked_year", "department_id"],
    }
    return share_of_parent(revenue, parent_keys, "revenue")


@job(
    """order_year int, segment_then string, segment_now string, revenue decimal(38,2), order_count bigint,
    account_count bigint""",
    key="order_year, segment_then, segment_now",
)
def revenue_as_was_and_as_is(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate annual revenue by account segment at order time (as-was) and current segment (as-is)."""
    sources = Sources(spark, source_dir)
    changes = deduplicate_changes(
        sources.read("account_log"), "account_id", "segment", "effective_at", "seq"
    )
    segment_history = changes.selectExpr(
        "account_id", "effective_at", "IF(op = 'D', NULL, segment) AS segment"
    )
    headers = sources.distinct("order_headers", "account_id", "ordered_at")
    orders = compute_order_revenue(sources).join(headers, "order_id")
    account_totals = (
        as_of_join(
            orders, segment_history, "account_id", "ordered_at", "effective_at", "state"
        )
        .groupBy(
            "account_id",
            year("ordered_at").alias("order_year"),
            col("state.segment").alias("segment_then"),
        )
        .agg(F.sum("revenue").alias("revenue"), count("*").alias("orders"))
    )
    current_segments = segment_history.groupBy("account_id").agg(
        max_by("segment", "effective_at").alias("segment_now")
    )
    return (
        account_totals.join(current_segments, "account_id", "left")
        .groupBy("order_year", "segment_then", "segment_now")
        .agg(
            F.sum("revenue").alias("revenue"),
            F.sum("orders").alias("order_count"),
            count("account_id").alias("account_count"),
        )
    )


@job(
    "tag string, line_count bigint, impact_revenue decimal(38,2), weighted_revenue double",
    key="tag",
)
def revenue_by_tag(
    spark: SparkSession, source_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Write the ``product_tag_bridge`` table and use it to aggregate revenue by product tag.

    ``weighted_revenue`` allocates each line across its product's tags, so it sums to total revenue;
    ``impact_revenue`` credits each tag with the full amount. Untagged and unknown products get a null tag.
    """
    sources = Sources(spark, source_dir)
    tags = array_compact(transform("tags", lambda tag: lower_ascii(strip_to_null(tag))))
    product_tags = sources.read("product_catalog").select(
        "product_id", tags.alias("tag")
    )
    bridge = Warehouse(spark, warehouse).store(
        "product_tag_bridge", build_weighted_bridge(product_tags, "product_id", "tag")
    )
    product_totals = (
        sources.standing_lines("product_id", "amount")
        .dropna(subset="amount")
        .groupBy("product_id")
        .agg(count("*").alias("lines"), F.sum("amount").alias("revenue"))
    )
    # The weight is a double, so sum the exact decimal amounts per weight first to limit floating-point error.
    return (
        product_totals.join(bridge, "product_id", "left")
        .fillna(1.0, "weight")
        .groupBy("tag", "weight")
        .agg(F.sum("lines").alias("lines"), F.sum("revenue").alias("revenue"))
        .groupBy("tag")
        .agg(
            F.sum("lines").alias("line_count"),
            F.sum("revenue").alias("impact_revenue"),
            expr("sum(revenue * weight) AS weighted_revenue"),
        )
    )
