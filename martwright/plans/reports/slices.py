"""Slices, subtotals and pivots over the order star schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, try_divide

from martwright.functions.calendar import truncate_to_month
from martwright.operators.model import Dimension, Measure, Star
from martwright.operators.olap import (
    crosstab,
    drill_across,
    star_query,
    subtotals,
    subtotals_with_distinct,
    top_n,
)
from martwright.operators.skew import broadcast_if_fits, repartition_by_key
from martwright.operators.summaries import enumerate_grains
from martwright.plans.job import job
from martwright.plans.order_star import (
    branch_dimension,
    build_order_star,
    product_dimension,
)
from martwright.sources.tables import Sources

CHANNELS = ("web", "counter", "phone", "edi", "rep")


@job(
    """territory string, brand string, quarter_start date, revenue decimal(38,2), quantity bigint,
    order_count bigint, revenue_per_unit double""",
    key="territory, brand, quarter_start",
)
def star_slice(
    spark: SparkSession,
    source_dir: str,
    channels: tuple[str, ...] = ("web", "edi"),
    departments: tuple[str, ...] = ("Fixings", "Tools", "Electrical"),
    revenue_above: int = 100,
) -> DataFrame:
    """Aggregate sales for the given channels and departments by territory, brand and order quarter.

    Only groups whose revenue exceeds ``revenue_above`` are returned.
    """
    star = build_order_star(
        Sources(spark, source_dir),
        ["product_id", "quantity", "amount"],
        "order",
        "branch",
        "product",
    )
    report = star_query(
        star,
        by=["territory", "brand", "quarter_start"],
        measures={
            "revenue": Measure("sum", "amount"),
            "quantity": Measure("sum", "quantity"),
            "order_count": Measure("count_distinct", "order_id"),
        },
        where={"channel": channels, "department_name": departments},
        having=col("revenue") > revenue_above,
    )
    return report.withColumn(
        "revenue_per_unit", try_divide(col("revenue").cast("double"), "quantity")
    )


@job(
    """total_mask int, territory string, channel string, booked_year int, line_count bigint,
    revenue decimal(38,2), account_count bigint""",
    key="total_mask, territory, channel, booked_year",
)
def revenue_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build a cube of revenue and distinct account counts over territory, channel and year.

    ``total_mask`` is a bitmask of the rolled-up dimensions (4 for territory, 2 for channel, 1 for year),
    which distinguishes a subtotal from a null dimension value.
    """
    dims = ["territory", "channel", "booked_year"]
    star = build_order_star(
        Sources(spark, source_dir), ["booked_at", "amount"], "order", "branch"
    )
    # The cube expands its input eightfold, so pre-aggregate the lines to one row per account and cell.
    account_totals = star_query(
        star,
        [*dims, "account_id"],
        {"lines": Measure("count"), "sum": Measure("sum", "amount")},
    )
    measures = {
        "line_count": F.sum("lines"),
        "revenue": F.sum("sum"),
        "account_count": count_distinct("account_id"),
    }
    return subtotals(account_totals, [*enumerate_grains(dims), ()], measures)


@job(
    """level_name string, department_id bigint, category_id bigint, product_id bigint, brand string,
    line_count bigint, order_count bigint, revenue decimal(38,2)""",
    key="level_name, department_id, category_id, product_id, brand",
)
def product_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute line count, distinct order count and revenue at each product hierarchy level and by brand."""
    sources = Sources(spark, source_dir)
    raw_lines = sources.standing_copies("product_id", "amount")
    products = product_dimension(sources).rows.select(
        "product_id", "department_id", "category_id", "brand"
    )
    star = Star(
        raw_lines, {"product_id": Dimension(broadcast_if_fits(products), "product_id")}
    )
    # Joining a large catalog shuffles the lines by product, so repartition by order only after the join.
    (lines,) = repartition_by_key(
        "order_id", star.select(*raw_lines.columns, *products.columns), origin=raw_lines
    )
    return subtotals_with_distinct(
        lines.distinct().selectExpr("*", "1L AS line_count", "amount AS revenue"),
        levels={
            "product": ["department_id", "category_id", "product_id"],
            "category": ["department_id", "category_id"],
            "department": ["department_id"],
            "brand": ["brand"],
            "total": [],
        },
        sums=["line_count", "revenue"],
        distinct="order_id",
        count_name="order_count",
    )


@job(
    """branch_id bigint, booked_year int, web decimal(38,2), counter decimal(38,2), phone decimal(38,2),
    edi decimal(38,2), rep decimal(38,2), all_channels decimal(38,2)""",
    key="branch_id, booked_year",
)
def channel_crosstab(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pivot revenue per branch and year on the known channels, with a total that includes unknown channels."""
    star = build_order_star(
        Sources(spark, source_dir), ["booked_at", "amount"], "order"
    )
    lines = star.select("branch_id", "booked_year", "channel", "amount")
    return crosstab(
        lines,
        ["branch_id", "booked_year"],
        "channel",
        CHANNELS,
        "amount",
        total="all_channels",
    )


@job(
    """territory string, month_start date, order_count bigint, freight decimal(38,2), revenue decimal(38,2),
    stock_change bigint""",
    key="territory, month_start",
)
def drill_across_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Combine order, revenue and stock change measures by territory and month without double counting."""
    sources = Sources(spark, source_dir)
    dimensions = {"branch_id": branch_dimension(sources)}
    orders = sources.distinct("order_headers", "branch_id", "ordered_at", "freight")
    stock_moves = sources.read("stock_moves")
    facts = [
        (
            Star(
                orders.withColumn("month_start", truncate_to_month("ordered_at")),
                dimensions,
            ),
            {"order_count": Measure("count"), "freight": Measure("sum", "freight")},
        ),
        (
            build_order_star(sources, ["booked_at", "amount"], "order", "branch"),
            {"revenue": Measure("sum", "amount")},
        ),
        (
            Star(
                stock_moves.withColumn("month_start", truncate_to_month("moved_at")),
                dimensions,
            ),
            {"stock_change": Measure("sum", "quantity")},
        ),
    ]
    return drill_across(facts, ["territory", "month_start"])


@job(
    "territory string, booked_year int, account_id bigint, revenue decimal(38,2), revenue_rank int, place int",
    key="territory, booked_year, account_id",
)
def top_accounts_per_territory(
    spark: SparkSession, source_dir: str, how_many: int = 3
) -> DataFrame:
    """Return the top ``how_many`` accounts by revenue for each territory and year, including ties."""
    star = build_order_star(
        Sources(spark, source_dir), ["booked_at", "amount"], "order", "branch"
    )
    revenue = star_query(
        star,
        by=["territory", "booked_year", "account_id"],
        measures={"revenue": Measure("sum", "amount")},
        where={
            "account_id": col("account_id").isNotNull(),
            "amount": col("amount").isNotNull(),
        },
    )
    top_accounts = top_n(
        revenue,
        ["territory", "booked_year"],
        "revenue",
        how_many,
        "account_id",
        ties=True,
    )
    return top_accounts.withColumnRenamed("rank", "revenue_rank")
