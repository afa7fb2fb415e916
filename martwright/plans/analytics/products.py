"""Product analytics: ABC classification, market basket analysis and revenue forecasting."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.operators.baskets import pair_affinity
from martwright.operators.learning import seasonal_forecast
from martwright.operators.olap import pareto_classes
from martwright.plans.job import job
from martwright.sources.tables import Sources

ABC_THRESHOLDS = {"A": Decimal("0.80"), "B": Decimal("0.95"), "C": None}


@job(
    "product_id bigint, revenue decimal(38,2), place bigint, cumulative_share double, abc_class string",
    key="product_id",
)
def product_abc_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank products with positive revenue and classify by cumulative share: A up to 80%, B up to 95%, else C."""
    lines = (
        Sources(spark, source_dir)
        .standing_lines("product_id", "amount")
        .dropna(subset="product_id")
    )
    product_revenue = (
        lines.groupBy("product_id")
        .agg(F.sum("amount").alias("revenue"))
        .where("revenue > 0")
    )
    return pareto_classes(
        product_revenue, "revenue", "product_id", ABC_THRESHOLDS, "abc_class"
    )


@job(
    """product_id bigint, other_product_id bigint, pair_orders bigint, product_orders bigint,
    other_product_orders bigint, lift double""",
    key="product_id, other_product_id",
)
def product_pair_affinity(
    spark: SparkSession, source_dir: str, min_orders: int = 3
) -> DataFrame:
    """Return product pairs bought together in at least ``min_orders`` orders, with their lift."""
    purchases = (
        Sources(spark, source_dir)
        .read("order_lines")
        .where("voided_at IS NULL AND quantity > 0")
    )
    return pair_affinity(purchases, "order_id", "product_id", min_orders).selectExpr(
        "item AS product_id",
        "other_item AS other_product_id",
        "pair_baskets AS pair_orders",
        "item_baskets AS product_orders",
        "other_item_baskets AS other_product_orders",
        "lift",
    )


@job(
    "product_id bigint, month_start date, forecast double, fit_rmse double",
    key="product_id, month_start",
)
def forecast_product_revenue(
    spark: SparkSession,
    source_dir: str,
    start: str = "2022-01-01",
    months: int = 36,
    horizon: int = 6,
) -> DataFrame:
    """Fit trend and yearly seasonality to each product's monthly revenue, and forecast the next ``horizon`` months."""
    lines = (
        Sources(spark, source_dir)
        .standing_lines("product_id", "booked_at", "amount")
        .dropna(subset="product_id")
    )
    return seasonal_forecast(
        lines, "product_id", "booked_at", "amount", start, months, horizon
    )
