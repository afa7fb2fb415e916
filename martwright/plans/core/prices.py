"""Price histories built from manually maintained validity periods."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from martwright.operators.intervals import resolve_overlaps, temporal_join
from martwright.plans.job import job
from martwright.sources.tables import Sources


def build_price_history(prices: DataFrame) -> DataFrame:
    """Keep at most one price per product, kind and day, preferring the latest start, then the latest entry."""
    return resolve_overlaps(
        prices,
        ["product_id", "price_kind"],
        "price",
        precedence=["valid_from", "price_id"],
    )


@job(
    "product_id bigint, price_kind string, valid_from date, valid_to date, price decimal(12,2)",
    key="product_id, price_kind, valid_from",
)
def repair_price_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Resolve overlapping price periods; an older price that is still valid resumes when a newer one ends."""
    return build_price_history(Sources(spark, source_dir).read("product_prices"))


@job(
    """list_price_id bigint, cost_price_id bigint, product_id bigint, valid_from date, valid_to date,
    list_price decimal(12,2), unit_cost decimal(12,2), unit_margin decimal(13,2)""",
    key="list_price_id, cost_price_id",
)
def join_price_and_cost_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join each product's list prices and unit costs on overlapping validity periods, and compute the margin."""
    prices = Sources(spark, source_dir).read("product_prices")

    def select_prices(kind: str, price_col: str) -> DataFrame:
        periods = prices.where(col("price_kind") == kind).drop("price_kind")
        return periods.withColumnsRenamed(
            {"price_id": f"{kind}_price_id", "price": price_col}
        )

    joined = temporal_join(
        select_prices("list", "list_price"),
        select_prices("cost", "unit_cost"),
        "product_id",
    )
    return joined.withColumn("unit_margin", col("list_price") - col("unit_cost"))
