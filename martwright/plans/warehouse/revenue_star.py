"""Sales star schema built from normalized tables, and the main revenue report that queries it."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from martwright.errors import DataQualityError
from martwright.functions.money import to_hundredths
from martwright.operators.dimensions import assign_surrogate_keys, derive_date_dimension
from martwright.operators.facts import build_transaction_fact
from martwright.operators.model import Dimension, Measure, Star
from martwright.operators.olap import star_query
from martwright.plans.dimensions.static import denormalize_customers
from martwright.plans.job import job
from martwright.sources.tables import Sources
from martwright.storage.warehouse import Warehouse, run_concurrently


def build_sales_star(sources: Sources, warehouse: Warehouse) -> Star:
    """Build and write ``dim_date``, ``dim_customer`` and ``fact_sales``, which has one row per source line."""
    lines = sources.read("lineitem")
    orders = sources.read("orders")
    dates, customers, line_count = run_concurrently(
        lambda: warehouse.store(
            "dim_date", derive_date_dimension(orders, "o_orderdate")
        ),
        lambda: warehouse.store(
            "dim_customer",
            assign_surrogate_keys(
                denormalize_customers(sources), "customer_id", "customer_key"
            ),
        ),
        lines.count,
    )
    dim_customer = Dimension(customers, "customer_key", natural_key="customer_id")
    net_revenue = (
        to_hundredths("l_extendedprice", 12)
        * (100 - to_hundredths("l_discount", 4))
        * Decimal("0.0001")
    )
    sales = lines.join(orders, col("l_orderkey") == col("o_orderkey"), "left")
    fact = build_transaction_fact(
        sales.withColumnsRenamed(
            {
                "l_orderkey": "order_id",
                "l_linenumber": "line_no",
                "o_custkey": "customer_id",
            }
        ),
        grain=["order_id", "line_no"],
        dimensions=[dim_customer],
        dates={"order_date_key": "o_orderdate"},
        measures={"net_revenue": net_revenue},
    )

    def validate_row_count(df: DataFrame) -> None:
        if (fact_count := df.count()) != line_count:
            raise DataQualityError(
                f"The sales fact has {fact_count} rows for {line_count} source lines."
            )

    table = warehouse.table("fact_sales")
    table.write(fact, audit=validate_row_count)
    dim_order_date = Dimension(dates, "date_key").playing("order")
    return Star(
        table.read(), {"order_date_key": dim_order_date, "customer_key": dim_customer}
    )


@job(
    "region string, order_year int, line_count bigint, net_revenue decimal(38,4)",
    key="region, order_year",
)
def net_revenue_by_region_year(
    spark: SparkSession, source_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Build the sales star schema and return net revenue by customer region and order year."""
    star = build_sales_star(
        Sources(spark, source_dir), Warehouse(spark, warehouse).area("sales_star")
    )
    measures = {
        "line_count": Measure("count"),
        "net_revenue": Measure("sum", "net_revenue"),
    }
    report = star_query(star, ["region_name", "order_calendar_year"], measures)
    return report.withColumnsRenamed(
        {"region_name": "region", "order_calendar_year": "order_year"}
    )
