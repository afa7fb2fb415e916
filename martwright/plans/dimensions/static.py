"""Dimension and bridge tables without history tracking."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from martwright.operators.bridges import build_weighted_bridge
from martwright.operators.dimensions import (
    assign_surrogate_keys,
    derive_date_dimension,
    flatten_dimension,
    build_junk_dimension,
)
from martwright.operators.load import extract_window
from martwright.operators.model import Dimension
from martwright.plans.job import job
from martwright.sources.tables import Sources
from martwright.storage.scratch import scratch_scope
from martwright.storage.warehouse import Warehouse

FISCAL_START_MONTH = 4


def denormalize_customers(sources: Sources) -> DataFrame:
    """Join each customer to its nation and region."""
    parents = {
        "c_nationkey": Dimension(sources.read("nation"), "n_nationkey"),
        "n_regionkey": Dimension(sources.read("region"), "r_regionkey"),
    }
    return flatten_dimension(sources.read("customer"), parents).selectExpr(
        "c_custkey AS customer_id",
        "c_name AS customer_name",
        "c_mktsegment AS segment",
        "c_nationkey AS nation_id",
        "n_name AS nation_name",
        "n_regionkey AS region_id",
        "r_name AS region_name",
    )


@job("product_id bigint, product_key bigint, load_id int", key="product_id")
def assign_product_keys(
    spark: SparkSession,
    source_dir: str,
    warehouse: str | None = None,
    first_load_before: str = "2023-01-01",
) -> DataFrame:
    """Assign dense surrogate keys to products in the append-only key map ``product_keys``.

    Load 1 processes the products listed before ``first_load_before``, and load 2 the full catalog.
    """
    catalog = Sources(spark, source_dir).read("product_catalog")
    key_map = Warehouse(spark, warehouse).table("product_keys")
    for load_id, batch in enumerate(
        [extract_window(catalog, "listed_on", before=first_load_before), catalog], 1
    ):
        existing_keys = key_map.read() if key_map.exists else None
        with scratch_scope():
            new_keys = assign_surrogate_keys(
                batch.select("product_id"), "product_id", "product_key", existing_keys
            )
            key_map.append(new_keys.withColumn("load_id", lit(load_id)))
    return key_map.read()


@job(
    """date_key int, calendar_date date, calendar_year int, calendar_quarter int, calendar_month int,
    day_of_month int, iso_year int, iso_week int, iso_weekday int, fiscal_year int, fiscal_quarter int""",
    key="date_key",
)
def date_dimension(
    spark: SparkSession, source_dir: str, fiscal_start: int = FISCAL_START_MONTH
) -> DataFrame:
    """Build a date dimension with ISO weeks and fiscal years, from the first order year through the last."""
    return derive_date_dimension(
        Sources(spark, source_dir).read("order_headers"), "ordered_at", fiscal_start
    )


@job(
    """customer_id bigint, customer_name string, segment string, nation_id int, nation_name string,
    region_id int, region_name string""",
    key="customer_id",
)
def flatten_customer_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Denormalize customer, nation and region into one dimension, keeping customers with no matching nation."""
    return denormalize_customers(Sources(spark, source_dir))


@job(
    "order_id bigint, junk_key bigint, channel string, pay_method string, is_rush boolean, freight_band string",
    key="order_id",
)
def order_junk_dimension(
    spark: SparkSession, source_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Replace each order's flags and freight band with a junk dimension key, one per observed combination.

    Writes ``dim_order_flags`` and ``keyed_orders``, and returns the two tables joined.
    """
    flag_cols = ["channel", "pay_method", "is_rush"]
    orders = (
        Sources(spark, source_dir)
        .distinct("order_headers", *flag_cols, "freight")
        .selectExpr(
            "order_id",
            *flag_cols,
            """CASE WHEN freight < 0 THEN 'credit' WHEN freight = 0 THEN 'free'
                WHEN freight < 20 THEN 'low' WHEN freight >= 20 THEN 'high' END AS freight_band""",
        )
    )
    dimension, keyed_orders = build_junk_dimension(
        orders, [*flag_cols, "freight_band"], "junk_key"
    )
    stored = Warehouse(spark, warehouse).store_all(
        {"dim_order_flags": dimension, "keyed_orders": keyed_orders}
    )
    return stored["keyed_orders"].join(stored["dim_order_flags"], "junk_key", "left")


@job("order_id bigint, supplier_id bigint, weight double", key="order_id, supplier_id")
def order_supplier_bridge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build an order-to-supplier bridge table with quantity-based weights that sum to one per order."""
    lines = Sources(spark, source_dir).read("lineitem")
    lines = lines.withColumnsRenamed(
        {"l_orderkey": "order_id", "l_suppkey": "supplier_id"}
    )
    return build_weighted_bridge(lines, "order_id", "supplier_id", weight="l_quantity")
