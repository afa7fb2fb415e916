"""Sales, cost and margin fact tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit

from martwright.functions.calendar import truncate_to_day, truncate_to_month
from martwright.operators.dimensions import keyed_dimension
from martwright.operators.facts import (
    PERIOD_START,
    allocate,
    build_coverage_fact,
    explode_covered_periods,
    build_transaction_fact,
)
from martwright.operators.intervals import as_of_join, lookup_version_as_of
from martwright.operators.skew import broadcast_if_fits, join_lookup
from martwright.operators.validate import require_unique
from martwright.plans.core.prices import build_price_history
from martwright.plans.job import job
from martwright.plans.order_star import compute_order_revenue, build_order_star
from martwright.sources.tables import Sources
from martwright.storage.warehouse import Warehouse, run_concurrently

LINE_GRAIN = ["order_id", "line_no"]


@job(
    """order_id bigint, line_no int, product_key bigint, branch_key bigint, booked_date_key int,
    order_date_key int, due_date_key int, quantity int, net_amount decimal(14,2), gross_amount decimal(38,2),
    discount_amount decimal(38,2)""",
    key="order_id, line_no",
)
def order_line_fact(
    spark: SparkSession, source_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Write the transaction fact ``fact_order_line``, with dimension keys and additive measures per non-voided line.

    Unresolved keys are set to -1. The table is published only if its grain is unique.
    """
    sources = Sources(spark, source_dir)
    line_columns = ["product_id", "booked_at", "quantity", "unit_price", "amount"]
    star = build_order_star(sources, line_columns, "order")
    gross_amount = col("quantity") * col("unit_price")
    fact = build_transaction_fact(
        star.select(*LINE_GRAIN, *line_columns, "branch_id", "ordered_at", "due_date"),
        grain=LINE_GRAIN,
        dimensions=run_concurrently(
            partial(
                keyed_dimension,
                sources.read("product_catalog").select("product_id"),
                "product_id",
                "product_key",
            ),
            partial(
                keyed_dimension,
                sources.read("branches").select("branch_id"),
                "branch_id",
                "branch_key",
            ),
        ),
        dates={
            "booked_date_key": "booked_at",
            "order_date_key": "ordered_at",
            "due_date_key": "due_date",
        },
        measures={
            "quantity": "quantity",
            "net_amount": "amount",
            "gross_amount": gross_amount,
            "discount_amount": gross_amount - col("amount"),
        },
    )
    table = Warehouse(spark, warehouse).table("fact_order_line")
    table.write(fact, audit=partial(require_unique, grain=LINE_GRAIN))
    return table.read()


@job(
    "product_id bigint, month_start date, was_sold boolean",
    key="product_id, month_start",
)
def product_coverage_fact(
    spark: SparkSession,
    source_dir: str,
    start: str = "2022-01-01",
    end: str = "2024-12-31",
) -> DataFrame:
    """Return one row per product and month with a list price, flagging whether the product sold that month."""
    sources = Sources(spark, source_dir)
    list_prices = sources.read("product_prices").where("price_kind = 'list'")
    product_months = explode_covered_periods(
        list_prices, "product_id", "month", start, end
    )
    sales = sources.read("order_lines").where("voided_at IS NULL AND quantity > 0")
    return build_coverage_fact(
        product_months.withColumnRenamed(PERIOD_START, "month_start"),
        sales.withColumn("month_start", truncate_to_month("booked_at")),
        keys=["product_id", "month_start"],
        flag="was_sold",
    )


@job(
    "order_id bigint, line_no int, allocated_freight decimal(12,2)",
    key="order_id, line_no",
)
def allocate_freight(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allocate each order's freight to its non-voided lines in proportion to quantity, exact to the cent."""
    sources = Sources(spark, source_dir)
    headers = sources.distinct("order_headers", "freight")
    lines = (
        sources.read("order_lines")
        .where("voided_at IS NULL")
        .select(*LINE_GRAIN, "quantity")
    )
    return allocate(
        headers, lines, "order_id", amount="freight", weight="quantity", order="line_no"
    )


@job(
    """order_id bigint, currency string, home_amount decimal(38,2), rate decimal(12,6), rate_date date,
    billed_amount decimal(38,2)""",
    key="order_id",
)
def billing_currency_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each order's amount in the home and billing currencies, using the exchange rate as of the order date.

    Rates are looked up once per currency and date rather than per order, which avoids sorting
    the orders by the low-cardinality currency key.
    """
    sources = Sources(spark, source_dir)
    headers = sources.read("order_headers").select(
        "order_id", "currency", truncate_to_day("ordered_at").alias("ordered_on")
    )
    quotes = sources.read("fx_rates").dropna(subset="rate")
    currency_dates = headers.select("currency", "ordered_on").distinct()
    rates = as_of_join(
        currency_dates, quotes, "currency", "ordered_on", "rate_date", "quote"
    )
    rates = broadcast_if_fits(rates.select("currency", "ordered_on", "quote.*"))
    orders = headers.distinct().join(compute_order_revenue(sources), "order_id", "left")
    return (
        join_lookup(orders, rates, ["currency", "ordered_on"])
        .withColumn("home_amount", coalesce("revenue", lit(0)))
        .withColumn("billed_amount", F.round(col("home_amount") * col("rate"), 2))
    )


@job(
    """category_id bigint, month_start date, line_count bigint, revenue decimal(38,2), uncosted_count bigint,
    total_cost decimal(38,2), margin decimal(38,2)""",
    key="category_id, month_start",
)
def margin_at_historic_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute margin by category and month, using the unit cost in effect on each line's booking date.

    Lines without a cost count towards revenue but not towards cost or margin.
    """
    sources = Sources(spark, source_dir)
    cost_history = build_price_history(
        sources.read("product_prices").where("price_kind = 'cost'")
    ).drop("price_kind")
    daily_sales = (
        sources.standing_lines("product_id", "booked_at", "quantity", "amount")
        .dropna(subset=["quantity", "amount"])
        .groupBy("product_id", truncate_to_day("booked_at").alias("booked_on"))
        .agg(
            count("*").alias("lines"),
            F.sum("quantity").alias("units"),
            F.sum("amount").alias("amount"),
        )
    )
    return (
        lookup_version_as_of(
            daily_sales, cost_history, "product_id", "booked_on", "cost"
        )
        .join(
            sources.read("product_catalog").select("product_id", "category_id"),
            "product_id",
            "left",
        )
        .groupBy("category_id", truncate_to_month("booked_on").alias("month_start"))
        .agg(
            expr("sum(lines) AS line_count"),
            expr("sum(amount) AS revenue"),
            expr("sum(IF(cost.price IS NULL, lines, 0)) AS uncosted_count"),
            expr("sum(units * cost.price) AS total_cost"),
            expr("sum(amount - units * cost.price) AS margin"),
        )
    )
