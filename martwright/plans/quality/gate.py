"""Write-audit-publish: a load becomes visible to readers only after it passes the quality checks."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, size

from martwright.functions.calendar import truncate_to_month
from martwright.operators.load import FAILED_RULES
from martwright.operators.validate import ForeignKey, NotNull, flag_violations
from martwright.plans.job import job
from martwright.sources.tables import Sources
from martwright.storage.scratch import scratch_scope
from martwright.storage.warehouse import Warehouse


@job(
    """month_start date, line_count bigint, bad_count bigint, passed boolean, published_count bigint,
    published_amount decimal(38,2)""",
    key="month_start",
)
def publish_with_quality_gate(
    spark: SparkSession,
    source_dir: str,
    warehouse: str | None = None,
    tolerated_share: str = "0.05",
) -> DataFrame:
    """Audit order lines by month and publish the valid lines from the months that pass.

    A month passes if its fraction of invalid lines is at most ``tolerated_share``. The staged load,
    quarantined lines and audit results are stored under ``gate``; ``published_order_lines`` is replaced
    atomically as the final step. Returns the audit results with the published totals.
    """
    sources = Sources(spark, source_dir)
    store = Warehouse(spark, warehouse)
    gate_area = store.area("gate")
    rules = {
        "quantity_present": NotNull("quantity"),
        "amount_present": NotNull("amount"),
        "order_known": ForeignKey("order_id", sources.read("order_headers")),
        "product_known": ForeignKey("product_id", sources.read("product_catalog")),
    }
    with scratch_scope():
        flagged = flag_violations(sources.read("order_lines"), rules).distinct()
        staged = gate_area.store(
            "staged", flagged.withColumn("month_start", truncate_to_month("booked_at"))
        )

    is_invalid = size(FAILED_RULES) > 0
    monthly_results = (
        staged.groupBy("month_start")
        .agg(count("*").alias("line_count"), count_if(is_invalid).alias("bad_count"))
        .withColumn(
            "passed",
            col("bad_count") <= col("line_count") * Decimal(str(tolerated_share)),
        )
    )
    audit = gate_area.store_all(
        {"quarantine": staged.where(is_invalid), "audit": monthly_results}
    )["audit"]

    passing_months = [row.month_start for row in audit.where("passed").collect()]
    valid_lines = staged.where(
        ~is_invalid & col("month_start").isin(passing_months)
    ).drop(FAILED_RULES)
    published_totals = (
        store.store("published_order_lines", valid_lines, partition_by="month_start")
        .groupBy("month_start")
        .agg(
            count("*").alias("published_count"),
            F.sum("amount").alias("published_amount"),
        )
    )
    return audit.join(published_totals, "month_start", "left").fillna(
        0, ["published_count", "published_amount"]
    )
