"""Restate an aggregate table when products are recategorized."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from martwright.functions.calendar import truncate_to_day
from martwright.operators.skew import broadcast_if_fits
from martwright.operators.summaries import ROW_COUNT, build_aggregate
from martwright.plans.job import job
from martwright.plans.order_star import build_order_star
from martwright.sources.tables import Sources
from martwright.storage.scratch import scratch_scope
from martwright.storage.sizes import estimate_bucket_count
from martwright.storage.warehouse import Warehouse

_MEASURE_COLUMNS = ("branch_id", "category_id", "month_start")
_TOTALS = (ROW_COUNT, "quantity_count", "quantity_sum", "amount_count", "amount_sum")


class CategorySummary:
    """Maintains ``revenue_by_category`` from ``product_totals`` and the ``product_filing`` category mapping.

    Recategorization reuses the stored per-product totals, so order lines are never rescanned. The
    aggregate and the mapping each record the last applied extract date in their metadata.
    """

    def __init__(self, sources: Sources, store: Warehouse):
        self.sources = sources
        self.totals = store.keyed_table(
            "product_totals",
            "product_id",
            estimate_bucket_count(sources.read("order_lines")),
        )
        self.filing = store.table("product_filing")
        self.summary = store.table("revenue_by_category")

    @scratch_scope()
    def apply(self, extract_date: str) -> None:
        """Apply the catalog extract for ``extract_date``. No-op unless it is newer than the last one applied."""
        if self.filing.exists and self.filing.notes["extract_date"] >= extract_date:
            return
        extract = self.sources.read("catalog_extracts").where(
            col("extract_date") == truncate_to_day(lit(extract_date))
        )
        category_mapping = extract.select("product_id", "category_id").distinct()
        if self.filing.exists:
            previous_mapping = self.filing.read().withColumnRenamed(
                "category_id", "old_category_id"
            )
            joined = category_mapping.join(previous_mapping, "product_id", "left")
            changes = broadcast_if_fits(
                joined.where("NOT category_id <=> old_category_id")
            )
            if self.summary.notes["extract_date"] < extract_date:
                self.summary.write(
                    self._restated(changes, extract_date), extract_date=extract_date
                )
            category_mapping = (
                self.filing.read()
                .join(changes, "product_id", "left_anti")
                .unionByName(changes.drop("old_category_id"))
            )
        else:
            self.summary.write(
                self._first_summary(category_mapping), extract_date=extract_date
            )
        self.filing.write(category_mapping, extract_date=extract_date)

    def _first_summary(self, category_mapping: DataFrame) -> DataFrame:
        grain = ["product_id", "branch_id", "month_start"]
        measures = ["quantity", "amount"]
        if not self.totals.exists:
            lines = build_order_star(
                self.sources, ["product_id", "booked_at", *measures], "order"
            ).select(*grain, *measures)
            self.totals.append(
                build_aggregate(lines, grain, measures).select(*grain, *_TOTALS)
            )
        totals = self.totals.read().join(
            broadcast_if_fits(category_mapping), "product_id", "left"
        )
        return _aggregate_to_grain(
            totals.withColumn("restated_on", truncate_to_day(lit(None)))
        )

    def _restated(self, changes: DataFrame, extract_date: str) -> DataFrame:
        """Subtract each recategorized product's totals from its old category and add them to its new one."""
        affected_totals = self.totals.rows_of(self.totals.touched_by(changes)).join(
            changes, "product_id"
        )
        unpivot_expr = (
            "stack(2, old_category_id, -1, category_id, 1) AS (category_id, sign)"
        )
        deltas = affected_totals.selectExpr(
            "branch_id", "month_start", *_TOTALS, unpivot_expr
        ).withColumns(
            {
                "restated_on": truncate_to_day(lit(extract_date)),
                **{name: col(name) * col("sign") for name in _TOTALS},
            }
        )
        return _aggregate_to_grain(self.summary.read().unionByName(deltas.drop("sign")))


@job(
    """branch_id bigint, category_id bigint, month_start date, line_count bigint, quantity bigint,
    revenue decimal(38,2), restated_on date""",
    key="branch_id, category_id, month_start",
)
def restate_summary_after_refiling(
    spark: SparkSession, source_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Aggregate order lines by category, then restate the totals for products recategorized in later extracts.

    ``restated_on`` is the date of the last extract that moved a line into or out of a group.
    """
    sources = Sources(spark, source_dir).sized_for("order_lines", "order_headers")
    category_summary = CategorySummary(
        sources, Warehouse(sources.spark, warehouse).area("refiling")
    )
    extract_dates = (
        sources.read("catalog_extracts")
        .select(col("extract_date").cast("string"))
        .distinct()
        .collect()
    )
    for (extract_date,) in sorted(extract_dates) or [("0001-01-01",)]:
        category_summary.apply(extract_date)
    return category_summary.summary.read().selectExpr(
        *_MEASURE_COLUMNS,
        "row_count AS line_count",
        "IF(quantity_count > 0, quantity_sum, NULL) AS quantity",
        "IF(amount_count > 0, amount_sum, NULL) AS revenue",
        "restated_on",
    )


def _aggregate_to_grain(df: DataFrame) -> DataFrame:
    sum_exprs = [F.sum(name).alias(name) for name in _TOTALS]
    return (
        df.groupBy(*_MEASURE_COLUMNS)
        .agg(*sum_exprs, F.max("restated_on").alias("restated_on"))
        .where(col(ROW_COUNT) > 0)
    )
