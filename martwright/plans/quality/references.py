"""Foreign key discovery across the source tables."""

from pyspark.sql import DataFrame, SparkSession

from martwright.operators.profile import measure_column_overlaps
from martwright.plans.job import job
from martwright.sources.tables import Sources

ID_TABLES = (
    "account_log",
    "account_extracts",
    "account_owners",
    "product_catalog",
    "product_prices",
    "order_headers",
    "order_lines",
    "order_milestones",
    "stock_moves",
    "branches",
)


@job(
    """child_column string, parent_column string, child_values bigint, parent_values bigint, shared_values bigint,
    orphan_rows bigint, coverage double, parent_unique boolean, is_candidate boolean""",
    key="child_column, parent_column",
)
def discover_foreign_keys(
    spark: SparkSession,
    source_dir: str,
    tables: tuple[str, ...] = ID_TABLES,
    least_percent: int = 95,
) -> DataFrame:
    """Infer foreign keys between bigint columns from their value overlap, and count orphan rows.

    ``is_candidate`` is true if the parent is unique and covers at least ``least_percent`` of the child's values.
    """
    sources = Sources(spark, source_dir).sized_for(*tables)
    ids_by_table = {}
    for table in tables:
        columns = [
            name
            for name, data_type in sources.read(table).dtypes
            if data_type == "bigint"
        ]
        ids_by_table[table] = sources.distinct(table, *columns).select(*columns)
    is_candidate = (
        f"parent_unique AND 100 * shared_values >= {least_percent} * child_values"
    )
    coverage = "shared_values / child_values AS coverage"
    return measure_column_overlaps(ids_by_table).selectExpr(
        "*", coverage, f"{is_candidate} AS is_candidate"
    )
