"""Column statistics and functional dependency profiling for the source tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from martwright.functions.columns import union_all
from martwright.operators.profile import measure_dependencies, profile_columns
from martwright.operators.validate import check_dependency
from martwright.plans.job import job
from martwright.sources.tables import Sources

CATALOG_COLUMNS = (
    "product_id",
    "product_name",
    "brand",
    "category_id",
    "category_name",
    "department_id",
    "department_name",
    "listed_on",
)
CATALOG_DEPENDENCIES = (
    ("category_id", "category_name"),
    ("category_id", "department_id"),
    ("department_id", "department_name"),
    ("category_name", "category_id"),
    ("brand", "department_id"),
)


@job(
    """column_name string, row_count bigint, null_count bigint, distinct_count bigint, min_value string,
    max_value string""",
    key="column_name",
)
def profile_order_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the null count, exact distinct count, minimum and maximum of each order header column."""
    return profile_columns(Sources(spark, source_dir).read("order_headers"))


@job(
    "column_name string, row_count bigint, null_count bigint, distinct_estimate bigint",
    key="column_name",
)
def approx_line_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute exact null counts and approximate distinct counts for the order line columns in a single scan."""
    profile = profile_columns(
        Sources(spark, source_dir).read("order_lines"), exact=False
    )
    return profile.withColumnRenamed("distinct_count", "distinct_estimate")


@job(
    """lhs_column string, rhs_column string, lhs_values bigint, violating_values bigint, rows_to_remove bigint,
    holds boolean""",
    key="lhs_column, rhs_column",
)
def discover_dependencies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find exact and approximate functional dependencies in the catalog to help identify its entities."""
    return measure_dependencies(
        Sources(spark, source_dir).read("product_catalog"), CATALOG_COLUMNS
    )


@job(
    "lhs_column string, rhs_column string, lhs_value string, rhs_count bigint, row_count bigint",
    key="lhs_column, rhs_column, lhs_value",
)
def check_catalog_dependencies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find values that violate the functional dependencies the product hierarchy relies on."""
    catalog = Sources(spark, source_dir).read("product_catalog")
    return union_all(
        check_dependency(catalog, lhs, rhs).select(
            lit(lhs).alias("lhs_column"),
            lit(rhs).alias("rhs_column"),
            col(lhs).cast("string").alias("lhs_value"),
            "rhs_count",
            "row_count",
        )
        for lhs, rhs in CATALOG_DEPENDENCIES
    )
