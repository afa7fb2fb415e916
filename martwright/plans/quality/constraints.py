"""Constraint checks for orders and prices, and reconciliation of account extracts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from martwright.functions.columns import union_all
from martwright.functions.text import parse_as
from martwright.operators.validate import (
    ForeignKey,
    Check,
    NotNull,
    Unique,
    check_constraints,
    check_history,
    reconcile,
    summarize_violations,
)
from martwright.plans.job import job
from martwright.sources.tables import Sources
from martwright.storage.warehouse import Warehouse


@job(
    "rule_name string, checked_rows bigint, violating_rows bigint, passed boolean",
    key="rule_name",
)
def check_order_constraints(
    spark: SparkSession, source_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Validate the raw order tables against unique, not-null, foreign key and check constraints.

    Violating rows are written under ``violations`` with the rules they failed. Returns row counts
    per rule.
    """
    sources = Sources(spark, source_dir)
    tables = {name: sources.read(name) for name in ("order_headers", "order_lines")}
    rules = {
        "order_headers": {
            "header_unique": Unique("order_id"),
            "header_account": ForeignKey("account_id", sources.read("account_log")),
            "header_due": Check("due_date >= CAST(ordered_at AS DATE)"),
        },
        "order_lines": {
            "line_unique": Unique(["order_id", "line_no"]),
            "line_amount": NotNull("amount"),
            "line_header": ForeignKey("order_id", tables["order_headers"]),
            "line_product": ForeignKey("product_id", sources.read("product_catalog")),
            "line_discount": Check("discount BETWEEN 0 AND 1"),
            "line_void": Check("voided_at >= booked_at"),
        },
    }
    violations = {
        name: check_constraints(df, rules[name]).violations
        for name, df in tables.items()
    }
    stored_violations = (
        Warehouse(spark, warehouse).area("violations").store_all(violations)
    )
    return union_all(
        summarize_violations(df, stored_violations[name], list(rules[name]))
        for name, df in tables.items()
    )


@job(
    "price_id bigint, finding string, product_id bigint, price_kind string, severity string",
    key="price_id, finding",
)
def check_price_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find overlaps, gaps, empty periods and multiple open periods per product and price kind."""
    prices = Sources(spark, source_dir).read("product_prices").drop("price")
    return check_history(prices, ["product_id", "price_kind"], tie_break="price_id")


@job("side string, row_count bigint, credit_total decimal(38,2)", key="side")
def reconcile_extracts(
    spark: SparkSession, source_dir: str, system: str = "crm"
) -> DataFrame:
    """Reconcile rows and credit limit totals between a system's earliest (left) and latest (right) extracts."""
    extracts = (
        Sources(spark, source_dir)
        .read("account_extracts")
        .where(col("source_system") == system)
    )
    earliest, latest = (
        extracts.where(col("extract_date") == lit(extract_date)).drop(
            "source_system", "extract_date"
        )
        for extract_date in extracts.agg(
            F.min("extract_date"), F.max("extract_date")
        ).first()
    )
    credit_limit = parse_as(
        "credit_limit", r"[0-9]{1,10}(\.[0-9]{1,2})?", "decimal(12,2)"
    )
    return reconcile(earliest, latest, {"credit_total": credit_limit})
