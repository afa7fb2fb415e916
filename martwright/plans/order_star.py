"""Order line star schema built from the source tables and shared by the reports."""

from dataclasses import replace
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, year

from martwright.functions.calendar import (
    truncate_to_day,
    truncate_to_month,
    truncate_to_period,
)
from martwright.operators.model import Dimension, Star
from martwright.operators.skew import repartition_by_key
from martwright.sources.tables import Sources

DimensionName = Literal["order", "branch", "product"]


def build_order_star(
    sources: Sources, line_columns: list[str], *dimension_names: DimensionName
) -> Star:
    """Build a star schema of non-voided order lines and the named dimensions; ``branch`` joins through ``order``.

    If ``line_columns`` includes ``booked_at``, the fact also has ``booked_date``, ``month_start`` and
    ``booked_year``. The order dimension has ``order_year`` and ``quarter_start``.
    """
    lines = sources.standing_copies(*line_columns)
    dimensions = {}
    if "order" in dimension_names:
        order_dim = order_dimension(sources)
        lines, headers = repartition_by_key("order_id", lines, order_dim.rows)
        dimensions["order_id"] = replace(order_dim, rows=headers)
    if "branch" in dimension_names:
        dimensions["branch_id"] = branch_dimension(sources)
    if "product" in dimension_names:
        dimensions["product_id"] = product_dimension(sources)
    lines = lines.distinct()
    return Star(
        with_booking_periods(lines) if "booked_at" in line_columns else lines,
        dimensions,
    )


def with_booking_periods(lines: DataFrame) -> DataFrame:
    return lines.withColumns(
        {
            "booked_date": truncate_to_day("booked_at"),
            "month_start": truncate_to_month("booked_at"),
            "booked_year": year("booked_at"),
        }
    )


def order_dimension(sources: Sources) -> Dimension:
    periods = {
        "order_year": year("ordered_at"),
        "quarter_start": truncate_to_period("ordered_at", "quarter"),
    }
    return Dimension(
        sources.read("order_headers").withColumns(periods), "order_id", has_copies=True
    )


def branch_dimension(sources: Sources) -> Dimension:
    return Dimension(sources.read("branches"), "branch_id")


def product_dimension(sources: Sources) -> Dimension:
    return Dimension(sources.read("product_catalog"), "product_id")


def compute_order_revenue(sources: Sources) -> DataFrame:
    """Sum non-voided line amounts per ``order_id`` as ``revenue``, which is null if all the amounts are null."""
    return (
        sources.standing_lines("amount", by_order=True)
        .groupBy("order_id")
        .agg(F.sum("amount").alias("revenue"))
    )


def get_first_milestone(
    sources: Sources, output_col: str, *milestones: str
) -> DataFrame:
    """Return the earliest timestamp of any of the given milestones per ``order_id``, as ``output_col``."""
    events = sources.read("order_milestones").where(col("milestone").isin(*milestones))
    return (
        events.dropna(subset="occurred_at")
        .groupBy("order_id")
        .agg(F.min("occurred_at").alias(output_col))
    )
