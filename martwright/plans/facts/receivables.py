"""Consolidated receivables fact table combining billing and payments."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, date_diff, expr, lit

from martwright.functions.calendar import truncate_to_day
from martwright.functions.columns import union_all
from martwright.operators.skew import deduplicate_for_join
from martwright.plans.job import job
from martwright.plans.loading.payments import (
    parse_csv_payments,
    parse_json_payments,
    read_payment_lines,
)
from martwright.sources.tables import Sources


@job(
    """account_id bigint, open_orders bigint, not_due decimal(38,2), overdue_1_30 decimal(38,2),
    overdue_31_90 decimal(38,2), overdue_over_90 decimal(38,2)""",
    key="account_id",
)
def receivables_aging(
    spark: SparkSession, source_dir: str, on: str = "2024-12-31", terms_days: int = 30
) -> DataFrame:
    """Return each account's outstanding balance at the end of day ``on``, bucketed by days overdue.

    An order's billed amount is its freight plus the lines booked and not voided as of that date, so later
    events never change historical results. Payment is due ``terms_days`` after the order date; ``due_date``
    is the delivery deadline. An order is open while its billed amount exceeds its payments. Payments from
    resent files are deduplicated. Malformed payment records are excluded and their count is logged as a warning.
    """
    sources = Sources(spark, source_dir)
    as_of_date = truncate_to_day(lit(on))
    is_voided = coalesce(truncate_to_day("voided_at") <= as_of_date, lit(False))
    lines = sources.read("order_lines").where(
        (truncate_to_day("booked_at") <= as_of_date) & ~is_voided
    )
    payments = (
        _read_payments(sources)
        .where(truncate_to_day("paid_at") <= as_of_date)
        .withColumn("amount", -col("amount"))
    )
    entries = union_all([lines.select("order_id", "line_no", "amount"), payments])
    balances = (
        deduplicate_for_join(entries, "order_id")
        .groupBy("order_id")
        .agg(F.sum("amount").alias("balance"))
    )
    open_orders = (
        sources.distinct("order_headers", "account_id", "ordered_at", "freight")
        .where(truncate_to_day("ordered_at") <= as_of_date)
        .join(balances, "order_id", "left")
        .withColumn("owed", expr("coalesce(balance, 0) + coalesce(freight, 0)"))
        .withColumn(
            "days_overdue",
            date_diff(as_of_date, truncate_to_day("ordered_at")) - terms_days,
        )
        .where("owed > 0")
    )
    return open_orders.groupBy("account_id").agg(
        expr("count(*) AS open_orders"),
        expr("sum(IF(days_overdue <= 0, owed, 0)) AS not_due"),
        expr("sum(IF(days_overdue BETWEEN 1 AND 30, owed, 0)) AS overdue_1_30"),
        expr("sum(IF(days_overdue BETWEEN 31 AND 90, owed, 0)) AS overdue_31_90"),
        expr("sum(IF(days_overdue > 90, owed, 0)) AS overdue_over_90"),
    )


def _read_payments(sources: Sources) -> DataFrame:
    parsers = {".csv": parse_csv_payments, ".jsonl": parse_json_payments}
    parsed = [
        parse(read_payment_lines(sources, extension))
        for extension, parse in parsers.items()
    ]
    if malformed_count := union_all(result.rejects for result in parsed).count():
        logging.getLogger(__name__).warning(
            "%d malformed payment records are not credited to any order.",
            malformed_count,
        )
    return union_all(result.rows for result in parsed).select(
        "payment_id", "order_id", "paid_at", "amount"
    )
