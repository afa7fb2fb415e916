"""Control total checks and duplicate detection for incoming files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count_if,
    expr,
    lit,
    max_by,
    regexp_extract,
    when,
)

from martwright.functions.text import parse_as
from martwright.operators.ordered import order_within_key, running_count
from martwright.operators.skew import with_group_totals
from martwright.plans.job import job
from martwright.plans.loading.payments import read_payment_lines
from martwright.sources.tables import Sources

_NUMBER_PATTERN = r"-?[0-9]{1,14}\.[0-9]{2}"
_TRAILER_PATTERN = rf"\A#END,([0-9]{{1,18}}),({_NUMBER_PATTERN})\z"


@job(
    """file_name string, record_count bigint, amount_total decimal(38,2), declared_count bigint,
    declared_total decimal(38,2), verdict string, copy_of string""",
    key="file_name",
)
def audit_file_control_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate each CSV payment file against its trailer's record count and total, and detect duplicate files.

    For a duplicate, ``copy_of`` is the first file by name with the same lines in the same order.
    """
    lines = read_payment_lines(Sources(spark, source_dir), ".csv")
    is_record = expr("line_no != 1 AND body != '' AND NOT startswith(body, '#')")
    amount = parse_as(
        expr("split_part(body, ',', 4)"), _NUMBER_PATTERN, "decimal(16,2)"
    )
    file_stats = (
        order_within_key(lines, "file_name", "line_no")
        .scan(position=running_count())
        .rows()
        .withColumn("digest", expr("sha2(concat(position, ':', body), 256)"))
        .groupBy("file_name")
        .agg(
            count_if(is_record).alias("record_count"),
            coalesce(F.sum(when(is_record, amount)), lit(0)).alias("amount_total"),
            max_by("body", "line_no").alias("last_line"),
            _fingerprint("digest").alias("fingerprint"),
        )
    )
    return (
        with_group_totals(file_stats, "fingerprint", original=F.min("file_name"))
        .withColumn(
            "declared_count",
            regexp_extract("last_line", _TRAILER_PATTERN, 1).try_cast("bigint"),
        )
        .withColumn(
            "declared_total",
            regexp_extract("last_line", _TRAILER_PATTERN, 2).try_cast("decimal(16,2)"),
        )
        .selectExpr(
            "*",
            """CASE WHEN declared_count IS NULL THEN 'no_trailer'
                    WHEN declared_count != record_count THEN 'count_mismatch'
                    WHEN declared_total != amount_total THEN 'total_mismatch'
                    ELSE 'ok' END AS verdict""",
            "nullif(original, file_name) AS copy_of",
        )
    )


def _fingerprint(digest_col: str) -> Column:
    """Sum 240 bits of each line digest. Sums allow partial aggregation, so no task has to collect a whole file."""
    chunks = [
        f"CAST(conv(substr({digest_col}, {start}, 15), 16, 10) AS DECIMAL(28, 0))"
        for start in (1, 16, 31, 46)
    ]
    return array(*(expr(f"sum({chunk})") for chunk in chunks))
