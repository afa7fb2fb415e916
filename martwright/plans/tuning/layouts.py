"""Optimize the order tables' physical layout for reporting queries and benchmark the gains."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, xxhash64, year

from martwright.operators.layout import bucket_table, cluster_table
from martwright.operators.model import Dimension, Measure, Star
from martwright.operators.olap import star_query
from martwright.operators.skew import find_hot_keys
from martwright.operators.workload import measure_query
from martwright.plans.job import job, create_literal_df
from martwright.plans.order_star import branch_dimension, product_dimension
from martwright.sources.schemas import SOURCE_TABLES
from martwright.sources.tables import Sources
from martwright.storage.sizes import estimate_bucket_count
from martwright.storage.warehouse import Warehouse, run_concurrently

ROWS_PER_FILE = 250_000


@job(SOURCE_TABLES["order_lines"].columns + ", booked_year int, data_file string")
def cluster_order_lines(
    spark: SparkSession,
    source_dir: str,
    warehouse: str | None = None,
    rows_per_file: int = ROWS_PER_FILE,
) -> DataFrame:
    """Write a copy of the order lines, partitioned by year and sorted by product, to enable data skipping.

    Returns the clustered rows, each with the path of its data file.
    """
    lines = Sources(spark, source_dir).read("order_lines")
    clustered_lines = _cluster_lines(lines, Warehouse(spark, warehouse), rows_per_file)
    return clustered_lines.withColumn("data_file", col("_metadata.file_path"))


@job(
    "order_id bigint, account_id bigint, ordered_at timestamp_ntz, line_count bigint, revenue decimal(38,2)",
    key="order_id",
)
def colocate_orders_and_lines(
    spark: SparkSession,
    source_dir: str,
    warehouse: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Bucket headers and lines identically by ``order_id`` and compute order totals without a shuffle.

    The catalog tables are ``colocated_headers`` and ``colocated_lines``. If ``buckets`` is omitted, the
    bucket count is estimated from the size of the lines table.
    """
    sources = Sources(spark, source_dir)
    headers = sources.distinct("order_headers")
    lines = sources.distinct("order_lines")
    return _compute_order_totals(
        *_bucket_order_tables(
            headers, lines, Warehouse(spark, warehouse), "colocated", buckets
        )
    )


@job(
    """report string, technique string, same_answer boolean, result_rows bigint, seconds_before double,
    seconds_after double, bytes_read_before bigint, bytes_read_after bigint, rows_read_before bigint,
    rows_read_after bigint, bytes_moved_before bigint, bytes_moved_after bigint""",
    key="report",
)
def measure_tuning_gains(
    spark: SparkSession, source_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Benchmark three reports before and after clustering, bucketing and pre-aggregation.

    Bytes moved is the sum of shuffle and broadcast bytes. ``same_answer`` checks that the results still match.
    """
    sources = Sources(spark, source_dir)
    store = Warehouse(spark, warehouse).area("tuning_trial")
    baseline_tables = {
        name: sources.distinct(name) for name in ("order_headers", "order_lines")
    }
    headers, lines = store.store_all(baseline_tables).values()
    lines_with_year = lines.withColumn("booked_year", year("booked_at"))
    measures = {"amount": Measure("sum", "amount")}
    order_join = {"order_id": Dimension(headers, "order_id")}
    branch_join = {"branch_id": branch_dimension(sources)}
    product_join = {"product_id": product_dimension(sources)}

    latest_year, clustered_lines, bucketed_tables, summary = run_concurrently(
        lambda: lines_with_year.agg(F.max("booked_year")).first()[0],
        lambda: _cluster_lines(lines, store, ROWS_PER_FILE),
        lambda: _bucket_order_tables(headers, lines, store, "tuning_trial"),
        lambda: store.store(
            "summary",
            star_query(
                Star(lines_with_year, order_join),
                ["branch_id", "booked_year"],
                measures,
            ),
        ),
    )

    def query_latest_year_by_brand(fact: DataFrame) -> DataFrame:
        return star_query(
            Star(fact, product_join),
            "brand",
            measures,
            where={"booked_year": [latest_year]},
        )

    def query_by_territory_and_year(fact: DataFrame) -> DataFrame:
        return star_query(
            Star(fact, order_join | branch_join), ["territory", "booked_year"], measures
        )

    results = [
        _benchmark_layout(
            "last_year_by_brand",
            "clustering",
            query_latest_year_by_brand,
            [lines_with_year],
            [clustered_lines],
        ),
        _benchmark_layout(
            "order_totals",
            "bucketing",
            _compute_order_totals,
            [headers, lines],
            bucketed_tables,
        ),
        _benchmark_layout(
            "by_territory_and_year",
            "summary table",
            query_by_territory_and_year,
            [lines_with_year],
            [summary],
        ),
    ]
    return create_literal_df(spark, results)


def _cluster_lines(lines: DataFrame, store: Warehouse, rows_per_file: int) -> DataFrame:
    """Cluster ``lines``, which must be a direct file scan: file path and row index break ties between duplicates."""
    path = store.unused_folder("clustered_order_lines")
    position_hash = xxhash64("_metadata.file_path", "_metadata.row_index")
    lines = lines.withColumns(
        {"booked_year": year("booked_at"), "place": position_hash}
    )
    cluster_table(
        lines,
        path,
        "booked_year",
        ["product_id", "booked_at"],
        rows_per_file,
        tie_break="place",
    )
    return store.spark.read.schema(lines.drop("place").schema).parquet(path)


def _bucket_order_tables(
    headers: DataFrame,
    lines: DataFrame,
    store: Warehouse,
    prefix: str,
    buckets: int | None = None,
) -> list[DataFrame]:
    """Write and return bucketed headers and lines, plus totals that replace the lines of any hot keys.

    Each bucket is read by a single task, so hot keys are pre-aggregated in parallel. The files are sorted
    by ``order_id``, which lets that task skip their lines.
    """
    hot_keys = find_hot_keys(lines, "order_id")
    is_hot_key = col("order_id").isin(
        [] if hot_keys is None else [row.order_id for row in hot_keys.collect()]
    )
    tables = {f"{prefix}_headers": headers, f"{prefix}_lines": lines}
    if hot_keys is not None:
        tables[f"{prefix}_hot_totals"] = _aggregate_lines(lines.where(is_hot_key))
    buckets = buckets or estimate_bucket_count(lines)
    writes = [
        partial(bucket_table, df, name, store.unused_folder(name), "order_id", buckets)
        for name, df in tables.items()
    ]
    # A sort-merge join on bucketed tables needs no exchange; a broadcast join would transfer one of the tables.
    headers, lines, *hot_totals = (
        table.hint("merge") for table in run_concurrently(*writes)
    )
    return [headers, lines.where(~is_hot_key), *hot_totals]


def _aggregate_lines(lines: DataFrame) -> DataFrame:
    active_lines_by_order = lines.where("voided_at IS NULL").groupBy("order_id")
    return active_lines_by_order.agg(
        expr("struct(count(*) AS line_count, sum(amount) AS revenue) AS totals")
    )


def _compute_order_totals(
    headers: DataFrame, lines: DataFrame, hot_totals: DataFrame | None = None
) -> DataFrame:
    orders = headers.join(_aggregate_lines(lines), "order_id", "left")
    if hot_totals is not None:
        orders = orders.join(
            hot_totals.withColumnRenamed("totals", "hot_totals"), "order_id", "left"
        )
        orders = orders.withColumn("totals", coalesce("totals", "hot_totals"))
    return orders.select("order_id", "account_id", "ordered_at", "totals.*").fillna(
        0, "line_count"
    )


def _benchmark_layout(
    report_name: str,
    technique: str,
    query: Callable[..., DataFrame],
    baseline_tables: list[DataFrame],
    tuned_tables: list[DataFrame],
) -> dict[str, object]:
    # Take the faster of two runs to exclude query compilation time.
    before, after = (
        min(measure_query(query(*tables)) for _ in range(2))
        for tables in (baseline_tables, tuned_tables)
    )
    result = {
        "report": report_name,
        "technique": technique,
        "same_answer": (before.result_rows, before.checksum)
        == (after.result_rows, after.checksum),
        "result_rows": after.result_rows,
    }
    for phase, metrics in (("before", before), ("after", after)):
        result |= {
            f"seconds_{phase}": metrics.seconds,
            f"bytes_read_{phase}": metrics.bytes_read,
            f"rows_read_{phase}": metrics.rows_read,
            f"bytes_moved_{phase}": metrics.bytes_shuffled + metrics.bytes_broadcast,
        }
    return result
