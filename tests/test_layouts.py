"""Test that table layouts and architectures preserve query results and reduce scans and shuffles."""

import re
from itertools import pairwise
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from martwright.operators.workload import measure_query
from martwright.plans.facts.roles import lookup_account_roles
from martwright.plans.order_star import build_order_star
from martwright.plans.reports.slices import product_rollup, star_slice
from martwright.plans.tuning.layouts import (
    cluster_order_lines,
    colocate_orders_and_lines,
    measure_tuning_gains,
)
from martwright.plans.warehouse.architectures import compare_architectures
from martwright.plans.warehouse.layers import assign_lines_to_load
from martwright.session import clone_session
from martwright.settings import BROADCAST_BYTES
from martwright.sources.tables import Sources
from tests.comparison import (
    query_duckdb,
    assert_matches_reference_sql,
    assert_same_rows,
    get_physical_plan,
)


def test_clustered_files_are_bounded_sorted_and_disjoint(spark, awkward_sources):
    session = clone_session(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    clustered = cluster_order_lines(session, awkward_sources, rows_per_file=40)
    assert_same_rows(
        clustered.drop("data_file"),
        query_duckdb(awkward_sources, "SELECT *, year(booked_at) FROM order_lines"),
    )

    key_ranges = []
    for year, file_uri in (
        clustered.select("booked_year", "data_file").distinct().collect()
    ):
        rows = pq.ParquetFile(urlparse(file_uri).path).read().to_pylist()
        sort_keys = [
            ((row["product_id"] is not None, row["product_id"] or 0), row["booked_at"])
            for row in rows
        ]
        assert len(rows) <= 40 and sort_keys == sorted(sort_keys)
        key_ranges.append(((year, sort_keys[0][0]), (year, sort_keys[-1][0])))
    assert all(
        end <= next_start for (_, end), (next_start, _) in pairwise(sorted(key_ranges))
    )

    metrics = measure_query(clustered.where("booked_year = 2023"))
    assert 0 < metrics.rows_read == metrics.result_rows < clustered.count()


def test_bucketed_tables_join_without_shuffle_and_are_overwritten_on_rerun(
    spark, awkward_sources, tmp_path
):
    for num_buckets in (3, 7):
        totals = colocate_orders_and_lines(
            spark, awkward_sources, str(tmp_path), num_buckets
        )
        assert "Exchange" not in get_physical_plan(totals)
        assert_matches_reference_sql(colocate_orders_and_lines, totals, awkward_sources)
    assert_same_rows(
        spark.table("colocated_lines"),
        query_duckdb(awkward_sources, "SELECT DISTINCT * FROM order_lines"),
    )


def test_tuning_techniques_reduce_io_and_preserve_results(spark, medium_sources):
    metrics = {
        row.technique: row
        for row in measure_tuning_gains(spark, medium_sources).collect()
    }
    assert all(row.same_answer and row.result_rows > 0 for row in metrics.values())
    assert (
        metrics["clustering"].bytes_read_after
        < metrics["clustering"].bytes_read_before / 2
    )
    assert (
        metrics["bucketing"].bytes_moved_after
        < metrics["bucketing"].bytes_moved_before / 100
    )
    assert (
        metrics["summary table"].rows_read_after
        < metrics["summary table"].rows_read_before / 10
    )


@pytest.mark.parametrize("sources", ["small_sources", "awkward_sources"])
def test_all_architectures_return_same_results(spark, request, sources):
    source_dir = request.getfixturevalue(sources)
    expected = query_duckdb(
        source_dir,
        """SELECT territory, brand, year(booked_at), count(*), sum(amount)
        FROM (SELECT DISTINCT * FROM order_lines WHERE voided_at IS NULL)
        LEFT JOIN (SELECT DISTINCT * FROM order_headers) USING (order_id)
        LEFT JOIN branches USING (branch_id)
        LEFT JOIN product_catalog USING (product_id)
        GROUP BY ALL""",
    )
    results = compare_architectures(spark, source_dir).collect()
    for design in ("normalized", "snowflake", "star", "wide"):
        rows = [row for row in results if row.design == design]
        assert_same_rows([row[1:-1] for row in rows], expected)
        (stored_bytes,) = {row.stored_bytes for row in rows}
        assert stored_bytes > 0


def test_star_slice_pushes_down_filters_and_prunes_columns(spark, small_sources):
    plan = get_physical_plan(
        star_slice(
            clone_session(spark, {"spark.sql.maxMetadataStringLength": 1000}),
            small_sources,
        )
    )
    assert all(
        predicate in plan
        for predicate in ("In(channel", "In(department_name", "IsNull(voided_at)")
    )
    assert "note:string" not in plan and "description:string" not in plan


def test_hot_orders_are_preaggregated_before_shuffle_free_join(
    strained, awkward_sources
):
    totals = colocate_orders_and_lines(strained, awkward_sources)
    assert "Exchange" not in get_physical_plan(
        totals
    ) and "colocated_hot_totals" in get_physical_plan(totals)


def test_lines_and_headers_each_shuffle_once_without_broadcast(spark, small_sources):
    sources = Sources(
        clone_session(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}),
        small_sources,
    )
    staged = sources.read("order_lines").selectExpr("*", "false AS is_late_void")
    assert (
        get_physical_plan(
            assign_lines_to_load(staged, sources.read("order_headers"), load_id=1)
        ).count("Exchange")
        == 2
    )
    assert (
        get_physical_plan(
            build_order_star(sources, ["amount"], "order").select("amount", "channel")
        ).count("Exchange")
        == 2
    )


@pytest.mark.parametrize("report", [product_rollup, lookup_account_roles])
def test_detail_rows_are_not_shuffled_once_per_level_or_role(
    spark, small_sources, report
):
    plan = get_physical_plan(report(spark, small_sources))
    assert plan.count("Exchange hashpartitioning") == 2


def test_rollup_avoids_per_level_shuffles_when_catalog_exceeds_broadcast_limit(
    spark, awkward_sources
):
    session = clone_session(
        spark, {"spark.sql.autoBroadcastJoinThreshold": -1, BROADCAST_BYTES.name: 0}
    )
    report = product_rollup(session, awkward_sources)
    shuffles = re.findall("Exchange hashpartitioning.*", get_physical_plan(report))
    assert len(shuffles) == 4 and not any(
        "order_id" in shuffle and "level_name" in shuffle for shuffle in shuffles
    )
    assert_matches_reference_sql(product_rollup, report, awkward_sources)
