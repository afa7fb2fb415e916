"""Incrementally refreshed marts and summaries match a full rebuild as the sources grow."""

import random
from collections import Counter
from datetime import date, datetime
from decimal import Decimal
from itertools import count

import pytest

from martwright.operators.load import apply_changes
from martwright.plans.dimensions.account_dimension import AccountDimension
from martwright.plans.dimensions.changing import rekey_facts_after_late_changes
from martwright.plans.tuning.summaries import refresh_revenue_summary
from martwright.plans.warehouse import line_star
from martwright.plans.warehouse.layers import (
    OrderWarehouse,
    build_warehouse,
    refresh_line_mart,
)
from martwright.plans.warehouse.order_mart import refresh_order_mart
from martwright.sources.tables import Sources
from martwright.storage.warehouse import Warehouse
from tests.awkward_sources import write_tables
from tests.comparison import assert_matches_reference_sql, assert_same_rows


def month(number: int) -> datetime:
    """Return the start of the given month, where month 1 is January 2023."""
    return datetime(2023 + (number - 1) // 12, (number - 1) % 12 + 1, 1)


def make_change(seq, effective, logged, segment, account=1, op="U"):
    timestamps = dict(effective_at=month(effective), logged_at=month(logged))
    return dict(seq=seq, account_id=account, op=op, segment=segment, **timestamps)


def order(order_id, ordered, logged=None, account=1, **extra):
    timestamps = dict(ordered_at=month(ordered), logged_at=month(logged or ordered))
    return dict(order_id=order_id, account_id=account, **timestamps, **extra)


def line(order_id, line_no, booked, logged=None, voided=None, **extra):
    timestamps = dict(
        booked_at=month(booked),
        logged_at=month(logged or booked),
        voided_at=voided and month(voided),
    )
    return dict(
        order_id=order_id,
        line_no=line_no,
        amount=Decimal(10 * order_id + line_no),
        **timestamps,
        **extra,
    )


@pytest.fixture
def sources(tmp_path):
    """Return a factory that writes each snapshot of the source tables to a new directory."""
    snapshot_ids = count()
    return lambda **tables: write_tables(
        tmp_path / f"sources_{next(snapshot_ids)}", tables
    )


def test_order_summary_reflects_in_place_dimension_updates(spark, sources):
    late_member = [make_change(1, 1, 17, "trade")]
    corrected = [
        make_change(2, 1, 1, "retail", account=2),
        make_change(3, 1, 17, "trade", account=2),
    ]
    source_dir = sources(
        account_log=late_member + corrected,
        order_headers=[order(1, 3), order(2, 4, account=2)],
    )
    report = refresh_order_mart(spark, source_dir).select(
        "month_start", "segment", "member_state"
    )
    assert_same_rows(
        report,
        [(date(2023, 3, 1), "trade", "known"), (date(2023, 4, 1), "trade", "known")],
    )


def test_order_mart_loads_late_arriving_headers_and_branches(spark, sources, tmp_path):
    log = [make_change(1, 1, 12, "trade")]
    first_order = order(1, 2, branch_id=7)
    refresh_order_mart(
        spark,
        sources(account_log=log, order_headers=[first_order]),
        str(tmp_path),
        cutoffs=[None],
    )
    late_branch = dict(branch_id=7, territory="North")
    updated_dir = sources(
        account_log=log,
        order_headers=[first_order, order(2, 3)],
        branches=[late_branch],
    )
    report = refresh_order_mart(spark, updated_dir, str(tmp_path), cutoffs=[None])
    assert_same_rows(
        report.select("territory", "order_count"), [("North", 1), (None, 1)]
    )


def test_sparse_order_mart_matches_reference_model_at_every_cutoff(
    spark, sources, tmp_path
):
    """Each order is in a separate month, so correcting one order cannot mask a missed correction to another."""
    choice = random.Random(5).choice
    log = [
        make_change(
            seq,
            choice([1, 20, 40]),
            choice([2, 4, 6]),
            choice("ab"),
            account=choice(range(25)),
            op=choice("UUUD"),
        )
        for seq in range(60)
    ]
    orders = [
        order(n, n, logged=choice([2, 2, 4, 6]), account=choice([None, *range(28)]))
        for n in range(1, 61)
    ]
    source_dir = sources(account_log=log, order_headers=orders)

    def get_expected_state(header: dict, cutoff: datetime) -> tuple:
        changes = [
            row
            for row in log
            if row["account_id"] == header["account_id"] and row["logged_at"] < cutoff
        ]
        effective_changes = [
            row for row in changes if row["effective_at"] <= header["ordered_at"]
        ]
        latest = max(
            effective_changes,
            key=lambda row: (row["effective_at"], row["seq"]),
            default={"op": "D"},
        )
        if latest["op"] != "D":
            return latest["segment"], "known"
        return None, (
            "unknown" if changes or header["account_id"] is None else "inferred"
        )

    for cutoff in map(month, (3, 5, 7)):
        report = refresh_order_mart(
            spark, source_dir, str(tmp_path), cutoffs=[str(cutoff)]
        )
        logged_orders = [row for row in orders if row["logged_at"] < cutoff]
        expected = [
            (row["ordered_at"].date(), *get_expected_state(row, cutoff), 1)
            for row in logged_orders
        ]
        assert_same_rows(report.drop("territory", "freight"), expected)


def test_summary_refreshes_with_new_voids_match_full_rebuild(spark, sources, tmp_path):
    snapshots = [
        [line(1, 1, 1), line(1, 2, 1), line(2, 1, 2)],
        [
            line(1, 1, 1),
            line(1, 2, 1, voided=20),
            line(2, 1, 2),
            line(3, 1, 1, logged=20),
        ],
        [
            line(1, 1, 1),
            line(1, 2, 1, voided=20),
            line(2, 1, 2, voided=22),
            line(3, 1, 1, logged=20, voided=21),
        ],
    ]
    for source_dir in (sources(order_lines=lines) for lines in snapshots):
        summary = refresh_revenue_summary(spark, source_dir, str(tmp_path))
        assert_matches_reference_sql(refresh_revenue_summary, summary, source_dir)


def test_rekey_report_survives_rerun_and_denormalized_columns_are_updated(
    spark, sources, tmp_path
):
    log = [
        make_change(1, 1, 1, "retail"),
        make_change(2, 1, 17, "trade"),
        make_change(3, 5, 17, "public"),
    ]
    source_dir = sources(account_log=log, order_headers=[order(1, 3), order(2, 6)])
    for _ in range(2):
        rekeyed = rekey_facts_after_late_changes(spark, source_dir, str(tmp_path))
        assert_same_rows(rekeyed, [(2, 1, month(1), month(5), "retail", "public")])
    fact_df = Warehouse(spark, str(tmp_path / "rekeying")).read("fact_order")
    assert_same_rows(
        fact_df.select("order_id", "segment"), [(1, "trade"), (2, "public")]
    )


def test_closed_versions_are_rewritten_only_for_backdated_changes(
    spark, table, tmp_path
):
    accounts = AccountDimension(Warehouse(spark, str(tmp_path)), buckets=1000)

    def load_and_list_closed_files(*changes):
        schema = "account_id bigint, effective_at timestamp_ntz, seq bigint, op string, segment string, city string"
        accounts.load(
            table(
                schema,
                [(account, month(n), n, "U", f"s{n}", None) for account, n in changes],
            )
        )
        return {
            file for file in accounts.versions.read().inputFiles() if "bucket=-" in file
        }

    initial_files = load_and_list_closed_files((1, 1), (1, 3), (2, 1), (2, 3))
    assert accounts.versions.buckets == 1000 and len(initial_files) == 2
    assert initial_files < load_and_list_closed_files((1, 5), (2, 5))
    assert len(initial_files & load_and_list_closed_files((1, 2))) == 1


def test_incremental_load_after_full_build_rewrites_only_affected_months(
    spark, sources, tmp_path
):
    log = [make_change(1, 1, 1, "retail")]
    headers = [
        order(1, 1),
        order(2, 2),
        order(4, 4, account=2),
        order(5, 5, branch_id=7),
        order(6, 6),
    ]
    lines = [
        line(1, 1, 1),
        line(3, 1, 3),
        line(4, 1, 4),
        line(5, 1, 5),
        line(6, 1, 6, product_id=9),
    ]
    initial_dir = sources(
        account_log=log,
        order_headers=headers,
        order_lines=[*lines, line(2, 1, 2), line(3, 2, 3)],
    )
    build_warehouse(spark, initial_dir, str(tmp_path))
    voided_lines = [
        line(2, 1, 2, voided=9),
        line(3, 2, 3, voided=9),
        line(1, 2, 1, logged=9, voided=9),
    ]
    updated_dir = sources(
        account_log=[
            *log,
            make_change(2, 3, 9, "trade", account=2),
            make_change(3, 8, 9, "public"),
        ],
        order_headers=[*headers, order(3, 3, logged=9)],
        order_lines=[*lines, *voided_lines, line(1, 3, 7, logged=9)],
        branches=[dict(branch_id=7)],
        product_catalog=[dict(product_id=9, product_name="Bolt")],
    )
    for _ in range(2):
        totals = refresh_line_mart(spark, updated_dir, str(tmp_path), cutoffs=[None])
        assert Counter(row.load_id for row in totals.collect()) == {1: 5, 2: 6}

    warehouse = OrderWarehouse(
        Sources(spark, updated_dir), Warehouse(spark, str(tmp_path / "build"))
    )
    assert warehouse.mart.fact().changed_since(1) == [
        f"20230{month_number}" for month_number in range(2, 8)
    ]
    assert_same_rows(
        warehouse.star().select(
            "order_id", "line_no", "segment", "branch_id", "product_name"
        ),
        [
            (1, 1, "retail", None, None),
            (1, 3, "retail", None, None),
            (3, 1, "retail", None, None),
        ]
        + [
            (4, 1, "trade", None, None),
            (5, 1, "retail", 7, None),
            (6, 1, "retail", None, "Bolt"),
        ],
    )
    assert_matches_reference_sql(
        build_warehouse, build_warehouse(spark, updated_dir, str(tmp_path)), updated_dir
    )


def test_lines_of_new_orders_skip_merge_with_existing_lines(
    spark, sources, tmp_path, monkeypatch
):
    def spy_apply_changes(target_df, changes_df, key_columns):
        merged_keys.extend(changes_df.select(*key_columns).collect())
        return apply_changes(target_df, changes_df, key_columns)

    merged_keys = []
    lines = [
        line(1, 1, 1),
        line(1, 2, 1, voided=3),
        line(1, 3, 1, logged=3),
        line(2, 1, 1),
        line(2, 2, 3),
    ]
    source_dir = sources(
        order_headers=[order(1, 1), order(2, 1, logged=3)], order_lines=lines
    )
    monkeypatch.setattr(line_star, "apply_changes", spy_apply_changes)
    totals = refresh_line_mart(
        spark, source_dir, str(tmp_path), cutoffs=["2023-02-01", None]
    )
    assert_same_rows(merged_keys, [(1, 2), (1, 3)])
    assert_same_rows(
        totals.select("load_id", "month_start", "line_count"),
        [(1, date(2023, 1, 1), 2), (2, date(2023, 1, 1), 3), (2, date(2023, 3, 1), 1)],
    )
