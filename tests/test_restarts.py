"""Test that jobs that write tables recover from failures with the same result and are idempotent."""

from datetime import datetime
from functools import partial
from pathlib import Path

import pytest

from martwright.errors import LoadOrderError
from martwright.operators.facts import lookup_keys
from martwright.plans.dimensions.account_dimension import AccountDimension
from martwright.plans.dimensions.changing import rekey_facts_after_late_changes
from martwright.plans.job import discover_jobs
from martwright.plans.loading.increments import (
    incremental_load_with_restart,
    reload_late_partitions,
)
from martwright.plans.loading.payments import stage_csv_payments
from martwright.plans.quality.gate import publish_with_quality_gate
from martwright.plans.retention.archive import archive_finished_orders
from martwright.plans.retention.erasure import erase_accounts, erase_closed_accounts
from martwright.plans.tuning.refiling import (
    CategorySummary,
    restate_summary_after_refiling,
)
from martwright.plans.warehouse.account_core import load_account_core
from martwright.plans.warehouse.layers import (
    OrderWarehouse,
    build_warehouse,
    refresh_line_mart,
)
from martwright.plans.warehouse.order_mart import refresh_order_mart
from martwright.sources.tables import Sources
from martwright.storage import tables as stored_tables
from martwright.storage.tables import StoredTable
from martwright.storage.warehouse import Warehouse
from tests.awkward_sources import write_tables
from tests.comparison import (
    query_duckdb,
    assert_matches_reference_sql,
    assert_same_rows,
)


class SimulatedCrash(Exception):
    """Simulates an application crash between writing a table's files and committing them."""


@pytest.fixture
def crashing(monkeypatch):
    """Return a mutable set of table names; adding a name makes the next commit to that table fail."""
    tables_to_fail = set()
    original_commit = StoredTable._commit

    def commit_or_crash(table, *args):
        if (table_name := Path(table.path).name) in tables_to_fail:
            tables_to_fail.remove(table_name)
            raise SimulatedCrash(table_name)
        original_commit(table, *args)

    monkeypatch.setattr(StoredTable, "_commit", commit_or_crash)
    return tables_to_fail


def run_with_crashes(crashing: set[str], table_names: list[str], run_job):
    """Fail the next commit to each table, retry the job after each crash, and return the final result."""
    crashing.update(table_names)
    while crashing:
        with pytest.raises(SimulatedCrash):
            run_job()
    return run_job()


def list_parquet_files(directory: Path) -> set[Path]:
    return set(directory.rglob("*.parquet"))


@pytest.mark.parametrize(
    "name",
    [
        "assign_product_keys",
        "infer_late_members",
        "merge_account_changes",
        "refresh_revenue_summary",
        "scd1_accounts",
        "scd2_accounts",
    ],
)
def test_job_is_idempotent(spark, awkward_sources, tmp_path, name):
    job = discover_jobs()[name]
    job(spark, awkward_sources, str(tmp_path))
    assert_matches_reference_sql(
        job, job(spark, awkward_sources, str(tmp_path)), awkward_sources
    )


def test_resumed_build_skips_completed_layers(
    spark, awkward_sources, tmp_path, crashing
):
    warehouse = OrderWarehouse(
        Sources(spark, awkward_sources), Warehouse(spark, str(tmp_path / "first"))
    )
    warehouse.build(through="core")
    core_files = list_parquet_files(tmp_path / "first" / "core")
    crashing.add("fact_order_line")
    with pytest.raises(SimulatedCrash):
        build_warehouse(spark, awkward_sources, str(tmp_path), build="first")
    totals_df = build_warehouse(spark, awkward_sources, str(tmp_path), build="first")
    assert_matches_reference_sql(build_warehouse, totals_df, awkward_sources)
    assert list_parquet_files(tmp_path / "first" / "core") == core_files

    star_df = warehouse.star()
    for dimension, attribute in {
        "account": "account_id",
        "product": "product_name",
        "branch": "branch_id",
    }.items():
        keys_df = star_df.select(f"{dimension}_key", attribute).selectExpr(
            f"{dimension}_key = -1", f"{attribute} IS NULL"
        )
        assert_same_rows(keys_df.distinct(), [(True, True), (False, False)])


def test_refresh_recovers_from_each_failed_commit_and_preserves_keys(
    spark, awkward_sources, tmp_path, crashing
):
    refresh_order_mart(spark, awkward_sources, str(tmp_path), cutoffs=["2023-06-01"])
    mart = Warehouse(spark, str(tmp_path / "order_mart"))
    before = {row.account_key: row for row in mart.read("dim_account").collect()}

    refresh = partial(
        refresh_order_mart, spark, awkward_sources, str(tmp_path), cutoffs=[None]
    )
    report_df = run_with_crashes(
        crashing,
        ["account_changes", "dim_account", "fact_order", "order_summary"],
        refresh,
    )
    assert_matches_reference_sql(refresh_order_mart, report_df, awkward_sources)

    pairs = [
        (before[row.account_key], row)
        for row in mart.read("dim_account").collect()
        if row.account_key in before
    ]
    assert all(old.account_id == new.account_id for old, new in pairs)
    assert all(
        old.is_inferred or old.valid_from == new.valid_from for old, new in pairs
    )
    assert any(old.is_inferred and not new.is_inferred for old, new in pairs)


def test_refresh_rewrites_only_changed_partitions(spark, tmp_path):
    def make_change(seq, effective_at, logged_at, segment):
        return dict(
            seq=seq,
            account_id=1,
            op="U",
            effective_at=effective_at,
            logged_at=logged_at,
            segment=segment,
        )

    months = [datetime(2023, month, 1) for month in (1, 2, 3)]
    tables = {
        "account_log": [
            make_change(1, months[0], months[0], "retail"),
            make_change(2, months[2], datetime(2024, 5, 1), "trade"),
        ],
        "order_headers": [
            dict(order_id=n, account_id=1, ordered_at=ts, logged_at=ts)
            for n, ts in enumerate(months)
        ],
    }
    report_df = refresh_order_mart(
        spark, write_tables(tmp_path / "sources", tables), str(tmp_path)
    )
    assert [row.segment for row in report_df.orderBy("month_start").collect()] == [
        "retail",
        "retail",
        "trade",
    ]
    assert StoredTable(
        spark, str(tmp_path / "order_mart" / "fact_order")
    ).changed_since(1) == ["2023-03-01"]


def test_rekeyed_facts_match_fresh_key_lookup(spark, awkward_sources, tmp_path):
    rekeyed = {
        row.order_id
        for row in rekey_facts_after_late_changes(
            spark, awkward_sources, str(tmp_path)
        ).collect()
    }
    warehouse = Warehouse(spark, str(tmp_path / "rekeying"))
    fact = warehouse.table("fact_order")
    lookup_df = lookup_keys(
        fact.read(),
        AccountDimension(warehouse, buckets=1).dimension(),
        ts="ordered_at",
        role="fresh",
    )
    assert lookup_df.where("account_key != fresh_account_key").isEmpty()
    before, after = (
        dict(fact.read(version=version).select("order_id", "account_key").collect())
        for version in (1, 2)
    )
    assert (
        rekeyed
        and {order_id for order_id, _ in before.items() ^ after.items()} == rekeyed
    )


def test_surrogate_key_of_deleted_version_is_not_reused(spark, table, tmp_path):
    def make_batch(*changes):
        schema = "account_id bigint, effective_at timestamp_ntz, seq bigint, op string, segment string, city string"
        return table(
            schema,
            [
                (account_id, datetime(2024, 1, 1), seq, op, "a", "b")
                for account_id, seq, op in changes
            ],
        )

    accounts = AccountDimension(Warehouse(spark, str(tmp_path)), buckets=2)
    for changes in (
        make_batch((1, 1, "I"), (2, 2, "I")),
        make_batch((2, 3, "D")),
        make_batch((3, 4, "I")),
    ):
        accounts.load(changes)
    assert_same_rows(
        accounts.dimension().rows.select("account_id", "account_key"), [(1, 1), (3, 3)]
    )


def test_account_core_resumes_and_ignores_replayed_batch(
    spark, small_sources, tmp_path, crashing
):
    first, second, *_ = sorted(
        {
            str(row[0])
            for row in query_duckdb(
                small_sources, "SELECT extract_date FROM account_extracts"
            )
        }
    )
    load_account_core(spark, small_sources, str(tmp_path), batch=first)
    crashing.add("history")
    with pytest.raises(SimulatedCrash):
        load_account_core(spark, small_sources, str(tmp_path))
    load_account_core(spark, small_sources, str(tmp_path))
    history_df = load_account_core(spark, small_sources, str(tmp_path), batch=second)
    assert_matches_reference_sql(load_account_core, history_df, small_sources)

    changes_df = Warehouse(spark, str(tmp_path / "account_core")).read("changes")
    assert changes_df.where("op != 'D'").count() == history_df.count()
    with pytest.raises(LoadOrderError, match="older"):
        load_account_core(spark, small_sources, str(tmp_path), batch="2020-01-01")


def test_incremental_load_records_batches_and_is_idempotent(
    spark, awkward_sources, tmp_path
):
    incremental_load_with_restart(spark, awkward_sources, str(tmp_path))
    staged_df = incremental_load_with_restart(
        spark, awkward_sources, str(tmp_path), stop_in_batch=None
    )
    assert_matches_reference_sql(
        incremental_load_with_restart, staged_df, awkward_sources
    )
    batches = (
        Warehouse(spark, str(tmp_path)).table("staged_stock_moves").notes["batches"]
    )
    assert_same_rows(
        staged_df.groupBy("batch_id").count(),
        [(batch["batch_id"], batch["row_count"]) for batch in batches],
    )


def test_incremental_load_appends_new_rows_and_ignores_stale_watermarks(
    spark, tmp_path
):
    def load(years, marks):
        moves = [dict(move_id=year, logged_at=datetime(year, 6, 1)) for year in years]
        sources = write_tables(
            tmp_path / f"through_{years[-1]}", {"stock_moves": moves}
        )
        return incremental_load_with_restart(
            spark, sources, str(tmp_path), marks
        ).select("move_id", "batch_id")

    load([2022, 2023], marks=[])
    assert_same_rows(
        load([2022, 2023, 2024], marks=["2020-01-01", "2021-01-01"]),
        [(2022, 1), (2023, 1), (2024, 2)],
    )


def test_reload_preserves_files_in_unaffected_partitions(
    spark, small_sources, tmp_path
):
    totals = reload_late_partitions(spark, small_sources, str(tmp_path)).collect()
    files_before = list_parquet_files(tmp_path)
    assert_same_rows(
        reload_late_partitions(spark, small_sources, str(tmp_path)), totals
    )
    unaffected = {
        f"month_start={row.month_start}" for row in totals if row.load_id == 1
    }
    assert (
        unaffected
        and {file.parent.name for file in files_before & list_parquet_files(tmp_path)}
        == unaffected
    )


def test_restaging_file_replaces_only_its_rows(spark, tmp_path):
    def stage_files(batch_name, files):
        lines = [
            dict(file_name=name, line_no=1, body=body) for name, body in files.items()
        ]
        return stage_csv_payments(
            spark,
            write_tables(tmp_path / batch_name, {"payment_files": lines}),
            str(tmp_path),
        )

    # The valid payment and the malformed line are synthetic test data.
    valid_line = "1,2,2024-01-01 00:00:00,3.00,"
    malformed_line = "transfer interrupted"
    stage_files(
        "first", {"a.csv": valid_line, "b.csv": malformed_line, "c.csv": valid_line}
    )
    staged_df = stage_files("second", {"a.csv": malformed_line, "b.csv": ""})
    assert_same_rows(
        staged_df.select("file_name", "accepted"), [("a.csv", False), ("c.csv", True)]
    )


def test_crash_before_publish_preserves_previous_version(
    spark, small_sources, tmp_path, crashing
):
    audit_rows = publish_with_quality_gate(
        spark, small_sources, str(tmp_path)
    ).collect()
    warehouse = Warehouse(spark, str(tmp_path))
    assert warehouse.area("gate").read("quarantine").count() == sum(
        row.bad_count for row in audit_rows
    )
    crashing.add("published_order_lines")
    with pytest.raises(SimulatedCrash):
        publish_with_quality_gate(
            spark, small_sources, str(tmp_path), tolerated_share="0"
        )
    assert (
        warehouse.read("published_order_lines").count()
        == sum(row.published_count for row in audit_rows)
        > 0
    )


def test_line_mart_refresh_recovers_from_crash_in_each_layer(
    spark, awkward_sources, tmp_path, crashing
):
    refresh = partial(refresh_line_mart, spark, awkward_sources, str(tmp_path))
    refresh(cutoffs=["2024-01-01"])
    one_table_per_layer = [
        "order_headers",
        "account_history",
        "fact_order_line",
        "sales_by_load",
    ]
    totals_df = run_with_crashes(crashing, one_table_per_layer, refresh)
    assert_matches_reference_sql(refresh_line_mart, totals_df, awkward_sources)


def test_archive_recovers_without_loss_or_duplicates_and_is_idempotent(
    spark, awkward_sources, tmp_path, crashing
):
    archive = partial(archive_finished_orders, spark, awkward_sources, str(tmp_path))
    archive(cutoffs=["2023-01-01"])
    run_with_crashes(crashing, ["moved_orders", "order_lines"], archive)
    files_before = list_parquet_files(tmp_path)
    assert_matches_reference_sql(archive_finished_orders, archive(), awkward_sources)
    assert list_parquet_files(tmp_path) == files_before


def test_resumed_restatement_applies_changes_exactly_once(
    spark, awkward_sources, tmp_path, crashing
):
    CategorySummary(
        Sources(spark, awkward_sources), Warehouse(spark, str(tmp_path / "refiling"))
    ).apply("2024-03-01")
    restate = partial(
        restate_summary_after_refiling, spark, awkward_sources, str(tmp_path)
    )
    summary_df = run_with_crashes(crashing, ["product_filing"], restate)
    assert_matches_reference_sql(
        restate_summary_after_refiling, summary_df, awkward_sources
    )


def test_erasure_resumes_after_crash_and_purges_account_from_all_files(
    spark, tmp_path, crashing, monkeypatch
):
    # The accounts and notes are synthetic test data.
    tables = {
        "account_log": [
            dict(seq=n, account_id=n, op=op, effective_at=datetime(2023, 1, 1))
            for n, op in enumerate("DI")
        ],
        "account_extracts": [
            dict(account_id=0),
            dict(account_id=0),
            dict(account_id=1),
        ],
        "account_owners": [
            dict(account_id=0, parent_id=0),
            dict(account_id=1, parent_id=0),
        ],
        "order_headers": [
            dict(account_id=1, ship_account_id=0, note="ring twice"),
            dict(account_id=1, note="kept"),
        ],
    }
    warehouse_dir = tmp_path / "account_copies"
    erase = partial(
        erase_closed_accounts,
        spark,
        write_tables(tmp_path / "sources", tables),
        str(tmp_path),
    )
    run_with_crashes(crashing, ["account_owners", "account_log"], erase)
    erase()
    scan_sql = (
        f"FROM read_parquet('{warehouse_dir}/**/*.parquet', union_by_name = true)"
    )
    assert (
        query_duckdb(
            tmp_path,
            f"{scan_sql} WHERE 0 IN (account_id, parent_id, ship_account_id) OR note <> 'kept'",
        )
        == []
    )
    warehouse = Warehouse(spark, str(warehouse_dir))
    assert [tuple(warehouse.table(name).notes.values()) for name in tables] == [
        (1, 0),
        (2, 0),
        (1, 1),
        (0, 1),
    ]

    monkeypatch.setattr(stored_tables, "_written_in_this_run", set())
    unpurged_paths = erase_accounts(warehouse, spark.range(1, 2).toDF("account_id"))
    assert len(unpurged_paths) == len(tables) and all(
        Path(path).exists() for path in unpurged_paths
    )
