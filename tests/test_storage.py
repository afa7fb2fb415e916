"""Table commits are atomic, and scratch data is written to the shared checkpoint directory."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from martwright.errors import ConfigurationError, DataQualityError, LoadOrderError
from martwright.operators.validate import require_unique
from martwright.storage.files import Folder
from martwright.storage.scratch import (
    materialize,
    release,
    scratch_scope,
    get_checkpoint_dir,
)
from martwright.storage.warehouse import Warehouse
from tests.comparison import assert_same_rows, get_physical_plan

JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)


@pytest.fixture
def store(spark, tmp_path):
    return Warehouse(spark, str(tmp_path))


@pytest.fixture
def sales(table):
    return lambda *rows: table("month date, amount int", list(rows))


def test_partition_overwrite_preserves_other_partitions_and_previous_version(
    store, sales
):
    sales_table = store.table("sales", "month")
    sales_table.write(sales((JANUARY, 1), (FEBRUARY, 2), (None, 3)), mark="first")
    original_df = sales_table.read()
    sales_table.replace(sales((FEBRUARY, 4)), [FEBRUARY, None])

    reopened = store.table("sales")
    assert_same_rows(reopened.read(), [(JANUARY, 1), (FEBRUARY, 4)])
    assert set(reopened.read([JANUARY]).inputFiles()) < set(original_df.inputFiles())
    assert (reopened.version, reopened.notes, len(reopened.changed_since(1))) == (
        2,
        {"mark": "first"},
        2,
    )
    assert_same_rows(original_df, [(JANUARY, 1), (FEBRUARY, 2), (None, 3)])
    assert_same_rows(reopened.read(version=1), original_df)
    assert "PartitionFilters: [isnotnull(month" in get_physical_plan(
        reopened.read().where("month = DATE '2024-01-01'")
    )


def test_write_that_fails_audit_is_not_committed(store, sales):
    sales_table = store.table("sales", "month")
    sales_table.write(sales((JANUARY, 1)))
    with pytest.raises(DataQualityError, match="not unique"):
        sales_table.write(
            sales((FEBRUARY, 2), (FEBRUARY, 3)),
            audit=lambda df: require_unique(df, "month"),
        )
    assert_same_rows(store.read("sales"), [(JANUARY, 1)])
    (uncommitted_dir,) = sales_table.superseded_folders()
    assert (Path(uncommitted_dir) / f"month={FEBRUARY}").exists()


def test_rejects_commit_from_stale_writer(store, sales):
    writer = store.table("sales")
    stale_writer = store.table("sales")
    writer.write(sales((JANUARY, 1)))
    with pytest.raises(LoadOrderError):
        stale_writer.write(sales((JANUARY, 2)))


def test_table_opens_at_latest_version(store):
    marks_table = store.table("marks")
    marks_table.declare("id int")
    for version in range(2, 20):
        marks_table.note(version=version)
        assert store.table("marks").notes == {"version": version}
    assert store.read("marks").isEmpty()


def test_compaction_preserves_rows_and_reduces_file_count(store, sales):
    sales_table = store.table("sales", "month")
    for amount in range(3):
        sales_table.append(sales((JANUARY, amount)))
    sales_table.compact()
    assert_same_rows(sales_table.read(), [(JANUARY, amount) for amount in range(3)])
    (compacted_file,) = sales_table.read().inputFiles()
    sales_table.append(sales((FEBRUARY, 3)))
    sales_table.compact()
    assert compacted_file in sales_table.read().inputFiles()


def test_upsert_rewrites_only_affected_buckets(spark, store):
    numbers_table = store.keyed_table("numbers", "id", buckets=4)
    numbers_table.append(spark.range(100))
    files_before = set(numbers_table.read().inputFiles())
    store.keyed_table("numbers", "id", buckets=9).upsert(
        spark.range(1), lambda df: df.where("id > 0")
    )
    updated_df = store.keyed_table("numbers", "id", buckets=9).read()
    assert_same_rows(updated_df, spark.range(1, 100))
    assert len(files_before & set(updated_df.inputFiles())) == 3


def test_scratch_tables_and_new_warehouses_default_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in file for file in materialize(spark.range(3)).inputFiles()
    )
    assert Warehouse(spark).path.startswith(checkpoint_dir)


def test_cleanup_releases_only_scratch_tables(spark, store):
    checkpoint_dir = Folder(spark, get_checkpoint_dir(spark))
    stored_df = store.store("numbers", spark.range(3))
    entries_before = set(checkpoint_dir.names())
    with scratch_scope() as scope:
        result = scope.keep(materialize(materialize(stored_df)))
    assert (
        result.count() == 3 and len(set(checkpoint_dir.names()) - entries_before) == 1
    )
    release(result, stored_df)
    assert stored_df.count() == 3 and set(checkpoint_dir.names()) == entries_before


def test_cluster_requires_configured_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)
