"""Test file and JDBC ingestion, incremental extraction and change data capture."""

import csv
import io
from datetime import datetime
from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id, upper
from pyspark.sql.types import StructType

from martwright.errors import ConfigurationError
from martwright.functions.columns import union_all
from martwright.functions.money import to_hundredths
from martwright.operators.load import (
    CleaningRule,
    apply_changes,
    extract_increment,
    snapshot_diff,
    standardize,
)
from martwright.sources import jdbc
from martwright.sources.text import parse_csv_lines, read_source
from tests.comparison import assert_same_rows

extracts = st.dictionaries(
    st.integers(0, 40), st.sampled_from([None, "", "a", "A"]), min_size=15
)
csv_cells = st.text(alphabet='a", \\\n\r#é', max_size=5)


# The second record of each file is deliberately malformed.
@pytest.mark.parametrize(
    ("fmt", "lines"),
    [
        ("csv", ["id,amount,at", "1,2.50,2024-01-02 03:04:05", "x,3.00,"]),
        (
            "json",
            [
                "",
                '{"id": 1, "amount": 2.5, "at": "2024-01-02 03:04:05"}',
                '{"id": "x", "amount": 3}',
            ],
        ),
    ],
)
def test_read_source_quarantines_malformed_records(spark, tmp_path, fmt, lines):
    (tmp_path / "received.txt").write_text("\n".join(lines))
    schema = StructType.fromDDL("id int, amount decimal(12,2), at timestamp_ntz")
    valid_df, rejected_df = read_source(spark, str(tmp_path), fmt, schema)
    assert_same_rows(
        valid_df, [("received.txt", 1, Decimal("2.50"), datetime(2024, 1, 2, 3, 4, 5))]
    )
    assert_same_rows(rejected_df, [("received.txt", lines[-1])])


def test_read_source_reads_parquet_without_rejects(spark, small_sources):
    path = f"{small_sources}/branches.parquet"
    valid_df, rejected_df = read_source(
        spark, path, "parquet", StructType.fromDDL("branch_id bigint")
    )
    assert_same_rows(
        valid_df.drop("file_name"), spark.read.parquet(path).select("branch_id")
    )
    assert rejected_df.isEmpty()


@given(st.lists(st.tuples(csv_cells, csv_cells), min_size=60))
def test_csv_round_trip(table, records):
    lines = []
    for index, record in enumerate(records):
        buffer = io.StringIO()
        csv.writer(buffer).writerow([index, *record])
        lines.append((buffer.getvalue().removesuffix("\r\n"),))
    parsed = parse_csv_lines(
        table("body string", lines),
        "body",
        StructType.fromDDL("n int, a string, b string"),
    )
    assert_same_rows(
        parsed.rows,
        [(index, a or None, b or None) for index, (a, b) in enumerate(records)],
    )


def test_rejected_rows_include_raw_values_and_failed_rules(table):
    rules = {
        "size": CleaningRule("size", lambda col: col.try_cast("int")),
        "name": CleaningRule("name", upper, True),
    }
    valid_df, rejected_df = standardize(
        table("name string, size string", [(" a\t", ""), (" ", "big")]), rules
    )
    assert_same_rows(valid_df.select("name", "size"), [("A", None)])
    assert_same_rows(
        rejected_df.select("raw.name", "raw.size", "failed_rules"),
        [(" ", "big", ["name", "size"])],
    )


def test_to_hundredths_rounds_using_shortest_decimal_representation(table):
    cases = [
        (19.99, 1999),
        (1.005, 101),
        (-2.675, -268),
        (99.994, 9999),
        (99.995, None),
        (100.0, None),
        (1e-9, 0),
    ]
    cases += [(float("inf"), None), (float("nan"), None), (None, None)]
    converted = table("value double, expected bigint", cases).select(
        "expected", to_hundredths("value", 4)
    )
    assert_same_rows(converted, [(expected, expected) for _, expected in cases])


def test_consecutive_increments_cover_each_row_once(table):
    df = table("at int", [(ts,) for ts in range(10)])
    increments = [
        extract_increment(df, "at", low, high)
        for low, high in ((None, 0), (0, 4), (4, 4), (4, None))
    ]
    assert_same_rows(union_all(increments), df)


@given(old=extracts, new=extracts)
def test_applying_snapshot_diff_reproduces_new_snapshot(table, old, new):
    old_df, new_df = (
        table("key int, value string", list(snapshot.items()))
        for snapshot in (old, new)
    )
    changes = snapshot_diff(old_df, new_df, "key")
    assert changes.count() == len({key for key, _ in old.items() ^ new.items()})
    assert_same_rows(apply_changes(old_df, changes, "key"), new.items())


def test_apply_changes_uses_latest_change_and_ignores_unmatched_deletes(table):
    target = table("key int, value string", [(1, "a"), (2, "b")])
    changes = [
        (1, 1, "D", None),
        (1, 2, "I", "c"),
        (2, 1, "U", "d"),
        (2, 2, "D", None),
        (3, 1, "D", None),
    ]
    merged = apply_changes(
        target,
        table("key int, seq int, op string, value string", changes),
        "key",
        "seq",
    )
    assert_same_rows(merged, [(1, "c")])


def test_partitioned_jdbc_read_returns_each_row_once_and_splits_hot_key(spark, table):
    accounts = [7] * 60 + [None] * 30 + [-(2**63), 2**63 - 1, *range(28)]
    df = table("account bigint, id bigint", [(7, None), *zip(accounts, range(120))])
    with jdbc.open_database(spark) as database:
        database.write(df.where("id < 3"), "orders", "id", connections=1)
        database.write(df, "orders", "id", connections=3)
        assert_same_rows(database.read("orders", "account", ranges=1), df)
        extracted = database.read("orders", "account", ranges=6, tie_break="id")
        assert_same_rows(extracted, df)
        assert (
            extracted.where("account = 7")
            .select(spark_partition_id())
            .distinct()
            .count()
            >= 3
        )


def test_jdbc_transfer_removes_duplicates_from_task_retry(spark, table, monkeypatch):
    original_insert = jdbc.Database._insert

    def insert_with_simulated_retry(database, df, name, mode):
        original_insert(database, df, name, mode)
        if mode == "overwrite":
            original_insert(
                database, df.where(spark_partition_id() == 0), name, "append"
            )

    monkeypatch.setattr(jdbc.Database, "_insert", insert_with_simulated_retry)
    source_df = table("id bigint", [(None,), *((n // 2,) for n in range(-40, 40))])
    with jdbc.open_database(spark) as database:
        assert_same_rows(
            jdbc.transfer_jdbc(source_df, database, "orders", "id", ranges=3), source_df
        )


def test_open_database_requires_explicit_config_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(jdbc, "is_local", lambda _: False)
    with pytest.raises(ConfigurationError), jdbc.open_database(spark):
        pass
