"""Test that skew-aware scans and group totals match standard window functions for any key distribution."""

import random
from decimal import Decimal
from itertools import accumulate

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lag, last, lead, row_number

from martwright.operators import ordered
from martwright.operators.skew import (
    broadcast_if_fits,
    deduplicate_for_join,
    join_lookup,
    split_hot_keys,
    with_group_totals,
)
from martwright.session import clone_session
from martwright.settings import BROADCAST_BYTES, HOT_KEY_ROWS
from martwright.storage.files import Folder
from martwright.storage.scratch import get_checkpoint_dir
from tests.comparison import assert_same_rows, get_physical_plan


@pytest.fixture(scope="module")
def lopsided(table, strained):
    """Return a skewed DataFrame with two hot keys (one null), many rare keys and long runs of null values."""
    choice = random.Random(0).choice
    rows = [
        (
            choice([None, 1, 1, ts]),
            ts,
            None if 40 < ts < 200 else choice([None, -3, 5, ts]),
        )
        for ts in range(300)
    ]
    return table("key int, at int, value int", rows, strained)


def test_sliced_scans_match_window_functions(lopsided):
    ordered_rows = ordered.order_within_key(lopsided, "key", "at")
    assert ordered_rows.sliced.where("key = 1").select("_slice").distinct().count() > 1
    scanned = ordered_rows.scan(
        before=ordered.lag_scan("at"),
        after=ordered.lead_scan("at"),
        position=ordered.running_count(),
        total=ordered.running_sum("value"),
        least=ordered.running_min("value"),
        record=ordered.running_max("value", include_own=False),
        known=ordered.last_non_null("value"),
    )
    window = Window.partitionBy("key").orderBy("at")
    functions = [lag("at"), lead("at"), row_number(), F.sum("value"), F.min("value")]
    expected = lopsided.select(
        "*",
        *(function.over(window) for function in functions),
        F.max("value").over(window.rowsBetween(Window.unboundedPreceding, -1)),
        last("value", ignorenulls=True).over(window),
    )
    assert_same_rows(scanned.rows(), expected)


def test_lead_scan_skips_slices_emptied_by_filter(lopsided):
    scanned = (
        ordered.order_within_key(lopsided, "key", "at")
        .where("value IS NOT NULL")
        .scan(after=ordered.lead_scan("at"))
    )
    expected = lopsided.where("value IS NOT NULL").selectExpr(
        "*", "lead(at) OVER (PARTITION BY key ORDER BY at)"
    )
    assert_same_rows(scanned.rows(), expected)


def test_hot_key_totals_match_window_functions(lopsided):
    expected = lopsided.selectExpr("*", "sum(value) OVER (PARTITION BY key)")
    assert_same_rows(with_group_totals(lopsided, "key", total=F.sum("value")), expected)


def test_sampling_detects_hot_key_without_losing_rows(strained):
    session = clone_session(strained, {HOT_KEY_ROWS.name: 5000})
    regular_df, hot_df = split_hot_keys(
        session.range(60_000).selectExpr("IF(id < 20000, -1, id) AS key"), "key"
    )
    assert_same_rows(hot_df.groupBy("key").count(), [(-1, 20_000)])
    assert regular_df.count() == 40_000


def test_detects_hot_key_in_highly_compressed_data(spark, tmp_path):
    spark.range(3_000_000).selectExpr("7 AS key").write.parquet(str(tmp_path / "rows"))
    _, hot_df = split_hot_keys(spark.read.parquet(str(tmp_path / "rows")), "key")
    assert hot_df.count() == 3_000_000


def test_split_hot_keys_skips_checkpoint_without_skew(spark):
    df = spark.range(10_000).distinct()
    checkpoint_dir = Folder(spark, get_checkpoint_dir(spark))
    entries_before = checkpoint_dir.names()
    assert split_hot_keys(df, "id") == (df, None)
    assert checkpoint_dir.names() == entries_before


@pytest.mark.parametrize(
    ("keys", "shuffles"), [(50, 1), (2, 2)], ids=["no hot key", "hot keys"]
)
def test_deduplication_shuffle_is_reused_unless_key_is_hot(strained, keys, shuffles):
    df = strained.range(100).selectExpr(f"id % {keys} AS key", "id % 50 AS line")
    counts = deduplicate_for_join(df, "key").groupBy("key").count()
    assert get_physical_plan(counts).count("Exchange") == shuffles
    assert_same_rows(counts, [(key, 50 // keys) for key in range(keys)])


def test_row_numbers_and_running_totals_span_range_partitions(spark, table):
    session = clone_session(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    amounts = [
        Decimal(cents) / 100
        for cents in random.Random(0).sample(range(-500, 5000), 200)
    ]
    df = table("amount decimal(14,2)", [(amount,) for amount in amounts], session)
    numbered = ordered.add_row_numbers(
        df, [desc("amount")], "place", after=10, running="amount"
    )
    amounts.sort(reverse=True)
    assert_same_rows(
        numbered,
        zip(amounts, range(11, 211), accumulate(amounts), [sum(amounts)] * 200),
    )
    assert "SinglePartition" not in get_physical_plan(numbered)


def test_join_lookup_allows_aqe_skew_join_optimization(spark):
    session = clone_session(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        },
    )
    df = session.range(30_000).selectExpr("id", "IF(id % 3 > 0, 0, id) AS key")
    joined = join_lookup(df, df.groupBy("key").count(), "key")
    assert len(joined.collect()) == 30_000
    assert "skew=true" in get_physical_plan(joined)


@pytest.mark.parametrize(("limit", "is_broadcast"), [(2000, True), (500, False)])
def test_lookup_is_broadcast_only_if_measured_size_is_within_limit(
    strained, table, limit, is_broadcast
):
    session = clone_session(
        strained,
        {BROADCAST_BYTES.name: limit, "spark.sql.autoBroadcastJoinThreshold": -1},
    )
    df = session.range(10)
    lookup_df = table("id bigint, text string", [(1, "x" * 1000)], session)
    assert (
        "BroadcastHashJoin"
        in get_physical_plan(join_lookup(df, broadcast_if_fits(lookup_df), "id"))
    ) == is_broadcast
