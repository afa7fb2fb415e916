"""Streaming results match batch results despite out-of-order data, redelivery and failed micro-batches."""

from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from martwright.operators.workload import measure_query
from martwright.session import clone_session
from martwright.settings import STREAM_BATCH_BYTES
from martwright.sources.schemas import SOURCE_TABLES
from martwright.sources.tables import Sources
from martwright.storage.files import Folder
from martwright.storage.scratch import materialize, get_checkpoint_dir
from martwright.storage.warehouse import Warehouse
from martwright.streaming.feed import Feed
from martwright.streaming.monitor import stream_monitor_line_feed
from martwright.streaming.order_join import LineHeaderJoiner
from martwright.streaming.sinks import DeduplicatedTable
from tests.awkward_sources import write_tables
from tests.comparison import assert_matches_reference_sql, assert_same_rows


def backfill_with_faults(feed, sources, sink, cutoffs, overlap=1.0):
    """Deliver random, overlapping splits, fail the second micro-batch after the sink has written it, then retry."""
    (table_name,) = feed.tables
    first_df, overlap_df, second_df = sources.read(table_name).randomSplit(
        [1.0, overlap, 1.0], seed=0
    )

    def write_then_fail(batch_df):
        sink(batch_df)
        raise RuntimeError("stopped before the batch was recorded")

    feed.deliver(table_name, first_df.union(overlap_df))
    feed.drain(sink)
    feed.deliver(table_name, second_df.union(overlap_df))
    with pytest.raises(StreamingQueryException, match="stopped before"):
        feed.drain(write_then_fail)
    feed.drain(sink)


def test_deduplication_scans_only_batch_time_range(spark, tmp_path):
    def make_hourly_batch(hour):
        logged_at_expr = f"TIMESTAMP_NTZ '2024-01-01' + make_dt_interval(0, {hour}, id % 60) AS logged_at"
        return spark.range(hour * 60, hour * 60 + 60).selectExpr("id", logged_at_expr)

    arrivals = DeduplicatedTable(
        Warehouse(spark, str(tmp_path)), "arrivals", "id", "day"
    )
    for hour in (1, 2, 3, 2):
        arrivals.add(make_hourly_batch(hour))
    assert arrivals.read().count() == 180
    assert measure_query(arrivals.logged_near(make_hourly_batch(2))).rows_read == 60


def test_monitor_counts_late_files_and_retried_batch_exactly_once(
    spark, awkward_sources, monkeypatch
):
    monkeypatch.setattr(
        Feed, "backfill", lambda *args: backfill_with_faults(*args, overlap=0.0)
    )
    metrics = stream_monitor_line_feed(spark, awkward_sources)
    assert_matches_reference_sql(stream_monitor_line_feed, metrics, awkward_sources)


def test_backfill_skips_already_delivered_rows(spark, tmp_path):
    for num_days in (2, 2, 3):
        timestamps = [datetime(2024, 1, 1 + day, 10, 30) for day in range(num_days)]
        lines = [
            dict(order_id=1, line_no=n, booked_at=ts, logged_at=ts)
            for n, ts in enumerate(timestamps)
        ]
        source_dir = write_tables(tmp_path / f"{num_days}_days", {"order_lines": lines})
        metrics = stream_monitor_line_feed(spark, source_dir, str(tmp_path), cuts=[])
        assert_same_rows(
            metrics.select("logged_date", "rows_received"),
            [(ts.date(), 1) for ts in timestamps],
        )


def test_backlog_drains_in_bounded_batches_without_leaking_scratch_data(
    spark, small_sources, tmp_path
):
    feed = Feed(
        Warehouse(clone_session(spark, {STREAM_BATCH_BYTES.name: 1}), str(tmp_path)),
        "branches",
    )
    branches = Sources(spark, small_sources).read("branches")
    checkpoint_dir = Folder(spark, get_checkpoint_dir(spark))
    batch_sizes = []
    for _ in range(3):
        feed.deliver("branches", branches)
    entries_before = checkpoint_dir.names()
    feed.drain(lambda batch_df: batch_sizes.append(materialize(batch_df).count()))
    assert (
        batch_sizes == [branches.count()] * 3
        and checkpoint_dir.names() == entries_before
    )


def test_unmatched_lines_are_buffered_across_restarts_without_loss(
    spark, table, tmp_path
):
    def make_timestamp(hours):
        return datetime(2024, 1, 1) + timedelta(hours=hours)

    store = Warehouse(spark, str(tmp_path))

    def deliver_and_join(lines, headers):
        feed = Feed(store, ["order_lines", "order_headers"])
        joiner = LineHeaderJoiner(store)
        line_rows = [
            (order_id, 1, *[None] * 6, make_timestamp(hours), None)
            for order_id, hours in lines.items()
        ]
        header_rows = [
            (order_id, *[None] * 4, make_timestamp(hours), *[None] * 7)
            for order_id, hours in headers.items()
        ]
        for name, rows in zip(feed.tables, (line_rows, header_rows)):
            feed.deliver(name, table(SOURCE_TABLES[name].columns, rows))
        feed.drain(joiner.add)
        return joiner.read().select("order_id", "matched")

    assert_same_rows(
        deliver_and_join({1: -1, 2: -1, 3: -1}, {1: -1}),
        [(1, True), (2, False), (3, False)],
    )
    expected = [(1, True), (2, True), (3, False), (4, True)]
    assert_same_rows(
        deliver_and_join({1: -1, 4: 500}, {2: 23, 3: 24, 4: 500}), expected
    )
    assert_same_rows(deliver_and_join({5: 600}, {}), [*expected, (5, False)])
    assert_same_rows(
        deliver_and_join({1: -1, 3: -1, 6: -1}, {}), [*expected, (5, False), (6, False)]
    )
    assert_same_rows(
        store.read("held_lines").where("is_waiting").select("order_id"), [(5,)]
    )
