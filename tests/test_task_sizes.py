"""Task count scales with input size, keeping task size bounded and results unchanged."""

import pytest

from martwright.operators.skew import deduplicate_for_join
from martwright.plans.job import discover_jobs
from martwright.session import clone_session
from martwright.settings import TASK_BYTES
from martwright.sources.tables import Sources
from martwright.storage.sizes import input_bytes
from tests.comparison import assert_matches_reference_sql

SIZED_JOBS = [
    "discover_foreign_keys",
    "build_warehouse",
    "summary_sizes",
    "choose_summaries",
    "archive_finished_orders",
    "restate_summary_after_refiling",
]


@pytest.mark.parametrize("rows", [10_000, 30_000])
def test_deduplicate_for_join_bounds_rows_per_task(spark, rows):
    session = clone_session(spark, {TASK_BYTES.name: 8 * 1000})
    partition_ids = deduplicate_for_join(session.range(rows), "id").selectExpr(
        "spark_partition_id() AS task"
    )
    rows_per_task = [
        row["count"] for row in partition_ids.groupBy("task").count().collect()
    ]
    assert sum(rows_per_task) == rows and max(rows_per_task) < 1200


@pytest.mark.parametrize("name", SIZED_JOBS)
def test_job_scales_shuffle_partitions_beyond_session_default(
    spark, awkward_sources, name
):
    job = discover_jobs()[name]
    tracker = spark.sparkContext.statusTracker()
    min_tasks = 12
    settings = {
        TASK_BYTES.name: input_bytes(
            Sources(spark, awkward_sources).read("order_lines")
        )
        // min_tasks,
        "spark.sql.shuffle.partitions": 1,
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": 1,
    }
    session = clone_session(spark, settings)
    original_conf = session.conf.getAll
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", name)
    try:
        assert_matches_reference_sql(
            job, job(session, awkward_sources), awkward_sources
        )
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)

    stage_ids_per_job = [
        tracker.getJobInfo(job_id).stageIds
        for job_id in tracker.getJobIdsForGroup(name)
    ]
    post_shuffle_stages = [
        tracker.getStageInfo(max(ids)) for ids in stage_ids_per_job if len(ids) > 1
    ]
    assert max(stage.numTasks for stage in post_shuffle_stages if stage) >= min_tasks
    assert session.conf.getAll == original_conf
