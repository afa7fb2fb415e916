"""Compare every job with its reference SQL on realistic, edge-case and empty tables."""

import re
from concurrent.futures import ThreadPoolExecutor
from threading import Lock

import pytest
from pyspark.sql import DataFrameWriter

from martwright.plans.job import discover_jobs, read_reference_sql
from tests.comparison import assert_matches_reference_sql, get_physical_plan

JOBS = discover_jobs()
CASES = ("realistic", "awkward", "empty")
# Concurrent runs of the same job could overwrite each other's catalog tables.
JOB_LOCKS = {job: Lock() for job in JOBS.values()}
SINGLE_PARTITION_WINDOW = "Window .*\n.*Sort .*\n.*Exchange SinglePartition"
UNSCALABLE_OPERATORS = re.compile(
    f"CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow|{SINGLE_PARTITION_WINDOW}"
)


def check(job, session, folder):
    with JOB_LOCKS[job]:
        result = job(session, folder)
    assert not UNSCALABLE_OPERATORS.search(get_physical_plan(result))
    if read_reference_sql(job):
        assert_matches_reference_sql(job, result, folder)
    else:
        result.collect()


@pytest.fixture(scope="module")
def checked_writes(strained):
    """Check intermediate Parquet writes in the `strained` session for unscalable operators."""
    original_write = DataFrameWriter.parquet

    def check_and_write(writer, *args, **kwargs):
        assert (
            writer._df.sparkSession is not strained
            or not UNSCALABLE_OPERATORS.search(get_physical_plan(writer._df))
        )
        original_write(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", check_and_write)
        yield


@pytest.fixture(scope="module")
def checks(
    request,
    spark,
    strained,
    medium_sources,
    awkward_sources,
    empty_sources,
    checked_writes,
):
    """Yield futures for the selected checks, run concurrently because small jobs leave most cores idle."""
    inputs = dict(
        zip(
            CASES,
            [
                (spark, medium_sources),
                (strained, awkward_sources),
                (spark, empty_sources),
            ],
        )
    )
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if "checks" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (params["case"], params["name"]): pool.submit(
            check, JOBS[params["name"]], *inputs[params["case"]]
        )
        for params in selected_params
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("case", CASES)
def test_job_matches_reference_sql(checks, case, name):
    checks[case, name].result()


def test_detects_unscalable_plans(spark):
    df = spark.range(10, numPartitions=2)
    assert UNSCALABLE_OPERATORS.search(
        get_physical_plan(df.selectExpr("row_number() OVER (ORDER BY -id)"))
    )
