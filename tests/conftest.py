"""Spark session and source directory fixtures shared by all tests."""

import os
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import HealthCheck, Phase, settings
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from martwright.session import build_session, clone_session
from martwright.settings import HOT_KEY_ROWS
from tests.awkward_sources import EdgeCaseSources, write_tables

pytest.register_assert_rewrite("tests.comparison")

# Every Hypothesis example runs Spark jobs, so use a few large examples.
settings.register_profile(
    "spark",
    max_examples=4,
    deadline=None,
    derandomize=True,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "8g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            # Allow cloned sessions and streaming queries to share the codegen cache.
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def strained(spark) -> SparkSession:
    """Return a session that treats keys with six or more rows as hot and uses a time zone with DST."""
    overrides = {HOT_KEY_ROWS.name: 5, "spark.sql.shuffle.partitions": 4}
    return clone_session(
        spark, {**overrides, "spark.sql.session.timeZone": "America/New_York"}
    )


@pytest.fixture(scope="session")
def table(spark):
    """Return a factory that creates a DataFrame from a DDL schema string and row tuples."""

    def create_df(
        columns: str, rows: list[tuple], session: SparkSession = spark
    ) -> DataFrame:
        schema = StructType.fromDDL(columns)
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        return session.createDataFrame(
            pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
        )

    return create_df


@pytest.fixture(scope="session")
def small_sources() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_sources() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_sources(spark, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), EdgeCaseSources(seed=1).tables()
    )


@pytest.fixture(scope="session")
def empty_sources(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})
