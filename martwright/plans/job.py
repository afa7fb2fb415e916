"""Job declaration, job discovery and reference SQL lookup."""

import functools
import importlib
import inspect
import pkgutil
from collections.abc import Callable
from importlib import resources
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct
from pyspark.sql.types import StructType

Job = Callable[..., DataFrame]

_JOB_PACKAGES = ("martwright.plans", "martwright.streaming")


def job(schema_ddl: str, key: str = "") -> Callable[[Job], Job]:
    """Declare a job with its output schema as a DDL string and its comma-separated ``key`` columns.

    The decorated job returns exactly the declared columns and types, regardless of session configuration.
    """

    def decorator(func: Job) -> Job:
        @functools.wraps(func)
        def wrapper(*args, **kwargs) -> DataFrame:
            result = func(*args, **kwargs)
            schema = StructType.fromDDL(schema_ddl)
            return result.selectExpr(
                *(
                    f"CAST(`{c.name}` AS {c.dataType.simpleString()}) `{c.name}`"
                    for c in schema
                )
            )

        wrapper.columns = " ".join(schema_ddl.split())
        wrapper.key = tuple(key.replace(",", " ").split())
        return wrapper

    return decorator


def create_literal_df(spark: SparkSession, rows: list[dict[str, object]]) -> DataFrame:
    """Create a small DataFrame from literal expressions, so evaluating it needs no Python worker."""
    structs = [
        struct(*(lit(value).alias(name) for name, value in row.items())) for row in rows
    ]
    return spark.range(1, numPartitions=1).select(inline(array(*structs)))


def discover_jobs() -> dict[str, Job]:
    """Return all batch and streaming jobs, keyed by name."""
    jobs = {}
    for package in map(importlib.import_module, _JOB_PACKAGES):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            jobs |= get_module_jobs(importlib.import_module(module_info.name))
    return dict(sorted(jobs.items()))


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    functions = inspect.getmembers(module, inspect.isfunction)
    return {
        name: function for name, function in functions if hasattr(function, "columns")
    }


def read_reference_sql(job_func: Job) -> str | None:
    """Read the DuckDB reference query, stored alongside the job's code, that defines its expected output.

    The query reads the source tables directly and shares no code with the job. Returns None for
    estimation, machine learning and measurement jobs, which have no reference query.
    """
    sql_file = resources.files(job_func.__module__) / f"{job_func.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
