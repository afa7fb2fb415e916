"""Intermediate results materialized in the shared checkpoint directory, where they survive executor loss."""

import atexit
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, field
from functools import cache
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from martwright.errors import ConfigurationError
from martwright.functions.columns import alias_columns
from martwright.session import is_local
from martwright.storage.files import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"


@dataclass
class Scope:
    """Tracks the scratch tables created within one ``scratch_scope``."""

    outer: "Scope | None"
    tables: set[DataFrame] = field(default_factory=set)

    def keep(self, table: DataFrame) -> DataFrame:
        """Exclude a result from this scope's cleanup, transferring it to the outer scope if there is one."""
        self.tables.remove(table)
        if self.outer:
            self.outer.tables.add(table)
        return table


# Only directories created by ``materialize`` are registered here, so cleanup can never delete anything else.
_folders: WeakKeyDictionary[DataFrame, Folder] = WeakKeyDictionary()
_scope: ContextVar[Scope | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a single-process session may go without one; it gets a folder that lasts as long as the process.
    """
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise ConfigurationError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
        )
    return _get_process_temp_dir()


@cache
def _get_process_temp_dir() -> str:
    temp_dir = tempfile.TemporaryDirectory(
        prefix="martwright-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    return temp_dir.name


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Write ``df`` to a scratch table and truncate its lineage, so several steps can reuse the result.

    Unlike a checkpoint, the Parquet copy has accurate size statistics and supports column pruning. It is deleted
    by ``release``, at the end of the enclosing ``scratch_scope``, or otherwise when the application exits.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "scratch")
    df.write.parquet(path, compression=compression)
    materialized = spark.read.schema(df.schema).parquet(path)
    _folders[materialized] = Folder(spark, path)
    _folders[materialized].remove_at_exit()
    if scope := _scope.get():
        scope.tables.add(materialized)
    return materialized


def materialize_with_metrics(
    df: DataFrame, **measures: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``df`` and return it with the aggregate metrics observed during the write."""
    observation = Observation()
    return (
        materialize(df.observe(observation, *alias_columns(measures))),
        observation.get,
    )


def release(*tables: DataFrame) -> None:
    """Delete scratch tables that are no longer needed. DataFrames not returned by ``materialize`` are ignored."""
    for table in tables:
        if (folder := _folders.pop(table, None)) is not None:
            folder.remove()


@contextmanager
def scratch_scope() -> Iterator[Scope]:
    """Release the scratch tables created in this scope on exit. Results must be persisted before then.

    Can be used as a context manager or a decorator.
    """
    scope = Scope(outer=_scope.get())
    token = _scope.set(scope)
    try:
        yield scope
    finally:
        _scope.reset(token)
        release(*scope.tables)
