"""Run Python functions on executors over size-limited Arrow batches."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from martwright.functions.columns import ColumnNames, as_list
from martwright.settings import MEBIBYTE
from martwright.storage.files import Folder
from martwright.storage.scratch import new_scratch_path

# Maps each column name to a list, a NumPy array or an Arrow array.
Columns = Mapping[str, object]

MAX_BATCH_BYTES = 4 * MEBIBYTE

_PACKAGE_DIR = Path(__file__).parents[1]
_ARCHIVE_NAME = f"{_PACKAGE_DIR.name}-tasks.zip"
_ship_package_lock = threading.Lock()


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``func`` to each Arrow batch. Only single-row batches can exceed ``MAX_BATCH_BYTES``."""
    arrow_schema = _prepare_arrow_udf(df.sparkSession, schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for sub_batch in _split_batch(batch):
                for columns in func(sub_batch):
                    yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return df.mapInArrow(process_partition, schema)


def replace_column(
    df: DataFrame, name: str, func: Callable[[pa.Array], Columns], schema: str
) -> DataFrame:
    """Replace column ``name`` with the columns that ``func`` derives from it, one output row per input row.

    ``schema`` is the DDL of the derived columns. Other columns pass through unless a derived one has the same name.
    """
    derived_schema = StructType.fromDDL(schema)
    df = df.drop(
        *(derived_name for derived_name in derived_schema.names if derived_name != name)
    )
    # Alias passthrough columns by position, because Spark cannot pass arbitrary column names to Python.
    passthrough_fields = {
        f"_{i}": field for i, field in enumerate(df.schema) if field.name != name
    }
    aliased_df = df.toDF(
        *(name if column == name else f"_{i}" for i, column in enumerate(df.columns))
    )

    def add_derived_columns(batch: pa.RecordBatch) -> Iterator[Columns]:
        yield {
            **{alias: batch[alias] for alias in passthrough_fields},
            **func(batch[name]),
        }

    result_df = map_batches(
        aliased_df,
        add_derived_columns,
        StructType([*aliased_df.drop(name).schema, *derived_schema]),
    )
    return result_df.toDF(
        *(field.name for field in passthrough_fields.values()), *derived_schema.names
    )


def map_groups(
    dfs: list[DataFrame], key: ColumnNames, func: Callable[..., Columns], schema: str
) -> DataFrame:
    """Group one DataFrame, or cogroup two, by ``key`` and apply ``func`` to each group's Arrow tables.

    Each group is loaded into memory, so the caller must bound the group size.
    """
    arrow_schema = _prepare_arrow_udf(dfs[0].sparkSession, schema)
    grouped = [df.groupBy(*as_list(key)) for df in dfs]

    def process_group(*tables: pa.Table) -> pa.Table:
        return pa.Table.from_pydict(func(*tables), arrow_schema)

    if len(grouped) == 1:
        return grouped[0].applyInArrow(lambda table: process_group(table), schema)
    return (
        grouped[0]
        .cogroup(grouped[1])
        .applyInArrow(lambda left, right: process_group(left, right), schema)
    )


def _split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    if batch.num_rows > 1 and batch.nbytes > MAX_BATCH_BYTES:
        yield from _split_batch(batch[: batch.num_rows // 2])
        yield from _split_batch(batch[batch.num_rows // 2 :])
    elif batch.num_rows:
        yield batch


def _prepare_arrow_udf(spark: SparkSession, schema: str | StructType) -> pa.Schema:
    _ship_package(spark)
    return to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )


def _ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors so they can import it without installing it.

    Skipped when running from an archive, which was already distributed with the job.
    """
    with _ship_package_lock:
        if not _PACKAGE_DIR.is_dir() or any(
            path.endswith(_ARCHIVE_NAME) for path in spark.sparkContext.listFiles
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in _PACKAGE_DIR.rglob("*.py"):
                archive.writestr(
                    source.relative_to(_PACKAGE_DIR.parent).as_posix(),
                    source.read_bytes(),
                )
        path = new_scratch_path(spark, "code")
        folder = Folder(spark, path)
        folder.create_file(_ARCHIVE_NAME, buffer.getvalue())
        folder.remove_at_exit()
        spark.sparkContext.addPyFile(f"{folder.uri}/{_ARCHIVE_NAME}")
