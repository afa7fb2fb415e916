"""Parquet reads with schema validation. By default, Spark silently reads missing columns as null."""

from collections.abc import Collection
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from martwright.errors import DataQualityError
from martwright.storage.files import Folder

_WIDENINGS = set(combinations(["tinyint", "smallint", "int", "bigint"], 2))

# Reading a footer triggers a Spark job, so cache each path's schema with its modification time.
_schema_cache: dict[str, tuple[int | None, StructType]] = {}


class SchemaDrift(NamedTuple):
    """Columns that differ between the actual and expected schemas. Each list is sorted alphabetically."""

    missing: list[str]
    extra: list[str]
    mistyped: list[str]

    def is_harmless(self, optional: Collection[str] = ()) -> bool:
        return not self.mistyped and set(self.missing) <= set(optional)


def compare_schemas(actual: StructType, expected: StructType) -> SchemaDrift:
    """Compare schemas by column name. Integers that can be widened to the expected type are not mismatches."""
    actual_types, expected_types = (
        {field.name: field.dataType.simpleString() for field in schema}
        for schema in (actual, expected)
    )
    type_pairs = {
        name: (actual_types[name], expected_types[name])
        for name in actual_types.keys() & expected_types.keys()
    }
    mistyped = [
        name
        for name, (old, new) in type_pairs.items()
        if old != new and (old, new) not in _WIDENINGS
    ]
    return SchemaDrift(
        sorted(expected_types.keys() - actual_types.keys()),
        sorted(actual_types.keys() - expected_types.keys()),
        sorted(mistyped),
    )


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the declared columns plus any partition columns. Raises on missing columns or type mismatches.

    As in Spark, the schema of one file is assumed to apply to the whole directory.
    """
    modified_at = Folder(spark, path).changed_at()
    if modified_at is None or _schema_cache.get(path, (None,))[0] != modified_at:
        df = spark.read.parquet(path)
        # The inferred timestamp type (with or without a time zone) depends on the session, so accept either.
        timestamp_columns = {
            name for name, data_type in df.dtypes if data_type.startswith("timestamp")
        }
        timestamp_fields = [
            field
            for field in schema
            if field.dataType.simpleString().startswith("timestamp")
        ]
        casts = {
            f.name: df[f.name].cast(f.dataType)
            for f in timestamp_fields
            if f.name in timestamp_columns
        }
        _schema_cache[path] = modified_at, df.withColumns(casts).schema
    drift = compare_schemas(_schema_cache[path][1], schema)
    if not drift.is_harmless():
        raise DataQualityError(
            f"{path} lacks the columns {drift.missing} and has other types for {drift.mistyped}."
        )
    return spark.read.schema(schema).parquet(path)
