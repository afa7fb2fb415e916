"""Small helpers for naming and combining columns."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_except, col, lit, when

ColumnOrName = Column | str
ColumnNames = str | Sequence[str]


def as_column(column: ColumnOrName) -> Column:
    return col(column) if isinstance(column, str) else column


def as_list(names: ColumnNames) -> list[str]:
    """Normalize a single column name or a sequence of names to a list."""
    return [names] if isinstance(names, str) else list(names)


def columns_except(df: DataFrame, names: ColumnNames) -> list[str]:
    """Return the column names of ``df`` that are not in ``names``, in schema order."""
    excluded = set(as_list(names))
    return [name for name in df.columns if name not in excluded]


def alias_columns(columns: Mapping[str, ColumnOrName]) -> list[Column]:
    return [as_column(column).alias(name) for name, column in columns.items()]


def matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, sorted alphabetically."""
    flags = [when(conditions[name], name) for name in sorted(conditions)]
    return array_except(array(*flags), array(lit(None).cast("string")))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
