"""Dimensional model definitions: dimensions, measures and star schemas."""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, try_divide

from martwright.functions.columns import columns_except

UNKNOWN_KEY = -1

_AGGREGATES = {
    "sum": F.sum,
    "count": count,
    "min": F.min,
    "max": F.max,
    "avg": lambda column: try_divide(F.sum(column).cast("double"), count(column)),
    "count_distinct": count_distinct,
}


@dataclass(frozen=True)
class Measure:
    """An aggregate of one column. ``Measure("count")`` counts rows."""

    aggregate: Literal["sum", "count", "min", "max", "avg", "count_distinct"]
    column: str | None = None

    def over_detail(self) -> Column:
        return _AGGREGATES[self.aggregate](self.column or "*")


@dataclass(frozen=True)
class Dimension:
    """A dimension table with one row per ``key``.

    ``natural_key`` is the source system's ID when ``key`` is a surrogate key. Set ``has_copies`` to use
    a source table with duplicate rows directly; it is deduplicated on the selected columns.
    """

    rows: DataFrame
    key: str
    natural_key: str | None = None
    has_copies: bool = False

    @property
    def attributes(self) -> list[str]:
        return columns_except(self.rows, self.key)

    def playing(self, role: str) -> "Dimension":
        """Return a role-playing dimension with columns prefixed by ``<role>_``, so a star schema can reuse it."""
        column_mapping = {name: f"{role}_{name}" for name in self.rows.columns}
        renamed_df = self.rows.withColumnsRenamed(column_mapping)
        return replace(
            self,
            rows=renamed_df,
            key=column_mapping[self.key],
            natural_key=column_mapping.get(self.natural_key),
        )


@dataclass(frozen=True)
class Star:
    """A star schema: a fact table and its dimensions, keyed by foreign key column.

    Each foreign key is in the fact table or, for a snowflake schema, in a dimension listed earlier.
    """

    fact: DataFrame
    dimensions: Mapping[str, Dimension]

    def select(self, *columns: str) -> DataFrame:
        """Return one row per fact row, joining only the dimensions required by ``columns``.

        Attributes are null when a fact row has no matching dimension row.
        """
        unresolved_columns = set(columns) - set(self.fact.columns)
        required_joins = {}
        for foreign_key, dimension in reversed(self.dimensions.items()):
            attributes = [
                name for name in dimension.attributes if name in unresolved_columns
            ]
            if attributes:
                required_joins[foreign_key] = attributes
                unresolved_columns = (unresolved_columns - set(attributes)) | (
                    {foreign_key} - set(self.fact.columns)
                )
        if unresolved_columns:
            raise ValueError(
                f"Neither the fact nor a dimension has the columns {sorted(unresolved_columns)}."
            )

        df = self.fact
        for foreign_key, attributes in reversed(required_joins.items()):
            dimension = self.dimensions[foreign_key]
            dimension_df = dimension.rows.select(
                col(dimension.key).alias(foreign_key), *attributes
            )
            df = df.join(
                dimension_df.distinct() if dimension.has_copies else dimension_df,
                foreign_key,
                "left",
            )
        return df.select(*dict.fromkeys(columns))
