"""Bridge tables that link a fact or dimension member to a multivalued dimension."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    count,
    explode_outer,
    expr,
    greatest,
    lit,
    size,
    when,
)
from pyspark.sql.types import ArrayType

from martwright.functions.columns import ColumnOrName, ColumnNames, as_column, as_list
from martwright.operators.skew import with_group_totals


def build_weighted_bridge(
    df: DataFrame,
    group_cols: ColumnNames,
    member_col: str,
    weight: ColumnOrName | None = None,
) -> DataFrame:
    """Return one row per group and distinct member, with a ``weight`` that sums to 1 within the group.

    A member's raw weight is the sum of ``weight`` over its rows, treating null, negative and non-finite
    values as 0. If ``weight`` is omitted or a group's total is 0, its members are weighted equally.

    ``member_col`` may be an array in a table with one row per group, which avoids a shuffle. A group
    with no elements links to the null member, so amounts allocated through the bridge are not lost.
    """
    group_cols = as_list(group_cols)
    if isinstance(df.schema[member_col].dataType, ArrayType):
        if weight is not None:
            raise ValueError(
                "The elements of an array share equally; explode it to give them weights."
            )
        members = df.select(*group_cols, array_distinct(member_col).alias("_members"))
        normalized_weight = 1 / greatest(size("_members"), lit(1))
        return members.select(
            *group_cols,
            explode_outer("_members").alias(member_col),
            normalized_weight.alias("weight")
        )

    raw_weight = lit(0.0) if weight is None else as_column(weight).cast("double")
    valid_weight = when(
        (raw_weight > 0) & (raw_weight < float("inf")), raw_weight
    ).otherwise(0.0)
    # Also compute scaled-down sums as a fallback for groups whose total overflows a double.
    member_weights = df.groupBy(*group_cols, member_col).agg(
        F.sum(valid_weight).alias("_weight"),
        F.sum(valid_weight / 2.0**64).alias("_scaled"),
    )
    totals = with_group_totals(
        member_weights,
        group_cols,
        _total=F.sum("_weight"),
        _scaled_total=F.sum("_scaled"),
        _members=count("*"),
    )
    normalized_weight = "IF(_total = 0, 1 / _members, IF(_total < double('inf'), _weight / _total, _scaled / _scaled_total))"
    return totals.select(
        *group_cols, member_col, expr(normalized_weight).alias("weight")
    )
