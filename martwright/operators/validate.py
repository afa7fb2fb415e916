"""Database-style constraints that Parquet does not enforce, and cross-table data quality checks."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    inline,
    least,
    lit,
    size,
    struct,
)

from martwright.errors import DataQualityError
from martwright.functions.columns import (
    ColumnNames,
    as_list,
    matching_condition_names,
    union_all,
)
from martwright.operators.intervals import IS_NOT_EMPTY, VALID_FROM, VALID_TO
from martwright.operators.load import FAILED_RULES
from martwright.operators.ordered import order_within_key, running_max
from martwright.operators.skew import broadcast_if_fits, join_lookup, find_missing_keys


@dataclass(frozen=True)
class NotNull:
    """Require a column to be non-null."""

    column: str

    def flag(self, df: DataFrame, source_df: DataFrame, flag_col: str) -> DataFrame:
        return df.withColumn(flag_col, col(self.column).isNull())


@dataclass(frozen=True)
class Check:
    """Require a SQL condition to be true or null, as in a CHECK constraint."""

    condition: str

    def flag(self, df: DataFrame, source_df: DataFrame, flag_col: str) -> DataFrame:
        return df.withColumn(flag_col, ~expr(self.condition))


@dataclass(frozen=True)
class Unique:
    """Require a key to be unique. Keys containing a null pass."""

    key: ColumnNames

    def flag(self, df: DataFrame, source_df: DataFrame, flag_col: str) -> DataFrame:
        return _flag_keys(
            df, _find_duplicate_keys(source_df, self.key).dropna(), flag_col
        )


@dataclass(frozen=True)
class ForeignKey:
    """Require a key to exist in ``parent`` under the same column names. Keys containing a null pass."""

    key: ColumnNames
    parent: DataFrame

    def flag(self, df: DataFrame, source_df: DataFrame, flag_col: str) -> DataFrame:
        return _flag_keys(
            df, find_missing_keys(source_df, self.parent, self.key), flag_col
        )


Constraint = NotNull | Check | Unique | ForeignKey


class ConstraintReport(NamedTuple):
    """A per-rule summary, and the violating rows with their ``failed_rules``."""

    summary: DataFrame
    violations: DataFrame


def flag_violations(df: DataFrame, rules: Mapping[str, Constraint]) -> DataFrame:
    """Add ``failed_rules``, the sorted names of the rules that each row violates."""
    flag_cols = {name: f"_breaks_{index}" for index, name in enumerate(rules)}
    flagged = df
    for name, rule in rules.items():
        flagged = rule.flag(flagged, df, flag_cols[name])
    failed_rules = matching_condition_names(
        {name: col(flag_col) for name, flag_col in flag_cols.items()}
    )
    return flagged.select(*df.columns, failed_rules.alias(FAILED_RULES))


def check_constraints(
    df: DataFrame, rules: Mapping[str, Constraint]
) -> ConstraintReport:
    """Find the rows that violate ``rules`` and count them per rule, including rules with no violations."""
    violations = flag_violations(df, rules).where(size(FAILED_RULES) > 0)
    return ConstraintReport(
        summarize_violations(df, violations, list(rules)), violations
    )


def summarize_violations(
    df: DataFrame, violations: DataFrame, rule_names: Sequence[str]
) -> DataFrame:
    """Return ``checked_rows`` (from ``df``), ``violating_rows`` (from ``violations``) and ``passed`` per rule."""
    combined = union_all(
        [df.select(lit(True).alias("_checked")), violations.select(FAILED_RULES)]
    )
    rule_counts = [
        struct(
            lit(name).alias("rule_name"),
            count("_checked").alias("checked_rows"),
            count_if(array_contains(FAILED_RULES, name)).alias("violating_rows"),
        )
        for name in rule_names
    ]
    summary = combined.agg(array(*rule_counts).alias("_rules")).select(inline("_rules"))
    return summary.withColumn("passed", col("violating_rows") == 0)


def require_unique(df: DataFrame, grain: ColumnNames) -> None:
    """Raise ``DataQualityError`` if ``df`` is not unique at the declared grain."""
    duplicate_key = _find_duplicate_keys(df, grain).first()
    if duplicate_key is not None:
        raise DataQualityError(
            f"The grain is not unique: {duplicate_key.asDict()} occurs more than once."
        )


def check_dependency(df: DataFrame, lhs: ColumnNames, rhs: ColumnNames) -> DataFrame:
    """Return ``lhs`` values that violate the functional dependency ``lhs -> rhs``, with ``rhs_count`` and ``row_count``."""
    lhs = as_list(lhs)
    return (
        df.groupBy(*lhs, *as_list(rhs))
        .agg(count("*").alias("_rows"))
        .groupBy(*lhs)
        .agg(count("*").alias("rhs_count"), F.sum("_rows").alias("row_count"))
        .where("rhs_count > 1")
    )


def check_history(
    history: DataFrame, key: ColumnNames, tie_break: ColumnNames = ()
) -> DataFrame:
    """Check validity periods and return one row per period and ``finding``, with its ``severity``.

    - ``empty``: the period ends at or before its start. It is excluded from the other checks.
    - ``overlap``: the period starts before all earlier periods have ended.
    - ``gap``: the period starts after all earlier periods have ended. This is the only non-error finding.
    - ``several_open``: the period is one of two or more open-ended periods for the same key.
    """
    period_end = struct(
        col(VALID_TO).isNull().alias("never"), col(VALID_TO).alias("at")
    )
    periods = (
        order_within_key(
            history.where(IS_NOT_EMPTY), key, [VALID_FROM, *as_list(tie_break)]
        )
        .scan(_reach=running_max(period_end, include_own=False))
        .totals(_open=count_if(col(VALID_TO).isNull()))
        .rows()
    )
    findings = matching_condition_names(
        {
            "overlap": expr("_reach.never OR valid_from < _reach.at"),
            "gap": expr("valid_from > _reach.at"),
            "several_open": expr("valid_to IS NULL AND _open > 1"),
        }
    )
    empty_periods = history.where(f"NOT ({IS_NOT_EMPTY})").withColumn(
        "finding", lit("empty")
    )
    flagged = periods.select(
        *history.columns, explode(findings).alias("finding")
    ).unionByName(empty_periods)
    return flagged.withColumn("severity", expr("IF(finding = 'gap', 'info', 'error')"))


def reconcile(
    left: DataFrame, right: DataFrame, measures: Mapping[str, Column]
) -> DataFrame:
    """Return row counts and measure totals in exactly three rows: ``both``, ``only_left`` and ``only_right``.

    Duplicates are counted: a row that appears twice on the left and once on the right counts once in
    ``both`` and once in ``only_left``. Each measure is summed per side, and is 0 if the side has no rows.
    """
    tagged = union_all(
        [
            left.withColumn("_is_left", lit(True)),
            right.withColumn("_is_left", lit(False)),
        ]
    )
    row_counts = tagged.groupBy(*left.columns).agg(
        expr("count_if(_is_left) AS _left"), expr("count_if(NOT _is_left) AS _right")
    )
    matched = least("_left", "_right")
    side_counts = {
        "both": matched,
        "only_left": col("_left") - matched,
        "only_right": col("_right") - matched,
    }

    def aggregate_side(side: str, row_count: Column) -> Column:
        terms = {
            "row_count": row_count,
            **{name: row_count * value for name, value in measures.items()},
        }
        sums = [
            coalesce(F.sum(term), lit(0)).alias(name) for name, term in terms.items()
        ]
        return struct(lit(side).alias("side"), *sums)

    side_totals = array(
        *(aggregate_side(side, row_count) for side, row_count in side_counts.items())
    )
    return row_counts.agg(side_totals.alias("_sides")).select(inline("_sides"))


def _find_duplicate_keys(df: DataFrame, key: ColumnNames) -> DataFrame:
    return (
        df.groupBy(*as_list(key))
        .agg(count("*").alias("_rows"))
        .where("_rows > 1")
        .drop("_rows")
    )


def _flag_keys(df: DataFrame, violating_keys: DataFrame, flag_col: str) -> DataFrame:
    """Flag the rows whose key is in ``violating_keys``.

    These keys are computed from the key columns alone and are usually few enough to broadcast,
    so the wide rows rarely need a shuffle.
    """
    flags = broadcast_if_fits(violating_keys.withColumn(flag_col, lit(True)))
    return join_lookup(df, flags, violating_keys.columns)
