"""Helpers for shuffling row keys instead of full texts, and for aggregating skewed groups."""

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    from_json,
    inline,
    isnull,
    lit,
    make_valid_utf8,
    pmod,
    struct,
    xxhash64,
)

from martwright.functions.columns import ColumnNames, alias_columns, as_list
from martwright.operators.skew import hint_shuffle_join, join_lookup
from martwright.session import get_shuffle_partitions


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(col(column), lit(""))).alias(column)


def row_key() -> Column:
    """Build a ``key`` from ``doc_id`` and a row hash, to distinguish documents with duplicate or null ids."""
    fingerprint = xxhash64(struct("*").cast("string"), isnull("text"))
    # Match the type of a key read back from storage. A mismatch would add a second shuffle to joins on it.
    return (
        struct("doc_id", fingerprint)
        .cast("STRUCT<doc_id LONG, fingerprint LONG>")
        .alias("key")
    )


def deduplicate_by_key(docs: DataFrame) -> DataFrame:
    """Return distinct rows as a ``key`` and a ``document`` struct. A join on the key reuses this shuffle."""
    return docs.select(row_key(), struct("*").alias("document")).dropDuplicates(["key"])


def filter_by_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the full matching row of ``docs`` for each row of ``keys``, shuffling each text only once."""
    return (
        deduplicate_by_key(docs)
        .join(hint_shuffle_join(keys.select("key")), "key")
        .select("document.*")
    )


def with_group_aggregates(
    df: DataFrame, key: ColumnNames, salt_by: ColumnNames, **aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row, using a salted join to handle skewed groups.

    Groups are pre-aggregated. Rows are salted by ``salt_by``, which must distinguish the rows of a group,
    and the aggregates are replicated once per salt value present. ``df`` is scanned twice.
    """
    key = as_list(key)
    salt = pmod(
        xxhash64(*as_list(salt_by)), lit(get_shuffle_partitions(df.sparkSession))
    )
    salted = df.withColumn("_salt", salt.cast("int"))
    groups = salted.groupBy(*key).agg(
        *alias_columns(aggregates), collect_set("_salt").alias("_salt")
    )
    replicated = hint_shuffle_join(groups.withColumn("_salt", explode("_salt")))
    return join_lookup(salted, replicated, [*key, "_salt"], "inner").drop("_salt")


def create_literal_table(
    spark: SparkSession, rows: Iterable[Mapping[str, object]], schema: str
) -> DataFrame:
    """Build a DataFrame of job parameters from a JSON literal, using the given DDL ``schema``."""
    parsed = from_json(lit(json.dumps(list(rows))), f"ARRAY<STRUCT<{schema}>>")
    return spark.range(1, numPartitions=1).select(inline(parsed))
