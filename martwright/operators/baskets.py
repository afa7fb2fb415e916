"""Market-basket analysis: co-occurrence counts and lift for item pairs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    size,
    sort_array,
)

from martwright.operators.ordered import order_within_key, running_count
from martwright.operators.skew import broadcast_if_fits, join_lookup
from martwright.session import get_shuffle_partitions
from martwright.storage.scratch import materialize

# Approximate upper bound on the number of items collected into a single row.
LARGE_BASKET_THRESHOLD = 256


def pair_affinity(
    df: DataFrame,
    basket_col: str,
    item_col: str,
    min_baskets: int,
    large_basket_threshold: int = LARGE_BASKET_THRESHOLD,
) -> DataFrame:
    """Compute exact counts and lift for item pairs that co-occur in at least ``min_baskets`` baskets.

    Returns ``item`` (the smaller of the pair), ``other_item``, ``pair_baskets``, ``item_baskets``,
    ``other_item_baskets`` and ``lift``. Items below the minimum support are dropped before pairs are
    generated, and most candidate pairs from large baskets are pruned.
    """
    basket_items = materialize(
        df.selectExpr(f"`{basket_col}` AS basket", f"`{item_col}` AS item")
        .dropna()
        .distinct()
    )
    basket_sizes = basket_items.groupBy("basket").agg(count("*").alias("size"))
    basket_count, max_basket_size = basket_sizes.agg(count("*"), F.max("size")).first()
    support = basket_items.groupBy("item").agg(count("*").alias("item_baskets"))
    support = broadcast_if_fits(support.where(col("item_baskets") >= min_baskets))
    frequent_items = join_lookup(basket_items, support, "item", "left_semi")

    if (max_basket_size or 0) <= large_basket_threshold:
        pair_counts = _count(_generate_small_basket_pairs(frequent_items))
    else:
        large_basket_sizes = broadcast_if_fits(
            basket_sizes.where(col("size") > large_basket_threshold)
        )
        pair_counts = _count_pairs_with_large_baskets(
            frequent_items, large_basket_sizes, min_baskets, large_basket_threshold
        )
    pairs = join_lookup(
        pair_counts.where(col("pair_baskets") >= min_baskets), support, "item"
    )
    pairs = join_lookup(
        pairs, support.toDF("other_item", "other_item_baskets"), "other_item"
    )
    support_product = col("item_baskets").cast("double") * col("other_item_baskets")
    return pairs.withColumn(
        "lift", col("pair_baskets") * float(basket_count) / support_product
    )


def _count(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("item", "other_item").agg(count("*").alias("pair_baskets"))


def _generate_small_basket_pairs(basket_items: DataFrame) -> DataFrame:
    return (
        basket_items.groupBy("basket")
        .agg(sort_array(collect_list("item")).alias("items"))
        .selectExpr("items", "posexplode(items) AS (position, item)")
        .selectExpr(
            "item", "explode(slice(items, position + 2, size(items))) AS other_item"
        )
    )


def _count_pairs_with_large_baskets(
    basket_items: DataFrame,
    large_basket_sizes: DataFrame,
    min_baskets: int,
    chunk_size: int,
) -> DataFrame:
    """Count pairs with prefix filtering, skipping up to ``min_baskets - 1`` of each item's largest baskets.

    A pair with minimum support is still generated from the smallest basket it shares, so a few huge
    baskets generate no pairs at all. The skipped baskets are then checked for the candidate pairs only.
    """
    large_basket_items = join_lookup(
        basket_items, large_basket_sizes, "basket", "inner"
    ).withColumn("_largest_first", -col("size"))
    ranked = materialize(
        order_within_key(large_basket_items, "item", ["_largest_first", "basket"])
        .scan(rank=running_count())
        .rows()
    )
    small_basket_items = join_lookup(
        basket_items, large_basket_sizes, "basket", "left_anti"
    )
    prefix_items = ranked.where(col("rank") >= min_baskets)
    candidate_counts = materialize(
        _count(
            _generate_small_basket_pairs(small_basket_items).unionByName(
                _generate_tiled_pairs(prefix_items, chunk_size)
            )
        )
    )

    skipped_baskets = (
        ranked.where(col("rank") < min_baskets)
        .groupBy("item")
        .agg(collect_list("basket").alias("own"))
    )
    unchecked_baskets = expr(
        "array_union(coalesce(own, array()), coalesce(others, array()))"
    )
    pairs_to_check = (
        join_lookup(
            join_lookup(candidate_counts, skipped_baskets, "item"),
            skipped_baskets.toDF("other_item", "others"),
            "other_item",
        )
        .where(col("pair_baskets") + size(unchecked_baskets) >= min_baskets)
        .select("item", "other_item", explode(unchecked_baskets).alias("basket"))
    )
    memberships = ranked.select("basket", "item")
    verified_pairs = pairs_to_check.join(
        memberships, ["basket", "item"], "left_semi"
    ).join(
        memberships.toDF("basket", "other_item"), ["basket", "other_item"], "left_semi"
    )
    partial_counts = candidate_counts.unionByName(_count(verified_pairs))
    return partial_counts.groupBy("item", "other_item").agg(
        F.sum("pair_baskets").alias("pair_baskets")
    )


def _generate_tiled_pairs(basket_items: DataFrame, chunk_size: int) -> DataFrame:
    """Split large baskets into chunks and pair the chunks to distribute each basket across many tasks."""
    chunks = (
        basket_items.withColumn("chunks", ceil(col("size") / chunk_size))
        .groupBy("basket", "chunks", expr("pmod(xxhash64(item), chunks) AS chunk"))
        .agg(collect_list("item").alias("items"))
    )
    return (
        chunks.withColumn("other_chunk", expr("explode(sequence(chunk, chunks - 1))"))
        .join(
            chunks.selectExpr("basket", "chunk AS other_chunk", "items AS others"),
            ["basket", "other_chunk"],
        )
        .repartition(
            get_shuffle_partitions(basket_items.sparkSession),
            "basket",
            "chunk",
            "other_chunk",
        )
        .withColumn("one", explode("items"))
        .withColumn("other", explode("others"))
        .where("chunk < other_chunk OR one < other")
        .selectExpr("least(one, other) AS item", "greatest(one, other) AS other_item")
    )
