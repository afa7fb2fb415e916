"""Near-duplicate detection with Order MinHash, verified by banded alignment.

The similarity of two texts is the fraction of matches in the best alignment of their word shingles,
with unmatched shingles counted as gaps. It equals Jaccard similarity when passages are in the same order,
and drops when they are reordered. Clusters (``class`` columns) are the connected components of similar pairs.

Texts that share a signature form a bucket. Each is aligned only with the bucket's leader, the text with
the most collisions, so a bucket of any size costs one alignment per member. Members of larger buckets
may also be similar to one another; an exact prefix filter finds those edges where the texts are not
already connected through leaders. No bucket is capped or skipped.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
)
from xxhash import xxh3_128_digest

from martwright.llm.batches import Columns, map_batches, replace_column
from martwright.llm.prefix_filter import possible_links
from martwright.llm.rows import (
    filter_by_keys,
    row_key,
    sanitize_text,
    with_group_aggregates,
)
from martwright.llm.shingles import (
    SHINGLE_DTYPE,
    are_similar,
    order_min_hash,
    compute_shingle_sequences,
    compute_num_tables,
    unpack_shingles,
)
from martwright.operators.identity import connected_components
from martwright.operators.skew import hint_shuffle_join, join_lookup
from martwright.session import get_shuffle_partitions
from martwright.storage.scratch import materialize, materialize_with_metrics, release

# A text's candidate pairs are salted into one slice per this many bucket collisions.
_CANDIDATES_PER_SLICE = 256


def find_near_duplicates(
    docs: DataFrame,
    similarity: float = 0.8,
    shingle_words: int = 5,
    samples: int = 4,
    miss_rate: float = 1e-4,
) -> DataFrame:
    """Cluster near duplicates and return each row's ``key``, ``doc_id``, ``class_id``, ``class_size`` and ``kept``.

    ``class_id`` is the cluster's smallest ``doc_id`` (nulls last), and that row is marked as kept; if it
    has exact duplicates, only one copy is. Matching ignores case and whitespace type. A text shorter than
    ``shingle_words`` words matches only texts with the same words, so null, empty and blank texts form
    one cluster. Empty input returns no rows.

    Each signature holds ``samples`` shingles. The number of signatures is chosen so that a pair exactly at
    the threshold, with passages in the same order, shares none with probability below ``miss_rate``.
    """
    texts = docs.select(row_key(), sanitize_text())
    sketches = _compute_sketches(
        texts,
        shingle_words,
        compute_num_tables(similarity, samples, miss_rate),
        samples,
    )
    candidates = _find_candidates(sketches.where("row = node"))
    sequences = _shingle_candidates(texts, candidates, shingle_words)
    clusters = connected_components(
        _verify_pairs(_pair_with_bucket_leaders(candidates), sequences, similarity),
        "node",
        "other",
    )
    merged = connected_components(
        _find_cross_cluster_edges(clusters, sequences, similarity),
        "class",
        "other_class",
    )
    release(candidates, sequences)

    precedence = expr("struct(key.doc_id IS NULL AS lacks_id, key, row)")
    labeled = join_lookup(sketches, clusters, "node").selectExpr(
        "key", "row", "coalesce(component, node) AS node"
    )
    labeled = join_lookup(labeled, merged, "node").selectExpr(
        "key", "row", "coalesce(component, node) AS class"
    )
    labeled = with_group_aggregates(
        labeled, "class", "row", keeper=F.min(precedence), class_size=count("*")
    )
    return labeled.selectExpr(
        "key",
        "key.doc_id",
        "keeper.key.doc_id AS class_id",
        "class_size",
        "row = keeper.row AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Return the one row per cluster that ``find_near_duplicates`` keeps, with all its columns."""
    return filter_by_keys(
        docs, find_near_duplicates(docs, similarity, shingle_words).where("kept")
    )


def attach_pair_shingles(pairs: DataFrame, sequences: DataFrame) -> DataFrame:
    """Add the ``shingles`` of each pair's ``node`` and the ``other_shingles`` of its ``other``.

    ``other`` is a skewed join key: one text may pair with a whole cluster. Its pairs are salted by collision count
    (``company``) into at most one ``slice`` per shuffle partition, and its shingles are replicated to each slice.
    """
    num_slices = least(
        ceil(col("company") / _CANDIDATES_PER_SLICE),
        lit(get_shuffle_partitions(pairs.sparkSession)),
    )
    # A non-nullable slice leaves Spark no null filter to push down, so both uses of the pairs reuse the same shuffles.
    pairs = pairs.withColumn(
        "slice", coalesce(pmod(xxhash64("node"), num_slices), lit(0))
    )
    node_shingles = hint_shuffle_join(sequences.select("node", "shingles"))
    other_shingles = (
        pairs.groupBy(col("other").alias("node"))
        .agg(collect_set("slice").alias("slices"))
        .join(node_shingles, "node")
        .selectExpr(
            "node AS other", "explode(slices) AS slice", "shingles AS other_shingles"
        )
    )
    return pairs.join(node_shingles, "node").join(
        hint_shuffle_join(other_shingles), ["other", "slice"]
    )


def _compute_sketches(
    texts: DataFrame, shingle_words: int, tables: int, samples: int
) -> DataFrame:
    """Assign row ids and compute signatures. Rows with identical shingles share a ``node``, their smallest row id."""

    def sketch_texts(column: pa.Array) -> Columns:
        sequences = compute_shingle_sequences(column, shingle_words)
        return {
            "digest": [xxh3_128_digest(shingles.tobytes()) for shingles in sequences],
            "signatures": [
                order_min_hash(shingles, tables, samples) for shingles in sequences
            ],
        }

    sketches = replace_column(
        texts, "text", sketch_texts, "digest BINARY, signatures ARRAY<LONG>"
    )
    sketches = materialize(sketches.withColumn("row", monotonically_increasing_id()))
    with_nodes = materialize(
        with_group_aggregates(sketches, "digest", "row", node=F.min("row")).drop(
            "digest"
        )
    )
    release(sketches)
    return with_nodes


def _find_candidates(nodes: DataFrame) -> DataFrame:
    """Return each ``node`` that shares ``buckets`` with others, with its total collision count in ``company``.

    ``is_crowded`` is true if any of those buckets has more than two members.
    """
    entries = nodes.select("node", explode("signatures").alias("bucket"))
    collisions = with_group_aggregates(
        entries, "bucket", "node", company=count("*") - 1
    ).where("company > 0")
    per_node = collisions.groupBy("node").agg(
        expr("collect_list(bucket) AS buckets"),
        expr("sum(company) AS company"),
        expr("max(company) > 1 AS is_crowded"),
    )
    return materialize(per_node.join(nodes.select("node", "key"), "node"))


def _pair_with_bucket_leaders(candidates: DataFrame) -> DataFrame:
    """Pair each ``node`` with the leader (``other``) of each of its buckets: the member with the most collisions."""
    entries = candidates.select("node", "company", explode("buckets").alias("bucket"))
    with_leaders = with_group_aggregates(
        entries, "bucket", "node", leader=expr("max(struct(company, node AS other))")
    )
    pairs = with_leaders.select("node", "leader.*").where("node != other")
    return pairs.groupBy("node", "other").agg(F.max("company").alias("company"))


def _shingle_candidates(
    texts: DataFrame, candidates: DataFrame, shingle_words: int
) -> DataFrame:
    """Compute the packed ``shingles`` of each candidate. This is the only step that shuffles text."""

    def pack_shingles(column: pa.Array) -> Columns:
        sequences = compute_shingle_sequences(column, shingle_words)
        return {
            "shingles": [
                shingles.astype(SHINGLE_DTYPE).tobytes() for shingles in sequences
            ]
        }

    candidate_texts = texts.dropDuplicates(["key"]).join(
        hint_shuffle_join(candidates), "key"
    )
    return materialize(
        replace_column(
            candidate_texts.select("node", "is_crowded", "text"),
            "text",
            pack_shingles,
            "shingles BINARY",
        )
    )


def _verify_pairs(
    pairs: DataFrame, sequences: DataFrame, similarity: float
) -> DataFrame:
    """Return the ``pairs`` whose ``node`` and ``other`` meet the similarity threshold when aligned."""
    columns = pairs.columns

    def verify_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        sequence_pairs = zip(
            unpack_shingles(batch["shingles"]), unpack_shingles(batch["other_shingles"])
        )
        edges = batch.select(columns).filter(
            [are_similar(left, right, similarity) for left, right in sequence_pairs]
        )
        yield dict(zip(edges.column_names, edges.columns))

    return map_batches(
        attach_pair_shingles(pairs, sequences), verify_batch, pairs.schema
    )


def _find_cross_cluster_edges(
    clusters: DataFrame, sequences: DataFrame, similarity: float
) -> DataFrame:
    """Find (``class``, ``other_class``) edges between ``clusters``, using texts in buckets of more than two members.

    Texts in the same cluster are never paired, and a batch skips a cluster pair once it has found an edge for it.
    """

    def find_edges(batch: pa.RecordBatch) -> Iterator[Columns]:
        edges = set()
        cluster_pairs = zip(
            batch["class"].to_pylist(), batch["other_class"].to_pylist()
        )
        shingle_columns = unpack_shingles(batch["shingles"]), unpack_shingles(
            batch["other_shingles"]
        )
        for edge, left, right in zip(cluster_pairs, *shingle_columns):
            if edge not in edges and are_similar(left, right, similarity):
                edges.add(edge)
        yield {
            "class": [src for src, _ in edges],
            "other_class": [dst for _, dst in edges],
        }

    candidates = sequences.where("is_crowded").join(clusters, "node", "left")
    candidates = candidates.selectExpr(
        "node", "coalesce(component, node) AS class", "shingles"
    )
    candidates, metrics = materialize_with_metrics(
        candidates, size=F.sum(octet_length("shingles"))
    )
    pairs = possible_links(
        candidates, (metrics["size"] or 0) // SHINGLE_DTYPE.itemsize, similarity
    )
    return map_batches(
        attach_pair_shingles(pairs, candidates),
        find_edges,
        "class LONG, other_class LONG",
    )
