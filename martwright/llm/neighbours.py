"""Approximate nearest neighbour search by inner product, using multi-probe cross-polytope LSH.

Every vector is indexed in one bucket per hash table. A query probes its nearest buckets in each table,
and the resulting candidates are ranked exactly. The bucket count scales with the data, and oversized
buckets are split into tiles of bounded size. The probe count is tuned on a sample of the queries.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    dense_rank,
    desc,
    explode,
    greatest,
    lit,
    size,
    xxhash64,
)

from martwright.functions.columns import union_all
from martwright.llm.arrays import positions_in_runs, positions_in_rows
from martwright.llm.batches import Columns, map_batches, map_groups
from martwright.llm.cross_polytope import CrossPolytopes
from martwright.operators.skew import broadcast_if_fits
from martwright.storage.scratch import materialize, materialize_with_metrics

_TILE_ROWS = 1024
_PROBES_PER_BATCH = 2**22
_MATCHES_SCHEMA = "query_id LONG, vec_id LONG, score DOUBLE"


def find_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    recall: float = 0.96,
    tables: int = 16,
    bucket_rows: int = 256,
    tuning_queries: int = 128,
    seed: int = 0,
) -> DataFrame:
    """Find each query's approximate top ``k`` vectors by inner product, excluding the vector with the same id.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Returns ``query_id``, a
    1-based ``rank``, ``vec_id`` and the exact ``score`` in double precision. Ties go to the smaller id.

    Up to ``tuning_queries`` queries are also run by brute force, and the probe count is tuned to reach
    the target ``recall`` on them. Queries with fewer than ``k`` results are retried with more probes
    until they have ``k`` or every bucket has been probed.

    Rows are dropped if their id is null, or their vector is null, empty, zero, or has a null or
    non-finite component. Shorter vectors are zero-padded. Rows are deduplicated by id, keeping the
    lexicographically greatest vector. Returns no rows if there are no valid vectors or queries.
    """
    metrics = {"rows": count("*"), "dimensions": F.max(size("embedding"))}
    vectors, vector_stats = materialize_with_metrics(
        _limit_duplicate_vectors(_filter_valid_vectors(vectors), k), **metrics
    )
    queries, query_stats = materialize_with_metrics(
        _filter_valid_vectors(queries), **metrics
    )
    if not vector_stats["rows"] or not query_stats["rows"]:
        return _rank_top_k(
            queries.selectExpr("vec_id AS query_id", "vec_id", "0D AS score").limit(0),
            k,
        )

    dimensions = max(vector_stats["dimensions"], query_stats["dimensions"])
    hashing = CrossPolytopes.of(
        dimensions, tables, -(-vector_stats["rows"] // bucket_rows), seed
    )
    index = _LshIndex(
        materialize(_assign_buckets(vectors, hashing, dimensions, 1)),
        hashing,
        dimensions,
        k,
    )
    probes = index.probes_for(
        queries.orderBy(xxhash64("vec_id"), "vec_id").limit(tuning_queries), recall
    )

    results = []
    while True:
        matches = materialize(index.search(queries, probes))
        completed_ids = matches.where(col("rank") == k).select("query_id")
        queries = queries.join(
            completed_ids.selectExpr("query_id AS vec_id"), "vec_id", "left_anti"
        )
        if probes == hashing.buckets or queries.isEmpty():
            return union_all([*results, matches])
        results.append(matches.join(completed_ids, "query_id", "left_semi"))
        probes = min(probes * 8, hashing.buckets)


@dataclass(frozen=True)
class _LshIndex:
    """An LSH index whose ``entries`` hold each vector with its bucket in every hash table."""

    entries: DataFrame
    hashing: CrossPolytopes
    dimensions: int
    k: int

    def probes_for(self, sample: DataFrame, recall: float) -> int:
        """Return the number of probes per table needed to reach ``recall`` on a bounded sample of queries."""
        queries = sample.toArrow()
        rank_batch = partial(_compute_exact_top_k, self.dimensions, self.k, queries)
        matches = map_batches(
            self.entries.drop("buckets"),
            lambda batch: [rank_batch(batch)],
            _MATCHES_SCHEMA,
        )
        ground_truth = self.entries.join(
            broadcast(_rank_top_k(matches, self.k)), "vec_id"
        ).select("query_id", "buckets")
        ground_truth, matrix, probes = (
            ground_truth.collect(),
            _to_matrix(queries["embedding"], self.dimensions),
            1,
        )
        if (
            max(Counter(row.query_id for row in ground_truth).values(), default=0)
            < self.k
        ):
            return self.hashing.buckets
        while probes < self.hashing.buckets:
            probed = dict(
                zip(
                    queries["vec_id"].to_pylist(),
                    self.hashing.nearest_buckets(matrix, probes),
                )
            )
            if sum(
                np.isin(probed[query], buckets).any() for query, buckets in ground_truth
            ) >= recall * len(ground_truth):
                break
            probes += probes // 4 + 1
        return min(probes, self.hashing.buckets)

    def search(self, queries: DataFrame, probes: int) -> DataFrame:
        """Rank each query's candidates. Within a bucket, every query slice is scored against every vector slice."""
        query_buckets = materialize(
            _assign_buckets(queries, self.hashing, self.dimensions, probes)
        )
        sides = {"query": query_buckets, "vector": self.entries}
        sides = {
            side: df.withColumn("bucket", explode("buckets")).drop("buckets")
            for side, df in sides.items()
        }
        bucket_entries = union_all(
            df.select("bucket", lit(1).alias(side)) for side, df in sides.items()
        )
        slice_counts = [
            greatest(ceil(count(side) / _TILE_ROWS), lit(1)).alias(side)
            for side in sides
        ]
        skewed_buckets = broadcast_if_fits(
            bucket_entries.groupBy("bucket")
            .agg(*slice_counts)
            .where("query > 1 OR vector > 1")
        )

        def assign_tiles(side: str, other_side: str) -> DataFrame:
            own_slice = f"pmod(xxhash64(vec_id), coalesce({side}, 1)) AS {side}_slice"
            other_slices = f"explode(sequence(0L, coalesce({other_side}, 1) - 1)) AS {other_side}_slice"
            df = sides[side].join(skewed_buckets, "bucket", "left")
            return df.selectExpr(
                "vec_id", "embedding", "bucket", own_slice, other_slices
            )

        tile_keys = ["bucket", "query_slice", "vector_slice"]
        rank_tile = partial(_compute_exact_top_k, self.dimensions, self.k)
        matches = map_groups(
            [assign_tiles("query", "vector"), assign_tiles("vector", "query")],
            tile_keys,
            rank_tile,
            _MATCHES_SCHEMA,
        )
        return _rank_top_k(matches, self.k)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = "forall(embedding, x -> coalesce(abs(x) < double('inf'), false))"
    return (
        vectors.selectExpr("CAST(vec_id AS LONG) AS vec_id", "embedding")
        .where(f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x != 0)")
        .groupBy("vec_id")
        .agg(F.max("embedding").alias("embedding"))
    )


def _limit_duplicate_vectors(vectors: DataFrame, k: int) -> DataFrame:
    """Keep the ``k + 1`` smallest ids per distinct vector.

    Identical vectors always tie, so larger ids are never returned. The extra id allows for excluding the query's own.
    """
    row_number = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    return (
        vectors.withColumn("copy", row_number).where(col("copy") <= k + 1).drop("copy")
    )


def _assign_buckets(
    vectors: DataFrame, hashing: CrossPolytopes, dimensions: int, probes: int
) -> DataFrame:
    def hash_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        chunk_size = max(_PROBES_PER_BATCH // (probes * hashing.tables), 1)
        for chunk in (
            batch.slice(start, chunk_size)
            for start in range(0, batch.num_rows, chunk_size)
        ):
            buckets = hashing.nearest_buckets(
                _to_matrix(chunk["embedding"], dimensions), probes
            )
            yield {
                "vec_id": chunk["vec_id"],
                "embedding": chunk["embedding"],
                "buckets": list(buckets),
            }

    embedding_type = vectors.schema["embedding"].dataType.simpleString()
    return map_batches(
        vectors,
        hash_batch,
        f"vec_id LONG, embedding {embedding_type}, buckets ARRAY<LONG>",
    )


def _rank_top_k(matches: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` distinct matches per query. A pair found in several tables gets the same score and rank."""
    rank = dense_rank().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return (
        matches.select("query_id", rank.alias("rank"), "vec_id", "score")
        .where(col("rank") <= k)
        .distinct()
    )


def _compute_exact_top_k(
    dimensions: int, k: int, queries: pa.Table, vectors: pa.Table | pa.RecordBatch
) -> Columns:
    """Compute the exact top ``k`` among ``vectors`` for each query.

    Matrix multiplication rounds differently across tiles, so it is only used to select candidates. Their
    scores are then summed in component order to make them deterministic.
    """
    if not queries.num_rows or not vectors.num_rows:
        return {"query_id": [], "vec_id": [], "score": []}
    query_ids = queries["vec_id"].to_numpy()
    vec_ids = vectors["vec_id"].to_numpy()
    left = _to_matrix(queries["embedding"], dimensions)
    right = _to_matrix(vectors["embedding"], dimensions)
    is_not_self = query_ids[:, None] != vec_ids
    approx_scores = np.where(is_not_self, left @ right.T, -np.inf)
    kth = min(k, len(vec_ids))
    tolerance = (
        4
        * dimensions
        * np.finfo(float).eps
        * np.abs(left).sum(axis=1)
        * np.abs(right).max()
    )
    query_idx, vec_idx = np.nonzero(
        is_not_self
        & (
            approx_scores
            >= (np.partition(approx_scores, -kth)[:, -kth] - tolerance)[:, None]
        )
    )

    scores = np.zeros(len(query_idx))
    for left_component, right_component in zip(left.T, right.T):
        scores += left_component[query_idx] * right_component[vec_idx]
    order = np.lexsort((vec_ids[vec_idx], -scores, query_idx))
    top_k = order[positions_in_runs(query_idx[order]) < k]
    return {
        "query_id": query_ids[query_idx[top_k]],
        "vec_id": vec_ids[vec_idx[top_k]],
        "score": scores[top_k],
    }


def _to_matrix(column: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lengths = column.value_lengths().to_numpy()
    values = column.flatten().to_numpy()
    if len(values) == len(column) * dimensions:
        return values.astype(float).reshape(-1, dimensions)
    matrix = np.zeros((len(column), dimensions))
    matrix[np.repeat(np.arange(len(column)), lengths), positions_in_rows(lengths)] = (
        values
    )
    return matrix
