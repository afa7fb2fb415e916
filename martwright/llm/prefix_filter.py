"""Exact prefix filtering for candidate text pairs that could connect two near-duplicate clusters.

Each text's shingles are sorted in one global order, rarest first. For two texts to be similar, enough
shingles must follow their first shared one in both, so only a short prefix is needed as join keys (Xiao
et al., WWW 2008). Shingles unique to one cluster sort first and are excluded from the join. This avoids
pairing texts that only share a common passage, or that belong to the same cluster.

A text just outside a large cluster still joins with most of its members. A per-text bitmap of shingle
parity in 256 hash buckets gives a lower bound on the symmetric difference and prunes nearly all such pairs.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    count,
    expr,
    greatest,
    least,
    lit,
    pmod,
    struct,
    xxhash64,
)

from martwright.llm.arrays import run_start_mask
from martwright.llm.batches import Columns, map_groups
from martwright.llm.shingles import label_occurrences, unpack_shingles
from martwright.operators.skew import hint_shuffle_join, join_lookup
from martwright.session import get_shuffle_partitions
from martwright.storage.scratch import materialize

# Texts are hash-partitioned into blocks of about this many shingles. Shingle counts are pre-aggregated per block.
_BLOCK_SHINGLES = 1_000_000
# Texts that share a prefix shingle are salted into slices of about this size for the self-join.
_SLICE_TEXTS = 256
# Tolerance on the bounds, so that rounding error never drops a pair exactly at the threshold.
_EPSILON = 1e-9

_PARITY_COLUMNS = [f"parity_{word}" for word in range(4)]
_SHINGLE_STATS_COLUMNS = ("shingle", "first_class", "last_class", "holders")


def possible_links(
    texts: DataFrame, total_shingles: int, similarity: float
) -> DataFrame:
    """Return candidate (``node``, ``other``) pairs whose ``class`` and ``other_class`` differ, with no false negatives.

    ``texts`` has ``node``, ``class`` (the cluster id) and the packed ``shingles``. Each pair appears once.
    ``other`` is the text outside the larger cluster and may appear in many pairs. ``company`` is the size
    of the largest group of texts sharing a prefix shingle in which the pair was found.
    """
    similarity -= _EPSILON
    prefixes = materialize(_compute_prefixes(texts, total_shingles, similarity))
    per_cluster = prefixes.groupBy("shingle", "class").agg(
        count("*").alias("texts"), F.min("size").alias("size")
    )
    per_shingle = per_cluster.groupBy("shingle").agg(
        F.max(struct("texts", "class"))["class"].alias("main_class"),
        F.min("size").alias("least_size"),
        F.sum("texts").alias("company"),
        ceil(F.sum("texts") / _SLICE_TEXTS).alias("slices"),
    )
    min_overlap = similarity / (1 + similarity)
    postings = join_lookup(prefixes, per_shingle, "shingle", "inner").where(
        f"remaining >= {min_overlap} * (size + least_size)"
    )
    all_slices = expr("explode(sequence(0, slices - 1)) AS slice")
    minority_postings = postings.where("class != main_class").select(
        "shingle", all_slices, struct("*").alias("outsider")
    )
    min_gaps = " + ".join(
        [
            "own",
            "outsider.own",
            *(f"bit_count({column} ^ outsider.{column})" for column in _PARITY_COLUMNS),
        ]
    )
    return (
        postings.withColumn("slice", expr("pmod(xxhash64(node), slices)"))
        .join(hint_shuffle_join(minority_postings), ["shingle", "slice"])
        .where("class = main_class OR class > outsider.class")
        .where(
            f"least(remaining, outsider.remaining) >= {min_overlap} * (size + outsider.size)"
        )
        .where(f"{min_gaps} <= {1 - 2 * min_overlap} * (size + outsider.size)")
        .groupBy(least("node", "outsider.node"), greatest("node", "outsider.node"))
        .agg(
            expr(
                "max(struct(company, outsider.node AS other, node, class, outsider.class AS other_class)) AS pair"
            )
        )
        .select(
            "pair.node", "pair.other", "pair.company", "pair.class", "pair.other_class"
        )
    )


def _compute_prefixes(
    texts: DataFrame, total_shingles: int, similarity: float
) -> DataFrame:
    """Return each text's prefix: its rarest shingles that also occur in another cluster.

    ``remaining`` counts the text's shingles from that position on. ``own`` counts those that occur in
    no other cluster, and the parity bitmap covers the rest.
    """
    num_blocks = max(
        get_shuffle_partitions(texts.sparkSession),
        -(-total_shingles // _BLOCK_SHINGLES),
    )
    texts = texts.withColumn("block", pmod(xxhash64("node"), lit(num_blocks)))

    def compute_block_stats(block: pa.Table) -> Columns:
        sequences = _label_block_shingles(block)
        cluster_ids = np.repeat(block["class"].to_numpy(), list(map(len, sequences)))
        stats = _merge_shingle_stats(
            np.concatenate(sequences),
            cluster_ids,
            cluster_ids,
            np.ones_like(cluster_ids),
        )
        packed = _pack_by_key("part", stats["shingle"] % num_blocks, stats)
        return {
            **packed,
            "block": np.full(len(packed["part"]), block["block"][0].as_py()),
        }

    def extract_prefixes(block: pa.Table, shared: pa.Table) -> Columns:
        return _compute_block_prefixes(block, shared, similarity)

    array_fields = ", ".join(f"{name} ARRAY<LONG>" for name in _SHINGLE_STATS_COLUMNS)
    block_stats = map_groups(
        [texts], "block", compute_block_stats, f"part LONG, block LONG, {array_fields}"
    )
    shared = map_groups(
        [block_stats],
        "part",
        _find_shared_shingles,
        "block LONG, shingle ARRAY<LONG>, holders ARRAY<LONG>",
    )
    schema = ", ".join(
        f"{name} LONG"
        for name in [
            "node",
            "class",
            "size",
            "own",
            *_PARITY_COLUMNS,
            "remaining",
            "shingle",
        ]
    )
    return map_groups([texts, shared], "block", extract_prefixes, schema)


def _find_shared_shingles(part: pa.Table) -> Columns:
    """Return each block's shingles that occur in multiple clusters, with their document frequency (``holders``)."""
    stats = [_flatten_column(part, name) for name in _SHINGLE_STATS_COLUMNS]
    block_ids = np.repeat(
        part["block"].to_numpy(), pc.list_value_length(part["shingle"]).to_numpy()
    )
    totals = _merge_shingle_stats(*stats)
    positions = totals["shingle"].searchsorted(stats[0])
    is_shared = (totals["first_class"] != totals["last_class"])[positions]
    shared_stats = {
        name: totals[name][positions[is_shared]] for name in ("shingle", "holders")
    }
    return _pack_by_key("block", block_ids[is_shared], shared_stats)


def _compute_block_prefixes(
    block: pa.Table, shared: pa.Table, similarity: float
) -> Columns:
    sequences = _label_block_shingles(block)
    sizes = np.array(list(map(len, sequences)))
    shingles = np.concatenate(sequences)
    text_idx = np.repeat(np.arange(len(sizes)), sizes)
    positions = pc.index_in(
        shingles, value_set=pa.array(_flatten_column(shared, "shingle"))
    )
    doc_freq = (
        pa.array(_flatten_column(shared, "holders"))
        .take(positions)
        .fill_null(0)
        .to_numpy()
    )
    rarest_first = np.lexsort((shingles, doc_freq, text_idx))
    remaining = np.cumsum(sizes)[text_idx] - np.arange(len(text_idx))
    in_prefix = (doc_freq[rarest_first] > 0) & (
        remaining >= similarity * sizes[text_idx]
    )
    parity = np.zeros((len(_PARITY_COLUMNS), len(sizes)), np.int64)
    hashes = shingles[doc_freq > 0]
    np.bitwise_xor.at(
        parity,
        ((hashes >> 6) % len(_PARITY_COLUMNS), text_idx[doc_freq > 0]),
        1 << (hashes & 63),
    )
    return {
        **dict(zip(_PARITY_COLUMNS, parity[:, text_idx[in_prefix]])),
        "own": np.bincount(text_idx[doc_freq == 0], minlength=len(sizes))[
            text_idx[in_prefix]
        ],
        "node": block["node"].to_numpy()[text_idx[in_prefix]],
        "class": block["class"].to_numpy()[text_idx[in_prefix]],
        "size": sizes[text_idx[in_prefix]],
        "remaining": remaining[in_prefix],
        "shingle": shingles[rarest_first[in_prefix]],
    }


def _label_block_shingles(block: pa.Table) -> list[np.ndarray]:
    return [
        label_occurrences(shingles).view(np.int64)
        for shingles in unpack_shingles(block["shingles"])
    ]


def _merge_shingle_stats(*stats: np.ndarray) -> dict[str, np.ndarray]:
    """Aggregate partial statistics per shingle and return them sorted by shingle."""
    order = np.argsort(stats[0])
    starts = np.flatnonzero(run_start_mask(stats[0][order]))
    reducers = (np.minimum, np.minimum, np.maximum, np.add)
    return {
        name: reducer.reduceat(values[order], starts)
        for name, reducer, values in zip(_SHINGLE_STATS_COLUMNS, reducers, stats)
    }


def _pack_by_key(
    key_name: str, keys: np.ndarray, columns: dict[str, np.ndarray]
) -> Columns:
    """Return one row per distinct key, with an array per column. This is far cheaper to shuffle than a row per value."""
    order = np.argsort(keys, kind="stable")
    starts = np.flatnonzero(run_start_mask(keys[order]))
    offsets = np.append(starts, len(keys))
    arrays = {
        column: pa.ListArray.from_arrays(offsets, values[order])
        for column, values in columns.items()
    }
    return {key_name: keys[order[starts]], **arrays}


def _flatten_column(table: pa.Table, name: str) -> np.ndarray:
    return table[name].combine_chunks().flatten().to_numpy()
