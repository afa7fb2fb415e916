"""Store the token ids of a corpus as a single ordered, Huffman-coded stream.

A token directory contains two Parquet tables. ``stream`` has one row per document, in files sorted by
``doc_id``: its global token offset ``start``, ``n_tokens``, the encoded ``bits``, and the bit offsets of
its blocks as ``checkpoints``. ``codebook`` holds the code length of every id, which defines a canonical
Huffman code. It is written last, so its presence marks a complete write. Parquet is only the container:
it lets Spark commit the files safely on any store, and lets readers skip to a ``doc_id`` or ``start``.
"""

from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit, spark_partition_id

from martwright.llm.arrays import TOKEN_ID_DTYPE, lengths_to_offsets, unpack_token_ids
from martwright.llm.batches import Columns, map_batches
from martwright.llm.huffman import Codebook, compute_code_lengths
from martwright.llm.rows import create_literal_table
from martwright.session import get_shuffle_partitions
from martwright.storage.scratch import materialize, scratch_scope

_CODEBOOK_SCHEMA = "block_tokens INT, ids ARRAY<LONG>, lengths ARRAY<INT>"
_STREAM_SCHEMA = (
    "doc_id LONG, start LONG, n_tokens LONG, checkpoints ARRAY<LONG>, bits BINARY"
)


@scratch_scope()
def write_token_files(
    encoded: DataFrame,
    path: str,
    end_id: int | None = None,
    max_bits: int = 18,
    block_tokens: int = 256,
    shard_tokens: int = 2**26,
) -> None:
    """Write each document's packed ``ids``, followed by ``end_id`` if given, to a new directory.

    The codebook is built from corpus-wide token frequencies. Documents are encoded before sorting, so
    only compressed data is shuffled. Null ``ids`` are treated as empty. Rows with a null ``doc_id`` sort
    last, and rows with a duplicate ``doc_id`` are all written, ordered by the CRC-32 of their ids. Empty
    input produces files with no rows. Other columns are not stored.
    """
    end_marker = b"" if end_id is None else np.array(end_id, TOKEN_ID_DTYPE).tobytes()
    documents = encoded.select(
        "doc_id", concat(coalesce("ids", lit(b"")), lit(end_marker)).alias("ids")
    )
    documents = documents.selectExpr(
        """struct(doc_id IS NULL AS lacks_id, coalesce(CAST(doc_id AS LONG), 0) AS doc_id,
                  crc32(ids) AS checksum, monotonically_increasing_id() AS row) AS place""",
        f"octet_length(ids) DIV {TOKEN_ID_DTYPE.itemsize} AS n_tokens",
        "ids",
    )
    documents = materialize(documents, compression="zstd")

    ids, counts = _count_token_ids(documents)
    codebook = Codebook(ids, compute_code_lengths(counts, max_bits), block_tokens)
    num_shards = max(
        get_shuffle_partitions(encoded.sparkSession),
        -(-int(counts.sum()) // shard_tokens),
    )
    _build_sorted_stream(documents, codebook, num_shards).write.parquet(
        f"{path}/stream", compression="none"
    )
    header = {
        "block_tokens": block_tokens,
        "ids": codebook.ids.tolist(),
        "lengths": codebook.lengths.tolist(),
    }
    create_literal_table(
        encoded.sparkSession, [header], _CODEBOOK_SCHEMA
    ).write.parquet(f"{path}/codebook")


def read_token_files(
    spark: SparkSession, path: str, predicate: str = "true"
) -> DataFrame:
    """Read ``doc_id``, ``start``, ``n_tokens`` and packed ``ids``, applying ``predicate`` before decoding."""
    header = spark.read.schema(_CODEBOOK_SCHEMA).parquet(f"{path}/codebook").first()
    codebook = Codebook(
        np.array(header.ids, int), np.array(header.lengths, int), header.block_tokens
    )

    def decode_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        ids = codebook.decode(
            batch["bits"], batch["checkpoints"], batch["n_tokens"].to_numpy()
        )
        yield {
            "doc_id": batch["doc_id"],
            "start": batch["start"],
            "n_tokens": batch["n_tokens"],
            "ids": ids,
        }

    stream = (
        spark.read.schema(_STREAM_SCHEMA).parquet(f"{path}/stream").where(predicate)
    )
    return map_batches(
        stream, decode_batch, "doc_id LONG, start LONG, n_tokens LONG, ids BINARY"
    )


def _count_token_ids(documents: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Collect the distinct token ids and their counts. The result is bounded by the vocabulary size."""

    def count_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        counts = np.bincount(unpack_token_ids(batch["ids"])[0])
        yield {"id": np.flatnonzero(counts), "uses": counts[counts > 0]}

    totals = (
        map_batches(documents.select("ids"), count_batch, "id LONG, uses LONG")
        .groupBy("id")
        .sum("uses")
    )
    return tuple(np.array(sorted(totals.collect()), np.int64).reshape(-1, 2).T)


def _build_sorted_stream(
    documents: DataFrame, codebook: Codebook, num_shards: int
) -> DataFrame:
    """Build the stream with one partition per shard. The shard layout uses only sort keys and token counts."""
    ranges = documents.select("place", "n_tokens").repartitionByRange(
        num_shards, "place"
    )
    ranges = ranges.withColumn("shard", spark_partition_id()).groupBy("shard")
    layout = sorted(
        ranges.agg(F.min("place"), F.sum("n_tokens")).drop("shard").collect()
    )
    lower_bounds = [tuple(min_key) for min_key, _ in layout]
    shard_offsets = lengths_to_offsets([num_tokens for _, num_tokens in layout])

    def encode_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        bits, checkpoints = codebook.encode(batch["ids"])
        sort_keys = batch["place"].to_pylist()
        shard_ids = [
            bisect_right(lower_bounds, tuple(sort_key.values())) - 1
            for sort_key in sort_keys
        ]
        yield {
            "shard": shard_ids,
            "place": sort_keys,
            "doc_id": [
                None if sort_key["lacks_id"] else sort_key["doc_id"]
                for sort_key in sort_keys
            ],
            "start": shard_offsets[shard_ids],
            "n_tokens": batch["n_tokens"],
            "checkpoints": checkpoints,
            "bits": bits,
        }

    sort_key_type = documents.schema["place"].dataType.simpleString()
    stream = map_batches(
        documents, encode_batch, f"shard INT, place {sort_key_type}, {_STREAM_SCHEMA}"
    )
    preceding_window = (
        Window.partitionBy("shard")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    start = col("start") + coalesce(F.sum("n_tokens").over(preceding_window), lit(0))
    return (
        stream.repartitionById(max(len(layout), 1), "shard")
        .withColumn("start", start)
        .drop("shard", "place")
    )
