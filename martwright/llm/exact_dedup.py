"""Exact deduplication using content-defined chunking.

Each text is split at content-defined boundaries, and each chunk is identified by a digest. The distinct
chunks are shuffled once to check for hash collisions. After that, a document is represented only by its
``recipe``: the ordered list of its chunk identifiers, about 1% of the document's size.
"""

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, monotonically_increasing_id

from martwright.errors import DataQualityError
from martwright.llm.arrays import GOLDEN_GAMMA
from martwright.llm.batches import Columns, map_batches, replace_column
from martwright.llm.rows import (
    filter_by_keys,
    row_key,
    sanitize_text,
    with_group_aggregates,
)
from martwright.storage.scratch import materialize

IGNORED_BYTES = b" \t\n\v\f\r"
SHORTEST_CHUNK = 256
USUAL_CHUNK = 1024
LONGEST_CHUNK = 8192

_WINDOW_BYTES = 8


def find_exact_duplicates(docs: DataFrame, identifier_bytes: int = 12) -> DataFrame:
    """Group documents whose text is identical after removing all ASCII whitespace.

    Returns one row per input row with ``key``, ``doc_id``, ``keep_id`` (the retained row's id), ``group_size``,
    ``kept`` and ``text_sha256`` (the hash of the text without whitespace). Each group retains the row with the
    most code points, breaking ties by smallest ``doc_id``, nulls last. Exactly one row is retained even among
    identical rows. Null, empty and blank texts form one group. Empty input returns no rows.

    On a hash collision, ``identifier_bytes`` is doubled until distinct chunks have distinct identifiers.
    """
    texts = docs.select(row_key(), sanitize_text())
    while _has_collision(texts, identifier_bytes):
        if identifier_bytes >= sha256().digest_size:
            raise DataQualityError("Two different chunks have the same SHA-256 digest.")
        identifier_bytes *= 2

    fingerprints = materialize(
        _fingerprint_texts(texts, identifier_bytes).withColumn(
            "row", monotonically_increasing_id()
        )
    )
    sort_key = expr(
        "struct(-code_points AS brevity, key.doc_id IS NULL AS lacks_id, key, row)"
    )
    grouped = with_group_aggregates(
        fingerprints, "recipe", "row", keeper=F.min(sort_key), group_size=count("*")
    )
    return grouped.selectExpr(
        "key",
        "key.doc_id",
        "keeper.key.doc_id AS keep_id",
        "group_size",
        "row = keeper.row AS kept",
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows retained by ``find_exact_duplicates``, with all their original columns."""
    return filter_by_keys(docs, find_exact_duplicates(docs).where("kept"))


def split_content_defined_chunks(content: bytes) -> Iterator[bytes]:
    """Split where a sliding-window hash falls below a threshold, so boundaries depend on content, not offset."""
    windows = np.ndarray(
        max(len(content) - _WINDOW_BYTES, 0), "<u8", content, strides=(1,)
    )
    boundaries = (
        np.flatnonzero(windows * GOLDEN_GAMMA < 2**64 // USUAL_CHUNK) + _WINDOW_BYTES
    )
    start = 0
    for end in [*boundaries.tolist(), len(content)]:
        while end - start >= SHORTEST_CHUNK:
            chunk = content[start : min(end, start + LONGEST_CHUNK)]
            start += len(chunk)
            yield chunk
    if start < len(content):
        yield content[start:]


def _has_collision(texts: DataFrame, identifier_bytes: int) -> bool:
    """Check whether distinct chunks share an identifier. Each task deduplicates its chunks before the shuffle."""

    def extract_chunks(batch: pa.RecordBatch) -> Iterator[Columns]:
        chunks = [
            chunk
            for content in _remove_whitespace(batch["text"])
            for chunk in split_content_defined_chunks(content)
        ]
        yield {
            "identifier": [_hash_chunk(chunk, identifier_bytes) for chunk in chunks],
            "chunk": chunks,
        }

    chunks = map_batches(
        texts.select("text"), extract_chunks, "identifier BINARY, chunk BINARY"
    )
    return (
        not chunks.distinct().groupBy("identifier").count().where("count > 1").isEmpty()
    )


def _fingerprint_texts(texts: DataFrame, identifier_bytes: int) -> DataFrame:
    def compute_fingerprints(column: pa.Array) -> Columns:
        contents = _remove_whitespace(column)
        return {
            "code_points": pc.utf8_length(column),
            "recipe": [
                [
                    _hash_chunk(chunk, identifier_bytes)
                    for chunk in split_content_defined_chunks(content)
                ]
                for content in contents
            ],
            "text_sha256": [sha256(content).hexdigest() for content in contents],
        }

    return replace_column(
        texts,
        "text",
        compute_fingerprints,
        "code_points LONG, recipe ARRAY<BINARY>, text_sha256 STRING",
    )


def _remove_whitespace(texts: pa.Array) -> list[bytes]:
    return [
        text.translate(None, IGNORED_BYTES)
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]


def _hash_chunk(chunk: bytes, identifier_bytes: int) -> bytes:
    return sha256(chunk).digest()[:identifier_bytes]
