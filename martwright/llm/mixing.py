"""Mix data sources to target weights, in blocks of a fixed number of words.

Each source's documents are concatenated in pseudorandom order and split into numbered blocks. Each
output shard samples its slot count per source, and a source's blocks are assigned to its slots by a
pseudorandom permutation that changes every epoch. Slots are then joined to blocks by source and block
number. Planning uses only word counts; text is shuffled only when the mixture is written.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    asc_nulls_last,
    broadcast,
    col,
    collect_list,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    regexp_count,
    regexp_extract_all,
    struct,
    when,
    xxhash64,
)

from martwright.errors import DataQualityError
from martwright.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    positions_in_rows,
    mix64,
)
from martwright.llm.batches import Columns, map_batches
from martwright.llm.rows import (
    create_literal_table,
    row_key,
    deduplicate_by_key,
    sanitize_text,
)
from martwright.operators.ordered import add_row_numbers
from martwright.operators.skew import hint_shuffle_join
from martwright.storage.scratch import materialize, release

# A weight per source, or a function returning weights for the list of all sources (sorted by code point, null last).
Weights = Mapping[str | None, float] | Callable[[list[str | None]], Sequence[float]]

WORD = r"[^\x20\x09-\x0D]+"
# Every task receives the quotas of all sources, so the number of sources must be bounded.
MOST_SOURCES = 100_000

_FEISTEL_ROUNDS = 4


@dataclass(frozen=True)
class MixturePlan:
    """The assignment of document word spans to output shards and slots.

    ``documents`` has each input ``row`` with its ``key``, ``size``, ``source_size`` and its source's
    ``target``. ``spans`` has each sampled span (``words`` words from ``first_word`` of a ``row``) with
    its ``epoch``, its ``shard``, the ``slot`` in that shard and the ``offset`` in that slot's block.
    """

    docs: DataFrame
    documents: DataFrame
    spans: DataFrame

    def usage(self) -> DataFrame:
        """Return each row's ``doc_id``, ``size``, ``source_size``, ``target`` and words ``taken`` across all epochs."""
        words_taken = self.spans.groupBy("row").agg(F.sum("words").alias("taken"))
        return self.documents.join(words_taken, "row", "left").selectExpr(
            "key.doc_id", "size", "source_size", "target", "coalesce(taken, 0) AS taken"
        )

    def blocks(self) -> DataFrame:
        """Return the mixture as training blocks: ``shard``, ``slot``, ``source`` and a ``tokens`` array."""
        spans = collect_list(
            struct("shard", "slot", "offset", "first_word", "words")
        ).alias("spans")
        slice_expr = "transform(spans, s -> struct(s.shard, s.slot, s.offset, slice(tokens, s.first_word + 1, s.words)))"
        return (
            self._with_documents(self.spans.groupBy("row", "key").agg(spans))
            .withColumn("tokens", regexp_extract_all("document.text", lit(WORD), 0))
            # Referencing the tokens twice prevents Spark from re-tokenizing the text for every span.
            .selectExpr(
                "document.source", f"IF(tokens IS NULL, NULL, {slice_expr}) AS pieces"
            )
            .selectExpr(
                "source", "inline_outer(pieces) AS (shard, slot, offset, tokens)"
            )
            .groupBy("shard", "slot", "source")
            .agg(
                expr(
                    "flatten(array_sort(collect_list(struct(offset, tokens))).tokens) AS tokens"
                )
            )
        )

    def passages(self) -> DataFrame:
        """Return the mixture as documents: each input row, with all columns, once per epoch that samples it.

        ``text`` is unchanged if the epoch samples all of it; otherwise it holds the sampled spans, joined by newlines.
        """
        spans = array_sort(collect_list(struct("first_word", "words"))).alias("spans")
        doc_spans = self.spans.groupBy("row", "key", "size", "epoch").agg(
            spans, F.sum("words").alias("taken")
        )
        tokens = regexp_extract_all("document.text", lit(rf"{WORD}\s*"), 0)
        span_text = r"btrim(array_join(slice(tokens, s.first_word + 1, s.words), ''), ' \t\n\013\014\r')"
        text = expr(
            rf"IF(tokens IS NULL, document.text, array_join(transform(spans, s -> {span_text}), '\n'))"
        )
        return (
            self._with_documents(doc_spans)
            .withColumn("tokens", when(col("taken") < col("size"), tokens))
            .select(col("document").withField("text", text).alias("document"))
            .select("document.*")
        )

    def _with_documents(self, doc_spans: DataFrame) -> DataFrame:
        return deduplicate_by_key(self.docs).join(hint_shuffle_join(doc_spans), "key")


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    fraction: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 1024,
    shard_blocks: int = 4096,
    seed: int = 0,
) -> MixturePlan:
    """Plan a mixture of ``fraction`` times the corpus word count, allocated across ``source`` values by weight.

    Each source is capped at ``max_epochs`` epochs, and the excess is redistributed. Each source contributes
    exactly its target, rounded to a whole word, so its last block and last slot may be partial. The result
    is deterministic for the same rows and ``seed``, regardless of partitioning.

    A null source is treated like any other, and sources without a weight contribute nothing. Null, empty
    and blank texts have size 0 and are never sampled. Duplicate rows count as separate documents. Empty
    input produces an empty mixture. Raises ``DataQualityError`` for more than ``MOST_SOURCES`` sources.
    """
    spark = docs.sparkSession
    word_count = regexp_count(sanitize_text(), lit(WORD)).cast("long").alias("size")
    doc_sizes = docs.select(row_key(), col("source").cast("string"), word_count)
    doc_sizes = materialize(doc_sizes.withColumn("copy", monotonically_increasing_id()))
    names, sizes = _collect_source_sizes(doc_sizes)
    source_weights = (
        weights(names)
        if callable(weights)
        else [weights.get(name, 0) for name in names]
    )
    targets = compute_capped_targets(
        sizes * max_epochs, np.array(source_weights, float), fraction * sizes.sum()
    )

    source_rows = zip(
        range(len(names)),
        names,
        sizes.tolist(),
        lengths_to_offsets(sizes).tolist(),
        targets.tolist(),
    )
    fields = ("number", "name", "source_size", "source_start", "target")
    schema = (
        "number INT, name STRING, source_size LONG, source_start LONG, target DOUBLE"
    )
    sources = create_literal_table(
        spark, (dict(zip(fields, row)) for row in source_rows), schema
    )
    documents = _assign_word_offsets(doc_sizes, sources, seed)
    release(doc_sizes)

    plan = _SlotPlan(
        sizes, np.rint(targets).astype(np.int64), block_words, shard_blocks, seed
    )
    slots = map_batches(spark.range(plan.shards), plan.slots, _SlotPlan.COLUMNS)
    spans = (
        _split_into_blocks(documents, block_words)
        .join(hint_shuffle_join(slots), ["number", "block"])
        .withColumn("words", expr("least(words, slot_words - offset)"))
        .where("words > 0")
    )
    spans = spans.select(
        "row", "key", "size", "epoch", "first_word", "words", "shard", "slot", "offset"
    )
    return MixturePlan(docs, documents, spans)


def compute_capped_targets(
    caps: np.ndarray, weights: np.ndarray, total: float
) -> np.ndarray:
    """Allocate ``total`` by weight, redistributing any excess until no target exceeds its cap."""
    targets = np.zeros(len(caps))
    is_active = weights > 0
    while is_active.any():
        targets[is_active] = (
            (total - targets[~is_active].sum())
            * weights[is_active]
            / weights[is_active].sum()
        )
        exceeds_cap = is_active & (targets > caps)
        if not exceeds_cap.any():
            break
        targets[exceeds_cap] = caps[exceeds_cap]
        is_active &= ~exceeds_cap
    return targets


def permute(indexes: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index in ``[0, size)`` through the pseudorandom permutation of that range defined by its key.

    Uses a Feistel network over the next even power of two, cycle walking until the value is in range.
    """
    values = indexes.astype(np.uint64)
    pending = np.arange(len(indexes))
    while len(pending):
        half_bits = ((np.frexp(sizes[pending])[1] + 1) // 2).astype(np.uint64)
        mask = (1 << half_bits) - 1
        left = values[pending] >> half_bits
        right = values[pending] & mask
        key = keys[pending]
        for _ in range(_FEISTEL_ROUNDS):
            key = mix64(key + GOLDEN_GAMMA)
            left, right = right, left ^ (mix64(right + key) & mask)
        values[pending] = left << half_bits | right
        pending = pending[values[pending] >= sizes[pending]]
    return values.astype(np.int64)


@dataclass(frozen=True)
class _SlotPlan:
    """Per-source word counts and quotas, from which each shard's slots can be computed independently."""

    COLUMNS = (
        "shard LONG, slot LONG, number INT, epoch LONG, block LONG, slot_words LONG"
    )

    sizes: np.ndarray
    quotas: np.ndarray
    block_words: int
    shard_blocks: int
    seed: int

    @property
    def shards(self) -> int:
        return -(-int(self._slot_counts().sum()) // self.shard_blocks)

    def slots(self, shards: pa.RecordBatch) -> Iterator[Columns]:
        for shard in shards["id"].to_pylist():
            prior_counts, counts = self._draw_counts(shard)
            source = np.repeat(np.arange(len(counts)), counts)
            size = self.sizes[source]
            epoch, position = np.divmod(
                prior_counts[source] + positions_in_rows(counts),
                -(-size // self.block_words),
            )
            keys = mix64(
                mix64(source.astype(np.uint64) ^ np.uint64(self.seed << 32))
                + epoch.astype(np.uint64)
            )
            # Permute only full blocks; a partial final block stays last in every epoch.
            block = position.copy()
            is_full = position < size // self.block_words
            block[is_full] = permute(
                position[is_full], size[is_full] // self.block_words, keys[is_full]
            )
            remaining_words = (
                np.minimum(size, self.quotas[source] - epoch * size)
                - position * self.block_words
            )
            yield {
                "shard": np.full(len(source), shard),
                "slot": np.random.default_rng([self.seed, shard, shard]).permutation(
                    len(source)
                ),
                "number": source,
                "epoch": epoch,
                "block": block,
                "slot_words": np.minimum(remaining_words, self.block_words),
            }

    def _slot_counts(self) -> np.ndarray:
        epochs, remainder = np.divmod(self.quotas, np.maximum(self.sizes, 1))
        return epochs * -(-self.sizes // self.block_words) - (
            -remainder // self.block_words
        )

    def _draw_counts(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Return per-source slot counts for all preceding shards combined, and for this shard.

        Bisects the shard range down to one shard. The lower half samples its slots from a multinomial over
        the range's counts, resampling any excess, so the counts across all shards sum to the quotas.
        """
        start = 0
        end = self.shards
        counts = self._slot_counts()
        prior_counts = np.zeros_like(counts)
        while end - start > 1:
            middle = (start + end) // 2
            sampled = np.zeros_like(counts)
            rng = np.random.default_rng([self.seed, start, end])
            while shortfall := (middle - start) * self.shard_blocks - sampled.sum():
                available = counts - sampled
                sampled += np.minimum(
                    rng.multinomial(shortfall, available / available.sum()), available
                )
            if shard < middle:
                end, counts = middle, sampled
            else:
                start = middle
                prior_counts = prior_counts + sampled
                counts = counts - sampled
        return prior_counts, counts


def _collect_source_sizes(doc_sizes: DataFrame) -> tuple[list[str | None], np.ndarray]:
    sources = (
        doc_sizes.groupBy("source")
        .sum("size")
        .orderBy(asc_nulls_last("source"))
        .take(MOST_SOURCES + 1)
    )
    if len(sources) > MOST_SOURCES:
        raise DataQualityError(
            f"A mix has at most {MOST_SOURCES} sources; group them more coarsely."
        )
    return [name for name, _ in sources], np.array(
        [size for _, size in sources], np.int64
    )


def _assign_word_offsets(
    doc_sizes: DataFrame, sources: DataFrame, seed: int
) -> DataFrame:
    """Add each document's ``start`` word offset in its source. A distributed sort splits large sources across tasks."""
    joined = doc_sizes.join(broadcast(sources), expr("source <=> name")).drop(
        "source", "name"
    )
    sort_keys = ["number", xxhash64("key.doc_id", "size", lit(seed)), "key", "copy"]
    return add_row_numbers(joined, sort_keys, "row", running="size").selectExpr(
        "row",
        "key",
        "number",
        "size",
        "source_size",
        "target",
        "running_size - size - source_start AS start",
    )


def _split_into_blocks(documents: DataFrame, block_words: int) -> DataFrame:
    """Explode each document into one row per block it overlaps."""
    block_range = (
        f"sequence(start DIV {block_words}, (start + size - 1) DIV {block_words})"
    )
    return (
        documents.where("size > 0")
        .withColumn("block", explode(expr(block_range)))
        .withColumn("offset", expr(f"greatest(start - block * {block_words}, 0)"))
        .withColumn("first_word", expr(f"greatest(block * {block_words} - start, 0)"))
        .withColumn("words", expr(f"least(size - first_word, {block_words} - offset)"))
    )
