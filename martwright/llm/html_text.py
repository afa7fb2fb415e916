"""Extract the main text of web pages by removing boilerplate repeated across a host's pages.

The visible words and block tags of a host's pages are concatenated into one token stream. A suffix array
finds long n-grams that recur on distinct pages, and blocks covered by those n-grams are boilerplate.
Markup resolves the cases that repetition alone cannot: one-off adverts and comments, hosts with a single
page, and passages that several articles happen to share.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    make_valid_utf8,
    octet_length,
    when,
)
from xxhash import xxh3_64_intdigest

from martwright.llm.arrays import (
    hash_ngrams,
    hash_strings,
    lengths_to_offsets,
    run_start_mask,
)
from martwright.llm.batches import Columns, map_batches, map_groups
from martwright.llm.html_blocks import Zone, parse_blocks
from martwright.llm.rows import sanitize_text
from martwright.llm.suffix_array import find_repeated_ngrams
from martwright.llm.urls import extract_host
from martwright.operators.skew import broadcast_if_fits, join_lookup
from martwright.settings import MEBIBYTE

_SHARD_BYTES = 16 * MEBIBYTE
_SHARD_KEY = ["host", "shard"]
_PAGE_SCHEMA = "page_id LONG, url STRING, copies INT"
# Per-host n-gram frequency levels: boilerplate except in near-duplicates, in any page, or even inside an article.
_SHARED, _REPEATED, _PERVASIVE = 1, 2, 3


@dataclass(frozen=True)
class RepetitionThresholds:
    """Thresholds for classifying a block as boilerplate.

    A block is boilerplate if at least a ``coverage`` fraction of its words lies in repeated n-grams of
    length ``run_tokens``. An n-gram is repeated if it appears on at least ``pages`` distinct pages and a
    ``page_share`` fraction of its host's pages. Inside article markup, the higher ``article_pages`` and
    ``article_page_share`` thresholds apply.

    ``page_share`` only guards against coincidental matches. Outside article markup, an n-gram of length
    ``long_run_tokens`` (words and tags) only has to meet ``pages``, regardless of host size. However, if
    such n-grams, each on fewer than ``article_pages`` pages, make up a ``coverage`` fraction of a page's
    text, the page is treated as a near-duplicate and keeps them.
    """

    run_tokens: int = 6
    coverage: float = 0.8
    pages: int = 2
    page_share: float = 0.02
    article_pages: int = 10
    article_page_share: float = 0.8
    long_run_tokens: int = 13

    def slack(self, num_pages: int) -> int:
        """Return the page count at or below which an n-gram is pruned in a shard of ``num_pages`` pages.

        An n-gram within this count in every shard reaches at most half the required page share.
        """
        return int(num_pages * min(self.page_share, self.article_page_share) / 2)


def extract_main_text(
    pages: DataFrame,
    repetition: RepetitionThresholds = RepetitionThresholds(),
    shard_pages: int = 512,
) -> DataFrame:
    """Return each row's ``page_id``, ``url``, main ``text``, and the number of blocks each filter removed.

    ``text`` holds the remaining blocks in page order, one per line. ``repeated_blocks`` counts blocks
    removed as repeats, and ``marked_blocks`` counts further blocks that the markup places outside the
    article. An article that consists mostly of repeats is treated as a duplicate and kept intact.

    Large hosts are hash-partitioned into shards of about ``shard_pages`` pages, each with its own suffix
    array. Pages with the same content count once per host. Counts are exact across the whole host, so the
    text does not depend on the sharding or on how often a page is duplicated.

    Null or empty HTML yields empty text, and URLs without a host are grouped as one host. Duplicate rows
    are preserved, other columns are ignored, and empty input returns no rows.
    """
    pages = pages.select(
        col("page_id").cast("long"),
        make_valid_utf8("url").alias("url"),
        sanitize_text("html"),
    )
    num_shards = ceil(
        greatest(count("*") / shard_pages, F.sum(octet_length("html")) / _SHARD_BYTES)
    )
    large_hosts = broadcast_if_fits(
        pages.groupBy(extract_host())
        .agg(num_shards.alias("shards"))
        .where("shards > 1")
    )
    # Each task gets its own copy of the empty dictionary.
    parse_batch = partial(_parse_page_streams, {})
    parsed_schema = (
        f"{_PAGE_SCHEMA}, content LONG, bid LONG, stream STRING, zones BINARY"
    )
    # Co-locate candidate representatives (non-null bid) by content hash. Spread other duplicates to avoid skew.
    partition_expr = "IF(bid IS NULL, xxhash64(page_id, url, content), content)"
    streams = (
        map_batches(
            pages.withColumn("host", extract_host()), parse_batch, parsed_schema
        )
        .withColumn("host", extract_host())
        .join(large_hosts, "host", "left")
        .fillna(1, "shards")
        .withColumn("shard", expr(f"pmod({partition_expr}, shards)"))
        # Finding, counting and removing repeats all reuse this shuffle.
        .repartition(*_SHARD_KEY)
    )
    schema = f"{_PAGE_SCHEMA}, text STRING, repeated_blocks LONG, marked_blocks LONG"
    inputs = [streams, _find_boilerplate_ngrams(streams, repetition)]
    extracted = map_groups(
        inputs, _SHARD_KEY, partial(_remove_boilerplate, repetition), schema
    )
    return extracted.withColumn("copies", expr("explode(sequence(1, copies))")).drop(
        "copies"
    )


def _parse_page_streams(
    lowest_bids: dict[tuple[str, int], int], batch: pa.RecordBatch
) -> Iterator[Columns]:
    """Parse each distinct row into a ``stream``: one tag-prefixed line per block, then an empty end-of-page line.

    ``bid`` is a hash of the page's blocks, used as a deduplication tie-breaker: among pages with the same
    ``content`` hash, only the one with the lowest is counted. It is null unless the page sets a new minimum
    in ``lowest_bids``, the task's running minimum per host and content hash.
    """
    row_counts = Counter(
        zip(*(batch[name].to_pylist() for name in ("page_id", "url", "host", "html")))
    )
    page_ids, urls, hosts, html_docs = zip(*row_counts)
    pages = [parse_blocks(html) for html in html_docs]
    texts = (
        "\n".join(block.text for block in page if block.zone != Zone.FURNITURE)
        for page in pages
    )
    content_hashes = [xxh3_64_intdigest(text.encode()) >> 1 for text in texts]
    streams = [
        "".join(f"<{block.tag}> {block.text}\n" for block in page) for page in pages
    ]
    zones = [bytes([*(block.zone for block in page), Zone.HIDDEN]) for page in pages]
    tie_breakers = [None] * len(pages)
    for i, dedup_key in enumerate(zip(hosts, content_hashes)):
        page_hash = xxh3_64_intdigest(streams[i].encode() + zones[i]) >> 1
        if dedup_key not in lowest_bids or page_hash < lowest_bids[dedup_key]:
            tie_breakers[i] = lowest_bids[dedup_key] = page_hash
    yield {
        "page_id": page_ids,
        "url": urls,
        "copies": list(row_counts.values()),
        "content": content_hashes,
        "bid": tie_breakers,
        "stream": streams,
        "zones": zones,
    }


def _is_representative_page(shard: pa.Table) -> np.ndarray:
    """Return a mask selecting the host-wide representative page for each content hash."""
    order = pc.sort_indices(
        shard, [("content", "ascending"), ("bid", "ascending")]
    ).to_numpy()
    is_first = np.zeros(shard.num_rows, bool)
    is_first[order] = run_start_mask(shard["content"].to_numpy()[order])
    return is_first & shard["bid"].is_valid().to_numpy()


class _TokenStream:
    """A shard's concatenated pages: ``lines`` with their ``page`` index, and ``tokens`` with their ``line`` index."""

    def __init__(self, shard: pa.Table):
        lines = pc.split_pattern(shard["stream"].combine_chunks(), "\n")
        self.lines = lines.flatten()
        self.page = lines.value_parent_indices().to_numpy()
        tokens = pc.split_pattern(self.lines, " ")
        self.tokens = tokens.flatten().dictionary_encode()
        self.line = tokens.value_parent_indices().to_numpy()
        self.tag_positions = tokens.offsets.to_numpy()[:-1]
        self.word_counts = tokens.value_lengths().to_numpy() - 1
        self.zones = np.frombuffer(b"".join(shard["zones"].to_pylist()), np.uint8)
        self._hashes = hash_strings(self.tokens)

    def runs(self, ngram_size: int) -> np.ndarray:
        """Return the hash of the n-gram starting at each token."""
        return hash_ngrams(self._hashes, ngram_size).view(np.int64)

    def avoids(self, excluded_lines: np.ndarray, ngram_size: int) -> np.ndarray:
        """Return a mask of the n-grams, by start token, that do not overlap any excluded line.

        ``excluded_lines`` is a boolean mask that must be true for the last line.
        """
        prefix_sums = np.pad(
            lengths_to_offsets(excluded_lines[self.line]), (0, ngram_size - 1), "edge"
        )
        return prefix_sums[ngram_size:] == prefix_sums[:-ngram_size]

    def count_pages(
        self, ngrams: np.ndarray, starts: np.ndarray, page_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct ``ngrams`` at the ascending ``starts``, and how many pages in ``page_mask`` contain each."""
        starts = starts[np.argsort(ngrams[starts], kind="stable")]
        is_new_ngram = run_start_mask(ngrams[starts])
        pages = self.page[self.line[starts]]
        counts = np.bincount(
            np.cumsum(is_new_ngram) - 1,
            (is_new_ngram | run_start_mask(pages)) & page_mask[pages],
        )
        return ngrams[starts[is_new_ngram]], counts.astype(np.int64)

    def per_page(self, line_values: np.ndarray) -> np.ndarray:
        return np.bincount(self.page, line_values).astype(np.int64)


def _find_boilerplate_ngrams(
    streams: DataFrame, repetition: RepetitionThresholds
) -> DataFrame:
    """Return each n-gram (``run``) repeated across a host, with its frequency ``level``, once per shard containing it."""
    schema = "host STRING, shard LONG, run LONG, is_long BOOLEAN, pages LONG, host_pages LONG"
    inputs = [streams, _find_candidate_ngrams(streams, repetition)]
    counts = map_groups(
        inputs, _SHARD_KEY, partial(_count_pages_per_ngram, repetition), schema
    )
    page_count = F.sum("pages")
    level_by_count = when(page_count >= repetition.article_pages, _REPEATED).otherwise(
        _SHARED
    )
    level = when(
        ~col("is_long"),
        _classify_by_page_share(page_count, F.max("host_pages"), repetition),
    )
    level = level.when(page_count >= repetition.pages, level_by_count)
    ngrams = counts.groupBy("host", "run", "is_long").agg(
        level.alias("level"), collect_list("shard").alias("shard")
    )
    return ngrams.dropna(subset="level").select(
        "host", explode("shard").alias("shard"), "run", "level"
    )


def _classify_by_page_share(
    page_count: Column, host_page_count: Column, repetition: RepetitionThresholds
) -> Column:
    share = page_count / host_page_count
    level = when(
        (page_count >= repetition.article_pages)
        & (share >= repetition.article_page_share),
        _PERVASIVE,
    )
    return level.when(
        (page_count >= repetition.pages) & (share >= repetition.page_share), _REPEATED
    )


def _find_candidate_ngrams(
    streams: DataFrame, repetition: RepetitionThresholds
) -> DataFrame:
    """Return, for each shard, every n-gram (``run``) that could reach the required share of ``host_pages``.

    An n-gram's page count is at most the total slack of all shards plus its excess in shards where it exceeds
    the slack. Filtering on this upper bound has no false negatives and avoids shuffling one row per word.
    """
    shard_stats = map_groups(
        [streams],
        _SHARD_KEY,
        partial(_compute_shard_stats, repetition),
        "host STRING, pages LONG, slack LONG",
    )
    host_stats = shard_stats.groupBy("host").agg(
        F.sum("pages").alias("host_pages"), F.sum("slack").alias("slack")
    )
    schema = "host STRING, shards LONG, run LONG, excess LONG"
    frequent_ngrams = map_groups(
        [streams], _SHARD_KEY, partial(_find_frequent_ngrams, repetition), schema
    )
    return (
        join_lookup(
            frequent_ngrams.groupBy("host", "shards", "run").agg(
                F.sum("excess").alias("excess")
            ),
            host_stats,
            "host",
        )
        .where(
            _classify_by_page_share(
                col("slack") + col("excess"), col("host_pages"), repetition
            ).isNotNull()
        )
        # Repartition so that a single task does not explode all the rows of a large host.
        .repartition("host", "run")
        .selectExpr(
            "host", "explode(sequence(0, shards - 1)) AS shard", "run", "host_pages"
        )
    )


def _compute_shard_stats(repetition: RepetitionThresholds, shard: pa.Table) -> Columns:
    num_pages = int(_is_representative_page(shard).sum())
    return {
        "host": shard["host"][:1],
        "pages": [num_pages],
        "slack": [repetition.slack(num_pages)],
    }


def _find_frequent_ngrams(repetition: RepetitionThresholds, shard: pa.Table) -> Columns:
    """Return each n-gram (``run``) whose representative page count exceeds the shard's slack, with the ``excess``."""
    shard = shard.filter(_is_representative_page(shard))
    if not shard.num_rows:
        return {"host": [], "shards": [], "run": [], "excess": []}
    stream = _TokenStream(shard)
    slack = repetition.slack(shard.num_rows)
    ngram_size = repetition.run_tokens
    tokens = stream.tokens.indices.to_numpy().astype(np.int64)
    page_ends = stream.tag_positions[stream.word_counts == 0]
    tokens[page_ends] = len(stream.tokens.dictionary) + np.arange(len(page_ends))
    positions, page_counts = find_repeated_ngrams(
        tokens, stream.page[stream.line], ngram_size, slack + 1
    )
    in_page = stream.avoids(stream.word_counts == 0, ngram_size)[positions]
    return {
        **{
            name: pa.repeat(shard[name][0], in_page.sum())
            for name in ("host", "shards")
        },
        "run": stream.runs(ngram_size)[positions[in_page]],
        "excess": page_counts[in_page] - slack,
    }


def _count_pages_per_ngram(
    repetition: RepetitionThresholds, shard: pa.Table, candidates: pa.Table
) -> Columns:
    """Count the representative ``pages`` for each candidate and long n-gram in the shard, even counts of 0 or 1."""
    if not shard.num_rows:
        return {
            "host": [],
            "shard": [],
            "run": [],
            "is_long": [],
            "pages": [],
            "host_pages": [],
        }
    stream = _TokenStream(shard)
    is_representative = _is_representative_page(shard)
    short_ngrams = stream.runs(repetition.run_tokens)
    long_ngrams = stream.runs(repetition.long_run_tokens)
    is_candidate = pc.is_in(short_ngrams, candidates["run"].combine_chunks())
    is_outside_article = stream.avoids(
        (stream.word_counts == 0) | (stream.zones == Zone.ARTICLE),
        repetition.long_run_tokens,
    )
    short_ngrams, short_counts = stream.count_pages(
        short_ngrams, np.flatnonzero(is_candidate), is_representative
    )
    long_ngrams, long_counts = stream.count_pages(
        long_ngrams, np.flatnonzero(is_outside_article), is_representative
    )
    # Counts are already final for a single-shard host, so its infrequent long n-grams can be dropped here.
    may_repeat = (long_counts >= repetition.pages) | (shard["shards"][0].as_py() > 1)
    ngrams = np.concatenate([short_ngrams, long_ngrams[may_repeat]])
    return {
        **{name: pa.repeat(shard[name][0], len(ngrams)) for name in _SHARD_KEY},
        "run": ngrams,
        "is_long": np.arange(len(ngrams)) >= len(short_ngrams),
        "pages": np.concatenate([short_counts, long_counts[may_repeat]]),
        "host_pages": pa.repeat(pc.max(candidates["host_pages"]), len(ngrams)),
    }


def _remove_boilerplate(
    repetition: RepetitionThresholds, shard: pa.Table, boilerplate: pa.Table
) -> Columns:
    page_columns = {name: shard[name] for name in ("page_id", "url", "copies")}
    if not shard.num_rows:
        return {**page_columns, "text": [], "repeated_blocks": [], "marked_blocks": []}
    stream = _TokenStream(shard)
    word_counts = stream.word_counts
    zones = stream.zones
    in_article = stream.zones == Zone.ARTICLE

    ngram_sizes = (repetition.run_tokens, repetition.long_run_tokens)
    levels = np.maximum(
        *(
            _compute_token_levels(stream, boilerplate, ngram_size)
            for ngram_size in ngram_sizes
        )
    )
    is_covered = levels >= np.where(in_article, _PERVASIVE, _REPEATED)[stream.line]
    is_repeated = (
        np.bincount(stream.line, is_covered) >= repetition.coverage * word_counts
    )
    is_duplicate_article = 2 * stream.per_page(
        word_counts * (in_article & is_repeated)
    ) > stream.per_page(word_counts * in_article)
    is_repeated &= (word_counts > 0) & ~(in_article & is_duplicate_article[stream.page])
    content_zone = np.where(
        stream.per_page(in_article) > 0, Zone.ARTICLE, Zone.UNMARKED
    )[stream.page]
    is_shared = ~in_article & (
        np.bincount(stream.line, levels >= _SHARED) >= repetition.coverage * word_counts
    )
    content_words = word_counts * (~is_repeated & (zones == content_zone))
    is_near_duplicate = stream.per_page(
        content_words * is_shared
    ) >= repetition.coverage * stream.per_page(content_words)
    is_repeated |= (
        (word_counts > 0)
        & is_shared
        & ~((content_words > 0) & is_near_duplicate[stream.page])
    )
    is_excluded_by_markup = (word_counts > 0) & ~is_repeated & (zones != content_zone)
    keep_mask = (word_counts > 0) & ~is_repeated & ~is_excluded_by_markup

    texts = pc.replace_substring_regex(
        stream.lines.filter(keep_mask), "^[^ ]* ", "", max_replacements=1
    )
    return {
        **page_columns,
        "text": pc.binary_join(
            pa.ListArray.from_arrays(
                lengths_to_offsets(stream.per_page(keep_mask)), texts
            ),
            "\n",
        ),
        "repeated_blocks": stream.per_page(is_repeated),
        "marked_blocks": stream.per_page(is_excluded_by_markup),
    }


def _compute_token_levels(
    stream: _TokenStream, ngrams: pa.Table, ngram_size: int
) -> np.ndarray:
    """Return the highest level among the ``ngrams`` covering each token, or 0 for tags and uncovered words."""
    match_indices = pc.index_in(stream.runs(ngram_size), ngrams["run"].combine_chunks())
    start_levels = (
        ngrams["level"].combine_chunks().take(match_indices).fill_null(0).to_numpy()
    )
    levels = np.zeros(len(stream.tokens) + ngram_size, start_levels.dtype)
    for shifted_levels in (
        levels[shift : shift + len(start_levels)] for shift in range(ngram_size)
    ):
        np.maximum(shifted_levels, start_levels, out=shifted_levels)
    levels[stream.tag_positions] = 0
    return levels[: len(stream.tokens)]
