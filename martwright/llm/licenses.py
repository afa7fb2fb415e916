"""Detect license notices in documents using only Spark built-in functions.

Texts are split into sliding windows of word shingles. MinHash LSH retrieves candidate templates for each
window, which are verified by exact containment: the fraction of the template's shingles in the window.

Templates of similar length share a window size. Their ``reach`` is the smallest power of two that is at
least 1.25 times their length. Windows have size ``1.5 * reach`` and stride ``reach / 2``, so any passage
of up to ``reach`` shingles fits entirely in some window. Shingles absent from every template of that
reach cannot contribute to a match and are filtered out. This loses no matches, can only increase a
window's similarity to a template, and keeps nearly all of the corpus out of the shuffle.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    array_sort,
    broadcast,
    collect_list,
    collect_set,
    count,
    expr,
    lower,
    map_from_entries,
    map_keys,
    size,
    split,
    struct,
)

from martwright.llm.license_templates import TEMPLATES
from martwright.llm.rows import create_literal_table, row_key, sanitize_text
from martwright.operators.skew import join_lookup

_WORD_SEPARATOR_PATTERN = r"[^\p{L}\p{N}]+"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_containment: float = 0.8,
    shingle_size: int = 3,
    band_rows: int = 2,
    miss_rate: float = 1e-3,
) -> DataFrame:
    """Return each row's ``doc_id``, the sorted ``licenses`` found in its text, and their ``matches``.

    ``templates`` holds (license id, text) pairs. A template matches if a window contains at least a
    ``min_containment`` fraction of its shingles, ignoring case and punctuation. The number of LSH bands,
    each of ``band_rows`` hashes, keeps the false negative rate below ``miss_rate`` even for the least
    similar matching window.

    Each match has ``license``, ``containment``, and zero-based ``first_word`` and ``last_word``. An
    occurrence is dropped if it lies mostly within a higher-scoring one, as with two versions of the same
    notice; ties are both kept. The best remaining occurrence of each template is returned, with ties
    broken by earliest position.

    Null, empty and too-short texts have no matches. Duplicate rows are preserved, other columns are
    ignored, and empty input returns no rows.
    """
    texts = docs.select("doc_id", "text").select(row_key(), sanitize_text())
    templates_df = _shingle_templates(docs, templates, shingle_size)
    min_similarity_expr = f"min({min_containment} * size / (1.5 * reach + (1 - {min_containment}) * size))"
    min_similarity, max_reach = templates_df.selectExpr(
        min_similarity_expr, "max(reach)"
    ).first()
    num_bands = compute_num_bands(float(min_similarity or 0.5), band_rows, miss_rate)
    window_words = 3 * (max_reach or 0) // 2 + shingle_size

    # The templates come from the caller's list, so the broadcast size is independent of the corpus size.
    template_bands = broadcast(
        templates_df.select(
            "template", _explode_lsh_bands("wording", num_bands, band_rows)
        )
    )
    windows = _find_candidate_windows(
        _explode_shingles(texts, shingle_size), templates_df, min_containment
    )
    candidates = windows.select(
        "*", _explode_lsh_bands("hits.shingle", num_bands, band_rows)
    ).join(template_bands, "band")
    matches = _verify_candidates(
        candidates.drop("band").distinct(), templates_df, min_containment
    )

    doc_matches = join_lookup(
        texts.select("key"), _select_best_matches(matches, window_words), "key"
    )
    doc_matches = doc_matches.selectExpr(
        "key.doc_id", "coalesce(matches, array()) AS matches"
    )
    return doc_matches.selectExpr(
        "doc_id", "array_sort(array_distinct(matches.license)) AS licenses", "matches"
    )


def compute_num_bands(similarity: float, band_rows: int, miss_rate: float) -> int:
    """Return how many LSH bands keep the false negative rate within ``miss_rate`` at this Jaccard similarity."""
    return math.ceil(math.log(miss_rate) / math.log1p(-(similarity**band_rows)))


def _explode_shingles(texts: DataFrame, shingle_size: int) -> DataFrame:
    """Explode ``text`` into one row per ``shingle`` of ``shingle_size`` words, with its ``position``."""
    other_columns = [name for name in texts.columns if name != "text"]
    words = array_remove(split(lower("text"), _WORD_SEPARATOR_PATTERN), "")
    slices = (
        f"slice(words, {shift + 1}, greatest(size(words) - {shingle_size - 1}, 0))"
        for shift in range(shingle_size)
    )
    return (
        texts.select(*other_columns, words.alias("words"))
        .selectExpr(
            *other_columns,
            f"posexplode(arrays_zip({', '.join(slices)})) AS (position, run)",
        )
        .selectExpr(*other_columns, "position", "concat_ws(' ', run.*) AS shingle")
    )


def _shingle_templates(
    docs: DataFrame, templates: Sequence[tuple[str, str]], shingle_size: int
) -> DataFrame:
    """Return one row per ``template`` with its ``license``, ``reach`` and distinct shingles (``wording``).

    ``size`` and ``length`` are the distinct and total shingle counts. ``places`` maps each shingle to its
    position, or to null if it occurs more than once.
    """
    rows = [
        {"template": template_id, "license": name, "text": text}
        for template_id, (name, text) in enumerate(templates)
    ]
    texts = create_literal_table(
        docs.sparkSession, rows, "template INT, license STRING, text STRING"
    )
    shingles = _explode_shingles(texts, shingle_size).groupBy(
        "template", "license", "shingle"
    )
    shingles = shingles.agg(
        count("*").alias("times"),
        expr("IF(count(*) = 1, min(position), NULL) AS place"),
    )
    reach = expr("shiftleft(1, CAST(ceil(log2(1.25 * sum(times))) AS INT)) AS reach")
    position_map = map_from_entries(collect_list(struct("shingle", "place"))).alias(
        "places"
    )
    templates_df = shingles.groupBy("template", "license").agg(
        reach, position_map, F.sum("times").alias("length")
    )
    return templates_df.withColumns(
        {"wording": map_keys("places"), "size": size("places")}
    )


def _find_candidate_windows(
    shingles: DataFrame, templates_df: DataFrame, min_containment: float
) -> DataFrame:
    """Return windows with enough ``hits`` (shingles shared with templates of the same reach) for a possible match."""
    template_shingles = templates_df.selectExpr(
        "reach", "size", "explode(wording) AS shingle"
    )
    template_shingles = template_shingles.groupBy("shingle", "reach").agg(
        F.min("size").alias("least_size")
    )
    return (
        shingles.join(broadcast(template_shingles), "shingle")
        .withColumn("step", expr("position DIV (reach DIV 2)"))
        .withColumn("window", expr("explode(sequence(greatest(step - 2, 0), step))"))
        .groupBy("key", "reach", "window")
        .agg(
            collect_set(struct("position", "shingle")).alias("hits"),
            F.min("least_size").alias("least_size"),
        )
        .where(f"size(hits) >= {min_containment} * least_size")
        .drop("least_size")
    )


def _explode_lsh_bands(shingles_col: str, num_bands: int, band_rows: int) -> Column:
    """Generate one row per LSH ``band``, hashing the reach with ``band_rows`` MinHashes of the ``shingles_col`` array."""
    minhashes = (
        f"array_min(transform({shingles_col}, s -> xxhash64(b, {row}, s)))"
        for row in range(band_rows)
    )
    return expr(
        f"explode(transform(sequence(1, {num_bands}), b -> xxhash64(reach, {', '.join(minhashes)}))) AS band"
    )


def _verify_candidates(
    candidates: DataFrame, templates_df: DataFrame, min_containment: float
) -> DataFrame:
    """Check exact containment and return every ``match``, scored by ``fit`` (matched minus missing shingles).

    A window may contain several occurrences, so it is split wherever the template position jumps back by at
    least half the template's length. If no passage matches on its own, the whole window is the match and
    ``unbroken`` is false. ``core`` is the shortest span containing all matched shingles, which excludes
    spurious hits from a nearby notice.
    """
    aligned_hits = (
        "transform(hits, hit -> struct(hit.position, places[hit.shingle] AS place))"
    )
    split_points = "filter(placed, (hit, i) -> 2 * (get(placed, i - 1).place - hit.place) >= length - 1).position"
    passage = "filter(hits, hit -> size(filter(restarts, restart -> restart <= hit.position)) = n)"
    passages = f"transform(sequence(0, size(restarts)), n -> {passage})"
    meets_threshold = (
        f"size(array_distinct(passage.shingle)) >= {min_containment} * size"
    )
    suffixes = "transform(sequence(1, size(hits) - found + 1), i -> slice(hits, i, size(hits)))"
    suffixes = f"filter({suffixes}, tail -> size(array_distinct(tail.shingle)) = found)"
    last_distinct_position = "tail[array_position(tail.shingle, element_at(array_distinct(tail.shingle), -1)) - 1].position"
    shingle_size = "size(split(wording[0], ' '))"
    span = f"struct({last_distinct_position} + {shingle_size} - tail[0].position AS words, tail[0].position AS start)"
    match = f"""struct(
        template, license, size(passages) > 0 AS unbroken, 2 * found - size AS fit, found / size AS containment,
        array_min(hits.position) AS first_word, array_max(hits.position) + {shingle_size} - 1 AS last_word,
        array_min(transform({suffixes}, tail -> {span})) AS core, found, length + {shingle_size} - 1 AS template_words)"""
    return (
        candidates.join(broadcast(templates_df.drop("reach")), "template")
        .where(
            f"size(array_intersect(wording, hits.shingle)) >= {min_containment} * size"
        )
        .withColumn(
            "hits",
            expr(
                "sort_array(filter(hits, hit -> array_contains(wording, hit.shingle)))"
            ),
        )
        .withColumn(
            "placed", expr(f"filter({aligned_hits}, hit -> hit.place IS NOT NULL)")
        )
        .withColumn("restarts", expr(split_points))
        .withColumn(
            "passages", expr(f"filter({passages}, passage -> {meets_threshold})")
        )
        .withColumn(
            "hits", expr("explode(IF(size(passages) > 0, passages, array(hits)))")
        )
        .withColumn("found", expr("size(array_distinct(hits.shingle))"))
        .select("key", expr(match).alias("match"))
    )


def _select_best_matches(matches: DataFrame, window_words: int) -> DataFrame:
    """Return each text's ``matches``: the best occurrence per template, ignoring any mostly covered by a better match.

    Overlaps are resolved in position buckets two windows wide, together with the matches of both adjacent
    buckets. This covers a match's competitors and their own competitors, while keeping group size
    independent of text length.
    """
    bucket_expr = f"first_word DIV {2 * window_words}"
    overlap_end = (
        "least(m.core.start + m.core.words, other.core.start + other.core.words)"
    )
    overlap_words = f"{overlap_end} - greatest(m.core.start, other.core.start)"
    # Windows may report one occurrence with different boundaries, or assemble a match from two adjacent notices.
    rank_key = (
        "array(int({0}.unbroken), {0}.fit, -{0}.first_word, {0}.last_word)".format
    )
    is_verbatim = (
        "({0}.containment = 1 AND {0}.core.words <= {0}.template_words)".format
    )
    is_superseded = f"""IF(other.template = m.template,
        {overlap_words} > 0 AND {rank_key("other")} > {rank_key("m")},
        2 * ({overlap_words}) > m.found AND other.fit >= m.fit AND {is_verbatim("other")} AND NOT {is_verbatim("m")})"""
    has_better_match = f"exists(found, other -> other.fit > m.fit AND 2 * ({overlap_words}) > m.core.words)"
    best_match = "max_by(struct(m.first_word, m.last_word, m.license, m.containment), array(m.fit, -m.first_word)) AS best"
    return (
        matches.withColumn(
            "stretch",
            expr(
                f"explode(sequence(match.{bucket_expr} - 1, match.{bucket_expr} + 1))"
            ),
        )
        .groupBy("key", "stretch")
        .agg(collect_set("match").alias("views"))
        .withColumn(
            "found",
            expr(f"filter(views, m -> NOT exists(views, other -> {is_superseded}))"),
        )
        .selectExpr(
            "key",
            f"explode(filter(found, m -> m.{bucket_expr} = stretch AND NOT {has_better_match})) AS m",
        )
        .groupBy("key", "m.template")
        .agg(expr(best_match))
        .groupBy("key")
        .agg(array_sort(collect_list("best")).alias("matches"))
    )
