"""Entity resolution using shared identifiers and fuzzy name matching."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, expr, greatest, least, length, lit

from martwright.functions.columns import ColumnNames, as_list, union_all
from martwright.operators.skew import hint_shuffle_join, join_lookup
from martwright.session import get_shuffle_partitions
from martwright.storage.scratch import materialize, materialize_with_metrics, release

# A signature shared by more typical-length strings than this is refined instead of compared pairwise.
_CROWDED = 100
_TYPICAL_TEXT_LENGTH = 20
# Records with identical text are salted into chunks of about this size to spread the join across tasks.
_CHUNK = 1000

# Possible (growth, shift) length changes from two edits: ``growth`` is the total, and ``shift`` is the
# change in the first edited segment. Strings only probe for candidates of equal or shorter length.
_LENGTH_CHANGES = [(0, -1), (0, 0), (0, 1), (1, 0), (1, 1), (2, 0), (2, 1), (2, 2)]


def link_by_shared_values(
    df: DataFrame, id_column: str, value: ColumnNames, most_holders: int
) -> DataFrame:
    """Return edges linking each ID that shares a value to the smallest such ID, ``first_holder``.

    Values shared by more than ``most_holders`` distinct IDs are treated as placeholders and ignored.
    """
    value = as_list(value)
    df = df.select(id_column, *value).dropna().distinct()
    shared_values = (
        df.groupBy(*value)
        .agg(F.min(id_column).alias("first_holder"), count("*").alias("_holders"))
        .where(col("_holders").between(2, most_holders))
    )
    return join_lookup(df, shared_values, value, "inner").select(
        id_column, "first_holder"
    )


def connected_components(
    links: DataFrame, src_column: str, dst_column: str
) -> DataFrame:
    """Label each ``node`` with the smallest node in its ``component``, omitting that smallest node itself.

    Alternates the large-star and small-star steps of Kiveris et al. (SoCC 2014). The number of
    edges never grows, and long chains converge in a polylogarithmic number of iterations.
    """
    edges = links.select(
        greatest(src_column, dst_column).alias("high"),
        least(src_column, dst_column).alias("low"),
    )
    edges = materialize(edges.where("high > low").distinct())
    while True:
        contracted_edges, metrics = materialize_with_metrics(
            _contract_stars(edges.select("high", "low")), moved=F.max("moved")
        )
        release(edges)
        edges = contracted_edges
        if not metrics["moved"]:
            return edges.selectExpr("high AS node", "low AS component")


def find_pairs_within_two_edits(
    records: DataFrame, key: str, group: str, text: str
) -> DataFrame:
    """Find all pairs of records in the same ``group`` whose ``text`` is within Levenshtein distance 2.

    Returns the smaller ``key``, the larger as ``other_<key>``, and their ``distance``. Records with a
    null group or empty text match nothing.

    Two edits affect at most two segments of a string, so strings are compared only if they match with
    two segments masked. When many match, for example on a common suffix, they are repeatedly split into
    twice as many segments so that less is masked. This blocking scheme misses no pairs and avoids
    comparing large groups pairwise.
    """
    records = records.selectExpr(
        f"`{key}` AS id", f"`{group}` AS scope", f"`{text}` AS text"
    )
    records = materialize(records.where("scope IS NOT NULL AND text != ''"))
    spellings = materialize(
        records.groupBy("scope", "text").agg(
            F.min("id").alias("spelling"), ceil(count("*") / _CHUNK).alias("chunks")
        )
    )
    records_with_spelling = join_lookup(records, spellings, ["scope", "text"], "inner")
    exact_matches = spellings.selectExpr(
        "spelling", "spelling AS other", "chunks", "0 AS distance"
    )
    salted_records = records_with_spelling.selectExpr(
        "spelling AS other", "pmod(xxhash64(id), chunks) AS chunk", "id AS other_id"
    )
    return (
        exact_matches.unionByName(_find_similar_spellings(spellings))
        .join(records_with_spelling.select("spelling", "id"), "spelling")
        .withColumn("chunk", expr("explode(sequence(0, chunks - 1))"))
        .join(hint_shuffle_join(salted_records), ["other", "chunk"])
        .where("distance > 0 OR id < other_id")
        .selectExpr(
            f"least(id, other_id) AS `{key}`",
            f"greatest(id, other_id) AS `other_{key}`",
            "distance",
        )
    )


def _contract_stars(edges: DataFrame) -> DataFrame:
    """Run one large-star step and one small-star step, redirecting edges to the smallest neighbors."""
    min_neighbor_by_low = edges.groupBy(col("high").alias("low")).agg(
        F.min("low").alias("lower")
    )
    large_star_edges = join_lookup(edges, min_neighbor_by_low, "low").selectExpr(
        "high", "coalesce(lower, low) AS low", "lower IS NOT NULL AS moved"
    )
    min_neighbor_by_high = large_star_edges.groupBy("high").agg(
        F.min("low").alias("lowest")
    )
    return (
        join_lookup(large_star_edges, min_neighbor_by_high, "high")
        .selectExpr(
            "IF(low = lowest, high, low) AS high",
            "lowest AS low",
            "moved OR low != lowest AS moved",
        )
        .groupBy("high", "low")
        .agg(F.max("moved").alias("moved"))
    )


def _find_similar_spellings(spellings: DataFrame) -> DataFrame:
    """Return unique pairs of different spellings within two edits, with the chunk count of ``other``."""
    matches = []
    num_segments = 3
    while True:
        probes = _compute_signatures(spellings, num_segments, _LENGTH_CHANGES)
        signature_index = _compute_signatures(
            spellings, num_segments, length_changes=[(0, 0)]
        )
        hot_signatures = materialize(
            _find_hot_signatures(signature_index, num_segments)
        )
        candidates = signature_index.join(
            hot_signatures, "signature", "left_anti"
        ).selectExpr(
            "signature", "scope", "spelling AS other", "text AS other_text", "chunks"
        )
        matches.append(
            probes.drop("chunks")
            .join(hint_shuffle_join(candidates), ["signature", "scope"])
            .where("length(text) > length(other_text) OR spelling < other")
            .selectExpr(
                "spelling",
                "other",
                "chunks",
                "levenshtein(text, other_text, 2) AS distance",
            )
            .where("distance > 0")
        )
        if hot_signatures.isEmpty():
            return union_all(matches).distinct()
        pending_spellings = materialize(
            probes.join(hot_signatures, "signature", "left_semi")
            .drop("signature")
            .distinct()
        )
        spellings = pending_spellings.repartition(
            get_shuffle_partitions(pending_spellings.sparkSession), "spelling"
        )
        num_segments *= 2


def _find_hot_signatures(own: DataFrame, num_segments: int) -> DataFrame:
    """Return the signatures whose strings are cheaper to segment further than to compare pairwise.

    Segmentation cost is up to quadratic in string length, so longer strings get a higher threshold. With
    one segment per character, no further split is possible and strings sharing a signature are true matches.
    """
    signature_counts = (
        own.where(length("text") > num_segments)
        .groupBy("signature", length("text").alias("length"))
        .count()
    )
    threshold = _CROWDED * greatest(
        F.pow(col("length") / _TYPICAL_TEXT_LENGTH, 2), lit(1)
    )
    return signature_counts.where(col("count") > threshold).select("signature")


def _compute_signatures(
    spellings: DataFrame, num_segments: int, length_changes: list[tuple[int, int]]
) -> DataFrame:
    """Compute blocking signatures by hashing a candidate string of length ``size`` with segments i and j masked."""
    length_changes_sql = ", ".join(
        f"({growth}, {shift})" for growth, shift in length_changes
    )
    return (
        spellings.selectExpr(
            "*", f"inline(array({length_changes_sql})) AS (growth, shift)"
        )
        .withColumn("size", expr("length(text) - growth").cast("long"))
        .where("size > 0")
        .withColumn("parts", expr(f"greatest(least(size, {num_segments}), 2)"))
        .withColumn("i", expr("explode(sequence(0, parts - 2))"))
        .withColumn("j", expr("explode(sequence(i + 1, parts - 1))"))
        .where("j > i + 1 OR shift = 0")
        .selectExpr(
            *spellings.columns,
            """xxhash64(
                scope, size, i, j,
                left(text, i * size DIV parts),
                substr(text, (i + 1) * size DIV parts + shift + 1, j * size DIV parts - (i + 1) * size DIV parts),
                right(text, size - (j + 1) * size DIV parts)
            ) AS signature""",
        )
    )
