"""Filter pages by URL using only Spark built-in functions.

Matching explicit rules take precedence. All other pages are classified by a per-host tree of path
templates, built level by level from counts of labelled pages.
"""

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    expr,
    get,
    lit,
    posexplode,
    regexp_extract,
    regexp_replace,
    size,
    split,
    struct,
    translate,
    try_divide,
    when,
)

from martwright.functions.columns import alias_columns
from martwright.llm.rows import sanitize_text, with_group_aggregates
from martwright.operators.skew import broadcast_if_fits, join_lookup
from martwright.storage.scratch import (
    materialize,
    materialize_with_metrics,
    release,
    scratch_scope,
)

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# Wildcards for inherently variable path components: UUIDs or long hexadecimal ids, and numbers.
_WILDCARD_PATTERNS = {
    r"\b(\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}|\p{XDigit}{16,})\b": "{id}",
    r"[0-9]+": "{n}",
}
# A branch differs from its siblings if its bad-page rate is over this many standard errors from the pooled rate.
_CRITICAL_Z_SCORE = 2.58
# Branches that differ from their siblings are bucketed into this many bins by bad-page rate and merged per bin.
_NUM_SHARE_BINS = 5
# Smoothing prior for each template: a pseudocount of labelled pages and the fraction of them that are bad.
_PRIOR_PAGES, _PRIOR_SHARE = 2, 0.1

_COUNT_COLUMNS = ("pages", "labelled", "bad")


class UrlRule(NamedTuple):
    """A verdict for the pages of ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


def extract_host(url_column: str = "url") -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``. Empty if absent."""
    host = regexp_extract(sanitize_text(url_column), _HOST_AND_PATH_PATTERN, 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase).alias("host")


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] = (),
    is_bad: Column | None = None,
    block_threshold: float = 0.8,
    min_pages: int = 5,
    min_fanout: int = 10,
    max_depth: int | None = None,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``purity`` for each page.

    The longest matching rule applies, with ties broken by order in ``rules``. Other pages are blocked if
    their template's ``purity``, the smoothed fraction of labelled pages that are bad, is at least
    ``block_threshold``. Labels come from ``is_bad``, falling back to the rule verdict if null or omitted.

    In a template, ``{n}`` is a number and ``{id}`` an identifier. Under a parent with at least ``min_fanout``
    branches, ``*`` replaces those with fewer than ``min_pages`` pages. ``{a..z}`` merges branches with at
    least ``min_pages`` labels and similar bad-page rates. Full paths are used unless ``max_depth`` is set,
    in which case ``**`` replaces all deeper segments.

    A null URL, or one without ``://``, has an empty host and path. Templates without labels are allowed.
    Duplicate rows are each counted, other columns are ignored, and empty input produces no rows.
    """
    path = regexp_extract(sanitize_text("url"), _HOST_AND_PATH_PATTERN, 2).alias("path")
    label = (lit(None) if is_bad is None else is_bad).cast("boolean").alias("is_bad")
    urls = (
        pages.select("page_id", extract_host(), path, label)
        .withColumns(
            {
                "ruling": _match_longest_rule(rules),
                "shape": _normalize_path_segments(max_depth),
            }
        )
        .withColumn("is_bad", coalesce("is_bad", col("ruling.verdict") == BLOCK))
    )
    counts = {
        "pages": count("*"),
        "labelled": count("is_bad"),
        "bad": count_if("is_bad"),
    }
    paths = (
        urls.groupBy("host", "shape")
        .agg(*alias_columns(counts))
        .withColumn("template", lit(""))
    )
    # ``rest`` holds the segments of the normalized path (``shape``) not yet covered by its template.
    pending_count = count_if(size("rest") > 0)
    paths, metrics = materialize_with_metrics(
        paths.withColumn("rest", col("shape")), growing=pending_count
    )
    while metrics["growing"]:
        with scratch_scope() as scope:
            at_branch = _extend_templates_to_branch(
                paths.where("size(rest) > 0"), min_pages, min_fanout
            )
            extended = _extend_templates_one_level(
                at_branch, min_pages, min_fanout
            ).unionByName(paths.where("size(rest) = 0"))
            extended, metrics = materialize_with_metrics(
                extended, growing=pending_count
            )
            scope.keep(extended)
        release(paths)
        paths = extended

    purity = (F.sum("bad") + _PRIOR_PAGES * _PRIOR_SHARE) / (
        F.sum("labelled") + _PRIOR_PAGES
    )
    templates = with_group_aggregates(
        paths, ["host", "template"], "shape", purity=purity
    ).drop("rest", *_COUNT_COLUMNS)
    template_verdict = when(col("purity") >= block_threshold, BLOCK).otherwise(ALLOW)
    return join_lookup(urls, broadcast_if_fits(templates), ["host", "shape"]).select(
        "page_id",
        "host",
        "path",
        "ruling.rule",
        coalesce("ruling.verdict", template_verdict).alias("verdict"),
        expr("IF(template = '', '/', template) AS template"),
        "purity",
    )


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    """Return a struct of the longest matching ``rule`` and its ``verdict``, or null if none matches."""
    matched_rule = when(
        lit(False), lit(None).cast("STRUCT<rule STRING, verdict STRING>")
    )
    for verdict, host, path in sorted(
        rules, key=lambda rule: -len(rule.host + rule.path)
    ):
        is_match = concat(lit("."), "host").endswith(f".{host}") & col(
            "path"
        ).startswith(path)
        matched_rule = matched_rule.when(
            is_match,
            struct(lit(host + path).alias("rule"), lit(verdict).alias("verdict")),
        )
    return matched_rule


def _normalize_path_segments(max_depth: int | None) -> Column:
    """Split the path into segments, replacing ids and numbers with wildcards."""
    path = col("path")
    for pattern, wildcard in _WILDCARD_PATTERNS.items():
        path = regexp_replace(path, pattern, wildcard)
    segments = array_remove(split(path, "/"), "")
    if max_depth is None:
        return segments
    truncated = array_append(F.slice(segments, 1, max_depth), "**")
    return when(size(segments) > max_depth, truncated).otherwise(segments)


def _extend_templates_to_branch(
    paths: DataFrame, min_pages: int, min_fanout: int
) -> DataFrame:
    """Extend each template to the next level where its paths diverge, or to their ends if they never do.

    A node's only child keeps its segment name unless it qualifies for a wildcard, so building the tree
    takes one pass per branch point instead of one per level.
    """
    parent_key = ["host", "template"]
    levels = paths.select(
        *parent_key, "pages", posexplode("rest").alias("level", "segment")
    ).groupBy(*parent_key, "level")
    is_branch = expr(
        f"min(segment) != max(segment) OR (sum(pages) < {min_pages} AND {min_fanout} <= 1)"
    )
    branch_points = (
        levels.agg(is_branch.alias("is_fork"))
        .where("is_fork")
        .groupBy(*parent_key)
        .agg(F.min("level").alias("fork"))
    )
    template = expr("concat_ws('/', template, slice(rest, 1, fork))")
    return (
        join_lookup(paths, broadcast_if_fits(branch_points), parent_key)
        .withColumn("fork", coalesce("fork", size("rest")))
        .withColumns(
            {"template": template, "rest": expr("slice(rest, fork + 1, size(rest))")}
        )
        .drop("fork")
    )


def _extend_templates_one_level(
    paths: DataFrame, min_pages: int, min_fanout: int
) -> DataFrame:
    """Extend each path's template with the name of the branch that its next segment belongs to."""
    parent_key = ["host", "template"]
    paths = paths.withColumns(
        {"segment": get("rest", 0), "rest": expr("slice(rest, 2, size(rest))")}
    )
    branches = paths.dropna(subset="segment").groupBy(*parent_key, "segment")
    branches = branches.agg(
        *alias_columns({name: F.sum(name) for name in _COUNT_COLUMNS})
    )
    pooled_rate = try_divide(F.sum("bad"), F.sum("labelled"))
    branches = with_group_aggregates(
        branches, parent_key, "segment", siblings=count("*"), pooled=pooled_rate
    )

    # Segments never contain a slash, so they cannot collide with the slash-prefixed bucket names.
    bucket_sql = f"""CASE
        WHEN pages < {min_pages} AND siblings >= {min_fanout} THEN '/variable'
        WHEN labelled < greatest({min_pages}, 1) THEN segment
        WHEN abs(bad - labelled * pooled) <= {_CRITICAL_Z_SCORE} * sqrt(labelled * pooled * (1 - pooled))
            THEN '/usual'
        ELSE '/' || least({_NUM_SHARE_BINS} * bad DIV labelled, {_NUM_SHARE_BINS - 1}) END"""
    buckets = materialize(
        branches.select(*parent_key, "segment", expr(bucket_sql).alias("kind"))
    )
    merged = with_group_aggregates(
        buckets,
        [*parent_key, "kind"],
        "segment",
        first=F.min("segment"),
        last=F.max("segment"),
    )
    name_sql = "IF(kind = '/variable', '*', IF(first = last, first, '{' || first || '..' || last || '}'))"
    joined = join_lookup(
        paths,
        merged.select(*parent_key, "segment", expr(name_sql).alias("name")),
        [*parent_key, "segment"],
    )
    return joined.withColumn("template", concat_ws("/", "template", "name")).drop(
        "segment", "name"
    )
