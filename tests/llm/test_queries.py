"""Tests for the LLM jobs on realistic tables, checked against independently computed results."""

import html
import re
import zlib
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import accumulate, combinations

import numpy as np
import pytest

from martwright.llm import queries
from martwright.plans.job import read_reference_sql
from tests.comparison import query_duckdb, assert_same_rows
from tests.llm.test_neighbours import compute_recall

STATED_LICENSES = {
    "All rights reserved": "All-Rights-Reserved",
    "Apache License, Version 2.0": "Apache-2.0",
    "CC BY-NC 4.0": "CC-BY-NC-4.0",
    "GNU General Public License, version 3": "GPL-3.0",
    "under the MIT License": "MIT",
}


@pytest.fixture(scope="module")
def read(medium_sources):
    """Return a function that queries a table with DuckDB, ordered by the first selected column."""

    def select(columns: str, table_name: str) -> list[tuple]:
        return query_duckdb(
            medium_sources, f"SELECT {columns} FROM {table_name} ORDER BY 1"
        )

    return select


@pytest.fixture(scope="module")
def documents(read) -> list[tuple[int, str]]:
    return read("doc_id, text", "documents")


@pytest.fixture(scope="module")
def library_ids(documents, tokenizer) -> list[np.ndarray]:
    return [
        np.array(encoding.ids, "<u4")
        for encoding in tokenizer.encode_batch([text for _, text in documents])
    ]


def test_bpe_round_trip(spark, medium_sources, documents, library_ids):
    expected = [
        (doc_id, len(ids), sha256(ids).hexdigest(), sha256(text.encode()).hexdigest())
        for (doc_id, text), ids in zip(documents, library_ids)
    ]
    assert_same_rows(queries.bpe_round_trip(spark, medium_sources), expected)


def test_token_stream(spark, medium_sources, documents, library_ids, tmp_path):
    offsets = list(accumulate((len(ids) + 1 for ids in library_ids), initial=0))
    expected = [
        (doc_id, start, len(ids) + 1, zlib.crc32(ids.tobytes() + bytes(4)))
        for (doc_id, _), start, ids in zip(documents, offsets, library_ids)
    ]
    assert_same_rows(
        queries.token_stream(spark, medium_sources, str(tmp_path)), expected
    )
    assert (
        sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))
        < 1.4 * offsets[-1]
    )


def test_exact_duplicates(spark, medium_sources):
    expected = query_duckdb(
        medium_sources, read_reference_sql(queries.exact_duplicates)
    )
    assert_same_rows(queries.exact_duplicates(spark, medium_sources), expected)


def test_near_duplicates_agree_with_shingle_jaccard_similarity(
    spark, medium_sources, documents
):
    results = {
        row.doc_id: row
        for row in queries.near_duplicates(spark, medium_sources).collect()
    }
    inverted_index, sizes = defaultdict(list), {}
    for doc_id, words in ((doc_id, text.lower().split()) for doc_id, text in documents):
        shingles = set(zip(*(words[shift:] for shift in range(5)))) or {tuple(words)}
        sizes[doc_id] = len(shingles)
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    overlap_counts = Counter(
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    )
    jaccard = {
        (a, b): n / (sizes[a] + sizes[b] - n) for (a, b), n in overlap_counts.items()
    }
    assert all(
        results[a].class_id == results[b].class_id
        for (a, b), score in jaccard.items()
        if score >= 0.85
    )
    similar_ids = {
        doc_id for pair, score in jaccard.items() if score >= 0.75 for doc_id in pair
    }
    assert all(results[doc_id].class_size == 1 for doc_id in sizes.keys() - similar_ids)


def test_license_scan(spark, medium_sources, documents):
    expected = [
        (
            doc_id,
            ",".join(
                name for phrase, name in STATED_LICENSES.items() if phrase in text
            ),
        )
        for doc_id, text in documents
    ]
    assert_same_rows(
        queries.license_scan(spark, medium_sources).select("doc_id", "licenses"),
        expected,
    )


def test_toxicity_scores_predict_held_out_labels(
    spark, medium_sources, documents, read
):
    scored = queries.toxicity_scores(spark, medium_sources).collect()
    labels = dict(read("doc_id, toxic", "labels"))
    folds = [
        (doc_id, zlib.crc32(str(doc_id).encode()) % 3 == 1) for doc_id, _ in documents
    ]
    assert_same_rows([row[:2] for row in scored], folds)
    confusion = Counter(
        (labels[row.doc_id], row.predicted)
        for row in scored
        if row.held_out and row.doc_id in labels
    )
    assert confusion[0, 1] <= 1 and confusion[1, 1] >= 2 * confusion[1, 0]


def test_nearest_neighbours(spark, medium_sources, read):
    ids, matrix = map(np.array, zip(*read("vec_id, embedding", "embeddings")))
    assert (
        compute_recall(
            queries.nearest_neighbours(spark, medium_sources).collect(),
            ids,
            matrix,
            k=20,
        )
        >= 0.9
    )


def test_main_text(spark, medium_sources, read):
    def extract_article_text(page_html: str) -> str:
        parts = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page_html, re.DOTALL)[1]
        )
        return "\n".join(
            " ".join(html.unescape(part).split()) for part in parts if part.strip()
        )

    expected = [
        (page_id, extract_article_text(page_html))
        for page_id, page_html in read("page_id, html", "pages")
    ]
    assert_same_rows(
        queries.main_text(spark, medium_sources).select("page_id", "text"), expected
    )


def test_source_mix(spark, medium_sources, documents, read):
    usage = queries.source_mix(spark, medium_sources).collect()
    source_by_id = dict(read("doc_id, source", "documents"))
    assert_same_rows(
        [row[:2] for row in usage],
        [(doc_id, len(text.encode().split())) for doc_id, text in documents],
    )
    weights = {
        source: index % 3 + 1
        for index, source in enumerate(sorted(set(source_by_id.values())))
    }
    for source, weight in weights.items():
        rows = [row for row in usage if source_by_id[row.doc_id] == source]
        assert rows[0].target == pytest.approx(
            sum(row.size for row in usage) * weight / sum(weights.values())
        )
        assert sum(row.taken for row in rows) == round(rows[0].target)
        assert all(row.taken <= 3 * row.size for row in rows)


def test_url_verdicts(spark, medium_sources, read):
    is_blocked_sql = r"regexp_matches(url, '\.example\.org/(es/|en/1)|\.com/de/')"
    classified_df = queries.url_verdicts(spark, medium_sources).selectExpr(
        "page_id", "verdict = 'block'"
    )
    assert_same_rows(classified_df, read(f"page_id, {is_blocked_sql}", "pages"))
