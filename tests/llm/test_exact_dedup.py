"""Tests for exact deduplication, using brute-force grouping by full text as the reference."""

from collections import defaultdict
from hashlib import sha256

import pytest

from martwright.llm.exact_dedup import (
    LONGEST_CHUNK,
    drop_exact_duplicates,
    find_exact_duplicates,
    split_content_defined_chunks,
)
from tests.comparison import assert_same_rows
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_DOCUMENTS, generate_text


def brute_force_dedup(rows: list[tuple]) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[b"".join((text or "").encode().split())].append(
            (-len(text or ""), doc_id is None, doc_id)
        )
    return [
        (doc_id, min(members)[2], len(members), rank == 0, sha256(content).hexdigest())
        for content, members in groups.items()
        for rank, (*_, doc_id) in enumerate(sorted(members))
    ]


@pytest.mark.parametrize(
    "content", [b"", b"a", b"a" * 50_000, bytes(50_000), LONG_TEXT.encode()], ids=len
)
def test_chunks_have_bounded_size_and_reconstruct_input(content):
    chunks = list(split_content_defined_chunks(content))
    assert b"".join(chunks) == content
    assert all(0 < len(chunk) <= LONGEST_CHUNK for chunk in chunks)


def test_insertion_changes_only_nearby_chunks():
    content = generate_text(20_000, 1).encode()
    assert (
        len(
            set(split_content_defined_chunks(b"preface" + content))
            - set(split_content_defined_chunks(content))
        )
        <= 2
    )


def test_edge_case_duplicate_groups_match_brute_force(odd_docs):
    assert_same_rows(
        find_exact_duplicates(odd_docs).drop("key"),
        brute_force_dedup(EDGE_CASE_DOCUMENTS),
    )


def test_hash_collisions_do_not_merge_distinct_documents(texts):
    first = generate_text(3000, 1)
    second = generate_text(3000, 2)
    documents = [generate_text(5, n) for n in range(600)] + [
        first + second,
        second + first,
        f"{first}\n{second}",
    ]
    result_df = find_exact_duplicates(texts(documents), identifier_bytes=1)
    assert_same_rows(
        result_df.drop("key"), brute_force_dedup(list(enumerate(documents)))
    )


def test_keeps_one_row_per_group_and_preserves_columns(odd_docs):
    deduplicated_rows = drop_exact_duplicates(odd_docs).collect()
    assert_same_rows(
        [row[:1] for row in deduplicated_rows],
        [row[:1] for row in brute_force_dedup(EDGE_CASE_DOCUMENTS) if row[3]],
    )
    assert set(deduplicated_rows) <= set(odd_docs.collect())


def test_empty_input_returns_no_rows(no_docs):
    assert drop_exact_duplicates(no_docs).collect() == []
