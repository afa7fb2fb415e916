"""Tests for near-duplicate detection, checked against brute-force pairwise alignment."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from martwright.llm import near_dedup
from martwright.llm.near_dedup import (
    drop_near_duplicates,
    find_near_duplicates,
    attach_pair_shingles,
)
from martwright.llm.prefix_filter import possible_links
from martwright.llm.shingles import (
    SHINGLE_DTYPE,
    are_similar,
    banded_indel_distance,
    order_min_hash,
    compute_shingle_sequences,
)
from martwright.session import clone_session
from tests.comparison import assert_same_rows
from tests.llm.corpus import LONG_TEXT, apply_random_edits, generate_text, words

sequences = st.lists(st.integers(0, 4), min_size=1, max_size=60)


def lcs_length(left: list, right: list) -> int:
    previous = [0] * (len(right) + 1)
    for item in left:
        current = [0]
        for index, other in enumerate(right):
            current.append(
                previous[index] + 1
                if item == other
                else max(previous[index + 1], current[-1])
            )
        previous = current
    return previous[-1]


def meets_alignment_threshold(left: list, right: list, percent: int = 80) -> bool:
    matches = lcs_length(left, right)
    return 100 * matches >= percent * (len(left) + len(right) - matches)


def find_similar_pairs(corpus: list[str]) -> list[tuple[int, int]]:
    shingled = [
        list(zip(*(text.split()[shift:] for shift in range(5)))) for text in corpus
    ]
    return [
        (left_id, right_id)
        for (left_id, left), (right_id, right) in combinations(enumerate(shingled), 2)
        if 2 * len(set(left) & set(right)) >= len(set(left))
        and meets_alignment_threshold(left, right)
    ]


def shingles(text: str) -> np.ndarray:
    return compute_shingle_sequences(pa.array([text]), 5)[0]


@settings(max_examples=300)
@given(
    left=sequences,
    right=sequences,
    spare=st.integers(0, 30),
    percent=st.sampled_from([30, 50, 80, 100]),
)
def test_banded_alignment_matches_full_alignment(left, right, spare, percent):
    gaps = len(left) + len(right) - 2 * lcs_length(left, right)
    band = abs(len(left) - len(right)) + spare
    banded_distance = banded_indel_distance(np.array(left), np.array(right), band)
    assert banded_distance == gaps if gaps <= band else banded_distance >= gaps
    assert are_similar(
        np.array(left), np.array(right), percent / 100
    ) == meets_alignment_threshold(left, right, percent)


def test_signatures_distinguish_reordered_passages_from_word_edits():
    passages = [generate_text(200, n) for n in range(8)]
    original, reordered, edited = (
        order_min_hash(shingles(text), tables=200, samples=4)
        for text in (
            " ".join(passages),
            " ".join(passages[::-1]),
            apply_random_edits(" ".join(passages), 6, 1),
        )
    )
    assert np.mean(original == reordered) < 0.1 and np.mean(original == edited) > 0.75


def test_similarity_accounts_for_repeated_shingles():
    assert not are_similar(shingles("a b c " * 50), shingles("a b c " * 100), 0.8)
    assert are_similar(shingles("a b c " * 90), shingles("a b c " * 100), 0.8)


def test_long_text_matches_copy_with_moved_passage():
    tokens = LONG_TEXT.split()
    assert are_similar(
        shingles(LONG_TEXT), shingles(" ".join(tokens[50:] + tokens[:50])), 0.8
    )


def test_clusters_are_connected_components_of_similar_pairs(texts):
    rng = random.Random(0)
    passage = generate_text(50, "common")
    edit_chain = [generate_text(100, "chain")]
    for step in range(12):
        edit_chain.append(apply_random_edits(edit_chain[-1], 2, step))
    corpus = [
        apply_random_edits(generate_text(90, n % 4), rng.randrange(4), n)
        for n in range(100)
    ]
    corpus += (
        [f"{passage} {generate_text(n % 20 + 1, n)}" for n in range(40)]
        + edit_chain
        + [generate_text(30, "copied")] * 60
    )
    rng.shuffle(corpus)

    labels = list(range(len(corpus)))
    for pair in find_similar_pairs(corpus):
        low, high = sorted(labels[node] for node in pair)
        labels = [low if label == high else label for label in labels]
    expected = [
        (doc_id, label, labels.count(label), doc_id == label)
        for doc_id, label in enumerate(labels)
    ]
    assert_same_rows(find_near_duplicates(texts(corpus)).drop("key"), expected)


def test_groups_connected_through_leaders_skip_pairwise_comparison(texts, monkeypatch):
    def spy_possible_links(*args):
        pairs_df = possible_links(*args)
        pair_counts.append(pairs_df.count())
        return pairs_df

    # Four near-duplicate groups. Adjacent groups differ by three words; the others are too dissimilar to match.
    pair_counts, base, corpus = [], words(150, "base"), []
    for group in range(4):
        corpus += [" ".join([*base, f"end{group}x{n}"]) for n in range(40)]
        for offset in (10, 20, 30):
            base[30 * group + offset] = f"new{group}x{offset}"
    monkeypatch.setattr(near_dedup, "possible_links", spy_possible_links)
    clusters_df = find_near_duplicates(texts(corpus)).drop("key")
    assert_same_rows(
        clusters_df,
        [(doc_id, 0, len(corpus), doc_id == 0) for doc_id in range(len(corpus))],
    )
    assert pair_counts == [0]


def test_prefix_filter_skips_pairs_in_same_cluster_or_sharing_only_a_passage(table):
    base = generate_text(150, "base")
    passage = generate_text(70, "common")
    cluster = [apply_random_edits(base, 1, n) for n in range(200)]
    others = [f"{passage} {generate_text(30, n)}" for n in range(200)] + [
        apply_random_edits(base, 9, n) for n in range(200, 220)
    ]
    others.append(apply_random_edits(others[0], 1, "late"))
    serialized = [
        shingles(text).astype(SHINGLE_DTYPE).tobytes() for text in cluster + others
    ]
    rows = [
        (node, node if node >= len(cluster) else 0, packed)
        for node, packed in enumerate(serialized)
    ]
    pairs_df = possible_links(
        table("node LONG, class LONG, shingles BINARY", rows), 60_000, 0.8
    )
    assert [sorted([pair.node, pair.other]) for pair in pairs_df.collect()] == [
        [len(cluster), len(rows) - 1]
    ]


def test_prefix_filter_prunes_candidates_near_large_cluster_without_false_negatives(
    table,
):
    def replace_words(*positions: int) -> str:
        return " ".join(
            f"new{positions}{n}".replace(" ", "") if n in positions else word
            for n, word in enumerate(base)
        )

    base = words(150, "base")
    corpus = [
        replace_words(30, 70, 110),
        *(replace_words(position) for position in range(10, 140)),
    ]
    rows = [
        (node, min(node, 1), shingles(text).tobytes())
        for node, text in enumerate(corpus)
    ]
    pairs = possible_links(
        table("node LONG, class LONG, shingles BINARY", rows), 20_000, 0.8
    )
    pairs = pairs.select("other", "node").collect()
    similar = {
        (0, n)
        for n, text in enumerate(corpus)
        if n and meets_alignment_threshold(shingles(corpus[0]), shingles(text))
    }
    assert similar and similar <= set(pairs) and len(pairs) < 40


def test_skewed_leader_pairs_are_distributed_across_partitions(spark, table):
    session = clone_session(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    pairs = [(node, 0, 4000) for node in range(1, 4001)] + [(4002, 4001, 1)]
    shingle_rows = [(node, str(node).encode()) for node in range(4003)]
    joined_df = attach_pair_shingles(
        table("node LONG, other LONG, company LONG", pairs, session),
        table("node LONG, shingles BINARY", shingle_rows, session),
    )
    rows = joined_df.selectExpr(
        "node", "other", "shingles", "other_shingles", "spark_partition_id() AS task"
    ).collect()
    actual = sorted(
        (row.node, row.other, int(row.shingles), int(row.other_shingles))
        for row in rows
    )
    assert actual == [(node, other, node, other) for node, other, _ in pairs]
    assert max(Counter(row.task for row in rows).values()) < len(pairs) / 2
    assert joined_df.groupBy("other", "slice").count().where("count > 600").isEmpty()


def test_deduplicates_edge_case_documents_and_preserves_columns(odd_docs):
    deduped = drop_near_duplicates(odd_docs).collect()
    assert_same_rows(
        [row[:1] for row in deduped],
        [(doc_id,) for doc_id in (1, 4, 5, 6, 6, None, 8, 7, -9, 2**63 - 1)],
    )
    assert set(deduped) <= set(odd_docs.collect())


def test_shingles_ignore_case_and_whitespace():
    assert (
        shingles("\n".join(words(9, 1)).upper() + " ").tolist()
        == shingles(generate_text(9, 1)).tolist()
    )


def test_empty_input_returns_no_rows(no_docs):
    assert drop_near_duplicates(no_docs).collect() == []
