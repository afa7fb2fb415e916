"""Tests for source mixing, checked against hand-computed targets and exact word counts."""

from collections import Counter

import numpy as np
import pytest

from martwright.errors import DataQualityError
from martwright.llm import mixing
from martwright.llm.mixing import compute_capped_targets, mix_sources, permute
from martwright.llm.queries import rotating_weights
from tests.comparison import assert_same_rows
from tests.llm.corpus import EDGE_CASE_DOCUMENTS

SOURCE_SIZES = {
    "big": [n % 37 for n in range(150)],
    "mid": [400, 3, 50],
    "tiny": [5],
    None: [60, 61],
    "unused": [9],
}
WEIGHTS = {"big": 1, "mid": 1, "tiny": 5, None: 0.2}


@pytest.fixture(scope="module")
def docs(table):
    """Return documents in which each word encodes its source, document ID and position."""
    sizes = [
        (source, size)
        for source, doc_sizes in SOURCE_SIZES.items()
        for size in doc_sizes
    ]
    rows = [
        (doc_id, "\t ".join(f"{source}:{doc_id}:{n}" for n in range(size)), source)
        for doc_id, (source, size) in enumerate(sizes)
    ]
    return table("doc_id LONG, text STRING, source STRING", rows)


@pytest.fixture(scope="module")
def mixture(docs):
    return mix_sources(docs, WEIGHTS, block_words=16, shard_blocks=20)


def test_redistributes_excess_until_targets_are_within_caps():
    targets = compute_capped_targets(
        np.array([30, 300, 3000, 90]), np.array([3.0, 2, 1, 0]), total=900
    )
    assert targets.tolist() == [30, 300, 570, 0]


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1000])
def test_permute_returns_key_dependent_permutation(size):
    orders = [
        permute(
            np.arange(size), np.full(size, size), np.full(size, key, np.uint64)
        ).tolist()
        for key in (1, 2)
    ]
    assert all(sorted(order) == list(range(size)) for order in orders)
    assert size < 16 or orders[0] != orders[1]


def test_each_source_meets_target_and_is_sampled_evenly(mixture):
    usage = mixture.usage().collect()
    blocks = mixture.blocks().collect()
    freq = Counter(token for block in blocks for token in block.tokens)
    assert Counter(int(token.split(":")[1]) for token in freq.elements()) == Counter(
        {r.doc_id: r.taken for r in usage}
    )
    unit_target = (sum(map(sum, SOURCE_SIZES.values())) - 3 * 453 - 3 * 5) / 1.2
    for source, target in {
        "big": unit_target,
        "mid": 3 * 453,
        "tiny": 3 * 5,
        None: unit_target / 5,
        "unused": 0,
    }.items():
        counts = [
            count for token, count in freq.items() if token.startswith(f"{source}:")
        ]
        assert sum(counts) == round(target)
        assert all(
            abs(count - target / sum(SOURCE_SIZES[source])) < 1 for count in counts
        )


def test_shards_are_filled_with_whole_blocks_from_multiple_sources(mixture):
    blocks = mixture.blocks().collect()
    assert sorted((block.shard, block.slot) for block in blocks) == [
        divmod(n, 20) for n in range(len(blocks))
    ]
    assert all(
        token.startswith(f"{block.source}:")
        for block in blocks
        for token in block.tokens
    )
    assert all(
        count <= 3
        for count in Counter(b.source for b in blocks if len(b.tokens) != 16).values()
    )
    big_per_shard = [
        sum(b.source == "big" for b in blocks if b.shard == shard)
        for shard in range(len(blocks) // 20)
    ]
    assert (
        all(0 < count < 20 for count in big_per_shard) and len(set(big_per_shard)) > 2
    )


def test_passages_contain_same_words_as_blocks(docs, mixture):
    passages = mixture.passages().collect()
    originals = {row.doc_id: row.text for row in docs.collect()}
    block_token_counts = Counter(
        token for block in mixture.blocks().collect() for token in block.tokens
    )
    assert (
        Counter(word for row in passages for word in row.text.split())
        == block_token_counts
    )
    assert all(
        span in originals[row.doc_id]
        for row in passages
        for span in row.text.split("\n")
    )


def test_mix_is_independent_of_partitioning(docs, mixture):
    repartitioned_mix = mix_sources(
        docs.repartition(3), WEIGHTS, block_words=16, shard_blocks=20
    )
    assert_same_rows(repartitioned_mix.blocks(), mixture.blocks())


def test_word_counts_reconcile_for_edge_case_documents(odd_docs):
    mixed = mix_sources(odd_docs, rotating_weights)
    usage = mixed.usage().collect()
    passages_df = mixed.passages()
    sizes = [
        (doc_id, len((text or "").encode().split()))
        for doc_id, text, *_ in EDGE_CASE_DOCUMENTS
    ]
    assert_same_rows([row[:2] for row in usage], sizes)
    assert all(row.taken == 3 * row.size for row in usage if row.source_size < 100)
    assert passages_df.columns == odd_docs.columns
    mixed_word_count = sum(
        len(row.text.encode().split()) for row in passages_df.collect()
    )
    assert (
        mixed_word_count
        == sum(row.taken for row in usage)
        == sum(size for _, size in sizes)
    )


def test_rejects_too_many_sources(docs, monkeypatch):
    monkeypatch.setattr(mixing, "MOST_SOURCES", 4)
    with pytest.raises(DataQualityError):
        mix_sources(docs, WEIGHTS)


def test_empty_input_returns_empty_mix(no_docs):
    mixed = mix_sources(no_docs, rotating_weights)
    assert mixed.usage().collect() == mixed.passages().collect() == []
