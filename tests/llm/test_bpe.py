"""Tests for byte-pair encoding, using the tokenizers library as the reference."""

import json
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from martwright.llm import pretokenize
from martwright.llm.arrays import TOKEN_ID_DTYPE
from martwright.llm.bpe import (
    decode_documents,
    decode_ids,
    encode_documents,
    encode_with_library,
    merge_words,
)
from martwright.llm.pretokenize import TextEncoder
from martwright.llm.queries import get_default_tokenizer_path
from martwright.llm.vocabulary import (
    Vocabulary,
    read_tokenizer_definition,
    get_special_token_ids,
)
from tests.comparison import assert_same_rows, get_physical_plan
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, generate_text

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\u00a0",
    "\u2003",
    "\x1c",
    "\x85",
    "'s",
    "'ll",
    "'",
    "a",
    "the",
    "É",
    "7",
    ".",
]
FRAGMENTS += ["!?", "語", "🙂", "\u088f", "<|endoftext|>", "<|endof", "text|>"]
tricky_texts = st.lists(
    st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=12
).map("".join)


def pack_token_ids(ids: list[int]) -> bytes:
    return np.array(ids, TOKEN_ID_DTYPE).tobytes()


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary.of(read_tokenizer_definition(get_default_tokenizer_path()))


@pytest.fixture(scope="module")
def encoder(vocabulary) -> TextEncoder:
    return TextEncoder(
        partial(merge_words, vocabulary),
        get_special_token_ids(read_tokenizer_definition(get_default_tokenizer_path())),
    )


@settings(max_examples=400)
@given(values=st.lists(tricky_texts, max_size=6))
def test_encoding_matches_library_and_round_trips(
    encoder, vocabulary, tokenizer, values
):
    ids = encoder.encode(pa.array(values, pa.string()))
    assert ids.to_pylist() == [
        pack_token_ids(tokenizer.encode(text).ids) for text in values
    ]
    assert decode_ids(vocabulary, ids) == values


@pytest.mark.parametrize("size", [127, 128, 129, 5000])
def test_merges_match_library_around_short_word_threshold(encoder, tokenizer, size):
    values = [
        "a" * size,
        "=" * size,
        " " * size,
        generate_text(size, size).replace(" ", "")[:size],
        "語" * size,
    ]
    assert encoder.encode(pa.array(values)).to_pylist() == [
        pack_token_ids(tokenizer.encode(text).ids) for text in values
    ]


def test_cache_eviction_does_not_change_token_ids(encoder, tokenizer, monkeypatch):
    monkeypatch.setattr(pretokenize, "_MEMO_BYTES", 100)
    for text in [
        generate_text(50, 1),
        f"{generate_text(50, 2)}<|endoftext|>",
        generate_text(50, 1),
    ]:
        assert encoder.encode(pa.array([text])).to_pylist() == [
            pack_token_ids(tokenizer.encode(text).ids)
        ]


@settings(max_examples=100)
@given(ids=st.lists(st.integers(0, 300) | st.integers(50_250, 50_260), max_size=10))
def test_decoding_arbitrary_ids_matches_library(vocabulary, tokenizer, ids):
    assert decode_ids(vocabulary, pa.array([pack_token_ids(ids)])) == [
        tokenizer.decode(ids, skip_special_tokens=False)
    ]


@pytest.mark.parametrize("encode", [encode_documents, encode_with_library])
def test_edge_case_documents_round_trip_without_shuffle(odd_docs, tokenizer, encode):
    encoded_df = encode(odd_docs, get_default_tokenizer_path())
    expected = [
        (doc_id, tokenizer.encode(text or "").ids)
        for doc_id, text, *_ in EDGE_CASE_DOCUMENTS
    ]
    assert_same_rows(
        encoded_df.select("doc_id", "n_tokens", "ids", "score"),
        [(doc_id, len(ids), pack_token_ids(ids), "score") for doc_id, ids in expected],
    )
    decoded_df = decode_documents(encoded_df, get_default_tokenizer_path()).select(
        "doc_id", "text"
    )
    assert_same_rows(
        decoded_df, [(doc_id, text or "") for doc_id, text, *_ in EDGE_CASE_DOCUMENTS]
    )
    assert "Exchange" not in get_physical_plan(decoded_df)


def test_empty_input_returns_no_rows(no_docs):
    assert (
        encode_documents(no_docs, get_default_tokenizer_path(), decode=True).collect()
        == []
    )


def test_rejects_unsupported_tokenizer(no_docs, tmp_path):
    definition = json.loads(Path(get_default_tokenizer_path()).read_text()) | {
        "normalizer": {"type": "Lowercase"}
    }
    (tmp_path / "other.json").write_text(json.dumps(definition))
    with pytest.raises(ValueError, match="byte-level"):
        encode_documents(no_docs, str(tmp_path / "other.json"))
