"""Brute-force checks of Huffman codes and round-trip tests for token files."""

import random
import zlib
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from martwright.llm.arrays import TOKEN_ID_DTYPE
from martwright.llm.huffman import Codebook, compute_code_lengths
from martwright.llm.token_files import read_token_files, write_token_files
from tests.comparison import assert_same_rows


def packed(ids: list[int]) -> bytes:
    return np.array(ids, TOKEN_ID_DTYPE).tobytes()


def build_codebook(rows: list[list[int]], max_bits: int, block_tokens: int) -> Codebook:
    ids, counts = np.unique(
        np.array([token for row in rows for token in row], int), return_counts=True
    )
    return Codebook(ids, compute_code_lengths(counts, max_bits), block_tokens)


@settings(max_examples=60)
@given(
    counts=st.lists(st.integers(1, 9) | st.integers(1, 9000), min_size=1, max_size=6),
    max_bits=st.integers(3, 4),
)
def test_code_lengths_are_optimal_within_max_bits(counts, max_bits):
    lengths = compute_code_lengths(np.array(counts), max_bits).tolist()
    feasible = [
        lens
        for lens in product(range(1, max_bits + 1), repeat=len(counts))
        if sum(2**-n for n in lens) <= 1
    ]
    assert tuple(lengths) in feasible
    assert np.dot(lengths, counts) == (np.array(feasible) @ counts).min()


def test_rejects_max_bits_too_small_for_symbol_count():
    with pytest.raises(ValueError, match="max_bits"):
        compute_code_lengths(np.ones(9, int), max_bits=3)


def test_codes_are_canonical():
    codebook = Codebook(np.array([9, 4, 7, 2]), np.array([3, 2, 1, 3]), block_tokens=2)
    bits, checkpoints = codebook.encode(pa.array([packed([7, 4, 2, 9])]))
    assert bits.to_pylist() == [bytes([0b0_10_110_11, 0b1_0000000])]
    assert checkpoints.to_pylist() == [[0, 3]]


@settings(max_examples=150)
@given(
    rows=st.lists(
        st.lists(st.integers(0, 3) | st.integers(0, 70_000), max_size=40),
        min_size=1,
        max_size=6,
    )
)
def test_encode_decode_round_trip(rows):
    codebook = build_codebook(rows, max_bits=8, block_tokens=7)
    column = pa.array(map(packed, rows))
    decoded = codebook.decode(
        *codebook.encode(column), np.array([len(row) for row in rows])
    )
    assert decoded.to_pylist() == column.to_pylist()


def test_max_length_codes_decode_at_every_bit_offset():
    lengths = compute_code_lengths(2 ** np.arange(40), max_bits=25)
    codebook = Codebook(np.arange(40), lengths, 64)
    column = pa.array([packed([0] * 33 + list(range(40)))])
    assert lengths.max() == 25
    assert (
        codebook.decode(*codebook.encode(column), np.array([73])).to_pylist()
        == column.to_pylist()
    )


def test_block_decodes_independently_of_preceding_bits():
    ids = random.Random(1).choices(range(50), k=100)
    codebook = build_codebook([ids], max_bits=8, block_tokens=10)
    bits, checkpoints = (
        column[0].as_py() for column in codebook.encode(pa.array([packed(ids)]))
    )
    masked_bits = bytes(checkpoints[7] // 8) + bits[checkpoints[7] // 8 :]
    block = codebook.decode(
        pa.array([masked_bits]), pa.array([[checkpoints[7]]]), np.array([10])
    )
    assert block.to_pylist() == [packed(ids[70:80])]


def test_writes_all_rows_in_order_and_splits_duplicates_across_files(
    spark, table, tmp_path
):
    rng = random.Random(2)
    rows = [
        (rng.randrange(-99, 999), packed(rng.choices(range(900), k=n % 40)))
        for n in range(600)
    ]
    rows += [
        (None, packed([5])),
        (3, None),
        (2**63 - 1, packed([7, 8] * 200_000)),
        *[(50, packed([1, 2]))] * 400,
    ]
    encoded_df = table("doc_id LONG, ids BINARY", rows).selectExpr(
        "*", "'x' AS place", "'y' AS n_tokens"
    )
    write_token_files(encoded_df, str(tmp_path), end_id=0)

    terminated_rows = [(doc_id, (ids or b"") + packed([0])) for doc_id, ids in rows]
    terminated_rows.sort(key=lambda row: (row[0] is None, row[0], zlib.crc32(row[1])))
    offsets = list(accumulate((len(ids) // 4 for _, ids in terminated_rows), initial=0))
    expected = [
        (doc_id, start, len(ids) // 4, ids)
        for (doc_id, ids), start in zip(terminated_rows, offsets)
    ]
    assert_same_rows(read_token_files(spark, str(tmp_path)), expected)
    assert_same_rows(
        read_token_files(spark, str(tmp_path), "doc_id = 3"),
        [row for row in expected if row[0] == 3],
    )

    files = [
        pq.read_table(file) for file in sorted((tmp_path / "stream").glob("*.parquet"))
    ]
    assert [start for file in files for start in file["start"].to_pylist()] == offsets[
        :-1
    ]
    assert max(file.num_rows for file in files) < 400


def test_empty_input_writes_files_with_no_rows(spark, table, tmp_path):
    write_token_files(table("doc_id LONG, ids BINARY", []), str(tmp_path))
    assert read_token_files(spark, str(tmp_path)).collect() == []
