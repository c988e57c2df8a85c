import zlib
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from spinledger.llm import pfor, queries
from spinledger.llm.token_files import Frame, read_tokens, write_tokens
from tests.compare import sort_rows, rows
from tests.llm.samples import (
    documents,
    edge_case_rows,
    generate_prose,
    read_stored_rows,
    with_clashing_columns,
)


@settings(max_examples=150, deadline=None)
@given(st.integers(1, 700), st.integers(0, 32), st.integers(0, 40), st.integers(0, 100))
def test_blocks_round_trip(n_values, bits, n_outliers, percentile):
    rng = np.random.default_rng(n_values)
    values = rng.integers(0, 2**bits, n_values, np.uint32)
    values[rng.integers(0, n_values, n_outliers)] = rng.integers(0, 2**32, n_outliers)
    data, offsets = pfor.encode(values, percentile)
    assert pfor.decode(data, offsets)[:n_values].tolist() == values.tolist()
    assert (
        pfor.decode(data, offsets[-1:])[0]
        == values[(len(offsets) - 1) * pfor.BLOCK_SIZE]
    )


def test_outlier_is_patched_without_increasing_block_bit_width():
    values = 1_000 + np.arange(pfor.BLOCK_SIZE) % 4
    values[5] = 1_000 + (0x1234 << 2) + 1
    data, offsets = pfor.encode(values)
    header = (1_000).to_bytes(4, "little") + bytes([2, 1, 2])
    assert data.tobytes() == header + bytes([0b11100100]) * 32 + bytes([5, 0x34, 0x12])
    assert offsets.tolist() == [0]


def test_edge_case_rows_are_stored_in_order_across_frames_and_files(
    spark, tmp_path, tokenizer
):
    input_rows = edge_case_rows() + [
        (doc_id, generate_prose(1, 500) * 200) for doc_id in (7, 3, 5, 4)
    ]
    input_rows += [(6, "It's 12½  o'clock<|endoftext|> \n\n so?! ")]
    docs = with_clashing_columns(documents(spark, input_rows))
    write_tokens(docs, str(tmp_path), end_id=2, frames_per_file=2)

    stored = rows(
        read_tokens(spark, str(tmp_path)), "start", "n_tokens", "doc_id", "token_ids"
    )
    offsets, sizes, doc_ids, _ = zip(*stored)
    assert list(offsets) == list(accumulate(sizes[:-1], initial=0))
    assert [(doc_id,) for doc_id in doc_ids] == sort_rows(row[:1] for row in input_rows)
    expected = [(i, [*tokenizer.encode(text or "").ids, 2]) for i, text in input_rows]
    assert sort_rows(row[2:] for row in stored) == sort_rows(expected)

    files = [file.read_bytes() for file in sorted(tmp_path.glob("frames/part-*"))]
    frames = [frame for content in files for frame in Frame.parse_all(content)]
    assert len(frames) > 1
    assert np.concatenate(
        [frame.documents["n_tokens"] for frame in frames]
    ).tolist() == list(sizes)
    assert frames[0].ids(1_000, 1_300).tolist() == stored[0][3][1_000:1_300]
    # These files are intentionally corrupted.
    for corrupted in (files[0][:-500], files[0][:9], b"not a frame" * 9):
        with pytest.raises(ValueError):
            list(Frame.parse_all(corrupted))


def test_empty_store_can_be_read_but_not_overwritten(spark, tmp_path):
    write_tokens(documents(spark, []), str(tmp_path), end_id=2)
    assert rows(read_tokens(spark, str(tmp_path))) == []
    with pytest.raises(AnalysisException):
        write_tokens(documents(spark, [(1, "a")]), str(tmp_path), end_id=2)


def test_query_matches_reference_tokenizer(spark, corpus_dir, tokenizer):
    expected, offset = [], 0
    for doc_id, text in sorted(
        read_stored_rows(corpus_dir, "documents", "doc_id", "text")
    ):
        token_ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        expected.append(
            (doc_id, offset, len(token_ids), zlib.crc32(np.array(token_ids, "<u4")))
        )
        offset += len(token_ids)
    assert rows(queries.run_token_store_round_trip(spark, corpus_dir)) == expected
