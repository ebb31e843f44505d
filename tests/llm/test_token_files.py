"""Tests that token files round-trip losslessly and support random-access range reads."""

from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    token_ids,
    unpack_token_ids,
)
from tests.support import tuples
from wardledger.llm.pfor import BLOCK_SIZE, decode_blocks, encode_blocks
from wardledger.llm.tasks import create_file
from wardledger.llm.token_files import (
    TokenFileReader,
    read_token_files,
    write_token_file,
    write_token_files,
)
from wardledger.session import session_settings

HEADER_BYTES = 7


@given(
    st.lists(
        st.tuples(st.integers(0, 32), st.integers(1, 300)), min_size=1, max_size=6
    ),
    st.sampled_from([0, 50, 90, 100]),
)
@settings(deadline=None)
def test_blocks_round_trip_at_any_bit_width(segments, percentile):
    rng = np.random.default_rng(0)
    values = np.concatenate(
        [rng.integers(0, 2**bits, n, np.uint32) for bits, n in segments]
    )
    encoded, offsets = encode_blocks(values, percentile)
    assert np.array_equal(decode_blocks(encoded, offsets[:-1])[: len(values)], values)


def test_outliers_are_patched_without_increasing_bit_width():
    values = 1_000_000 + np.arange(BLOCK_SIZE, dtype=np.uint32) % 8
    values[[3, 200]] += 2**18
    packed_bytes = 3 * BLOCK_SIZE // 8
    patch_bytes = 2 * (1 + 2)
    assert len(encode_blocks(values)[0]) == HEADER_BYTES + packed_bytes + patch_bytes
    assert (
        len(encode_blocks(values, percentile=100)[0])
        == HEADER_BYTES + 19 * BLOCK_SIZE // 8
    )
    assert len(encode_blocks(np.full(BLOCK_SIZE, 2**32 - 1))[0]) == HEADER_BYTES


def test_range_read_decodes_only_required_blocks():
    ids = np.random.default_rng(0).integers(0, 50_000, 2_000, np.uint32)
    chunks = np.split(ids, [100, 150])
    sink = pa.BufferOutputStream()
    write_token_file(
        sink, [([n], chunk, [0, len(chunk)]) for n, chunk in enumerate(chunks)], 90
    )
    # Deliberately corrupt the first block so the test fails if the reader decodes it.
    corrupted = b"\xff" * 100 + sink.getvalue().to_pybytes()[100:]
    assert np.array_equal(
        TokenFileReader(pa.BufferReader(corrupted)).read(700, 1_999), ids[700:1_999]
    )
    with pytest.raises(ValueError, match="whole file"):
        TokenFileReader(pa.BufferReader(corrupted[:-1]))


def test_documents_are_stored_in_id_order_across_files(spark, tmp_path):
    rows = [(7 * n - 50, generate_text(n, 5 * n)) for n in range(60)] + list(
        enumerate(EDGE_CASE_TEXTS, 1_000)
    )
    rows += [rows[3], rows[3]]
    folder = str(tmp_path / "ids 100% ü")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        manifest_df = write_token_files(
            documents(spark, [*rows, (None, "no id")]), folder, end_id=2
        )
    assert manifest_df.count() > 1

    expected = [(doc_id, token_ids(text, 2)) for doc_id, text in sorted(rows)]
    offsets = accumulate((len(ids) for _, ids in expected), initial=0)
    actual = sorted(tuples(read_token_files(spark, folder)))
    assert [(*row[:3], unpack_token_ids(row[3])) for row in actual] == [
        (doc_id, offset, len(ids), ids)
        for (doc_id, ids), offset in zip(expected, offsets)
    ]
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, rows), folder, end_id=2)


def test_empty_input_writes_empty_store(spark, tmp_path):
    assert write_token_files(documents(spark, []), str(tmp_path), end_id=2).isEmpty()
    assert read_token_files(spark, str(tmp_path)).isEmpty()


def test_failed_attempt_leaves_no_file_at_final_path(tmp_path):
    with pytest.raises(RuntimeError), create_file(f"file:{tmp_path}/part") as sink:
        sink.write(b"half")
        raise RuntimeError("executor lost")
    assert not (tmp_path / "part").exists()
    for content in (b"first attempt", b"repeated attempt"):
        with create_file(f"file:{tmp_path}/part") as sink:
            sink.write(content)
    assert (tmp_path / "part").read_bytes() == b"repeated attempt"
