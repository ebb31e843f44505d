"""Tests that packing follows the sum-of-squares rule without dropping or duplicating tokens."""

import random
from collections import Counter, defaultdict

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    token_ids,
    unpack_token_ids,
)
from tests.support import tuples
from wardledger.llm.packing import (
    SHARD_DOCUMENTS,
    SumOfSquaresPacker,
    assemble_sequences,
    pack_documents,
)

ROWS = [(n, generate_text(n, n % 50)) for n in range(300)] + list(
    enumerate(EDGE_CASE_TEXTS, 1_000)
)


def test_placement_matches_brute_force():
    capacity, loads, rng = 20, [], random.Random(0)
    packer = SumOfSquaresPacker(capacity)

    def compute_cost(window: int, length: int) -> int:
        new_loads = [
            load + length * (n == window) for n, load in enumerate([*loads, 0])
        ]
        return sum(
            count**2
            for load, count in Counter(new_loads).items()
            if 0 < load < capacity
        )

    for length in rng.choices(range(1, capacity + 1), k=400):
        candidates = [
            (n, load) for n, load in enumerate([*loads, 0]) if load + length <= capacity
        ]
        best = min((compute_cost(n, length), -load) for n, load in candidates)
        window, offset = packer.place(length)
        assert (compute_cost(window, length), -offset) == best and (
            window,
            offset,
        ) in candidates
        loads[window : window + 1] = [offset + length]


def test_padding_is_under_one_percent_for_web_text_lengths():
    packer = SumOfSquaresPacker(2048)
    rng = random.Random(0)
    lengths = [
        int(rng.lognormvariate(6.3, 1.1)) % 2048 + 1 for _ in range(SHARD_DOCUMENTS)
    ]
    windows = {packer.place(length)[0] for length in lengths}
    assert sum(lengths) > 0.99 * 2048 * len(windows)


def test_pieces_cover_documents_and_sequences_without_gaps_or_overlaps(spark):
    packed_df = pack_documents(
        documents(spark, ROWS), 1, sequence_length=128, shard_documents=100
    )
    pieces = packed_df.collect()
    expected = {doc_id: token_ids(text, 1) for doc_id, text in ROWS}
    tokens_by_doc = defaultdict(list)
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert (
            piece.start == len(tokens_by_doc[piece.doc_id]) and piece.start % 128 == 0
        )
        assert piece.doc_tokens == len(expected[piece.doc_id])
        tokens_by_doc[piece.doc_id] += unpack_token_ids(piece.ids)
    assert tokens_by_doc == expected

    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == len(sequences[piece.sequence_id])
        assert piece.length == len(unpack_token_ids(piece.ids))
        sequences[piece.sequence_id] += unpack_token_ids(piece.ids)
    assembled = assemble_sequences(packed_df, pad_id=9, sequence_length=128).collect()
    assert {
        row.sequence_id: (row.n_tokens, unpack_token_ids(row.ids)) for row in assembled
    } == {
        sequence_id: (len(ids), ids + [9] * (128 - len(ids)))
        for sequence_id, ids in sequences.items()
    }


def test_packing_is_independent_of_row_order_and_partitioning(spark):
    docs = documents(spark, ROWS)
    reordered_docs = documents(spark, ROWS[::-1]).repartition(7)
    packings = [
        tuples(pack_documents(df, 1, shard_documents=99))
        for df in (docs, reordered_docs)
    ]
    assert sorted(packings[0]) == sorted(packings[1])


def test_packs_duplicate_rows_and_skips_null_ids(spark):
    packed_df = pack_documents(
        documents(spark, [(1, None), (1, None), (None, "text")]), 1
    )
    assert sorted(tuples(packed_df.select("doc_id", "length", "offset"))) == [
        (1, 1, 0),
        (1, 1, 1),
    ]
    assert pack_documents(documents(spark, []), 1).isEmpty()
