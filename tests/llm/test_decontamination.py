"""Tests that benchmark items are detected at any offset with no false positives (synthetic data)."""

from collections import Counter
from itertools import product

import numpy as np
import pytest

from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df, tuples
from wardledger.llm.decontamination import drop_contaminated, find_leaks
from wardledger.llm.simhash import HammingIndex, RollingSimHash, choose_window_shape


def benchmark(spark, rows):
    return with_conflicting_columns(create_df(spark, "item_id long, text string", rows))


@pytest.mark.parametrize(
    "size, stride", [(1, 1), (12, 2), (255, 16), (320, 16), (2_000, 1)]
)
def test_simhash_fingerprint_is_bitwise_majority(size, stride):
    features = np.random.default_rng(0).integers(0, 2**64, 1_500, np.uint64)
    features[400:1_000] = 2**64 - 1
    bits = features[:, None] >> np.arange(64, dtype=np.uint64) & np.uint64(1)
    expected = [
        sum(
            1 << bit
            for bit in range(64)
            if 2 * bits[start : start + size, bit].sum() > size
        )
        for start in range(0, len(features) - size + 1, stride)
    ]
    assert (
        RollingSimHash(features, size).fingerprints(size, stride).tolist() == expected
    )


@pytest.mark.parametrize("radius", [0, 3, 7, 10])
def test_hamming_index_radius_search_matches_brute_force(radius):
    rng = np.random.default_rng(0)
    fingerprints = rng.integers(0, 2**64, 300, np.uint64)
    flip_masks = [
        sum(1 << int(bit) for bit in rng.permutation(64)[: n % 13])
        for n in range(3_000)
    ]
    probes = np.tile(fingerprints, 10) ^ np.array(flip_masks, np.uint64)
    expected = np.nonzero(np.bitwise_count(probes[:, None] ^ fingerprints) <= radius)
    assert set(zip(*HammingIndex(fingerprints, radius).search(probes))) == set(
        zip(*expected)
    )


def test_window_covers_most_of_item_and_fits_at_any_offset():
    for num_features in range(1, 3_000):
        size, stride = choose_window_shape(num_features)
        assert 2 / 3 * num_features < size <= num_features - stride + 1


def test_detects_items_across_sizes_offsets_and_shards(spark):
    sizes = [*range(5, 80), 300, 1_000]
    items = [(size, generate_text(size, size)) for size in sizes]
    cases = [(size, text, offset) for size, text in items for offset in range(17)]
    rows = [
        (
            n,
            f"{generate_text(-n - 2_000, offset)} {text} {generate_text(n + 9_000, n % 3)}",
        )
        for n, (_, text, offset) in enumerate(cases)
    ]
    leaks_df = find_leaks(
        documents(spark, rows), benchmark(spark, items), shard_words=2_000
    )
    assert_same_rows(
        tuples(leaks_df),
        [(n, size, 1.0, offset, size) for n, (size, _, offset) in enumerate(cases)],
    )


def test_detects_lightly_edited_items_but_not_fragments(spark):
    items = [(n, generate_text(n, 80)) for n in range(1, 101)]
    rows = [
        (n, f"{generate_text(n + 500, n)} {replace_random_words(text, 1, n)} the end")
        for n, text in items
    ]
    rows += [(-n, " ".join(text.split()[:30])) for n, text in items]
    rows += [(-n - 100, " ".join(reversed(text.split()))) for n, text in items]
    leaks = find_leaks(documents(spark, rows), benchmark(spark, items)).collect()
    assert len(leaks) >= 95
    assert all(
        leak.doc_id == leak.item_id and 71 / 76 <= leak.similarity < 1 for leak in leaks
    )


def test_detects_all_edited_items_just_above_threshold(spark):
    cases = [(30, 1), (40, 1), (56, 2), (80, 3)] * 50
    items, rows, expected = [], [], []
    for n, (size, num_edits) in enumerate(cases):
        words = generate_text(n, size).split()
        items.append((n, " ".join(words)))
        for edit in range(1, num_edits + 1):
            words[edit * size // (num_edits + 1)] = "changed"
        rows.append(
            (
                n,
                " ".join(
                    [
                        generate_text(n + 500, 5 + n % 17),
                        *words,
                        generate_text(n + 900, 20),
                    ]
                ),
            )
        )
        expected.append((n, n, round(1 - 5 * num_edits / (size - 4), 9)))
    leaks = tuples(find_leaks(documents(spark, rows), benchmark(spark, items)))
    assert len(leaks) == len(expected)
    assert_same_rows(
        [(doc_id, item_id, round(score, 9)) for doc_id, item_id, score, *_ in leaks],
        expected,
    )


def test_leaks_match_brute_force(spark):
    def get_shingles(words: list[str]) -> set[tuple]:
        return set(zip(*(words[shift:] for shift in range(5))))

    def sample_words(min_words: int, max_words: int) -> list[str]:
        return rng.choice(list("abc"), rng.integers(min_words, max_words + 1)).tolist()

    # A three-word vocabulary makes shingles repeat within items, across items and in the documents.
    rng = np.random.default_rng(0)
    items = [sample_words(8, 60) for _ in range(15)]
    texts = []
    expected = {}
    for item in items * 6:
        position = rng.integers(len(item))
        edited_item = item[:position] + sample_words(0, 2) + item[position + 1 :]
        texts.append(
            sample_words(0, 6) + edited_item[rng.integers(4) :] + sample_words(0, 6)
        )
    item_freq = Counter(shingle for item in items for shingle in get_shingles(item))
    for (doc_id, text), (item_id, item) in product(enumerate(texts), enumerate(items)):
        item_shingles = get_shingles(item)
        weight = sum(1 / item_freq[shingle] for shingle in item_shingles)
        for start in range(5 - len(item), len(text) - 4):
            passage = text[max(start, 0) : start + len(item)]
            passage_shingles = get_shingles(passage)
            overlap = sum(
                1 / item_freq[shingle] for shingle in item_shingles & passage_shingles
            )
            if (
                overlap
                and (
                    score := overlap
                    / (weight * (overlap + len(passage_shingles - item_shingles)))
                    ** 0.5
                )
                >= 0.8
            ):
                pair = doc_id, item_id
                expected[pair] = max(expected.get(pair, 0), score * len(passage))
    doc_rows, item_rows = (
        list(enumerate(map(" ".join, table))) for table in (texts, items)
    )
    leaks = find_leaks(
        documents(spark, doc_rows), benchmark(spark, item_rows)
    ).collect()
    actual = {
        (leak.doc_id, leak.item_id): leak.similarity * leak.n_words for leak in leaks
    }
    assert len(expected) > 20 and actual == pytest.approx(expected)


def test_instruction_shared_by_all_items_is_not_a_leak(spark):
    instruction = generate_text(0, 150)
    items = [(n, f"{instruction} {generate_text(n, 8)}") for n in range(1, 41)]
    rows = [(1, f"{instruction} {generate_text(99, 8)}"), (2, items[6][1])]
    leaks_df = find_leaks(documents(spark, rows), benchmark(spark, items))
    assert tuples(leaks_df.select("doc_id", "item_id")) == [(2, 7)]


def test_detects_long_line_unique_to_one_item(spark):
    shared = generate_text(1, 20)
    question = generate_text(2, 8)
    middle = generate_text(3, 30)
    short = generate_text(4, 7)
    items = [
        (1, f"{shared}\n{question}\n{middle}\n{short}"),
        (2, f"{shared}\n{generate_text(5, 9)}"),
    ]
    rows = [
        (1, f"before {question}\n{short} after"),
        (2, shared),
        (3, short),
        (4, items[0][1]),
    ]
    leaks_df = find_leaks(documents(spark, rows), benchmark(spark, items * 2))
    assert_same_rows(tuples(leaks_df), [(1, 1, 1.0, 1, 8), (4, 1, 1.0, 0, 65)])


def test_ignores_case_and_punctuation_and_handles_edge_cases(spark):
    item = generate_text(1, 30)
    null_id_item = generate_text(2, 30)
    items = [
        (9, item),
        (8, item.upper()),
        (None, null_id_item),
        (1, "too short"),
        (2, None),
        (3, ""),
    ]
    clean_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (10, "far too short"),
        (10, "far too short"),
    ]
    fragment_rows = [(11, item[: len(item) // 2]), (12, item[len(item) // 2 :])]
    contaminated_rows = [
        (20, item.upper().replace(" ", ",\n ")),
        (21, f"{generate_text(3, 32_760)} {item} {generate_text(4, 70_000)}"),
        (22, null_id_item),
    ]
    docs = documents(
        spark, [*clean_rows, *fragment_rows, *contaminated_rows, (None, item)]
    )
    leaks_df = find_leaks(docs, benchmark(spark, items)).select("doc_id", "item_id")
    assert_same_rows(tuples(leaks_df), [(20, 8), (21, 8), (22, None)])
    cleaned_df = drop_contaminated(docs, benchmark(spark, items))
    assert cleaned_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert_same_rows(
        [row[:2] for row in tuples(cleaned_df)], [*clean_rows, *fragment_rows]
    )


def test_handles_empty_documents_or_benchmark(spark):
    rows = [(1, generate_text(1, 30))]
    assert drop_contaminated(documents(spark, rows), benchmark(spark, [])).count() == 1
    assert find_leaks(documents(spark, []), benchmark(spark, rows)).isEmpty()
