"""Tests that near-duplicate groups match a brute-force pairwise comparison."""

import random

import numpy as np
import pytest

from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    brute_force_groups,
    documents,
    replace_random_words,
    union_find_components,
    generate_text,
)
from tests.support import assert_same_rows, create_df, tuples
from wardledger.llm.components import find_connected_components
from wardledger.llm.minhash import POSITIONS, CirculantMinHash, permutations
from wardledger.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)


def test_signature_contains_minimum_for_each_circular_shift():
    minhash = CirculantMinHash(bands=4, rows=3)
    initial_perm, shifts = permutations(minhash.seed, 12)
    hashes = np.random.default_rng(0).integers(0, 2**64, 1_500, np.uint64)
    circulant_perm = shifts[:, 0]
    assert np.array_equal(np.sort(circulant_perm), np.arange(POSITIONS))
    expected = [
        np.roll(circulant_perm, -shift)[initial_perm[hashes % POSITIONS]].min()
        for shift in range(12)
    ]
    assert minhash.signature(hashes).tolist() == expected


def test_signatures_at_threshold_estimate_jaccard_and_share_a_band():
    minhash = CirculantMinHash()
    rng = np.random.default_rng(0)
    match_rates = []
    for _ in range(500):
        hashes = rng.integers(0, 2**64, 100, np.uint64)
        signatures = np.array(
            [minhash.signature(hashes[:90]), minhash.signature(hashes[10:])]
        )
        match_rates.append(np.mean(signatures[0] == signatures[1]))
        assert np.equal(*minhash.buckets(signatures)).any()
    assert np.mean(match_rates) == pytest.approx(0.8, abs=0.01)


def test_connected_components_match_union_find(spark, at_scale):
    rng = random.Random(0)
    path = rng.sample(range(-20, 20), 40)
    edges = [
        *zip(path, path[1:]),
        *((500, n) for n in range(100, 200)),
        (7, 7),
        (300, 301),
    ] * 2
    component_ids = union_find_components(
        {node for edge in edges for node in edge}, edges
    )
    components_df = find_connected_components(create_df(spark, "a long, b long", edges))
    assert_same_rows(
        tuples(components_df),
        [pair for pair in component_ids.items() if pair[0] != pair[1]],
    )


def test_tiling_large_group_with_outliers_preserves_all_edges(spark, at_scale):
    base = generate_text(0, 100)
    texts = [replace_random_words(base, 1 + n % 8, n) for n in range(1, 200)] + [
        base
    ] * 60
    # Each outlier is similar only to one heavily edited copy, or to its predecessor in a chain.
    texts += [
        replace_random_words(text, 4, 1_000 + n)
        for n, text in enumerate(texts[6:199:8])
    ]
    for n in range(12):
        texts.append(replace_random_words(texts[-1], 5, 2_000 + n))
    texts_by_id = dict(zip(random.Random(0).sample(range(10_000), len(texts)), texts))
    docs = documents(spark, texts_by_id.items())
    groups_df = find_near_duplicate_groups(
        docs, SimilarityConfig(2), block_bytes=50_000
    )
    expected = brute_force_groups(texts_by_id, 2)
    assert 20 < sum(is_kept for *_, is_kept in expected) < 100
    assert_same_rows(tuples(groups_df), expected)


def test_prunes_comparisons_of_templated_pages_without_losing_edges(spark, at_scale):
    compared_rows = spark.sparkContext.accumulator(0)

    class CountingConfig(SimilarityConfig):
        def links(self, tile):
            compared_rows.add(len(tile))
            return super().links(tile)

    template = generate_text(0, 204)
    texts = [f"{template} {generate_text(n, 30 + n % 20)}" for n in range(1, 400)]
    texts += [
        replace_random_words(text, 1, 1_000 + n) for n, text in enumerate(texts[:5])
    ]
    # These two share 200 of 250 shingles, so their similarity is exactly at the threshold.
    texts += [f"{template} {generate_text(n, 25)}" for n in (500, 501)]
    texts_by_id = dict(zip(random.Random(0).sample(range(10_000), len(texts)), texts))
    groups_df = find_near_duplicate_groups(
        documents(spark, texts_by_id.items()), CountingConfig(), block_bytes=50_000
    )
    expected = brute_force_groups(texts_by_id, 5)
    assert sum(not is_kept for *_, is_kept in expected) == 6
    assert_same_rows(tuples(groups_df), expected)
    assert len(texts_by_id) < compared_rows.value < 20 * len(texts_by_id)


def test_threshold_is_inclusive_and_edge_case_texts_are_handled(spark):
    a = generate_text(1, 101).split()
    b = generate_text(2, 101).split()
    long_text = generate_text(3, 150_000)
    texts = [" ".join(words) for words in (a, a[:81], b, b[:80])]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "X",
        "Ab\tCD",
        "ab\n cd ",
        "É z",
        "é z",
        long_text,
        long_text + " end",
    ]
    texts_by_id = dict(enumerate(texts))
    docs = documents(
        spark, [*texts_by_id.items(), (0, texts_by_id[0]), (None, texts_by_id[2])]
    )
    groups = tuples(find_near_duplicate_groups(docs, SimilarityConfig(2)))
    assert {(1, 80, 0, False), (3, 79, 3, True)} < set(groups)
    assert_same_rows(groups, brute_force_groups(texts_by_id, 2))


def test_keeps_one_row_per_group_with_all_columns(spark):
    text = generate_text(1, 200)
    other_text = generate_text(2, 200)
    rows = [
        (5, text),
        (3, replace_random_words(text, 2, 1)),
        (4, other_text),
        (4, other_text),
        (6, None),
        (None, "x"),
    ]
    deduped_df = drop_near_duplicates(documents(spark, rows))
    assert deduped_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert_same_rows(
        [row[:2] for row in tuples(deduped_df)], [rows[1], rows[2], rows[4]]
    )
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
