"""Detect benchmark contamination in training documents.

A passage is a window with the same length as a benchmark item, truncated at document boundaries. It
matches the item if the weighted cosine similarity of their shingle sets reaches a threshold. The
similarity is bounded above by the square root of the fraction of the item's weight in the passage.
An inverted index of item shingles uses this bound to prune nearly all passages with no false
negatives. The remaining candidates are scored exactly at every offset.
"""

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_distinct,
    explode,
    expr,
    isnotnull,
    isnull,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from wardledger.llm.tasks import Batches, map_batches
from wardledger.llm.text import (
    PUNCTUATION_SPLIT_TABLE,
    Words,
    iter_chunk_slices,
    select_id_and_text,
    expand_run_lengths,
    shingle_hashes,
    sorted_unique,
    text_or_empty,
)
from wardledger.operators.joins import lookup, sparse_lookup
from wardledger.operators.unions import union_by_name
from wardledger.sources.folders import stage

SHARD_WORDS = 500_000
FILTER_SLOTS = 2**23
# Tolerance for bounds computed from cumulative sums, so rounding errors never reject a match.
ROUNDING_TOLERANCE = 1e-6

_LEAK_SCHEMA = (
    "doc_id long, item_id long, similarity double, first_word long, n_words long"
)


@dataclass(frozen=True)
class LeakageConfig:
    """Criteria for matching a benchmark item in a document.

    Text is lowercased and split on ASCII whitespace and punctuation. Each shingle is weighted by
    the inverse of the number of items containing it, which down-weights shared instructions. Items
    shorter than one shingle never match, since such short phrases occur by chance.

    A line with at least ``line_words`` words that is unique to one item also counts as a match for
    that item: a document may quote only the question, or an earlier cleaning step may have removed
    the other lines.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    line_words: int = 8

    def __post_init__(self):
        if self.shingle_words < 2:
            raise ValueError("a shingle must have at least two words")
        if self.threshold <= 0:
            raise ValueError("the threshold must be above zero")


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    leakage: LeakageConfig = LeakageConfig(),
    shard_words: int = SHARD_WORDS,
) -> DataFrame:
    """Return a row per matching pair of ``(doc_id, text)`` document and ``(item_id, text)`` item.

    ``similarity``, ``first_word`` and ``n_words`` describe the passage with the most matched words.
    Items with identical words are deduplicated to their lowest id, or null if none has an id. Null
    and empty texts never match, documents with a null id are skipped, duplicate documents are
    reported once per occurrence, and other columns are ignored.

    The corpus is never shuffled. The benchmark index is broadcast in shards of about
    ``shard_words`` words, one at a time, and each shard requires one scan of the corpus.
    """
    spark = documents.sparkSession
    items = _build_weighted_items(benchmark, leakage)
    total_words = items.agg(F.sum(F.size("words"))).first()[0] or 1
    num_shards = -(-total_words // shard_words)
    shard_results = []
    for shard in range(num_shards):
        shard_items = items.filter(
            pmod(xxhash64("words"), num_shards) == shard
        ).toArrow()
        index = spark.sparkContext.broadcast(BenchmarkIndex(shard_items, leakage))
        leaks = map_batches(
            select_id_and_text(documents), partial(_scan_for_leaks, index), _LEAK_SCHEMA
        )
        shard_results.append(stage(leaks, "leaks"))
        index.unpersist()
    return union_by_name(shard_results)


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, leakage: LeakageConfig = LeakageConfig()
) -> DataFrame:
    """Drop rows that contain a benchmark item or have a null id, preserving all columns."""
    leaks = find_leaks(documents, benchmark, leakage).select("doc_id")
    rows = documents.select(col("doc_id").cast("long"), struct("*").alias("row"))
    clean = sparse_lookup(
        rows.filter(isnotnull("doc_id")), leaks, "doc_id", "left_anti"
    )
    return clean.select("row.*")


@dataclass(frozen=True)
class _BenchmarkItem:
    """A benchmark item or one of its lines. ``whole`` is the hash of the full item's words."""

    item_id: int | None
    whole: int
    words: np.ndarray
    shingles: np.ndarray
    weights: np.ndarray

    def similarity(self, passage: np.ndarray) -> float:
        """Return the weighted cosine similarity to a shingle set; unknown shingles get weight 1."""
        is_shared = np.isin(self.shingles, passage, assume_unique=True)
        overlap = self.weights[is_shared].sum()
        passage_weight = overlap + (len(passage) - is_shared.sum())
        return (
            float(overlap / np.sqrt(self.weights.sum() * passage_weight))
            if overlap
            else 0.0
        )

    def best_passage(
        self, doc_words: np.ndarray, offsets: np.ndarray, leakage: LeakageConfig
    ) -> tuple[float, int, int] | None:
        """Return the best match's (similarity, start, length) over consecutive offsets, or None."""
        starts = np.maximum(offsets, 0)
        ends = np.minimum(offsets + len(self.words), len(doc_words))
        shingles = shingle_hashes(
            doc_words[starts[0] : ends[-1]], leakage.shingle_words
        )
        lows = starts - starts[0]
        highs = ends - starts[0] - leakage.shingle_words + 1
        estimates = self._similarities(shingles, lows, highs)
        candidates = np.flatnonzero(estimates >= leakage.threshold - ROUNDING_TOLERANCE)
        scores = np.round(estimates * (ends - starts) / ROUNDING_TOLERANCE)
        for idx in candidates[np.argsort(-scores[candidates], kind="stable")]:
            similarity = self.similarity(
                sorted_unique(shingles[lows[idx] : highs[idx]])
            )
            if similarity >= leakage.threshold:
                return similarity, int(starts[idx]), int(ends[idx] - starts[idx])
        return None

    def _similarities(
        self, hashes: np.ndarray, lows: np.ndarray, highs: np.ndarray
    ) -> np.ndarray:
        """Compute ``similarity`` for each sliding window of shingles using cumulative sums."""
        order = np.argsort(hashes, kind="stable")
        positions = np.arange(len(hashes))
        previous = np.full(len(hashes), -1)
        previous[order[1:]] = np.where(
            hashes[order[1:]] == hashes[order[:-1]], order[:-1], -1
        )
        # Deduplicate per window: count a shingle only where its previous occurrence is outside.
        entry_idx = np.maximum(
            np.searchsorted(highs, positions, "right"),
            np.searchsorted(lows, previous, "right"),
        )
        exit_idx = np.searchsorted(lows, positions, "right")

        def sum_windows(weights: np.ndarray) -> np.ndarray:
            added, removed = (
                np.bincount(i, weights, len(lows) + 1) for i in (entry_idx, exit_idx)
            )
            return np.cumsum(added - removed)[:-1]

        # Search as int64 because Spark sorted the item's shingles as signed integers.
        shingle_idx = np.searchsorted(
            self.shingles.view(np.int64)[:-1], hashes.view(np.int64)
        )
        is_shared = self.shingles[shingle_idx] == hashes
        weights = np.where(is_shared, self.weights[shingle_idx], 1.0)
        return sum_windows(weights * is_shared) / np.sqrt(
            self.weights.sum() * sum_windows(weights)
        )


class BenchmarkIndex:
    """Inverted index from shingles to items, with the minimum indexed weight each match requires.

    An item's lowest-weight shingles, up to half the weight required for a match, are assumed to be
    present and are not indexed. This keeps a shared instruction from making every item that
    contains it a candidate.
    """

    def __init__(self, items: pa.Table, leakage: LeakageConfig):
        self._leakage = leakage
        self._items = [
            _BenchmarkItem(
                item_id.as_py(),
                item_hash.as_py(),
                *map(_to_hash_array, hash_lists),
                weights.values.to_numpy(),
            )
            for item_id, item_hash, *hash_lists, weights in zip(*items.columns)
        ]
        self._needed = np.zeros(len(self._items))
        self._reach = np.zeros(len(self._items), np.int64)
        postings = [(np.empty(0, np.uint64), np.empty(0), np.empty(0, np.int64))]
        for i, item in enumerate(self._items):
            min_weight, order = leakage.threshold**2 * item.weights.sum(), np.argsort(
                item.weights
            )
            is_pruned = np.cumsum(item.weights[order]) <= min_weight / 2
            indexed = order[~is_pruned]
            self._needed[i] = min_weight - item.weights[order[is_pruned]].sum()
            self._reach[i] = len(item.words) - leakage.shingle_words
            postings.append(
                (
                    item.shingles[indexed],
                    item.weights[indexed],
                    np.full_like(indexed, i),
                )
            )
        columns = list(map(np.concatenate, zip(*postings)))
        order = np.argsort(columns[0])
        self._shingles, self._weights, self._numbers = (
            column[order] for column in columns
        )
        self._is_used = np.zeros(FILTER_SLOTS, bool)
        self._is_used[_to_filter_slots(self._shingles)] = True

    def leaks(self, texts: pa.Array) -> list[tuple[int, int | None, float, int, int]]:
        """Return (text index, item id, similarity, start, length) for each pair's best passage."""
        words = _tokenize_words(texts)
        best_matches = {}
        best_scores = defaultdict(float)
        for text_idx, item_idx, first, last in self._candidates(words):
            item = self._items[item_idx]
            pair = text_idx, item.whole
            if best_scores[pair] >= len(item.words):
                continue
            offsets = np.arange(first, last + 1)
            if passage := item.best_passage(
                words.of_text(text_idx), offsets, self._leakage
            ):
                similarity, _, length = passage
                if similarity * length > best_scores[pair]:
                    best_scores[pair] = similarity * length
                    best_matches[pair] = text_idx, item.item_id, *passage
        return list(best_matches.values())

    def _candidates(self, words: Words) -> list[list[int]]:
        """Return [text index, item index, first, last] per range of candidate start offsets."""
        text_idx, item_idx, positions, weights = self._hits(words)
        if not len(text_idx):
            return []
        spans = self._reach[item_idx]
        # Map hits onto one axis, padded so that no window spans different texts or items.
        is_new_pair = (np.diff(text_idx, prepend=-1) != 0) | (
            np.diff(item_idx, prepend=-1) != 0
        )
        offsets = np.cumsum(
            np.where(is_new_pair, spans.max() + 1, np.diff(positions, prepend=0))
        )
        cumulative = np.concatenate([[0], np.cumsum(weights)])
        overlaps = (
            cumulative[np.searchsorted(offsets, offsets + spans, "right")]
            - cumulative[:-1]
        )
        candidates = np.flatnonzero(
            overlaps >= self._needed[item_idx] - ROUNDING_TOLERANCE
        )
        is_range_start = np.diff(offsets[candidates], prepend=0) > spans[candidates]
        first = candidates[is_range_start]
        last = candidates[np.roll(is_range_start, -1)]
        ranges = (
            text_idx[first],
            item_idx[first],
            positions[first] - spans[first],
            positions[last],
        )
        return np.column_stack(ranges).tolist()

    def _hits(self, words: Words) -> list[np.ndarray]:
        """Return the text index, item index, word position and weight of every index hit.

        Hits are sorted by item, text and position.
        """
        size = self._leakage.shingle_words
        shingles = shingle_hashes(words.hashes, size)
        starts = np.flatnonzero(self._is_used.take(_to_filter_slots(shingles)))
        text_idx = np.searchsorted(words.bounds, starts, "right") - 1
        first_posting = np.searchsorted(self._shingles, shingles[starts])
        counts = (
            np.searchsorted(self._shingles, shingles[starts], "right") - first_posting
        )
        run_idx, offsets = expand_run_lengths(
            np.where(starts + size <= words.bounds[text_idx + 1], counts, 0)
        )
        postings = first_posting[run_idx] + offsets
        positions = starts - words.bounds[text_idx]
        hits = (
            text_idx[run_idx],
            self._numbers[postings],
            positions[run_idx],
            self._weights[postings],
        )
        order = np.argsort(hits[1], kind="stable")
        return [column[order] for column in hits]


def _build_weighted_items(benchmark: DataFrame, leakage: LeakageConfig) -> DataFrame:
    """Build the ``_BenchmarkItem`` fields for each distinct matchable item and its unique lines."""
    parts = map_batches(
        benchmark.select(col("item_id").cast("long"), text_or_empty().alias("text")),
        partial(_split_items, leakage),
        "item_id long, whole long, is_whole boolean, words array<long>, shingles array<long>",
    )
    sort_key = struct(~col("is_whole"), isnull("item_id"), "item_id", "whole")
    identifies_item = expr("max(is_whole) OR min(whole) = max(whole) AS kept")
    parts = parts.groupBy("words", "shingles").agg(
        F.min(sort_key).alias("of"), identifies_item
    )
    parts = stage(
        parts.filter("kept").withColumn("part", xxhash64("words")), "benchmark-parts"
    )

    shingles = parts.select("part", "of.whole", explode("shingles").alias("shingle"))
    weights = shingles.groupBy("shingle").agg(
        (1 / count_distinct("whole")).alias("weight")
    )
    vector = sort_array(collect_list(struct("shingle", "weight"))).alias("listed")
    weighted = parts.join(
        lookup(shingles, weights, "shingle").groupBy("part").agg(vector), "part"
    )
    fields = ["of.item_id", "of.whole", "words", "listed.shingle", "listed.weight"]
    return stage(weighted.select(fields), "benchmark-weights")


def _split_items(leakage: LeakageConfig, batches: Batches) -> Batches:
    hash_list_type = pa.list_(pa.int64())
    field_types = [pa.int64(), pa.int64(), pa.bool_(), hash_list_type, hash_list_type]
    schema = pa.schema(
        zip(["item_id", "whole", "is_whole", "words", "shingles"], field_types)
    )
    for batch in batches:
        rows = [part for item in batch.to_pylist() for part in _parts(leakage, **item)]
        yield pa.RecordBatch.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )


def _parts(leakage: LeakageConfig, item_id: int | None, text: str) -> Iterator[tuple]:
    words = _tokenize_words(pa.array([text, *text.split("\n")]))
    item_hash = int.from_bytes(
        hashlib.sha256(words.of_text(0)).digest()[:8], signed=True
    )
    for part_idx, shingles in enumerate(words.shingle_sets(leakage.shingle_words)):
        tokens = words.of_text(part_idx)
        is_whole = part_idx == 0
        if len(tokens) >= leakage.shingle_words and (
            is_whole or len(tokens) >= leakage.line_words
        ):
            yield item_id, item_hash, is_whole, tokens.view(np.int64), shingles.view(
                np.int64
            )


def _scan_for_leaks(index: Broadcast, batches: Batches) -> Batches:
    for batch in batches:
        for chunk in iter_chunk_slices(batch["text"]):
            if leaks := index.value.leaks(batch["text"][chunk]):
                text_idx, item_ids, similarities, first_words, lengths = map(
                    list, zip(*leaks)
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][chunk].take(text_idx),
                        "item_id": pa.array(item_ids, pa.int64()),
                        "similarity": similarities,
                        "first_word": first_words,
                        "n_words": lengths,
                    }
                )


def _tokenize_words(texts: pa.Array) -> Words:
    return Words.of(pc.utf8_lower(texts), PUNCTUATION_SPLIT_TABLE)


def _to_filter_slots(shingles: np.ndarray) -> np.ndarray:
    return shingles.view(np.int64) & (FILTER_SLOTS - 1)


def _to_hash_array(values: pa.ListScalar) -> np.ndarray:
    return values.values.to_numpy().view(np.uint64)
