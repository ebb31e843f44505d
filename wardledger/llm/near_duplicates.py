"""Near-duplicate detection: MinHash LSH finds candidates and exact Jaccard similarity verifies them.

Candidate pairs are never materialised. Documents with identical shingle sets are deduplicated
first. The document with the lowest id in each band bucket then becomes the *leader* of a candidate
*cluster*: all documents in the buckets that it leads. Every candidate pair falls within a cluster,
and a document belongs to at most one cluster per band. Each task compares a *tile*, a cluster or a
bounded subset of one, and returns at most one edge per document.

A large cluster of near duplicates is resolved in linear time by including the leader in each tile.
Only members left outside the cluster's largest component are compared with all the others. When
there are many of these, as with pages built from one template, a shingle frequency count first
prunes those with too much unique text to reach the similarity threshold.
"""

import hashlib
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    negative,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from wardledger.llm.components import find_connected_components
from wardledger.llm.minhash import CirculantMinHash
from wardledger.llm.tasks import Batches, map_batches
from wardledger.llm.text import Words, iter_chunk_slices, select_id_and_text
from wardledger.operators.aggregates import (
    deduplicate,
    top_n_per_group,
    top_row_per_group,
)
from wardledger.operators.joins import lookup, split_join_candidates
from wardledger.operators.skew import NO_SKEW
from wardledger.sources.folders import stage, stage_result

BLOCK_BYTES = 2 * 2**20
# Fixed overhead added to each document's text size, which bounds a tile's similarity matrix.
DOCUMENT_BYTES = 4096
SHINGLES_PER_PRODUCT = 4096


@dataclass(frozen=True)
class SimilarityConfig:
    """Criteria for near duplicates, based on the Jaccard similarity of their word shingles.

    Text is split on ASCII whitespace, with A to Z lower-cased. A text with fewer words than the
    shingle size forms a single shingle. Shingles are compared by their 64-bit hashes.
    """

    shingle_words: int = 5
    threshold: float = 0.8

    def is_met(
        self, intersection_size: np.ndarray | Column, union_size: np.ndarray | Column
    ):
        """Check whether the Jaccard similarity meets the threshold, using exact arithmetic."""
        ratio = Fraction(self.threshold).limit_denominator(10_000)
        return intersection_size * ratio.denominator >= union_size * ratio.numerator

    def links(self, tile: pa.Table) -> pa.Table:
        """Link each ``(doc_id, text)`` row to the lowest id of its component within the tile."""
        tile = tile.sort_by("doc_id")
        shingle_sets = list(
            Words.of(tile["text"].combine_chunks()).shingle_sets(self.shingle_words)
        )
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        intersections = _intersection_sizes(shingle_sets, sizes)
        is_similar = self.is_met(intersections, sizes[:, None] + sizes - intersections)
        doc_ids = tile["doc_id"].to_numpy()
        component_ids = doc_ids[_label_components(is_similar)]
        is_linked = component_ids != doc_ids
        return pa.table(
            {"doc_id": doc_ids[is_linked], "component_id": component_ids[is_linked]}
        )


def find_near_duplicate_groups(
    documents: DataFrame,
    resemblance: SimilarityConfig = SimilarityConfig(),
    minhash: CirculantMinHash = CirculantMinHash(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return one row per document: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the lowest id in a connected component of near duplicates, and only that
    document is kept. Null, empty or blank text has no shingles and matches nothing. Rows are
    deduplicated by id, rows with a null id are dropped, and other columns are ignored.
    ``block_bytes`` controls the task size and does not affect the result.
    """
    texts = select_id_and_text(documents)
    signatures = map_batches(
        texts,
        partial(_compute_signatures, resemblance, minhash),
        "doc_id long, n_shingles long, load long, digest binary, buckets array<long>",
    )
    signatures = stage(
        top_n_per_group(signatures, "doc_id", [col("digest")], 1, "copy"),
        "near-signatures",
    )
    unique_docs = top_n_per_group(
        signatures.filter("n_shingles > 0"), "digest", [col("doc_id")], 1, "copy"
    )
    unique_docs = stage(unique_docs, "near-originals")
    components = _find_duplicate_components(
        _build_candidate_clusters(unique_docs), texts, resemblance, block_bytes
    )

    groups = lookup(
        unique_docs.select("doc_id", "digest"), components, "doc_id", "left", NO_SKEW
    )
    groups = groups.selectExpr("digest", "coalesce(component_id, doc_id) AS lowest")
    members = signatures.select("doc_id", "n_shingles", "digest")
    component_id = coalesce("lowest", "doc_id")
    return lookup(members, stage(groups, "near-groups"), "digest", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        (component_id == col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, resemblance: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row, with all columns, per document kept by ``find_near_duplicate_groups``."""
    rows = documents.select(col("doc_id").cast("long"), struct("*").alias("row"))
    rows = rows.filter(isnotnull("doc_id"))

    def find_duplicate_ids() -> DataFrame:
        near_duplicates = find_near_duplicate_groups(documents, resemblance).filter(
            "NOT kept"
        )
        repeated_ids = (
            rows.groupBy("doc_id").agg((count("*") > 1).alias("kept")).filter("kept")
        )
        return near_duplicates.select("doc_id", "kept").union(repeated_ids)

    duplicate_ids = stage_result(
        documents.sparkSession, find_duplicate_ids, "near-dropped"
    )
    affected, unaffected = split_join_candidates(rows, duplicate_ids, "doc_id")
    deduplicated = deduplicate(affected, "doc_id").join(
        duplicate_ids.filter("NOT kept"), "doc_id", "left_anti"
    )
    return deduplicated.union(unaffected).select("row.*")


def _compute_signatures(
    resemblance: SimilarityConfig, minhash: CirculantMinHash, batches: Batches
) -> Batches:
    for batch in batches:
        for chunk in iter_chunk_slices(batch["text"]):
            texts = batch["text"][chunk]
            shingle_sets = list(Words.of(texts).shingle_sets(resemblance.shingle_words))
            buckets = minhash.buckets(
                np.array([minhash.signature(shingles) for shingles in shingle_sets])
            )
            offsets = np.arange(len(shingle_sets) + 1, dtype=np.int32) * minhash.bands
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][chunk],
                    "n_shingles": np.array(
                        [len(shingles) for shingles in shingle_sets], np.int64
                    ),
                    "load": pc.binary_length(texts).to_numpy()
                    + np.int64(DOCUMENT_BYTES),
                    "digest": [
                        hashlib.sha256(shingles).digest()[:16]
                        for shingles in shingle_sets
                    ],
                    "buckets": pa.ListArray.from_arrays(offsets, buckets.ravel()),
                }
            )


def _build_candidate_clusters(unique_docs: DataFrame) -> DataFrame:
    """Return ``leader``, ``doc_id``, ``n_shingles`` and ``load`` per member, leaders included."""
    members = unique_docs.select(
        "doc_id", "n_shingles", "load", explode("buckets").alias("bucket")
    )
    bucket_size = count("*").alias("size")
    leaders = members.groupBy("bucket").agg(
        F.min("doc_id").alias("leader"), bucket_size
    )
    leaders = stage(leaders.filter("size > 1").drop("size"), "near-leaders")
    return stage(
        lookup(members, leaders, "bucket").drop("bucket").distinct(), "near-circles"
    )


def _find_duplicate_components(
    clusters: DataFrame,
    texts: DataFrame,
    resemblance: SimilarityConfig,
    block_bytes: int,
) -> DataFrame:
    """Return ``doc_id`` and ``component_id`` for each document connected to a lower id."""
    texts, _ = split_join_candidates(texts, clusters, "doc_id")
    texts = lookup(texts, clusters.select("doc_id"), "doc_id", "left_semi", NO_SKEW)
    texts = stage(
        top_n_per_group(texts, "doc_id", [F.hash("text")], 1, "copy"), "near-texts"
    )

    def find_edges(tiles: DataFrame) -> DataFrame:
        tiled_texts = tiles.join(texts, "doc_id").select(
            "leader", "doc_id", "text", explode("tiles").alias("tile")
        )
        return tiled_texts.groupBy("leader", "tile").applyInArrow(
            lambda tile: resemblance.links(tile), "doc_id long, component_id long"
        )

    block_counts = clusters.groupBy("leader").agg(
        ceil(F.sum("load") / block_bytes).alias("blocks")
    )
    block_counts = stage(block_counts.filter("blocks > 1"), "near-large-circles")
    n_blocks = coalesce("blocks", lit(1))
    tile_ids = when(col("doc_id") == col("leader"), sequence(lit(0), n_blocks - 1))
    tile_ids = tile_ids.otherwise(array(_hash_to_block(n_blocks)))
    tiles = lookup(clusters, block_counts, "leader", "left").withColumn(
        "tiles", tile_ids
    )
    components = find_connected_components(find_edges(tiles))
    if not block_counts.count():
        return components
    large_clusters = lookup(clusters, block_counts.select("leader"), "leader")
    members = lookup(large_clusters, components, "doc_id", "left", NO_SKEW)
    members = members.withColumn("component_id", coalesce("component_id", "doc_id"))
    members = stage(members, "near-members")
    layout = _plan_block_layout(members, block_bytes)
    # A single outer block is compared with all other members in one pass, so pruning saves nothing.
    clusters_to_prune = layout.filter(col("outer") > 1).select("leader")
    if clusters_to_prune.count():
        unmatchable = _find_unmatchable_members(
            lookup(members, clusters_to_prune, "leader"), texts, resemblance
        )
        members = stage(
            members.join(unmatchable, ["leader", "doc_id"], "left_anti"), "near-members"
        )
        layout = _plan_block_layout(members, block_bytes)
    return find_connected_components(
        components.union(find_edges(_assign_comparison_tiles(members, layout)))
    )


def _plan_block_layout(members: DataFrame, block_bytes: int) -> DataFrame:
    """Return the ``largest`` component and the block counts of each unresolved cluster.

    ``inner`` counts the blocks for that component and ``outer`` those for the remaining members.
    """
    component_loads = members.groupBy("leader", "component_id").agg(
        F.sum("load").alias("load")
    )
    order_by = [negative("load"), col("component_id")]
    layout = top_row_per_group(
        component_loads, "leader", order_by, F.sum("load").alias("total")
    ).select(
        "leader",
        col("component_id").alias("largest"),
        ceil((col("total") - col("load")) / block_bytes).alias("outer"),
        ceil(col("load") / block_bytes).alias("inner"),
    )
    return stage(layout.filter(col("outer") > 0), "near-layout")


def _find_unmatchable_members(
    members: DataFrame, texts: DataFrame, resemblance: SimilarityConfig
) -> DataFrame:
    """Return ``leader`` and ``doc_id`` of members that cannot match any other in their cluster.

    Uses an upper bound on Jaccard similarity. A document's *private* shingles, which no other member
    has, are never in an intersection. Every union contains them plus the other document's entire
    shingle set, which is at least as large as the smallest in the cluster.
    """
    frequencies = map_batches(
        lookup(texts, members.select("doc_id"), "doc_id", "left_semi", NO_SKEW),
        partial(_count_shingle_frequencies, resemblance),
        "shingle long, doc_id long, holders long",
    )
    frequencies = frequencies.groupBy("shingle").agg(
        F.min("doc_id").alias("doc_id"), F.sum("holders").alias("n")
    )
    private_counts = (
        frequencies.filter("n = 1").groupBy("doc_id").agg(count("*").alias("private"))
    )
    min_sizes = members.groupBy("leader").agg(F.min("n_shingles").alias("smallest"))
    member_stats = lookup(members, min_sizes, "leader")
    member_stats = lookup(
        member_stats, stage(private_counts, "near-private"), "doc_id", skew=NO_SKEW
    )
    n_shingles = col("n_shingles")
    n_private = col("private")
    can_match = resemblance.is_met(
        n_shingles - n_private, greatest(n_shingles, n_private + col("smallest"))
    )
    return member_stats.filter(~can_match).select("leader", "doc_id")


def _count_shingle_frequencies(
    resemblance: SimilarityConfig, batches: Batches
) -> Batches:
    """Yield each chunk's distinct shingles with their document frequency and one ``doc_id`` each."""
    for batch in batches:
        for chunk in iter_chunk_slices(batch["text"]):
            shingle_sets = list(
                Words.of(batch["text"][chunk]).shingle_sets(resemblance.shingle_words)
            )
            doc_ids = np.repeat(
                batch["doc_id"][chunk].to_numpy(), list(map(len, shingle_sets))
            )
            all_shingles = np.concatenate(shingle_sets).view(np.int64)
            shingles, first_indices, counts = np.unique(
                all_shingles, return_index=True, return_counts=True
            )
            yield pa.record_batch(
                {
                    "shingle": shingles,
                    "doc_id": doc_ids[first_indices],
                    "holders": counts,
                }
            )


def _assign_comparison_tiles(members: DataFrame, layout: DataFrame) -> DataFrame:
    """Assign ``tiles`` that pair each member outside the largest component with its whole cluster.

    A cluster's first (outer) blocks hold these members and the remaining (inner) blocks hold its
    largest component. A tile pairs an outer block with itself or a later block.
    """
    n_outer, n_inner = col("outer"), col("inner")
    is_outer = col("component_id") != col("largest")
    block_id = when(is_outer, _hash_to_block(n_outer)).otherwise(
        n_outer + _hash_to_block(n_inner)
    )
    paired_blocks = sequence(
        lit(0), when(is_outer, n_outer + n_inner).otherwise(n_outer) - 1
    )
    tile_ids = transform(
        paired_blocks,
        lambda other: least(block_id, other) * (n_outer + n_inner)
        + greatest(block_id, other),
    )
    return lookup(members, layout, "leader").withColumn("tiles", tile_ids)


def _hash_to_block(n_blocks: Column) -> Column:
    return pmod(xxhash64("doc_id"), n_blocks)


def _intersection_sizes(
    shingle_sets: list[np.ndarray], sizes: np.ndarray
) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying the incidence matrix by its transpose."""
    shingles = np.concatenate(shingle_sets)
    order = np.argsort(shingles)
    rows = np.repeat(np.arange(len(shingle_sets)), sizes)[order]
    shingles = shingles[order]
    is_repeat = np.concatenate([[False], shingles[1:] == shingles[:-1], [False]])
    is_shared = (is_repeat[:-1] | is_repeat[1:])[: len(shingles)]
    rows = rows[is_shared]
    columns = np.cumsum(~is_repeat[: len(shingles)][is_shared]) - 1
    intersections = np.zeros((len(shingle_sets), len(shingle_sets)), np.int64)
    for start in range(0, columns.max(initial=-1) + 1, SHINGLES_PER_PRODUCT):
        chunk = slice(*np.searchsorted(columns, [start, start + SHINGLES_PER_PRODUCT]))
        incidence = np.zeros(
            (len(shingle_sets), columns[chunk][-1] - start + 1), np.float32
        )
        incidence[rows[chunk], columns[chunk] - start] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    np.fill_diagonal(intersections, sizes)
    return intersections


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each row of a symmetric, reflexive adjacency matrix with its component's lowest index."""
    labels = adjacency.argmax(axis=1)
    while True:
        min_labels = np.where(adjacency, labels, len(labels)).min(axis=1)
        if np.array_equal(min_labels, labels):
            return labels
        labels = min_labels[min_labels]
