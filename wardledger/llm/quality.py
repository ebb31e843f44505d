"""Text quality scoring with an additive model over surface-level text features."""

import string
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from wardledger.llm.additive_model import AdditiveModel
from wardledger.llm.tasks import Batches, map_batches, ship_package
from wardledger.llm.text import (
    Words,
    iter_chunk_slices,
    flatten_bytes,
    select_id_and_text,
    shingle_hashes,
    text_or_empty,
)
from wardledger.operators.aggregates import top_row_per_group
from wardledger.operators.limits import hash_sample
from wardledger.operators.sizing import broadcast_if_small
from wardledger.sources.folders import stage

MAX_TRAINING_ROWS = 50_000
THRESHOLD = 0.5

# Each byte class yields one feature: the fraction of a text's bytes in that class.
_BYTE_CLASSES = {
    "upper_case_share": string.ascii_uppercase.encode(),
    "digit_share": string.digits.encode(),
    "sentence_mark_share": b".,;:?",
    "symbol_share": b"!#$%&*+/<=>@[\\]^_`{|}~",
    "non_ascii_share": bytes(range(128, 256)),
    "line_break_share": b"\n",
}
FEATURES = (
    *_BYTE_CLASSES,
    "log_words",
    "mean_word_length",
    "short_word_share",
    "long_word_share",
    "echoed_word_share",
    "distinct_word_share",
    "top_word_share",
    "distinct_trigram_share",
)

_BYTE_CLASS_MATRIX = np.array(
    [[byte in members for members in _BYTE_CLASSES.values()] for byte in range(256)],
    float,
)
_HASH_BITS = np.uint64(48)


def fit_quality_model(
    documents: DataFrame, labels: DataFrame, max_training_rows: int = MAX_TRAINING_ROWS
) -> AdditiveModel:
    """Fit a model on ``(doc_id, text)`` rows and ``(doc_id, quality)`` labels of 0 or 1.

    At most ``max_training_rows`` labelled documents are sampled by a hash of their id; only their
    features are collected to the driver. Rows with a null id, no valid label or no words are skipped.
    Documents are deduplicated by id and use their lowest label. Other columns are ignored.
    """
    texts = select_id_and_text(documents)
    valid_labels = labels.filter(col("quality").isin(0, 1)).groupBy("doc_id")
    valid_labels = valid_labels.agg(F.min("quality").cast("double").alias("quality"))
    sample = valid_labels.join(texts.select("doc_id"), "doc_id", "left_semi")
    sample = stage(hash_sample(sample, "doc_id", max_training_rows), "quality-sample")
    examples = map_batches(
        texts.join(broadcast_if_small(sample), "doc_id"),
        _featurize_batches,
        "doc_id long, quality double, "
        + ", ".join(f"{name} double" for name in FEATURES),
    )
    examples = top_row_per_group(
        examples.filter("log_words > 0"), "doc_id", [F.hash(*FEATURES)]
    )
    table = examples.toArrow().sort_by("doc_id")
    features = np.column_stack([table[name].to_numpy() for name in FEATURES])
    return AdditiveModel.fit(features, table["quality"].to_numpy())


def with_quality_score(
    documents: DataFrame, model: AdditiveModel, output_col: str = "score"
) -> DataFrame:
    """Add or replace a column with the probability that the row's full ``text`` is high quality.

    Null, empty or blank text scores 0. Every row is scored, with or without an id.
    """
    return documents.withColumn(output_col, _quality_score(documents, model))


def keep_good(
    documents: DataFrame, model: AdditiveModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter to rows whose text scores at least ``threshold``, leaving the columns unchanged."""
    return documents.filter(_quality_score(documents, model) >= threshold)


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return a matrix with one row of ``FEATURES`` per text."""
    features = np.empty((len(texts), len(FEATURES)))
    for chunk in iter_chunk_slices(texts):
        features[chunk] = np.column_stack(
            [_byte_class_ratios(texts[chunk]), *_word_features(texts[chunk])]
        )
    return features


def _quality_score(documents: DataFrame, model: AdditiveModel) -> Column:
    ship_package(documents.sparkSession)

    @arrow_udf("double")
    def predict_quality(texts: pa.Array) -> pa.Array:
        features = extract_text_features(texts)
        return pa.array(
            model.probabilities(features)
            * (features[:, FEATURES.index("log_words")] > 0)
        )

    return predict_quality(text_or_empty())


def _featurize_batches(batches: Batches) -> Batches:
    for batch in batches:
        features = dict(zip(FEATURES, extract_text_features(batch["text"]).T))
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "quality": batch["quality"], **features}
        )


def _byte_class_ratios(texts: pa.Array) -> np.ndarray:
    content, offsets = flatten_bytes(texts)
    byte_counts = [
        np.bincount(text, minlength=256) for text in np.split(content, offsets[1:-1])
    ]
    return byte_counts @ _BYTE_CLASS_MATRIX / np.maximum(np.diff(offsets), 1)[:, None]


def _word_features(texts: pa.Array) -> list[np.ndarray]:
    words = Words.of(texts)
    word_counts = np.diff(words.bounds)
    doc_indices = np.repeat(np.arange(len(texts)), word_counts)
    sum_per_doc = partial(np.bincount, minlength=len(texts))

    repeats_previous = (words.hashes[1:] == words.hashes[:-1]) & (
        doc_indices[1:] == doc_indices[:-1]
    )
    word_doc_indices, frequencies = _count_distinct_hashes(doc_indices, words.hashes)
    max_frequencies = np.zeros(len(texts), np.int64)
    np.maximum.at(max_frequencies, word_doc_indices, frequencies)
    doc_totals = [
        sum_per_doc(doc_indices, words.lengths),
        sum_per_doc(doc_indices[words.lengths <= 3]),
        sum_per_doc(doc_indices[words.lengths > 12]),
        sum_per_doc(doc_indices[1:][repeats_previous]),
        sum_per_doc(word_doc_indices),
        max_frequencies,
    ]
    same_doc = doc_indices[2:] == doc_indices[:-2]
    trigram_doc_indices, _ = _count_distinct_hashes(
        doc_indices[2:][same_doc], shingle_hashes(words.hashes, 3)[same_doc]
    )
    return [
        np.log1p(word_counts),
        *(np.array(doc_totals) / np.maximum(word_counts, 1)),
        np.maximum(sum_per_doc(trigram_doc_indices), 1)
        / np.maximum(word_counts - 2, 1),
    ]


def _count_distinct_hashes(
    doc_indices: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index and frequency of each distinct (document, hash) pair."""
    keys = doc_indices.astype(np.uint64) << _HASH_BITS | hashes >> (
        np.uint64(64) - _HASH_BITS
    )
    keys, frequencies = np.unique(keys, return_counts=True)
    return (keys >> _HASH_BITS).astype(np.intp), frequencies
