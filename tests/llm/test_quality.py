"""Tests that the additive model learns shape functions and interactions and classifies unseen text."""

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
)
from tests.support import create_df, tuples
from wardledger.llm.additive_model import AdditiveModel
from wardledger.llm.quality import (
    FEATURES,
    fit_quality_model,
    keep_good,
    extract_text_features,
    with_quality_score,
)

# Transformations that deliberately corrupt synthetic prose.
TEXT_CORRUPTIONS = [
    lambda text: text.upper().replace(" ", "!! "),
    lambda text: text.replace(" ", " | "),
    lambda text: " ".join(word for word in text.split()[:5] for _ in range(12)),
]


def make_labelled_rows(doc_ids: range) -> list[tuple[int, str, int]]:
    texts = {n: generate_text(n, 10 + n % 90) for n in doc_ids}
    return [
        (n, TEXT_CORRUPTIONS[n % 3](text), 0) if n % 4 == 0 else (n, text, 1)
        for n, text in texts.items()
    ]


def fit_model(spark, rows, **options) -> AdditiveModel:
    labels_df = create_df(
        spark, "doc_id long, quality int", [(n, label) for n, _, label in rows]
    )
    return fit_quality_model(
        documents(spark, [row[:2] for row in rows]), labels_df, **options
    )


@pytest.mark.parametrize(
    "rule, needs_pairs",
    [
        (lambda features: np.abs(features[:, 0]) < 0.5, False),
        (lambda features: (features[:, 1] > 0) ^ (features[:, 3] > 0), True),
    ],
    ids=["a band of one feature", "either of two features"],
)
def test_pairwise_terms_learn_interactions_that_main_effects_cannot(rule, needs_pairs):
    x_train, x_test = np.random.default_rng(0).uniform(-1, 1, (2, 4_000, 5))

    def compute_accuracy(pairs: int) -> float:
        model = AdditiveModel.fit(x_train, rule(x_train).astype(float), pairs=pairs)
        return np.mean((model.probabilities(x_test) >= 0.5) == rule(x_test))

    assert compute_accuracy(pairs=1) > 0.97
    assert (compute_accuracy(pairs=0) < 0.6) == needs_pairs


def test_features_match_hand_computed_values_regardless_of_adjacent_rows():
    text = "Go go go, 42\nextraordinarily|é"
    features = extract_text_features(pa.array(["go go", text, "", "extraordinarily|é"]))
    assert dict(zip(FEATURES, features[1])) == pytest.approx(
        {
            "upper_case_share": 1 / 31,
            "digit_share": 2 / 31,
            "sentence_mark_share": 1 / 31,
            "symbol_share": 1 / 31,
            "non_ascii_share": 2 / 31,
            "line_break_share": 1 / 31,
            "log_words": np.log(6),
            "mean_word_length": 27 / 5,
            "short_word_share": 4 / 5,
            "long_word_share": 1 / 5,
            "echoed_word_share": 1 / 5,
            "distinct_word_share": 4 / 5,
            "top_word_share": 2 / 5,
            "distinct_trigram_share": 1,
        }
    )


def test_rejects_unseen_low_quality_text_and_scores_edge_cases(spark):
    train_rows = make_labelled_rows(range(400))
    invalid_rows = [
        (None, "no id", 0),
        (900, None, 1),
        (901, "no label", None),
        (902, "odd label", 7),
    ]
    model = fit_model(spark, [*train_rows, *train_rows[:20], *invalid_rows])
    test_rows = make_labelled_rows(range(1_000, 1_200))
    filtered_df = keep_good(documents(spark, [row[:2] for row in test_rows]), model)
    assert filtered_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert {row[0] for row in tuples(filtered_df)} == {
        n for n, _, label in test_rows if label
    }

    docs = documents(
        spark, [*enumerate(EDGE_CASE_TEXTS), (None, generate_text(1, 200_000))]
    )
    scores = dict(tuples(with_quality_score(docs, model).select("doc_id", "score")))
    assert [scores[n] for n in range(3)] == [0, 0, 0]
    assert len(scores) == len(EDGE_CASE_TEXTS) + 1 and all(
        0 <= score <= 1 for score in scores.values()
    )


def test_training_sample_is_capped_at_max_training_rows(spark, monkeypatch):
    monkeypatch.setattr(AdditiveModel, "fit", lambda features, labels: features.shape)
    assert fit_model(spark, make_labelled_rows(range(100)), max_training_rows=30) == (
        30,
        len(FEATURES),
    )


def test_model_without_labels_keeps_all_texts(spark):
    model = fit_model(spark, [])
    assert keep_good(documents(spark, [(1, "any text")]), model).count() == 1
    assert with_quality_score(documents(spark, []), model).isEmpty()
