import random

import numpy as np
import pyarrow as pa
import pytest

from lectern.llm.quality import (
    classifier,
    drop_low_quality,
    fit_quality_model,
    quality_scores,
)
from lectern.llm.quality.attention import Attention, initialize_weights
from lectern.llm.quality.passages import PASSAGE_WORDS, extract_passage_features
from tests.llm.corpora import collect_by_doc_id, create_documents_df, generate_words

LABELS_SCHEMA = "doc_id long, quality int"
NUM_PASSAGES = 12


@pytest.fixture(scope="module")
def rows():
    """Return twelve-passage documents; every third has one deliberately corrupted passage."""
    rng = random.Random(1)
    texts = [generate_words(rng, NUM_PASSAGES * PASSAGE_WORDS) for _ in range(300)]
    for doc_id in range(0, 300, 3):
        start = doc_id % NUM_PASSAGES * PASSAGE_WORDS
        texts[doc_id][start : start + PASSAGE_WORDS] = ["BUY$$$"] * PASSAGE_WORDS
    return [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]


@pytest.fixture(scope="module")
def labels(spark):
    valid_labels = [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(200)]
    return spark.createDataFrame(
        [*valid_labels, valid_labels[0], (None, 1), (250, None), (999, 0)],
        LABELS_SCHEMA,
    )


@pytest.fixture(scope="module")
def model(spark, rows, labels):
    return fit_quality_model(create_documents_df(spark, rows), labels)


def test_classifies_held_out_documents_and_attends_to_corrupted_passage(
    spark, rows, model
):
    for doc_id, row in collect_by_doc_id(
        quality_scores(create_documents_df(spark, rows[200:]), model)
    ).items():
        assert (row.score >= 0.3) == (doc_id % 3 > 0)
        assert sum(row.attention) == pytest.approx(1, abs=1e-4)
        assert doc_id % 3 or np.argmax(row.attention) == doc_id % NUM_PASSAGES
    filtered_df = drop_low_quality(create_documents_df(spark, rows[200:]), model)
    assert collect_by_doc_id(filtered_df).keys() == {
        doc_id for doc_id in range(200, 300) if doc_id % 3
    }


def test_scores_every_row_without_truncation(spark, rows, model):
    long_text = " ".join(generate_words(random.Random(2), 2000 * PASSAGE_WORDS))
    edge_case_rows = [
        (None, None),
        (1, ""),
        (1, ""),
        (2, " \n"),
        (3, "x" * 100_000),
        (4, long_text),
    ]
    scored_rows = quality_scores(
        create_documents_df(spark, edge_case_rows), model
    ).collect()
    assert sorted(len(row.attention) for row in scored_rows) == [1, 1, 1, 1, 1, 2000]
    assert all(0 <= row.score <= 1 for row in scored_rows)


def test_model_is_independent_of_partitioning(spark, rows, labels, model):
    refitted_model = fit_quality_model(
        create_documents_df(spark, rows[::-1] * 2, partitions=5), labels
    )
    assert np.array_equal(refitted_model.weights["encoder"], model.weights["encoder"])


@pytest.mark.parametrize(
    "bound, bags", [({"max_documents": 7}, 7), ({"max_passages": 40}, 3)]
)
def test_training_sample_respects_size_limits(
    spark, rows, labels, monkeypatch, bound, bags
):
    monkeypatch.setattr(
        classifier, "fit", lambda features, counts, labels: counts.tolist()
    )
    assert (
        fit_quality_model(create_documents_df(spark, rows), labels, **bound)
        == [NUM_PASSAGES] * bags
    )


def test_empty_labels_produce_neutral_scores(spark, rows, labels):
    df = create_documents_df(spark, rows[:5])
    scores_df = quality_scores(df, fit_quality_model(df, labels.limit(0)))
    assert [row.score for row in scores_df.collect()] == [0.5] * 5


def test_features_are_independent_of_other_texts_in_batch(rows):
    texts = ["la la la", None, "la la la", " ", rows[0][1], "la", "la la"]
    per_text_features = [
        extract_passage_features(pa.array([text], pa.string()))[0] for text in texts
    ]
    assert np.array_equal(
        extract_passage_features(pa.array(texts))[0], np.concatenate(per_text_features)
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(3)
    weights = {
        name: rng.normal(0, 0.3, w.shape)
        for name, w in initialize_weights(4, rng).items()
    }
    inputs = rng.normal(size=(9, 4))
    counts = np.array([1, 5, 3])
    labels = np.array([1, 0, 1])

    def compute_loss(name, perturbation):
        scores = Attention(
            weights | {name: weights[name] + perturbation}, inputs, counts
        ).scores
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for name, gradient in Attention(weights, inputs, counts).gradients(labels).items():
        step = rng.normal(0, 1e-5, gradient.shape)
        central_difference = (compute_loss(name, step) - compute_loss(name, -step)) / 2
        assert central_difference == pytest.approx((gradient * step).sum(), rel=1e-4)
