import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from playtide.llm.plans import quality_scores
from playtide.llm.quality import (
    NUM_FEATURES,
    LineCrf,
    LineBatch,
    forward_backward,
    score_quality,
    train_quality_model,
)
from tests.llm.corpora import documents, random_prose, run_sql, words
from tests.support import make_df, collect_tuples


def random_junk_text(rng, num_lines):
    """Generate synthetic low-quality text."""
    return "\n".join("!! ".join(words(rng, 15)).upper() for _ in range(num_lines))


def test_marginals_match_brute_force_enumeration():
    unary_scores = np.random.default_rng(0).normal(0, 2, 10)
    agreement = 1.3
    bounds = np.array([0, 1, 7, 10])
    forward, backward = forward_backward(unary_scores, agreement, bounds)
    for start, stop in itertools.pairwise(bounds):
        labellings = np.array(list(itertools.product([0, 1], repeat=stop - start)))
        weights = np.exp(
            labellings @ unary_scores[start:stop]
            + agreement * (np.diff(labellings) == 0).sum(axis=1)
        )
        odds = weights @ labellings / (weights @ (1 - labellings))
        assert (forward + backward - unary_scores)[start:stop] == pytest.approx(
            np.log(odds)
        )


def test_gradient_matches_finite_difference():
    rng = np.random.default_rng(1)
    features = rng.random((12, NUM_FEATURES))
    labels = rng.random(12) < 0.5
    bounds = np.array([0, 1, 5, 12])
    point, direction = rng.normal(0, 0.1, (2, 3 * NUM_FEATURES + 1))

    def loss(params):
        return LineCrf(params[:-1].reshape(NUM_FEATURES, 3), params[-1]).loss(
            features, labels, bounds
        )

    finite_difference = (
        loss(point + 1e-6 * direction)[0] - loss(point - 1e-6 * direction)[0]
    ) / 2e-6
    assert loss(point)[1] @ direction == pytest.approx(finite_difference, rel=1e-5)


def test_line_features_are_independent_of_batching():
    rng = random.Random(2)
    texts = [
        random_prose(rng),
        "",
        "a a\n\na a",
        random_junk_text(rng, 2),
        "",
        random_prose(rng),
    ]
    per_text_features = [LineBatch.of(pa.array([text])).measures for text in texts]
    assert np.array_equal(
        LineBatch.of(pa.array(texts)).measures, np.concatenate(per_text_features)
    )


def test_detects_low_quality_lines_and_weights_score_by_length(spark):
    rng = random.Random(3)
    examples = [
        random_prose(rng, 5) if doc_id % 3 else random_junk_text(rng, 5)
        for doc_id in range(150)
    ]
    labels = make_df(
        spark,
        [(doc_id, min(doc_id % 3, 1)) for doc_id in range(150)],
        "doc_id bigint, label int",
    )
    model = train_quality_model(documents(spark, examples), labels)
    good_text = random_prose(rng, 6)
    bad_text = random_junk_text(rng, 4)
    [(_, score, line_scores)] = collect_tuples(
        score_quality(documents(spark, [f"{good_text}\n{bad_text}"]), model)
    )
    assert [round(line_score) for line_score in line_scores] == [1] * 6 + [0] * 4
    assert score == pytest.approx(len(good_text) / len(good_text + bad_text), abs=0.03)
    assert model.agreement > 0


def test_held_out_accuracy_meets_threshold(spark, sample_data):
    data_dir = sample_data / "sf0.01"
    labels = dict(
        collect_tuples(run_sql(data_dir, "SELECT doc_id, quality FROM labels"))
    )
    rows = collect_tuples(
        quality_scores(spark, str(data_dir)), "doc_id", "held_out", "predicted"
    )
    is_correct = [
        predicted == labels[doc_id]
        for doc_id, held_out, predicted in rows
        if held_out and doc_id in labels
    ]
    assert len(rows) == 1000 and len(is_correct) > 100 and np.mean(is_correct) >= 0.97
