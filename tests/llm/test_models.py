"""Tests for the tree, calibration and attention models on problems with known solutions."""

from functools import partial

import numpy as np
import pytest

from gridmatch.llm.attention import AttentionModel, ForwardPass, Weights
from gridmatch.llm.trees import Calibration, fit_boosted, fit_forest


@pytest.mark.parametrize(
    ("fit", "threshold"), [(fit_boosted, 0), (partial(fit_forest, depth=12), 0.5)]
)
def test_trees_learn_circular_decision_boundary(fit, threshold):
    points = np.random.default_rng(0).uniform(-1, 1, (4000, 4))
    is_inside = np.hypot(points[:, 0], points[:, 1]) < 0.8
    scores = fit(points[:3000], is_inside[:3000]).predict(points[3000:])
    assert np.mean((scores > threshold) == is_inside[3000:]) > 0.95


def test_calibration_pools_ties_and_adjacent_violators():
    calibration = Calibration.fit(
        np.array([1, 2, 2, 3, 4, 5]), np.array([0, 1, 0, 0, 1, 1])
    )
    margins = np.array([-9, 1, 2, 3, 3.5, 4, 9])
    assert calibration(margins) == pytest.approx([0, 0, 1 / 3, 1 / 3, 2 / 3, 1, 1])


def test_attention_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    shapes = (5, 4), (4,), (4, 3), (4, 3), (3,), (4,), (1,)
    weights = Weights(*(rng.normal(size=shape) for shape in shapes))
    instances = rng.normal(size=(8, 5))
    counts = np.array([1, 4, 3])
    labels = np.array([1, 0, 1])

    def compute_loss():
        return -np.log(
            np.abs(1 - labels - ForwardPass(weights, instances, counts).scores)
        ).mean()

    for weight, gradient in zip(
        weights, ForwardPass(weights, instances, counts).gradient(labels)
    ):
        for index in np.ndindex(weight.shape):
            base_loss = compute_loss()
            weight[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-4
            )


def test_attention_identifies_key_instance():
    instances = np.random.default_rng(0).normal(size=(1000, 20, 6))
    labels = np.arange(1000) % 2
    counts = np.full(500, 20)
    instances[labels == 1, 7, 0] += 6
    model = AttentionModel.fit(instances[:500].reshape(-1, 6), counts, labels[:500])
    result = model.run(instances[500:].reshape(-1, 6), counts)
    assert np.mean(result.scores.round() == labels[500:]) > 0.95
    assert np.mean(result.attention.reshape(500, 20)[1::2].argmax(axis=1) == 7) > 0.95
