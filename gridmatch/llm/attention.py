"""Multiple-instance learning with gated attention (Ilse, Tomczak and Welling, 2018).

A bag is a contiguous range of rows in the instance matrix. Instances are encoded and
attention-pooled within their bag, and the pooled vector is scored. Only bags have labels.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from gridmatch.llm.arrays import lengths_to_offsets, parent_indices, places
from gridmatch.llm.trees import sigmoid

_ENCODED, _GATES = 24, 12
_STEPS = 500
_BAGS_PER_STEP = 64
_LEARNING_RATE = 0.01
_WEIGHT_PENALTY = 0.003
_MIN_STD = 0.1


class Weights(NamedTuple):
    """Network parameters, or their gradients."""

    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


class ForwardPass:
    """Forward pass over a batch of bags, with per-bag ``scores`` and per-instance ``attention``."""

    def __init__(self, weights: Weights, instances: np.ndarray, bag_sizes: np.ndarray):
        self._weights = weights
        self._instances = instances
        self._bag = parent_indices(bag_sizes)
        starts = lengths_to_offsets(bag_sizes)[:-1]
        self._encoded = np.tanh(instances @ weights.encoder + weights.encoder_bias)
        self._content = np.tanh(self._encoded @ weights.content)
        self._gate = sigmoid(self._encoded @ weights.gate)
        attn_scores = (self._content * self._gate) @ weights.attention
        attn_scores = np.exp(
            attn_scores - np.maximum.reduceat(attn_scores, starts)[self._bag]
        )
        self.attention = attn_scores / np.add.reduceat(attn_scores, starts)[self._bag]
        self._pooled = np.add.reduceat(self.attention[:, None] * self._encoded, starts)
        self.scores = sigmoid(self._pooled @ weights.output + weights.output_bias)

    def gradient(self, labels: np.ndarray) -> Weights:
        """Return the gradient of the mean cross-entropy loss with respect to the weights."""
        weights = self._weights
        bag_idx = self._bag
        encoded = self._encoded
        error = (self.scores - labels) / len(labels)
        instance_error = error[bag_idx] * self.attention
        grad_attn_scores = instance_error * (
            (encoded - self._pooled[bag_idx]) @ weights.output
        )
        grad_gated = np.outer(grad_attn_scores, weights.attention)
        grad_content = grad_gated * self._gate * (1 - self._content**2)
        grad_gate = grad_gated * self._content * self._gate * (1 - self._gate)
        grad_encoded = grad_content @ weights.content.T + grad_gate @ weights.gate.T
        grad_preactivation = (
            grad_encoded + np.outer(instance_error, weights.output)
        ) * (1 - encoded**2)
        return Weights(
            encoder=self._instances.T @ grad_preactivation,
            encoder_bias=grad_preactivation.sum(axis=0),
            content=encoded.T @ grad_content,
            gate=encoded.T @ grad_gate,
            attention=(self._content * self._gate).T @ grad_attn_scores,
            output=self._pooled.T @ error,
            output_bias=error.sum(keepdims=True),
        )


@dataclass(frozen=True)
class AttentionModel:
    """Network weights plus the mean and standard deviation used to standardize each feature."""

    mean: np.ndarray
    spread: np.ndarray
    weights: Weights

    def run(self, instances: np.ndarray, bag_sizes: np.ndarray) -> ForwardPass:
        """Standardize the instances and score each bag. Bags must be non-empty."""
        return ForwardPass(
            self.weights, (instances - self.mean) / self.spread, bag_sizes
        )

    @classmethod
    def fit(
        cls,
        instances: np.ndarray,
        bag_sizes: np.ndarray,
        labels: np.ndarray,
        seed: int = 0,
    ) -> AttentionModel:
        """Train with Adam on random mini-batches of bags. With no bags, the model predicts 0.5."""
        rng = np.random.default_rng(seed)
        num_features = instances.shape[1]
        weights = _init_weights(num_features, rng)
        if not len(bag_sizes):
            return cls(np.zeros(num_features), np.ones(num_features), weights)
        starts = lengths_to_offsets(bag_sizes)[:-1]
        sample = instances[starts + bag_sizes // 2].astype(float)
        model = cls(
            sample.mean(axis=0), np.maximum(sample.std(axis=0), _MIN_STD), weights
        )
        moments = [np.zeros((2, *weight.shape)) for weight in weights]
        for step in range(1, _STEPS + 1):
            batch = rng.integers(len(bag_sizes), size=_BAGS_PER_STEP)
            rows = np.repeat(starts[batch], bag_sizes[batch]) + places(bag_sizes[batch])
            grads = model.run(instances[rows], bag_sizes[batch]).gradient(labels[batch])
            for weight, grad, moment in zip(weights, grads, moments):
                weight -= _adam_step(grad + _WEIGHT_PENALTY * weight, moment, step)
        return model


def _init_weights(num_features: int, rng: np.random.Generator) -> Weights:
    def init_layer(*shape: int) -> np.ndarray:
        return rng.normal(scale=shape[0] ** -0.5, size=shape)

    attn_params = (
        init_layer(_ENCODED, _GATES),
        init_layer(_ENCODED, _GATES),
        init_layer(_GATES),
    )
    output_params = np.zeros(_ENCODED), np.zeros(1)
    return Weights(
        init_layer(num_features, _ENCODED),
        np.zeros(_ENCODED),
        *attn_params,
        *output_params,
    )


def _adam_step(grad: np.ndarray, moments: np.ndarray, step: int) -> np.ndarray:
    """Update the moments in place and return the step. The learning rate decays linearly to 0."""
    moments[0] += 0.1 * (grad - moments[0])
    moments[1] += 0.001 * (grad**2 - moments[1])
    m_hat = moments[0] / (1 - 0.9**step)
    v_hat = moments[1] / (1 - 0.999**step)
    return _LEARNING_RATE * (1 - step / _STEPS) * m_hat / (np.sqrt(v_hat) + 1e-8)
