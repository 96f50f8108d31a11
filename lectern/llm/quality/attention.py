"""Multiple-instance learning with gated attention (Ilse, Tomczak and Welling, 2018).

A document is a bag of passages with one label. Each passage is encoded, a gated network computes
its attention weight, and the weighted mean of the encodings is scored.
"""

from dataclasses import dataclass

import numpy as np

from lectern.llm.arrays import sizes_to_offsets, segment_ids, concat_ranges

ENCODING_SIZE = 32
ATTENTION_SIZE = 16
STEPS = 600
BAGS_PER_STEP = 64
LEARNING_RATE = 0.01
WEIGHT_PENALTY = 0.002
# Added to each standard deviation, so that a feature that was rare in training cannot dominate.
_MIN_SCALE = 0.1

Weights = dict[str, np.ndarray]


@dataclass
class AttentionModel:
    """Fitted weights and feature standardization parameters."""

    mean: np.ndarray
    scale: np.ndarray
    weights: Weights

    def attend(self, features: np.ndarray, bag_sizes: np.ndarray) -> "Attention":
        """Run a forward pass over contiguous bags. Each bag must have at least one passage."""
        return Attention(self.weights, (features - self.mean) / self.scale, bag_sizes)


class Attention:
    """One forward pass, with per-passage attention weights (``shares``) and per-bag ``scores``."""

    def __init__(self, weights: Weights, inputs: np.ndarray, bag_sizes: np.ndarray):
        self._weights = weights
        self._inputs = inputs
        self._bag = segment_ids(bag_sizes)
        bag_offsets = sizes_to_offsets(bag_sizes)[:-1]
        self._encoded = np.tanh(inputs @ weights["encoder"] + weights["encoder_bias"])
        self._content = np.tanh(self._encoded @ weights["content"])
        self._gate = _sigmoid(self._encoded @ weights["gate"])
        logits = (self._content * self._gate) @ weights["attention"]
        exp_logits = np.exp(
            logits - np.maximum.reduceat(logits, bag_offsets)[self._bag]
        )
        self.shares = exp_logits / np.add.reduceat(exp_logits, bag_offsets)[self._bag]
        self._pooled = np.add.reduceat(
            self.shares[:, None] * self._encoded, bag_offsets
        )
        self.scores = _sigmoid(self._pooled @ weights["head"] + weights["head_bias"])

    def gradients(self, labels: np.ndarray) -> Weights:
        """Compute the gradients of the mean cross-entropy loss over the bags."""
        weights = self._weights
        encoded = self._encoded
        content = self._content
        gate = self._gate
        error = (self.scores - labels) / len(labels)
        weighted_error = error[self._bag] * self.shares
        grad_logits = weighted_error * (
            (encoded - self._pooled[self._bag]) @ weights["head"]
        )
        grad_gated = np.outer(grad_logits, weights["attention"])
        grad_content = grad_gated * gate * (1 - content**2)
        grad_gate = grad_gated * content * gate * (1 - gate)
        grad_encoder = (1 - encoded**2) * (
            np.outer(weighted_error, weights["head"])
            + grad_content @ weights["content"].T
            + grad_gate @ weights["gate"].T
        )
        return {
            "encoder": self._inputs.T @ grad_encoder,
            "encoder_bias": grad_encoder.sum(axis=0),
            "content": encoded.T @ grad_content,
            "gate": encoded.T @ grad_gate,
            "attention": grad_logits @ (content * gate),
            "head": error @ self._pooled,
            "head_bias": error.sum(keepdims=True),
        }


def initialize_weights(num_features: int, rng: np.random.Generator) -> Weights:
    """Return random weights with a zero-initialized head, so every bag initially scores 0.5."""

    def sample_normal(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[0] ** -0.5, shape).astype(np.float32)

    return {
        "encoder": sample_normal(num_features, ENCODING_SIZE),
        "encoder_bias": np.zeros(ENCODING_SIZE, np.float32),
        "content": sample_normal(ENCODING_SIZE, ATTENTION_SIZE),
        "gate": sample_normal(ENCODING_SIZE, ATTENTION_SIZE),
        "attention": sample_normal(ATTENTION_SIZE),
        "head": np.zeros(ENCODING_SIZE, np.float32),
        "head_bias": np.zeros(1, np.float32),
    }


def fit(
    features: np.ndarray, bag_sizes: np.ndarray, labels: np.ndarray
) -> AttentionModel:
    """Fit all weights jointly with Adam. Deterministic for the same bags in the same order."""
    rng = np.random.default_rng(0)
    weights = initialize_weights(features.shape[1], rng)
    if not len(labels):
        return AttentionModel(np.float32(0), np.float32(1), weights)

    mean = features.mean(0, np.float32)
    std = features.std(0, np.float32)
    model = AttentionModel(mean, std + _MIN_SCALE, weights)
    bag_offsets = sizes_to_offsets(bag_sizes)
    first_moment = dict.fromkeys(weights, 0)
    second_moment = dict.fromkeys(weights, 0)
    for step in range(1, STEPS + 1):
        batch = rng.integers(len(labels), size=BAGS_PER_STEP)
        attention = model.attend(
            features[concat_ranges(bag_offsets[batch], bag_sizes[batch])],
            bag_sizes[batch],
        )
        step_size = (
            LEARNING_RATE
            * (1 - step / STEPS)
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        for name, gradient in attention.gradients(labels[batch]).items():
            gradient = gradient + WEIGHT_PENALTY * weights[name] * (name == "encoder")
            first_moment[name] = 0.9 * first_moment[name] + 0.1 * gradient
            second_moment[name] = 0.999 * second_moment[name] + 0.001 * gradient**2
            weights[name] -= (
                step_size * first_moment[name] / (np.sqrt(second_moment[name]) + 1e-8)
            )
    return model


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
