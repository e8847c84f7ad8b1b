"""Gated attention pooling over bags of instances (Ilse, Tomczak and Welling, 2018).

    h_i = tanh(x_i E + e)                      instance embedding
    a   = softmax(w · tanh(h_i V) * σ(h_i U))  attention weights within a bag
    p   = σ(c · Σ a_i h_i + b)                 bag probability

Labels are per bag, not per instance. All bags are stacked in one matrix and delimited by the
offsets in `bounds`. Bags must be non-empty.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from nextstop.llm.batches import sizes_to_offsets, offsets_to_row_indices

HIDDEN_UNITS = 32
ATTENTION_UNITS = 16

TRAINING_STEPS = 1200
BAGS_PER_STEP = 32
LEARNING_RATE = 0.01
WEIGHT_DECAY = 0.05


class ForwardPass(NamedTuple):
    """Intermediate activations and output of a forward pass."""

    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    bags: np.ndarray
    probability: np.ndarray


class AttentionNetwork(NamedTuple):
    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    query: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def initial(cls, n_features: int, rng: np.random.Generator) -> AttentionNetwork:
        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, shape[0] ** -0.5, shape).astype(np.float32)

        return cls(
            encoder=init_weights(n_features, HIDDEN_UNITS),
            encoder_bias=np.zeros(HIDDEN_UNITS, np.float32),
            content=init_weights(HIDDEN_UNITS, ATTENTION_UNITS),
            gate=init_weights(HIDDEN_UNITS, ATTENTION_UNITS),
            query=init_weights(ATTENTION_UNITS),
            output=np.zeros(HIDDEN_UNITS, np.float32),
            output_bias=np.zeros(1, np.float32),
        )

    def forward(self, instances: np.ndarray, bounds: np.ndarray) -> ForwardPass:
        starts = bounds[:-1]
        bag_indices = offsets_to_row_indices(bounds)
        encoded = np.tanh(instances @ self.encoder + self.encoder_bias)
        content = np.tanh(encoded @ self.content)
        gate = _sigmoid(encoded @ self.gate)
        scores = (content * gate) @ self.query
        exp_scores = np.exp(scores - np.maximum.reduceat(scores, starts)[bag_indices])
        attention = exp_scores / np.add.reduceat(exp_scores, starts)[bag_indices]
        pooled = np.add.reduceat(attention[:, None] * encoded, starts)
        probability = _sigmoid(pooled @ self.output + self.output_bias)
        return ForwardPass(encoded, content, gate, attention, pooled, probability)

    def gradient(
        self, instances: np.ndarray, bounds: np.ndarray, labels: np.ndarray
    ) -> AttentionNetwork:
        """Compute the gradient of the mean log loss over bags with respect to each parameter."""
        bag_indices = offsets_to_row_indices(bounds)
        encoded, content, gate, attention, pooled, probability = self.forward(
            instances, bounds
        )
        grad_logit = (probability - labels) / len(labels)
        grad_pooled = grad_logit[bag_indices, None] * self.output
        grad_scores = attention * (grad_pooled * (encoded - pooled[bag_indices])).sum(
            axis=1
        )
        grad_product = grad_scores[:, None] * self.query
        grad_content = grad_product * gate * (1 - content**2)
        grad_gate = grad_product * content * gate * (1 - gate)
        grad_via_attention = grad_content @ self.content.T + grad_gate @ self.gate.T
        grad_preactivation = (attention[:, None] * grad_pooled + grad_via_attention) * (
            1 - encoded**2
        )
        return AttentionNetwork(
            encoder=instances.T @ grad_preactivation,
            encoder_bias=grad_preactivation.sum(axis=0),
            content=encoded.T @ grad_content,
            gate=encoded.T @ grad_gate,
            query=grad_scores @ (content * gate),
            output=grad_logit @ pooled,
            output_bias=grad_logit.sum(keepdims=True),
        )


def train(bags: list[np.ndarray], labels: np.ndarray, seed: int) -> AttentionNetwork:
    """Train with AdamW on random mini-batches, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(seed)
    network = AttentionNetwork.initial(bags[0].shape[1], rng)
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step in range(1, TRAINING_STEPS + 1):
        batch_indices = rng.integers(len(bags), size=BAGS_PER_STEP)
        batch = [bags[i] for i in batch_indices]
        grads = network.gradient(
            np.vstack(batch),
            sizes_to_offsets([*map(len, batch)]),
            labels[batch_indices],
        )
        learning_rate = LEARNING_RATE * (1 - (step - 1) / TRAINING_STEPS)
        for weights, grad, m, v in zip(network, grads, first_moments, second_moments):
            m += 0.1 * (grad - m)
            v += 0.001 * (grad**2 - v)
            update = m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
            weights -= learning_rate * (update + WEIGHT_DECAY * weights)
    return network


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
