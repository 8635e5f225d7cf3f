"""A pairwise conditional random field on an arbitrary graph, with loopy belief propagation."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np

INFERENCE_ITERATIONS = 8
DAMPING = 0.25
TRAINING_STEPS = 80
LEARNING_RATE = 0.7
REGULARISATION = 0.05


class Graph(NamedTuple):
    """A row of feature indices per node and an array of (from, to) rows per edge type."""

    features: np.ndarray
    edges: Sequence[np.ndarray]


@dataclass(frozen=True)
class Crf:
    """Log potentials: ``unary[feature, label]`` and ``pairwise[edge type, label, label]``."""

    unary: np.ndarray
    pairwise: np.ndarray

    @classmethod
    def train(
        cls, graph: Graph, labels: np.ndarray, feature_count: int, label_count: int
    ) -> Self:
        """Maximise the regularised likelihood with AdaGrad, using beliefs as approximate marginals.

        For the last edge type, the same-label weight is tied across labels, so the number of
        such edges alone does not bias the model towards any label.
        """
        model = cls(
            np.zeros((feature_count, label_count), np.float32),
            np.zeros((len(graph.edges), label_count, label_count), np.float32),
        )
        one_hot = np.eye(label_count, dtype=np.float32)[labels]
        observed_pairs = np.stack(
            [one_hot[edges[:, 0]].T @ one_hot[edges[:, 1]] for edges in graph.edges]
        )
        params = (model.unary, model.pairwise)
        squared_grad_sums = [np.full_like(param, 1e-8) for param in params]
        for _ in range(TRAINING_STEPS):
            beliefs, cavities = model._propagate(graph)
            errors = one_hot - beliefs
            grads = (
                sum(
                    _sum_by_group(indices, errors, feature_count)
                    for indices in graph.features.T
                ),
                observed_pairs - model._expected_pairs(cavities),
            )
            np.fill_diagonal(grads[1][-1], grads[1][-1].trace())
            for param, grad, squared_grad_sum in zip(params, grads, squared_grad_sums):
                grad = grad - REGULARISATION * param
                squared_grad_sum += np.square(grad)
                param += LEARNING_RATE * grad / np.sqrt(squared_grad_sum)
        return model

    def marginals(self, graph: Graph) -> np.ndarray:
        """Return the approximate marginal probability of each label for each node."""
        return self._propagate(graph)[0]

    def _propagate(self, graph: Graph) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return node beliefs and cavities: each edge's endpoint beliefs excluding that edge."""
        evidence = sum(self.unary[indices] for indices in graph.features.T)
        # Log-space messages from each edge to its source and target nodes.
        messages = [
            np.zeros((*edges.shape, evidence.shape[1]), np.float32)
            for edges in graph.edges
        ]

        def aggregate_messages() -> tuple[np.ndarray, list[np.ndarray]]:
            incoming = list(zip(graph.edges, messages))
            logits = evidence + sum(
                _sum_by_group(edges, msg, len(evidence)) for edges, msg in incoming
            )
            return logits, [_softmax(logits[edges] - msg) for edges, msg in incoming]

        for _ in range(INFERENCE_ITERATIONS):
            for msg, cavity, potential in zip(
                messages, aggregate_messages()[1], np.exp(self.pairwise)
            ):
                updated = np.stack(
                    [cavity[:, 1] @ potential.T, cavity[:, 0] @ potential], axis=1
                )
                msg += (1 - DAMPING) * (np.log(updated) - msg)
        logits, cavities = aggregate_messages()
        return _softmax(logits), cavities

    def _expected_pairs(self, cavities: list[np.ndarray]) -> np.ndarray:
        expected = []
        for cavity, potential in zip(cavities, np.exp(self.pairwise)):
            source, target = cavity[:, 0], cavity[:, 1]
            normaliser = (source @ potential * target).sum(axis=1, keepdims=True)
            expected.append(potential * ((source / normaliser).T @ target))
        return np.stack(expected)


def _sum_by_group(groups: np.ndarray, rows: np.ndarray, group_count: int) -> np.ndarray:
    columns = rows.reshape(-1, rows.shape[-1]).T
    sums = [np.bincount(groups.ravel(), column, group_count) for column in columns]
    return np.stack(sums, axis=1).astype(np.float32)


def _softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return exp_scores / exp_scores.sum(axis=-1, keepdims=True)
