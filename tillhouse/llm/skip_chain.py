"""Skip-chain conditional random field (CRF) on a cyclic graph, following Sutton and McCallum (2004).

Node potentials are per-label sums of feature weights. Edge potentials reward equal labels at both endpoints, with
one weight per edge type. Both training and inference compute marginals with loopy belief propagation.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

_MAX_SWEEPS = 40
_CONVERGENCE_TOLERANCE = 1e-3


@dataclass(frozen=True)
class Graph:
    """Node features and edges for a batch of documents.

    Attributes:
        features: Feature indices, with one row per feature template and one column per node.
        strengths: The feature value for each entry in ``features``.
        edges: Endpoint node indices, with shape ``(2, num_edges)``.
        edge_kinds: The type of each edge.
    """

    features: np.ndarray
    strengths: np.ndarray
    edges: np.ndarray
    edge_kinds: np.ndarray


@dataclass(frozen=True)
class SkipChainCrf:
    """A skip-chain CRF with feature ``weights`` per label and ``couplings`` per edge type."""

    weights: np.ndarray
    couplings: np.ndarray

    @classmethod
    def fit(
        cls,
        graph: Graph,
        labels: np.ndarray,
        shape: tuple[int, int, int],
        steps: int = 80,
        learning_rate: float = 1.0,
        l2_penalty: float = 0.1,
    ) -> Self:
        """Train with AdaGrad, maximizing the L2-regularized conditional log-likelihood of ``labels``.

        ``shape`` is ``(num_labels, num_features, num_edge_types)``.
        """
        num_labels, num_features, num_edge_types = shape
        model = cls(np.zeros((num_labels, num_features)), np.zeros(num_edge_types))
        one_hot_labels = labels == np.arange(num_labels)[:, None]
        observed_agreement = labels[graph.edges[0]] == labels[graph.edges[1]]
        accumulators = [np.ones_like(model.weights), np.ones_like(model.couplings)]
        for _ in range(steps):
            marginals, expected_agreement = model.infer(graph)
            gradients = [
                [
                    np.bincount(
                        graph.features.ravel(),
                        (graph.strengths * residuals).ravel(),
                        num_features,
                    )
                    for residuals in one_hot_labels - marginals
                ],
                np.bincount(
                    graph.edge_kinds,
                    observed_agreement - expected_agreement,
                    num_edge_types,
                ),
            ]
            for params, gradient, accumulator in zip(
                (model.weights, model.couplings), gradients, accumulators
            ):
                regularized_gradient = np.array(gradient) - l2_penalty * params
                accumulator += regularized_gradient**2
                params += learning_rate * regularized_gradient / np.sqrt(accumulator)
            # Clip at zero: a negative coupling would bias the neighbours of non-entity tokens towards entity labels.
            np.maximum(model.couplings, 0, out=model.couplings)
        return model

    def infer(self, graph: Graph) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's label marginals and the probability that each edge's endpoints share a label.

        Cycles amplify the earliest evidence, so feature templates are applied one at a time, most informative first.
        Convergence is checked per message, so a document's result is independent of other documents in the graph.
        """
        (num_labels, _), num_nodes, num_edges = (
            self.weights.shape,
            graph.features.shape[1],
            len(graph.edge_kinds),
        )
        senders = graph.edges.ravel()
        receivers = graph.edges[::-1].ravel()
        reverse_edges = np.roll(np.arange(2 * num_edges), num_edges)
        gains = np.tile(np.expm1(self.couplings)[graph.edge_kinds], 2)
        beliefs, messages = np.zeros((num_labels, num_nodes)), np.tile(
            np.log1p(gains / num_labels), (num_labels, 1)
        )

        def compute_cavity_marginals(directed_edges: np.ndarray) -> np.ndarray:
            return _softmax(
                beliefs[:, senders[directed_edges]]
                - messages[:, reverse_edges[directed_edges]]
            )

        for features, strengths in zip(graph.features, graph.strengths):
            beliefs += self.weights[:, features] * strengths
            is_updated = strengths != 0
            for _ in range(_MAX_SWEEPS):
                active_edges = np.flatnonzero(is_updated[senders])
                deltas = (
                    np.log1p(
                        gains[active_edges] * compute_cavity_marginals(active_edges)
                    )
                    - messages[:, active_edges]
                )
                exceeds_tolerance = np.abs(deltas).max(axis=0) > _CONVERGENCE_TOLERANCE
                if not exceeds_tolerance.any():
                    break
                active_edges, deltas = (
                    active_edges[exceeds_tolerance],
                    deltas[:, exceeds_tolerance],
                )
                messages[:, active_edges] += deltas
                beliefs += np.array(
                    [
                        np.bincount(receivers[active_edges], delta, num_nodes)
                        for delta in deltas
                    ]
                )
                is_updated = (
                    np.bincount(receivers[active_edges], minlength=num_nodes) > 0
                )

        cavity_marginals = compute_cavity_marginals(np.arange(2 * num_edges))
        overlap = (
            cavity_marginals[:, :num_edges] * cavity_marginals[:, num_edges:]
        ).sum(axis=0)
        return _softmax(beliefs), (gains[:num_edges] + 1) * overlap / (
            1 + gains[:num_edges] * overlap
        )


def _softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(scores - scores.max(axis=0))
    return exp_scores / exp_scores.sum(axis=0)
