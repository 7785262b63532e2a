"""A skip-chain conditional random field (Sutton and McCallum), with loopy belief propagation.

In addition to the linear chain over adjacent tokens, skip edges connect distant mentions of the same word so
that evidence propagates between them. The edges form cycles, so marginals are approximated by message passing.
Multiple documents are batched into a single graph.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

CHAIN, SKIP = range(2)
SWEEPS = 10
_DAMPING = 0.25


@dataclass(frozen=True)
class Graph:
    """A CRF graph with one row of feature indices per node and one (node, node, CHAIN or SKIP) row per edge."""

    features: np.ndarray
    edges: np.ndarray

    @classmethod
    def union(cls, graphs: Sequence["Graph"]) -> "Graph":
        """Return the disjoint union of the graphs, preserving node order."""
        offsets = np.cumsum([0, *(len(graph.features) for graph in graphs)])
        edges = [
            graph.edges + [offset, offset, 0] for graph, offset in zip(graphs, offsets)
        ]
        return cls(
            np.concatenate([graph.features for graph in graphs]), np.concatenate(edges)
        )


def _softmax(scores: np.ndarray) -> np.ndarray:
    weights = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return weights / weights.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class RandomField:
    """CRF log potentials: `unary` is indexed by (feature, label) and `pairwise` by (edge type, label, label)."""

    unary: np.ndarray
    pairwise: np.ndarray

    @classmethod
    def fit(
        cls,
        graph: Graph,
        labels: np.ndarray,
        shape: tuple[int, int],
        num_steps: int = 80,
        l2_penalty: float = 0.1,
    ) -> "RandomField":
        """Maximize the L2-regularized Bethe likelihood of the labels with AdaGrad. `shape` is the shape of `unary`."""
        model = cls(np.zeros(shape), np.zeros((2, shape[1], shape[1])))
        accumulators = [
            np.full_like(weights, 1e-8) for weights in (model.unary, model.pairwise)
        ]
        one_hot, (src, dst, edge_type) = np.eye(shape[1])[labels], graph.edges.T
        for _ in range(num_steps):
            node_marginals, edge_marginals = model.beliefs(graph)
            unary_grad = np.zeros(shape)
            np.add.at(unary_grad, graph.features, (one_hot - node_marginals)[:, None])
            residual = one_hot[src, :, None] * one_hot[dst, None, :] - edge_marginals
            pair_grad = np.array(
                [
                    residual[edge_type == CHAIN].sum(axis=0),
                    residual[edge_type == SKIP].sum(axis=0),
                ]
            )
            for weights, grad, sum_squares in zip(
                (model.unary, model.pairwise), (unary_grad, pair_grad), accumulators
            ):
                grad -= l2_penalty * weights
                sum_squares += grad**2
                weights += grad / np.sqrt(sum_squares)
        return model

    def beliefs(self, graph: Graph) -> tuple[np.ndarray, np.ndarray]:
        """Return the approximate marginals of each node's label and each edge's label pair."""
        unary = self.unary[graph.features].sum(axis=1)
        endpoints = graph.edges[:, :2].T
        potentials = np.exp(self.pairwise)[graph.edges[:, 2]]
        directed = np.stack([potentials, potentials.mT])
        # messages[i, e] is the log-space message from edge e to its endpoint i.
        messages, scores = np.zeros((*endpoints.shape, unary.shape[1])), unary
        for _ in range(SWEEPS):
            sender_probs = _softmax(scores[endpoints] - messages)[::-1]
            messages = _DAMPING * messages + (1 - _DAMPING) * np.log(
                np.einsum("ieab,ieb->iea", directed, sender_probs)
            )
            incoming = [
                np.bincount(endpoints.ravel(), msg.ravel(), len(unary))
                for msg in np.moveaxis(messages, 2, 0)
            ]
            scores = unary + np.column_stack(incoming)
        src_probs, dst_probs = _softmax(scores[endpoints] - messages)
        joint = src_probs[:, :, None] * potentials * dst_probs[:, None, :]
        return _softmax(scores), joint / joint.sum(axis=(1, 2), keepdims=True)
