"""A skip-chain conditional random field (Sutton and McCallum, 2004).

Chain edges connect adjacent tokens. Skip edges connect mentions of the same word at any distance
and encourage them to share a label: each mention is linked to the previous one and to the mention
with the strongest hint. The graph has cycles, so both inference and training use loopy belief
propagation.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

SWEEPS = 6


@dataclass(frozen=True)
class Graph:
    """A token graph. Each node has a ``features`` row, a ``hinted`` flag and the ``first_mention``
    of its word; ``chain`` holds one node pair per chain edge."""

    features: np.ndarray
    hinted: np.ndarray
    first_mention: np.ndarray
    chain: np.ndarray

    @classmethod
    def side_by_side(cls, graphs: Sequence[Graph]) -> Graph:
        """Return the disjoint union of ``graphs``, so they can be processed as one batch."""
        offsets = np.cumsum([0, *(len(graph.features) for graph in graphs)])
        return cls(
            np.concatenate([graph.features for graph in graphs]),
            np.concatenate([graph.hinted for graph in graphs]),
            np.concatenate(
                [graph.first_mention + offset for graph, offset in zip(graphs, offsets)]
            ),
            np.concatenate(
                [graph.chain + offset for graph, offset in zip(graphs, offsets)]
            ),
        )


class Beliefs(NamedTuple):
    """Inference results. ``pairs`` holds the expected label pair counts on chain and skip edges."""

    marginals: np.ndarray
    votes: np.ndarray
    skip_edges: np.ndarray
    pairs: tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class SkipChainCRF:
    """CRF log potentials: ``unary`` per feature and label, ``chain`` per pair of adjacent labels,
    and a single ``agreement`` weight shared by all skip edges."""

    unary: np.ndarray
    chain: np.ndarray
    agreement: np.ndarray

    @classmethod
    def fit(
        cls,
        graph: Graph,
        labels: np.ndarray,
        num_labels: int,
        steps: int = 60,
        penalty: float = 0.1,
    ) -> SkipChainCRF:
        """Maximise the penalised likelihood by AdaGrad, using observed minus expected counts."""
        shapes = [(graph.features.max() + 1, num_labels), (num_labels, num_labels)]
        # The prior favours agreement between mentions of a word; all other prior means are zero.
        priors = [*map(np.zeros, shapes), np.full(1, 6.0)]
        weights = [prior.copy() for prior in priors]
        grad_sq_sums = [np.full(prior.shape, 1.0) for prior in priors]
        one_hot = np.eye(num_labels)[labels]
        for _ in range(steps):
            beliefs = cls(*weights).propagate(graph)
            errors = np.repeat(
                (one_hot - beliefs.marginals) * beliefs.votes,
                graph.features.shape[1],
                0,
            )
            chain_grad, skip_grad = (
                one_hot[edges[:, 0]].T @ one_hot[edges[:, 1]] - expected
                for edges, expected in zip(
                    (graph.chain, beliefs.skip_edges), beliefs.pairs
                )
            )
            unary_grad = _sum_by_group(graph.features.ravel(), errors, len(weights[0]))
            for i, grad in enumerate((unary_grad, chain_grad, np.trace(skip_grad))):
                grad = grad - penalty * (weights[i] - priors[i])
                grad_sq_sums[i] += grad**2
                weights[i] += 0.5 * grad / np.sqrt(grad_sq_sums[i])
        return cls(*weights)

    def propagate(self, graph: Graph) -> Beliefs:
        """Run belief propagation. A fixed iteration count keeps batched graphs independent."""
        unary_scores = sum(self.unary[column] for column in graph.features.T)
        skip_edges, node_weights = _build_skip_edges(graph, unary_scores)
        edges = np.concatenate([graph.chain, skip_edges])
        senders, receivers = np.concatenate([edges, edges[:, ::-1]]).T
        split_indices = np.cumsum([len(graph.chain), len(skip_edges), len(graph.chain)])
        chain = np.exp(self.chain)
        skip = np.exp(self.agreement * np.eye(len(self.chain)))
        beliefs = unary_scores = unary_scores * node_weights
        messages = np.zeros((len(senders), unary_scores.shape[1]))
        for _ in range(SWEEPS):
            reverse_messages = np.roll(messages, len(edges), axis=0)
            cavities = np.split(
                _softmax(beliefs[senders] - reverse_messages), split_indices
            )
            messages = np.log(
                np.vstack([*map(np.matmul, cavities, (chain, skip, chain.T, skip))])
            )
            beliefs = unary_scores + _sum_by_group(
                receivers, messages, len(unary_scores)
            )
        pairs = tuple(map(_expected_pairs, cavities[:2], (chain, skip), cavities[2:]))
        return Beliefs(_softmax(beliefs), node_weights, skip_edges, pairs)


def _build_skip_edges(
    graph: Graph, unary_scores: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the skip edges (at most two per mention) and the weight of each node's unary scores.

    Unhinted repeats are not independent evidence and must not outweigh a hint, so the mention with
    the strongest hint is weighted by the number of mentions of its word.
    """
    word_ids = graph.first_mention
    nodes = np.arange(len(unary_scores))
    sorted_nodes = np.argsort(word_ids, kind="stable")
    is_same_word = word_ids[sorted_nodes[1:]] == word_ids[sorted_nodes[:-1]]
    consecutive_edges = np.column_stack([sorted_nodes[:-1], sorted_nodes[1:]])[
        is_same_word
    ]

    non_entity_margin = unary_scores[:, 0] - unary_scores[:, 1:].max(
        axis=1, initial=-np.inf
    )
    ranked = np.lexsort((non_entity_margin, ~graph.hinted, word_ids))
    hubs = ranked[np.searchsorted(word_ids[ranked], word_ids)]
    is_hub = hubs == nodes
    hub_edges = np.column_stack([hubs, nodes])[~is_hub]
    node_weights = np.where(is_hub & graph.hinted, np.bincount(word_ids)[word_ids], 1)
    return (
        np.concatenate(
            [hub_edges, consecutive_edges[~is_hub[consecutive_edges].any(axis=1)]]
        ),
        node_weights[:, None],
    )


def _expected_pairs(
    first: np.ndarray, potentials: np.ndarray, second: np.ndarray
) -> np.ndarray:
    normalisers = ((first @ potentials) * second).sum(axis=1, keepdims=True)
    return (first / normalisers).T @ second * potentials


def _sum_by_group(groups: np.ndarray, rows: np.ndarray, num_groups: int) -> np.ndarray:
    return np.column_stack(
        [np.bincount(groups, column, num_groups) for column in rows.T]
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
