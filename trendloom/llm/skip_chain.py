"""A skip-chain conditional random field (Sutton and McCallum, 2004), with loopy belief propagation.

Chain edges connect adjacent tokens, as in a linear-chain CRF. Skip edges connect each token to the next one
with the same key, regardless of distance, so evidence propagates between mentions. Label 0 marks a token
outside any entity.
"""

from dataclasses import dataclass

import numpy as np

from trendloom.llm.fitting import fit_map_weights

NO_KEY = 0

_INFERENCE_SWEEPS = 10
_FITTING_SWEEPS = 2
_FITTING_STEPS = 60

# Bias linked mentions towards the same label, even if the training data has no repeated entities.
_AGREEMENT_PRIOR = 2.0
_FEATURE_SPREAD, _LINK_SPREAD = 2.0, 2.0


@dataclass(frozen=True)
class Graph:
    """A graph over selected tokens in a batch of texts, with `chain` and `skip` edges as pairs of row indices.

    Excluded tokens are fixed at label 0. `features` holds each token's row indices into the weight table.
    """

    features: np.ndarray
    chain: np.ndarray
    skip: np.ndarray

    @classmethod
    def of(
        cls,
        features: np.ndarray,
        text_ids: np.ndarray,
        positions: np.ndarray,
        keys: np.ndarray,
    ) -> "Graph":
        """Build the graph from each token's text id, position and key. Tokens must be in reading order."""
        adjacent = np.flatnonzero((np.diff(positions) == 1) & (np.diff(text_ids) == 0))
        keyed_rows = np.flatnonzero(keys != NO_KEY)
        keyed_rows = keyed_rows[np.lexsort((keys[keyed_rows], text_ids[keyed_rows]))]
        left, right = keyed_rows[:-1], keyed_rows[1:]
        is_skip_edge = (keys[left] == keys[right]) & (text_ids[left] == text_ids[right])
        return cls(
            features,
            np.stack([adjacent, adjacent + 1]),
            np.stack([left[is_skip_edge], right[is_skip_edge]]),
        )

    def loose_ends(self) -> tuple[np.ndarray, np.ndarray]:
        """Return masks of the tokens with no chain predecessor and those with no chain successor."""
        is_start, is_end = np.ones((2, len(self.features)), bool)
        is_start[self.chain[1]] = is_end[self.chain[0]] = False
        return is_start, is_end


@dataclass(frozen=True)
class Potentials:
    """Log-potentials for each (feature, label) pair and for each label pair on chain and skip edges."""

    features: np.ndarray
    chain: np.ndarray
    skip: np.ndarray

    def local(self, graph: Graph) -> np.ndarray:
        """Return each token's unary log-potentials, including transitions to and from excluded tokens."""
        scores = sum(self.features[column] for column in graph.features.T)
        is_start, is_end = graph.loose_ends()
        return (
            scores
            + is_start[:, None] * self.chain[0]
            + is_end[:, None] * self.chain[:, 0]
        )

    def marginals(self, graph: Graph) -> np.ndarray:
        """Estimate the marginal label probabilities for each token."""
        return _softmax(
            _Messages(graph, self.chain.shape[0]).passed(self, _INFERENCE_SWEEPS)
        )


class _Messages:
    """Log-space messages for all edges. A token has at most one edge of each type in each direction."""

    def __init__(self, graph: Graph, labels: int):
        self._graph = graph
        self._sent = [
            np.zeros((2, edges.shape[1], labels)) for edges in (graph.chain, graph.skip)
        ]

    def passed(self, potentials: Potentials, n_sweeps: int) -> np.ndarray:
        """Run `n_sweeps` rounds of message passing and return each token's log-beliefs."""
        beliefs = potentials.local(self._graph)
        schedule = []
        for (left, right), pair_potentials, (forward, backward) in self._links(
            potentials
        ):
            schedule.append((left, right, np.exp(pair_potentials), forward, backward))
            schedule.append((right, left, np.exp(pair_potentials.T), backward, forward))
        for _, receivers, _, messages, _ in schedule:
            beliefs[receivers] += messages
        for _ in range(n_sweeps):
            for (
                senders,
                receivers,
                pair_potentials,
                messages,
                reverse_messages,
            ) in schedule:
                new_messages = np.log(
                    _softmax(beliefs[senders] - reverse_messages) @ pair_potentials
                )
                beliefs[receivers] += new_messages - messages
                messages[:] = new_messages
        return beliefs

    def expected_pairs(
        self, potentials: Potentials, beliefs: np.ndarray, weights: np.ndarray
    ) -> list[np.ndarray]:
        """Return the weighted expected label-pair counts for the chain edges and the skip edges."""
        counts = []
        for edges, pair_potentials, (forward, backward) in self._links(potentials):
            left_probs = _softmax(beliefs[edges[0]] - backward)
            right_probs = _softmax(beliefs[edges[1]] - forward)
            scale = weights[edges].min(axis=0) / np.sum(
                left_probs @ np.exp(pair_potentials) * right_probs, axis=1
            )
            counts.append(
                np.exp(pair_potentials) * (left_probs.T * scale @ right_probs)
            )
        return counts

    def _links(self, potentials: Potentials) -> zip:
        return zip(
            (self._graph.chain, self._graph.skip),
            (potentials.chain, potentials.skip),
            self._sent,
            strict=True,
        )


def fit_potentials(
    graph: Graph, labels: np.ndarray, weights: np.ndarray, prior: np.ndarray
) -> Potentials:
    """Maximise the conditional likelihood of the token labels, using beliefs to approximate the marginals.

    `weights` holds per-token sample weights, and `prior` holds the prior means of the feature potentials.
    Each step is warm-started from the previous step's messages, so it only needs a few sweeps.
    """
    n_labels = prior.shape[1]
    messages, one_hot, (is_start, is_end) = (
        _Messages(graph, n_labels),
        np.eye(n_labels)[labels],
        graph.loose_ends(),
    )
    observed = [
        one_hot[edges[0]].T * weights[edges].min(axis=0) @ one_hot[edges[1]]
        for edges in (graph.chain, graph.skip)
    ]
    active_ids, features = np.unique(graph.features, return_inverse=True)

    def unpack_potentials(params: np.ndarray) -> Potentials:
        feature_potentials = prior.copy()
        feature_potentials[active_ids] = params[: len(active_ids)]
        return Potentials(feature_potentials, *np.split(params[len(active_ids) :], 2))

    def compute_gradient(params: np.ndarray) -> np.ndarray:
        potentials = unpack_potentials(params)
        beliefs = messages.passed(potentials, _FITTING_SWEEPS)
        errors = (one_hot - _softmax(beliefs)) * weights[:, None]
        chain_grad, skip_grad = np.subtract(
            observed, messages.expected_pairs(potentials, beliefs, weights)
        )
        chain_grad[0] += errors[is_start].sum(axis=0)
        chain_grad[:, 0] += errors[is_end].sum(axis=0)
        feature_grads = [
            np.bincount(
                features.ravel(), np.repeat(err, features.shape[1]), len(active_ids)
            )
            for err in errors.T
        ]
        return np.vstack(
            [np.column_stack(feature_grads), chain_grad, skip_grad + skip_grad.T]
        )

    prior_mean = np.vstack(
        [
            prior[active_ids],
            np.zeros((n_labels, n_labels)),
            _AGREEMENT_PRIOR * np.eye(n_labels),
        ]
    )
    prior_scale = np.where(
        np.arange(len(prior_mean)) < len(active_ids), _FEATURE_SPREAD, _LINK_SPREAD
    )[:, None]
    return unpack_potentials(
        fit_map_weights(compute_gradient, prior_mean, prior_scale, _FITTING_STEPS)
    )


def _softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return exp_scores / exp_scores.sum(axis=1, keepdims=True)
