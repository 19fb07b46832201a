"""A linear-chain conditional random field (Lafferty, McCallum and Pereira 2001), vectorized over batches of chains."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from marketloom.llm.arrays import lengths_to_offsets


class Chains(NamedTuple):
    """A batch of chains in flat arrays. Each item has at least one feature and a typed link to the previous item."""

    lengths: np.ndarray
    links: np.ndarray
    feature_counts: np.ndarray
    features: np.ndarray

    def steps(self) -> list[np.ndarray]:
        """Return the item indices at each time step, across all chains."""
        starts = lengths_to_offsets(self.lengths)[:-1]
        return [
            starts[self.lengths > step] + step
            for step in range(self.lengths.max(initial=0))
        ]


@dataclass(frozen=True)
class Crf:
    """Emission weights [feature, state] and transition weights [link type, previous state, state]. The start state is 0."""

    emissions: np.ndarray
    transitions: np.ndarray

    def potentials(self, chains: Chains) -> np.ndarray:
        """Return each item's log-potential for every (previous state, current state) pair."""
        emission_scores = np.add.reduceat(
            self.emissions[chains.features],
            lengths_to_offsets(chains.feature_counts)[:-1],
        )
        return self.transitions[chains.links] + emission_scores[:, None, :]

    def decode(self, chains: Chains) -> np.ndarray:
        """Return each item's state on the Viterbi path of its chain. Ties resolve to the lower state index."""
        potentials = self.potentials(chains)
        steps = chains.steps()[1:]
        best_scores = potentials[:, 0].copy()
        backpointers = np.zeros(potentials.shape[:2], np.intp)
        for indices in steps:
            scores = best_scores[indices - 1, :, None] + potentials[indices]
            best_scores[indices], backpointers[indices] = scores.max(
                axis=1
            ), scores.argmax(axis=1)
        states = best_scores.argmax(axis=1)
        for indices in reversed(steps):
            states[indices - 1] = backpointers[indices, states[indices]]
        return states

    def marginals(self, chains: Chains) -> np.ndarray:
        """Return each item's marginal probability for every (previous state, current state) pair, using forward-backward."""
        potentials = self.potentials(chains)
        steps = chains.steps()[1:]
        factors = np.exp(potentials - potentials.max(axis=(1, 2), keepdims=True))
        alpha = np.zeros(factors.shape[:2])
        beta = np.ones(factors.shape[:2])
        alpha[:, 0] = 1
        for indices in steps:
            forward = np.einsum("ip,ips->is", alpha[indices - 1], factors[indices - 1])
            alpha[indices] = forward / forward.sum(axis=1, keepdims=True)
        for indices in reversed(steps):
            backward = np.einsum("ips,is->ip", factors[indices], beta[indices])
            beta[indices - 1] = backward / backward.sum(axis=1, keepdims=True)
        joint = alpha[:, :, None] * factors * beta[:, None, :]
        return joint / joint.sum(axis=(1, 2), keepdims=True)

    def gradient(self, chains: Chains, states: np.ndarray) -> Crf:
        """Return the gradient of the negative log-likelihood of the true states: expected minus observed counts."""
        previous_states = np.roll(states, 1)
        previous_states[lengths_to_offsets(chains.lengths)[:-1][chains.lengths > 0]] = 0
        residuals = self.marginals(chains)
        residuals[np.arange(len(states)), previous_states, states] -= 1
        gradient = Crf(np.zeros_like(self.emissions), np.zeros_like(self.transitions))
        np.add.at(
            gradient.emissions,
            chains.features,
            np.repeat(residuals.sum(axis=1), chains.feature_counts, axis=0),
        )
        np.add.at(gradient.transitions, chains.links, residuals)
        return gradient


def fit(
    batches: Sequence[tuple[Chains, np.ndarray]],
    n_features: int,
    n_link_types: int,
    n_states: int,
    epochs: int = 14,
    learning_rate: float = 0.4,
    weight_decay: float = 0.02,
) -> Crf:
    """Fit a CRF to batches of chains and their true states, maximizing the L2-regularized likelihood with AdaGrad."""
    model = Crf(
        np.zeros((n_features, n_states)), np.zeros((n_link_types, n_states, n_states))
    )
    accumulators = Crf(np.ones_like(model.emissions), np.ones_like(model.transitions))
    for _ in range(epochs):
        for chains, states in batches:
            gradient = model.gradient(chains, states)
            for weights, grad, sum_squares in zip(
                *(vars(params).values() for params in (model, gradient, accumulators))
            ):
                grad += weight_decay * weights
                sum_squares += grad**2
                weights -= learning_rate * grad / np.sqrt(sum_squares)
    return model
