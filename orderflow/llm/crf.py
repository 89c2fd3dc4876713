"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001) with two labels.

Chains are concatenated into flat arrays, and each time step is vectorized across all chains.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from orderflow.llm.arrays import lengths_to_offsets

LABELS = 2
TRAINING_STEPS = 120
LEARNING_RATE = 0.15
PENALTY = 0.5
# Adam decay rates (beta1, beta2) for the first and second moment estimates.
MOMENTUM, SCALE_MOMENTUM = 0.9, 0.99

# A position's features and the type of its edge from the previous position, which selects the transition weights.
Position = tuple[tuple[str, ...], int]


@dataclass(frozen=True)
class Chains:
    """A batch of chains. Positions with identical features share a pattern, which is scored only once."""

    patterns: list[tuple[str, ...]]
    pattern_of: np.ndarray
    joints: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, chains: Iterable[Sequence[Position]]) -> "Chains":
        pattern_to_id = {}
        pattern_ids = []
        edge_types = []
        lengths = []
        for chain in chains:
            lengths.append(len(chain))
            for features, edge_type in chain:
                pattern_ids.append(
                    pattern_to_id.setdefault(features, len(pattern_to_id))
                )
                edge_types.append(edge_type)
        return cls(
            list(pattern_to_id),
            np.array(pattern_ids, np.int64),
            np.array(edge_types, np.int64),
            lengths_to_offsets(lengths),
        )

    @cached_property
    def steps(self) -> list[np.ndarray]:
        """Position indices grouped by time step, starting from the second position of each chain."""
        time_steps = np.arange(len(self.joints)) - np.repeat(
            self.bounds[:-1], np.diff(self.bounds)
        )
        return np.split(
            np.argsort(time_steps, kind="stable"), np.cumsum(np.bincount(time_steps))
        )[1:-1]


@dataclass(frozen=True)
class CrfModel:
    """Feature weights for label 1, and transition weights indexed by edge type, previous label and current label."""

    weights: Mapping[str, float]
    transitions: np.ndarray

    def viterbi(self, chains: Chains) -> np.ndarray:
        """Decode the most likely label sequences. Unknown features have zero weight, and ties resolve to label 0."""
        pattern_scores = np.array(
            [
                sum(self.weights.get(name, 0.0) for name in pattern)
                for pattern in chains.patterns
            ]
        )
        best_scores = np.outer(pattern_scores[chains.pattern_of], range(LABELS))
        backpointers = np.zeros(best_scores.shape, np.int64)
        for idx in chains.steps:
            path_scores = (
                best_scores[idx - 1, :, None] + self.transitions[chains.joints[idx]]
            )
            backpointers[idx] = path_scores.argmax(axis=1)
            best_scores[idx] += path_scores.max(axis=1)
        labels = best_scores.argmax(axis=1)
        for idx in reversed(chains.steps):
            labels[idx - 1] = backpointers[idx, labels[idx]]
        return labels


def fit_crf(chains: Chains, labels: np.ndarray, n_edge_types: int) -> CrfModel:
    """Fit a CRF with Adam by maximising the L2-regularised conditional log-likelihood of `labels`."""
    feature_index = {
        name: i
        for i, name in enumerate(
            sorted({name for pattern in chains.patterns for name in pattern})
        )
    }
    design_matrix = np.zeros((len(chains.patterns), len(feature_index)))
    for row, pattern in enumerate(chains.patterns):
        design_matrix[row, [feature_index[name] for name in pattern]] = 1
    edge_positions = np.concatenate([np.empty(0, np.int64), *chains.steps])
    edge_one_hot = np.eye(n_edge_types)[chains.joints[edge_positions]].T
    observed_counts = (
        edge_one_hot
        @ np.eye(LABELS**2)[
            labels[edge_positions - 1] * LABELS + labels[edge_positions]
        ]
    )

    def unpack_parameters(parameters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return parameters[: len(feature_index)], parameters[
            len(feature_index) :
        ].reshape(n_edge_types, LABELS, LABELS)

    parameters, first_moment, second_moment = np.zeros(
        (3, len(feature_index) + observed_counts.size)
    )
    for step in range(1, TRAINING_STEPS + 1):
        weights, transitions = unpack_parameters(parameters)
        node_marginals, edge_marginals = compute_marginals(
            chains, (design_matrix @ weights)[chains.pattern_of], transitions
        )
        residuals = np.bincount(
            chains.pattern_of,
            node_marginals[:, 1] - labels,
            minlength=len(design_matrix),
        )
        expected_counts = edge_one_hot @ edge_marginals[edge_positions].reshape(
            -1, LABELS**2
        )
        gradient = (
            np.append(design_matrix.T @ residuals, expected_counts - observed_counts)
            + PENALTY * parameters
        )
        first_moment = MOMENTUM * first_moment + (1 - MOMENTUM) * gradient
        second_moment = (
            SCALE_MOMENTUM * second_moment + (1 - SCALE_MOMENTUM) * gradient**2
        )
        gradient_rms = (
            np.sqrt(second_moment / (1 - SCALE_MOMENTUM**step)) + np.finfo(float).eps
        )
        parameters = (
            parameters
            - LEARNING_RATE * first_moment / (1 - MOMENTUM**step) / gradient_rms
        )
    weights, transitions = unpack_parameters(parameters)
    return CrfModel(dict(zip(feature_index, weights.tolist())), transitions)


def compute_marginals(
    chains: Chains, scores: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute marginals for each label and each (previous, current) label pair with the forward-backward algorithm."""
    node_potentials = np.exp(np.outer(scores, [-0.5, 0.5]))
    edge_potentials = np.exp(transitions)[chains.joints] * node_potentials[:, None, :]
    forward = node_potentials.copy()
    backward = np.ones_like(node_potentials)
    for idx in chains.steps:
        forward[idx] = _normalise_rows(
            np.einsum("ni,nij->nj", forward[idx - 1], edge_potentials[idx])
        )
    for idx in reversed(chains.steps):
        backward[idx - 1] = _normalise_rows(
            np.einsum("nij,nj->ni", edge_potentials[idx], backward[idx])
        )
    edge_scores = (
        np.roll(forward, 1, axis=0)[:, :, None] * edge_potentials * backward[:, None, :]
    )
    return _normalise_rows(forward * backward), _normalise_rows(
        edge_scores.reshape(-1, LABELS**2)
    ).reshape(edge_scores.shape)


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / (matrix @ np.ones((matrix.shape[1], 1)))
