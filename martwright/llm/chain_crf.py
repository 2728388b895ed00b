"""Batched inference for a linear-chain conditional random field (CRF).

``emissions`` has one row per token and one column per label, and ``offsets`` splits the rows into
non-empty sequences. ``transitions[a, b]`` is the score of label b following label a.
Label 0 means "outside" and also serves as the start and end state of every sequence.
"""

from __future__ import annotations

import numpy as np

from martwright.llm.arrays import find_run_starts

OUTSIDE = 0


def decode_sparse_labels(emissions: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return the Viterbi path for one long sequence whose labels are mostly ``OUTSIDE``.

    If a token's emissions favor ``OUTSIDE`` by more than any two transitions can offset, it has that
    label on the best path. Such tokens split the chain, so only the spans between need decoding.
    """
    two_step_scores = transitions[:, :, None] + transitions[None, :, :]
    max_gain = (two_step_scores - two_step_scores[:, [OUTSIDE], :]).max(axis=(0, 2))
    is_candidate = np.zeros(len(emissions), bool)
    for label in range(1, len(transitions)):
        is_candidate |= emissions[:, label] + max_gain[label] >= emissions[:, OUTSIDE]
    candidates = np.flatnonzero(is_candidate)
    offsets = np.append(
        find_run_starts(candidates - np.arange(len(candidates))), len(candidates)
    )
    labels = np.full(len(emissions), OUTSIDE, np.int8)
    labels[candidates] = viterbi(emissions[candidates], offsets, transitions)
    return labels


def viterbi(
    emissions: np.ndarray, offsets: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Return each token's label on the highest-scoring path through its sequence."""
    scores = _add_boundary_transitions(emissions, offsets, transitions)
    timesteps = _timestep_indices(offsets)
    backpointers = np.zeros(scores.shape, np.int8)
    for idx in timesteps:
        path_scores = scores[idx - 1][:, :, None] + transitions
        backpointers[idx] = path_scores.argmax(axis=1)
        scores[idx] += path_scores.max(axis=1)
    labels = scores.argmax(axis=1)
    for idx in reversed(timesteps):
        labels[idx - 1] = backpointers[idx, labels[idx]]
    return labels


def compute_gradients(
    emissions: np.ndarray,
    offsets: np.ndarray,
    transitions: np.ndarray,
    labels: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the negative log-likelihood gradients with respect to emissions and transitions.

    Each gradient is the model's expected counts (from forward-backward) minus the observed counts.
    """
    scores = _add_boundary_transitions(emissions, offsets, transitions)
    timesteps = _timestep_indices(offsets)
    exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    exp_transitions = np.exp(transitions)
    forward = exp_scores.copy()
    backward = np.ones_like(exp_scores)
    for idx in timesteps:
        forward[idx] = _normalise_rows(
            (forward[idx - 1] @ exp_transitions) * exp_scores[idx]
        )
    for idx in reversed(timesteps):
        backward[idx - 1] = _normalise_rows(
            (exp_scores[idx] * backward[idx]) @ exp_transitions.T
        )

    observed = np.eye(len(transitions))[labels]
    emission_grad = _normalise_rows(forward * backward) - observed
    idx = np.delete(np.arange(len(labels)), offsets[:-1])
    left = forward[idx - 1]
    right = exp_scores[idx] * backward[idx]
    left = left / ((left @ exp_transitions) * right).sum(axis=1, keepdims=True)
    transition_grad = (
        exp_transitions * (left.T @ right) - observed[idx - 1].T @ observed[idx]
    )
    transition_grad[OUTSIDE] += emission_grad[offsets[:-1]].sum(axis=0)
    transition_grad[:, OUTSIDE] += emission_grad[offsets[1:] - 1].sum(axis=0)
    return emission_grad, transition_grad


def _add_boundary_transitions(
    emissions: np.ndarray, offsets: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    scores = emissions.astype(np.float64)
    scores[offsets[:-1]] += transitions[OUTSIDE]
    scores[offsets[1:] - 1] += transitions[:, OUTSIDE]
    return scores


def _timestep_indices(offsets: np.ndarray) -> list[np.ndarray]:
    """Return the row indices across all sequences for each timestep after the first."""
    lengths = np.diff(offsets)
    order = np.argsort(lengths)
    starts = offsets[order]
    finished_counts = np.searchsorted(
        lengths[order], np.arange(1, lengths.max(initial=0)), "right"
    )
    return [starts[count:] + step for step, count in enumerate(finished_counts, 1)]


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / matrix.sum(axis=1, keepdims=True)
