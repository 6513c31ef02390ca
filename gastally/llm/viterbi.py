"""Batched Viterbi decoding: label the words of many texts to maximize total score minus a penalty per label change.

Long texts are split into blocks that are processed in parallel. Each block starts from a speculative initial state
and is recomputed until that state matches the final state of the previous block. The penalty bounds how far a label
can trail the best one, so the effect of the initial state fades quickly and one extra pass is usually enough to
converge. See Maleki et al., "Parallelizing Dynamic Programming Through Rank Convergence" (2014). The result is
identical to that of a single sequential pass.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from gastally.llm.arrays import expand_ranges


def viterbi(
    scores: np.ndarray,
    word_ids: np.ndarray,
    bounds: np.ndarray,
    penalty: float,
    block_size: int = 512,
) -> np.ndarray:
    """Return the best label for each word. ``word_ids`` indexes the rows of ``scores``; ``bounds`` delimits the texts."""

    def forward_step(prev_scores: np.ndarray, positions: np.ndarray) -> np.ndarray:
        totals = scores[word_ids[positions]] + np.maximum(prev_scores, -penalty)
        return totals - totals.max(axis=1, keepdims=True)

    path_scores = _run_recurrence(
        forward_step, np.zeros(scores.shape[1], scores.dtype), bounds, block_size
    )[::-1]
    best_labels = path_scores.argmax(axis=1)

    def backtrack_step(next_labels: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Keep the next word's label unless it trails the best label by more than the penalty."""
        return np.where(
            (next_labels >= 0) & (path_scores[positions, next_labels] >= -penalty),
            next_labels,
            best_labels[positions],
        )

    return _run_recurrence(
        backtrack_step, np.array(-1), len(word_ids) - bounds[::-1], block_size
    )[::-1]


def _run_recurrence(
    step: Callable, initial_state: np.ndarray, bounds: np.ndarray, block_size: int
) -> np.ndarray:
    """Return the state at each position by applying ``step`` to the previous state, starting each text from ``initial_state``."""
    text_indices, block_indices = expand_ranges(
        np.zeros_like(bounds[1:]), -(-np.diff(bounds) // block_size)
    )
    starts = bounds[text_indices] + block_indices * block_size
    lengths = np.minimum(bounds[text_indices + 1] - starts, block_size)
    dependent_blocks = np.flatnonzero(block_indices)
    states = np.empty((bounds[-1], *initial_state.shape), initial_state.dtype)
    assumed_states = np.repeat(initial_state[None], len(starts), axis=0)
    pending = np.arange(len(starts))
    while len(pending):
        # Sort by descending length so the active blocks always form a prefix.
        pending = pending[np.argsort(-lengths[pending])]
        state = assumed_states[pending]
        positions = starts[pending] - 1
        for num_active in (
            len(pending) - np.cumsum(np.bincount(lengths[pending]))[:-1]
        ).tolist():
            positions = positions[:num_active] + 1
            states[positions] = state = step(state[:num_active], positions)
        boundary_states = states[starts[dependent_blocks] - 1]
        pending = dependent_blocks[
            (boundary_states != assumed_states[dependent_blocks])
            .reshape(len(dependent_blocks), initial_state.size)
            .any(axis=1)
        ]
        assumed_states[dependent_blocks] = boundary_states
    return states
