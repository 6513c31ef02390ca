"""Lookup tables for the minimum-cost edits that make messages match the pattern (system? (user assistant)+)?.

The cost of completing a conversation depends on the previous role, so it is a vector over four states.
After subtracting its minimum, that vector takes only a few dozen values. The Method of Four Russians (Masek and
Paterson, "A Faster Algorithm Computing String Edit Distances", 1980) is therefore used to precompute the
transition for every vector and block of four symbols, so a conversation takes one lookup per block.

A backward pass computes the cost vectors. A forward pass then picks the optimal edit with the smallest code
at each step, which gives the lexicographically smallest of the minimum-cost edit sequences.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from gastally.llm.arrays import expand_ranges, group_into_lists, offsets

DELETE, INSERT, KEEP, REROLE = "DIKR"
EDIT_COSTS = {DELETE: 3, INSERT: 2, KEEP: 0, REROLE: 2}
TRUNCATION_COST = 1

# The state is the role of the previous message.
START, SYSTEM, USER, ASSISTANT = _STATES = range(4)
_EXPECTED_ROLES = (USER, USER, ASSISTANT, USER)
_ROLE_NAMES = {USER: "user", ASSISTANT: "assistant"}
_CLOSING_ROLES = ((), (USER, ASSISTANT), (ASSISTANT,), ())

# A message is encoded as the symbol 1 + 2 * role + truncated, with role 0 for unrecognised roles. Messages that
# must be deleted use SKIP_SYMBOL, which leaves the cost vector unchanged and so also pads the last block.
SKIP_SYMBOL = 0
_NUM_SYMBOLS = 1 + 2 * len(_STATES)
_BLOCK_SIZE = 4
END_VECTOR = 0

TRACE_SCHEMA = "struct<cost: bigint, steps: array<struct<edit: string, message: int, role: string>>>"

_CostVector = tuple[int, ...]
# Any inserts before a message followed by the edit of the message itself, as (edit code, assigned role or None) pairs.
_Move = tuple[tuple[str, int | None], ...]


def _candidate_edits(
    next_costs: _CostVector, symbol: int, state: int
) -> Iterator[tuple[int, str, int]]:
    """Yield (cost to the end, edit code, next state) for each edit that consumes the message."""
    yield next_costs[state] + (
        0 if symbol == SKIP_SYMBOL else EDIT_COSTS[DELETE]
    ), DELETE, state
    if symbol != SKIP_SYMBOL:
        role, truncated = divmod(symbol - 1, 2)
        penalty = truncated * TRUNCATION_COST
        if role == _EXPECTED_ROLES[state] or (state, role) == (START, SYSTEM):
            yield next_costs[role] + EDIT_COSTS[KEEP] + penalty, KEEP, role
        yield next_costs[_EXPECTED_ROLES[state]] + EDIT_COSTS[
            REROLE
        ] + penalty, REROLE, _EXPECTED_ROLES[state]


def _best_move(
    next_costs: _CostVector, symbol: int, state: int
) -> tuple[int, _Move, int]:
    """Return the cheapest move for one message, with ties broken lexicographically. A third insert would only repeat a state."""
    candidates, inserts = [], ()
    while len(inserts) < 3:
        for cost, edit, next_state in _candidate_edits(next_costs, symbol, state):
            move = (*inserts, (edit, next_state if edit == REROLE else None))
            candidates.append(
                (cost + len(inserts) * EDIT_COSTS[INSERT], move, next_state)
            )
        state = _EXPECTED_ROLES[state]
        inserts += ((INSERT, state),)
    return min(candidates)


@dataclass(frozen=True)
class _Transitions:
    """Transition tables for a symbol or block, indexed by the cost vector after it and by its code."""

    vector_before: np.ndarray
    added_cost: np.ndarray
    state_after: np.ndarray
    """Additionally indexed by the incoming state."""

    def followed_by(self, other: _Transitions) -> _Transitions:
        intermediate = other.vector_before
        num_vectors, num_codes = intermediate.shape
        state_after = np.take_along_axis(
            other.state_after[:, :, None], self.state_after[intermediate], axis=3
        )
        return _Transitions(
            self.vector_before[intermediate].reshape(num_vectors, -1),
            (
                self.added_cost[intermediate]
                + other.added_cost.reshape(num_vectors, num_codes, 1)
            ).reshape(num_vectors, -1),
            state_after.reshape(num_vectors, -1, len(_STATES)),
        )


class EditTables:
    """Precomputed lookup tables (about 1 MB) that operate on *segments*: whole conversations or parts of one."""

    def __init__(self) -> None:
        vectors = [tuple(len(roles) * EDIT_COSTS[INSERT] for roles in _CLOSING_ROLES)]
        # The first moves, indexed by state, are the inserts that close a conversation.
        moves = [tuple((INSERT, role) for role in roles) for roles in _CLOSING_ROLES]
        cells = []
        for next_costs in vectors:
            for symbol in range(_NUM_SYMBOLS):
                costs, best_moves, next_states = zip(
                    *(_best_move(next_costs, symbol, state) for state in _STATES)
                )
                vector_before = _get_or_add_index(
                    vectors, tuple(cost - min(costs) for cost in costs)
                )
                cells.append(
                    [
                        vector_before,
                        min(costs),
                        *next_states,
                        *(_get_or_add_index(moves, move) for move in best_moves),
                    ]
                )
        cells = np.array(cells, np.uint8).reshape(len(vectors), _NUM_SYMBOLS, -1)

        self._vectors = np.array(vectors)
        self._symbol = self._block = _Transitions(
            cells[..., 0], cells[..., 1], cells[..., 2 : 2 + len(_STATES)]
        )
        for _ in range(_BLOCK_SIZE - 1):
            self._block = self._symbol.followed_by(self._block)
        self._move = cells[..., -len(_STATES) :]
        self._move_bounds = offsets(np.array([len(move) for move in moves]))
        self._edits = np.array([edit for move in moves for edit, _ in move])
        self._roles = pa.array(
            [_ROLE_NAMES.get(role) for move in moves for _, role in move]
        )

    def trace(
        self,
        segments: pa.ListArray,
        vectors: np.ndarray,
        states: np.ndarray,
        is_last: np.ndarray,
    ) -> pa.Array:
        """Return a ``TRACE_SCHEMA`` struct per segment of symbols, given the cost vector after it, the state before it
        and whether it is the last in its conversation. The cost excludes the deletion of skipped messages.
        """
        symbols, codes, bounds = _encode_blocks(segments)
        block_counts = np.diff(bounds)
        active_by_position = [
            np.flatnonzero(block_counts > position)
            for position in range(block_counts.max(initial=0))
        ]

        block_vectors = np.empty(len(codes), np.uint8)
        first_vectors = vectors.copy()
        for position, active in reversed(list(enumerate(active_by_position))):
            blocks = bounds[active] + position
            block_vectors[blocks] = first_vectors[active]
            first_vectors[active] = self._block.vector_before[
                block_vectors[blocks], codes[blocks]
            ]
        block_states = np.empty(len(codes), np.uint8)
        last_states = states.copy()
        for position, active in enumerate(active_by_position):
            blocks = bounds[active] + position
            block_states[blocks] = last_states[active]
            last_states[active] = self._block.state_after[
                block_vectors[blocks], codes[blocks], block_states[blocks]
            ]

        costs = np.diff(offsets(self._block.added_cost[block_vectors, codes])[bounds])
        costs += self._vectors[first_vectors, states] - np.where(
            is_last, 0, self._vectors[vectors, last_states]
        )
        moves = self._expand(symbols, block_vectors, block_states).ravel()
        starts = bounds[:-1] * _BLOCK_SIZE
        stops = starts + segments.value_lengths().to_numpy()
        moves[stops] = last_states
        steps = self._steps(moves, starts, stops + is_last)
        return pa.record_batch({"cost": costs, "steps": steps}).to_struct_array()

    def summarise(self, segments: pa.ListArray) -> pa.Array:
        """Reduce each segment to one transition that maps the vector after it to the vector before it and each state's successor."""
        _, codes, bounds = _encode_blocks(segments)
        summaries = []
        for segment_codes in np.split(codes, bounds[1:-1]):
            vectors = np.arange(len(self._vectors))
            end_states = np.tile(_STATES, (len(vectors), 1))
            for code in segment_codes[::-1]:
                end_states = np.take_along_axis(
                    end_states, self._block.state_after[vectors, code], axis=1
                )
                vectors = self._block.vector_before[vectors, code]
            summaries.append(
                np.column_stack([vectors, end_states]).astype(np.uint8).tobytes()
            )
        return pa.array(summaries, pa.binary())

    def _expand(
        self, symbols: np.ndarray, vectors: np.ndarray, states: np.ndarray
    ) -> np.ndarray:
        """Expand all blocks into per-symbol moves: a backward pass for the cost vectors, then a forward pass for the moves."""
        vectors_after = [vectors]
        for position in range(_BLOCK_SIZE - 1, 0, -1):
            vectors_after.insert(
                0, self._symbol.vector_before[vectors_after[0], symbols[:, position]]
            )
        moves = np.empty_like(symbols)
        for position in range(_BLOCK_SIZE):
            cell = vectors_after[position], symbols[:, position], states
            moves[:, position], states = (
                self._move[cell],
                self._symbol.state_after[cell],
            )
        return moves

    def _steps(
        self, moves: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> pa.ListArray:
        segment_idx, positions = expand_ranges(starts, stops)
        move_idx, edit_idx = expand_ranges(
            self._move_bounds[moves[positions]], self._move_bounds[moves[positions] + 1]
        )
        message_idx = (positions - starts[segment_idx])[move_idx].astype(np.int32)
        steps = {
            "edit": pa.array(self._edits).take(edit_idx),
            "message": pa.array(message_idx, mask=(self._edits == INSERT)[edit_idx]),
            "role": self._roles.take(edit_idx),
        }
        return group_into_lists(
            pa.record_batch(steps).to_struct_array(), segment_idx[move_idx], len(starts)
        )


def resolve_segment_boundaries(summaries: list[bytes]) -> tuple[list[int], list[int]]:
    """Return the cost vector after and the state before each segment, given one conversation's summaries in order."""
    stride = 1 + len(_STATES)
    vectors, states = [END_VECTOR], [START]
    for summary in summaries[:0:-1]:
        vectors.append(summary[vectors[-1] * stride])
    vectors.reverse()
    for summary, vector in zip(summaries[:-1], vectors):
        states.append(summary[vector * stride + 1 + states[-1]])
    return vectors, states


def _get_or_add_index(items: list, item: object) -> int:
    if item not in items:
        items.append(item)
    return items.index(item)


def _encode_blocks(segments: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the symbols with one block per row, each block's code, and each segment's block offsets.

    Every segment ends in padding, whose first slot is reserved for the move that closes a conversation.
    """
    lengths = segments.value_lengths().to_numpy()
    bounds = offsets(lengths // _BLOCK_SIZE + 1)
    symbols = np.full(bounds[-1] * _BLOCK_SIZE, SKIP_SYMBOL, np.int64)
    symbols[
        expand_ranges(bounds[:-1] * _BLOCK_SIZE, bounds[:-1] * _BLOCK_SIZE + lengths)[1]
    ] = segments.flatten().to_numpy()
    symbols = symbols.reshape(-1, _BLOCK_SIZE)
    return symbols, symbols @ _NUM_SYMBOLS ** np.arange(_BLOCK_SIZE), bounds
