"""Deterministic finite-state transducers that emit counts, vectorized across input chunks."""

from collections.abc import Callable, Hashable

import numpy as np

from rollbook.llm.tasks import padded_rows, tile

SYMBOL_BITS = 21
# Padding for short chunks: leaves the state unchanged and emits nothing.
PAD_SYMBOL = 2**SYMBOL_BITS - 1
INITIAL_STATE_ID = 0

CHUNK_SYMBOLS = 128
# Number of preceding symbols used to predict a chunk's start state.
WARMUP_SYMBOLS = 12

_EMPTY = -1
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Transducer:
    """Transition table for a state machine defined by `step(state, symbol) -> (state, count)`.

    The machine is finite but too large to enumerate, so transitions are compiled lazily. The hash
    table uses open addressing, which lets NumPy look up thousands of transitions at once. It is
    cleared after exceeding `max_transitions`, which bounds memory without affecting results.
    """

    def __init__(
        self,
        start: Hashable,
        step: Callable[[Hashable, int], tuple[Hashable, int]],
        max_transitions: int = 1_800_000,
    ):
        self._start = start
        self._step = step
        self._max_transitions = max_transitions
        self._clear()

    def _clear(self) -> None:
        self._states, self._numbers = [self._start], {self._start: INITIAL_STATE_ID}
        self._table = np.full((1024, 2), _EMPTY)
        self._size = 0

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        """Find each key's slot by linear probing, or the empty slot to insert it into."""
        stored_keys = self._table[:, 0]
        slot_mask = len(self._table) - 1
        slots = (
            keys.view(np.uint64) * _HASH_MULTIPLIER
            >> np.uint64(64 - slot_mask.bit_length())
        ).view(np.int64)
        pending = np.flatnonzero(stored_keys[slots] != keys)
        while len(pending := pending[stored_keys[slots[pending]] != _EMPTY]):
            slots[pending] = (slots[pending] + 1) & slot_mask
            pending = pending[stored_keys[slots[pending]] != keys[pending]]
        return slots

    def _store(self, entries: np.ndarray) -> None:
        self._size += len(entries)
        if 2 * self._size > len(self._table):
            entries = np.concatenate(
                [entries, self._table[self._table[:, 0] != _EMPTY]]
            )
            self._table = np.full((2 ** (2 * self._size).bit_length(), 2), _EMPTY)
        while len(entries):
            slots, first_indices = np.unique(
                self._slots(entries[:, 0]), return_index=True
            )
            self._table[slots] = entries[first_indices]
            entries = np.delete(entries, first_indices, axis=0)

    def _compile(self, key: int) -> tuple[int, int]:
        """Return the key and its packed transition: next state id (high bits) and count (low)."""
        state_id = key >> SYMBOL_BITS
        symbol = key & PAD_SYMBOL
        if symbol == PAD_SYMBOL:
            return key, state_id << 32
        next_state, count = self._step(self._states[state_id], symbol)
        state_id = self._numbers.setdefault(next_state, len(self._states))
        if state_id == len(self._states):
            self._states.append(next_state)
        return key, state_id << 32 | count

    def _run(
        self, states: np.ndarray, chunks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run each chunk from its start state and return the end states and emitted counts."""
        counts = np.zeros(len(chunks), np.int64)
        for symbols in np.ascontiguousarray(chunks.T):
            keys = states << SYMBOL_BITS | symbols
            transitions = self._table[:, 1][self._slots(keys)]
            if len(misses := np.flatnonzero(transitions == _EMPTY)):
                missing_keys, inverse = np.unique(keys[misses], return_inverse=True)
                entries = np.array(
                    [self._compile(key) for key in missing_keys.tolist()]
                )
                transitions[misses] = entries[inverse, 1]
                self._store(entries)
            states = transitions >> 32
            counts += transitions & 0xFFFFFFFF
        return states, counts

    def _state_maps(
        self, chunks: np.ndarray, predicted_states: np.ndarray, is_last: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Map each chunk's candidate start states to their end states and counts.

        Each map is seeded with the predicted state and extended with every end state of the
        previous chunk, so a misprediction costs time but does not affect the result. Returns each
        entry's successor index (-1 at the end of a text) and count. Predicted entries come first.
        """
        pending = np.arange(len(chunks)) << 32 | predicted_states
        entries = successors = counts = np.empty(0, np.int64)
        while len(pending):
            chunk_ids = pending >> 32
            end_states, chunk_counts = self._run(
                pending & 0xFFFFFFFF, chunks[chunk_ids]
            )
            next_entries = np.where(
                is_last[chunk_ids], -1, (chunk_ids + 1) << 32 | end_states
            )
            entries = np.append(entries, pending)
            successors = np.append(successors, next_entries)
            counts = np.append(counts, chunk_counts)
            pending = np.setdiff1d(next_entries[next_entries >= 0], entries)
        sort_order = np.argsort(entries)
        successor_indices = sort_order[
            np.searchsorted(entries, successors, sorter=sort_order)
        ]
        return np.where(successors >= 0, successor_indices, -1), counts

    def totals(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the total count for each non-empty segment, run from the initial state."""
        if self._size > self._max_transitions:
            self._clear()
        segment_ids, starts, ends = tile(offsets, CHUNK_SYMBOLS)
        warmup_starts = np.maximum(starts - WARMUP_SYMBOLS, offsets[segment_ids])
        warmup_chunks = padded_rows(
            symbols, warmup_starts, starts, WARMUP_SYMBOLS, PAD_SYMBOL
        )
        predicted_states, _ = self._run(
            np.full(len(segment_ids), INITIAL_STATE_ID), warmup_chunks
        )
        chunks = padded_rows(symbols, starts, ends, CHUNK_SYMBOLS, PAD_SYMBOL)
        successors, counts = self._state_maps(
            chunks, predicted_states, ends == offsets[segment_ids + 1]
        )
        return compose_maps(successors, counts)[
            np.flatnonzero(starts == offsets[segment_ids])
        ]


def compose_maps(successors: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum the counts from each map entry to the end of its text with a parallel prefix scan.

    Each step composes a map with its successor, doubling the chunks it covers (pointer jumping).
    """
    successors = successors.copy()
    counts = counts.copy()
    while len(pending := np.flatnonzero(successors >= 0)):
        next_indices = successors[pending]
        counts[pending] += counts[next_indices]
        successors[pending] = successors[next_indices]
    return counts
