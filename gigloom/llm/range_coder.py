"""Range asymmetric numeral coding of token ids with a shared frequency table, many interleaved lanes at a time.

Lane k codes symbols k, k + lanes, k + 2 * lanes, ...; all lanes share one stream
of 32-bit words.  At checkpoints the lanes' states are stored, so decoding can
start there without reading what comes before.
"""

from __future__ import annotations

import numpy as np

SCALE_BITS = 20
LOWEST = np.uint64(1 << 31)
_WORD = np.uint64(32)
_SCALE = np.uint64(SCALE_BITS)
CHECKPOINT_STEPS = 256


def scaled_frequencies(counts: np.ndarray) -> np.ndarray:
    """Counts scaled to a sum of 2**SCALE_BITS; every symbol that occurs keeps at least 1."""
    total, target = int(counts.sum()), 1 << SCALE_BITS
    if not total:
        return np.zeros(len(counts), np.uint32)
    if np.count_nonzero(counts) > target:
        raise ValueError(f"more than {target} distinct symbols")
    scaled = np.where(counts > 0, np.maximum(1, np.floor(counts / total * target)), 0).astype(np.int64)
    order = np.argsort(-scaled, kind="stable")
    spare = target - int(scaled.sum())
    if spare >= 0:
        scaled[order[0]] += spare
    for k in order:
        if spare >= 0:
            break
        taken = min(-spare, int(scaled[k]) // 2)
        scaled[k] -= taken
        spare += taken
    return scaled.astype(np.uint32)


class FrequencyTable:
    def __init__(self, frequencies: np.ndarray):
        self.frequency = frequencies.astype(np.uint64)
        self.before = np.cumsum(self.frequency, dtype=np.uint64) - self.frequency
        self.symbol = np.repeat(np.arange(len(frequencies), dtype=np.uint32), frequencies)

    def encode(self, ids: np.ndarray, lanes: int = 2048) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The words, the lanes' states at each checkpoint, and each checkpoint's place in the words."""
        lanes = max(1, min(lanes, -(-len(ids) // 64)))
        steps = -(-len(ids) // lanes)
        rows = np.full(steps * lanes, int(np.argmax(self.frequency)), np.int64)
        rows[:len(ids)] = ids
        rows = rows.reshape(steps, lanes)
        state = np.full(lanes, LOWEST, np.uint64)
        words, states = [], []
        for step in range(steps - 1, -1, -1):
            frequency = self.frequency[rows[step]]
            full = state >= frequency << np.uint64(63 - SCALE_BITS)
            words.append(state[full].astype(np.uint32))
            state[full] >>= _WORD
            quotient = state // frequency
            state = (quotient << _SCALE) + (state - quotient * frequency) + self.before[rows[step]]
            if step % CHECKPOINT_STEPS == 0:
                states.append(state.copy())
        sizes = np.array([len(w) for w in reversed(words)], np.int64)
        places = (np.cumsum(sizes) - sizes)[::CHECKPOINT_STEPS]
        return (np.concatenate([np.zeros(0, np.uint32), *reversed(words)]),
                np.array(states[::-1], np.uint64).reshape(-1, lanes), places)

    def decode(self, words: np.ndarray, states: np.ndarray, places: np.ndarray, n_ids: int,
               checkpoint: int = 0, checkpoints: int | None = None) -> np.ndarray:
        """Ids from ``checkpoint`` on, up to the block's end or over so many checkpoints."""
        if not n_ids:
            return np.zeros(0, np.uint32)
        lanes = states.shape[1]
        first = checkpoint * CHECKPOINT_STEPS
        last = -(-n_ids // lanes)
        if checkpoints is not None:
            last = min(last, first + checkpoints * CHECKPOINT_STEPS)
        state, at = states[checkpoint].copy(), int(places[checkpoint])
        out = np.empty((last - first, lanes), np.uint32)
        mask = np.uint64((1 << SCALE_BITS) - 1)
        for step in range(last - first):
            slot = state & mask
            symbol = out[step] = self.symbol[slot]
            state = self.frequency[symbol] * (state >> _SCALE) + slot - self.before[symbol]
            low = np.flatnonzero(state < LOWEST)
            state[low] = (state[low] << _WORD) | words[at:at + len(low)]
            at += len(low)
        return out.ravel()[:n_ids - first * lanes]
