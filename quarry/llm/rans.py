"""Range asymmetric numeral system (rANS) coding of token-id blocks.

One static frequency table serves all blocks. A block's ids are dealt to lanes
in turn, and the lanes are coded side by side with NumPy into one stream of
32-bit words. Every CHECKPOINT steps the block records the lanes' states and the
position in the stream, so that several tasks, or a reader who needs only some
ids, can start there. A checksum of the ids guards each block.
"""

from __future__ import annotations

import zlib

import numpy as np

SCALE_BITS = 20
LOW = np.uint64(1 << 31)
LANES = 4096
CHECKPOINT = 128


def scaled_frequencies(counts: np.ndarray) -> np.ndarray:
    """``counts`` scaled to a sum of 2**SCALE_BITS; ids that occur keep at least 1."""
    total = 1 << SCALE_BITS
    if not counts.any():
        return np.zeros(len(counts), np.int64)
    scaled = np.where(counts > 0, np.maximum(1, counts * (total / counts.sum())).astype(np.int64), 0)
    by_size = np.argsort(-scaled, kind="stable")
    off = total - int(scaled.sum())
    while off:  # rounding errors go to the largest ones, where they cost least
        for i in by_size:
            step = max(off, -int(scaled[i]) // 2) if off < 0 else off
            if scaled[i] + step < 1:
                continue
            scaled[i] += step
            off -= step
            if not off:
                break
    return scaled


class Coder:
    """Encodes and decodes blocks under one frequency table."""

    def __init__(self, frequencies: np.ndarray):
        ends = np.cumsum(frequencies)
        self.frequency = frequencies.astype(np.uint64)
        self.start = (ends - frequencies).astype(np.uint64)
        self.id_at = np.repeat(np.arange(len(frequencies), dtype=np.uint32), frequencies)

    def encode(self, ids: np.ndarray) -> dict:
        """The block of ``ids``: words, checkpoints (states, positions), lanes, n_ids and ids_crc32."""
        lanes = min(LANES, max(1, len(ids) // 128))
        state = np.full(lanes, LOW, np.uint64)
        shift, low_word = np.uint64(32), np.uint64(0xFFFFFFFF)
        frequency, start = self.frequency[ids], self.start[ids]
        limit = frequency << np.uint64(63 - SCALE_BITS)
        words, marks = [], []
        written = 0
        for step in range((len(ids) + lanes - 1) // lanes - 1, -1, -1):
            at = slice(step * lanes, (step + 1) * lanes)
            f = frequency[at]
            x = state[: len(f)]
            full = x >= limit[at]
            words.append(x[full] & low_word)
            written += len(words[-1])
            x = np.where(full, x >> shift, x)
            times = x // f
            state[: len(f)] = (times << np.uint64(SCALE_BITS)) + (x - times * f) + start[at]
            if step % CHECKPOINT == 0:
                marks.append((state.copy(), written))
        stream = np.concatenate([np.empty(0, np.uint64), *reversed(words)]).astype("<u4")
        marks.reverse()
        return {
            "n_ids": len(ids), "lanes": lanes, "words": stream.tobytes(),
            "states": b"".join(x.astype("<u8").tobytes() for x, _ in marks),
            "positions": [written - tail for _, tail in marks], "ids_crc32": zlib.crc32(ids.astype("<u4").tobytes()),
        }

    def decode(self, block: dict, checkpoint: int = 0, checkpoints: int | None = None) -> np.ndarray:
        """Ids from ``checkpoint`` on, all of them or those of the next ``checkpoints`` stretches."""
        n, lanes = block["n_ids"], block["lanes"]
        steps = (n + lanes - 1) // lanes
        last = steps if checkpoints is None else min(steps, (checkpoint + checkpoints) * CHECKPOINT)
        first = checkpoint * CHECKPOINT
        if first >= last:
            return np.empty(0, np.uint32)
        stream = np.frombuffer(block["words"], "<u4").astype(np.uint64)
        state = np.frombuffer(block["states"], "<u8", lanes, checkpoint * lanes * 8).astype(np.uint64)
        at = block["positions"][checkpoint]
        slots, shift = np.uint64((1 << SCALE_BITS) - 1), np.uint64(32)
        out = np.empty(min(n, last * lanes) - first * lanes, np.uint32)
        for step in range(first, last):
            here = out[(step - first) * lanes : (step - first + 1) * lanes]
            x = state[: len(here)]
            slot = x & slots
            here[:] = ids = self.id_at[slot]
            x = self.frequency[ids] * (x >> np.uint64(SCALE_BITS)) + slot - self.start[ids]
            short = np.flatnonzero(x < LOW)
            x[short] = (x[short] << shift) | stream[at : at + len(short)]
            at += len(short)
            state[: len(here)] = x
        return out

    def decode_checked(self, block: dict) -> np.ndarray:
        """All ids of the block; raises ``ValueError`` if they don't match its checksum."""
        ids = self.decode(block)
        if zlib.crc32(ids.astype("<u4").tobytes()) != block["ids_crc32"]:
            raise ValueError("a token block is damaged: its checksum differs")
        return ids
