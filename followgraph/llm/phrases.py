"""Cutting texts into phrases at places that depend only on the bytes around them.

Every stretch of ``length`` bytes holds many short strings; the one with the smallest hash is its
trigger.  Consecutive stretches with one trigger form a phrase.  Equal stretches have the same
trigger at the same place, wherever they stand, so a long repeat consists of the same phrases
each time, but for its ends.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from xxhash import xxh3_128_digest

#: Bytes of a trigger string.
TRIGGER = 32
#: Stretches of a text that are hashed at once.
SEGMENT = 1 << 19
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _powers(base: int, most: int) -> np.ndarray:
    """Powers from 0 to ``most``, modulo 2 to the 64."""
    factors = np.full(most + 1, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


class Rolling:
    """Hashes of all strings of one length in a text, from running sums."""

    def __init__(self, seed: int, longest: int):
        rng = np.random.default_rng(seed)
        base = int(rng.integers(1 << 62)) * 2 + 1
        self.values = rng.integers(1 << 63, size=256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        self.powers, self.inverses = _powers(base, longest), _powers(pow(base, -1, 1 << 64), longest)

    def sums(self, data: np.ndarray) -> np.ndarray:
        out = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.values[data] * self.powers[:len(data)], out=out[1:])
        return out

    def hashes(self, sums: np.ndarray, length: int) -> np.ndarray:
        n = len(sums) - length
        h = (sums[length:] - sums[:n]) * self.inverses[:n]
        h ^= h >> np.uint64(29)
        h *= _MIX
        return h ^ h >> np.uint64(32)


@dataclass
class Phrase:
    start: int
    #: Stretches that start in it.
    stretches: int
    trigger: int
    data: bytes

    def digest(self) -> bytes:
        return xxh3_128_digest(self.data)


_rolling: dict[int, Rolling] = {}


def rolling(seed: int, longest: int) -> Rolling:
    """Tables are kept for the next text; ``longest`` is the same for all calls."""
    if seed not in _rolling:
        _rolling[seed] = Rolling(seed, longest)
    return _rolling[seed]


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """Least value of every ``width`` consecutive ones."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(blocks, 1).ravel()
    return np.minimum(ahead[:n], behind[width - 1:width - 1 + n])


def phrases(text: bytes, length: int) -> Iterator[Phrase]:
    """The phrases of a text in order.  A text shorter than ``length`` has none."""
    hashes = rolling(0, SEGMENT + length)
    place = np.uint64((1 << 20) - 1)
    for first in range(0, len(text) - length + 1, SEGMENT):
        data = np.frombuffer(text[first:first + SEGMENT + length - 1], np.uint8)
        values = hashes.hashes(hashes.sums(data), TRIGGER)
        least = _least(values & ~place | np.arange(len(values), dtype=np.uint64), length - TRIGGER + 1)
        starts = np.concatenate([[0], np.flatnonzero(least[1:] != least[:-1]) + 1])
        triggers = values[least[starts] & place].view(np.int64).tolist()
        starts = starts.tolist()
        for a, b, trigger in zip(starts, [*starts[1:], len(least)], triggers):
            yield Phrase(first + a, b - a, trigger, text[first + a:first + b + length - 1])
