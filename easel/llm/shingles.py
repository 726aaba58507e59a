"""Sets of hashed five-word shingles, computed for many texts at once."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

WORDS = 5
# Bytes of text whose words are hashed together.
AT_ONCE = 1 << 20
U = np.uint64
_draw = np.random.default_rng(5)
BYTE = _draw.integers(1, 1 << 63, 256, dtype=np.uint64)
PLACE = _draw.integers(1, 1 << 63, WORDS, dtype=np.uint64) | U(1)
BASE = 0x9E3779B97F4A7C15 | 1
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[32, *range(9, 14)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit numbers over all others."""
    x = (x ^ (x >> U(32))) * U(0xD6E8FEB86659FD93)
    x = (x ^ (x >> U(32))) * U(0xD6E8FEB86659FD93)
    return x ^ (x >> U(32))


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of BASE and of its inverse modulo 2^64."""
    up, down = np.full(size, BASE, dtype=np.uint64), np.full(size, pow(BASE, -1, 1 << 64), dtype=np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def shingle_sets(texts: list[str | None]) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text, A-Z taken as a-z.

    A text with fewer words than a shingle has one of all its words; one without
    words, or null, has none.
    """
    out: list[np.ndarray] = []
    group: list[bytes] = []
    size = 0
    for text in texts:
        raw = (text or "").encode("utf-8", "replace").lower()
        if group and size + len(raw) > AT_ONCE:
            out += _sets(group)
            group, size = [], 0
        group.append(raw)
        size += len(raw) + 1
    return out + _sets(group)


def _sets(group: list[bytes]) -> list[np.ndarray]:
    data = np.frombuffer(b" " + b" ".join(group) + b" ", dtype=np.uint8)
    space = IS_SPACE[data]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    starts, ends = edges[0::2], edges[1::2]
    # A polynomial over the bytes of each word, from running sums over all text.
    room = max(len(data) + 1, AT_ONCE * 2)
    up, down = _powers(1 << (room - 1).bit_length())
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(BYTE[data] * up[: len(data)], out=sums[1:])
    words = mix((sums[ends] - sums[starts]) * down[starts])
    limits = np.cumsum([1, *(len(raw) + 1 for raw in group)])
    firsts = np.searchsorted(starts, limits)
    n = len(words) - WORDS + 1
    shingles = mix(sum((words[k : n + k] * PLACE[k] for k in range(WORDS)), U(WORDS))) if n > 0 else words[:0]
    out = []
    for a, b in zip(firsts[:-1].tolist(), firsts[1:].tolist(), strict=True):
        if b - a >= WORDS:
            own = np.sort(shingles[a : b - WORDS + 1])
            out.append(own[np.r_[True, own[1:] != own[:-1]]])
        elif b > a:
            out.append(mix((words[a:b] * PLACE[: b - a]).sum(dtype=np.uint64, keepdims=True) + U(b - a)))
        else:
            out.append(words[:0])
    return out
