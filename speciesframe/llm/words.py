"""Word sequences of a text as arrays of hashes, and the edit distance between two of them."""

from __future__ import annotations

import numpy as np

# ASCII letters fold to lower case; digits, letters and every byte of a non-ASCII character are word bytes.
FOLD = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)
_BASE = 0x9E3779B97F4A7C15
_POWERS = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2**64 and of its inverse, kept between calls."""
    if len(_POWERS[0]) < n:
        size = 1 << max(16, n.bit_length())
        for i, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _POWERS[i] = np.multiply.accumulate(steps)
    return _POWERS[0][:n], _POWERS[1]


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that any bits of them can serve as a random order."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


def word_hashes(text: str | bytes | None, table: bytes | None = FOLD) -> np.ndarray:
    """One 64-bit hash per word, in text order; ``table`` maps every separator byte to a space."""
    data = text.encode() if isinstance(text, str) else text or b""
    a = np.frombuffer(data.translate(table) if table else data, np.uint8)
    edge = np.flatnonzero(np.diff((a != 32).view(np.int8), prepend=0, append=0))
    start, end = edge[::2], edge[1::2]
    if not len(start):
        return np.zeros(0, np.uint64)
    up, down = _powers(len(a))
    total = np.zeros(len(a) + 1, np.uint64)
    np.cumsum((a.astype(np.uint64) + np.uint64(1)) * up, out=total[1:])
    return mix((total[end] - total[start]) * down[start] + (end - start).astype(np.uint64))


def text_hash(words: np.ndarray) -> np.uint64:
    """One hash of all words in their order."""
    return np.sum(mix(words) * _powers(len(words) + 1)[0][: len(words)], dtype=np.uint64)


def shingles(words: np.ndarray, k: int) -> np.ndarray:
    """Hashes of every run of ``k`` words; a shorter text is one shingle, an empty one has none."""
    k = min(k, len(words))
    if not k:
        return words
    n = len(words) - k + 1
    h = words[:n].copy()
    for i in range(1, k):
        h = h * np.uint64(_BASE) + words[i : i + n]
    return mix(h)


def edit_distance(a: np.ndarray, b: np.ndarray, limit: int) -> int:
    """Word edits between two sequences within a diagonal band, or ``limit + 1`` where there are more.

    Bit vectors hold the vertical steps of the band's cells; the band moves down one row a column.
    """
    if len(a) < len(b):
        a, b = b, a
    if len(a) - len(b) > limit:
        return limit + 1
    if len(b):
        differ = np.flatnonzero(a[: len(b)] != b)
        if not len(differ):
            return len(a) - len(b)
        head = differ[0]
        differ = np.flatnonzero(a[::-1][: len(b)] != b[::-1])
        tail = min(differ[0] if len(differ) else len(b), len(b) - head)
        a, b = a[head : len(a) - tail], b[head : len(b) - tail]
    if not len(b):
        return len(a)
    band = min(limit, len(a) - 1)
    if band < 1:
        return min(limit + 1, int(len(a) != len(b) or bool((a != b).any())))
    width = 2 * band + 2
    full, top = (1 << width) - 1, 1 << (width - 1)
    rows: dict[int, int] = {}
    for i, w in enumerate(a.tolist()):
        rows[w] = rows.get(w, 0) | 1 << i
    plus, minus, distance = full ^ ((1 << (width - band - 1)) - 1), 0, band
    low, mask = band + 1 - width, top >> 1
    for j, w in enumerate(b.tolist()):
        here = rows.get(w, 0)
        x = (here >> low if low >= 0 else here << -low) & full
        zero = (((x & plus) + plus) ^ plus | x | minus) & full
        up, down = minus | (full & ~(zero | plus)), zero & plus
        if j < len(a) - band:
            distance += not zero & top
        else:
            distance += bool(up & mask) - bool(down & mask)
            mask >>= 1
        plus, minus = down | (full & ~(zero >> 1 | up)), zero >> 1 & up
        low += 1
    return min(distance, limit + 1)
