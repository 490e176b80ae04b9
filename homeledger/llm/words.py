"""Hashes of the words and word shingles of many texts at once.

Words are runs of bytes other than space and ``\\t`` to ``\\r``; A-Z count as lower case. Every word gets a 64-bit
polynomial hash, computed for a whole block of texts with numpy instead of word by word.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np

#: Texts are joined into blocks of about this many bytes, so memory doesn't grow with the batch.
BLOCK_BYTES = 1 << 19
SHINGLE_WORDS = 5

_BASE = np.uint64(0x9E3779B97F4A7C17)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all bits of the result depend on all bits of the value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _byte_values() -> np.ndarray:
    """A random 64-bit value for each byte; upper and lower case letters share one, white space has 0."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))
    values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    values[[0x20, *range(0x09, 0x0E)]] = 0
    return values


_powers: list[np.ndarray] = []


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    if not _powers or len(_powers[0]) < n:
        size = max(n, BLOCK_BYTES + BLOCK_BYTES // 4)
        _powers[:] = [np.cumprod(np.full(size, b, dtype=np.uint64)) for b in (_BASE, _BASE_INVERSE)]
    return _powers[0][:n], _powers[1][:n]


def blocks(texts: Sequence[str | None]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (first text, last text + 1, word hashes, first word of each text, word starts, word ends) per block.

    The array of first words has one more entry, the number of words. Starts and ends are byte offsets from the start
    of the word's text. A missing text has no words.
    """
    first, size, held = 0, 0, []
    for i, text in enumerate(texts):
        data = text.encode("utf-8", "replace") if text else b""
        if held and size + len(data) > BLOCK_BYTES:
            yield (first, i, *_hash_words(held))
            first, size, held = i, 0, []
        held.append(data)
        size += len(data) + 1
    if held:
        yield (first, first + len(held), *_hash_words(held))


def _hash_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    data = np.frombuffer(b" ".join([*texts, b""]), dtype=np.uint8)
    text_starts = np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts])])
    values = _byte_values()[data]
    inside = np.concatenate([[False], values != 0, [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    powers, inverses = _powers_to(len(data) + 1)
    values *= powers[: len(data)]
    sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(values, dtype=np.uint64)])
    hashes = mix((sums[ends] - sums[starts]) * inverses[starts] + (ends - starts).astype(np.uint64))
    first_words = np.searchsorted(starts, text_starts)
    offsets = np.repeat(text_starts[:-1], np.diff(first_words))
    return hashes, first_words, starts - offsets, ends - offsets


def runs(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash each run of ``n`` neighbouring words; the result is ``n - 1`` shorter."""
    if len(hashes) < n:
        return np.zeros(0, dtype=np.uint64)
    total = np.zeros(len(hashes) - n + 1, dtype=np.uint64)
    for i in range(n):
        total = total * _BASE + hashes[i : len(hashes) - n + 1 + i]
    return mix(total)


def shingles(texts: Sequence[str | None], n: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """Yield the hashes of the ``n``-word shingles of each text, in order and with repeats.

    A text of fewer words has its whole word sequence as one shingle; one without words has none.
    """
    for first, last, hashes, starts, _, _ in blocks(texts):
        of_block = runs(hashes, n)
        for i in range(last - first):
            a, b = starts[i], starts[i + 1]
            yield of_block[a : b - n + 1] if b - a >= n else runs(hashes[a:b], max(1, b - a))
