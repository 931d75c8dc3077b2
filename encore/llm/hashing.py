"""Hashes of words and shingles for whole batches of texts at once, in numpy.

Words are runs of bytes other than ASCII white space (or other given separators), with A-Z
lower-cased.  Hashes are 64 bits wide and the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

U = np.uint64
#: About so many bytes of text are hashed at a time, so memory stays bounded for long texts.
BATCH_BYTES = 2_000_000

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers whose every output bit depends on every input bit."""
    x = (x ^ (x >> U(30))) * U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U(27))) * U(0x94D049BB133111EB)
    return x ^ (x >> U(31))


def keys(n: int, seed: int = 0) -> np.ndarray:
    """``n`` odd pseudo-random multipliers."""
    return mix(np.arange(1, n + 1, dtype=U) * U(0x9E3779B97F4A7C15) + U(seed)) | U(1)


_BYTES = keys(256, 7)[LOWER]
_PLACES = keys(4096, 11)


def batches(texts: Iterable[str | None], most: int = BATCH_BYTES) -> Iterator[list[bytes]]:
    """The texts as bytes, null as empty, in lists of about ``most`` bytes or one longer text."""
    group, size = [], 0
    for text in texts:
        data = text.encode("utf-8", "surrogatepass") if isinstance(text, str) else b""
        if group and size + len(data) > most:
            yield group
            group, size = [], 0
        group.append(data)
        size += len(data) + 1
    if group:
        yield group


def word_hashes(texts: list[bytes], separators: np.ndarray = SPACE,
                prefix: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the offsets at which each text's words begin (one more at the end).

    With ``prefix``, only so many bytes at the start of each word count.
    """
    codes = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    gap = separators[codes]
    edges = np.flatnonzero(np.concatenate([~gap[:1], gap[1:] != gap[:-1]]))
    starts, ends = edges[::2], edges[1::2]
    lengths = np.fromiter((len(t) + 1 for t in texts), np.int64, len(texts))
    offsets = np.searchsorted(starts, np.concatenate([[0], np.cumsum(lengths)]))
    if not len(starts):
        return np.zeros(0, U), offsets
    size = ends - starts
    first = np.cumsum(size) - size
    place = np.arange(first[-1] + size[-1], dtype=np.int32) - np.repeat(first.astype(np.int32), size)
    longest = int(size.max())
    letters = _BYTES[codes[~gap]] * (_PLACES if longest <= len(_PLACES) else keys(longest, 11))[place]
    if prefix is not None:
        letters[place >= prefix] = 0
        size = np.minimum(size, prefix)
    return mix(np.add.reduceat(letters, first) + size.astype(U)), offsets


def shingle_hashes(words: np.ndarray, offsets: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its ``width``-word shingles.

    A text with fewer words has its whole sequence as one shingle; without words it has none.
    """
    factor = keys(width, 13)
    rolled = np.zeros(max(0, len(words) - width + 1), U)
    for k in range(width):
        rolled += words[k:k + len(rolled)] * factor[k]
    rolled = mix(rolled)
    for a, b in zip(offsets[:-1], offsets[1:], strict=True):
        if b - a >= width:
            yield np.unique(rolled[a:b - width + 1])
        elif b > a:
            yield mix((words[a:b] * factor[:b - a]).sum(keepdims=True) + U(b - a))
        else:
            yield rolled[:0]
