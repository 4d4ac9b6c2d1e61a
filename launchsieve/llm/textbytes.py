"""Vectorised byte and word access to Arrow text batches.

Tasks work on the UTF-8 bytes of many documents at once. Slices bound the
memory of the numpy arrays; one document is never cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
_RNG = np.random.default_rng(20240229)
_BYTE_CODES = _RNG.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C13
_INVERSE = pow(_BASE, -1, 1 << 64)


def _separators(*ranges: tuple[int, int]) -> np.ndarray:
    table = np.ones(256, bool)
    for low, high in ranges:
        table[low : high + 1] = False
    return table


#: True for bytes that belong to a word: everything but space and \t \n \v \f \r.
WORD_BYTES = _separators((0x20, 0x20), (0x09, 0x0D))
#: Maps A-Z to a-z and leaves all other bytes alone.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


class Slice(NamedTuple):
    """Bytes of the documents ``first`` .. ``last`` - 1 of a batch; document i is data[offsets[i]:offsets[i + 1]]."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Words of a slice in order: document index, start and end byte, 64-bit hash."""

    doc: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Slice]:
    """The batch in runs of whole documents of about ``limit`` bytes; a null text counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        last = min(last, len(texts), first + 60_000)
        yield Slice(first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


@lru_cache(4)
def _powers(base: int, length: int) -> np.ndarray:
    out = np.ones(length, np.uint64)
    done = 1
    while done < length:
        more = min(done, length - done)
        out[done : done + more] = out[:more] * np.uint64(pow(base, done, 1 << 64))
        done += more
    return out


def mix(x: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit permutation of x."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def rolling(data: np.ndarray) -> np.ndarray:
    """Running polynomial sums; ``span_hash`` turns any two of them into the hash of the bytes between."""
    room = 1 << max(21, int(len(data)).bit_length())
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * _powers(_BASE, room)[: len(data)], out=out[1:])
    return out


def span_hash(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte ranges start .. end - 1: equal content gives equal hashes wherever it stands."""
    room = 1 << max(21, int(len(sums) - 1).bit_length())
    return mix((sums[end] - sums[start]) * _powers(_INVERSE, room + 1)[start])


def words(part: Slice, table: np.ndarray = WORD_BYTES) -> Words:
    """Words (maximal runs of bytes that ``table`` allows) of each document, hashed with A-Z lower-cased."""
    data, offsets = part.data, part.offsets
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = table[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    start = np.flatnonzero(inside[1:] & (~inside[:-1] | edge)[: len(data) + 1])
    end = np.flatnonzero(inside[:-1] & (~inside[1:] | edge)[: len(data) + 1])
    doc = np.searchsorted(offsets, start, "right") - 1
    return Words(doc, start, end, span_hash(rolling(LOWER[data]), start, end))


def shingles(found: Words, documents: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(document index, hash) of every run of ``size`` words; a shorter document gives its whole word sequence as one."""
    count = np.bincount(found.doc, minlength=documents)
    first = np.concatenate([[0], np.cumsum(count)[:-1]])
    h, n = found.hash, len(found.hash)
    usable = max(0, n - size + 1)
    out = np.zeros(usable, np.uint64)
    for k in range(size):
        out = mix(out * np.uint64(3) + h[k : k + usable] + np.uint64(size))
    doc = found.doc[:usable]
    whole = np.arange(usable) + size <= (first + count)[doc]
    short = np.flatnonzero((count > 0) & (count < size))
    extra = np.zeros(len(short), np.uint64)
    for k in range(size - 1):
        on = k < count[short]
        extra[on] = mix(extra[on] * np.uint64(3) + h[(first[short] + k)[on]] + count[short][on].astype(np.uint64))
    return np.concatenate([doc[whole], short]), np.concatenate([out[whole], extra])
