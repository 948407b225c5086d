"""Words of many texts at once, as 64-bit hashes computed by NumPy over the bytes of an Arrow column.

A text is never turned into Python strings: its bytes are classified by a
256-entry table, runs of word bytes become words, and each word and each run
of k words gets a hash from prefix sums, so a window of 35 words costs as much
as one of 5. All hashes are positional sums of random 64-bit values, mixed at
the end; equal words have equal hashes in every task and every run.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at a time; a longer text is handled alone.
SLICE_BYTES = 1 << 19

_MULTIPLIER = 0x9E3779B97F4A7C15
_WINDOW_MULTIPLIERS = (0xD1342543DE82EF95, 0xAF251AF3B0F025B5)
_BYTE_VALUES = np.random.default_rng(20240229).integers(0, 1 << 64, 256, dtype=np.uint64)
_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}

_WHITE = np.zeros(256, dtype=bool)
_WHITE[[0x20, *range(0x09, 0x0E)]] = True
_NOT_ALNUM = np.ones(256, dtype=bool)
_NOT_ALNUM[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32


@dataclass(frozen=True)
class WordRule:
    """Which bytes separate words, and the byte that each byte counts as."""

    separator: np.ndarray
    folded: np.ndarray | None


#: Runs without ASCII white space, unchanged.
PLAIN = WordRule(_WHITE, None)
#: Runs without ASCII white space, A-Z as a-z.
FOLDED = WordRule(_WHITE, _LOWER)
#: Runs of digits, letters a-z (A-Z folded to them) and non-ASCII characters.
ALNUM = WordRule(_NOT_ALNUM[_LOWER], _LOWER)


def _powers(multiplier: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of an odd multiplier and of its inverse, modulo 2**64."""
    have = _POWERS.get(multiplier)
    if have is None or len(have[0]) < n:
        size = max(n, 1 << 16)
        out = []
        for base in (multiplier, pow(multiplier, -1, 1 << 64)):
            p = np.full(size, base, dtype=np.uint64)
            p[0] = 1
            out.append(np.multiply.accumulate(p))
        have = _POWERS[multiplier] = (out[0], out[1])
    return have


def mix(h: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values whose output bits all depend on all input bits."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


@dataclass
class Words:
    """Words of consecutive texts: word i is ``data[starts[i]:ends[i]]``; text d has words ``bounds[d]:bounds[d + 1]``."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    hashes: np.ndarray

    def windows(self, k: int, stream: int = 0) -> np.ndarray:
        """Hash of the k words from each word on; only those at ``window_starts(k)`` lie in one text."""
        n = len(self.hashes)
        if n < k:
            return np.empty(0, dtype=np.uint64)
        power, inverse = _powers(_WINDOW_MULTIPLIERS[stream], n)
        total = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(self.hashes * power[:n], out=total[1:])
        return mix((total[k:] - total[:-k]) * inverse[: n - k + 1])

    def window_starts(self, k: int) -> np.ndarray:
        """Positions at which k consecutive words of one text start."""
        ok = np.zeros(len(self.hashes) + 1, dtype=np.int8)
        last = self.bounds[1:] - k + 1
        has = last > self.bounds[:-1]
        np.add.at(ok, self.bounds[:-1][has], 1)
        np.add.at(ok, last[has], -1)
        return np.flatnonzero(np.cumsum(ok[:-1], dtype=np.int8))

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """Index of the text that holds each word position."""
        return np.searchsorted(self.bounds, positions, side="right") - 1


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``slice_bytes`` of text each."""
    n = len(texts)
    if n == 0:
        return
    size = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    ends = np.cumsum(size)
    start = 0
    while start < n:
        base = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, base + slice_bytes, side="right")))
        yield start, min(stop, n)
        start = stop


def find_words(texts: pa.Array, rule: WordRule) -> Words:
    """The words of each text of an Arrow string column; a null text has none."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    low, high = int(offsets[0]), int(offsets[-1])
    data = np.frombuffer(data, dtype=np.uint8)[low:high] if data is not None else np.empty(0, dtype=np.uint8)
    offsets = offsets - low
    inside = np.zeros(len(data) + 2, dtype=bool)
    np.logical_not(rule.separator[data], out=inside[1:-1])
    here = inside[1:-1]
    begins = here & ~inside[:-2]
    stops = here & ~inside[2:]
    edge = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[edge] = here[edge]
    edge = offsets[1:][offsets[:-1] < offsets[1:]] - 1
    stops[edge] = here[edge]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    power, inverse = _powers(_MULTIPLIER, len(data) + 1)
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    values = _BYTE_VALUES if rule.folded is None else _BYTE_VALUES[rule.folded]
    np.cumsum(values[data] * power[:len(data)], out=total[1:])
    hashes = mix((total[ends] - total[starts]) * inverse[starts])
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets), hashes)
