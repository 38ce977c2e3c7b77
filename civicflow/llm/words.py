"""Words of many texts at once, as arrays of stable 64-bit hashes.

A word is a run of bytes other than blank, tab, line feed, vertical tab, form
feed and carriage return. Hashes depend on the bytes alone, so they agree
between Python processes and machines.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: The same words as a regular expression for Spark's own functions.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

#: Bytes of text that one group of documents holds, unless one text is longer.
GROUP_BYTES = 1 << 20
#: Bytes of text whose words are hashed at once, unless one word is longer.
_STRETCH_BYTES = 1 << 18

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_BYTE = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _base_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse modulo 2**64."""
    if len(_powers[0]) < n:
        for i, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            steps = np.full(max(n, 2 * _STRETCH_BYTES), base, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps)
    return _powers[0][:n], _powers[1][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of each 64-bit value over the whole value."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@dataclass
class Words:
    """Words of a list of texts, in order.

    ``data`` is all texts with a line feed around each; ``starts`` and ``ends``
    are the words' bytes in it, ``doc`` the text each belongs to, and
    ``bounds`` the first byte of each text, then the end.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    doc: np.ndarray
    bounds: np.ndarray

    @property
    def first(self) -> np.ndarray:
        """Index of each text's first word, then the number of words."""
        return np.searchsorted(self.doc, np.arange(len(self.bounds)))

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Start and hash of every run of ``width`` words inside one text."""
        n = len(self.hashes) - width + 1
        if n <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        at = np.flatnonzero(self.doc[:n] == self.doc[width - 1 :])
        power, inverse = _base_powers(len(self.hashes))
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.hashes * power)])
        return at, mix((total[at + width] - total[at]) * inverse[at])


def _word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the words' bytes, found stretch by stretch, as sums over all ``data`` take many times its size."""
    hashes = np.empty(len(starts), np.uint64)
    a = 0
    while a < len(starts):
        b = max(a + 1, int(np.searchsorted(ends, starts[a] + _STRETCH_BYTES)))
        low = starts[a] - 1
        part = data[low : ends[b - 1]]
        power, inverse = _base_powers(len(part))
        total = np.cumsum(_BYTE[part] * power)
        hashes[a:b] = mix((total[ends[a:b] - 1 - low] - total[starts[a:b] - 1 - low]) * inverse[starts[a:b] - low])
        a = b
    return hashes


def words_of(texts: list[bytes]) -> Words:
    """Find and hash the words of all ``texts``."""
    data = np.frombuffer(b"\n" + b"\n".join(texts) + b"\n", np.uint8)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    bounds = np.concatenate([np.ones(1, np.int64), 1 + np.cumsum(lengths)])
    space = _SPACE[data]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    starts, ends = edges[0::2], edges[1::2]
    hashes = _word_hashes(data, starts, ends)
    doc = np.searchsorted(bounds, starts, "right") - 1
    return Words(data, starts, ends, hashes, doc, bounds)


def covered(starts: np.ndarray, width: int, n: int) -> np.ndarray:
    """Which of ``n`` positions lie in a window of ``width`` from one of ``starts``."""
    step = np.bincount(starts, minlength=n + width) - np.bincount(starts + width, minlength=n + width)[: n + width]
    return np.cumsum(step)[:n] > 0


def doc_groups(
    batches: Iterable[pa.RecordBatch], size: int = GROUP_BYTES
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Cut batches whose last column is text into groups of about ``size`` bytes.

    Yields the rows and their texts as UTF-8; a null text is empty.
    """
    for batch in batches:
        column = batch.column(batch.num_columns - 1)
        start = held = 0
        for i, length in enumerate(pc.fill_null(pc.binary_length(column), 0).to_pylist()):
            if held and held + length > size:
                yield batch.slice(start, i - start), _utf8(column.slice(start, i - start))
                start, held = i, 0
            held += length + 1
        if start < batch.num_rows:
            yield batch.slice(start), _utf8(column.slice(start))


def _utf8(texts: pa.Array) -> list[bytes]:
    return [t or b"" for t in texts.cast(pa.binary()).to_pylist()]
