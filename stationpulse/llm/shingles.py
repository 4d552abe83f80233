"""Hashes of word sequences, computed for many documents at once in numpy.

Words are the runs of bytes other than space and ``\\x09``-``\\x0d`` in the UTF-8
text, which is how ``bytes.split`` cuts them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_RNG = np.random.default_rng(20240229)
#: A random 64-bit value for each byte, so that hashes don't depend on byte order or parity.
_BYTE = _RNG.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
#: Bytes of text hashed together; a longer document forms a chunk of its own.
_CHUNK = 1 << 19


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


class WordHashes:
    """The words of several documents in one buffer, with hashes of any run of them."""

    _powers = np.ones(1, np.uint64)
    _inverses = np.ones(1, np.uint64)

    def __init__(self, documents: list[list[bytes]]):
        self.counts = np.array([len(w) for w in documents], np.int64)
        self.first = np.concatenate(([0], np.cumsum(self.counts)))
        data = np.frombuffer(b" ".join(b" ".join(w) for w in documents if w) + b" ", np.uint8)
        self._ends = np.flatnonzero(data == 32) if self.first[-1] else np.zeros(0, np.int64)
        self._starts = np.concatenate(([0], self._ends[:-1] + 1)) if len(self._ends) else self._ends
        if len(WordHashes._powers) < len(data):
            for name, base in (("_powers", _BASE), ("_inverses", _INVERSE)):
                steps = np.full(max(len(data), 2 * _CHUNK), base, np.uint64)
                steps[0] = 1
                setattr(WordHashes, name, np.multiply.accumulate(steps))
        self._sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTE[data] * self._powers[: len(data)], dtype=np.uint64)))

    def runs(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """Hashes of the words ``start`` to ``stop - 1``, equal for equal word sequences."""
        a, b = self._starts[start], self._ends[stop - 1]
        return _mix((self._sums[b] - self._sums[a]) * self._inverses[a])


def chunks(texts, fold_case: bool) -> Iterator[tuple[int, list[list[bytes]]]]:
    """Yield ``(position of the first text, words of each text)`` for texts of about half a megabyte."""
    at, size, held = 0, 0, []
    for i, text in enumerate(texts):
        data = text.encode("utf-8", "surrogatepass") if isinstance(text, str) else b""
        words = (data.lower() if fold_case else data).split()  # bytes.lower changes A-Z only
        if held and size + len(data) > _CHUNK:
            yield at, held
            at, size, held = i, 0, []
        held.append(words)
        size += len(data)
    if held:
        yield at, held
