"""Words of UTF-8 texts and 64-bit hashes of word sequences."""

from __future__ import annotations

import numpy as np
import xxhash

_WORD_BYTES = set(b"0123456789abcdefghijklmnopqrstuvwxyz") | set(range(128, 256))
_OTHERS_TO_SPACE = bytes(b if b in _WORD_BYTES else 32 for b in range(256))

#: Odd multiplier of the polynomial hashes, and its inverse modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def plain_words(text: bytes) -> list[bytes]:
    """Runs of ASCII letters (lower-cased), digits and non-ASCII characters."""
    return text.lower().translate(_OTHERS_TO_SPACE).split()


def spaced_words(text: bytes) -> list[bytes]:
    """Runs of anything but ASCII white space."""
    return text.split()


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    if n:
        out[0] = 1
    return np.multiply.accumulate(out)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def sequence_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` consecutive words, from the words' hashes; empty if there are fewer."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    if length <= 4:
        out = hashes[:n].copy()
        for k in range(1, length):
            out = out * np.uint64(_BASE) + hashes[k : n + k]
        return mixed(out)
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * _powers(_BASE, len(hashes)), out=sums[1:])
    return mixed((sums[length:] - sums[:-length]) * _powers(_INVERSE, n))
