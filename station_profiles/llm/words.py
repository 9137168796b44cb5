"""White-space separated words of a text, as bytes with A-Z lower-cased."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import xxhash


def lower_words(text: str | None) -> list[bytes]:
    """Runs of ``[^\\x20\\x09-\\x0D]`` in a text; a missing text has none.

    ``bytes.lower`` and ``bytes.split`` touch ASCII letters and ASCII white
    space only, so every other character stays part of its word."""
    return text.encode("utf-8", "surrogatepass").lower().split() if text else []


def word_codes(words: Sequence[bytes]) -> np.ndarray:
    """A 64-bit code per word, equal on every machine."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mix(codes: np.ndarray) -> np.ndarray:
    """Scramble 64-bit codes one to one, so that any bits of them can be used."""
    x = codes ^ (codes >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingle_codes(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct codes of the runs of ``size`` words in a text.  A text
    of fewer words is one run; a text without words has none."""
    codes = word_codes(lower_words(text))
    if not len(codes):
        return codes
    rows = max(len(codes) - size + 1, 1)
    run = np.full(rows, min(len(codes), size), np.uint64)
    for i in range(min(size, len(codes))):
        run = mix(run * np.uint64(0x9E3779B97F4A7C15) + codes[i : i + rows])
    return np.unique(run)
