"""Words and hashes of document texts, shared by the operators that run in tasks."""

from __future__ import annotations

import numpy as np
import xxhash

from courtlens.functions.tasks import ship_with_tasks

ship_with_tasks(__name__)

_STEP = np.uint64(0x9E3779B97F4A7C15)


def split_words(text: str | None, lower: bool = False) -> list[bytes]:
    """UTF-8 words between ASCII white space; ``lower`` folds A-Z only."""
    data = (text or "").encode("utf-8", "surrogatepass")
    return (data.lower() if lower else data).split()


def hash_words(words: list[bytes], seed: int = 0) -> np.ndarray:
    """One 64-bit hash per word."""
    if seed:
        return np.fromiter((xxhash.xxh3_64_intdigest(w, seed) for w in words), np.uint64, len(words))
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def hash_runs(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive word hashes (none if there are fewer).

    Built by doubling, so a run of 20 costs five vector steps rather than 20.
    """
    n = len(words) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out, done, block, width = None, 0, words, 1
    rest = size
    while rest:
        if rest & 1:
            part = block[done : done + n]
            out = mix(part) if out is None else mix(out * _STEP + part)
            done += width
        rest >>= 1
        if rest:
            block = mix(block[:-width] * _STEP + block[width:])
            width *= 2
    return out


def signed(x: np.ndarray) -> np.ndarray:
    """The same 64 bits as signed integers, the type Spark stores."""
    return x.view(np.int64)
