"""Words of many texts as 64-bit hashes, computed over whole blocks of bytes with numpy.

A word is a run of letters and digits, compared without case; every character
outside ASCII counts as a letter. Texts are handled in blocks of a few megabytes,
so memory does not depend on how many texts an Arrow batch holds. A text longer
than a block gets a block of its own and is still taken whole.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np

BLOCK_BYTES = 2 << 20
#: Lower-case letters and digits stay, A-Z become lower case, other ASCII bytes become spaces.
PLAIN = bytes(
    b if b >= 128 or chr(b).isalnum() and not 65 <= b <= 90 else b + 32 if 65 <= b <= 90 else 32
    for b in range(256)
)
_ODD = np.uint64(0x9E3779B97F4A7C15)
_BYTE_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)


def plain_bytes(text: str | None) -> bytes:
    """The text as UTF-8 in lower case with every separator a space; null is empty."""
    return (text or "").lower().encode("utf-8", "replace").translate(PLAIN)


def blocks(texts: Iterable[str | None], to_bytes: Callable[[str | None], bytes] = plain_bytes) -> Iterator[list[bytes]]:
    """The texts' bytes in runs of about ``BLOCK_BYTES``, at least one text each."""
    run, size = [], 0
    for text in texts:
        run.append(to_bytes(text))
        size += len(run[-1])
        if size >= BLOCK_BYTES:
            yield run
            run, size = [], 0
    if run:
        yield run


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the finaliser of splitmix64)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """``p**i`` and ``p**-i`` modulo 2**64 for i below ``n``."""
    base = np.full(n, _ODD, dtype=np.uint64)
    inverse = np.full(n, pow(int(_ODD), -1, 2**64), dtype=np.uint64)
    base[0] = inverse[0] = 1
    return np.multiply.accumulate(base), np.multiply.accumulate(inverse)


_CACHE: dict[str, tuple[np.ndarray, np.ndarray]] = {}


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span ``data[start:end]``."""
    if "powers" not in _CACHE or len(_CACHE["powers"][0]) < len(data):
        _CACHE["powers"] = _powers(max(len(data), BLOCK_BYTES + (1 << 17)))
    up, down = _CACHE["powers"]
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODES[data] * up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def word_hashes(run: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The word hashes of all texts of a block in order, and each text's number of words."""
    data = np.frombuffer(b" ".join([b"", *run, b""]), dtype=np.uint8)
    edges = np.diff((data != 32).astype(np.int8))
    starts = np.flatnonzero(edges == 1) + 1
    ends = np.flatnonzero(edges == -1) + 1
    lengths = np.fromiter((len(t) + 1 for t in run), dtype=np.int64, count=len(run))
    limits = np.searchsorted(starts, np.concatenate([[0], np.cumsum(lengths)]) + 1)
    return span_hashes(data, starts, ends), np.diff(limits)


def shingles(hashes: np.ndarray, counts: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``n`` words within a text, and each text's number of runs.

    A text of fewer than ``n`` words, but at least one, has a single run: all its words.
    """
    ends = np.cumsum(counts)
    starts = ends - counts
    padded = np.concatenate([hashes, np.zeros(n, dtype=np.uint64)])
    steps = mix(np.arange(1, n + 1, dtype=np.uint64)) | np.uint64(1)
    runs = np.zeros(len(hashes), dtype=np.uint64)
    for k in range(n):
        runs += padded[k : k + len(hashes)] * steps[k]
    room = np.repeat(ends, counts) - np.arange(len(hashes))
    keep = room >= n
    for i in np.flatnonzero((counts > 0) & (counts < n)):
        own = hashes[starts[i] : ends[i]]
        runs[starts[i]] = np.sum(own * steps[: len(own)], dtype=np.uint64)
        keep[starts[i]] = True
    sizes = np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))
    return mix(runs[keep]), sizes
