"""MinHash samples of a text's shingles, and the odd sketch that they fold into.

Every sample flips one bit of the sketch. Samples that two sketches have in common cancel in their
XOR, so its number of ones tells how many samples differ, most precisely where few do.
"""

from __future__ import annotations

from itertools import islice
from math import exp, sqrt

import numpy as np
from xxhash import xxh3_128_digest, xxh64_intdigest

BANDS, ROWS = 32, 5
SKETCH_BITS = 512
HASHES_AT_ONCE = 1024

_random = np.random.default_rng(42)
_factors, _shifts, _placing, _banding = _random.integers(0, 1 << 64, (4, BANDS * ROWS), dtype=np.uint64, endpoint=False)
_factors |= np.uint64(1)
_placing |= np.uint64(1)
_banding |= np.uint64(1)


def shingle_set(text: bytes | None, shingle_words: int) -> set[tuple[bytes, ...]]:
    """Distinct shingles of a UTF-8 text; all its words as one if they are fewer than a shingle has.

    Words are split at ASCII white space, with A-Z lower-cased.
    """
    words = (text or b"").lower().split()
    if len(words) <= shingle_words:
        return {tuple(words)} if words else set()
    return set(zip(*(islice(words, i, None) for i in range(shingle_words))))


def sketch(shingles: set[tuple[bytes, ...]]) -> tuple[bytes, np.ndarray, np.ndarray]:
    """Digest of a non-empty set, its bucket in every band, and its odd sketch as eight numbers."""
    hashes = np.fromiter((xxh64_intdigest(b" ".join(s)) for s in shingles), np.uint64, len(shingles))
    hashes.sort()
    samples = np.full(BANDS * ROWS, np.iinfo(np.uint64).max, dtype=np.uint64)
    for start in range(0, len(hashes), HASHES_AT_ONCE):
        part = np.multiply.outer(_factors, hashes[start : start + HASHES_AT_ONCE])
        part += _shifts[:, None]
        np.minimum(samples, part.min(axis=1), out=samples)
    buckets = (samples * _banding).reshape(BANDS, ROWS).sum(axis=1, dtype=np.uint64)
    places = (samples * _placing) >> np.uint64(64 - SKETCH_BITS.bit_length() + 1)
    flips = np.bincount(places.astype(np.int64), minlength=SKETCH_BITS) & 1
    bits = np.packbits(flips.astype(np.uint8), bitorder="little")
    return xxh3_128_digest(hashes.tobytes()), buckets.view(np.int64), bits.view(np.int64)


def expected_ones(similarity: float, deviations: float = 0) -> float:
    """Ones in the XOR of the sketches of two sets with this Jaccard similarity.

    ``deviations`` adds as many standard deviations: five let one in millions of such pairs exceed
    the result.
    """
    n = BANDS * ROWS
    changed = 2 * n * (1 - similarity)
    spread = exp(-2 * changed / SKETCH_BITS)
    # Differing samples vary binomially; two flips of one bit cancel, which varies by itself.
    variance = 4 * n * similarity * (1 - similarity) * spread**2 + 2 * changed**2 / SKETCH_BITS
    return SKETCH_BITS / 2 * (1 - spread) + deviations * sqrt(variance)
