"""Shingling, MinHash signatures, LSH bands and odd sketches (Mitzenmacher, Pagh and Pham).

An odd sketch flips one bit for each MinHash sample. Samples shared by two sets cancel in the XOR
of their sketches, so the Hamming distance depends only on the samples that differ. This makes the sketch
most accurate at high similarity, at one sixteenth the size of the signature.
"""

import math
from fractions import Fraction
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hearthline.llm.words import (
    hash_strings,
    lengths_to_offsets,
    mix64,
    tokenize_whitespace,
)

SAMPLES = 512
SKETCH_BITS = 1024
SKETCH_WORDS = SKETCH_BITS // 64

# A pair exactly at the threshold shares no band with probability at most FALSE_NEGATIVE_RATE. Its sketches
# are accepted up to TOLERANCE standard deviations above their expected distance.
FALSE_NEGATIVE_RATE = 1e-7
TOLERANCE = 6.0

# Maximum number of LSH bands. The largest band size that stays within this limit is used.
DEFAULT_BANDS = 64

# Number of shingles permuted per batch, sized to fit in the CPU cache.
SHINGLE_BATCH_SIZE = 256

# Each MinHash sample has a seed and an odd multiplier that defines a permutation of the 32-bit integers.
SEEDS = mix64(np.arange(1, SAMPLES + 1, dtype=np.uint64))
HASH_MULTIPLIERS = (SEEDS >> 32).astype(np.uint32) | 1


class Similarity(NamedTuple):
    """A minimum Jaccard ``threshold`` on ``width``-word shingles, with the derived LSH and sketch filter parameters."""

    width: int
    threshold: Fraction
    bands: int
    band_samples: int
    max_distance: int

    @classmethod
    def of(cls, width: int, threshold: float) -> Self:
        if width < 1 or not 0.25 <= threshold <= 1:
            raise ValueError(
                "shingles need a word, and odd sketches need a threshold between 0.25 and 1"
            )

        def count_required_bands(band_size: int) -> int:
            return math.ceil(
                math.log(FALSE_NEGATIVE_RATE)
                / math.log1p(-min(threshold**band_size, 1 - FALSE_NEGATIVE_RATE))
            )

        band_size = max(
            n
            for n in range(1, 33)
            if count_required_bands(n) <= min(DEFAULT_BANDS, SAMPLES // n)
        )
        one_bit_bias, two_bit_bias = (
            _parity_bias(threshold, n_bits) for n_bits in (1, 2)
        )
        variance = (
            SKETCH_BITS
            / 4
            * (1 + (SKETCH_BITS - 1) * two_bit_bias - SKETCH_BITS * one_bit_bias**2)
        )
        max_distance = SKETCH_BITS / 2 * (1 - one_bit_bias) + TOLERANCE * (
            math.sqrt(max(variance, 0)) + 1
        )
        return cls(
            width,
            Fraction(str(threshold)).limit_denominator(),
            count_required_bands(band_size),
            band_size,
            int(max_distance),
        )

    def reached(self, shared, union_size):
        """Check whether intersection size ``shared`` over ``union_size`` meets the threshold. Accepts arrays or columns."""
        return (
            shared * self.threshold.denominator >= union_size * self.threshold.numerator
        )


def _parity_bias(similarity: float, n_bits: int) -> float:
    """Return P(even) - P(odd) for the parity of ``n_bits`` bits of the XOR. Each differing sample flips two bits."""
    return (
        similarity + (1 - similarity) * (1 - 2 * n_bits / SKETCH_BITS) ** 2
    ) ** SAMPLES


def estimate_similarity(distances: np.ndarray) -> np.ndarray:
    """Estimate Jaccard similarity from the Hamming distances between sketches."""
    observed_bias = np.maximum(1 - 2 * distances / SKETCH_BITS, 0)
    mismatch_bias = (1 - 2 / SKETCH_BITS) ** 2
    return np.maximum(
        (observed_bias ** (1 / SAMPLES) - mismatch_bias) / (1 - mismatch_bias), 0
    )


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each text after ASCII lowercasing.

    A text with fewer than ``width`` words yields one shingle. Null texts and texts without words yield none.
    """
    words = tokenize_whitespace(pc.ascii_lower(texts))
    hashes = hash_strings(words.vocabulary)[words.codes]
    lengths = np.diff(words.offsets)
    # Zero-pad each text so that short texts still form a full shingle.
    offsets = lengths_to_offsets(lengths + width)
    padded = np.zeros(offsets[-1] + width, np.uint64)
    padded[np.arange(len(hashes)) + words.owners * width] = hashes
    shingles = np.zeros(offsets[-1], np.uint64)
    for shift in range(width):
        shingles = mix64(shingles + padded[shift : shift + len(shingles)])
    counts = np.maximum(lengths - width + 1, lengths > 0)
    return [
        _distinct(shingles[start : start + count])
        for start, count in zip(offsets[:-1], counts, strict=True)
    ]


def _distinct(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    return np.append(ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]])


def min_hashes(doc_shingles: list[np.ndarray]) -> np.ndarray:
    """Compute one MinHash signature per shingle set. Each sample hashes its seed with the minimum permuted shingle."""
    min_values = np.full((len(doc_shingles), SAMPLES), 2**32 - 1, np.uint32)
    for row, shingles in zip(min_values, doc_shingles, strict=True):
        hashes32 = shingles.astype(np.uint32)[:, None] | 1
        for start in range(0, len(hashes32), SHINGLE_BATCH_SIZE):
            np.minimum(
                row,
                (hashes32[start : start + SHINGLE_BATCH_SIZE] * HASH_MULTIPLIERS).min(
                    axis=0
                ),
                out=row,
            )
    return mix64(min_values + SEEDS)


def band_keys(signatures: np.ndarray, similarity: Similarity) -> np.ndarray:
    """Compute one row of signed LSH band keys per signature. Equal keys indicate equal samples in the same band."""
    banded = signatures[:, : similarity.bands * similarity.band_samples]
    return (
        banded.reshape(len(signatures), similarity.bands, similarity.band_samples)
        .sum(axis=2)
        .view(np.int64)
    )


def odd_sketches(signatures: np.ndarray) -> np.ndarray:
    """Compute one sketch per signature, packed into 64-bit words. A bit is set if an odd number of samples hash to it."""
    bit_indices = (signatures % SKETCH_BITS).astype(np.int64) + np.arange(
        len(signatures)
    )[:, None] * SKETCH_BITS
    parities = (
        np.bincount(
            bit_indices.ravel(), minlength=len(signatures) * SKETCH_BITS
        ).astype(np.uint8)
        & 1
    )
    return np.packbits(parities).view(np.uint64).reshape(-1, SKETCH_WORDS)


def sketch_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Compute the pairwise Hamming distances between the sketches in ``a`` and ``b``."""
    distances = np.zeros((len(a), len(b)), np.uint16)
    for word in range(SKETCH_WORDS):
        distances += np.bitwise_count(a[:, word, None] ^ b[:, word])
    return distances
