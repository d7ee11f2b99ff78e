"""Vectorized shingling and MinHash signatures for near-duplicate detection."""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa

from labtally.llm.ragged import lengths_to_offsets, concat_ranges, mix64, segment_sums
from labtally.llm.texts import tokenize_lowercase, slice_by_bytes, unpack_texts

SKETCH_COLUMNS = "n_shingles long, set_sum long, set_check long, signature binary"
MINHASH_DTYPE = np.dtype("<u2")


@dataclass(frozen=True)
class MinHash:
    """MinHash and locality-sensitive hashing (LSH) parameters for near-duplicate detection.

    Two texts are near duplicates if their sets of ``shingle_words``-word shingles have a Jaccard
    similarity of at least ``threshold``. The LSH bands and the minimum signature agreement are derived
    from ``miss_chance``, which bounds each filter's false negative rate for pairs exactly at the
    threshold. The rate is much lower for more similar pairs.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    hashes: int = 256
    miss_chance: float = 1e-5
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.threshold <= 1
            or not 0 < self.miss_chance < 1
        ):
            raise ValueError(
                "shingles need a word, and the threshold and miss chance must lie between 0 and 1"
            )
        if self._bands_needed(1) > self.hashes:
            raise ValueError(
                f"{self.hashes} hashes are too few for a threshold of {self.threshold}"
            )

    @cached_property
    def exact_threshold(self) -> Fraction:
        """The threshold as a fraction, so that rounding can't exclude pairs exactly at the threshold."""
        return Fraction(self.threshold).limit_denominator(1_000_000)

    @cached_property
    def band_width(self) -> int:
        """The largest number of hashes per band for which the required bands fit in the signature."""
        width = 1
        while (width + 1) * self._bands_needed(width + 1) <= self.hashes:
            width += 1
        return width

    @cached_property
    def bands(self) -> int:
        """The number of LSH bands. Each text is assigned to one bucket per band."""
        return self._bands_needed(self.band_width)

    @cached_property
    def least_agreement(self) -> int:
        """The minimum number of matching MinHash values for a pair to qualify for exact comparison."""
        n, p = self.hashes, self.threshold
        binomial_pmf = (
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
        )
        return next(
            k
            for k, cdf in enumerate(accumulate(binomial_pmf))
            if cdf > self.miss_chance
        )

    def sketch(self, texts: pa.Array) -> list:
        """Compute :data:`SKETCH_COLUMNS`: each shingle set's size, 128-bit fingerprint and MinHash signature.

        Signatures store 16 bits per value, and use universal multiply-add hash functions on 32-bit keys.
        """
        shingles, sizes = compute_shingle_sets(texts, self.shingle_words)
        offsets = lengths_to_offsets(sizes)
        keys = shingles >> 32
        starts = offsets[:-1][sizes > 0]
        hashed_keys = np.empty_like(keys)
        minhashes = np.empty((self.hashes, len(starts)), np.uint64)
        hash_params = np.random.default_rng(self.seed).integers(
            1 << 64, size=(self.hashes, 2), dtype=np.uint64
        )
        for minhash_row, (multiplier, increment) in zip(
            minhashes, hash_params, strict=True
        ):
            np.multiply(keys, multiplier, out=hashed_keys)
            hashed_keys += increment
            np.minimum.reduceat(hashed_keys, starts, out=minhash_row)

        signatures = np.zeros((len(texts), self.hashes), MINHASH_DTYPE)
        signatures[sizes > 0] = mix64(minhashes).T
        serialized = unpack_texts(
            signatures.ravel(),
            np.arange(len(texts) + 1) * self.hashes * MINHASH_DTYPE.itemsize,
        )
        fingerprint = [
            segment_sums(values, offsets).view(np.int64)
            for values in (shingles, mix64(shingles))
        ]
        return [sizes, *fingerprint, serialized.cast(pa.binary())]

    def sets(self, texts: pa.Array) -> list[pa.Array]:
        """Return a single column containing each text's distinct shingle hashes."""
        shingles, sizes = compute_shingle_sets(texts, self.shingle_words)
        return [
            pa.ListArray.from_arrays(lengths_to_offsets(sizes), shingles.view(np.int64))
        ]

    def band_keys(self, signatures: np.ndarray, num_bands: int) -> np.ndarray:
        """Hash the first ``num_bands`` bands of each signature into LSH bucket keys."""
        keys = np.zeros((len(signatures), num_bands), np.uint64)
        for position in range(self.band_width):
            keys = mix64(
                keys
                + signatures[
                    :, position : num_bands * self.band_width : self.band_width
                ]
            )
        return keys

    def _bands_needed(self, width: int) -> int:
        collision_prob = self.threshold**width
        return (
            1
            if collision_prob == 1
            else math.ceil(math.log(self.miss_chance) / math.log1p(-collision_prob))
        )


class ShingleSets:
    """Full shingle sets for a small group of texts, used to verify MinHash candidate pairs."""

    def __init__(self, texts: pa.Array, minhash: MinHash):
        chunk_results = [
            compute_shingle_sets(texts[chunk], minhash.shingle_words)
            for chunk in slice_by_bytes(texts)
        ]
        shingles, self._sizes = map(np.concatenate, zip(*chunk_results, strict=True))
        encoded = pa.array(shingles).dictionary_encode()
        self._shingles, self._bounds = encoded.indices.to_numpy(), lengths_to_offsets(
            self._sizes
        )
        self._marks = np.zeros(len(encoded.dictionary), bool)
        self._threshold = minhash.exact_threshold

    def similar(self, row: int, candidates: np.ndarray) -> np.ndarray:
        """Return the ``candidates`` whose Jaccard similarity to ``row`` meets the threshold, using integer arithmetic."""
        row_shingles = self._shingles[self._bounds[row] : self._bounds[row + 1]]
        sizes = self._sizes[candidates]
        self._marks[row_shingles] = True
        is_shared = self._marks.take(
            self._shingles[concat_ranges(self._bounds[candidates], sizes)]
        )
        self._marks[row_shingles] = False
        intersection_sizes = segment_sums(
            is_shared, lengths_to_offsets(sizes), np.int64
        )
        union_sizes = np.maximum(len(row_shingles) + sizes - intersection_sizes, 1)
        return candidates[
            intersection_sizes * self._threshold.denominator
            >= union_sizes * self._threshold.numerator
        ]


def compute_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct 64-bit shingle hashes in one flat array, and the count per text.

    A text with fewer than ``shingle_size`` words produces one shingle, and a text with no words produces none.
    """
    words = tokenize_lowercase(texts)
    word_counts = np.diff(words.bounds)
    shingle_counts = np.maximum(word_counts - shingle_size + 1, word_counts > 0)
    # Zero-pad each text so that a short text still forms one full shingle.
    text_starts = words.bounds[:-1] + shingle_size * np.arange(len(texts))
    padded_hashes = np.zeros(len(words.hashes) + shingle_size * len(texts), np.uint64)
    padded_hashes[concat_ranges(text_starts, word_counts)] = words.hashes

    shingle_starts = concat_ranges(text_starts, shingle_counts)
    offsets = lengths_to_offsets(shingle_counts)
    shingles = np.zeros(len(shingle_starts), np.uint64)
    for position in range(shingle_size):
        shingles = mix64(shingles + padded_hashes[position:][shingle_starts])
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first_occurrence = shingles != np.roll(shingles, 1)
    is_first_occurrence[offsets[:-1][shingle_counts > 0]] = True
    return shingles[is_first_occurrence], segment_sums(
        is_first_occurrence, offsets, np.int64
    )
