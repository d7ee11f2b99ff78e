"""Learned 64-bit codes for vectors, and exact Hamming range search over them by multi-index hashing.

See Gong and Lazebnik, "Iterative Quantization" (2011), and Norouzi, Punjani and Fleet, "Fast Search in
Hamming Space with Multi-Index Hashing" (2012).
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

from labtally.llm.ragged import lengths_to_offsets, concat_ranges

CODE_BITS = 64
NUM_SUBSTRINGS = 4

_SUBSTRING_CARDINALITY = 1 << 16


@dataclass(frozen=True, eq=False)
class Quantizer:
    """Iterative quantization (ITQ) model that encodes a vector as its sign bits after centring and rotation."""

    centre: np.ndarray
    rotation: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, seed: int = 0, iterations: int = 30) -> Self:
        """Learn a rotation of the sample's principal components that minimizes binary quantization error."""
        centre = sample.mean(axis=0)
        normalized = (sample - centre) / (np.abs(sample).max() or 1)
        components = np.linalg.eigh(normalized.T @ normalized).eigenvectors[
            :, -CODE_BITS:
        ]
        projected = normalized @ components
        rotation = _nearest_rotation(
            np.random.default_rng(seed).normal(size=(projected.shape[1], CODE_BITS))
        )
        for _ in range(iterations):
            rotation = _nearest_rotation(projected.T @ np.sign(projected @ rotation))
        return cls(centre, components @ rotation)

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """Encode each row as an unsigned 64-bit code."""
        return (
            np.packbits((vectors - self.centre) @ self.rotation > 0, axis=1)
            .view(np.uint64)
            .ravel()
        )


class MultiIndex:
    """Index of binary codes with one lookup table per 16-bit substring.

    If two codes differ in at most ``r`` bits, then for some ``t`` their substrings at index ``t`` differ in at
    most ``(r - t) // 4``. Probing each table to that distance therefore finds every code within the radius. If
    a table has fewer keys than there are candidate values, only its existing keys are probed.
    """

    def __init__(self, codes: np.ndarray):
        self._codes = codes
        self._tables = [
            (
                np.argsort(values),
                lengths_to_offsets(
                    np.bincount(values, minlength=_SUBSTRING_CARDINALITY)
                ),
                np.unique(values),
            )
            for values in _split_codes(codes).T.astype(np.intp)
        ]
        popcounts = np.bitwise_count(np.arange(_SUBSTRING_CARDINALITY))
        self._flips = np.argsort(popcounts, kind="stable")
        self._flip_counts = np.sort(popcounts).astype(int)

    def within(self, code: np.uint64, radius: int) -> np.ndarray:
        """Return the row indices of codes within Hamming distance ``radius`` of ``code``, in ascending order."""
        matches = []
        for table_index, (value, (rows, offsets, keys)) in enumerate(
            zip(_split_codes(code)[0], self._tables, strict=True)
        ):
            probe_radius = (radius - table_index) // NUM_SUBSTRINGS
            masks = self._flips[
                : np.searchsorted(self._flip_counts, probe_radius, side="right")
            ]
            probes = (
                masks ^ value
                if len(masks) < len(keys)
                else keys[np.bitwise_count(keys ^ value) <= probe_radius]
            )
            hits = rows[
                concat_ranges(offsets[probes], offsets[probes + 1] - offsets[probes])
            ]
            matches.append(hits[np.bitwise_count(self._codes[hits] ^ code) <= radius])
        hits = np.sort(np.concatenate(matches))
        return hits[np.diff(hits, prepend=-1) > 0]


def _split_codes(codes: np.ndarray) -> np.ndarray:
    return np.atleast_1d(codes).view(np.uint16).reshape(-1, NUM_SUBSTRINGS)


def _nearest_rotation(matrix: np.ndarray) -> np.ndarray:
    u, _, vh = np.linalg.svd(matrix, full_matrices=False)
    return u @ vh
