"""Executor-side shingling, MinHash signatures and sequential Bayesian pruning.

The pruning follows BayesLSH-Lite (Satuluri and Parthasarathy, 2012).
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash

N_HASHES = 256
HASHES_PER_BATCH = 32
# Only the low bits of each minimum are stored. Collisions can let extra pairs pass pruning but never drop a pair.
SIGNATURE_TYPE = np.dtype("<u2")
SKETCH_SCHEMA = "n_shingles bigint, digest binary, signature binary"

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLES_PER_STEP = 512


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH parameters and operations for near-duplicate detection.

    Text is split on ASCII whitespace, with A-Z lower-cased. Its shingle set contains the distinct
    sequences of ``shingle_words`` consecutive words; a shorter text forms a single shingle. Two texts
    are near duplicates if the Jaccard similarity of their sets is at least ``threshold``. The false
    negative rate at the threshold is about ``miss_probability``, budgeted equally between banding and
    pruning, and is much lower for more similar pairs.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_probability: float = 1e-5
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.threshold <= 1
            or not 0 < self.miss_probability < 1
        ):
            raise ValueError(
                "shingles need a word, and the threshold and miss probability must lie between 0 and 1"
            )
        if not self.rows_per_band:
            raise ValueError(
                f"{N_HASHES} hashes cannot reach this miss probability at so low a threshold"
            )

    @cached_property
    def rows_per_band(self) -> int:
        """The largest band size that meets the false negative budget. Larger bands produce fewer candidates."""
        miss_rates = {
            rows: (1 - self.threshold**rows) ** (N_HASHES // rows)
            for rows in range(1, N_HASHES + 1)
        }
        return max(
            (
                rows
                for rows in miss_rates
                if miss_rates[rows] <= self.miss_probability / 2
            ),
            default=0,
        )

    @property
    def n_bands(self) -> int:
        return N_HASHES // self.rows_per_band

    @cached_property
    def least_matches(self) -> list[int]:
        """The minimum cumulative number of matching hashes needed to pass pruning after each batch.

        Under a uniform prior, the similarity after ``m`` matches in ``n`` hashes has posterior
        Beta(m + 1, n - m + 1), whose mass above ``t`` equals the CDF of Binomial(n + 1, t) at ``m``.
        """
        t = self.threshold
        hash_counts = range(HASHES_PER_BATCH, N_HASHES + 1, HASHES_PER_BATCH)
        epsilon = self.miss_probability / 2 / len(hash_counts)
        pmfs = (
            [math.comb(n + 1, m) * t**m * (1 - t) ** (n + 1 - m) for m in range(n)]
            for n in hash_counts
        )
        return [sum(cdf < epsilon for cdf in accumulate(pmf)) for pmf in pmfs]

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the text's full shingle set as sorted 64-bit hashes."""
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        hashes = word_hashes
        for offset in range(1, min(self.shingle_words, len(word_hashes))):
            hashes = (hashes[:-1] ^ hashes[:-1] >> 29) * _HASH_MULTIPLIER + word_hashes[
                offset:
            ]
        hashes = np.sort(hashes)
        return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        multipliers, addends = self._permutations
        values = shingles.astype(np.uint32)[:, None]
        min_hashes = np.full(N_HASHES, np.iinfo(np.uint32).max, np.uint32)
        for start in range(0, len(values), _SHINGLES_PER_STEP):
            permuted = values[start : start + _SHINGLES_PER_STEP] * multipliers
            permuted += addends
            np.minimum(min_hashes, permuted.min(axis=0), out=min_hashes)
        return min_hashes.astype(SIGNATURE_TYPE)

    def sketch(self, texts: pa.Array) -> list[tuple]:
        """Compute the :data:`SKETCH_SCHEMA` columns. Identical shingle sets have identical digests."""
        shingle_sets = map(self.shingles, texts.cast(pa.binary()).to_pylist())
        return list(
            zip(
                *[
                    (len(s), xxhash.xxh3_128_digest(s), self.signature(s).tobytes())
                    for s in shingle_sets
                ]
            )
        )

    def survivors(
        self,
        signature: np.ndarray,
        other_signatures: np.ndarray,
        candidates: np.ndarray,
    ) -> np.ndarray:
        """Return the ``candidates`` (row indices into ``other_signatures``) that pass pruning, best match first."""
        matches = np.zeros(len(candidates), np.int64)
        for batch, min_matches in enumerate(self.least_matches):
            if not len(candidates):
                break
            columns = slice(batch * HASHES_PER_BATCH, (batch + 1) * HASHES_PER_BATCH)
            matches += (
                other_signatures[candidates, columns] == signature[columns]
            ).sum(axis=1)
            keep_mask = matches >= min_matches
            candidates = candidates[keep_mask]
            matches = matches[keep_mask]
        return candidates[np.argsort(-matches)]

    def collide_before(
        self, band: int, signature: np.ndarray, other_signatures: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the ``other_signatures`` that share an LSH bucket with ``signature`` in an earlier band."""
        matches = (
            other_signatures[:, : band * self.rows_per_band]
            == signature[: band * self.rows_per_band]
        )
        return (
            matches.reshape(len(other_signatures), band, self.rows_per_band)
            .all(axis=2)
            .any(axis=1)
        )

    def are_linked(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether two shingle sets meet the Jaccard threshold, using exact integer arithmetic."""
        intersection = len(np.intersect1d(left, right, assume_unique=True))
        union = len(left) + len(right) - intersection
        return (
            intersection > 0
            and intersection * self._ratio.denominator >= union * self._ratio.numerator
        )

    @cached_property
    def _ratio(self) -> Fraction:
        return Fraction(str(self.threshold))

    @cached_property
    def _permutations(self) -> tuple[np.ndarray, np.ndarray]:
        multipliers, addends = np.random.default_rng(self.seed).integers(
            1 << 32, size=(2, N_HASHES), dtype=np.uint32
        )
        return multipliers | 1, addends
