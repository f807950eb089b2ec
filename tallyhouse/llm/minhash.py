"""MinHash signatures of shingle sets, and their LSH banding parameters."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import substring, xxhash64

from tallyhouse.llm.words import mix64, segment_sums, split_on_whitespace

SKETCH_FIELDS = "size: bigint, digest: binary, signature: binary"

# A signature keeps 16 bits of each MinHash value. Collisions add a few false positives but never false negatives.
SIGNATURE_TYPE = np.dtype("<u2")


def permute_hashes(hashes: np.ndarray, num_permutations: int) -> Iterator[np.ndarray]:
    """Yield ``hashes`` under ``num_permutations`` universal functions ``a * x + b`` modulo 2^64, reusing one array."""
    seeds = mix64(np.arange(1, 2 * num_permutations + 1, dtype=np.uint64)).reshape(
        num_permutations, 2
    )
    permuted = np.empty_like(hashes)
    for multiplier, increment in seeds:
        np.multiply(hashes, multiplier | np.uint64(1), out=permuted)
        yield np.add(permuted, increment, out=permuted)


@dataclass(frozen=True)
class LshBanding:
    """A similarity threshold, and the LSH band layout that finds the pairs meeting it.

    Texts are similar if the Jaccard similarity of their sets of ``shingle_words``-word shingles is at least
    ``percent``. A pair exactly at that threshold shares no band with probability at most ``max_miss``, and fails the
    signature test with at most the same probability. More ``rows`` per band cost more hashing and give fewer false
    positives.
    """

    shingle_words: int = 5
    percent: int = 80
    rows: int = 6
    max_miss: float = 1e-6

    def __post_init__(self):
        if not (
            0 < self.percent <= 100
            and 0 < self.max_miss < 1
            and self.rows > 0
            and self.shingle_words > 0
        ):
            raise ValueError(f"Out of range: {self}")

    @property
    def bands(self) -> int:
        """The minimum number of bands that keeps the false negative rate within ``max_miss``."""
        return trials_needed((self.percent / 100) ** self.rows, self.max_miss)

    @property
    def length(self) -> int:
        """The number of MinHash values in a signature."""
        return self.bands * self.rows

    @property
    def min_agreement(self) -> int:
        """The minimum number of matching MinHash values for a pair to qualify for an exact comparison."""
        binomial_pmf = np.polynomial.polynomial.polypow(
            [1 - self.percent / 100, self.percent / 100], self.length
        )
        return int(np.searchsorted(np.cumsum(binomial_pmf), self.max_miss))

    def bucket(self, signature: Column, band: Column) -> Column:
        """Hash one band of a signature to its LSH bucket."""
        band_bytes = self.rows * SIGNATURE_TYPE.itemsize
        return xxhash64(band, substring(signature, band * band_bytes + 1, band_bytes))

    def sketch(self, texts: pa.Array) -> dict[str, pa.Array]:
        """Compute the ``size``, 128-bit ``digest`` and MinHash ``signature`` of each text's shingle set."""
        sets = split_on_whitespace(texts).shingles(self.shingle_words).distinct()
        non_empty = sets.sizes > 0
        starts = sets.offsets[:-1][non_empty]
        minima = np.array(
            [
                np.minimum.reduceat(values, starts)
                for values in permute_hashes(sets.hashes, self.length)
            ]
        )
        signatures = np.zeros((len(texts), self.length), dtype=SIGNATURE_TYPE)
        signatures[non_empty] = mix64(minima).T
        digests = np.column_stack(
            [
                segment_sums(values, sets.offsets)
                for values in (sets.hashes, mix64(sets.hashes))
            ]
        )
        return {
            "size": pa.array(sets.sizes),
            "digest": _as_binary(digests),
            "signature": _as_binary(signatures),
        }


def trials_needed(success_probability: float, max_miss: float) -> int:
    """Return how many independent trials keep the probability that all of them fail within ``max_miss``."""
    return (
        1
        if success_probability >= 1
        else math.ceil(math.log(max_miss) / math.log1p(-success_probability))
    )


def _as_binary(matrix: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in matrix], pa.binary())
