"""Shingling, MinHash LSH banding and odd sketches (Mitzenmacher, Pagh and Pham 2014).

An odd sketch flips one bit of a small bitmap for each MinHash sample. Samples shared by two texts
cancel in the XOR of their bitmaps, so its population count estimates how many samples differ. More
similar texts have fewer bit collisions, which makes the estimate more precise.
"""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import xxhash

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_SHINGLES_PER_BATCH = 256
# Sketch filter tolerance in standard deviations; the false negative rate is 1 in 3 million.
_SLACK = 5.0


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate settings: a Jaccard threshold of ``percent`` on ``shingle_words``-grams.

    With the defaults, LSH misses about 1 in 200,000 pairs at exactly 80% similarity.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 40
    band_samples: int = 6
    samples: int = 512
    sketch_bits: int = 1024

    def __post_init__(self) -> None:
        if self.bands * self.band_samples > self.samples or self.sketch_bits % 64:
            raise ValueError(
                "The bands must fit the samples, and a sketch be whole 64-bit words."
            )

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted, distinct 64-bit hashes of a UTF-8 text's shingles.

        Words are split on ASCII whitespace, and only A-Z is lowercased. A text shorter than
        ``shingle_words`` produces one shingle, and a text with no words produces none.
        """
        words = text.lower().split()
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
        )
        shingles = word_hashes
        for offset in range(1, min(self.shingle_words, len(words))):
            shingles = shingles[:-1] * _GOLDEN_RATIO + word_hashes[offset:]
        shingles.sort()
        return np.append(shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]])

    def summarise(self, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the LSH bucket for each band and the odd sketch as 64-bit words."""
        seeds = (shingles >> 32).astype(np.uint32) | 1
        minhashes = ~np.zeros(self.samples, np.uint32)
        for start in range(0, len(seeds), _SHINGLES_PER_BATCH):
            hashes = (
                seeds[start : start + _SHINGLES_PER_BATCH, None] * self._permutations
            )
            np.minimum(minhashes, hashes.min(axis=0), out=minhashes)
        samples = minhashes * self._sample_keys
        buckets = (
            samples[: self.bands * self.band_samples]
            .reshape(self.bands, -1)
            .sum(axis=1)
        )
        bit_indices = (samples >> 32).astype(np.intp) % self.sketch_bits
        parities = np.bincount(bit_indices, minlength=self.sketch_bits) & 1
        return buckets.view(np.int64), np.packbits(parities).view(np.int64)

    def is_near(self, a: np.ndarray, b: np.ndarray) -> bool:
        """Check the exact Jaccard similarity of two ``shingles`` results against the threshold."""
        if not len(a) or not len(b):
            return False
        intersection_size = np.count_nonzero(
            b.take(b.searchsorted(a), mode="clip") == a
        )
        return 100 * intersection_size >= self.percent * (
            len(a) + len(b) - intersection_size
        )

    def estimate(self, distances: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarity from the Hamming distances between sketches."""
        parity_bias = np.clip(1 - 2 * distances / self.sketch_bits, 1e-9, 1)
        return np.clip(
            1 + self.sketch_bits / (4 * self.samples) * np.log(parity_bias), 0, 1
        )

    @cached_property
    def max_differing_bits(self) -> int:
        """Maximum Hamming distance whose estimate is within the tolerance of the threshold."""
        threshold = self.percent / 100
        n_bits = self.sketch_bits
        load = 8 * self.samples * (1 - threshold) / n_bits
        collision_var = n_bits * (math.expm1(load) - load) / (4 * self.samples) ** 2
        lower_bound = threshold - _SLACK * math.sqrt(
            threshold * (1 - threshold) / self.samples + collision_var
        )
        return (
            int(np.count_nonzero(self.estimate(np.arange(n_bits + 1)) >= lower_bound))
            - 1
        )

    @cached_property
    def _sample_keys(self) -> np.ndarray:
        keys = [
            xxhash.xxh3_64_intdigest(b"sample", seed) | 1
            for seed in range(self.samples)
        ]
        return np.array(keys, np.uint64)

    @cached_property
    def _permutations(self) -> np.ndarray:
        """MinHash multipliers. Multiplying by an odd number permutes the odd 32-bit integers."""
        return (self._sample_keys >> 32).astype(np.uint32) | 1


def hamming_distances(sketch: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Return the Hamming distance between ``sketch`` and each row of ``others``."""
    return np.bitwise_count((sketch ^ others).view(np.uint64)).sum(axis=1)
