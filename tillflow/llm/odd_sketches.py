"""Per-text features for near-duplicate detection: shingles, MinHash LSH band keys and odd sketches.

An odd sketch flips one bit per MinHash sample. Samples shared by two texts cancel out in the XOR of their
sketches, so its popcount depends only on the samples that differ. A small sketch therefore gives accurate
estimates at the high similarities relevant to deduplication (Mitzenmacher, Pagh and Pham, 2014).
"""

import math
from dataclasses import dataclass

import numpy as np
from xxhash import xxh3_64_intdigest

NUM_PERMUTATIONS = 512
_SKETCH_LOG_BITS = 10
SKETCH_BITS = 1 << _SKETCH_LOG_BITS
_SHINGLES_PER_BATCH = 256
# The probability of underestimating a true match's similarity by this many standard deviations is below 1e-6.
_TOLERANCE_STDDEVS = 6.5

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PERMUTATION_IDS = np.arange(1, NUM_PERMUTATIONS + 1, dtype=np.uint64)


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> 32) * _HASH_MULTIPLIER
    values = (values ^ values >> 29) * _HASH_MULTIPLIER
    return values ^ values >> 32


_PERMUTATIONS = (_mix_bits(_PERMUTATION_IDS) | 1).astype(np.uint32)


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingling, similarity threshold and LSH settings for near-duplicate detection.

    Two texts match if the Jaccard similarity of their `shingle_words`-word shingles is at least `percent`%.
    Texts are split on ASCII whitespace, and only ASCII letters are lowercased. Banding uses as many rows
    per band as `max_bands` allows while keeping the false negative rate at the threshold within `miss_chance`.
    """

    shingle_words: int = 5
    percent: int = 80
    miss_chance: float = 1e-6
    max_bands: int = 40

    def __post_init__(self) -> None:
        self.banding()

    def banding(self) -> tuple[int, int]:
        """Return the number of LSH bands and the number of rows (MinHash samples) per band."""
        for rows_per_band in range(NUM_PERMUTATIONS // self.max_bands, 0, -1):
            band_miss_prob = max(
                1 - (self.percent / 100) ** rows_per_band, self.miss_chance
            )
            num_bands = math.ceil(math.log(self.miss_chance) / math.log(band_miss_prob))
            if num_bands <= self.max_bands:
                return num_bands, rows_per_band
        raise ValueError(
            f"{self.max_bands} bands are too few for a similarity of {self.percent}%"
        )

    def shingles(self, text: bytes) -> np.ndarray:
        """Return sorted, distinct 64-bit shingle hashes. A word sequence below the shingle size is one shingle."""
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        num_shingles = max(len(word_hashes) - self.shingle_words + 1, 1)
        hashes = word_hashes[:num_shingles]
        for offset in range(1, min(self.shingle_words, len(word_hashes))):
            hashes = (
                hashes * _HASH_MULTIPLIER + word_hashes[offset : offset + num_shingles]
            )
        hashes = np.sort(_mix_bits(hashes))
        return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])

    def links(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether the exact Jaccard similarity of two shingle sets meets the threshold."""
        merged = np.sort(np.concatenate([left, right]))
        intersection_size = np.count_nonzero(merged[1:] == merged[:-1])
        return 100 * intersection_size >= self.percent * (
            len(merged) - intersection_size
        )

    def most_differing_bits(self) -> int:
        """Return the maximum Hamming distance between two sketches at which their texts may still match."""
        threshold = self.percent / 100
        symmetric_diff = 2 * NUM_PERMUTATIONS * (1 - threshold)
        minhash_var = threshold * (1 - threshold) / NUM_PERMUTATIONS
        sketch_var = (
            SKETCH_BITS * math.expm1(4 * symmetric_diff / SKETCH_BITS) / 4
            - symmetric_diff
        ) / (2 * NUM_PERMUTATIONS) ** 2
        min_similarity = threshold - _TOLERANCE_STDDEVS * math.sqrt(
            minhash_var + sketch_var
        )
        distances = np.arange(SKETCH_BITS + 1)
        return int(distances[estimate_jaccard(distances) >= min_similarity].max())


def minhash_samples(shingles: np.ndarray) -> np.ndarray:
    """Compute the MinHash signature, hashing each permutation's minimum together with its permutation ID."""
    min_hashes = np.full(NUM_PERMUTATIONS, np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(shingles), _SHINGLES_PER_BATCH):
        batch = shingles[start : start + _SHINGLES_PER_BATCH, None].astype(np.uint32)
        np.minimum(min_hashes, (batch * _PERMUTATIONS).min(axis=0), out=min_hashes)
    return _mix_bits(_PERMUTATION_IDS << 32 | min_hashes)


def band_keys(signature: np.ndarray, num_bands: int, rows_per_band: int) -> np.ndarray:
    return (
        signature[: num_bands * rows_per_band]
        .reshape(num_bands, rows_per_band)
        .sum(axis=1)
        .view(np.int64)
    )


def odd_sketch(signature: np.ndarray) -> bytes:
    flip_counts = np.bincount(
        (signature >> 64 - _SKETCH_LOG_BITS).astype(np.intp), minlength=SKETCH_BITS
    )
    return np.packbits(flip_counts & 1).tobytes()


def hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise Hamming distances between left and right sketches, given as rows of 64-bit words."""
    distances = np.zeros((len(left), len(right)), np.uint16)
    for left_words, right_words in zip(left.T, np.ascontiguousarray(right.T)):
        distances += np.bitwise_count(left_words[:, None] ^ right_words)
    return distances


def estimate_jaccard(distances: np.ndarray) -> np.ndarray:
    """Estimate Jaccard similarity from sketch Hamming distances, correcting for bit collisions."""
    parity_bias = np.maximum(1 - 2 * distances / SKETCH_BITS, 1e-12)
    return np.maximum(1 + SKETCH_BITS / (4 * NUM_PERMUTATIONS) * np.log(parity_bias), 0)
