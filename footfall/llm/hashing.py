"""Word hashes, rolling hashes and set sketches, computed on unsigned 64-bit arrays."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from footfall.llm.arrays import lengths_to_offsets

# The base of the polynomial hash. It is odd, so it has an inverse modulo 2**64.
_HASH_BASE = 0x9E3779B97F4A7C13
# The multipliers of the SplitMix64 finaliser.
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_MIN_SKETCH_BITS = 256


class RabinKarp:
    """Polynomial rolling hash modulo 2**64: a slice ``v`` hashes to ``sum(v[i] * base ** i)``.

    All slices of a sequence share one prefix sum array, so each hash takes constant time. Equal
    slices have equal hashes regardless of position. The low bits are weak; see :func:`mix`.
    """

    def __init__(self) -> None:
        self._powers = self._inverse_powers = np.ones(1, np.uint64)

    def windows(self, values: np.ndarray, width: int) -> np.ndarray:
        """Hash every sliding window of ``width`` values."""
        prefix_sums = self._running_sums(values)
        window_sums = prefix_sums[width:] - prefix_sums[:-width]
        return window_sums * self._inverse_powers[: len(window_sums)]

    def stretches(
        self, values: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Hash each slice ``values[start : start + length]``."""
        prefix_sums = self._running_sums(values)
        return (
            prefix_sums[starts + lengths] - prefix_sums[starts]
        ) * self._inverse_powers[starts]

    def _running_sums(self, values: np.ndarray) -> np.ndarray:
        if len(values) >= len(self._powers):
            self._powers, self._inverse_powers = (
                np.cumulative_prod(
                    np.full(len(values), base, np.uint64), include_initial=True
                )
                for base in (_HASH_BASE, pow(_HASH_BASE, -1, 1 << 64))
            )
        return np.cumulative_sum(
            values * self._powers[: len(values)], include_initial=True
        )


def mix(hashes: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser, so every output bit depends on all input bits."""
    hashes = (hashes ^ (hashes >> 30)) * _MIX_MULTIPLIERS[0]
    hashes = (hashes ^ (hashes >> 27)) * _MIX_MULTIPLIERS[1]
    return hashes ^ (hashes >> 31)


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return two independent hashes per word as a two-row array, and each text's word count."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    # Leading or trailing whitespace produces an empty token.
    is_word = pc.binary_length(tokens).to_numpy() > 0
    n_words = np.diff(lengths_to_offsets(is_word)[token_lists.offsets.to_numpy()])
    encoded = tokens.cast(pa.binary()).dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    digests = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, vocabulary)), "<u8")
    return (
        digests.reshape(-1, 2).take(encoded.indices.to_numpy()[is_word], axis=0).T,
        n_words,
    )


def build_parity_sketch(features: np.ndarray) -> bytes:
    """Build a bitmap in which each well-mixed feature flips one bit, using 2 to 4 bits per feature.

    After folding the longer sketch onto the shorter, the Hamming distance between two sketches is
    a lower bound on the size of their sets' symmetric difference. The bound is nearly tight for
    similar sets (Sandes, Teodoro and Melo 2020).
    """
    n_bits = max(1 << (2 * len(features)).bit_length(), _MIN_SKETCH_BITS)
    flip_counts = np.bincount(
        (features & (n_bits - 1)).astype(np.int64), minlength=n_bits
    )
    return np.packbits(flip_counts.astype(np.uint8) & 1).tobytes()
