"""Hashed term-count features for the text classifiers."""

from collections.abc import Iterator

import numpy as np

from salesprep.llm.tasks import BLOCK_BYTES

# Fibonacci hashing: multiplying by 2^32 / golden ratio spreads nearby keys across the high bits.
FIBONACCI_MULTIPLIER = np.uint32(0x9E3779B1)


def windows(text: bytes) -> Iterator[bytes]:
    """Split text into fixed-size windows so terms can be counted in bounded memory."""
    return (
        text[start : start + BLOCK_BYTES] for start in range(0, len(text), BLOCK_BYTES)
    )


def count_hashed_keys(keys: np.ndarray, hash_bits: int) -> np.ndarray:
    """Hash 32-bit keys into ``2 ** hash_bits`` buckets and return the count per bucket."""
    return np.bincount(
        keys * FIBONACCI_MULTIPLIER >> 32 - hash_bits, minlength=1 << hash_bits
    )


def count_byte_ngrams(text: bytes, max_length: int, hash_bits: int) -> np.ndarray:
    """Return hash bucket counts for all byte n-grams of length 1 to ``max_length`` (at most 4)."""
    byte_values = np.frombuffer(text, np.uint8).astype(np.uint32)
    ngrams = [byte_values]
    for length in range(1, max_length):
        ngrams.append(ngrams[-1][:-1] << 8 | byte_values[length:])
    return count_hashed_keys(np.concatenate(ngrams), hash_bits)


def sqrt_frequencies(counts: np.ndarray) -> np.ndarray:
    """Return square roots of the relative frequencies, a unit vector that dampens common terms."""
    return np.sqrt(counts / max(counts.sum(), 1), dtype=np.float32)


def stack_vectors(serialised_vectors: list[bytes]) -> np.ndarray:
    """Deserialise float32 vectors and stack them as the rows of a matrix."""
    return np.stack(
        [np.frombuffer(vector, np.float32) for vector in serialised_vectors]
    )
