"""Vectorised word splitting and hashing for batches of texts, with no per-word Python loop."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_SPACE = ord(" ")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BYTE_MASKS = np.array([(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64)


def make_translation_table(separators: bytes) -> bytes:
    """Build a translation table that lowercases A-Z and maps the separators to spaces."""
    return bytes(_SPACE if code in separators else code for code in range(256)).lower()


WHITESPACE_TABLE = make_translation_table(b" \t\n\v\f\r")
ALPHANUMERIC_TABLE = make_translation_table(
    bytes(code for code in range(128) if not chr(code).isalnum())
)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective 64-bit mix with full avalanche."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise. The result depends on argument order."""
    return splitmix64(first * _HASH_MULTIPLIER + second)


@dataclass(frozen=True)
class WordBatch:
    """Word ``i`` is ``data[starts[i]:ends[i]]``; text ``t`` has words ``bounds[t]:bounds[t+1]``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, translation_table: bytes) -> WordBatch:
        """Split texts, which must be non-null, with a table from :func:`make_translation_table`."""
        encoded = texts.cast(pa.large_binary()).to_pylist()
        data = b" ".join([b"", *encoded, b" " * 8]).translate(translation_table)
        in_word = np.frombuffer(data, np.uint8) != _SPACE
        starts, ends = (
            (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2).T.copy()
        )
        text_starts = np.cumsum([1, *(len(text) + 1 for text in encoded)])
        return cls(data, starts, ends, np.searchsorted(starts, text_starts))

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each full word, processing it in 8-byte blocks."""
        blocks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        lengths = self.ends - self.starts
        sums = blocks[self.starts] & _BYTE_MASKS[np.minimum(lengths, 8)]
        sums += lengths.view(np.uint64) * _HASH_MULTIPLIER
        if (long_indices := np.flatnonzero(lengths > 8)).size:
            tail_counts = (lengths[long_indices] - 1) // 8
            tail_starts = np.cumsum(tail_counts) - tail_counts
            word_indices = np.repeat(long_indices, tail_counts)
            offsets = 8 * (
                np.arange(len(word_indices)) - np.repeat(tail_starts, tail_counts) + 1
            )
            tail_blocks = blocks[self.starts[word_indices] + offsets]
            tail_blocks &= _BYTE_MASKS[np.minimum(lengths[word_indices] - offsets, 8)]
            sums[long_indices] += np.add.reduceat(
                combine_hashes(offsets.view(np.uint64), splitmix64(tail_blocks)),
                tail_starts,
            )
        return splitmix64(sums)

    def by_text(self, values: np.ndarray) -> list[np.ndarray]:
        """Split an array of per-word values into one array per text."""
        bounds = self.bounds.tolist()
        return [values[start:end] for start, end in zip(bounds, bounds[1:])]

    def spelled(self, start_index: int, end_index: int) -> list[bytes]:
        """Return the bytes of each word from ``start_index`` to ``end_index`` (exclusive)."""
        spans = zip(
            self.starts[start_index:end_index].tolist(),
            self.ends[start_index:end_index].tolist(),
        )
        return [self.data[start:stop] for start, stop in spans]
