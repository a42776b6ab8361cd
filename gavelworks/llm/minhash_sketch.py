"""b-bit MinHash sketches of word shingles (Li and König, WWW 2010) and exact Jaccard checks."""

from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import dataclass
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from gavelworks.llm.batches import to_list_array, to_struct_array
from gavelworks.llm.words import WHITESPACE_TABLE, WordBatch, combine_hashes, splitmix64

SKETCH_SCHEMA = (
    "struct<n_shingles: bigint, signature: array<bigint>, buckets: array<bigint>>"
)


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and MinHash LSH parameters for near-duplicate detection.

    Two texts are near-duplicates if their shingles of ``shingle_words`` words have a Jaccard
    similarity of at least ``percent``. They become candidates if all ``band_rows`` MinHash values
    in any band match. A signature stores the low ``bits`` of each value, and a candidate is
    rejected if its estimated similarity is more than ``margin`` standard errors below the
    threshold. With the defaults, the false negative rate is about 4e-6 at the threshold and 2e-9
    at 85% similarity.
    """

    shingle_words: int = 5
    percent: int = 80
    permutations: int = 256
    band_rows: int = 6
    bits: int = 2
    margin: float = 5.0
    seed: int = 1

    def __post_init__(self) -> None:
        if self.permutations % 64 or not 0 < self.band_rows <= self.permutations:
            raise ValueError(
                "permutations must be a multiple of 64 and fill at least one band"
            )
        if (
            self.shingle_words < 1
            or not 0 < self.percent <= 100
            or not 0 < self.bits <= 8
        ):
            raise ValueError(
                "shingle_words must be positive, percent 1 to 100 and bits 1 to 8"
            )

    def sketch(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's shingle count, packed signature and LSH bucket for every band."""
        shingles = self._hashed_shingles(texts)
        sizes = np.array([len(text_shingles) for text_shingles in shingles])
        minhashes = self._minima(np.concatenate(shingles).astype(np.uint32), sizes)
        bit_planes = np.hstack(
            [minhashes >> bit & 1 for bit in range(self.bits)]
        ).astype(np.uint8)
        num_bands = self.permutations // self.band_rows
        buckets = np.arange(num_bands, dtype=np.uint64)
        for row in range(self.band_rows):
            buckets = combine_hashes(
                buckets, minhashes[:, row * num_bands : (row + 1) * num_bands]
            )
        return to_struct_array(
            n_shingles=sizes,
            signature=to_list_array(np.packbits(bit_planes, axis=1).view(np.int64)),
            buckets=to_list_array(buckets.view(np.int64)),
        )

    def estimate(self, left: Column, right: Column) -> Column:
        """Estimate Jaccard similarity from two signature columns."""
        width = self.permutations // 64
        diff_bits = [left[i].bitwiseXOR(right[i]) for i in range(width * self.bits)]
        mismatch_masks = (
            reduce(lambda a, b: a.bitwiseOR(b), diff_bits[i::width])
            for i in range(width)
        )
        return self._corrected(sum(map(F.bit_count, mismatch_masks)))

    def estimates(self, signature: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarity between one signature and each row of a signature matrix."""
        diff_bits = (candidates ^ signature).view(np.uint64)
        mismatch_masks = reduce(np.bitwise_or, np.hsplit(diff_bits, self.bits))
        return self._corrected(np.bitwise_count(mismatch_masks).sum(axis=1))

    @property
    def least_estimate(self) -> float:
        """The minimum estimated similarity for a candidate to be compared exactly."""
        p_mismatch = (1 - self.percent / 100) * (1 - 0.5**self.bits)
        std_error = math.sqrt(self.permutations * p_mismatch * (1 - p_mismatch))
        return self._corrected(
            self.permutations * p_mismatch + self.margin * std_error + 1
        )

    def shingles(self, text: str) -> set[tuple[bytes, ...]]:
        """Return a text's full shingle set. Fewer than ``shingle_words`` words form one shingle."""
        words = text.encode().lower().split()
        return set(
            zip(*(words[i:] for i in range(min(self.shingle_words, len(words)))))
        )

    def are_alike(
        self, overlap: int | np.ndarray, size_sum: int | np.ndarray
    ) -> bool | np.ndarray:
        """Check the Jaccard threshold, given two sets' intersection size and summed sizes."""
        return 100 * overlap >= self.percent * (size_sum - overlap)

    def _corrected(self, mismatches):
        """Convert mismatches to similarity, correcting for 1 in ``2 ** bits`` chance collisions."""
        return 1 - mismatches / (self.permutations * (1 - 0.5**self.bits))

    def _hashed_shingles(self, texts: pa.Array) -> list[np.ndarray]:
        words = WordBatch.of(texts, WHITESPACE_TABLE)
        hashes = words.hashes()
        words_left = np.repeat(words.bounds[1:], np.diff(words.bounds)) - np.arange(
            len(hashes)
        )
        ngrams = hashes.copy()
        for step in range(1, self.shingle_words):
            extended = combine_hashes(ngrams[:-step], hashes[step:])
            np.copyto(ngrams[:-step], extended, where=words_left[:-step] > step)
        shingles = (
            row[: max(1, len(row) - self.shingle_words + 1)]
            for row in words.by_text(ngrams)
        )
        return [_distinct(text_shingles) for text_shingles in shingles]

    def _minima(self, shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Compute each text's MinHash values, permuting the 32-bit hashes with odd multipliers."""
        seeds = combine_hashes(
            np.arange(self.permutations, dtype=np.uint64), np.uint64(self.seed)
        )
        offsets = (np.cumsum(sizes) - sizes)[sizes > 0]
        minhashes = np.zeros((len(sizes), self.permutations), np.uint64)
        minhashes[sizes > 0] = np.column_stack(
            [
                np.minimum.reduceat(shingles * coeff, offsets)
                for coeff in seeds.astype(np.uint32) | 1
            ]
        )
        return splitmix64(minhashes)


class ShingleSets:
    """Full shingle sets of a tile's texts, lazily encoded as integer ids for exact comparison."""

    def __init__(self, texts: pa.Array, rule: MinHash) -> None:
        self._texts = texts
        self._rule = rule
        self._numbers: dict[tuple[bytes, ...], int] = defaultdict(count().__next__)
        self._sets: dict[int, np.ndarray] = {}

    def are_alike(self, row: int, candidates: np.ndarray) -> np.ndarray:
        """Return a mask of the ``candidates`` that are near-duplicates of the text at ``row``."""
        query_set = self._set(row)
        candidate_sets = [self._set(i) for i in candidates.tolist()]
        sizes = np.fromiter(map(len, candidate_sets), np.int64)
        in_query = np.zeros(len(self._numbers), np.uint8)
        in_query[query_set] = 1
        hits = in_query[np.concatenate(candidate_sets)]
        overlap = np.add.reduceat(hits, np.cumsum(sizes) - sizes, dtype=np.int64)
        return self._rule.are_alike(overlap, sizes + len(query_set))

    def _set(self, row: int) -> np.ndarray:
        if row not in self._sets:
            shingles = self._rule.shingles(self._texts[row].as_py())
            self._sets[row] = np.fromiter(
                map(self._numbers.__getitem__, shingles), np.int64
            )
        return self._sets[row]


def _distinct(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])
