"""Candidate generation and verification for a subspace pigeonhole similarity join.

Unit vectors with cosine similarity of at least ``t`` have a squared distance of at most ``2 - 2t``.
If their coordinates are split into ``m`` blocks, at least one block contributes at most ``1/m`` of
that bound. A rotation first spreads each vector evenly across the blocks to keep each selective.

Rotated coordinates are quantised to integers, so all tasks agree on which blocks of a pair are
within the distance bound. Each pair is verified and counted only in its first matching block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from gavelworks.llm.words import combine_hashes

# Sentinel block id for a cell shared by all blocks, used when there is no grid.
ALL_BLOCKS = -1

_UNIT = 2.0**22
_SWEEP_ROWS = 128


@dataclass(frozen=True)
class PigeonholeSearch:
    """Find pairs with cosine similarity of at least ``threshold``, in blocks of ``block_dims``."""

    threshold: float = 0.93
    block_dims: int = 8
    seed: int = 1

    def blocks(self, vectors: np.ndarray) -> np.ndarray:
        """Return rotated, quantised unit vectors, indexed by block, row and coordinate."""
        row_count, input_dims = vectors.shape
        padded_dims = math.ceil(input_dims / self.block_dims) * self.block_dims
        # A discrete cosine transform with random sign flips is orthogonal.
        midpoints = np.arange(padded_dims) + 0.5
        signs = np.random.default_rng(self.seed).choice([-1, 1], (input_dims, 1))
        rotation = signs * np.cos(
            np.pi / padded_dims * np.outer(midpoints[:input_dims], midpoints)
        )
        rotation = np.rint(rotation * math.sqrt(2 / padded_dims) * _UNIT)
        rotated = np.rint(np.rint(_l2_normalise(vectors) * _UNIT) @ rotation / _UNIT)
        return rotated.reshape(row_count, -1, self.block_dims).swapaxes(0, 1)

    def radius(self, block_count: int) -> float:
        """Return the per-block search radius, with a margin for rounding error."""
        squared_radius = (2 - 2 * self.threshold) / block_count
        return math.sqrt(squared_radius) * _UNIT + 4 * block_count * self.block_dims

    def cells(
        self, vectors: np.ndarray, depth: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Assign vectors to grid cells over the first ``depth`` coordinates of each block.

        Yields arrays of row, block, cell and home-cell flag. Each row is also replicated to later
        cells within its radius, so a close pair is compared once, in one row's home cell. Cells
        are two radii wide, which leaves one neighbour to consider along each coordinate. At depth
        0 each row is emitted only once, with block :data:`ALL_BLOCKS`.
        """
        row_count, dims = vectors.shape
        if not depth:
            block = np.full(row_count, ALL_BLOCKS, np.int32)
            yield np.arange(row_count), block, np.full(row_count, dims), np.ones(
                row_count, bool
            )
            return
        blocks = self.blocks(vectors)
        radius = self.radius(len(blocks))
        crossings = np.arange(2**depth)[:, None] >> np.arange(depth) & 1
        first_crossing = crossings * (crossings.cumsum(axis=1) == 1)
        for block, points in enumerate(blocks):
            home_cells, offsets = np.divmod(points[:, :depth], 2 * radius)
            directions = np.where(offsets < radius, -1, 1)
            edge_dists = np.minimum(offsets, 2 * radius - offsets)
            in_range = (edge_dists**2 @ crossings.T <= radius**2) & (
                directions @ first_crossing.T >= 0
            )
            rows, crossing_ids = np.nonzero(in_range)
            cells = np.full(len(rows), dims << 32 | block, np.uint64)
            for coordinate in (
                home_cells[rows] + directions[rows] * crossings[crossing_ids]
            ).T:
                cells = combine_hashes(
                    cells, coordinate.astype(np.int64).view(np.uint64)
                )
            yield rows, np.full(len(rows), block, np.int32), cells.view(
                np.int64
            ), crossing_ids == 0

    def links(
        self,
        vectors: np.ndarray,
        block: int,
        is_home: np.ndarray,
        is_left: np.ndarray | None,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Range-join a cell's rows on its block and yield the verified pairs in batches.

        Rows flagged ``is_left`` are joined to the rest; if it is None, this is a self-join. A pair
        is emitted only if this is the home cell of at least one row and no earlier block matches.
        """
        blocks = self.blocks(vectors)
        unit_vectors = _l2_normalise(vectors)
        radius = self.radius(len(blocks))
        for join_block in range(len(blocks)) if block == ALL_BLOCKS else [block]:
            for left, right, is_match in _sweep_neighbours(
                blocks[join_block], radius, is_left
            ):
                is_match &= is_home[left, None] | is_home[right]
                is_match &= unit_vectors[left] @ unit_vectors[right].T >= self.threshold
                for earlier in blocks[:join_block]:
                    if is_match.any():
                        is_match &= ~_within_radius(
                            earlier[left], earlier[right], radius
                        )
                if is_match.any():
                    rows, columns = np.nonzero(is_match)
                    yield left[rows], right[columns]


def _sweep_neighbours(
    points: np.ndarray, radius: float, is_left: np.ndarray | None
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Sweep one coordinate, yielding left rows, candidate right rows and a within-radius mask."""
    left_rows = right_rows = order = np.argsort(points[:, -1])
    if is_left is not None:
        left_rows = order[is_left[order]]
        right_rows = order[~is_left[order]]
    sort_keys = points[right_rows, -1]
    # The dot product of a probe and a target is the bound minus their squared distance. Single
    # precision is enough to prune most targets, provided the bound's margin exceeds its error.
    squared_norms = (points * points).sum(axis=1)
    ones = np.ones(len(points))
    bound = radius**2 + 1e-4 * _UNIT**2
    probes = np.column_stack([2 * points, ones, bound - squared_norms]).astype(
        np.float32
    )
    targets = np.column_stack([points, -squared_norms, ones])[right_rows].astype(
        np.float32
    )
    for start in range(0, len(left_rows), _SWEEP_ROWS):
        batch = left_rows[start : start + _SWEEP_ROWS]
        first = (
            start
            if is_left is None
            else np.searchsorted(sort_keys, points[batch[0], -1] - radius)
        )
        end = np.searchsorted(sort_keys, points[batch[-1], -1] + radius, "right")
        candidates = first + np.flatnonzero(
            (probes[batch] @ targets[first:end].T).max(axis=0) >= 0
        )
        in_range = _within_radius(points[batch], points[right_rows[candidates]], radius)
        if is_left is None:
            in_range &= candidates > start + np.arange(len(batch))[:, None]
        yield batch, right_rows[candidates], in_range


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


def _within_radius(left: np.ndarray, right: np.ndarray, radius: float) -> np.ndarray:
    squared_norm_sums = (left * left).sum(axis=1)[:, None] + (right * right).sum(axis=1)
    return squared_norm_sums - 2 * left @ right.T <= radius**2
