"""An in-memory multiprobe LSH index of p-stable hashes over a single task's vectors.

Each table quantizes Gaussian projections into slots (Datar, Immorlica, Indyk and Mirrokni 2004).
A near neighbour outside the query's bucket has most likely crossed the slot boundaries closest
to the query, so those buckets are probed next (Lv, Josephson, Wang, Charikar and Li 2007).
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np

_QUERIES_PER_BATCH = 256


@dataclass(frozen=True)
class LshConfig:
    """LSH parameters: the number of tables, projections per table and buckets probed per table."""

    tables: int = 32
    projections: int = 12
    probes: int = 64
    seed: int = 0

    @cached_property
    def perturbations(self) -> np.ndarray:
        """Return a mask of the boundaries each probe crosses, with the likeliest probe first.

        Column 0 is the closest boundary. The success probability decreases with the sum of squared
        distances to the boundaries crossed. Perturbation sets are ordered by the expected value of
        that sum, which does not depend on the query.
        """
        m = self.projections
        rank = np.arange(1, m + 1)
        near_scores = rank * (rank + 1) / (4 * (m + 1) * (m + 2))
        expected_scores = np.append(
            near_scores, (1 - rank / (m + 1) + near_scores)[::-1]
        )
        perturbation_sets = [()]
        heap = [(expected_scores[0], (0,))]
        while heap and len(perturbation_sets) < self.probes:
            _, crossed = heapq.heappop(heap)
            # The two boundaries of a slot have mirrored indices and can't both be crossed.
            if all(2 * m - 1 - boundary not in crossed for boundary in crossed):
                perturbation_sets.append(crossed)
            if (next_boundary := crossed[-1] + 1) < 2 * m:
                for successor in (
                    (*crossed[:-1], next_boundary),
                    (*crossed, next_boundary),
                ):
                    heapq.heappush(
                        heap, (expected_scores[list(successor)].sum(), successor)
                    )
        return np.array(
            [np.isin(np.arange(2 * m), crossed) for crossed in perturbation_sets],
            np.int64,
        )


class MultiprobeIndex:
    """LSH tables over the rows of ``points``, with slots of the given ``width``."""

    def __init__(self, points: np.ndarray, width: float, config: LshConfig):
        rng = np.random.default_rng(config.seed)
        shape = (config.tables, config.projections)
        self._hashing = config
        self._n_points = len(points)
        self._directions = rng.standard_normal((*shape, points.shape[1])) / width
        self._offsets = rng.random(shape)
        # A bucket key is a random linear combination of its slots, so a probe just adds a delta.
        self._strides = rng.integers(1 << 62, size=shape)
        self._tables = []
        for table, strides in enumerate(self._strides):
            keys = np.floor(self._project(points, table)).astype(np.int64) @ strides
            rows = np.argsort(keys).astype(np.int32)
            self._tables.append((keys[rows], rows))
        self._rows = np.concatenate([rows for _, rows in self._tables])

    def candidates(self, queries: np.ndarray) -> Iterator[np.ndarray]:
        """Yield, for each query, the distinct row indices in its probed buckets in all tables."""
        for start in range(0, len(queries), _QUERIES_PER_BATCH):
            batch = queries[start : start + _QUERIES_PER_BATCH]
            ranges = [
                self._probe(batch, table) for table in range(self._hashing.tables)
            ]
            for starts, ends in zip(*np.concatenate(ranges, axis=2)):
                sizes = ends - starts
                offsets = np.repeat(ends - sizes.cumsum(), sizes) + np.arange(
                    sizes.sum()
                )
                is_candidate = np.zeros(self._n_points, bool)
                is_candidate[self._rows[offsets]] = True
                yield np.flatnonzero(is_candidate)

    def _probe(self, queries: np.ndarray, table: int) -> np.ndarray:
        """Return the start and end offsets of each probed bucket in ``self._rows``."""
        slots, fractions = np.divmod(self._project(queries, table), 1)
        strides = self._strides[table]
        keys = self._tables[table][0]
        boundary_order = np.argsort(np.hstack([fractions, 1 - fractions]), axis=1)
        deltas = np.append(-strides, strides)[boundary_order]
        probe_keys = (slots.astype(np.int64) @ strides)[
            :, None
        ] + deltas @ self._hashing.perturbations.T
        bounds = [np.searchsorted(keys, probe_keys, side) for side in ("left", "right")]
        return np.array(bounds) + table * self._n_points

    def _project(self, points: np.ndarray, table: int) -> np.ndarray:
        return points @ self._directions[table].T + self._offsets[table]
