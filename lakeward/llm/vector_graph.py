"""A hierarchical navigable small-world graph over one shard of unit vectors, in numpy.

Many points are placed and many queries walk at once, so that the steps are array
operations.  Layer 0 links all points; each further layer has a fraction of the points of
the one below it and leads walks near their goal.
"""

from __future__ import annotations

import pickle
from dataclasses import dataclass

import numpy as np

from lakeward._executor import ship_module

ship_module(__name__)

# Links of a point in each layer, and the part of a layer's points that the next one has.
LINKS = 24
THINNING = 16
# Width of the walks that find a new point's neighbours.
BUILD_WIDTH = 48
_BLOCK = 1024


@dataclass
class VectorGraph:
    """``points`` (unit vectors, those of the upper layers first) and, for each layer, ``links`` (-1: none)."""

    points: np.ndarray
    links: list[np.ndarray]

    @classmethod
    def build(cls, points: np.ndarray) -> VectorGraph:
        """The graph of ``points``, whose order should say nothing about where they lie."""
        sizes = [len(points)]
        while sizes[-1] > THINNING * 4:
            sizes.append(sizes[-1] // THINNING)
        graph = cls(points.astype(np.float32), [np.full((size, LINKS), -1, np.int32) for size in sizes])
        for layer in range(len(sizes) - 1, -1, -1):
            graph._fill(layer)
        return graph

    def _fill(self, layer: int) -> None:
        """Link the points of a layer in growing blocks, each to the points before it and to its own."""
        links, done = self.links[layer], 0
        while done < len(links):
            new = np.arange(done, min(len(links), done + min(max(done, 64), _BLOCK)))
            ids, near = self._among(new, new)
            if done:
                before = self._walk(self.points[new], BUILD_WIDTH, layer, done)
                ids, near = np.concatenate([ids, before[0]], 1), np.concatenate([near, before[1]], 1)
            links[new] = self._spread(ids, near)
            self._link_back(links, new)
            done += len(new)

    def _among(self, queries: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest of ``others`` to each of ``queries``, not itself."""
        near = self.points[queries] @ self.points[others].T
        near[queries[:, None] == others] = -np.inf
        best = np.argsort(-near, axis=1)[:, :LINKS]
        near = np.take_along_axis(near, best, 1)
        return np.where(np.isfinite(near), others[best], -1), near

    def _spread(self, ids: np.ndarray, near: np.ndarray) -> np.ndarray:
        """Up to LINKS of each row's candidates: those nearer to the point than to a candidate already taken,
        then the nearest others."""
        order = np.argsort(-near, axis=1, kind="stable")[:, :LINKS * 3]
        ids, near = np.take_along_axis(ids, order, 1), np.take_along_axis(near, order, 1)
        vectors = self.points[ids]
        between = vectors @ vectors.transpose(0, 2, 1)
        taken = np.zeros(ids.shape, bool)
        for i in range(ids.shape[1]):
            hidden = (taken[:, :i] & (between[:, i, :i] > near[:, i, None])).any(axis=1)
            taken[:, i] = (ids[:, i] >= 0) & ~hidden
        first = np.argsort(np.where(ids < 0, 2, ~taken), axis=1, kind="stable")[:, :LINKS]
        out = np.full((len(ids), LINKS), -1, np.int32)
        out[:, :first.shape[1]] = np.take_along_axis(ids, first, 1)
        return out

    def _link_back(self, links: np.ndarray, new: np.ndarray) -> None:
        """Offer each new point to the points that it links to."""
        source, target = np.repeat(new, LINKS), links[new].ravel()
        source, target = source[target >= 0], target[target >= 0]
        near = np.einsum("ij,ij->i", self.points[source], self.points[target])
        order = np.lexsort((-near, target))
        source, target = source[order], target[order]
        at, start, times = np.unique(target, return_index=True, return_counts=True)
        place = np.arange(len(target)) - np.repeat(start, times)
        offered = np.full((len(at), LINKS), -1, np.int32)
        kept = place < LINKS
        offered[np.repeat(np.arange(len(at)), times)[kept], place[kept]] = source[kept]
        offered[(offered[:, :, None] == links[at][:, None, :]).any(axis=2)] = -1
        for rows in np.array_split(np.arange(len(at)), len(at) // _BLOCK + 1):
            ids = np.concatenate([links[at[rows]], offered[rows]], 1)
            near = np.einsum("imd,id->im", self.points[ids], self.points[at[rows]])
            links[at[rows]] = self._spread(ids, np.where(ids >= 0, near, -np.inf))

    def _walk(self, queries: np.ndarray, width: int, layer: int, size: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The ``width`` nearest points of a layer that walks find, and their cosines; from the top layer down."""
        top = len(self.links) - 1
        starts = np.tile(np.arange(min(len(self.links[top]), size or THINNING * 4)), (len(queries), 1))
        for level in range(top, layer, -1):
            starts = self._beam(queries, starts, 8, level, len(self.links[level]))[0]
        return self._beam(queries, starts, width, layer, size or len(self.links[layer]))

    def _beam(self, queries: np.ndarray, starts: np.ndarray, width: int, layer: int, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Follow the links of the nearest point not yet left, until all of the ``width`` nearest have been."""
        links, every = self.links[layer], np.arange(len(queries))[:, None]
        seen = np.zeros((len(queries), size + 1), bool)  # the last column stands for "no point"
        seen[:, size] = True
        starts = np.where((starts >= 0) & (starts < size), starts, size)
        starts[(starts == size).all(axis=1), 0] = 0
        near = np.where(starts < size, np.einsum("imd,id->im", self.points[np.minimum(starts, size - 1)], queries), -np.inf)
        seen[every, starts] = True
        pad = max(width - starts.shape[1], 0)
        ids = np.pad(np.where(starts < size, starts, -1), ((0, 0), (0, pad)), constant_values=-1)
        near = np.pad(near, ((0, 0), (0, pad)), constant_values=-np.inf)
        left = ~np.isfinite(near)
        while True:
            keep = np.argpartition(-near, width - 1, axis=1)[:, :width]
            ids, near, left = (np.take_along_axis(a, keep, 1) for a in (ids, near, left))
            best = np.where(left, -np.inf, near).argmax(axis=1)
            going = np.flatnonzero(~left[every[:, 0], best])
            if not len(going):
                return ids, near
            left[going, best[going]] = True
            found = links[ids[going, best[going]]]
            found = np.where(found < 0, size, found)
            fresh = ~seen[going[:, None], found]
            seen[going[:, None], found] = True
            new_ids = np.full((len(queries), LINKS), -1, ids.dtype)
            new_near = np.full((len(queries), LINKS), -np.inf, near.dtype)
            rows, columns = np.nonzero(fresh)
            points = found[rows, columns]
            new_ids[going[rows], columns] = points
            new_near[going[rows], columns] = np.einsum("ij,ij->i", self.points[points], queries[going[rows]])
            ids, near = np.concatenate([ids, new_ids], 1), np.concatenate([near, new_near], 1)
            left = np.concatenate([left, ~np.isfinite(new_near)], 1)

    def nearest(self, queries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """For each query up to ``width`` near points (-1: none) and their cosines, in no order."""
        parts = [self._walk(queries[i:i + _BLOCK].astype(np.float32), min(width, len(self.points)), 0)
                 for i in range(0, len(queries), _BLOCK)]
        return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])

    def to_bytes(self) -> bytes:
        return pickle.dumps((self.points, self.links))

    @classmethod
    def from_bytes(cls, data: bytes) -> VectorGraph:
        return cls(*pickle.loads(data))
