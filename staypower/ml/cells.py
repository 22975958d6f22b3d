"""Executor-side k-nearest-neighbour search: k-d tree partitioning and search within each cell."""

import sys
from collections import deque
from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_POINTS = 256

# Maximum query points compared with a block at once, which bounds the size of the distance matrix.
QUERY_BATCH_SIZE = 1_024

# A cell's points are stored as one matrix. Computations over all of them run in batches of this size.
POINT_BATCH_SIZE = 8_192

# The last column of `to_point_matrix` is the customer id. It splits duplicate points and is excluded from distances.
_ID_AXIS = -1


def to_point_matrix(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Return a matrix with one row per customer: the `point` coordinates followed by the customer id."""
    points = np.empty((len(table), len(table["point"][0]) + 1 if len(table) else 1))
    offset = 0
    for chunk in pa.table(table)["point"].chunks:
        chunk_view = points[offset : offset + len(chunk), :_ID_AXIS]
        chunk_view[:] = chunk.flatten().to_numpy().reshape(chunk_view.shape)
        offset += len(chunk)
    points[:, _ID_AXIS] = table["customer_id"].to_numpy()
    return points


class KDTree:
    """A k-d tree whose leaves (*cells*) partition the whole space, each with at most `size` of the given points.

    Cell ids are consecutive and start at 0.
    """

    def __init__(self, points: np.ndarray, size: float):
        self._splits: dict[int, tuple[int, float, int]] = {}
        self._cells: dict[int, int] = {}
        queue = deque([(0, np.arange(len(points)))])
        while queue:
            node, rows = queue.popleft()
            if len(rows) > size and (split := _find_median_split(points, rows)):
                axis, threshold = split
                child = 2 * len(self._splits) + 1
                self._splits[node] = (axis, threshold, child)
                is_left = points[rows, axis] <= threshold
                queue += [(child, rows[is_left]), (child + 1, rows[~is_left])]
            else:
                self._cells[node] = len(self._cells)

    @property
    def cell_count(self) -> int:
        """The number of cells."""
        return len(self._cells)

    def homes(self, points: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Group `points` by cell, yielding the id and row indices of each non-empty cell."""
        stack = [(0, np.arange(len(points)))]
        while stack:
            node, rows = stack.pop()
            if len(rows) and node in self._splits:
                axis, threshold, child = self._splits[node]
                is_left = points[rows, axis] <= threshold
                stack += [(child, rows[is_left]), (child + 1, rows[~is_left])]
            elif len(rows):
                yield self._cells[node], rows

    def home_of(self, points: np.ndarray) -> np.ndarray:
        """Return the id of the cell containing each point."""
        cell_ids = np.zeros(len(points), np.int32)
        for cell, rows in self.homes(points):
            cell_ids[rows] = cell
        return cell_ids

    def within_reach(
        self, points: np.ndarray, reach: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each cell strictly within the search radius of any of `points`, with those points' row indices.

        `reach` holds the radius of each point, and the caller may shrink it during iteration.
        """
        stack = [(0, np.arange(len(points)), np.zeros(len(points)), {})]
        while stack:
            node, rows, sq_distance, bbox = stack.pop()
            in_radius = sq_distance < reach[rows] ** 2
            rows = rows[in_radius]
            sq_distance = sq_distance[in_radius]
            if len(rows) and node in self._splits:
                axis, threshold, child = self._splits[node]
                values, (low, high) = points[rows, axis], bbox.get(
                    axis, (-np.inf, np.inf)
                )
                for side, bounds in enumerate([(low, threshold), (threshold, high)]):
                    delta = (values - values.clip(*bounds)) ** 2 - (
                        values - values.clip(low, high)
                    ) ** 2
                    child_sq_distance = (
                        sq_distance if axis == _ID_AXIS else sq_distance + delta
                    )
                    stack.append(
                        (child + side, rows, child_sq_distance, {**bbox, axis: bounds})
                    )
            elif len(rows):
                yield self._cells[node], rows


def place(tree: KDTree, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Append a `cell` column with the id of the cell containing each point."""
    for batch in batches:
        yield batch.append_column(
            "cell", pa.array(tree.home_of(to_point_matrix(batch)))
        )


def search_local_queries(
    tree: KDTree, k: int, epsilon: float, cell_table: pa.Table
) -> pa.Table:
    """For each row flagged `seeks`, find its neighbours in the cell and list other cells that may have closer ones."""
    order = np.argsort(cell_table["customer_id"].to_numpy(), kind="stable")
    local_points = _PointSet.among(cell_table, order)
    search = _KnnSearch(
        local_points,
        np.where(cell_table["seeks"].to_numpy()[order], np.inf, 0),
        k,
        epsilon,
    )
    search.through(local_points)
    other_cells = _find_cells_in_radius(
        tree, cell_table["cell"][0].as_py(), search.seekers, search.reach
    )
    results = search.appended_to(pa.table({"other_cells": other_cells})).take(
        np.argsort(order)
    )
    for name in ("neighbor_id", "distance", "other_cells"):
        cell_table = cell_table.append_column(name, results[name])
    return cell_table


def search_remote_queries(k: int, epsilon: float, cell_table: pa.Table) -> pa.Table:
    """Find neighbours in this cell for queries from other cells, dropping queries with none in their search radius.

    The `reach` column holds each query's radius and is null for the cell's own points.
    """
    order = np.argsort(cell_table["customer_id"].to_numpy(), kind="stable")
    is_query = cell_table["reach"].is_valid().to_numpy()[order]
    queries = _PointSet.among(cell_table, order[is_query])
    radius = cell_table["reach"].to_numpy()[order[is_query]]
    search = _KnnSearch(queries, radius, k, epsilon)
    search.through(_PointSet.among(cell_table, order[~is_query]))
    return search.appended_to(pa.table({"customer_id": queries.ids})).filter(
        search.distances[:, 0] < radius
    )


class _PointSet(NamedTuple):
    """Customer ids and their corresponding `to_point_matrix` rows."""

    ids: np.ndarray
    points: np.ndarray

    @classmethod
    def among(cls, customers: pa.Table, rows: np.ndarray) -> Self:
        """Select `rows` in the given order, without making a sorted or filtered copy of the table."""
        output_indices = np.full(len(customers), -1)
        offset = 0
        output_indices[rows] = np.arange(len(rows))
        points = np.empty((len(rows), to_point_matrix(customers.slice(0, 1)).shape[1]))
        for batch in filter(len, customers.to_batches(POINT_BATCH_SIZE)):
            batch_indices = output_indices[offset : offset + len(batch)]
            points[batch_indices[batch_indices >= 0]] = to_point_matrix(batch)[
                batch_indices >= 0
            ]
            offset += len(batch)
        return cls(customers["customer_id"].to_numpy()[rows], points)


class _KnnSearch:
    """Tracks the `k` nearest neighbours found so far for each query point in `seekers`, excluding self-matches.

    Unfilled slots have infinite distance. `reach` is each query's search radius, which shrinks as closer
    neighbours are found.
    """

    def __init__(self, seekers: _PointSet, reach: np.ndarray, k: int, epsilon: float):
        self._seeker_ids = seekers.ids
        self._k = k
        self._slack = epsilon
        self.seekers = seekers.points
        self.reach = reach / (1 + epsilon)
        self.neighbors = np.zeros((len(reach), k), np.int64)
        self.distances = np.full((len(reach), k), np.inf)

    def through(self, targets: _PointSet) -> None:
        """Partition `targets` into small blocks. Search each query's own block, then those still within its radius."""
        ids, points = targets
        tree = KDTree(points, BLOCK_POINTS)
        blocks = dict(tree.homes(points))
        for cell, rows in tree.homes(self.seekers):
            self._try_block(rows, points[blocks[cell], :_ID_AXIS], ids[blocks[cell]])
        query_cells = tree.home_of(self.seekers)
        for cell, rows in tree.within_reach(self.seekers, self.reach):
            self._try_block(
                rows[query_cells[rows] != cell],
                points[blocks[cell], :_ID_AXIS],
                ids[blocks[cell]],
            )

    def appended_to(self, table: pa.Table) -> pa.Table:
        """Append the `neighbor_id` and `distance` array columns to a table with one row per query."""
        offsets = np.arange(len(table) + 1, dtype=np.int32) * self._k
        table = table.append_column(
            "neighbor_id", pa.ListArray.from_arrays(offsets, self.neighbors.ravel())
        )
        return table.append_column(
            "distance", pa.ListArray.from_arrays(offsets, self.distances.ravel())
        )

    def _try_block(self, rows: np.ndarray, block: np.ndarray, ids: np.ndarray) -> None:
        low, high = block.min(axis=0), block.max(axis=0)
        for batch_rows in _chunk_rows(rows, POINT_BATCH_SIZE):
            queries = self.seekers[batch_rows, :_ID_AXIS]
            in_radius = (
                _l2_norms(queries - queries.clip(low, high)) < self.reach[batch_rows]
            )
            for chunk in _chunk_rows(np.flatnonzero(in_radius), QUERY_BATCH_SIZE):
                self._measure(batch_rows[chunk], queries[chunk], block, ids)

    def _measure(
        self, rows: np.ndarray, queries: np.ndarray, block: np.ndarray, ids: np.ndarray
    ) -> None:
        # Select candidates by approximate distance, with one extra to allow for a self-match.
        # Then compute exact distances so that duplicate points stay at distance 0.
        approx_sq_distances = _approx_squared_distances(queries, block)
        candidates = np.argpartition(
            approx_sq_distances, min(self._k, len(block) - 1), axis=1
        )[:, : self._k + 1]
        distances = _l2_norms(queries[:, None] - block[candidates])
        distances[ids[candidates] == self._seeker_ids[rows, None]] = np.inf
        self._keep_nearest(rows, ids[candidates], distances)

    def _keep_nearest(
        self, rows: np.ndarray, ids: np.ndarray, distances: np.ndarray
    ) -> None:
        ids = np.hstack([self.neighbors[rows], ids])
        distances = np.hstack([self.distances[rows], distances])
        nearest = np.argsort(distances, axis=1, kind="stable")[:, : self._k]
        self.neighbors[rows] = np.take_along_axis(ids, nearest, axis=1)
        self.distances[rows] = np.take_along_axis(distances, nearest, axis=1)
        self.reach[rows] = np.minimum(
            self.reach[rows], self.distances[rows, -1] / (1 + self._slack)
        )


def _find_cells_in_radius(
    tree: KDTree, local_cell: int, points: np.ndarray, reach: np.ndarray
) -> pa.ListArray:
    """Return the cells within each point's search radius (`reach`), excluding `local_cell`."""
    matches = [
        (cell, rows)
        for cell, rows in tree.within_reach(points, reach)
        if cell != local_cell
    ]
    counts = np.zeros(len(points) + 1, np.int32)
    for _, rows in matches:
        counts[rows + 1] += 1
    offsets = counts.cumsum(dtype=np.int32)
    cells = np.empty(offsets[-1], np.int32)
    write_offsets = offsets.copy()
    for cell, rows in matches:
        cells[write_offsets[rows]] = cell
        write_offsets[rows] += 1
    return pa.ListArray.from_arrays(offsets, cells)


def _chunk_rows(rows: np.ndarray, size: int) -> list[np.ndarray]:
    return [rows[start : start + size] for start in range(0, len(rows), size)]


def _find_median_split(
    points: np.ndarray, rows: np.ndarray
) -> tuple[int, float] | None:
    """Return the highest-variance axis and the threshold that splits `rows` most evenly, or None if there is none."""
    origin = points[rows[0], :_ID_AXIS]
    chunks = _chunk_rows(rows, POINT_BATCH_SIZE)
    mean = sum(
        (points[chunk, :_ID_AXIS] - origin).sum(axis=0) for chunk in chunks
    ) / len(rows)
    variance = sum(
        ((points[chunk, :_ID_AXIS] - origin - mean) ** 2).sum(axis=0)
        for chunk in chunks
    ) / len(rows)
    axis = int(variance.argmax()) if variance.any() else _ID_AXIS
    values = np.sort(points[rows, axis])
    candidates = np.flatnonzero(values[1:] > values[:-1])
    if not len(candidates):
        return None
    split_index = candidates[np.abs(candidates + 1 - len(values) / 2).argmin()]
    midpoint = (values[split_index] + values[split_index + 1]) / 2
    return axis, float(
        midpoint if midpoint < values[split_index + 1] else values[split_index]
    )


def _l2_norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("...i,...i->...", vectors, vectors))


def _approx_squared_distances(queries: np.ndarray, block: np.ndarray) -> np.ndarray:
    """Compute pairwise squared distances in one matrix product. Centring on a block point limits rounding error."""
    queries = queries - block[0]
    block = block - block[0]
    return (
        queries @ (-2 * block.T)
        + _l2_norms(block) ** 2
        + _l2_norms(queries)[:, None] ** 2
    )
