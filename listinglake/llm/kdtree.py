"""A KD-tree for exact maximum inner product search over integer vectors."""

import heapq
import io
from dataclasses import dataclass, fields

import numpy as np

LEAF_SIZE = 128

NO_SCORE = np.iinfo(np.int64).min
NO_ID = np.iinfo(np.int64).max

# float64 is exact for integers below this, and its matrix multiplication is much faster.
_FLOAT64_EXACT_INT_LIMIT = 2**53


@dataclass(frozen=True)
class KdTree:
    """Array-backed KD-tree.

    Node i has children 2i + 1 and 2i + 2 and covers the points `spans[i, 0]:spans[i, 1]`.
    `boxes[i]` is their bounding box: the per-axis maxima followed by the per-axis minima.
    """

    ids: np.ndarray
    points: np.ndarray
    spans: np.ndarray
    boxes: np.ndarray
    smallest_ids: np.ndarray

    @classmethod
    def build(
        cls, ids: np.ndarray, points: np.ndarray, leaf_size: int = LEAF_SIZE
    ) -> "KdTree":
        """Split at the median of the widest axis until the leaves have about `leaf_size` points."""
        num_leaves = 1 << ((len(ids) - 1) // max(leaf_size, 2)).bit_length()
        order, spans, boxes = np.argsort(ids), [(0, len(ids))], []
        for node in range(2 * num_leaves - 1):
            start, end = spans[node]
            node_points = points[order[start:end]]
            high = node_points.max(axis=0)
            low = node_points.min(axis=0)
            boxes.append(np.concatenate([high, low]))
            if node < num_leaves - 1:
                axis = np.argmax(high.astype(float) - low)
                order[start:end] = order[start:end][
                    np.argsort(node_points[:, axis], kind="stable")
                ]
                spans += [(start, (start + end) // 2), ((start + end) // 2, end)]
        min_ids = [ids[order[start:end]].min() for start, end in spans]
        return cls(
            ids[order],
            points[order],
            np.array(spans),
            np.array(boxes),
            np.array(min_ids),
        )

    def to_bytes(self) -> bytes:
        return pack_arrays(*(getattr(self, field.name) for field in fields(self)))

    @classmethod
    def from_bytes(cls, packed: bytes) -> "KdTree":
        return cls(*unpack_arrays(packed))

    def search(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        thresholds: np.ndarray | None = None,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each query's top k as (query index, id, score), ranked with ties to the lower id.

        A query never matches its own id. `thresholds` gives each query a (score, id) to beat, such
        as its kth result from another tree. Nodes are visited best-first for the whole query batch,
        and a query prunes any node whose bounding box cannot improve on its kth result.
        """
        if thresholds is None:
            thresholds = np.tile([NO_SCORE, NO_ID], (len(queries), 1))
        top_k = _TopK(thresholds, k)
        max_abs_score = _max_abs(queries) * _max_abs(self.boxes[0]) * queries.shape[1]
        queries = queries.astype(
            float if max_abs_score < _FLOAT64_EXACT_INT_LIMIT else object
        )
        # A box's upper bound uses its maximum where the query is positive, its minimum elsewhere.
        split_queries = np.hstack([np.maximum(queries, 0), np.minimum(queries, 0)])
        frontier = []

        def push_node(node: int, query_idx: np.ndarray) -> None:
            bounds = _inner_products(split_queries[query_idx], self.boxes[node])
            heapq.heappush(frontier, (-float(bounds.mean()), node, query_idx, bounds))

        push_node(0, np.arange(len(queries)))
        while frontier:
            _, node, query_idx, bounds = heapq.heappop(frontier)
            query_idx = query_idx[
                top_k.beaten_by(query_idx, bounds[:, None], self.smallest_ids[node])[
                    :, 0
                ]
            ]
            if not len(query_idx):
                continue
            if 2 * node + 1 < len(self.spans):
                push_node(2 * node + 1, query_idx)
                push_node(2 * node + 2, query_idx)
                continue
            leaf = slice(*self.spans[node])
            ids = self.ids[leaf]
            scores = _inner_products(queries[query_idx], self.points[leaf].T)
            is_better = top_k.beaten_by(query_idx, scores, ids) & (
                query_ids[query_idx, None] != ids
            )
            row, column = np.nonzero(is_better)
            top_k.insert(query_idx[row], scores[row, column], ids[column])
        return top_k.above_floors()


class _TopK:
    """Sorted running top-k results per query. Unfilled slots hold the query's threshold."""

    def __init__(self, thresholds: np.ndarray, k: int):
        self.floors, self.k = thresholds, k
        self.scores, self.ids = np.repeat(thresholds.T[:, :, None], k, axis=2)

    def beaten_by(
        self, query_idx: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> np.ndarray:
        kth_score = self.scores[query_idx, -1:]
        kth_id = self.ids[query_idx, -1:]
        return (scores > kth_score) | (scores == kth_score) & (ids < kth_id)

    def insert(
        self, query_idx: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> None:
        affected = np.unique(query_idx)
        query_idx = np.append(query_idx, np.repeat(affected, self.k))
        scores = np.append(scores, self.scores[affected])
        ids = np.append(ids, self.ids[affected])
        order = np.lexsort((ids, ~scores, query_idx))
        top_idx = order[
            np.searchsorted(query_idx[order], affected)[:, None] + np.arange(self.k)
        ]
        self.scores[affected], self.ids[affected] = scores[top_idx], ids[top_idx]

    def above_floors(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        is_filled = (self.scores != self.floors[:, :1]) | (
            self.ids != self.floors[:, 1:]
        )
        return np.nonzero(is_filled)[0], self.ids[is_filled], self.scores[is_filled]


def pack_arrays(*arrays: np.ndarray) -> bytes:
    """Serialize integer arrays, downcasting each to the narrowest dtype that fits."""
    buffer = io.BytesIO()
    dtypes = (
        np.min_scalar_type(max(-_max_abs(array) - 1, NO_SCORE)) for array in arrays
    )
    np.savez(buffer, *(array.astype(dtype) for array, dtype in zip(arrays, dtypes)))
    return buffer.getvalue()


def unpack_arrays(packed: bytes) -> list[np.ndarray]:
    return [array.astype(np.int64) for array in np.load(io.BytesIO(packed)).values()]


def _max_abs(values: np.ndarray) -> int:
    return max(int(values.max(initial=0)), -int(values.min(initial=0)))


def _inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    products = queries @ vectors.astype(queries.dtype)
    if queries.dtype == object:
        products = np.clip(products, NO_SCORE + 1, NO_ID)
    return products.astype(np.int64)
