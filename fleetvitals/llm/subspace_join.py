"""Exact cosine similarity self-join based on the pigeonhole principle.

Unit vectors with a cosine similarity of at least ``t`` are within a squared distance of ``2 - 2t``. A random rotation
spreads that distance evenly over the dimensions, which are then split into blocks of eight. At least one block must
contribute no more than the average, so a range join per block finds every similar pair with few false positives.

Each block's range join uses its own grid. A vector is assigned to its home cell (``is_resident``) and replicated to
higher-numbered cells within the search radius. A pair is verified and counted only in the first block that finds it.
To make all tasks agree on that block, rotated vectors are quantized to small integers, whose distances have no
floating-point error. The radius is widened to cover the quantization error.

Large groups of near duplicates skip pairwise comparison. Members within half the radius of the centroid form a dense
cluster: by the triangle inequality, all their pairs match and belong to the first block, so they are counted in bulk.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetvitals.llm.arrays import to_list_array, lengths_to_offsets, spread
from fleetvitals.llm.batches import MEGABYTE, map_batches
from fleetvitals.llm.vectors import as_matrix, normalize_rows
from fleetvitals.operators.components import union_sets
from fleetvitals.workspace import materialize

TILE_BYTES = 16 * MEGABYTE

_BLOCK_WIDTH = 8
_LATTICE_SCALE = 2**10
_SAMPLE_ROWS = 4096
_MIN_SPLITS = 2
_LEAF_ROWS = 128
_CANDIDATES_PER_STEP = 4096
_PAIRS_PER_STEP = 8192
_DENSE_CLUSTER_PROBES = 64
_MIN_DENSE_CLUSTER_ROWS = 16


def find_cosine_links(
    vectors: DataFrame, min_cosine: float, tile_bytes: int = TILE_BYTES
) -> DataFrame:
    """Link similar ``vectors(node, weight, embedding)`` and return ``(node, links, root)``.

    Embeddings must be finite and nonzero. Pairs are aggregated within each task and never shuffled. Summed over a
    node's rows, ``links`` is the total weight of its neighbors with a cosine similarity of at least ``min_cosine``.
    The edges from ``node`` to ``root`` have the same connected components as the full similarity graph.

    Grid boundaries are quantiles of a sample of 4,096 vectors; the sample only affects load balancing.
    A cell with more than ``tile_bytes`` of vectors is split into shards, with one task per pair of shards.
    """
    if not 0 < min_cosine <= 1:
        raise ValueError("min_cosine must be above 0 and at most 1")
    n_vectors, n_dims = vectors.agg(
        F.count("*"), F.coalesce(F.max(F.size("embedding")), F.lit(1))
    ).first()
    rows_per_shard = max(tile_bytes // (8 * n_dims), 1)
    sample = (
        vectors.orderBy(F.xxhash64("node")).limit(_SAMPLE_ROWS).toArrow()["embedding"]
    )
    n_splits = max(_MIN_SPLITS, (2 * n_vectors // rows_per_shard).bit_length())
    subspaces = vectors.sparkSession.sparkContext.broadcast(
        _Subspaces.fit(sample, n_dims, min_cosine, n_splits)
    )

    with_cells = map_batches(
        vectors.select("node", "weight", "embedding"),
        lambda batch: (*batch.columns, subspaces.value.places(batch["embedding"])),
        f"node bigint, weight bigint, embedding {vectors.schema['embedding'].dataType.simpleString()}, "
        "places array<struct<block int, cell bigint, is_resident boolean>>",
        MEGABYTE,
    )
    members = with_cells.select("node", "weight", "embedding", F.inline("places"))
    shard_counts = members.groupBy("block", "cell").agg(
        F.ceil(F.count("*") / rows_per_shard).cast("int").alias("shards")
    )
    n_shards = F.coalesce("shards", F.lit(1))
    tiles = (
        members.join(
            materialize(shard_counts.filter("shards > 1"), "crowded-cells"),
            ["block", "cell"],
            "left",
        )
        .withColumn("shard", F.pmod(F.hash("node"), n_shards))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), n_shards - 1)))
        .withColumns(
            {"low": F.least("shard", "partner"), "high": F.greatest("shard", "partner")}
        )
        .drop("shards", "partner")
        .groupBy("block", "cell", "low", "high")
    )
    return tiles.applyInArrow(
        lambda tile: _Tile(tile, subspaces.value).links(),
        "node bigint, links bigint, root bigint",
    )


@dataclass(frozen=True)
class _Subspaces:
    """Rotation matrix, per-block squared distance threshold (``budget``) and grid boundaries by block and dimension."""

    rotation: np.ndarray
    min_cosine: float
    budget: int
    cuts: list[list[np.ndarray]]

    @classmethod
    def fit(
        cls, sample: pa.ChunkedArray, n_dims: int, min_cosine: float, n_splits: int
    ) -> "_Subspaces":
        """Fit each block's grid by bisecting its cells ``n_splits`` times, cycling through its dimensions."""
        n_blocks = -(-n_dims // _BLOCK_WIDTH)
        padded_dims = n_blocks * _BLOCK_WIDTH
        rotation = np.linalg.qr(
            np.random.default_rng(0).standard_normal((padded_dims, padded_dims))
        )[0][:n_dims]
        _, radius = _lattice_distance_bounds(min_cosine, padded_dims)
        subspaces = cls(
            _quantize_for_exact_dot(rotation),
            min_cosine,
            int(radius**2 / n_blocks) + 1,
            [],
        )
        points = (
            subspaces.lattice(subspaces.scaled(sample))
            if len(sample)
            else np.zeros((1, n_blocks, _BLOCK_WIDTH))
        )
        bins_per_axis = [
            2 ** len(range(axis, n_splits, _BLOCK_WIDTH))
            for axis in range(_BLOCK_WIDTH)
        ]
        quantiles = [np.arange(1, n_bins) / n_bins for n_bins in bins_per_axis]
        grids = [
            [np.rint(np.quantile(*pair)) for pair in zip(block, quantiles)]
            for block in points.transpose(1, 2, 0)
        ]
        return replace(subspaces, cuts=grids)

    def scaled(self, embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Convert vectors to float64 and scale them losslessly by powers of two so that squaring cannot overflow."""
        vectors = as_matrix(embeddings, len(self.rotation)).astype(np.float64)
        return np.ldexp(
            vectors,
            -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1],
            out=vectors,
        )

    def lattice(self, vectors: np.ndarray) -> np.ndarray:
        """Normalize, rotate and quantize vectors to integer values, indexed by vector, block and dimension."""
        rotated = _quantize_for_exact_dot(normalize_rows(vectors)) @ self.rotation
        return (
            np.rint(rotated * _LATTICE_SCALE)
            .astype(np.float32)
            .reshape(len(vectors), -1, _BLOCK_WIDTH)
        )

    def places(self, embeddings: pa.Array) -> pa.ListArray:
        """Return the home cell and the higher-numbered cells within the search radius for each vector and block."""
        points = self.lattice(self.scaled(embeddings))
        cells_by_block = [
            self._cells_in_range(points[:, block], block)
            for block in range(len(self.cuts))
        ]
        rows, *fields = map(np.concatenate, zip(*cells_by_block))
        order = np.argsort(rows, kind="stable")
        assignments = pa.StructArray.from_arrays(
            [field[order] for field in fields], ["block", "cell", "is_resident"]
        )
        return to_list_array(lengths_to_offsets(np.bincount(rows)), assignments)

    def _cells_in_range(self, points: np.ndarray, block: int) -> tuple[np.ndarray, ...]:
        rows, remaining_budget = np.arange(len(points)), np.full(
            len(points), float(self.budget)
        )
        home_cells = cells = np.zeros(len(points), np.int64)
        for values, splits in zip(points.T.astype(np.float64), self.cuts[block]):
            home_cells = home_cells * (len(splits) + 1) + np.searchsorted(
                splits, values, "right"
            )
            min_bin, max_bin = (
                np.searchsorted(
                    splits, values[rows] + sign * np.sqrt(remaining_budget), "right"
                )
                for sign in (-1, 1)
            )
            parents, offsets = spread(max_bin - min_bin + 1)
            rows, bins, edges = (
                rows[parents],
                min_bin[parents] + offsets,
                np.concatenate([[-np.inf], splits, [np.inf]]),
            )
            gaps = values[rows] - np.clip(values[rows], edges[bins], edges[bins + 1])
            cells, remaining_budget = cells[parents] * (
                len(splits) + 1
            ) + bins, np.maximum(remaining_budget[parents] - gaps**2, 0)
        rows, cells = rows[cells >= home_cells[rows]], cells[cells >= home_cells[rows]]
        return (
            rows,
            np.full(len(rows), block, np.int32),
            cells,
            cells == home_cells[rows],
        )


def _lattice_distance_bounds(min_cosine: float, n_dims: int) -> tuple[float, float]:
    """Return the quantized distances up to which a match is guaranteed and beyond which it is impossible."""
    distance = _LATTICE_SCALE * np.sqrt(2 - 2 * min_cosine)
    quantization_error = 1.05 * np.sqrt(n_dims)
    return distance - quantization_error, distance + quantization_error


def _quantize_for_exact_dot(matrix: np.ndarray) -> np.ndarray:
    """Round to 24 fractional bits so that inner products of unit vectors are exact in any summation order."""
    return np.rint(matrix * 2**24) / 2**24


class _Tile:
    """The local join for one cell of a block's grid, or for a pair of that cell's shards."""

    def __init__(self, members: pa.Table, subspaces: _Subspaces):
        self._members, self._space = members, subspaces
        self._block = members["block"][0].as_py()
        self._vectors = subspaces.scaled(members["embedding"])
        self._norms = np.sqrt(np.einsum("ij,ij->i", self._vectors, self._vectors))
        chunks = np.array_split(self._vectors, 1 + len(members) // _CANDIDATES_PER_STEP)
        self._lattice = np.concatenate([subspaces.lattice(chunk) for chunk in chunks])
        self._weights = members["weight"].to_numpy()
        self._links = np.zeros(len(members), np.int64)
        self._root = np.arange(len(members))

    def links(self) -> pa.Table:
        search = _RangeSearch(self._lattice[:, self._block], self._space.budget)
        cluster_masks = list(self._knots())
        for left, right, self_join in self._sides():
            for in_cluster in cluster_masks:
                clustered = left[in_cluster[left]]
                left = left[~in_cluster[left]]
                unclustered_right = right[~in_cluster[right]]
                if self._block == 0:
                    self._link_all(clustered, right[in_cluster[right]], self_join)
                self._link_close(
                    search.pairs(
                        clustered,
                        (
                            np.concatenate([unclustered_right, left])
                            if self_join
                            else unclustered_right
                        ),
                    )
                )
            self._link_close(search.pairs(left, right, self_join))
        nodes = self._members["node"].to_numpy()
        return pa.table(
            {"node": nodes, "links": self._links, "root": nodes[self._root]}
        ).filter(self._links > 0)

    def _sides(self) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
        """Yield the left and right row indices to join, and whether to also self-join the left side.

        Each pair includes at least one vector in its home cell and, in a two-shard tile, one vector from each shard.
        """
        is_resident = self._members["is_resident"].to_numpy()
        low_shard, high_shard = (
            self._members[name][0].as_py() for name in ("low", "high")
        )
        in_low_shard = self._members["shard"].to_numpy() == low_shard
        if low_shard == high_shard:
            yield np.flatnonzero(is_resident), np.flatnonzero(~is_resident), True
        else:
            yield np.flatnonzero(is_resident & in_low_shard), np.flatnonzero(
                ~in_low_shard
            ), False
            yield np.flatnonzero(is_resident & ~in_low_shard), np.flatnonzero(
                ~is_resident & in_low_shard
            ), False

    def _knots(self) -> Iterator[np.ndarray]:
        """Yield masks of disjoint dense clusters around evenly spaced rows. A missed cluster only slows the join."""
        points = self._lattice.reshape(len(self._lattice), -1)
        guaranteed_radius, _ = _lattice_distance_bounds(
            self._space.min_cosine, points.shape[1]
        )
        is_unassigned = np.ones(len(points), bool)
        for probe in np.unique(
            np.linspace(0, len(points) - 1, _DENSE_CLUSTER_PROBES).astype(int)
        ):
            neighbors = np.flatnonzero(
                is_unassigned
                & (points @ points[probe] >= self._space.min_cosine * _LATTICE_SCALE**2)
            )
            if len(neighbors) < _MIN_DENSE_CLUSTER_ROWS:
                continue
            offsets = self._lattice[neighbors] - np.rint(
                self._lattice[neighbors].mean(axis=0)
            )
            sq_distances = np.einsum("ijk,ijk->ij", offsets, offsets).astype(np.float64)
            in_cluster = np.zeros_like(is_unassigned)
            in_cluster[neighbors] = (4 * sq_distances[:, 0] <= self._space.budget) & (
                2 * np.sqrt(sq_distances.sum(axis=1)) <= guaranteed_radius
            )
            if in_cluster.sum() >= _MIN_DENSE_CLUSTER_ROWS:
                is_unassigned &= ~in_cluster
                yield in_cluster

    def _link_all(self, left: np.ndarray, right: np.ndarray, self_join: bool) -> None:
        if not len(left) or not (self_join or len(right)):
            return
        left_weights = self._weights[left]
        all_rows = np.concatenate([left, right])
        self._links[left] += self._weights[right].sum() + self_join * (
            left_weights.sum() - left_weights
        )
        self._links[right] += left_weights.sum()
        union_sets(self._root, all_rows, np.full_like(all_rows, left[0]))

    def _link_close(self, candidates: Iterator[np.ndarray]) -> None:
        for pairs in candidates:
            for start in range(0, pairs.shape[1], _PAIRS_PER_STEP):
                left, right = self._verified(*pairs[:, start : start + _PAIRS_PER_STEP])
                np.add.at(self._links, left, self._weights[right])
                np.add.at(self._links, right, self._weights[left])
                union_sets(self._root, left, right)

    def _verified(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        differences = self._lattice[left] - self._lattice[right]
        sq_distances = np.einsum("ijk,ijk->ij", differences, differences)
        is_first_block = (
            np.argmax(sq_distances <= self._space.budget, axis=1) == self._block
        )
        is_candidate = is_first_block & (
            sq_distances.sum(axis=1) <= self._space.budget * sq_distances.shape[1]
        )
        left = left[is_candidate]
        right = right[is_candidate]
        dot_products = np.einsum("ij,ij->i", self._vectors[left], self._vectors[right])
        is_match = (
            dot_products / (self._norms[left] * self._norms[right])
            >= self._space.min_cosine
        )
        return left[is_match], right[is_match]


class _RangeSearch:
    """A range join that recursively bisects the left side along its widest axis and prunes out-of-range right rows."""

    def __init__(self, points: np.ndarray, max_sq_distance: int):
        self._points = np.ascontiguousarray(points)
        self._budget = max_sq_distance
        # Append two coordinates so that a squared distance can be computed as a single inner product.
        sq_norms = np.square(points).sum(axis=1)
        ones = np.ones(len(points), np.float32)
        self._as_left = np.column_stack([-2 * points, sq_norms, ones])
        self._as_right = np.column_stack([points, ones, sq_norms])

    def pairs(
        self, left: np.ndarray, right: np.ndarray, self_join: bool = False
    ) -> Iterator[np.ndarray]:
        """Yield batches of distinct in-range left-right pairs, plus pairs within ``left`` if ``self_join`` is set."""
        if not len(left):
            return
        left_points = self._points[left]
        right_points = self._points[right]
        box_min = left_points.min(axis=0)
        box_max = left_points.max(axis=0)
        gaps = right_points - np.clip(right_points, box_min, box_max)
        right = right[np.einsum("ij,ij->i", gaps, gaps) <= self._budget]
        if len(left) > _LEAF_ROWS:
            lower_half, upper_half = np.array_split(
                left[np.argsort(left_points[:, np.argmax(box_max - box_min)])], 2
            )
            yield from self.pairs(
                lower_half,
                np.concatenate([right, upper_half]) if self_join else right,
                self_join,
            )
            yield from self.pairs(upper_half, right, self_join)
            return
        if self_join:
            symmetric_pairs = self._close(left, left)
            yield symmetric_pairs[:, symmetric_pairs[0] < symmetric_pairs[1]]
        for start in range(0, len(right), _CANDIDATES_PER_STEP):
            yield self._close(left, right[start : start + _CANDIDATES_PER_STEP])

    def _close(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        sq_distances = self._as_left[left] @ self._as_right[right].T
        left_idx, right_idx = np.divmod(
            np.flatnonzero(sq_distances <= self._budget), len(right)
        )
        return np.stack([left[left_idx], right[right_idx]])
