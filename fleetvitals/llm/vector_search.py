"""Exact top-k inner product search using a vector-approximation file (VA-file; Weber, Schek and Blott, 1998).

The VA-file is a table of pages. Each page stores on the order of a thousand vectors, the boundaries (``marks``) that
split each dimension into equal-frequency cells, and the cell index of each component. A search scans the cells to get
lower and upper distance bounds, then reads exact vectors in order of lower bound until no remaining vector can enter
the top k. Distance is defined as the negated inner product.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from fleetvitals.llm.arrays import positions_in_runs
from fleetvitals.llm.batches import MEGABYTE, map_batches
from fleetvitals.llm.vectors import as_matrix, is_finite
from fleetvitals.workspace import ship_library, materialize

_PAGE_BYTES = MEGABYTE
_QUERIES_PER_SCAN = 256
# Bounds are widened by this fraction of the largest possible product, which far exceeds any floating-point error.
_ROUNDING_TOLERANCE = 1e-11


def build_approximation_file(embeddings: DataFrame, bits: int = 6) -> DataFrame:
    """Build reusable VA-file pages for ``embeddings(vec_id, embedding)``, quantized to ``bits`` per component.

    Each page fits cell boundaries to its own rows, so no sampling or shuffle is needed. Rows with a null id, a null
    vector, or a null or non-finite component are dropped. Rows with duplicate ids are separate candidates.
    Integer vectors stay integers. Extra columns are ignored, and empty input produces no pages.
    """
    if not 1 <= bits <= 8:
        raise ValueError("bits must be from 1 to 8")

    def build_page(batch: pa.RecordBatch) -> tuple:
        vectors = as_matrix(batch["embedding"])
        ranks = np.linspace(0, len(vectors) - 1, 2**bits + 1).round().astype(int)
        boundaries = np.sort(vectors, axis=0)[ranks].astype(np.float64)
        cells = np.empty(vectors.shape, np.uint8)
        for dimension in range(vectors.shape[1]):
            cells[:, dimension] = np.searchsorted(
                boundaries[1:-1, dimension], vectors[:, dimension], "right"
            )
        return (
            [batch["vec_id"].to_numpy()],
            [boundaries.ravel()],
            [cells.tobytes()],
            [vectors.ravel()],
        )

    schema = f"ids array<bigint>, marks array<double>, cells binary, vectors array<{_widened_element_type(embeddings)}>"
    return map_batches(
        _filter_valid_embeddings(embeddings), build_page, schema, _PAGE_BYTES
    )


def search_top_k(
    pages: DataFrame, queries: DataFrame, k: int, tile_bytes: int = 32 * MEGABYTE
) -> DataFrame:
    """Return up to ``k`` highest inner products per query as ``(query_id, rank, vec_id, score)``.

    ``queries(vec_id, embedding)`` is filtered as in ``build_approximation_file`` and deduplicated by id, keeping
    the minimum vector. Rows with the query's own id are excluded. Ties are broken by ascending id. Shorter vectors
    are zero-padded. If both sides are integers, scores are exact and must fit in 64 bits.

    Queries are hash-partitioned into blocks and pages into stripes, each about ``tile_bytes`` in size. A task searches
    one stripe for one block and returns ``k`` rows per query, so neither side is broadcast and duplicate vectors
    do not inflate intermediate results.
    """
    if k < 1:
        raise ValueError("k must be positive")
    ship_library(pages.sparkSession)
    score_type = (
        "bigint"
        if _widened_element_type(queries)
        == _widened_element_type(pages, "vectors")
        == "bigint"
        else "double"
    )
    queries = materialize(
        _filter_valid_embeddings(queries)
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding")),
        "queries",
    )
    n_blocks = _parts(queries, F.size("embedding") + 1, tile_bytes)
    n_stripes = _parts(pages, F.length("cells") + F.size("ids"), tile_bytes)
    n_stripes = max(
        n_stripes, -(-pages.sparkSession.sparkContext.defaultParallelism // n_blocks)
    )

    tiled_queries = queries.select(
        _hash_bucket(n_blocks, "vec_id").alias("block"),
        _explode_buckets(n_stripes).alias("stripe"),
        "*",
    )
    tiled_pages = pages.select(
        _explode_buckets(n_blocks).alias("block"),
        _hash_bucket(n_stripes, "ids").alias("stripe"),
        "*",
    )
    tiles = tiled_queries.groupBy("block", "stripe").cogroup(
        tiled_pages.groupBy("block", "stripe")
    )
    search = partial(
        _search_tile, k=k, score_type=np.int64 if score_type == "bigint" else np.float64
    )
    candidates = tiles.applyInArrow(
        lambda query_block, stripe: search(query_block, stripe),
        f"query_id bigint, vec_id bigint, score {score_type}",
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _widened_element_type(df: DataFrame, column: str = "embedding") -> str:
    return (
        "bigint"
        if isinstance(df.schema[column].dataType.elementType, IntegralType)
        else "double"
    )


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    vector = F.col("embedding").cast(f"array<{_widened_element_type(embeddings)}>")
    typed_embeddings = embeddings.select(F.col("vec_id").cast("bigint"), vector)
    return typed_embeddings.filter(F.isnotnull("vec_id") & is_finite("embedding"))


def _parts(df: DataFrame, values_per_row: Column, max_bytes: int) -> int:
    return 1 + 8 * (df.agg(F.sum(values_per_row)).first()[0] or 0) // max_bytes


def _hash_bucket(n_buckets: int, key: str) -> Column:
    return F.pmod(F.hash(key), F.lit(n_buckets))


def _explode_buckets(n_buckets: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n_buckets - 1)))


@dataclass(frozen=True)
class _Page:
    ids: np.ndarray
    marks: np.ndarray
    cells: np.ndarray
    vectors: np.ndarray

    @classmethod
    def read(cls, pages: pa.Table, row_idx: int) -> "_Page":
        ids, boundaries, vectors = (
            pages[name][row_idx].values.to_numpy()
            for name in ("ids", "marks", "vectors")
        )
        shape = len(ids), len(vectors) // len(ids)
        cells = np.frombuffer(pages["cells"][row_idx].as_buffer(), np.uint8)
        return cls(ids, boundaries, cells.reshape(shape), vectors.reshape(shape))

    def contenders(self, k: int) -> "_Page":
        """Prune duplicate vectors that cannot reach the top k, keeping the ``k + 1`` smallest ids for each vector.

        One of those ids may be excluded as the query's own, which still leaves ``k`` rows that outrank the pruned ones.
        """
        order = np.lexsort((self.ids, *self.vectors.T))
        ids = self.ids[order]
        vectors = self.vectors[order]
        is_new_vector = np.append(True, (vectors[1:] != vectors[:-1]).any(axis=1))
        running_id_count = np.cumsum(np.append(True, ids[1:] != ids[:-1]))
        keep_idx = order[
            running_id_count - np.maximum.accumulate(running_id_count * is_new_vector)
            <= k
        ]
        if len(keep_idx) == len(order):
            return self
        return _Page(
            self.ids[keep_idx], self.marks, self.cells[keep_idx], self.vectors[keep_idx]
        )

    def distance_bounds(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on the distance from each query to any point in each vector's cell."""
        n_dims = self.cells.shape[1]
        boundary_idx = self.cells.astype(np.intp) * n_dims + np.arange(n_dims)
        low = self.marks[boundary_idx]
        high = self.marks[boundary_idx + n_dims]
        estimate = queries @ ((low + high) / -2).T
        max_error = (
            np.abs(queries)
            @ ((high - low) / 2 + _ROUNDING_TOLERANCE * np.maximum(-low, high)).T
        )
        return estimate - max_error, estimate + max_error


class _TopKAccumulator:
    """Tracks the running top ``k`` rows and the distance threshold for pruning for each query in a batch."""

    def __init__(self, query_ids: np.ndarray, queries: np.ndarray, k: int):
        self._query_ids = query_ids
        self._queries = queries
        self._k = k
        self._limits = np.full(len(queries), np.finfo(float).max)
        self._best = (
            np.empty(0, np.int64),
            np.empty(0, queries.dtype),
            np.empty(0, np.int64),
        )

    def visit(self, page: _Page) -> int:
        """Update the top k from a page and return the number of exact vectors read."""
        n_dims = page.cells.shape[1]
        queries = np.pad(
            self._queries[:, :n_dims],
            [(0, 0), (0, max(n_dims - self._queries.shape[1], 0))],
        )
        query_idx, row_idx, lower_bounds = self._candidates(page, queries)
        n_reads, reads_per_query = 0, self._k
        while len(query_idx):
            in_batch = positions_in_runs(query_idx) < reads_per_query
            distances = -np.einsum(
                "ij,ij->i",
                queries[query_idx[in_batch]],
                page.vectors[row_idx[in_batch]],
            )
            self._offer(query_idx[in_batch], distances, page.ids[row_idx[in_batch]])
            is_pending = ~in_batch & (lower_bounds <= self._limits[query_idx])
            query_idx = query_idx[is_pending]
            row_idx = row_idx[is_pending]
            lower_bounds = lower_bounds[is_pending]
            n_reads = n_reads + len(distances)
            reads_per_query = min(2 * reads_per_query, 64)
        return n_reads

    def rows(self) -> pa.Table:
        query_idx, distances, ids = self._best
        return pa.table(
            {"query_id": self._query_ids[query_idx], "vec_id": ids, "score": -distances}
        )

    def _candidates(
        self, page: _Page, queries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the rows that the cell bounds cannot prune, sorted by query and lower bound."""
        lower_bounds, upper_bounds = page.distance_bounds(queries)
        is_self_match = self._query_ids[:, None] == page.ids
        lower_bounds[is_self_match] = upper_bounds[is_self_match] = np.inf
        if len(page.ids) >= self._k:
            np.minimum(
                self._limits,
                np.partition(upper_bounds, self._k - 1, axis=1)[:, self._k - 1],
                out=self._limits,
            )
        query_idx, row_idx = np.nonzero(lower_bounds <= self._limits[:, None])
        order = np.lexsort((lower_bounds[query_idx, row_idx], query_idx))
        return query_idx[order], row_idx[order], lower_bounds[query_idx, row_idx][order]

    def _offer(self, *candidates: np.ndarray) -> None:
        query_idx, distances, ids = map(np.concatenate, zip(self._best, candidates))
        order = np.lexsort((ids, distances, query_idx))
        ranks = positions_in_runs(query_idx[order])
        kth_idx = order[ranks == self._k - 1]
        top_k_idx = order[ranks < self._k]
        np.minimum.at(self._limits, query_idx[kth_idx], distances[kth_idx])
        self._best = query_idx[top_k_idx], distances[top_k_idx], ids[top_k_idx]


def _search_tile(
    query_block: pa.Table, stripe: pa.Table, k: int, score_type: type
) -> pa.Table:
    pages = [
        _Page.read(stripe, row_idx).contenders(k) for row_idx in range(stripe.num_rows)
    ]
    results = []
    for start in range(0, max(query_block.num_rows, 1), _QUERIES_PER_SCAN):
        batch = query_block.slice(start, _QUERIES_PER_SCAN)
        top_k = _TopKAccumulator(
            batch["vec_id"].to_numpy(),
            as_matrix(batch["embedding"]).astype(score_type),
            k,
        )
        for page in pages:
            top_k.visit(page)
        results.append(top_k.rows())
    return pa.concat_tables(results)
