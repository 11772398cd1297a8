"""Approximate nearest neighbour search using query-aware LSH with collision counting.

Based on Gan et al. (C2LSH, 2012) and Huang et al. (QALSH, 2015). Each shard of vectors keeps one
sorted array per random projection. A window is centred on the query in every array and widens with
the search radius (virtual rehashing). Exact distances are computed for vectors that fall into
enough windows, and the search ends when ``k`` of them lie within the radius.

Every vector is indexed in one shard. Queries are streamed through each shard in batches, and the
per-shard top ``k`` results are merged. Shards are searched in batches of increasing size, and only
return vectors that rank ahead of a query's ``k``-th neighbour from earlier batches. The number of
rows shuffled per query is therefore logarithmic in the number of shards, and the windows narrow
with each batch of shards.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import repeat
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartpath.llm.support.files import SideTable
from cartpath.llm.support.tasks import Columns, map_partitions
from cartpath.plans.scratch import materialize
from cartpath.sources.tables import empty_table

SHARD_VECTORS = 8192

# Exclusive upper bound on (distance, id): only vectors that sort before it are returned.
Bound = tuple[float, int]
NO_BOUND: Bound = math.inf, 0

_RESULT_SCHEMA = "query_id long, vec_id long, score double"
_SHARD_BATCH_GROWTH_FACTOR = 8
_QUERIES_PER_BATCH = 256
_SLOWEST_GROWTH, _FASTEST_GROWTH = 1.05, 16.0

# Upper bound on the relative rounding error between projections of identical vectors.
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class LshConfig:
    """LSH parameters: projection count, window half-width in radii, and false negative rate.

    ``miss_chance`` is the probability of missing a vector at exactly the search radius; closer
    vectors are less likely to be missed.
    """

    projections: int = 128
    half_width: float = 1.4
    miss_chance: float = 0.03
    seed: int = 0

    @property
    def collision_threshold(self) -> int:
        """Minimum number of collisions before a vector's exact distance is computed."""
        collision_prob = 2 * NormalDist().cdf(self.half_width) - 1
        mean = self.projections * collision_prob
        stddev = math.sqrt(mean * (1 - collision_prob))
        return max(1, math.ceil(NormalDist(mean, stddev).inv_cdf(self.miss_chance)))

    def directions(self, dimensions: int) -> np.ndarray:
        """Return a standard normal random matrix with one row per projection."""
        return np.random.default_rng(self.seed).standard_normal(
            (self.projections, dimensions)
        )

    def growth(self, collisions: int) -> float:
        """Estimate the radius multiplier needed to reach a vector with this many collisions."""
        collision_rate = (collisions + 0.5) / (self.projections + 1)
        factor = self.half_width / NormalDist().inv_cdf((1 + collision_rate) / 2)
        return min(max(factor, _SLOWEST_GROWTH), _FASTEST_GROWTH)


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    hashing: LshConfig = LshConfig(),
    shard_vectors: int = SHARD_VECTORS,
) -> DataFrame:
    """Return the approximate ``k`` nearest vectors for each query, or all if there are fewer.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Returns ``query_id``,
    a one-based ``rank``, ``vec_id`` and the exact Euclidean distance as ``score``; ties go to the
    smaller id. A query never matches its own id or vectors of a different dimension. Rows are
    skipped if the id is null, or if the vector is null, zero or has a null or non-finite component.
    Repeated ids are deduplicated, keeping the smallest vector. Empty input returns no rows.
    """
    if k < 1:
        raise ValueError("at least one neighbour must be asked for")
    num_shards = max(1, math.ceil(vectors.count() / shard_vectors))
    shard_id = F.pmod(F.xxhash64("vec_id"), F.lit(num_shards))
    valid_queries = _deduplicate_vectors(_filter_valid_vectors(queries))
    top_k = _select_top_k(
        empty_table(vectors.sparkSession, StructType.fromDDL(_RESULT_SCHEMA)), k
    )
    for shard_batch in _iter_shard_batches(num_shards):
        batch_vectors = _filter_valid_vectors(vectors).where(
            shard_id.between(shard_batch[0], shard_batch[-1])
        )
        sharded_vectors = _deduplicate_vectors(
            batch_vectors.repartition(len(shard_batch), "vec_id")
        )
        bounded_queries = SideTable.store(
            _with_bounds(valid_queries, top_k.where(F.col("rank") == k))
        )
        search_fn = partial(
            _search_shard, queries=bounded_queries, k=k, hashing=hashing
        )
        candidates = map_partitions(sharded_vectors, search_fn, _RESULT_SCHEMA)
        top_k = materialize(
            _select_top_k(candidates.unionByName(top_k.drop("rank")), k)
        )
    return top_k


def _iter_shard_batches(num_shards: int) -> Iterator[range]:
    """Yield consecutive ranges of shard ids that grow geometrically in size."""
    start, stop = 0, _SHARD_BATCH_GROWTH_FACTOR
    while start < num_shards:
        yield range(start, min(stop, num_shards))
        start = stop
        stop = stop * _SHARD_BATCH_GROWTH_FACTOR


def _with_bounds(queries: DataFrame, kth_neighbours: DataFrame) -> DataFrame:
    """Add the distance and id that a vector must sort before to enter a query's top ``k``."""
    bound_cols = ("bound_score", "bound_id")
    bounds = kth_neighbours.select("query_id", "score", "vec_id").toDF(
        "vec_id", *bound_cols
    )
    return queries.join(bounds, "vec_id", "left").fillna(
        dict(zip(bound_cols, NO_BOUND))
    )


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy("score", "vec_id")
    rank = F.row_number().over(rank_window).alias("rank")
    return candidates.select("query_id", rank, "vec_id", "score").where(
        F.col("rank") <= k
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    )
    is_finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return typed.where(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda x: x != 0)
    )


def _deduplicate_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _group_by_dimension(
    batch: pa.RecordBatch,
) -> Iterator[tuple[int, pa.RecordBatch, np.ndarray]]:
    """Yield the dimension, rows and embedding matrix for each distinct vector dimension."""
    dims = pc.list_value_length(batch["embedding"])
    for dim in dims.unique().to_pylist():
        rows = batch.filter(pc.equal(dims, dim))
        matrix = rows["embedding"].flatten().to_numpy().reshape(-1, dim)
        yield dim, rows, matrix


def _search_shard(
    batches: Iterator[pa.RecordBatch], queries: SideTable, k: int, hashing: LshConfig
) -> Iterator[Columns]:
    shard = list(batches)
    if not shard:
        return
    indexes = {
        dim: CollisionIndex(rows["vec_id"].to_numpy(), matrix, hashing)
        for dim, rows, matrix in _group_by_dimension(pa.concat_batches(shard))
    }
    for query_batch in queries.blocks(_QUERIES_PER_BATCH):
        for dim, rows, matrix in _group_by_dimension(query_batch):
            if dim in indexes:
                ids = rows["vec_id"].to_numpy()
                bounds = zip(
                    rows["bound_score"].to_pylist(), rows["bound_id"].to_pylist()
                )
                searches = indexes[dim].search(ids, matrix, k, bounds)
                yield {
                    "query_id": np.repeat(
                        ids, [len(search.ids) for search in searches]
                    ),
                    "vec_id": np.concatenate([search.ids for search in searches]),
                    "score": np.concatenate([search.distances for search in searches]),
                }


class CollisionIndex:
    """Index of one shard's vectors, sorted along each random projection."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, hashing: LshConfig):
        self.ids = ids
        self.vectors = vectors
        self.hashing = hashing
        self.threshold = hashing.collision_threshold
        self._directions = hashing.directions(vectors.shape[1])
        projected = self._directions @ vectors.T
        order = np.argsort(projected, axis=1)
        self._sorted = np.take_along_axis(projected, order, axis=1)
        self._members = order.ravel()

    def search(
        self,
        ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        bounds: Iterable[Bound] | None = None,
    ) -> list["Search"]:
        """Search the index for a batch of queries, each with its own radius."""
        centres = self._directions @ queries.T
        query_args = zip(
            ids,
            queries,
            self._first_radii(centres).tolist(),
            bounds or repeat(NO_BOUND),
        )
        searches = [Search(self, *args, k) for args in query_args]
        lows = self._slots(centres, "left")
        highs = lows.copy()
        while active := [
            query_idx for query_idx, search in enumerate(searches) if not search.is_done
        ]:
            half_widths = self.hashing.half_width * np.array(
                [searches[i].radius for i in active]
            )
            new_lows = self._slots(centres[:, active] - half_widths, "left")
            new_highs = self._slots(centres[:, active] + half_widths, "right")
            starts = np.hstack([new_lows, highs[active]]).tolist()
            stops = np.hstack([lows[active], new_highs]).tolist()
            for query_idx, bounds in zip(active, zip(starts, stops)):
                new_collisions = [
                    self._members[start:stop] for start, stop in zip(*bounds)
                ]
                searches[query_idx].advance(np.concatenate(new_collisions))
            lows[active], highs[active] = new_lows, new_highs
        return searches

    def _first_radii(self, centres: np.ndarray) -> np.ndarray:
        """Return nonzero initial radii: a small fraction of each query's distance to the shard median."""
        medians = self._sorted[:, [len(self.ids) // 2]]
        radii = (
            np.abs(centres - medians) / _FASTEST_GROWTH
            + np.abs(centres) * _ROUNDING_TOLERANCE
        )
        return radii.mean(axis=0) + np.finfo(float).eps

    def _slots(self, values: np.ndarray, side: str) -> np.ndarray:
        """Return the insertion point for each query and projection, as an offset into ``_members``."""
        positions = [
            projection.searchsorted(targets, side)
            for projection, targets in zip(self._sorted, values)
        ]
        return np.column_stack(positions) + len(self.ids) * np.arange(len(positions))


class Search:
    """Search state for one query: collision counts, radius and current top ``k`` vectors.

    Few vectors in a shard fall within a bound, so a bounded search starts with a radius that
    already covers it.
    """

    def __init__(
        self,
        index: CollisionIndex,
        query_id: int,
        query: np.ndarray,
        radius: float,
        bound: Bound,
        k: int,
    ):
        self._limit, self._limit_id = bound
        self.radius = max(radius, self._limit) if self._limit < math.inf else radius
        self.is_done = False
        self.ids = np.zeros(0, np.int64)
        self.distances = np.zeros(0)
        self.unmeasured = index.ids != query_id
        self._index = index
        self._query = query
        self._k = k
        self._collisions = np.zeros(len(index.ids), np.int32)

    def advance(self, new_collisions: np.ndarray) -> None:
        """Count new collisions, score vectors that reach the threshold and update the search state."""
        index = self._index
        self._collisions += np.bincount(new_collisions, minlength=len(index.ids))
        candidates = np.flatnonzero(
            self.unmeasured & (self._collisions >= index.threshold)
        )
        self.unmeasured[candidates] = False
        candidate_distances = np.sqrt(
            np.square(index.vectors[candidates] - self._query).sum(axis=1)
        )
        wins_tie = (candidate_distances == self._limit) & (
            index.ids[candidates] < self._limit_id
        )
        is_within_bound = (
            (candidate_distances < self._limit) | wins_tie | (self._limit == math.inf)
        )
        ids = np.append(self.ids, index.ids[candidates[is_within_bound]])
        distances = np.append(self.distances, candidate_distances[is_within_bound])
        top_k = np.lexsort([ids, distances])[: self._k]
        self.ids, self.distances = ids[top_k], distances[top_k]

        kth_distance = self.distances[-1] if len(top_k) == self._k else self._limit
        self.is_done = kth_distance <= self.radius or not self.unmeasured.any()
        pivot_idx = max(len(index.ids) - self._k - 1, 0)
        growth_factor = index.hashing.growth(
            np.partition(self._collisions, pivot_idx)[pivot_idx]
        )
        self.radius = min(self.radius * growth_factor, kth_distance)
