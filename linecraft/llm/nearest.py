"""Exact top-k search by inner product with the threshold algorithm over sorted lists.

Queries and vectors meet in units of work: one part of the queries and one part of the vectors. Within a unit, vectors are
taken in blocks. A block keeps one list for each dimension, sorted by component. Reading the lists of a query from its best end
on, no vector that is still unread can score more than the sum over the components next in line. Reading stops where that
bound is below the query's k-th best score so far; equal scores are read on, since the smaller id wins. The vectors read are
scored exactly.

With few dimensions, or queries that point along few of them, most of a block is never read. In dense vectors of many
dimensions the bound falls slowly and nearly all of a block is scored, then as one matrix product.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linecraft.llm.vectors import usable, whole

#: Queries and vectors of a unit of work, and vectors and queries handled at once inside it.
UNIT_QUERIES, UNIT_VECTORS, BLOCK_VECTORS, BLOCK_QUERIES = 50_000, 20_000, 4_000, 250


class Leaders:
    """The best ``k`` scores and ids of each query so far; equal scores go to smaller ids."""

    def __init__(self, queries: int, k: int):
        self.k = k
        self.scores, self.ids = np.full((queries, k), -np.inf), np.zeros((queries, k), np.int64)

    def offer(self, query: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Adds scored vectors, given as parallel arrays of query number, score and id."""
        asked = np.unique(query)
        held = np.repeat(asked, self.k)
        query = np.concatenate([held, query])
        scores = np.concatenate([self.scores[asked].ravel(), scores])
        ids = np.concatenate([self.ids[asked].ravel(), ids])
        order = np.lexsort((ids, -scores, query))
        starts = np.searchsorted(query[order], asked)
        best = order[starts[:, None] + np.arange(self.k)]
        self.scores[asked], self.ids[asked] = scores[best], ids[best]


class SortedLists:
    """A block of vectors with the order of its rows by each component, largest first."""

    def __init__(self, rows: np.ndarray, ids: np.ndarray):
        self.rows, self.ids = rows, ids
        self.order = np.argsort(-rows, axis=0, kind="stable")
        depths = [0]
        while depths[-1] < len(rows) - 1:
            depths.append(min(2 * depths[-1] + 1, len(rows) - 1))
        self.depths = np.array(depths)
        ranked = np.take_along_axis(rows, self.order, 0)
        self.high, self.low = ranked[self.depths], ranked[::-1][self.depths]

    def reading_depth(self, queries: np.ndarray, floor: np.ndarray) -> np.ndarray:
        """How many entries of its lists each query must read before the rest cannot reach its ``floor``."""
        bounds = np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T
        below = bounds < floor[:, None]
        return np.where(below.any(1), self.depths[below.argmax(1)], len(self.rows))

    def read(self, query: np.ndarray, depth: int) -> np.ndarray:
        """The rows among the first ``depth`` entries of the query's lists; components that the query lacks are not read."""
        up, down = self.order[:depth, query > 0], self.order[len(self.order) - depth:, query < 0]
        return np.unique(np.concatenate([up.ravel(), down.ravel()]))


def search_block(block: SortedLists, queries: np.ndarray, own: np.ndarray, leaders: Leaders, first: int) -> None:
    """Offers the block's vectors to the queries numbered from ``first`` on; ``own`` are the queries' ids."""
    floor = leaders.scores[first:first + len(queries), -1]
    depth = block.reading_depth(queries, floor)
    few = (depth > 0) & (depth * queries.shape[1] < len(block.rows))
    for q in np.flatnonzero(few):
        near = block.read(queries[q], depth[q])
        near = near[block.ids[near] != own[q]]
        leaders.offer(np.full(len(near), first + q), block.rows[near] @ queries[q], block.ids[near])
    many = np.flatnonzero((depth > 0) & ~few)
    if len(many):
        scores = queries[many] @ block.rows.T
        scores[own[many][:, None] == block.ids] = -np.inf
        kth = min(leaders.k, len(block.rows))
        enough = np.maximum(floor[many], np.partition(scores, -kth, axis=1)[:, -kth])
        q, v = np.nonzero((scores >= enough[:, None]) & (scores > -np.inf))
        leaders.offer(first + many[q], scores[q, v], block.ids[v])


def search_units(batches, k: int):
    """Top k of every query of every unit. Rows (unit, is_vector, id, vector) arrive sorted by unit, queries first."""
    unit, asked, waiting, leaders = None, [], [], None

    def search():
        nonlocal waiting, leaders
        if not waiting or not asked:
            return
        width = max(m.shape[1] for m, _ in asked + waiting)
        wide = lambda parts: np.concatenate([np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m, _ in parts])
        queries, own = wide(asked), np.concatenate([i for _, i in asked])
        asked[:] = [(queries, own)]
        leaders = leaders or Leaders(len(own), k)
        block = SortedLists(wide(waiting), np.concatenate([i for _, i in waiting]))
        waiting = []
        for first in range(0, len(own), BLOCK_QUERIES):
            search_block(block, queries[first:first + BLOCK_QUERIES], own[first:first + BLOCK_QUERIES], leaders, first)

    def finish():
        search()
        if leaders is not None:
            q, place = np.nonzero(leaders.scores > -np.inf)
            yield pa.RecordBatch.from_pydict({"query_id": asked[0][1][q], "vec_id": leaders.ids[q, place],
                                              "score": leaders.scores[q, place].astype(np.int64)})

    for batch in batches:
        units = batch.column(0).to_numpy()
        cuts = np.flatnonzero(np.diff(units)) + 1
        for start, end in zip([0, *cuts], [*cuts, len(units)]):
            if start == end:
                continue
            if units[start] != unit:
                yield from finish()
                unit, asked, waiting, leaders = units[start], [], [], None
            for at in range(start, end, BLOCK_VECTORS):
                part = batch.slice(at, min(BLOCK_VECTORS, end - at))
                rows, ids, is_vector = whole(part.column(3)), part.column(2).to_numpy(), part.column(1).to_numpy(zero_copy_only=False)
                if not is_vector.all():
                    asked.append((rows[~is_vector], ids[~is_vector]))
                if is_vector.any():
                    waiting.append((rows[is_vector], ids[is_vector]))
                    if sum(len(i) for _, i in waiting) >= BLOCK_VECTORS:
                        search()
    yield from finish()


def nearest_vectors(vectors: DataFrame, is_query, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` vectors with the highest inner product for every row that ``is_query`` selects, of all other rows.

    Components count as floor(256 x). Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, a whole number; equal
    scores rank by smaller id. Rows with a null id, and vectors that are null or hold null or non-finite components, take no
    part; of rows that repeat an id the one with the greatest vector counts. A vector shorter than another ends in zeros.
    Components beyond 16,384 are an error. An empty table, or a single vector, gives an empty result; other columns are not read.
    """
    rows = (vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"))
            .where(F.col("id").isNotNull() & usable("vector")).groupBy("id").agg(F.max(F.struct("vector", "asks")).alias("row"))
            .select("id", "row.*"))
    sizes = vectors.agg(F.count("*"), F.count_if(is_query)).first()
    slices, parts = -(-max(1, sizes[0]) // UNIT_VECTORS), -(-max(1, sizes[1]) // UNIT_QUERIES)
    place = lambda n, seed: F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = rows.where("asks").select("id", "vector", place(parts, 1).alias("part"), every(slices).alias("slice"), F.lit(False).alias("is_vector"))
    offered = rows.select("id", "vector", every(parts).alias("part"), place(slices, 2).alias("slice"), F.lit(True).alias("is_vector"))
    units = (asked.unionByName(offered.select(asked.columns), allowMissingColumns=False)
             .select((F.col("part") * slices + F.col("slice")).cast("long").alias("unit"), "is_vector", "id", "vector"))
    found = (units.repartition(min(slices * parts, 20_000), "unit").sortWithinPartitions("unit", "is_vector")
             .mapInArrow(lambda batches: search_units(batches, k), "query_id long, vec_id long, score long"))
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score"))
