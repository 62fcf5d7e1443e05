"""Nearest vectors by multi-probe hashing with normally distributed projections.

Several tables hash every vector by a few random projections cut into cells.
A vector is extended by one coordinate that gives all the same length, so the
largest inner product is the smallest distance.  From the distance at which
neighbours are expected follows the chance that a neighbour lies in a given
bucket.  A query visits buckets in the order of that chance until it has
reached a target, and the candidates of all tables are ranked exactly.
"""

from __future__ import annotations

from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TABLES, PROJECTIONS, CELLS = 2, 5, 3
#: Chance of success after which a query visits no more buckets of a table.
TARGET = 0.9
#: Vectors that expected distances are measured on.
SAMPLE = 4000
#: Vectors and queries that meet in one task.
VECTORS, QUERIES = 20_000, 4000


class Index(NamedTuple):
    """Projections, inner borders of their cells, the common length and the cosine expected of neighbours."""

    directions: np.ndarray
    borders: np.ndarray
    length: float
    cosine: float


def usable(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Ids and vectors without those that are null, empty, zero or hold null or non-finite components."""
    vector = F.col(vector_column).cast("array<double>")
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (
        vectors.select(F.col(id_column).cast("long").alias("id"), vector.alias("vector"))
        .where(F.col("id").isNotNull() & F.col("vector").isNotNull()).where(~bad & F.exists("vector", lambda x: x != 0))
    )


def _extended(x: np.ndarray, length: float) -> np.ndarray:
    return np.concatenate([x, np.sqrt(np.maximum(length**2 - (x * x).sum(axis=1), 0))[:, None]], axis=1)


def fit_index(vectors: DataFrame, neighbours: int) -> Index | None:
    """Index for usable vectors, fitted on a bounded sample of them; None without any."""
    squared = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)
    count, longest = vectors.agg(F.count("*"), F.sqrt(F.max(squared))).first()
    if not count:
        return None
    rows = vectors.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).collect()
    sample = np.array([row["vector"] for row in rows])
    queries = sample[:500]
    # The same share of the sample is as near as the neighbours are in all vectors.
    rank = min(len(sample) - 1, max(1, round(neighbours * len(sample) / count)))
    near = np.sort(queries @ sample.T, axis=1)[:, ::-1][:, rank]
    cosine = near / (np.linalg.norm(queries, axis=1) * longest)
    directions = np.random.default_rng(11).normal(size=(sample.shape[1] + 1, TABLES * PROJECTIONS))
    shadows = _extended(sample, longest) @ directions
    # Cells of equal share, shifted at random per projection.
    shift = np.random.default_rng(12).uniform(-0.5, 0.5, TABLES * PROJECTIONS) / CELLS
    borders = np.stack([np.quantile(s, np.clip(np.arange(1, CELLS) / CELLS + d / 2, 0.01, 0.99)) for s, d in zip(shadows.T, shift)])
    return Index(directions, borders, float(longest), float(np.clip(np.quantile(cosine, 0.1), 0, 0.999)))


def buckets(index: Index, x: np.ndarray) -> np.ndarray:
    """Bucket of every vector in each table."""
    shadows = _extended(x, index.length) @ index.directions
    cells = (shadows[:, :, None] >= index.borders).sum(axis=2).reshape(len(x), TABLES, PROJECTIONS)
    return cells @ CELLS ** np.arange(PROJECTIONS)


def _normal(x: np.ndarray) -> np.ndarray:
    """Distribution function of the standard normal, to about one in ten thousand."""
    return 0.5 + 0.5 * np.tanh(0.7978845608 * (x + 0.044715 * x**3))


def probes(index: Index, queries: np.ndarray) -> np.ndarray:
    """Whether each query visits each bucket of each table."""
    shadows = np.concatenate([queries, np.zeros((len(queries), 1))], axis=1) @ index.directions
    # Along each direction a neighbour is spread normally around its share of the query.
    middle = shadows * index.cosine * index.length / np.linalg.norm(queries, axis=1, keepdims=True)
    below = _normal((index.borders - middle[:, :, None]) / (index.length * np.sqrt(1 - index.cosine**2)))
    edges = np.zeros((*shadows.shape, 1))
    cell = np.diff(np.concatenate([edges, below, edges + 1], axis=2), axis=2).reshape(len(queries), TABLES, PROJECTIONS, CELLS)
    chance = np.ones((len(queries), TABLES, CELLS**PROJECTIONS))
    for bucket, cells in enumerate(product(range(CELLS), repeat=PROJECTIONS)):
        for p, c in enumerate(reversed(cells)):
            chance[:, :, bucket] *= cell[:, :, p, c]
    order = np.argsort(-chance, axis=2)
    reached = np.cumsum(np.take_along_axis(chance, order, axis=2), axis=2)
    visit = np.zeros(chance.shape, bool)
    np.put_along_axis(visit, order, reached - np.take_along_axis(chance, order, axis=2) < TARGET, axis=2)
    return visit


def _search(index: Index, ids: np.ndarray, x: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int):
    """The best ``k`` candidates of every query among some vectors: query and vector places and scores."""
    visit, bucket = probes(index, queries), buckets(index, x)
    # The first vectors are candidates of every query.  What is worse than k of
    # them cannot be among the best k.
    first = queries @ x[: 50 * k].T
    first[query_ids[:, None] == ids[: 50 * k]] = -np.inf
    floor = np.partition(first, -k, axis=1)[:, -k] if first.shape[1] > k else np.full(len(queries), -np.inf)
    floor = floor - 1e-9 * np.maximum(1, np.abs(np.where(np.isfinite(floor), floor, 0)))
    q, v = np.nonzero(first >= floor[:, None])
    found_q, found_v = [q], [v]
    for t in range(TABLES):
        order = np.argsort(bucket[:, t], kind="stable")
        for members in np.split(order, np.flatnonzero(np.diff(bucket[order, t])) + 1):
            asking = np.flatnonzero(visit[:, t, bucket[members[0], t]])
            for i in range(0, len(members), 2000):
                q, v = np.nonzero(queries[asking] @ x[members[i : i + 2000]].T >= floor[asking, None])
                found_q.append(asking[q])
                found_v.append(members[i + v])
    pairs = np.unique(np.concatenate(found_q) * len(ids) + np.concatenate(found_v))
    q, v = np.divmod(pairs, len(ids))
    other = query_ids[q] != ids[v]
    q, v = q[other], v[other]
    # Summed in one order for every pair, so that equal vectors tie exactly.
    score = np.concatenate([np.zeros(0), *[(queries[q[i : i + 50_000]] * x[v[i : i + 50_000]]).sum(axis=1) for i in range(0, len(q), 50_000)]])
    order = np.lexsort((ids[v], -score, q))
    q, v, score = q[order], v[order], score[order]
    best = np.arange(len(q)) - np.searchsorted(q, q) < k
    return q[best], v[best], score[best]


def nearest_vectors(
    vectors: DataFrame, queries: DataFrame, k: int = 20, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """The ``k`` nearest vectors found for every query, by largest inner product.

    Columns are ``query_id``, ``rank`` from 1, the id column and ``score``; a
    query is not its own neighbour, and ties go to the smaller id.  Vectors
    that are null, zero or hold null or non-finite components take no part.
    Every vector must have the same number of components.
    """
    base, asked = usable(vectors, id_column, vector_column), usable(queries, id_column, vector_column)
    index = fit_index(base, k)
    schema = "query_id long, vec_id long, score double"
    if index is None:
        found = base.sparkSession.createDataFrame([], schema)
    else:
        groups = 1 + base.count() // VECTORS
        blocks = 1 + asked.count() // QUERIES

        def search(members: pa.Table, askers: pa.Table) -> pa.Table:
            (ids, x), (query_ids, q) = _matrix(members), _matrix(askers)
            a, b, score = _search(index, ids, x, query_ids, q, k) if len(ids) and len(query_ids) else ([], [], [])
            return pa.table({
                "query_id": pa.array(query_ids[a] if len(a) else [], pa.int64()),
                "vec_id": pa.array(ids[b] if len(b) else [], pa.int64()),
                "score": pa.array(score, pa.float64()),
            })

        # Groups are drawn by id and not by bucket, so that equal vectors spread over tasks.
        def part(count: int):
            return F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")

        def every(count: int):
            return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

        member = base.withColumn("g", part(groups)).withColumn("b", every(blocks))
        asker = asked.withColumn("b", part(blocks)).withColumn("g", every(groups))
        found = member.groupBy("g", "b").cogroup(asker.groupBy("g", "b")).applyInArrow(search, schema)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        .select("query_id", "rank", F.col("vec_id").alias(id_column), "score")
    )


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of a group."""
    if not table.num_rows:
        return np.zeros(0, np.int64), np.zeros((0, 0))
    values = table["vector"].combine_chunks().flatten()
    return np.asarray(table["id"]), np.asarray(values, dtype=np.float64).reshape(table.num_rows, -1)
