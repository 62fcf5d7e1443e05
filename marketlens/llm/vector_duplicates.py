"""Near-duplicate vectors by counting collisions in many one-dimensional projections.

Vectors of almost the same direction lie close together on every line they
are projected on; others meet there by chance only.  On each line a vector
collides with those inside a window around itself, and a pair whose number of
collisions is at least what near all true pairs reach is compared exactly.

Only vectors that are dealt into the same cell are counted against each other.
Cells come from the sides of some random planes, more of them for larger
tables, and several independent deals make sure that a true pair meets.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import acos, ceil, comb, erf, log, log2, pi, sqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.components import connected_components, smallest_reachable
from marketlens.llm.vector_search import usable
from marketlens.sources.sinks import materialize

#: Cosine from which on two vectors are near duplicates.
SIMILARITY = 0.95
#: Lines, half the width of a window in standard deviations of a true pair, and
#: the share of pairs right at the threshold that must reach the count.
LINES, WINDOW, COUNT_RECALL = 24, 1.5, 0.9995
#: Share of pairs right at the threshold that some deal must bring together.
DEAL_RECALL = 0.999
#: Vectors that a cell should hold, and the most that one task compares with as many others.
CELL, BLOCK = 1500, 3000
#: Vectors compared at once inside a task.
STRIP = 256


class Plan(NamedTuple):
    """Lines, windows and least count of collisions, and the planes of every deal."""

    lines: np.ndarray
    window: float
    collisions: int
    planes: np.ndarray


def least_count(lines: int, chance: float, recall: float) -> int:
    """The largest count that ``recall`` of all pairs reach that collide on each line with this chance."""
    missed = 0.0
    for count in range(lines + 1):
        missed += comb(lines, count) * chance**count * (1 - chance) ** (lines - count)
        if missed > 1 - recall:
            return count
    return lines


def make_plan(vectors: int, dimensions: int, threshold: float = SIMILARITY, cell: int = CELL) -> Plan:
    """The plan for a table of so many vectors; the planes and deals it needs grow with their logarithm and a small power."""
    rng = np.random.default_rng(17)
    planes = max(0, ceil(log2(max(vectors, 1) / cell)))
    together = (1 - acos(threshold) / pi) ** planes
    deals = 1 if together == 1 else ceil(log(1 - DEAL_RECALL) / log(1 - together))
    return Plan(
        rng.normal(size=(dimensions, LINES)).astype(np.float32), WINDOW * sqrt(2 - 2 * threshold),
        least_count(LINES, erf(WINDOW / sqrt(2)), COUNT_RECALL), rng.normal(size=(dimensions, deals, planes)),
    )


def cells(plan: Plan, directions: np.ndarray) -> np.ndarray:
    """Cell of every vector in each deal."""
    sides = np.einsum("nd,dlp->nlp", directions, plan.planes) >= 0
    return sides @ (1 << np.arange(plan.planes.shape[2], dtype=np.int64))


def _links(plan: Plan, deal: int, a: np.ndarray, b: np.ndarray, threshold: float, within: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of linked pairs of ``a`` and ``b`` that first meet in this deal; ``within`` if both are the same vectors."""
    lines_a, lines_b = a.astype(np.float32) @ plan.lines, b.astype(np.float32) @ plan.lines
    cells_a, cells_b = cells(plan, a)[:, :deal], cells(plan, b)[:, :deal]
    # Sorted on the first line, the vectors inside a strip's windows lie in one run.
    order_a, order_b = np.argsort(lines_a[:, 0]), np.argsort(lines_b[:, 0])
    sorted_b = lines_b[order_b]
    reach = 4 * plan.window / WINDOW
    for begin in range(0, len(a), STRIP):
        strip = order_a[begin : begin + STRIP]
        mine = lines_a[strip]
        low, high = np.searchsorted(sorted_b[:, 0], [mine[0, 0] - reach, mine[-1, 0] + reach])
        count = np.zeros((len(strip), high - low), np.uint8)
        for line in range(LINES):
            count += np.abs(mine[:, line, None] - sorted_b[None, low:high, line]) <= plan.window
        i, j = np.nonzero(count >= plan.collisions)
        i, j = strip[i], order_b[low + j]
        if within:
            i, j = i[i < j], j[i < j]
        for at in range(0, len(i), 100_000):
            x, y = i[at : at + 100_000], j[at : at + 100_000]
            near = ((a[x] * b[y]).sum(axis=1) >= threshold) & (cells_a[x] != cells_b[y]).all(axis=1)
            yield x[near], y[near]


def _compared(plan: Plan, table: pa.Table, threshold: float) -> pa.Table:
    """Links of each vector among those of one task, and one link that joins it to the others it reaches."""
    ids, copies = np.asarray(table["id"]), np.asarray(table["copies"])
    x = np.asarray(table["vector"].combine_chunks().flatten(), np.float64).reshape(len(ids), -1)
    x = x / np.linalg.norm(x, axis=1, keepdims=True)
    deal, block = table["deal"][0].as_py(), np.asarray(table["block"])
    first, second = table["first"][0].as_py(), table["second"][0].as_py()
    a, b = np.flatnonzero(block == first), np.flatnonzero(block == second)
    links, label = np.zeros(len(ids), np.int64), np.arange(len(ids))
    for i, j in _links(plan, deal, x[a], x[b], threshold, first == second):
        i, j = a[i], b[j]
        np.add.at(links, i, copies[j])
        np.add.at(links, j, copies[i])
        # Only what a vector reaches is kept of earlier pairs, not the pairs.
        here = np.arange(len(ids))
        label = smallest_reachable(len(ids), np.concatenate([i, here]), np.concatenate([j, label]))
    found = links > 0
    return pa.table({"id": ids[found], "links": links[found], "other": ids[label[found]]})


def near_duplicate_vectors(
    vectors: DataFrame, threshold: float = SIMILARITY, id_column: str = "vec_id", vector_column: str = "embedding", cell: int = CELL
) -> DataFrame:
    """Near duplicates of every vector: the id column, ``n_links``, ``component_id`` and ``kept``.

    Two vectors are linked if their cosine is at least ``threshold``.
    ``n_links`` counts the vectors linked with this one, ``component_id`` is
    the smallest id that links lead to, and ``kept`` is true for one vector
    per component.  A null or zero vector and one with null or non-finite
    components has no links; so has one without an id, whose component is
    null.  Ids are expected to be unique and vectors to have the same number of
    components.  Other columns are ignored.

    Equal vectors are compared once.  A cell with many vectors is split into
    blocks, and every two of its blocks meet in a task, so no task holds more
    than two blocks; only sums and one link per vector leave it.
    """
    spark = vectors.sparkSession
    every = vectors.select(F.col(id_column).cast("long").alias("id"))
    keyed = usable(vectors, id_column, vector_column).withColumn("key", F.md5(F.to_json(F.struct("vector")).cast("binary")))
    distinct = materialize(
        keyed.groupBy("key").agg(F.min(F.struct("id", "vector")).alias("first"), F.count("*").alias("copies"))
        .select("key", "first.id", "first.vector", "copies")
    )
    size = distinct.agg(F.count("*").alias("n"), F.max(F.size("vector")).alias("dimensions")).first()
    plan = make_plan(size.n, size.dimensions or 0, threshold, cell)

    @F.arrow_udf("array<long>")
    def dealt(x: pa.Array) -> pa.Array:
        flat = np.asarray(x.flatten(), np.float64).reshape(len(x), -1)
        found = cells(plan, flat)
        offsets = pa.array(np.arange(0, found.size + 1, found.shape[1], dtype=np.int32))
        return pa.ListArray.from_arrays(offsets, pa.array(found.ravel(), pa.int64()))

    member = distinct.select("id", "copies", F.posexplode(dealt("vector")).alias("deal", "cell"))
    blocks = member.groupBy("deal", "cell").agg(F.count("*").alias("members")).select(
        "deal", "cell", F.ceil(F.col("members") / BLOCK).cast("int").alias("blocks")
    )
    placed = member.join(blocks, ["deal", "cell"]).withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    # Block number 2 of 4 meets the others in the tasks (0, 2), (1, 2), (2, 2) and (2, 3).
    placed = placed.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    placed = placed.select(
        "id", "copies", "deal", "cell", "block", F.least("block", "with").alias("first"), F.greatest("block", "with").alias("second")
    )
    tasks = placed.join(distinct.select("id", "vector"), "id")
    compared = materialize(
        tasks.groupBy("deal", "cell", "first", "second")
        .applyInArrow(lambda table: _compared(plan, table, threshold), "id long, links long, other long")
    )
    links = compared.groupBy("id").agg(F.sum("links").alias("links"))
    components = connected_components(compared.select(F.col("id").alias("a"), F.col("other").alias("b")))
    found = (
        distinct.join(links, "id", "left").join(components, "id", "left")
        .select("key", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    )
    linked = keyed.select("id", "key").join(found, "key").where("n_links > 0").select("id", "n_links", "component_id")
    component = F.coalesce("component_id", "id")
    return every.join(linked, "id", "left").select(
        F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"),
    )
