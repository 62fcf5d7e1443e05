"""Connected components of a graph of links, by contraction."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.sources.sinks import materialize_step


def _order(column):
    """A fixed random order of vertices, so that long chains shrink fast."""
    return F.struct(F.xxhash64(column).alias("rank"), column.alias("id"))


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every vertex that has a link: columns ``id`` and ``component``.

    ``links`` has columns ``a`` and ``b``; direction, repeats and self links
    do not matter, links with a null end are left out.  The component is the
    smallest id in it.

    Every vertex moves to the first of its neighbours in a random order and
    the links move along, until none joins two vertices.  Each step shrinks
    the graph by a constant factor on average, and a vertex with very many
    links is combined in partial aggregates.
    """
    links = links.where("a <> b").select("a", "b")
    steps = []
    while True:
        links = materialize_step(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
        if links.isEmpty():
            break
        both = links.union(links.select("b", "a"))
        moves = materialize_step(
            both.groupBy("a").agg(F.min(_order(F.col("b"))).alias("first"))
            .select(F.col("a").alias("id"), F.least(_order(F.col("a")), F.col("first"))["id"].alias("to"))
        )
        steps.append(moves)
        links = (
            links.join(moves.toDF("a", "to_a"), "a").join(moves.toDF("b", "to_b"), "b")
            .where("to_a <> to_b").select(F.col("to_a").alias("a"), F.col("to_b").alias("b"))
        )
    if not steps:
        return links.select(F.col("a").alias("id"), F.col("b").alias("component"))
    labels = steps[0]
    for moves in steps[1:]:
        labels = (
            labels.join(moves.toDF("to", "next"), "to", "left")
            .select("id", F.coalesce("next", "to").alias("to"))
        )
    labels = materialize_step(labels)
    smallest = labels.groupBy("to").agg(F.min("id").alias("component"))
    return labels.join(smallest, "to").select("id", "component")


def smallest_reachable(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each of ``n`` places the smallest one that links lead to."""
    label = np.arange(n)
    while True:
        before = label.copy()
        low = np.minimum(label[i], label[j])
        np.minimum.at(label, i, low)
        np.minimum.at(label, j, low)
        label = label[label]
        if (label == before).all():
            return label
