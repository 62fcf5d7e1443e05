"""Short codes of vectors: one codebook entry per part, found with adaptive distance bounds.

Vectors are cut into equal parts and each part is named by the nearest entry of
its position's codebook.  Everything that decides is computed in integers, so
results are the same on every machine and in every order.

Between rounds a part keeps its ``b`` closest entries with ordered lower
bounds on their distances, and one outer bound for all other entries.  When the
codebooks change, the bounds shrink by how far entries moved.  Most parts are
then certain to keep their entry; others are compared with the few close ones,
and only those whose outer bound fails with the whole codebook.  ``b`` adapts to
how many close entries were needed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.sources.sinks import materialize

PARTS, ENTRIES, ROUNDS = 16, 64, 2
#: Components are multiplied by this and rounded down.
SCALE = 256
#: Close entries kept per part at first, and the least of them later.
CLOSE, FEWEST = 8, 2
#: Share of parts whose close entries should do without the whole codebook.
ENOUGH = 0.9
#: Relative room for rounding when bounds are compared.
ROOM = 1e-6

STATE = "id long, x binary, near binary, lower binary, outer binary"


class Near(NamedTuple):
    """Closest entries of some parts, nearest first, with lower bounds on their distances and on that of all others."""

    entries: np.ndarray
    lower: np.ndarray
    outer: np.ndarray


def _distances(x: np.ndarray, book: np.ndarray) -> np.ndarray:
    """Exact squared distances from each row to each entry."""
    return (x * x).sum(axis=1)[:, None] - 2 * (x @ book.T) + (book * book).sum(axis=1)


def full_search(x: np.ndarray, book: np.ndarray, close: int) -> tuple[Near, np.ndarray]:
    """The ``close`` nearest entries of each row, ties to the lower index, and the smallest squared distance."""
    close = min(close, len(book))
    # One number orders by distance and then by index.
    keys = _distances(x, book) * len(book) + np.arange(len(book))
    keys = np.sort(np.partition(keys, min(close, len(book) - 1), axis=1)[:, : close + 1], axis=1)
    distance, entry = np.divmod(keys, len(book))
    root = np.sqrt(distance.astype(np.float64))
    outer = root[:, close] if close < len(book) else np.full(len(x), np.inf)
    return Near(entry[:, :close], root[:, :close], outer), distance[:, 0]


def bounded_search(x: np.ndarray, book: np.ndarray, moved: np.ndarray, near: Near) -> tuple[Near, np.ndarray, int]:
    """The same as :func:`full_search` after entries moved by at most ``moved``, from earlier bounds,
    and how many close entries were enough for most rows."""
    lower = near.lower - moved[near.entries]
    outer = near.outer - moved.max()
    first = book[near.entries[:, 0]]
    distance = ((x - first) ** 2).sum(axis=1)
    upper = np.sqrt(distance.astype(np.float64)) * (1 + ROOM)
    rival = (lower[:, 1:] * (1 - ROOM) <= upper[:, None]).sum(axis=1)
    inside = upper < outer * (1 - ROOM)
    width = near.entries.shape[1]
    needed = int(np.quantile(np.where(inside, 1 + rival, width), ENOUGH)) if len(x) else FEWEST
    lower[:, 0] = np.sqrt(distance)
    entries = near.entries.copy()
    unsure = np.flatnonzero(inside & (rival > 0))
    if len(unsure):
        some = entries[unsure]
        exact = ((x[unsure, None, :] - book[some]) ** 2).sum(axis=2)
        keys = np.sort(exact * len(book) + some, axis=1)
        exact, entries[unsure] = np.divmod(keys, len(book))
        lower[unsure], distance[unsure] = np.sqrt(exact.astype(np.float64)), exact[:, 0]
    # Bounds of the other close entries stay in ascending order.
    order = np.argsort(lower[:, 1:], axis=1, kind="stable") + 1
    entries[:, 1:], lower[:, 1:] = np.take_along_axis(entries, order, 1), np.take_along_axis(lower, order, 1)
    outside = np.flatnonzero(~inside)
    if len(outside):
        again, distance[outside] = full_search(x[outside], book, width)
        entries[outside], lower[outside], outer[outside] = again
    return Near(entries, lower, outer), distance, needed


def _stored(bounds: np.ndarray) -> np.ndarray:
    """Bounds in two bytes each, never above their value."""
    short = np.clip(bounds, 0, 60_000).astype(np.float16)
    return np.where(short > bounds, np.nextafter(short, np.float16(0)), short).astype(np.float16)


def _binary(rows: np.ndarray) -> pa.Array:
    flat = np.ascontiguousarray(rows)
    return pa.array([row.tobytes() for row in flat], pa.binary())


def _rows(column: pa.Array, dtype: type, *shape: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype).reshape(len(column), *shape, -1)


def _vectors(column: pa.Array, books: np.ndarray) -> np.ndarray:
    """Integer parts of stored vectors: row, part, component."""
    size = len(column[0].as_py()) // (PARTS * books.shape[2])
    return _rows(column, np.int16 if size == 2 else np.int32, PARTS).astype(np.int64)


def _as_integers(vectors: pa.Array) -> np.ndarray:
    sizes = np.unique(np.diff(np.asarray(vectors.offsets)))
    if len(sizes) != 1 or sizes[0] % PARTS:
        raise ValueError(f"vectors must have one length that {PARTS} divides, not {sizes.tolist()}")
    x = np.floor(np.asarray(vectors.flatten(), np.float64) * SCALE).reshape(len(vectors), -1)
    # Squared distances times the number of entries must fit into 63 bits.
    most = int((2**63 / ENTRIES / x.shape[1]) ** 0.5 / 2)
    if np.abs(x).max() > most:
        raise ValueError(f"components beyond {most // SCALE} cannot be coded exactly")
    return x.astype(np.int16 if np.abs(x).max() < 2**15 else np.int32)


def _search_all(x: np.ndarray, books: np.ndarray, moved: np.ndarray | None, near: Near | None) -> tuple[Near, np.ndarray]:
    """Search every part position; all keep as many close entries as the neediest one."""
    found, width = [], FEWEST
    for part in range(PARTS):
        if near is None:
            new, distance = full_search(x[:, part], books[part], CLOSE)
            width = new.entries.shape[1]
        else:
            mine = Near(near.entries[:, part].astype(np.int64), near.lower[:, part].astype(np.float64), near.outer[:, part].astype(np.float64))
            new, distance, needed = bounded_search(x[:, part], books[part], moved[part], mine)
            width = max(width, needed)
        found.append((new, distance))
    entries, lower, outer = (np.stack([getattr(new, name) for new, _ in found], axis=1) for name in Near._fields)
    if width < entries.shape[2]:  # entries that are no longer kept fall under the outer bound
        outer = np.minimum(outer, lower[:, :, width])
    return Near(entries[:, :, :width], lower[:, :, :width], outer), np.stack([distance for _, distance in found], axis=1)


def _read_state(batch: pa.RecordBatch, books: np.ndarray) -> tuple[np.ndarray, Near]:
    near = Near(
        _rows(batch["near"], np.uint8, PARTS), _rows(batch["lower"], np.float16, PARTS), _rows(batch["outer"], np.float16)
    )
    return _vectors(batch["x"], books), near


def _state_batch(ids: pa.Array, x: pa.Array, near: Near) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({
        "id": ids, "x": x, "near": _binary(near.entries.astype(np.uint8)), "lower": _binary(_stored(near.lower)), "outer": _binary(_stored(near.outer)),
    })


def _by_width(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Consecutive rows that are stored with equal widths."""
    sizes = np.array([[len(value) for value in batch[name].to_pylist()] for name in ("near", "x")]).reshape(2, -1)
    edges = [0, *(np.flatnonzero(np.diff(sizes).any(axis=0)) + 1).tolist(), sizes.shape[1]]
    for begin, end in zip(edges, edges[1:]):
        if end > begin:
            yield batch.slice(begin, end - begin)


def _new_books(state: DataFrame, books: np.ndarray) -> np.ndarray:
    """Each entry replaced by the mean of its parts, rounded down; unused ones stay.

    Every task adds up its parts, and what reaches the driver is one sum per
    component of the codebooks.
    """
    shape = books.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros(shape, np.int64), np.zeros(shape[:2], np.int64)
        part = np.arange(PARTS)
        for batch in batches:
            for rows in _by_width(batch):
                x, entry = _vectors(rows["x"], books), _rows(rows["near"], np.uint8, PARTS)[:, :, 0]
                np.add.at(sums, (part, entry), x)
                np.add.at(counts, (part, entry), 1)
        used = np.flatnonzero(np.repeat(counts.ravel(), shape[2]))
        yield pa.RecordBatch.from_pydict({
            "place": pa.array(used, pa.int32()), "total": pa.array(sums.ravel()[used], pa.int64()),
            "parts": pa.array(np.repeat(counts.ravel(), shape[2])[used], pa.int64()),
        })

    totals = (
        state.select("x", "near").mapInArrow(add_up, "place int, total long, parts long").groupBy("place")
        .agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("parts").alias("parts")).collect()
    )
    new = books.copy().ravel()
    for row in totals:
        new[row.place] = int(row.total) // row.parts
    return new.reshape(shape)


def vector_codes(
    vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", group_column: str = "label"
) -> DataFrame:
    """Codes of all vectors: the id column, ``code``, ``error``, ``group_error`` and ``codebooks_sha256``.

    ``code`` has two hexadecimal digits per part, ``error`` is the squared
    distance to the coded vector in units of 1/256, ``group_error`` its sum
    over all rows with the same value in ``group_column``, nulls together, and the digest covers
    all codebook entries.  Codebooks begin with the vectors of the smallest ids.

    Vectors that are null or empty or hold null or non-finite components are left
    out, as are rows without an id.  The others must have one length that the
    number of parts divides, and components small enough for exact sums, else
    ``ValueError`` is raised.  Other columns are ignored; an empty table gives
    an empty result.
    """
    spark = vectors.sparkSession
    x = F.col("vector")
    usable = F.size(x) > 0
    finite = ~F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    kept = (
        vectors.select(F.col(id_column).cast("long").alias("id"), F.col(group_column).alias("group"), F.col(vector_column).cast("array<double>").alias("vector"))
        .where(F.col("id").isNotNull() & x.isNotNull()).where(usable & finite)
    )
    first = kept.orderBy("id").limit(ENTRIES).select("vector").collect()
    if not first:
        return spark.createDataFrame([], f"{id_column} long, code string, error long, group_error long, codebooks_sha256 string")
    start = _as_integers(pa.array([row.vector for row in first], pa.list_(pa.float64())))
    books = start.reshape(len(first), PARTS, -1).transpose(1, 0, 2).astype(np.int64)

    def begin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                whole = _as_integers(batch["vector"])
                near, _ = _search_all(whole.reshape(len(whole), PARTS, -1).astype(np.int64), books, None, None)
                yield _state_batch(batch["id"], _binary(whole), near)

    state = materialize(kept.select("id", "vector").mapInArrow(begin, STATE))
    for number in range(ROUNDS):
        old, new = books, _new_books(state, books)
        moved = np.sqrt(((new - old) ** 2).sum(axis=2)) * (1 + ROOM)
        if number < ROUNDS - 1:
            state = materialize(state.mapInArrow(_next_state(new, moved), STATE))
        books = new
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    codes = state.mapInArrow(_codes(books, moved), "id long, code string, error long")
    coded = materialize(kept.select("id", "group").join(codes, "id"))
    sums = coded.groupBy(F.col("group").alias("same")).agg(F.sum("error").alias("group_error"))
    return coded.join(sums, F.col("group").eqNullSafe(F.col("same"))).select(
        F.col("id").alias(id_column), "code", "error", "group_error", F.lit(digest).alias("codebooks_sha256")
    )


def _next_state(books: np.ndarray, moved: np.ndarray):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in _by_width(batch):
                x, near = _read_state(rows, books)
                near, _ = _search_all(x, books, moved, near)
                yield _state_batch(rows["id"], rows["x"], near)

    return search


def _codes(books: np.ndarray, moved: np.ndarray):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in _by_width(batch):
                x, near = _read_state(rows, books)
                near, distance = _search_all(x, books, moved, near)
                yield pa.RecordBatch.from_pydict({
                    "id": rows["id"], "code": pa.array([r.tobytes().hex() for r in near.entries[:, :, 0].astype(np.uint8)]),
                    "error": pa.array(distance.sum(axis=1), pa.int64()),
                })

    return search
