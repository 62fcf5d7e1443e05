"""Packing of tokenized documents into as few fixed-length sequences as possible.

Only the number of pieces of each length matters for how well they pack, and
there are no more lengths than tokens in a sequence.  Over this histogram a
linear program asks how often to use each way of filling a sequence.
Multiplicative weights solve it: lengths that lag behind gain weight, and a
knapsack over the weights finds the most useful filling.  The solution is
rounded down and what remains is packed best fit.  The plan, a list of
fillings with their counts, then gives every piece its place.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.tokens import encode, with_end
from marketlens.llm.words import text_slices
from marketlens.sources.sinks import materialize

SEQUENCE = 2048
#: Rounds of the multiplicative weights.
ROUNDS = 400


class Plan(NamedTuple):
    """Runs of equally filled sequences, one entry per length in each filling.

    Pieces of ``length`` with ranks from ``first`` on go, ``copies`` to a
    sequence, into the sequences from ``sequence`` on, beginning at ``offset``.
    """

    length: np.ndarray
    first: np.ndarray
    copies: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray


def _best_filling(value: np.ndarray, left: np.ndarray, capacity: int) -> np.ndarray:
    """Copies of each length in the most valuable filling, by dynamic programming over the capacity."""
    lengths = np.flatnonzero((left > 0) & (value > 0))
    lengths = lengths[lengths > 0]
    best, choice = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    for c in range(1, capacity + 1):
        fits = lengths[: np.searchsorted(lengths, c, side="right")]
        best[c] = best[c - 1]
        if len(fits):
            gain = value[fits] + best[c - fits]
            k = int(gain.argmax())
            if gain[k] > best[c] + 1e-12:
                best[c], choice[c] = gain[k], fits[k]
    filling, c = np.zeros(len(value), np.int64), capacity
    while c > 0:
        if choice[c]:
            filling[choice[c]] += 1
            c -= choice[c]
        else:
            c -= 1
    return np.minimum(filling, left)


def _greedy_filling(left: np.ndarray, capacity: int) -> np.ndarray:
    """The longest piece left, then always the longest that still fits."""
    filling = np.zeros(len(left), np.int64)
    lengths = np.flatnonzero(left)
    while capacity and len(fits := lengths[: np.searchsorted(lengths, capacity, side="right")]):
        longest = fits[-1]
        copies = min(left[longest], capacity // longest)
        filling[longest] = copies
        capacity -= copies * longest
        lengths = fits[:-1]
    return filling


def plan_packing(counts: np.ndarray, capacity: int = SEQUENCE, rounds: int = ROUNDS) -> Plan:
    """Fillings for ``counts[n]`` pieces of each length n, every piece in one of them."""
    left = counts.astype(np.int64).copy()
    used: list[tuple[np.ndarray, int]] = []

    def use(filling: np.ndarray, times: int) -> None:
        if times > 0:
            used.append((filling, times))
            left[:] -= filling * times

    use((np.arange(len(left)) == capacity).astype(np.int64), int(left[capacity]))
    fillings: dict[bytes, int] = {}
    open_lengths = np.flatnonzero(left)
    if len(open_lengths):
        weight = np.zeros(len(left))
        weight[open_lengths] = 1.0
        step = np.sqrt(np.log(len(open_lengths) + 1) / rounds)
        for _ in range(rounds):
            # A piece is worth the weight of its length, shared among all pieces of it.
            filling = _best_filling(np.where(left > 0, weight / np.maximum(left, 1), 0), left, capacity)
            key = filling.astype(np.int16).tobytes()
            fillings[key] = fillings.get(key, 0) + 1
            served = filling / np.maximum(left, 1)
            weight *= np.exp(-step * served / max(served.max(), 1e-300))
            weight /= weight.sum()
        total = sum(np.frombuffer(k, np.int16).astype(np.int64) * n for k, n in fillings.items())
        # Scaled so that no length is used more often than there are pieces.
        scale = (left[total > 0] / total[total > 0]).min()
        for key, n in sorted(fillings.items(), key=lambda x: -x[1]):
            use(np.frombuffer(key, np.int16).astype(np.int64), int(scale * n))
    while left.any():
        filling = _greedy_filling(left, capacity)
        has = filling > 0
        use(filling, int((left[has] // filling[has]).min()))
    entries, rank, sequence = [], np.zeros(len(left), np.int64), 0
    for filling, times in used:
        offset = 0
        for length in np.flatnonzero(filling)[::-1].tolist():
            copies = int(filling[length])
            entries.append((length, rank[length], copies, sequence, offset))
            rank[length] += copies * times
            offset += copies * length
        sequence += times
    found = np.array(sorted(entries), np.int64).reshape(-1, 5)
    return Plan(*found.T)


def _pieces(docs: DataFrame, tokenizer_dir: str, end_id: int, id_column: str, text_column: str) -> DataFrame:
    """Tokenized pieces of all documents, each with its task and its rank among that task's pieces of its length."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), np.zeros(SEQUENCE + 1, np.int64)
        for batch in batches:
            begin = 0
            for texts in text_slices(batch.column(1)):
                ids, counts = with_end(*encode(texts, tokenizer_dir), end_id)
                number = -(-counts // SEQUENCE)
                doc = np.repeat(np.arange(len(texts)), number)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(number) - number, number)
                # The first piece takes what full pieces leave over.
                short = counts - (number - 1) * SEQUENCE
                start = np.where(piece > 0, short[doc] + (piece - 1) * SEQUENCE, 0)
                length = np.where(piece > 0, SEQUENCE, short[doc])
                order = np.argsort(length, kind="stable")
                sizes = np.bincount(length, minlength=SEQUENCE + 1)
                rank = np.empty(len(doc), np.int64)
                rank[order] = np.arange(len(doc)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat(seen, sizes)
                seen += sizes
                raw = memoryview(ids.astype("<u4").tobytes())
                at = (np.cumsum(counts) - counts)[doc] + start
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column(0).slice(begin, len(texts)).take(pa.array(doc)),
                    "piece": pa.array(piece, pa.int32()),
                    "start": pa.array(start),
                    "length": pa.array(length),
                    "ids_crc32": pa.array([zlib.crc32(raw[4 * a : 4 * (a + n)]) for a, n in zip(at.tolist(), length.tolist())], pa.int64()),
                    "part": pa.array(np.full(len(doc), part), pa.int32()),
                    "rank": pa.array(rank),
                })
                begin += len(texts)

    return docs.select(F.col(id_column).cast("long"), text_column).mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long, part int, rank long"
    )


def pack_documents(
    docs: DataFrame, tokenizer_dir: str, end_id: int = 0, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Place of every piece of every document in a sequence of at most 2048 tokens.

    Documents get ``end_id`` at their end; a null text counts as empty and is
    that one token.  Only longer documents are cut, into full pieces behind a
    first one that may be shorter.  Other columns of the input are ignored;
    repeated rows are packed as often as they occur.
    """
    # Stored once: the ranks must stay those of the tasks that gave them.
    pieces = materialize(_pieces(docs, tokenizer_dir, end_id, id_column, text_column))
    sizes = materialize(pieces.groupBy("part", "length").agg(F.count("*").alias("n")))
    counts = np.zeros(SEQUENCE + 1, np.int64)
    for row in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect():  # at most one row per length
        counts[row["length"]] = row["n"]
    plan = plan_packing(counts)
    before = Window.partitionBy("length").orderBy("part")
    earlier = sizes.select("part", "length", (F.sum("n").over(before) - F.col("n")).alias("earlier"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Entries are sorted by length and first rank, so one search finds a piece's filling.
        lengths = np.searchsorted(plan.length, np.arange(SEQUENCE + 2))
        for batch in batches:
            length, rank = (np.asarray(batch.column(name)).astype(np.int64) for name in ("length", "rank"))
            entry = np.empty(len(rank), np.int64)
            order = np.lexsort((rank, length))
            for n in np.unique(length).tolist():
                mine = order[np.searchsorted(length[order], n) : np.searchsorted(length[order], n, side="right")]
                first = plan.first[lengths[n] : lengths[n + 1]]
                entry[mine] = lengths[n] + np.searchsorted(first, rank[mine], side="right") - 1
            which, copy = np.divmod(rank - plan.first[entry], plan.copies[entry])
            columns = {name: batch.column(name) for name in ("doc_id", "piece", "start", "length", "ids_crc32")}
            yield pa.RecordBatch.from_pydict(columns | {
                "sequence_id": pa.array(plan.sequence[entry] + which),
                "offset": pa.array(plan.offset[entry] + copy * length),
            })

    return (
        pieces.join(earlier, ["part", "length"])
        .select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("rank") + F.col("earlier")).alias("rank"))
        .mapInArrow(place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
    )
