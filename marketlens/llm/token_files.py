"""Token ids of a corpus in a compact binary format with random access.

Ids are stored in blocks of 256.  A block keeps its smallest id and the
distances from it, packed at the bit width that fits most of them; the few
larger distances are exceptions, stored in a list with their places.  An
index holds where each block starts, so any range of ids can be read without
the rest.  Segments of this format are written as rows of a Parquet table,
so Spark commits each part once however often its task was tried.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.tokens import encode, with_end
from marketlens.llm.words import text_slices

BLOCK = 256
#: Share of the distances of a block that its bit width must fit.
PERCENTILE = 95
_MAGIC = 0x31464F50

SEGMENT = "part int, segment int, doc_ids array<long>, ends array<long>, data binary"


def pack(ids: np.ndarray) -> bytes:
    """Ids in the block format: header, index, packed distances, exceptions."""
    n, blocks = len(ids), -(-len(ids) // BLOCK)
    padded = np.concatenate([ids, np.full(blocks * BLOCK - n, ids[-1] if n else 0)]).astype(np.uint32).reshape(-1, BLOCK)
    least = padded.min(axis=1) if n else np.zeros(0, np.uint32)
    distance = padded - least[:, None]
    place = -(-(BLOCK - 1) * PERCENTILE // 100)
    typical = np.partition(distance, place, axis=1)[:, place]
    width = np.ceil(np.log2(typical.astype(np.float64) + 1)).astype(np.uint8)
    large = (distance >> np.minimum(width, 31)[:, None].astype(np.uint32)) > 0
    large &= (width < 32)[:, None]
    block, place = np.nonzero(large)
    start = np.zeros(blocks + 1, np.uint64)
    np.cumsum(width.astype(np.uint64) * np.uint64(BLOCK // 8), out=start[1:])
    packed = np.zeros(int(start[-1]), np.uint8)
    for w in np.unique(width[width > 0]):
        mine = np.flatnonzero(width == w)
        values = distance[mine].astype("<u2" if w <= 16 else "<u4")  # the low w bits are the same in both
        bits = np.unpackbits(values.view(np.uint8), axis=1, bitorder="little").reshape(len(mine), BLOCK, -1)[:, :, :w]
        rows = np.packbits(bits.reshape(len(mine), -1), axis=1)
        packed[start[mine].astype(np.int64)[:, None] + np.arange(rows.shape[1])] = rows
    exceptions = np.searchsorted(block, np.arange(blocks + 1)).astype(np.uint32)
    header = np.array([_MAGIC, n & 0xFFFFFFFF, n >> 32, len(block)], np.uint32)
    return b"".join(x.tobytes() for x in (
        header, start, exceptions, least, width, packed, place.astype(np.uint8), distance[block, place].astype(np.uint32),
    ))


def unpack(data: bytes, begin: int = 0, end: int | None = None) -> np.ndarray:
    """Ids from ``begin`` to ``end``; only the blocks that hold them are decoded."""
    magic, low, high, n_large = np.frombuffer(data, np.uint32, 4).tolist()
    if magic != _MAGIC:
        raise ValueError("not a segment of token ids")
    n = low | high << 32
    end = n if end is None else min(end, n)
    blocks, at = -(-n // BLOCK), 16

    def take(kind: type, count: int) -> np.ndarray:
        nonlocal at
        found = np.frombuffer(data, kind, count, at)
        at += found.nbytes
        return found

    start, exceptions = take(np.uint64, blocks + 1).astype(np.int64), take(np.uint32, blocks + 1)
    least, width = take(np.uint32, blocks), take(np.uint8, blocks)
    packed, place, value = take(np.uint8, int(start[-1])), take(np.uint8, n_large), take(np.uint32, n_large)
    if begin >= end:
        return np.zeros(0, np.uint32)
    first, last = begin // BLOCK, -(-end // BLOCK)
    out = np.zeros((last - first, BLOCK), np.uint32)
    for w in np.unique(width[first:last]).tolist():
        mine = np.flatnonzero(width[first:last] == w)
        if w:
            rows = packed[start[first + mine][:, None] + np.arange(w * BLOCK // 8)]
            bits = np.zeros((len(mine), BLOCK, 16 if w <= 16 else 32), np.uint8)
            bits[:, :, :w] = np.unpackbits(rows, axis=1).reshape(len(mine), BLOCK, w)
            values = np.packbits(bits.reshape(len(mine), -1), axis=1, bitorder="little")
            out[mine] = values.view("<u2" if w <= 16 else "<u4")
    some = slice(int(exceptions[first]), int(exceptions[last]))
    rows = np.repeat(np.arange(last - first), np.diff(exceptions[first : last + 1]).astype(np.int64))
    out[rows, place[some]] = value[some]
    return (out + least[first:last, None]).ravel()[begin - first * BLOCK : end - first * BLOCK]


def write_token_files(
    docs: DataFrame, path: str, tokenizer_dir: str, end_id: int, id_column: str = "doc_id", text_column: str = "text"
) -> None:
    """Tokenize documents and write their ids in ascending order of document id.

    Every document ends with ``end_id``; a null text counts as empty.  Rows
    without a document id come first.  Existing tables are never overwritten.
    """

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, segment = TaskContext.get().partitionId(), 0
        for batch in batches:
            begin = 0
            for texts in text_slices(batch.column(1)):
                ids, counts = with_end(*encode(texts, tokenizer_dir), end_id)
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array([part], pa.int32()),
                    "segment": pa.array([segment], pa.int32()),
                    "doc_ids": pa.array([batch.column(0).slice(begin, len(texts)).to_pylist()], pa.list_(pa.int64())),
                    "ends": pa.array([np.cumsum(counts)], pa.list_(pa.int64())),
                    "data": pa.array([pack(ids)], pa.binary()),
                })
                begin, segment = begin + len(texts), segment + 1

    ordered = (
        docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
        .repartitionByRange("id").sortWithinPartitions("id")
    )
    ordered.mapInArrow(segments, SEGMENT).write.option("compression", "none").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Extent and checksum of every document, decoded from the written ids.

    ``start`` is the number of ids of all documents before it, ``n_tokens``
    its own number and ``ids_crc32`` the checksum of its ids as little-endian
    32-bit integers.
    """

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = unpack(row["data"]).astype("<u4")
                ends = np.array(row["ends"], np.int64)
                starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
                raw = memoryview(ids.tobytes())
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(row["doc_ids"], pa.int64()),
                    "start": pa.array(starts + row["before"]),
                    "n_tokens": pa.array(ends - starts),
                    "ids_crc32": pa.array([zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(starts.tolist(), ends.tolist())], pa.int64()),
                })

    segments = spark.read.parquet(path)
    # One small row per segment, added up per part first: no part's rows meet the others'.
    size = segments.select("part", "segment", F.element_at("ends", -1).alias("size"))
    parts = size.groupBy("part").agg(F.sum("size").alias("size"))
    before_part = parts.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("before_part"))
    inside = Window.partitionBy("part").orderBy("segment")
    before = (
        size.withColumn("inside", F.sum("size").over(inside) - F.col("size")).join(before_part, "part")
        .select("part", "segment", (F.col("inside") + F.col("before_part")).alias("before"))
    )
    return (
        segments.join(F.broadcast(before), ["part", "segment"])
        .select("doc_ids", "ends", "data", "before")
        .mapInArrow(documents, "doc_id long, start long, n_tokens long, ids_crc32 long")
    )
