"""Prefixes that conversations share, as the nodes of a trie.

Servers keep the state of a prefix and need not read it again for the next conversation
that starts alike; the nodes tell how many tokens that saves.

Conversations are sorted by their turns, so those with a common prefix lie
side by side.  How many turns neighbours share (their LCP) then describes the
whole trie: a prefix of ``d`` turns holds the run of conversations around it
in which no LCP is below ``d``.  A sparse table answers the minimum of any run of
LCPs at once, and each prefix finds the left and right end of its run by
binary search, whatever the other prefixes do.  Sorted rows are worked on
batch by batch; a prefix that spans several batches gets the sum of its parts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.words import mix
from marketlens.sources.sinks import materialize

#: Ids whose numbers differ by less than this are put together before they are hashed.
ID_RUN = 4096

PARTS = (
    "depth int, node binary, parent binary, conv_id long, n_convs long, n_leaves long, "
    "words_read long, words_kept long"
)


def sparse_table(values: np.ndarray) -> list[np.ndarray]:
    """Row ``k`` holds the minimum of the 2**k values from each place on."""
    rows = [values]
    while 2 << (len(rows) - 1) <= len(values):
        half = 1 << (len(rows) - 1)
        rows.append(np.minimum(rows[-1][:-half], rows[-1][half:]))
    return rows


def extents(table: list[np.ndarray], row: np.ndarray, depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last row that share ``depth`` turns with each ``row``.

    ``table`` is the sparse table of LCPs, where value ``i`` is that of rows
    ``i`` and ``i + 1``.  Both ends are searched by halving steps, independently.
    """
    first, last, n = row.copy(), row.copy(), len(table[0])
    for k in range(len(table) - 1, -1, -1):
        step, minima = 1 << k, table[k]
        if not len(minima):
            continue
        at = first - step
        first = np.where((at >= 0) & (minima[np.maximum(at, 0)] >= depth), at, first)
        fits = last + step <= n
        last = np.where(fits & (minima[np.minimum(last, len(minima) - 1)] >= depth), last + step, last)
    return first, last


def shared_turns(keys: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Number of equal first turns of each row and the next one."""
    common = np.minimum(sizes[:-1], sizes[1:])
    pair = np.repeat(np.arange(len(common)), common)
    place = np.arange(common.sum()) - np.repeat(np.cumsum(common) - common, common)
    differ = (keys[starts[:-1][pair] + place] != keys[starts[1:][pair] + place]).any(axis=1)
    shared = common.copy()
    np.minimum.at(shared, pair[differ], place[differ])
    return shared


def prefix_names(keys: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A running name over all turns: two entries differ by the name of the turns between them.

    The name of a prefix is the sum without carry of hashes of its turns and
    their places, so it is alike in every conversation.
    """
    place = (np.arange(len(keys)) - np.repeat(starts, sizes)).astype(np.uint64)
    mixed = mix(keys + mix(place + np.uint64(1))[:, None] * np.array([1, 3], np.uint64))
    return np.concatenate([np.zeros((1, 2), np.uint64), np.bitwise_xor.accumulate(mixed, axis=0)])


def _as_binary(names: np.ndarray) -> pa.Array:
    return pa.FixedSizeBinaryArray.from_buffers(pa.binary(16), len(names), [None, pa.py_buffer(np.ascontiguousarray(names))]).cast(pa.binary())


def _batch_nodes(ids: np.ndarray, keys: np.ndarray, words: np.ndarray, sizes: np.ndarray, before: int) -> dict:
    """The prefixes of some sorted conversations; ``before`` is the LCP of the first one with the row before it."""
    starts = np.cumsum(sizes) - sizes
    local = shared_turns(keys, starts, sizes)
    lcp = np.append(before, local)
    total = np.append(0, np.cumsum(words))
    all_words = total[starts + sizes] - total[starts]
    names = prefix_names(keys, starts, sizes)
    # Each row brings the prefixes that the row before it in this batch lacks.
    lowest = np.append(0, local + 1)
    new = np.maximum(sizes + 1 - lowest, 0)
    row = np.repeat(np.arange(len(ids)), new)
    depth = np.arange(new.sum()) - np.repeat(np.cumsum(new) - new, new) + lowest[row]
    first, last = extents(sparse_table(local), row, depth)
    end = last + 1

    def summed(values: np.ndarray) -> np.ndarray:
        sums = np.append(0, np.cumsum(values))
        return sums[end] - sums[first]

    def named(d: np.ndarray) -> pa.Array:
        return _as_binary(names[starts[row] + d] ^ names[starts[row]])

    above = total[starts[row] + np.maximum(depth - 1, 0)] - total[starts[row]]
    # Words that the trie holds once: a row adds those after what it shares with
    # the row before; the first row of a prefix adds all from the prefix's last turn on.
    added = all_words - (total[starts + np.maximum(lcp, 0)] - total[starts])
    is_start = lcp[first] < depth
    kept = summed(added) + np.where(is_start, all_words[first] - above - added[first], 0)
    smallest = np.minimum.reduceat(np.append(ids, ids[-1]), np.stack([first, end], axis=1).ravel())[::2]
    return {
        "depth": depth.astype(np.int32), "node": named(depth), "parent": named(np.maximum(depth - 1, 0)), "conv_id": smallest,
        "n_convs": end - first, "n_leaves": summed(lcp < sizes), "words_read": summed(all_words) - (end - first) * above,
        "words_kept": kept,
    }


def _columns(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Ids, turn keys as two integers each, words of each turn and numbers of turns."""
    turns = batch["turns"]
    sizes = np.diff(np.asarray(turns.offsets)).astype(np.int64)
    flat = turns.flatten()
    raw = b"".join(flat.field("key").to_pylist())
    return np.asarray(batch["conv_id"]), np.frombuffer(raw, np.uint64).reshape(-1, 2), np.asarray(flat.field("words"), np.int64), sizes


def _sorted_sequences(turns: DataFrame, ids: DataFrame | None) -> DataFrame:
    """One row per conversation with its turns, longer ones before their own prefixes, in sorted partitions."""
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    key = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary")))
    words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))
    turn = F.struct("turn", role.alias("role"), key.alias("key"), words.alias("words"))
    sequences = turns.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    sequences = sequences.select("conv_id", F.transform("turns", lambda t: F.struct(t["key"].alias("key"), t["words"].alias("words"))).alias("turns"))
    if ids is not None:
        empty = ids.where("conv_id IS NOT NULL").select("conv_id").distinct().join(sequences, "conv_id", "left_anti")
        sequences = sequences.unionByName(empty.withColumn("turns", F.array().cast(sequences.schema["turns"].dataType)))
    order = [F.desc("turns"), F.asc("conv_id")]
    count = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = sequences.repartitionByRange(count, *order).sortWithinPartitions(*order)
    return materialize(placed.select(F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("place"), "conv_id", "turns"))


def _shared_across(sequences: DataFrame) -> dict[int, int]:
    """For each partition the LCP of its first row with the last one before it; one number per partition."""
    ends = sequences.groupBy("part").agg(F.min_by("turns", "place").alias("first"), F.max_by("turns", "place").alias("last"))
    parts = sorted(r.part for r in ends.select("part").collect())
    if not parts:
        return {}
    follows = sequences.sparkSession.createDataFrame(list(zip(parts[1:], parts)), "part int, earlier int")
    pairs = follows.join(ends.select("part", "first"), "part").join(ends.select(F.col("part").alias("earlier"), "last"), "earlier")
    same = F.zip_with("first", "last", lambda a, b: a["key"] == b["key"])
    shared = F.coalesce(F.array_position(F.transform(same, lambda x: F.coalesce(x, F.lit(False))), False), F.lit(0))
    found = {r.part: (r.at - 1 if r.at else r.n) for r in pairs.select("part", shared.alias("at"), F.size("first").alias("n")).collect()}
    return {parts[0]: -1} | found


def _end_digests(sequences: DataFrame) -> DataFrame:
    """SHA-256 of the ids of the conversations that end at each node, ascending and joined by commas.

    Equal conversations can be very many, so ids are first joined in runs of
    close numbers; the digest reads these runs in order and keeps only its state.
    """

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys, _, sizes = _columns(batch)
            starts = np.cumsum(sizes) - sizes
            names = prefix_names(keys, starts, sizes)
            ends = names[starts + sizes] ^ names[starts]
            yield pa.RecordBatch.from_pydict({
                "depth": pa.array(sizes, pa.int32()), "node": _as_binary(ends), "conv_id": pa.array(ids, pa.int64()),
            })

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state, out = None, None, []
        for batch in batches:
            for depth, key, ids in zip(*(batch[c].to_pylist() for c in ("depth", "node", "ids"))):
                if (depth, key) == node:
                    state.update(b"," + ids.encode())
                    continue
                if node:
                    out.append((*node, state.hexdigest()))
                node, state = (depth, key), hashlib.sha256(ids.encode())
            if len(out) > 10_000:
                yield _digest_batch(out)
                out = []
        if node:
            out.append((*node, state.hexdigest()))
        yield _digest_batch(out)

    runs = (
        sequences.select("conv_id", "turns").mapInArrow(name, "depth int, node binary, conv_id long")
        .groupBy("depth", "node", F.floor(F.col("conv_id") / ID_RUN).alias("run"))
        .agg(F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string")), ",").alias("ids"))
    )
    ordered = runs.repartition("depth", "node").sortWithinPartitions("depth", "node", "run").select("depth", "node", "ids")
    return ordered.mapInArrow(digest, "depth int, node binary, ends_sha256 string")


def _digest_batch(rows: list[tuple]) -> pa.RecordBatch:
    depth, node, digest = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_pydict({
        "depth": pa.array(depth, pa.int32()), "node": pa.array(node, pa.binary()), "ends_sha256": pa.array(digest, pa.string()),
    })


def prefix_trie(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """One row per distinct prefix of the conversations in ``turns``, the empty one included.

    ``turns`` has the columns ``conv_id``, ``turn``, ``role`` and ``text``;
    others are ignored.  Turns are ordered by ``turn``, null first, ties by
    role and content; a null role or text counts as empty and rows without a
    ``conv_id`` are left out.  ``ids`` may name conversations without turns.
    Repeated rows are turns of their own.  Without conversations there are no
    rows.

    Columns: ``conv_id`` (the smallest that starts so), ``depth`` in turns,
    ``parent_conv_id`` (null for the empty prefix), ``n_convs``,
    ``n_children`` (prefixes one turn longer), ``n_leaves`` (prefixes from
    here on that nothing continues), ``saved_tokens`` (words that need not be
    read again from here on if every prefix is read once) and
    ``ends_sha256`` (digest of the ids of conversations that end here).

    A conversation is held as 20 bytes per turn in one row; texts are not
    moved.
    """
    sequences = _sorted_sequences(turns, ids)
    across = _shared_across(sequences)

    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        previous = None
        for batch in batches:
            if not batch.num_rows:
                continue
            conv, keys, words, sizes = _columns(batch)
            if previous is None:
                before = across[batch["part"][0].as_py()]
            else:
                both = np.concatenate([previous, keys[: sizes[0]]])
                lengths = np.array([len(previous), sizes[0]])
                before = int(shared_turns(both, np.array([0, len(previous)]), lengths)[0])
            previous = keys[len(keys) - sizes[-1] :]
            found = _batch_nodes(conv, keys, words, sizes, before)
            yield pa.RecordBatch.from_pydict({
                k: v if isinstance(v, pa.Array) else pa.array(v, pa.int32() if k == "depth" else pa.int64()) for k, v in found.items()
            })

    parts = sequences.select("part", "conv_id", "turns").mapInArrow(nodes, PARTS)
    merged = materialize(
        parts.groupBy("depth", "node").agg(
            F.min("parent").alias("parent"), F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"),
            F.sum("n_leaves").alias("n_leaves"), (F.sum("words_read") - F.sum("words_kept")).alias("saved_tokens"),
        )
    )
    children = merged.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    parents = merged.select((F.col("depth") + 1).alias("depth"), F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    nobody = hashlib.sha256(b"").hexdigest()
    return (
        merged.join(children, ["depth", "node"], "left").join(_end_digests(sequences), ["depth", "node"], "left")
        .join(parents, ["depth", "parent"], "left")
        .select(
            "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs",
            F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"), "n_leaves", "saved_tokens",
            F.coalesce("ends_sha256", F.lit(nobody)).alias("ends_sha256"),
        )
    )
