"""Near-duplicate documents by min-hashing with exponential arrivals.

Every shingle of five words sends arrivals at exponential waiting times to
random registers; a register keeps the first that reaches it.  A shingle
weighs the same however often its text repeats it, so two texts agree in a
register with the probability Jaccard similarity of their sets of shingles,
which is also what links them.  A text stops sending as soon as all its
registers are certain.  Registers form bands, texts that share a band are
candidates, and candidates count as linked only if the exact Jaccard
similarity of their shingle sets reaches the threshold.

Large bands are not written out in pairs.  Their texts are first joined
through a few of them; where texts of a band are then still apart, they are
brought together in blocks and all compared inside the tasks, which return
one link per text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, LongType, StructType

from marketlens.llm.components import connected_components, smallest_reachable
from marketlens.llm.words import mix, shingles, split_words, text_slices
from marketlens.sources.sinks import materialize

WORDS = 5
SIMILARITY = 0.8
#: 25 bands of 5 registers find a pair of similarity 0.8 with probability 0.99995.
BANDS, ROWS = 25, 5
#: Candidates whose registers agree less than this far below the threshold are
#: not compared exactly; with 125 registers it is more than five standard errors.
MARGIN = 0.2
#: Texts, and bytes of text, that one task compares with as many others.
BLOCK, BLOCK_BYTES = 600, 2 << 20
#: Shingles counted at once when texts are compared in blocks.
COLUMNS = 4096

#: Bytes of text that are signed at once; arrivals take many times their size.
SIGNED_BYTES = 1 << 19

_STEP = np.uint64(0xD1342543DE82EF95)


def prob_min_hash(row: np.ndarray, key: np.ndarray, weight: np.ndarray, texts: int, registers: int) -> np.ndarray:
    """Registers of every text: 32 bits of the shingle that arrived first.

    ``row``, ``key`` and ``weight`` describe distinct shingles of each text.
    Texts without shingles have all registers at the largest value.
    """
    best = np.full(texts * registers, np.iinfo(np.uint64).max, np.uint64)
    total = np.bincount(row, weight, texts)
    # At this time all registers of nearly every text are taken.
    limit = np.where(total > 0, registers * (np.log(registers) + 3) / np.maximum(total, 1e-300), 0)
    while len(row):
        at, alive, block, begin = np.zeros(len(row)), np.arange(len(row)), 1, 0
        while len(alive):
            arrival = np.arange(begin + 1, begin + block + 1, dtype=np.uint64) * _STEP
            bits = mix(key[alive, None] + arrival)
            wait = -np.log(((bits >> np.uint64(32)).astype(np.float64) + 0.5) / 2**32)
            time = at[alive, None] + np.cumsum(wait, axis=1) / weight[alive, None]
            r, c = np.nonzero(time <= limit[row[alive], None])
            element = alive[r]
            register = ((bits[r, c] & np.uint64(0xFFFFFFFF)) * np.uint64(registers)) >> np.uint64(32)
            first = time[r, c].astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32)
            np.minimum.at(best, row[element] * registers + register.astype(np.int64), first | (key[element] >> np.uint64(32)))
            at[alive] = time[:, -1]
            alive = alive[time[:, -1] <= limit[row[alive]]]
            begin, block = begin + block, min(2 * block, 256)
        open_rows = (best.reshape(texts, registers) == np.iinfo(np.uint64).max).any(axis=1)
        again = open_rows[row]
        row, key, weight = row[again], key[again], weight[again]
        limit = limit * 2
    return (best & np.uint64(0xFFFFFFFF)).astype(np.uint32).reshape(texts, registers)


def distinct_shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text: the text and the hash of each."""
    row, key = shingles(split_words(pc.utf8_lower(texts)), WORDS)
    _, index = np.unique(mix(key + row.astype(np.uint64) * _STEP), return_index=True)
    return row[index], key[index]


@F.arrow_udf(StructType().add("bands", ArrayType(LongType())).add("sketch", BinaryType()))
def signature(texts: pa.Array) -> pa.Array:
    """Band keys and one byte of each register; both null for a text without words."""
    bands, sketches = [], []
    for part in text_slices(texts, SIGNED_BYTES):
        row, key = distinct_shingles(part)
        found = prob_min_hash(row, key, np.ones(len(row)), len(part), BANDS * ROWS)
        band = np.zeros((len(part), BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
        for i in range(ROWS):
            band = mix(band * _STEP + found[:, i::ROWS])
        empty = np.bincount(row, minlength=len(part)) == 0
        offsets = pa.array(np.arange(0, BANDS * len(part) + 1, BANDS, dtype=np.int32))
        bands.append(pa.ListArray.from_arrays(offsets, pa.array(band.view(np.int64).ravel()), mask=pa.array(empty)))
        flat = found.astype(np.uint8)
        sketches.append(pa.array([None if e else x.tobytes() for e, x in zip(empty, flat)], pa.binary()))
    return pa.StructArray.from_arrays(
        [pa.concat_arrays(bands) if bands else pa.array([], pa.list_(pa.int64())),
         pa.concat_arrays(sketches) if sketches else pa.array([], pa.binary())],
        ["bands", "sketch"],
    )


@F.arrow_udf(DoubleType())
def agreement(a: pa.Array, b: pa.Array) -> pa.Array:
    """Share of equal registers in two sketches, corrected for bytes that agree by chance."""
    same = (np.frombuffer(b"".join(a.to_pylist()), np.uint8) == np.frombuffer(b"".join(b.to_pylist()), np.uint8))
    return pa.array((same.reshape(len(a), BANDS * ROWS).mean(axis=1) - 1 / 256) / (1 - 1 / 256))


def _distinct(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    row, key = shingles(split_words(pc.utf8_lower(texts)), WORDS)
    keys, index = np.unique(mix(key + row.astype(np.uint64) * _STEP), return_index=True)
    return keys, row[index]


@F.arrow_udf(DoubleType())
def jaccard(a: pa.Array, b: pa.Array) -> pa.Array:
    """Exact Jaccard similarity of the sets of shingles; 0 if both are empty."""
    out, begin = [], 0
    for part in text_slices(a):
        other = b.slice(begin, len(part))
        begin += len(part)
        (x, rows_x), (y, rows_y) = _distinct(part), _distinct(other)
        common = np.bincount(rows_x[np.isin(x, y, assume_unique=True)], minlength=len(part))
        union = np.bincount(rows_x, minlength=len(part)) + np.bincount(rows_y, minlength=len(part)) - common
        out.append(common / np.maximum(union, 1))
    return pa.array(np.concatenate(out) if out else np.zeros(0))


def _candidates(texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pairs to compare first, and the members of bands that these pairs leave uncompared.

    The pairs are of a text and the smallest and largest id in a band they
    share.  They join most near copies, and their number grows with the texts
    and not with the square of a group.  Of the other members every band with
    two or more is returned, as ``band`` and ``id``.
    """
    members = texts.select("id", F.explode("bands").alias("band"))
    ends = materialize(
        members.groupBy("band").agg(F.min("id").alias("low"), F.max("id").alias("high"), F.count("*").alias("size"))
        .where("low < high")
    )
    first = ends.select("band", F.explode(F.array("low", "high")).alias("other"))
    pairs = members.join(first, "band").where("id <> other").select("id", "other").distinct()
    rest = members.join(ends.where("size > 3"), "band").where("id <> low AND id <> high").select("band", "id")
    return pairs, rest


def _common_shingles(row: np.ndarray, key: np.ndarray, texts: int) -> np.ndarray:
    """Number of shingles that every two texts have in common."""
    _, which, size = np.unique(key, return_inverse=True, return_counts=True)
    shared = size > 1  # a shingle of one text is common to none
    column = np.cumsum(shared) - 1
    keep = shared[which]
    row, column = row[keep], column[which[keep]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((texts, texts), np.float32)
    for begin in range(0, int(shared.sum()), COLUMNS):
        low, high = np.searchsorted(column, [begin, begin + COLUMNS])
        holds = np.zeros((texts, COLUMNS), np.float32)
        holds[row[low:high], column[low:high] - begin] = 1
        common += holds @ holds.T
    return common


def _compare_blocks(table: pa.Table, threshold: float) -> pa.Table:
    """For texts of one task: one link to each text that similar texts of other classes lead to."""
    rows, keys, begin = [], [], 0
    for part in text_slices(table["text"].combine_chunks()):
        row, key = distinct_shingles(part)
        rows.append(row + begin)
        keys.append(key)
        begin += len(part)
    row, key = np.concatenate(rows), np.concatenate(keys)
    common = _common_shingles(row, key, begin)
    sizes = np.bincount(row, minlength=begin)
    alike = common / np.maximum(sizes[:, None] + sizes - common, 1).astype(np.float64) >= threshold
    i, j = np.nonzero(np.triu(alike, 1))
    # Texts that are in one class already need no link, but they carry others along.
    _, kind = np.unique(table["class"].to_pylist(), return_inverse=True)
    first = np.unique(kind, return_index=True)[1][kind]
    label = smallest_reachable(begin, np.concatenate([i, np.arange(begin)]), np.concatenate([j, first]))
    new = (label != np.arange(begin)) & (kind[label] != kind)
    ids = table["id"].combine_chunks()
    return pa.table({"a": ids.take(pa.array(np.flatnonzero(new))), "b": ids.take(pa.array(label[new]))})


def _links_within_bands(rest: DataFrame, classes: DataFrame, docs: DataFrame, threshold: float) -> DataFrame:
    """Links between texts that share a band but no class.

    Bands with several classes that have texts in common form a cluster.  It is cut into
    blocks of a bounded size, and every two blocks meet in one task.
    """
    placed = rest.join(classes, "id")
    several = placed.groupBy("band").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low <> high")
    open_members = materialize(placed.join(several.select("band", "low"), "band").select("id", "class", "low").distinct())
    clusters = connected_components(open_members.select(F.col("class").alias("a"), F.col("low").alias("b")))
    members = open_members.select("id", "class").distinct().join(clusters.toDF("class", "cluster"), "class")
    members = materialize(members.join(docs, "id").select("id", "class", "text", "cluster"))
    blocks = F.greatest(F.ceil(F.count("*") / BLOCK), F.ceil(F.sum(F.octet_length("text")) / BLOCK_BYTES)).cast("int")
    members = members.join(members.groupBy("cluster").agg(blocks.alias("blocks")), "cluster")
    members = members.withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    members = members.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    meeting = members.select("id", "class", "text", "cluster", F.least("block", "with").alias("first"), F.greatest("block", "with").alias("second"))
    return meeting.groupBy("cluster", "first", "second").applyInArrow(
        lambda table: _compare_blocks(table, threshold), "a binary, b binary"
    )


def _alike(pairs: DataFrame, sketches: DataFrame, threshold: float) -> DataFrame:
    """The pairs whose registers agree enough for a link, with their ``agreement``."""
    share = agreement.asNondeterministic()  # else Spark runs it once for the filter and once for the column
    return (
        pairs.join(sketches, "id").join(sketches.toDF("other", "other_sketch"), "other")
        .select("id", "other", share("sketch", "other_sketch").alias("agreement"))
        .where(F.col("agreement") >= threshold - MARGIN)
    )


def _linked(pairs: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """The pairs whose texts are similar enough, compared exactly."""
    first, second = texts.toDF("id", "text"), texts.toDF("other", "other_text")
    return (
        pairs.join(first, "id").join(second, "other")
        .where(jaccard("text", "other_text") >= threshold)
        .select(F.col("id").alias("a"), F.col("other").alias("b"))
    )


def _copy(text: str) -> Column:
    return F.unhex(F.md5(F.col(text).cast("binary")))


def _classified(docs: DataFrame, threshold: float) -> DataFrame:
    """``id``, ``copy`` (digest of the text) and ``class_id`` for every row of ``id`` and ``text``."""
    signed = materialize(
        docs.select("id", _copy("text").alias("copy"), signature("text").alias("s")).select("id", "copy", "s.bands", "s.sketch")
    )
    known = signed.where("id IS NOT NULL AND bands IS NOT NULL")
    # Exact copies are compared once; from here on a text is known by its digest.
    texts = materialize(
        known.groupBy("copy").agg(F.min(F.struct("id", "bands", "sketch")).alias("first"))
        .select(F.col("copy").alias("id"), F.col("first.id").alias("doc"), "first.bands", "first.sketch")
    )
    sketches = texts.select("id", "sketch")
    candidates, rest = _candidates(texts)
    pairs, rest = materialize(_alike(candidates, sketches, threshold)), materialize(rest)
    compared = pairs.select(F.explode(F.array("id", "other")).alias("id")).union(rest.select("id")).distinct()
    wanted = compared.join(texts.select("id", "doc"), "id").select(F.col("id").alias("copy"), "doc")
    found_texts = materialize(
        docs.join(wanted, (F.col("id") == F.col("doc")) & (_copy("text") == F.col("copy"))).dropDuplicates(["copy"])
        .select(F.col("copy").alias("id"), "text")
    )
    # The likeliest link of each text settles most classes; the others need a
    # comparison only where they would join two of these.
    likely = pairs.groupBy("id").agg(F.max_by("other", F.struct("agreement", "other")).alias("other"))
    links = materialize(_linked(likely, found_texts, threshold))
    labels = materialize(connected_components(links))
    joined = (
        pairs.join(labels.toDF("id", "x"), "id", "left").join(labels.toDF("other", "y"), "other", "left")
        .where(F.coalesce("x", "id") != F.coalesce("y", "other"))
        .join(likely, ["id", "other"], "left_anti").select("id", "other")
    )
    labels = connected_components(links.union(_linked(joined, found_texts, threshold)))
    classes = materialize(
        texts.select("id", "doc").join(labels, "id", "left").select("id", "doc", F.coalesce("component", "id").alias("class"))
    )
    more = _links_within_bands(rest, classes.select("id", "class"), found_texts, threshold)
    merged = connected_components(
        more.join(classes.select(F.col("id").alias("a"), F.col("class").alias("x")), "a")
        .join(classes.select(F.col("id").alias("b"), F.col("class").alias("y")), "b").select(F.col("x").alias("a"), F.col("y").alias("b"))
    )
    classes = materialize(
        classes.join(merged.toDF("class", "component"), "class", "left").select("id", "doc", F.coalesce("component", "class").alias("class"))
    )
    named = classes.join(classes.groupBy("class").agg(F.min("doc").alias("class_id")), "class").select(F.col("id").alias("copy"), "class_id")
    return (
        signed.select("id", "copy", F.when(F.col("bands").isNotNull(), F.col("copy")).alias("text")).join(named.withColumnRenamed("copy", "text"), "text", "left")
        .select("id", "copy", F.when(F.col("id").isNotNull(), F.coalesce("class_id", "id")).alias("class_id"))
    )


def near_duplicate_classes(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", threshold: float = SIMILARITY
) -> DataFrame:
    """Class of near duplicates of every document: the id column and ``class_id``.

    Two documents are linked if the Jaccard similarity of their shingles of
    five lower-case words is at least ``threshold``; classes are the connected
    documents, named by their smallest id.  One row comes back per input row,
    also where rows with different texts share an id.
    A document without words is a class of its own, one without an id has a
    null class.  Other columns are ignored.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return _classified(rows, threshold).select(F.col("id").alias(id_column), "class_id")


def keep_one_of_each_class(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", threshold: float = SIMILARITY
) -> DataFrame:
    """The documents without those that repeat another; the smallest id of a class stays.

    All columns are kept.  Rows without an id stay, and so do all rows that have both the
    id and the text of one that stays.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    repeats = _classified(rows, threshold).where("class_id <> id").select(F.col("id").alias("_id"), F.col("copy").alias("_copy")).distinct()
    return docs.join(repeats, (F.col(id_column) == F.col("_id")) & (_copy(text_column) == F.col("_copy")), "left_anti")
