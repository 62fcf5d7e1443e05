"""Sampling of documents so that sources, languages and topics get target shares.

Documents fall into cells of source, language and topic.  Iterative
proportional fitting scales the words of all cells until each source,
language and topic has its target share, and a document is kept with the
probability that its cell's new weight asks for.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructType

from marketlens.llm.words import NOT_LETTERS, split_words, text_slices
from marketlens.sources.sinks import materialize, materialize_step

#: Topics, places in which words are counted to find them, and most rounds of the search.
TOPICS, PLACES, ROUNDS = 8, 256, 6
#: Word vectors of length one are stored as whole numbers up to this.
UNIT = 4096
#: Targets are the present shares to this power: large groups shrink, small ones grow.
TEMPER = 0.9
#: Cells that would have to gain more than this factor against others are kept whole and stay below their target.
MOST_GAIN = 4.0
#: Fitting ends when every share is this close to its target, or after so many cycles.
TOLERANCE, CYCLES = 0.01, 30
MARGINS = ("source", "lang", "topic")


def _word_vectors(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Damped word counts of each text in hashed places, scaled to length one, and its number of words."""
    words = split_words(pc.utf8_lower(texts), NOT_LETTERS)
    place = words.row * PLACES + (words.key % np.uint64(PLACES)).astype(np.int64)
    vectors = np.log1p(np.bincount(place, minlength=len(texts) * PLACES)).reshape(-1, PLACES)
    return _of_length_one(vectors), words.counts


def _of_length_one(vectors: np.ndarray) -> np.ndarray:
    return vectors / (np.linalg.norm(vectors, axis=-1, keepdims=True) + 1e-9)


def _stored_vectors(docs: DataFrame, text_column: str) -> DataFrame:
    """The word vectors of all texts that have words, and a hash of each text, kept for the search for topics."""

    @F.arrow_udf("binary")
    def vector(texts: pa.Array) -> pa.Array:
        found = []
        for part in text_slices(texts):
            vectors, counts = _word_vectors(part)
            whole = np.rint(vectors * UNIT).astype(np.int16)
            found += [row.tobytes() if n else None for row, n in zip(whole, counts)]
        return pa.array(found, pa.binary())

    text = F.col(text_column)
    once = vector.asNondeterministic()  # else Spark runs it once for the filter and once for the column
    return materialize(docs.select(once(text).alias("vector"), F.xxhash64(text).alias("text")).where("vector IS NOT NULL"))


def _vectors(batch: pa.RecordBatch) -> np.ndarray:
    return np.frombuffer(b"".join(batch["vector"].to_pylist()), np.int16).reshape(-1, PLACES).astype(np.float64) / UNIT


def _next_centre(vectors: DataFrame, mean: np.ndarray, centres: np.ndarray) -> np.ndarray | None:
    """A text drawn with a chance in proportion to its squared distance from the nearest centre; None if there is no other.

    Every text gets a waiting time that is shorter the farther it lies, and the first one wins.
    """

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = None
        for batch in batches:
            x = _of_length_one(_vectors(batch) - mean)
            far = 1 - (x @ centres.T).max(axis=1) if len(centres) else np.ones(len(x))
            draw = ((np.asarray(batch["text"]).view(np.uint64) >> np.uint64(11)).astype(np.float64) + 0.5) / 2**53
            wait = -np.log(draw) / np.maximum(far, 1e-12)
            wait[far < 1e-6] = np.inf
            if len(wait) and wait.min() < (best[0] if best else np.inf):
                best = wait.min(), batch["vector"][int(wait.argmin())].as_py()
        if best:
            yield pa.RecordBatch.from_pydict({"wait": pa.array([best[0]]), "vector": pa.array([best[1]], pa.binary())})

    row = vectors.mapInArrow(first, "wait double, vector binary").agg(F.min(F.struct("wait", "vector")).alias("first")).first().first
    return None if row is None else _of_length_one(np.frombuffer(row.vector, np.int16) / UNIT - mean)


def _sums(vectors: DataFrame, mean: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sum of the texts nearest to each centre, and their number; tasks add up their texts first."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((len(centres), PLACES), np.int64), np.zeros(len(centres), np.int64)
        for batch in batches:
            x = _of_length_one(_vectors(batch) - mean)
            nearest = (x @ centres.T).argmax(axis=1)
            mine = nearest == np.arange(len(centres))[:, None]
            # Whole numbers add up to the same sum in every order.
            sums += (mine.astype(np.float64) @ np.rint(x * UNIT)).astype(np.int64)
            counts += mine.sum(axis=1)
        yield pa.RecordBatch.from_pydict({
            "place": pa.array(np.arange(sums.size + len(counts)), pa.int32()), "total": pa.array(np.append(sums.ravel(), counts), pa.int64()),
        })

    rows = vectors.mapInArrow(add_up, "place int, total long").groupBy("place").agg(F.sum("total").alias("total")).collect()
    totals = np.zeros(len(centres) * (PLACES + 1))
    totals[[r.place for r in rows]] = [r.total for r in rows]
    return totals[: -len(centres)].reshape(-1, PLACES), totals[-len(centres) :]


def fit_topics(docs: DataFrame, text_column: str = "text") -> np.ndarray:
    """Centres of topics by k-means on the directions of all whole texts, with their common mean first.

    Word vectors are computed once and stored; every step is one pass over
    them that returns a sum per centre.
    """
    vectors = _stored_vectors(docs, text_column)
    sums, counts = _sums(vectors, np.zeros(PLACES), np.zeros((1, PLACES)))
    mean = sums[0] / max(counts[0], 1) / UNIT
    centres = np.zeros((0, PLACES))
    while len(centres) < TOPICS and (centre := _next_centre(vectors, mean, centres)) is not None:
        centres = np.concatenate([centres, centre[None]])
    if not len(centres):
        return np.zeros((2, PLACES))
    for _ in range(ROUNDS):
        sums, counts = _sums(vectors, mean, centres)
        moved = np.where(counts[:, None] > 0, _of_length_one(sums), centres)
        done, centres = np.abs(moved - centres).max() < 1e-3, moved
        if done:
            break
    return np.concatenate([mean[None], centres])


def topic_and_words(text: Column | str, topics: np.ndarray) -> Column:
    """Topic and number of words of a text as a struct; a text without words has topic -1 and no words."""

    @F.arrow_udf(StructType().add("topic", IntegerType()).add("words", LongType()))
    def describe(texts: pa.Array) -> pa.Array:
        topic, size = [np.zeros(0, int)], [np.zeros(0, int)]
        for part in text_slices(texts):
            vectors, counts = _word_vectors(part)
            nearest = ((vectors - topics[0]) @ topics[1:].T).argmax(axis=1)
            topic.append(np.where(counts > 0, nearest, -1))
            size.append(counts)
        return pa.StructArray.from_arrays(
            [pa.array(np.concatenate(topic), pa.int32()), pa.array(np.concatenate(size), pa.int64())], ["topic", "words"]
        )

    # Without this Spark runs it a second time where rows are filtered by what it returns.
    return describe.asNondeterministic()(text)


def _with_value(cells: DataFrame, values: DataFrame, margin: str) -> DataFrame:
    """Cells joined with one row per value of a margin, nulls with null; values without a row get nulls."""
    values = values.withColumnRenamed(margin, "_value")
    return cells.join(values, F.col(margin).eqNullSafe(F.col("_value")), "left").drop("_value")


def tempered_targets(cells: DataFrame, temper: float = TEMPER) -> dict[str, DataFrame]:
    """By margin, the ``target`` share of each value if every cell's words are taken to a power.

    Shares that come from one table can all be met at once, also where a topic
    occurs in one language only.
    """
    size = F.when(F.col("words") > 0, F.pow("words", F.lit(temper))).otherwise(0.0)
    total = cells.agg(F.sum(size)).first()[0] or 1.0
    return {name: materialize(cells.groupBy(name).agg((F.sum(size) / total).alias("target"))) for name in MARGINS}


def rake(cells: DataFrame, targets: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """Fitted ``weight`` for every cell with its present size in ``words``.

    ``targets`` holds, for all margins, the ``target`` share of each value; by
    default they are :func:`tempered_targets`.  Cells of a value without a target
    get weight zero, and so do cells without words.  Weights add up to all
    words.  When shares don't settle, because cells that the targets need are
    empty, the closest weights are returned and a warning is logged.

    A cell's weight is its words times one factor per source, language and
    topic; each step finds the factors of one margin from the other two.
    """
    targets = targets or tempered_targets(cells)
    total = float(cells.agg(F.sum("words")).first()[0] or 0)
    factors = {name: targets[name].select(name, F.lit(1.0).alias(f"_{name}")) for name in MARGINS}
    worst = 0.0

    def weighted(others: list[str]) -> Column:
        return reduce(lambda a, b: a * b, [F.coalesce(f"_{name}", F.lit(0.0)) for name in others], F.col("words").cast("double"))

    for cycle in range(CYCLES):
        worst = 0.0
        for name in MARGINS:
            others = [other for other in MARGINS if other != name]
            joined = reduce(lambda frame, other: _with_value(frame, factors[other], other), others, cells)
            sums = _with_value(joined.groupBy(name).agg(F.sum(weighted(others)).alias("_sum")), targets[name], name)
            new = F.when(F.col("_sum") > 0, F.coalesce("target", F.lit(0.0)) * total / F.col("_sum")).otherwise(0.0)
            step = materialize_step(_with_value(sums.select(name, new.alias("_new")), factors[name], name))
            if name != MARGINS[-1]:  # the last margin settles with the others
                change = F.max(F.when(F.col("_new") > 0, F.abs(F.col(f"_{name}") / F.col("_new") - 1)))
                worst = max(worst, step.agg(change).first()[0] or 0.0)
            factors[name] = step.select(name, F.col("_new").alias(f"_{name}"))
        if cycle and worst <= TOLERANCE:
            break
    else:
        logging.getLogger(__name__).warning("shares are still off by %.1f%% after %d cycles", 100 * worst, CYCLES)
    joined = reduce(lambda frame, name: _with_value(frame, factors[name], name), MARGINS, cells)
    return materialize(joined.select(*MARGINS, "words", weighted(list(MARGINS)).alias("weight")))


def keep_chances(cells: DataFrame, most_gain: float = MOST_GAIN) -> DataFrame:
    """Fitted cells with the ``probability`` that a document is kept.

    The cell that gains most is kept whole and the others in proportion, so a
    corpus that meets its targets already is kept as it is.  A cell that gains
    more than ``most_gain`` times the average would cost most of the corpus;
    it is kept whole as well, and :func:`reached_shares` shows what its values then lack.
    """
    gain = F.col("weight") / F.col("words")
    largest = cells.where("words > 0").agg(F.max(gain)).first()[0] or 1.0
    scale = min(largest, most_gain)
    return cells.withColumn("probability", F.when(F.col("words") > 0, F.least(F.lit(1.0), gain / scale)).otherwise(1.0))


def reached_shares(chances: DataFrame) -> DataFrame:
    """Per ``margin`` and ``value``: the share of words at ``present``, the ``target``, and the share ``expected`` of the sample."""
    sums = [F.sum(c).alias(n) for n, c in {"present": F.col("words"), "target": F.col("weight"), "expected": F.col("words") * F.col("probability")}.items()]
    totals = chances.agg(*sums).first()
    shares = [(F.col(n) / F.lit(float(totals[n] or 1))).alias(n) for n in ("present", "target", "expected")]
    return reduce(DataFrame.unionAll, [
        chances.groupBy(F.col(name).cast("string").alias("value")).agg(*sums).select(F.lit(name).alias("margin"), "value", *shares) for name in MARGINS
    ])


def sample_mixture(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", seed: int = 0, targets: Mapping[str, DataFrame] | None = None
) -> DataFrame:
    """The documents with the columns ``mix_topic``, ``mix_words``, ``mix_probability`` and ``mix_kept``.

    A document's fate depends on its id and the seed alone, given its
    probability, so repeated runs agree.  Null sources and languages form
    groups of their own; documents without words are kept with the
    probability one.  Input columns with these four names are replaced, all others stay.
    """
    described = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), topic_and_words(text_column, fit_topics(docs, text_column)).alias("mix"))
    keys = [F.col("doc.source").alias("source"), F.col("doc.lang").alias("lang"), F.col("mix.topic").alias("topic")]
    cells = materialize(described.groupBy(*keys).agg(F.sum("mix.words").alias("words")))
    # One row per combination of source, language and topic.
    chances = keep_chances(rake(cells, targets)).select(*MARGINS, "probability")
    same = (
        F.col("doc.source").eqNullSafe(F.col("source")) & F.col("doc.lang").eqNullSafe(F.col("lang")) & (F.col("mix.topic") == F.col("topic"))
    )
    draw = F.pmod(F.xxhash64(F.col(f"doc.{id_column}"), F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
    added = ("mix_topic", "mix_words", "mix_probability", "mix_kept")
    return described.join(chances, same, "left").select(
        *[F.col(f"doc.`{c}`") for c in docs.columns if c not in added], F.col("mix.topic").alias("mix_topic"), F.col("mix.words").alias("mix_words"),
        F.col("probability").alias("mix_probability"), (draw < F.col("probability")).alias("mix_kept"),
    )
