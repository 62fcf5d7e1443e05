"""Finding the few rows of a large table that may equal rows of a smaller one.

A join on whole rows would shuffle the large table.  Here the smaller one is
first turned into a bitmap with a bit per hash value, which every task gets
and looks its rows up in.  Rows whose bit is not set equal none of the smaller
table's; only the others are left for an exact comparison.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The bitmap has at least this many bits per row, as far as it may grow.
BITS_PER_ROW = 16
# It is sent in blocks of this many words of 64 bits, at most so many: 32 MB.
BLOCK_WORDS = 512
MOST_BLOCKS = 8192


def row_fingerprint(columns: list[str]) -> Column:
    """64-bit hash of a row's values; equal rows agree, nulls included."""
    return F.xxhash64(*[F.struct(F.col(c).isNull().alias("n"), F.col(c).alias("v")) for c in columns])


def word_and_bits(blocks: int) -> list[Column]:
    """The ``word`` of the bitmap that belongs to the hash ``_print``, and its two ``bits`` there."""
    word = F.expr(f"pmod(_print, {blocks * BLOCK_WORDS}L)").alias("word")
    # The word is taken from the hash's low end, so the bits come from its high end.
    bits = F.expr("shiftleft(1L, CAST(shiftrightunsigned(_print, 58) AS INT)) | shiftleft(1L, CAST(shiftrightunsigned(_print, 52) & 63 AS INT))")
    return [word, bits.alias("bits")]


def bitmap(rows: DataFrame, columns: list[str], blocks: int) -> DataFrame:
    """One row per block: ``_block`` and its ``_words``, with two bits of a word set for each of the ``rows``."""
    marks = rows.select(row_fingerprint(columns).alias("_print")).select(*word_and_bits(blocks))
    empty = rows.sparkSession.range(blocks * BLOCK_WORDS).selectExpr("id AS word", "0L AS bits")
    words = marks.unionAll(empty).groupBy("word").agg(F.bit_or("bits").alias("bits"))
    ordered = F.array_sort(F.collect_list(F.struct("word", "bits")))
    return words.groupBy(F.expr(f"word div {BLOCK_WORDS}").alias("_block")).agg(ordered["bits"].alias("_words"))


def possible_matches(rows: DataFrame, others: DataFrame, columns: list[str], most_blocks: int = MOST_BLOCKS) -> DataFrame:
    """The ``rows`` that :func:`with_possible_match` marks."""
    return with_possible_match(rows, others, columns, most_blocks).where("may_match").select(rows.columns)


def with_possible_match(rows: DataFrame, others: DataFrame, columns: list[str], most_blocks: int = MOST_BLOCKS) -> DataFrame:
    """All ``rows`` with the column ``may_match``: whether they may equal one of the ``others`` in ``columns``, nulls equal to nulls.

    All that do are marked, and few that do not: about one in
    sixty, or more once the bitmap has reached its largest size.
    """
    needed = others.count() * BITS_PER_ROW // (BLOCK_WORDS * 64) + 1
    blocks = min(most_blocks, needed)
    word, bits = word_and_bits(blocks)
    placed = rows.withColumn("_print", row_fingerprint(columns)).withColumns({"_word": word, "_bits": bits})
    is_set = F.expr(f"_words[CAST(_word % {BLOCK_WORDS} AS INT)] & _bits = _bits")
    same_block = F.expr(f"_word div {BLOCK_WORDS} = _block")
    return placed.join(F.broadcast(bitmap(others, columns, blocks)), same_block).select(*rows.columns, is_set.alias("may_match"))
