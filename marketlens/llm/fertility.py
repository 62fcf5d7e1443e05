"""Quality rules from how well public tokenizer vocabularies fit a text.

A vocabulary learned from ordinary prose spends few tokens on ordinary prose.
For every document the rules measure characters per token, the share of
tokens that fall back to single bytes, and the entropy of the tokens.  A
document is rejected if a measure lies outside the band of its language.
Bands are set around the language's own median, over all documents, so that
languages that need more tokens are not rejected for it.
"""

from __future__ import annotations

import functools
import os
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructType

from marketlens.llm.words import mix, prefix_hashes, span_hashes, split_words, text_bytes, text_slices
from marketlens.sources.sinks import materialize

VOCABULARY = "piece_bpe_32k.model"

#: A text with fewer words, or more than this share of them in repeated
#: three-word windows, fails before any tokenizer measure is looked at.
LEAST_WORDS = 50
MOST_REPEATED = 0.5

#: Half width of each band in quartile distances from the median: below, above.
#: Five of them are about 3.4 standard deviations, so only far outliers fall out.
BANDS = {"chars_per_token": (5.0, 8.0), "byte_share": (None, 8.0), "entropy": (5.0, 8.0)}
#: Quartile distances count as this much at least, so that a language whose
#: documents are all alike does not get a band of no width.
LEAST_WIDTH = {"chars_per_token": 0.01, "byte_share": 0.01, "entropy": 0.01}

_SYMBOLS = np.zeros(256, np.int64)
_SYMBOLS[list(b"#*$%&|<>")] = 1

MEASURES = StructType()
for _name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_tokens"):
    MEASURES.add(_name, LongType())
for _name in BANDS:
    MEASURES.add(_name, DoubleType())


@functools.lru_cache(2)
def _vocabulary(folder: str):
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=os.path.join(folder, VOCABULARY))
    byte_ids = np.array([model.is_byte(i) for i in range(model.vocab_size())])
    return model, byte_ids


def _per_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of the values of each text's bytes."""
    return np.diff(np.concatenate([[0], np.cumsum(values)])[bounds])


def _measure(texts: pa.Array, folder: str) -> dict[str, np.ndarray]:
    n = len(texts)
    words = split_words(texts)
    data, bounds = text_bytes(texts)
    salt = mix(np.arange(1, n + 1, dtype=np.uint64))
    sums = prefix_hashes(data)

    edges = np.zeros(len(data) + 1, np.int64)
    np.add.at(edges, words.start, 1)
    np.add.at(edges, words.end, -1)
    in_word = np.cumsum(edges[:-1])
    out = {
        "n_words": words.counts,
        "word_chars": _per_text(in_word * ((data & 0xC0) != 0x80), bounds),
        "n_symbols": _per_text(_SYMBOLS[data], bounds),
    }

    # Lines run between line breaks and the ends of texts.
    breaks = np.flatnonzero(data == 10)
    line_start = np.sort(np.concatenate([bounds[:-1], breaks + 1]))
    line_end = np.sort(np.concatenate([breaks, bounds[1:]]))
    has_word = np.searchsorted(words.start, line_end) > np.searchsorted(words.start, line_start)
    line_start, line_end = line_start[has_word], line_end[has_word]
    row = np.searchsorted(bounds, line_start, side="right") - 1
    line = span_hashes(sums, line_start, line_end) ^ salt[row]
    _, first = np.unique(line, return_index=True)
    out["n_dup_lines"] = np.bincount(row, minlength=n) - np.bincount(row[first], minlength=n)

    repeated = np.zeros(len(words.key), bool)
    if len(words.key) > 2:
        window = mix(mix(words.key[:-2] ^ salt[words.row[:-2]]) + words.key[1:-1]) + words.key[2:]
        at = np.flatnonzero(words.row[:-2] == words.row[2:])
        _, which, count = np.unique(window[at], return_inverse=True, return_counts=True)
        twice = at[count[which] > 1]
        for i in range(3):
            repeated[twice + i] = True
    out["n_repeat_words"] = np.bincount(words.row[repeated], minlength=n)

    # Every distinct word is tokenized once.
    model, byte_ids = _vocabulary(folder)
    _, index, which = np.unique(words.key, return_index=True, return_inverse=True)
    raw = data.tobytes()
    pieces = model.encode([raw[a:b].decode() for a, b in zip(words.start[index].tolist(), words.end[index].tolist())], num_threads=1)
    sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
    ids = np.fromiter(chain.from_iterable(pieces), np.int64, sizes.sum())
    begin = np.cumsum(sizes) - sizes
    size = sizes[which]
    token_row = np.repeat(words.row, size)
    place = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    tokens = ids[np.repeat(begin[which], size) + place]
    total = np.bincount(token_row, minlength=n)
    _, count_at, count = np.unique(token_row * len(byte_ids) + tokens, return_index=True, return_counts=True)
    some = np.maximum(total, 1)
    spread = np.log(some) - np.bincount(token_row[count_at], count * np.log(count), n) / some
    out |= {
        "n_tokens": total,
        "chars_per_token": out["word_chars"] / some,
        "byte_share": np.bincount(token_row[byte_ids[tokens]], minlength=n) / some,
        # As a share of the most that so many tokens can have.
        "entropy": spread / np.log(np.clip(some, 2, len(byte_ids))),
    }
    return out


def measures(text: Column | str, tokenizer_dir: str) -> Column:
    """Measures of a text as a struct column; null and empty texts have zeros."""

    @F.arrow_udf(MEASURES)
    def measure(texts: pa.Array) -> pa.Array:
        parts = [
            pa.StructArray.from_arrays(
                [pa.array(found[f.name], pa.int64() if f.dataType == LongType() else pa.float64()) for f in MEASURES],
                MEASURES.names,
            )
            for part in text_slices(texts)
            for found in [_measure(part, tokenizer_dir)]
        ]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.struct([(f.name, pa.int64() if f.dataType == LongType() else pa.float64()) for f in MEASURES]))

    return measure(text)


def fertility_verdicts(
    docs: DataFrame,
    tokenizer_dir: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
) -> DataFrame:
    """Measures and verdict of every document, one row per input row.

    ``base_failed`` marks texts that are too short or too repetitive, ``kept``
    those that also lie inside the bands of their language.  Bands come from
    the documents that pass the base rules.  Documents without a language
    share one band.  Null texts count as empty and fail.  Other columns of
    the input are ignored.
    """
    measured = materialize(
        docs.select(F.col(id_column), F.col(language_column).alias("language"), measures(text_column, tokenizer_dir).alias("m"))
        .select(id_column, "language", "m.*")
        .withColumn(
            "base_failed",
            (F.col("n_words") < LEAST_WORDS) | (F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words")),
        )
    )
    quartiles = F.percentile_approx
    bands = (
        measured.where(~F.col("base_failed")).groupBy("language")
        .agg(*[quartiles(name, [0.25, 0.5, 0.75], 1000).alias(f"{name}_band") for name in BANDS])
        .withColumnRenamed("language", "band_language")
    )
    inside = F.lit(True)
    for name, (below, above) in BANDS.items():
        low, mid, high = (F.col(f"{name}_band")[i] for i in range(3))
        if below is not None:
            inside &= F.col(name) >= mid - below * F.greatest(mid - low, F.lit(LEAST_WIDTH[name]))
        inside &= F.col(name) <= mid + above * F.greatest(high - mid, F.lit(LEAST_WIDTH[name]))
    return (
        measured.join(bands, F.col("language").eqNullSafe(F.col("band_language")), "left")
        .withColumn("kept", ~F.col("base_failed") & F.coalesce(inside, F.lit(True)))
        .drop("language", "band_language", *[f"{name}_band" for name in BANDS])
    )
