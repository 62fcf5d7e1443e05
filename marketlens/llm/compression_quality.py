"""Quality scores from compression with dictionaries of good and bad text.

A text compresses better with a dictionary of text like it.  Two pairs of
zstandard dictionaries are filled from labelled documents: one pair with the
text itself, one with its shape (letters, capitals and digits each replaced
by one character).  The compressed size under the good dictionary against
that under the bad one, as a share of both, and the compressed size per byte
become a calibrated probability of good quality.
"""

from __future__ import annotations

import functools
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from marketlens.llm.labelled import class_weights, fit_logistic, labelled_sample, sigmoid

#: At most this many labelled documents of each class are used for fitting.
PER_CLASS = 2500
#: Bytes of a dictionary and bytes taken from each document for it.
DICTIONARY_BYTES, SAMPLE_BYTES = 60_000, 600
#: Texts are compressed in blocks of this many bytes, so that a long text is
#: measured against the dictionary and not against its own beginning.
BLOCK_BYTES = 1000
LEVEL = 3
#: Bytes that zstandard adds to every block.
_FRAME = 11

_SHAPE = bytes(
    ord("a") if chr(i).islower() or i >= 128 else ord("A") if chr(i).isupper() else ord("0") if chr(i).isdigit() else i
    for i in range(256)
)


class QualityModel(NamedTuple):
    """Dictionaries (good and bad text, good and bad shape) and the calibration of their sizes."""

    dictionaries: tuple[bytes, ...]
    center: np.ndarray
    scale: np.ndarray
    beta: np.ndarray


@functools.lru_cache(2)
def _compressors(dictionaries: tuple[bytes, ...]) -> list[zstandard.ZstdCompressor]:
    made = []
    for content in dictionaries:
        dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        dictionary.precompute_compress(level=LEVEL)
        made.append(zstandard.ZstdCompressor(dict_data=dictionary))
    return made


def _sizes(text: bytes, dictionaries: tuple[bytes, ...]) -> list[float]:
    """Size under each dictionary, summed over all blocks of the text."""
    good, bad, good_shape, bad_shape = (c.compress for c in _compressors(dictionaries))
    shape = text.translate(_SHAPE)
    a = b = c = d = 0
    for at in range(0, len(text), BLOCK_BYTES):
        block, outline = text[at : at + BLOCK_BYTES], shape[at : at + BLOCK_BYTES]
        a += len(good(block)) - _FRAME
        b += len(bad(block)) - _FRAME
        c += len(good_shape(outline)) - _FRAME
        d += len(bad_shape(outline)) - _FRAME
    return [max(a, 1), max(b, 1), max(c, 1), max(d, 1), len(text) + 1]


def _features(texts: list[bytes], dictionaries: tuple[bytes, ...]) -> np.ndarray:
    a, b, c, d, n = np.array([_sizes(t, dictionaries) for t in texts], np.float64).reshape(-1, 5).T
    return np.stack([(b - a) / (a + b), (d - c) / (c + d), a / n, c / n, np.log(n)], axis=1)


def _expand(features: np.ndarray, center: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """Constant, standardised measures and their products."""
    z = np.clip((features - center) / scale, -4, 4)
    i, j = np.triu_indices(z.shape[1])
    return np.concatenate([np.ones((len(z), 1)), z, z[:, i] * z[:, j]], axis=1)


def fit_quality_model(docs: DataFrame, labels: DataFrame, label: str = "quality", per_class: int = PER_CLASS) -> QualityModel:
    """Fit on a bounded sample of labelled documents that are not held out.

    Half of the sample fills the dictionaries, the other half calibrates them.
    Without any labels every text scores about one half.
    """
    texts, y, share = labelled_sample(docs, labels, label, per_class)
    raw = [t.encode() for t in texts]
    fills = np.zeros(len(raw), bool)
    for value in (0, 1):
        fills[np.flatnonzero(y == value)[::2]] = True

    def dictionary(value: int, shape: bool) -> bytes:
        parts = [raw[i][:SAMPLE_BYTES] for i in np.flatnonzero(fills & (y == value))]
        content = b"\n".join(parts)[:DICTIONARY_BYTES] or b"no text of this class"
        return content.translate(_SHAPE) if shape else content

    dictionaries = tuple(dictionary(value, shape) for shape in (False, True) for value in (1, 0))
    held = np.flatnonzero(~fills)
    features = _features([raw[i] for i in held], dictionaries)
    center = features.mean(axis=0) if len(held) else np.zeros(5)
    scale = features.std(axis=0) + 1e-6 if len(held) else np.ones(5)
    beta = fit_logistic(_expand(features, center, scale), y[held], class_weights(y[held], share))
    return QualityModel(dictionaries, center, scale, beta)


def quality_score(text: Column | str, model: QualityModel) -> Column:
    """Probability that a whole text is of good quality; null counts as empty, and empty texts get a score too."""

    @F.arrow_udf(DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        features = _features([(t.as_py() or "").encode() for t in texts], model.dictionaries)
        return pa.array(sigmoid(_expand(features, model.center, model.scale) @ model.beta))

    return score(text)
