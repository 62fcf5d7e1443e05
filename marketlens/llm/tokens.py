"""Token ids of whole text columns, with every distinct piece of text tokenized once.

A byte-level vocabulary never joins characters across the beginning of a word
with its space, nor a letter with punctuation behind it, so a text is the
sequence of such pieces.  A task keeps the ids of pieces it has
met, up to a bound, and asks the tokenizer only for new ones.
"""

from __future__ import annotations

import functools
import os
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from marketlens.llm.words import SPACE, prefix_hashes, span_hashes, text_bytes

VOCABULARY = "byte_bpe_50k.json"

#: Pieces whose ids a task keeps; beyond it starts afresh.
KEPT_PIECES = 500_000

#: Texts with white space outside ASCII or with a special token are tokenized whole.
_WHOLE = "[\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]|<\\|endoftext\\|>"

_LETTER = np.array([i < 128 and chr(i).isalpha() for i in range(256)])
_MARK = np.array([32 < i < 127 and not chr(i).isalnum() for i in range(256)])

_kept: dict[bytes, bytes] = {}


@functools.lru_cache(1)
def _tokenizer(folder: str):
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(folder, VOCABULARY))


def piece_starts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Positions where pieces begin in the bytes of texts that begin at ``bounds``."""
    white = SPACE[data]
    first = np.zeros(len(data) + 1, bool)
    first[bounds] = True
    before = np.empty_like(white)  # whether the byte before is white space of the same text
    before[:1], before[1:] = False, white[:-1]
    before &= ~first[:-1]
    after = np.empty_like(white)  # whether a word follows in the same text
    after[-1:], after[:-1] = False, ~white[1:]
    after &= ~first[1:]
    space_before = np.empty_like(white)
    space_before[:1], space_before[1:] = False, data[:-1] == 32
    space_before &= ~first[:-1]
    marks = _MARK[data]
    marks[:1] = False
    marks[1:] &= _LETTER[data[:-1]]
    starts = first[:-1] | marks | (white & (~before | after)) | (~white & before & ~space_before)
    return np.flatnonzero(starts)


def encode(texts: pa.Array, folder: str) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts in a row and the number of ids of each; null texts have none."""
    data, bounds = text_bytes(texts)
    if not len(data):
        return np.zeros(0, np.uint32), np.zeros(len(texts), np.int64)
    tokenizer = _tokenizer(folder)
    start = piece_starts(data, bounds)
    end = np.append(start[1:], len(data))
    row = np.searchsorted(bounds, start, side="right") - 1
    whole = np.flatnonzero(np.asarray(pc.fill_null(pc.match_substring_regex(texts, _WHOLE), False)))
    if len(whole):  # such a text is one piece
        start = start[~np.isin(row, whole) | np.isin(start, bounds)]
        end = np.append(start[1:], len(data))
        row = np.searchsorted(bounds, start, side="right") - 1
    _, index, which = np.unique(span_hashes(prefix_hashes(data), start, end), return_index=True, return_inverse=True)
    raw = data.tobytes()
    pieces = [raw[a:b] for a, b in zip(start[index].tolist(), end[index].tolist())]
    if len(_kept) > KEPT_PIECES:
        _kept.clear()
    new = [p for p in pieces if p not in _kept]
    for piece, found in zip(new, tokenizer.encode_batch_fast([p.decode() for p in new], add_special_tokens=False)):
        _kept[piece] = array("I", found.ids).tobytes()
    ids = [_kept[p] for p in pieces]
    sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
    flat = np.frombuffer(b"".join(ids), np.uint32)
    size = sizes[which]
    at = np.repeat((np.cumsum(sizes) - sizes)[which] - (np.cumsum(size) - size), size) + np.arange(size.sum())
    return flat[at], np.bincount(row, size, len(texts)).astype(np.int64)


def with_end(ids: np.ndarray, counts: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The same texts with one more id at the end of each."""
    return np.insert(ids, np.cumsum(counts), np.uint32(end_id)), counts + 1
