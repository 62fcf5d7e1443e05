"""Toxicity scores from a bidirectional gated recurrent network.

A text is read in overlapping windows of words.  Every word enters the
network as evidence from the word itself and from its character sequences,
so that unseen forms of a known stem count too.  One gated recurrent layer
reads each window forwards and one backwards, attention pools their states,
and the text gets the score of its most toxic window.  The network is small
and trained with numpy on a bounded sample; windows of all texts are scored
in tasks, many at a time.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from marketlens.llm.labelled import class_weights, fit_logistic, labelled_sample, sigmoid
from marketlens.llm.words import NOT_LETTERS, mix, prefix_hashes, release_memory, span_hashes, split_words, text_slices

#: At most this many labelled documents of each class are used for fitting.
PER_CLASS = 700
WINDOW, STRIDE = 32, 24
#: Lengths in bytes of the character sequences of a word.
GRAMS = (3, 4)
HIDDEN = 8
#: Words and character sequences are counted in this many places.
PLACES = 1 << 18
FOLDS = 4
EPOCHS = 12
#: Epochs before which the most suspicious windows are chosen anew.
RESCORED = (3, 7)
INPUTS = 4


class Reading(NamedTuple):
    """Texts as words: each word's text and its place among the distinct words, with the parts of those."""

    row: np.ndarray
    which: np.ndarray
    counts: np.ndarray
    word: np.ndarray
    gram: np.ndarray
    gram_word: np.ndarray


class ToxicityModel(NamedTuple):
    """Evidence of words and of character sequences, and the weights of the network."""

    words: np.ndarray
    grams: np.ndarray
    weights: dict[str, np.ndarray]
    beta: np.ndarray


def read_texts(texts: pa.Array) -> Reading:
    """Split lower-case texts into words and every distinct word into character sequences."""
    words = split_words(pc.utf8_lower(texts), NOT_LETTERS)
    _, index, which = np.unique(words.key, return_index=True, return_inverse=True)
    start, end = words.start[index], words.end[index]
    sums = prefix_hashes(words.data)
    grams, owners = [], []
    for n in GRAMS:
        size = np.maximum(end - start - n + 1, 0)
        owner = np.repeat(np.arange(len(index)), size)
        place = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        at = start[owner] + place
        # A sequence at the beginning of a word differs from the same one inside.
        grams.append(mix(span_hashes(sums, at, at + n) + (place == 0)) % np.uint64(PLACES))
        owners.append(owner)
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    return Reading(words.row, which, words.counts, (words.key[index] % np.uint64(PLACES)).astype(np.int64),
                   np.concatenate(grams)[order].astype(np.int32), owner[order].astype(np.int32))


def word_inputs(reading: Reading, words: np.ndarray, grams: np.ndarray) -> np.ndarray:
    """Network inputs of every distinct word, with a last row of zeros for places beyond a text."""
    inputs = np.zeros((len(reading.word) + 1, INPUTS), np.float32)
    inputs[:-1, 0] = words[reading.word]
    if len(reading.gram):
        value = grams[reading.gram]
        has, first = np.unique(reading.gram_word, return_index=True)
        inputs[has, 1] = np.maximum.reduceat(value, first)
        inputs[has, 2] = np.add.reduceat(value, first) / np.diff(np.append(first, len(value)))
        inputs[has, 3] = np.minimum.reduceat(value, first)
    return inputs


def windows(reading: Reading) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping windows as places of distinct words, and the text of each; every word is in one at least."""
    counts = reading.counts
    number = np.where(counts > 0, 1 + np.maximum(0, -(-(counts - WINDOW) // STRIDE)), 0)
    text = np.repeat(np.arange(len(counts)), number)
    first = (np.arange(len(text)) - np.repeat(np.cumsum(number) - number, number)) * STRIDE
    place = first[:, None] + np.arange(WINDOW)
    inside = place < counts[text][:, None]
    begin = (np.cumsum(counts) - counts)[text]
    padded = np.append(reading.which, len(reading.word))
    return np.where(inside, padded[np.where(inside, begin[:, None] + place, 0)], len(reading.word)), text


def _squash(x: np.ndarray) -> np.ndarray:
    """Activation between -1 and 1 that needs no exponential; its slope is (1 - |result|) squared."""
    x /= np.abs(x) + 1
    return x


def _logits(weights: dict, inputs: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Logits of any number of windows, in blocks that fit the processor's cache."""
    tables = _tables(weights, inputs)
    return np.concatenate([np.zeros(0), *[_forward(weights, tables, places[i : i + 4096]) for i in range(0, len(places), 4096)]])


def _sample_logits(weights: dict, inputs: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Logits of the sample's windows.

    Neighbouring windows share a short range of the inputs, so the products of few
    inputs with the weights are in memory at a time.
    """
    beyond, out = len(inputs) - 1, [np.zeros(0)]
    for i in range(0, len(places), 4096):
        some = places[i : i + 4096]
        first, end = some.min(), np.where(some == beyond, 0, some).max() + 1
        local = np.where(some == beyond, end - first, some - first)
        out.append(_logits(weights, np.concatenate([inputs[first:end], inputs[-1:]]), local))
    return np.concatenate(out)


def _tables(weights: dict, inputs: np.ndarray) -> list[np.ndarray]:
    """Products of the inputs with the weights of each direction, taken once per distinct word."""
    return [inputs @ weights["x"][d] + weights["b"][d] for d in range(2)]


def _forward(weights: dict, tables: list[np.ndarray], places: np.ndarray, keep: bool = False):
    """Logit of every window; with ``keep`` also what the backward pass needs."""
    n, h, steps = len(places), HIDDEN, []
    columns = np.ascontiguousarray(places.T)
    states = np.zeros((WINDOW, n, 2 * h), np.float32)
    for d, order in enumerate((range(WINDOW), range(WINDOW - 1, -1, -1))):
        table = tables[d]
        state = np.zeros((n, h), np.float32)
        for t in order:
            x, inner = table.take(columns[t], axis=0), state @ weights["h"][d]
            gates = 0.5 + 0.5 * _squash(x[:, : 2 * h] + inner[:, : 2 * h])
            update, reset = gates[:, :h], gates[:, h:]
            new = _squash(x[:, 2 * h :] + reset * inner[:, 2 * h :])
            if keep:
                steps.append((d, t, state, update, reset, inner[:, 2 * h :], new))
            state = new + update * (state - new)
            states[t, :, d * h : (d + 1) * h] = state
    raised = np.exp(np.clip(states @ weights["attend"], -30, 30)) * (columns != len(tables[0]) - 1)
    share = raised.astype(np.float32) / np.maximum(raised.sum(axis=0), np.float32(1e-30))
    pooled = np.einsum("tn,tnh->nh", share, states)
    logit = pooled @ weights["out"] + weights["bias"][0]
    return (logit, states, share, pooled, steps) if keep else logit


def _slope(gate: np.ndarray) -> np.ndarray:
    """Slope of a gate, which is half of one plus the activation."""
    return 0.5 * (1 - np.abs(2 * gate - 1)) ** 2


def _gradients(weights: dict, inputs: np.ndarray, places: np.ndarray, target: np.ndarray, weight: np.ndarray) -> dict:
    """Gradients of the weighted mean log loss of windows."""
    logit, states, share, pooled, steps = _forward(weights, _tables(weights, inputs), places, keep=True)
    h, grad = HIDDEN, {k: np.zeros_like(v) for k, v in weights.items()}
    error = ((sigmoid(logit) - target) * weight / weight.sum()).astype(np.float32)
    grad["out"], grad["bias"] = pooled.T @ error, np.array([error.sum()], np.float32)
    to_pooled = error[:, None] * weights["out"]
    to_share = np.einsum("nh,tnh->tn", to_pooled, states)
    to_attend = share * (to_share - (share * to_share).sum(axis=0))
    grad["attend"] = np.einsum("tn,tnh->h", to_attend, states)
    to_states = share[:, :, None] * to_pooled + to_attend[:, :, None] * weights["attend"]
    to_state = np.zeros((2, len(places), h), np.float32)
    for d, t, before, update, reset, inner, new in reversed(steps):
        g = to_state[d] + to_states[t, :, d * h : (d + 1) * h]
        to_new = g * (1 - update) * (1 - np.abs(new)) ** 2
        to_gates = np.concatenate([g * (before - new) * _slope(update), to_new * inner * _slope(reset)], axis=1)
        to_inner = np.concatenate([to_gates, to_new * reset], axis=1)
        to_x = np.concatenate([to_gates, to_new], axis=1)
        grad["x"][d] += inputs[places[:, t]].T @ to_x
        grad["b"][d] += to_x.sum(axis=0)
        grad["h"][d] += before.T @ to_inner
        to_state[d] = g * update + to_inner @ weights["h"][d].T
    return grad


def _evidence(docs_with: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Log odds of toxic against clean documents for every place, drawn to zero where few have it."""
    clean, toxic = docs_with
    odds = np.log((toxic + 0.5) / (totals[1] + 1)) - np.log((clean + 0.5) / (totals[0] + 1))
    seen = clean + toxic
    return (odds * seen / (seen + 3)).astype(np.float32)


def _train(inputs: np.ndarray, places: np.ndarray, text: np.ndarray, labels: np.ndarray) -> dict:
    """Train on the most suspicious window of every text and on more windows of clean ones."""
    random = np.random.default_rng(7)
    h = HIDDEN
    weights = {
        "x": random.normal(0, 0.4, (2, INPUTS, 3 * h)), "h": random.normal(0, 0.3, (2, h, 3 * h)), "b": np.zeros((2, 3 * h)),
        "attend": random.normal(0, 0.3, 2 * h), "out": random.normal(0, 0.3, 2 * h), "bias": np.zeros(1),
    }
    weights = {k: v.astype(np.float32) for k, v in weights.items()}
    first, second = ({k: np.zeros_like(v) for k, v in weights.items()} for _ in range(2))
    worst, step = inputs[:, :2].sum(axis=1)[places].max(axis=1), 0
    for epoch in range(EPOCHS):
        if epoch in RESCORED:
            worst = _sample_logits(weights, inputs, places)
        order = np.lexsort((-worst, text))
        top = order[np.unique(text[order], return_index=True)[1]]
        clean = np.flatnonzero(labels[text] == 0)
        chosen = np.concatenate([top, random.choice(clean, min(len(clean), 2 * len(top)), replace=False)])
        target = labels[text[chosen]]
        weight = np.where(target == 1, 0.5 / max(target.mean(), 1e-6), 0.5 / max(1 - target.mean(), 1e-6))
        shuffled = random.permutation(len(chosen))
        size = max(16, min(256, len(chosen) // 16))
        for i in range(0, len(chosen), size):
            part = shuffled[i : i + size]
            step += 1
            used, local = np.unique(places[chosen[part]], return_inverse=True)
            beyond = used[-1] == len(inputs) - 1
            table = np.concatenate([inputs[used[:-1] if beyond else used], inputs[-1:]])
            local = local.reshape(-1, WINDOW)
            for k, g in _gradients(weights, table, local, target[part], weight[part]).items():
                g += 1e-4 * weights[k]
                first[k] += 0.1 * (g - first[k])
                second[k] += 0.01 * (g * g - second[k])
                weights[k] -= 0.02 * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)
    return weights


def _distinct(x: np.ndarray) -> np.ndarray:
    x = np.sort(x)
    return x[np.diff(x, prepend=-1) > 0]


def _most_toxic(logit: np.ndarray, text: np.ndarray, texts: int) -> np.ndarray:
    """Largest logit of each text's windows; the lowest possible one for a text without words."""
    best = np.full(texts, -np.inf)
    np.maximum.at(best, text, logit)
    return best


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, label: str = "toxic", per_class: int = PER_CLASS) -> ToxicityModel:
    """Fit on a bounded sample of labelled documents that are not held out.

    The evidence a training text is read with comes from the other folds of
    the sample, as it does for texts that are scored later.  If the sample
    lacks one of the classes, every text scores the share of toxic labels.
    """
    texts, y, share = labelled_sample(docs, labels, label, per_class)
    if len(set(y.tolist())) < 2:
        return ToxicityModel(np.zeros(0), np.zeros(0), {}, np.array([np.log((share + 1e-4) / (1 - share + 1e-4)), 0.0]))
    fold = np.arange(len(y)) % FOLDS
    with_word, with_gram = (np.zeros((FOLDS, 2, PLACES)) for _ in range(2))
    totals = np.zeros((FOLDS, 2))
    np.add.at(totals, (fold, y.astype(int)), 1)
    parts, begin = [], 0
    for part in text_slices(pa.array(texts, pa.string())):
        reading = read_texts(part)
        rows = slice(begin, begin + len(part))
        begin += len(part)
        parts.append((rows, reading))
        seen = _distinct(reading.row * len(reading.word) + reading.which)
        row, word = np.divmod(seen, max(1, len(reading.word)))
        number = np.bincount(reading.gram_word, minlength=len(reading.word))
        at = np.cumsum(number) - number
        size = number[word]
        place = np.repeat(at[word], size) + np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        gram = _distinct(np.repeat(row, size) * PLACES + reading.gram[place])
        for counts, r, p in ((with_word, row, reading.word[word]), (with_gram, gram // PLACES, gram % PLACES)):
            np.add.at(counts, (fold[rows][r], y[rows][r].astype(int), p), 1)
    inputs, places, text, size = [], [], [], 0
    for rows, reading in parts:
        place, owner = windows(reading)
        for k in range(FOLDS):
            mine = fold[rows][owner] == k
            rest = [i for i in range(FOLDS) if i != k]
            table = word_inputs(reading, _evidence(with_word[rest].sum(0), totals[rest].sum(0)), _evidence(with_gram[rest].sum(0), totals[rest].sum(0)))
            inputs.append(table[:-1])
            places.append(np.where(place[mine] == len(table) - 1, -1, place[mine] + size).astype(np.int32))
            text.append(owner[mine] + rows.start)
            size += len(table) - 1
    del parts, reading, table  # the driver's memory is small next to that of the tasks
    inputs = np.concatenate([*inputs, np.zeros((1, INPUTS), np.float32)])
    places, text = np.concatenate(places), np.concatenate(text)
    places[places < 0] = len(inputs) - 1
    weights = _train(inputs, places, text, y)
    logit = _sample_logits(weights, inputs, places)
    release_memory()
    best = np.clip(_most_toxic(logit, text, len(y)), -20, 20)
    beta = fit_logistic(np.stack([np.ones(len(y)), best], axis=1), y, class_weights(y, share), 0.1)
    return ToxicityModel(_evidence(with_word.sum(0), totals.sum(0)), _evidence(with_gram.sum(0), totals.sum(0)), weights, beta)


def toxicity_score(text: Column | str, model: ToxicityModel) -> Column:
    """Probability that a whole text is toxic; a null, empty or wordless text scores near zero."""

    @F.arrow_udf(DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        out = []
        for part in text_slices(texts):
            if not model.weights:
                out.append(np.full(len(part), model.beta[0]))
                continue
            reading = read_texts(part)
            place, owner = windows(reading)
            logit = _logits(model.weights, word_inputs(reading, model.words, model.grams), place)
            out.append(model.beta[0] + model.beta[1] * np.clip(_most_toxic(logit, owner, len(part)), -20, 20))
        return pa.array(sigmoid(np.concatenate(out)) if out else np.zeros(0))

    return score(text)
