"""Operators on whole documents: odd rows, empty tables, and results against plain Python."""

import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from marketlens.llm import toxicity
from marketlens.llm.compression_quality import fit_quality_model, quality_score
from marketlens.llm.fertility import fertility_verdicts
from marketlens.llm.labelled import is_held_out
from marketlens.llm.mixing import keep_chances, rake, reached_shares, sample_mixture
from marketlens.llm.near_duplicates import BANDS, ROWS, _alike, keep_one_of_each_class, near_duplicate_classes
from marketlens.llm.packing import SEQUENCE, pack_documents, plan_packing
from marketlens.llm.token_files import pack, read_token_files, unpack, write_token_files
from marketlens.llm.toxicity import fit_toxicity_model, toxicity_score
from tests.llm.conftest import PROSE

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def load(spark, data_dir, name):
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def share_ranked_right(scores, labels):
    """Chance that a document with label 1 scores above one with label 0."""
    ones, zeros = scores[labels == 1], scores[labels == 0]
    return (ones[:, None] > zeros).mean() + 0.5 * (ones[:, None] == zeros).mean()


@pytest.mark.parametrize("label, fit, score", [
    ("quality", fit_quality_model, quality_score), ("toxic", fit_toxicity_model, toxicity_score),
])
def test_classifiers(spark, medium_dir, odd_docs, label, fit, score):
    docs, labels = load(spark, medium_dir, "documents"), load(spark, medium_dir, "labels")
    model = fit(docs, labels)
    held = docs.where(is_held_out()).join(labels, "doc_id").select(score("text", model).alias("s"), label).toPandas()
    assert share_ranked_right(held["s"].to_numpy(), held[label].to_numpy()) > 0.85
    odd = [r.s for r in odd_docs.select(score("text", model).alias("s")).collect()]
    assert len(odd) == odd_docs.count() and all(0 <= s <= 1 for s in odd)
    assert odd[0] == odd[1]
    assert odd_docs.limit(0).select(score("text", model)).count() == 0
    assert 0 <= odd_docs.select(score("text", fit(odd_docs, labels.limit(0)))).first()[0] <= 1


def base_measures(text):
    words = WORD.findall(text or "")
    windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_rule_measures_equal_plain_python(spark, small_dir, odd_docs, tokenizer_dir):
    for docs in (load(spark, small_dir, "documents"), odd_docs, odd_docs.limit(0)):
        texts = sorted((r.doc_id, *base_measures(r.text)) for r in docs.select("doc_id", "text").collect())
        found = fertility_verdicts(docs, tokenizer_dir).collect()
        assert texts == sorted((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in found)
        assert all(r.base_failed == (r.n_words < 50 or 2 * r.n_repeat_words > r.n_words) for r in found)
        assert not any(r.kept and r.base_failed for r in found)


def brute_force_classes(rows):
    def shingles(text):
        words = WORD.findall((text or "").lower())
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = {r.doc_id: shingles(r.text) for r in rows}
    label = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] & sets[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                old, new = max(label[a], label[b]), min(label[a], label[b])
                label = {i: new if x == old else x for i, x in label.items()}
    return label


def test_near_duplicates_equal_brute_force(spark, small_dir, odd_docs):
    docs = load(spark, small_dir, "documents").select("doc_id", "text")
    # A group of near copies, each with words of its own at the end.
    text = " ".join(f"w{i}" for i in range(100))
    near = spark.createDataFrame([(10_000 + i, f"{text} end{i} last{i}") for i in range(60)], "doc_id long, text string")
    docs = docs.union(near)
    found = {r.doc_id: r.class_id for r in near_duplicate_classes(docs).collect()}
    assert found == brute_force_classes(docs.collect())
    odd = near_duplicate_classes(odd_docs)
    assert odd.count() == odd_docs.count()
    assert {r.doc_id: r.class_id for r in odd.collect()} == brute_force_classes(odd_docs.collect())
    kept = keep_one_of_each_class(odd_docs)
    assert set(kept.columns) == set(odd_docs.columns)
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2, 3, 4, 7, 8, 8, 9]
    assert near_duplicate_classes(odd_docs.limit(0)).count() == 0


def test_form_letters_are_linked_through_any_of_them(spark):
    # Made-up letters from one form, each with four of its 300 words replaced.
    rng, rows = np.random.default_rng(3), []
    for i in range(400):
        words = [f"w{k}" for k in range(300)]
        for k in rng.choice(300, 4, replace=False):
            words[k] = f"own{i}x{k}"
        rows.append((i, " ".join(words)))
    letters = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.class_id for r in near_duplicate_classes(letters).collect()}
    expected = brute_force_classes(letters.collect())
    assert found == expected


def test_rows_that_share_an_id_are_judged_by_their_texts(spark):
    # Made-up rows: id 8 stands for two different texts, one of which repeats document 3.
    other = " ".join(f"own{i}" for i in range(30))
    rows = [(3, PROSE), (8, PROSE + " "), (8, other), (9, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted(tuple(r) for r in near_duplicate_classes(docs).collect())
    assert found == [(3, 3), (8, 3), (8, 8), (9, 9)]
    assert sorted((r.doc_id, r.text or "") for r in keep_one_of_each_class(docs).collect()) == [(3, PROSE), (8, other), (9, "")]


def test_repeated_passages_do_not_hide_near_duplicates(spark):
    # Made-up pairs with equal sets of shingles; the second text repeats a third of its passage a hundred times.
    rows = []
    for i in range(100):
        words = [f"w{i}x{k}" for k in range(60)]
        loop = words[:20]
        rows += [(2 * i, " ".join(loop * 2 + words[20:])), (2 * i + 1, " ".join(loop * 100 + words[20:]))]
    found = near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert all(r.class_id == r.doc_id // 2 * 2 for r in found)


@pytest.mark.parametrize("n", [0, 1, 255, 256, 257, 3000])
def test_packed_ids_come_back(n):
    ids = np.random.default_rng(n).integers(0, 50_257, n).astype(np.uint32)
    ids[::3] %= 7
    data = pack(ids)
    assert (unpack(data) == ids).all()
    assert (unpack(data, n // 3, n // 2) == ids[n // 3 : n // 2]).all()


def test_token_files_hold_what_the_tokenizer_gives(spark, small_dir, odd_docs, tokenizer_dir, tmp_path):
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/byte_bpe_50k.json")
    odd = odd_docs.dropDuplicates(["doc_id"])
    spaces = spark.createDataFrame([(1, " a  b\n\nc   d\r\n"), (2, "it's <|endoftext|> x,y  "), (3, "a  b")], "doc_id long, text string")
    for i, docs in enumerate((load(spark, small_dir, "documents"), odd, spaces, odd.limit(0))):
        write_token_files(docs, str(tmp_path / str(i)), tokenizer_dir, end_id=2)
        found = sorted(tuple(r) for r in read_token_files(spark, str(tmp_path / str(i))).collect())
        expected, start = [], 0
        for row in sorted(docs.select("doc_id", "text").collect()):
            ids = tokenizer.encode(row.text or "", add_special_tokens=False).ids + [2]
            expected.append((row.doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
            start += len(ids)
        assert found == expected


def test_packing_places_every_piece_once(spark, medium_dir, odd_docs, tokenizer_dir):
    for docs in (load(spark, medium_dir, "documents"), odd_docs):
        found = pack_documents(docs, tokenizer_dir).toPandas().sort_values(["sequence_id", "offset"])
        before = found.groupby("sequence_id")["length"].cumsum() - found["length"]
        assert (before == found["offset"]).all()
        sizes = found.groupby("sequence_id")["length"].sum()
        assert sizes.max() <= SEQUENCE
        assert len(sizes) <= 1.02 * sizes.sum() / SEQUENCE + 1
        assert (found["piece"] == 0).sum() == docs.count()
        assert (found.loc[found["piece"] > 0, "length"] == SEQUENCE).all()
    assert pack_documents(odd_docs.limit(0), tokenizer_dir).count() == 0


def test_plan_uses_few_sequences():
    counts = np.zeros(SEQUENCE + 1, np.int64)
    counts[[1200, 848]] = 500  # these fill each other's gaps
    counts[[700, 680, 668]] = 90
    plan = plan_packing(counts)
    assert plan.sequence.max() + 1 <= 600


def fitted_by_hand(words, targets):
    """Plain iterative proportional fitting of a three-way table."""
    weight = words.astype(float)
    for _ in range(200):
        for axis, target in enumerate(targets):
            others = tuple(a for a in range(3) if a != axis)
            present = weight.sum(axis=others)
            factor = np.where(present > 0, target * words.sum() / np.maximum(present, 1e-12), 0)
            weight = weight * np.expand_dims(factor, others)
    return weight


def test_raking_equals_plain_fitting(spark):
    rng = np.random.default_rng(2)
    words = rng.integers(1, 1000, (4, 3, 2)) * (rng.random((4, 3, 2)) > 0.2)
    names = [None if i == 0 else f"s{i}" for i in range(4)]
    rows = [(names[i], f"l{j}", k, int(words[i, j, k])) for i in range(4) for j in range(3) for k in range(2)]
    cells = spark.createDataFrame(rows, "source string, lang string, topic int, words long")
    tempered = np.where(words > 0, np.maximum(words, 1) ** 0.9, 0)
    targets = [tempered.sum(axis=a) / tempered.sum() for a in ((1, 2), (0, 2), (0, 1))]
    expected = fitted_by_hand(words, targets)
    fitted = rake(cells)
    found = {(r.source, r.lang, r.topic): r.weight for r in fitted.collect()}
    for i in range(4):
        for j in range(3):
            for k in range(2):
                assert found[names[i], f"l{j}", k] == pytest.approx(expected[i, j, k], rel=0.03, abs=1)
    shares = reached_shares(keep_chances(fitted)).collect()
    assert all(r.expected == pytest.approx(r.target, rel=0.02) for r in shares)


def test_balanced_documents_are_all_kept(spark):
    # Made-up documents with equally many words in every source and language.
    rows = [(i, f"{PROSE} {i % 4}", "ab"[i % 2], "xy"[i // 2 % 2], "kept") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, mix string")
    found = sample_mixture(docs).toPandas()
    assert found["mix_kept"].mean() > 0.97 and set(found["mix"]) == {"kept"}


def test_mixture_reaches_its_targets(spark, medium_dir, odd_docs):
    found = sample_mixture(load(spark, medium_dir, "documents")).drop("text").toPandas()
    words = found[found["mix_words"] > 0]
    cells = words.groupby(["source", "lang", "mix_topic"])["mix_words"].sum()
    weight = words["mix_words"] * words["mix_probability"]
    for margin in ("source", "lang", "mix_topic"):
        target = (cells**0.9).groupby(margin).sum() / (cells**0.9).sum()
        expected = weight.groupby(words[margin]).sum() / weight.sum()
        assert (abs(expected - target) <= 0.03 * target).all()
    assert found["mix_probability"].between(0, 1).all() and weight.sum() > 0.5 * words["mix_words"].sum()
    odd = sample_mixture(odd_docs)
    assert odd.count() == odd_docs.count() and set(odd_docs.columns) < set(odd.columns)
    assert odd.where("mix_words = 0 AND NOT mix_kept").count() == 0
    assert sample_mixture(odd_docs.limit(0)).count() == 0


def test_texts_are_read_once_where_rows_are_filtered_by_the_result(spark):
    # Made-up documents and sketches; a plan names a Python step once for every time it runs.
    docs = spark.createDataFrame([(i, f"{PROSE} {i % 4}", "a", "x") for i in range(8)], "doc_id long, text string, source string, lang string")
    sketches = spark.createDataFrame([(i, bytes(BANDS * ROWS)) for i in range(3)], "id long, sketch binary")
    pairs = spark.createDataFrame([(0, 1), (1, 2)], "id long, other long")
    found = _alike(pairs, sketches, 0.8)
    for frame in (found, sample_mixture(docs).where("mix_kept")):
        assert frame._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1
    assert found.count() == 2


def test_windows_of_a_sample_are_scored_with_few_inputs_in_memory(monkeypatch):
    random = np.random.default_rng(1)
    size, h = 60_000, toxicity.HIDDEN
    shapes = {"x": (2, toxicity.INPUTS, 3 * h), "h": (2, h, 3 * h), "b": (2, 3 * h), "attend": 2 * h, "out": 2 * h, "bias": 1}
    weights = {k: random.normal(0, 0.3, shape).astype(np.float32) for k, shape in shapes.items()}
    inputs = np.concatenate([random.normal(0, 1, (size, toxicity.INPUTS)), np.zeros((1, toxicity.INPUTS))]).astype(np.float32)
    places = np.sort(random.integers(0, size, 9000))[:, None] + np.arange(toxicity.WINDOW)
    places = np.where(places < size, places, size)
    places[5, 3:] = places[8999] = size  # a short window, and one without words
    whole, most, tables = toxicity._logits(weights, inputs, places), [], toxicity._tables
    monkeypatch.setattr(toxicity, "_tables", lambda w, some: most.append(len(some)) or tables(w, some))
    assert np.allclose(toxicity._sample_logits(weights, inputs, places), whole, atol=1e-5)
    assert max(most) < 0.6 * size
