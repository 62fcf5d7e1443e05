"""Odd documents, made up for the tests: nulls, empty and long texts, repeats and columns with clashing names."""

import os

import pytest

PROSE = "the quick brown fox jumps over the lazy dog while seven wizards quietly mix bright potions near old stone towers"


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def odd_docs(spark):
    long_text = " ".join(f"word{i * 7919 % 5003}" for i in range(30_000))
    rows = [
        (1, None, "en", "a"), (2, "", "en", "a"), (3, "  \n\t ", None, "a"), (4, PROSE, "en", None),
        (5, PROSE, "en", "a"), (6, PROSE.upper() + " again", "fr", "b"), (7, long_text, None, None), (8, "é", "fr", "b"),
        (8, "é", "fr", "b"), (9, " ".join(reversed(PROSE.split())), "en", "a"),
    ]
    columns = "doc_id long, text string, lang string, source string"
    frame = spark.createDataFrame(rows, columns)
    # Names that operators use inside or return.
    for name in ("id", "score", "class_id", "bands", "copy", "words", "topic", "rank", "n_words", "language"):
        frame = frame.selectExpr("*", f"'x' AS {name}")
    return frame
