"""Corpus jobs: each function takes the session and a data folder and returns one table.

The folder holds ``documents.parquet`` and the other input tables; its path
may be anything that Spark can read.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.compression_quality import fit_quality_model, quality_score
from marketlens.llm.fertility import fertility_verdicts
from marketlens.llm.labelled import is_held_out
from marketlens.llm.main_text import fit_weights, main_text
from marketlens.llm.mixing import sample_mixture
from marketlens.llm.near_duplicates import near_duplicate_classes
from marketlens.llm.packing import pack_documents
from marketlens.llm.token_files import read_token_files, write_token_files
from marketlens.llm.toxicity import fit_toxicity_model, toxicity_score
from marketlens.llm.vector_codes import vector_codes
from marketlens.llm.vector_duplicates import near_duplicate_vectors
from marketlens.llm.vector_search import nearest_vectors
from marketlens.sources.sinks import new_work_dir

#: Folder with the files of the public tokenizers.
TOKENIZER_DIR = os.environ.get("TOKENIZER_DIR", "")

#: From this score on a text counts as toxic.
TOXIC = 0.7


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table of a data folder."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, from compression with dictionaries of good and bad text."""
    docs = table(spark, data_dir, "documents")
    model = fit_quality_model(docs, table(spark, data_dir, "labels"))
    return (
        docs.select("doc_id", is_held_out().alias("held_out"), quality_score("text", model).alias("score"))
        .withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
    )


def tokenizer_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule verdict of every document, from how well a tokenizer's vocabulary fits it."""
    return fertility_verdicts(table(spark, data_dir, "documents"), TOKENIZER_DIR)


def toxicity_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, from the most toxic of its overlapping windows."""
    docs = table(spark, data_dir, "documents")
    model = fit_toxicity_model(docs, table(spark, data_dir, "labels"))
    return (
        docs.select("doc_id", is_held_out().alias("held_out"), toxicity_score("text", model).alias("score"))
        .withColumn("predicted", (F.col("score") >= TOXIC).cast("int"))
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of near duplicates of every document."""
    return near_duplicate_classes(table(spark, data_dir, "documents"))


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents to binary files and describe what is read back."""
    path = new_work_dir(spark, "token_files")
    write_token_files(table(spark, data_dir, "documents"), path, TOKENIZER_DIR, end_id=2)
    return read_token_files(spark, path)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    pages = table(spark, data_dir, "pages")
    text = main_text("html", fit_weights(pages))
    return pages.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every piece of every document in sequences of 2048 tokens."""
    return pack_documents(table(spark, data_dir, "documents"), TOKENIZER_DIR)


def document_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents a sample keeps that balances sources, languages and topics."""
    return sample_mixture(table(spark, data_dir, "documents")).select(
        "doc_id", "source", "lang", F.col("mix_topic").alias("topic"), F.col("mix_words").alias("words"),
        F.col("mix_probability").alias("probability"), F.col("mix_kept").alias("kept"),
    )


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    vectors = table(spark, data_dir, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"), 20)


def coded_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Short code of every vector, with its error and that of all vectors with its label."""
    return vector_codes(table(spark, data_dir, "embeddings")).withColumnRenamed("group_error", "label_error")


def duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near duplicates of every vector and whether it stays."""
    return near_duplicate_vectors(table(spark, data_dir, "embeddings"))
