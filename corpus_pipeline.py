"""From raw documents to packed training sequences, in five stages.

Every stage works on all documents that the one before it kept.  All but the
last return documents with their columns; the last returns where each piece
of each document lies in the packed sequences.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import jobs
from marketlens.llm.fertility import fertility_verdicts
from marketlens.llm.mixing import sample_mixture
from marketlens.llm.near_duplicates import keep_one_of_each_class
from marketlens.llm.packing import pack_documents
from marketlens.llm.toxicity import fit_toxicity_model, toxicity_score
from marketlens.sources.sinks import new_work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject."""
    model = fit_toxicity_model(docs, jobs.table(spark, sf_dir, "labels"))
    return docs.where(toxicity_score("text", model) < jobs.TOXIC)


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the base rules and the tokenizer's bands."""
    rejected = fertility_verdicts(docs, jobs.TOKENIZER_DIR).where(~F.col("kept")).select("doc_id")
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)


def drop_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every class of near duplicates."""
    return keep_one_of_each_class(docs).select(docs.columns)


def balance(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A sample with target shares of sources, languages and topics."""
    return sample_mixture(docs).where("mix_kept").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the documents with their places in sequences of 2048 tokens."""
    return pack_documents(docs, jobs.TOKENIZER_DIR)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_poor),
    ("near duplicates", drop_repeats),
    ("mixing", balance),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; each is stored before the next begins."""
    docs = jobs.table(spark, sf_dir, "documents")
    folder = new_work_dir(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
