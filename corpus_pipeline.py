"""Turn a corpus of documents into training data, stage by stage.

Each stage takes what the one before has kept. Its result is written as Parquet and read
again, so a stage that fails is the only one to repeat.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heapwatch.llm.benchmark_leaks import drop_leaks
from heapwatch.llm.language import keep_identified, train_on
from heapwatch.llm.mixture import mix
from heapwatch.llm.queries import read
from heapwatch.llm.similar import link_similar
from heapwatch.llm.tokens import read_tokens, write_tokens
from heapwatch.sources.workspace import run_dir, saved


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose language can't be told."""
    return keep_identified(docs, train_on(docs))


def one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents that are linked by similarity, keep the first."""
    first = link_similar(docs).filter("id = component").select(F.col("id").alias("doc_id"))
    return docs.join(first, "doc_id", "left_semi").select(docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold half of a benchmark text or more."""
    return drop_leaks(docs, read(spark, folder, "benchmark"), coverage=0.5)


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mix the sources by weight, repeating documents at most once."""
    return mix(docs, weights=[5, 2, 1], share=1.5, most_epochs=2)


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the corpus as token ids in the order of the mix, and tell where each document
    lies in it."""
    corpus = run_dir(spark, "tokens")
    write_tokens(docs, corpus, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=2, by_word=True, as_stored=True)
    return read_tokens(spark, corpus).select(F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


STAGES = [
    ("language", known_language),
    ("similar", one_of_similar),
    ("benchmark", without_benchmark),
    ("mix", mixed),
    ("tokens", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name)
    return docs
