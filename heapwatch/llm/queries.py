"""One query for each operator, over a folder of corpus tables.

Each applies its operator to a whole table and returns a digest of the full
result: small columns from which two runs, or two implementations, can be
compared row by row.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heapwatch.llm.benchmark_leaks import find_leaks
from heapwatch.llm.copies import find_copies
from heapwatch.llm.language import identify_languages, train_on
from heapwatch.llm.loops import collapse_loops
from heapwatch.llm.mixture import plan_mix
from heapwatch.llm.packing import encode_pieces, pack_pieces
from heapwatch.llm.resampling import draw_like
from heapwatch.llm.shards import cut_shards
from heapwatch.llm.similar import link_similar
from heapwatch.llm.substrings import cut_repeats
from heapwatch.llm.tokens import read_tokens, write_tokens
from heapwatch.llm.toxicity import score_toxicity
from heapwatch.llm.toxicity import train_on as train_toxicity
from heapwatch.llm.web_pages import extract_main_text
from heapwatch.sources.workspace import run_dir


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(os.path.join(folder, f"{table}.parquet"))


def fold(id_col: str, folds: int) -> Column:
    """A fixed random fold for each id, to hold some rows out of training."""
    return F.crc32(F.col(id_col).cast("string")) % folds


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the 50-word passages of earlier ones."""
    return cut_repeats(read(spark, folder, "documents"), window=50).select(
        F.col("id").alias("doc_id"),
        "n_words",
        "n_removed",
        F.coalesce(F.sha2("kept", 256), F.lower(F.hex("words_sha256"))).alias("kept_sha256"),
    )


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix takes that is half as large again as the
    corpus, with sources weighing 5, 2 and 1 in turn, and which shards hold it."""
    return plan_mix(read(spark, folder, "documents"), weights=[5, 2, 1], share=1.5, most_epochs=2).select(
        F.col("id").alias("doc_id"),
        "size",
        "source_size",
        "target",
        F.aggregate("draws", F.lit(0).cast("long"), lambda n, draw: n + draw["words"]).alias("taken"),
        F.transform("draws", lambda draw: draw["shard"]).alias("shards"),
    )


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Eight shards of nearly equal size, with equal texts in one shard."""
    return cut_shards(read(spark, folder, "documents"), 8).select(
        F.col("id").alias("doc_id"),
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which of each document's exact copies stays."""
    return find_copies(read(spark, folder, "documents")).select(
        F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.lower(F.hex("sha256")).alias("text_sha256")
    )


def similar_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share three quarters of their 5-word shingles."""
    return link_similar(read(spark, folder, "documents"), length=5, percent=75).select(
        F.col("id").alias("doc_id"), F.col("size").alias("n_shingles"), F.col("component").alias("component_id")
    )


def token_files(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each document lies in a corpus of token ids written to flat files.

    ``tokenizer_dir`` holds ``word_bpe_49k.json``; by default it is the folder that
    the environment variable ``TOKENIZER_DIR`` names.
    """
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    corpus = run_dir(spark, "tokens")
    write_tokens(read(spark, folder, "documents"), corpus, tokenizer, end_id=2, by_word=True)
    return read_tokens(spark, corpus).select(F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, by a model that a quarter of them is held out of."""
    docs = read(spark, folder, "documents")
    model = train_on(docs.filter(fold("doc_id", 4) != 2))
    return identify_languages(docs, model).select(
        F.col("id").alias("doc_id"), (fold("id", 4) == 2).alias("held_out"), F.col("language").alias("lang_pred"), "score"
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold half of a benchmark text or more, in any order."""
    return find_leaks(read(spark, folder, "documents"), read(spark, folder, "benchmark"), coverage=0.5).select(
        F.col("id").alias("doc_id"), "item_id", "coverage", F.aggregate("tiles", F.lit(0).cast("long"), lambda n, t: n + t["length"]).alias("n_words")
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page."""
    return extract_main_text(read(spark, folder, "pages"), keep=("page_id", "url")).select(
        "page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars")
    )


def toxic_texts(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, by a model that a fifth of the labels is held
    out of."""
    docs, labels = read(spark, folder, "documents"), read(spark, folder, "labels")
    model = train_toxicity(docs, labels.filter(fold("doc_id", 5) != 0))
    return score_toxicity(docs, model).select(
        F.col("id").alias("doc_id"), (fold("id", 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def target_like_texts(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn by their likeness to the benchmark texts."""
    drawn = draw_like(read(spark, folder, "documents"), read(spark, folder, "benchmark"), percent=10, least_words=20, buckets=10_000, seed=2024)
    return drawn.select(F.col("id").alias("doc_id"), "n_features", "weight", "score", "rank")


def looping_texts(docs: DataFrame) -> DataFrame:
    """The stretches of each document that repeat themselves, and what is left with one
    round of each."""
    order = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = collapse_loops(docs).withColumn("top", order)
    start, length, period = -F.col("top.col2"), F.col("top.length"), -F.col("top.col3")
    return found.select(
        F.col("id").alias("doc_id"),
        F.size("runs").cast("long").alias("n_runs"),
        start.alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(F.concat_ws("", lines), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def packed_sequences(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens.

    ``tokenizer_dir`` holds ``byte_bpe_50k.json``; by default it is the folder that the
    environment variable ``TOKENIZER_DIR`` names.
    """
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = encode_pieces(read(spark, folder, "documents"), tokenizer, capacity=2048, end_id=0)
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity=2048).select(
        F.col("id").alias("doc_id"), "piece", "start", "length", "ids_crc32", F.col("sequence").alias("sequence_id"), "offset"
    )
