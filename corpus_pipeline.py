"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder) and returns a DataFrame, which is written and read
again as the next stage's documents: rules drop poor texts, lines that a source repeats on
many documents are cut out, one of each group of near-duplicates stays, documents that hold
benchmark items go, and the rest are tokenized and packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm import boilerplate, contamination, near_duplicates, packing, quality
from crease.llm.jobs import table, tokenizer
from crease.llm.stored import stored


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return quality.keep_good(docs)


def own_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without their source's boilerplate; n_chars follows the text."""
    left = boilerplate.drop_boilerplate(docs)
    return left.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return near_duplicates.keep_one(docs)


def unseen_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no item of the folder's benchmark table."""
    return contamination.without_leaks(docs, table(spark, folder, "benchmark"))


def training_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token pieces with their ids and their places in sequences of 4096 tokens.

    The pieces are stored before they are packed, so that tokenizing and packing don't need memory at the same time.
    """
    return packing.pack(stored(packing.token_pieces(docs, tokenizer("word_bpe_49k.json")), "token-pieces"))


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", own_lines),
    ("near-duplicate removal", distinct_documents),
    ("benchmark decontamination", unseen_documents),
    ("best-fit packing", training_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
