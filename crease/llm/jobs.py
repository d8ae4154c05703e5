"""Ready-made jobs over a folder of tables, each a function of (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm import boilerplate, byte_bpe, contamination, divergence, language, near_duplicates, packing, quality, repeats, sentences, token_counts, token_store
from crease.session import fresh_location


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_count_report(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it overruns a context of 1024 tokens."""
    return token_counts.count_tokens(table(spark, folder, "documents"), tokenizer("byte_bpe_50k.json"))


def stored_token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Store every document's token ids and read them back: place, number and checksum of each one's ids."""
    path = fresh_location(spark, "tokens")
    token_store.write_tokens(table(spark, folder, "documents"), path, tokenizer("word_bpe_49k.json"))
    digests = token_store.read_tokens(spark, path).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return token_store.with_starts(digests, path).select("doc_id", "start", "n_tokens", "ids_crc32")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document's token pieces in sequences of 4096 tokens, with checksums of their ids."""
    pieces = packing.token_pieces(table(spark, folder, "documents"), tokenizer("word_bpe_49k.json"))
    return packing.pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The quality measures of every document and whether the rules keep it."""
    return quality.quality_report(table(spark, folder, "documents"))


def without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that its source repeats on more than a hundredth of its documents."""
    return boilerplate.drop_boilerplate(table(spark, folder, "documents")).select("doc_id", "source", "n_dropped_lines", "text")


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What each document loses when strings of 50 bytes that an earlier one has are removed, and a digest of the rest."""
    found = repeats.remove_repeats(table(spark, folder, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["length"])
    return found.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("left", 256).alias("kept_sha256")
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    return language.predict_languages(table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark items found in each document."""
    return contamination.leaked_items(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates of every document, and whether it is the one to keep."""
    return near_duplicates.near_duplicates(table(spark, folder, "documents"))


def repeated_sentences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines and sentences that an earlier place has, and the places removed."""
    docs = table(spark, folder, "documents")
    return sentences.cut_out(docs, sentences.repeated_units(docs)).select("doc_id", "source", "text", "removed")


def encoded_and_decoded(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    found = byte_bpe.encode_and_decode(table(spark, folder, "documents"), tokenizer("byte_bpe_50k.json"))
    return found.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def source_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ in their words, and the terms that set each one apart."""
    return divergence.source_divergence(table(spark, folder, "documents"))
