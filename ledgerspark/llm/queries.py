"""Corpus jobs over the tables of a folder, each returning its whole result.

Every job takes (spark, data_dir) and reads ``documents.parquet`` there.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm.additive_model import fit_quality, score_with, text_features
from ledgerspark.llm.language_id import accepted, identify_language, learn_dictionaries
from ledgerspark.llm.language_model import score_texts
from ledgerspark.llm.line_dedup import dedup_lines
from ledgerspark.llm.mixing import mix_sources, word_count
from ledgerspark.llm.near_duplicates import group_near_duplicates
from ledgerspark.llm.packing import pack_documents
from ledgerspark.llm.quality_rules import apply_rules, measure_documents
from ledgerspark.llm.repeated_passages import repeated_passages, without_spans
from ledgerspark.llm.sharding import shard_rows
from ledgerspark.llm.token_alignment import align_tokenizers
from ledgerspark.llm.winnowing import compare_successors
from ledgerspark.session import materialize


def documents(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet").select(*columns)


def fold(key: str, folds: int) -> Column:
    """The part of the rows that a key belongs to, for keeping some rows from training."""
    return F.crc32(F.col(key).cast("string")) % folds


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log10 probability of every document by a model of four folds in five."""
    table = documents(spark, data_dir, "doc_id", "text").withColumn("held_out", fold("doc_id", 5) == 1)
    narrow = table.select("doc_id", "held_out", "text")
    return score_texts(spark, narrow, table.where(~F.col("held_out"))).drop("text")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint beside those of an edited text and of the next document."""
    return compare_successors(spark, documents(spark, data_dir, "doc_id", "text"))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled documents of three folds in four."""
    table = documents(spark, data_dir, "doc_id", "text", "lang").withColumn("held_out", fold("doc_id", 4) == 2)
    dictionaries = learn_dictionaries(spark, table.where(~F.col("held_out")))
    found = table.withColumn("found", identify_language(F.col("text"), dictionaries))
    return found.select("doc_id", "held_out", F.col("found.closest").alias("lang_pred"), "found.score",
                        accepted(F.col("found")).alias("accepted_lang"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The counts of every document and whether the quality rules keep it."""
    measured = measure_documents(documents(spark, data_dir, "doc_id", "lang", "source", "text")).drop("text")
    return apply_rules(spark, measured).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                                               "n_repeat_words", "base_failed", "kept")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document, learned from the labels of four folds in five."""
    texts = documents(spark, data_dir, "doc_id", "text")
    table = materialize(spark, texts.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"),
                                            text_features(F.col("text")).alias("features")), "text-features")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    model = fit_quality(table.where(~F.col("held_out")).join(labels, "doc_id"))
    scored = table.withColumn("score", score_with(model, F.col("features")))
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces with their places in sequences of 2,048 tokens."""
    packed = pack_documents(spark, documents(spark, data_dir, "doc_id", "text"))
    return packed.select("doc_id", "piece", "start", "length", F.crc32("tokens").alias("ids_crc32"),
                         "sequence_id", "offset")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that an earlier document has."""
    return dedup_lines(spark, documents(spark, data_dir, "doc_id", "text"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of the sources takes."""
    sized = documents(spark, data_dir, "doc_id", "source", word_count(F.col("text")).alias("size"))
    mixed = mix_sources(spark, sized, size="size")
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and its group of near duplicates."""
    grouped = group_near_duplicates(spark, documents(spark, data_dir, "doc_id", "text"), shingle=4, bits=4)
    return grouped.select("doc_id", "fingerprint", "component_id")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard among eight, and its shard among nine."""
    text = F.coalesce("text", F.lit(""))
    sized = documents(spark, data_dir, "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                      F.crc32(text).alias("text_crc32"))
    return shard_rows(spark, sized, [1.0] * 8).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece vocabulary meet in every document."""
    folder = os.environ["TOKENIZER_DIR"]
    aligned = align_tokenizers(
        spark, documents(spark, data_dir, "doc_id", "text"), os.path.join(folder, "byte_bpe_50k.tiktoken"),
        os.path.join(folder, "piece_bpe_32k.model"),
        keep_groups=lambda groups: F.when(groups == "", "").otherwise(F.sha2(groups, 256)))
    return aligned.withColumnRenamed("groups", "groups_sha256")


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of every document without the strings of 50 bytes that an earlier one has too."""
    found = repeated_passages(spark, documents(spark, data_dir, "doc_id", "text"))
    removed = F.aggregate("repeated", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return found.select(
        "doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"), removed.alias("n_removed"),
        F.size("repeated").cast("long").alias("n_spans"),
        F.sha2(without_spans(F.col("text"), F.col("repeated")), 256).alias("kept_sha256"))
