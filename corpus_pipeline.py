"""Turns raw documents into packed training sequences, stage by stage.

Each stage takes (spark, docs, data_dir) and returns a table that is written
and read again as the next stage's ``docs``. ``STAGES`` lists them in order.
A stage's result is lazy and reads tables that the stage wrote on its way;
they are removed when the next stage starts, so write the result before.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm.line_dedup import dedup_lines
from ledgerspark.llm.mixing import mix_sources, repeat_rows
from ledgerspark.llm.near_duplicates import group_near_duplicates
from ledgerspark.llm.packing import pack_documents
from ledgerspark.llm.quality_rules import apply_rules, measure_documents
from ledgerspark.session import Scratch, materialize

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

_finished: list[Scratch] = []
"""What earlier stages wrote on their way."""


def tidy(stage: Stage) -> Stage:
    """Remove what earlier stages wrote on their way before this one starts."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
        while _finished:
            _finished.pop().remove()
        with Scratch(spark) as scratch:
            _finished.append(scratch)
            return stage(spark, docs, data_dir)

    return run_stage


@tidy
def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject for their language and source."""
    return apply_rules(spark, measure_documents(docs)).where("kept").select(*docs.columns)


@tidy
def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop lines that an earlier document has, and documents that lose all their text by it."""
    cleaned = dedup_lines(spark, docs).where("dropped_lines = 0 or trim(text) != ''")
    return cleaned.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


@tidy
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return group_near_duplicates(spark, docs, shingle=4, bits=4).where("first_of_group").select(*docs.columns)


@tidy
def mix_to_targets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take documents of each source, some of them repeatedly, by the sources' weights."""
    return repeat_rows(mix_sources(spark, docs)).select(*docs.columns)


@tidy
def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise the documents and place their pieces in sequences of 2,048 tokens."""
    return pack_documents(spark, docs)


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_to_targets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``, writing each stage's result."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(spark, stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
