"""Rendezvous hashing of records over weighted shards.

Every shard draws a score from the record's key and its own number; the
record goes to the shard with the highest score. Adding a shard moves only the
records that the new shard wins, and a shard's share follows its weight.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm.rows import field, number_rows, unwrap, wrap


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """The shard number (from 0) of ``key`` among shards of these weights.

    Equal keys share a shard; a null key counts as a key of its own. Shards of
    weight 0 take nothing.
    """
    if not any(weight > 0 for weight in weights):
        raise ValueError("at least one shard needs a positive weight")
    scores = []
    for shard, weight in enumerate(weights):
        if weight <= 0:
            continue
        # The upper 53 bits of the hash as a number strictly between 0 and 1.
        drawn = F.shiftrightunsigned(F.xxhash64(F.lit(shard), key.cast("string")), 11)
        chance = (drawn.cast("double") + F.lit(0.5)) / F.lit(float(1 << 53))
        scores.append(F.struct((F.lit(float(weight)) / -F.log(chance)).alias("score"),
                               F.lit(-shard).alias("shard")))
    best = F.greatest(*scores) if len(scores) > 1 else scores[0]
    return (-best.getField("shard")).cast("int")


def shard_rows(spark: SparkSession, df: DataFrame, weights: Sequence[float], key: str = "doc_id") -> DataFrame:
    """Add ``shard``, ``slot`` (the row's place in its shard, gapless from 0) and ``grown_shard``.

    ``grown_shard`` is the shard after one more of average weight is added.
    Rows with equal keys share a shard, rows without a key too. The order of
    slots within a shard is arbitrary. An empty table gives an empty result.
    """
    rows = wrap(df)
    average = sum(weights) / len(weights)
    placed = rows.withColumns({
        "shard": shard_of(field(rows, key), weights),
        "grown_shard": shard_of(field(rows, key), [*weights, average]),
    })
    numbered = number_rows(spark, placed, ["shard"]).withColumnRenamed("rank", "slot")
    return unwrap(numbered, ["shard", "slot", "grown_shard"])


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the rows of each shard to a folder ``shard=N`` of its own under ``path``."""
    sharded.write.partitionBy("shard").parquet(path)
