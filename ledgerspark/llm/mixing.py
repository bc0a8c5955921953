"""Mixing sources to target weights by systematic sampling.

Each document of a source is expected in the mix equally often. The expected
copies are summed up along the source's documents, one random offset is added, and a
document is taken once for every whole number its stretch of the sum crosses.
Documents are lined up by size, so the words taken stay close to the target.
A source of few documents can still miss it by a large one; several orders and
offsets are tried for each source, and the closest sample is taken.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm.rows import WORD_BREAKS, field, number_rows, same, small, unwrap, wrap
from ledgerspark.session import materialize

DEFAULT_WEIGHTS = (5.0, 2.0, 1.0)
MAX_REPEATS = 3
STEPS = 1_000_000
"""Parts of a copy that expected copies are counted in."""
DRAWS = 16
"""Offsets tried with each order of a source, evenly spaced from a random one."""
STRIDES = (1, 3, 7, 19, 29, 43, 61, 97)
"""Orders tried for each source: every n-th document by size, around and around. All but the first are primes."""


def word_count(text: Column) -> Column:
    """Words of a text between ASCII white space; null and blank texts have none."""
    parts = F.split(F.coalesce(text, F.lit("")), WORD_BREAKS)
    # Leading or trailing white space leaves an empty part at that end.
    blank = (F.element_at(parts, 1) == "").cast("int") + (F.element_at(parts, -1) == "").cast("int")
    return F.greatest(F.size(parts) - blank, F.lit(0)).cast("long")


def source_targets(spark: SparkSession, sizes: DataFrame, weights: Sequence[float] = DEFAULT_WEIGHTS,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add the ``target`` of each source to its ``source`` and ``source_size``.

    Sources in code-point order, null last, weigh ``weights`` in turn and share
    the total size. A target stops at ``max_repeats`` times its source's size;
    the excess is shared again by weight until none is above. Each pass over
    the sources finds those at their limit; a pass that finds no more ends it.
    """
    ordered = number_rows(spark, sizes.withColumn("_last", F.col("source").isNull()), [], ["_last", "source"])
    cycle = F.array(*[F.lit(float(weight)) for weight in weights])
    weighed = materialize(spark, ordered.drop("_last").withColumns({
        "weight": F.element_at(cycle, (F.col("rank") % len(weights) + 1).cast("int")),
        "limit": F.col("source_size") * F.lit(max_repeats),
    }), "source-weights")
    total = weighed.agg(F.sum("source_size")).first()[0] or 0
    level, limited = 0.0, -1
    while True:
        at_limit = F.col("weight") * F.lit(level) >= F.col("limit")
        found = weighed.agg(F.count(F.when(at_limit, 1)), F.sum(F.when(at_limit, F.col("limit"))),
                            F.sum(F.when(~at_limit, F.col("weight")))).first()
        if found[0] == limited or not found[2]:
            break
        limited, level = found[0], (total - (found[1] or 0)) / found[2]
    target = F.least(F.col("weight") * F.lit(level), F.col("limit").cast("double"))
    return weighed.withColumn("target", target).drop("weight", "limit", "rank")


def mix_sources(spark: SparkSession, df: DataFrame, weights: Sequence[float] = DEFAULT_WEIGHTS,
                max_repeats: int = MAX_REPEATS, seed: int = 17, text: str = "text", source: str = "source",
                key: str = "doc_id", size: str | None = None) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``copies``, the times the mix takes each row.

    ``size`` counts words unless a column is named that holds the sizes. Rows
    of a null source form a source. Repeated rows are dealt with one by one.
    Empty texts have size 0 and may be taken or not, which changes no word
    count. A source without words has target 0 and is not taken. The same
    input gives the same mix again; an empty table gives an empty result.
    """
    rows = wrap(df)
    measured = rows.select(
        "row", field(rows, source).cast("string").alias("source"),
        (field(rows, size).cast("long") if size else word_count(field(rows, text))).alias("size"),
        F.xxhash64(F.lit(seed), field(rows, key).cast("string")).alias("_draw"))
    ranked = number_rows(spark, measured, ["source"], ["size", "_draw"])
    totals = materialize(spark, ranked.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("_rows")), "source-sizes")
    plan = source_targets(spark, totals, weights, max_repeats).select(
        "source", "source_size", "target", "_rows",
        # Whole parts of a copy keep the running sums exact.
        F.when(F.col("source_size") > 0, F.round(F.col("target") * STEPS / F.col("source_size")))
        .otherwise(F.lit(0)).cast("long").alias("_rate"))
    plan = small(spark, plan, "source-plan")
    joined = ranked.join(plan, same(ranked, plan, ["source"])).drop(plan["source"])

    def copies(stride: Column, offset: Column) -> Column:
        # A prime that doesn't divide the number of documents reaches each of them once.
        nth = F.when(F.col("_rows") % stride == 0, F.col("rank")).otherwise(F.col("rank") * stride % F.col("_rows"))
        place = nth * F.col("_rate") + offset
        return F.call_function("div", place + F.col("_rate"), F.lit(STEPS)) - F.call_function("div", place, F.lit(STEPS))

    def offset(draw: Column) -> Column:
        return F.pmod(F.xxhash64(F.lit(seed), "source") % STEPS + draw * (STEPS // DRAWS), F.lit(STEPS))

    strides = F.explode(F.array(*[F.lit(stride).cast("long") for stride in STRIDES])).alias("_stride")
    trials = joined.select("source", "target", "size", "rank", "_rows", "_rate", strides).groupBy("source", "_stride").agg(
        F.first("target").alias("target"),
        *[F.sum(F.col("size") * copies(F.col("_stride"), offset(F.lit(draw)))).alias(f"_{draw}") for draw in range(DRAWS)])
    closest = F.least(*[F.struct(F.abs(F.col(f"_{draw}") - F.col("target")).alias("gap"), "_stride", F.lit(draw).alias("draw"))
                        for draw in range(DRAWS)])
    best = trials.groupBy("source").agg(F.min(closest).alias("_best"))
    chosen = small(spark, best.select("source", "_best._stride", offset(F.col("_best.draw")).alias("_offset")), "source-samples")
    joined = joined.join(chosen, same(joined, chosen, ["source"])).drop(chosen["source"])
    taken = copies(F.col("_stride"), F.col("_offset"))
    return unwrap(joined.select("row", "size", "source_size", "target", taken.alias("copies")),
                  ["size", "source_size", "target", "copies"])


def repeat_rows(mixed: DataFrame) -> DataFrame:
    """Each row as often as its ``copies`` say; rows with none are left out."""
    repeated = mixed.where("copies > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
    return repeated.drop("_copy", "copies")
