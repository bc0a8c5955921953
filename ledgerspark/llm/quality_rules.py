"""Quality rules whose thresholds follow each language and source.

Every document is measured; quantile sketches of the measures are built per
language and source and merged upwards; the fewer documents a group has, the
more the wider quartiles count, but never those of other languages for measures
that depend on the language. A document is kept if each of its measures lies within the fences of its group:
the quartiles, widened by a multiple of the distance between them. Fixed widths
only add to it in languages with few documents and for measures that are mostly 0.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm.rows import field, same, small, unwrap, wrap
from ledgerspark.llm.text_statistics import COUNTS, statistics
from ledgerspark.session import materialize

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
REACH = 6.0
"""Fences lie this many interquartile ranges beyond the quartiles."""
GROUP_ROWS = 200
"""Quartiles of groups with fewer measured documents are blended with wider ones, by their share of this number."""


class Measure(NamedTuple):
    """A ratio of two counts; ``slack`` widens its fences while there are few documents to tell how it varies.

    Measures ``by_language`` never take the quartiles of other languages. Most
    documents have nothing that a ``sparse`` measure counts, so their quartiles
    are equal however many there are, and ``slack`` is always the least width.
    """

    part: str
    whole: str
    slack: float
    lower: bool = False
    by_language: bool = True
    sparse: bool = False


MEASURES = {
    "word_length": Measure("word_chars", "n_words", 2.0, lower=True),
    "symbols": Measure("n_symbols", "n_words", 0.1, by_language=False, sparse=True),
    "marks": Measure("n_marks", "n_words", 0.3),
    "capitals": Measure("n_capitals", "word_chars", 0.15),
    "repeated_lines": Measure("n_dup_lines", "n_lines", 0.6, by_language=False, sparse=True),
    "repeated_words": Measure("n_repeat_words", "n_words", 0.4, sparse=True),
}


def measure_documents(df: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts of each text that the rules need; null texts count as empty."""
    rows = wrap(df)
    counted = rows.select("row", statistics(field(rows, text)).alias("_counts"))
    return unwrap(counted.select("row", *[F.col("_counts").getField(name).alias(name) for name in COUNTS]), COUNTS)


def _quartiles() -> Column:
    """The quartiles of each measure and the number of documents behind them."""
    return F.struct("n", *[F.struct(F.kll_sketch_get_quantile_double(name, F.lit(0.25)).alias("low"),
                                    F.kll_sketch_get_quantile_double(name, F.lit(0.75)).alias("high")).alias(name)
                           for name in MEASURES])


def _fences(name: str) -> Column:
    """Lowest and highest accepted value of a measure, from the quartiles ``own``, ``wider`` and ``widest``."""
    measure = MEASURES[name]

    def quartile(end: str) -> Column:
        def blend(level: str, above: Column) -> Column:
            share = F.least(F.col(f"{level}.n") / GROUP_ROWS, F.lit(1.0))
            return F.coalesce(share * F.col(f"{level}.{name}.{end}") + (1 - share) * above, above)

        language = F.col(f"wider.{name}.{end}")
        return blend("own", language if measure.by_language else blend("wider", F.col(f"widest.{name}.{end}")))

    low, high = quartile("low"), quartile("high")
    if measure.sparse:
        width = F.greatest((high - low) * REACH, F.lit(measure.slack))
    else:
        unknown = 1 - F.least(F.coalesce("wider.n", F.lit(0)) / GROUP_ROWS, F.lit(1.0))
        width = (high - low) * REACH + unknown * measure.slack
    return F.struct((low - width if measure.lower else F.lit(float("-inf"))).alias("low"), (high + width).alias("high"))


def apply_rules(spark: SparkSession, measured: DataFrame, lang: str = "lang", source: str = "source") -> DataFrame:
    """Add ``base_failed`` and ``kept`` to documents that have the counts of ``measure_documents``.

    ``base_failed``: fewer than ``MIN_WORDS`` words, or more than
    ``MAX_REPEATED_PERCENT`` percent of them in repeated three-word windows.
    Such documents don't enter the sketches and are not kept. A null language or
    source forms a group of its own. Rows never influence each
    other beyond the thresholds, so repeated rows get the same verdict. An empty
    table gives no rows; where every document fails, each still comes back.
    """
    rows = wrap(measured)
    failed = (F.col("row.n_words") < MIN_WORDS) | (
        100 * F.col("row.n_repeat_words") > MAX_REPEATED_PERCENT * F.col("row.n_words"))
    ratios = {name: F.col(f"row.{measure.part}") / F.greatest(F.col(f"row.{measure.whole}"), F.lit(1))
              for name, measure in MEASURES.items()}
    table = materialize(spark, rows.select(
        "row", field(rows, lang).cast("string").alias("lang"), field(rows, source).cast("string").alias("source"),
        failed.alias("base_failed"), *[ratio.alias(name) for name, ratio in ratios.items()]), "measured-documents")
    sketches = materialize(spark, table.where("not base_failed").groupBy("lang", "source").agg(
        F.count("*").alias("n"), *[F.kll_sketch_agg_double(name).alias(name) for name in MEASURES]), "quantile-sketches")
    merged = [F.sum("n").alias("n"), *[F.kll_merge_agg_double(name).alias(name) for name in MEASURES]]
    by_group = sketches.select("lang", "source", _quartiles().alias("own"))
    by_lang = sketches.groupBy("lang").agg(*merged).select("lang", _quartiles().alias("wider"))
    overall = sketches.agg(*merged).where("n > 0").select(_quartiles().alias("widest"))
    groups = table.select("lang", "source").distinct()
    groups = groups.join(by_group, same(groups, by_group, ["lang", "source"]), "left").select(
        groups["lang"], groups["source"], "own")
    groups = groups.join(by_lang, groups["lang"].eqNullSafe(by_lang["lang"]), "left").select(
        groups["lang"], "source", "own", "wider")
    limits = small(spark, groups.join(F.broadcast(overall), F.lit(True), "left").select("lang", "source", *[
        _fences(name).alias(f"_{name}") for name in MEASURES]), "quality-thresholds")
    joined = table.join(limits, same(table, limits, ["lang", "source"]))
    verdict = ~F.col("base_failed")
    for name in MEASURES:
        verdict &= F.coalesce(F.col(name).between(F.col(f"_{name}.low"), F.col(f"_{name}.high")), F.lit(True))
    return unwrap(joined.select("row", "base_failed", verdict.alias("kept")), ["base_failed", "kept"])
