"""Row handling shared by the corpus operators.

Operators keep every column of their input, whatever its name: the input row
travels in one struct column while an operator works, and comes back beside
the operator's outputs at the end. An input column that has the name of an
output gives way to it.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerspark.session import materialize

BROADCAST_ROWS = 1_000_000
"""Most rows of a table of counts or offsets (tens of bytes each) that is broadcast."""

WORD_BREAKS = "[ \\t\\n\\u000B\\f\\r]+"
"""White space between words, for regular expressions: the ASCII characters only."""


def wrap(df: DataFrame) -> DataFrame:
    """The rows of ``df`` as one struct column ``row``."""
    return df.select(F.struct(*[F.col(f"`{name.replace('`', '``')}`") for name in df.columns]).alias("row"))


def unwrap(df: DataFrame, outputs: Sequence[str] = ()) -> DataFrame:
    """The fields of ``row`` as columns again, then ``outputs``, which replace fields of their name."""
    taken = {name.lower() for name in outputs}
    fields = [field.name for field in df.schema["row"].dataType.fields if field.name.lower() not in taken]
    return df.select(*[F.col("row").getField(name).alias(name) for name in fields], *outputs)


def field(df: DataFrame, name: str) -> Column:
    """A field of the wrapped row; null where the table has no such column."""
    names = {item.name.lower(): item.name for item in df.schema["row"].dataType.fields}
    return F.col("row").getField(names[name.lower()]) if name.lower() in names else F.lit(None)


def small(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once and mark it for broadcast if its counted rows stay within ``BROADCAST_ROWS``.

    Above the bound the caller's join shuffles both sides instead.
    """
    table = materialize(spark, df, name)
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def same(left: DataFrame, right: DataFrame, names: Sequence[str]) -> Column:
    """Join condition: equal in every named column, null counting as a value."""
    return reduce(lambda a, b: a & b, [left[name].eqNullSafe(right[name]) for name in names])


def number_rows(spark: SparkSession, df: DataFrame, group: Sequence[str], order: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` and number the rows of each group from 0, in column ``rank``.

    With ``order`` the rows are dealt out by ranges of (group, order), so one
    large group spreads over many tasks and equal rows are split by their
    place in the input; without it, rows stay in their partition and the order
    within a group is arbitrary. Either way each task numbers what it holds,
    and only the counts per task and group are added up across tasks.
    """
    if order:
        df = df.withColumn("_tie", F.monotonically_increasing_id())
        keys = [*group, *order, "_tie"]
        df = df.repartitionByRange(*keys).sortWithinPartitions(*keys).drop("_tie")
    else:
        df = df.sortWithinPartitions(*group)
    placed = df.withColumns({
        "_task": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)),
    })
    table = materialize(spark, placed, "numbered-rows")
    counts = table.groupBy("_task", *group).agg(F.min("_place").alias("_first"), F.count("*").alias("_rows"))
    before = Window.partitionBy(*group).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    starts = small(spark, counts.select(
        "_task", *group, (F.coalesce(F.sum("_rows").over(before), F.lit(0)) - F.col("_first")).alias("_start")),
        "group-starts")
    joined = table.join(starts, same(table, starts, ["_task", *group]))
    return joined.select(*[table[name] for name in df.columns], (table["_place"] + starts["_start"]).alias("rank"))
