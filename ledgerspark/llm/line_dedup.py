"""Removal of text lines whose template recurs across documents.

A line is turned into one character per word, with number fields generalised.
Short blocks of these characters lead to candidates: in short lines blocks at
fixed places of lines with as many words, in longer ones some of all blocks,
wherever they stand. The first line with a block is compared to the later ones
word by word; those that differ in few words follow its template, with the
differing words as its fields. The first document with a template keeps the
line; later documents lose it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm.rows import BROADCAST_ROWS, WORD_BREAKS, field, small, unwrap, wrap
from ledgerspark.session import materialize

MIN_WORDS = 5
"""Shorter lines coincide by chance and are never dropped."""

LONG_WORDS = 16
"""Lines of at least so many words are found by blocks at any place, also inside lines of other lengths."""

BLOCKS = 4
"""Blocks by which a line is found."""

NUMBER_LINE_WORDS = 3
"""Words besides numbers that lines must share if only their numbers differ."""

FIELD_LINE_WORDS = 5
"""Words besides numbers that lines must share if other words differ; for each of those, ``SHARED_PER_CHANGE``."""

SHARED_PER_CHANGE = 3

MOST_CHANGES = 20
"""A line with more words added, removed or replaced has text of its own and stays."""

FREQUENT = 10_000
"""Templates of more lines are looked up where the lines are, not gathered in one task."""

_PLAIN = 1920
_PLAIN_SIGNS = "".join(chr(0x80 + i) for i in range(_PLAIN))
"""Characters of two bytes in UTF-8, which stand for words without digits."""
_NUMBER_SIGNS = "".join(chr(33 + i) for i in range(90))
"""Characters of one byte, which stand for words with digits."""

# Blocks of four signs at every place, and at those with one of the lowest plain signs.
_ALL_BLOCKS = "(?s)(?=(.{4}))"
_LOW_BLOCKS = "(?s)(?=([\u0080-\u02FF].{3}))"


def line_templates(line: Column) -> Column:
    """The characters ``signs`` of a line's words and the ``blocks`` it is found by; null under ``MIN_WORDS`` words."""
    plain_signs, number_signs = F.split(F.lit(_PLAIN_SIGNS), ""), F.split(F.lit(_NUMBER_SIGNS), "")

    def plain(word: Column) -> Column:
        return F.get(plain_signs, F.pmod(F.xxhash64(word), F.lit(_PLAIN)).cast("int"))

    def sign(word: Column) -> Column:
        number = F.get(number_signs, (F.pmod(F.xxhash64(word), F.lit(_PLAIN)) % len(_NUMBER_SIGNS)).cast("int"))
        return F.when(F.contains(word, F.lit("0")), number).otherwise(plain(word))

    def template(signs: Column) -> Column:
        count = F.char_length(signs)
        placed = F.array(*[F.xxhash64(count, F.lit(i), F.substring(
            signs, F.floor((count - 3) * i / (BLOCKS - 1)).cast("int") + 1, F.lit(3))) for i in range(BLOCKS)])
        # The least blocks are wanted, so those with a low first sign do if there are enough of them.
        anywhere = named(_distinct_blocks(signs, _LOW_BLOCKS), lambda low: F.when(F.size(low) >= BLOCKS, low).otherwise(
            _distinct_blocks(signs, _ALL_BLOCKS)))
        least = F.transform(F.slice(F.sort_array(anywhere), 1, BLOCKS), lambda block: F.xxhash64(block))
        return F.struct(signs.alias("signs"), F.when(count < LONG_WORDS, placed).otherwise(least).alias("blocks"))

    def templates(line: Column, sign: Callable[[Column], Column]) -> Column:
        return named(F.array_remove(F.split(line, " "), ""), lambda words: F.when(
            F.size(words) >= MIN_WORDS, named(F.array_join(F.transform(words, sign), ""), template)))

    # Only few lines hold numbers or white space besides spaces.
    evened = F.regexp_replace(F.regexp_replace(line, WORD_BREAKS, " "), "[0-9]+", "0")
    return F.when(line.rlike("[0-9\\t\\x0B\\f\\r]"), templates(evened, sign)).otherwise(templates(line, plain))


def named(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is made once per row however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _distinct_blocks(signs: Column, pattern: str) -> Column:
    return F.array_distinct(F.regexp_extract_all(signs, F.lit(pattern), F.lit(1)))


def same_template(first: Column, later: Column) -> Column:
    """Whether the signs of a later line follow the template of the first, or lie within it as a passage."""
    changes = F.levenshtein(first, later, MOST_CHANGES)
    plain = F.octet_length(later) - F.char_length(later)
    needed = F.when(changes == 0, NUMBER_LINE_WORDS).otherwise(
        F.greatest(F.lit(FIELD_LINE_WORDS), SHARED_PER_CHANGE * changes))
    return (F.contains(first, later) & (plain >= LONG_WORDS)) | ((changes >= 0) & (plain - changes >= needed))


def _frequent(rows: int, frequent: int) -> int:
    """The limit above which keys are broadcast; it rises so that never more than ``BROADCAST_ROWS`` exceed it."""
    return max(frequent, rows // BROADCAST_ROWS)


def _look_up(rows: DataFrame, table: DataFrame, key: str, limit: int) -> DataFrame:
    """Join ``table``, whose ``_lines`` counts the rows of each key; keys of more than ``limit`` rows are broadcast."""
    common = F.broadcast(table.where(F.col("_lines") > limit))
    others = rows.join(common, key, "left_anti").join(table.where(F.col("_lines") <= limit), key)
    return rows.join(common, key).unionByName(others)


def first_lines(spark: SparkSession, keys: DataFrame, frequent: int = FREQUENT) -> DataFrame:
    """The rows of ``keys`` (_row, _line, _key) whose key a smaller ``_row`` has, with the ``_first`` line that has it."""
    recurring = materialize(spark, keys.groupBy("_key").agg(
        F.min(F.struct("_row", "_line")).alias("_first"), F.max("_row").alias("_last"), F.count("*").alias("_lines")
    ).where("_first._row < _last").drop("_last"), "recurring-templates")
    return _look_up(keys, recurring, "_key", _frequent(keys.count(), frequent)).where("_row > _first._row").drop("_lines")


def repeated_lines(spark: SparkSession, keys: DataFrame, frequent: int = FREQUENT) -> DataFrame:
    """The rows of ``keys`` (_row, _line, _key) whose key a smaller ``_row`` has."""
    return first_lines(spark, keys, frequent).select("_row", "_line")


def following_lines(spark: SparkSession, lines: DataFrame, frequent: int = FREQUENT) -> DataFrame:
    """The ``lines`` (_row, _line, _exact, signs, blocks) that equal a line of an earlier row or follow its template."""
    keys = lines.select("_row", "_line", F.posexplode(F.concat(F.array("_exact"), "blocks")).alias("_place", "_key"))
    found = materialize(spark, first_lines(spark, keys, frequent).groupBy("_row", "_line").agg(
        F.min("_place").alias("_place"), F.collect_set("_first").alias("_firsts")), "template-candidates")
    pairs = found.where("_place > 0").join(lines.select("_row", "_line", "signs"), ["_row", "_line"]).select(
        "_row", "_line", "signs", F.explode("_firsts").alias("_first"))
    pairs = materialize(spark, pairs, "template-pairs")
    firsts = pairs.groupBy("_first").agg(F.count("*").alias("_lines"))
    firsts = materialize(spark, firsts.join(
        lines.select(F.struct("_row", "_line").alias("_first"), F.col("signs").alias("_signs")), "_first"), "template-lines")
    compared = _look_up(pairs, firsts, "_first", _frequent(pairs.count(), frequent))
    near = compared.where(same_template(F.col("_signs"), F.col("signs")))
    return found.where("_place = 0").select("_row", "_line").unionByName(near.select("_row", "_line"))


def dedup_lines(spark: SparkSession, df: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``df`` without the lines whose template an earlier row has.

    Rows count in the order of the input. Lines repeated within one document
    stay. Adds ``dropped_lines``, the number of lines taken out. Null and empty
    texts stay as they are; a text that loses every line becomes empty. Of
    repeated rows the first keeps its lines.
    """
    rows = materialize(spark, wrap(df).withColumn("_row", F.monotonically_increasing_id()), "line-documents")
    body = field(rows, text).cast("string")
    lines = rows.select("_row", F.posexplode(F.split(body, "\n")).alias("_line", "words"))
    found = lines.select("_row", "_line", F.xxhash64("words").alias("_exact"), line_templates(F.col("words")).alias("found"))
    # A filter before writing would make Spark work out every template twice.
    templates = materialize(spark, found.select("_row", "_line", "_exact", "found.*"), "line-templates").where("signs is not null")
    dropped = small(spark, following_lines(spark, templates).groupBy("_row").agg(
        F.collect_set("_line").alias("_dropped")), "dropped-lines")
    kept = F.filter(F.split(body, "\n"), lambda _, place: ~F.array_contains("_dropped", place))
    joined = rows.join(dropped, "_row", "left")
    cleaned = joined.select("row", F.when(F.col("_dropped").isNull(), body).otherwise(F.array_join(kept, "\n")).alias(text),
                            F.coalesce(F.size("_dropped"), F.lit(0)).alias("dropped_lines"))
    return unwrap(cleaned, [text, "dropped_lines"])
