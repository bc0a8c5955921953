"""Language identification by compression.

For each language a dictionary is cut from labelled texts. A text is encoded
with Zstandard once per language, its dictionary given as raw content; the
language whose dictionary makes it smallest is the closest. Each distinct word
of the text counts once, so that repetition doesn't drown the difference.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm.rows import small

EXCERPTS = 128
"""Texts that a language's dictionary takes an excerpt from, at most."""
EXCERPT_CHARS = 1_000
LEVEL = 6
MIN_MARGIN = 0.01
"""Least saving of the best language over the second, as a share of the second's size, to accept it."""
UNKNOWN = "und"

# Fractions, raised and circled numbers count as word characters in patterns, but are no letters.
_NUMERALS = frozenset(filter(lambda sign: sign.isnumeric() and not sign.isalpha(), map(chr, range(128, sys.maxunicode + 1))))
_OTHER = re.compile(r"[\W\d_]+")


def letters(text: str) -> bytes:
    """The distinct words of a text in lower case, letters only, in order of appearance."""
    words = _OTHER.sub(" ", text.lower())
    if not words.isascii():
        # A pattern that lists every numeral tries them one by one on each letter.
        for sign in _NUMERALS.intersection(words):
            words = words.replace(sign, " ")
    return " ".join(dict.fromkeys(words.split())).encode()


def learn_dictionaries(spark: SparkSession, labelled: DataFrame, key: str = "doc_id", text: str = "text",
                       lang: str = "lang") -> dict[str, bytes]:
    """A dictionary for each language from at most ``EXCERPTS`` of its texts.

    Keys are dealt into so many buckets by hash, and the text with the smallest
    hash of each bucket gives an excerpt. Rows without text or language are
    left out.
    """
    drawn = F.xxhash64(F.col(key).cast("string"), F.octet_length(text))
    rows = labelled.where(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(
        F.col(lang).alias("lang"), F.col(text).alias("text"), drawn.alias("draw"),
        F.pmod(drawn, F.lit(EXCERPTS)).alias("bucket"))
    chosen = small(spark, rows.groupBy("lang", "bucket").agg(F.min("draw").alias("draw")), "excerpts")
    found = rows.join(chosen, ["lang", "bucket", "draw"]).select(
        "lang", "draw", F.substring("text", 1, 2 * EXCERPT_CHARS).alias("text")).dropDuplicates(["lang", "draw"])
    parts: dict[str, list[bytes]] = {}
    for row in found.orderBy("lang", "draw").toLocalIterator():
        parts.setdefault(row["lang"], []).append(letters(row["text"])[:EXCERPT_CHARS])
    return {name: b" ".join(texts) for name, texts in parts.items()}


def _closest(dictionaries: dict[str, bytes]):
    names = sorted(dictionaries)

    def identify(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoders = []
        for name in names:
            known = zstandard.ZstdCompressionDict(dictionaries[name], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            known.precompute_compress(level=LEVEL)
            encoders.append(zstandard.ZstdCompressor(dict_data=known, write_content_size=False))
        for column in columns:
            closest, scores, margins = [], [], []
            for text in column:
                body = b" " + letters(text.as_py() or "") + b" "
                if not body.strip() or not names:
                    closest.append(UNKNOWN), scores.append(0.0), margins.append(0.0)
                    continue
                sizes = np.array([len(encoder.compress(body)) for encoder in encoders], float)
                best = int(np.argmin(sizes))
                second = np.partition(sizes, 1)[1] if len(sizes) > 1 else 2 * sizes[best]
                closest.append(names[best])
                # Saved bytes as evidence, shared out among the languages.
                scores.append(float(1 / np.exp2((sizes[best] - sizes) / 2).sum()))
                margins.append(float((second - sizes[best]) / second))
            yield pa.StructArray.from_arrays([pa.array(closest, pa.string()), pa.array(scores, pa.float64()),
                                              pa.array(margins, pa.float64())], ["closest", "score", "margin"])

    return identify


def identify_language(text: Column, dictionaries: dict[str, bytes]) -> Column:
    """A struct of the ``closest`` language, its ``score`` (0 to 1) and its ``margin`` over the second.

    A null text, or one without letters, has closest ``und``, score 0 and
    margin 0. ``accepted`` rejects narrow margins.
    """
    return F.arrow_udf(_closest(dictionaries), "closest string, score double, margin double")(text)


def accepted(found: Column) -> Column:
    """The closest language, or ``und`` where the margin over the second is narrow."""
    return F.when(found.getField("margin") >= MIN_MARGIN, found.getField("closest")).otherwise(UNKNOWN)
