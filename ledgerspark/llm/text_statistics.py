"""Counts that describe how a text is written, for rules and classifiers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerspark.llm.text_arrays import LOWER, Spans, Texts, count_marked, lines, mix, per_text, span_hashes, text_slices, words

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_distinct_words",
          "n_capitals", "n_marks", "n_digits")


def _marks(characters: bytes) -> np.ndarray:
    found = np.zeros(256, bool)
    found[list(characters)] = True
    return found


SYMBOLS = _marks(b"#*$%&|<>")
CAPITALS = _marks(bytes(range(ord("A"), ord("Z") + 1)))
DIGITS = _marks(b"0123456789")
MARKS = _marks(b"!\"'()+,-./:;=?@[\\]^_`{}~")
CONTINUED = np.arange(256) >> 6 == 2


def _repeated_words(hashes: np.ndarray, spans: Spans, text_of: np.ndarray) -> np.ndarray:
    """Words of each text within three-word windows that the text has more than once."""
    covered = np.zeros(len(hashes), bool)
    if len(hashes) >= 3:
        inside = text_of[2:] == text_of[:-2]
        windows = mix(mix(mix(hashes[:-2]) + hashes[1:-1]) + hashes[2:]) ^ mix(text_of[2:].astype(np.uint64))
        windows = windows[inside]
        ordered = np.sort(windows)
        twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
        if len(twice):
            at = np.minimum(np.searchsorted(twice, windows), len(twice) - 1)
            found = np.flatnonzero(inside)[twice[at] == windows]
            for step in range(3):
                covered[found + step] = True
    return per_text(covered, spans.bounds)


def _count_distinct(hashes: np.ndarray, text_of: np.ndarray, count: int) -> np.ndarray:
    order = np.lexsort((hashes, text_of))
    keys, texts = hashes[order], text_of[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (texts[1:] != texts[:-1])
    return np.bincount(texts[new], minlength=count)


def _slice_counts(texts: Texts) -> np.ndarray:
    data, offsets = texts
    count = len(texts)
    spans = words(texts)
    n_words = np.diff(spans.bounds)
    text_of = np.repeat(np.arange(count), n_words)
    hashes = span_hashes(LOWER[data], spans.starts, spans.ends)
    exact = span_hashes(data, spans.starts, spans.ends)
    found = lines(texts)
    # A line without words holds no word start.
    worded = np.searchsorted(spans.starts, found.ends) > np.searchsorted(spans.starts, found.starts)
    line_of = np.repeat(np.arange(count), np.diff(found.bounds))[worded]
    held = data.tobytes()
    line_hashes = np.fromiter((xxhash.xxh3_64_intdigest(held[a:b]) for a, b in
                               zip(found.starts[worded].tolist(), found.ends[worded].tolist())), np.uint64, len(line_of))
    n_lines = np.bincount(line_of, minlength=count)
    return np.stack([
        n_words,
        per_text(spans.ends - spans.starts, spans.bounds) - count_marked(CONTINUED[data], offsets),
        count_marked(SYMBOLS[data], offsets),
        n_lines - _count_distinct(line_hashes, line_of, count),
        _repeated_words(exact, spans, text_of),
        n_lines,
        _count_distinct(hashes, text_of, count),
        count_marked(CAPITALS[data], offsets),
        count_marked(MARKS[data], offsets),
        count_marked(DIGITS[data], offsets),
    ])


def text_counts(column: pa.Array) -> np.ndarray:
    """One row for each of ``COUNTS``, one column per text; null texts count as empty."""
    return np.concatenate([np.zeros((len(COUNTS), 0), np.int64), *map(_slice_counts, text_slices(column))], axis=1)


def statistics(text: Column) -> Column:
    """A struct with one long per name in ``COUNTS``.

    Words lie between ASCII white space. ``word_chars`` counts the characters
    in words, ``n_dup_lines`` the lines with a word that equal an earlier line,
    ``n_repeat_words`` the words in three-word windows found twice or more.
    """

    @F.arrow_udf(", ".join(f"{name} long" for name in COUNTS))
    def count(column: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays([pa.array(row) for row in text_counts(column)], list(COUNTS))

    return count(text.cast("string"))
