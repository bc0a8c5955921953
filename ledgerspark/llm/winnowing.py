"""Document fingerprints by winnowing.

Every run of ``GRAM`` characters is hashed with a rolling hash. From each
window of ``WINDOW`` successive hashes the smallest is kept, the rightmost
among equals, with its position. Two texts that share ``GRAM + WINDOW - 1``
characters in a row therefore share a fingerprint.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerspark.llm.text_arrays import mix
from ledgerspark.session import materialize

GRAM, WINDOW = 16, 32
"""Both are powers of two."""

_BASE = 0x9E3779B97F4A7C15
_PLACES = 28
_SLICE_CHARS = 500_000


class Prints(NamedTuple):
    """Fingerprints of several texts: those of text i are ``bounds[i]`` to ``bounds[i + 1]``."""

    positions: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray


def winnow(texts: Sequence[str]) -> Prints:
    """The fingerprints of each text; an empty text has none.

    A text shorter than ``GRAM`` has one, of the whole text; one with fewer
    hashes than a window holds keeps the smallest of them.
    """
    parts, group, size = [], [], 0
    for text in texts:
        if group and size + len(text) > _SLICE_CHARS:
            parts.append(_winnow(group))
            group, size = [], 0
        group.append(text)
        size += len(text)
    parts.append(_winnow(group))
    counts = np.concatenate([np.diff(part.bounds) for part in parts])
    return Prints(np.concatenate([part.positions for part in parts]), np.concatenate([part.hashes for part in parts]),
                  np.concatenate([[0], np.cumsum(counts)]))


def _winnow(texts: Sequence[str]) -> Prints:
    # A gap after each text keeps its windows from reaching into the next.
    gap = "\0" * (GRAM + WINDOW)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    starts = np.cumsum(sizes + len(gap)) - sizes - len(gap)
    joined = gap.join([*texts, ""]).encode("utf-32-le", "surrogatepass")
    hashes = np.frombuffer(joined, "<u4").astype(np.uint64) + np.uint64(1)
    step = 1
    while step < GRAM:
        power = np.uint64(pow(_BASE, step, 1 << 64))
        hashes[:-step] = hashes[:-step] * power + hashes[step:]
        step *= 2
    hashes = mix(hashes)
    grams = np.where(sizes > 0, np.maximum(sizes - GRAM + 1, 1), 0)
    edges = np.zeros(len(hashes) + 1, np.int8)
    np.add.at(edges, starts, grams > 0)
    np.add.at(edges, starts + grams, -(grams > 0).astype(np.int8))
    places = np.arange(len(hashes), dtype=np.uint64)
    # The place counts down in the low bits, so that the minimum is the rightmost among equals.
    low = np.uint64((1 << _PLACES) - 1)
    least = np.where(np.cumsum(edges[:-1]).astype(bool), (hashes & ~low) | (low - places), np.uint64(2 ** 64 - 1))
    step = 1
    while step < WINDOW:
        least[:-step] = np.minimum(least[:-step], least[step:])
        step *= 2
    windows = np.where(grams > 0, np.maximum(grams - WINDOW + 1, 1), 0)
    text_of = np.repeat(np.arange(len(texts)), windows)
    first = np.cumsum(windows) - windows
    at = starts[text_of] + np.arange(len(text_of)) - first[text_of]
    kept = (low - (least[at] & low)).astype(np.int64)
    new = np.ones(len(kept), bool)
    new[1:] = kept[1:] != kept[:-1]
    kept, text_of = kept[new], text_of[new]
    return Prints(kept - starts[text_of], hashes[kept], np.searchsorted(text_of, np.arange(len(texts) + 1)))


def fingerprints(text: Column) -> Column:
    """The fingerprints of a text column as an array of (position, hash); null texts count as empty."""

    @F.arrow_udf("array<struct<position: int, hash: long>>")
    def of(column: pa.Array) -> pa.Array:
        found = winnow(column.fill_null("").to_pylist())
        pairs = pa.StructArray.from_arrays([pa.array(found.positions, pa.int32()), pa.array(found.hashes.view(np.int64))],
                                           ["position", "hash"])
        return pa.ListArray.from_arrays(pa.array(found.bounds, pa.int32()), pairs)

    return of(text.cast("string"))


def likeness(one: Prints, two: Prints) -> np.ndarray:
    """Shared among all distinct hashes of each pair of texts; 1 if neither has any."""
    def keys(prints: Prints) -> tuple[np.ndarray, np.ndarray]:
        text_of = np.repeat(np.arange(len(prints.bounds) - 1), np.diff(prints.bounds))
        found, first = np.unique(prints.hashes ^ mix(text_of.astype(np.uint64)), return_index=True)
        return found, text_of[first]

    count = len(one.bounds) - 1
    (a, text_a), (b, text_b) = keys(one), keys(two)
    at = np.minimum(np.searchsorted(b, a), max(len(b) - 1, 0))
    shared = np.bincount(text_a[b[at] == a] if len(b) else text_a[:0], minlength=count)
    total = np.bincount(text_a, minlength=count) + np.bincount(text_b, minlength=count) - shared
    return np.where(total > 0, shared / np.maximum(total, 1), 1.0)


def digests(prints: Prints) -> list[str]:
    """One short string for all positions and hashes of each text."""
    positions, hashes = prints.positions.astype("<u4").tobytes(), prints.hashes.astype("<u8").tobytes()
    return [hashlib.blake2b(positions[4 * a:4 * b] + hashes[8 * a:8 * b], digest_size=16).hexdigest()
            for a, b in zip(prints.bounds[:-1].tolist(), prints.bounds[1:].tolist())]


def splice(text: str, successor: str) -> str:
    """``text`` with its last half replaced by as many first characters of ``successor``."""
    half = len(text) // 2
    return text[:len(text) - half] + successor[:half]


_COMPARED = ("n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
             "near_edited double, near_next double")


def _compare(texts: list[str]) -> list[pa.Array]:
    """For each text but the last: what ``compare_successors`` returns, the successor being the next in the list."""
    own, edited = winnow(texts), [splice(a, b) for a, b in zip(texts, texts[1:])]
    spliced = winnow(edited)
    cut = own.bounds[len(texts) - 1]
    these = Prints(own.positions[:cut], own.hashes[:cut], own.bounds[:-1])
    start = own.bounds[1]
    following = Prints(own.positions[start:], own.hashes[start:], own.bounds[1:] - start)
    return [pa.array([len(text) for text in texts[:-1]], pa.int64()),
            pa.array([hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest() for text in edited], pa.string()),
            pa.array(digests(these), pa.string()), pa.array(digests(spliced), pa.string()),
            pa.array(likeness(these, spliced)), pa.array(likeness(these, following))]


def _walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the sorted rows of a task; its first and last text go along for the tasks around it."""
    names = ["key", "edge", "text", *[part.split()[0] for part in _COMPARED.split(", ")]]
    empty = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]

    def edge(key: pa.Scalar, text: str, which: int) -> pa.RecordBatch:
        return pa.record_batch([pa.array([key.as_py()], key.type), pa.array([which], pa.int32()), pa.array([text]),
                                *[pa.nulls(1, kind) for kind in empty]], names)

    held = None
    for batch in batches:
        for start in range(0, batch.num_rows, 1000):
            keys, texts = batch.column(0).slice(start, 1000), batch.column(1).slice(start, 1000).fill_null("").to_pylist()
            if held is None:
                yield edge(keys[0], texts[0], 0)
            else:
                keys, texts = pa.concat_arrays([held[0], keys]), [held[1], *texts]
            held = keys.slice(len(keys) - 1), texts[-1]
            if len(texts) > 1:
                count = len(texts) - 1
                yield pa.record_batch([keys.slice(0, count), pa.array([-1] * count, pa.int32()),
                                       pa.nulls(count, pa.string()), *_compare(texts)], names)
    if held is not None:
        yield edge(held[0][0], held[1], 1)


def compare_successors(spark: SparkSession, df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """How well fingerprints recognise an edited text, and tell it from its successor.

    The successor of a row has the next smaller key; that of the last row is
    the first. A row's text is edited by ``splice`` with its successor's. The
    result has the key and ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next``. Null texts count
    as empty; null keys come last; rows of equal keys follow each other in any
    order. A single row is its own successor; no rows give no rows.
    """
    ordered = df.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    ordered = ordered.repartitionByRange(F.desc("key")).sortWithinPartitions(F.desc("key"))
    kind = ordered.schema["key"].dataType.simpleString()
    walked = ordered.mapInArrow(_walk, f"key {kind}, edge int, text string, {_COMPARED}")
    table = materialize(spark, walked.withColumn("_task", F.spark_partition_id()), "successors")
    names = [part.split()[0] for part in _COMPARED.split(", ")]
    # Two rows per task: the successor of its last text is the first text of the next task.
    around = Window.orderBy("_task", "edge")
    edges = table.where("edge >= 0")
    first = F.first("text").over(around.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    pairs = edges.select("key", "edge", "text", F.coalesce(F.lead("text").over(around), first).alias("next")).where("edge = 1")

    @F.arrow_udf(_COMPARED)
    def compare(texts: pa.Array, following: pa.Array) -> pa.Array:
        rows = [_compare([a, b]) for a, b in zip(texts.to_pylist(), following.to_pylist())]
        return pa.StructArray.from_arrays([pa.concat_arrays(column) for column in zip(*rows)], names)

    last = pairs.select("key", compare("text", "next").alias("found")).select("key", *[f"found.{name}" for name in names])
    return table.where("edge = -1").select("key", *names).unionByName(last).withColumnRenamed("key", key)
