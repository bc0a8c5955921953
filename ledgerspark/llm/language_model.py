"""A hashed maximum-entropy language model with class-factored softmax.

The probability of a word is that of its class after the two words before,
times that of the word within its class. Classes come from word endings:
endings are hashed to buckets, and buckets whose neighbours are alike share a
class. The class softmax has bigram, skip and hashed trigram features. Its
gradient depends on the corpus only through how often each class follows each
pair of classes, so these counts are gathered from all training texts once,
and every gradient update is a distributed job over them. Within a class,
words are as likely as they are frequent, with half a count for unseen ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm.rows import field, unwrap, wrap
from ledgerspark.llm.text_arrays import LOWER, mix, per_text, span_hashes, text_slices, words
from ledgerspark.session import materialize

ENDINGS = 1024
"""Buckets of hashed word endings; the end of a text has one more."""
CLASSES = 48
TRIGRAM_ROWS = 1 << 12
UPDATES = 20
PENALTY = 1.0
COMMON_WORDS = 500_000
"""Most words whose counts are sent to every task; the others' counts are joined."""

END_WORD = np.int64(1)
_END = ENDINGS


class Tokens(NamedTuple):
    """The words of several texts, an end after each: hash, ending bucket and bounds per text."""

    words: np.ndarray
    endings: np.ndarray
    bounds: np.ndarray


def tokens(column: pa.Array) -> Iterator[Tokens]:
    """The tokens of each slice of a text column, A-Z in lower case."""
    for texts in text_slices(column):
        data, spans = LOWER[texts.data], words(texts)
        bounds = spans.bounds + np.arange(len(spans.bounds))
        place = np.arange(len(spans.starts)) + np.repeat(np.arange(len(texts)), np.diff(spans.bounds))
        hashes = np.full(bounds[-1], END_WORD)
        hashes[place] = span_hashes(data, spans.starts, spans.ends).view(np.int64)
        endings = np.full(bounds[-1], _END)
        tails = span_hashes(data, np.maximum(spans.starts, spans.ends - 3), spans.ends)
        endings[place] = (tails % np.uint64(ENDINGS)).astype(np.int64)
        yield Tokens(hashes, endings, bounds)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of words (with their ending) and of pairs of successive endings (as word null)."""
    for batch in batches:
        for found in tokens(batch.column(0)):
            hashes, first, counts = np.unique(found.words, return_index=True, return_counts=True)
            pairs, pair_counts = np.unique(_before(found.endings, found.bounds, 1) * (ENDINGS + 1) + found.endings,
                                           return_counts=True)
            yield pa.record_batch([
                pa.concat_arrays([pa.array(hashes), pa.nulls(len(pairs), pa.int64())]),
                pa.array(np.concatenate([found.endings[first], pairs])),
                pa.array(np.concatenate([counts, pair_counts]))], ["word", "ending", "n"])


def _before(values: np.ndarray, bounds: np.ndarray, steps: int) -> np.ndarray:
    """The value ``steps`` earlier in the same text; before a text stands its end."""
    earlier = np.empty_like(values)
    earlier[steps:] = values[:-steps] if steps < len(values) else values[:0]
    for step in range(steps):
        starts = bounds[:-1] + step
        earlier[starts[starts < bounds[1:]]] = values[-1]
    return earlier


def group_endings(pairs: np.ndarray, classes: int = CLASSES) -> np.ndarray:
    """A class for each ending bucket; the end of a text is the last class, alone.

    ``pairs[a, b]`` counts b after a. Buckets are gathered around the most
    frequent ones by the words that come before and after them (k-means).
    """
    sizes = pairs.sum(0)[:-1]
    shares = np.sqrt(np.concatenate([pairs / np.maximum(pairs.sum(1, keepdims=True), 1),
                                     (pairs / np.maximum(pairs.sum(0), 1)).T], 1))[:-1]
    centres = shares[np.argsort(-sizes, kind="stable")[:classes]]
    for _ in range(15):
        near = np.argmax(shares @ centres.T - (centres ** 2).sum(1) / 2, 1)
        weights = np.zeros((len(centres), len(shares)))
        weights[near, np.arange(len(shares))] = sizes
        total = weights.sum(1, keepdims=True)
        centres = np.where(total > 0, weights @ shares / np.maximum(total, 1), centres)
    return np.append(near, classes)


class ClassModel(NamedTuple):
    """Weights of each feature value for each class."""

    bias: np.ndarray
    bigram: np.ndarray
    skip: np.ndarray
    trigram: np.ndarray

    def probabilities(self, second: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Of each class after the classes ``second`` and ``first``, the latter being nearer."""
        sums = self.bias + self.bigram[first] + self.skip[second] + self.trigram[trigram_row(second, first)]
        sums = np.exp(sums - sums.max(1, keepdims=True))
        return sums / sums.sum(1, keepdims=True)


def trigram_row(second: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The hashed feature of a pair of classes."""
    return (mix((second * 4096 + first).astype(np.uint64)) % np.uint64(TRIGRAM_ROWS)).astype(np.int64)


def _gradients(model: ClassModel):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """How often each class was observed and expected with each feature value in these rows."""
        for batch in batches:
            second, first = [batch.column(i).to_numpy() for i in range(2)]
            counts = batch.column(2).flatten().to_numpy().reshape(len(second), -1).astype(float)
            if not len(second):
                continue
            chance, total = model.probabilities(second, first), counts.sum(1, keepdims=True)
            steps = np.concatenate([counts, total * chance], 1)
            kinds, rows, values = [], [], []
            for kind, feature in enumerate((first, second, trigram_row(second, first))):
                own, which = np.unique(feature, return_inverse=True)
                sums = np.zeros((len(own), steps.shape[1]))
                np.add.at(sums, which, steps)
                kinds.append(np.full(len(own), kind)), rows.append(own), values.append(sums)
            values = np.concatenate(values)
            yield pa.record_batch([pa.array(np.concatenate(kinds)), pa.array(np.concatenate(rows)), pa.array(list(values))],
                                  ["kind", "row", "step"])

    return work


def _class_counts(classes: np.ndarray):
    width = int(classes.max()) + 1

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(width ** 3, np.int64)
        for batch in batches:
            for found in tokens(batch.column(0)):
                own = classes[found.endings]
                key = (_before(own, found.bounds, 2) * width + _before(own, found.bounds, 1)) * width + own
                total += np.bincount(key, minlength=len(total))
        total = total.reshape(width, width, width)
        second, first = np.nonzero(total.sum(2))
        second, first, nth = [np.repeat(x, width) for x in (second, first)] + [np.tile(np.arange(width), len(first))]
        yield pa.record_batch([pa.array(x) for x in (second, first, nth, total[second, first, nth])],
                              ["second", "first", "class", "n"])

    return work


def train_classes(spark: SparkSession, texts: DataFrame, classes: np.ndarray, updates: int = UPDATES) -> ClassModel:
    """Fit the class softmax to all ``texts`` (one string column) by distributed gradient updates."""
    width = int(classes.max()) + 1
    counted = texts.mapInArrow(_class_counts(classes), "second long, first long, class long, n long")
    summed = materialize(spark, counted.groupBy("second", "first", "class").agg(F.sum("n").alias("n")), "class-counts")
    contexts = materialize(spark, summed.groupBy("second", "first").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("class", "n"))), lambda x: x["n"]).alias("counts")),
        "class-contexts")
    totals = np.ones(width)
    for row in summed.groupBy("class").agg(F.sum("n").alias("n")).toLocalIterator():
        totals[row["class"]] += row["n"]
    model = ClassModel(np.log(totals / totals.sum()), np.zeros((width, width)), np.zeros((width, width)),
                       np.zeros((TRIGRAM_ROWS, width)))
    for _ in range(updates):
        steps = contexts.mapInArrow(_gradients(model), "kind long, row long, step array<double>").toArrow()
        kinds, rows = steps["kind"].to_numpy(), steps["row"].to_numpy()
        values = np.array(steps["step"].to_pylist(), float).reshape(len(kinds), 2 * width)
        for kind, weights in enumerate((model.bigram, model.skip, model.trigram)):
            sums = np.zeros((len(weights), 2 * width))
            np.add.at(sums, rows[kinds == kind], values[kinds == kind])
            observed, expected = sums[:, :width], sums[:, width:]
            # The gradient, scaled per weight and shared among the three features that answer for the same counts.
            weights += (observed - expected - PENALTY * weights) / (3 * (np.maximum(observed, expected) + PENALTY))
    return model


class WordCounts(NamedTuple):
    """Counts of the common words by hash, and totals of each class."""

    common: np.ndarray
    counts: np.ndarray
    class_logs: np.ndarray


def _score(classes: np.ndarray, model: ClassModel, vocabulary: WordCounts):
    width = int(classes.max()) + 1
    second, first = [x.ravel() for x in np.indices((width, width))]
    logs = np.log10(model.probabilities(second, first)).ravel()

    def work(column: pa.Array) -> pa.Array:
        parts = []
        for found in tokens(column):
            own, bounds = classes[found.endings], found.bounds
            context = (_before(own, bounds, 2) * width + _before(own, bounds, 1)) * width + own
            at = np.minimum(np.searchsorted(vocabulary.common, found.words), max(len(vocabulary.common) - 1, 0))
            common = vocabulary.common[at] == found.words if len(vocabulary.common) else np.zeros(len(at), bool)
            count_logs = np.zeros(len(at))
            count_logs[common] = np.log10(vocabulary.counts[at[common]] + 0.5)
            ends = np.zeros(len(at), bool)
            ends[bounds[1:] - 1] = True
            rare = ~common
            parts.append(pa.StructArray.from_arrays([
                pa.array(np.diff(bounds)), pa.array(per_text(common, bounds)), pa.array(per_text(count_logs, bounds)),
                # An end is certain within its class, so its count doesn't enter there.
                pa.array(per_text(logs[context] - vocabulary.class_logs[own] - np.where(ends, count_logs, 0), bounds)),
                pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(per_text(rare, bounds))]), pa.int32()),
                                         pa.array(found.words[rare])),
            ], ["n_tokens", "n_known", "count_logs", "class_score", "rare"]))
        return pa.concat_arrays(parts) if parts else pa.nulls(0)

    return work


def score_texts(spark: SparkSession, df: DataFrame, training: DataFrame, text: str = "text") -> DataFrame:
    """Add what a model learned from the ``training`` texts makes of each text in ``df``.

    ``n_tokens`` counts the words and one end, ``n_known`` those seen in
    training, ``train_tokens`` all tokens of training. ``base_score`` is the
    log10 probability by word frequency alone, ``score`` the model's. Null texts
    count as empty: an end alone. Repeated rows are scored and learned from one
    by one. Without training texts every word is unseen.
    """
    texts = training.select(F.col(text).cast("string").alias("text"))
    counts = materialize(spark, texts.mapInArrow(_count, "word long, ending long, n long")
                         .groupBy("word", "ending").agg(F.sum("n").alias("n")), "word-counts")
    pairs = np.zeros((ENDINGS + 1) ** 2)
    found = counts.where("word is null").select("ending", "n").toArrow()
    pairs[found["ending"].to_numpy()] = found["n"].to_numpy()
    classes = group_endings(pairs.reshape(ENDINGS + 1, ENDINGS + 1))
    model = train_classes(spark, texts, classes)

    vocabulary = counts.where("word is not null")
    width = int(classes.max()) + 1
    class_sizes, total, distinct = np.zeros((2, width)), 0, 0
    for row in vocabulary.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("words")).toLocalIterator():
        class_sizes[:, classes[row["ending"]]] += row["n"], row["words"]
        total, distinct = total + row["n"], distinct + row["words"]
    class_logs = np.log10(class_sizes[0] + 0.5 * (class_sizes[1] + 1))
    class_logs[-1] = 0
    # The least count that few enough words reach.
    limits = vocabulary.groupBy("n").count().orderBy(F.desc("n"))
    reached, least = 0, 0
    for row in limits.toLocalIterator():
        reached += row["count"]
        if reached > COMMON_WORDS:
            least = row["n"] + 1
            break
    common = vocabulary.where(F.col("n") >= least).select("word", "n").toArrow().sort_by("word")
    known = WordCounts(common["word"].to_numpy(), common["n"].to_numpy(), class_logs)

    rows = wrap(df)
    score = F.arrow_udf(_score(classes, model, known), "n_tokens long, n_known long, count_logs double, "
                                                       "class_score double, rare array<long>")
    table = materialize(spark, rows.select("row", F.monotonically_increasing_id().alias("_row"),
                                           score(field(rows, text).cast("string")).alias("found")), "scored-texts")
    rare = table.select("_row", F.explode("found.rare").alias("word")).groupBy("_row", "word").agg(F.count("*").alias("times"))
    counted = rare.join(vocabulary.where(F.col("n") < least), "word", "left").groupBy("_row").agg(
        F.sum(F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0)).alias("known"),
        F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("logs"))
    joined = table.join(counted, "_row", "left")
    logs = F.col("found.count_logs") + F.coalesce("logs", F.lit(0.0))
    return unwrap(joined.select(
        "row", "found.n_tokens", (F.col("found.n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(int(total)).cast("long").alias("train_tokens"),
        (logs - F.col("found.n_tokens") * F.lit(float(np.log10(total + 0.5 * (distinct + 1))))).alias("base_score"),
        (logs + F.col("found.class_score")).alias("score")),
        ["n_tokens", "n_known", "train_tokens", "base_score", "score"])
