"""A generalised additive quality classifier with pairwise interactions.

Each feature is cut into bins. Boosting goes round the features in cycles: a
shallow tree on one feature's bins is fitted to what the model still misses
and added to that feature's lookup table. The strongest pairs of features then
get tables of their own in the same way. A score is a sum of table entries.
"""

from __future__ import annotations

from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.text_statistics import COUNTS, statistics

TRAINING_ROWS = 20_000
"""Most labelled rows the model is fitted on, those with the smallest key hashes."""

BINS, PAIR_BINS, PAIRS = 64, 12, 6
CYCLES, PAIR_CYCLES, RATE = 150, 60, 0.15
_SMOOTH = 5.0


class AdditiveModel(NamedTuple):
    """``tables[i]`` holds feature i's entry per bin, ``pair_tables[a, b]`` those of a pair."""

    intercept: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pair_edges: list[np.ndarray]
    pair_tables: dict[tuple[int, int], np.ndarray]

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of ``features``."""
        total = np.full(len(features), self.intercept)
        for i, (edges, table) in enumerate(zip(self.edges, self.tables)):
            total += table[np.searchsorted(edges, features[:, i], "right")]
        for (a, b), table in self.pair_tables.items():
            total += table[np.searchsorted(self.pair_edges[a], features[:, a], "right"),
                           np.searchsorted(self.pair_edges[b], features[:, b], "right")]
        return 1 / (1 + np.exp(-total))


def _edges(values: np.ndarray, bins: int) -> np.ndarray:
    return np.unique(np.quantile(values, np.linspace(0, 1, bins + 1)[1:-1]))


def _leaves(gradient: np.ndarray, weight: np.ndarray, depth: int) -> np.ndarray:
    """A shallow tree over ordered bins: each split is where it explains the most."""
    value = np.full(len(gradient), gradient.sum() / (weight.sum() + _SMOOTH))
    if depth and len(gradient) > 1:
        g, h = np.cumsum(gradient)[:-1], np.cumsum(weight)[:-1]
        gain = g ** 2 / (h + _SMOOTH) + (gradient.sum() - g) ** 2 / (weight.sum() - h + _SMOOTH)
        cut = int(np.argmax(gain)) + 1
        value = np.concatenate([_leaves(gradient[:cut], weight[:cut], depth - 1),
                                _leaves(gradient[cut:], weight[cut:], depth - 1)])
    return value


def _pair_leaves(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """A tree of two levels over a grid: a cut of one feature, then one of the other on either side."""
    best, value = -np.inf, np.zeros_like(gradient)
    for cut in range(1, len(gradient)):
        parts = [_leaves(gradient[side].sum(0), weight[side].sum(0), 1) for side in (slice(cut), slice(cut, None))]
        gain = sum(float((part * gradient[side].sum(0)).sum()) for part, side in zip(parts, (slice(cut), slice(cut, None))))
        if gain > best:
            best = gain
            value = np.concatenate([np.tile(parts[0], (cut, 1)), np.tile(parts[1], (len(gradient) - cut, 1))])
    return value


def fit(features: np.ndarray, labels: np.ndarray) -> AdditiveModel:
    """Fit the model; without both labels it always gives their smoothed share."""
    rows, width = features.shape
    share = (labels.sum() + 0.5) / (rows + 1)
    intercept = float(np.log(share / (1 - share)))
    edges = [_edges(features[:, i], BINS) if rows else np.zeros(0) for i in range(width)]
    pair_edges = [_edges(features[:, i], PAIR_BINS) if rows else np.zeros(0) for i in range(width)]
    tables = [np.zeros(len(cuts) + 1) for cuts in edges]
    pair_tables: dict[tuple[int, int], np.ndarray] = {}
    model = AdditiveModel(intercept, edges, tables, pair_edges, pair_tables)
    if labels.min(initial=1) == labels.max(initial=0):
        return model
    bins = [np.searchsorted(cuts, features[:, i], "right") for i, cuts in enumerate(edges)]
    coarse = [np.searchsorted(cuts, features[:, i], "right") for i, cuts in enumerate(pair_edges)]
    total = np.full(rows, intercept)

    def misses() -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-total))
        return labels - chance, chance * (1 - chance)

    for _ in range(CYCLES):
        for i, table in enumerate(tables):
            gradient, weight = misses()
            step = RATE * _leaves(np.bincount(bins[i], gradient, len(table)), np.bincount(bins[i], weight, len(table)), 2)
            table += step
            total += step[bins[i]]

    def grid(a: int, b: int) -> tuple[np.ndarray, tuple[int, int]]:
        shape = (len(pair_edges[a]) + 1, len(pair_edges[b]) + 1)
        return coarse[a] * shape[1] + coarse[b], shape

    def pair_step(a: int, b: int) -> tuple[np.ndarray, float]:
        cells, shape = grid(a, b)
        sums = [np.bincount(cells, values, shape[0] * shape[1]).reshape(shape) for values in misses()]
        value = _pair_leaves(*sums)
        return value, float((value * sums[0]).sum())

    gains = {pair: pair_step(*pair)[1] for pair in combinations(range(width), 2)}
    for pair in sorted(gains, key=gains.get, reverse=True)[:PAIRS]:
        pair_tables[pair] = np.zeros(grid(*pair)[1])
    for _ in range(PAIR_CYCLES):
        for pair, table in pair_tables.items():
            step = RATE * pair_step(*pair)[0]
            table += step
            total += step.ravel()[grid(*pair)[0]]
    return model


def quality_features(counts: Column) -> Column:
    """Features of a text from its counts, as an array of doubles."""
    get = {name: counts.getField(name).cast("double") for name in COUNTS}
    n_words, letters, n_lines = [F.greatest(get[name], F.lit(1.0)) for name in ("n_words", "word_chars", "n_lines")]
    return F.array(F.log1p(get["n_words"]), get["word_chars"] / n_words, get["n_symbols"] / n_words,
                   get["n_dup_lines"] / n_lines, get["n_repeat_words"] / n_words, get["n_distinct_words"] / n_words,
                   get["n_capitals"] / letters, get["n_marks"] / n_words, get["n_digits"] / letters,
                   get["n_words"] / n_lines)


def text_features(text: Column) -> Column:
    """The features of a text column; null texts count as empty."""
    return quality_features(statistics(text))


def fit_quality(labelled: DataFrame, key: str = "doc_id", features: str = "features", label: str = "label",
                rows: int = TRAINING_ROWS) -> AdditiveModel:
    """Fit on at most ``rows`` rows; rows without a label or features are left out."""
    usable = labelled.where(F.col(label).isNotNull() & F.col(features).isNotNull())
    # Hashes up to this share hold a little more than the wanted rows, so that few leave each task.
    share = min(1.0, (1.2 * rows + 100) / max(usable.count(), 1))
    draw = F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(1 << 40))
    sample = usable.select(draw.alias("draw"), key, F.col(label).cast("double").alias("label"),
                           F.col(features).alias("features")).where(F.col("draw") <= int(share * (1 << 40))
                                                                    ).orderBy("draw", key, "label").limit(rows).toPandas()
    width = len(sample["features"].iloc[0]) if len(sample) else 0
    return fit(np.array(sample["features"].tolist(), float).reshape(len(sample), width), sample["label"].to_numpy(float))


def score_with(model: AdditiveModel, features: Column) -> Column:
    """The model's probability of label 1 for an array of features."""

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        width = len(model.edges)
        values = column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)[:, :width]
        return pa.array(model.scores(values))

    return score(features)
