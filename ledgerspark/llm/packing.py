"""Best-fit packing of tokenised documents into sequences of a fixed length.

Only the number of pieces of each length matters to a packing, so it is solved
on that histogram, which has at most one entry per length however many
documents there are. Bin completion starts each sequence from the largest
piece left, lists the fillings of the remaining room that no other filling
dominates, and applies the chosen one as often as the counts allow. The
best-fit solution is the first incumbent; branch and bound then looks for
fewer sequences, leaving a branch once it wastes more than a better solution
could.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm.rows import field, number_rows, unwrap, wrap
from ledgerspark.llm.token_ids import default_tokenizer, token_ids

SEQUENCE_TOKENS = 2048
SEARCH_STEPS = 2_000
"""Fillings that branch and bound tries for a better packing, once the first one is complete."""
CHOICES = 3
"""Fillings kept for one sequence, those of least waste first."""

_FILL_STEPS = 400


class Filling(NamedTuple):
    """Pieces of one sequence as (length, count), used for ``times`` sequences."""

    pieces: tuple[tuple[int, int], ...]
    times: int


def fullest(left: np.ndarray, room: int) -> tuple[int, tuple[int, ...]]:
    """The least waste that pieces left can fill ``room`` with, and such pieces, as large as possible."""
    reached, table, within = 1, [], (1 << (room + 1)) - 1
    for length in np.flatnonzero(left[:room + 1]).tolist():
        copies = min(int(left[length]), room // length)
        # Bit n of ``reached`` tells whether pieces up to this length can add up to n.
        table.append((length, copies, reached))
        taken = 1
        while copies:
            taken = min(taken, copies)
            reached |= reached << (taken * length) & within
            copies, taken = copies - taken, 2 * taken
    total = reached.bit_length() - 1
    waste, chosen = room - total, []
    for length, copies, smaller in reversed(table):
        count = next(count for count in range(min(copies, total // length), -1, -1) if smaller >> (total - count * length) & 1)
        chosen += [length] * count
        total -= count * length
    return waste, tuple(chosen)


def fillings(counts: np.ndarray, largest: int, capacity: int, exact: bool = True) -> list[tuple[tuple[int, int], ...]]:
    """Undominated ways to fill a sequence around its largest piece, least waste first.

    A single piece that fills the room exactly dominates every other filling.
    Otherwise larger pieces are tried first, a filling ends only when nothing
    left fits, and a branch is left when it can't waste less than those kept.
    Where many lengths end this search early, ``exact`` takes the fullest
    sequence from a table of all sums that the pieces can reach.
    """
    room = capacity - largest
    left = counts.copy()
    left[largest] -= 1
    if room == 0 or not left[1:room + 1].any():
        return [((largest, 1),)]
    if left[room]:
        return [tuple(sorted({largest: 1 + (room == largest), room: 1 + (room == largest)}.items()))]
    lengths = np.flatnonzero(left[:room + 1])
    found: list[tuple[int, tuple[int, ...]]] = []
    steps = 0

    def extend(room: int, most: int, chosen: tuple[int, ...]) -> None:
        nonlocal steps
        steps += 1
        at = int(np.searchsorted(lengths, min(room, most), "right")) - 1
        ended = True
        while at >= 0 and (steps < _FILL_STEPS or not found):
            length = int(lengths[at])
            at -= 1
            if left[length] <= chosen.count(length):
                continue
            ended = False
            extend(room - length, length, (*chosen, length))
            if len(found) >= CHOICES and found[CHOICES - 1][0] == 0:
                return
        if ended:
            found.append((room, chosen))
            found.sort(key=lambda x: (x[0], len(x[1])))
            del found[CHOICES:]

    extend(room, room, ())
    if exact and steps >= _FILL_STEPS and found[0][0]:
        best = fullest(left, room)
        if best[0] < found[0][0]:
            found.insert(0, best)
            del found[CHOICES:]
    out = []
    for _, chosen in found:
        pieces = (largest, *chosen)
        out.append(tuple(sorted({length: pieces.count(length) for length in pieces}.items())))
    return out


def _use(counts: np.ndarray, pieces: tuple[tuple[int, int], ...]) -> tuple[np.ndarray, int]:
    times = min(int(counts[length]) // count for length, count in pieces)
    counts = counts.copy()
    for length, count in pieces:
        counts[length] -= times * count
    return counts, times


def least_sequences(counts: np.ndarray, capacity: int) -> int:
    """A bound that no packing can go below.

    Pieces over half a sequence need one each. For any size k, those over
    ``capacity - k`` have no room for pieces of k or more, which must fit into
    the room beside the other large pieces or need sequences of their own.
    """
    tokens = counts * np.arange(len(counts))
    half = capacity // 2
    large = int(counts[half + 1:].sum())
    best = max(large, -(-int(tokens.sum()) // capacity))
    for k in range(1, half + 1):
        beside = slice(half + 1, capacity - k + 1)
        room = int(counts[beside].sum()) * capacity - int(tokens[beside].sum())
        best = max(best, large + max(0, -(-(int(tokens[k:half + 1].sum()) - room) // capacity)))
    return best


def complete_bins(counts: np.ndarray, capacity: int, steps: int = SEARCH_STEPS) -> list[Filling]:
    """Sequences for ``counts[n]`` pieces of n tokens each, as few as the search finds.

    The fullest sequences use up small pieces early, which can cost sequences
    later, so packings with and without them are tried.
    """
    found = _search(counts, capacity, steps, True)
    if sum(filling.times for filling in found) > least_sequences(counts, capacity):
        found = min(found, _search(counts, capacity, steps, False), key=lambda x: sum(filling.times for filling in x))
    return found


def _search(counts: np.ndarray, capacity: int, steps: int, exact: bool) -> list[Filling]:
    total = int((counts * np.arange(len(counts))).sum())
    fewest = least_sequences(counts, capacity)
    best: list[Filling] | None = None
    best_size = 0
    # Depth first: the first descent takes each best fit and gives the incumbent.
    todo: list[tuple[np.ndarray, int, int, tuple | None]] = [(counts, 0, 0, None)]
    while todo and (best is None or (steps > 0 and best_size > fewest)):
        left, used, wasted, path = todo.pop()
        steps -= best is not None
        if best is not None and (wasted > (best_size - 1) * capacity - total or used >= best_size):
            continue
        present = np.flatnonzero(left)
        if not len(present):
            best, best_size = [], used
            while path is not None:
                filling, path = path
                best.append(filling)
            continue
        options = []
        for pieces in fillings(left, int(present[-1]), capacity, exact):
            after, times = _use(left, pieces)
            waste = capacity - sum(length * count for length, count in pieces)
            options.append((after, used + times, wasted + times * waste, (Filling(pieces, times), path)))
        todo += reversed(options)
    return best[::-1]


class Places(NamedTuple):
    """Runs of pieces, sorted by length and rank: where the run starts and what it fills."""

    keys: np.ndarray
    sequences: np.ndarray
    offsets: np.ndarray
    counts: np.ndarray


def _key(length: np.ndarray, rank: np.ndarray) -> np.ndarray:
    return (length.astype(np.int64) << 45) + rank


def place_runs(packing: list[Filling]) -> Places:
    """Which ranks within each length go to which sequence and offset."""
    used: dict[int, int] = {}
    runs, sequence = [], 0
    for pieces, times in packing:
        offset = 0
        for length, count in pieces:
            rank = used.get(length, 0)
            runs.append((_key(np.int64(length), rank), sequence, offset, count))
            used[length] = rank + times * count
            offset += length * count
        sequence += times
    runs = np.array(sorted(runs), np.int64).reshape(-1, 4)
    return Places(*runs.T)


def _place(runs: Places):
    def work(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        length = lengths.to_numpy(zero_copy_only=False)
        key = _key(length, ranks.to_numpy(zero_copy_only=False))
        run = np.searchsorted(runs.keys, key, "right") - 1
        place = key - runs.keys[run]
        sequence = runs.sequences[run] + place // runs.counts[run]
        offset = runs.offsets[run] + place % runs.counts[run] * length
        return pa.StructArray.from_arrays([pa.array(sequence), pa.array(offset)], ["sequence_id", "offset"])

    return work


def pack_documents(spark: SparkSession, df: DataFrame, tokenizer_path: str | None = None,
                   capacity: int = SEQUENCE_TOKENS, end: int = 0, text: str = "text") -> DataFrame:
    """One row per piece of a document with its place in a training sequence.

    A document is its token ids and then ``end``; null and empty texts are
    ``end`` alone. Only documents longer than ``capacity`` are cut, into full
    pieces after a shorter first one. The text column gives way to ``piece``,
    ``start`` (ids before the piece in its document), ``length``, ``tokens``
    (little-endian unsigned 32-bit ids), ``sequence_id`` and ``offset``. Every
    row is packed, repeated ones too; an empty table gives an empty result.
    """
    rows = wrap(df)
    ids = token_ids(field(rows, text), tokenizer_path or default_tokenizer(), end)
    rows = rows.select(ids.alias("_ids"), F.col("row").dropFields(text).alias("row"))
    size = (F.octet_length("_ids") / 4).cast("int")
    first = F.pmod(size - 1, F.lit(capacity)) + 1
    pieces = rows.select("row", "_ids", size.alias("_size"), first.alias("_first")).select(
        "row", "_ids", "_first", F.explode(F.sequence(F.lit(0), ((F.col("_size") - F.col("_first")) / capacity).cast("int"))).alias("piece"))
    start = F.when(F.col("piece") == 0, 0).otherwise(F.col("_first") + (F.col("piece") - 1) * capacity)
    length = F.when(F.col("piece") == 0, F.col("_first")).otherwise(capacity)
    cut = pieces.select("row", "piece", start.cast("long").alias("start"), length.cast("long").alias("length"),
                        F.substring("_ids", start * 4 + 1, length * 4).alias("tokens"))
    numbered = number_rows(spark, cut, ["length"])
    counts = np.zeros(capacity + 1, np.int64)
    for found in numbered.groupBy("length").count().toLocalIterator():
        counts[found["length"]] = found["count"]
    place = F.arrow_udf(_place(place_runs(complete_bins(counts, capacity))), "sequence_id long, offset long")
    placed = numbered.withColumn("_place", place("length", "rank"))
    return unwrap(placed.select("row", "piece", "start", "length", "tokens", "_place.sequence_id", "_place.offset"),
                  ["piece", "start", "length", "tokens", "sequence_id", "offset"])
