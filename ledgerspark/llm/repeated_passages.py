"""Passages that an earlier document has already, found with suffix arrays.

Comparing all texts in one suffix array would need one huge machine, so
passages are first dealt to shards in such a way that equal strings meet:

1. Every string of ``length`` bytes is named by the run of ``GRAM`` bytes in it
   with the least hash, its anchor, which many neighbouring strings share.
2. Anchors that two documents share give away the passages worth comparing.
   An anchor belongs to the first document that has it, and a passage goes to
   the shard of the document that its anchors belong to.
3. Each shard sorts the suffixes of its passages by Larsson and Sadakane's
   doubling, takes the common prefixes of neighbours by Kasai's rule and so
   learns the smallest document that has each string. Groups of passages too
   long for one suffix array get several, which are merged by binary search.

Passages of one document that too many others vary are dealt again, by anchor,
and those around one frequent anchor string by string.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm.rows import field, same, small, unwrap, wrap
from ledgerspark.llm.text_arrays import Texts, mix, text_slices
from ledgerspark.session import materialize

LENGTH = 50
GRAM = 20
BUCKET_BYTES = 8_000_000
"""Text whose anchors, one in about 16 bytes, are compared in one task."""
SLICE_BYTES = 250_000
PART_ANCHORS = 200_000
"""Anchors that a task gathers before it deals or compares them, with about 150 bytes of memory each."""
SHARD_BYTES = 500_000
"""Passages sorted in one suffix array, with about 120 bytes of memory each byte."""
GROUP_BYTES = 3_000_000
"""Passages of one group that a task merges; larger groups are dealt again in smaller ones."""

_LAST = np.iinfo(np.int64).max
_PLACE = np.uint64((1 << 31) - 1)
_MIX = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]


def _eights(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on, as one number that sorts like them; zeros follow the end."""
    padded = np.zeros(len(data) + 8, np.uint8)
    padded[:len(data)] = data
    return np.ndarray((len(data) + 1,), ">u8", padded.data, strides=(1,))[:len(data)].astype(np.uint64)


def anchors(texts: Texts, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of successive strings with the same anchor: its hash, the text, the first string's place there, their number."""
    data, offsets = texts
    none = np.zeros(0, np.int64)
    ends = offsets[1:] - length + 1
    long = ends > offsets[:-1]
    if not long.any():
        return none.astype(np.uint64), none, none, none
    eights = _eights(data)
    size = len(data) - GRAM + 1
    hashes = mix(eights[:size] * _MIX[0] + eights[8:size + 8] * _MIX[1] + eights[GRAM - 8:size + GRAM - 8] * _MIX[2])
    # The place makes the last of equal hashes the least.
    least = (hashes & ~_PLACE) | (_PLACE - np.arange(size, dtype=np.uint64))
    width, window = 1, length - GRAM + 1
    while 2 * width <= window:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < window:
        least = np.minimum(least[:width - window], least[window - width:])
    inside = np.zeros(len(data) + 1, np.int8)
    inside[offsets[:-1][long]] += 1
    inside[ends[long]] -= 1
    places = np.flatnonzero(np.cumsum(inside, dtype=np.int8))
    found = hashes[(_PLACE - (least[places] & _PLACE)).astype(np.int64)]
    first = np.flatnonzero(np.append(True, (found[1:] != found[:-1]) | (np.diff(places) > 1)))
    counts = np.diff(np.append(first, len(places)))
    text = np.searchsorted(offsets, places[first], "right") - 1
    # The least hashes are all small; mixed again they spread evenly.
    return mix(found[first] + _MIX[0]), text, places[first] - offsets[text], counts


def _blob(values: np.ndarray, kind: str) -> bytes:
    return np.ascontiguousarray(values.astype(kind)).tobytes()


def _numbers(rows: list[bytes], kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(rows), kind)


def _deal_anchors(length: int, buckets: int):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Anchors by ranges of their hash, in parts of the input; each part's documents in a row of their own."""
        part, names = TaskContext.get().partitionId() << 18, ["bucket", "part", "hashes", "docs", "starts", "counts"]
        keys, prints, held = [], [], []

        def rows() -> Iterator[pa.RecordBatch]:
            yield pa.record_batch([[part % buckets], [part], pa.array([None], pa.binary()), [_blob(np.concatenate(keys), "<i8")],
                                   [_blob(np.concatenate(prints), "<i8")], pa.array([None], pa.binary())], names)
            hashes, docs, starts, counts = map(np.concatenate, zip(*held))
            bucket = (((hashes >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            found, first = np.unique(bucket[order], return_index=True)
            for number, chosen in zip(found.tolist(), np.split(order, first[1:])):
                yield pa.record_batch([[number], [part], [_blob(hashes[chosen] & np.uint64(0xFFFFFFFF), "<u4")], *[
                    [_blob(values[chosen], "<u4")] for values in (docs, starts, counts)]], names)

        docs = waiting = 0
        for batch in batches:
            at = 0
            for texts in text_slices(batch.column(2), SLICE_BYTES):
                hashes, text, starts, counts = anchors(texts, length)
                held.append((hashes, text + docs, starts, counts))
                keys.append(batch.column(0).slice(at, len(texts)).to_numpy())
                prints.append(batch.column(1).slice(at, len(texts)).to_numpy())
                at, docs, waiting = at + len(texts), docs + len(texts), waiting + len(hashes)
                if waiting >= PART_ANCHORS or docs >= PART_ANCHORS:
                    yield from rows()
                    part, docs, waiting = part + 1, 0, 0
                    keys, prints, held = [], [], []
        if docs:
            yield from rows()

    return work


def _share_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Anchors of more than one document, each with the first document that has it, back by parts of the input.

    Rows come by bucket and part. Only anchors that one document has so far wait
    in memory; of the others their first document is kept.
    """
    names = ["part", "docs", "starts", "counts", "homes"]
    known, homes = np.zeros(0, np.uint32), np.zeros(0, np.int64)
    lone = [np.zeros(0, np.uint32), np.zeros(0, np.int64), *[np.zeros(0, np.uint32)] * 2]
    waiting, size, current = [], 0, None

    def share() -> Iterator[pa.RecordBatch]:
        nonlocal known, homes, lone, waiting, size
        hashes, docs, starts, counts = (np.concatenate(parts) for parts in zip(lone, *waiting))
        waiting, size = [], 0
        order = np.argsort(hashes, kind="stable")
        hashes, docs, starts, counts = hashes[order], docs[order], starts[order], counts[order]
        first = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1]))
        at = np.minimum(np.searchsorted(known, hashes[first]), max(len(known) - 1, 0))
        old = known[at] == hashes[first] if len(known) else np.zeros(len(first), bool)
        home = docs[first]
        home[old] = homes[at[old]]
        shared = old | (np.minimum.reduceat(docs, first) != np.maximum.reduceat(docs, first))
        fresh = shared & ~old
        known, homes = np.concatenate([known, hashes[first[fresh]]]), np.concatenate([homes, home[fresh]])
        order = np.argsort(known)
        known, homes = known[order], homes[order]
        group = np.cumsum(np.bincount(first, minlength=len(hashes))) - 1
        out = shared[group]
        lone = [values[~out] for values in (hashes, docs, starts, counts)]
        group, docs, starts, counts = group[out], docs[out], starts[out], counts[out]
        order = np.argsort(docs, kind="stable")
        parts, first = np.unique(docs[order] >> 24, return_index=True)
        for part, chosen in zip(parts.tolist(), np.split(order, first[1:])):
            yield pa.record_batch([[part], [_blob(docs[chosen] & 0xFFFFFF, "<u4")], [_blob(starts[chosen], "<u4")],
                                   [_blob(counts[chosen], "<u4")], [_blob(home[group[chosen]], "<i8")]], names)

    for batch in batches:
        for bucket, part, hashes, docs, starts, counts in zip(*(column.to_pylist() for column in batch.columns)):
            if hashes is None:
                yield pa.record_batch([[part], [docs], [starts], *[pa.array([None], pa.binary())] * 2], names)
                continue
            if bucket != current or size >= PART_ANCHORS:
                if size:
                    yield from share()
                if bucket != current:
                    known, homes = known[:0], homes[:0]
                    lone = [values[:0] for values in lone]
                current = bucket
            waiting.append((np.frombuffer(hashes, "<u4"), np.frombuffer(docs, "<u4") + np.int64(part << 24),
                            np.frombuffer(starts, "<u4"), np.frombuffer(counts, "<u4")))
            size += len(waiting[-1][0])
    if size:
        yield from share()


def _join_runs(length: int):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each document's passages: successive strings whose anchors belong to the same document."""
        current, rows = None, []

        def passages() -> pa.RecordBatch:
            table = next(row for row in rows if row[3] is None)
            keys, prints = np.frombuffer(table[1], "<i8"), np.frombuffer(table[2], "<i8")
            found = [row for row in rows if row[3] is not None]
            docs, starts, counts = (_numbers([row[i] for row in found], "<u4").astype(np.int64) for i in (1, 2, 3))
            homes = _numbers([row[4] for row in found], "<i8")
            order = np.lexsort([starts, docs])
            docs, starts, counts, homes = docs[order], starts[order], counts[order], homes[order]
            ends = starts + counts
            first = np.flatnonzero(np.append(True, (docs[1:] != docs[:-1]) | (starts[1:] != ends[:-1]) | (
                homes[1:] != homes[:-1]))[:len(docs)])
            last = np.append(first[1:], len(docs))[:len(first)] - 1
            docs, runs = np.unique(docs[first], return_counts=True)
            spans = pa.StructArray.from_arrays([pa.array(values) for values in (
                homes[first], starts[first], ends[last] - starts[first] + length - 1)], ["home", "start", "size"])
            bounds = pa.array(np.concatenate([[0], np.cumsum(runs)]), pa.int32())
            return pa.record_batch([pa.array(keys[docs]), pa.array(prints[docs]), pa.ListArray.from_arrays(bounds, spans)],
                                   ["_key", "_print", "spans"])

        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                if row[0] != current and rows:
                    yield passages()
                    rows = []
                current = row[0]
                rows.append(row)
        if rows:
            yield passages()

    return work


def _deal_again(length: int, singly: bool):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Passages cut where the anchor changes, or into single strings, each with a group of its own name."""
        for batch in batches:
            passages = batch.column(1).to_pylist()
            for row, passage in enumerate(passages):
                data = np.frombuffer(passage, np.uint8)
                if singly:
                    starts, sizes = np.arange(len(data) - length + 1), np.full(len(data) - length + 1, length)
                    eights, groups = _eights(data), np.zeros(len(starts), np.uint64)
                    for at in [*range(0, length - 8, 8), length - 8]:
                        groups = mix(groups * _MIX[0] + eights[at:at + len(starts)])
                else:
                    groups, _, starts, counts = anchors(Texts(data, np.array([0, len(data)])), length)
                    sizes = counts + length - 1
                others = [pa.array([column[row].as_py()] * len(starts), pa.int64()) for column in batch.columns[2:4]]
                parts = [passage[a:a + b] for a, b in zip(starts.tolist(), sizes.tolist())]
                yield pa.record_batch([pa.array(groups.view(np.int64)), pa.array(parts, pa.binary()), *others,
                                       pa.array(starts + batch.column(4)[row].as_py())],
                                      ["home", "passage", "_key", "_print", "start"])

    return work


def sort_suffixes(data: np.ndarray) -> np.ndarray:
    """The places of ``data`` in the order of the suffixes that start there.

    Ranks by the first bytes are refined by the ranks of the suffixes as
    many bytes on; only suffixes that still share a rank are sorted again, and
    the sorted length doubles each time.
    """
    size = len(data)
    # Where the data holds zeros, a suffix that ends could not be told from one that goes on with them.
    values, step = (data, 1) if (data == 0).any() else (_eights(data), 8)
    order = np.argsort(values, kind="stable")
    starts = np.flatnonzero(np.append(True, np.diff(values[order]) != 0))
    # A suffix's rank is the place in ``order`` where its group starts.
    rank = np.full(size + 1, -1)
    rank[order] = np.repeat(starts, np.diff(np.append(starts, size)))
    bits, places = int(size + 1).bit_length(), _shared_places(rank[order], np.arange(size))
    while len(places):
        suffixes = order[places]
        own, next_rank = rank[suffixes], rank[np.minimum(suffixes + step, size)] + 1
        if 3 * bits <= 63:
            moved = np.sort(own << (2 * bits) | next_rank << bits | np.arange(len(places))) & ((1 << bits) - 1)
        else:
            moved = np.lexsort([next_rank, own])
        suffixes, own, next_rank = suffixes[moved], own[moved], next_rank[moved]
        order[places] = suffixes
        starts = np.flatnonzero(np.append(True, (own[1:] != own[:-1]) | (next_rank[1:] != next_rank[:-1])))
        ranks = np.repeat(places[starts], np.diff(np.append(starts, len(places))))
        rank[suffixes] = ranks
        places = _shared_places(ranks, places)
        step *= 2
    return order


def _shared_places(ranks: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The places whose rank a neighbour has too."""
    equal = np.zeros(len(ranks) + 1, bool)
    equal[1:-1] = ranks[1:] == ranks[:-1]
    return places[equal[1:] | equal[:-1]]


def common_prefixes(data: np.ndarray, order: np.ndarray) -> np.ndarray:
    """How many bytes each suffix in ``order`` shares with the one before it.

    By Kasai's rule a suffix shares one byte less than the suffix a byte
    earlier if the byte before it equals that before its neighbour. Only the others are compared.
    """
    size = len(data)
    before = np.full(size, -1)
    before[order[1:]] = order[:-1]
    places = np.arange(size)
    compared = (before <= 0) | (places == 0)
    compared |= data[places - 1] != data[np.maximum(before, 0) - 1]
    heads = np.flatnonzero(compared)
    shared = np.zeros(len(heads), np.int64)
    padded = np.zeros(size + 8, np.uint8)
    padded[:size] = data
    eights = np.ndarray((size + 1,), "<u8", padded.data, strides=(1,))
    todo = np.flatnonzero(before[heads] >= 0)
    one, two = heads[todo], before[heads[todo]]
    while len(todo):
        differ = eights[one] ^ eights[two]
        lowest = differ & (~differ + np.uint64(1))
        equal = np.where(differ == 0, 8, (np.frexp(lowest.astype(np.float64))[1] - 1) // 8)
        # Zeros behind the end are no bytes of a suffix.
        equal = np.minimum(equal, size - np.maximum(one, two))
        shared[todo] += equal
        more = (equal == 8) & (np.maximum(one, two) + 8 < size)
        todo, one, two = todo[more], one[more] + 8, two[more] + 8
    run = np.cumsum(compared) - 1
    return (shared[run] - (places - heads[run]))[order]


class Shard:
    """Distinct strings of some passages in order, each with the smallest key that has it."""

    def __init__(self, passages: list[bytes], keys: np.ndarray, length: int):
        self.sizes = np.fromiter(map(len, passages), np.int64, len(passages))
        self.data = np.frombuffer(b"".join(passages), np.uint8)
        self.length = length
        self.keys = np.repeat(keys, self.sizes)
        ends = np.cumsum(self.sizes)
        whole = np.arange(len(self.data)) + length <= np.repeat(ends, self.sizes)
        order = sort_suffixes(self.data)
        group = np.cumsum(common_prefixes(self.data, order) < length)
        order, group = order[whole[order]], group[whole[order]]
        self.first = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
        self.order, self.counts = order, np.diff(np.append(self.first, len(order)))
        self.least = np.minimum.reduceat(self.keys[order], self.first)

    def strings(self) -> np.ndarray:
        """The distinct strings, in order."""
        windows = np.lib.stride_tricks.sliding_window_view(self.data, self.length)
        return np.ascontiguousarray(windows[self.order[self.first]]).view(f"S{self.length}").ravel()

    def merge(self, other: Shard) -> None:
        """Look up the strings of ``other`` among these; both learn the smaller key of those they share."""
        here, there = self.strings(), other.strings()
        at = np.minimum(np.searchsorted(here, there), len(here) - 1)
        equal = np.flatnonzero(here[at] == there)
        least = np.minimum(self.least[at[equal]], other.least[equal])
        self.least[at[equal]], other.least[equal] = least, least

    def repeats(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Runs of bytes covered by strings that a smaller key has: their passages, and start and end in them."""
        places = self.order[np.repeat(self.least, self.counts) < self.keys[self.order]]
        edges = np.zeros(len(self.data) + 1, np.int64)
        np.add.at(edges, places, 1)
        np.add.at(edges, places + self.length, -1)
        covered = np.cumsum(edges[:-1]) > 0
        starts = np.cumsum(self.sizes) - self.sizes
        opens = covered & ~np.append(False, covered[:-1])
        opens[starts] |= covered[starts]
        closes = covered & ~np.append(covered[1:], False)
        closes[starts[1:] - 1] |= covered[starts[1:] - 1]
        opens, closes = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        passage = np.searchsorted(starts, opens, "right") - 1
        return passage, opens - starts[passage], closes - starts[passage]


def _find_repeats(length: int):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come by group; small groups share a suffix array, large ones have several."""
        held: list[tuple] = []
        size = 0

        def found() -> pa.RecordBatch:
            cuts, total = [0], 0
            for i, row in enumerate(held):
                if total and total + len(row[1]) > SHARD_BYTES:
                    cuts.append(i)
                    total = 0
                total += len(row[1])
            shards = [Shard([row[1] for row in held[a:b]], np.array([row[2] for row in held[a:b]]), length)
                      for a, b in zip(cuts, [*cuts[1:], len(held)])]
            for i, shard in enumerate(shards):
                for other in shards[:i]:
                    shard.merge(other)
            passages, starts, ends = (np.concatenate(parts) for parts in zip(*(
                (passage + at, start, end) for at, (passage, start, end) in zip(cuts, (shard.repeats() for shard in shards)))))
            bounds = pa.array(np.searchsorted(passages, np.arange(len(held) + 1)), pa.int32())
            spans = pa.StructArray.from_arrays([pa.array(starts), pa.array(ends)], ["start", "end"])
            return pa.record_batch([pa.array([row[i] for row in held], pa.int64()) for i in (0, 3, 4, 2, 5)] + [
                pa.ListArray.from_arrays(bounds, spans)], ["home", "one", "two", "first", "last", "spans"])

        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                if held and row[0] != held[-1][0] and size + len(row[1]) > SHARD_BYTES:
                    yield found()
                    held, size = [], 0
                held.append(row)
                size += len(row[1])
        if held:
            yield found()

    return work


def _joined(column: pa.Array) -> pa.Array:
    counts = column.value_lengths().to_numpy(zero_copy_only=False)
    spans = column.flatten()
    starts, ends = (spans.field(i).to_numpy() for i in (0, 1))
    row = np.repeat(np.arange(len(counts)), counts)
    # Rows are laid out one after the other, with room between them.
    room = int(ends.max()) + 2 if len(ends) else 0
    reach = np.maximum.accumulate(ends + row * room) if len(ends) else ends
    first = np.flatnonzero(np.append(True, starts[1:] + row[1:] * room > reach[:-1])[:len(starts)])
    last = np.append(first[1:], len(starts))[:len(first)] - 1
    bounds = np.searchsorted(row[first], np.arange(len(counts) + 1))
    merged = pa.StructArray.from_arrays([pa.array(starts[first]), pa.array(reach[last] - row[first] * room)],
                                        ["start", "end"])
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), merged)


def joined_spans(spans: Column) -> Column:
    """Sorted lists of spans with those that touch or overlap made one."""
    return F.arrow_udf(_joined, "array<struct<start: long, end: long>>")(spans)


def without_spans(text: Column, spans: Column) -> Column:
    """The UTF-8 bytes of a text that lie outside sorted ``spans``."""
    data = F.coalesce(text, F.lit("")).cast("binary")
    ends = F.concat(F.array(F.lit(0).cast("long")), F.transform(spans, lambda span: span["end"]))
    starts = F.concat(F.transform(spans, lambda span: span["start"]), F.array(F.octet_length(data).cast("long")))
    kept = F.zip_with(ends, starts, lambda a, b: F.substring(data, (a + 1).cast("int"), (b - a).cast("int")))
    return F.when(F.size(spans) == 0, data).otherwise(
        F.aggregate(kept, F.lit(b""), lambda whole, part: F.concat(whole, part)))


def repeated_passages(spark: SparkSession, df: DataFrame, length: int = LENGTH, text: str = "text",
                      key: str = "doc_id") -> DataFrame:
    """Add ``repeated``: the byte spans of each text that strings of ``length`` bytes cover which a smaller key has too.

    Spans are sorted and don't touch; ``without_spans`` removes them. Strings
    lie within one text, may overlap and are judged on the texts as given.
    Null texts count as empty. Keys are whole numbers; null ones come last and,
    like rows of equal keys, take nothing from each other. An empty table gives
    no rows. ``length`` is at least 28. Long texts take memory of about 60 times
    their size where their anchors are found.
    """
    rows = wrap(df)
    ordered = F.coalesce(field(rows, key).cast("long"), F.lit(_LAST))
    content = F.coalesce(field(rows, text).cast("string"), F.lit(""))
    texts = rows.select(ordered.alias("_key"), F.xxhash64(content).alias("_print"), content.alias("text"))
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = total // BUCKET_BYTES + 1
    dealt = texts.mapInArrow(_deal_anchors(length, buckets), "bucket long, part long, hashes binary, docs binary, "
                                                             "starts binary, counts binary")
    shared = dealt.repartition(buckets, "bucket").sortWithinPartitions("bucket", "part").mapInArrow(
        _share_anchors, "part long, docs binary, starts binary, counts binary, homes binary")
    runs = shared.repartition(buckets, "part").sortWithinPartitions("part").mapInArrow(
        _join_runs(length), "_key long, _print long, spans array<struct<home: long, start: long, size: long>>")
    wanted = small(spark, runs.dropDuplicates(["_key", "_print"]), "passage-places")
    data = F.col("text").cast("binary")
    passages = texts.join(wanted, ["_key", "_print"]).select("_key", "_print", F.explode(F.transform("spans", lambda span: F.struct(
        span["home"].alias("home"), span["start"].alias("start"),
        F.substring(data, (span["start"] + 1).cast("int"), span["size"].cast("int")).alias("passage")))).alias("p")).select(
        "p.home", "p.passage", "_key", "_print", "p.start")
    table = materialize(spark, passages, "passages")

    def distinct(table: DataFrame) -> DataFrame:
        return table.groupBy("home", "passage").agg(F.min("_key").alias("first"), F.max("_key").alias("last"))

    for singly in (False, True):
        large = distinct(table).groupBy("home").agg(F.sum(F.octet_length("passage")).alias("size")).where(
            F.col("size") > GROUP_BYTES).select("home")
        large = small(spark, large, "large-groups")
        if large.isEmpty():
            break
        again = table.join(large, "home", "left_semi").select("home", "passage", "_key", "_print", "start").mapInArrow(
            _deal_again(length, singly), table.schema)
        table = materialize(spark, table.join(large, "home", "left_anti").select(*table.columns).unionByName(again), "passages")

    names = [F.xxhash64("passage").alias("one"), F.xxhash64(F.lit(1), "passage").alias("two")]
    found = distinct(table).select("home", "passage", "first", *names, "last").repartition(
        max(buckets, spark.sparkContext.defaultParallelism), "home").sortWithinPartitions("home").mapInArrow(
        _find_repeats(length), "home long, one long, two long, first long, last long, "
                              "spans array<struct<start: long, end: long>>")
    places = table.select("home", *names, "_key", "_print", "start", F.octet_length("passage").cast("long").alias("size"))
    found = small(spark, found.where("first < last or size(spans) > 0").drop("last"), "repeated-strings")
    whole = F.array(F.struct(F.lit(0).cast("long").alias("start"), F.col("size").alias("end")))
    spans = F.transform(F.when(F.col("_key") > F.col("first"), whole).otherwise(F.col("spans")), lambda span: F.struct(
        (span["start"] + F.col("start")).alias("start"), (span["end"] + F.col("start")).alias("end")))
    repeated = places.join(found, ["home", "one", "two"]).select("_key", "_print", spans.alias("spans")).where(
        F.size("spans") > 0).groupBy("_key", "_print").agg(F.sort_array(F.flatten(F.collect_list("spans"))).alias("spans"))
    repeated = small(spark, repeated.select("_key", "_print", joined_spans("spans").alias("_spans")), "repeated-spans")
    named = rows.select("row", ordered.alias("_key"), F.xxhash64(content).alias("_print"))
    joined = named.join(repeated, same(named, repeated, ["_key", "_print"]), "left")
    return unwrap(joined.select("row", F.coalesce("_spans", F.array().cast(repeated.schema["_spans"].dataType)).alias(
        "repeated")), ["repeated"])
