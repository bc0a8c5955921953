"""Near-duplicate documents by SimHash fingerprints within a few bits.

Each text gets a 64-bit fingerprint of its word shingles. Equal fingerprints
are merged first. Fingerprints within the allowed distance agree on enough
blocks of bits, so each is dealt to the buckets of its block combinations, and
inside a bucket a vantage-point tree finds the exact pairs: fingerprints are
split by their distance to a vantage point, and only the two sides' borders,
as wide as the triangle inequality demands, are compared. A vantage-point tree
over all 64 bits alone would visit most of its branches, since distances
between unrelated fingerprints all lie near 32.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm.rows import field, small, unwrap, wrap
from ledgerspark.llm.text_arrays import LOWER, per_text, text_slices, words
from ledgerspark.session import materialize

HASH_SEED = 42
BUCKET_ROWS = 2_000
"""Unrelated fingerprints that a bucket may hold on average; more fingerprints get finer buckets."""
SPLIT_ROWS = 20_000
"""Larger buckets are cut into parts of about this many rows, compared pair by pair in separate tasks."""
LEAF_ROWS = 256


def simhashes(column: pa.Array, shingle: int) -> np.ndarray:
    """The fingerprint of each text, unsigned.

    A-Z is lower-cased. A bit is 1 if it is set in over half the shingles'
    64-bit hashes, repeats counted. Texts of fewer words than a shingle have
    one of all their words; texts without words have fingerprint 0.
    """
    found = [np.zeros(0, np.uint64)]
    for texts in text_slices(column):
        data, spans = LOWER[texts.data], words(texts)
        sizes = spans.ends - spans.starts
        # The words again, each followed by one space.
        starts = np.cumsum(sizes + 1) - (sizes + 1)
        spaced = np.full(int((sizes + 1).sum()), 32, np.uint8)
        inner = np.ones(len(spaced), bool)
        inner[starts + sizes] = False
        marks = np.zeros(len(data) + 1, np.int8)
        marks[spans.starts] += 1
        marks[spans.ends] -= 1
        spaced[inner] = data[np.cumsum(marks[:-1], dtype=np.int8).astype(bool)]
        counts = np.diff(spans.bounds)
        shingles = np.where(counts > 0, np.maximum(counts - shingle + 1, 1), 0)
        bounds = np.concatenate([[0], np.cumsum(shingles)])
        text_of = np.repeat(np.arange(len(texts)), shingles)
        first = spans.bounds[text_of] + np.arange(bounds[-1]) - bounds[text_of]
        last = np.minimum(first + shingle, spans.bounds[text_of + 1]) - 1
        joined, digest = spaced.tobytes(), xxhash.xxh64_intdigest
        hashes = np.fromiter((digest(joined[a:b], HASH_SEED) for a, b in
                              zip(starts[first].tolist(), (starts[last] + sizes[last]).tolist())), np.uint64, len(first))
        prints = np.zeros(len(texts), np.uint64)
        for bit in range(64):
            ones = per_text((hashes >> np.uint64(bit)) & np.uint64(1), bounds)
            prints |= (2 * ones > shingles).astype(np.uint64) << np.uint64(bit)
        found.append(prints)
    return np.concatenate(found)


def fingerprint(text: Column, shingle: int = 4) -> Column:
    """The SimHash of a text column as a signed long."""

    @F.arrow_udf("long")
    def of(column: pa.Array) -> pa.Array:
        return pa.array(simhashes(column, shingle).view(np.int64))

    return of(text.cast("string"))


def _matches(left: np.ndarray, right: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Places (i, j) of fingerprints within ``bits`` of each other."""
    one, two = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    step = max(1, 2_000_000 // max(len(right), 1))
    for at in range(0, len(left), step):
        i, j = np.nonzero(np.bitwise_count(left[at:at + step, None] ^ right[None, :]) <= bits)
        one.append(i + at)
        two.append(j)
    return np.concatenate(one), np.concatenate(two)


def close_links(points: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between places of ``points`` that connect whatever pairs within ``bits`` connect.

    Everything within ``bits`` of a vantage point is linked to it and needs no
    comparison among itself.
    """
    links: list[tuple[np.ndarray, np.ndarray]] = []
    todo = [np.arange(len(points))]
    while todo:
        here = todo.pop()
        if len(here) <= LEAF_ROWS:
            i, j = _matches(points[here], points[here], bits)
            links.append((here[i[i < j]], here[j[i < j]]))
            continue
        distance = np.bitwise_count(points[here] ^ points[here[0]])
        ball, border = here[distance <= bits], here[(distance > bits) & (distance <= 2 * bits)]
        links.append((np.full(len(ball), here[0]), ball))
        if len(border):
            i, j = _matches(points[border], points[ball], bits)
            _, once = np.unique(i, return_index=True)
            links.append((border[i[once]], ball[j[once]]))
        rest, distance = here[distance > bits], distance[distance > bits].astype(np.int64)
        if not len(rest):
            continue
        middle = int(np.median(distance))
        inner = distance <= middle
        if inner.all():
            middle -= 1
            inner = distance <= middle
        todo += [part for part in (rest[inner], rest[~inner]) if len(part)]
        a, b = rest[inner & (distance > middle - bits)], rest[~inner & (distance <= middle + bits)]
        if len(a) and len(b):
            i, j = _matches(points[a], points[b], bits)
            links.append((a[i], b[j]))
    one = np.concatenate([x for x, _ in links] or [np.zeros(0, np.int64)])
    two = np.concatenate([x for _, x in links] or [np.zeros(0, np.int64)])
    return one[one != two], two[one != two]


def spanning(size: int, one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """For each of ``size`` places the smallest place that the links connect it to."""
    root = np.arange(size)
    while len(one):
        low, high = np.minimum(root[one], root[two]), np.maximum(root[one], root[two])
        np.minimum.at(root, high, low)
        while (root[root] != root).any():
            root = root[root]
        apart = root[one] != root[two]
        one, two = one[apart], two[apart]
    return root


def _bucket_links(bits: int):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by bucket; a bucket may go on in the next batch."""
        kept = [np.zeros(0, np.int64)] * 2

        def link(buckets: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
            cuts = np.flatnonzero(np.diff(buckets, prepend=buckets[:1] - 1, append=buckets[-1:] + 1))
            left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
                if b - a < 2:
                    continue
                points = np.unique(prints[a:b])
                one, two = close_links(points.view(np.uint64), bits)
                if len(one):
                    root = spanning(len(points), one, two)
                    moved = root != np.arange(len(points))
                    left.append(points[moved])
                    right.append(points[root[moved]])
            return pa.record_batch([pa.array(np.concatenate(left)), pa.array(np.concatenate(right))], ["a", "b"])

        for batch in batches:
            buckets = np.concatenate([kept[0], batch.column(0).to_numpy(zero_copy_only=False)])
            prints = np.concatenate([kept[1], batch.column(1).to_numpy(zero_copy_only=False)])
            if not len(buckets):
                continue
            last = int(np.argmax(buckets == buckets[-1]))
            kept = [buckets[last:], prints[last:]]
            if last:
                yield link(buckets[:last], prints[:last])
        if len(kept[0]):
            yield link(*kept)

    return work


def block_masks(count: int, bits: int) -> list[int]:
    """Bit masks of which two fingerprints within ``bits`` agree on at least one.

    The 64 bits are cut into more than ``bits`` blocks; at most ``bits`` blocks
    differ, so some combination of the others is equal. With more fingerprints
    the blocks are finer and the combinations wider. Of each combination only
    as many bits are used as keep the buckets below ``BUCKET_ROWS``, so a few
    large buckets are searched rather than many tiny ones made.
    """
    used = (max(count - 1, 0) // BUCKET_ROWS).bit_length()
    if not used:
        return [0]
    for blocks in range(bits + 1, bits + 5):
        equal = blocks - bits
        if count <= BUCKET_ROWS << (64 * equal // blocks):
            break
    edges = [64 * i // blocks for i in range(blocks + 1)]
    places = [range(edges[i], edges[i + 1]) for i in range(blocks)]
    return [sum(1 << place for place in list(chain(*chosen))[:used]) for chosen in combinations(places, equal)]


def close_fingerprints(spark: SparkSession, prints: DataFrame, bits: int) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``bits`` of each other.

    ``prints`` has distinct longs in column ``print``.
    """
    def signed(mask: int) -> int:
        return mask - (1 << 64) if mask >> 63 else mask

    masks = F.array(*[F.lit(signed(mask)).cast("long") for mask in block_masks(prints.count(), bits)])
    dealt = prints.select("print", F.posexplode(masks).alias("_mask", "_bits")).select(
        "print", F.xxhash64("_mask", F.col("print").bitwiseAND(F.col("_bits"))).alias("bucket"))
    large = dealt.groupBy("bucket").count().where(F.col("count") > SPLIT_ROWS).select(
        "bucket", F.ceil(F.col("count") / SPLIT_ROWS).cast("int").alias("parts"))
    large = small(spark, large, "large-buckets")
    part = F.pmod(F.xxhash64(F.lit(7), "print"), F.col("parts")).cast("int")
    others = F.sequence(F.lit(0), F.col("parts") - 1)
    pairs = F.transform(others, lambda other: F.xxhash64("bucket", F.least(part, other), F.greatest(part, other)))
    split = dealt.join(large, "bucket", "left").select(
        F.explode(F.when(F.col("parts").isNull(), F.array("bucket")).otherwise(pairs)).alias("bucket"), "print")
    sorted_rows = split.repartition("bucket").sortWithinPartitions("bucket")
    return sorted_rows.mapInArrow(_bucket_links(bits), "a long, b long")


def connect(spark: SparkSession, links: DataFrame) -> DataFrame:
    """Each linked ``node`` with the smallest node it is connected to, ``root``; roots are left out.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its smallest neighbour, then its smaller ones.
    """
    stars = materialize(spark, links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
                        .where("node != root").distinct(), "links")
    before = None
    while True:
        both = stars.union(stars.select(F.col("root"), F.col("node"))).toDF("node", "other")
        lowest = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("root"))
        handed = both.where("other > node").join(lowest, "node").select(F.col("other").alias("node"), "root").distinct()
        lowest = handed.groupBy("node").agg(F.min("root").alias("low"))
        lower = handed.join(lowest, "node")
        step = lower.select("node", F.col("low").alias("root")).union(
            lower.where("root != low").select(F.col("root").alias("node"), F.col("low").alias("root"))).distinct()
        stars = materialize(spark, step, "links")
        state = tuple(stars.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(20,0)"))).first())
        if state == before:
            return stars
        before = state


def group_near_duplicates(spark: SparkSession, df: DataFrame, shingle: int = 4, bits: int = 4,
                          text: str = "text", key: str = "doc_id") -> DataFrame:
    """Add ``fingerprint`` (16 hex digits), ``component_id`` and ``first_of_group``.

    Texts are linked if their fingerprints differ in at most ``bits`` bits;
    ``component_id`` is the smallest key that a row is connected to, null if no
    connected row has one. ``first_of_group`` marks one row of each group: that
    of the smallest key, and of the first in the input among equals. Texts
    without words, null ones too, form a group around fingerprint 0.
    """
    rows = wrap(df)
    table = materialize(spark, rows.select(
        "row", fingerprint(field(rows, text), shingle).alias("print"), F.monotonically_increasing_id().alias("_row")),
        "fingerprints")
    named = table.select("print", field(table, key).alias("_key"), "_row")
    prints = materialize(spark, named.groupBy("print").agg(F.min("_key").alias("_key")), "distinct-fingerprints")
    roots = connect(spark, close_fingerprints(spark, prints.select("print"), bits)).withColumnRenamed("node", "print")
    rooted = prints.join(roots, "print", "left").select("print", "_key", F.coalesce("root", "print").alias("root"))
    lowest = rooted.groupBy("root").agg(F.min("_key").alias("component_id"))
    groups = small(spark, rooted.join(lowest, "root").select("print", "root", "component_id"), "groups")
    members = named.join(groups, "print")
    heads = members.where(F.col("_key").eqNullSafe(F.col("component_id"))).groupBy("root").agg(F.min("_row").alias("_row"))
    heads = small(spark, heads.select("_row", F.lit(True).alias("_head")), "group-heads")
    joined = table.join(groups, "print").join(heads, "_row", "left")
    return unwrap(joined.select(
        "row", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id",
        F.coalesce("_head", F.lit(False)).alias("first_of_group")), ["fingerprint", "component_id", "first_of_group"])
