"""The tree of shared beginnings of conversations, and what storing each once would save.

Conversations are sorted by their turns and dealt to shards as ranges of that
order. A shard writes its part of the tree as balanced parentheses: a node
opens, then its children, then it closes. The parenthesis that closes a node is
found by the running excess of opened nodes, with the least excess of each
block and of pairs of blocks above them. It delimits the node's subtree, so
that sums over subtrees are differences of running totals, and leaves are
counted as pairs "()".

Nodes that hold a shard's first or last conversation may go on in the
neighbouring shards. These paths, the shard's spines, are merged in the same
way with those of other shards, carrying what already hangs from each node.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm.rows import small
from ledgerspark.session import materialize

SHARD_TURNS = 500_000
"""Turns of a shard, about 300 bytes of memory each; a shard holds at least ``SHARD_ROWS`` conversations."""
SHARD_ROWS = 16
BLOCK = 64

NODE = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes", "ends"]
_ROWS = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_bytes long, "
         "ends array<long>, ref long, parent_ref long, path array<long>, sizes array<long>, held array<long>")
_NONE = np.iinfo(np.int64).max


class Paths(NamedTuple):
    """Sorted paths: row i has ``lengths[i]`` turns, each with two hashes and its text's size, one row after the other.

    ``held`` has five numbers for the root and each turn of every row: the
    conversations, least id, children, leaves and saved bytes that hang there.
    """

    lengths: np.ndarray
    hashes: np.ndarray
    sizes: np.ndarray
    held: np.ndarray


def find_closes(steps: np.ndarray) -> np.ndarray:
    """Where each opening parenthesis (1) among ``steps`` is closed (-1), in order of the openings."""
    excess = np.cumsum(steps, dtype=np.int64)
    blocks = -(-len(steps) // BLOCK)
    padded = np.full(blocks * BLOCK, _NONE)
    padded[:len(steps)] = excess
    levels = [padded.reshape(blocks, BLOCK).min(axis=1)]
    while len(levels[-1]) > 1:
        below = np.append(levels[-1], _NONE) if len(levels[-1]) % 2 else levels[-1]
        levels[-1] = below
        levels.append(below.reshape(-1, 2).min(axis=1))
    opens = np.flatnonzero(steps > 0)
    wanted, closes = excess[opens] - 1, np.full(len(opens), -1)

    def scan(which: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Look from place ``first`` to the end of its block; return the openings left without a close."""
        while len(which):
            hit = padded[first] == wanted[which]
            closes[which[hit]] = first[hit]
            first = first + 1
            more = ~hit & (first % BLOCK > 0)
            beyond.append(which[~hit & ~more])
            which, first = which[more], first[more]

    beyond: list[np.ndarray] = []
    inside = (opens + 1) % BLOCK > 0
    scan(np.flatnonzero(inside), opens[inside] + 1)
    which = np.concatenate([np.flatnonzero(~inside), *beyond])
    node, reached = opens[which] // BLOCK, []
    for level, least in enumerate(levels):
        # A left half looks at the right one beside it; failing that, both look from the level above.
        right = node % 2 == 0
        right[right] = least[np.minimum(node[right] + 1, len(least) - 1)] <= wanted[which[right]]
        right &= node + 1 < len(least)
        reached.append((which[right], node[right] + 1))
        which, node = which[~right], node[~right] // 2
    which, node = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for level in range(len(levels) - 1, -1, -1):
        which, node = np.append(which, reached[level][0]), np.append(node, reached[level][1])
        if level:
            node = 2 * node
            node += levels[level - 1][node] > wanted[which]
    scan(which, node * BLOCK)
    return closes


def range_minima(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The least of ``values[first:last]`` for each pair, none of them empty."""
    out, width, table = np.empty(len(first), np.int64), 1, values
    power = np.frexp(last - first)[1] - 1
    while True:
        here = power == width.bit_length() - 1
        out[here] = np.minimum(table[first[here]], table[last[here] - width])
        if 2 * width > len(values):
            return out
        table = np.minimum(table[:-width], table[width:])
        width *= 2


class Tree(NamedTuple):
    """Nodes in the order in which they open; node 0 is the root."""

    depth: np.ndarray
    parent: np.ndarray
    first_row: np.ndarray
    last_row: np.ndarray
    n_convs: np.ndarray
    least: np.ndarray
    children: np.ndarray
    leaves: np.ndarray
    saved: np.ndarray
    at: np.ndarray


def build_tree(paths: Paths) -> Tree:
    """The tree of sorted paths with its sums; ``at`` names the node of the root and each turn of every row."""
    lengths = paths.lengths
    starts = np.cumsum(lengths) - lengths
    row = np.repeat(np.arange(len(lengths)), lengths)
    turn = np.arange(len(row)) - starts[row]
    above = np.where((row > 0) & (turn < lengths[row - 1]), starts[row - 1] + turn, -1)
    apart = (above < 0) | (paths.hashes != paths.hashes[above]).any(axis=1)
    # From the first turn that differs from the row before, all turns are new nodes.
    places = np.append(np.flatnonzero(apart), len(row))
    shared = np.minimum(places[np.searchsorted(places, starts)] - starts, lengths)
    new = turn >= shared[row]
    counts = np.stack([np.concatenate([[0], lengths]) - np.append(shared, 0), np.append(lengths - shared, 1)], axis=1)
    steps = np.concatenate([[1], np.repeat(np.tile([-1, 1], len(counts)), counts.ravel())[:-1], [-1]])
    closes = find_closes(steps)
    opens = np.flatnonzero(steps > 0)
    nodes = np.arange(len(opens))
    end = nodes + (closes - opens + 1) // 2
    depth = np.concatenate([[0], turn[new] + 1])
    by_depth = np.argsort(depth, kind="stable")
    keys = depth[by_depth] * len(nodes) + by_depth
    parent = by_depth[np.maximum(np.searchsorted(keys, (depth - 1) * len(nodes) + nodes) - 1, 0)]
    # Old nodes are found above: the last node of each depth that opened so far.
    at = np.zeros(len(row) + len(lengths), np.int64)
    spot = np.arange(len(row)) + row + 1
    at_keys = (turn + 1) * len(nodes) + np.cumsum(new)
    at[spot] = by_depth[np.searchsorted(keys, at_keys, "right") - 1]

    def gather(column: int) -> np.ndarray:
        total = np.zeros(len(nodes), np.int64)
        np.add.at(total, at, paths.held[:, column])
        return total

    def below(values: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(values)])
        return total[end] - total[nodes]

    n_convs = below(gather(0))
    least = np.full(len(nodes), _NONE)
    np.minimum.at(least, at, paths.held[:, 1])
    children = gather(2)
    held_children = children.copy()
    np.add.at(children, parent[1:], 1)
    pair = np.append(steps[1:] < 0, False)[opens] & (held_children == 0)
    size = np.concatenate([[0], paths.sizes[new]])
    rows_at = np.concatenate([[0], row[new]])
    # The last row under a node is the one before the next node outside its subtree opens.
    last_row = np.append(rows_at, len(lengths))[end] - 1
    return Tree(depth, parent, rows_at, last_row, n_convs, range_minima(least, nodes, end), children,
                below(gather(3) + pair), below(gather(4) + (n_convs - 1) * size), at)


def _references(hashes: np.ndarray) -> np.ndarray:
    """A name for the root and for each node down one path."""
    digest = xxhash.xxh3_64()
    names = [digest.intdigest()]
    for turn in np.ascontiguousarray(hashes):
        digest.update(turn.tobytes())
        names.append(digest.intdigest())
    return np.array(names, np.uint64).view(np.int64)


def _lists(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), pa.array(values))


def _table(size: int, **columns: pa.Array | np.ndarray) -> pa.RecordBatch:
    """Rows of the shards' common layout; columns that aren't given are null."""
    kinds = {name: pa.list_(pa.int64()) if "array" in kind else pa.int64()
             for name, kind in (column.split() for column in _ROWS.split(", "))}
    return pa.record_batch([pa.array(columns[name]) if isinstance(columns.get(name), np.ndarray)
                            else columns.get(name, pa.nulls(size, kind)) for name, kind in kinds.items()], list(kinds))


def shard_nodes(paths: Paths, ids: np.ndarray | None, whole: bool) -> Iterator[pa.RecordBatch]:
    """Finished nodes of one shard, and its spines unless it is the ``whole`` tree.

    With ``ids``, the rows are conversations, whose ends are listed; without,
    they are spines, and nodes are named so that their ends can be found.
    """
    tree = build_tree(paths)
    rows = len(paths.lengths)
    spine = np.zeros(len(tree.depth), bool) if whole else (tree.first_row == 0) | (tree.last_row == rows - 1)
    spine[0] |= not whole
    bounds = np.concatenate([[0], np.cumsum(paths.lengths)])
    ref = np.zeros(len(spine), np.int64)
    named = range(rows) if ids is None else (0, rows - 1)
    for i in named:
        ref[tree.at[bounds[i] + i:bounds[i + 1] + i + 1]] = _references(paths.hashes[bounds[i]:bounds[i + 1]])
    done = np.flatnonzero(~spine)
    parent = tree.parent[done]
    root, known = done == 0, ~spine[parent]
    columns = {"conv_id": tree.least[done], "depth": tree.depth[done], "n_convs": tree.n_convs[done],
               "n_children": tree.children[done], "n_leaves": tree.leaves[done], "saved_bytes": tree.saved[done],
               "parent_conv_id": pa.array(tree.least[parent], mask=root | ~known),
               "parent_ref": pa.array(ref[parent], mask=root | known)}
    if ids is None:
        columns["ref"] = ref[done]
    else:
        end = tree.at[bounds[1:] + np.arange(rows)]
        counts = np.bincount(end, minlength=len(spine))
        columns["ends"] = _lists(ids[~spine[end]], counts[done])
        open_ends = np.flatnonzero(spine & (counts > 0))
        if len(open_ends):
            yield _table(len(open_ends), ref=ref[open_ends], ends=_lists(ids[spine[end]], counts[open_ends]))
    yield _table(len(done), **columns)
    if whole:
        return
    # What hangs from each spine node: what ended there, and its finished children.
    held = np.zeros((len(spine), 5), np.int64)
    held[:, 1] = _NONE
    for column in (0, 2, 3, 4):
        np.add.at(held[:, column], tree.at, paths.held[:, column])
    np.minimum.at(held[:, 1], tree.at, paths.held[:, 1])
    hanging = done[spine[parent]]
    above = tree.parent[hanging]
    for column, values in ((0, tree.n_convs), (2, np.ones_like(ref)), (3, tree.leaves), (4, tree.saved)):
        np.add.at(held[:, column], above, values[hanging])
    np.minimum.at(held[:, 1], above, tree.least[hanging])
    for i in sorted({0, rows - 1}):
        nodes = tree.at[bounds[i] + i:bounds[i + 1] + i + 1]
        yield _table(1, path=_lists(paths.hashes[bounds[i]:bounds[i + 1]].ravel(), [2 * (len(nodes) - 1)]),
                     sizes=_lists(paths.sizes[bounds[i]:bounds[i + 1]], [len(nodes) - 1]),
                     held=_lists(held[nodes].ravel(), [5 * len(nodes)]))
        # Both spines begin at the root; the second adds nothing to what they share.
        held[nodes] = [0, _NONE, 0, 0, 0]


def _flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False), column.value_lengths().to_numpy(zero_copy_only=False)


def _shards(spines: bool, whole: bool):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by path, then by conversation."""
        waiting: list[pa.RecordBatch] = []

        def shard() -> Iterator[pa.RecordBatch]:
            table = pa.Table.from_batches(waiting)
            hashes, _ = _flat(table.column("path"))
            sizes, lengths = _flat(table.column("sizes"))
            lengths, ids = lengths.astype(np.int64), None
            if spines:
                held = _flat(table.column("held"))[0].reshape(-1, 5)
            else:
                ids = table.column("conv_id").to_numpy()
                held = np.tile([0, _NONE, 0, 0, 0], (len(sizes) + len(lengths), 1))
                ends = np.cumsum(lengths + 1) - 1
                held[ends, 0], held[ends, 1] = 1, ids
            return shard_nodes(Paths(lengths, hashes.reshape(-1, 2), sizes, held), ids, whole)

        turns = rows = 0
        for batch in batches:
            if not len(batch):
                continue
            waiting.append(batch)
            turns += len(batch.column("sizes").flatten())
            rows += len(batch)
            if not whole and turns >= SHARD_TURNS and rows >= SHARD_ROWS:
                yield from shard()
                waiting, turns, rows = [], 0, 0
        if waiting:
            yield from shard()

    return work


def prefix_tree(spark: SparkSession, turns: DataFrame, conversations: DataFrame | None = None, key: str = "conv_id",
                order: str = "turn", content: Sequence[str] = ("role", "text"), text: str = "text") -> DataFrame:
    """One row for each distinct beginning of conversations: the first ``depth`` turns of some of them.

    ``turns`` has one row per turn. Turns are ordered by ``order``, null first,
    then by content; null content counts as empty. ``conversations`` may name
    further keys, whose conversations have no turns. Rows without a key belong to no
    conversation and are left out. Repeated rows are turns of their own. An
    empty table gives no rows.

    ``conv_id`` is the smallest conversation that begins so, ``parent_conv_id``
    that of the node above; ``n_convs``, ``n_children`` and ``n_leaves`` count
    conversations, nodes directly below and nodes without children (itself too).
    ``saved_bytes`` is what storing each turn of the subtree once saves: its
    text's UTF-8 bytes for every conversation but the first. ``ends`` lists the
    conversations that end here. Only hashes and sizes of turns are gathered,
    24 bytes each, so texts of any length do; one conversation is held in
    memory as a whole.
    """
    parts = [F.coalesce(F.col(name).cast("string"), F.lit("")) for name in content]
    turn = F.struct(F.col(order).isNotNull(), F.col(order), *[part.alias(name) for part, name in zip(
        [F.xxhash64(*parts), F.xxhash64(F.lit(1), *parts), F.coalesce(F.octet_length(text), F.lit(0)).cast("long")],
        ["one", "two", "size"])])
    listed = turns.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("conv_id"), turn.alias("turn"))
    if conversations is not None:
        listed = listed.unionByName(conversations.where(F.col(key).isNotNull()).select(
            F.col(key).cast("long").alias("conv_id"), F.lit(None).cast(listed.schema["turn"].dataType).alias("turn")))
    grouped = listed.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    rows = materialize(spark, grouped.select(
        "conv_id", F.flatten(F.transform("turns", lambda t: F.array(t["one"], t["two"]))).alias("path"),
        F.col("turns.size").alias("sizes")), "conversation-paths")

    def level(rows: DataFrame, spines: bool, whole: bool) -> DataFrame:
        keys = ["path"] if spines else ["path", "conv_id"]
        dealt = rows.coalesce(1) if whole else rows.repartitionByRange(*keys)
        return materialize(spark, dealt.sortWithinPartitions(*keys).mapInArrow(_shards(spines, whole), _ROWS), "tree-nodes")

    found = [level(rows, spines=False, whole=False)]
    before = None
    while True:
        spines = found[-1].where("path is not null").select("path", "sizes", "held")
        count, size = spines.agg(F.count("*"), F.coalesce(F.sum(F.size("sizes")), F.lit(0))).first()
        if not count:
            break
        whole = size <= SHARD_TURNS or (before is not None and count >= before)
        found.append(level(spines, spines=True, whole=whole))
        before = count
    first, merged = found[0].where("depth is not null"), found[1:]
    if not merged:
        return first.select(*NODE)
    upper = merged[0]
    for table in merged[1:]:
        upper = upper.unionByName(table)
    upper = upper.where("depth is not null")
    ends = found[0].where("depth is null and ref is not null").groupBy("ref").agg(
        F.sort_array(F.flatten(F.collect_list("ends"))).alias("_ends"))
    upper = materialize(spark, upper.join(ends, "ref", "left").withColumn(
        "ends", F.coalesce("_ends", F.array().cast("array<long>"))).drop("_ends"), "merged-nodes")
    names = small(spark, upper.select(F.col("ref").alias("parent_ref"), F.col("conv_id").alias("_above")), "spine-names")
    nodes = first.unionByName(upper.select(*first.columns)).join(names, "parent_ref", "left")
    return nodes.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "_above")).select(*NODE)
