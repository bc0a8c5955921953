"""Which tokens of one vocabulary stand where those of another do, over a whole corpus.

Both tokenizers cut a text into tokens; where tokens of both end at the same
byte, the text is cut into groups. Most groups are one token of each with the
same bytes. These pairs are known beforehand from the vocabularies, so they are
counted in one vector as long as the vocabulary; only the pairs of irregular
groups are counted by a shuffle.

Texts are cut before words where neither tokenizer joins characters, so each
distinct word is aligned once per worker and texts are put together from words.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from ledgerspark.llm.rows import field, unwrap, wrap
from ledgerspark.llm.text_arrays import Texts, per_text, span_hashes, text_slices
from ledgerspark.llm.token_ids import SPLIT_PATTERN
from ledgerspark.session import materialize

CACHED_WORDS = 200_000
"""Words whose alignment a Python worker remembers; beyond, it starts afresh."""
BROADCAST_PAIRS = 4_000_000
"""Most id pairs whose counts are sent to the tasks at once; more are sent in several turns."""

OUTPUTS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]
_COUNTS = 5
_VISIBLE = np.ones(256, bool)
# What may begin white space: ASCII kinds, control characters and the lead bytes of wider spaces.
_VISIBLE[[*range(33), 0xC2, 0xE1, 0xE2, 0xE3]] = False
_VISIBLE_BYTES = _VISIBLE.tolist()


def piece_bytes(piece: str) -> bytes:
    """The bytes that a piece of the second vocabulary stands for."""
    if len(piece) == 6 and piece.startswith("<0x") and piece.endswith(">"):
        return bytes([int(piece[3:5], 16)])
    return piece.replace("▁", " ").encode()


class Aligner:
    """Both tokenizers, what their tokens stand for, and the words aligned so far."""

    def __init__(self, ranks_file: bytes, model_file: bytes):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks_file.splitlines())}
        self.first = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.second = sentencepiece.SentencePieceProcessor(model_proto=model_file)
        self.b_bytes = [piece_bytes(self.second.id_to_piece(i)) for i in range(self.second.get_piece_size())]
        self.a_sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        self.a_sizes[list(ranks.values())] = [len(token) for token in ranks]
        self.b_sizes = np.array([len(token) for token in self.b_bytes])
        # For each first id, a second id with the same bytes, or -1. Pieces for
        # single bytes come first and give way to pieces that write the same bytes.
        self.same = np.full(len(self.a_sizes), -1, np.int64)
        for b, token in enumerate(self.b_bytes):
            if token in ranks:
                self.same[ranks[token]] = b
        # Each token's text with the mark that follows it.
        self.marked = [b"%d%c" % (i, mark) for mark, size in ((b",", len(self.a_sizes)), (b"|", len(self.a_sizes)),
                                                             (b",", len(self.b_bytes)), (b";", len(self.b_bytes)))
                       for i in range(size)]
        self.marked_sizes = np.array([len(text) for text in self.marked])
        self.known: dict[int, tuple[bytes, bytes]] = {}

    def encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Both vocabularies' ids of all words in a row, and each word's size; words not given back have size 0."""
        text = b"".join(words).decode()
        a = self.first.encode_ordinary(text)
        # The second tokenizer puts a space before each text by itself. It is quickest on short texts.
        lines = [b"".join(words[at:at + 32]).decode()[1:] for at in range(0, len(words), 32)]
        b = list(chain.from_iterable(self.second.encode(lines, num_threads=1)))
        if b"".join(map(self.b_bytes.__getitem__, b)) == text.encode():
            return np.array(a, np.int64), np.array(b, np.int64), np.fromiter(map(len, words), np.int64, len(words))
        if len(words) == 1:
            return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(1, np.int64)
        half = len(words) // 2
        return tuple(map(np.concatenate, zip(self.encode(words[:half]), self.encode(words[half:]))))

    def align(self, words: list[bytes]) -> list[tuple[bytes, bytes]]:
        """For each word, which starts with a space, its groups as text, and its counts and links as 64-bit integers."""
        # Words that start or end with white space of their own might be joined to their neighbours.
        plain = [_VISIBLE_BYTES[word[1]] and word[-1] != 32 for word in words]
        joined = [word for word, simple in zip(words, plain) if simple]
        parts = [self.encode(joined)] if joined else []
        parts += [self.encode([word]) for word, simple in zip(words, plain) if not simple]
        a, b, sizes = map(np.concatenate, zip(*parts))
        aligned = self._align(a, b, sizes)
        if len(parts) == 1:
            return aligned
        simple, others = iter(aligned[:len(joined)]), iter(aligned[len(joined):])
        return [next(simple if kind else others) for kind in plain]

    def _align(self, a: np.ndarray, b: np.ndarray, word_sizes: np.ndarray) -> list[tuple[bytes, bytes]]:
        a_ends, b_ends = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        word_ends = np.cumsum(word_sizes)
        a_at, b_at = np.searchsorted(a_ends, word_ends, "right"), np.searchsorted(b_ends, word_ends, "right")
        size = int(word_ends[-1])
        ends = np.zeros((2, size + 1), bool)
        ends[0, a_ends], ends[1, b_ends] = True, True
        common = ends[0] & ends[1]
        group = np.cumsum(common) - common
        # An A token is linked to the B tokens from that which holds its first byte to that of its last.
        b_before = np.cumsum(ends[1])
        low, high = b_before[a_ends - self.a_sizes[a]], b_before[a_ends - 1]
        links = high - low + 1
        which = np.arange(int(links.sum())) - np.repeat(np.cumsum(links) - links - low, links)
        pairs = np.repeat(a, links) * len(self.b_bytes) + b[which]
        # All tokens in the order of groups, the first vocabulary's before the second's.
        order = np.argsort(np.concatenate([2 * group[a_ends], 2 * group[b_ends] + 1]), kind="stable")
        n = len(self.a_sizes)
        codes = np.concatenate([a + n * common[a_ends], 2 * n + b + len(self.b_bytes) * common[b_ends]])
        # A token closes its side of a group if the group ends with it.
        codes = codes[order]
        text = b"".join(map(self.marked.__getitem__, codes.tolist()))
        text_ends = np.concatenate([[0], np.cumsum(self.marked_sizes[codes])])[a_at + b_at]
        link_ends = np.concatenate([[0], np.cumsum(links)])[a_at]
        group_ends = np.concatenate([[0], np.cumsum(common[b_ends])])[b_at]
        counts = [np.diff(ends, prepend=0) for ends in (a_at, b_at, group_ends, link_ends)]
        head = np.stack([*counts, word_sizes > 0], axis=1).astype("<i8").tobytes()
        pairs = pairs.astype("<i8").tobytes()
        out, text_at, link_at = [], 0, 0
        for i, (text_end, link_end) in enumerate(zip(text_ends.tolist(), link_ends.tolist())):
            out.append((text[text_at:text_end],
                        head[8 * _COUNTS * i:8 * _COUNTS * (i + 1)] + pairs[8 * link_at:8 * link_end]))
            text_at, link_at = text_end, link_end
        return out

    def words(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[list[tuple[bytes, bytes]], np.ndarray]:
        """The alignments of the distinct words among the spans, and which of them each span has."""
        hashes, first, which = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        keys = hashes.tolist()
        found = [self.known.get(key) for key in keys]
        new = [i for i, known in enumerate(found) if known is None]
        if new:
            if len(self.known) + len(new) > CACHED_WORDS:
                self.known.clear()
            text = data.tobytes()
            spans = zip(starts[first[new]].tolist(), ends[first[new]].tolist())
            for i, known in zip(new, self.align([text[a:b] for a, b in spans])):
                found[i] = self.known[keys[i]] = known
        return found, which


@lru_cache(maxsize=1)
def _aligner(ranks_file: bytes, model_file: bytes) -> Aligner:
    return Aligner(ranks_file, model_file)


def _spaced(texts: Texts) -> Texts:
    """The texts, each with a space before it; empty texts stay empty."""
    sizes = np.diff(texts.offsets)
    shift = np.cumsum(sizes > 0)
    data = np.full(len(texts.data) + int(shift[-1]), 32, np.uint8)
    data[np.arange(len(texts.data)) + np.repeat(shift, sizes)] = texts.data
    return Texts(data, texts.offsets + np.concatenate([[0], shift]))


def _word_starts(texts: Texts) -> np.ndarray:
    """Where no token of either vocabulary goes on: before a single space that a visible character follows."""
    data, offsets = texts
    cut = np.zeros(len(data) + 1, bool)
    space = data == 32
    cut[1:-2] = space[1:-1] & ~space[:-2] & _VISIBLE[data[2:]]
    cut[offsets] = True
    return np.flatnonzero(cut[:-1])


def _pairs_of_texts(found: list[tuple[bytes, bytes]], which: np.ndarray, bounds: np.ndarray):
    """Distinct (text, pair) with how often the text has the pair: text numbers, pairs and times."""
    words = len(found)
    held = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds)) * words + which
    held, times = np.unique(held, return_counts=True)
    sizes = np.fromiter((len(numbers) for _, numbers in found), np.int64, words) // 8
    pool = np.frombuffer(b"".join(numbers for _, numbers in found), "<i8")
    first = np.cumsum(sizes) - sizes + _COUNTS
    links = (sizes - _COUNTS)[held % words]
    ends = np.cumsum(links)
    at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(first[held % words] - (ends - links), links)
    keys = np.repeat(held // words, links) << np.int64(40) | pool[at]
    order = np.argsort(keys)
    keys, times = keys[order], np.repeat(times, links)[order]
    starts = np.flatnonzero(np.diff(keys, prepend=-1))
    keys = keys[starts]
    return keys >> 40, keys & ((1 << 40) - 1), np.add.reduceat(times, starts) if len(starts) else times


def align_slice(texts: Texts, aligner: Aligner) -> pa.RecordBatch:
    """Counts, groups as text, and distinct pairs with their times, for each text."""
    texts = _spaced(texts)
    starts = _word_starts(texts)
    found, which = aligner.words(texts.data, starts, np.append(starts[1:], len(texts.data))[:len(starts)])
    bounds = np.searchsorted(starts, texts.offsets)
    heads = np.frombuffer(b"".join(numbers[:8 * _COUNTS] for _, numbers in found), "<i8").reshape(-1, _COUNTS)
    whole = per_text(1 - heads[which, 4], bounds) == 0
    counts = [np.where(whole, per_text(heads[which, i], bounds), 0) for i in range(4)]
    marks = [text for text, _ in found]
    listed, places = which.tolist(), bounds.tolist()
    groups = [b"".join(map(marks.__getitem__, listed[a:b]))[:-1] if ok else b""
              for a, b, ok in zip(places, places[1:], whole.tolist())]
    text_of, pairs, times = _pairs_of_texts(found, which, bounds)
    kept = whole[text_of]
    text_of, pairs, times = text_of[kept], pairs[kept], times[kept]
    ends = np.searchsorted(text_of, np.arange(len(texts) + 1))

    def lists(values: np.ndarray, kind: str) -> pa.Array:
        data = values.astype(kind)
        return pa.BinaryArray.from_buffers(pa.binary(), len(texts), [
            None, pa.py_buffer((ends * data.itemsize).astype(np.int32)), pa.py_buffer(data)])

    return pa.record_batch([*[pa.array(count) for count in counts], pa.array(groups, pa.binary()).cast(pa.string()),
                            lists(pairs, "<i8"), lists(times, "<u4")],
                           ["n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times"])


def _align_rows(ranks_file: bytes, model_file: bytes):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(ranks_file, model_file)
        for batch in batches:
            at = 0
            for texts in text_slices(batch.column(1)):
                aligned = align_slice(texts, aligner)
                yield pa.record_batch([batch.column(0).slice(at, len(texts)), *aligned.columns],
                                      ["row", *aligned.schema.names])
                at += len(texts)

    return work


def _numbers(column: pa.Array, kind: str) -> tuple[np.ndarray, np.ndarray]:
    """The numbers that a binary column holds, and where those of each row begin and end."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    values = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return values.view(kind), (offsets - offsets[0]) // np.dtype(kind).itemsize


def _count_pairs(same: np.ndarray, b_size: int):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Documents by pair: those of equal bytes in one vector, the others merged whenever many have come."""
        regular = np.zeros(len(same), np.int64)
        others, waiting = [], 0

        def merged() -> list[tuple[np.ndarray, np.ndarray]]:
            pairs = np.concatenate([pairs for pairs, _ in others])
            order = np.argsort(pairs)
            pairs, counts = pairs[order], np.concatenate([counts for _, counts in others])[order]
            starts = np.flatnonzero(np.diff(pairs, prepend=-1))
            return [(pairs[starts], np.add.reduceat(counts, starts) if len(starts) else counts)]

        for batch in batches:
            pairs, _ = _numbers(batch.column(0), "<i8")
            a = pairs // b_size
            equal = same[a] == pairs % b_size
            regular += np.bincount(a[equal], minlength=len(same))
            others.append(np.unique(pairs[~equal], return_counts=True))
            waiting += len(others[-1][0])
            if waiting > 2_000_000:
                others = merged()
                waiting = len(others[0][0]) // 2
        used = np.flatnonzero(regular)
        for pairs, counts in [(used * b_size + same[used], regular[used]), *(merged() if others else [])]:
            for at in range(0, len(pairs), 50_000):
                yield pa.record_batch([pa.array(pairs[at:at + 50_000]), pa.array(counts[at:at + 50_000])], ["pair", "docs"])

    return work


def _scores(codes: np.ndarray, docs: np.ndarray, best: np.ndarray):
    """A column of the links that are their first id's most frequent pair, and of the sum of all links' counts."""

    # No pair has the last code, so every search ends at one.
    codes, docs, best = np.append(codes, 1 << 62), np.append(docs, 0), np.append(best, False)

    @F.arrow_udf("n_best long, count_sum long")
    def score(pairs: pa.Array, times: pa.Array) -> pa.Array:
        held, bounds = _numbers(pairs, "<i8")
        at = np.searchsorted(codes, held)
        counted = np.where(codes[at] == held, _numbers(times, "<u4")[0].astype(np.int64), 0)
        return pa.StructArray.from_arrays([pa.array(per_text(values[at] * counted, bounds)) for values in (best, docs)],
                                          ["n_best", "count_sum"])

    return score


def align_tokenizers(spark: SparkSession, df: DataFrame, ranks_path: str, model_path: str, text: str = "text",
                     keep_groups: Callable[[Column], Column] = lambda groups: groups) -> DataFrame:
    """Replace the text column by how the tokens of two vocabularies meet in each text.

    Both tokenizers, a byte-level one given by its rank file and a SentencePiece
    model, encode a space and the text; what looks like a special token is
    plain text. ``n_a``, ``n_b`` and ``n_groups`` count tokens and groups,
    ``n_links`` the pairs of tokens that share a byte. A pair of ids counts
    once for each document that has it linked: ``count_sum`` adds up these
    counts over the links, and ``n_best`` is the number of links that no pair
    of the same first id exceeds. ``groups`` writes the ids as
    ``a1,a2|b1;a3|b2``; ``keep_groups`` may shorten it before it is stored.

    Null and empty texts, and texts that the second vocabulary does not give
    back byte by byte, have no tokens: zeros and ''. Repeated rows count as
    documents of their own; an empty table gives no rows. A text is held in
    memory as a whole, with about 30 bytes for each of its own. The table needs a
    column besides its text.
    """
    with open(ranks_path, "rb") as ranks, open(model_path, "rb") as model:
        files = ranks.read(), model.read()
    aligner = Aligner(*files)
    rows = wrap(df)
    others = [field(rows, name).alias(name) for name in df.columns if name.lower() != text.lower()]
    source = rows.select(F.struct(*others).alias("row"), field(rows, text).cast("string").alias("text"))
    schema = StructType([source.schema["row"], *(StructField(name, LongType()) for name in OUTPUTS[:4]),
                         StructField("groups", StringType()), StructField("pairs", BinaryType()),
                         StructField("times", BinaryType())])
    aligned = source.mapInArrow(_align_rows(*files), schema)
    table = materialize(spark, aligned.withColumn("groups", keep_groups(F.col("groups"))), "aligned-tokens")
    b_size = len(aligner.b_bytes)
    counts = materialize(spark, table.select("pairs").mapInArrow(_count_pairs(aligner.same, b_size), "pair long, docs long")
                         .groupBy("pair").agg(F.sum("docs").alias("docs")), "pair-counts")
    first_id = F.floor(F.col("pair") / b_size)
    turns = max(1, -(-counts.count() // BROADCAST_PAIRS))
    zero = F.lit(0).cast("long")
    scored = table.withColumns({"n_best": zero, "count_sum": zero})
    for turn in range(turns):
        part = counts.where(F.pmod(F.xxhash64(first_id), F.lit(turns)) == turn).toArrow()
        codes, docs = (part.column(name).to_numpy() for name in ("pair", "docs"))
        order = np.argsort(codes)
        codes, docs = codes[order], docs[order]
        most = np.zeros(len(aligner.a_sizes), np.int64)
        np.maximum.at(most, codes // b_size, docs)
        found = _scores(codes, docs, docs == most[codes // b_size])
        scored = scored.withColumn("_found", found(F.col("pairs"), F.col("times"))).withColumns({
            name: F.col(name) + F.col(f"_found.{name}") for name in ("n_best", "count_sum")}).drop("_found")
        if turn < turns - 1:
            scored = materialize(spark, scored, "aligned-tokens")
    return unwrap(scored, OUTPUTS)
