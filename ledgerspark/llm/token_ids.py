"""Token ids of whole texts, encoding each distinct piece of text once.

A byte-level tokenizer never joins characters across certain places: before a
space that a visible character follows, and around a single line feed. Texts
are cut there, so that the tokenizer sees each distinct piece once and the ids
are put together with numpy. The ids equal those of encoding the whole text.
"""

from __future__ import annotations

import base64
import os
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerspark.llm.text_arrays import Texts, span_hashes, text_slices

CACHED_PIECES = 300_000
"""Pieces whose ids a Python worker remembers; beyond, it starts afresh."""

# Bytes that may begin white space: the ASCII kinds and control characters, and
# the lead bytes of the no-break space and of the wider Unicode spaces.
_MAY_BE_SPACE = np.zeros(256, bool)
_MAY_BE_SPACE[[*range(33), 0xC2, 0xE1, 0xE2, 0xE3]] = True


# Splits text before byte pairs are merged: contractions, letters, numbers, marks, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"


def default_tokenizer() -> str:
    """The byte-pair rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@lru_cache(maxsize=1)
def _encoder(definition: bytes) -> tuple[tiktoken.Encoding, dict[int, bytes]]:
    """The tokenizer and the ids that this worker knows already, by the hash of their text."""
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, definition.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                             special_tokens={END_OF_TEXT: len(ranks)}), {}


def _cuts(texts: Texts) -> np.ndarray:
    """Where pieces start; every text starts one."""
    data, offsets = texts
    visible = np.zeros(len(data) + 1, bool)
    visible[:-1] = ~_MAY_BE_SPACE[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[:-1] = (data == 32) & visible[1:]
    feeds = np.flatnonzero(data[1:-1] == 10) + 1
    feeds = feeds[visible[feeds - 1] & visible[feeds + 1]]
    cut[feeds] = True
    cut[feeds + 1] = True
    cut[offsets] = True
    return np.flatnonzero(cut[:-1])


def encode_texts(column: pa.Array, definition: bytes, end: int = 0) -> pa.Array:
    """Each text's token ids, then ``end``, as little-endian unsigned 32-bit integers.

    ``definition`` holds the tokenizer's tokens in base64, each with its rank,
    which is its id. The end-of-text mark within a text is the id after them.
    Null and empty texts give ``end`` alone.
    """
    tokenizer, known = _encoder(definition)
    parts, sizes = [], [np.zeros(1, np.int64)]
    for texts in text_slices(column):
        starts = _cuts(texts)
        ends = np.append(starts[1:], len(texts.data))[:len(starts)]
        hashes, first, which = np.unique(span_hashes(texts.data, starts, ends), return_index=True, return_inverse=True)
        ids = [known.get(key) for key in hashes.tolist()]
        new = [i for i, found in enumerate(ids) if found is None]
        if new:
            data = texts.data.tobytes()
            pieces = [data[a:b].decode() for a, b in zip(starts[first[new]].tolist(), ends[first[new]].tolist())]
            if len(known) + len(new) > CACHED_PIECES:
                known.clear()
            for i, piece in zip(new, pieces):
                marked = END_OF_TEXT in piece
                found = tokenizer.encode(piece, allowed_special="all") if marked else tokenizer.encode_ordinary(piece)
                ids[i] = known[int(hashes[i])] = array("I", found).tobytes()
        lengths = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        pool = np.frombuffer(b"".join(ids), "<u4")
        counts = lengths[which]
        ends_at = np.cumsum(counts)
        source = np.arange(ends_at[-1] if len(counts) else 0) + np.repeat(
            (np.cumsum(lengths) - lengths)[which] - (ends_at - counts), counts)
        total = np.concatenate([[0], ends_at])[np.searchsorted(starts, texts.offsets)]
        # One place more after each text for the end id.
        out = np.full(len(source) + len(texts), end, "<u4")
        inner = np.ones(len(out), bool)
        inner[total[1:] + np.arange(len(texts))] = False
        out[inner] = pool[source]
        parts.append(out)
        sizes.append(np.diff(total) + 1)
    offsets = np.cumsum(np.concatenate(sizes)) * 4
    data = np.concatenate(parts) if parts else np.zeros(0, "<u4")
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    ).cast(pa.binary())


def token_ids(text: Column, tokenizer_path: str, end: int = 0) -> Column:
    """The ids of a text column; the tokenizer's file is read here and sent along to the tasks."""
    with open(tokenizer_path, "rb") as file:
        definition = file.read()

    @F.arrow_udf("binary")
    def encode(column: pa.Array) -> pa.Array:
        return encode_texts(column, definition, end)

    return encode(text.cast("string"))
