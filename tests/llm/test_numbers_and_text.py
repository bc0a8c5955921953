"""Text arithmetic without Spark, against plain Python on made-up texts."""

import os
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ledgerspark.llm.additive_model import fit
from ledgerspark.llm.near_duplicates import BUCKET_ROWS, block_masks, close_links, simhashes, spanning
from ledgerspark.llm.packing import complete_bins, least_sequences
from ledgerspark.llm.text_statistics import COUNTS, text_counts
from ledgerspark.llm.token_ids import default_tokenizer, encode_texts
from ledgerspark.llm.winnowing import GRAM, WINDOW, likeness, winnow

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TEXTS = st.lists(st.one_of(st.none(), st.text(alphabet="abAB é 　 \n\t.#1'ß<|", max_size=60), st.text(max_size=20)),
                 min_size=1, max_size=6)


@settings(max_examples=150, deadline=None)
@given(TEXTS)
def test_text_counts_equal_plain_counts(texts):
    found = dict(zip(COUNTS, text_counts(pa.array(texts, pa.string()))))
    for i, text in enumerate(text or "" for text in texts):
        words = WORD.findall(text)
        windows = list(zip(words, words[1:], words[2:]))
        repeated = {i + k for i, window in enumerate(windows) if windows.count(window) > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        assert found["n_words"][i] == len(words)
        assert found["word_chars"][i] == sum(map(len, words))
        assert found["n_symbols"][i] == len(re.findall(r"[#*$%&|<>]", text))
        assert found["n_dup_lines"][i] == len(lines) - len(set(lines))
        assert found["n_repeat_words"][i] == len(repeated)


@settings(max_examples=150, deadline=None)
@given(TEXTS)
def test_token_ids_equal_those_of_the_whole_text(texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    with open(default_tokenizer(), "rb") as file:
        found = encode_texts(pa.array(texts, pa.string()), file.read())
    for text, ids in zip(texts, found.to_pylist()):
        assert np.frombuffer(ids, "<u4").tolist() == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


@settings(max_examples=100, deadline=None)
@given(TEXTS)
def test_simhash_equals_a_count_of_bits(texts):
    for text, found in zip(texts, simhashes(pa.array(texts, pa.string()), 4).tolist()):
        words = WORD.findall(re.sub("[A-Z]", lambda x: x[0].lower(), text or ""))
        shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
        assert found == sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("spread", [3, 12, 64])
def test_links_connect_what_all_pairs_connect(spread):
    random = np.random.default_rng(spread)
    flips = (np.uint64(1) << random.integers(0, spread, (1500, 3)).astype(np.uint64))
    centres = random.integers(0, 2 ** 63, 20).astype(np.uint64)
    points = np.unique(centres[random.integers(0, 20, 1500)] ^ flips[:, 0] ^ flips[:, 1] ^ flips[:, 2])
    one, two = np.nonzero(np.bitwise_count(points[:, None] ^ points[None, :]) <= 4)
    assert (spanning(len(points), *close_links(points, 4)) == spanning(len(points), one, two)).all()


@pytest.mark.parametrize("count", [10, 10 ** 4, 10 ** 6, 10 ** 8, 10 ** 12])
def test_close_fingerprints_agree_on_a_mask(count):
    random = np.random.default_rng(1)
    masks = block_masks(count, 4)
    for _ in range(300):
        difference = sum({1 << int(bit) for bit in random.integers(0, 64, 4)})
        assert any(difference & mask == 0 for mask in masks)
    # As many bits as keep the buckets small, and no more.
    assert all(BUCKET_ROWS / 2 < count / 2 ** mask.bit_count() <= BUCKET_ROWS for mask in masks) or masks == [0]


def test_packing_places_every_piece_once_and_few_sequences():
    random = np.random.default_rng(2)
    for lengths in (random.integers(1, 101, 5000), np.full(30, 60), np.array([50, 50, 34, 33, 33, 100]), np.array([], int)):
        counts = np.bincount(lengths, minlength=101)
        used, sequences = np.zeros(101, int), 0
        for pieces, times in complete_bins(counts, 100):
            assert sum(length * count for length, count in pieces) <= 100
            sequences += times
            for length, count in pieces:
                used[length] += times * count
        assert (used == counts).all()
        assert least_sequences(counts, 100) <= sequences <= 1.005 * least_sequences(counts, 100) + 1


def test_shared_passages_share_a_fingerprint():
    random = np.random.default_rng(3)
    draw = lambda size: "".join(random.choice(list("abcdefgh é"), size))
    passage = draw(GRAM + WINDOW - 1)
    found = winnow([draw(200) + passage + draw(90), draw(31) + passage, "", "short", "short", "a" * 300])
    hashes = [set(found.hashes[a:b].tolist()) for a, b in zip(found.bounds, found.bounds[1:])]
    assert hashes[0] & hashes[1]
    assert not hashes[2] and hashes[3] == hashes[4] and len(hashes[3]) == 1
    # Among equal hashes the rightmost of each window is kept.
    assert found.positions[found.bounds[5]] == WINDOW - 1
    assert likeness(winnow(["", "abc"]), winnow(["", "xyz"])).tolist() == [1.0, 0.0]


def test_additive_model_learns_an_interaction():
    random = np.random.default_rng(4)
    features = random.random((6000, 3))
    labels = ((features[:, 0] > 0.5) ^ (features[:, 1] > 0.5)).astype(float)
    model = fit(features[:4000], labels[:4000])
    assert ((model.scores(features[4000:]) > 0.5) == labels[4000:]).mean() > 0.9
    assert fit(np.zeros((0, 3)), np.zeros(0)).scores(np.zeros((2, 3))).tolist() == [0.5, 0.5]
