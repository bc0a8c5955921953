"""Repeated passages against a plain search through all strings of a length."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerspark.llm import repeated_passages as module
from ledgerspark.llm.repeated_passages import Shard, common_prefixes, repeated_passages, sort_suffixes, without_spans


@pytest.mark.parametrize("letters", ["ab", "a", "abcdefgh", "\0a", "\0"])
def test_suffix_arrays_and_common_prefixes(letters):
    draw = random.Random(letters)
    for size in (1, 7, 9, 300):
        text = "".join(draw.choices(letters, k=size)).encode()
        order = sort_suffixes(np.frombuffer(text, np.uint8))
        assert order.tolist() == sorted(range(size), key=lambda i: text[i:])
        shared = common_prefixes(np.frombuffer(text, np.uint8), order)
        for j in range(1, size):
            one, two = text[order[j - 1]:], text[order[j]:]
            assert shared[j] == next((i for i, (a, b) in enumerate(zip(one, two)) if a != b), min(len(one), len(two)))


def plain_search(texts, length=50):
    """Spans by a dictionary of every string."""
    least = {}
    for key, text in texts:
        data = (text or "").encode()
        for i in range(len(data) - length + 1):
            least[data[i:i + length]] = min(key, least.get(data[i:i + length], key))
    out = []
    for key, text in texts:
        data, covered = (text or "").encode(), set()
        for i in range(len(data) - length + 1):
            if least[data[i:i + length]] < key:
                covered.update(range(i, i + length))
        out.append((key, bytes(byte for i, byte in enumerate(data) if i not in covered),
                    sum(i - 1 not in covered for i in covered)))
    return sorted(out)


def made_up_texts():
    draw = random.Random(5)

    def words(count):
        return " ".join("".join(draw.choices("abcdeé", k=draw.randint(2, 8))) for _ in range(count))

    passages = [words(30) for _ in range(5)]
    texts = [" ".join(draw.choice([words(12), draw.choice(passages), draw.choice(passages)[:70]]) for _ in range(4))
             for _ in range(60)]
    edited = texts[3][:100] + "X" + texts[3][100:]
    return [*texts, None, "", "short", texts[3], texts[3], edited, "ab" * 90, "ab" * 70, "a" * 200, "a" * 49, "a" * 50,
            words(3000), passages[0], "x" + passages[0] + "y", "nul \0" * 20, "z nul \0" * 20]


# The last cases deal passages again by anchor and string by string.
@pytest.mark.parametrize("group", [None, 1500, 100])
def test_spans_equal_a_plain_search(spark, monkeypatch, group):
    if group:
        monkeypatch.setattr(module, "GROUP_BYTES", group)
    texts = list(enumerate(made_up_texts()))
    random.Random(1).shuffle(texts)
    table = spark.createDataFrame([(key, text, "x") for key, text in texts], "doc_id long, text string, repeated string")
    found = repeated_passages(spark, table.repartition(3))
    assert found.columns == ["doc_id", "text", "repeated"]
    rows = found.select("doc_id", without_spans(F.col("text"), F.col("repeated")), F.size("repeated")).collect()
    assert sorted((key, bytes(kept), spans) for key, kept, spans in rows) == plain_search(texts)


def test_shards_merge_by_binary_search():
    texts = [text.encode() for text in made_up_texts() if text and len(text) >= 50]
    keys = np.random.default_rng(2).permutation(len(texts))

    def spans(shards):
        return [(int(key), start, end) for part, shard in shards for passage, start, end in
                zip(*(values.tolist() for values in shard.repeats())) for key in [keys[part[passage]]]]

    parts = np.array_split(np.arange(len(texts)), 4)
    shards = [(part, Shard([texts[i] for i in part], keys[part], 50)) for part in parts]
    for i, (_, shard) in enumerate(shards):
        for _, other in shards[:i]:
            shard.merge(other)
    whole = np.arange(len(texts))
    assert sorted(spans(shards)) == sorted(spans([(whole, Shard(texts, keys, 50))]))


def test_null_and_equal_keys_take_nothing_from_each_other(spark):
    passage = "made up words that go on for rather more than fifty bytes in all"
    rows = [(None, passage), (None, passage), (4, passage), (4, passage), (4, passage + " and on")]
    found = repeated_passages(spark, spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((row["doc_id"] or 0, len(row["repeated"])) for row in found) == [(0, 1), (0, 1), (4, 0), (4, 0), (4, 0)]
    assert repeated_passages(spark, spark.createDataFrame([], "doc_id long, text string")).count() == 0
