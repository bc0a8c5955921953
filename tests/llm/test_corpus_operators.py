"""Operators on small made-up tables with nulls, empty texts, repeated rows and clashing column names."""

import random
import re
import timeit
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerspark.llm.additive_model import text_features
from ledgerspark.llm.language_id import identify_language, learn_dictionaries, letters
from ledgerspark.llm.language_model import score_texts
from ledgerspark.llm.line_dedup import dedup_lines, repeated_lines
from ledgerspark.llm.mixing import mix_sources, repeat_rows, source_targets
from ledgerspark.llm.near_duplicates import close_fingerprints, connect, group_near_duplicates, spanning
from ledgerspark.llm.packing import complete_bins, pack_documents
from ledgerspark.llm.quality_rules import apply_rules, measure_documents
from ledgerspark.llm.sharding import shard_rows
from ledgerspark.llm.winnowing import compare_successors, fingerprints
from ledgerspark.session import materialize

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, rank string, shard string"


def invented(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefgh", k=draw.randint(2, 9))) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, invented(i, 60 + i), "xx", f"s{i % 3}", 1, "a", "b", "c") for i in range(40)]
    rows += [rows[3], rows[3], (None, None, None, None, None, None, None, None), (None, rows[4][1], None, None, 0, "", "", ""),
             (50, "", "xx", "s0", 0, "", "", ""), (51, " \n\t ", "xx", None, 4, "", "", ""),
             (52, invented(5, 65) + " changed", "xx", "s1", 5, "", "", ""), (53, invented(9, 30_000), "yy", "s1", 5, "", "", "")]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


OPERATORS = {
    "shards": lambda spark, docs: shard_rows(spark, docs, [1.0, 2.0, 0.0]),
    "mix": mix_sources,
    "lines": dedup_lines,
    "groups": group_near_duplicates,
    "rules": lambda spark, docs: apply_rules(spark, measure_documents(docs)),
    "scores": lambda spark, docs: score_texts(spark, docs, docs),
    "successors": compare_successors,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_every_row_comes_back_and_empty_tables_work(spark, docs, name):
    found = OPERATORS[name](spark, docs)
    assert found.count() == docs.count()
    assert len({column.lower() for column in found.columns}) == len(found.columns)
    assert OPERATORS[name](spark, docs.limit(0)).count() == 0


def test_shards_are_gapless_and_grow_into_the_new_one(spark, docs):
    rows = shard_rows(spark, docs, [1.0] * 4).collect()
    for shard in {row["shard"] for row in rows}:
        slots = sorted(row["slot"] for row in rows if row["shard"] == shard)
        assert slots == list(range(len(slots)))
    assert all(row["grown_shard"] in (row["shard"], 4) for row in rows)
    shares = Counter(row["shard"] for row in shard_rows(spark, spark.range(20_000).toDF("doc_id"), [1.0, 3.0]).collect())
    assert 0.73 < shares[1] / 20_000 < 0.77


def test_targets_share_out_the_excess(spark):
    sizes = {"a": 100, "b": 1000, "c": 1000, "d": 2000, None: 50}
    table = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    found = {row["source"]: row["target"] for row in source_targets(spark, table).collect()}
    weights = dict(zip(["a", "b", "c", "d", None], [5, 2, 1, 5, 2]))
    free = [name for name in sizes if found[name] < 3 * sizes[name]]
    assert sum(found.values()) == pytest.approx(4150)
    assert found["a"] == 300 and found[None] == 150
    assert len({round(found[name] / weights[name], 6) for name in free}) == 1


def test_mix_comes_near_its_targets(spark):
    table = spark.createDataFrame([(i, f"s{i % 4}", 10 + i % 90) for i in range(4000)], "doc_id long, source string, size long")
    mixed = mix_sources(spark, table, size="size")
    again = mix_sources(spark, table, size="size")
    assert sorted(mixed.collect()) == sorted(again.collect())
    for row in mixed.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.first("target").alias("target"),
                                           F.max("copies").alias("most")).collect():
        assert abs(row["taken"] / row["target"] - 1) < 0.01 and row["most"] <= 3
    assert repeat_rows(mixed).count() == mixed.agg(F.sum("copies")).first()[0]


@pytest.mark.parametrize("documents, allowed", [(10, 0.25), (50, 0.03)])
def test_small_sources_come_near_their_targets_too(spark, documents, allowed):
    draw = random.Random(documents)
    rows = [(i, f"s{i % 8}", int(draw.lognormvariate(5, 1))) for i in range(8 * documents)]
    mixed = mix_sources(spark, spark.createDataFrame(rows, "doc_id long, source string, size long"), size="size")
    for row in mixed.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.first("target").alias("target"),
                                           F.max("copies").alias("most")).collect():
        assert abs(row["taken"] / row["target"] - 1) < allowed and row["most"] <= 3


def test_fences_follow_how_much_a_language_varies(spark):
    def text(seed: int, low: int, high: int) -> str:
        draw = random.Random(seed)
        return " ".join("".join(draw.choices("abcdefgh", k=draw.randint(low, high))) for _ in range(100))

    # Made-up languages: words of 5 or 6 letters, and of 2 to 12. Document 600 has words of 7 letters.
    rows = [(i, text(i, 5, 6), "even", "s") for i in range(300)] + [(i, text(i, 2, 12), "mixed", "s") for i in range(300, 600)]
    rows += [(600, text(600, 7, 7), "even", "s"), (601, text(601, 7, 7), "mixed", "s"), (602, text(602, 7, 7), "rare", "s")]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    rejected = apply_rules(spark, measure_documents(table)).where("not kept").select("doc_id").collect()
    assert [row["doc_id"] for row in rejected] == [600]


def test_recurring_lines_stay_in_one_document(spark):
    passage, other = invented(1, 60), invented(2, 60).split()
    edited = " ".join([*other[:50], "changed", *other[51:]])
    texts = [f"{invented(3, 20)}\n{passage}", f"{passage}\n{invented(4, 20)}\nshort line", " ".join(other), edited,
             "call 555 0101 and ask for help", "call 777 99 and ask for help", "short line", f"{invented(5, 9)}\n" * 2]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    found = {row["doc_id"]: row["text"] for row in dedup_lines(spark, table).collect()}
    assert found == {**dict(enumerate(texts)), 1: f"{invented(4, 20)}\nshort line", 3: "", 5: ""}


def test_edited_lines_follow_the_first_one(spark):
    # Made-up letters and passages, edited on purpose.
    words = invented(1, 60).split()
    both_halves = [*words[:20], "changed", *words[21:45], "again", *words[46:]]
    longer = ["now", *words[:30], "added", *words[30:]]
    texts = ["dear Smith we thank you for your order", "dear Jones we thank you for your order",
             " ".join(words), " ".join(both_halves), " ".join(longer), " ".join(words[10:40])]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    found = {row["doc_id"]: row["dropped_lines"] for row in dedup_lines(spark, table).collect()}
    assert found == {0: 0, 1: 1, 2: 0, 3: 1, 4: 1, 5: 1}


def test_lines_with_text_of_their_own_stay(spark):
    half, one, two = invented(1, 30), invented(2, 30), invented(3, 30)
    texts = ["12 15 18 20 33", "7 4 9 2 61", "12 15 18 20 33", f"{half} {one}", f"{half} {two}"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    found = {row["doc_id"]: row["dropped_lines"] for row in dedup_lines(spark, table).collect()}
    assert found == {0: 0, 1: 0, 2: 1, 3: 0, 4: 0}


def test_frequent_templates_are_found_like_others(spark):
    rows = [(row, line, (row * 7 + line) % 5 if row % 3 else 100 + row) for row in range(60) for line in range(3)]
    keys = materialize(spark, spark.createDataFrame(rows, "_row long, _line int, _key long"), "template-keys")
    first = {}
    for row, _, key in rows:
        first.setdefault(key, row)
    expected = sorted((row, line) for row, line, key in rows if row > first[key])
    for frequent in (1, 24, 10_000):
        assert sorted(map(tuple, repeated_lines(spark, keys, frequent).collect())) == expected


def test_fingerprint_links_connect_what_all_pairs_connect(spark):
    draw = np.random.default_rng(5)
    centres = draw.integers(0, 2 ** 63, 4000)
    copies = centres[:3000]
    for _ in range(3):
        copies = copies ^ (np.int64(1) << draw.integers(0, 63, 3000))
    points = np.unique(np.concatenate([centres, copies]))
    one, two = [], []
    for i, point in enumerate(points):
        near = np.flatnonzero(np.bitwise_count((points ^ point).view(np.uint64)) <= 4)
        one += [i] * len(near)
        two += near.tolist()
    root = spanning(len(points), np.array(one), np.array(two))
    prints = spark.createDataFrame([(int(point),) for point in points], "print long")
    found = dict(map(tuple, connect(spark, close_fingerprints(spark, prints, 4)).collect()))
    assert [found.get(int(point), int(point)) for point in points] == points[root].tolist()


def test_near_duplicates_name_their_smallest_key(spark, docs):
    rows = group_near_duplicates(spark, docs).collect()
    by_key = {row["doc_id"]: row for row in rows if row["doc_id"] is not None}
    assert by_key[50]["fingerprint"] == "0" * 16 and by_key[51]["component_id"] == 50
    assert by_key[3]["component_id"] == 3
    heads = Counter(row["component_id"] for row in rows if row["first_of_group"])
    assert set(heads.values()) == {1} and set(heads) == {row["component_id"] for row in rows}


def test_pieces_fill_sequences_without_gaps(spark, docs):
    rows = pack_documents(spark, docs, capacity=512).collect()
    assert "text" not in rows[0].asDict()
    places = {}
    for row in rows:
        assert len(row["tokens"]) == 4 * row["length"]
        places.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
    for found in places.values():
        ends = np.cumsum([length for _, length in sorted(found)])
        assert [offset for offset, _ in sorted(found)] == [0, *ends[:-1]] and ends[-1] <= 512
    assert pack_documents(spark, docs.limit(0)).count() == 0


def test_frequent_lengths_fill_sequences_together():
    counts = np.zeros(2049, np.int64)
    counts[569:1000] = 1
    counts[[1000, 568, 480]] = 10_000
    packing = complete_bins(counts, 2048)
    used = np.zeros_like(counts)
    for pieces, times in packing:
        assert sum(length * count for length, count in pieces) <= 2048
        for length, count in pieces:
            used[length] += times * count
    assert (used == counts).all() and sum(times for _, times in packing) <= 10_000 + 216


def test_search_starts_after_the_first_packing():
    counts = np.bincount(np.random.default_rng(22).integers(15, 60, 20), minlength=101)
    assert sum(times for _, times in complete_bins(counts, 100, steps=10)) == 7


def test_rules_follow_each_group(spark):
    # Made-up texts: one source writes with many symbols throughout, the other hardly ever.
    rows = [(i, invented(i, 80) + " #" * (40 if i % 2 else 0), "xx", f"s{i % 2}") for i in range(600)]
    rows += [(1000, invented(9000, 80) + " #" * 60, "xx", "s0"), (1001, invented(9001, 10), "xx", "s0")]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    found = {row["doc_id"]: row for row in apply_rules(spark, measure_documents(table)).collect()}
    assert all(found[i]["kept"] for i in range(600))
    assert not found[1000]["kept"] and not found[1000]["base_failed"] and found[1001]["base_failed"]


def test_rules_return_documents_that_all_fail(spark):
    table = spark.createDataFrame([(1, "only four words here", "xx", "s"), (2, None, None, None)],
                                  "doc_id long, text string, lang string, source string")
    found = apply_rules(spark, measure_documents(table)).collect()
    assert sorted((row["doc_id"], row["base_failed"], row["kept"]) for row in found) == [(1, True, False), (2, True, False)]


def test_small_languages_have_their_own_word_length(spark):
    # Made-up texts: the rare language has much longer words.
    rows = [(i, invented(i, 80), "xx", "s") for i in range(300)]
    rows += [(1000 + i, " ".join(a + b for a, b in zip(invented(i, 80).split(), invented(i + 50, 80).split())), "yy", "s")
             for i in range(20)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    assert apply_rules(spark, measure_documents(table)).where("not kept").count() == 0


def test_languages_are_told_apart(spark):
    def text(letters: str, seed: int) -> str:
        draw = random.Random(seed)
        return " ".join("".join(draw.choices(letters, k=3)) * 2 for _ in range(40))

    rows = [(i, text(("abcde", "vwxyz")[i % 2], i), ("one", "two")[i % 2]) for i in range(300)]
    table = spark.createDataFrame([*rows, (900, "12 !", "one"), (901, None, "two"), (902, "abc", None), (903, "½ ² ① Ⅷ", "one")],
                                  "doc_id long, text string, lang string")
    known = learn_dictionaries(spark, table.where("doc_id % 3 != 0"))
    found = table.select("doc_id", "lang", identify_language(F.col("text"), known).alias("found")).collect()
    assert np.mean([row["found"]["closest"] == row["lang"] for row in found if row["doc_id"] < 300]) > 0.98
    assert [row["found"]["closest"] for row in found if row["doc_id"] in (900, 901, 903)] == ["und"] * 3


def test_letters_of_a_text():
    assert letters("Straße ½ naïve 12 naïve x² 数据_Ⅷ") == "straße naïve x 数据".encode()


def test_letters_take_little_longer_than_a_plain_pattern():
    text = "straße naïve 数据 " * 2000
    plain = min(timeit.repeat(lambda: re.sub(r"[\W\d_]+", " ", text), number=1, repeat=5))
    assert min(timeit.repeat(lambda: letters(text), number=1, repeat=5)) < 10 * plain


def test_language_model_beats_word_frequency_on_held_out_texts(spark):
    def text(seed: int) -> str:
        draw = random.Random(seed)
        ending = draw.choice(["ing", "ung", "cion"])
        return " ".join(draw.choice("abcdefghij") + ending for _ in range(50))

    table = spark.createDataFrame([(i, text(i)) for i in range(400)], "doc_id long, text string")
    scored = score_texts(spark, table.where("doc_id >= 300"), table.where("doc_id < 300")).collect()
    assert sum(row["score"] for row in scored) > 0.8 * sum(row["base_score"] for row in scored)
    assert {(row["n_tokens"], row["n_known"], row["train_tokens"]) for row in scored} == {(51, 51, 300 * 51)}


def test_text_columns_keep_rows_in_place(spark, docs):
    row = docs.where("doc_id = 50").select(fingerprints(F.col("text")).alias("f"), text_features(F.col("text")).alias("x")).first()
    assert row["f"] == [] and not any(row["x"])


def test_pipeline_takes_empty_tables(spark, docs):
    source = docs.select("doc_id", "text", "lang", "source", "n_chars").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        source = materialize(spark, stage(spark, source, ""), "stage")
    assert source.count() == 0


def test_pipeline_keeps_columns_and_packs(spark, docs):
    source = docs.select("doc_id", "text", "lang", "source", "n_chars")
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, source, "")
        if name != "packing":
            assert result.columns == source.columns
        source = materialize(spark, result, "stage")
    assert source.count() > 30
