"""Token alignment against a plain rebuild that encodes whole texts with both tokenizers."""

import os
import random
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from ledgerspark.llm.token_alignment import align_tokenizers, piece_bytes

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS, MODEL = os.path.join(FOLDER, "byte_bpe_50k.tiktoken"), os.path.join(FOLDER, "piece_bpe_32k.model")


def byte_of_character() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [byte for byte in range(256) if byte not in shown]
    return {chr(byte): byte for byte in shown} | {chr(256 + i): byte for i, byte in enumerate(hidden)}


def rebuilt(texts: list[str | None]) -> list[tuple]:
    first = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    bytes_of, held, linked_in = byte_of_character(), [], defaultdict(int)
    for text in texts:
        spaced = " " + (text or "")
        a = first.encode(spaced, add_special_tokens=False).ids
        b = second.encode(text or "")
        spans = []
        for ids, token in ((a, lambda i: bytes(bytes_of[c] for c in first.id_to_token(i))),
                           (b, lambda i: piece_bytes(second.id_to_piece(i)))):
            found, at = [], 0
            for i in ids:
                found.append((at, at + len(token(i)), i))
                at = found[-1][1]
            spans.append(found)
        if not text or b"".join(piece_bytes(second.id_to_piece(i)) for i in b) != spaced.encode():
            held.append(None)
            continue
        ends = sorted({e for _, e, _ in spans[0]} & {e for _, e, _ in spans[1]})
        groups = ";".join("|".join(",".join(str(i) for s, e, i in side if low <= s and e <= high) for side in spans)
                          for low, high in zip([0, *ends], ends))
        links = [(i, j) for s, e, i in spans[0] for t, f, j in spans[1] if s < f and t < e]
        for pair in set(links):
            linked_in[pair] += 1
        held.append((len(a), len(b), len(ends), links, groups))
    best = Counter()
    for (a, _), count in linked_in.items():
        best[a] = max(best[a], count)
    return [(0, 0, 0, 0, 0, 0, "") if found is None else (
        *found[:3], len(found[3]), sum(linked_in[pair] == best[pair[0]] for pair in found[3]),
        sum(linked_in[pair] for pair in found[3]), found[4]) for found in held]


def made_up_texts() -> list[str | None]:
    draw = random.Random(3)
    words = ["the", "Straße", "naïve", "12345", "it's", "don't", "été", "数据", "🙂", "aaaaaa", "x=y", "<s>", "<|endoftext|>",
             "unbelievable", "tokenizers", " ", "...", "I'M"]
    gaps = [" ", " ", " ", "  ", "\n", "\n\n", "\t", " \n ", "   "]
    texts = ["".join(draw.choice(words) + draw.choice(gaps) for _ in range(draw.randint(1, 30))) for _ in range(60)]
    return [None, "", " ", "\n", "a", " a", "a ", "holds a ▁ mark", "nul \0 byte", texts[0], texts[0], "x" * 3000, *texts]


@pytest.mark.parametrize("turns", [1, 3])
def test_alignment_equals_whole_text_encoding(spark, monkeypatch, turns):
    texts = made_up_texts()
    if turns > 1:
        monkeypatch.setattr("ledgerspark.llm.token_alignment.BROADCAST_PAIRS", 200)
    table = spark.createDataFrame([(i, text, "x", 7) for i, text in enumerate(texts)],
                                  "doc_id long, text string, n_a string, `odd name` int").repartition(3)
    found = align_tokenizers(spark, table, RANKS, MODEL)
    assert found.columns == ["doc_id", "odd name", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]
    rows = {row["doc_id"]: tuple(row)[2:] for row in found.collect()}
    for i, expected in enumerate(rebuilt(texts)):
        assert rows[i] == expected, texts[i]


def test_empty_table_gives_no_rows(spark):
    table = spark.createDataFrame([], "doc_id long, text string")
    assert align_tokenizers(spark, table, RANKS, MODEL).count() == 0
