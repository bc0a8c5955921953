"""The tree of shared beginnings on small made-up conversations."""

import random

import numpy as np
import pytest

from ledgerspark.llm.prefix_trie import find_closes, prefix_tree, range_minima

SCHEMA = "conv_id long, turn int, role string, text string, depth string"


@pytest.mark.parametrize("seed", range(6))
def test_parentheses_close_where_a_stack_closes_them(seed):
    draw, steps, held = random.Random(seed), [1], 1
    # Chains and bushes of many sizes, so that closes lie within and beyond blocks.
    while held:
        step = 1 if draw.random() < (0.52, 0.5, 0.9)[seed % 3] and len(steps) < 3000 else -1
        steps.append(step)
        held += step
    stack, closes = [], {}
    for at, step in enumerate(steps):
        if step > 0:
            stack.append(at)
        else:
            closes[stack.pop()] = at
    assert find_closes(np.array(steps)).tolist() == [closes[at] for at in sorted(closes)]


def test_range_minima():
    values = np.random.default_rng(1).integers(0, 1000, 77)
    first, last = np.triu_indices(78, 1)
    assert range_minima(values, first, last).tolist() == [values[a:b].min() for a, b in zip(first, last)]


def test_odd_conversations_keep_their_place(spark):
    rows = [(5, 0, "user", "hello", "x"), (5, 1, "bot", "Grüße", "x"), (3, 0, "user", "hello", "x"), (3, None, None, None, "x"),
            (8, 0, "user", "hello", "x"), (8, 1, "bot", "Grüße", "x"), (9, 7, "", "", "x"), (9, 7, None, "", "x"),
            (None, 0, "user", "hello", "x")]
    turns = spark.createDataFrame(rows, SCHEMA).repartition(3)
    more = spark.createDataFrame([(1,), (5,), (None,)], "conv_id long")
    found = {(row["conv_id"], row["depth"]): tuple(row)[2:] for row in prefix_tree(spark, turns, more).collect()}
    assert found == {
        (1, 0): (None, 5, 2, 3, 5 + 7, [1]),
        (3, 1): (1, 2, 2, 2, 0, []),
        (3, 2): (3, 1, 0, 1, 0, [3]),
        (9, 2): (3, 1, 0, 1, 0, [9]),
        (5, 1): (1, 2, 1, 1, 5 + 7, []),
        (5, 2): (5, 2, 0, 1, 7, [5, 8]),
    }


def test_no_conversations_give_no_tree(spark):
    assert prefix_tree(spark, spark.createDataFrame([], SCHEMA)).count() == 0
