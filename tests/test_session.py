"""Intermediate tables can be removed once their readers are done."""

import os

from ledgerspark.session import Scratch, materialize


def test_scratch_removes_only_its_own_tables(spark):
    outside = materialize(spark, spark.range(3), "outside")
    with Scratch(spark) as scratch:
        inside = materialize(spark, spark.range(5), "inside")
    (path,) = scratch.paths
    assert inside.count() == 5
    scratch.remove()
    assert not os.path.exists(path.removeprefix("file:"))
    assert outside.count() == 3
