"""Tables that grow by whole batches of a stream, however often a batch is tried.

Every try of a batch writes under a name of its own, and the batch counts once
that name is entered in the list of batches. What a failed try has left behind
is never read, and nothing has to be removed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.operators.store import read_if_exists

BATCHES_DDL = "batch bigint, try string"
PARTS = 64


def part_of(*keys: str) -> Column:
    """The part of a table that a key belongs to, so that a batch reads only the parts it touches."""
    return F.pmod(F.xxhash64(*keys), F.lit(PARTS)).cast("int")


class BatchStore:
    """One try of a batch, and the tables of ``folder`` as the batches before it left them."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder, self.name = spark, folder, uuid.uuid4().hex

    def batches(self) -> DataFrame:
        return read_if_exists(self.spark, f"{self.folder}/batches", BATCHES_DDL)

    def has(self, batch_id: int) -> bool:
        return not self.batches().filter(F.col("batch") == batch_id).isEmpty()

    def read(self, table: str, ddl: str) -> DataFrame:
        """The rows of all batches taken in, with their batch and part."""
        rows = read_if_exists(self.spark, f"{self.folder}/{table}", f"{ddl}, try string, part int")
        return rows.join(self.batches(), "try").drop("try")

    def write(self, table: str, ddl: str, rows: DataFrame) -> DataFrame:
        """Write this try's rows, which have a ``part``, and return them as written."""
        path = f"{self.folder}/{table}"
        rows.withColumn("try", F.lit(self.name)).write.mode("append").partitionBy("try", "part").parquet(path)
        return read_if_exists(self.spark, path, f"{ddl}, try string, part int").filter(F.col("try") == self.name).drop("try")

    def commit(self, batch_id: int) -> None:
        """From now on the batch counts, with all that this try has written."""
        self.spark.createDataFrame([(batch_id, self.name)], BATCHES_DDL).coalesce(1).write.mode("append").parquet(
            f"{self.folder}/batches")


def parts_in(rows: DataFrame) -> list[int]:
    """The parts that occur in ``rows``, at most ``PARTS``."""
    return [row.part for row in rows.select("part").distinct().collect()]
