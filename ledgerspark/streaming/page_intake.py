"""Incremental intake of newly landed report pages with Structured Streaming.

The stream reads each landed Parquet file of (cik, accession, file_name,
content) once. A store folder holds its checkpoint and two tables:

- ``cells``: the cells of every page, in the layout of ``sources.pages.page_cells``;
- ``register``: for each page of a batch its landings and the cells it added.

A page is parsed when it first lands. Later landings find it in the register,
pages without cells too; a batch reads only the parts of the register that its
pages belong to. A batch tried again after a failure starts afresh.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerspark.functions.html_cells import CELL_DDL
from ledgerspark.session import parse_parallelism
from ledgerspark.sources.pages import PAGE_DDL, PAGE_KEY, distinct_pages, page_cells
from ledgerspark.streaming.batch_store import BatchStore, part_of, parts_in

REGISTER_DDL = "cik string, accession string, file_name string, landings bigint, cells bigint"


def take_in_pages(batch: DataFrame, batch_id: int, store_dir: str) -> None:
    """Add the cells of the pages that ``batch`` lands for the first time, and register its landings."""
    spark = batch.sparkSession
    store = BatchStore(spark, store_dir)
    if store.has(batch_id):
        return
    landings = batch.groupBy(*PAGE_KEY).agg(F.count(F.lit(1)).alias("landings")).withColumn("part", part_of(*PAGE_KEY))
    known = store.read("register", REGISTER_DDL).filter(F.col("part").isin(parts_in(landings)))
    fresh = batch.select(*PAGE_KEY, "content").join(known.select(*PAGE_KEY), PAGE_KEY, "left_anti")
    cells = store.write("cells", CELL_DDL, page_cells(distinct_pages(fresh, parse_parallelism(spark))).withColumn(
        "part", part_of(*PAGE_KEY)))
    added = cells.groupBy(*PAGE_KEY).agg(F.count(F.lit(1)).alias("cells"))
    store.write("register", REGISTER_DDL, landings.join(added, PAGE_KEY, "left").fillna(0, ["cells"]))
    store.commit(batch_id)


def page_register(spark: SparkSession, store_dir: str) -> DataFrame:
    """Every page taken in so far, with the number of times it landed and of its cells."""
    return BatchStore(spark, store_dir).read("register", REGISTER_DDL).groupBy(*PAGE_KEY).agg(
        F.sum("landings").alias("landings"), F.sum("cells").alias("cells"))


def stored_cells(spark: SparkSession, store_dir: str) -> DataFrame:
    """The cells of every page taken in so far."""
    return BatchStore(spark, store_dir).read("cells", CELL_DDL).drop("batch", "part")


def start_page_intake(spark: SparkSession, landing: str, store_dir: str, available_now: bool = True,
                      max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the stream from the folder or file pattern ``landing`` into the tables in ``store_dir``.

    ``store_dir`` must be a shared folder kept between runs, so a restarted
    stream resumes after the last committed batch. ``available_now`` processes
    what has landed and stops; otherwise the stream keeps running and picks up
    files as they land.
    """
    reader = spark.readStream.schema(PAGE_DDL)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    writer = (
        reader.parquet(landing).writeStream
        .foreachBatch(lambda batch, batch_id: take_in_pages(batch, batch_id, store_dir))
        .option("checkpointLocation", f"{store_dir}/checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
