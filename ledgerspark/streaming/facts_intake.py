"""Current values of XBRL facts, kept up to date as observations land.

The stream reads each landed file of observations once. For every fact that a
batch touches, its new state is added to the store: the current value, how often
it was observed and the different values it has had. The latest state of a fact
counts; states whose value replaced another one are the log of restatements.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerspark.operators.fact_series import FACT
from ledgerspark.sources.facts import flatten_facts
from ledgerspark.streaming.batch_store import BatchStore, part_of, parts_in

LANDED_DDL = (
    "cik bigint, entity_name string, taxonomy string, concept string, label string, unit string, unit_pos int, item_pos int, "
    "start string, end string, val decimal(28,6), accn string, fy int, fp string, form string, filed string, frame string"
)
FACT_DDL = (
    "cik string, concept string, unit string, period_start date, period_end date, "
    "latest struct<filed: date, item_pos: int, value: decimal(28,6), accession: string>, observations bigint, "
    "known array<decimal(28,6)>, replaced decimal(28,6), restated boolean"
)


def _latest_states(states: DataFrame) -> DataFrame:
    """The state of each fact after its last batch."""
    columns = ["latest", "observations", "known"]
    return states.groupBy(*FACT).agg(F.max_by(F.struct(*columns), "batch").alias("s")).select(*FACT, *[
        F.col(f"s.{name}").alias(name) for name in columns])


def take_in_facts(batch: DataFrame, batch_id: int, store_dir: str) -> None:
    """Bring the facts that ``batch`` observes up to date; a batch taken in before changes nothing."""
    store = BatchStore(batch.sparkSession, store_dir)
    if store.has(batch_id):
        return
    landed = flatten_facts(batch).groupBy(*FACT).agg(
        F.max(F.struct("filed", "item_pos", "value", "accession")).alias("latest"),
        F.count(F.lit(1)).alias("observations"), F.collect_set("value").alias("known"),
    ).withColumn("part", part_of("cik", "concept"))
    before = _latest_states(store.read("facts", FACT_DDL).filter(F.col("part").isin(parts_in(landed)))).select(
        *[F.col(name).alias(f"_{name}") for name in [*FACT, "latest", "observations", "known"]])
    same = reduce(lambda a, b: a & b, [F.col(name).eqNullSafe(F.col(f"_{name}")) for name in FACT])
    latest = F.greatest("latest", "_latest")
    restated = F.col("_latest").isNotNull() & ~latest["value"].eqNullSafe(F.col("_latest.value"))
    merged = landed.join(before, same, "left").select(
        *FACT, latest.alias("latest"), (F.col("observations") + F.coalesce("_observations", F.lit(0))).alias("observations"),
        F.when(F.col("_known").isNull(), F.col("known")).otherwise(F.array_union("known", "_known")).alias("known"),
        F.when(restated, F.col("_latest.value")).alias("replaced"), restated.alias("restated"), "part")
    store.write("facts", FACT_DDL, merged)
    store.commit(batch_id)


def current_facts(spark: SparkSession, store_dir: str) -> DataFrame:
    """Every fact taken in so far with the value filed last."""
    return _latest_states(BatchStore(spark, store_dir).read("facts", FACT_DDL)).select(
        *FACT, "latest.value", "latest.accession", "latest.filed", "observations",
        F.size("known").cast("bigint").alias("distinct_values"))


def restatements(spark: SparkSession, store_dir: str) -> DataFrame:
    """A row for each time that a batch changed the current value of a fact landed before."""
    return BatchStore(spark, store_dir).read("facts", FACT_DDL).filter("restated").select(
        *FACT, F.col("replaced").alias("old_value"), F.col("latest.value").alias("new_value"), "latest.accession",
        "latest.filed", "batch")


def start_facts_intake(spark: SparkSession, landing: str, store_dir: str, available_now: bool = True,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the stream from the folder or file pattern ``landing`` into the store in ``store_dir``.

    ``store_dir`` must be a shared folder kept between runs. ``available_now``
    processes what has landed and stops; otherwise the stream keeps running.
    """
    reader = spark.readStream.schema(LANDED_DDL)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    writer = reader.parquet(landing).writeStream.foreachBatch(
        lambda batch, batch_id: take_in_facts(batch, batch_id, store_dir)
    ).option("checkpointLocation", f"{store_dir}/checkpoint")
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()
