"""Session settings and shared storage locations.

Jobs that persist tables (stored directories, histories, calendars) or cut
lineage write under the cluster's shared checkpoint folder, read from the
session setting ``spark.checkpoint.dir``. Only a local session without that
setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Statement pages are parsed in Arrow batches; keep batches small so one
    # batch of large HTML pages stays well inside a Python worker's memory.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "256",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "ledgerspark") -> SparkSession:
    """Return a session with the settings these jobs are tuned for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def parse_parallelism(spark: SparkSession, source: DataFrame | None = None) -> int:
    """Partitions for CPU-heavy Python steps: the most of shuffle partitions, cores and input splits.

    Adaptive execution sizes partitions by bytes, which puts a whole small
    table of pages in one task; an explicit count keeps every core parsing.
    ``source`` is the landed table the pages come from (a plain scan, so
    counting its splits runs no job): with at least one partition per input
    split, bounded by ``spark.sql.files.maxPartitionBytes``, the share of
    each parse task stays bounded however large the table grows.
    """
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    n = max(shuffle, spark.sparkContext.defaultParallelism)
    if source is not None:
        n = max(n, source.rdd.getNumPartitions())
    return n


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for written tables: the session's checkpoint folder.

    A local session without ``spark.checkpoint.dir`` gets a new temporary
    folder; a cluster session must name a shared one.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
        if current:
            sc.setCheckpointDir(current)
    if not current:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder all executors share")
        current = tempfile.mkdtemp(prefix="ledgerspark-")
        spark.conf.set("spark.checkpoint.dir", current)
        sc.setCheckpointDir(current)
        current = sc.getCheckpointDir() or current
    return current.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


class Scratch:
    """The tables that ``materialize`` writes while this is active.

    Results are lazy and go on reading these tables, so only the caller knows
    when they are done with: write or collect the result, then ``remove``.
    """

    _active: list[Scratch] = []

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.paths: list[str] = []

    def __enter__(self) -> Scratch:
        Scratch._active.append(self)
        return self

    def __exit__(self, *_) -> None:
        Scratch._active.remove(self)

    def remove(self) -> None:
        """Delete the tables written while this was active, and nothing else."""
        sc = self.spark.sparkContext
        while self.paths:
            path = sc._jvm.org.apache.hadoop.fs.Path(self.paths.pop())
            path.getFileSystem(sc._jsc.hadoopConfiguration()).delete(path, True)


def materialize(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and read it back.

    Cuts lineage so several downstream branches reuse one computation (for
    example one parse of every page) and a lost executor re-reads files
    instead of recomputing the whole plan.
    """
    path = run_dir(spark, name)
    for scratch in Scratch._active[-1:]:
        scratch.paths.append(path)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
