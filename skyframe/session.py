"""Session helpers: shared scratch locations and written intermediate results."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


# Removes a query's shuffle files when it ends; otherwise they stay until the driver collects its garbage.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Rows go to Python workers in batches of 10,000, which long texts make large, unless their bytes are bounded too.
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
# Spark counts each file as so much larger when it deals files out to tasks; by its own 4 MB, a task gets only a few small ones.
OPEN_COST = "spark.sql.files.openCostInBytes"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep state write below it, so a cluster must
    name a folder every executor can reach; without one they raise. Only a
    single-machine (``local``) session gets a fresh temporary folder when the
    setting is absent.
    """
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if not path and spark.sparkContext.master.startswith("local"):
            path = tempfile.mkdtemp(prefix="skyframe-checkpoints-")
        if path:
            spark.sparkContext.setCheckpointDir(path)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for checkpoints and job output"
        )
    return str(path).rstrip("/")


def scratch_folder(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder name under the checkpoint folder."""
    return f"{checkpoint_dir(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def many_small_files(spark: SparkSession) -> Iterator[None]:
    """Within this block, a task reads hundreds of small files, so that the driver needn't keep track of a task for every few.

    It holds for what is computed in the block, not for results that are computed later.
    """
    before = spark.conf.get(OPEN_COST)
    spark.conf.set(OPEN_COST, "65536")
    try:
        yield
    finally:
        spark.conf.set(OPEN_COST, before)


def materialise(df: DataFrame, label: str = "stage") -> DataFrame:
    """Write ``df`` as a Parquet table under the checkpoint folder and read it back.

    Cuts the lineage of a result that several later steps read, computing it
    exactly once (a reliable RDD checkpoint would compute it a second time to
    write it). The table lives in the shared checkpoint folder, so losing an
    executor loses nothing. The shuffle files behind it are of no more use and go.
    """
    spark = df.sparkSession
    path = scratch_folder(spark, label)
    if spark.conf.get(BATCH_BYTES, None) is None:
        spark.conf.set(BATCH_BYTES, "4m")  # stays, since results that the caller writes need it too
    before = spark.conf.get(FREE_SHUFFLES, "false")
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.mode("errorifexists").parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)
