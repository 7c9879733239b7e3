"""Scratch space on shared storage for intermediate results that must survive executor loss."""

import atexit
import functools
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

SCRATCH_SETTING = "spark.checkpoint.dir"


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """A new, unused path in the shared folder that the cluster names in ``spark.checkpoint.dir``.

    It lies under the Spark application's id, so whatever a finished run left behind can be told from a live one's.
    """
    app_id = spark.conf.get("spark.app.id")
    return f"{_scratch_root(spark).rstrip('/')}/larder/{app_id}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to scratch storage and read it back, so it is computed only once.

    This truncates the lineage, survives executor loss, and gives the optimizer accurate size statistics.
    """
    spark = df.sparkSession
    path = scratch_path(spark, prefix)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _scratch_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(SCRATCH_SETTING, None) or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not spark.conf.get("spark.master").startswith("local"):
        raise RuntimeError(
            f"Set {SCRATCH_SETTING} to a folder that every executor can reach."
        )
    return _single_machine_root()


@functools.cache
def _single_machine_root() -> str:
    temp_dir = tempfile.mkdtemp(prefix="larder-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir
