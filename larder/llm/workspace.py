"""Temporary shared storage for an operator's intermediate tables, cleaned up when the call ends."""

from pyspark.sql import DataFrame, SparkSession

from larder.sources.scratch import scratch_path

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Workspace:
    """A ``with`` block that has a new folder under ``spark.checkpoint.dir`` to itself.

    Stored tables cut the lineage and outlive any executor. The shuffle files behind them are then of no use, so
    inside the block Spark drops those after each job instead of at some later garbage collection. Nothing that
    leaves the block may read a stored table.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self._spark = spark
        self._folder = scratch_path(spark, purpose)
        self._stored = 0

    def __enter__(self) -> "Workspace":
        self._setting_before = self._spark.conf.get(_SHUFFLE_CLEANUP_CONF)
        self._spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        return self

    def __exit__(self, *_) -> None:
        self._spark.conf.set(_SHUFFLE_CLEANUP_CONF, self._setting_before)
        path = self._spark._jvm.org.apache.hadoop.fs.Path(self._folder)
        path.getFileSystem(
            self._spark._jsparkSession.sessionState().newHadoopConf()
        ).delete(path, True)

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` to Parquet and return a DataFrame that reads it back, so it is computed only once."""
        self._stored += 1
        path = f"{self._folder}/{self._stored}-{name}"
        df.write.parquet(path, compression="zstd")
        return self._spark.read.schema(df.schema).parquet(path)
