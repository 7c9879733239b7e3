"""File listing helpers that use the Hadoop FileSystem API to support any file system Spark can read."""

from collections.abc import Iterator

from pyspark.sql import SparkSession


def has_data_files(spark: SparkSession, path: str) -> bool:
    """Return whether a directory exists and contains a data file at any depth. Stops at the first match."""
    return any(
        not is_dir or has_data_files(spark, f"{path}/{name}")
        for name, is_dir in _entries(spark, path)
    )


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of the immediate subdirectories, or an empty list if ``path`` does not exist."""
    return sorted(name for name, is_dir in _entries(spark, path) if is_dir)


def _entries(spark: SparkSession, path: str) -> Iterator[tuple[str, bool]]:
    """Yield ``(name, is_dir)`` for each directory entry, skipping those that Spark's readers treat as hidden."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    if not fs.exists(hadoop_path):
        return
    statuses = fs.listStatusIterator(hadoop_path)
    while statuses.hasNext():
        status = statuses.next()
        name = status.getPath().getName()
        if not name.startswith(".") and (not name.startswith("_") or "=" in name):
            yield name, status.isDirectory()
