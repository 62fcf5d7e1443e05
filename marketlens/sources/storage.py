"""Small storage helpers built on the public DataFrame reader and writer."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists; resolving a text source lists the path
    without running a job and fails for a missing one."""
    try:
        spark.read.format("text").load(path)
    except AnalysisException as error:
        if "PATH_NOT_FOUND" in str(error) or "Path does not exist" in str(error):
            return False
        raise
    return True


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Files and folders that a path pattern names, on whatever store it names."""
    target = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    found = target.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(target)
    return [status.getPath().toString() for status in found or []]


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder on whatever store ``path`` names; only for folders that the caller wrote itself."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)
