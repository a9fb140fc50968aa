"""Small files and folders in any file system that Spark reads, such as HDFS or an object store."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _located(spark: SparkSession, path: str):
    """The file system of a path and the path as that file system takes it."""
    context = spark.sparkContext
    place = context._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(context._jsc.hadoopConfiguration()), place


def file_names(spark: SparkSession, folder: str) -> list[str]:
    """Names in a folder; none if it does not exist."""
    system, place = _located(spark, folder)
    return [status.getPath().getName() for status in system.listStatus(place)] if system.exists(place) else []


def read_text(spark: SparkSession, path: str) -> str:
    system, place = _located(spark, path)
    stream = system.open(place)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a file that readers see whole or not at all; an existing one is an error."""
    system, place = _located(spark, path)
    _, draft = _located(spark, f"{path}.draft")
    stream = system.create(draft, True)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    if system.exists(place) or not system.rename(draft, place):
        raise FileExistsError(path)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder with its files. Callers pass only folders that they made in the same run."""
    system, place = _located(spark, path)
    system.delete(place, True)
