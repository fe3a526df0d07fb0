"""File-system helpers that go through Hadoop's FileSystem API, so they work on any cluster store."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import DataFrame, SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def list_names(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def stamp(spark: SparkSession, path: str) -> str:
    """A short text that changes when any file at or below ``path`` is added, removed or written anew."""
    def listing(folder: str) -> str:
        fs, p = _fs_path(spark, folder)
        found = fs.listStatus(p)
        # One call for all files of a folder; reading a file changes its access time only.
        text = re.sub(r"access_time=\d+", "", spark.sparkContext._jvm.scala.runtime.ScalaRunTime.stringOf(found))
        if "isDirectory=true" in text:
            text += "".join(listing(s.getPath().toString()) for s in found if s.isDirectory() and s.getPath().toString() != folder)
        return text

    return hashlib.sha256(listing(path).encode()).hexdigest() if exists(spark, path) else ""


def data_files(spark: SparkSession, path: str) -> list[str]:
    """All files at or below a path, but for those that Spark would skip."""
    fs, p = _fs_path(spark, path)
    found, listed = [], fs.listFiles(p, True)
    while listed.hasNext():
        file = listed.next().getPath()
        if not file.getName().startswith(("_", ".")):
            found.append(file.toString())
    return sorted(found)


def first_line(spark: SparkSession, path: str) -> str | None:
    """The first line of a text file in UTF-8, compressed or not; None if it is empty."""
    jvm, (fs, p) = spark.sparkContext._jvm, _fs_path(spark, path)
    opened = fs.open(p)
    codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(spark.sparkContext._jsc.hadoopConfiguration()).getCodec(p)
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(codec.createInputStream(opened) if codec else opened, "UTF-8"))
    try:
        return reader.readLine()
    finally:
        reader.close()


def table_stream(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A table of a data folder read as a stream of appended files.

    The stream source watches a folder; when the table is a single file, a
    glob that matches exactly that file is watched instead.
    """
    path = f"{base_dir.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    src = path if is_dir(spark, path) else f"{base_dir.rstrip('/')}/{name}.parque[t]"
    return spark.readStream.schema(schema).parquet(src)
