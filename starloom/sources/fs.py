"""File-system listing through the session's Hadoop configuration.

Listing goes through Hadoop's ``FileSystem`` for the path's scheme, so local
folders, HDFS and object stores behave alike.  Only metadata (names and
markers) passes through the driver, never table data.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists."""
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, folder: str) -> list[tuple[str, str, bool]]:
    """(name, full path, is folder) of the entries directly in ``folder``; empty when it is absent."""
    fs, p = _fs_and_path(spark, folder)
    if not fs.exists(p):
        return []
    return [(s.getPath().getName(), s.getPath().toString(), bool(s.isDirectory()))
            for s in fs.listStatus(p)]


def list_files(spark: SparkSession, folder: str, suffix: str = "") -> list[tuple[str, str]]:
    """(path below the folder, full path) of all files under ``folder`` whose name ends so, sorted."""
    found = []
    for name, full, is_folder in list_names(spark, folder):
        if is_folder:
            found += [(f"{name}/{below}", path) for below, path in list_files(spark, full, suffix)]
        elif name.endswith(suffix):
            found.append((name, full))
    return sorted(found)


def read_small_text(spark: SparkSession, path: str) -> str:
    """The content of a small UTF-8 file, such as a query."""
    fs, p = _fs_and_path(spark, path)
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def touch(spark: SparkSession, path: str, text: str = "") -> None:
    """Create (or replace) a small file holding ``text``."""
    fs, p = _fs_and_path(spark, path)
    out = fs.create(p, True)
    if text:
        out.write(bytearray(text.encode("utf-8")))
    out.close()


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder with its contents. For folders that the calling code has written itself in the same run."""
    fs, p = _fs_and_path(spark, path)
    fs.delete(p, True)


def total_size(spark: SparkSession, paths: list[str]) -> int:
    """Total bytes of the given files (folders counted with their contents)."""
    total = 0
    for path in paths:
        fs, p = _fs_and_path(spark, path)
        if fs.exists(p):
            total += int(fs.getContentSummary(p).getLength())
    return total
