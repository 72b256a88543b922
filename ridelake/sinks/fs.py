"""Small file-system helpers over the Hadoop FileSystem of the session.

They work for every storage Spark can reach (local, HDFS, object stores)
because they go through the same Hadoop client Spark itself uses.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def table_exists(spark: SparkSession, path: str) -> bool:
    """A folder table exists when its folder holds a commit marker or data."""
    if not path_exists(spark, path):
        return False
    fs, hpath = _fs_and_path(spark, path)
    return len(fs.listStatus(hpath)) > 0


def total_size(spark: SparkSession, path: str) -> int:
    """Bytes stored below a folder."""
    fs, hpath = _fs_and_path(spark, path)
    return int(fs.getContentSummary(hpath).getLength())


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job created itself in this run."""
    fs, hpath = _fs_and_path(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    fs, hsrc = _fs_and_path(spark, src)
    _, hdst = _fs_and_path(spark, dst)
    parent = hdst.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    return bool(fs.rename(hsrc, hdst))


def list_files(spark: SparkSession, folder: str) -> list[tuple[str, int]]:
    """(path, size) of the data files directly inside ``folder``."""
    fs, hpath = _fs_and_path(spark, folder)
    out = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isFile() and not name.startswith(("_", ".")):
            out.append((status.getPath().toString(), int(status.getLen())))
    return out


def list_dirs(spark: SparkSession, folder: str) -> list[tuple[str, str]]:
    """(path, name) of the sub-folders directly inside ``folder``."""
    fs, hpath = _fs_and_path(spark, folder)
    return [(st.getPath().toString(), st.getPath().getName())
            for st in fs.listStatus(hpath) if st.isDirectory()]
