"""Path checks through Spark's Hadoop file system, so they work on any store."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import lru_cache

from pyspark.sql import SparkSession

MOVES_AT_ONCE = 16


@lru_cache(maxsize=1)
def _path_class(jvm):
    # Finding a class by its name takes several calls to the JVM, so it is kept.
    return jvm.org.apache.hadoop.fs.Path


def _fs_path(spark: SparkSession, path: str):
    p = _path_class(spark.sparkContext._jvm)(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def data_paths(spark: SparkSession, folder: str) -> Iterator[tuple]:
    """Hadoop's status and path of each data file below ``folder``, which may be a file itself.

    Hadoop's own recursive listing looks up the owner of each file, for which a local store
    starts a process every time."""
    fs, root = _fs_path(spark, folder)
    folders = [root]
    while folders:
        for status in fs.listStatus(folders.pop()):
            path = status.getPath()
            if status.isDirectory():
                folders.append(path)
            elif not path.getName().startswith(("_", ".")):
                yield status, path


def data_files(spark: SparkSession, folder: str) -> list[str]:
    """Where the data files below ``folder`` lie, as sorted paths that start behind it."""
    if not exists(spark, folder):
        return []
    fs, root = _fs_path(spark, folder)
    start = len(fs.makeQualified(root).toString())
    return sorted(path.toString()[start:] for _, path in data_paths(spark, folder))


def move_file(spark: SparkSession, source: str, target: str) -> None:
    """Move one file. It may have been moved there before; it must be in one of the two places."""
    fs, path = _fs_path(spark, source)
    _, to = _fs_path(spark, target)
    if fs.exists(path):
        fs.mkdirs(to.getParent())
        if not fs.rename(path, to):
            raise OSError(f"could not move {source} to {target}")
    elif not fs.exists(to):
        raise FileNotFoundError(source)


def move_files(spark: SparkSession, source: str, target: str, places: list[str] | None = None) -> None:
    """Move the data files below ``source`` (or those of them at ``places``) to the same
    places below ``target``, several at a time.

    File names are unique, so a move that stopped half-way can simply be repeated."""
    present = data_files(spark, source)
    wanted = present if places is None else sorted(set(places) & set(present))
    with ThreadPoolExecutor(MOVES_AT_ONCE) as pool:
        list(pool.map(lambda place: move_file(spark, f"{source}{place}", f"{target}{place}"), wanted))
