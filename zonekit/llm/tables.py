"""Tables that the operators read, and those they write for their own later steps."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonekit.session import new_work_dir
from zonekit.sources.tables import read_table

_CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_WRITTEN: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def remove_folder(spark: SparkSession, path: str) -> None:
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write a result below the shared folder and read it back.

    Later steps then read the files and do not compute it again, also when an
    executor is lost. Shuffle files that only served to make it are removed."""
    spark, path = df.sparkSession, f"{new_work_dir(df.sparkSession, label)}/table"
    before = spark.conf.get(_CLEAN_UP)
    spark.conf.set(_CLEAN_UP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_CLEAN_UP, before)
    table = spark.read.schema(df.schema).parquet(path)
    _WRITTEN[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Remove the files of tables that :func:`stored` returned, once nothing reads them any more."""
    for table in tables:
        remove_folder(table.sparkSession, _WRITTEN.pop(table))


def fold(key: str = "doc_id", folds: int = 5) -> Column:
    """Which of ``folds`` parts a row belongs to, by the CRC-32 of its key as text."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds
