"""Intermediate tables on the storage that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from sellerlens.session import storage_root

_written: list[str] = []


def new_folder(spark: SparkSession) -> str:
    """Name a folder of its own under the shared folder; ``drop_stored`` deletes it."""
    path = f"{storage_root(spark)}/steps/{uuid.uuid4().hex}"
    _written.append(path)
    return path


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and read it back.

    This cuts the lineage: a later stage that loses an executor reads the files
    again instead of computing everything before them once more. The files stay
    until ``drop_stored``, because results that read them are lazy.
    """
    spark = df.sparkSession
    path = new_folder(spark)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def stored_tables() -> int:
    """How many intermediate tables this process has written and not deleted."""
    return len(_written)


def drop_stored(spark: SparkSession, first: int = 0, keep_last: bool = False) -> int:
    """Delete the intermediate tables that this process wrote, from number ``first`` on; returns how many.

    Call it once the results built on them have been written. With ``keep_last``
    the newest table stays, which may hold those results.
    """
    hadoop = spark.sparkContext._jsc.hadoopConfiguration()
    end = len(_written) - keep_last
    gone, _written[first:end] = _written[first:end], []
    for name in gone:
        path = spark._jvm.org.apache.hadoop.fs.Path(name)
        path.getFileSystem(hadoop).delete(path, True)
    return len(gone)
