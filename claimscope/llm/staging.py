"""Intermediate tables on shared storage.

A staged table is a Parquet folder below ``spark.checkpoint.dir``.  It cuts
the plan's lineage, every executor can read it, and a lost executor costs
only the tasks it was running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from claimscope.session import work_dir


class Staged:
    """A written table: ``table`` reads it back, ``drop`` removes its files."""

    def __init__(self, df: DataFrame, name: str):
        self.spark = df.sparkSession
        self.path = work_dir(self.spark, name)
        df.write.option("compression", "zstd").parquet(self.path)
        self.table = self.spark.read.schema(df.schema).parquet(self.path)

    def drop(self) -> None:
        """Remove the folder written by this object; nothing may read it any more."""
        jvm = self.spark._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.path)
        path.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf()).delete(path, True)


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once and read back; the files stay for the readers of the result."""
    return Staged(df, name).table
