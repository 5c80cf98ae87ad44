"""Writers for BI exports: CSV and Parquet datasets, one folder each.

Every writer replaces earlier output at its path and counts the rows it
writes with ``DataFrame.observe``, so the count comes from the write itself
rather than a second pass over the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructType

# CSV options that make text survive a round trip unchanged: header row,
# RFC 4180 quote doubling, and no trimming of leading or trailing spaces.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


# How many files a task may write at the same time in a partitioned write.
WRITERS = "spark.sql.maxConcurrentOutputFileWriters"
OPEN_FILES = 50

# Stands for quoted empty text while a CSV file is read, so that it differs from a missing value.
QUOTED_EMPTY = "\x00empty\x00"


def _plain_decimals(df: DataFrame) -> DataFrame:
    """Doubles written as plain decimals, never in exponent form, for BI tools.

    Measures hold at most 2 decimal places, so decimal(38, 2) keeps them exactly.
    """
    cols = [
        F.col(f.name).cast("decimal(38,2)").alias(f.name)
        if isinstance(f.dataType, (DoubleType, FloatType))
        else F.col(f.name)
        for f in df.schema.fields
    ]
    return df.select(*cols)


def write_counted(df: DataFrame, path: str, fmt: str, **options: str) -> int:
    """Write ``df`` to ``path`` in ``fmt``, replacing earlier output; return the rows written."""
    seen = Observation()
    counted = df.observe(seen, F.count(F.lit(1)).alias("rows"))
    counted.write.mode("overwrite").options(**options).format(fmt).save(path)
    return int(seen.get["rows"])


def write_csv(df: DataFrame, path: str) -> int:
    """Write ``df`` as CSV with a header and no index column; return the rows written."""
    return write_counted(_plain_decimals(df), path, "csv", **CSV_OPTIONS)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV folder written by :func:`write_csv` back with the declared schema.

    Line breaks inside text, empty text and missing values all come back as
    they were.
    """
    rows = spark.read.schema(schema).options(**CSV_OPTIONS, multiLine="true", emptyValue=QUOTED_EMPTY).csv(path)
    texts = [f.name for f in schema.fields if f.dataType.typeName() == "string"]
    return rows.withColumns({c: F.when(F.col(c) == QUOTED_EMPTY, "").otherwise(F.col(c)) for c in texts})


def export_csv(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as CSV to ``path``, replacing earlier files, and return it read back."""
    write_csv(df, path)
    return read_csv(spark, path, df.schema)


def write_parquet(df: DataFrame, path: str) -> int:
    """Write ``df`` as Parquet with its own types, replacing earlier output; return the rows."""
    return write_counted(df, path, "parquet")


def write_partitioned(df: DataFrame, path: str, column: str) -> None:
    """Write ``df`` as Parquet with one folder per value of ``column``, replacing earlier output.

    A task keeps one file open per value, so rows needn't be sorted, which
    would spill large tables to disk.  Past ``OPEN_FILES`` values Spark sorts
    a task's remaining rows by value.
    """
    conf = df.sparkSession.conf
    before = conf.get(WRITERS)
    conf.set(WRITERS, str(OPEN_FILES))
    try:
        df.write.mode("overwrite").option("compression", "zstd").partitionBy(column).parquet(path)
    finally:
        conf.set(WRITERS, before)
