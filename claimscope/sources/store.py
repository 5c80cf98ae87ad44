"""Loading validated tables into a table store.

Both tables' primary keys are checked before either is written, so a
store is never left with one new table and one old one because of a key
problem.  Each write replaces the earlier table; a rerun after a stop
simply replaces whatever a stopped run left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from claimscope.schema import CLAIMS_SCHEMA, PROVIDERS_SCHEMA
from claimscope.sources.tables import table_path

LOAD_REPORT_SCHEMA = StructType(
    [
        StructField("table_name", StringType()),
        StructField("row_count", LongType()),
        StructField("duplicate_keys", LongType()),
        StructField("loaded", BooleanType()),
    ]
)


def key_stats(df: DataFrame, key: str) -> tuple[int, int]:
    """``(rows, keys found in more than one row)`` in one aggregation pass."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    row = per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("rows"),
        F.count_if(F.col("n") > 1).alias("dups"),
    ).first()
    return int(row["rows"]), int(row["dups"])


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """``df`` cast to ``schema``, column by column, in the schema's order."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def load_tables(spark: SparkSession, claims: DataFrame, providers: DataFrame, root: str) -> DataFrame:
    """Check both primary keys and, only when both are clean, write both tables to ``root``.

    Returns ``(table_name, row_count, duplicate_keys, loaded)`` for providers
    and claims.  With any repeated key nothing is written.
    """
    p_rows, p_dups = key_stats(providers, "provider_id")
    c_rows, c_dups = key_stats(claims, "claim_id")
    clean = p_dups == 0 and c_dups == 0
    if clean:
        conform(providers, PROVIDERS_SCHEMA).write.mode("overwrite").parquet(table_path(root, "providers"))
        conform(claims, CLAIMS_SCHEMA).write.mode("overwrite").parquet(table_path(root, "claims"))
    return spark.createDataFrame(
        [("providers", p_rows, p_dups, clean), ("claims", c_rows, c_dups, clean)],
        LOAD_REPORT_SCHEMA,
    )
