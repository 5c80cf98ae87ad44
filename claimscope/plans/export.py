"""The BI export run: six named datasets written as CSV or Parquet folders.

The flat extract is written in the order of the claims table: sorting every
claim would shuffle and spill the whole table, and files sorted one by one give
readers no order.  The five summaries are small and each lands in a single file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from claimscope.operators import reports
from claimscope.sources.sinks import write_csv, write_parquet, write_partitioned

BUNDLE_SCHEMA = StructType(
    [
        StructField("dataset", StringType()),
        StructField("sheet_name", StringType()),
        StructField("row_count", LongType()),
    ]
)

# Dataset folder names and their sheet names in the BI workbook.
SHEETS = {
    "claims_flat": "Claims_Flat",
    "summary_by_state": "By_State",
    "summary_by_diagnosis": "By_Diagnosis",
    "summary_by_provider": "By_Provider_Type",
    "summary_by_age": "By_Age_Group",
    "summary_by_year": "By_Year",
}


def bundle_datasets(claims: DataFrame, providers: DataFrame, repeated: bool = True) -> dict[str, DataFrame]:
    """The six BI datasets by folder name; ``repeated=False`` for claims with one row each."""
    return {
        "claims_flat": reports.claims_flat(claims, providers, ordered=False),
        "summary_by_state": reports.state_summary(claims, providers, distinct_claims=repeated),
        "summary_by_diagnosis": reports.cost_by_diagnosis(claims),
        "summary_by_provider": reports.provider_type_performance(claims, providers),
        "summary_by_age": reports.readmission_by_age(claims),
        "summary_by_year": reports.yearly_trends(claims),
    }


def _export(spark: SparkSession, claims: DataFrame, providers: DataFrame, root: str, writer, repeated: bool = True) -> DataFrame:
    rows = []
    for name, df in bundle_datasets(claims, providers, repeated).items():
        rows.append((name, SHEETS[name], writer(df, f"{root.rstrip('/')}/{name}")))
    return spark.createDataFrame(rows, BUNDLE_SCHEMA)


def export_bundle(spark: SparkSession, claims: DataFrame, providers: DataFrame, root: str, repeated: bool = True) -> DataFrame:
    """Write the six datasets as CSV folders under ``root``; report each one's row count.

    ``repeated=False`` says that every claim has one row, which saves counting distinct claims.
    """
    return _export(spark, claims, providers, root, write_csv, repeated)


def export_parquet_bundle(spark: SparkSession, claims: DataFrame, providers: DataFrame, root: str) -> DataFrame:
    """Write the six datasets as typed Parquet folders under ``root``; report row counts."""
    return _export(spark, claims, providers, root, write_parquet)


def write_claims_by_year(spark: SparkSession, claims: DataFrame, providers: DataFrame, path: str) -> DataFrame:
    """Write the flat extract partitioned by discharge year; report rows written per year.

    The counts are read back from the written folders (Parquet footers and
    folder names), so they describe exactly what landed on storage.
    """
    flat = reports.claims_flat(claims, providers, ordered=False)
    write_partitioned(flat, path, "discharge_year")
    written = spark.read.schema(flat.schema).parquet(path)
    return (
        written.groupBy("discharge_year")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .coalesce(1)
        .sortWithinPartitions(F.col("discharge_year").asc_nulls_first())
    )
