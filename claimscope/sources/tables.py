"""Scans of the stored tables, always with the declared schemas.

A table store is a folder holding one Parquet dataset per table, named
``<table>.parquet`` (a single file or a folder of part files).
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from claimscope.schema import CLAIMS_SCHEMA, DRG_CATALOG_SCHEMA, PROVIDERS_SCHEMA


class TableNotFoundError(FileNotFoundError):
    """Raised when a table's path does not exist; the message names the path."""


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` inside the table store at ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_declared(spark: SparkSession, path: str, schema: StructType, what: str) -> DataFrame:
    """Read a Parquet dataset with ``schema``; a missing path fails naming it."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            raise TableNotFoundError(f"{what} table not found at {path}") from exc
        raise


def scan_claims(spark: SparkSession, path: str) -> DataFrame:
    """The whole claims table, values unchanged, with the declared claims schema."""
    return read_declared(spark, path, CLAIMS_SCHEMA, "claims")


def scan_providers(spark: SparkSession, path: str) -> DataFrame:
    """The whole providers table, values unchanged, with the declared schema."""
    return read_declared(spark, path, PROVIDERS_SCHEMA, "providers")


def scan_drg_catalog(spark: SparkSession, path: str) -> DataFrame:
    """The diagnosis-group catalogue with its declared schema."""
    return read_declared(spark, path, DRG_CATALOG_SCHEMA, "drg_catalog")


def read_store(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """``(claims, providers)`` from the table store at ``root``."""
    return (
        scan_claims(spark, table_path(root, "claims")),
        scan_providers(spark, table_path(root, "providers")),
    )
