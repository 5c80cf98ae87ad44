"""The regular full run: raw submissions in, published reports and an account of every row out.

A run's outputs belong together, so they are published together.  Runs write
to two folders in turn and finish with a one-file account that carries the
run's number.  Readers take the folder with the highest number
(:func:`published_folder`), so a run that stops halfway leaves the last whole
one in place, and the next run starts over in the same folder.
"""

from __future__ import annotations

from decimal import Context, Decimal

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimscope.operators.conform import conform_claims
from claimscope.operators.quality import validate_claims, write_validated
from claimscope.plans.export import export_bundle
from claimscope.schema import CLAIM_COLUMNS
from claimscope.sources.sinks import write_parquet

EXACT = Context(prec=38)
ACCOUNT_SCHEMA = "run long, outcome string, claim_rows long, total_discharges long, total_payments decimal(38,2)"


def _last_runs(spark: SparkSession, root: str) -> dict[str, int]:
    """The number of the last whole run in each of the two folders; 0 where there is none."""
    runs = {}
    for folder in (f"{root}/run_a", f"{root}/run_b"):
        try:
            runs[folder] = spark.read.schema(ACCOUNT_SCHEMA).parquet(f"{folder}/account").agg(F.max("run")).first()[0] or 0
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            runs[folder] = 0
    return runs


def published_folder(spark: SparkSession, root: str) -> str | None:
    """The folder of the last whole run under ``root``, or None before the first one.

    It holds ``claims/quarantined=false`` and ``claims/quarantined=true``
    (with ``reasons``), the six BI datasets under ``bi`` and the ``account``.
    """
    runs = _last_runs(spark, root)
    last = max(runs, key=runs.get)
    return last if runs[last] else None


def _measures(copies: Column) -> list[Column]:
    """Rows, discharges and exact payments, each row counted ``copies`` times; 0 without rows."""
    spend = F.coalesce(F.col("avg_total_payments") * F.col("total_discharges"), F.lit(0)).cast("decimal(36,2)")
    sums = (F.sum(copies), F.sum(copies * F.col("total_discharges")), F.sum((spend * copies).cast("decimal(38,2)")))
    return [F.coalesce(s, F.lit(0)).cast(t) for s, t in zip(sums, ("long", "long", "decimal(38,2)"))]


def account_of(claims: DataFrame, checked: DataFrame) -> dict[str, tuple]:
    """What became of every claims row: rows, discharges and payments per outcome.

    ``checked`` holds the current claims with ``quarantined``.  Rows that
    repeat a claim's submission, and those that a later submission replaced,
    are what is left of the received rows.
    """
    copies = F.count(F.lit(1)).alias("copies")
    sent = claims.groupBy("claim_id", "submitted_at").agg(
        copies, F.first("total_discharges").alias("total_discharges"), F.first("avg_total_payments").alias("avg_total_payments")
    )
    totals = tuple(sent.agg(*_measures(F.col("copies")), *_measures(F.lit(1))).first())
    current = {row[0]: tuple(row)[1:] for row in checked.groupBy("quarantined").agg(*_measures(F.lit(1))).collect()}
    nothing = (0, 0, Decimal(0))
    published, quarantined = current.get(False, nothing), current.get(True, nothing)

    def less(a: tuple, b: tuple) -> tuple:
        return (a[0] - b[0], a[1] - b[1], EXACT.subtract(a[2], b[2]))

    received, distinct = totals[:3], totals[3:]
    return {
        "received": received,
        "repeat": less(received, distinct),
        "superseded": less(less(distinct, published), quarantined),
        "quarantined": quarantined,
        "published": published,
    }


def refresh_reports(spark: SparkSession, claims: DataFrame, providers: DataFrame, catalog: DataFrame, root: str) -> DataFrame:
    """Conform, check and publish all claims under ``root``; return the account of the run.

    Current claims that fail a domain rule after repair go to quarantine with
    their reasons; the BI datasets are computed from the others.  The account
    has one row per outcome (``received``, and ``repeat``, ``superseded``,
    ``quarantined`` and ``published``, which add up to it) with its rows,
    discharges and payments.
    """
    root = root.rstrip("/")
    runs = _last_runs(spark, root)
    folder = min(runs, key=runs.get)
    checked = validate_claims(conform_claims(claims, providers, catalog), providers, catalog)
    write_validated(spark, checked, f"{folder}/claims")
    written = spark.read.schema(checked.schema.add("quarantined", "boolean")).parquet(f"{folder}/claims")
    export_bundle(spark, written.where(~F.col("quarantined")).select(*CLAIM_COLUMNS), providers, f"{folder}/bi", False)
    rows = [(max(runs.values()) + 1, outcome, *measures) for outcome, measures in account_of(claims, written).items()]
    account = spark.createDataFrame(rows, ACCOUNT_SCHEMA).coalesce(1)
    # The last write makes the whole run visible.
    write_parquet(account, f"{folder}/account")
    return spark.read.schema(ACCOUNT_SCHEMA).parquet(f"{folder}/account").drop("run")
