"""What state, hospital type, diagnosis, age and year each do to readmissions."""

from __future__ import annotations

import math

from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimscope.operators.joins import attach_providers
from claimscope.operators.versions import current_claims
from claimscope.sources.sinks import write_parquet

FACTORS = ["state", "provider_type", "diagnosis_category", "patient_age_group", "discharge_year"]


def readmission_effects(claims: DataFrame, providers: DataFrame, staging: str) -> DataFrame:
    """The relative risk of every level of every factor, the other factors being equal.

    A Poisson regression of readmissions with discharges as exposure, in which
    each level multiplies the expected count.  At its solution, expected and
    actual readmissions agree in total for every level.  Multipliers average 1
    over a factor's discharges; without any readmissions they are null.  Null
    is a level of its own.

    Claims are first summed per combination of levels, which the columns'
    domains bound; ``staging`` is a folder on shared storage for these sums.
    """
    needed = ["claim_id", "submitted_at", "provider_id", "total_discharges", "readmitted_30day", *FACTORS[2:]]
    rows = current_claims(claims.select(*needed)).where((F.col("total_discharges") > 0) & (F.col("readmitted_30day") >= 0))
    measures = [F.sum("total_discharges").alias("total_patients"), F.sum("readmitted_30day").alias("readmissions")]
    summed = rows.groupBy("provider_id", *FACTORS[2:]).agg(*measures)
    again = [F.sum("total_patients").alias("total_patients"), F.sum("readmissions").alias("readmissions")]
    cells = attach_providers(summed, providers, FACTORS[:2]).groupBy(*[F.col(f).cast("string").alias(f) for f in FACTORS]).agg(*again)
    write_parquet(cells, staging)
    cells = claims.sparkSession.read.schema(cells.schema).parquet(staging)

    levels = None
    for factor in FACTORS:
        one = cells.groupBy(F.lit(factor).alias("factor"), F.col(factor).alias("level")).agg(*again)
        levels = one if levels is None else levels.union(one)
    fitted = _multipliers(cells)
    known = claims.sparkSession.createDataFrame(fitted, "_factor string, _level string, multiplier double")
    joined = levels.join(F.broadcast(known), (F.col("factor") == F.col("_factor")) & F.col("level").eqNullSafe(F.col("_level")), "left")
    means = joined.groupBy(F.col("factor").alias("_f")).agg((F.sum(F.col("multiplier") * F.col("total_patients")) / F.sum("total_patients")).alias("mean"))
    return joined.join(F.broadcast(means), F.col("factor") == F.col("_f")).select(
        "factor", "level", "total_patients", "readmissions", (F.col("multiplier") / F.col("mean")).alias("relative_risk")
    ).orderBy("factor", F.col("level").asc_nulls_first())


def _multipliers(cells: DataFrame) -> list[tuple]:
    """The fitted multiplier of every level: (factor, level, multiplier); none without readmissions."""
    if not (cells.agg(F.sum("readmissions")).first()[0] or 0):
        return []
    # A mark before each text keeps null apart from the texts.
    marked = cells.select(*[F.coalesce(F.concat(F.lit("="), f), F.lit("null")).alias(f) for f in FACTORS], "readmissions", F.log("total_patients").alias("exposure"))
    indexer = StringIndexer(inputCols=FACTORS, outputCols=[f"{f}_i" for f in FACTORS]).fit(marked)
    labels = dict(zip(FACTORS, indexer.labelsArray))
    # A factor with one level has nothing to tell apart.
    varied = [f for f in FACTORS if len(labels[f]) > 1]
    coefficients, sizes = [], {f: len(labels[f]) - 1 for f in varied}
    if varied:
        encoder = OneHotEncoder(inputCols=[f"{f}_i" for f in varied], outputCols=[f"{f}_v" for f in varied])
        indexed = indexer.transform(marked)
        encoded = VectorAssembler(inputCols=[f"{f}_v" for f in varied], outputCol="features").transform(encoder.fit(indexed).transform(indexed))
        model = GeneralizedLinearRegression(
            family="poisson", link="log", labelCol="readmissions", offsetCol="exposure", maxIter=50, tol=1e-9
        ).fit(encoded)
        coefficients = model.coefficients.toArray().tolist()
    out = []
    for factor in FACTORS:
        # The last level is the one that the others are measured against.
        own = [coefficients.pop(0) for _ in range(sizes.get(factor, 0))] + [0.0]
        for label, value in zip(labels[factor], own):
            out.append((factor, None if label == "null" else label[1:], math.exp(value)))
    return out
