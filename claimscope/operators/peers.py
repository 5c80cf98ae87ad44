"""Fair comparison of providers: against their own case mix, and among providers with similar mixes."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimscope.operators.joins import provider_side
from claimscope.operators.versions import current_claims
from claimscope.sources.sinks import write_parquet


def cases_by_provider(claims: DataFrame, providers: DataFrame, by: list[str]) -> DataFrame:
    """Discharges, readmissions and charges per known provider and group of ``by``.

    From current claims with discharges.  ``judged`` counts the discharges
    whose readmissions are known, ``charged`` those with a billed amount.
    Claims are summed before they meet the providers, so a large provider
    is a few rows per task.
    """
    needed = ["claim_id", "submitted_at", "provider_id", "total_discharges", "readmitted_30day", "avg_covered_charges", *by]
    rows = current_claims(claims.select(*needed)).where((F.col("total_discharges") > 0) & F.col("provider_id").isNotNull())
    d, charge = F.col("total_discharges"), F.col("avg_covered_charges")
    sums = rows.groupBy("provider_id", *by).agg(
        F.sum(d).alias("total_patients"),
        F.coalesce(F.sum("readmitted_30day"), F.lit(0)).alias("readmissions"),
        F.coalesce(F.sum(F.when(F.col("readmitted_30day").isNotNull(), d)), F.lit(0)).alias("judged"),
        F.sum(charge * d).cast("double").alias("billed"),
        F.coalesce(F.sum(F.when(charge.isNotNull(), d)), F.lit(0)).alias("charged"),
    )
    return sums.join(provider_side(providers, []), "provider_id", "left_semi")


def case_mix_benchmark(claims: DataFrame, providers: DataFrame) -> DataFrame:
    """Readmissions and charges of every provider against what its own cases would give at the average of all.

    A case is a diagnosis-group code and an age group.  A ratio above 1 means
    more than expected; it is null where nothing is expected.  Expected and
    actual readmissions have the same total over all providers.
    """
    cell = ["drg_code", "patient_age_group"]
    cases = cases_by_provider(claims, providers, cell)
    average = cases.groupBy(*[F.col(c).alias(f"_{c}") for c in cell]).agg(
        (F.sum("readmissions") / F.nullif(F.sum("judged"), F.lit(0))).alias("rate"),
        (F.sum("billed") / F.nullif(F.sum("charged"), F.lit(0))).alias("charge"),
    )
    same = F.col("drg_code").eqNullSafe(F.col("_drg_code")) & F.col("patient_age_group").eqNullSafe(F.col("_patient_age_group"))

    def total(value: Column) -> Column:
        return F.coalesce(F.sum(value), F.lit(0.0))

    sums = cases.join(average, same).groupBy("provider_id").agg(
        F.sum("total_patients").alias("total_patients"),
        F.sum("readmissions").alias("readmissions"),
        total(F.col("judged") * F.col("rate")).alias("expected_readmissions"),
        total(F.col("billed")).alias("billed"),
        total(F.col("charged") * F.col("charge")).alias("expected_billed"),
    )
    return sums.select(
        "provider_id",
        "total_patients",
        "readmissions",
        "expected_readmissions",
        F.try_divide("readmissions", "expected_readmissions").alias("readmission_ratio"),
        F.try_divide("billed", "expected_billed").alias("billed_ratio"),
    ).orderBy(F.col("readmission_ratio").desc_nulls_last(), "provider_id")


def diagnosis_mix(cases: DataFrame) -> DataFrame:
    """Each provider's share of discharges per diagnosis category, as a ``mix`` vector.

    A null category is one of its own.  The vector has a place for every
    category; Spark's pivot refuses data with more than
    ``spark.sql.pivotMaxValues`` of them.
    """
    category = F.when(F.col("diagnosis_category").isNull(), "none").otherwise(F.concat(F.lit("="), "diagnosis_category")).alias("category")
    wide = cases.select("provider_id", category, "total_patients").groupBy("provider_id").pivot("category").sum("total_patients")
    places = [f"c{i}" for i in range(len(wide.columns) - 1)]
    counts = wide.toDF("provider_id", *places).na.fill(0)
    whole = sum((F.col(p) for p in places), F.lit(0))
    shares = counts.select("provider_id", *[(F.col(p) / whole).alias(p) for p in places])
    return VectorAssembler(inputCols=places, outputCol="mix").transform(shares).select("provider_id", "mix")


def grouped_by_mix(mixes: DataFrame, k: int, seeds: int = 10) -> DataFrame:
    """``peer_group`` 1 to ``k`` for every provider, by k-means on the mix.

    The search runs until no centre moves.  A start that leaves a group empty
    is dropped for another.  With at most ``k`` different mixes, each is a
    group.
    """
    distinct = mixes.select("mix").distinct().limit(k + 1).count()
    if distinct <= k:
        numbered = Window.orderBy(F.col("mix").cast("string"))
        groups = mixes.select("mix").distinct().select(F.col("mix").alias("_mix"), F.row_number().over(numbered).cast("long").alias("peer_group"))
        return mixes.join(F.broadcast(groups), F.col("mix") == F.col("_mix")).drop("_mix")
    for seed in range(1, seeds + 1):
        model = KMeans(featuresCol="mix", predictionCol="peer_group", k=k, seed=seed, maxIter=500, tol=0.0).fit(mixes)
        if len(model.clusterCenters()) == k and min(model.summary.clusterSizes) > 0:
            break
    return model.transform(mixes).withColumn("peer_group", F.col("peer_group").cast("long") + 1)


def provider_peer_groups(claims: DataFrame, providers: DataFrame, staging: str, k: int = 5) -> DataFrame:
    """Providers grouped by similar diagnosis mixes, each with its own readmission rate and its group's.

    ``staging`` is a folder on shared storage for the providers' sums, which
    the search reads in every round.
    """
    sums = cases_by_provider(claims, providers, ["diagnosis_category"])
    write_parquet(sums, staging)
    cases = claims.sparkSession.read.schema(sums.schema).parquet(staging)
    grouped = grouped_by_mix(diagnosis_mix(cases), k).select("provider_id", "peer_group")
    own = cases.groupBy("provider_id").agg(F.sum("readmissions").alias("readmissions"), F.sum("judged").alias("judged"))
    rows = grouped.join(own, "provider_id")
    groups = rows.groupBy("peer_group").agg(_rate(F.sum("readmissions"), F.sum("judged")).alias("peer_rate_pct"))
    return rows.join(F.broadcast(groups), "peer_group").select(
        "provider_id", "peer_group", _rate(F.col("readmissions"), F.col("judged")).alias("readmit_rate_pct"), "peer_rate_pct"
    ).orderBy("peer_group", "provider_id")


def _rate(readmissions: Column, discharges: Column) -> Column:
    return F.try_divide(readmissions * 100.0, discharges)
