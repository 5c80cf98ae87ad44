"""Approximate aggregates against brute-force exact answers."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from claimscope.operators import approx, reports
from claimscope.plans import jobs


def test_approx_claims_within_bounds_of_exact(spark, medium_store):
    claims, providers = jobs.both(spark, medium_store)
    est = {r["state"]: r for r in approx.approx_claims_by_state(claims, providers).collect()}
    exact = {r["state"]: r for r in reports.readmission_by_state(claims, providers).collect()}
    assert set(est) == set(exact)
    for state, row in exact.items():
        bound = 0.05 if row["total_claims"] >= 1000 else 0.20
        assert abs(est[state]["approx_claims"] - row["total_claims"]) <= bound * row["total_claims"]
        assert est[state]["total_patients"] == row["total_patients"]


def test_approx_claims_ignore_repeats(spark, small_store):
    claims, providers = jobs.both(spark, small_store)
    tripled = claims.unionByName(claims).unionByName(claims)
    once = {r["state"]: r["approx_claims"] for r in approx.approx_claims_by_state(claims, providers).collect()}
    thrice = {r["state"]: r["approx_claims"] for r in approx.approx_claims_by_state(tripled, providers).collect()}
    assert once == thrice


def test_quantiles_are_values_with_ranks_near_target(spark, medium_store):
    claims = jobs.claims_of(spark, medium_store)
    q = approx.charge_quantiles_by_category(claims)
    priced = claims.where(F.col("avg_covered_charges").isNotNull()).select(
        "diagnosis_category", F.col("avg_covered_charges").cast("double").alias("v")
    )
    ranked = priced.withColumn(
        "lo", F.rank().over(Window.partitionBy("diagnosis_category").orderBy("v"))
    ).withColumn("hi", F.count(F.lit(1)).over(Window.partitionBy("diagnosis_category", "v")) + F.col("lo") - 1)
    for row in q.collect():
        cat, n = row["diagnosis_category"], row["n_values"]
        assert row["p50_charge"] <= row["p90_charge"]
        for value, target in ((row["p50_charge"], 0.5 * n), (row["p90_charge"], 0.9 * n)):
            match = ranked.where(F.col("diagnosis_category").eqNullSafe(F.lit(cat)) & (F.col("v") == value)).first()
            assert match is not None
            lo, hi = match["lo"], match["hi"]
            gap = 0 if lo <= target <= hi else min(abs(lo - target), abs(hi - target))
            assert gap <= max(1, 0.01 * n)


def test_approx_claims_without_broadcast_use_per_provider_sketches_within_bounds(spark, medium_store):
    claims, providers = jobs.both(spark, medium_store)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        sketched = approx.approx_claims_by_state(claims, providers, small=False)
        plan = sketched._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" not in plan
        est = {r["state"]: r for r in sketched.collect()}
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    exact = {r["state"]: r for r in reports.readmission_by_state(claims, providers).collect()}
    assert set(est) == set(exact)
    for state, row in exact.items():
        bound = 0.05 if row["total_claims"] >= 1000 else 0.20
        assert abs(est[state]["approx_claims"] - row["total_claims"]) <= bound * row["total_claims"]
        assert est[state]["total_patients"] == row["total_patients"]
    assert [f.dataType.simpleString() for f in sketched.schema.fields] == ["string", "bigint", "bigint"]
