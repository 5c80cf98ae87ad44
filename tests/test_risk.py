"""Readmission risk model: coverage, range and held-out accuracy against the category baseline."""

from pyspark.sql import functions as F

from claimscope.operators import risk
from claimscope.plans import jobs


def test_model_scores_every_current_claim_within_range(spark, small_store):
    claims, providers = jobs.both(spark, small_store)
    scored = risk.readmission_risk(claims, providers)
    assert scored.count() == claims.select("claim_id").distinct().count()
    bounds = scored.agg(F.min("predicted_rate_pct"), F.max("predicted_rate_pct"), F.count_if(F.col("predicted_rate_pct").isNull())).first()
    assert bounds[0] >= 0 and bounds[1] <= 100 and bounds[2] == 0


def test_staged_input_gives_the_same_scores(spark, small_store, scratch):
    claims, providers = jobs.both(spark, small_store)
    direct = risk.readmission_risk(claims, providers)
    staged = risk.readmission_risk(claims, providers, staging=f"{scratch}/risk_input")
    assert sorted(direct.collect()) == sorted(staged.collect())


def error_ratio(spark, store) -> float:
    """The model's error on held-out claims relative to the category baseline's."""
    claims, providers = jobs.both(spark, store)
    rows = risk.model_input(claims, providers)
    train = rows.where(~risk.held_out(F.col("claim_id")))
    scored = risk.category_baseline(train, risk.fit(train).score(rows))
    test = scored.where(risk.held_out(F.col("claim_id")))
    return risk.weighted_mae(test, "predicted_rate_pct") / risk.weighted_mae(test, "baseline_pct")


def test_model_beats_category_baseline_on_held_out_claims(spark, medium_store):
    assert error_ratio(spark, medium_store) < 0.975


def test_few_claims_cost_little_accuracy(spark, small_store):
    assert error_ratio(spark, small_store) <= 1.05


def test_a_provider_type_with_more_readmissions_is_rated_higher(spark, medium_store):
    rows = risk.model_input(*jobs.both(spark, medium_store))
    raised = F.when(F.col("provider_type") == "Specialty", F.col("readmitted_30day") * 3).otherwise(F.col("readmitted_30day"))
    scored = risk.fit(rows.withColumn("readmitted_30day", raised)).score(rows)
    rates = {r[0]: r[1] for r in scored.groupBy("provider_type").agg(F.avg("predicted_rate_pct")).collect()}
    assert rates["Specialty"] > 1.3 * rates["General Acute Care"]


def test_unseen_and_null_inputs_fall_back_to_coarser_rates(spark, small_store):
    claims, providers = jobs.both(spark, small_store)
    rows = risk.model_input(claims, providers)
    model = risk.fit(rows)
    odd = rows.limit(3).withColumn("drg_code", F.lit("000")).withColumn("patient_age_group", F.lit(None).cast("string"))
    scored = model.score(odd).collect()
    assert all(r["predicted_rate_pct"] is not None for r in scored)
