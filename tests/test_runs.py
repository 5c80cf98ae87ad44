"""Whole runs: the analysis run, idempotent jobs and the command line."""

from pyspark.sql import functions as F

from claimscope.__main__ import available_jobs, main
from claimscope.operators import insights, reports, versions
from claimscope.plans import jobs


def test_analysis_run_writes_the_same_tables_as_the_single_queries(spark, small_store, scratch):
    claims, providers = jobs.both(spark, small_store)
    findings = jobs.claims_analysis(spark, small_store, scratch).collect()
    assert findings == jobs.key_findings(spark, small_store).where(F.col("position") <= 4).collect()
    by_diagnosis = reports.cost_by_diagnosis(claims)
    expected = {
        "reports/readmission_by_state": reports.readmission_by_state(claims, providers),
        "reports/cost_by_diagnosis": by_diagnosis,
        "reports/provider_type_performance": reports.provider_type_performance(claims, providers),
        "reports/readmission_by_age": reports.readmission_by_age(claims),
        "reports/yearly_trends": reports.yearly_trends(claims),
        "dashboards/state_rate_benchmark": jobs.state_rate_benchmark(spark, small_store),
        "dashboards/billed_vs_paid": insights.billed_vs_paid(by_diagnosis),
        "dashboards/provider_type_rates": jobs.provider_type_rates(spark, small_store),
        "dashboards/age_group_share": jobs.age_group_share(spark, small_store),
    }
    for name, df in expected.items():
        assert spark.read.parquet(f"{scratch}/{name}").collect() == df.collect(), name


def test_reports_are_fresh_after_an_analysis_run(spark, small_store, scratch):
    claims, providers = jobs.both(spark, small_store)
    store = f"{scratch}/store"
    claims.write.parquet(f"{store}/claims.parquet")
    providers.write.parquet(f"{store}/providers.parquet")
    jobs.claims_analysis(spark, store, f"{scratch}/out")
    half = claims.where("discharge_year < 2022")
    half.write.mode("overwrite").parquet(f"{store}/claims.parquet")
    assert jobs.readmission_by_state(spark, store).collect() == reports.readmission_by_state(half, providers).collect()


def test_current_claims_is_idempotent(spark, small_store):
    claims = jobs.claims_of(spark, small_store)
    once = versions.current_claims(claims)
    twice = versions.current_claims(once)
    assert sorted(once.collect()) == sorted(twice.collect())
    assert once.count() == claims.select("claim_id").distinct().count()


def test_current_claims_job_replaces_its_table(spark, small_store, scratch):
    first = jobs.current_claims(spark, small_store, scratch).count()
    second = jobs.current_claims(spark, small_store, scratch).count()
    assert first == second


def test_command_line_lists_and_runs_jobs(spark, small_store, scratch, capsys):
    registry = available_jobs()
    assert "readmission_by_state" in registry and "scan_claims" in registry and "both" not in registry
    main(["run", "readmission_hotspot", small_store, "--show", "0", "--save", f"{scratch}/hot", "--cores", "2"])
    assert "wrote 1 rows" in capsys.readouterr().out
    assert spark.read.parquet(f"{scratch}/hot").count() == 1
