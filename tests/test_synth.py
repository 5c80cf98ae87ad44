"""Generator checks: ranges, expected means, and identical output on any layout."""

from pyspark.sql import functions as F

from claimscope.operators import synth
from claimscope.plans import generate, jobs
from claimscope.schema import AGE_GROUPS, STATES
from claimscope.sources.tables import read_store


def test_providers_are_sequential_and_in_domain(spark):
    p = synth.generate_providers(spark, n=200, seed=7)
    rows = p.collect()
    assert [r["provider_id"] for r in rows] == [f"P{i:04d}" for i in range(1, 201)]
    assert all(r["state"] in STATES for r in rows)
    assert all(50 <= r["bed_count"] <= 800 for r in rows)
    assert all(r["provider_name"] == f"Hospital {i} - {r['state']}" for i, r in enumerate(rows, 1))


def test_claims_are_identical_on_any_partitioning(spark, small_store):
    providers = jobs.providers_of(spark, small_store)
    catalog = jobs.catalog_of(spark, small_store)
    a = synth.generate_claims(spark, providers, catalog, n=3000, seed=3)
    b = synth.generate_claims(spark, providers.repartition(5), catalog.repartition(3), n=3000, seed=3)
    assert sorted(a.collect()) == sorted(b.collect())
    c = synth.generate_claims(spark, providers, catalog, n=3000, seed=4)
    assert sorted(a.collect()) != sorted(c.collect())


def test_claims_obey_ranges_and_rules(spark, small_store):
    providers = jobs.providers_of(spark, small_store)
    catalog = jobs.catalog_of(spark, small_store)
    claims = synth.generate_claims(spark, providers, catalog, n=20000, seed=42)
    assert claims.count() == 20000
    assert claims.where(F.col("claim_id").rlike("^C[0-9]{5}$")).count() == 20000
    stats = claims.agg(
        F.min("total_discharges"), F.max("total_discharges"), F.avg("total_discharges"),
        F.count_if(~F.col("patient_age_group").isin(AGE_GROUPS)), F.min("discharge_year"), F.max("discharge_year"),
    ).first()
    assert stats[0] >= 10 and stats[1] <= 300 and abs(stats[2] - 155) < 3
    assert stats[3] == 0 and stats[4] >= 2021 and stats[5] <= 2023
    assert claims.join(providers, "provider_id", "left_anti").count() == 0
    with_base = claims.join(catalog.select("drg_code", "base_charge", "base_pay"), "drg_code")
    teaching = providers.select("provider_id", (F.col("provider_type") == "Teaching Hospital").alias("t"))
    priced = with_base.join(teaching, "provider_id").withColumn("m", F.when(F.col("t"), 1.3).otherwise(1.0))
    ratio = priced.agg(
        F.avg(F.col("avg_covered_charges") / (F.col("base_charge") * F.col("m"))),
        F.avg(F.col("avg_total_payments") / (F.col("base_pay") * F.col("m"))),
        F.avg((F.col("avg_medicare_payment") / F.col("avg_total_payments")).cast("double")),
        F.count_if(F.col("avg_medicare_payment") > F.col("avg_total_payments") * 0.9 + 0.01),
    ).first()
    assert abs(ratio[0] - 1.1) < 0.01 and abs(ratio[1] - 0.975) < 0.01 and abs(ratio[2] - 0.825) < 0.01
    assert ratio[3] == 0
    rate = F.when(F.col("diagnosis_category").isin("Cardiovascular", "Infectious"), 0.2).otherwise(0.1)
    bad = claims.where(
        (F.col("readmitted_30day") < 0) | (F.col("readmitted_30day") > F.floor(F.col("total_discharges") * rate * 1.5))
    ).count()
    assert bad == 0


def test_price_and_readmissions_give_identical_rows_identical_draws(spark, small_store):
    claims, providers = jobs.both(spark, small_store)
    catalog = jobs.catalog_of(spark, small_store)
    doubled = claims.unionByName(claims)
    priced = synth.price_claims(doubled, providers, catalog)
    assert priced.count() == doubled.count()
    assert priced.distinct().count() == claims.distinct().select("claim_id", "submitted_at").distinct().count()
    readm = synth.assign_readmissions(doubled)
    assert readm.where(F.col("readmitted_30day") < 0).count() == 0


def test_generate_and_load_writes_a_readable_store_and_replaces_it(spark, small_store, scratch):
    catalog = jobs.catalog_of(spark, small_store)
    report = generate.generate_and_load(spark, catalog, scratch, n_providers=40, n_claims=500, seed=1)
    assert sorted(tuple(r) for r in report.collect()) == [("claims", 500), ("providers", 40)]
    claims, providers = read_store(spark, scratch)
    assert claims.count() == 500 and providers.count() == 40
    assert claims.select("claim_id").distinct().count() == 500
    assert claims.join(providers, "provider_id", "left_anti").count() == 0
    generate.generate_and_load(spark, catalog, scratch, n_providers=40, n_claims=500, seed=1)
    claims, providers = read_store(spark, scratch)
    assert claims.count() == 500


def test_default_catalog_generates_a_store(spark, scratch):
    report = generate.generate_and_load(spark, None, scratch, n_providers=20, n_claims=300, seed=5)
    assert dict((r["table_name"], r["row_count"]) for r in report.collect()) == {"providers": 20, "claims": 300}
    claims, _ = read_store(spark, scratch)
    assert claims.select("drg_code").distinct().count() <= 10
    late = claims.where(F.year("submitted_at") != F.col("discharge_year") + 1).count()
    assert late == 0


def test_dense_index_finds_every_position_once_in_many_buckets(spark):
    rows = spark.range(5000).select(F.format_string("P%05d", "id").alias("key"), (F.col("id") % 7).alias("other"))
    indexed = synth.dense_index(rows, "key", "place", 5000, bucket_rows=300)
    assert sorted(r["place"] for r in indexed.collect()) == list(range(5000))
    again = synth.dense_index(rows.repartition(3), "key", "place", 5000, bucket_rows=300)
    assert sorted(indexed.collect()) == sorted(again.collect())
