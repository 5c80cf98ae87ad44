"""Exports and table loads: round trips, replacement, row counts and key checks."""

from pyspark.sql import functions as F

from claimscope.plans import export, jobs
from claimscope.schema import PROVIDERS_SCHEMA
from claimscope.sources import sinks, store
from claimscope.sources.tables import TableNotFoundError, read_store, scan_claims
from fixtures import golden_tables

import pytest

# Provider names invented for the test, with the characters that break naive CSV.
TRICKY = [
    ("P0000001", 'The "Sœurs" Hospital, North', "MA", "Specialty", 10),
    ("P0000002", "  Leading and trailing  ", None, None, None),
    ("P0000003", "Ångström Ærø Clinic ﬁ", "NY", "Teaching Hospital", 1400),
    ("P0000004", "x" * 350 + ", with a comma", "TX", "Critical Access", 55),
]


def test_csv_round_trip_keeps_text_and_nulls(spark, scratch):
    providers = spark.createDataFrame(TRICKY, PROVIDERS_SCHEMA)
    back = sinks.export_csv(spark, providers, f"{scratch}/providers")
    assert sorted(back.collect()) == sorted(providers.collect())
    again = sinks.export_csv(spark, providers, f"{scratch}/providers")
    assert again.count() == 4


def test_missing_table_fails_naming_the_path(spark, scratch):
    missing = f"{scratch}/nowhere/claims.parquet"
    with pytest.raises(TableNotFoundError, match="nowhere/claims.parquet"):
        scan_claims(spark, missing)


def test_bundles_report_counts_of_what_they_wrote(spark, scratch):
    claims, providers = golden_tables(spark)
    report = {r["dataset"]: r for r in export.export_bundle(spark, claims, providers, f"{scratch}/csv").collect()}
    assert report["claims_flat"]["row_count"] == 5
    assert report["summary_by_state"]["row_count"] == 3
    assert report["summary_by_year"]["sheet_name"] == "By_Year"
    flat = spark.read.option("header", "true").csv(f"{scratch}/csv/claims_flat")
    assert flat.count() == 5 and "cost_gap" in flat.columns
    assert flat.where(F.col("claim_id") == "C00002").first()["cost_gap"] == "-899.99"
    pq = export.export_parquet_bundle(spark, claims, providers, f"{scratch}/pq").collect()
    assert {r["dataset"]: r["row_count"] for r in pq} == {r["dataset"]: r["row_count"] for r in report.values()}
    export.export_parquet_bundle(spark, claims, providers, f"{scratch}/pq")
    assert spark.read.parquet(f"{scratch}/pq/claims_flat").count() == 5


def test_load_tables_refuses_repeated_keys_and_writes_clean_ones(spark, scratch):
    claims, providers = golden_tables(spark)
    dirty = store.load_tables(spark, claims.unionByName(claims.limit(1)), providers, f"{scratch}/dirty")
    rows = {r["table_name"]: r for r in dirty.collect()}
    assert rows["claims"]["duplicate_keys"] == 1 and not rows["claims"]["loaded"]
    with pytest.raises(TableNotFoundError):
        read_store(spark, f"{scratch}/dirty")[0].count()
    clean = store.load_tables(spark, claims, providers, f"{scratch}/clean")
    assert all(r["loaded"] for r in clean.collect())
    c, p = read_store(spark, f"{scratch}/clean")
    assert c.count() == 6 and p.count() == 5


def test_write_claims_by_year_replaces_and_counts(spark, scratch):
    claims, providers = golden_tables(spark)
    out = f"{scratch}/by_year"
    first = export.write_claims_by_year(spark, claims, providers, out).collect()
    second = export.write_claims_by_year(spark, claims, providers, out).collect()
    assert first == second
    assert {r["discharge_year"]: r["row_count"] for r in second} == {2021: 2, 2022: 2, 2023: 1}
    assert spark.read.parquet(out).count() == 5


def test_validation_splits_every_row(spark, small_store, scratch):
    quarantine = jobs.validate_claims(spark, small_store, scratch)
    clean = spark.read.parquet(f"{scratch}/quarantined=false")
    total = jobs.claims_of(spark, small_store).count()
    assert quarantine.count() + clean.count() == total
    assert quarantine.where(F.size("reasons") == 0).count() == 0


def test_bundle_csv_reads_back_with_the_query_schemas(spark, scratch):
    from claimscope.operators import reports

    claims, providers = golden_tables(spark)
    # Provider names invented for the test: commas, quotes, outer spaces, Unicode.
    awkward = providers.withColumn(
        "provider_name",
        F.when(F.col("provider_id") == "P0001", ' "Sœurs", Hospital  ').otherwise(F.col("provider_name")),
    ).withColumn("state", F.when(F.col("provider_id") == "P0005", None).otherwise(F.col("state")))
    export.export_bundle(spark, claims, awkward, f"{scratch}/csv")
    expected = reports.state_summary(claims, awkward)
    back = sinks.read_csv(spark, f"{scratch}/csv/summary_by_state", expected.schema)
    assert sorted(back.collect(), key=repr) == sorted(expected.collect(), key=repr)
    flat = reports.claims_flat(claims, awkward)
    flat_back = sinks.read_csv(spark, f"{scratch}/csv/claims_flat", flat.schema)
    assert sorted(flat_back.collect(), key=repr) == sorted(flat.collect(), key=repr)


def test_csv_keeps_line_breaks_empty_text_and_nulls(spark, scratch):
    rows = [("a\nb", ""), ("c\r\nd", None), ("", '"quoted", text'), (None, " x ")]
    df = spark.createDataFrame(rows, "name string, note string")
    assert set(map(tuple, sinks.export_csv(spark, df, scratch).collect())) == set(rows)


def test_the_flat_export_is_not_sorted(spark, small_store):
    flat = export.bundle_datasets(*jobs.both(spark, small_store))["claims_flat"]
    assert "Sort" not in flat._jdf.queryExecution().optimizedPlan().toString()


def test_partitioned_writes_keep_all_rows_beyond_the_open_files(spark, scratch):
    rows = spark.range(0, 400, 1, 2).selectExpr("id", "nullif(id % 70, 69) AS part")
    before = spark.conf.get(sinks.WRITERS)
    for _ in range(2):
        sinks.write_partitioned(rows, scratch, "part")
        assert sorted(spark.read.parquet(scratch).collect(), key=repr) == sorted(rows.collect(), key=repr)
    assert spark.conf.get(sinks.WRITERS) == before
