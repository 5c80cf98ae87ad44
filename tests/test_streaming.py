"""Streaming jobs: batch-split invariance, cross-batch copies, restarts and late arrivals."""

from pyspark.sql import functions as F

from claimscope.operators import reports, versions
from claimscope.plans import jobs
from claimscope.streaming import claims_stream


def _land(df, folder: str, files: int) -> None:
    """Append ``df`` to a landing folder as ``files`` new Parquet files."""
    df.repartition(files).write.mode("append").parquet(folder)


def test_incremental_load_drops_copies_across_batches_and_resumes(spark, small_store, scratch):
    claims = jobs.claims_of(spark, small_store)
    landing, table, ck = f"{scratch}/landing", f"{scratch}/table", f"{scratch}/ck"
    first, rest = claims.randomSplit([0.5, 0.5], seed=11)
    _land(first, landing, 3)
    out = claims_stream.incremental_claims_load(spark, landing, table, ck)
    assert sorted(out.collect()) == sorted(first.distinct().collect())
    # Resend everything already sent plus the rest, as new files.
    _land(claims, landing, 4)
    out = claims_stream.incremental_claims_load(spark, landing, table, ck)
    assert out.count() == claims.distinct().count()
    assert sorted(out.collect()) == sorted(claims.distinct().collect())
    # A restart with nothing new changes nothing.
    again = claims_stream.incremental_claims_load(spark, landing, table, ck)
    assert again.count() == claims.distinct().count()


def test_live_state_report_equals_batch_report(spark, small_store, scratch):
    claims, providers = jobs.both(spark, small_store)
    landing = f"{scratch}/landing"
    late = claims.where(F.col("submitted_at") >= F.lit("2024-06-01").cast("timestamp"))
    early = claims.subtract(late)
    _land(early, landing, 2)
    claims_stream.stream_state_readmission(spark, landing, providers, f"{scratch}/out", f"{scratch}/ck")
    _land(late.unionByName(late.limit(5)), landing, 2)
    live = claims_stream.stream_state_readmission(spark, landing, providers, f"{scratch}/out", f"{scratch}/ck", files_per_batch=1)
    everything = spark.read.parquet(landing)
    assert live.collect() == reports.readmission_by_state(everything, providers).collect()


def test_live_yearly_trends_count_late_rows(spark, small_store, scratch):
    claims = jobs.claims_of(spark, small_store)
    landing = f"{scratch}/landing"
    _land(claims, landing, 3)
    live = claims_stream.stream_yearly_trends(spark, landing, f"{scratch}/out", f"{scratch}/ck", files_per_batch=2)
    assert live.collect() == reports.yearly_trends(claims).collect()


def test_current_claims_upsert_ignores_arrival_order(spark, small_store, scratch):
    claims = jobs.claims_of(spark, small_store)
    landing = f"{scratch}/landing"
    newest_first = claims.orderBy(F.col("submitted_at").desc())
    _land(newest_first.limit(1500), landing, 2)
    claims_stream.stream_current_claims(spark, landing, f"{scratch}/table", f"{scratch}/ck")
    _land(newest_first.subtract(newest_first.limit(1500)), landing, 3)
    out = claims_stream.stream_current_claims(spark, landing, f"{scratch}/table", f"{scratch}/ck")
    expected = versions.current_claims(claims)
    assert sorted(out.collect()) == sorted(expected.collect())


def test_one_batch_takes_all_waiting_files(spark, small_store, scratch):
    claims = jobs.claims_of(spark, small_store)
    _land(claims, f"{scratch}/landing", 6)
    seen = []
    stream = claims_stream.read_claims_stream(spark, f"{scratch}/landing")
    query = stream.writeStream.option("checkpointLocation", f"{scratch}/ck").trigger(availableNow=True)
    query.foreachBatch(lambda batch, _: seen.append(batch.count())).start().awaitTermination()
    assert seen == [claims.count()]


def test_current_claims_survive_small_batches_and_an_idle_run(spark, small_store, scratch):
    claims = jobs.claims_of(spark, small_store)
    _land(claims, f"{scratch}/landing", 5)
    args = (spark, f"{scratch}/landing", f"{scratch}/table", f"{scratch}/ck")
    claims_stream.stream_current_claims(*args, files_per_batch=2)
    out = claims_stream.stream_current_claims(*args)
    assert sorted(out.collect()) == sorted(versions.current_claims(claims).collect())


def test_live_current_report_takes_replaced_versions_out(spark, small_store, scratch):
    claims, providers = jobs.both(spark, small_store)
    known = providers.orderBy("provider_id").limit(2).collect()
    old = claims.where(F.col("provider_id") == known[0]["provider_id"]).limit(40)
    # Made up: corrections that move claims to another provider, and one state's only claim to nobody.
    moved = old.withColumns({"provider_id": F.lit(known[1]["provider_id"]), "submitted_at": F.lit("2030-01-01").cast("timestamp")})
    args = (spark, f"{scratch}/landing", providers, f"{scratch}/sums", f"{scratch}/ck")

    def expected():
        landed = spark.read.schema(claims.schema).parquet(f"{scratch}/landing")
        return reports.readmission_by_state(versions.current_claims(landed), providers).collect()

    _land(moved.union(claims.where("submitted_at >= '2022-06-01'")), f"{scratch}/landing", 3)
    assert claims_stream.stream_current_state_report(*args, files_per_batch=2).collect() == expected()
    # Older versions arrive late, everything is sent again, and the stream resumes.
    _land(claims, f"{scratch}/landing", 2)
    assert claims_stream.stream_current_state_report(*args).collect() == expected()
    assert claims_stream.stream_current_state_report(*args).collect() == expected()
    _land(claims.withColumns({"provider_id": F.lit(None).cast("string"), "submitted_at": F.lit("2031-01-01").cast("timestamp")}), f"{scratch}/landing", 1)
    assert claims_stream.stream_current_state_report(*args).collect() == []


def test_a_retried_batch_replaces_the_same_versions(spark, scratch):
    # Made up: a correction moves the first claim, an older version of the second arrives late.
    columns = f"claim_id string, {claims_stream.VERSION}"
    first = spark.createDataFrame([("A", 5, "P1", 10, 1, 1, 100, 1), ("B", 5, "P1", 20, 2, 1, 200, 1)], columns)
    second = spark.createDataFrame([("A", 6, "P2", 11, 1, 1, 100, 1), ("B", 4, "P2", 21, 2, 1, 200, 1), ("C", 1, "P2", 1, 0, 1, 9, 1)], columns)
    assert claims_stream.replacing_versions(first, 0, scratch).count() == 2
    for _ in range(2):
        rows = claims_stream.replacing_versions(second, 1, scratch).collect()
        assert {(r["claim_id"], r["provider_id"], r["replaced"] and r["replaced"]["provider_id"]) for r in rows} == {("A", "P2", "P1"), ("C", "P2", None)}
