"""Reports on current claims: repair, the full refresh run, payments over time and provider comparisons."""

import datetime
import math
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimscope.operators import billing, breaks, conform, payments, peers, versions
from claimscope.plans import jobs, refresh
from claimscope.schema import CLAIM_COLUMNS, CLAIMS_SCHEMA, DRG_CATALOG_SCHEMA
from fixtures import golden_tables
from helpers import duckdb_rows, oracle, rows_of

CASES = {
    "conform_claims": "operators",
    "refresh_reports": "plans",
    "claim_history": "operators",
    "payment_completion": "operators",
    "estimate_final_payments": "operators",
    "payment_change_drivers": "operators",
    "case_mix_benchmark": "operators",
    "suspected_double_billing": "operators",
}


def close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-11, abs_tol=2e-9)
    return a == b


@pytest.mark.parametrize("store", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, data_dir, name, store):
    df = getattr(jobs, name)(spark, str(data_dir / store))
    cols, expected = duckdb_rows(str(data_dir / store), oracle(f"{CASES[name]}/{name}.sql"))
    assert df.columns == cols

    def order(row):
        return repr([v for v in row if not isinstance(v, float)])

    got = sorted(rows_of(df), key=order)
    assert len(got) == len(expected)
    assert all(all(map(close, a, b)) for a, b in zip(got, sorted(expected, key=order)))


def test_conforming_conformed_claims_changes_nothing(spark, small_store):
    claims, providers = jobs.both(spark, small_store)
    catalog = jobs.catalog_of(spark, small_store)
    once = conform.conform_claims(claims, providers, catalog)
    twice = conform.conform_claims(once, providers, catalog)
    assert once.where(F.size("repairs") > 0).count() > 0 == twice.where(F.size("repairs") > 0).count()
    assert sorted(once.select(*CLAIM_COLUMNS).collect(), key=repr) == sorted(twice.select(*CLAIM_COLUMNS).collect(), key=repr)


def test_only_certain_repairs_are_made(spark):
    # Misspelt ids and missing texts, made up for the test.
    claims, providers = golden_tables(spark)
    catalog = spark.createDataFrame([("247", "Bypass", None, 1, 1), ("470", "Joint", "Bones", 1, 1)], DRG_CATALOG_SCHEMA)
    changes = {"C00001": "\t p0001\n", "C00002": " p00 02", "C00003": "p0003", "C00004": None}
    provider = F.coalesce(*[F.when(F.col("claim_id") == c, F.lit(p)) for c, p in changes.items() if p], F.when(F.col("claim_id") != "C00004", F.col("provider_id")))
    dirty = claims.withColumns({"provider_id": provider, "diagnosis_category": F.lit(None).cast("string"), "patient_age_group": F.lit(" 85+\t")})
    found = {r["claim_id"]: r for r in conform.conform_claims(dirty, providers, catalog).collect()}
    assert [found[f"C0000{i}"]["provider_id"] for i in range(1, 5)] == ["P0001", " p00 02", "P0003", None]
    assert [found[f"C0000{i}"]["diagnosis_category"] for i in range(1, 4)] == [None, "Bones", "Bones"]
    assert found["C00001"]["repairs"] == ["patient_age_group", "provider_id"]
    assert found["C00002"]["repairs"] == ["diagnosis_category", "patient_age_group"]


def test_a_stopped_refresh_leaves_the_last_run_whole(spark, small_store, scratch, monkeypatch):
    claims, providers = jobs.both(spark, small_store)
    catalog = jobs.catalog_of(spark, small_store)
    assert refresh.published_folder(spark, scratch) is None
    first = refresh.refresh_reports(spark, claims.limit(1500), providers, catalog, scratch).collect()
    before = refresh.published_folder(spark, scratch)
    published = spark.read.parquet(f"{before}/claims/quarantined=false").count()
    assert {r["outcome"]: r["claim_rows"] for r in first}["published"] == published

    def stop(*_):
        raise RuntimeError("stopped halfway")

    with monkeypatch.context() as broken:
        broken.setattr(refresh, "export_bundle", stop)
        with pytest.raises(RuntimeError):
            refresh.refresh_reports(spark, claims, providers, catalog, scratch)
    assert refresh.published_folder(spark, scratch) == before
    assert spark.read.parquet(f"{before}/claims/quarantined=false").count() == published

    rows = {r["outcome"]: tuple(r)[1:] for r in refresh.refresh_reports(spark, claims, providers, catalog, scratch).collect()}
    after = refresh.published_folder(spark, scratch)
    assert after != before
    assert rows["received"][0] == claims.count()
    assert rows["received"] == tuple(map(sum, zip(*(v for k, v in rows.items() if k != "received"))))
    flat = spark.read.option("header", "true").csv(f"{after}/bi/claims_flat")
    assert flat.count() == rows["published"][0] == spark.read.parquet(f"{after}/claims/quarantined=false").count()


def test_refresh_of_no_claims_reports_zeros(spark, small_store, scratch):
    empty = spark.createDataFrame([], CLAIMS_SCHEMA)
    rows = refresh.refresh_reports(spark, empty, jobs.providers_of(spark, small_store), jobs.catalog_of(spark, small_store), scratch).collect()
    assert len(rows) == 5 and {tuple(r)[1:] for r in rows} == {(0, 0, Decimal("0.00"))}


def test_history_gives_the_current_claims_of_any_time(spark, small_store):
    claims = jobs.claims_of(spark, small_store)
    history = versions.claim_history(claims)
    for t in ("2021-03-01", "2023-06-15"):
        moment = F.lit(t).cast("timestamp")
        then = history.where((F.col("submitted_at") <= moment) & (F.col("replaced_at").isNull() | (F.col("replaced_at") > moment)))
        expected = versions.current_claims(claims.where(F.col("submitted_at") <= moment))
        assert sorted(then.select(*CLAIM_COLUMNS).collect(), key=repr) == sorted(expected.collect(), key=repr)


def test_later_submissions_never_change_earlier_months(spark, small_store):
    claims = jobs.claims_of(spark, small_store)
    cut = F.lit("2022-03-01").cast("timestamp")
    early = payments.payment_completion(claims.where(F.col("submitted_at") < cut)).drop("completion_pct").collect()
    whole = payments.payment_completion(claims).where(F.col("as_of_month") < "2022-03-01").drop("completion_pct").collect()
    assert early == whole and early


def test_a_correction_moves_a_claim_to_its_new_year(spark):
    claims, _ = golden_tables(spark)
    one = claims.where("claim_id = 'C00001'")
    moved = one.withColumns({"discharge_year": F.lit(2022).cast("long"), "submitted_at": F.lit("2024-03-05").cast("timestamp")})
    rows = [tuple(r) for r in payments.payment_completion(one.union(one).union(moved)).collect()]
    assert rows == [(2021, datetime.date(2024, 1, 1), 1, 8.0, None), (2022, datetime.date(2024, 3, 1), 1, 8.0, 100.0)]


def test_effects_add_up_to_the_change(spark, small_store):
    rows = payments.payment_change_drivers(jobs.claims_of(spark, small_store)).collect()
    assert rows and all(math.isclose(r["change_M"], r["volume_M"] + r["mix_M"] + r["price_M"], abs_tol=1e-9) for r in rows)


def test_expected_and_actual_readmissions_have_equal_totals(spark, medium_store):
    rows = peers.case_mix_benchmark(*jobs.both(spark, medium_store)).agg(F.sum("readmissions"), F.sum("expected_readmissions")).first()
    assert math.isclose(rows[0], rows[1], rel_tol=1e-9)


def _mixes(spark, store):
    cases = peers.cases_by_provider(*jobs.both(spark, store), ["diagnosis_category"])
    return {r["provider_id"]: r["mix"].toArray() for r in peers.diagnosis_mix(cases).collect()}


def test_peers_are_nearest_to_their_own_centre(spark, medium_store):
    found = {r["provider_id"]: r["peer_group"] for r in jobs.provider_peer_groups(spark, medium_store).collect()}
    mixes = _mixes(spark, medium_store)
    assert found.keys() == mixes.keys() and set(found.values()) == {1, 2, 3, 4, 5}
    centres = {g: sum(mixes[p] for p in found if found[p] == g) / sum(x == g for x in found.values()) for g in range(1, 6)}
    wrong = sum(min(centres, key=lambda g: ((mixes[p] - centres[g]) ** 2).sum()) != found[p] for p in found)
    assert wrong <= 0.01 * len(found)


def test_few_distinct_mixes_give_one_group_each(spark, scratch):
    claims, providers = golden_tables(spark)
    rows = peers.provider_peer_groups(claims, providers, f"{scratch}/mixes", k=4).collect()
    group = {r["provider_id"]: r["peer_group"] for r in rows}
    # P0002 and P0003 treat the same category only.
    assert group["P0002"] == group["P0003"] and sorted(set(group.values())) == [1, 2, 3]
    pooled = {r["provider_id"]: r["peer_rate_pct"] for r in rows}
    assert math.isclose(pooled["P0002"], 100 * 26 / 220)


@pytest.mark.parametrize("store", ["sf0.001", "odd"])
def test_effects_explain_the_readmissions_of_every_level(spark, data_dir, store):
    store = str(data_dir / store)
    rows = jobs.readmission_effects(spark, store).collect()
    risk = {(r["factor"], r["level"]): r["relative_risk"] for r in rows}
    factors = ["state", "provider_type", "diagnosis_category", "patient_age_group", "discharge_year"]
    claims, providers = jobs.both(spark, store)
    used = versions.current_claims(claims).where("total_discharges > 0 AND readmitted_30day >= 0").join(providers, "provider_id")
    expected, patients, seen = {}, {}, {}
    for row in used.select(*[F.col(f).cast("string") for f in factors], "total_discharges", "readmitted_30day").collect():
        product = row["total_discharges"] * math.prod(risk[f, row[f]] for f in factors)
        for f in factors:
            level = (f, row[f])
            expected[level] = expected.get(level, 0) + product
            patients[level] = patients.get(level, 0) + row["total_discharges"]
            seen[level] = seen.get(level, 0) + row["readmitted_30day"]
    total = {f: sum(v for (g, _), v in expected.items() if g == f) for f in factors}
    constant = sum(v for (f, _), v in seen.items() if f == "state") / total["state"]
    assert {(r["factor"], r["level"]): (r["total_patients"], r["readmissions"]) for r in rows} == {x: (patients[x], seen[x]) for x in seen}
    for level in seen:
        assert abs(expected[level] * constant - seen[level]) <= max(0.01, 0.001 * seen[level])
    for f in factors:
        weights = {x: n for x, n in patients.items() if x[0] == f}
        assert math.isclose(sum(risk[x] * n for x, n in weights.items()), sum(weights.values()), rel_tol=1e-3)


def test_no_readmissions_give_no_effects(spark, scratch):
    claims, providers = golden_tables(spark)
    from claimscope.operators import effects

    rows = effects.readmission_effects(claims.withColumn("readmitted_30day", F.lit(0).cast("long")), providers, f"{scratch}/cells").collect()
    assert rows and {r["relative_risk"] for r in rows} == {None}


def _cut(own, everyone, first, last, min_score):
    """The same search written plainly."""
    n, total = sum(own[first : last + 1]), sum(everyone[first : last + 1])
    best = (0.0, None)
    for c in range(first, last):
        score = 0.0
        for lo, hi in ((first, c), (c + 1, last)):
            a, all_a = sum(own[lo : hi + 1]), sum(everyone[lo : hi + 1])
            score += 2 * a * math.log(a * total / (n * all_a)) if a else 0
        if score > best[0] + 1e-9:
            best = (score, c)
    if best[1] is None or best[0] < min_score:
        return [(first, last)]
    return _cut(own, everyone, first, best[1], min_score) + _cut(own, everyone, best[1] + 1, last, min_score)


def test_breaks_equal_a_plain_search():
    draw = np.random.default_rng(3)
    for _ in range(60):
        months = int(draw.integers(1, 30))
        own = draw.poisson(np.repeat(draw.uniform(0, 20, 3), 10)[:months])
        everyone = own + draw.integers(1, 200, months)
        assert breaks.spans(own, everyone, 15.0) == _cut(own.tolist(), everyone.tolist(), 0, months - 1, 15.0)


def test_a_gap_in_submissions_is_found(spark):
    rows = []
    for month in range(1, 13):
        for provider, n in (("steady", 200), ("gap", 0 if 5 <= month <= 7 else 100)):
            rows += [(f"{provider}{month}x{i}", provider, datetime.datetime(2023, month, 3)) for i in range(n)]
    # A correction in another month doesn't count again; made up like all rows here.
    rows += [(rows[0][0], "gap", datetime.datetime(2023, 12, 9)), ("nobody", None, datetime.datetime(2023, 2, 1))]
    found = breaks.submission_breaks(spark.createDataFrame(rows, "claim_id string, provider_id string, submitted_at timestamp")).collect()
    spans = [(r["provider_id"], r["first_month"].month, r["last_month"].month, r["claims"]) for r in found]
    assert [s for s in spans if s[0] == "gap"] == [("gap", 1, 4, 400), ("gap", 5, 7, 0), ("gap", 8, 12, 500)]
    assert breaks.submission_breaks(spark.createDataFrame([], "claim_id string, provider_id string, submitted_at timestamp")).count() == 0


def test_double_billing_limits_are_inclusive(spark):
    claims, _ = golden_tables(spark)
    one = claims.where("claim_id = 'C00001'")

    def copy(claim_id, charge, at):
        return one.withColumns({"claim_id": F.lit(claim_id), "avg_covered_charges": F.lit(charge).cast("decimal(12,2)"), "submitted_at": F.lit(at).cast("timestamp")})

    rows = one.union(copy("B1", "99000.00", "2024-03-15 12:00:00")).union(copy("B2", "98999.99", "2024-03-15 12:00:00")).union(copy("B3", "100000.00", "2024-03-15 12:00:01"))
    found = {r["claim_id"]: r["original_claim_id"] for r in billing.suspected_double_billing(rows).collect()}
    # B2 is too cheap for C00001, B3 came too late for it.
    assert found == {"B1": "C00001", "B2": "B1", "B3": "B1"}
    assert billing.suspected_double_billing(rows, days=0).select("claim_id").collect() == [("B2",)]


def test_double_billing_equals_a_plain_search(spark):
    claims, _ = golden_tables(spark)
    draw = np.random.default_rng(5)
    start = datetime.datetime(2024, 1, 1)
    # Made up: one provider's claims, many at the limits of one percent and 60 days from another.
    drawn = [(f"D{i:03d}", 10_000 * int(c), int(d)) for i, (c, d) in enumerate(zip(draw.integers(90, 110, 150), draw.integers(0, 10, 150) * 30))]
    bills = spark.createDataFrame([(c, b, start + datetime.timedelta(days=d)) for c, b, d in drawn], "_id string, _billed long, _sent timestamp")
    one = claims.where("claim_id = 'C00001'").crossJoin(bills)
    rows = one.withColumns(
        {"claim_id": F.col("_id"), "submitted_at": F.col("_sent"), "avg_covered_charges": F.col("_billed").cast("decimal(12,2)"), "total_discharges": F.lit(1).cast("long")}
    ).select(*claims.columns)
    expected = {}
    for c, b, d in drawn:
        near = [(abs(b - y), e, x) for x, y, e in drawn if (e, x) < (d, c) and d - e <= 60 and 100 * abs(b - y) <= max(b, y)]
        if near:
            expected[c] = min(near)[2]
    assert len(expected) > 50
    assert {r["claim_id"]: r["original_claim_id"] for r in billing.suspected_double_billing(rows).collect()} == expected
