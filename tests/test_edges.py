"""Edge cases: empty input, zero denominators, all-null measures, partition counts, plans."""

import datetime
import math
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from claimscope.operators import insights, rankings, reports
from claimscope.plans import jobs
from claimscope.schema import CLAIMS_SCHEMA, PROVIDERS_SCHEMA
from fixtures import CATALOG, PROVIDERS, claim_rows, golden_tables


def test_empty_input_gives_empty_reports_and_no_findings(spark):
    claims = spark.createDataFrame([], CLAIMS_SCHEMA)
    providers = spark.createDataFrame([], PROVIDERS_SCHEMA)
    assert reports.readmission_by_state(claims, providers).count() == 0
    assert insights.readmission_hotspot(reports.readmission_by_state(claims, providers)).count() == 0
    assert insights.peak_payment_year(reports.yearly_trends(claims)).count() == 0
    assert rankings.top_cost_providers(claims, providers).count() == 0


def test_zero_discharges_and_null_measures_give_nulls(spark):
    claims, providers = golden_tables(spark)
    zeroed = claims.withColumn("total_discharges", F.lit(0).cast("long")).withColumn(
        "readmitted_30day", F.lit(None).cast("long")
    )
    rows = reports.readmission_by_state(zeroed, providers).collect()
    assert all(r["readmission_rate_pct"] is None for r in rows)
    assert all(r["total_readmissions"] is None for r in rows)
    no_money = claims.withColumn("avg_covered_charges", F.lit(None).cast("decimal(12,2)"))
    diag = reports.cost_by_diagnosis(no_money).collect()
    assert all(r["avg_billed"] is None and r["avg_cost_gap"] is None for r in diag)
    assert insights.costliest_diagnosis(reports.cost_by_diagnosis(no_money)).count() == 0


def test_null_keys_form_their_own_group(spark):
    claims, providers = golden_tables(spark)
    nulled = claims.withColumn("patient_age_group", F.when(F.col("claim_id") == "C00001", None).otherwise(F.col("patient_age_group")))
    groups = [r["patient_age_group"] for r in reports.readmission_by_age(nulled).collect()]
    assert None in groups and len(groups) == 4


def test_trailing_space_age_group_is_a_separate_group(spark):
    claims, _ = golden_tables(spark)
    spaced = claims.withColumn(
        "patient_age_group", F.when(F.col("claim_id") == "C00004", "85+ ").otherwise(F.col("patient_age_group"))
    )
    groups = sorted(r["patient_age_group"] for r in reports.readmission_by_age(spaced).collect())
    assert groups == ["65-74", "75-84", "85+", "85+ "]


def test_results_do_not_depend_on_partitioning(spark, medium_store):
    claims, providers = jobs.both(spark, medium_store)
    one = reports.state_summary(claims.coalesce(1), providers).collect()
    many = reports.state_summary(claims.repartition(13), providers).collect()
    assert one == many
    assert reports.cost_by_diagnosis(claims.repartition(7)).collect() == reports.cost_by_diagnosis(claims).collect()


def test_totals_agree_across_reports(spark, medium_store):
    claims, providers = jobs.both(spark, medium_store)
    joined = claims.join(providers.select("provider_id"), "provider_id")
    total = joined.agg(F.sum("total_discharges")).first()[0]
    assert reports.readmission_by_state(claims, providers).agg(F.sum("total_patients")).first()[0] == total
    assert reports.provider_type_performance(claims, providers).agg(F.sum("total_patients")).first()[0] == total
    everything = claims.agg(F.sum("total_discharges")).first()[0]
    assert reports.yearly_trends(claims).agg(F.sum("total_patients")).first()[0] == everything
    assert reports.readmission_by_age(claims).agg(F.sum("total_patients")).first()[0] == everything


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_stay_in_the_jvm_and_prune_columns(spark, medium_store):
    claims, providers = jobs.both(spark, medium_store)
    r1 = reports.readmission_by_state(claims, providers)
    plan = _plan(r1)
    assert "Python" not in plan
    scan = [line for line in plan.splitlines() if "ReadSchema" in line and "claim_id" in line][0]
    assert "drg_description" not in scan and "submitted_at" not in scan
    top = rankings.top_cost_providers(claims, providers)
    assert "TakeOrderedAndProject" in _plan(top)


def test_exact_rounding_survives_halves_that_doubles_get_wrong(spark):
    # 1.005 as a double is 1.00499999...; the exact mean of 1.00 and 1.01 is 1.005 and rounds to 1.01.
    from claimscope.functions.measures import mean_money

    df = spark.createDataFrame([(Decimal("1.00"),), (Decimal("1.01"),)], "x decimal(12,2)")
    assert df.agg(mean_money("x")).first()[0] == 1.01
    neg = spark.createDataFrame([(Decimal("-1.00"),), (Decimal("-1.01"),)], "x decimal(12,2)")
    assert neg.agg(mean_money("x")).first()[0] == -1.01


def test_shuffle_join_path_gives_the_same_answers(spark, medium_store):
    from claimscope.operators.joins import attach_providers, fits_in_broadcast

    claims, providers = jobs.both(spark, medium_store)
    assert fits_in_broadcast(providers.select("provider_id", "state"))
    assert not fits_in_broadcast(providers.select("provider_id", "state"), max_rows=10)
    assert not fits_in_broadcast(providers.select("provider_id", "state"), max_bytes=100)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = attach_providers(claims, providers, ["state"], small=False)
        assert "SortMergeJoin" in shuffled._jdf.queryExecution().executedPlan().toString()
        broadcast = attach_providers(claims, providers, ["state"], small=True)
        key = ["claim_id", "submitted_at", "state"]
        assert sorted(shuffled.select(*key).collect()) == sorted(broadcast.select(*key).collect())
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_a_claim_holding_a_third_of_rows_stays_correct(spark, small_store):
    from claimscope.operators import quality, versions

    claims = jobs.claims_of(spark, small_store)
    n = claims.count()
    hot = claims.where(F.col("claim_id") == claims.first()["claim_id"]).limit(1)
    # The hot claim is resent until it is a third of the table.
    copies = hot.withColumn("_k", F.explode(F.sequence(F.lit(1), F.lit(n // 2)))).drop("_k")
    skewed = claims.unionByName(copies).repartition(6)
    current = versions.current_claims(skewed)
    assert sorted(current.collect()) == sorted(versions.current_claims(claims).collect())
    plan = _plan(current)
    assert "partial_max_by" in plan
    keys = {r["claim_id"]: r["row_count"] for r in quality.check_claim_keys(skewed).collect()}
    base = {r["claim_id"]: r["row_count"] for r in quality.check_claim_keys(claims).collect()}
    hot_id = hot.first()["claim_id"]
    assert keys[hot_id] == base.get(hot_id, 1) + n // 2
    flat = reports.claims_flat(skewed, jobs.providers_of(spark, small_store))
    ids = [r["claim_id"] for r in flat.select("claim_id").collect()]
    assert ids == sorted(ids)


def test_hot_provider_reports_match_unskewed_totals(spark, small_store):
    claims, providers = jobs.both(spark, small_store)
    top_provider = claims.groupBy("provider_id").count().orderBy(F.desc("count")).first()["provider_id"]
    hot_rows = claims.where(F.col("provider_id") == top_provider)
    boosted = claims.unionByName(hot_rows).unionByName(hot_rows).unionByName(hot_rows)
    by_type = reports.provider_type_performance(boosted, providers).agg(F.sum("total_patients")).first()[0]
    expected = boosted.join(providers.select("provider_id"), "provider_id").agg(F.sum("total_discharges")).first()[0]
    assert by_type == expected
    plan = _plan(reports.provider_type_performance(boosted, providers))
    # Claims are pre-aggregated per provider before the join.
    assert plan.index("BroadcastHashJoin") < plan.rindex("partial_sum")


def test_state_report_and_exported_state_table_agree(spark, medium_store):
    claims, providers = jobs.both(spark, medium_store)
    r1 = reports.readmission_by_state(claims, providers).select(
        "state", "total_claims", "total_patients", "total_readmissions", "readmission_rate_pct", "avg_payment"
    )
    r7 = reports.state_summary(claims, providers).select(
        "state",
        "total_claims",
        "total_patients",
        "total_readmissions",
        "readmission_rate_pct",
        F.col("avg_total_payment").alias("avg_payment"),
    )
    assert r1.collect() == r7.collect()


def _with_extra_claims(spark, extra):
    """Golden tables plus extra claims rows (invented for the tests)."""
    rows = claim_rows()
    t = datetime.datetime(2024, 3, 1)
    for cid, pid, code, d, ch, pay, med, r in extra:
        desc, cat = CATALOG[code]
        rows.append((cid, pid, code, desc, cat, d, ch, pay, med, r, "85+", 2022, t))
    claims = spark.createDataFrame(rows, CLAIMS_SCHEMA)
    _, providers = golden_tables(spark)
    return claims, providers


def _wilson(r: int, n: int, z: float = 1.96) -> tuple[float, float]:
    p = r / n
    centre = (p + z * z / (2 * n)) / (1 + z * z / n)
    half = z * math.sqrt(p * (1 - p) / n + z * z / (4 * n * n)) / (1 + z * z / n)
    return centre - half, centre + half


def test_rate_intervals_match_a_direct_wilson_computation(spark):
    # P0004 (TX) reports more readmissions than discharges: rate kept, bounds null.
    claims, providers = _with_extra_claims(spark, [("C00007", "P0004", "193", 5, None, None, None, 9)])
    rows = {r["state"]: r for r in reports.readmission_rate_intervals(claims, providers).collect()}
    assert sorted(rows) == ["MA", "NY", "OH", "TX"]
    expected = {"OH": (23, 160), "MA": (23, 160), "NY": (4, 40), "TX": (9, 5)}
    national = 100 * sum(r for r, _ in expected.values()) / sum(n for _, n in expected.values())
    for state, (r, n) in expected.items():
        row = rows[state]
        assert (row["total_readmissions"], row["total_patients"]) == (r, n)
        assert row["national_rate_pct"] == round(national, 2)
        if r > n:
            assert row["ci_low_pct"] is None and row["ci_high_pct"] is None
            assert row["differs_from_national"] is False
            continue
        low, high = _wilson(r, n)
        assert abs(row["ci_low_pct"] - 100 * low) < 1e-4 and abs(row["ci_high_pct"] - 100 * high) < 1e-4
        assert 0 <= row["ci_low_pct"] <= row["readmission_rate_pct"] <= row["ci_high_pct"] <= 100
        assert row["differs_from_national"] == (national < 100 * low or national > 100 * high)


def test_payment_gap_weights_by_discharges_and_skips_missing_amounts(spark):
    # A huge MA claim without a Medicare amount must not move MA's totals.
    extra = [("C00007", "P0003", "470", 1000, Decimal("50000.00"), Decimal("40000.00"), None, 10)]
    claims, providers = _with_extra_claims(spark, extra)
    got = {r["state"]: r for r in reports.payment_gap_by_state(claims, providers).collect()}
    state_of = {p[0]: p[2] for p in PROVIDERS}
    sums: dict[str, list] = {}
    for row in claims.collect():
        if row["provider_id"] not in state_of or row["avg_covered_charges"] is None or row["avg_medicare_payment"] is None:
            continue
        s = sums.setdefault(state_of[row["provider_id"]], [0, Decimal(0), Decimal(0)])
        s[0] += row["total_discharges"]
        s[1] += row["avg_covered_charges"] * row["total_discharges"]
        s[2] += row["avg_medicare_payment"] * row["total_discharges"]
    assert sorted(got) == sorted(sums)

    def half_up(x: Decimal, places: str) -> float:
        return float(x.quantize(Decimal(places), rounding=ROUND_HALF_UP))

    for state, (n, billed, medicare) in sums.items():
        row = got[state]
        assert row["total_patients"] == n
        assert row["total_billed_M"] == half_up(billed / 1_000_000, "0.01")
        assert row["payment_gap_M"] == half_up((billed - medicare) / 1_000_000, "0.01")
        assert row["gap_per_discharge"] == half_up((billed - medicare) / n, "0.01")
        assert row["medicare_share_pct"] == half_up(100 * medicare / billed, "0.01")
    # OH: 100 x 36,000 plus 60 x -899.99 dollars over 160 discharges.
    assert got["OH"]["gap_per_discharge"] == 22162.50
    order = [r["state"] for r in reports.payment_gap_by_state(claims, providers).collect()]
    assert order == sorted(sums, key=lambda s: (-half_up((sums[s][1] - sums[s][2]) / 1_000_000, "0.01"), s))


def test_provider_rate_intervals_match_a_direct_wilson_computation(spark):
    # P0004 (TX) reports more readmissions than discharges: no bounds, never flagged.
    claims, providers = _with_extra_claims(spark, [("C00007", "P0004", "193", 5, None, None, None, 9)])
    rows = rankings.provider_rate_intervals(claims, providers).collect()
    got = {r["provider_id"]: r for r in rows}
    expected = {"P0001": (20, 100, "OH"), "P0002": (3, 60, "OH"), "P0003": (23, 160, "MA"), "P0004": (9, 5, "TX"), "P0005": (4, 40, "NY")}
    assert sorted(got) == sorted(expected)
    state_rate = {}
    for r, n, state in expected.values():
        sr, sn = state_rate.get(state, (0, 0))
        state_rate[state] = (sr + r, sn + n)
    for pid, (r, n, state) in expected.items():
        row = got[pid]
        sr, sn = state_rate[state]
        assert row["state_rate_pct"] == round(100 * sr / sn, 2)
        if r > n:
            assert row["ci_low_pct"] is None and not row["above_state"] and not row["below_state"]
            continue
        low, high = _wilson(r, n)
        assert abs(row["ci_low_pct"] - 100 * low) < 1e-4 and abs(row["ci_high_pct"] - 100 * high) < 1e-4
        assert row["above_state"] == (low > sr / sn) and row["below_state"] == (high < sr / sn)
    lows = [r["ci_low_pct"] for r in rows if r["ci_low_pct"] is not None]
    assert lows == sorted(lows, reverse=True) and rows[-1]["provider_id"] == "P0004"


def test_provider_rates_without_discharges_or_above_one(spark):
    from claimscope.operators import rankings, reports

    providers = spark.createDataFrame([("A", "TX"), ("B", "TX"), ("C", "OH"), ("D", "NY")], "provider_id string, state string")
    rows = [("1", "A", 0, 0), ("2", "B", 100, 10), ("3", "C", 0, 0), ("4", "D", 10, 20)]
    claims = spark.createDataFrame(rows, "claim_id string, provider_id string, total_discharges long, readmitted_30day long")
    for column in ("avg_covered_charges", "avg_total_payments", "avg_medicare_payment"):
        claims = claims.withColumn(column, F.lit(1).cast("decimal(12,2)"))
    found = {r["provider_id"]: r for r in rankings.readmission_outlier_providers(claims, providers).collect()}
    assert {p: found[p]["z_score"] for p in "ABCD"} == {"A": None, "B": 0.0, "C": None, "D": None}
    assert not any(r["flagged"] for r in found.values())
    assert rankings.provider_rate_intervals(claims, providers).count() == 4
    assert reports.readmission_rate_intervals(claims.where("provider_id = 'C'"), providers).count() == 1


def test_the_rollup_holds_claim_ids_of_one_level_at_a_time(spark, small_store):
    plan = reports.readmission_rollup(*jobs.both(spark, small_store))._jdf.queryExecution().optimizedPlan().toString()
    # Only the sums per provider are expanded to all levels.
    assert plan.count("Expand [") == 1
