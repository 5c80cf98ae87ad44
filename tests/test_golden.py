"""Reports on a hand-made fixture, checked against values worked out by hand."""

from claimscope.operators import insights, rankings, reports
from fixtures import golden_tables


def test_readmission_by_state_rounds_halves_up_and_breaks_ties_by_state(spark):
    claims, providers = golden_tables(spark)
    rows = [tuple(r) for r in reports.readmission_by_state(claims, providers).collect()]
    # 23 / 160 = 14.375% rounds to 14.38; MA and OH tie and MA sorts first.
    # The orphan claim C00004 and provider P0004 without claims never appear.
    assert rows == [
        ("MA", 1, 160, 23, 14.38, 12000.0),
        ("OH", 2, 160, 23, 14.38, 47200.0),
        ("NY", 2, 40, 4, 10.0, 19500.0),
    ]


def test_cost_by_diagnosis_keeps_orphans_and_rounds_the_gap_once(spark):
    claims, _ = golden_tables(spark)
    rows = [tuple(r) for r in reports.cost_by_diagnosis(claims).collect()]
    assert rows == [
        ("Cardiovascular", 110, 67500.0, 43200.0, 24300.0, 19.09),
        ("Respiratory", 40, 25000.0, 15600.0, 9400.0, 10.0),
        # (12000.01 + 15000) / 2 = 13500.005 rounds to 13500.01; the gap
        # 13500.005 - 11250 = 2250.005 rounds once to 2250.01.
        ("Musculoskeletal", 220, 13500.01, 11250.0, 2250.01, 11.82),
    ]


def test_claims_flat_has_negative_gap_and_drops_the_orphan(spark):
    claims, providers = golden_tables(spark)
    flat = reports.claims_flat(claims, providers)
    rows = {r["claim_id"]: r for r in flat.collect()}
    assert "C00004" not in rows
    assert rows["C00002"]["cost_gap"] == -899.99
    assert rows["C00005"]["readmission_rate_pct"] == 0.0
    assert [r["claim_id"] for r in flat.collect()] == sorted(rows)


def test_state_benchmark_uses_plain_mean_of_rounded_rates(spark):
    claims, providers = golden_tables(spark)
    bench = insights.state_rate_benchmark(reports.readmission_by_state(claims, providers))
    rows = [tuple(r) for r in bench.collect()]
    # (14.38 + 14.38 + 10.00) / 3 = 12.92 exactly.
    assert rows == [
        (1, "NY", 10.0, 12.92, -2.92),
        (2, "MA", 14.38, 12.92, 1.46),
        (3, "OH", 14.38, 12.92, 1.46),
    ]
    hotspot = insights.readmission_hotspot(reports.readmission_by_state(claims, providers)).collect()
    assert [tuple(r) for r in hotspot] == [("MA", 14.38, 12.92, 1.46)]


def test_provider_type_performance_counts_only_active_providers(spark):
    claims, providers = golden_tables(spark)
    rows = {r["provider_type"]: r for r in reports.provider_type_performance(claims, providers).collect()}
    assert "Critical Access" not in rows
    assert rows["Specialty"]["num_providers"] == 2
    assert rows["Teaching Hospital"]["avg_charges"] == 100000.0


def test_top_cost_providers_limits_and_orders(spark):
    claims, providers = golden_tables(spark)
    top = rankings.top_cost_providers(claims, providers, k=2).collect()
    assert [r["provider_id"] for r in top] == ["P0001", "P0005"]
    assert top[1]["avg_billed"] == 25000.0


def test_key_findings_has_seven_rows_with_details(spark):
    claims, providers = golden_tables(spark)
    findings = insights.key_findings(
        reports.readmission_by_state(claims, providers),
        reports.cost_by_diagnosis(claims),
        reports.provider_type_performance(claims, providers),
        reports.readmission_by_age(claims),
        reports.yearly_trends(claims),
    ).collect()
    by_pos = {r["position"]: r for r in findings}
    assert sorted(by_pos) == [1, 2, 3, 4, 5, 6, 7]
    assert by_pos[1]["subject"] == "MA" and by_pos[1]["detail"] == "12.9"
    assert by_pos[2]["subject"] == "Cardiovascular"
    assert by_pos[2]["detail"] == "Medicare payment $43,200; cost gap $24,300"
    assert by_pos[4]["subject"] == "2021"
