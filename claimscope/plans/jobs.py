"""One job per report or dataset, each taking a session and a table-store folder.

A table store is a folder with ``claims.parquet``, ``providers.parquet`` and
``drg_catalog.parquet`` datasets.  Every job reads the whole tables it
needs with their declared schemas and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimscope.operators import approx, billing, breaks, conform, effects, insights, payments, peers, quality, rankings, reports, risk, synth, versions
from claimscope.plans import analysis, export, generate, refresh
from claimscope.session import work_dir
from claimscope.sources import sinks
from claimscope.sources import store as store_mod
from claimscope.sources.sinks import write_parquet
from claimscope.sources.tables import scan_claims, scan_drg_catalog, scan_providers, table_path
from claimscope.streaming import claims_stream


def claims_of(spark: SparkSession, root: str) -> DataFrame:
    return scan_claims(spark, table_path(root, "claims"))


def providers_of(spark: SparkSession, root: str) -> DataFrame:
    return scan_providers(spark, table_path(root, "providers"))


def catalog_of(spark: SparkSession, root: str) -> DataFrame:
    return scan_drg_catalog(spark, table_path(root, "drg_catalog"))


def both(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return claims_of(spark, root), providers_of(spark, root)


# Scans -------------------------------------------------------------------


def scan_claims_job(spark: SparkSession, root: str) -> DataFrame:
    """The stored claims table as declared."""
    return claims_of(spark, root)


def scan_providers_job(spark: SparkSession, root: str) -> DataFrame:
    """The stored providers table as declared."""
    return providers_of(spark, root)


# Reports -----------------------------------------------------------------


def readmission_by_state(spark: SparkSession, root: str) -> DataFrame:
    return reports.readmission_by_state(*both(spark, root))


def state_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.state_summary(*both(spark, root))


def cost_by_diagnosis(spark: SparkSession, root: str) -> DataFrame:
    return reports.cost_by_diagnosis(claims_of(spark, root))


def provider_type_performance(spark: SparkSession, root: str) -> DataFrame:
    return reports.provider_type_performance(*both(spark, root))


def readmission_by_age(spark: SparkSession, root: str) -> DataFrame:
    return reports.readmission_by_age(claims_of(spark, root))


def yearly_trends(spark: SparkSession, root: str) -> DataFrame:
    return reports.yearly_trends(claims_of(spark, root))


def claims_flat(spark: SparkSession, root: str) -> DataFrame:
    return reports.claims_flat(*both(spark, root))


def readmission_by_drg(spark: SparkSession, root: str) -> DataFrame:
    return reports.readmission_by_drg(claims_of(spark, root))


def state_year_trends(spark: SparkSession, root: str) -> DataFrame:
    return reports.state_year_trends(*both(spark, root))


def diagnosis_by_provider_type(spark: SparkSession, root: str) -> DataFrame:
    return reports.diagnosis_by_provider_type(*both(spark, root))


def readmission_by_age_and_diagnosis(spark: SparkSession, root: str) -> DataFrame:
    return reports.readmission_by_age_and_diagnosis(claims_of(spark, root))


def provider_type_by_state(spark: SparkSession, root: str) -> DataFrame:
    return reports.provider_type_by_state(*both(spark, root))


def readmission_rollup(spark: SparkSession, root: str) -> DataFrame:
    return reports.readmission_rollup(*both(spark, root))


def spend_share_by_state(spark: SparkSession, root: str) -> DataFrame:
    return reports.spend_share_by_state(*both(spark, root))


def medicare_share_by_category(spark: SparkSession, root: str) -> DataFrame:
    return reports.medicare_share_by_category(claims_of(spark, root))


# Rankings ----------------------------------------------------------------


def top_cost_providers(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return rankings.top_cost_providers(*both(spark, root), k=k)


def provider_scorecard(spark: SparkSession, root: str) -> DataFrame:
    return rankings.provider_scorecard(*both(spark, root))


def top_cost_providers_by_state(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    return rankings.top_cost_providers_by_state(*both(spark, root), k=k)


def provider_rate_vs_state(spark: SparkSession, root: str) -> DataFrame:
    return rankings.provider_rate_vs_state(*both(spark, root))


def top_claims_by_category(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return rankings.top_claims_by_category(claims_of(spark, root), k=k)


# Dashboard datasets and findings ----------------------------------------


def state_rate_benchmark(spark: SparkSession, root: str) -> DataFrame:
    return insights.state_rate_benchmark(readmission_by_state(spark, root))


def billed_vs_paid(spark: SparkSession, root: str) -> DataFrame:
    return insights.billed_vs_paid(cost_by_diagnosis(spark, root))


def provider_type_rates(spark: SparkSession, root: str) -> DataFrame:
    return insights.provider_type_rates(provider_type_performance(spark, root))


def age_group_share(spark: SparkSession, root: str) -> DataFrame:
    return insights.age_group_share(readmission_by_age(spark, root))


def yearly_trend_changes(spark: SparkSession, root: str) -> DataFrame:
    return insights.yearly_trend_changes(yearly_trends(spark, root))


def readmission_hotspot(spark: SparkSession, root: str) -> DataFrame:
    return insights.readmission_hotspot(readmission_by_state(spark, root))


def costliest_diagnosis(spark: SparkSession, root: str) -> DataFrame:
    return insights.costliest_diagnosis(cost_by_diagnosis(spark, root))


def best_provider_type(spark: SparkSession, root: str) -> DataFrame:
    return insights.best_provider_type(provider_type_performance(spark, root))


def peak_payment_year(spark: SparkSession, root: str) -> DataFrame:
    return insights.peak_payment_year(yearly_trends(spark, root))


def key_findings(spark: SparkSession, root: str) -> DataFrame:
    claims, providers = both(spark, root)
    return insights.key_findings(
        reports.readmission_by_state(claims, providers),
        reports.cost_by_diagnosis(claims),
        reports.provider_type_performance(claims, providers),
        reports.readmission_by_age(claims),
        reports.yearly_trends(claims),
    )


# Analysis run -------------------------------------------------------------


def claims_analysis(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write five reports and four dashboard datasets under ``out``; return the headline findings."""
    return analysis.run_analysis(*both(spark, root), out or work_dir(spark, "analysis")).findings


# Quality checks and current versions ---------------------------------------


def check_claim_keys(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_claim_keys(claims_of(spark, root))


def check_provider_keys(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_provider_keys(providers_of(spark, root))


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_foreign_keys(*both(spark, root))


def orphan_claims_by_provider(spark: SparkSession, root: str) -> DataFrame:
    return quality.orphan_claims_by_provider(*both(spark, root))


def claims_null_profile(spark: SparkSession, root: str) -> DataFrame:
    return quality.null_profile(claims_of(spark, root))


def validate_claims(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Split claims into a validated table and a quarantine table under ``out``.

    Returns the quarantine table read back: one row per failing claims row
    with its sorted rule names.
    """
    out = out or work_dir(spark, "validated")
    claims, providers = both(spark, root)
    checked = quality.validate_claims(claims, providers, catalog_of(spark, root))
    return quality.write_validated(spark, checked, out)


def current_claims(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store the latest version of every claim under ``out`` and return it read back."""
    out = out or work_dir(spark, "current_claims")
    write_parquet(versions.current_claims(claims_of(spark, root)), out)
    return scan_claims(spark, out)


def claim_history(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store every version of every claim with its validity under ``out`` and return it read back."""
    out = out or work_dir(spark, "claim_history")
    history = versions.claim_history(claims_of(spark, root))
    write_parquet(history, out)
    return spark.read.schema(history.schema).parquet(out)


def conform_claims(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store the current claims with repairable values put right under ``out``; return them read back."""
    out = out or work_dir(spark, "conformed_claims")
    claims, providers = both(spark, root)
    conformed = conform.conform_claims(claims, providers, catalog_of(spark, root))
    write_parquet(conformed, out)
    return spark.read.schema(conformed.schema).parquet(out)


def refresh_reports(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The regular full run: publish clean claims and BI datasets under ``out``; account for every row received."""
    claims, providers = both(spark, root)
    return refresh.refresh_reports(spark, claims, providers, catalog_of(spark, root), out or work_dir(spark, "published"))


def current_state_summary(spark: SparkSession, root: str) -> DataFrame:
    claims, providers = both(spark, root)
    needed = claims.select(
        "claim_id",
        "submitted_at",
        "provider_id",
        "total_discharges",
        "readmitted_30day",
        "avg_covered_charges",
        "avg_medicare_payment",
        "avg_total_payments",
    )
    return reports.state_summary(versions.current_claims(needed), providers, distinct_claims=False)


def approx_claims_by_state(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_claims_by_state(*both(spark, root))


def charge_quantiles_by_category(spark: SparkSession, root: str) -> DataFrame:
    return approx.charge_quantiles_by_category(claims_of(spark, root))


# Stores and exports -----------------------------------------------------------


def export_csv(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the providers table as CSV under ``out`` and return it read back."""
    return sinks.export_csv(spark, providers_of(spark, root), out or work_dir(spark, "providers_csv"))


def export_bundle(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    claims, providers = both(spark, root)
    return export.export_bundle(spark, claims, providers, out or work_dir(spark, "bi_csv"))


def export_parquet_bundle(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    claims, providers = both(spark, root)
    return export.export_parquet_bundle(spark, claims, providers, out or work_dir(spark, "bi_parquet"))


def load_tables(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    claims, providers = both(spark, root)
    return store_mod.load_tables(spark, claims, providers, store or work_dir(spark, "store"))


def write_claims_by_year(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    claims, providers = both(spark, root)
    return export.write_claims_by_year(spark, claims, providers, out or work_dir(spark, "claims_by_year"))


# Synthetic data -----------------------------------------------------------------


def generate_claims(spark: SparkSession, root: str, n: int = 1000, seed: int = 42) -> DataFrame:
    """``n`` synthetic claims drawn over the store's providers and catalogue."""
    return synth.generate_claims(spark, providers_of(spark, root), catalog_of(spark, root), n, seed)


def price_claims(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """New charges and payments for every stored claims row."""
    claims, providers = both(spark, root)
    return synth.price_claims(claims, providers, catalog_of(spark, root), seed)


def assign_readmissions(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """A new readmission count for every stored claims row."""
    return synth.assign_readmissions(claims_of(spark, root), seed)


def generate_and_load(
    spark: SparkSession, root: str, out: str | None = None, n_providers: int = 50, n_claims: int = 1000, seed: int = 42
) -> DataFrame:
    """Generate a store over the catalogue at ``root`` and write it to ``out``."""
    return generate.generate_and_load(
        spark, catalog_of(spark, root), out or work_dir(spark, "generated_store"), n_providers, n_claims, seed
    )


# Streaming ----------------------------------------------------------------------


def incremental_claims_load(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stream the store's claims into a deduplicated claims table under ``out``."""
    out = out or work_dir(spark, "incremental_load")
    return claims_stream.incremental_claims_load(
        spark, table_path(root, "claims"), f"{out}/claims", f"{out}/_checkpoint"
    )


def stream_state_readmission(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stream the store's claims into a live readmission-by-state report under ``out``."""
    out = out or work_dir(spark, "live_state_readmission")
    return claims_stream.stream_state_readmission(
        spark, table_path(root, "claims"), providers_of(spark, root), f"{out}/report", f"{out}/_checkpoint"
    )


def stream_yearly_trends(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stream the store's claims into a live yearly trends report under ``out``."""
    out = out or work_dir(spark, "live_yearly_trends")
    return claims_stream.stream_yearly_trends(
        spark, table_path(root, "claims"), f"{out}/report", f"{out}/_checkpoint"
    )


def stream_current_claims(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stream the store's claims into a current-version table under ``out``."""
    out = out or work_dir(spark, "live_current_claims")
    return claims_stream.stream_current_claims(
        spark, table_path(root, "claims"), f"{out}/table", f"{out}/_checkpoint"
    )


def stream_current_state_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stream the store's claims into a live readmission-by-state report on current versions under ``out``."""
    out = out or work_dir(spark, "live_current_report")
    return claims_stream.stream_current_state_report(
        spark, table_path(root, "claims"), providers_of(spark, root), out, f"{out}/_checkpoint"
    )


# Readmission risk ----------------------------------------------------------------


def readmission_risk_model(spark: SparkSession, root: str, staging: str | None = None) -> DataFrame:
    """Expected readmission rate of every current claim, from a model fitted on the store.

    The model's input (current claim versions with provider types) is staged
    under ``staging``, by default a new folder under the checkpoint folder.
    """
    return risk.readmission_risk(*both(spark, root), staging=staging or work_dir(spark, "risk_input"))


# Further cuts --------------------------------------------------------------------


def readmission_by_state_and_age(spark: SparkSession, root: str) -> DataFrame:
    return reports.readmission_by_state_and_age(*both(spark, root))


def provider_yearly_trends(spark: SparkSession, root: str) -> DataFrame:
    return rankings.provider_yearly_trends(*both(spark, root))


def resubmission_by_provider(spark: SparkSession, root: str) -> DataFrame:
    return quality.resubmission_by_provider(claims_of(spark, root))


def readmission_outlier_providers(spark: SparkSession, root: str) -> DataFrame:
    return rankings.readmission_outlier_providers(*both(spark, root))


def late_arrival_by_year(spark: SparkSession, root: str) -> DataFrame:
    return quality.late_arrival_by_year(claims_of(spark, root))


def readmission_rate_intervals(spark: SparkSession, root: str) -> DataFrame:
    return reports.readmission_rate_intervals(*both(spark, root))


def payment_gap_by_state(spark: SparkSession, root: str) -> DataFrame:
    return reports.payment_gap_by_state(*both(spark, root))


def provider_rate_intervals(spark: SparkSession, root: str) -> DataFrame:
    return rankings.provider_rate_intervals(*both(spark, root))


# Payments over time ---------------------------------------------------------------


def payment_completion(spark: SparkSession, root: str) -> DataFrame:
    return payments.payment_completion(claims_of(spark, root))


def estimate_final_payments(spark: SparkSession, root: str) -> DataFrame:
    return payments.estimate_final_payments(claims_of(spark, root))


def payment_change_drivers(spark: SparkSession, root: str) -> DataFrame:
    return payments.payment_change_drivers(claims_of(spark, root))


# Comparison of providers ------------------------------------------------------------


def case_mix_benchmark(spark: SparkSession, root: str) -> DataFrame:
    return peers.case_mix_benchmark(*both(spark, root))


def provider_peer_groups(spark: SparkSession, root: str, k: int = 5, staging: str | None = None) -> DataFrame:
    """Providers in ``k`` groups of similar diagnosis mixes; their sums are staged under ``staging``."""
    return peers.provider_peer_groups(*both(spark, root), staging=staging or work_dir(spark, "provider_mixes"), k=k)


def readmission_effects(spark: SparkSession, root: str, staging: str | None = None) -> DataFrame:
    """What each level of state, hospital type, diagnosis, age and year does to readmissions."""
    return effects.readmission_effects(*both(spark, root), staging=staging or work_dir(spark, "effect_cells"))


# Irregular submissions ---------------------------------------------------------------


def suspected_double_billing(spark: SparkSession, root: str, days: int = 60, pct: float = 1.0) -> DataFrame:
    return billing.suspected_double_billing(claims_of(spark, root), days, pct)


def submission_breaks(spark: SparkSession, root: str, min_score: float = 15.0) -> DataFrame:
    return breaks.submission_breaks(claims_of(spark, root), min_score)
