"""The analysis run: five reports, four dashboard datasets and the headline findings.

Every dataset is written under one output folder.  The dashboards and the
findings are taken from the written reports (one row per state, category,
type, age group or year), so the claims are read once per report.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from claimscope.operators import insights, reports
from claimscope.sources.sinks import write_parquet


@dataclass
class AnalysisRun:
    """What one analysis run wrote, read back, and its findings."""

    reports: dict[str, DataFrame]
    dashboards: dict[str, DataFrame]
    findings: DataFrame


def _written(datasets: dict[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    out = {}
    for name, df in datasets.items():
        write_parquet(df, f"{folder}/{name}")
        out[name] = df.sparkSession.read.schema(df.schema).parquet(f"{folder}/{name}")
    return out


def run_analysis(claims: DataFrame, providers: DataFrame, out: str) -> AnalysisRun:
    """Write the reports under ``out/reports`` and the dashboard datasets under ``out/dashboards``."""
    written = _written(
        {
            "readmission_by_state": reports.readmission_by_state(claims, providers),
            "cost_by_diagnosis": reports.cost_by_diagnosis(claims),
            "provider_type_performance": reports.provider_type_performance(claims, providers),
            "readmission_by_age": reports.readmission_by_age(claims),
            "yearly_trends": reports.yearly_trends(claims),
        },
        f"{out}/reports",
    )
    by_state, by_diagnosis, by_type, by_age, by_year = written.values()
    dashboards = _written(
        {
            "state_rate_benchmark": insights.state_rate_benchmark(by_state),
            "billed_vs_paid": insights.billed_vs_paid(by_diagnosis),
            "provider_type_rates": insights.provider_type_rates(by_type),
            "age_group_share": insights.age_group_share(by_age),
        },
        f"{out}/dashboards",
    )
    findings = insights.analysis_findings(by_state, by_diagnosis, by_type, by_year)
    return AnalysisRun(written, dashboards, findings.coalesce(1).sortWithinPartitions("position"))
