"""Approximate aggregates for very large tables.

Distinct counts use mergeable HyperLogLog sketches and quantiles the
Greenwald-Khanna style sketch behind ``percentile_approx``;
all merge map-side partial sketches, so their memory per group stays fixed
however many rows a group holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimscope.operators.joins import order_small, provider_side

# Quantile sketch accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


# Register-count exponent of the per-provider sketches (2^14 registers, about 0.8% error).
SKETCH_LG_K = 14


def approx_claims_by_state(claims: DataFrame, providers: DataFrame, small: bool | None = None) -> DataFrame:
    """Estimated distinct claims per state, with exact discharges.

    Claims are reduced to one mergeable sketch and one discharge sum per
    provider; only those rows meet the providers table, and the sketches are
    unioned per state.  ``small`` chooses the join strategy (by default a
    size check does) and never changes the estimates.
    """
    side = provider_side(providers, ["state"], small)
    per_provider = (
        claims.where(F.col("provider_id").isNotNull())
        .groupBy("provider_id")
        .agg(
            F.hll_sketch_agg("claim_id", SKETCH_LG_K).alias("_sketch"),
            F.sum("total_discharges").alias("_n"),
        )
    )
    per_state = (
        per_provider.join(side, "provider_id")
        .groupBy("state")
        .agg(F.hll_union_agg("_sketch").alias("_sketch"), F.sum("_n").alias("total_patients"))
    )
    out = per_state.select(
        "state", F.hll_sketch_estimate("_sketch").alias("approx_claims"), "total_patients"
    )
    return order_small(out, F.col("state").asc_nulls_first())


def charge_quantiles_by_category(claims: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile of billed charges per diagnosis category."""
    out = claims.groupBy("diagnosis_category").agg(
        F.count("avg_covered_charges").alias("n_values"),
        F.percentile_approx("avg_covered_charges", [0.5, 0.9], accuracy).alias("_q"),
    )
    out = out.select(
        "diagnosis_category",
        "n_values",
        F.col("_q")[0].cast("double").alias("p50_charge"),
        F.col("_q")[1].cast("double").alias("p90_charge"),
    )
    return order_small(out, F.col("diagnosis_category").asc_nulls_first())
