"""Per-provider benchmarks and top-k rankings.

Per-provider measures are computed on claims alone (grouped by
``provider_id``) and only then joined to the providers dimension, so the
join works on one row per provider whatever the claim volume and the hot
provider never lands whole in one task.  Top-k within a group uses a
ranking window filtered to ``rank <= k``; Spark pushes that limit below the
shuffle (a partial window group limit), so each task forwards at most k
rows per group however skewed the groups are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimscope.functions.measures import millions, rate_pct, spend_cents, wilson_interval
from claimscope.functions.rounding import round_units
from claimscope.operators.joins import attach_providers, order_small
from claimscope.operators.reports import provider_level


def _mean(sum_col: str, n_col: str):
    return round_units(F.col(sum_col), F.col(n_col)).cast("double") / 100


def provider_measures(claims: DataFrame, providers: DataFrame, columns: list[str]) -> DataFrame:
    """One row per provider with joined claims: attributes plus exact rounded measures."""
    per_provider = provider_level(claims, distinct_claims=True)
    joined = attach_providers(per_provider, providers, columns)
    return joined.select(
        "provider_id",
        *columns,
        "total_claims",
        "total_patients",
        _mean("billed_cents", "billed_n").alias("avg_billed"),
        _mean("medicare_cents", "medicare_n").alias("avg_medicare_paid"),
        rate_pct(F.col("total_readmissions"), F.col("total_patients")).alias("readmit_rate_pct"),
    )


def provider_scorecard(claims: DataFrame, providers: DataFrame) -> DataFrame:
    """Every provider with claims: attributes, volume, billed and Medicare means, rate."""
    out = provider_measures(
        claims, providers, ["provider_name", "state", "provider_type", "bed_count"]
    )
    return out.orderBy(F.col("avg_billed").desc_nulls_last(), F.col("provider_id").asc())


def top_cost_providers(claims: DataFrame, providers: DataFrame, k: int = 10) -> DataFrame:
    """The k providers with the highest mean billed charge; ties to the lower id."""
    out = provider_measures(claims, providers, ["provider_name", "state", "provider_type"])
    return (
        out.select(
            "provider_id",
            "provider_name",
            "state",
            "provider_type",
            "total_claims",
            "total_patients",
            "avg_billed",
            "readmit_rate_pct",
        )
        .orderBy(F.col("avg_billed").desc_nulls_last(), F.col("provider_id").asc())
        .limit(k)
    )


def top_cost_providers_by_state(claims: DataFrame, providers: DataFrame, k: int = 3) -> DataFrame:
    """Within each state, the k providers with the highest mean billed charge."""
    out = provider_measures(claims, providers, ["provider_name", "state", "provider_type"])
    by_state = Window.partitionBy("state").orderBy(
        F.col("avg_billed").desc_nulls_last(), F.col("provider_id").asc()
    )
    ranked = out.withColumn("rank", F.row_number().over(by_state).cast("long"))
    top = ranked.where(F.col("rank") <= k).select(
        "state",
        "rank",
        "provider_id",
        "provider_name",
        "provider_type",
        "total_claims",
        "total_patients",
        "avg_billed",
        "readmit_rate_pct",
    )
    # At most k rows per state: sorted in one partition, no sampling job.
    return order_small(top, F.col("state").asc_nulls_first(), F.col("rank"))


def provider_rate_vs_state(claims: DataFrame, providers: DataFrame) -> DataFrame:
    """Each provider's readmission rate against the pooled rate of its state.

    State rates come from the same provider-level sums (a pooled rate needs
    only sums), so the claims are read and shuffled once.
    """
    per_provider = attach_providers(provider_level(claims), providers, ["state"]).select(
        "provider_id", "state", "total_patients", "total_readmissions"
    )
    states = per_provider.groupBy(F.col("state").alias("peer_state")).agg(
        rate_pct(F.sum("total_readmissions"), F.sum("total_patients")).alias("state_rate_pct")
    )
    joined = per_provider.join(states, F.col("state").eqNullSafe(F.col("peer_state")), "left")
    rate = rate_pct(F.col("total_readmissions"), F.col("total_patients"))
    out = joined.select(
        "provider_id",
        "state",
        "total_patients",
        rate.alias("readmit_rate_pct"),
        "state_rate_pct",
    )
    excess_h = F.round(F.col("readmit_rate_pct") * 100) - F.round(F.col("state_rate_pct") * 100)
    out = out.withColumn("excess_pts", excess_h.cast("long").cast("double") / 100)
    return out.orderBy(F.col("excess_pts").desc_nulls_last(), F.col("provider_id").asc())


def top_claims_by_category(claims: DataFrame, k: int = 10) -> DataFrame:
    """Cost outliers: per diagnosis category, the k claims with the highest billed charge.

    Each claim counts once, with the highest non-null charge among its rows
    (ties between its rows go to the later submission) and that row's
    category and provider.  Ranking ties go to the lower claim_id.
    """
    priced = claims.where(F.col("avg_covered_charges").isNotNull())
    best = priced.groupBy("claim_id").agg(
        F.max_by(
            F.struct("diagnosis_category", "provider_id", "avg_covered_charges"),
            F.struct("avg_covered_charges", "submitted_at"),
        ).alias("best")
    )
    per_claim = best.select("claim_id", "best.*")
    by_category = Window.partitionBy("diagnosis_category").orderBy(
        F.col("avg_covered_charges").desc(), F.col("claim_id").asc()
    )
    ranked = per_claim.withColumn("rank", F.row_number().over(by_category).cast("long"))
    top = ranked.where(F.col("rank") <= k).select(
        "diagnosis_category", "rank", "claim_id", "provider_id", "avg_covered_charges"
    )
    # At most k rows per category: sorted in one partition, no sampling job.
    return order_small(top, F.col("diagnosis_category").asc_nulls_first(), F.col("rank"))



def provider_yearly_trends(claims: DataFrame, providers: DataFrame) -> DataFrame:
    """Per provider and discharge year: claims, discharges, payments in millions and rate.

    Claims are aggregated per (provider, year) before the join, so the join
    sees one row per provider-year.
    """
    per_year = (
        claims.where(F.col("provider_id").isNotNull())
        .groupBy("provider_id", "discharge_year")
        .agg(
            F.count_distinct("claim_id").alias("total_claims"),
            F.sum("total_discharges").alias("total_patients"),
            spend_cents().alias("_spend"),
            F.sum("readmitted_30day").alias("_readm"),
        )
    )
    joined = attach_providers(per_year, providers, ["state"])
    return joined.select(
        "provider_id",
        "state",
        "discharge_year",
        "total_claims",
        "total_patients",
        millions(F.col("_spend")).alias("total_payments_M"),
        rate_pct(F.col("_readm"), F.col("total_patients")).alias("readmit_rate_pct"),
    ).orderBy("provider_id", F.col("discharge_year").asc_nulls_first())


# Standard scores above this flag a provider as a readmission outlier.
OUTLIER_Z = 3.0


def readmission_outlier_providers(claims: DataFrame, providers: DataFrame, z: float = OUTLIER_Z) -> DataFrame:
    """Providers whose pooled readmission rate is above their state's by more than chance.

    ``z_score`` compares the provider's rate with its state's pooled rate
    under a binomial model of the provider's discharges:
    ``(p_provider - p_state) / sqrt(p_state * (1 - p_state) / discharges)``,
    on unrounded rates; it is null without discharges or where the state's
    rate is not between 0 and 1.  ``flagged`` is true when it exceeds ``z``.  Small
    providers need a larger excess to be flagged, unlike a plain ranking.
    """
    per_provider = attach_providers(provider_level(claims), providers, ["state"]).select(
        "provider_id", "state", "total_patients", "total_readmissions"
    )
    states = per_provider.groupBy(F.col("state").alias("peer_state")).agg(
        F.sum("total_readmissions").alias("_sr"), F.sum("total_patients").alias("_sd")
    )
    joined = per_provider.join(states, F.col("state").eqNullSafe(F.col("peer_state")), "left")
    p_prov = F.try_divide("total_readmissions", "total_patients")
    p_state = F.try_divide("_sr", "_sd")
    variance = F.try_divide(p_state * (F.lit(1.0) - p_state), F.col("total_patients"))
    score = F.when(variance > 0, F.try_divide(p_prov - p_state, F.sqrt(F.greatest(variance, F.lit(0.0)))))
    out = joined.select(
        "provider_id",
        "state",
        "total_patients",
        rate_pct(F.col("total_readmissions"), F.col("total_patients")).alias("readmit_rate_pct"),
        rate_pct(F.col("_sr"), F.col("_sd")).alias("state_rate_pct"),
        F.round(score, 4).alias("z_score"),
        F.coalesce(score > z, F.lit(False)).alias("flagged"),
    )
    return out.orderBy(F.col("z_score").desc_nulls_last(), F.col("provider_id").asc())


# Two-sided 95% normal quantile for the provider rate intervals.
PROVIDER_INTERVAL_Z = 1.96


def provider_rate_intervals(claims: DataFrame, providers: DataFrame, z: float = PROVIDER_INTERVAL_Z) -> DataFrame:
    """Each provider's readmission rate with its Wilson interval against its state's pooled rate.

    ``above_state`` is true when the whole interval lies above the state
    rate and ``below_state`` when it lies below, so only gaps larger than
    the provider's own sampling noise are called.  Rows are ranked by the
    interval's lower bound: a provider with few discharges cannot top the
    list on a lucky rate.  Claims are reduced to one row per provider before
    the join, and the state rates come from those rows.
    """
    per_provider = attach_providers(provider_level(claims), providers, ["state"]).select(
        "provider_id", "state", "total_patients", "total_readmissions"
    )
    states = per_provider.groupBy(F.col("state").alias("peer_state")).agg(
        F.sum("total_readmissions").alias("_sr"), F.sum("total_patients").alias("_sd")
    )
    joined = per_provider.join(states, F.col("state").eqNullSafe(F.col("peer_state")), "left")
    low, high = wilson_interval(F.col("total_readmissions"), F.col("total_patients"), z)
    p_state = F.try_divide("_sr", "_sd")
    out = joined.select(
        "provider_id",
        "state",
        "total_patients",
        "total_readmissions",
        rate_pct(F.col("total_readmissions"), F.col("total_patients")).alias("readmit_rate_pct"),
        F.round(low * 100, 4).alias("ci_low_pct"),
        F.round(high * 100, 4).alias("ci_high_pct"),
        rate_pct(F.col("_sr"), F.col("_sd")).alias("state_rate_pct"),
        F.coalesce(low > p_state, F.lit(False)).alias("above_state"),
        F.coalesce(high < p_state, F.lit(False)).alias("below_state"),
    )
    return out.orderBy(F.col("ci_low_pct").desc_nulls_last(), F.col("provider_id").asc())
