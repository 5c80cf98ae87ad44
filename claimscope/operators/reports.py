"""Grouped reports over claims, alone or joined to providers.

Every report reads whole tables.  Joined reports use an inner equi-join on
``provider_id``: claims with a null or unknown provider drop out.  Reports
on claims alone keep every row, orphans included.  Repeats and corrections
count as separate rows; use :mod:`claimscope.operators.versions` first to
report on current claim versions only.

Grouping keys keep nulls as their own group and compare text exactly.
Results whose row count is bounded by a small domain (states, provider
types, categories, age groups, years) are sorted in a single partition;
reports with one row per provider or claim use a distributed sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimscope.functions.measures import (
    cost_gap,
    mean_money,
    millions,
    rate_pct,
    readmission_rate,
    share_pct,
    spend_cents,
    total_payments_m,
    wilson_interval,
)
from claimscope.functions.rounding import WIDE, ratio_to_double, round_units
from claimscope.operators.joins import attach_providers, order_small, provider_side


def _rate_desc(rate: str, *ties: str) -> list:
    return [F.col(rate).desc_nulls_last(), *[F.col(t).asc_nulls_first() for t in ties]]


def with_distinct_claims(
    df: DataFrame,
    keys: list[str],
    aggs: list,
    name: str = "total_claims",
    null_safe: bool = True,
    measured: DataFrame | None = None,
) -> DataFrame:
    """``groupBy(keys).agg(aggs)`` plus ``name``: the exact distinct claim_id count per group.

    The measures are aggregated per group directly, and the distinct count
    from deduplicated ``(keys, claim_id)`` pairs, then the two group-level
    results are joined.  A single ``count_distinct`` would carry every
    measure's buffer through the aggregate keyed by claim id; this way that
    aggregate, the largest in the plan, holds keys only.  ``null_safe``
    matches null keys as their own group; without it the keys must be
    non-null, and the join can reuse both sides' partitioning.  With
    ``measured``, ``aggs`` are taken over that table instead of ``df``.
    """
    sums = (df if measured is None else measured).groupBy(*keys).agg(*aggs)
    tagged = [f"_key_{k}" for k in keys]
    counts = (
        df.select(*keys, "claim_id")
        .where(F.col("claim_id").isNotNull())
        .distinct()
        .groupBy(*[F.col(k).alias(t) for k, t in zip(keys, tagged)])
        .agg(F.count(F.lit(1)).alias(name))
    )
    cond = None
    for k, t in zip(keys, tagged):
        c = F.col(k).eqNullSafe(F.col(t)) if null_safe else F.col(k) == F.col(t)
        cond = c if cond is None else cond & c
    joined = sums.join(counts, cond, "left").drop(*tagged)
    return joined.withColumn(name, F.coalesce(F.col(name), F.lit(0)).cast("long"))


def readmission_by_state(claims: DataFrame, providers: DataFrame) -> DataFrame:
    """Claim volume, discharges, readmission rate and mean payment per provider state."""
    out = _by_state(
        claims,
        providers,
        (),
        [
            F.sum("total_patients").alias("total_patients"),
            F.sum("total_readmissions").alias("total_readmissions"),
            _summed_rate().alias("readmission_rate_pct"),
            _mean_from("paid_cents", "paid_n").alias("avg_payment"),
        ],
    ).select(
        "state", "total_claims", "total_patients", "total_readmissions", "readmission_rate_pct", "avg_payment"
    )
    return order_small(out, *_rate_desc("readmission_rate_pct", "state"))


def state_summary(claims: DataFrame, providers: DataFrame, distinct_claims: bool = True) -> DataFrame:
    """The exported state table: volume, readmissions, rate and three money means.

    ``distinct_claims=False`` counts rows instead of distinct claim ids, which
    is the same number on a table with one row per claim and saves a shuffle.
    """
    measures = [
        F.sum("total_patients").alias("total_patients"),
        F.sum("total_readmissions").alias("total_readmissions"),
        _summed_rate().alias("readmission_rate_pct"),
        _mean_from("billed_cents", "billed_n").alias("avg_billed"),
        _mean_from("medicare_cents", "medicare_n").alias("avg_medicare_paid"),
        _mean_from("paid_cents", "paid_n").alias("avg_total_payment"),
    ]
    if distinct_claims:
        out = _by_state(claims, providers, (), measures)
    else:
        joined = attach_providers(provider_level(claims), providers, ["state"])
        out = joined.groupBy("state").agg(F.sum("claim_rows").alias("total_claims"), *measures)
    out = out.select(
        "state",
        "total_claims",
        "total_patients",
        "total_readmissions",
        "readmission_rate_pct",
        "avg_billed",
        "avg_medicare_paid",
        "avg_total_payment",
    )
    return order_small(out, *_rate_desc("readmission_rate_pct", "state"))


def cost_by_diagnosis(claims: DataFrame) -> DataFrame:
    """Billed, Medicare-paid, their gap and readmission rate per diagnosis category."""
    out = claims.groupBy("diagnosis_category").agg(
        F.sum("total_discharges").alias("total_patients"),
        mean_money("avg_covered_charges").alias("avg_billed"),
        mean_money("avg_medicare_payment").alias("avg_medicare_paid"),
        cost_gap().alias("avg_cost_gap"),
        readmission_rate().alias("readmit_rate_pct"),
    )
    return order_small(out, *_rate_desc("avg_billed", "diagnosis_category"))


def provider_level(claims: DataFrame, distinct_claims: bool = False, by: tuple[str, ...] = ()) -> DataFrame:
    """Partial sums of the claim measures per provider, and per group of the columns ``by``.

    Aggregating claims by provider before joining the dimension shrinks the
    join to one row per provider and removes the hot provider's skew: the
    map-side partial aggregate leaves it one row per input partition.
    Means stay exact because sums and non-null counts are kept apart.
    """
    aggs = [
        F.count("claim_id").alias("claim_rows"),
        F.sum("total_discharges").alias("total_patients"),
        F.sum("readmitted_30day").alias("total_readmissions"),
        (F.sum("avg_covered_charges") * 100).cast(WIDE).alias("billed_cents"),
        F.count("avg_covered_charges").alias("billed_n"),
        (F.sum("avg_medicare_payment") * 100).cast(WIDE).alias("medicare_cents"),
        F.count("avg_medicare_payment").alias("medicare_n"),
        (F.sum("avg_total_payments") * 100).cast(WIDE).alias("paid_cents"),
        F.count("avg_total_payments").alias("paid_n"),
        spend_cents().alias("spend_cents"),
    ]
    known = claims.where(F.col("provider_id").isNotNull())
    if distinct_claims:
        return with_distinct_claims(known, ["provider_id"], aggs, null_safe=False)
    return known.groupBy("provider_id", *by).agg(*aggs)


def _mean_from(sum_col: str, n_col: str):
    """Exact mean, to the cent, from summed cents and summed non-null counts."""
    return round_units(F.sum(sum_col), F.sum(n_col)).cast("double") / 100


def _gap_from_sums() -> Column:
    """Exact mean billed charge minus exact mean Medicare payment, rounded once to the cent."""
    billed, medicare = F.sum("billed_cents"), F.sum("medicare_cents")
    nb, nm = F.sum("billed_n").cast(WIDE), F.sum("medicare_n").cast(WIDE)
    return round_units(billed.cast(WIDE) * nm - medicare.cast(WIDE) * nb, nb * nm).cast("double") / 100


def _summed_rate():
    """Pooled readmission rate from per-provider sums."""
    return rate_pct(F.sum("total_readmissions"), F.sum("total_patients"))


def _by_state(claims: DataFrame, providers: DataFrame, by: tuple[str, ...], aggs: list) -> DataFrame:
    """``aggs`` over per-provider sums, and distinct claims, per provider state and group of ``by``.

    Only claim ids meet the providers row by row.
    """
    states = provider_side(providers, ["state"])
    ids = claims.select("provider_id", "claim_id", *by).join(states, "provider_id")
    measured = provider_level(claims, by=by).join(states, "provider_id")
    return with_distinct_claims(ids, ["state", *by], aggs, measured=measured)


def provider_type_performance(claims: DataFrame, providers: DataFrame) -> DataFrame:
    """Active providers, discharges, mean charge and Medicare payment, rate per provider type.

    ``num_providers`` counts only providers with claims.  The claims are
    first reduced to one row per provider, so the join and the distinct
    provider count work on provider-level rows.
    """
    per_provider = provider_level(claims)
    joined = attach_providers(per_provider, providers, ["provider_type"])
    out = joined.groupBy("provider_type").agg(
        F.count("provider_id").alias("num_providers"),
        F.sum("total_patients").alias("total_patients"),
        _mean_from("billed_cents", "billed_n").alias("avg_charges"),
        _mean_from("medicare_cents", "medicare_n").alias("avg_medicare"),
        rate_pct(F.sum("total_readmissions"), F.sum("total_patients")).alias("readmit_rate_pct"),
    )
    return order_small(out, *_rate_desc("avg_charges", "provider_type"))


def readmission_by_age(claims: DataFrame) -> DataFrame:
    """Discharges, readmissions, rate and mean payment per patient age group, as stored."""
    out = claims.groupBy("patient_age_group").agg(
        F.sum("total_discharges").alias("total_patients"),
        F.sum("readmitted_30day").alias("readmissions"),
        readmission_rate().alias("readmit_rate_pct"),
        mean_money("avg_total_payments").alias("avg_payment"),
    )
    return order_small(out, *_rate_desc("readmit_rate_pct", "patient_age_group"))


def yearly_trends(claims: DataFrame) -> DataFrame:
    """Discharges, total payments in millions, mean Medicare payment and rate per year."""
    out = claims.groupBy("discharge_year").agg(
        F.sum("total_discharges").alias("total_patients"),
        total_payments_m().alias("total_payments_M"),
        mean_money("avg_medicare_payment").alias("avg_medicare_payment"),
        readmission_rate().alias("readmit_rate_pct"),
    )
    return order_small(out, F.col("discharge_year").asc_nulls_first())


def claims_flat(claims: DataFrame, providers: DataFrame, ordered: bool = True) -> DataFrame:
    """The flat BI extract: one row per joined claims row with provider attributes.

    ``cost_gap`` is the claim's billed charge minus its Medicare payment and
    ``readmission_rate_pct`` its own readmission rate.  ``ordered=False``
    skips the global sort by ``claim_id`` (a range shuffle of every row) for
    writers that do not need it; rows sharing a claim_id come in no set order.
    """
    if ordered:
        # Copies of one claim are identical rows, so a value-based range split
        # cannot separate them; a per-row position as tiebreak lets the range
        # partitioner spread even a claim resent millions of times.  It is
        # taken on the claims input, before the join: a scan's partitions and
        # row order are fixed when the plan is made, so a recomputed task
        # assigns every row the same position, while row order after a
        # shuffle join depends on fetch order.
        claims = claims.withColumn("_row", F.monotonically_increasing_id())
    joined = attach_providers(
        claims, providers, ["provider_name", "state", "provider_type", "bed_count"]
    )
    out = joined.select(
        "claim_id",
        "drg_code",
        "drg_description",
        "diagnosis_category",
        "total_discharges",
        "avg_covered_charges",
        "avg_total_payments",
        "avg_medicare_payment",
        (F.col("avg_covered_charges") - F.col("avg_medicare_payment")).cast("double").alias("cost_gap"),
        ratio_to_double(F.col("readmitted_30day").cast(WIDE) * 100, F.col("total_discharges")).alias(
            "readmission_rate_pct"
        ),
        "readmitted_30day",
        "patient_age_group",
        "discharge_year",
        "provider_id",
        "provider_name",
        "state",
        "provider_type",
        "bed_count",
        *(["_row"] if ordered else []),
    )
    if not ordered:
        return out
    return out.orderBy("claim_id", "_row").drop("_row")


def readmission_by_drg(claims: DataFrame) -> DataFrame:
    """Volume, readmission rate and billed and Medicare means per diagnosis-group code."""
    out = with_distinct_claims(
        claims,
        ["drg_code"],
        [
            F.sum("total_discharges").alias("total_patients"),
            F.sum("readmitted_30day").alias("total_readmissions"),
            readmission_rate().alias("readmit_rate_pct"),
            mean_money("avg_covered_charges").alias("avg_billed"),
            mean_money("avg_medicare_payment").alias("avg_medicare_paid"),
        ],
    ).select(
        "drg_code",
        "total_claims",
        "total_patients",
        "total_readmissions",
        "readmit_rate_pct",
        "avg_billed",
        "avg_medicare_paid",
    )
    return order_small(out, *_rate_desc("avg_billed", "drg_code"))


def state_year_trends(claims: DataFrame, providers: DataFrame) -> DataFrame:
    """Yearly payment and readmission trends per provider state."""
    out = _by_state(
        claims,
        providers,
        ("discharge_year",),
        [
            F.sum("total_patients").alias("total_patients"),
            millions(F.sum("spend_cents")).alias("total_payments_M"),
            _mean_from("medicare_cents", "medicare_n").alias("avg_medicare_payment"),
            _summed_rate().alias("readmit_rate_pct"),
        ],
    ).select(
        "state",
        "discharge_year",
        "total_claims",
        "total_patients",
        "total_payments_M",
        "avg_medicare_payment",
        "readmit_rate_pct",
    )
    return order_small(out, F.col("state").asc_nulls_first(), F.col("discharge_year").asc_nulls_first())


def diagnosis_by_provider_type(claims: DataFrame, providers: DataFrame) -> DataFrame:
    """Cost and readmission measures per diagnosis category within each provider type."""
    joined = attach_providers(provider_level(claims, by=("diagnosis_category",)), providers, ["provider_type"])
    out = joined.groupBy("provider_type", "diagnosis_category").agg(
        F.sum("total_patients").alias("total_patients"),
        _mean_from("billed_cents", "billed_n").alias("avg_billed"),
        _mean_from("medicare_cents", "medicare_n").alias("avg_medicare_paid"),
        _gap_from_sums().alias("avg_cost_gap"),
        _summed_rate().alias("readmit_rate_pct"),
    )
    return order_small(
        out,
        F.col("provider_type").asc_nulls_first(),
        *_rate_desc("avg_billed", "diagnosis_category"),
    )


def readmission_by_age_and_diagnosis(claims: DataFrame) -> DataFrame:
    """Readmission rate and mean payment per age group within each diagnosis category."""
    out = claims.groupBy("diagnosis_category", "patient_age_group").agg(
        F.sum("total_discharges").alias("total_patients"),
        F.sum("readmitted_30day").alias("readmissions"),
        readmission_rate().alias("readmit_rate_pct"),
        mean_money("avg_total_payments").alias("avg_payment"),
    )
    return order_small(
        out,
        F.col("diagnosis_category").asc_nulls_first(),
        *_rate_desc("readmit_rate_pct", "patient_age_group"),
    )


def provider_type_by_state(claims: DataFrame, providers: DataFrame) -> DataFrame:
    """Provider-type performance per state: active providers, discharges, charges, rate."""
    per_provider = provider_level(claims)
    joined = attach_providers(per_provider, providers, ["state", "provider_type"])
    out = joined.groupBy("state", "provider_type").agg(
        F.count("provider_id").alias("num_providers"),
        F.sum("total_patients").alias("total_patients"),
        _mean_from("billed_cents", "billed_n").alias("avg_charges"),
        _mean_from("medicare_cents", "medicare_n").alias("avg_medicare"),
        rate_pct(F.sum("total_readmissions"), F.sum("total_patients")).alias("readmit_rate_pct"),
    )
    return order_small(
        out, F.col("state").asc_nulls_first(), *_rate_desc("avg_charges", "provider_type")
    )


def readmission_rollup(claims: DataFrame, providers: DataFrame) -> DataFrame:
    """Readmission volume and rate at three levels: state and type, state, and all.

    ``grouping_id`` tells a real null state or type at a finer level apart
    from the rolled-up rows.  The sums roll up from one row per provider;
    only the distinct claim counts read claim rows, as keys alone and one
    level after another, so a task never holds the ids of all three.  The two
    small results are joined per level.
    """
    keys = ["state", "provider_type"]
    measures = (
        attach_providers(provider_level(claims), providers, keys)
        .rollup(*keys)
        .agg(
            F.grouping_id().alias("gid"),
            F.sum("total_patients").alias("total_patients"),
            F.sum("total_readmissions").alias("total_readmissions"),
        )
    )
    ids = attach_providers(claims.select("provider_id", "claim_id"), providers, keys)

    def distinct_claims(gid: int, *known: str) -> DataFrame:
        pairs = ids.where(F.col("claim_id").isNotNull()).select(*known, "claim_id").distinct()
        n = pairs.groupBy(*known).agg(F.count(F.lit(1)).alias("total_claims"))
        state, kind = (F.col(k) if k in known else F.lit(None).cast("string") for k in keys)
        return n.select(F.lit(gid).alias("_gid"), state.alias("_state"), kind.alias("_type"), "total_claims")

    counts = distinct_claims(0, *keys).union(distinct_claims(1, "state")).union(distinct_claims(3))
    cond = (
        (F.col("gid") == F.col("_gid"))
        & F.col("state").eqNullSafe(F.col("_state"))
        & F.col("provider_type").eqNullSafe(F.col("_type"))
    )
    out = measures.join(counts, cond, "left").select(
        "gid",
        "state",
        "provider_type",
        F.coalesce(F.col("total_claims"), F.lit(0)).cast("long").alias("total_claims"),
        "total_patients",
        "total_readmissions",
        rate_pct(F.col("total_readmissions"), F.col("total_patients")).alias("readmission_rate_pct"),
    )
    level = (
        F.when(F.col("gid") == 0, "state_type").when(F.col("gid") == 1, "state").otherwise("all")
    )
    out = out.select(
        level.alias("level"),
        "state",
        "provider_type",
        "total_claims",
        "total_patients",
        "total_readmissions",
        "readmission_rate_pct",
    )
    return order_small(
        out,
        F.col("level").desc(),
        F.col("state").asc_nulls_first(),
        F.col("provider_type").asc_nulls_first(),
    )


def spend_share_by_state(claims: DataFrame, providers: DataFrame) -> DataFrame:
    """Total payments per state in millions and each state's share of all joined spend."""
    per_provider = provider_level(claims)
    joined = attach_providers(per_provider, providers, ["state"])
    by_state = joined.groupBy("state").agg(F.sum("spend_cents").alias("spend_cents"))
    everything = Window.partitionBy()
    out = by_state.select(
        "state",
        millions(F.col("spend_cents")).alias("total_payments_M"),
        share_pct(F.col("spend_cents"), F.sum("spend_cents").over(everything)).alias("share_pct"),
    )
    return order_small(out, *_rate_desc("share_pct", "state"))


def medicare_share_by_category(claims: DataFrame) -> DataFrame:
    """Share of total payments that Medicare covers per category, weighted by discharges.

    Only rows with both payments present contribute; a category with no such
    rows still appears, with nulls.
    """
    both = F.col("avg_medicare_payment").isNotNull() & F.col("avg_total_payments").isNotNull()
    disc = F.col("total_discharges")
    med = (F.sum(F.when(both, F.col("avg_medicare_payment") * disc)) * 100).cast(WIDE)
    pay = (F.sum(F.when(both, F.col("avg_total_payments") * disc)) * 100).cast(WIDE)
    out = claims.groupBy("diagnosis_category").agg(
        millions(med).alias("medicare_M"),
        millions(pay).alias("payments_M"),
        share_pct(med, pay).alias("medicare_share_pct"),
    )
    return order_small(out, *_rate_desc("medicare_share_pct", "diagnosis_category"))


def readmission_by_state_and_age(claims: DataFrame, providers: DataFrame) -> DataFrame:
    """Readmission volume and pooled rate per provider state and patient age group.

    The cut behind the state hotspot: whether a state's excess comes from an
    older patient mix or from higher rates within each age group.
    """
    out = _by_state(
        claims,
        providers,
        ("patient_age_group",),
        [
            F.sum("total_patients").alias("total_patients"),
            F.sum("total_readmissions").alias("total_readmissions"),
            _summed_rate().alias("readmission_rate_pct"),
        ],
    ).select(
        "state", "patient_age_group", "total_claims", "total_patients", "total_readmissions", "readmission_rate_pct"
    )
    return order_small(
        out,
        F.col("state").asc_nulls_first(),
        *_rate_desc("readmission_rate_pct", "patient_age_group"),
    )


# Two-sided 95% normal quantile for the readmission rate intervals.
INTERVAL_Z = 1.96


def _states_from_providers(claims: DataFrame, providers: DataFrame) -> DataFrame:
    """Per-provider sums joined to the provider's state (one row per provider)."""
    return attach_providers(provider_level(claims), providers, ["state"])


def readmission_rate_intervals(claims: DataFrame, providers: DataFrame, z: float = INTERVAL_Z) -> DataFrame:
    """Pooled readmission rate per state with its Wilson score interval.

    Treating each discharge as a trial and each readmission as a success,
    the interval for ``p = r / n`` is
    ``(p + z²/2n ± z·sqrt(p(1-p)/n + z²/4n²)) / (1 + z²/n)``; unlike the
    plain normal interval it stays inside [0, 1] and is honest for small
    states.  ``national_rate_pct`` is the pooled rate of all joined claims,
    and ``differs_from_national`` is true when the state's interval excludes
    it, so a ranking of states can be read for which gaps are more than
    noise.  Bounds are null when a state has no discharges or reports more
    readmissions than discharges.
    """
    per_state = (
        _states_from_providers(claims, providers)
        .groupBy("state")
        .agg(F.sum("total_patients").alias("n"), F.sum("total_readmissions").alias("r"))
    )
    everyone = Window.partitionBy()
    n, r = F.col("n"), F.col("r")
    low, high = wilson_interval(r, n, z)
    nat_r, nat_n = F.sum(r).over(everyone), F.sum(n).over(everyone)
    nat_p = F.try_divide(nat_r, nat_n)
    out = per_state.select(
        "state",
        n.alias("total_patients"),
        r.alias("total_readmissions"),
        rate_pct(r, n).alias("readmission_rate_pct"),
        F.round(low * 100, 4).alias("ci_low_pct"),
        F.round(high * 100, 4).alias("ci_high_pct"),
        rate_pct(nat_r, nat_n).alias("national_rate_pct"),
        F.coalesce((nat_p < low) | (nat_p > high), F.lit(False)).alias("differs_from_national"),
    )
    return order_small(out, *_rate_desc("readmission_rate_pct", "state"))


def payment_gap_by_state(claims: DataFrame, providers: DataFrame) -> DataFrame:
    """Billed-minus-Medicare dollars per state, weighted by discharges.

    The per-claim cost gap averages row means; this is the exposure behind
    it: for every claim with both a billed charge and a Medicare payment,
    per-discharge amounts times discharges, summed exactly in cents.
    ``gap_per_discharge`` divides the gap by those claims' discharges, and
    ``medicare_share_pct`` is Medicare dollars over billed dollars.  Totals
    are in millions; all values rounded once, half away from zero.
    """
    both_known = claims.where(F.col("avg_covered_charges").isNotNull() & F.col("avg_medicare_payment").isNotNull())
    per_provider = (
        both_known.where(F.col("provider_id").isNotNull())
        .groupBy("provider_id")
        .agg(
            F.sum("total_discharges").alias("_n"),
            spend_cents("avg_covered_charges").alias("_billed"),
            spend_cents("avg_medicare_payment").alias("_medicare"),
        )
    )
    per_state = (
        attach_providers(per_provider, providers, ["state"])
        .groupBy("state")
        .agg(
            F.sum("_n").alias("total_patients"),
            F.sum("_billed").cast(WIDE).alias("_billed"),
            F.sum("_medicare").cast(WIDE).alias("_medicare"),
        )
    )
    gap = F.col("_billed") - F.col("_medicare")
    out = per_state.select(
        "state",
        "total_patients",
        millions(F.col("_billed")).alias("total_billed_M"),
        millions(F.col("_medicare")).alias("total_medicare_M"),
        millions(gap).alias("payment_gap_M"),
        (round_units(gap, F.col("total_patients")).cast("double") / 100).alias("gap_per_discharge"),
        share_pct(F.col("_medicare"), F.col("_billed")).alias("medicare_share_pct"),
    )
    return order_small(out, F.col("payment_gap_M").desc_nulls_last(), F.col("state").asc_nulls_first())
