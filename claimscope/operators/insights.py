"""Dashboard datasets and headline findings derived from the reports.

Everything here starts from a report's rounded values, as a reader of the
report would, and works on report-sized frames (one row per state, type,
category, age group or year), so single-partition windows are safe.
Differences of rounded values are taken in whole hundredths, so they are
exact rather than double arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimscope.functions.rounding import hundredths, round_units


def _all_rows() -> Window:
    """A window over the whole (report-sized) frame."""
    return Window.partitionBy()


def _position(*order: Column) -> Column:
    return F.row_number().over(Window.orderBy(*order)).cast("long")


def _h_to_double(h: Column) -> Column:
    return h.cast("double") / 100


def tenths_text(tenths: Column) -> Column:
    """A whole number of tenths written with one decimal place, e.g. 123 -> '12.3'."""
    a = F.abs(tenths)
    body = F.concat(F.call_function("div", a, F.lit(10)).cast("string"), F.lit("."), (a % 10).cast("string"))
    return F.when(tenths.isNotNull(), F.concat(F.when(tenths < 0, "-").otherwise(""), body))


def whole_dollars_text(amount: Column) -> Column:
    """A 2-place amount rounded half away from zero to whole dollars, with commas: '$12,345'."""
    dollars = round_units(hundredths(amount), 100)
    return F.when(dollars.isNotNull(), F.concat(F.lit("$"), F.format_number(dollars, 0)))


def state_rate_benchmark(by_state: DataFrame) -> DataFrame:
    """States by ascending rate against the plain mean of state rates, with the excess.

    ``by_state`` is the readmission-by-state report.  The mean is the
    unweighted mean of the rounded state rates, not the pooled rate.
    """
    rate_h = hundredths(F.col("readmission_rate_pct"))
    mean_h = round_units(F.sum(rate_h).over(_all_rows()), F.count(rate_h).over(_all_rows()))
    out = by_state.select(
        _position(F.col("readmission_rate_pct").asc_nulls_last(), F.col("state").asc_nulls_first()).alias(
            "position"
        ),
        "state",
        "readmission_rate_pct",
        _h_to_double(mean_h).alias("mean_rate_pct"),
        _h_to_double(rate_h - mean_h).alias("excess_pts"),
    )
    return out.orderBy("position")


def billed_vs_paid(by_diagnosis: DataFrame) -> DataFrame:
    """Mean billed and Medicare-paid amounts per category as two series, by descending billed."""
    ranked = by_diagnosis.select(
        _position(F.col("avg_billed").desc_nulls_last(), F.col("diagnosis_category").asc_nulls_first()).alias(
            "position"
        ),
        "diagnosis_category",
        "avg_billed",
        "avg_medicare_paid",
    )
    series = ranked.select(
        "position",
        "diagnosis_category",
        F.inline(
            F.array(
                F.struct(F.lit("Avg Billed").alias("series"), F.col("avg_billed").alias("amount")),
                F.struct(
                    F.lit("Avg Medicare Paid").alias("series"), F.col("avg_medicare_paid").alias("amount")
                ),
            )
        ),
    )
    amount_k = round_units(hundredths(F.col("amount")), 100_000)
    return series.select(
        "position", "diagnosis_category", "series", "amount", amount_k.alias("amount_k")
    ).orderBy("position", "series")


def provider_type_rates(by_type: DataFrame) -> DataFrame:
    """Rate per provider type with a one-place percent label, in the report's own order."""
    tenths = round_units(hundredths(F.col("readmit_rate_pct")), 10)
    out = by_type.select(
        _position(F.col("avg_charges").desc_nulls_last(), F.col("provider_type").asc_nulls_first()).alias(
            "position"
        ),
        "provider_type",
        "readmit_rate_pct",
        F.concat(tenths_text(tenths), F.lit("%")).alias("label"),
    )
    return out.orderBy("position")


def age_group_share(by_age: DataFrame) -> DataFrame:
    """Each age group's share of all discharges to one place, with its readmission rate."""
    total = F.sum("total_patients").over(_all_rows())
    share = round_units(F.col("total_patients").cast("decimal(38,0)") * 1000, total).cast("double") / 10
    out = by_age.select(
        _position(
            F.col("readmit_rate_pct").desc_nulls_last(), F.col("patient_age_group").asc_nulls_first()
        ).alias("position"),
        "patient_age_group",
        "total_patients",
        share.alias("share_pct"),
        "readmit_rate_pct",
    )
    return out.orderBy("position")


def yearly_trend_changes(by_year: DataFrame) -> DataFrame:
    """Year-over-year change in total payments and readmission rate.

    The previous year is the nearest earlier year present.  Changes are
    exact differences of the rounded values; the percentage change is
    rounded to 2 places and null when the previous amount is 0 or null.
    """
    years = by_year.where(F.col("discharge_year").isNotNull())
    w = Window.orderBy("discharge_year")
    pay_h = hundredths(F.col("total_payments_M"))
    rate_h = hundredths(F.col("readmit_rate_pct"))
    prev_pay_h = F.lag(pay_h).over(w)
    prev_rate_h = F.lag(rate_h).over(w)
    change_h = pay_h - prev_pay_h
    out = years.select(
        "discharge_year",
        "total_payments_M",
        _h_to_double(change_h).alias("payments_change_M"),
        (round_units(change_h.cast("decimal(38,0)") * 10_000, prev_pay_h).cast("double") / 100).alias(
            "payments_change_pct"
        ),
        "readmit_rate_pct",
        _h_to_double(rate_h - prev_rate_h).alias("readmit_rate_change_pts"),
    )
    return out.orderBy("discharge_year")


def _first(df: DataFrame, *order: Column) -> DataFrame:
    return df.orderBy(*order).limit(1)


def readmission_hotspot(by_state: DataFrame) -> DataFrame:
    """The state with the highest rounded rate, the mean of state rates and its excess."""
    bench = state_rate_benchmark(by_state).where(F.col("readmission_rate_pct").isNotNull())
    return _first(
        bench.select("state", "readmission_rate_pct", "mean_rate_pct", "excess_pts"),
        F.col("readmission_rate_pct").desc(),
        F.col("state").asc_nulls_first(),
    )


def costliest_diagnosis(by_diagnosis: DataFrame) -> DataFrame:
    """The diagnosis category with the highest rounded mean billed charge."""
    return _first(
        by_diagnosis.where(F.col("avg_billed").isNotNull()).select(
            "diagnosis_category", "avg_billed", "avg_medicare_paid", "avg_cost_gap"
        ),
        F.col("avg_billed").desc(),
        F.col("diagnosis_category").asc_nulls_first(),
    )


def best_provider_type(by_type: DataFrame) -> DataFrame:
    """The provider type with the lowest rate; ties to higher mean charges, then lower type."""
    return _first(
        by_type.where(F.col("readmit_rate_pct").isNotNull()),
        F.col("readmit_rate_pct").asc(),
        F.col("avg_charges").desc_nulls_last(),
        F.col("provider_type").asc_nulls_first(),
    ).select("provider_type", "readmit_rate_pct")


def peak_payment_year(by_year: DataFrame) -> DataFrame:
    """The discharge year with the highest total payments in millions; ties to the earlier."""
    return _first(
        by_year.where(F.col("total_payments_M").isNotNull()),
        F.col("total_payments_M").desc(),
        F.col("discharge_year").asc_nulls_first(),
    ).select("discharge_year", "total_payments_M")


def _finding(df: DataFrame, position: int, name: str, subject: Column, value: Column, detail: Column) -> DataFrame:
    return df.select(
        F.lit(position).cast("long").alias("position"),
        F.lit(name).alias("finding"),
        subject.cast("string").alias("subject"),
        value.cast("double").alias("value"),
        detail.cast("string").alias("detail"),
    )


def provider_type_findings(by_type: DataFrame) -> DataFrame:
    """Findings 3, 5 and 6 in one pass over the provider-type report.

    The types with the lowest and highest rate (ties to higher mean charges,
    then lower type) and the one with the highest mean charges.
    """
    rate, charges, name = F.col("readmit_rate_pct"), F.col("avg_charges"), F.col("provider_type").asc_nulls_first()
    ranked = by_type.select(
        "provider_type",
        rate,
        charges,
        F.row_number().over(Window.orderBy(rate.asc_nulls_last(), charges.desc_nulls_last(), name)).alias("best"),
        F.row_number().over(Window.orderBy(rate.desc_nulls_last(), charges.desc_nulls_last(), name)).alias("worst"),
        F.row_number().over(Window.orderBy(charges.desc_nulls_last(), name)).alias("dearest"),
    )

    def finding(position: int, title: str, rank: str, value: Column) -> Column:
        row = F.struct(
            F.lit(position).cast("long").alias("position"),
            F.lit(title).alias("finding"),
            F.col("provider_type").alias("subject"),
            value.cast("double").alias("value"),
            F.lit(None).cast("string").alias("detail"),
        )
        return F.when((F.col(rank) == 1) & value.isNotNull(), row)

    found = F.array(
        finding(3, "best_provider_type", "best", rate),
        finding(5, "worst_provider_type", "worst", rate),
        finding(6, "top_billing_provider_type", "dearest", charges),
    )
    return ranked.select(F.inline(F.array_compact(found)))


def analysis_findings(
    by_state: DataFrame, by_diagnosis: DataFrame, by_type: DataFrame, by_year: DataFrame
) -> DataFrame:
    """The four findings of the analysis run, as ``(position, finding, subject, value, detail)``."""
    best = provider_type_findings(by_type).where("position = 3")
    return _report_findings(by_state, by_diagnosis, by_year).unionByName(best)


def _report_findings(by_state: DataFrame, by_diagnosis: DataFrame, by_year: DataFrame) -> DataFrame:
    """Findings 1, 2 and 4."""
    hotspot = readmission_hotspot(by_state)
    mean_tenths = round_units(hundredths(F.col("mean_rate_pct")), 10)
    costly = costliest_diagnosis(by_diagnosis)
    costly_detail = F.concat(
        F.lit("Medicare payment "),
        whole_dollars_text(F.col("avg_medicare_paid")),
        F.lit("; cost gap "),
        whole_dollars_text(F.col("avg_cost_gap")),
    )
    parts = [
        _finding(hotspot, 1, "readmission_hotspot", F.col("state"), F.col("readmission_rate_pct"), tenths_text(mean_tenths)),
        _finding(costly, 2, "costliest_diagnosis", F.col("diagnosis_category"), F.col("avg_billed"), costly_detail),
        _finding(
            peak_payment_year(by_year), 4, "peak_payment_year", F.col("discharge_year"), F.col("total_payments_M"), F.lit(None)
        ),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def key_findings(
    by_state: DataFrame,
    by_diagnosis: DataFrame,
    by_type: DataFrame,
    by_age: DataFrame,
    by_year: DataFrame,
) -> DataFrame:
    """All seven headline findings: the four of the analysis run plus three more.

    5 the provider type with the highest rate (ties to higher mean charges,
    then lower type), 6 the type with the highest mean charges (ties to the
    lower type), 7 the age group with the highest rate (ties to the lower
    group).  Null measures never win; a finding with no candidate is left out.
    """
    riskiest_age = _first(
        by_age.where(F.col("readmit_rate_pct").isNotNull()),
        F.col("readmit_rate_pct").desc(),
        F.col("patient_age_group").asc_nulls_first(),
    )
    age = _finding(riskiest_age, 7, "highest_risk_age_group", F.col("patient_age_group"), F.col("readmit_rate_pct"), F.lit(None))
    out = _report_findings(by_state, by_diagnosis, by_year).unionByName(provider_type_findings(by_type)).unionByName(age)
    return out.coalesce(1).sortWithinPartitions("position")
