"""Claims that seem to bill the same care twice."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimscope.functions.rounding import WIDE
from claimscope.operators.versions import current_claims

SAME = ["provider_id", "drg_code", "patient_age_group", "discharge_year"]
DAY = 86_400_000_000
# Widths of the join's bins, in ranges: wider bins copy fewer rows and compare more pairs.
AMOUNT_RANGES, DATE_RANGES = 3, 2


def suspected_double_billing(claims: DataFrame, days: int = 60, pct: float = 1.0) -> DataFrame:
    """Current claims that match an earlier one under another ``claim_id``.

    Claims match when provider, diagnosis-group code, age group and year are
    equal, they were submitted at most ``days`` apart, and their billed totals
    differ by at most ``pct`` percent (under 100, in hundredths) of the larger.
    ``original_claim_id`` is the earlier match billed most alike, the earliest
    of equals; ``total_payments`` is what the later claim was paid.

    Both ranges are joined through bins a few ranges wide: a claim looks into
    every bin that its range touches, mostly its own alone, so the join is an
    equi-join that copies few rows, and a large provider's claims spread over
    the bins of date and amount.
    """
    needed = ["claim_id", "submitted_at", *SAME, "total_discharges", "avg_covered_charges", "avg_total_payments"]
    rows = current_claims(claims.select(*needed)).where((F.col("avg_covered_charges") > 0) & (F.col("total_discharges") > 0)).dropna(subset=SAME)
    billed = (F.col("avg_covered_charges") * F.col("total_discharges") * 100).cast(WIDE)
    # A little wider than the range, so that rounding of the logarithm loses no neighbour.
    width = -math.log(1 - pct / 100) * (1 + 1e-6) + 1e-9
    sent = F.unix_micros("submitted_at")
    binned = rows.select(
        "claim_id",
        *SAME,
        (F.col("avg_total_payments") * F.col("total_discharges")).cast("decimal(38,2)").alias("total_payments"),
        billed.alias("billed"),
        sent.alias("sent"),
        F.log(billed.cast("double")).alias("size"),
    )

    def amount_bin(size: Column) -> Column:
        return F.floor(size / (AMOUNT_RANGES * width))

    def date_bin(at: Column) -> Column:
        return F.floor(at / (DATE_RANGES * days * DAY)) if days else at

    earlier = binned.select(
        *SAME,
        amount_bin(F.col("size")).alias("amount_bin"),
        date_bin(F.col("sent")).alias("date_bin"),
        F.col("claim_id").alias("original_claim_id"),
        F.col("billed").alias("first_billed"),
        F.col("sent").alias("first_sent"),
    )
    amounts = F.sequence(amount_bin(F.col("size") - width), amount_bin(F.col("size") + width))
    dates = F.sequence(date_bin(F.col("sent") - days * DAY), date_bin(F.col("sent")))
    later = binned.withColumn("amount_bin", F.explode(amounts)).withColumn("date_bin", F.explode(dates)).drop("size")
    apart = F.abs(F.col("billed") - F.col("first_billed"))
    before = (F.col("first_sent") < F.col("sent")) | ((F.col("first_sent") == F.col("sent")) & (F.col("original_claim_id") < F.col("claim_id")))
    matches = later.join(earlier, [*SAME, "amount_bin", "date_bin"]).where(
        before & (F.col("sent") - F.col("first_sent") <= days * DAY) & (apart * 10_000 <= F.greatest("billed", "first_billed") * round(pct * 100))
    )
    nearest = F.min(F.struct(apart, "first_sent", "original_claim_id"))["original_claim_id"].alias("original_claim_id")
    return matches.groupBy("claim_id", "provider_id", "total_payments").agg(nearest).select(
        "claim_id", "provider_id", "original_claim_id", "total_payments"
    )
