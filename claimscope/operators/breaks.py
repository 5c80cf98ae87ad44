"""Months from which a provider submits clearly more or fewer claims than before."""

from __future__ import annotations

import datetime

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimscope.operators.payments import utc_month


def spans(own: np.ndarray, everyone: np.ndarray, min_score: float) -> list[tuple[int, int]]:
    """Cut a series of counts where its share of everyone's counts changes; the parts as (first, last).

    A span is cut where the two sides' shares differ most by the likelihood
    ratio, ties at the earlier place, as long as that reaches ``min_score``.
    """
    done, waiting = [], [(0, len(own) - 1)]
    own_before, all_before = (np.concatenate([[0], np.cumsum(x)]).astype(float) for x in (own, everyone))
    while waiting:
        first, last = waiting.pop()
        a = own_before[first + 1 : last + 1] - own_before[first]
        all_a = all_before[first + 1 : last + 1] - all_before[first]
        n, total = own_before[last + 1] - own_before[first], all_before[last + 1] - all_before[first]
        if n and len(a):
            parts = [np.where(x > 0, x * np.log(np.maximum(x, 1) * total / (n * y)), 0) for x, y in ((a, all_a), (n - a, total - all_a))]
            score = 2 * (parts[0] + parts[1])
            cut = int(score.argmax())
            if score[cut] >= min_score:
                waiting += [(first, first + cut), (first + cut + 1, last)]
                continue
        done.append((first, last))
    return sorted(done)


def submission_breaks(claims: DataFrame, min_score: float = 15.0) -> DataFrame:
    """Each provider's submissions in spans of months with a steady share of all submissions.

    Counts every claim once, in the month (UTC) of its first submission.  A
    provider whose share never changes clearly has one row; a gap shows as a
    span of its own, with ``claims`` 0 if nothing came.
    """
    first = claims.groupBy("claim_id").agg(F.min_by("provider_id", "submitted_at").alias("provider_id"), F.min("submitted_at").alias("at"))
    counts = first.where(F.col("provider_id").isNotNull()).groupBy("provider_id", utc_month(F.col("at")).alias("month")).agg(F.count(F.lit(1)).alias("n"))
    # One row per calendar month.
    totals = counts.groupBy("month").agg(F.sum("n").alias("n")).orderBy("month").collect()
    months: list[datetime.date] = [r["month"] for r in totals]
    everyone = np.array([r["n"] for r in totals], np.int64)
    place = {m: i for i, m in enumerate(months)}

    def cut(batches):
        for batch in batches:
            rows = []
            for provider, found in zip(batch["provider_id"], batch["months"]):
                own = np.zeros(len(months), np.int64)
                for entry in found:
                    own[place[entry["month"]]] = entry["n"]
                for a, b in spans(own, everyone, min_score):
                    n = int(own[a : b + 1].sum())
                    rows.append((provider, months[a], months[b], n, 100.0 * n / int(everyone[a : b + 1].sum())))
            yield pd.DataFrame(rows, columns=["provider_id", "first_month", "last_month", "claims", "share_pct"])

    per_provider = counts.groupBy("provider_id").agg(F.collect_list(F.struct("month", "n")).alias("months"))
    found = per_provider.mapInPandas(cut, "provider_id string, first_month date, last_month date, claims long, share_pct double")
    return found.orderBy("provider_id", "first_month")
