"""Current claim versions.

Submitters resend claims: exact repeats, and corrections under the same
``claim_id`` with a later ``submitted_at``.  The current version of a claim
is its row with the latest ``submitted_at``; rows agreeing on both are
identical, so the choice is never ambiguous.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_versions(claims: DataFrame, key: str = "claim_id", version: str = "submitted_at") -> DataFrame:
    """One row per ``key``: the row with the greatest ``version``, all columns unchanged.

    A hash aggregate with ``max_by`` keeps only the newest row per key on
    each map task before the shuffle, so repeats and old versions never
    cross the network twice, and the shuffle is keyed by the near-unique
    claim id, so no provider's volume can concentrate in one task.
    """
    cols = claims.columns
    others = [c for c in cols if c != key]
    newest = claims.groupBy(key).agg(
        F.max_by(F.struct(*[F.col(c) for c in others]), F.col(version)).alias("_row")
    )
    return newest.select(key, *[F.col(f"_row.{c}").alias(c) for c in others]).select(*cols)


def current_claims(claims: DataFrame) -> DataFrame:
    """The claims table reduced to the latest submission of every claim_id."""
    return latest_versions(claims)


def claim_history(claims: DataFrame) -> DataFrame:
    """Every version of every claim, when it was valid, and what it changed.

    Rows that agree on ``claim_id`` and ``submitted_at`` are copies and give
    one version.  ``version`` counts from 1 per claim; ``replaced_at`` is the
    next version's ``submitted_at``, null for the last; ``changed_columns``
    lists the columns that differ from the version before.  The versions with
    ``submitted_at <= t`` that were not replaced by ``t`` are the current
    claims as of ``t``.
    """
    cols = claims.columns
    compared = sorted(c for c in cols if c not in ("claim_id", "submitted_at"))
    order = Window.partitionBy("claim_id").orderBy("submitted_at")
    rows = distinct_versions(claims).withColumns(
        {
            "version": F.row_number().over(order).cast("long"),
            "replaced_at": F.lead("submitted_at").over(order),
            "_before": F.lag(F.struct(*compared)).over(order),
        }
    )
    changed = [F.when(~F.col(c).eqNullSafe(F.col(f"_before.{c}")), F.lit(c)) for c in compared]
    changes = F.when(F.col("version") == 1, F.array().cast("array<string>")).otherwise(F.array_compact(F.array(*changed)))
    return rows.select(*cols, "version", "replaced_at", changes.alias("changed_columns"))


def distinct_versions(claims: DataFrame) -> DataFrame:
    """One row per ``claim_id`` and ``submitted_at``; copies collapse before the shuffle."""
    others = [c for c in claims.columns if c not in ("claim_id", "submitted_at")]
    once = claims.groupBy("claim_id", "submitted_at").agg(*[F.first(c).alias(c) for c in others])
    return once.select(*claims.columns)
