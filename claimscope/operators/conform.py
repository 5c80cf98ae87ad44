"""Repair of claims whose identifiers and texts can be put right without guessing.

Submitters misspell provider ids in case and outer white space, pad age
groups, and leave out diagnosis texts that the catalogue knows.  Each repair
is recorded by column name, so a report can be traced back to what was
received.  Amounts, counts and unknown ids are left as they are; the domain
rules in :mod:`claimscope.operators.quality` judge them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimscope.operators.joins import fits_in_broadcast
from claimscope.operators.versions import current_claims
from claimscope.schema import CLAIM_COLUMNS

WHITE_SPACE = " \t\r\n"
REPAIRED = ["diagnosis_category", "drg_description", "patient_age_group", "provider_id"]


def trimmed(text: Column) -> Column:
    """``text`` without outer spaces, tabs and line breaks."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def _small(df: DataFrame) -> DataFrame:
    return F.broadcast(df) if fits_in_broadcast(df) else df


def provider_id_repairs(claims: DataFrame, providers: DataFrame) -> DataFrame:
    """Submitted provider ids that name a provider only once trimmed and upper-cased.

    Returns ``(provider_id, repaired_id)``, one row per misspelt id.  Ids are
    made distinct first, so only they, not the claims, meet the providers.
    """
    known = providers.select(F.col("provider_id").alias("repaired_id")).distinct()
    submitted = claims.select("provider_id").distinct()
    unmatched = submitted.join(known, submitted["provider_id"] == known["repaired_id"], "left_anti")
    return unmatched.join(known, F.upper(trimmed(unmatched["provider_id"])) == known["repaired_id"])


def conform_claims(claims: DataFrame, providers: DataFrame, catalog: DataFrame) -> DataFrame:
    """The current version of every claim with repairable values put right.

    * ``provider_id`` matching no provider becomes the provider's id if it
      differs only in case and outer white space;
    * ``patient_age_group`` loses outer white space;
    * a null ``drg_description`` or ``diagnosis_category`` is taken from the
      catalogue's row of the same ``drg_code``.

    ``repairs`` lists the changed columns in ascending order.  Every current
    claim stays, and conforming conformed claims changes nothing.
    """
    rows = current_claims(claims.select(*CLAIM_COLUMNS))
    ids = provider_id_repairs(claims, providers).toDF("_submitted_id", "_provider_id")
    known = catalog.select(
        F.col("drg_code").alias("_code"),
        F.col("drg_description").alias("_drg_description"),
        F.col("diagnosis_category").alias("_diagnosis_category"),
    )
    found = rows.join(_small(ids), F.col("provider_id") == F.col("_submitted_id"), "left").join(
        _small(known), F.col("drg_code") == F.col("_code"), "left"
    )
    repaired = {
        "provider_id": F.coalesce("_provider_id", "provider_id"),
        "patient_age_group": trimmed(F.col("patient_age_group")),
        "drg_description": F.coalesce("drg_description", "_drg_description"),
        "diagnosis_category": F.coalesce("diagnosis_category", "_diagnosis_category"),
    }
    changed = [F.when(~F.col(c).eqNullSafe(repaired[c]), F.lit(c)) for c in REPAIRED]
    return found.select(
        *[repaired[c].alias(c) if c in repaired else F.col(c) for c in CLAIM_COLUMNS],
        F.array_compact(F.array(*changed)).alias("repairs"),
    )
