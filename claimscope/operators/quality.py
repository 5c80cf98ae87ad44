"""Data-quality checks: key integrity, orphan claims, domain rules and a null profile.

Checks return the offending rows or keys as DataFrames; none of them
blocks a load on its own (see :func:`claimscope.sources.store.load_tables`
for the load that refuses duplicate keys).  Text compares exactly: case
and white space count unless a check says otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimscope.functions.rounding import ratio_to_double
from claimscope.operators.joins import fits_in_broadcast, provider_side
from claimscope.schema import CLAIM_COLUMNS, MONEY_COLUMNS, VALID_AGE_GROUPS
from claimscope.sources.sinks import write_partitioned


def check_primary_keys(df: DataFrame, key: str) -> DataFrame:
    """Every value of ``key`` found in more than one row, with its row count."""
    return (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("row_count") > 1)
        .orderBy(F.col(key).asc_nulls_first())
    )


def check_claim_keys(claims: DataFrame) -> DataFrame:
    """Every claim_id carried by two or more claims rows, repeats and corrections alike."""
    return check_primary_keys(claims, "claim_id")


def check_provider_keys(providers: DataFrame) -> DataFrame:
    """Every provider_id carried by two or more providers rows."""
    return check_primary_keys(providers, "provider_id")


def check_foreign_keys(claims: DataFrame, providers: DataFrame) -> DataFrame:
    """Claims rows whose non-null provider_id matches no provider exactly, one row per copy."""
    known = provider_side(providers, [])
    return (
        claims.select("claim_id", "provider_id")
        .where(F.col("provider_id").isNotNull())
        .join(known, "provider_id", "left_anti")
        .select("claim_id", "provider_id")
    )


def cleaned_id(provider_id: Column) -> Column:
    """A provider id with surrounding white space removed and letters upper-cased."""
    return F.upper(F.regexp_replace(provider_id, r"^\s+|\s+$", ""))


def orphan_claims_by_provider(claims: DataFrame, providers: DataFrame) -> DataFrame:
    """Orphan claims summarised per unmatched provider_id, flagging ids that match once cleaned."""
    known = provider_side(providers, [])
    orphans = (
        claims.select("provider_id", "claim_id", "total_discharges")
        .where(F.col("provider_id").isNotNull())
        .join(known, "provider_id", "left_anti")
    )
    per_id = orphans.groupBy("provider_id").agg(
        F.count(F.lit(1)).alias("claim_rows"),
        F.count_distinct("claim_id").alias("distinct_claims"),
        F.sum("total_discharges").alias("total_discharges"),
    )
    cleaned = known.select(F.col("provider_id").alias("known_id")).distinct()
    flagged = per_id.join(cleaned, cleaned_id(F.col("provider_id")) == F.col("known_id"), "left")
    return flagged.select(
        "provider_id",
        "claim_rows",
        "distinct_claims",
        "total_discharges",
        F.col("known_id").isNotNull().alias("matches_after_cleanup"),
    ).orderBy(F.col("claim_rows").desc(), F.col("provider_id").asc())


# Domain rules, in ascending name order so the reasons array comes out sorted.
RULE_NAMES = [
    "bad_age_group",
    "negative_amount",
    "null_amount",
    "null_provider_id",
    "null_readmissions",
    "null_year",
    "readmissions_exceed_discharges",
    "unknown_drg_code",
    "unknown_provider",
    "zero_discharges",
]


def _rules(known_provider: Column, known_drg: Column) -> dict[str, Column]:
    money = [F.col(c) for c in MONEY_COLUMNS]
    any_null = money[0].isNull() | money[1].isNull() | money[2].isNull()
    any_negative = F.coalesce(money[0] < 0, F.lit(False))
    for m in money[1:]:
        any_negative = any_negative | F.coalesce(m < 0, F.lit(False))
    age = F.col("patient_age_group")
    return {
        "bad_age_group": age.isNull() | ~age.isin(VALID_AGE_GROUPS),
        "negative_amount": any_negative,
        "null_amount": any_null,
        "null_provider_id": F.col("provider_id").isNull(),
        "null_readmissions": F.col("readmitted_30day").isNull(),
        "null_year": F.col("discharge_year").isNull(),
        "readmissions_exceed_discharges": F.coalesce(
            F.col("readmitted_30day") > F.col("total_discharges"), F.lit(False)
        ),
        "unknown_drg_code": ~known_drg,
        "unknown_provider": F.col("provider_id").isNotNull() & ~known_provider,
        "zero_discharges": F.coalesce(F.col("total_discharges") <= 0, F.lit(False)),
    }


def validate_claims(claims: DataFrame, providers: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every claims row with ``reasons``: the sorted names of the domain rules it fails.

    An empty array means the row is clean.  The provider and catalogue
    lookups are left joins against distinct keys, so no claims row is
    duplicated or lost.
    """
    # Size checks run on the plain projections (answered from file footers);
    # the distinct key sets can only be smaller.
    ids = providers.select("provider_id")
    known_providers = ids.distinct().select(
        F.col("provider_id").alias("_known_provider"), F.lit(True).alias("_has_provider")
    )
    if fits_in_broadcast(ids):
        known_providers = F.broadcast(known_providers)
    codes = catalog.select("drg_code")
    known_codes = codes.distinct().select(F.col("drg_code").alias("_known_drg"))
    if fits_in_broadcast(codes):
        known_codes = F.broadcast(known_codes)
    flagged = claims.join(
        known_providers, F.col("provider_id") == F.col("_known_provider"), "left"
    ).join(known_codes, F.col("drg_code") == F.col("_known_drg"), "left")
    rules = _rules(F.col("_has_provider").isNotNull(), F.col("_known_drg").isNotNull())
    reasons = F.array_compact(F.array(*[F.when(rules[name], F.lit(name)) for name in RULE_NAMES]))
    return flagged.select(*CLAIM_COLUMNS, reasons.alias("reasons"))


def failing_claims(validated: DataFrame) -> DataFrame:
    """The quarantine view: ``(claim_id, submitted_at, reasons)`` of rows failing any rule."""
    return validated.where(F.size("reasons") > 0).select("claim_id", "submitted_at", "reasons")


def clean_claims(validated: DataFrame) -> DataFrame:
    """The rows passing every rule, with the claims columns only."""
    return validated.where(F.size("reasons") == 0).select(*CLAIM_COLUMNS)


def write_validated(spark: SparkSession, validated: DataFrame, out: str) -> DataFrame:
    """Write clean and failing rows in one pass; return the quarantine rows read back.

    The output is one Parquet table partitioned by ``quarantined``:
    ``<out>/quarantined=false`` is the validated claims table and
    ``<out>/quarantined=true`` the quarantine table, each readable on its own.
    Rerunning replaces both.
    """
    flagged = validated.withColumn("quarantined", F.size("reasons") > 0)
    write_partitioned(flagged, out, "quarantined")
    return (
        spark.read.schema(flagged.schema)
        .parquet(out)
        .where(F.col("quarantined"))
        .select("claim_id", "submitted_at", "reasons")
    )


def null_profile(df: DataFrame) -> DataFrame:
    """Rows, nulls and exact distinct non-null values for every column, in column order.

    One single-column aggregate per column, unioned: each branch reads only
    its own column from the scan and deduplicates that column alone, rather
    than expanding every row once per column.
    """
    parts = [
        df.select(F.col(c).alias("_v")).agg(
            F.lit(i).alias("position"),
            F.lit(c).alias("column_name"),
            F.count(F.lit(1)).alias("row_count"),
            (F.count(F.lit(1)) - F.count("_v")).alias("null_count"),
            F.count_distinct("_v").alias("distinct_count"),
        )
        for i, c in enumerate(df.columns)
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return (
        out.coalesce(1)
        .sortWithinPartitions("position")
        .select("column_name", "row_count", "null_count", "distinct_count")
    )


def resubmission_by_provider(claims: DataFrame) -> DataFrame:
    """How much each submitter resends: exact copies and corrected claims per provider_id.

    ``repeated_rows`` counts rows beyond the first of each ``(claim_id,
    submitted_at)``; ``corrected_claims`` counts claims sent with more than
    one ``submitted_at``.  Orphan and null provider ids are reported as sent.
    """
    versions_ = claims.groupBy("provider_id", "claim_id", "submitted_at").agg(F.count(F.lit(1)).alias("_copies"))
    per_claim = versions_.groupBy("provider_id", "claim_id").agg(
        F.sum("_copies").alias("_rows"), F.count(F.lit(1)).alias("_versions")
    )
    out = per_claim.groupBy("provider_id").agg(
        F.sum("_rows").alias("claim_rows"),
        F.count(F.lit(1)).alias("distinct_claims"),
        (F.sum("_rows") - F.sum("_versions")).alias("repeated_rows"),
        F.count_if(F.col("_versions") > 1).alias("corrected_claims"),
    )
    return out.orderBy(F.col("claim_rows").desc(), F.col("provider_id").asc_nulls_first())


# Claims normally arrive within this many days after their discharge year.
ARRIVAL_WINDOW_DAYS = 100


def late_arrival_by_year(claims: DataFrame, window_days: int = ARRIVAL_WINDOW_DAYS) -> DataFrame:
    """How late claims arrive, per discharge year: the horizon over which reports still change.

    ``lag_days`` is the whole number of days from 1 January after the
    discharge year to ``submitted_at`` (UTC).  Rows with a null year are
    counted but have no lag.
    """
    year_end = F.make_date((F.col("discharge_year") + 1).cast("int"), F.lit(1), F.lit(1))
    lag = F.datediff(F.to_date(F.col("submitted_at")), year_end)
    out = claims.select("discharge_year", lag.alias("lag_days")).groupBy("discharge_year").agg(
        F.count(F.lit(1)).alias("claim_rows"),
        F.count_if(F.col("lag_days") > window_days).alias("late_rows"),
        F.max("lag_days").cast("long").alias("max_lag_days"),
    )
    out = out.withColumn(
        "late_share_pct",
        ratio_to_double(F.col("late_rows").cast("decimal(38,0)") * 100, F.col("claim_rows"), 2),
    )
    return out.select("discharge_year", "claim_rows", "late_rows", "late_share_pct", "max_lag_days").coalesce(
        1
    ).sortWithinPartitions(F.col("discharge_year").asc_nulls_first())
