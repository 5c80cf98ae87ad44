"""Synthetic providers and claims, generated on Spark at any size.

Every random draw is a hash of ``(seed, tag, row key)`` mapped to [0, 1),
so a row's values depend only on the seed and its own key: output is the
same on any partitioning or cluster size, and any slice can be
regenerated alone.  Distributions: uniform providers, diagnosis groups,
age groups and years drawn with replacement; 10 to 300 discharges;
charges and payments around the group's base amounts (teaching hospitals
1.3 times higher); and readmissions around a base rate that is doubled
for cardiovascular and infectious groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimscope.operators.joins import fits_in_broadcast
from claimscope.schema import (
    AGE_GROUPS,
    DRG_CATALOG_SCHEMA,
    HIGH_RISK_CATEGORIES,
    MONEY,
    PROVIDER_TYPES,
    STATES,
    TEACHING_HOSPITAL,
    YEARS,
)

_TWO_53 = 1 << 53

# Default diagnosis-group catalogue for generating a store when none is given:
# (drg_code, drg_description, diagnosis_category, base_charge, base_pay).
DEFAULT_DRG_CATALOG = [
    ("470", "Major Joint Replacement", "Musculoskeletal", 15000, 12000),
    ("871", "Septicemia w MCC", "Infectious", 45000, 38000),
    ("291", "Heart Failure w MCC", "Cardiovascular", 35000, 28000),
    ("392", "Esophagitis/GI", "Gastrointestinal", 12000, 9000),
    ("641", "Nutritional Disorders", "Metabolic", 18000, 14000),
    ("193", "COPD w MCC", "Respiratory", 28000, 22000),
    ("247", "Coronary Bypass w Cath", "Cardiovascular", 85000, 68000),
    ("682", "Renal Failure w MCC", "Renal", 32000, 25000),
    ("312", "Syncope & Collapse", "Neurological", 14000, 11000),
    ("189", "Pulmonary Edema", "Respiratory", 22000, 17000),
]

# Pricing and readmission rule constants of the generator.
TEACHING_MULTIPLIER = 1.3
CHARGE_RANGE = (0.8, 1.4)
PAYMENT_RANGE = (0.75, 1.2)
MEDICARE_SHARE_RANGE = (0.75, 0.90)
READMISSION_FACTOR_RANGE = (0.5, 1.5)
BASE_READMISSION_RATE = 0.10
HIGH_RISK_READMISSION_RATE = 0.20
DISCHARGE_RANGE = (10, 300)
BED_RANGE = (50, 800)
ARRIVAL_DAYS = 100


def uniform(seed: int, tag: str, *keys: Column) -> Column:
    """A uniform draw on [0, 1) determined by the seed, a draw tag and the row's keys."""
    h = F.xxhash64(F.lit(seed), F.lit(tag), *keys)
    return F.pmod(h, F.lit(_TWO_53)).cast("double") / float(_TWO_53)


def uniform_between(low: float, high: float, seed: int, tag: str, *keys: Column) -> Column:
    """A uniform draw on [low, high)."""
    return F.lit(low) + F.lit(high - low) * uniform(seed, tag, *keys)


def randint(low: int, high: int, seed: int, tag: str, *keys: Column) -> Column:
    """A uniform integer draw from low to high, both ends included."""
    return (F.lit(low) + F.floor(uniform(seed, tag, *keys) * (high - low + 1))).cast("long")


def choice(values: list, seed: int, tag: str, *keys: Column) -> Column:
    """A uniform pick from a fixed list of values."""
    idx = (F.floor(uniform(seed, tag, *keys) * len(values)) + 1).cast("int")
    return F.element_at(F.array(*[F.lit(v) for v in values]), idx)


def dense_index(df: DataFrame, key: str, name: str, rows: int, bucket_rows: int = 1_000_000) -> DataFrame:
    """``df`` with ``name``: a 0-based position for each row, without gaps.

    Rows are dealt into buckets of about ``bucket_rows`` by a hash of
    ``key``, numbered in key order within their bucket, and offset by the row
    counts of the buckets before it.  Positions depend only on the rows and
    ``rows`` (the row count of ``df``), and no task holds the whole table.
    """
    buckets = rows // bucket_rows + 1
    dealt = df.withColumn("_bucket", F.pmod(F.xxhash64(key), F.lit(buckets)))
    order = Window.partitionBy("_bucket").orderBy(key, *(c for c in df.columns if c != key))
    local = dealt.withColumn("_pos", F.row_number().over(order) - 1)
    sizes = dealt.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return local.join(F.broadcast(offsets), "_bucket").select(
        *df.columns, (F.col("_offset") + F.col("_pos")).cast("long").alias(name)
    )


def default_drg_catalog(spark: SparkSession) -> DataFrame:
    """The default ten-group catalogue as a DataFrame with the catalogue schema."""
    return spark.createDataFrame(DEFAULT_DRG_CATALOG, DRG_CATALOG_SCHEMA)


def generate_providers(spark: SparkSession, n: int = 50, seed: int = 42) -> DataFrame:
    """``n`` providers with sequential ids from 1, uniform state and type, 50 to 800 beds."""
    width = max(4, len(str(n)))
    ids = spark.range(1, n + 1, numPartitions=max(1, n // 1_000_000 + 1))
    num = F.col("id")
    state = choice(STATES, seed, "state", num)
    return ids.select(
        F.format_string(f"P%0{width}d", num).alias("provider_id"),
        F.format_string("Hospital %d - %s", num, state).alias("provider_name"),
        state.alias("state"),
        choice(PROVIDER_TYPES, seed, "provider_type", num).alias("provider_type"),
        randint(*BED_RANGE, seed, "beds", num).alias("bed_count"),
    )


def _money(x: Column) -> Column:
    return F.round(x, 2).cast(MONEY)


def priced(
    base_charge: Column, base_pay: Column, provider_type: Column, seed: int, keys: list[Column]
) -> tuple[Column, Column, Column]:
    """Charges, total payments and Medicare payments drawn around the group's base amounts."""
    m = F.when(provider_type == F.lit(TEACHING_HOSPITAL), TEACHING_MULTIPLIER).otherwise(1.0)
    charges = _money(base_charge * m * uniform_between(*CHARGE_RANGE, seed, "charge", *keys))
    payments = _money(base_pay * m * uniform_between(*PAYMENT_RANGE, seed, "payment", *keys))
    medicare = _money(payments * uniform_between(*MEDICARE_SHARE_RANGE, seed, "medicare", *keys))
    return charges, payments, medicare


def readmissions(discharges: Column, category: Column, seed: int, keys: list[Column]) -> Column:
    """Readmissions drawn around the category's base rate, truncated to a whole count."""
    rate = F.when(category.isin(HIGH_RISK_CATEGORIES), HIGH_RISK_READMISSION_RATE).otherwise(
        BASE_READMISSION_RATE
    )
    factor = uniform_between(*READMISSION_FACTOR_RANGE, seed, "readmission", *keys)
    return F.floor(discharges * rate * factor).cast("long")


def price_claims(claims: DataFrame, providers: DataFrame, catalog: DataFrame, seed: int = 42) -> DataFrame:
    """New charges and payments for every claims row by the pricing rule.

    Draws are keyed by ``(claim_id, submitted_at)``, so identical rows get
    identical prices.  A code missing from the catalogue gives null money;
    orphan claims and unknown types price at the ordinary multiplier.
    """
    types = providers.select("provider_id", F.col("provider_type").alias("_type"))
    types = F.broadcast(types) if fits_in_broadcast(types) else types
    bases = catalog.select("drg_code", "base_charge", "base_pay")
    bases = F.broadcast(bases) if fits_in_broadcast(bases) else bases
    joined = claims.select("claim_id", "provider_id", "drg_code", "submitted_at").join(
        types, "provider_id", "left"
    ).join(bases, "drg_code", "left")
    keys = [F.col("claim_id"), F.col("submitted_at")]
    charges, payments, medicare = priced(F.col("base_charge"), F.col("base_pay"), F.col("_type"), seed, keys)
    return joined.select(
        "claim_id",
        charges.alias("avg_covered_charges"),
        payments.alias("avg_total_payments"),
        medicare.alias("avg_medicare_payment"),
    )


def assign_readmissions(claims: DataFrame, seed: int = 42) -> DataFrame:
    """A new 30-day readmission count for every claims row by the readmission rule."""
    keys = [F.col("claim_id"), F.col("submitted_at")]
    return claims.select(
        "claim_id",
        readmissions(F.col("total_discharges"), F.col("diagnosis_category"), seed, keys).alias(
            "readmitted_30day"
        ),
    )


def generate_claims(
    spark: SparkSession,
    providers: DataFrame,
    catalog: DataFrame,
    n: int = 1000,
    seed: int = 42,
    with_arrival: bool = False,
) -> DataFrame:
    """``n`` claims over the given providers and catalogue, numbered C1..Cn (zero-padded).

    Providers and catalogue rows are drawn by a dense index over their keys;
    the claims are then joined to the drawn rows.  ``with_arrival`` adds a
    ``submitted_at`` in the first 100 days after the discharge year.
    """
    provider_rows = providers.select("provider_id", "provider_type")
    n_providers = provider_rows.count()
    catalog_rows = catalog.select("drg_code", "drg_description", "diagnosis_category", "base_charge", "base_pay")
    n_codes = catalog_rows.count()
    if n_providers == 0 or n_codes == 0:
        raise ValueError("claims need at least one provider and one catalogue row")
    indexed_providers = dense_index(provider_rows, "provider_id", "_p", n_providers)
    if fits_in_broadcast(provider_rows):
        indexed_providers = F.broadcast(indexed_providers)
    indexed_codes = dense_index(catalog_rows, "drg_code", "_d", n_codes)
    if fits_in_broadcast(catalog_rows):
        indexed_codes = F.broadcast(indexed_codes)

    width = max(5, len(str(n)))
    num = F.col("id")
    draws = spark.range(1, n + 1, numPartitions=max(1, n // 2_000_000 + 1)).select(
        num,
        F.format_string(f"C%0{width}d", num).alias("claim_id"),
        F.floor(uniform(seed, "provider", num) * n_providers).cast("long").alias("_p"),
        F.floor(uniform(seed, "drg", num) * n_codes).cast("long").alias("_d"),
        randint(*DISCHARGE_RANGE, seed, "discharges", num).alias("total_discharges"),
        choice(AGE_GROUPS, seed, "age", num).alias("patient_age_group"),
        choice([int(y) for y in YEARS], seed, "year", num).cast("long").alias("discharge_year"),
    )
    joined = draws.join(indexed_providers, "_p").join(indexed_codes, "_d")
    keys = [num]
    charges, payments, medicare = priced(
        F.col("base_charge"), F.col("base_pay"), F.col("provider_type"), seed, keys
    )
    out = joined.select(
        "id",
        "claim_id",
        "provider_id",
        "drg_code",
        "drg_description",
        "diagnosis_category",
        "total_discharges",
        charges.alias("avg_covered_charges"),
        payments.alias("avg_total_payments"),
        medicare.alias("avg_medicare_payment"),
        readmissions(F.col("total_discharges"), F.col("diagnosis_category"), seed, keys).alias(
            "readmitted_30day"
        ),
        "patient_age_group",
        "discharge_year",
    )
    if with_arrival:
        year_end = F.unix_date(F.make_date((F.col("discharge_year") + 1).cast("int"), F.lit(1), F.lit(1))).cast("long") * 86400
        offset = F.floor(uniform(seed, "arrival", num) * (ARRIVAL_DAYS * 86400)).cast("long")
        out = out.withColumn("submitted_at", F.timestamp_seconds(year_end + offset))
    return out.drop("id")
