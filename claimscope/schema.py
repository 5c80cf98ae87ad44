"""Declared schemas of the stored tables and the domains of their columns.

Tables are always read with these schemas; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(12, 2)

PROVIDERS_SCHEMA = StructType(
    [
        StructField("provider_id", StringType()),
        StructField("provider_name", StringType()),
        StructField("state", StringType()),
        StructField("provider_type", StringType()),
        StructField("bed_count", LongType()),
    ]
)

# Claim columns as generated; stored claims add the arrival time.
GENERATED_CLAIM_FIELDS = [
    StructField("claim_id", StringType()),
    StructField("provider_id", StringType()),
    StructField("drg_code", StringType()),
    StructField("drg_description", StringType()),
    StructField("diagnosis_category", StringType()),
    StructField("total_discharges", LongType()),
    StructField("avg_covered_charges", MONEY),
    StructField("avg_total_payments", MONEY),
    StructField("avg_medicare_payment", MONEY),
    StructField("readmitted_30day", LongType()),
    StructField("patient_age_group", StringType()),
    StructField("discharge_year", LongType()),
]

GENERATED_CLAIMS_SCHEMA = StructType(GENERATED_CLAIM_FIELDS)

CLAIMS_SCHEMA = StructType(
    GENERATED_CLAIM_FIELDS + [StructField("submitted_at", TimestampType())]
)

DRG_CATALOG_SCHEMA = StructType(
    [
        StructField("drg_code", StringType()),
        StructField("drg_description", StringType()),
        StructField("diagnosis_category", StringType()),
        StructField("base_charge", LongType()),
        StructField("base_pay", LongType()),
    ]
)

CLAIM_COLUMNS = [f.name for f in CLAIMS_SCHEMA.fields]
PROVIDER_COLUMNS = [f.name for f in PROVIDERS_SCHEMA.fields]
MONEY_COLUMNS = ["avg_covered_charges", "avg_total_payments", "avg_medicare_payment"]

# Domains of the generated data (states, provider types, age groups and
# discharge years the synthetic generator draws from, in this order).
STATES = ["MA", "NY", "CA", "TX", "FL", "IL", "PA", "OH", "GA", "NC"]
PROVIDER_TYPES = ["General Acute Care", "Teaching Hospital", "Critical Access", "Specialty"]
AGE_GROUPS = ["65-74", "75-84", "85+"]
YEARS = [2021, 2022, 2023]

# Every age group a stored claim may carry; matching is exact.
VALID_AGE_GROUPS = ["65-74", "75-84", "85+", "Under 65"]

# Diagnosis categories with the doubled base readmission rate.
HIGH_RISK_CATEGORIES = ["Cardiovascular", "Infectious"]

TEACHING_HOSPITAL = "Teaching Hospital"
