"""Small hand-made tables covering orphans, ties, halves and negative gaps.

All providers, claims and amounts here are invented for the tests.
"""

from __future__ import annotations

import datetime
from decimal import Decimal

from claimscope.schema import CLAIMS_SCHEMA, PROVIDERS_SCHEMA

PROVIDERS = [
    ("P0001", "Hospital 1 - OH", "OH", "Teaching Hospital", 400),
    ("P0002", "Hospital 2 - OH", "OH", "Specialty", 120),
    ("P0003", "Hospital 3 - MA", "MA", "General Acute Care", 90),
    ("P0004", "Hospital 4 - TX", "TX", "Critical Access", 60),
    ("P0005", "Hospital 5 - NY", "NY", "Specialty", 300),
]

CATALOG = {
    "247": ("Coronary Bypass w Cath", "Cardiovascular"),
    "470": ("Major Joint Replacement", "Musculoskeletal"),
    "291": ("Heart Failure w MCC", "Cardiovascular"),
    "193": ("COPD w MCC", "Respiratory"),
    "189": ("Pulmonary Edema", "Respiratory"),
}

_T0 = datetime.datetime(2024, 1, 15, 12, 0, 0)

# claim_id, provider_id, drg_code, discharges, charges, payments, medicare, readmitted, age, year
_CLAIMS = [
    ("C00001", "P0001", "247", 100, "100000.00", "80000.00", "64000.00", 20, "85+", 2021),
    ("C00002", "P0002", "470", 60, "12000.01", "14400.00", "12900.00", 3, "65-74", 2021),
    ("C00003", "P0003", "470", 160, "15000.00", "12000.00", "9600.00", 23, "75-84", 2022),
    ("C00004", "P9999", "291", 10, "35000.00", "28000.00", "22400.00", 1, "85+", 2023),
    ("C00005", "P0005", "193", 10, "28000.00", "22000.00", "17600.00", 0, "65-74", 2023),
    ("C00006", "P0005", "189", 30, "22000.00", "17000.00", "13600.00", 4, "75-84", 2022),
]


def claim_rows() -> list[tuple]:
    rows = []
    for i, (cid, pid, code, d, ch, pay, med, r, age, year) in enumerate(_CLAIMS):
        desc, cat = CATALOG[code]
        rows.append(
            (cid, pid, code, desc, cat, d, Decimal(ch), Decimal(pay), Decimal(med), r, age, year,
             _T0 + datetime.timedelta(days=i))
        )
    return rows


def golden_tables(spark):
    claims = spark.createDataFrame(claim_rows(), CLAIMS_SCHEMA)
    providers = spark.createDataFrame(PROVIDERS, PROVIDERS_SCHEMA)
    return claims, providers
