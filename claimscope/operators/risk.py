"""Expected 30-day readmission rate per claim.

The model is a hierarchy of pooled readmission rates, fitted with
ordinary grouped aggregations: all claims, then diagnosis category, then
category and age group, then diagnosis-group code and age group.  Each
level's rate is shrunk towards its parent's in proportion to how few
discharges it has (an empirical-Bayes blend), so thin groups borrow
strength and unseen or null combinations fall back to the nearest level
that has data.

A claim's readmissions are a whole count drawn around ``discharges * p``,
so the count loses about half a readmission to truncation and its median
is ``floor(discharges * p)``.  The fit adds that half back when estimating
``p``, and the prediction is the median rate ``floor(discharges * p) /
discharges``, which minimises the discharge-weighted absolute error.

Provider type and discharge year cut across the hierarchy.  Each of their
values scales the rate by its observed over its expected readmissions,
strongly shrunk towards 1, so a small group can't add noise.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimscope.session import work_dir
from claimscope.operators.joins import attach_providers, fits_in_broadcast
from claimscope.operators.versions import current_claims

# Levels of the hierarchy, coarse to fine.
LEVELS = [
    ("category", ["diagnosis_category"]),
    ("category_age", ["diagnosis_category", "patient_age_group"]),
    ("code_age", ["drg_code", "patient_age_group"]),
]
# Prior strength, in discharges, of a parent rate over a child group.
PRIOR_DISCHARGES = 5_000.0
# Inputs that scale the rate, and their prior strength in expected readmissions.
OFFSETS = ["provider_type", "discharge_year"]
PRIOR_READMISSIONS = 5_000.0


def held_out(claim_id: Column) -> Column:
    """Claims kept out of training for evaluation: ids ending in digit 0 or 1."""
    return F.substring(claim_id, -1, 1).isin("0", "1")


def eligible() -> Column:
    """Rows with a usable label: known readmissions and at least one discharge."""
    return F.col("readmitted_30day").isNotNull() & (F.col("total_discharges") > 0)


def label_pct() -> Column:
    return F.col("readmitted_30day") * 100.0 / F.col("total_discharges")


def model_input(claims: DataFrame, providers: DataFrame) -> DataFrame:
    """Current claim versions with the provider's type attached (null when unmatched)."""
    current = current_claims(claims)
    return attach_providers(current, providers, ["provider_type"], how="left")


def _small(df: DataFrame) -> DataFrame:
    return F.broadcast(df) if fits_in_broadcast(df) else df


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(_small(renamed), cond, "left").drop(*[f"_r_{k}" for k in keys])


@dataclass
class RateModel:
    """Fitted rates: the overall rate and one rate table per level."""

    overall: float
    tables: dict[str, DataFrame]

    def with_rate(self, rows: DataFrame) -> DataFrame:
        """``rows`` with ``_p``, the expected readmissions per discharge."""
        scored = rows.withColumn("_p", F.lit(self.overall))
        for name, keys in LEVELS:
            table = self.tables[name].select(*keys, F.col("rate").alias(f"_rate_{name}"))
            scored = _null_safe_join(scored, table, keys)
            scored = scored.withColumn("_p", F.coalesce(F.col(f"_rate_{name}"), F.col("_p"))).drop(
                f"_rate_{name}"
            )
        for name in OFFSETS:
            if name in self.tables:
                scored = _null_safe_join(scored, self.tables[name], [name])
                scored = scored.withColumn("_p", F.col("_p") * F.coalesce(F.col("_scale"), F.lit(1.0))).drop("_scale")
        return scored

    def score(self, rows: DataFrame) -> DataFrame:
        """``rows`` with ``predicted_rate_pct``, the median readmission rate in percent."""
        scored = self.with_rate(rows)
        d = F.col("total_discharges")
        median = F.when(d > 0, F.floor(d * F.col("_p") + 1e-9) * 100.0 / d).otherwise(F.col("_p") * 100.0)
        pred = F.least(F.greatest(median, F.lit(0.0)), F.lit(100.0))
        return scored.withColumn("predicted_rate_pct", pred).drop("_p")


def fit(train: DataFrame, prior: float = PRIOR_DISCHARGES) -> RateModel:
    """Fit the shrunk rate hierarchy on eligible training rows."""
    rows = train.where(eligible()).select(
        "drg_code",
        "diagnosis_category",
        "patient_age_group",
        *OFFSETS,
        "total_discharges",
        (F.col("readmitted_30day") + 0.5).alias("_adj"),
    )
    totals = rows.agg(F.sum("_adj").alias("r"), F.sum("total_discharges").alias("d")).first()
    overall = float(totals["r"] / totals["d"]) if totals["d"] else 0.0
    tables: dict[str, DataFrame] = {}
    parent: tuple[list[str], DataFrame] | None = None
    for name, keys in LEVELS:
        grouped = rows.groupBy(*keys).agg(
            F.sum("_adj").alias("_r"), F.sum("total_discharges").cast("double").alias("_d")
        )
        if parent is None:
            grouped = grouped.withColumn("_prior", F.lit(overall))
        else:
            parent_keys, parent_table = parent
            shared = [k for k in keys if k in parent_keys]
            if shared == parent_keys:
                grouped = _null_safe_join(grouped, parent_table.select(*parent_keys, F.col("rate").alias("_prior")), parent_keys)
            else:
                # A code belongs to one category: take the parent rate through the
                # code's most common category in the training rows.
                code_cat = rows.groupBy("drg_code", "diagnosis_category").agg(F.sum("total_discharges").alias("_w"))
                code_cat = code_cat.groupBy("drg_code").agg(
                    F.max_by("diagnosis_category", "_w").alias("diagnosis_category")
                )
                with_cat = _null_safe_join(grouped, code_cat, ["drg_code"])
                grouped = _null_safe_join(
                    with_cat,
                    parent_table.select(*parent_keys, F.col("rate").alias("_prior")),
                    parent_keys,
                ).drop("diagnosis_category")
            grouped = grouped.withColumn("_prior", F.coalesce(F.col("_prior"), F.lit(overall)))
        rate = (F.col("_r") + F.lit(prior) * F.col("_prior")) / (F.col("_d") + F.lit(prior))
        rates = grouped.select(*keys, rate.alias("rate"))
        tables[name] = _stored(rates, f"rates_{name}")
        parent = (keys, tables[name])
    model = RateModel(overall=overall, tables=tables)
    for name in OFFSETS:
        expected = F.sum(F.col("total_discharges") * F.col("_p"))
        # Rounded, so that the order in which tasks are summed doesn't show.
        scale = F.round((F.sum("_adj") + PRIOR_READMISSIONS) / (expected + PRIOR_READMISSIONS), 9).alias("_scale")
        tables[name] = _stored(model.with_rate(rows).groupBy(name).agg(scale), f"scale_{name}")
    return model


def _stored(table: DataFrame, name: str) -> DataFrame:
    path = work_dir(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


# Columns the fit and the scoring read.
MODEL_COLUMNS = [
    "claim_id",
    "drg_code",
    "diagnosis_category",
    "patient_age_group",
    "provider_type",
    "discharge_year",
    "total_discharges",
    "readmitted_30day",
]


def readmission_risk(claims: DataFrame, providers: DataFrame, staging: str | None = None) -> DataFrame:
    """Fit on current, eligible, not held-out claims; score every current claim.

    The fit reads its input once per hierarchy level and the scoring once
    more.  With ``staging`` (a folder on shared storage), the current claim
    versions are written there once as Parquet and every later step scans
    that table, so the versions aggregate over the whole claims table runs
    once and a lost executor recomputes from the written table, not from
    the raw claims.
    """
    rows = model_input(claims, providers).select(*MODEL_COLUMNS)
    if staging is not None:
        rows.write.mode("overwrite").parquet(staging)
        rows = rows.sparkSession.read.schema(rows.schema).parquet(staging)
    model = fit(rows.where(~held_out(F.col("claim_id"))))
    return model.score(rows).select("claim_id", "predicted_rate_pct")


def weighted_mae(scored: DataFrame, prediction: str) -> float:
    """Discharge-weighted mean absolute error of ``prediction`` against the label."""
    rows = scored.where(eligible())
    err = F.sum(F.col("total_discharges") * F.abs(label_pct() - F.col(prediction)))
    row = rows.agg((err / F.sum("total_discharges")).alias("mae")).first()
    return float(row["mae"])


def category_baseline(train: DataFrame, rows: DataFrame) -> DataFrame:
    """``rows`` with ``baseline_pct``: the pooled rate of its category in ``train``."""
    rates = (
        train.where(eligible())
        .groupBy("diagnosis_category")
        .agg((F.sum("readmitted_30day") * 100.0 / F.sum("total_discharges")).alias("baseline_pct"))
    )
    return _null_safe_join(rows, rates, ["diagnosis_category"])
