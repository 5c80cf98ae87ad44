"""How payments came to be known, how they will end up, and why they changed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimscope.functions.measures import MILLION, millions, share_pct
from claimscope.functions.rounding import WIDE
from claimscope.operators.joins import order_small
from claimscope.operators.versions import current_claims, distinct_versions


def utc_month(moment: Column) -> Column:
    """The first day of a timestamp's calendar month in UTC, whatever the session's time zone."""
    return F.trunc(F.date_from_unix_date(F.floor(F.unix_seconds(moment) / 86400).cast("int")), "month")


def _cents(payment: str = "avg_total_payments") -> Column:
    """Exact cents paid for a row's discharges; 0 where the payment is null."""
    return F.coalesce((F.col(payment) * F.col("total_discharges") * 100).cast(WIDE), F.lit(0).cast(WIDE))


def known_by_month(claims: DataFrame) -> DataFrame:
    """What was known of each discharge year at the end of each month.

    Every version of a claim adds its amount to its year in its month and
    takes out the version it replaces, so running sums over the months give
    the past as it looked then, without recounting the table.  One row per
    year and month with a change: ``submitted`` (versions of that year sent in
    the month), ``known_claims``, ``known_cents``.
    """
    order = Window.partitionBy("claim_id").orderBy("submitted_at")
    needed = claims.select("claim_id", "submitted_at", "discharge_year", "total_discharges", "avg_total_payments")
    sent = distinct_versions(needed).select(
        utc_month(F.col("submitted_at")).alias("as_of_month"),
        F.struct("discharge_year", _cents().alias("cents")).alias("now"),
        F.lag(F.struct("discharge_year", _cents().alias("cents"))).over(order).alias("before"),
    )

    def change(version: str, sign: int) -> Column:
        year, cents = F.col(f"{version}.discharge_year"), F.col(f"{version}.cents")
        return F.struct(year.alias("discharge_year"), F.lit(sign).alias("claims"), (cents * sign).cast(WIDE).alias("cents"))

    changes = F.array_compact(F.array(change("now", 1), F.when(F.col("before").isNotNull(), change("before", -1))))
    per_month = sent.select("as_of_month", F.inline(changes)).groupBy("discharge_year", "as_of_month").agg(
        F.count_if(F.col("claims") > 0).alias("submitted"), F.sum("claims").alias("claims"), F.sum("cents").cast(WIDE).alias("cents")
    )
    # A few rows per year and month from here on.
    so_far = Window.partitionBy("discharge_year").orderBy("as_of_month")
    return per_month.select(
        "discharge_year",
        "as_of_month",
        "submitted",
        F.sum("claims").over(so_far).alias("known_claims"),
        F.sum("cents").over(so_far).cast(WIDE).alias("known_cents"),
    )


def payment_completion(claims: DataFrame) -> DataFrame:
    """Each year's claims and payments as known at the end of every month with submissions.

    ``completion_pct`` compares them with what is known today; it can exceed
    100 where corrections lowered the amounts later.
    """
    known = known_by_month(claims)
    whole = Window.partitionBy("discharge_year").orderBy("as_of_month").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    out = known.withColumn("final_cents", F.last("known_cents").over(whole)).where("submitted > 0").select(
        "discharge_year",
        "as_of_month",
        "known_claims",
        millions(F.col("known_cents")).alias("payments_M"),
        share_pct(F.col("known_cents"), F.col("final_cents")).alias("completion_pct"),
    )
    return order_small(out, F.col("discharge_year").asc_nulls_first(), "as_of_month")


def estimate_final_payments(claims: DataFrame) -> DataFrame:
    """What each year's payments will come to, judged by how earlier years filled up.

    At the end of month ``m``, a year's known payments are scaled by how much
    the earlier years have grown since they were as old as this year is now.
    Only what was known at ``m`` enters.  In millions, unrounded;
    ``estimated_M`` is null for the first year.
    """
    known = known_by_month(claims).where(F.col("discharge_year").isNotNull())
    steps = known.select("discharge_year", "as_of_month", "known_cents", "submitted", _month_number(F.col("as_of_month")).alias("month"))
    # Every year and month is one small row: the months in which a year's payments changed.
    asked = steps.where("submitted > 0").select(F.col("discharge_year").alias("year"), F.col("month").alias("at"), F.col("as_of_month"), F.col("known_cents").alias("own"))
    changes = Window.partitionBy("discharge_year").orderBy("month")
    spans = steps.select(
        "discharge_year",
        "known_cents",
        F.col("month").alias("since"),
        F.lead("month").over(changes).alias("until"),
    )
    year, at = F.col("year"), F.col("at")
    age = at - 12 * (year - F.col("discharge_year"))

    def holds(month: Column) -> Column:
        return (F.col("since") <= month) & (F.col("until").isNull() | (month < F.col("until")))

    earlier = asked.join(F.broadcast(spans), (F.col("discharge_year") < year) & (holds(at) | holds(age)), "left")
    cents = F.col("known_cents").cast("double")
    out = earlier.groupBy("year", "as_of_month", "own").agg(
        F.sum(F.when(holds(at), cents)).alias("now"), F.sum(F.when(holds(age), cents)).alias("then")
    )
    final = spans.where("until IS NULL").select(F.col("discharge_year").alias("_year"), (F.col("known_cents").cast("double") / 100 / MILLION).alias("final_M"))
    known_m = F.col("own").cast("double") / 100 / MILLION
    return order_small(
        out.join(F.broadcast(final), F.col("year") == F.col("_year")).select(
            F.col("year").alias("discharge_year"),
            "as_of_month",
            known_m.alias("known_M"),
            (known_m * F.coalesce("now", F.lit(0.0)) / F.nullif("then", F.lit(0.0))).alias("estimated_M"),
            "final_M",
        ),
        "discharge_year",
        "as_of_month",
    )


def _month_number(month: Column) -> Column:
    return F.year(month) * 12 + F.month(month)


def payment_change_drivers(claims: DataFrame) -> DataFrame:
    """Each year's change in payments by diagnosis category: volume, mix and price.

    Years are compared with the one before among those present.  ``volume_M``
    is what the category would have gained had it grown like all discharges,
    ``mix_M`` what its own growth adds to that, ``price_M`` the change in
    payment per discharge; they add up to ``change_M``.  A category absent in
    one year is priced there as in the other.  In millions, unrounded.
    """
    usable = current_claims(claims.select("claim_id", "submitted_at", "discharge_year", "diagnosis_category", "total_discharges", "avg_total_payments")).where(
        F.col("discharge_year").isNotNull() & F.col("avg_total_payments").isNotNull() & (F.col("total_discharges") > 0)
    )
    spend = F.sum(F.col("avg_total_payments") * F.col("total_discharges")).cast("decimal(38,2)")
    groups = usable.groupBy("discharge_year", "diagnosis_category").agg(F.sum("total_discharges").alias("d"), spend.alias("pay"))
    # One row per year and category from here on.
    years = groups.groupBy("discharge_year").agg(F.sum("d").alias("all"))
    order = Window.orderBy("discharge_year")
    pairs = years.select(
        F.col("discharge_year").alias("year"), F.lag("discharge_year").over(order).alias("before"), F.col("all"), F.lag("all").over(order).alias("all0")
    ).where("before IS NOT NULL")
    nothing = [F.lit(0).cast("long"), F.lit(0).cast("decimal(38,2)")]
    columns = ["year", "all", "all0", "diagnosis_category"]
    now = groups.join(pairs, F.col("discharge_year") == F.col("year")).select(*columns, "d", "pay", nothing[0].alias("d0"), nothing[1].alias("pay0"))
    then = groups.join(pairs, F.col("discharge_year") == F.col("before")).select(*columns, nothing[0].alias("d"), nothing[1].alias("pay"), F.col("d").alias("d0"), F.col("pay").alias("pay0"))
    both = now.union(then).groupBy(*columns).agg(*[F.sum(c).cast("double").alias(c) for c in ("d", "pay", "d0", "pay0")])
    d, d0, growth = F.col("d"), F.col("d0"), F.col("all") / F.col("all0")
    price = F.coalesce(F.try_divide("pay", "d"), F.try_divide("pay0", "d0"))
    price0 = F.coalesce(F.try_divide("pay0", "d0"), F.try_divide("pay", "d"))
    out = both.select(
        F.col("year").alias("discharge_year"),
        "diagnosis_category",
        ((F.col("pay") - F.col("pay0")) / MILLION).alias("change_M"),
        ((growth - 1) * d0 * price0 / MILLION).alias("volume_M"),
        ((d - d0 * growth) * price0 / MILLION).alias("mix_M"),
        (d * (price - price0) / MILLION).alias("price_M"),
    )
    return order_small(out, "discharge_year", F.col("diagnosis_category").asc_nulls_first())
