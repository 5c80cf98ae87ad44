"""URL filtering by explicit rules, then by rules mined from labelled pages.

Frequent combinations of URL tokens are mined with FP-growth together with
the pages' labels.  A combination becomes a rule when enough labelled pages
hold it (support), most of them are unwanted (confidence) and chance hardly
explains it (significance); a rule that a shorter one already covers is dropped.  Rules are found through an inverted
index on one token of each.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
UNWANTED = "label=unwanted"


def host_of(url: Column) -> Column:
    """From the first ``://`` to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def listed(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest of a short list of (verdict, host, path) rules that fits, as a struct; null if none.

    A rule fits its host and all subdomains when the path starts with its path.
    """
    ordered = sorted(rules, key=lambda r: (-len(r[1] + r[2]), r))
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, own, start in reversed(ordered):
        fits = ((host == own) | host.endswith(f".{own}")) & path.startswith(start)
        found = F.when(fits, F.struct(F.lit(own + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def tokens(url: Column) -> Column:
    """Distinct tokens of a URL: scheme, host parts with their level, path words and query keys.

    Runs of digits count as one token, so page numbers do not matter.
    """
    def generic(x: Column) -> Column:
        return F.regexp_replace(x, r"\d+", "0")

    hosts = F.transform(F.reverse(F.split(host_of(url), r"\.")), lambda x, i: F.concat(F.lit("host"), i, F.lit("="), generic(x)))
    paths = F.transform(F.split(path_of(url), r"[/._-]+"), lambda x: F.concat(F.lit("path="), generic(F.lower(x))))
    query = F.regexp_extract_all(url, F.lit(r"[?&]([^=&#]+)"), F.lit(1))
    keys = F.transform(query, lambda x: F.concat(F.lit("query="), generic(F.lower(x))))
    every = F.array_distinct(F.concat(hosts, paths, keys))
    return F.coalesce(F.array_sort(F.array_except(every, F.array(F.lit("path="), F.lit("host0=")))), F.array().cast("array<string>"))


def evidence(pages: int) -> Column:
    """Against chance: minus the logarithm of a bound on its probability, for association rules over so many pages.

    By Chernoff's bound, pages drawn at the overall rate reach a rule's share
    of unwanted ones with a probability of at most exp(-evidence).
    """
    share, rate = F.col("confidence"), F.col("confidence") / F.col("lift")
    wanted = F.when(share < 1, (1 - share) * F.ln((1 - share) / (1 - rate))).otherwise(0)
    return F.when(F.col("lift") > 1, F.col("support") * pages / share * (share * F.ln("lift") + wanted)).otherwise(0)


def mine(labelled: DataFrame, support: float = 0.005, confidence: float = 0.6, significance: float = 0.05) -> DataFrame:
    """Rules from ``url`` and ``unwanted`` (boolean): ``token`` (array), ``confidence``, ``support``.

    The number of rules is bounded by ``support``, not by the number of pages.
    ``significance`` bounds the probability that any rule at all comes from
    chance, however many combinations are tried.
    """
    items = F.when(F.col("unwanted"), F.array_append("tokens", F.lit(UNWANTED))).otherwise(F.col("tokens"))
    baskets = labelled.where("url IS NOT NULL AND unwanted IS NOT NULL").select(tokens(F.col("url")).alias("tokens"), "unwanted")
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence).fit(baskets.select(items.alias("items")))
    tried = model.freqItemsets.where(~F.array_contains("items", UNWANTED)).count()
    least = math.log(max(tried, 1) / significance)
    rules = model.associationRules.where((F.col("consequent")[0] == UNWANTED) & (evidence(baskets.count()) >= least))
    rules = rules.select(F.array_sort("antecedent").alias("token"), "confidence", "support")
    shorter = rules.select(F.col("token").alias("part"), F.explode("token").alias("first")).groupBy("part").agg(F.min("first").alias("first"))
    held = rules.select("token", F.explode("token").alias("first")).join(shorter, "first")
    covered = held.where((F.size("part") < F.size("token")) & (F.size(F.array_except("part", "token")) == 0))
    return rules.join(covered.select("token").distinct(), "token", "left_anti")


def judge(pages: DataFrame, rules: Sequence[tuple[str, str, str]], mined: DataFrame) -> DataFrame:
    """A verdict for every page.

    Returns ``page_id``, ``host``, ``path``, ``rule`` (the listed rule that
    decided, or null), ``verdict`` (``allow`` or ``block``) and ``mined``
    (the confidence of the best mined rule that fits, or null).  A listed
    rule wins over mined ones; without any, a page is allowed.  A null URL
    has an empty host and path and is allowed.
    """
    split = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), tokens(F.col("url")).alias("tokens"))
    known = split.withColumn("listed", listed(F.col("host"), F.col("path"), rules))
    # Pages with the same tokens are matched once; a rule is looked up by its first token.
    distinct = known.where("listed IS NULL").select("tokens").distinct()
    index = mined.select(F.get("token", F.lit(0)).alias("first"), "token", "confidence")
    near = distinct.select("tokens", F.explode("tokens").alias("first")).join(index, "first")
    fitting = near.where(F.size(F.array_except("token", "tokens")) == 0).groupBy("tokens").agg(F.max("confidence").alias("mined"))
    found = known.join(fitting, "tokens", "left")
    guess = F.when(F.col("mined").isNotNull(), "block").otherwise("allow")
    return found.select(
        "page_id",
        "host",
        "path",
        F.col("listed.rule").alias("rule"),
        F.coalesce("listed.verdict", guess).alias("verdict"),
        F.when(F.col("listed").isNull(), F.col("mined")).alias("mined"),
    )
