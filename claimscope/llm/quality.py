"""Quality rules as a ledger: measure once, decide later.

``rule_ledger`` evaluates every rule once per document and stores the
measurements with one failure bit per rule.  A policy is a named set of
rules, so trying another policy, or asking what a rule contributes, is a
bitwise operation on the ledger and reads no text again.  Only built-in
functions are used.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
WINDOW = 5

# Rules in bit order: bit i of ``failures`` belongs to the i-th rule.  New
# rules go at the end, so stored ledgers keep their meaning.
RULES: dict[str, str] = {
    "too_few_words": "n_words < 10",
    "repeated_passages": "100 * n_repeat_words > 20 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "stuttering": "10 * n_stutters > n_words",
    "word_length": "word_chars < 2 * n_words OR word_chars > 25 * n_words",
    "duplicate_lines": "10 * n_dup_lines > 7 * n_lines",
}

# Versioned policies: the rules whose failure rejects a document.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("too_few_words", "repeated_passages"),
    "v1": ("too_few_words", "repeated_passages", "symbols", "stuttering", "word_length", "duplicate_lines"),
}


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def window_hashes(words: Column) -> Column:
    """64-bit hashes of all five-word windows of an array of words."""
    starts = F.sequence(F.lit(0), F.size(words) - WINDOW)
    return F.transform(starts, lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(WINDOW))))


def repeat_words(hashes: Column) -> Column:
    """Words inside windows that occur twice or more, from the windows' hashes.

    Sorted by hash, a repeated window stands next to its equal; the words
    covered follow from the gaps between the positions of such windows.
    """

    def repeated(ordered: Column) -> Column:
        def same(i: Column, k: Column) -> Column:
            return F.get(ordered, i)["h"] == F.get(ordered, k)["h"]

        return F.filter(ordered, lambda _, k: same(k, k - 1) | same(k, k + 1))

    def covered(places: Column) -> Column:
        def gap(p: Column, k: Column) -> Column:
            return F.least(F.coalesce(F.get(places, k + 1) - p, F.lit(WINDOW)), F.lit(WINDOW))

        return F.aggregate(F.transform(places, gap), F.lit(0), lambda total, words: total + words)

    ordered = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return let(F.array_sort(F.transform(let(ordered, repeated), lambda x: x["i"])), covered)


def measure(docs: DataFrame) -> DataFrame:
    """Add the measurements that the rules use, from whole texts.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``
    (characters of ``#*$%&|<>``), ``n_lines`` and ``n_dup_lines`` (lines with
    a word; those equal to an earlier one), ``n_repeat_words`` and
    ``n_stutters`` (words equal to the word before).  A null text measures 0
    everywhere.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    words = F.array_remove(F.split(text, SPACE), "")
    kept = docs.columns
    split = docs.withColumns({"_words": words, "_lines": lines})
    w = F.col("_words")
    windows = split.withColumn("_windows", F.when(F.size(w) > WINDOW, window_hashes(w)))
    h = F.col("_windows")
    stutters = F.size(F.filter(F.sequence(F.lit(1), F.size(w) - 1), lambda i: F.get(w, i) == F.get(w, i - 1)))
    measures = {
        "n_words": F.size(w),
        "word_chars": F.length(F.array_join(w, "")),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_lines": F.size("_lines"),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_repeat_words": F.when(F.size(F.array_distinct(h)) < F.size(h), repeat_words(h)).otherwise(0),
        "n_stutters": F.when(F.size(w) > 1, stutters).otherwise(0),
    }
    # One generated row per document: filters on measurements stay above them, so no text is measured twice.
    measured = F.struct(*(m.cast("long").alias(n) for n, m in measures.items()))
    return windows.select(*(F.col(f"`{c}`") for c in kept if c not in measures), F.inline(F.array(measured)))


def rule_ledger(docs: DataFrame, rules: dict[str, str] = RULES) -> DataFrame:
    """``measure`` plus ``failures``: a bit per failed rule, in the order of ``rules``."""
    bits = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(F.lit(0)).cast("long") for i, rule in enumerate(rules.values())]
    total = bits[0]
    for bit in bits[1:]:
        total = total.bitwiseOR(bit)
    measured = measure(docs)
    return measured.select(*(F.col(f"`{c}`") for c in measured.columns if c != "failures"), total.alias("failures"))


def policy_mask(policy: str, rules: dict[str, str] = RULES) -> int:
    """The failure bits that reject a document under ``policy``."""
    order = list(rules)
    return sum(1 << order.index(rule) for rule in POLICIES[policy])


def fails(policy: str) -> Column:
    """True where a ledger row fails any rule of ``policy``."""
    return F.col("failures").bitwiseAND(F.lit(policy_mask(policy)).cast("long")) != 0


def passing(docs: DataFrame, policy: str) -> DataFrame:
    """The rows of ``docs``, with all columns, that no rule of ``policy`` rejects."""
    whole = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")
    return rule_ledger(docs.select(whole, "text")).where(~fails(policy)).select("row.*")


def ablation(ledger: DataFrame, policy: str, rules: dict[str, str] = RULES) -> DataFrame:
    """What each rule of a policy contributes.

    One row per rule: ``failed`` documents, and ``only_this`` that no other
    rule of the policy rejects, which is how many would come back without it.
    The ledger first shrinks to one row per combination of failures.
    """
    order = list(rules)
    patterns = ledger.groupBy(F.col("failures").bitwiseAND(F.lit(policy_mask(policy)).cast("long")).alias("f")).count()
    bits = F.array(*(F.struct(F.lit(r).alias("rule"), F.lit(1 << order.index(r)).cast("long").alias("bit")) for r in POLICIES[policy]))
    each = patterns.select("f", "count", F.inline(bits))
    hit = F.col("f").bitwiseAND(F.col("bit")) != 0
    return each.groupBy("rule").agg(
        F.sum(F.when(hit, F.col("count")).otherwise(0)).alias("failed"),
        F.sum(F.when(F.col("f") == F.col("bit"), F.col("count")).otherwise(0)).alias("only_this"),
    )
