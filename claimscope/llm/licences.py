"""Licence scan: word windows compared with licence templates by Dice coefficient.

Windows and templates are normalised to lower-case words and compared as sets
of word bigrams.  A notice is found wherever it stands, whatever surrounds it:
adding a bigram of the template to a window never lowers the coefficient, so
the best window begins and ends with a whole run of such bigrams, and only
those are compared.  A Dice coefficient of t needs at least t / (2 - t) of a
template's bigrams, which rules out most templates by the text's set alone.
Notices of different licences can differ in one word, so the words that tell
them apart must agree as well.  Only built-in functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimscope.llm.licence_texts import templates
from claimscope.llm.quality import let

TEMPLATES = templates()
DICE = 0.85
# Words that tell one licence from another with nearly the same notice: names, elements and version numbers.
MARKS = (
    r"(?<![^ ])(?:lesser|library general|affero|free documentation|[al]?gpl(?:v\d\+?)?|apache license|educational community|mozilla public"
    r"|eclipse public|non ?commercial|nc|share ?alike|sa|no ?deriv\w*|nd|endorse|advertising materials|(?<=or |any )later"
    r"|v?[1-9](?:\.\d)?\+?)(?![^ ])"
)
# What follows a notice of one version when later ones are allowed too.
OR_LATER = r"^(?:of the licen[cs]e )?(?:as published by the free software foundation )?(?:or|and) (?:at your option )?(?:any )?(?:later|newer)\b"
# Letters, digits and plus signs, as in GPLv2+, and points before a digit, as in 2.1.
LETTER = r"[\p{L}\p{N}+]"
WORD = rf"{LETTER}+(?:\.(?=\p{{N}}){LETTER}+)*"
GAP = rf"(?:(?!{LETTER}|\.).|\.(?!\p{{N}})|(?<!{LETTER})\.)+"


def words(text: Column) -> Column:
    """The text's matches of ``WORD`` in lower case, version 2.0 as 2."""
    spaced = F.lower(F.trim(F.regexp_replace(text, f"(?s){GAP}", " ")))
    return F.split(F.regexp_replace(spaced, r"(?<=\d)\.0(?=\+?(?: |$))", ""), " ")


def marks(words: Column) -> Column:
    """The distinguishing words among ``words``, sorted."""
    return F.array_sort(F.array_distinct(F.regexp_extract_all(F.array_join(words, " "), F.lit(MARKS), F.lit(0))))


def agrees(found: Column, wanted: Column) -> Column:
    """Whether the marks of a passage are those of a template; numbers count only if the template has one."""
    def numbered(mark: Column) -> Column:
        return mark.rlike(r"^v?\d")

    return F.when(F.exists(wanted, numbered), found).otherwise(F.filter(found, lambda m: ~numbered(m))) == wanted


def bigrams(words: Column) -> Column:
    """64-bit hashes of neighbouring words, in order; empty for fewer than two words."""
    pairs = F.transform(F.sequence(F.lit(1), F.size(words) - 1), lambda i: F.xxhash64(F.get(words, i - 1), F.get(words, i)))
    return F.when(F.size(words) > 1, pairs).otherwise(F.array().cast("array<bigint>"))


def windows(places: Column, longest: Column) -> Column:
    """From the start of a run of neighbouring places to the end of the same or a later run, up to ``longest`` places."""
    starts = F.filter(places, lambda p, k: F.coalesce(F.get(places, k - 1) != p - 1, F.lit(True)))
    ends = F.filter(places, lambda p, k: F.coalesce(F.get(places, k + 1) != p + 1, F.lit(True)))

    def from_start(ends: Column, start: Column, k: Column) -> Column:
        # Runs are at least one place long and one apart.
        near = F.slice(ends, k + 1, (longest / 2).cast("int") + 1)
        fitting = F.filter(near, lambda end, n: (n == 0) | (end - start < longest))
        return F.transform(fitting, lambda end: F.struct(start.alias("start"), end.alias("end")))

    return let(ends, lambda e: F.flatten(F.transform(starts, lambda start, k: from_start(e, start, k))))


def best_apart(matches: Column) -> Column:
    """The matches without those that overlap a better one."""
    def add(kept: Column, m: Column) -> Column:
        overlaps = F.exists(kept, lambda other: (m["start"] <= other["end"]) & (other["start"] <= m["end"]))
        return F.when(overlaps, kept).otherwise(F.concat(kept, F.array(m)))

    return let(F.sort_array(matches, asc=False), lambda ordered: F.aggregate(ordered, F.slice(ordered, 1, 0), add))


def passage(pieces: Column, match: Column) -> Column:
    """The matched words as they stand in the text, with the punctuation that follows the last one."""
    before = F.array_join(F.slice(pieces, match["start"] + 1, match["end"] - match["start"] + 1), "")
    return F.concat(before, F.regexp_extract(F.get(pieces, match["end"] + 1), r"^\S+", 0))


def scan(docs: DataFrame, templates: dict[str, tuple[str, ...]] = TEMPLATES, dice: float = DICE) -> DataFrame:
    """The licences that each whole text states.

    Returns one row per document: ``doc_id``; ``licences``, an array of
    ``dice``, ``licence`` and ``passage``, best first; and ``licence``, the
    best one, or null without a match.  Of overlapping matches the one with
    the most bigrams in common counts.  A null or empty text states none.
    """
    # A fixed number of short texts, hashed once into one row.
    notices = [(name, text) for name, texts in templates.items() for text in texts]
    known = docs.sparkSession.createDataFrame(notices, "licence string, text string")
    split = known.select("licence", words(F.col("text")).alias("words"))
    hashed = split.select("licence", F.array_distinct(bigrams(F.col("words"))).alias("pairs"), marks(F.col("words")).alias("marks"))
    index = hashed.agg(
        F.collect_list(F.struct("licence", "pairs", "marks")).alias("templates"),
        F.array_distinct(F.flatten(F.collect_list("pairs"))).alias("known"),
    )
    least = dice / (2 - dice)

    def compare(template: Column, words: Column, pairs: Column, places: Column) -> Column:
        size = F.size(template["pairs"])

        def score(window: Column) -> Column:
            own = F.array_distinct(F.slice(pairs, window["start"] + 1, window["end"] - window["start"] + 1))
            return let(own, lambda o: let(F.size(F.array_intersect(o, template["pairs"])), lambda common: F.struct(
                common.alias("common"),
                (2 * common / (F.size(o) + size)).alias("dice"),
                template["licence"].alias("licence"),
                window["start"].alias("start"),
                window["end"].alias("end"),
            )))

        def same(m: Column) -> Column:
            stated = F.slice(words, m["start"] + 1, m["end"] - m["start"] + 2)
            after = F.array_join(F.slice(words, m["end"] + 3, 12), " ")
            return agrees(marks(stated), template["marks"]) & ~(template["licence"].endswith("-only") & after.rlike(OR_LATER))

        own = F.transform(F.filter(places, lambda p: F.array_contains(template["pairs"], p["pair"])), lambda p: p["place"])
        scored = let(own, lambda o: F.transform(windows(o, size / least), score))
        return F.filter(scored, lambda m: (m["dice"] >= dice) & same(m))

    def matches(words: Column, pairs: Column, shared: Column) -> Column:
        near = F.filter("templates", lambda t: (F.size(shared) >= least * F.size(t["pairs"])) & (
            F.size(F.array_intersect(t["pairs"], shared)) >= least * F.size(t["pairs"])
        ))
        every = F.transform(pairs, lambda pair, i: F.struct(i.alias("place"), pair.alias("pair")))
        places = F.filter(every, lambda p: F.array_contains(shared, p["pair"]))
        return let(near, lambda n: F.when(F.size(n) > 0, let(
            places, lambda at: best_apart(F.flatten(F.transform(n, lambda t: compare(t, words, pairs, at))))
        )))

    def stated(text: Column, found: Column) -> Column:
        pieces = F.regexp_extract_all(text, F.lit(f"(?s){WORD}(?:(?!{LETTER}).)*"), F.lit(0))
        notices = let(pieces, lambda p: F.transform(
            found, lambda m: F.struct(m["dice"].alias("dice"), m["licence"].alias("licence"), passage(p, m).alias("passage"))
        ))
        return F.when(F.size(found) > 0, F.sort_array(F.array_distinct(notices), asc=False))

    text = F.coalesce("text", F.lit(""))
    found = let(words(text), lambda w: let(bigrams(w), lambda pairs: let(
        F.array_intersect(pairs, F.col("known")), lambda shared: matches(w, pairs, shared)
    )))
    none = F.array().cast("array<struct<dice:double,licence:string,passage:string>>")
    # One generated row per document, so that no text is scanned twice.
    row = F.struct(F.coalesce(let(found, lambda f: stated(text, f)), none).alias("licences"))
    scanned = docs.select("doc_id", "text").join(F.broadcast(index)).select("doc_id", F.inline(F.array(row)))
    return scanned.select("doc_id", "licences", F.get("licences", F.lit(0))["licence"].alias("licence"))
