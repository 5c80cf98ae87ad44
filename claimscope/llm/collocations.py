"""Collocations: phrases of words that occur together far more often than their parts would by chance.

Phrase counts come from a suffix tree over words, cut off at five words and
built in independent parts (vertical partitioning):

1. Every word of a piece of text starts a suffix.  A suffix ends where two
   neighbouring words are rare together, as no frequent phrase reaches
   further.  Equal suffixes are counted once per task, then by Spark.
2. The sorted suffixes are cut into ranges of about ``GROUP`` rows, so a group
   holds as many word prefixes as its memory allows, and a prefix too common
   for one group is spread by its next words.
3. Each group builds its own subtrees; a phrase's count is the total of the
   leaves below it.  Phrases on a group's edge are added up between groups.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimscope.llm.batches import slices
from claimscope.llm.staging import staged

DEPTH = 5
# Rows of a group; one needs about 300 bytes while its subtrees are built.
GROUP = 500_000
# Bytes of text whose words a task handles at once; a byte takes about 16 bytes of memory meanwhile.
SLICE = 4 << 20
# Neighbouring words that a task collects before it counts them.
PAIRS = 1 << 21
# Rows that a task hands on at once.
ROWS = 1 << 16
# Bits of the table of frequent word pairs that every task holds (16 MB).  With more pairs it lets more
# rare ones through, which are then counted like the others.
PAIR_BITS = 1 << 27

_BREAKS = bytes.maketrans(b".,;:!?\x0b\x0c\r\t", b"\n\n\n\n\n\n\n\n\n ")
_MIX = np.uint64(0x9E3779B97F4A7C15)


class Words:
    """The words of all texts of one language in a slice, in order, with breaks between pieces.

    ``codes`` numbers the words in ``known``; breaks have the code -1.
    """

    def __init__(self, texts: Iterable[str]):
        plain = "\n".join(texts).encode().lower().translate(_BREAKS).replace(b"\n", b" \n ")
        words = pc.split_pattern(pa.array([plain], pa.large_binary()), b" ").flatten().dictionary_encode()
        self.known = words.dictionary
        codes = words.indices.to_numpy().copy()
        for mark, code in ((b"", -2), (b"\n", -1)):
            place = self.known.index(pa.scalar(mark, pa.large_binary())).as_py()
            if place >= 0:
                codes[codes == place] = code
        self.codes = np.append(codes[codes != -2], np.int32(-1))
        self.count = int((self.codes >= 0).sum())

    def pair_keys(self, lang: str) -> np.ndarray:
        """A 64-bit key of the language, each word and the word after it; 0 at the end of a piece."""
        hashes = np.array([xxhash.xxh3_64_intdigest(w, seed=1) for w in self.known.to_pylist()] + [0], np.uint64)
        first, second = self.codes[:-1], self.codes[1:]
        keys = (hashes[first] * _MIX ^ hashes[second]) * _MIX ^ np.uint64(xxhash.xxh3_64_intdigest(lang))
        return np.append(np.where((first >= 0) & (second >= 0), keys ^ (keys >> np.uint64(32)) | np.uint64(1), 0), np.uint64(0))


def _by_language(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, Words]]:
    for batch in slices(batches, "text", SLICE):
        langs = batch.column("lang")
        for lang in langs.unique().to_pylist():
            yield lang, Words(batch.column("text").filter(pc.equal(langs, lang)).to_pylist())


def frequent_pairs(texts: DataFrame, least: int) -> DataFrame:
    """Keys of neighbouring words that occur at least ``least`` times in a language."""

    def counted(keys: list[np.ndarray]) -> list[pa.RecordBatch]:
        found, n = np.unique(np.concatenate(keys).view(np.int64), return_counts=True)
        return pa.table({"key": found, "n": n}).to_batches(max_chunksize=ROWS)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for lang, words in _by_language(batches):
            keys = words.pair_keys(lang)
            held.append(keys[keys != 0])
            size += len(held[-1])
            if size >= PAIRS:
                yield from counted(held)
                held, size = [], 0
        if held:
            yield from counted(held)

    # Most pairs are rare, so they are dealt out first: adding them up in the tasks that read texts would
    # fill their memory and hardly save rows.
    pairs = texts.mapInArrow(run, "key long, n long").repartition("key")
    return pairs.groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") >= least).select("key")


def bit_table(keys: DataFrame) -> np.ndarray:
    """A table of ``PAIR_BITS`` bits, where those of ``keys`` are set."""
    slot = F.shiftright(F.pmod("key", F.lit(PAIR_BITS)), 6).alias("slot")
    marks = keys.select(slot, F.expr("shiftleft(1L, cast(pmod(key, 64) AS int))").alias("mark"))
    rows = marks.groupBy("slot").agg(F.bit_or("mark").alias("bits")).toArrow()
    table = np.zeros(PAIR_BITS // 64, np.int64)
    table[rows["slot"].to_numpy()] = rows["bits"].to_numpy()
    return table.view(np.uint64)


def suffixes(texts: DataFrame, least: int) -> DataFrame:
    """Distinct suffixes of up to ``DEPTH`` words with their counts: ``lang``, ``suffix``, ``n``.

    The empty suffix counts all words of a language.
    """
    known = texts.sparkSession.sparkContext.broadcast(bit_table(frequent_pairs(texts, least)))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = known.value
        for lang, words in _by_language(batches):
            keys = words.pair_keys(lang)
            slot = keys % np.uint64(PAIR_BITS)
            on = (keys != 0) & ((table[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1)).astype(bool)
            starts = np.flatnonzero(words.codes >= 0)
            reach, columns = np.ones(len(starts), bool), {}
            padded = np.pad(words.codes, (0, DEPTH), constant_values=-1)
            linked = np.pad(on, (0, DEPTH))
            for k in range(DEPTH):
                columns[f"w{k}"] = pa.array(padded[starts + k], mask=~reach)
                reach = reach & linked[starts + k]
            counted = pa.table(columns).group_by(list(columns)).aggregate([([], "count_all")])
            parts = [words.known.take(counted[c].combine_chunks()) for c in columns]
            text = pc.binary_join_element_wise(*parts, pa.scalar(b" ", pa.large_binary()), null_handling="skip").cast(pa.large_string()).cast(pa.string())
            rows = pa.table({"lang": pa.array([lang] * len(counted), pa.string()), "suffix": text, "n": counted["count_all"]})
            yield from rows.to_batches(max_chunksize=ROWS)
            yield pa.RecordBatch.from_arrays([pa.array([lang]), pa.array([""]), pa.array([words.count])], ["lang", "suffix", "n"])

    return texts.mapInArrow(run, "lang string, suffix string, n long").groupBy("lang", "suffix").agg(F.sum("n").alias("n"))


def _edge(rows: pa.Table, end: str) -> tuple[str, pa.Array]:
    """The language of a group's first (``min``) or last (``max``) suffix, and all phrases that start it."""
    lang = pc.min_max(rows["lang"])[end].as_py()
    words = pc.min_max(rows["order"].filter(pc.equal(rows["lang"], lang)))[end].as_py().split("\0")
    return lang, pa.array(["\0".join(words[:k]) for k in range(1, len(words) + 1)])


def _subtrees(rows: pa.Table, least: int) -> Iterator[pa.Table]:
    """Phrases below a group's suffixes with their leaf totals.

    A rare phrase is left out, unless it starts the group's first or last
    suffix and so may go on in the next group.
    """
    edges = [_edge(rows, end) for end in ("min", "max")]
    words = pc.split_pattern(rows["suffix"], " ").combine_chunks()
    for k in range(1, DEPTH + 1):
        deep = pc.greater_equal(pc.list_value_length(words), k)
        rows, words = rows.filter(deep), words.filter(deep)
        level = pa.table({"lang": rows["lang"], "phrase": pc.binary_join(pc.list_slice(words, 0, k), " "), "n": rows["n"]})
        nodes = level.group_by(["lang", "phrase"]).aggregate([("n", "sum")]).select(["lang", "phrase", "n_sum"]).rename_columns(["lang", "phrase", "n"])
        keep, place = pc.greater_equal(nodes["n"], least), pc.replace_substring(nodes["phrase"], " ", "\0")
        for lang, prefixes in edges:
            keep = pc.or_(keep, pc.and_(pc.equal(nodes["lang"], lang), pc.is_in(place, prefixes)))
        yield nodes.filter(keep)


def phrase_counts(found: DataFrame, least: int) -> DataFrame:
    """Count of every phrase that starts suffixes at least ``least`` times: ``lang``, ``phrase``, ``n``.

    ``found`` must be a written table, as it is read more than once.
    """
    # With a separator below all other characters, the suffixes of a phrase are neighbours.
    order = F.replace("suffix", F.lit(" "), F.lit("\0")).alias("order")
    groups = found.select("lang", "suffix", "n", order).repartitionByRange(found.count() // GROUP + 1, "lang", "order")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group = [b for b in batches if b.num_rows]
        if group:
            for nodes in _subtrees(pa.Table.from_batches(group), least):
                yield from nodes.to_batches()

    counts = groups.mapInArrow(run, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    return counts.where(F.col("n") >= least)


def _joined(words: Column, start: Column | int, length: Column | int) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def collocations(docs: DataFrame, least: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two to five words of every language, by how far they exceed chance.

    Words are runs without spaces and tabs, with A-Z as a-z; punctuation
    (``.,;:!?``) and line breaks end a piece, and phrases stay inside pieces.
    A phrase needs ``least`` occurrences.  Its score is ``1000 * a * n / (l * r)``,
    rounded down, for the cut into two parts that gives the lowest: ``a`` counts
    the phrase, ``l`` and ``r`` the parts and ``n`` all words.  A phrase that only
    occurs inside one longer phrase is left out.  Equal scores are ordered by
    ``a``, then by the phrase.  A null language counts as ``und``, a null text
    as empty; without frequent phrases there are no rows.

    Columns: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    phrases = staged(phrase_counts(staged(suffixes(texts, least), "suffixes"), least), "phrases")
    words = F.split("phrase", " ")
    longer = phrases.select("lang", "n", words.alias("words"), F.size(words).alias("size")).where("size > 1")
    shorter = F.array(_joined(F.col("words"), 1, F.col("size") - 1), _joined(F.col("words"), 2, F.col("size") - 1))
    inside = longer.where("size > 2").select("lang", F.explode(shorter).alias("phrase"), "n").distinct()
    candidates = phrases.where("phrase LIKE '% %'").join(inside, ["lang", "phrase", "n"], "left_anti")

    cuts = F.transform(
        F.sequence(F.lit(1), F.size(words) - 1),
        lambda k: F.struct(k.alias("k"), _joined(words, 1, k).alias("left"), _joined(words, k + 1, F.size(words) - k).alias("right")),
    )
    cut = candidates.select("lang", "phrase", F.col("n").alias("a"), F.inline(cuts))
    part = phrases.where("phrase != ''")
    counted = cut.join(part.toDF("lang", "left", "l"), ["lang", "left"]).join(part.toDF("lang", "right", "r"), ["lang", "right"])
    counted = counted.join(phrases.where("phrase = ''").select("lang", F.col("n")), "lang")
    wide = {c: F.col(c).cast("decimal(38,0)") for c in ("a", "n", "l", "r")}
    score = F.call_function("div", wide["a"] * 1000 * wide["n"], wide["l"] * wide["r"]).alias("score")
    lowest = counted.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score, "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = lowest.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score").withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= top).select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
