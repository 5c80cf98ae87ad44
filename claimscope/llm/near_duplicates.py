"""Near-duplicate documents by SetSketch registers, confirmed on full sets.

A document's set holds its distinct word shingles.  A register is the
minimum of exponentially distributed hashes over the set, truncated to a
step of a geometric scale.  Registers of a union are the larger of the two,
and two sets agree in a register about as often as they overlap.

1. Every document gets its set's size, fingerprint and registers.
   Documents with the same set share one node from here on.
2. Bands of registers put similar sets into common buckets; buckets with the
   same members count once.
3. Inside a bucket, the likelihood of the registers' order gives an estimate
   of the overlap.  Sets that may reach the threshold form candidate groups.
4. Inside a candidate group, full sets decide which are linked.

Steps 3 and 4 search breadth first and compare a set only with those that
are not connected yet, so a group of many copies costs about one pass and no
table of all pairs arises.  Groups too large for one task are cut into
blocks, and each pair of blocks is a task of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimscope.llm.batches import slices
from claimscope.llm.components import connected_components
from claimscope.llm.staging import staged

# 32 bands of 5 registers miss a pair with an overlap of 0.8 about three times in a million.
BANDS, ROWS = 32, 5
REGISTERS = BANDS * ROWS
BASE, RATE, TOP = 1.001, 20.0, 65534
# Estimates scatter by about 0.03, so true links stay five deviations above this.
SLACK = 0.15
# Rows of a bucket, and shingles of a candidate group, that form one block.
BUCKET_BLOCK, SHINGLE_BLOCK = 4096, 2_000_000
# Most rows, of 64 bits each, in the broadcast table that sorts out texts before a shuffle.
SLOTS = 1 << 18
# Keys for each of these rows: one text in 16 is then taken for a wanted one.
SLOT_KEYS = 4

_random = np.random.default_rng(20)
_POSITION = _random.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FACTOR = _random.integers(1, 2**63, REGISTERS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_ADD = _random.integers(1, 2**63, REGISTERS, dtype=np.uint64)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Shingles:
    """Distinct ``width``-word shingles of texts as sorted 64-bit hashes.

    Words are runs without ASCII white space; A-Z count as a-z.  A text with
    fewer words is one shingle, a text without words none.
    """

    CACHE = 1_000_000

    def __init__(self, width: int):
        self.width, self.known = width, {}

    def __call__(self, text: str | None) -> np.ndarray:
        words = (text or "").encode().lower().split()
        if len(words) < self.width:
            return np.array([xxhash.xxh3_64_intdigest(b" ".join(words), seed=len(words))][: len(words)], np.uint64)
        known = self.known
        if len(known) > self.CACHE:
            known.clear()
        for word in set(words).difference(known):
            known[word] = xxhash.xxh3_64_intdigest(word)
        hashes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
        n = len(words) - self.width + 1
        return np.unique(_mixed(sum(_mixed(hashes[i : i + n] * _POSITION[i]) * _POSITION[-1 - i] for i in range(self.width))))


def registers(shingles: np.ndarray) -> np.ndarray:
    """SetSketch registers of a set of hashes."""
    least = np.full(REGISTERS, 2**64 - 1, np.uint64)
    for i in range(0, len(shingles), 2048):
        hashed = shingles[i : i + 2048, None] * _FACTOR + _ADD
        hashed ^= hashed >> np.uint64(29)
        np.minimum(least, (hashed * np.uint64(0xBF58476D1CE4E5B9)).min(axis=0), out=least)
    exponential = -np.log1p(-(least.astype(np.float64) + 0.5) / 2**64) / RATE
    return np.clip(np.floor(1 - np.log(np.maximum(exponential, 1e-300)) / np.log(BASE)), 0, TOP + 1).astype(np.uint16)


def band_keys(sketch: np.ndarray) -> list[int]:
    """One 64-bit key for each band of registers."""
    return [xxhash.xxh3_64_intdigest(row.tobytes()) - 2**63 for row in sketch.reshape(BANDS, ROWS)]


def estimated_overlap(sketch: np.ndarray, size: int, others: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Most likely Jaccard similarity of one set with others, from their registers and sizes.

    Counts the registers where the one or the other sketch is larger, and
    takes the similarity on a grid under which these counts are likeliest.
    """
    larger = (sketch > others).sum(axis=1)[:, None]
    smaller = (sketch < others).sum(axis=1)[:, None]
    u = (size / (size + sizes))[:, None]
    v = 1 - u
    grid = np.linspace(0, 1, 101)[None, :] * np.minimum(u / v, v / u)

    def chance(x: np.ndarray) -> np.ndarray:
        return np.maximum(-np.log1p(-np.maximum(x, 0) * (BASE - 1) / BASE) / np.log(BASE), 1e-12)

    up, down = chance(u - v * grid), chance(v - u * grid)
    even = np.maximum(1 - up - down, 1e-12)
    likely = larger * np.log(up) + smaller * np.log(down) + (REGISTERS - larger - smaller) * np.log(even)
    return np.take_along_axis(grid, likely.argmax(axis=1)[:, None], 1)[:, 0]


def spanning_links(count: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect what is connected: ``linked(i, rest)`` says which of ``rest`` item ``i`` links to."""
    rest, links = np.arange(count), []
    while len(rest):
        queue, rest = [int(rest[0])], rest[1:]
        while queue and len(rest):
            item = queue.pop()
            hit = linked(item, rest)
            found = rest[hit].tolist()
            links += [(item, x) for x in found]
            queue += found
            rest = rest[~hit]
    return links


def blocks(rows: DataFrame, count: Column, node: str = "node") -> DataFrame:
    """Copy every row to the pairs of blocks it takes part in; ``count`` is its group's number of blocks."""
    own = F.pmod(F.xxhash64(node), count)
    other = F.sequence(F.lit(0).cast("long"), count - 1)
    pairs = F.transform(other, lambda x: F.struct(F.least(own, x).alias("block"), F.greatest(own, x).alias("against")))
    return rows.select("*", F.inline(pairs))


def _links(table: pa.Table, links: list[tuple[int, int]]) -> pa.Table:
    nodes = table.column("node").to_numpy()
    pairs = np.array(links, np.int64).reshape(-1, 2)
    return pa.table({"high": nodes[pairs[:, 0]], "low": nodes[pairs[:, 1]]})


def with_files(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``file``, the hash of the file that holds the row.

    Rows that don't come straight from files are written to some first.
    """
    try:
        return docs.select("doc_id", "text", F.xxhash64("_metadata.file_path").alias("file"))
    except AnalysisException:
        return with_files(staged(docs.select("doc_id", "text"), "texts"))


def sketches(docs: DataFrame, width: int) -> DataFrame:
    """Per document its file, its set's size and fingerprint, the registers and the band keys."""
    columns = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"), "file")
    id_type = columns.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles = Shingles(width)
        for batch in slices(batches, "text"):
            sets = [shingles(t) for t in batch.column("text").to_pylist()]
            found = [registers(s) for s in sets]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    batch.column("text_key"),
                    batch.column("file"),
                    pa.array(map(len, sets), pa.int64()),
                    pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                    pa.array([r.tobytes() for r in found], pa.binary()),
                    pa.array([band_keys(r) if len(s) else [] for r, s in zip(found, sets)], pa.list_(pa.int64())),
                ],
                ["doc_id", "text_key", "file", "n_shingles", "set_key", "registers", "bands"],
            )

    schema = f"doc_id {id_type}, text_key long, file long, n_shingles long, set_key binary, registers binary, bands array<long>"
    return columns.mapInArrow(run, schema)


def similar_sketches(nodes: DataFrame, threshold: float) -> DataFrame:
    """Links between nodes that share a bucket and whose registers allow the threshold."""
    keyed = nodes.select("node", F.posexplode("bands").alias("band", "key"))
    members = (F.count("*").alias("members"), F.min("node"), F.max("node"), F.bit_xor(F.xxhash64("node")))
    buckets = keyed.groupBy("band", "key").agg(*members).where("members > 1").toDF("band", "key", "members", "a", "b", "c")
    distinct = buckets.groupBy("members", "a", "b", "c").agg(F.min(F.struct("band", "key")).alias("bucket"))
    filled = keyed.join(distinct.select("bucket.*", "members"), ["band", "key"])
    rows = filled.join(nodes.select("node", "n_shingles", "registers"), "node")
    cut = threshold - SLACK

    def group(table: pa.Table) -> pa.Table:
        found = np.frombuffer(b"".join(table.column("registers").to_pylist()), np.uint16).reshape(-1, REGISTERS)
        sizes = table.column("n_shingles").to_numpy()
        return _links(
            table,
            spanning_links(len(found), lambda i, rest: estimated_overlap(found[i], sizes[i], found[rest], sizes[rest]) >= cut),
        )

    cut_up = blocks(rows, F.ceil(F.col("members") / BUCKET_BLOCK))
    return cut_up.groupBy("band", "key", "block", "against").applyInArrow(group, "high long, low long")


def likely(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows whose 64-bit ``key`` occurs in ``wanted``, and a few others.

    Every wanted key sets one bit of a table with at most ``SLOTS`` rows,
    which is small enough to broadcast at any input size.  No wanted row is
    lost; the more keys there are, the more others stay.
    """
    slot = F.pmod("key", F.lit(SLOTS)).alias("slot")
    bit = F.expr(f"shiftleft(1L, cast(pmod(key div {SLOTS}, 64) AS int))")
    marks = wanted.select(slot, bit.alias("bit")).groupBy("slot").agg(F.bit_or("bit").alias("bits"))
    placed = rows.select("*", slot).join(F.broadcast(marks), "slot")
    return placed.where(F.col("bits").bitwiseAND(bit) != 0).select(*rows.columns)


def wanted_texts(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The documents whose ``key`` and ``file`` occur in ``wanted``, and a few others.

    More keys than one broadcast table holds are looked up in several
    passes.  A pass reads some of the files and loads the keys of these
    alone, so every file is read once and the share of others stays small
    at any number of keys, unless a single file holds more than a table.
    """
    passes = -(-wanted.count() // (SLOTS * SLOT_KEYS))
    if passes <= 1:
        return likely(docs, wanted)

    def taken(number: int) -> DataFrame:
        turn = F.pmod("file", F.lit(passes)) == number
        return staged(likely(docs.where(turn), wanted.where(turn)), "texts")

    return reduce(DataFrame.union, map(taken, range(passes)))


def full_sets(docs: DataFrame, nodes: DataFrame, width: int) -> DataFrame:
    """The hashes of the full set of every node, read again from one of its documents."""
    sample = F.col("sample.doc_id").alias("_id"), F.col("sample.text_key").alias("_key")
    wanted = nodes.select(*sample, "node", "group", "shingles")
    keys = nodes.select(*sample, F.col("sample.file").alias("file")).select(F.xxhash64("_id", "_key").alias("key"), "file")
    keyed = docs.select("doc_id", "text", "file", F.xxhash64("doc_id", F.xxhash64("text")).alias("key"))
    texts = wanted_texts(keyed, keys).join(wanted, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_key")))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles = Shingles(width)
        for batch in slices(batches, "text"):
            sets = pa.array([shingles(t).tobytes() for t in batch.column("text").to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("node", "group", "shingles")), sets], ["node", "group", "shingles", "set"])

    return texts.select("node", "group", "shingles", "text").mapInArrow(run, "node long, group long, shingles long, set binary")


def confirmed(sets: DataFrame, threshold: float) -> DataFrame:
    """Links between nodes of a group whose full sets reach the threshold."""
    percent = round(100 * threshold)

    def group(table: pa.Table) -> pa.Table:
        found = [np.frombuffer(x, np.uint64) for x in table.column("set").to_pylist()]
        sizes = np.array([len(x) for x in found])
        _, places = np.unique(np.concatenate(found), return_inverse=True)
        own = np.split(places, np.cumsum(sizes)[:-1])
        marked = np.zeros(places.max() + 1, bool)

        def linked(i: int, rest: np.ndarray) -> np.ndarray:
            near = (100 * sizes[rest] >= percent * sizes[i]) & (100 * sizes[i] >= percent * sizes[rest])
            if near.any():
                marked[own[i]] = True
                some = rest[near]
                starts = np.cumsum([0, *sizes[some][:-1]])
                shared = np.add.reduceat(marked[np.concatenate([own[x] for x in some])], starts, dtype=np.int64)
                marked[own[i]] = False
                near[near] = 100 * shared >= percent * (sizes[i] + sizes[some] - shared)
            return near

        return _links(table, spanning_links(len(found), linked))

    cut_up = blocks(sets, F.ceil(F.col("shingles") / SHINGLE_BLOCK))
    return cut_up.groupBy("group", "block", "against").applyInArrow(group, "high long, low long")


def near_duplicates(docs: DataFrame, width: int = 5, threshold: float = 0.8) -> DataFrame:
    """The near-duplicate class of every document.

    Two documents are linked when the Jaccard similarity of their sets of
    ``width``-word shingles reaches ``threshold``; classes are what links
    connect.  Returns one row per input row: ``doc_id``, ``text_key``
    (64-bit hash of the text), ``n_shingles``, ``component_id`` (smallest
    ``doc_id`` of the class), ``kept`` (``doc_id`` is that one) and
    ``class`` (a number for the class, null without words).  A null text, or
    one without words, is alone in its class.  Rows that repeat a ``doc_id``
    are judged by their own text.
    """
    docs = with_files(docs)
    signed = staged(sketches(docs, width), "sketches")
    same = signed.where("n_shingles > 0").groupBy("set_key").agg(
        F.min("doc_id").alias("least_id"),
        F.min(F.struct("text_key", "doc_id", "file")).alias("sample"),
        F.first("n_shingles").alias("n_shingles"),
        F.first("registers").alias("registers"),
        F.first("bands").alias("bands"),
    )
    nodes = staged(same.withColumn("node", F.monotonically_increasing_id()), "sets")
    groups = connected_components(similar_sketches(nodes, threshold)).withColumnRenamed("component", "group")
    grouped = staged(groups.join(nodes.select("node", "sample", "n_shingles"), "node"), "groups")
    totals = grouped.groupBy("group").agg(F.sum("n_shingles").alias("shingles"))
    links = confirmed(full_sets(docs, grouped.join(totals, "group"), width), threshold)
    linked = connected_components(links).join(nodes.select("node", "set_key", "least_id"), "node")
    least = linked.groupBy("component").agg(F.min("least_id").alias("class_id"))
    classes = linked.join(least, "component").select("set_key", "class_id", "component")
    own = nodes.select("set_key", "least_id", "node").join(classes, "set_key", "left")
    found = signed.select("doc_id", "text_key", "n_shingles", "set_key").join(own, "set_key", "left")
    component = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.coalesce("class_id", "least_id"))
    return found.select(
        "doc_id",
        "text_key",
        "n_shingles",
        component.alias("component_id"),
        F.col("doc_id").eqNullSafe(component).alias("kept"),
        F.coalesce("component", "node").alias("class"),
    )


def deduplicated(docs: DataFrame, width: int = 5, threshold: float = 0.8) -> DataFrame:
    """One document of each near-duplicate class, with all columns.

    Repeated rows of the document that stays collapse into one.  Documents
    without words are kept, each once.
    """
    found = near_duplicates(docs, width, threshold).where("kept")
    row = F.struct("doc_id", "text_key")
    kept = found.groupBy("class", F.when(F.col("class").isNull(), row)).agg(F.min(row).alias("_row")).select("_row")
    # One key for both steps, so whole texts are shuffled once.
    keyed = docs.withColumn("_row", F.struct("doc_id", F.xxhash64("text").alias("text_key")))
    return keyed.join(kept, "_row", "left_semi").dropDuplicates(["_row"]).drop("_row")
