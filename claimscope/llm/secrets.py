"""Credentials in texts: known patterns, and formats learned from what the patterns find.

The credentials that patterns find are labelled examples.  For each kind, a
prefix tree of the examples is reduced to a probabilistic automaton: states
whose continuations don't differ significantly are merged (Hoeffding's
bound), so fixed prefixes stay states of their own and random parts become
loops.  A further automaton is learned from ordinary words.  Every other long
run of credential characters is scored by how much likelier a credential's
format makes it than ordinary text does.
"""

from __future__ import annotations

import math
import re
from collections import deque
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimscope.llm.batches import slices
from claimscope.llm.staging import staged

KINDS = ("assign", "access", "hex")
LIKELY, PLAIN = "likely", "plain"
# Fit on at most this many examples of a kind, none longer than this, and ordinary words of so many documents.
EXAMPLES, LONGEST, PLAIN_DOCUMENTS = 1000, 200, 300
# How much likelier a credential must be: about one long run in a thousand is one.
ODDS = 1000
SIGNIFICANCE = 0.05

RUN = rb"[A-Za-z0-9+/_.=-]"
ASSIGNED = re.compile(rb"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE)
NAMES = (b"passw", b"secret", b"token", b"key")
ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
HEX = re.compile(rb"[0-9a-f]{24,}")
SHORTEST = 16
_IN_RUN = bytes(120 if re.match(RUN, bytes([i])) else 32 for i in range(256))


def credentials(text: bytes, shortest: int = SHORTEST) -> list[tuple[int, str, int, bytes]]:
    """All spans as (start, kind, end, value) in bytes, and other runs of at least ``shortest`` characters.

    Spans are ordered by start, then as in ``KINDS``; the other runs are of kind ``likely``.
    """
    base, runs, lower = [], [], text.lower()
    if any(name in lower for name in NAMES):
        base += [(m.start(), 0, m.end(), m[1]) for m in ASSIGNED.finditer(text) if len(m[1]) >= 6]
    if b"x" * shortest in text.translate(_IN_RUN):
        runs = [m.span() for m in re.finditer(RUN + b"{%d,}" % shortest, text)]
        base += [(m.start(), 1, m.end(), m[0]) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
        base += [(m.start(), 2, m.end(), m[0]) for start, end in runs for m in HEX.finditer(text, start, end)]
        base.sort()
    others, taken, reach = [], 0, 0
    for start, end in runs:
        while taken < len(base) and base[taken][0] < end:
            reach, taken = max(reach, base[taken][2]), taken + 1
        if reach <= start:
            others.append((start, 3, end, text[start:end]))
    return [(start, (*KINDS, LIKELY)[kind], end, value) for start, kind, end, value in sorted(base + others)]


def characters(text: bytes, places: list[int]) -> list[int]:
    """Places in UTF-8 bytes as places in code points."""
    if text.isascii() or not places:
        return places
    inner = np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) == 0x80)
    return [p - int(inner[p - 1]) if p else 0 for p in places]


class Automaton:
    """A probabilistic automaton inferred from example strings.

    State 0 is the start.  ``count`` holds the examples that reach a state,
    ``ended`` those that end there, and ``moves`` for each symbol the next
    state and the examples that take it.
    """

    SYMBOLS = 66

    def __init__(self, examples: Iterable[str]):
        self.count, self.ended, self.moves = [0], [0], [{}]
        for example in examples:
            state = 0
            for symbol in example:
                self.count[state] += 1
                if symbol not in self.moves[state]:
                    self.moves[state][symbol] = [len(self.count), 0]
                    self.count.append(0)
                    self.ended.append(0)
                    self.moves.append({})
                step = self.moves[state][symbol]
                step[1] += 1
                state = step[0]
            self.count[state] += 1
            self.ended[state] += 1
        self._merge_states()

    def _differ(self, a: int, n: int, b: int, m: int) -> bool:
        bound = math.sqrt(0.5 * math.log(2 / SIGNIFICANCE)) * (1 / math.sqrt(n) + 1 / math.sqrt(m))
        return abs(a / n - b / m) > bound

    def _compatible(self, kept: int, other: int) -> bool:
        """Whether ends and continuations of two states agree, at every depth both have seen."""
        pairs = [(kept, other)]
        while pairs:
            p, q = pairs.pop()
            n, m = self.count[p], self.count[q]
            if self._differ(self.ended[p], n, self.ended[q], m):
                return False
            for symbol in self.moves[p].keys() | self.moves[q].keys():
                (to_p, a), (to_q, b) = self.moves[p].get(symbol, (None, 0)), self.moves[q].get(symbol, (None, 0))
                if self._differ(a, n, b, m):
                    return False
                if a and b:
                    pairs.append((to_p, to_q))
        return True

    def _fold(self, kept: int, other: int) -> None:
        """Add a subtree's counts to the states that its symbols lead to from ``kept``."""
        pairs = [(kept, other)]
        while pairs:
            p, q = pairs.pop()
            self.count[p] += self.count[q]
            self.ended[p] += self.ended[q]
            for symbol, (state, taken) in self.moves[q].items():
                step = self.moves[p].setdefault(symbol, [state, 0])
                step[1] += taken
                if step[0] != state:
                    pairs.append((step[0], state))

    def _merge_states(self) -> None:
        """Breadth first, merge every state into the first one compatible with it, or keep it."""
        kept, waiting = [0], deque((0, symbol) for symbol in sorted(self.moves[0]))
        done = {0}
        while waiting:
            source, symbol = waiting.popleft()
            state = self.moves[source][symbol][0]
            if state in done:
                continue
            target = next((k for k in kept if self._compatible(k, state)), None)
            if target is None:
                kept.append(state)
                done.add(state)
                changed = [state]
            else:
                self.moves[source][symbol][0] = target
                self._fold(target, state)
                changed = kept
            waiting.extend((k, s) for k in changed for s in sorted(self.moves[k]) if self.moves[k][s][0] not in done)
        self.kept = kept

    def steps(self) -> Iterator[tuple[int, str, int, float]]:
        """State, symbol, next state and log probability; the empty symbol ends, None is any unseen one."""
        for state in self.kept:
            whole = self.count[state] + 1
            for symbol, (following, taken) in self.moves[state].items():
                yield state, symbol, following, math.log((taken + 1 / self.SYMBOLS) / whole)
            yield state, "", state, math.log((self.ended[state] + 1 / self.SYMBOLS) / whole)
            yield state, None, state, math.log(1 / self.SYMBOLS / whole)


def likelihood(steps: dict, text: str) -> float:
    """Log probability of a string; an unseen symbol leaves the state as it is."""
    state, total = 0, 0.0
    for symbol in [*text, ""]:
        state, chance = steps.get((state, symbol)) or steps[state, None]
        total += chance
    return total


def spot(docs: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """Per document its ``spans``: kind, start and end (in code points) and value, ordered by start."""
    columns = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("value", pa.string())])

    def spans(text: str) -> list[tuple]:
        plain = text.encode()
        found = credentials(plain, shortest)
        places = characters(plain, [p for start, _, end, _ in found for p in (start, end)])
        return [(kind, start, end, value.decode()) for (_, kind, _, value), start, end in zip(found, places[::2], places[1::2])]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = pa.array([spans(t) for t in batch.column("text").to_pylist()], pa.list_(span))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), found], ["doc_id", "spans"])

    id_type = columns.schema["doc_id"].dataType.simpleString()
    return columns.mapInArrow(run, f"doc_id {id_type}, spans array<struct<kind:string,start:long,end:long,value:string>>")


def learn_formats(spotted: DataFrame, docs: DataFrame) -> DataFrame:
    """One automaton per kind of credential, and one of ordinary words, as rows of steps.

    Each is inferred in one task from a bounded sample: the examples, or the
    documents, with the lowest hashes.
    """
    value = F.col("span.value")
    labelled = spotted.select(F.explode("spans").alias("span")).where(F.col("span.kind") != LIKELY).select("span.kind", value)
    # A few times the documents needed pass the first test, so that no task ranks many texts.
    share = 4 * PLAIN_DOCUMENTS / (spotted.count() + 1)
    key = F.xxhash64("doc_id", "text")
    some = docs.select("doc_id", "text").where(F.pmod(key, F.lit(2**40)) <= int(share * 2**40)).orderBy(key).limit(PLAIN_DOCUMENTS)
    words = spot(some, 6).select(F.explode("spans").alias("span")).where(F.col("span.kind") == LIKELY).select(F.lit(PLAIN).alias("kind"), value)
    distinct = labelled.union(words).where(F.length("value") <= LONGEST).distinct()
    order = Window.partitionBy("kind").orderBy(F.xxhash64("value"), "value")
    sample = distinct.withColumn("place", F.row_number().over(order)).where(F.col("place") <= EXAMPLES)

    def infer(table: pa.Table) -> pa.Table:
        kind = table["kind"][0].as_py()
        rows = [(kind, *step) for step in Automaton(sorted(table["value"].to_pylist())).steps()]
        return pa.table(dict(zip(("kind", "state", "symbol", "next", "chance"), map(list, zip(*rows)))))

    return sample.groupBy("kind").applyInArrow(infer, "kind string, state long, symbol string, next long, chance double")


def scan(docs: DataFrame) -> DataFrame:
    """The credentials of every whole text: ``doc_id`` and ``spans`` (kind, start, end, value), by start.

    Kinds: ``assign`` (a value given to a name like password), ``access``
    (AKIA keys), ``hex`` (long hexadecimal runs) and ``likely`` (other runs
    with a learned format).  Places are code points, the end exclusive.  A null
    or empty text has no spans; without examples in ``docs`` nothing is learned
    and only patterns count.
    """
    spotted = staged(spot(docs), "spotted")
    formats: dict[str, dict] = {}
    # Bounded by the examples that the automata are inferred from.
    for kind, state, symbol, following, chance in learn_formats(spotted, docs).collect():
        formats.setdefault(kind, {})[state, symbol] = (following, chance)
    plain = formats.pop(PLAIN, {(0, None): (0, -math.log(Automaton.SYMBOLS))})

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, bool] = {}

        def likely(value: str) -> bool:
            if value not in known:
                if len(known) > 100_000:
                    known.clear()
                best = max((likelihood(f, value) for f in formats.values()), default=-math.inf)
                known[value] = best - likelihood(plain, value) > math.log(ODDS)
            return known[value]

        for batch in batches:
            found = batch.column("spans")
            kept = [[s for s in spans if s["kind"] != LIKELY or likely(s["value"])] for spans in found.to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(kept, found.type)], ["doc_id", "spans"])

    return spotted.mapInArrow(run, spotted.schema)
