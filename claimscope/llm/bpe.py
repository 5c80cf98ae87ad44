"""Byte-pair encoding and decoding of whole texts.

A text is split into words, and each word's bytes start as a doubly linked
list of symbols.  A priority queue holds the merge rank of every adjacent
pair; the best pair is merged, its neighbours form new pairs, and entries
whose symbols have changed meanwhile are skipped when they come up.
Decoding concatenates the vocabulary's byte strings.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Iterable, Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimscope.llm.batches import ChunkCache, slices

WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
DOUBLE_SPACE = regex.compile(r"\s\s")


def byte_of_character() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the other bytes take
    the characters from U+0100 on, in order.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


class Codec:
    """Encoder and decoder for one byte-level vocabulary file (JSON with vocab and merges)."""

    def __init__(self, tokenizer_file: str):
        with open(tokenizer_file, encoding="utf-8") as f:
            parsed = json.load(f)
        byte = byte_of_character()
        vocabulary, merges = parsed["model"]["vocab"], parsed["model"]["merges"]
        self.special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        self.strings = {i: bytes(byte[c] for c in s) for s, i in vocabulary.items() if s not in self.special}
        self.strings |= {i: s.encode() for s, i in self.special.items()}
        self.symbol = [0] * 256
        for character, value in byte.items():
            self.symbol[value] = vocabulary[character]
        pairs = (m.split(" ") if isinstance(m, str) else m for m in merges)
        self.merges = {(vocabulary[a], vocabulary[b]): (rank, vocabulary[a + b]) for rank, (a, b) in enumerate(pairs)}
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.words = ChunkCache(lambda words: [array("I", self.merge(w)).tobytes() for w in words], 100 << 20)
        self.chunks = ChunkCache(self._encode_chunks, 150 << 20)

    def merge(self, word: bytes) -> list[int]:
        """Ids of one word."""
        ids = [self.symbol[b] for b in word]
        n, merges = len(ids), self.merges
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        queue = [(found[0], i, pair, found[1]) for i, pair in enumerate(zip(ids, ids[1:])) if (found := merges.get(pair))]
        heapify(queue)
        while queue:
            _, i, pair, merged = heappop(queue)
            j = after[i]
            if j >= n or (ids[i], ids[j]) != pair:
                continue
            ids[i], ids[j] = merged, -1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if found := merges.get(right := (merged, ids[k])):
                    heappush(queue, (found[0], i, right, found[1]))
            if (h := before[i]) >= 0 and (found := merges.get(left := (ids[h], merged))):
                heappush(queue, (found[0], h, left, found[1]))
        return [x for x in ids if x >= 0]

    def _encode_chunks(self, chunks: list[bytes]) -> list[bytes]:
        return self.words.codes([[w.encode() for w in WORDS.findall(c.decode())] for c in chunks])

    def _split(self, text: str) -> list[bytes]:
        """Chunks that can be encoded apart: a single space always opens a new word."""
        if DOUBLE_SPACE.search(text):
            return [w.encode() for w in WORDS.findall(text)]
        head, *rest = text.encode().split(b" ")
        return [head, *(b" " + c for c in rest)]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text; the names of special tokens stand for those tokens."""
        out = []
        plain = [None if self.split_special and self.split_special.search(t) else self._split(t) for t in texts]
        for text, codes in zip(texts, self.chunks.codes([p or [] for p in plain])):
            if self.split_special and self.split_special.search(text):
                parts = self.split_special.split(text)
                found = self.chunks.codes([[] if p in self.special else self._split(p) for p in parts])
                codes = b"".join(array("I", [self.special[p]]).tobytes() if p in self.special else c for p, c in zip(parts, found))
            out.append(np.frombuffer(codes, np.uint32))
        return out

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``; bytes that are not UTF-8 become U+FFFD."""
        return b"".join(map(self.strings.__getitem__, ids.tolist())).decode("utf-8", "replace")


def encode_and_decode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Ids of every whole text and the text decoded from them.

    Columns: ``doc_id``, ``ids`` (array of int), ``decoded``.  A null text
    counts as empty and gives no ids.
    """
    columns = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    id_type = columns.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(tokenizer_file)
        for batch in slices(batches, "text"):
            ids = codec.encode(batch.column("text").to_pylist())
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids).astype(np.int32)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), lists, pa.array(map(codec.decode, ids), pa.string())], ["doc_id", "ids", "decoded"]
            )

    return columns.mapInArrow(run, f"doc_id {id_type}, ids array<int>, decoded string")
