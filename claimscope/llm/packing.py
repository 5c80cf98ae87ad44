"""Concatenate and cut: token sequences of one length with no padding inside.

Documents are tokenized once into a staged table that keeps, per partition,
each document's position in the partition's token stream.  Prefix sums over
the partitions' token totals (one row per partition) turn those into
positions in one global stream, which is cut every ``window`` tokens.  A
document that crosses a cut leaves a piece on each side, so only the last
sequence can be short.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimscope.llm.batches import ChunkCache, slices
from claimscope.llm.staging import staged

WINDOW = 2048
END_OF_DOCUMENT = 1
ID_BYTES = 4
KNOWN_BYTES = 80 << 20
# Words of printable ASCII and the accented letters of Western European languages.  Normalizing only lower-cases them.
WESTERN = re.compile(r"[!-~À-ÖØ-öø-ÿ]+")
# Parts of such a word, in lower case, that the tokenizer merges apart.  Merging them directly takes half the
# time of the tokenizer's whole path, which all other words and the names of special tokens need.
WESTERN_PARTS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^\sa-z0-9ß-öø-ÿ]+")


@lru_cache(maxsize=1)
def word_codes(tokenizer_file: str) -> ChunkCache:
    """Ids of white-space separated words as little-endian 32-bit integers.

    Spark gives a Python process one task after another, so the words known
    stay for the next task.  They also stay while the process waits, beside
    other work on the machine, so fewer are kept than in a cache of one task.

    Valid for tokenizers that drop white space and never join words, so a
    text's ids are the ids of its words in order.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer
    from tokenizers.pre_tokenizers import ByteLevel

    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    merge = tokenizer.model.tokenize
    # The vocabulary spells each byte of a letter's UTF-8 form as one character.
    spell = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
    spelling = {ord(c): spell(c)[0][0] for c in map(chr, range(0xDF, 0x100)) if c != "÷"}

    def merged(word: str) -> list[int]:
        parts = WESTERN_PARTS.findall(word.lower())
        return [x.id for part in parts for x in merge(part if part.isascii() else part.translate(spelling))]

    def encode(words: list[bytes]) -> list[bytes]:
        texts = [w.decode() for w in words]
        western = [WESTERN.fullmatch(t) is not None and "<|" not in t for t in texts]
        others = iter(tokenizer.encode_batch_fast([t for t, w in zip(texts, western) if not w], add_special_tokens=False))
        return [array("I", merged(t) if w else next(others).ids).tobytes() for t, w in zip(texts, western)]

    return ChunkCache(encode, KNOWN_BYTES)


def tokenize(docs: DataFrame, tokenizer_file: str, end_id: int = END_OF_DOCUMENT) -> DataFrame:
    """One row per document: its ids, closed by ``end_id``, and its place in the partition.

    Columns: ``doc_id``, ``part`` (partition), ``begin`` (ids before it in
    the partition), ``n_tokens``, ``ids`` (binary, 4 bytes an id).  A null
    text counts as empty and holds only ``end_id``.
    """
    closing = array("I", [end_id]).tobytes()
    columns = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    id_type = columns.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, part, begin = word_codes(tokenizer_file), TaskContext.get().partitionId(), 0
        for batch in slices(batches, "text"):
            ids = [x + closing for x in codes.codes([t.encode().split() for t in batch.column("text").to_pylist()])]
            counts = [len(x) // ID_BYTES for x in ids]
            begins = []
            for n in counts:
                begins.append(begin)
                begin += n
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array([part] * len(ids), pa.int32()),
                    pa.array(begins, pa.int64()),
                    pa.array(counts, pa.int64()),
                    pa.array(ids, pa.binary()),
                ],
                ["doc_id", "part", "begin", "n_tokens", "ids"],
            )

    return columns.mapInArrow(run, f"doc_id {id_type}, part int, begin long, n_tokens long, ids binary")


def pack(docs: DataFrame, tokenizer_file: str, window: int = WINDOW, end_id: int = END_OF_DOCUMENT) -> DataFrame:
    """Pack all documents; one row per piece of a document.

    Columns: ``doc_id``, ``start`` (the document's ids before the piece),
    ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` (place in the
    sequence) and ``ids`` (binary, little-endian 32-bit).  Every id of every
    document lies in exactly one piece.  Repeated rows are packed each time
    they occur; an empty table gives no pieces.
    """
    tokens = staged(tokenize(docs, tokenizer_file, end_id), "tokens")
    totals = tokens.groupBy("part").agg(F.max(F.col("begin") + F.col("n_tokens")).alias("total"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition of the input, whatever the number of documents.
    bases = totals.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base"))
    placed = tokens.join(F.broadcast(bases), "part").withColumn("at", F.col("base") + F.col("begin"))

    def piece(sequence: Column) -> Column:
        start = F.greatest(sequence * window - F.col("at"), F.lit(0))
        length = F.least((sequence + 1) * window - F.col("at"), F.col("n_tokens")) - start
        ids = F.substring("ids", (start * ID_BYTES + 1).cast("int"), (length * ID_BYTES).cast("int"))
        return F.struct(
            start.alias("start"),
            length.alias("length"),
            F.col("n_tokens").alias("doc_tokens"),
            sequence.alias("sequence_id"),
            (F.col("at") + start - sequence * window).alias("offset"),
            ids.alias("ids"),
        )

    first = F.floor(F.col("at") / window)
    last = F.floor((F.col("at") + F.col("n_tokens") - 1) / window)
    pieces = placed.select("doc_id", F.transform(F.sequence(first, last), piece).alias("pieces"))
    return pieces.select("doc_id", F.inline("pieces"))


def sequences(pieces: DataFrame, window: int = WINDOW) -> DataFrame:
    """Training sequences: one row per ``sequence_id`` with its ids and documents.

    ``ids`` is padded with id 0 up to ``window``, unless the sequence's
    length is already a power of two.  ``doc_ids`` and ``lengths`` list the
    pieces in order, for attention masks that stop at document ends.
    """
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    joined = pieces.groupBy("sequence_id").agg(parts.alias("parts"), F.sum("length").alias("n_tokens"))
    n = F.col("n_tokens")
    padded = F.when(n.bitwiseAND(n - 1) == 0, n).otherwise(F.lit(window).cast("long"))
    ids = F.unhex(F.rpad(F.array_join(F.transform("parts", lambda p: F.hex(p["ids"])), ""), (padded * 2 * ID_BYTES).cast("int"), F.lit("0")))
    return joined.select(
        "sequence_id",
        "n_tokens",
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.length").alias("lengths"),
        ids.alias("ids"),
    )
