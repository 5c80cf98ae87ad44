"""Alignment of the tokens of two tokenizers over the same bytes.

Both tokenizers split a text with a leading space.  Their token lists are
flattened, parent indices and segmented cumulative sums give every token's
end inside its text, and an Acero hash join on (text, end) finds the places
where a token of each ends.  Those places cut the text into groups of tokens
that cover the same bytes.

A word after a single space is tokenized apart from what stands before it, so
a batch is cut into such stretches first and each distinct stretch is aligned
once.  How often two ids end together in the whole corpus is counted per task
and summed by Spark.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimscope.llm.batches import slices
from claimscope.llm.bpe import WORDS, byte_of_character

# White space by any library's definition; only a single space between other characters separates stretches.
SPACE = r"\s\x1c-\x1f\x85"
RUN_OF_SPACES = regex.compile(rf"[{SPACE}][{SPACE}]|^[{SPACE}]|[{SPACE}]\Z")
SINGLE_SPACE = regex.compile(rf"(?<=[^{SPACE}]) (?=[^{SPACE}])")
# Texts that are aligned at once; a byte takes about 100 bytes of memory.
SLICE_BYTES = 1 << 20
# Linked pairs that are counted at once.
COUNTED = 1 << 20
# A linked pair is one number: A's id times this, plus B's id.
PAIR = 1 << 32
SCHEMA = "doc_id {}, n_a long, n_b long, n_groups long, groups string, pairs array<long>"


class Tokenizers:
    """A byte-level vocabulary (A) and a sentence-piece model (B), with the bytes of their tokens."""

    def __init__(self, byte_level_file: str, piece_file: str):
        import sentencepiece
        import tiktoken

        self.b = sentencepiece.SentencePieceProcessor(model_file=piece_file)
        with open(byte_level_file, encoding="utf-8") as f:
            parsed = json.load(f)
        byte, special = byte_of_character(), {t["content"] for t in parsed["added_tokens"]}
        words = {i: bytes(byte[c] for c in s) for s, i in parsed["model"]["vocab"].items() if s not in special}
        # These vocabularies number tokens in the order of their merges.
        self.a = tiktoken.Encoding("byte-level", pat_str=WORDS.pattern, mergeable_ranks={s: i for i, s in words.items()}, special_tokens={})
        self.bytes_a = pa.array([words.get(i, b"") for i in range(max(words) + 1)], pa.binary())
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.bytes_b = pa.array(
            [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)], pa.binary()
        )

    def tokens(self, stretches: list[str]) -> tuple[pa.ListArray, pa.ListArray]:
        """Ids of stretches that begin with a space; the piece model puts that space there itself."""
        a = [self.a.encode_ordinary(s) for s in stretches]
        b = self.b.encode([s[1:] for s in stretches], num_threads=1)
        return pa.array(a, pa.list_(pa.int32())), pa.array(b, pa.list_(pa.int32()))


def ends(tokens: pa.ListArray, sizes: pa.Array) -> pa.Table:
    """Every token of every list with its list's number (``text``) and the bytes up to its end there."""
    total = np.concatenate([[0], pc.cumulative_sum(sizes.take(tokens.flatten())).to_numpy()])
    parents = pc.list_parent_indices(tokens)
    before = pa.array(total[tokens.offsets.to_numpy()[:-1]]).take(parents)
    return pa.table({"text": parents, "end": pc.subtract(pa.array(total[1:]), before), "at": pa.array(np.arange(len(parents)))})


def joined(values: pa.Array, offsets: np.ndarray, separator: str) -> pa.Array:
    """Stretches of ``values`` as one string each."""
    return pc.binary_join(pa.LargeListArray.from_arrays(pa.array(offsets, pa.int64()), values), separator)


def align(stretches: pa.Array, tokenizers: Tokenizers) -> pa.Table:
    """Groups and linked pairs of every stretch.

    Columns: ``n_a``, ``n_b``, ``n_groups``, ``groups`` (``a1,a2|b1;a3|b2``)
    and ``pairs``.
    ``groups`` is null where the tokens of one side don't spell the stretch.
    """
    a, b = tokenizers.tokens(stretches.to_pylist())
    plain = stretches.cast(pa.binary())
    spelled = [pc.binary_join(pa.ListArray.from_arrays(x.offsets, s.take(x.flatten())), b"") for x, s in ((a, tokenizers.bytes_a), (b, tokenizers.bytes_b))]
    same = pc.and_(pc.equal(spelled[0], plain), pc.equal(spelled[1], plain))
    a, b = a.filter(same), b.filter(same)
    ends_a, ends_b = ends(a, pc.binary_length(tokenizers.bytes_a)), ends(b, pc.binary_length(tokenizers.bytes_b))
    links = ends_a.join(ends_b, ["text", "end"], join_type="inner", right_suffix="_b", use_threads=False).sort_by("at")
    at_a, at_b = links["at"].to_numpy(), links["at_b"].to_numpy()
    ids_a, ids_b = a.flatten(), b.flatten()
    groups = pc.binary_join_element_wise(
        joined(ids_a.cast(pa.string()), np.concatenate([[0], at_a + 1]), ","), joined(ids_b.cast(pa.string()), np.concatenate([[0], at_b + 1]), ","), "|"
    )
    n_groups = np.bincount(links["text"].to_numpy(), minlength=len(a))
    offsets = np.concatenate([[0], np.cumsum(n_groups)])
    pairs = ids_a.to_numpy()[at_a].astype(np.int64) * PAIR + ids_b.to_numpy()[at_b]
    found = pa.table(
        {
            "n_a": pc.list_value_length(a).cast(pa.int64()),
            "n_b": pc.list_value_length(b).cast(pa.int64()),
            "n_groups": pa.array(n_groups),
            "groups": joined(groups, offsets, ";"),
            "pairs": pa.LargeListArray.from_arrays(pa.array(offsets), pa.array(pairs)),
        }
    ).combine_chunks()
    # Back to one row per stretch; those that are not spelled become nulls.
    kept = same.to_numpy(zero_copy_only=False)
    return found.take(pa.array(np.cumsum(kept) - 1, mask=~kept))


def stretches_of(texts: pa.Array) -> pa.ListArray:
    """Texts cut before every single space; each stretch begins with a space."""

    def cut(text: str) -> list[str]:
        return SINGLE_SPACE.split(text) if RUN_OF_SPACES.search(text) else text.split(" ")

    return pa.array([cut(t) for t in texts.to_pylist()], pa.list_(pa.string()))


def token_groups(docs: DataFrame, byte_level_file: str, piece_file: str) -> DataFrame:
    """Tokens of both tokenizers for every whole text, grouped where both end.

    Columns: ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``groups`` (ids as
    ``a1,a2|b1;a3|b2,b3``) and ``pairs`` (the ids that end together in each
    group, as one number).  A null or empty text, or one that either
    tokenizer changes, has no tokens: zeros and an empty text.
    """
    columns = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = Tokenizers(byte_level_file, piece_file)
        for batch in slices(batches, "text", SLICE_BYTES):
            lists = stretches_of(batch.column("text"))
            coded = lists.flatten().dictionary_encode()
            found = align(pc.binary_join_element_wise("", coded.dictionary, " "), tokenizers)
            found = found.take(coded.indices).combine_chunks()
            offsets = lists.offsets.to_numpy().astype(np.int64)
            broken = np.concatenate([[0], np.cumsum(found["groups"].is_null().to_numpy())])
            used = (np.diff(broken[offsets]) == 0) & (pc.binary_length(batch.column("text")).to_numpy() > 0)

            def total(name: str) -> np.ndarray:
                values = np.concatenate([[0], np.cumsum(pc.fill_null(found[name], 0).to_numpy())])
                return np.diff(values[offsets])

            pairs = found["pairs"].combine_chunks()
            starts = np.concatenate([[0], np.cumsum(total("n_groups"))])
            groups = joined(pc.fill_null(found["groups"], "").combine_chunks(), offsets, ";")
            lists_of_pairs = pa.LargeListArray.from_arrays(pa.array(starts), pairs.flatten())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    *(pa.array(np.where(used, total(n), 0)) for n in ("n_a", "n_b", "n_groups")),
                    pc.if_else(pa.array(used), groups, ""),
                    pc.if_else(pa.array(used), lists_of_pairs, pa.scalar([], lists_of_pairs.type)).cast(pa.list_(pa.int64())),
                ],
                ["doc_id", "n_a", "n_b", "n_groups", "groups", "pairs"],
            )
            # The process lives on for later tasks; what a slice needed goes back to the machine.
            pa.default_memory_pool().release_unused()

    return columns.mapInArrow(run, SCHEMA.format(columns.schema["doc_id"].dataType.simpleString()))


def pair_counts(aligned: DataFrame) -> DataFrame:
    """How often each pair of ids ends together in all texts.

    Columns: ``pair``, ``n`` and ``best`` (no other A id ends more often with
    this B id).  Of two tokens that end together, the shorter is the end of
    the longer, so the vocabularies bound the rows: at most one for every
    byte of all their tokens, twice that for tokens spelled by two ids.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = batch.column(0).flatten()
            for start in range(0, len(pairs), COUNTED):
                found = pa.table({"pair": pairs.slice(start, COUNTED)}).group_by("pair", use_threads=False).aggregate([([], "count_all")])
                yield from found.select(["pair", "count_all"]).rename_columns(["pair", "n"]).to_batches()

    counts = aligned.select("pairs").mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    most = F.max("n").over(Window.partitionBy(F.col("pair") % PAIR))
    return counts.select("pair", "n", (F.col("n") == most).alias("best"))


def weigh_links(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """Add ``n_best`` (links that are the best of their B id) and ``count_sum`` (of all links).

    ``counts`` is sent to every task; see ``pair_counts`` for its bound.
    """
    table = counts.toArrow().combine_chunks()
    known = aligned.sparkSession.sparkContext.broadcast([table[c].to_numpy() for c in ("pair", "n", "best")])
    columns = [c for c in aligned.columns if c != "pairs"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, n, best = known.value
        for batch in batches:
            lists = batch.column("pairs")
            place = pc.index_in(lists.flatten(), pa.array(pair)).to_numpy()
            offsets = lists.offsets.to_numpy() - lists.offsets[0].as_py()
            sums = [np.diff(np.concatenate([[0], np.cumsum(x[place], dtype=np.int64)])[offsets]) for x in (best, n)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), *map(pa.array, sums)], [*columns, "n_best", "count_sum"])

    types = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in aligned.schema if f.name != "pairs")
    return aligned.mapInArrow(run, f"{types}, n_best long, count_sum long")
