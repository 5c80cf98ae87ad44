"""Result columns of the document queries against plain Python. All texts are made up for the tests."""

import os
import re
from collections import defaultdict
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from claimscope.llm import queries

LINE = "the quick brown fox jumps over the lazy dog near the river"
TEXTS = [
    None,
    "",
    " \t\n\r ",
    "one two",
    "One\x0btwo",
    LINE,
    LINE.upper(),
    f"{LINE}\n{LINE}\n\n{LINE} again\n",
    "price # 5 % off & more | <b>bold</b> * $9 for all of you today",
    "café à la crème 漢字 \U0001f600 <|endoftext|> tabs\tand  spaces here",
    " ".join(f"word{i}" for i in range(3000)),
    " ".join(f"word{i}" for i in range(2950)),
]
DOCS = dict(enumerate(TEXTS, 7))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, t, "en" if i % 3 else None, "x", 1, "node") for i, t in DOCS.items()]
    columns = "doc_id long, text string, lang string, source string, n_words int, ids string"
    spark.createDataFrame(rows, columns).write.parquet(f"{path}/documents.parquet")
    return path


def encoded(name, text):
    model = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    model.no_truncation()
    model.no_padding()
    ids = model.encode(text or "", add_special_tokens=False).ids
    return ids, model.decode(ids, skip_special_tokens=False)


def test_packed_pieces_hold_every_id_once(spark, folder):
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in queries.pack_documents(spark, folder).collect():
        pieces[row["doc_id"]].append(row)
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
    assert set(pieces) == set(DOCS)
    for doc_id, text in DOCS.items():
        ids, done = [*encoded("word_bpe_49k.json", text)[0], 1], 0
        for row in sorted(pieces[doc_id], key=lambda r: r["start"]):
            part = ids[done : done + row["length"]]
            assert (row["start"], row["doc_tokens"]) == (done, len(ids))
            assert row["ids_crc32"] == crc32(np.array(part, "<u4").tobytes())
            done += row["length"]
        assert done == len(ids)
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end and length > 0
            end += length
        assert end <= 2048


def test_token_digests_equal_the_library(spark, folder):
    found = {r["doc_id"]: tuple(r)[1:] for r in queries.round_trip_tokens(spark, folder).collect()}
    expected = {}
    for doc_id, text in DOCS.items():
        ids, decoded = encoded("byte_bpe_50k.json", text)
        expected[doc_id] = len(ids), sha256(",".join(map(str, ids)).encode()).hexdigest(), sha256(decoded.encode()).hexdigest()
    assert found == expected


def measured(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = defaultdict(list)
    for i in range(len(words) - 4):
        windows[tuple(words[i : i + 5])].append(i)
    repeated = {i + k for places in windows.values() if len(places) > 1 for i in places for k in range(5)}
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated), failed


def test_quality_columns_equal_plain_counts(spark, folder):
    found = queries.score_quality(spark, folder).collect()
    assert {r["doc_id"]: tuple(r)[1:7] for r in found} == {i: measured(t) for i, t in DOCS.items()}
    assert not any(r["kept"] and r["base_failed"] for r in found)


def test_near_duplicate_columns_equal_all_pairs(spark, folder):
    sets = {}
    for doc_id, text in DOCS.items():
        low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", low)
        sets[doc_id] = {tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set()
    least = {i: i for i in DOCS}
    for _ in DOCS:
        for a in DOCS:
            for b in DOCS:
                if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) > 0:
                    least[a] = least[b] = min(least[a], least[b])
    found = {r["doc_id"]: tuple(r)[1:] for r in queries.near_duplicate_documents(spark, folder).collect()}
    assert found == {i: (len(sets[i]), least[i], least[i] == i) for i in DOCS}
    assert len(set(least.values())) < len(DOCS)


def test_languages_are_held_out_by_id(spark, folder):
    found = {r["doc_id"]: r for r in queries.identify_languages(spark, folder).collect()}
    assert {i: r["held_out"] for i, r in found.items()} == {i: crc32(str(i).encode()) % 5 == 0 for i in DOCS}
    no_letter = {i for i, t in DOCS.items() if not any(c.isalpha() for c in t or "")}
    assert {i for i, r in found.items() if r["lang_pred"] == "und"} == no_letter
    assert all(0 <= r["score"] <= 1 for r in found.values())
