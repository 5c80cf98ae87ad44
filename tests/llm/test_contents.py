"""Phrases, token alignment and credentials against brute force. All texts and credentials are made up for the tests."""

import hashlib
import json
import os
import random
import re
import tracemalloc
from collections import Counter

import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from claimscope.llm import alignment, collocations, queries, secrets
from claimscope.llm.bpe import byte_of_character

SCHEMA = "doc_id long, text string, lang string"


def strongest_phrases(rows, least, top):
    count, total = Counter(), Counter()
    for _, text, lang in rows:
        lang = lang or "und"
        low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", low):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            count.update((lang, *words[i : i + k]) for i in range(len(words)) for k in range(1, 6) if i + k <= len(words))
    candidates = {p: a for p, a in count.items() if len(p) > 2 and a >= least}
    inside = {(p[0], *part) for p, a in candidates.items() for part in (p[1:-1], p[2:]) if count[p[0], *part] == a}
    found = []
    for (lang, *words), a in candidates.items():
        if (lang, *words) in inside:
            continue
        cuts = [(lang, *words[:k]) for k in range(1, len(words))], [(lang, *words[k:]) for k in range(1, len(words))]
        score, _, left, right = min((1000 * a * total[lang] // (count[x] * count[y]), k, count[x], count[y]) for k, (x, y) in enumerate(zip(*cuts)))
        found.append((lang, -score, -a, " ".join(words).encode(), left, right))
    out, rank = set(), Counter()
    for lang, score, a, phrase, left, right in sorted(found):
        rank[lang] += 1
        if rank[lang] <= top:
            out.add((lang, rank[lang], phrase.decode(), -a, left, right, total[lang], -score))
    return out


@pytest.mark.parametrize("group", [500_000, 7])
def test_phrases_equal_counting_all(spark, monkeypatch, group):
    monkeypatch.setattr(collocations, "GROUP", group)
    draw = random.Random(4)
    words = ["the", "The", "old", "sea", "é", "a\x01b", "a\x00b", "a", "b", "#x", "日本", "to\xa0o"]
    rows = [(i, "".join(draw.choice(words) + draw.choice([" ", " ", " ", "  ", "\t", ". ", "\n", " , "]) for _ in range(60)), draw.choice(["en", "fr", None])) for i in range(60)]
    rows += [(90, None, "en"), (91, "", None), (92, " .\n", "de"), (93, "never often", "de"), rows[0], (None, "ice cold sea " * 40, "en")]
    found = collocations.collocations(spark.createDataFrame([(*r, 1) for r in rows], SCHEMA + ", n int"), least=8, top=40).collect()
    assert {tuple(r) for r in found} == strongest_phrases(rows, 8, 40)
    assert len(found) > 60
    assert collocations.collocations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_words_of_long_inputs_take_bounded_memory():
    draw = random.Random(5)
    words = [f"word{i}" for i in range(3000)]
    texts = [" ".join(draw.choices(words, k=100)) * 100 for _ in range(300)]
    batch = pa.RecordBatch.from_arrays([pa.array(["en"] * len(texts)), pa.array(texts)], ["lang", "text"])
    tracemalloc.start()
    try:
        total = 0
        for lang, found in collocations._by_language([batch]):
            found.pair_keys(lang)
            total += found.count
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert total == sum(len(t.split()) for t in texts)
    assert most < batch.nbytes


def test_frequent_pairs_are_added_up_between_parts(spark, monkeypatch):
    texts = spark.createDataFrame([("en", "the old sea. the old"), ("fr", "the old"), ("en", "old sea, ice")] * 20, "lang string, text string").coalesce(1)
    expected = {row.key for row in collocations.frequent_pairs(texts, 40).collect()}
    assert len(expected) == 2
    monkeypatch.setattr(collocations, "PAIRS", 1)
    assert {row.key for row in collocations.frequent_pairs(texts, 40).collect()} == expected


TEXTS = [
    None, "", " ", "one", " lead", "trail ", "two  spaces and\ttabs\n\n end", "It's déjà vu, isn't it? 12345", "中文 and 🙂🙂   nbsp", "x<|endoftext|>y <s> </s>",
    "a ▁ b", "the same words the same words", "long " * 3000, "\x00\x1c \x85 a", "ﬁ é", "antidisestablishmentarianism" * 20,
]


def test_aligned_tokens_equal_whole_texts(spark, tmp_path):
    folder = os.environ["TOKENIZER_DIR"]
    rows = [(i, t, 5) for i, t in enumerate(TEXTS)] + [(5, TEXTS[7], 5), (None, "no id", 5)]
    spark.createDataFrame(rows, "doc_id long, text string, pairs int").write.parquet(f"{tmp_path}/documents.parquet")
    known = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    known.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    byte = byte_of_character()
    with open(f"{folder}/byte_bpe_50k.json", encoding="utf-8") as f:
        entry = {i: s for s, i in json.load(f)["model"]["vocab"].items()}

    def bytes_of(piece):
        return bytes([int(piece[3:5], 16)]) if re.fullmatch("<0x..>", piece) else piece.replace("▁", " ").encode()

    def tokens(text):
        if not text:
            return [], []
        a = [(i, bytes(byte[c] for c in entry[i])) for i in known.encode(" " + text, add_special_tokens=False).ids]
        b = [(i, bytes_of(pieces.id_to_piece(i))) for i in pieces.encode(text)]
        same = all(b"".join(x for _, x in side) == (" " + text).encode() for side in (a, b))
        return (a, b) if same else ([], [])

    expected, links = {}, Counter()
    for doc_id, text, _ in rows:
        ends, sides = [], tokens(text)
        for side in sides:
            at, found = 0, {}
            for i, x in side:
                at += len(x)
                found[at] = i
            ends.append(found)
        common = sorted(ends[0].keys() & ends[1].keys())
        pairs = [(ends[0][e], ends[1][e]) for e in common]
        links.update(pairs)
        groups = ";".join("|".join(",".join(str(i) for e, i in side.items() if start < e <= end) for side in ends) for start, end in zip([0, *common], common))
        expected.setdefault(doc_id, []).append((len(sides[0]), len(sides[1]), pairs, groups))
    best = {}
    for (_, b), n in links.items():
        best[b] = max(n, best.get(b, 0))
    for row in queries.align_tokens(spark, str(tmp_path)).collect():
        assert tuple(row)[1:] in [
            (a, b, len(p), len(p), sum(links[x] == best[x[1]] for x in p), sum(links[x] for x in p), hashlib.sha256(g.encode()).hexdigest() if g else "")
            for a, b, p, g in expected[row["doc_id"]]
        ]
    assert expected[10][0][0] == 0 < expected[9][0][0]
    empty = alignment.token_groups(spark.createDataFrame([], SCHEMA), f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
    assert alignment.weigh_links(empty, alignment.pair_counts(empty)).count() == 0


def secret_spans(text):
    text, found = text or "", []
    names = "|".join("".join(f"[{c}{c.upper()}]" if c.isalpha() else c for c in name) for name in ("password", "passwd", "secret", "token", "api_?key"))
    for order, (kind, pattern, group, least) in enumerate(
        [("assign", rf"({names})[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 6), ("access", "AKIA[A-Z0-9]+", 0, 20), ("hex", "[0-9a-f]+", 0, 24)]
    ):
        found += [(m.start(), order, f"{kind}:{m.start()}:{m.end()}") for m in re.finditer(pattern, text) if len(m[group]) >= least]
    return [x for _, _, x in sorted(found)]


def test_patterns_equal_plain_search_and_formats_are_learned(spark, tmp_path):
    draw = random.Random(8)

    def made(alphabet, n):
        return "".join(draw.choice(alphabet) for _ in range(n))

    plain = [" ".join(made("abcdefghijklmnopqrstuvwxyz", draw.randint(2, 12)) for _ in range(60)) for _ in range(40)]
    keys = [f"{plain[i]} Token = \"zk_{made('ABCDEFGHJKLMNPQRSTUVWXYZ23456789', 30)}\" and so on" for i in range(40)]
    unlabelled = f"é our zk_{made('ABCDEFGHJKLMNPQRSTUVWXYZ23456789', 30)} and {made('abcdefghijklmnopqrstuvwxyz', 30)} end"
    odd = [
        None, "", "secret=token: abcdefg", "passwd : 'short' API_KEY=\"abc.def-1\"", f"é {made('0123456789abcdef', 40)} AKIA{made('ABCDEF0123', 16)}",
        "AKIA" * 6, "toKen=toſen=abcdef", made("0123456789abcdef", 23), f"x{'0' * 5000}x", "password=" * 4,
    ]
    texts = [unlabelled, *odd, *plain, *keys]
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    spark.createDataFrame([*rows, rows[5]], "doc_id long, text string, spans string").write.parquet(f"{tmp_path}/documents.parquet")
    found = queries.find_secrets(spark, str(tmp_path)).collect()
    assert len(found) == len(texts) + 1
    for row in found:
        expected, spans = secret_spans(texts[row["doc_id"]]), [s for s in row["spans"].split(",") if s]
        assert [s for s in spans if not s.startswith(secrets.LIKELY)] == expected
        assert row["base_sha256"] == hashlib.sha256(",".join(expected).encode()).hexdigest()
        assert [row[f"n_{k}"] for k in secrets.KINDS] == [sum(s.startswith(k) for s in expected) for k in secrets.KINDS]
        assert [int(s.split(":")[1]) for s in spans] == sorted(int(s.split(":")[1]) for s in spans)
        added = [s for s in spans if s.startswith(secrets.LIKELY)]
        # The key without a name, and a hexadecimal run one digit too short for the pattern.
        assert added == {0: ["likely:6:39"], 8: ["likely:0:23"]}.get(row["doc_id"], [])
    assert secrets.scan(spark.createDataFrame([], SCHEMA)).count() == 0
    nothing_labelled = spark.createDataFrame([(1, unlabelled, None)], SCHEMA)
    assert secrets.scan(nothing_labelled).select(F.size("spans")).first()[0] == 0


def test_automaton_keeps_prefixes_and_loops_over_random_parts():
    draw = random.Random(2)
    automaton = secrets.Automaton("KEY" + "".join(draw.choice("0123456789") for _ in range(20)) for _ in range(300))
    steps = {(state, symbol): (following, chance) for state, symbol, following, chance in automaton.steps()}
    assert len(automaton.kept) < 40
    like, unlike = (secrets.likelihood(steps, x) for x in ("KEY84736251908473625190", "KYE84736251908473625190"))
    assert like > unlike + 10
