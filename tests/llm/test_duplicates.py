"""Near-duplicate operators against comparing all pairs. All rows are made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimscope.llm import near_duplicates, vectors
from claimscope.llm.components import connected_components


def components(ids, linked):
    label = {i: i for i in ids}
    for _ in ids:
        for a in ids:
            for b in ids:
                if linked(a, b):
                    label[a] = label[b] = min(label[a], label[b])
    return label


def test_components_of_chains_stars_and_nothing(spark):
    edges = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 140)] + [(7, 7), (1, 0)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(edges, "high long, low long")).collect()))
    assert found == {i: 0 for i in range(31)} | {i: 100 for i in range(100, 140)}
    assert connected_components(spark.createDataFrame([], "high long, low long")).count() == 0


def test_prefilter_keeps_every_wanted_key(spark):
    rows = spark.range(-5000, 5000).selectExpr("xxhash64(id) AS key", "id")
    wanted = rows.where("id % 50 = 0")
    found = near_duplicates.likely(rows, wanted.select("key"))
    ids = [r["id"] for r in found.collect()]
    assert set(range(-5000, 5000, 50)) <= set(ids)
    assert len(ids) == len(set(ids)) < 250
    assert near_duplicates.likely(rows, wanted.select("key").limit(0)).count() == 0


def test_few_other_texts_are_taken_however_many_are_wanted(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(near_duplicates, "SLOTS", 16)
    spark.range(8000).selectExpr("id AS doc_id", "string(id) AS text").repartition(200).write.parquet(f"{tmp_path}/documents")
    docs = near_duplicates.with_files(spark.read.parquet(f"{tmp_path}/documents")).withColumn("key", F.xxhash64("text"))
    for every in (400, 10):
        wanted = docs.where(F.col("doc_id") % every == 0)
        found = [r["doc_id"] for r in near_duplicates.wanted_texts(docs, wanted.select("key", "file")).collect()]
        assert set(range(0, 8000, every)) <= set(found)
        assert len(found) == len(set(found)) < 8000 / every + 0.1 * 8000
    one_pass = docs.where(F.pmod("file", F.lit(12)) == 3)._jdf.queryExecution().executedPlan()
    one_pass.executeCollect()
    assert 0 < one_pass.collectLeaves().head().metrics().apply("numFiles").value() < 50


@pytest.mark.parametrize("block", [4096, 3])
def test_documents_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "SLOTS", 1 << 18 if block > 10 else 2)
    monkeypatch.setattr(near_duplicates, "BUCKET_BLOCK", block)
    monkeypatch.setattr(near_duplicates, "SHINGLE_BLOCK", 2_000_000 if block > 10 else 200)
    rng = np.random.default_rng(3)
    rows = []
    for group in range(6):
        base = [f"w{group}x{i}" for i in range(80)]
        for copy in range(8):
            words = list(base)
            for place in rng.integers(0, 80, copy // 2):
                words[place] = f"new{rng.integers(1000)}"
            rows.append((len(rows), " ".join(words)))
    rows += [(90, None), (91, ""), (92, "two words"), (93, "TWO  words"), (94, "words two"), (95, rows[0][1].upper())]
    sets = {i: {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if (w := (t or "").lower().split()) else set() for i, t in rows}
    expected = components(list(sets), lambda a, b: 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b]) > 0)
    docs = spark.createDataFrame([(*r, "x") for r in [*rows, rows[1]]], "doc_id long, text string, node string")
    found = near_duplicates.near_duplicates(docs).collect()
    assert len(found) == len(rows) + 1
    assert {r["doc_id"]: r["component_id"] for r in found} == expected
    kept = near_duplicates.deduplicated(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(expected.values()))


@pytest.mark.parametrize("block, spread", [(8192, 16384), (16, 10), (8192, 5)])
def test_vectors_equal_all_pairs(spark, monkeypatch, block, spread):
    monkeypatch.setattr(vectors, "BLOCK", block)
    monkeypatch.setattr(vectors, "SPREAD", spread)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 8))
    x = (centres[rng.integers(0, 12, 150)] + rng.normal(scale=0.12, size=(150, 8))).astype(np.float32)
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(x)]
    rows += [(200, rows[0][1], 0), (201, None, 0), (202, [0.0] * 8, 0), (203, [float("nan")] * 8, 0), (204, [1.0, 2.0], 0), (205, rows[0][1], None)]
    usable = {i: np.array(v, float) / np.linalg.norm(v) for i, v, label in rows if label is not None and i not in (201, 202, 203)}
    label = {i: c for i, _, c in rows}

    def linked(a, b):
        return a != b and a in usable and b in usable and label[a] == label[b] and len(usable[a]) == len(usable[b]) and usable[a] @ usable[b] >= 0.98

    ids = [r[0] for r in rows]
    expected = components(ids, linked)
    found = vectors.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in found} == {a: (sum(linked(a, b) for b in ids), expected[a]) for a in ids}


def test_pivots_rule_out_most_pairs_and_no_link():
    rng = np.random.default_rng(6)
    x = rng.normal(size=(4000, 64))
    x[2000:] = x[:2000] + rng.normal(scale=rng.uniform(0.1, 0.3, (2000, 1)), size=(2000, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    links, compared = np.zeros((4000, 4000), bool), 0
    for some, others in vectors.candidates(x, x, np.sqrt(0.04)):
        links[np.ix_(some, others)] = x[some] @ x[others].T >= 0.98
        compared += len(some) * len(others)
    assert np.array_equal(links, x @ x.T >= 0.98)
    assert 4500 < links.sum() < 7500
    assert compared < 0.5 * 4000**2
