"""The corpus pipeline on a small corpus. All texts, the rude ones too, are made up for the test."""

import random
from collections import Counter

import corpus_pipeline


def test_each_stage_takes_its_decisions_and_keeps_clean_documents(spark, tmp_path):
    draw = random.Random(5)

    def words(n):
        return ["".join(draw.choices("abcdefghijklmnop", k=draw.randint(3, 8))) for _ in range(n)]

    clean = {i: " ".join(words(60)) for i in range(150)}
    rude = {i: " ".join(x for w in words(30) for x in (w, "you zorgle" if draw.random() < 0.3 else w + "s")) for i in range(200, 300)}
    short = {400: "too short", 401: "", 402: None, 403: "the same five words again " * 12}
    # One word more makes a near copy; the first document of each group stays.
    copies = {500: clean[0], 501: clean[1] + " more", 502: clean[1] + " other"}
    texts = clean | rude | short | copies
    docs = spark.createDataFrame([(i, t, "extra") for i, t in texts.items()], "doc_id long, text string, text_key string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, 1, int(i in rude)) for i in texts if i % 2]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    expected = [set(texts) - set(short), set(clean) | set(copies), set(clean)]
    for (_, stage), ids in zip(corpus_pipeline.STAGES, expected):
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "text_key"]
        rows = docs.collect()
        assert Counter(r["doc_id"] for r in rows) == Counter(ids)
        docs = spark.createDataFrame(rows, docs.schema)

    sequences = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {i for r in sequences for i in r["doc_ids"]} == set(clean)
    assert sorted(r["n_tokens"] == 2048 for r in sequences) == [False] + [True] * (len(sequences) - 1)
