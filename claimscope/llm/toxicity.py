"""Toxicity scores: boosted trees over dense text features, then isotonic calibration.

A lexicon of words and word beginnings is learned from labelled documents by
how much more often toxic ones hold them.  Features are rates of lexicon
words, their nearness to second-person words, capitals, punctuation and
obfuscated spellings.  Trees are fitted on a bounded sample, the calibration
on a part of it that the trees have not seen.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimscope.llm.batches import ChunkTable, slices
from claimscope.llm.staging import staged

# Second-person words of English, French, German and Spanish.
SECOND_PERSON = frozenset(
    "you your yours yourself tu te toi ton ta tes vous votre vos du dich dir dein deine ihr euch euer tú ti tus usted ustedes vosotros".split()
)
# Digits and signs that stand for letters in disguised words.
DISGUISES = str.maketrans("013457@$!", "oieastasi")
NEAR = 5
STEMS = (4, 5)
FEATURES = (
    "lexicon_rate", "lexicon_words", "densest_passage", "near_second_person",
    "second_person_rate", "capital_rate", "shouted_rate", "exclamation_rate", "punctuation_rate", "disguised_rate",
)
INNER = regex.compile(r"\p{L}[\d@$!*.]+\p{L}")
NOT_LETTERS = regex.compile(r"[^\p{L}]+")
PASSAGE = 50


@dataclass
class ToxicityModel:
    lexicon: frozenset[str]
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None


def sample(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Up to ``limit`` labelled documents by hash of their id, with ``toxic`` and ``fold`` (0 to 3)."""
    known = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    # At most ``limit`` rows of two numbers.
    rows = docs.select("doc_id", "text").where("text IS NOT NULL").join(F.broadcast(chosen), "doc_id")
    return rows.withColumn("fold", F.pmod(F.xxhash64("text"), F.lit(4)))


def learn_lexicon(rows: DataFrame, size: int = 200, least_share: float = 0.01, least_docs: int = 3, least_ratio: float = 8.0) -> frozenset[str]:
    """Words, and word beginnings written with a star, that mark toxic documents.

    A term must be in ``least_share`` of the toxic documents, in at least
    ``least_docs`` of them, and ``least_ratio`` times as frequent there as in
    the others.
    """
    toxic, clean = rows.agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).first()
    if not toxic:
        return frozenset()
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0)))
    stems = (F.transform(words, lambda w, n=n: F.concat(F.substring(w, 1, n), F.lit("*"))) for n in STEMS)
    terms = rows.select("toxic", F.explode(F.array_distinct(F.concat(words, *stems))).alias("term"))
    counts = terms.groupBy("term").agg(F.sum("toxic").alias("in_toxic"), F.sum(1 - F.col("toxic")).alias("in_clean"))
    ratio = (F.col("in_toxic") / toxic) / ((F.col("in_clean") + 0.5) / (clean + 1))
    marked = counts.where(F.col("in_toxic") >= max(least_docs, least_share * toxic)).withColumn("ratio", ratio).where(F.col("ratio") >= least_ratio)
    best = marked.orderBy(F.desc(F.col("in_toxic") * F.log("ratio")), "term").limit(size)
    return frozenset(r["term"] for r in best.select("term").collect())


def word_flags(chunks: list[bytes], lexicon: frozenset[str]) -> np.ndarray:
    """Per chunk: lexicon word, second person, letters, capitals, shouted, exclamations, other signs, disguised."""
    out = np.zeros((len(chunks), 8), np.float32)
    for row, chunk in zip(out, chunks):
        text = chunk.decode()
        disguised = INNER.search(text) is not None
        word = NOT_LETTERS.sub("", (text.translate(DISGUISES) if disguised else text).lower())
        letters = sum(map(str.isalpha, text))
        capitals = sum(map(str.isupper, text))
        loud = text.count("!") + text.count("?")
        row[:] = (
            word in lexicon or any(len(word) >= n and word[:n] + "*" in lexicon for n in STEMS),
            word in SECOND_PERSON,
            letters,
            capitals,
            capitals > 2 and capitals == letters,
            loud,
            len(text) - letters - loud - sum(map(str.isdigit, text)),
            disguised,
        )
    return out


def measures(rows: np.ndarray) -> list[float]:
    """The features of one document, in the order of ``FEATURES``, from its words' flags."""
    n = len(rows)
    if not n:
        return [0.0] * len(FEATURES)
    hits, second = np.flatnonzero(rows[:, 0]), np.flatnonzero(rows[:, 1])
    _, persons, letters, capitals, shouted, loud, signs, disguised = rows.sum(axis=0, dtype=np.float64)
    densest = near = 0
    if len(hits):
        densest = (np.searchsorted(hits, hits + PASSAGE) - np.arange(len(hits))).max() / PASSAGE
        around = np.searchsorted(second, hits + NEAR, "right") - np.searchsorted(second, hits - NEAR)
        near = (around > 0).mean()
    return [len(hits) / n, len(hits), densest, near, persons / n, capitals / max(letters, 1), shouted / n, loud / n, signs / n, disguised / n]


def features(docs: DataFrame, lexicon: frozenset[str], keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The features of every whole text as the array ``measured``, with the columns in ``keep``."""
    columns = docs.select(*keep, F.coalesce("text", F.lit("")).alias("text"))
    kept = ", ".join(f"{c} {columns.schema[c].dataType.simpleString()}" for c in keep)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = ChunkTable(lambda chunks: word_flags(chunks, lexicon), 8)
        for batch in slices(batches, "text"):
            found = map(measures, table.rows([t.encode().split() for t in batch.column("text").to_pylist()]))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in keep), pa.array(found, pa.list_(pa.float64()))], [*keep, "measured"]
            )

    return columns.mapInArrow(run, f"{kept}, measured array<double>")


def train(docs: DataFrame, labels: DataFrame, limit: int = 10_000, rounds: int = 15, depth: int = 3) -> ToxicityModel:
    """Fit on at most ``limit`` labelled documents.

    Only ``text`` and ``toxic`` are learned from.  With labels of one kind
    only there is nothing to tell apart, and every score is 0.
    """
    rows = staged(sample(docs, labels, limit).repartition(8, "doc_id"), "toxicity-sample")
    lexicon = learn_lexicon(rows)
    measured = features(rows, lexicon, ("toxic", "fold"))
    ready = measured.select("fold", F.col("toxic").cast("double").alias("label"), array_to_vector("measured").alias("features"))
    ready = staged(ready.coalesce(2), "toxicity-features")
    fitted, held = ready.where("fold > 0"), ready.where("fold = 0")
    if fitted.select("label").distinct().count() < 2 or held.isEmpty():
        return ToxicityModel(lexicon, None, None)
    trees = GBTClassifier(maxIter=rounds, maxDepth=depth, stepSize=0.3, checkpointInterval=-1, seed=1).fit(fitted)
    scored = trees.transform(held).select("label", vector_to_array("probability")[1].alias("raw"))
    return ToxicityModel(lexicon, trees, IsotonicRegression(featuresCol="raw", predictionCol="score").fit(scored))


def _scored(docs: DataFrame, model: ToxicityModel, keep: tuple[str, ...]) -> DataFrame:
    measured = features(docs, model.lexicon, keep)
    if model.trees is None:
        return measured.select(*keep, F.lit(0.0).alias("score"))
    raw = model.trees.transform(measured.select(*keep, array_to_vector("measured").alias("features")))
    return model.calibration.transform(raw.select(*keep, vector_to_array("probability")[1].alias("raw"))).select(*keep, "score")


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is likelier toxic) of every document.

    A null or empty text is scored like a text without any word.
    """
    return _scored(docs, model, ("doc_id",))


def without_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """The rows of ``docs``, with all columns, whose score is below ``threshold``."""
    whole = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")
    return _scored(docs.select(whole, "text"), model, ("row",)).where(F.col("score") < threshold).select("row.*")
