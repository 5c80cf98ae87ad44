"""Language identification by known words, backing off to character n-grams.

The model holds, per language, the log frequency of frequent words and of
the character n-grams inside words.  A word of a text that the model knows
scores by its own frequency; an unseen word scores by its longest n-grams
that are known.  The language with the highest sum wins.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimscope.llm.batches import ChunkTable, slices

UNKNOWN = "und"
LONGEST = 4
LETTERS = regex.compile(r"\p{L}+")


@dataclass
class LanguageModel:
    """Languages in order, and for each word or n-gram its log frequency in each of them."""

    languages: list[str]
    words: dict[str, np.ndarray]
    grams: dict[str, np.ndarray]

    def word(self, word: str) -> np.ndarray:
        """Scores of one lower-case word."""
        if (known := self.words.get(word)) is not None:
            return known
        marked = f"^{word}$"
        for n in range(LONGEST, 0, -1):
            found = [g for i in range(len(marked) - n + 1) if (g := self.grams.get(marked[i : i + n])) is not None]
            if found:
                return np.mean(found, axis=0)
        return np.zeros(len(self.languages), np.float32)

    def chunks(self, chunks: list[bytes]) -> np.ndarray:
        """Summed scores of the words in each chunk, then whether it has a letter."""
        out = np.zeros((len(chunks), len(self.languages) + 1), np.float32)
        for row, chunk in zip(out, chunks):
            for word in LETTERS.findall(chunk.decode().lower()):
                row[:-1] += self.word(word)
                row[-1] = 1
        return out


def _frequencies(counts: DataFrame, languages: list[str], most: int) -> dict[str, np.ndarray]:
    """Smoothed log frequencies of the ``most`` most frequent terms of each language."""
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "term"))
    frequent = counts.withColumn("rank", rank).where(F.col("rank") <= most).select("lang", "term", "n").toPandas()
    place = {language: i for i, language in enumerate(languages)}
    terms = {term: i for i, term in enumerate(frequent["term"].unique())}
    table = np.full((len(terms), len(languages)), 0.5)
    table[frequent["term"].map(terms), frequent["lang"].map(place)] += frequent["n"]
    logs = np.log(table / table.sum(axis=0)).astype(np.float32)
    return {term: logs[i] for term, i in terms.items()}


def train(docs: DataFrame, docs_per_language: int = 2000, terms_per_language: int = 20_000) -> LanguageModel:
    """Fit on rows with a text and a ``lang``.

    At most ``docs_per_language`` documents of each language are read, chosen
    by a hash of ``doc_id``; the model keeps ``terms_per_language`` words and
    as many n-grams for each.  Without labelled rows the model knows no
    language and every prediction is ``und``.
    """
    labelled = docs.where("text IS NOT NULL AND lang IS NOT NULL")
    totals = labelled.groupBy("lang").agg(F.count("*").alias("total"))
    part = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    # About twice the rows wanted of each language go on to be ranked, however many there are.
    drawn = labelled.join(F.broadcast(totals), "lang").where(part * F.col("total") <= 2 * docs_per_language)
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    ranked = drawn.select("doc_id", "lang").distinct().withColumn("rank", F.row_number().over(order))
    # At most docs_per_language rows of two short columns for each language.
    ids = F.broadcast(ranked.where(F.col("rank") <= docs_per_language).drop("rank"))
    words = F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0))).alias("term")
    counts = labelled.join(ids, ["doc_id", "lang"]).select("lang", words).groupBy("lang", "term").agg(F.count("*").alias("n"))
    counts = counts.persist()
    languages = sorted(r[0] for r in counts.select("lang").distinct().collect())
    marked = F.concat(F.lit("^"), "term", F.lit("$"))

    def grams(n: int):
        places = F.sequence(F.lit(1), F.length(marked) - n + 1)
        return F.when(F.length(marked) >= n, F.transform(places, lambda i: F.substring(marked, i, F.lit(n)))).otherwise(F.array())

    every = F.explode(F.concat(*(grams(n) for n in range(1, LONGEST + 1)))).alias("term")
    parts = counts.select("lang", "n", every).groupBy("lang", "term").agg(F.sum("n").alias("n"))
    model = LanguageModel(
        languages,
        _frequencies(counts, languages, terms_per_language),
        _frequencies(parts, languages, terms_per_language),
    )
    counts.unpersist()
    return model


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The language of every whole text.

    Columns: ``doc_id``, ``lang_pred`` and ``score`` (the share of the
    winner among all languages, 0 to 1).  A text that is null or has no
    letter gets ``und`` and score 0; equal scores go to the first language
    by name.
    """
    columns = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    id_type = columns.schema["doc_id"].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        table = ChunkTable(known.chunks, len(known.languages) + 1)
        for batch in slices(batches, "text"):
            names, scores = [], []
            for rows in table.rows([t.encode().split() for t in batch.column("text").to_pylist()]):
                total = rows.sum(axis=0, dtype=np.float64)
                if not known.languages or not total[-1]:
                    names.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                best = int(total[:-1].argmax())
                names.append(known.languages[best])
                scores.append(float(1 / np.exp(total[:-1] - total[best]).sum()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                ["doc_id", "lang_pred", "score"],
            )

    return columns.mapInArrow(run, f"doc_id {id_type}, lang_pred string, score double")
