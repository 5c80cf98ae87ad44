"""The corpus pipeline: documents in, packed training sequences out.

Each stage takes (spark, docs, folder) and returns a DataFrame; ``folder``
holds the labelled tables that the toxicity stage learns from.  ``run``
writes every stage as Parquet and reads it back, so a stage starts from a
finished table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimscope.llm import near_duplicates, packing, quality, toxicity
from claimscope.llm.queries import table, tokenizer
from claimscope.llm.staging import staged

TOXIC = 0.3


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the current quality policy."""
    return quality.passing(docs, "v1")


def not_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents scored below the toxicity threshold."""
    model = toxicity.train(table(spark, folder, "documents"), table(spark, folder, "labels"))
    return toxicity.without_toxic(docs, model, TOXIC)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group whose five-word shingles overlap by 80% or more."""
    return near_duplicates.deduplicated(docs, width=5, threshold=0.8)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training sequences of 2,048 ids."""
    return packing.sequences(packing.pack(docs, tokenizer("word_bpe_49k.json")))


STAGES = [
    ("quality rules", good_quality),
    ("toxicity", not_toxic),
    ("near-duplicates", without_near_duplicates),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
