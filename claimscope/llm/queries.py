"""The training-data operators applied to a folder of tables with their production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimscope.llm import (
    alignment,
    bpe,
    collocations,
    language,
    licences,
    near_duplicates,
    packing,
    quality,
    secrets,
    sharding,
    toxicity,
    url_filter,
    vectors,
)
from claimscope.llm.staging import staged


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of all documents packed into sequences of 2,048 ids, with a checksum of each piece."""
    pieces = packing.pack(table(spark, folder, "documents"), tokenizer("word_bpe_49k.json"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements, failure bits and the verdict of the current policy for every document."""
    ledger = quality.rule_ledger(table(spark, folder, "documents").select("doc_id", "text"))
    return ledger.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        quality.fails("base").alias("base_failed"),
        (~quality.fails("v1")).alias("kept"),
        "failures",
    )


def round_trip_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-pair ids of every document and the text decoded from them, as digests."""
    coded = bpe.encode_and_decode(table(spark, folder, "documents"), tokenizer("byte_bpe_50k.json"))
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of documents whose four-word shingles overlap by 80% or more."""
    found = near_duplicates.near_duplicates(table(spark, folder, "documents"), width=4, threshold=0.8)
    return found.select("doc_id", "n_shingles", "component_id", "kept")


def scan_licences(spark: SparkSession, folder: str) -> DataFrame:
    """The licence notices stated in every document."""
    return licences.scan(table(spark, folder, "documents"))


def learnable(remainder: int, folds: int):
    """Rows outside the held-out fold: CRC-32 of the id's digits, modulo ``folds``, is not ``remainder``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds != remainder


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from labels outside the held-out quarter."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    model = toxicity.train(docs, labels.where(learnable(2, 4)))
    return toxicity.score(docs, model).select(
        "doc_id",
        F.coalesce(~learnable(2, 4), F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
    )


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from those outside the held-out fifth."""
    docs = table(spark, folder, "documents")
    model = language.train(docs.where(learnable(0, 5)))
    held_out = F.coalesce(~learnable(0, 5), F.lit(False)).alias("held_out")
    return language.identify(docs, model).select("doc_id", held_out, "lang_pred", "score")


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and classes of embeddings of one label with a cosine of 0.98 or more."""
    return vectors.near_duplicates(table(spark, folder, "embeddings"), cosine=0.98)


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its place among 64 shards."""
    return sharding.place(table(spark, folder, "documents"), [f"shard-{i:03d}" for i in range(64)])


URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def filter_urls(spark: SparkSession, folder: str) -> DataFrame:
    """A verdict for every page's URL.

    The number in a page's path is the id of the document made from it;
    pages of documents labelled toxic or of low quality are unwanted.
    """
    pages, labels = table(spark, folder, "pages"), table(spark, folder, "labels")
    number = F.regexp_extract(url_filter.path_of(F.col("url")), r"/(\d{1,18})", 1)
    unwanted = ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("unwanted")
    labelled = pages.select("url", number.try_cast("bigint").alias("doc_id"))
    rules = url_filter.mine(labelled.join(labels.select("doc_id", unwanted), "doc_id"))
    return url_filter.judge(pages, URL_RULES, rules)


def mine_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest collocations of every language."""
    return collocations.collocations(table(spark, folder, "documents"), least=100, top=2000)


def align_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a sentence-piece vocabulary line up in every document.

    ``n_best`` counts the links that are the commonest of their second id in
    the whole corpus, ``count_sum`` adds up how common each link is there.
    """
    files = tokenizer("byte_bpe_50k.json"), tokenizer("piece_bpe_32k.model")
    groups = alignment.token_groups(table(spark, folder, "documents"), *files)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    aligned = staged(groups.select("doc_id", "n_a", "n_b", "n_groups", digest, "pairs"), "aligned")
    weighed = alignment.weigh_links(aligned, alignment.pair_counts(aligned))
    return weighed.select(
        "doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum", "groups_sha256"
    )


def find_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document, by pattern and by their likeness to those found by pattern."""
    found = secrets.scan(table(spark, folder, "documents"))

    def number(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    by_pattern = F.filter("spans", lambda s: s["kind"] != secrets.LIKELY)
    digest = F.sha2(listed(by_pattern), 256).alias("base_sha256")
    return found.select("doc_id", *map(number, secrets.KINDS), digest, listed(F.col("spans")).alias("spans"))
