"""Structured Streaming jobs over claims arriving as files.

Every job reads the claims table location as a file stream with the
declared schema, keeps its progress in a checkpoint folder, and runs with
an ``availableNow`` trigger: it processes everything that has arrived, in
micro-batches, and stops.  Running it again with the same checkpoint picks
up only files that arrived since, so a stopped job resumes without losing
or double-counting rows, and scheduling it repeatedly keeps the outputs
current.

No watermark is set anywhere: claims can arrive many months after their
discharge year and must still count, so no group is ever closed.  The
price is state that grows with the number of distinct keys it tracks;
on a cluster, use the RocksDB state store provider
(``spark.sql.streaming.stateStore.providerClass``) so that state lives on
executor disk rather than in memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimscope.functions.measures import mean_money, rate_pct, readmission_rate, total_payments_m
from claimscope.functions.rounding import round_units
from claimscope.operators.joins import order_small, provider_side
from claimscope.operators.versions import latest_versions
from claimscope.schema import CLAIMS_SCHEMA


def stream_path(path: str) -> str:
    """A path the file stream source accepts whether ``path`` is one file or a folder.

    The stream source needs a folder or a glob; writing the last character
    as a one-letter class turns any path into a glob matching itself.
    """
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def read_claims_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Claims arriving under ``path`` as a stream, with the declared claims schema.

    A batch takes all files that have arrived, so a backlog uses the whole
    cluster; ``files_per_batch`` makes batches smaller.
    """
    reader = spark.readStream.schema(CLAIMS_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(stream_path(path))


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def _slot(table: str, batch_id: int) -> str:
    """The folder that a batch writes: two take turns."""
    return f"{table}/current_{batch_id % 2}"


def _last_slot(spark: SparkSession, table: str) -> str:
    """The newer of the two folders, told by the batch that wrote it."""
    both = spark.read.option("recursiveFileLookup", "true").schema("batch_id int").parquet(table)
    return _slot(table, both.agg(F.max("batch_id")).first()[0] or 0)


# Incremental load ---------------------------------------------------------------


def incremental_claims_load(
    spark: SparkSession, source: str, table: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Append newly arrived claims to ``table``, dropping resent copies; return the table.

    Copies share ``(claim_id, submitted_at)``, so that pair is the
    deduplication key; the state remembers every key seen, so a copy is
    dropped even when it arrives in a later batch.  Corrections carry a new
    ``submitted_at`` and are kept.  The Parquet file sink commits each
    batch exactly once through its own log.
    """
    stream = read_claims_stream(spark, source, files_per_batch).dropDuplicates(["claim_id", "submitted_at"])
    _run(stream.writeStream.format("parquet").option("path", table).outputMode("append"), checkpoint)
    return spark.read.schema(CLAIMS_SCHEMA).parquet(table)


# Live reports -----------------------------------------------------------------


def _write_in_turn(path: str):
    """Write each batch's whole result; readers use the folder that isn't being written."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(_slot(path, batch_id))

    return write


def _last_written(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(_last_slot(spark, path)).drop("batch_id")


def stream_yearly_trends(
    spark: SparkSession, source: str, out: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Keep the yearly trends report current as claims arrive, late records included."""
    stream = read_claims_stream(spark, source, files_per_batch)
    trends = stream.groupBy("discharge_year").agg(
        F.sum("total_discharges").alias("total_patients"),
        total_payments_m().alias("total_payments_M"),
        mean_money("avg_medicare_payment").alias("avg_medicare_payment"),
        readmission_rate().alias("readmit_rate_pct"),
    )
    _run(trends.writeStream.outputMode("complete").foreachBatch(_write_in_turn(out)), checkpoint)
    return order_small(_last_written(spark, out), F.col("discharge_year").asc_nulls_first())


# Live state reports from sums ------------------------------------------------------

VERSION = "sent long, provider_id string, discharges long, readmissions long, judged long, cents long, paid long"
CHANGE = "provider_id string, claims long, discharges long, readmissions long, judged long, cents long, paid long"
VERSION_COLUMNS = [c.split()[0] for c in VERSION.split(", ")]
SUMS = [c.split()[0] for c in CHANGE.split(", ")][1:]
SEEN = "state string, claim_id string, batch_id int"


def _amounts() -> list[Column]:
    """What a claims row adds to the sums behind the state report, besides its claim."""
    payment = F.col("avg_total_payments")
    return [
        F.col("total_discharges").alias("discharges"),
        F.coalesce("readmitted_30day", F.lit(0)).alias("readmissions"),
        F.col("readmitted_30day").isNotNull().cast("long").alias("judged"),
        F.coalesce((payment * 100).cast("long"), F.lit(0)).alias("cents"),
        payment.isNotNull().cast("long").alias("paid"),
    ]


def _summed(rows: DataFrame, key: str) -> DataFrame:
    return rows.groupBy(key).agg(*[F.sum(c).alias(c) for c in SUMS])


def state_report(by_state: DataFrame) -> DataFrame:
    """Readmission by state from sums per state."""
    readmissions = F.when(F.col("judged") > 0, F.col("readmissions"))
    report = by_state.where("claims > 0").select(
        "state",
        F.col("claims").alias("total_claims"),
        F.col("discharges").alias("total_patients"),
        readmissions.alias("total_readmissions"),
        rate_pct(readmissions, F.col("discharges")).alias("readmission_rate_pct"),
        (round_units(F.col("cents"), F.col("paid")).cast("double") / 100).alias("avg_payment"),
    )
    return order_small(report, F.col("readmission_rate_pct").desc_nulls_last(), F.col("state").asc_nulls_first())


def new_claims(batch: DataFrame, batch_id: int, seen: str) -> DataFrame:
    """The batch's claims that no earlier batch had in the same state, one row each.

    ``seen`` holds them in one folder per batch.  A retried batch writes its
    own folder again and compares with earlier ones only.
    """
    spark = batch.sparkSession
    found = batch.select("state", "claim_id", F.lit(batch_id).alias("batch_id"))
    if batch_id:
        found = found.union(spark.read.schema(SEEN).parquet(seen).where(F.col("batch_id") < batch_id))
    first = found.groupBy("state", "claim_id").agg(F.min("batch_id").alias("first")).where(F.col("first") == batch_id)
    own = f"{seen}/batch_id={batch_id}"
    first.drop("first").write.mode("overwrite").parquet(own)
    return spark.read.schema("state string, claim_id string").parquet(own)


def stream_state_readmission(
    spark: SparkSession,
    source: str,
    providers: DataFrame,
    out: str,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Keep the readmission-by-state report current as claims arrive; return it.

    Every batch adds its rows, and the claims not seen before, to small sums
    per state, so all columns of the report cover the same files.  The sums
    are in two folders by turns: a retried batch starts from the same ones,
    and readers always find a whole table.
    """
    dim = provider_side(providers, ["state"])
    rows = read_claims_stream(spark, source, files_per_batch).join(dim, "provider_id").select("state", "claim_id", *_amounts())
    sums, schema = f"{out}/sums", CHANGE.replace("provider_id", "state")

    def add(batch: DataFrame, batch_id: int) -> None:
        none = F.lit(0).cast("long")
        claims = new_claims(batch, batch_id, f"{out}/claims").select("state", F.lit(1).cast("long"), *[none] * len(SUMS[1:]))
        changes = batch.select("state", none.alias("claims"), *SUMS[1:]).union(claims)
        if batch_id:
            changes = changes.union(batch.sparkSession.read.schema(schema).parquet(_slot(sums, batch_id - 1)))
        _summed(changes, "state").withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(_slot(sums, batch_id))

    _run(rows.writeStream.foreachBatch(add), checkpoint)
    return state_report(spark.read.schema(schema).parquet(_last_slot(spark, sums)))


def replacing_versions(batch: DataFrame, batch_id: int, versions: str) -> DataFrame:
    """The batch's claims that are newer than in all earlier batches, each with the version it replaces.

    ``versions`` holds them in one folder per batch, so a claim's newest row
    there is its current version.  A retried batch writes its own folder
    again and compares with earlier ones only.
    """
    spark = batch.sparkSession
    rows = batch.select("claim_id", *VERSION_COLUMNS, F.lit(batch_id).alias("batch_id"))
    if batch_id:
        rows = rows.union(spark.read.schema(f"claim_id string, {VERSION}, batch_id int").parquet(versions).where(F.col("batch_id") < batch_id))
    version, earlier = F.struct(*VERSION_COLUMNS), F.when(F.col("batch_id") < batch_id, F.col("sent"))
    replaced = F.max_by(version, earlier) if batch_id else F.lit(None).cast(f"struct<{VERSION.replace(' ', ':').replace(',:', ',')}>")
    newest = rows.groupBy("claim_id").agg(F.max_by(version, "sent").alias("newest"), replaced.alias("replaced"))
    changed = newest.where(F.col("replaced").isNull() | (F.col("newest.sent") > F.col("replaced.sent"))).select("claim_id", "newest.*", "replaced")
    own = f"{versions}/batch_id={batch_id}"
    changed.write.mode("overwrite").parquet(own)
    return spark.read.schema(changed.schema).parquet(own)


def stream_current_state_report(
    spark: SparkSession,
    source: str,
    providers: DataFrame,
    out: str,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Keep readmission by state current while claims arrive, counting each claim's newest version only.

    Every batch adds the amounts of its newer versions to small per-provider
    sums and takes out those they replace, even if they belong to another
    provider; an older version that arrives late changes nothing.  The sums
    are in two folders by turns, so a retried batch starts from the same
    ones and readers always find a whole table.
    """
    rows = read_claims_stream(spark, source, files_per_batch).select(
        "claim_id", F.unix_micros("submitted_at").alias("sent"), "provider_id", *_amounts()
    )
    sums = f"{out}/sums"

    def add(batch: DataFrame, batch_id: int) -> None:
        versions = replacing_versions(batch, batch_id, f"{out}/versions")
        came = versions.select("provider_id", F.lit(1).cast("long").alias("claims"), *SUMS[1:])
        went = versions.where(F.col("replaced").isNotNull()).select("replaced.provider_id", F.lit(-1).cast("long"), *[-F.col(f"replaced.{c}") for c in SUMS[1:]])
        changes = came.union(went)
        if batch_id:
            changes = changes.union(batch.sparkSession.read.schema(CHANGE).parquet(_slot(sums, batch_id - 1)))
        _summed(changes, "provider_id").withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(_slot(sums, batch_id))

    _run(rows.writeStream.foreachBatch(add), checkpoint)
    current = spark.read.schema(CHANGE).parquet(_last_slot(spark, sums))
    return state_report(_summed(current.join(provider_side(providers, ["state"]), "provider_id"), "state"))


# Current versions ---------------------------------------------------------------


def stream_current_claims(
    spark: SparkSession, source: str, table: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Upsert arriving claims into a current-version table keyed by claim_id; return it.

    Each batch merges its rows with the last current table and keeps the
    newest row per claim, so arrival order does not matter and earlier
    changes are not read again.  Batches write to two folders in turn: the
    table that a batch reads stays whole until the next one is finished, and
    a retried batch starts from the same table.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*CLAIMS_SCHEMA.fieldNames())
        if batch_id:
            rows = rows.union(batch.sparkSession.read.schema(CLAIMS_SCHEMA).parquet(_slot(table, batch_id - 1)))
        latest_versions(rows).withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(_slot(table, batch_id))

    stream = read_claims_stream(spark, source, files_per_batch)
    _run(stream.writeStream.foreachBatch(merge), checkpoint)
    return spark.read.schema(CLAIMS_SCHEMA).parquet(_last_slot(spark, table))
