"""Consistent sharding through a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a table whose
size is prime.  Shards take turns, each claiming its next free slot, until
the table is full.  Shares differ by one slot at most, and adding or removing a
shard moves little more than that shard's share.  A row's place is one
look-up of its key's hash.
"""

from __future__ import annotations

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLOTS = 65537


def lookup_table(shards: list[str], slots: int = SLOTS) -> list[int]:
    """The number of the shard that owns each slot; ``slots`` is prime and exceeds the shards."""
    if not shards or len(shards) >= slots or len(set(shards)) < len(shards):
        raise ValueError("needs distinct shard names, fewer than slots")
    place = [xxhash.xxh3_64_intdigest(s, seed=1) % slots for s in shards]
    step = [xxhash.xxh3_64_intdigest(s, seed=2) % (slots - 1) + 1 for s in shards]
    table, free = [-1] * slots, slots
    while free:
        for shard in range(len(shards)):
            while table[place[shard]] >= 0:
                place[shard] = (place[shard] + step[shard]) % slots
            table[place[shard]] = shard
            free -= 1
            if not free:
                break
    return table


def place(rows: DataFrame, shards: list[str], key: str = "doc_id", spread: str = "text", slots: int = SLOTS) -> DataFrame:
    """Add ``slot`` and ``shard`` to every row.

    Rows with the same ``key`` share a shard.  Rows without a key are placed
    by ``spread``, so that they do not pile up in one.  Columns of ``rows``
    named ``slot`` or ``shard`` are replaced.
    """
    table = rows.sparkSession.createDataFrame(list(enumerate(lookup_table(shards, slots))), "slot int, number int")
    names = F.element_at(F.array(*map(F.lit, shards)), F.col("number") + 1)
    hashed = F.when(F.col(key).isNull(), F.xxhash64(spread)).otherwise(F.xxhash64(key))
    placed = rows.drop("shard").withColumn("slot", F.pmod(hashed, F.lit(slots)).cast("int"))
    # The table has ``slots`` rows, whatever the size of the data.
    return placed.join(F.broadcast(table.select("slot", names.alias("shard"))), "slot")
