"""Attaching provider attributes to claims.

The providers dimension grows with the data, so it is broadcast only after a
check proves it small: its row count, then the byte width of its projected
columns, both computed as parallel aggregates.  Beyond the bound
the join is left to a shuffle join, where adaptive execution splits the hot
provider's partition (skew join) instead of sending it to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest projected dimension that is broadcast: rows and total bytes.
BROADCAST_MAX_ROWS = 2_000_000
BROADCAST_MAX_BYTES = 64 * 1024 * 1024


def fits_in_broadcast(
    df: DataFrame,
    max_rows: int = BROADCAST_MAX_ROWS,
    max_bytes: int = BROADCAST_MAX_BYTES,
) -> bool:
    """True when ``df`` provably holds at most ``max_rows`` rows and ``max_bytes`` bytes.

    First a plain count, which on a Parquet scan is answered from file
    footers and otherwise runs as a parallel partial aggregate; only when
    the row bound holds are the row widths summed, again in parallel.
    Strings count their UTF-8 length plus 8 bytes, other columns 8 bytes,
    matching Spark's row layout closely enough to bound it.
    """
    if df.count() > max_rows:
        return False
    widths = [
        (F.coalesce(F.octet_length(F.col(f.name)), F.lit(0)) + 8)
        if f.dataType.typeName() == "string"
        else F.lit(8)
        for f in df.schema.fields
    ]
    row_bytes = sum(widths[1:], widths[0]) + 16 if widths else F.lit(16)
    size = df.agg(F.sum(row_bytes)).first()[0] or 0
    return size <= max_bytes


def provider_side(providers: DataFrame, columns: list[str], small: bool | None = None) -> DataFrame:
    """The projected providers side of a join, broadcast-hinted when proven small."""
    dim = providers.select("provider_id", *[c for c in columns if c != "provider_id"])
    if small is None:
        small = fits_in_broadcast(dim)
    return F.broadcast(dim) if small else dim


def attach_providers(
    claims: DataFrame,
    providers: DataFrame,
    columns: list[str],
    how: str = "inner",
    small: bool | None = None,
) -> DataFrame:
    """Claims joined on exact ``provider_id`` equality to the given provider columns.

    With the default inner join, claims whose provider_id is null or names no
    provider drop out.
    """
    return claims.join(provider_side(providers, columns, small), "provider_id", how)


def order_small(df: DataFrame, *order) -> DataFrame:
    """Sort a result whose size is bounded by a small domain (states, years, ...).

    The rows are gathered into one partition and sorted there, avoiding the
    sampling job of a range-partitioned global sort.  Use only when the row
    count cannot grow with the data.
    """
    return df.coalesce(1).sortWithinPartitions(*order)
