"""Generate a synthetic table store: providers and claims from a seed, keys checked, then written."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimscope.operators import synth
from claimscope.sources.store import load_tables
from claimscope.sources.tables import table_path


def generate_and_load(
    spark: SparkSession,
    catalog: DataFrame | None,
    root: str,
    n_providers: int = 50,
    n_claims: int = 1000,
    seed: int = 42,
) -> DataFrame:
    """Generate providers and claims over ``catalog``, check both keys, write both to ``root``.

    ``catalog=None`` uses the built-in ten-group catalogue.  Returns
    ``(table_name, row_count)`` as counted in the stored tables.  Same parameters, same tables, on
    any layout; a rerun replaces the earlier tables.
    """
    catalog = catalog if catalog is not None else synth.default_drg_catalog(spark)
    providers = synth.generate_providers(spark, n_providers, seed)
    claims = synth.generate_claims(spark, providers, catalog, n_claims, seed, with_arrival=True)
    report = load_tables(spark, claims, providers, root)
    if not all(r["loaded"] for r in report.select("loaded").collect()):
        raise RuntimeError("generated tables repeat a primary key; nothing was written")
    names = ("providers", "claims")
    stored = [(name, spark.read.parquet(table_path(root, name)).count()) for name in names]
    return spark.createDataFrame(stored, report.select("table_name", "row_count").schema)
