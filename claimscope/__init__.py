"""claimscope: hospital billing and readmission analytics on Spark.

Reports, dashboard datasets, headline findings, data-quality checks,
synthetic data generation, BI exports and streaming ingestion over a
claims fact table and a providers dimension, written as DataFrame plans
so they run unchanged from a laptop to a large cluster.
"""

__version__ = "0.1.0"
