"""Layered, incremental ETL for sensor readings on stock Spark.

Raw landing files move through a typed raw table (bronze), a cleaned,
deduplicated table (silver) and an enriched table (gold) to aggregate
reports.  Every step is a plain function from DataFrame to DataFrame or a
job that reads and writes partitioned Parquet tables, so Catalyst plans
the whole flow and nothing passes through the Spark driver.
"""

from lakelayer.session import configure_session, workspace_root

__all__ = ["configure_session", "workspace_root"]
