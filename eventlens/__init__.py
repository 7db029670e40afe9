"""eventlens: event-time analytics on user behaviour, built on Spark DataFrames.

Every analysis is a plain function from DataFrames to a DataFrame, so Catalyst
sees one declarative plan per job and can push filters into the Parquet scan,
prune columns and pick the physical join and aggregation strategies.

Layout:

- ``eventlens.sources``: table schemas, readers and validated ingestion.
- ``eventlens.functions``: column expressions (event time, URL filters, reports).
- ``eventlens.operators``: reusable building blocks (sliding and tumbling counts,
  top-N, click quota, sequence detectors, running watermarks, reconciliation).
- ``eventlens.plans``: the analytics jobs, each as a DataFrame function plus a
  runner taking ``(spark, tables_dir)``.
- ``eventlens.streaming``: the same jobs as Structured Streaming queries.
"""

__version__ = "0.1.0"
