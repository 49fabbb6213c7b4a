"""logtide: log-monitoring analytics on Spark.

Raw service log lines and JSON events from a monitoring topic are parsed, typed,
enriched with metrics, scored for anomalies and written to a hot query tier and a
partitioned Parquet archive.  Dashboards and reports are DataFrame jobs over
those tiers.  Every operator is a ``DataFrame -> DataFrame`` function that
works on batch and streaming input alike unless it says otherwise.
"""

__version__ = "0.1.0"
