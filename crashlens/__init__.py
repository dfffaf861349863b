"""Spark-native analytics for road-crash record extracts.

The package loads raw crash-record tables (crashes, units, persons, charges,
damages, licence endorsements and restrictions), answers the standard crash
questions about fatalities, casualties, demographics, alcohol, damage and
speeding, and adds data-quality, trend, rate, streaming, text, graph and model
jobs over the same tables.  Every job is a lazy DataFrame plan: Catalyst
chooses the physical strategy and the work runs on the executors.

Sub-packages:

* ``sources``   - typed table readers (Parquet or CSV), CSV readers and sinks.
* ``functions`` - reusable column expressions (text normalisation, codes, bands).
* ``operators`` - generic DataFrame operators (ranking, membership joins,
  version merges, quantiles, connected components, near-duplicate search).
* ``plans``     - the analyses themselves, each a function of DataFrames plus a
  ``*_job(spark, root)`` wrapper that reads the tables under ``root``.
* ``streaming`` - Structured Streaming jobs over arriving report files.
"""

__all__ = ["schemas", "session"]
