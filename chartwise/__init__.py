"""Spark-native analytics for weekly music charts.

The package turns landed chart files and track/artist metadata into clean
Parquet tables and answers ranking, share, concentration, audio-profile,
similarity, seasonality and lifecycle questions with DataFrame operators.

Layout:

- ``sources``   declared schemas and readers/writers for landed and curated tables
- ``functions`` column expressions (genre families, release eras, projections, ...)
- ``operators`` ``DataFrame -> DataFrame`` building blocks, composable with
  ``DataFrame.transform``
- ``plans``     runnable jobs taking ``(spark, root)``: read tables under ``root``,
  compose operators, return (and where stated, write) a DataFrame
- ``streaming`` incremental ingest of landed files with Structured Streaming
"""

__all__ = ["operators", "functions", "sources", "plans", "streaming", "session"]
