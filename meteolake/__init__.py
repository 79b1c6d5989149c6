"""Distributed weather-readings analytics on Spark.

The package turns lookup requests and service replies into typed readings,
lands them as JSON Lines, reads landing areas under a declared schema and
builds the reports a weather team needs: distinct readings, monthly peaks,
overall, daily and per-location summaries, quality checks and the combined
final dataset. Results go to files or relational tables, in batch or
incrementally with Structured Streaming.

Every operator is a plain function from DataFrame to DataFrame, so they chain
with ``df.transform``; the caller owns the session, the paths and the
credentials.
"""

__version__ = "0.1.0"
