"""Event-impact analytics on Spark.

Turns a city's raw incident log and its feeds of upcoming events into
forecasts of traffic delay, ranked chokepoints and officer deployment plans,
and replays history to measure how well the plans would have worked.

Sub-packages:
    functions  column expressions (text cleaning, parsing, geometry, hashing)
    sources    readers for the raw tables and their required and optional columns
    operators  DataFrame -> DataFrame building blocks (ingest, features,
               range joins, targets, analog search, ranking, allocation ...)
    plans      composite jobs built from operators (replay, lift,
               walk-forward, upload forecasts, ledgers, feed refresh)
    streaming  Structured Streaming versions of ingest, dedup and refresh
"""

__all__ = ["config"]
