"""rillflow: keyed event-log analytics on Apache Spark.

The library treats a log (topic, partition, offset, timestamp, key, value) as a
DataFrame and offers the usual stream-processing building blocks over it:
decoding, filtering and routing, changelog tables, as-of and interval joins,
event-time windows with late-data handling, top-k boards per key, device-state
merging, text enrichment, and queries over materialized state.  The same
operators run over stored tables (batch) and over Structured Streaming sources.
"""

__all__ = ["session"]
