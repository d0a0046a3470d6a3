"""cinelake: a Spark-native film-catalogue pipeline.

Stored web pages are parsed into crawl records, landed as JSON documents in a
date-partitioned lake, cleaned into a typed film table, loaded incrementally
into three warehouse tables and searched. Every step is a lazy DataFrame
transformation; sinks and streams are thin wrappers over Spark's writers.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
