"""courtside: basketball play-by-play analytics on Spark.

Raw game events arrive as JSON records on a topic. This package decodes and
validates them, stores one parent row per event plus typed detail rows, and
computes box scores, leaders, team and season reports, feed-quality checks and
live views, all as DataFrame jobs that Catalyst plans and Spark distributes.

Subpackages:
    sources    readers and writers for the stored tables, the raw topic and JDBC
    functions  column expressions: scoring rules, typed JSON fields, percentages
    operators  DataFrame -> DataFrame transformations (the query logic)
    plans      end-to-end batch jobs that read, compute and write tables
    streaming  Structured Streaming versions of ingest and the live views
"""

__version__ = "0.1.0"
