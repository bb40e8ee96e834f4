"""keywatch: keyword-based threat tagging of web text on Apache Spark.

The package turns fetched listing payloads and article pages into raw post
records, cleans and upserts them into a posts table, tags every post against
a configurable keyword lexicon (in batch or with Structured Streaming) and
reports daily threat counts, daily threat ratios and the newest hit per
category. Every step is a DataFrame -> DataFrame function; I/O sits at the
edges in :mod:`keywatch.sources` and :mod:`keywatch.streaming`.
"""

__version__ = "0.1.0"
