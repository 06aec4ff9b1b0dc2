"""Stream-to-table building blocks on Spark DataFrames.

The package turns message logs, text lines and JSON records into word counts,
typed rows, change-feed mirrors, wide-column cells and consumer progress. Every
operator is a ``DataFrame -> DataFrame`` function built from Spark's own
expressions, so the same definition runs on a table (with a ``batch_id`` column
as the batch scope) and inside ``foreachBatch`` of a Structured Streaming query.

Sub-packages:

* ``functions``  - column expressions (trimming, splitting, integer and byte codecs, JSON checks)
* ``sources``    - table and stream readers for the feeds
* ``operators``  - the relational operators (tokens, counts, decoding, latest-per-key, cells, progress)
* ``streaming``  - micro-batch runner, sinks, restartable jobs
* ``plans``      - complete jobs that read the feed tables and return a result DataFrame
"""

__version__ = "0.1.0"
