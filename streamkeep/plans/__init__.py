"""Complete jobs: each reads the feed tables from a folder and returns its result DataFrame.

Every job has the signature ``job(spark, tables_dir) -> DataFrame``; ``tables_dir`` holds
one Parquet table per feed (``topic_log.parquet``, ``text_lines.parquet`` and so on).
Jobs that stream, upsert or checkpoint write under the session's shared folder
(``spark.checkpoint.dir``), each run in a folder of its own.
"""
