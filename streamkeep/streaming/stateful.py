"""Word counts per event-time window, kept in Spark's state store.

``EventWindowWordCount`` uses ``withWatermark`` and a windowed aggregate: a window's counts are given up once
the watermark passes its end, and input later than that is dropped. The state lies in the query's checkpoint,
so a restart continues from the last committed micro-batch.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streamkeep.functions.text import split_spaces, trim_controls
from streamkeep.operators.ordering import latest_per_key
from streamkeep.schemas import flat_schema
from streamkeep.streaming.batches import init_epochs, read_epochs, start_batches, write_epoch

WINDOW_COUNT_SCHEMA = flat_schema("window_start TIMESTAMP, word STRING, count BIGINT, epoch_id BIGINT")


def _words(messages: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    payload = trim_controls(F.col("value").cast("string"))
    return messages.select(*keep, F.explode(split_spaces(payload)).alias("word"))


@dataclass
class EventWindowWordCount:
    """Word counts per event-time window of ``log_time`` behind a watermark.

    The watermark is taken over every message (null values included) before the payloads
    are split, and Spark drops a message whose window ends at or before the watermark of
    the previous micro-batch. Updated counts are written per micro-batch; the last
    written count of a window is its final one once the watermark passes its end.
    """

    spark: SparkSession
    messages: DataFrame
    root: str
    window_seconds: int = 60
    delay_seconds: int = 600

    def run(self, trigger: dict | None = None) -> None:
        """Run until the source is drained (or, with a processing-time trigger, until stopped)."""
        self.start(trigger).awaitTermination()

    def start(self, trigger: dict | None = None) -> StreamingQuery:
        out = f"{self.root}/windows"
        init_epochs(self.spark, out, WINDOW_COUNT_SCHEMA)
        watermarked = self.messages.withWatermark("log_time", f"{self.delay_seconds} seconds")
        words = _words(watermarked, ("log_time",))
        counts = words.groupBy(F.window("log_time", f"{self.window_seconds} seconds"), "word").agg(
            F.count(F.lit(1)).alias("count")
        )
        rows = counts.select(F.col("window.start").alias("window_start"), "word", "count")

        def handle(df: DataFrame, epoch_id: int) -> None:
            write_epoch(df.withColumn("epoch_id", F.lit(epoch_id).cast("bigint")), out, epoch_id)

        return start_batches(rows, handle, f"{self.root}/checkpoint", trigger=trigger, output_mode="update")

    def counts(self) -> DataFrame:
        written = read_epochs(self.spark, f"{self.root}/windows", WINDOW_COUNT_SCHEMA)
        latest = latest_per_key(written, ["window_start", "word"], [F.col("epoch_id").desc()])
        return latest.select("window_start", "word", "count")
