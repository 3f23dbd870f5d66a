"""Landing every topic record, rejected ones included, in a raw table.

The raw table keeps each record's bytes and position for audit and replay.
It is written with Spark's file sink, whose commit log makes the output
exactly-once: a restart from the checkpoint neither loses nor repeats a
record, and readers only see committed files.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskline.functions.timeutil import utc_date

LANDED_COLUMNS = ("topic", "partition", "offset", "timestamp", "value", "landed_date")


def landed_records(records: DataFrame) -> DataFrame:
    """Records as landed: bytes unchanged, position and broker time copied, UTC landing date."""
    return records.select(
        "topic", "partition", "offset", "timestamp", "value", utc_date(F.col("timestamp")).alias("landed_date")
    )


def start_landing(records: DataFrame, path: str, checkpoint: str,
                  trigger: Mapping[str, object] | None = None) -> StreamingQuery:
    """Append every record to the landing table, partitioned by landing date."""
    writer = (
        landed_records(records)
        .writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .partitionBy("landed_date")
        .outputMode("append")
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
