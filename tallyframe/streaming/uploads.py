"""Watching the live feed and the uploaded files together.

Stations send readings to the feed and later upload them as files. A reading
whose file has not landed within a day of its first message is reported once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyframe.operators.feed import COPY_KEY
from tallyframe.operators.ingest import parse_readings
from tallyframe.sources.logs import lines_of_files, matching_path

LANDED_FILES = "path string, landed_at timestamp, content string"
OVERDUE = "station_id long, sequence_number long, time_since_epoch long, arrived_at timestamp"


def read_landed_files_stream(spark: SparkSession, path: str) -> DataFrame:
    """Stream the table of landed files, one row for each file with its whole text."""
    return spark.readStream.schema(LANDED_FILES).parquet(path)


def start_overdue_uploads(messages: DataFrame, files: DataFrame, output_path: str, checkpoint: str,
                          wait: str = "24 hours", directory: str = "landing/",
                          trigger: dict | None = None) -> StreamingQuery:
    """Append each feed reading that no file has brought ``wait`` after its first message.

    ``files`` are rows of :func:`read_landed_files_stream`. The clock is the slower
    of the two streams', so a reading is judged only when all files up to its
    deadline were read. A message is in order when within ``wait`` of it a file
    brought its reading or an earlier message did, which then counts instead. An outer
    join of the streams lets through what has neither, once its time is over.
    """
    sent = parse_readings(messages, ",", keep=["feed_offset", "arrived_at"]).select(
        *COPY_KEY, "feed_offset", "arrived_at").withWatermark("arrived_at", "0 seconds")
    landed = files.where(matching_path(F.col("path"), directory))
    # The time travels with the text, because only path and lines come out of a file.
    lines = lines_of_files(landed.select(F.struct("path", "landed_at").alias("path"), "content"), "content")
    uploaded = parse_readings(lines, " ", keep=["path"]).select(
        *COPY_KEY, F.lit(None).cast("bigint").alias("feed_offset"), F.col("path.landed_at").alias("arrived_at")
    ).withWatermark("arrived_at", "0 seconds")
    known = uploaded.unionByName(sent).toDF(*(f"known_{c}" for c in sent.columns))
    within = F.expr(f"interval {wait}")
    overdue = sent.join(
        known, [*(F.col(c) == F.col(f"known_{c}") for c in COPY_KEY),
                F.col("known_arrived_at") >= F.col("arrived_at") - within,
                F.col("known_arrived_at") <= F.col("arrived_at") + within,
                F.col("known_feed_offset").isNull() | (F.col("known_feed_offset") < F.col("feed_offset"))],
        "left").where("known_station_id is null").select(*COPY_KEY, "arrived_at")
    return (overdue.writeStream.format("parquet").outputMode("append").option("path", output_path)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "1 minute"})).start())
