"""Continuous click ingest with Structured Streaming.

Raw click files land in a folder as they arrive (rows up to several days
late). The stream parses and labels each micro-batch with the same rules as
the daily loads (show-creation, listing-studio and navigation clicks, tagged
by ``source``), recovers users from the static session table and appends to
one table partitioned by session day, so a late row lands in its own day.

Progress is kept in a checkpoint folder and the Parquet file sink commits each
micro-batch through its metadata log, so a stopped or failed query restarts
from the last committed batch without losing or doubling rows. Every step is
stateless (a stream-static join and projections), so no state store grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sellerlens.plans.clicks import UNION_COLUMNS, label_clicks
from sellerlens.sources.schemas import SCHEMAS
from sellerlens.sources.sinks import read_partitioned


def click_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landing folder of raw click files as a stream, oldest files first."""
    reader = spark.readStream.schema(SCHEMAS["clickstream"]).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def start_click_ingest(spark: SparkSession, source: str, sessions: DataFrame, target: str, checkpoint: str,
                       site_id: int = 0, max_files_per_trigger: int | None = None,
                       available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start the ingest query; returns the running query.

    ``available_now`` processes everything that has landed (in several
    micro-batches) and stops, which suits a scheduled run; otherwise the
    query polls every ``processing_time``.
    """
    labelled = label_clicks(click_stream(spark, source, max_files_per_trigger), sessions, None, site_id)
    writer = (labelled.writeStream.format("parquet").outputMode("append").partitionBy("dt")
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 minute")
    return writer.start(target)


def ingested_clicks(spark: SparkSession, target: str) -> DataFrame:
    """The ingest table as committed so far (only files the sink's log has committed)."""
    schema = label_clicks_schema(spark)
    return read_partitioned(spark, target, schema).select(*UNION_COLUMNS)


def label_clicks_schema(spark: SparkSession):
    """Schema of the ingest table, derived from the labelling plan without running it."""
    empty_clicks = spark.createDataFrame([], SCHEMAS["clickstream"])
    empty_sessions = spark.createDataFrame([], SCHEMAS["sessions"])
    return label_clicks(empty_clicks, empty_sessions, None).schema


def run_click_ingest(spark: SparkSession, source: str, sessions: DataFrame, target: str, checkpoint: str,
                     site_id: int = 0, max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every landed file (restarting from the checkpoint) and return the table."""
    q = start_click_ingest(spark, source, sessions, target, checkpoint, site_id, max_files_per_trigger)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return ingested_clicks(spark, target)
