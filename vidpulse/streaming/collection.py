"""Run the collection job continuously over landed API responses.

The fetcher lands each sync as one JSON-lines file (whole syncs, never split). Every
micro-batch is applied as one collection run, so the tables in ``out`` are complete after
each batch (see ``sources.collected``). A batch that is replayed after a restart, or a sync
that lands again, adds nothing: syncs applied earlier are left out. Rows remember what their
values come from, so batches may also come in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from vidpulse import schemas
from vidpulse.plans.common import Tables
from vidpulse.plans.ingest import given_tables, staged_once
from vidpulse.sources import collected


def start_collection(spark: SparkSession, landing: str, root: str, out: str, checkpoint: str,
                     available_now: bool = True, processing_time: str | None = None,
                     max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Stream landed responses (JSON lines, declared schema) from ``landing`` into the tables in ``out``.

    ``root`` holds the tables as they were before the first batch; they are copied to ``out`` once.
    ``available_now`` applies what has landed and stops (on-demand runs);
    otherwise the job runs every ``processing_time`` (the collection period).
    """
    def apply(batch: DataFrame, epoch_id: int) -> None:
        given = given_tables(Tables(batch.sparkSession, root))
        collected.copy_given(batch.sparkSession, given, out)
        collected.add_run(batch.sparkSession, given, out, staged_once(batch))

    reader = spark.readStream.schema(schemas.API_RESPONSES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = reader.json(landing).writeStream.option("checkpointLocation", checkpoint).foreachBatch(apply)
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime=processing_time or "6 hours")
    return writer.start()


def sync_report(spark: SparkSession, out: str) -> DataFrame:
    """One outcome row per sync applied so far (a sync landed twice reports once)."""
    return collected.outcomes(spark, out).select("sync_id", "channel_id", "outcome", "videos_saved")
