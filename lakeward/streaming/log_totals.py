"""Per-run audit totals kept current while log rows stream in, late and twice.

Copies are removed by a streaming de-duplication on log_id (state kept in
the query's checkpoint, no watermark: a late row must count however late it
is, so the state holds every log_id; use the RocksDB state store for large
logs).  Distinct files of success rows need a second de-duplication.  Both
feed one running aggregation per (workflow_run_id, processed_at) whose
changed rows each micro-batch writes to its own folder; the current totals
are the latest row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward import schemas
from lakeward.operators.audit import run_outcomes_from_totals, run_state
from lakeward.streaming.staging import stage, staged

TOTALS_SCHEMA = ("workflow_run_id string, processed_at timestamp, succeeded bigint, "
                 "failed bigint, skipped bigint, files bigint, bytes bigint")


def running_totals(log_stream: DataFrame) -> DataFrame:
    """Streaming totals per run key from a stream of log rows."""
    rows = log_stream.dropDuplicates(["log_id"])
    status = F.col("status")
    zero = F.lit(0).cast("long")
    counted = rows.select(
        "workflow_run_id", "processed_at",
        (status == "success").cast("long").alias("succeeded"),
        (status == "failed").cast("long").alias("failed"),
        (status == "skipped").cast("long").alias("skipped"),
        zero.alias("files"),
        F.when(status == "success", F.col("size_bytes")).otherwise(zero).alias("bytes"))
    files = (rows.filter((status == "success") & F.col("file_id").isNotNull())
             .dropDuplicates(["workflow_run_id", "processed_at", "file_id"])
             .select("workflow_run_id", "processed_at", zero.alias("succeeded"),
                     zero.alias("failed"), zero.alias("skipped"),
                     F.lit(1).cast("long").alias("files"), zero.alias("bytes")))
    return (counted.unionByName(files).groupBy("workflow_run_id", "processed_at")
            .agg(*[F.coalesce(F.sum(c), zero).alias(c)
                   for c in ("succeeded", "failed", "skipped", "files", "bytes")]))


def start_log_run_totals(spark: SparkSession, log_source: str, totals_path: str,
                         checkpoint: str, files_per_trigger: int = 1, available_now: bool = True):
    """Start the streaming query; returns the ``StreamingQuery``."""
    stream = (spark.readStream.schema(schemas.INGESTION_LOG)
              .option("maxFilesPerTrigger", files_per_trigger).parquet(log_source))

    def write(batch: DataFrame, batch_id: int) -> None:
        stage(batch, totals_path, batch_id)

    writer = (running_totals(stream).writeStream.outputMode("update").foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_totals(spark: SparkSession, totals_path: str) -> DataFrame:
    """The latest totals row of every run key."""
    rows = staged(spark, totals_path, TOTALS_SCHEMA)
    latest = rows.groupBy("workflow_run_id", "processed_at").agg(
        F.max_by(F.struct("succeeded", "failed", "skipped", "files", "bytes"), "batch")
        .alias("t"))
    return latest.select("workflow_run_id", "processed_at", "t.*")


def run_totals_view(spark: SparkSession, totals_path: str, runs: DataFrame,
                    candidates: DataFrame) -> DataFrame:
    """Per run: state and audit totals as kept by the stream."""
    return run_outcomes_from_totals(run_state(runs, candidates),
                                    current_totals(spark, totals_path))
