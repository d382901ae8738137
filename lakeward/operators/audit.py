"""The append-only ingestion log: de-duplication, recency, histories, run totals.

Some log rows are stored twice (same log_id).  Queries that must count a row
once remove copies with a grouping on log_id, which Spark combines map-side,
or use aggregates that copies cannot change (max, distinct counts).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeward import config
from lakeward.operators.numbering import rank_and_previous

LOG_COLUMNS = ["log_id", "file_id", "entity_id", "file_name", "bucket_name", "object_key",
               "processed_at", "source", "status", "message", "size_bytes", "checksum_sha256",
               "workflow_run_id", "created_at"]


def dedupe_ingestion_log(log: DataFrame) -> DataFrame:
    """One row per log_id with the number of stored copies."""
    others = [c for c in LOG_COLUMNS if c != "log_id"]
    return (log.groupBy("log_id")
            .agg(*[F.first(c, ignorenulls=False).alias(c) for c in others],
                 F.count(F.lit(1)).cast("int").alias("copies"))
            .select(*LOG_COLUMNS, "copies"))


def distinct_log(log: DataFrame) -> DataFrame:
    """The log with copies removed (one row per log_id)."""
    return log.dropDuplicates(["log_id"])


def top_distinct(df: DataFrame, key: str, k: int) -> DataFrame:
    """The rows of the k largest distinct ``key`` values, one row per value.

    Takes the largest K rows with a per-partition top-K (no full sort),
    doubling K until those rows hold k distinct values or cover the table,
    so copies of a value never push other values out of the result.
    """
    take = k
    while True:
        head = df.orderBy(F.col(key).desc()).limit(take)
        found = head.select(key).distinct().count()
        if found >= k or head.count() < take:
            break
        take *= 2
    return (df.orderBy(F.col(key).desc()).limit(take).dropDuplicates([key])
            .orderBy(F.col(key).desc()).limit(k))


def latest_log_entries(log: DataFrame, k: int = 15) -> DataFrame:
    """The k newest audit rows by log_id, copies counted once."""
    cols = ["log_id", "entity_id", "bucket_name", "file_name", "status", "processed_at",
            "workflow_run_id"]
    return top_distinct(log.select(*cols), "log_id", k)


# Width of the time slices one window partition of a file's history covers.
HISTORY_SPAN_MICROS = 24 * 3600 * 1_000_000


def file_history(log: DataFrame) -> DataFrame:
    """Every file's audit trail in order, with checksum changes between events.

    A file's events are numbered and compared with their predecessor day by
    day: each (file, day) is one window partition, and the last checksum of
    each day is carried to the next through a small per-day table, so even a
    file holding a large share of the log is spread over many tasks.
    """
    rows = distinct_log(log).select("log_id", "bucket_name", "object_key", "status",
                                    "processed_at", "checksum_sha256")
    rows = rows.withColumn("_t", F.unix_micros("processed_at"))
    ranked = rank_and_previous(rows, ["bucket_name", "object_key"], ["_t", "log_id"],
                               "checksum_sha256", "seq", "prev_checksum",
                               HISTORY_SPAN_MICROS)
    return (ranked.withColumn("seq", F.col("seq").cast("int"))
            .withColumn("changed", F.when(F.col("seq") == 1, F.lit(False))
                        .otherwise(~F.col("checksum_sha256").eqNullSafe(F.col("prev_checksum"))))
            .select("log_id", "bucket_name", "object_key", "seq", "status", "processed_at",
                    "prev_checksum", "changed"))


def latest_status_per_file(log: DataFrame, files: DataFrame) -> DataFrame:
    """The newest audit outcome of every catalogued file (by time, then log_id)."""
    per_file = (log.filter(F.col("file_id").isNotNull())
                .groupBy("file_id")
                .agg(F.max(F.struct("processed_at", "log_id", "status")).alias("last"),
                     F.count_distinct("log_id").alias("events")))
    return (files.select("file_id").distinct().join(per_file, "file_id", "left")
            .select("file_id", F.col("last.status").alias("status"),
                    F.col("last.processed_at").alias("processed_at"),
                    F.col("last.log_id").alias("log_id"),
                    F.coalesce("events", F.lit(0)).cast("long").alias("events")))


def run_totals(log: DataFrame) -> DataFrame:
    """Per (workflow_run_id, processed_at) of a de-duplicated log: rows by status,
    distinct files and bytes of the success rows."""
    success = F.col("status") == "success"
    return (log.groupBy("workflow_run_id", "processed_at")
            .agg(F.sum(success.cast("long")).alias("succeeded"),
                 F.sum((F.col("status") == "failed").cast("long")).alias("failed"),
                 F.sum((F.col("status") == "skipped").cast("long")).alias("skipped"),
                 F.count_distinct(F.when(success, F.col("file_id"))).alias("files"),
                 F.sum(F.when(success, F.col("size_bytes"))).alias("bytes")))


def run_state(runs: DataFrame, candidates: DataFrame) -> DataFrame:
    """Per run: finished, pending (unfinished with candidates) or stopped."""
    pending = candidates.select("run_id").distinct().withColumn("_cand", F.lit(True))
    return (runs.join(pending, "run_id", "left")
            .select("run_id", "path", "run_tag", "clock_at",
                    F.when(F.col("finished_at").isNotNull(), F.lit("finished"))
                    .when(F.col("_cand"), F.lit("pending")).otherwise(F.lit("stopped"))
                    .alias("state")))


def run_outcomes_from_totals(states: DataFrame, totals: DataFrame) -> DataFrame:
    joined = states.join(totals, (states.run_tag == totals.workflow_run_id)
                         & (states.clock_at == totals.processed_at), "left")
    zero = F.lit(0).cast("long")
    return joined.select(
        "run_id", "path", "state",
        *[F.coalesce(F.col(c), zero).cast("long").alias(c)
          for c in ("succeeded", "failed", "skipped", "files", "bytes")])


def run_outcomes(runs: DataFrame, log: DataFrame, candidates: DataFrame) -> DataFrame:
    """Per run: its state and its audit rows by status, files and bytes."""
    return run_outcomes_from_totals(run_state(runs, candidates), run_totals(distinct_log(log)))


def ingest_receipt(log: DataFrame, runs: DataFrame,
                   source: str = config.API_SOURCE) -> DataFrame:
    """Per API run, the newest audit row its registration wrote."""
    newest = (log.filter(F.col("source") == source)
              .groupBy("workflow_run_id")
              .agg(F.max(F.struct("log_id", "file_id", "status", "processed_at")).alias("r")))
    api = runs.filter(F.col("path") == "api").select("run_id", "run_tag")
    return (api.join(newest, api.run_tag == newest.workflow_run_id, "inner")
            .select("run_id", F.col("r.log_id").alias("log_id"),
                    F.col("r.file_id").alias("file_id"), F.col("r.status").alias("status"),
                    F.col("r.processed_at").alias("processed_at")))


def heavy_hitter_entities(log: DataFrame, k: int = 20) -> DataFrame:
    """The k entities with the most audit rows (copies counted once), ranked.

    Counting is exact: distinct (entity, log_id) pairs are counted per entity
    with map-side combining, so a hot entity is pre-aggregated in every task
    before the shuffle, and the top k is a per-partition top-k.
    """
    counts = (log.filter(F.col("entity_id").isNotNull())
              .select("entity_id", "log_id").distinct()
              .groupBy("entity_id").agg(F.count(F.lit(1)).alias("est_rows")))
    order = [F.col("est_rows").desc(), F.col("entity_id").asc()]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "entity_id", F.col("est_rows").cast("long"))
