"""Ingestion log queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.jobs._tables import Tables
from lakeward.operators import audit as au
from lakeward.operators.numbering import sequential_ids
from lakeward.plans.lake import Lake
from lakeward.session import ensure_checkpoint_dir, fresh_path


def dedupe_ingestion_log(spark: SparkSession, tables_dir: str,
                         lake_root: str | None = None) -> DataFrame:
    """The log with rows appended twice reduced to one, with their copy count.

    The de-duplicated log is published as the lake's log snapshot, which
    replaces the stored log for every later reader.
    """
    return _publish_deduplicated(Lake(spark, lake_root or fresh_path(spark, "lake"), base=tables_dir))


def rewrite_deduplicated_log(spark: SparkSession, tables_dir: str,
                             lake_root: str | None = None) -> DataFrame:
    """The log as readers of the lake find it once its copies are gone."""
    lake = Lake(spark, lake_root or fresh_path(spark, "lake"), base=tables_dir)
    _publish_deduplicated(lake)
    return lake.log()


def _publish_deduplicated(lake: Lake) -> DataFrame:
    ensure_checkpoint_dir(lake.spark)
    deduped = au.dedupe_ingestion_log(lake.log()).checkpoint()
    lake.publish(extras={"log_snapshot": deduped.select(*au.LOG_COLUMNS)})
    return deduped


def latest_log_entries(spark: SparkSession, tables_dir: str, k: int = 15) -> DataFrame:
    """The 15 newest log entries by log id."""
    return au.latest_log_entries(Tables(spark, tables_dir).ingestion_log, k)


def file_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every file's ordered audit trail with checksum changes."""
    return au.file_history(Tables(spark, tables_dir).ingestion_log)


def latest_status_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest audit outcome of every catalogued file."""
    t = Tables(spark, tables_dir)
    return au.latest_status_per_file(t.ingestion_log, t.catalog_files)


def run_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: state and audit rows by status."""
    t = Tables(spark, tables_dir)
    return au.run_outcomes(t.ingest_runs, t.ingestion_log, t.candidate_files)


def ingest_receipt(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per API run, the audit row its registration wrote."""
    t = Tables(spark, tables_dir)
    return au.ingest_receipt(t.ingestion_log, t.ingest_runs)


def heavy_hitter_entities(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The entities with the most audit rows."""
    return au.heavy_hitter_entities(Tables(spark, tables_dir).ingestion_log, k)


def assign_log_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct, deterministic log ids above the log's maximum for every candidate row."""
    t = Tables(spark, tables_dir)
    last_id = t.ingestion_log.select(F.coalesce(F.max("log_id"), F.lit(0))).scalar()
    return sequential_ids(t.candidate_files.select("candidate_id"), ["candidate_id"], last_id,
                          "log_id").select("candidate_id", "log_id")
