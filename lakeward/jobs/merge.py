"""Keyed merges of entities and catalog files, and the audit rows they produce."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward import config
from lakeward.jobs._tables import Tables
from lakeward.operators import merge as mg
from lakeward.plans.lake import Lake
from lakeward.session import fresh_path
from lakeward.sources.records import scan_delimited_records


def _lake(spark: SparkSession, tables_dir: str, lake_root: str | None) -> Lake:
    """The lake a merge publishes into: ``lake_root``, or a fresh one over the tables."""
    return Lake(spark, lake_root or fresh_path(spark, "lake"), base=tables_dir)


def upsert_entities(spark: SparkSession, tables_dir: str,
                    lake_root: str | None = None) -> DataFrame:
    """The entity table after every update batch, applied in order, published
    as the lake's new entity table."""
    t = Tables(spark, tables_dir)
    lake = _lake(spark, tables_dir, lake_root)
    lake.publish(entities=mg.upsert_entities(lake.entities(), t.entity_updates))
    return lake.entities()


def insert_if_absent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The entity table with only the missing ids added."""
    t = Tables(spark, tables_dir)
    return mg.insert_if_absent(t.entities, t.entity_updates)


def register_entities_from_records(spark: SparkSession, tables_dir: str,
                                   now: dt.datetime = config.DEFAULT_NOW) -> DataFrame:
    """The entity table after upserting the entities named by record lines."""
    t = Tables(spark, tables_dir)
    return mg.register_entities_from_records(t.entities, scan_delimited_records(t.record_lines),
                                             now)


def upsert_files(spark: SparkSession, tables_dir: str,
                 now: dt.datetime = config.DEFAULT_NOW, lake_root: str | None = None) -> DataFrame:
    """The catalog after merging the latest candidate run, published as a new snapshot."""
    t = Tables(spark, tables_dir)
    lake = _lake(spark, tables_dir, lake_root)
    lake.publish(catalog=mg.upsert_files(lake.catalog(), mg.latest_run(t.candidate_files), now))
    return lake.catalog()


def upsert_returning(spark: SparkSession, tables_dir: str,
                     now: dt.datetime = config.DEFAULT_NOW) -> DataFrame:
    """The stored form of each row of the latest candidate run."""
    t = Tables(spark, tables_dir)
    return mg.upsert_returning(t.catalog_files, mg.latest_run(t.candidate_files), now)


def touch_updated_at(spark: SparkSession, tables_dir: str,
                     now: dt.datetime = config.DEFAULT_NOW) -> DataFrame:
    """updated_at of every catalog row after merging the latest candidate run."""
    t = Tables(spark, tables_dir)
    return mg.touch_updated_at(t.catalog_files, mg.latest_run(t.candidate_files), now)


def apply_defaults(spark: SparkSession, tables_dir: str,
                   now: dt.datetime = config.DEFAULT_NOW) -> DataFrame:
    """Candidate rows with the omitted timestamp columns defaulted to now."""
    cand = Tables(spark, tables_dir).candidate_files
    return mg.apply_defaults(cand, now).select("candidate_id", "metadata_json", "ingested_at",
                                               "created_at", "updated_at")


def assign_file_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A stable file id for every distinct candidate key."""
    t = Tables(spark, tables_dir)
    return mg.assign_file_ids(t.candidate_files, t.catalog_files)


def append_ingestion_log(spark: SparkSession, tables_dir: str,
                         now: dt.datetime = config.DEFAULT_NOW,
                         mode: str | None = None, lake_root: str | None = None) -> DataFrame:
    """The audit rows the merge of the latest candidate run appends, published
    as a new log partition (earlier rows are never rewritten).

    ``mode`` is 'batch' or 'api'; by default the run's own path decides.
    """
    t = Tables(spark, tables_dir)
    incoming = mg.without_repeated_keys(mg.latest_run(t.candidate_files))
    changes = mg.merge_changes(t.catalog_files, incoming, now)
    runs = t.ingest_runs.select("run_id", "run_tag", F.col("path").alias("run_path"))
    last_id = t.ingestion_log.select(F.coalesce(F.max("log_id"), F.lit(0))).scalar()
    mode_col = F.lit(mode) if mode else F.col("run_path")
    changes = changes.join(runs.select("run_id", "run_path"), "run_id", "left")
    rows = mg.log_rows(changes, mode_col, runs.select("run_id", "run_tag"), last_id)
    lake = _lake(spark, tables_dir, lake_root)
    lake.publish(log_rows=rows)
    return lake.appended_log(lake.latest())
