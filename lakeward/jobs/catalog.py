"""Catalog listings and reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward import config
from lakeward.functions import columns as C
from lakeward.jobs._tables import Tables
from lakeward.operators import catalog as cat

# Start of the default change-feed window, inside the span of the lake's runs.
DEFAULT_SINCE = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)


def file_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every file joined to its entity, with the derived internal URL."""
    t = Tables(spark, tables_dir)
    return cat.file_catalog(t.catalog_files, t.entities)


def latest_ingested_files(spark: SparkSession, tables_dir: str, k: int = 15) -> DataFrame:
    """The 15 files ingested last, with entity, location, size and checksum prefix."""
    t = Tables(spark, tables_dir)
    return cat.latest_ingested_files(t.catalog_files, t.entities, k)


def latest_created_files(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The 10 files first catalogued most recently."""
    t = Tables(spark, tables_dir)
    return cat.latest_created_files(t.catalog_files, t.entities, k)


def entity_file_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per entity and file type: files, bytes and latest ingestion."""
    t = Tables(spark, tables_dir)
    return cat.entity_file_inventory(t.catalog_files, t.entities)


def catalog_changes_since(spark: SparkSession, tables_dir: str,
                          since: dt.datetime = DEFAULT_SINCE) -> DataFrame:
    """Catalog rows inserted or updated after ``since`` (default 2026-04-01 UTC)."""
    return cat.catalog_changes_since(Tables(spark, tables_dir).catalog_files, since)


def approx_size_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate p50/p90/p99 of file sizes per file type."""
    return cat.approx_size_quantiles(Tables(spark, tables_dir).catalog_files)


def retention_expiry(spark: SparkSession, tables_dir: str,
                     as_of: dt.datetime = config.DEFAULT_NOW) -> DataFrame:
    """Files past their zone's retention as of ``as_of`` (default: the lake clock)."""
    t = Tables(spark, tables_dir)
    return cat.retention_expiry(t.catalog_files, t.lake_zones, as_of)


def internal_url(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The internal URL of every catalogued file."""
    files = Tables(spark, tables_dir).catalog_files
    return files.select("file_id", C.internal_url("bucket_name", "object_key").alias("internal_url"))


def checksum_prefix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first twelve characters of every catalogued checksum."""
    files = Tables(spark, tables_dir).catalog_files
    return files.select("file_id", C.checksum_prefix("checksum_sha256").alias("checksum_prefix"))


def log_message(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audit message each catalogued file's type calls for."""
    files = Tables(spark, tables_dir).catalog_files
    return files.select("file_id", "file_type", C.log_message("file_type").alias("message"))


def display_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upper-case display name of every entity."""
    ents = Tables(spark, tables_dir).entities
    return ents.select("entity_id", C.display_name("name").alias("display_name"))


def provenance_urls(spark: SparkSession, tables_dir: str,
                    layout: config.Layout = config.DEFAULT_LAYOUT) -> DataFrame:
    """Source URL and artwork URL of every entity from the configured bases."""
    ents = Tables(spark, tables_dir).entities
    return ents.select("entity_id",
                       C.provenance_source_url("name", layout).alias("source_url"),
                       C.provenance_artwork_url("entity_id", layout).alias("artwork_url"))


def run_stamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each run's compact UTC start stamp, checked against the stored stamp."""
    runs = Tables(spark, tables_dir).ingest_runs
    computed = C.run_stamp("started_at")
    return runs.select("run_id", computed.alias("computed"),
                       F.coalesce(computed == F.col("stamp"), F.lit(False)).alias("matches"))
