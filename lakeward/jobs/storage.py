"""Object inventory, listings and storage analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.functions import columns as C
from lakeward.jobs._tables import Tables
from lakeward.operators import storage as st
from lakeward.sources import objects as obj


def content_sha256(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SHA-256 of every stored object's bytes."""
    o = Tables(spark, tables_dir).lake_objects
    return o.select("bucket_name", "object_key",
                    C.content_sha256("content").alias("checksum_sha256"))


def content_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Byte and character length of every stored object."""
    o = Tables(spark, tables_dir).lake_objects
    return o.select("bucket_name", "object_key", C.content_size("content").alias("size_bytes"),
                    C.utf8_chars("content").alias("chars"))


def scan_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inventory of the object store: size, SHA-256 and modification time."""
    return obj.inventory(Tables(spark, tables_dir).lake_objects)


def list_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every zone, configured or holding objects, with its object count."""
    t = Tables(spark, tables_dir)
    return obj.list_zones(t.lake_zones, t.lake_objects.select("bucket_name"))


def list_prefix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Immediate children of every folder of every bucket."""
    return obj.list_prefix(Tables(spark, tables_dir).lake_objects)


def list_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Folder hierarchy of every bucket with depths and key counts."""
    return obj.list_tree(Tables(spark, tables_dir).lake_objects)


def reconcile_catalog_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogued files that are gone, resized or changed in the store."""
    t = Tables(spark, tables_dir)
    return st.reconcile_catalog_objects(t.catalog_files, t.lake_objects)


def find_orphan_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored objects that no catalog row describes."""
    t = Tables(spark, tables_dir)
    return st.find_orphan_uploads(t.lake_objects, t.catalog_files, t.candidate_files)


def zone_storage_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Storage per zone and file type, catalogued and stored."""
    t = Tables(spark, tables_dir)
    return st.zone_storage_usage(t.catalog_files, t.lake_objects, t.lake_zones)


def duplicate_content(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored objects with identical bytes."""
    return st.duplicate_content(Tables(spark, tables_dir).lake_objects)


def approx_distinct_checksums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct contents per zone."""
    return st.approx_distinct_checksums(Tables(spark, tables_dir).lake_objects)


