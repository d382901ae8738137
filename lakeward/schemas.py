"""Declared schemas of the lake's tables."""

from pyspark.sql.types import (BinaryType, BooleanType, IntegerType, LongType, ShortType,
                               StringType, StructField, StructType, TimestampType)


def _struct(*cols):
    return StructType([StructField(name, dtype, True) for name, dtype in cols])


ENTITIES = _struct(
    ("entity_id", LongType()), ("name", StringType()), ("generation", ShortType()),
    ("primary_type", StringType()), ("secondary_type", StringType()),
    ("created_at", TimestampType()))

CATALOG_FILES = _struct(
    ("file_id", StringType()), ("entity_id", LongType()), ("bucket_name", StringType()),
    ("object_key", StringType()), ("file_name", StringType()), ("file_type", StringType()),
    ("mime_type", StringType()), ("size_bytes", LongType()), ("checksum_sha256", StringType()),
    ("source", StringType()), ("source_url", StringType()), ("metadata_json", StringType()),
    ("ingested_at", TimestampType()), ("created_at", TimestampType()),
    ("updated_at", TimestampType()))

INGESTION_LOG = _struct(
    ("log_id", LongType()), ("file_id", StringType()), ("entity_id", LongType()),
    ("file_name", StringType()), ("bucket_name", StringType()), ("object_key", StringType()),
    ("processed_at", TimestampType()), ("source", StringType()), ("status", StringType()),
    ("message", StringType()), ("size_bytes", LongType()), ("checksum_sha256", StringType()),
    ("workflow_run_id", StringType()), ("created_at", TimestampType()))

CANDIDATE_FILES = _struct(
    ("candidate_id", LongType()), ("run_id", LongType()), ("entity_id", LongType()),
    ("bucket_name", StringType()), ("object_key", StringType()), ("file_name", StringType()),
    ("file_type", StringType()), ("mime_type", StringType()), ("size_bytes", LongType()),
    ("checksum_sha256", StringType()), ("source", StringType()), ("source_url", StringType()),
    ("metadata_json", StringType()))

LAKE_OBJECTS = _struct(
    ("bucket_name", StringType()), ("object_key", StringType()),
    ("modified_at", TimestampType()), ("content", BinaryType()))

LAKE_ZONES = _struct(
    ("bucket_name", StringType()), ("file_type", StringType()), ("mime_type", StringType()),
    ("key_template", StringType()), ("source_label", StringType()),
    ("retention_days", IntegerType()))

INGEST_RUNS = _struct(
    ("run_id", LongType()), ("run_tag", StringType()), ("path", StringType()),
    ("stamp", StringType()), ("started_at", TimestampType()), ("clock_at", TimestampType()),
    ("finished_at", TimestampType()), ("owner_entity_id", LongType()))

RECORD_LINES = _struct(
    ("line_id", LongType()), ("run_id", LongType()), ("line_no", IntegerType()),
    ("line", StringType()))

API_RESPONSES = _struct(
    ("response_id", LongType()), ("run_id", LongType()), ("url", StringType()),
    ("requested_id", LongType()), ("fetched_at", TimestampType()),
    ("http_status", IntegerType()), ("content_type", StringType()), ("body", StringType()))

ENTITY_UPDATES = _struct(
    ("update_id", LongType()), ("batch_id", StringType()), ("entity_id", LongType()),
    ("name", StringType()), ("generation", ShortType()), ("primary_type", StringType()),
    ("secondary_type", StringType()), ("received_at", TimestampType()))

RECORDS = _struct(
    ("line_id", LongType()), ("run_id", LongType()), ("line_no", IntegerType()),
    ("entity_id", LongType()), ("name", StringType()), ("height", IntegerType()),
    ("weight", IntegerType()), ("base_experience", IntegerType()),
    ("types_csv", StringType()), ("primary_color", StringType()),
    ("secondary_color", StringType()))

# The three catalog tables, by name, as ``scan_catalog_tables`` reads them.
CATALOG_TABLES = {"entities": ENTITIES, "catalog_files": CATALOG_FILES,
                  "ingestion_log": INGESTION_LOG}

TABLES = {
    "entities": ENTITIES, "catalog_files": CATALOG_FILES, "ingestion_log": INGESTION_LOG,
    "candidate_files": CANDIDATE_FILES, "lake_objects": LAKE_OBJECTS,
    "lake_zones": LAKE_ZONES, "ingest_runs": INGEST_RUNS, "record_lines": RECORD_LINES,
    "api_responses": API_RESPONSES, "entity_updates": ENTITY_UPDATES,
}

BOOL = BooleanType()
