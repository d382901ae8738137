"""Lake upkeep: initialisation, resuming stopped runs, rebuilding a lost catalog."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward import config, schemas
from lakeward.functions import columns as C
from lakeward.operators import audit as au
from lakeward.operators import documents as docs
from lakeward.operators import merge as mg
from lakeward.operators import quality as q
from lakeward.operators.zones import load_zones
from lakeward.plans.lake import Lake, make_dirs, path_exists
from lakeward.plans.register import last_log_id, run_verdicts
from lakeward.session import ensure_checkpoint_dir
from lakeward.sources import objects as obj
from lakeward.sources.lake_root import list_lake_root


def _seed_upsert(current: DataFrame, seed: DataFrame) -> DataFrame:
    """Seed rows replace name, generation and types of known ids (NULL included);
    new ids are inserted; created_at of known ids is kept."""
    inc = seed.select("entity_id", *[F.col(c).alias(f"in_{c}") for c in
                                     ("name", "generation", "primary_type", "secondary_type",
                                      "created_at")]).withColumn("_in", F.lit(True))
    merged = current.select(*mg.ENTITY_COLUMNS).join(inc, "entity_id", "full_outer")
    present = F.col("_in").isNotNull()
    return merged.select(
        "entity_id",
        *[F.when(present, F.col(f"in_{c}")).otherwise(F.col(c)).alias(c)
          for c in ("name", "generation", "primary_type", "secondary_type")],
        F.coalesce("created_at", "in_created_at").alias("created_at"))


def init_lake(spark: SparkSession, root: str, zones: DataFrame, seed: DataFrame) -> DataFrame:
    """Create what is missing of a lake and upsert the seed entities; idempotent.

    Missing zone folders are created, missing tables are created empty, and
    the seed is upserted into the entity table only when that changes it.
    Returns (kind, name, rows): one row per zone with its object count and
    one per table with its row count.
    """
    ensure_checkpoint_dir(spark)
    lake = Lake(spark, root)
    buckets = sorted({z.bucket_name for z in load_zones(zones).values()})
    for bucket in buckets:
        if not path_exists(spark, lake.zone_path(bucket)):
            make_dirs(spark, lake.zone_path(bucket))
    fresh = lake.latest() == 0
    current = lake.entities()
    upserted = _seed_upsert(current, seed).checkpoint()
    changed = fresh or (upserted.exceptAll(current).limit(1).count() > 0
                        or current.exceptAll(upserted).limit(1).count() > 0)
    if changed:
        empty_catalog = spark.createDataFrame([], schemas.CATALOG_FILES) if fresh else None
        empty_log = spark.createDataFrame([], schemas.INGESTION_LOG) if fresh else None
        lake.publish(catalog=empty_catalog, log_rows=empty_log, entities=upserted)
    stored = list_lake_root(spark, root).filter(F.col("bucket_name").isin(buckets)).groupBy("bucket_name").count()
    counts = {r.bucket_name: r["count"] for r in stored.collect()}
    zone_rows = [("zone", b, counts.get(b, 0)) for b in buckets]
    tables = [("table", "entities", lake.entities().count()),
              ("table", "catalog_files", lake.catalog().count()),
              ("table", "ingestion_log", lake.log().count())]
    return spark.createDataFrame(zone_rows + tables, "kind string, name string, rows bigint")


def resume_stopped_runs(lake: Lake, runs: DataFrame, candidates: DataFrame,
                        objects: DataFrame, now: dt.datetime,
                        layout: config.Layout = config.DEFAULT_LAYOUT) -> DataFrame:
    """Register the already-uploaded objects of runs that stopped before registering.

    A stopped run has no finished_at and has candidate rows.  Each of its
    candidates must name a stored object with the candidate's size and
    checksum; a missing or different object is a violation, as is any
    catalog rule.  A run without violations registers all its candidates and
    is marked finished in the same commit.  Runs marked so are left alone, so
    running again registers nothing new.
    """
    spark = lake.spark
    ensure_checkpoint_dir(spark)
    catalog, entities, log = lake.catalog(), lake.entities(), lake.log()
    stopped = (runs.filter(F.col("finished_at").isNull())
               .join(candidates.select("run_id").distinct(), "run_id", "left_semi")
               .select("run_id", "run_tag", F.col("path").alias("run_path")))
    cands = candidates.join(stopped.select("run_id"), "run_id", "left_semi")
    # Only the objects the candidates name are read and hashed.
    named = objects.join(cands.select("bucket_name", "object_key").distinct(),
                         ["bucket_name", "object_key"], "left_semi")
    actual = obj.inventory(named).select("bucket_name", "object_key",
                                           F.col("size_bytes").alias("_size"),
                                           F.col("checksum_sha256").alias("_sum"),
                                           F.lit(True).alias("_present"))
    checked = cands.join(actual, ["bucket_name", "object_key"], "left")
    missing = F.col("_present").isNull()
    differs = ~missing & (
        (F.col("size_bytes").isNotNull() & (F.col("size_bytes") != F.col("_size")))
        | (F.col("checksum_sha256").isNotNull() & (F.col("checksum_sha256") != F.col("_sum"))))
    object_counts = checked.groupBy("run_id").agg(
        F.sum(missing.cast("long")).alias("missing_objects"),
        F.sum(differs.cast("long")).alias("mismatched_objects"))
    flags = q.candidate_rule_flags(cands, entities).join(
        checked.select("candidate_id", (missing | differs).alias("bad_extra")), "candidate_id")
    verdicts = run_verdicts(flags).checkpoint()
    todo = (cands.join(verdicts.filter("committed").select("run_id"), "run_id", "left_semi")
            .join(lake.completed_runs(), "run_id", "left_anti").join(stopped, "run_id"))
    changes = mg.merge_changes(catalog, todo, now).join(
        stopped.select("run_id", "run_path"), "run_id", "left").checkpoint()
    registered = changes.groupBy("run_id").agg(F.count(F.lit(1)).alias("registered"))
    new_log = mg.log_rows(changes, F.coalesce(F.col("run_path"), F.lit("batch")),
                          stopped.select("run_id", "run_tag"), last_log_id(log), layout)
    marks = verdicts.filter("committed").select("run_id", mg.ts(now).alias("finished_at"))
    lake.publish(catalog=mg.apply_changes(catalog, changes), log_rows=new_log, runs=marks)
    return (stopped.select("run_id").join(verdicts, "run_id", "left")
            .join(registered, "run_id", "left").join(object_counts, "run_id", "left")
            .select("run_id", F.coalesce("committed", F.lit(False)).alias("resumed"),
                    F.coalesce("registered", F.lit(0)).cast("long").alias("registered"),
                    F.coalesce("missing_objects", F.lit(0)).cast("long").alias("missing_objects"),
                    F.coalesce("mismatched_objects", F.lit(0)).cast("long")
                    .alias("mismatched_objects")))


def _template_regex(template: str) -> str:
    """A key template as an anchored regular expression."""
    import re
    out, i = [], 0
    for m in re.finditer(r"\{(id|name|stamp)\}", template):
        out.append(re.escape(template[i:m.start()]))
        out.append({"id": r"-?[0-9]+", "name": r".*", "stamp": r"[0-9]{8}T[0-9]{6}Z"}[m.group(1)])
        i = m.end()
    out.append(re.escape(template[i:]))
    return "^" + "".join(out) + "$"


def rebuild_catalog_from_log(log: DataFrame, objects: DataFrame, zones: DataFrame,
                             layout: config.Layout = config.DEFAULT_LAYOUT) -> DataFrame:
    """Reconstruct catalog rows from the audit log and the stored objects.

    Every stored object with at least one successful audit row becomes a
    catalog row: file id and entity from its latest successful row, name
    from its key, file type, MIME type and source from the zone whose key
    template matches (the API label for rows the workflow wrote), size and
    checksum from the stored bytes, ingested and updated at its latest
    success, created at its first.  Metadata is not in the log and is reset
    to '{}'; the source URL of raw documents is rebuilt from their name.
    """
    by_type = load_zones(zones)
    ok = au.distinct_log(log).filter(F.col("status") == "success")
    per_key = (ok.groupBy("bucket_name", "object_key")
               .agg(F.max(F.struct("processed_at", "log_id", "file_id", "entity_id", "source"))
                    .alias("last"),
                    F.min("processed_at").alias("first_at")))
    stored = objects.select("bucket_name", "object_key",
                            C.content_size("content").alias("size_bytes"),
                            C.content_sha256("content").alias("checksum_sha256"),
                            F.get_json_object(F.try_validate_utf8(F.col("content").cast("string")),
                                              "$.name").alias("_doc_name"))
    rows = per_key.join(stored, ["bucket_name", "object_key"], "inner")
    file_type = None
    mime = None
    label = None
    for z in by_type.values():
        match = (F.col("bucket_name") == z.bucket_name) & \
            F.col("object_key").rlike(_template_regex(z.key_template))
        file_type = (F.when(match, F.lit(z.file_type)) if file_type is None
                     else file_type.when(match, F.lit(z.file_type)))
        mime = (F.when(match, F.lit(z.mime_type)) if mime is None
                else mime.when(match, F.lit(z.mime_type)))
        label = (F.when(match, F.lit(z.source_label)) if label is None
                 else label.when(match, F.lit(z.source_label)))
    file_type = file_type.otherwise(F.lit("other"))
    api = F.col("last.source") == layout.api_source
    return rows.select(
        F.coalesce(F.col("last.file_id"), C.assign_file_id("bucket_name", "object_key"))
        .alias("file_id"),
        F.col("last.entity_id").alias("entity_id"), "bucket_name", "object_key",
        C.last_segment("object_key").alias("file_name"), file_type.alias("file_type"),
        mime.cast("string").alias("mime_type"), "size_bytes", "checksum_sha256",
        F.when(api, F.lit(layout.api_source)).otherwise(label).alias("source"),
        F.when(file_type == "raw_json", C.provenance_source_url("_doc_name", layout))
        .alias("source_url"),
        F.lit("{}").alias("metadata_json"),
        F.col("last.processed_at").alias("ingested_at"), F.col("first_at").alias("created_at"),
        F.col("last.processed_at").alias("updated_at"))


def scan_catalog_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row and column counts of the three catalog tables read with declared schemas."""
    from lakeward.sources.tables import read_declared
    parts = []
    for name, schema in schemas.CATALOG_TABLES.items():
        df = read_declared(spark, tables_dir, name, schema)
        parts.append(df.select(F.lit(name).alias("table_name"))
                     .groupBy("table_name").agg(F.count(F.lit(1)).alias("rows"))
                     .withColumn("columns", F.lit(len(schema.fields))))
    return reduce(lambda a, b: a.unionByName(b), parts)


def merge_double_catalogued_files(lake: Lake, now: dt.datetime) -> DataFrame:
    """Give every stored object one catalog row, and point the log at the row that stays.

    Catalog and log change in one commit.  Returns the catalog with ``log_rows``,
    the number of distinct log ids of each file.
    """
    ensure_checkpoint_dir(lake.spark)
    catalog, given_up, double = mg.merge_double_rows(lake.catalog(), now)
    if not double.isEmpty():
        given_up, columns = given_up.checkpoint(), schemas.INGESTION_LOG.fieldNames()
        hashes = given_up.select(F.xxhash64("file_id").alias("_hash")).distinct()
        touched, untouched = mg.split_by_hash(lake.log().select(*columns), ["file_id"], hashes)
        touched = touched.join(given_up, "file_id", "left").withColumn("file_id", F.coalesce("kept_id", "file_id"))
        lake.publish(catalog=catalog, extras={"log_snapshot": untouched.unionByName(touched.select(*columns))})
    counts = lake.log().filter("file_id IS NOT NULL").groupBy("file_id").agg(F.count_distinct("log_id").alias("log_rows"))
    return lake.catalog().join(counts, "file_id", "left").fillna(0, subset=["log_rows"])


def rebuild_entities_from_raw(lake: Lake, objects: DataFrame, zones: DataFrame) -> DataFrame:
    """Every entity as its latest raw document says, published with a list of the documents that can't be used.

    The lake's tables ``rebuilt_entities`` and ``unusable_documents`` (location and reason) hold both results;
    the entity table itself, which has columns that raw documents lack, stays as it is.
    """
    ensure_checkpoint_dir(lake.spark)
    read = docs.read_documents(docs.raw_documents(objects, zones)).checkpoint()
    rebuilt = docs.latest_entities(read)
    unusable = read.filter(F.col("reason").isNotNull()).select("bucket_name", "object_key", "modified_at", "reason")
    commit = lake.publish(extras={"rebuilt_entities": rebuilt, "unusable_documents": unusable})
    return lake.appended_extra("rebuilt_entities", commit, rebuilt.schema)
