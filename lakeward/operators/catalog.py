"""Catalog views and reports: the file catalog join, top-k listings, inventories.

The catalog is metadata only (no object bytes), so these are narrow scans of
Parquet with column pruning.  Joins to ``entities`` are left to the adaptive
planner: the entity table grows with the data, so it is broadcast only when
its measured size is below the broadcast threshold, and a sort-merge join
(with skew splitting for hot entities) is used otherwise.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeward.functions import columns as C

FILE_CATALOG_COLUMNS = [
    "file_id", "entity_id", "entity_name", "primary_type", "secondary_type", "bucket_name",
    "object_key", "file_name", "file_type", "mime_type", "size_bytes", "checksum_sha256",
    "internal_url", "source", "ingested_at", "created_at", "updated_at"]


def file_catalog(files: DataFrame, entities: DataFrame) -> DataFrame:
    """Every catalogued file with its entity's name and types and its internal URL.

    Inner join: files whose entity is missing drop out.  A repeated entity id
    in ``entities`` would multiply rows, as a plain SQL join does.
    """
    ents = entities.select("entity_id", F.col("name").alias("entity_name"),
                           "primary_type", "secondary_type")
    return (files.join(ents, "entity_id", "inner")
            .withColumn("internal_url", C.internal_url("bucket_name", "object_key"))
            .select(*FILE_CATALOG_COLUMNS))


def _top_k(catalog: DataFrame, time_col: str, k: int, columns: list) -> DataFrame:
    """The k newest rows by ``time_col``, ties broken by bucket, key and file id.

    ``orderBy(...).limit(k)`` plans as a per-partition top-k followed by a
    merge of k rows per partition; the rank is attached to those k rows only.
    """
    order = [F.col(time_col).desc(), F.col("bucket_name").asc(), F.col("object_key").asc(),
             F.col("file_id").asc()]
    top = catalog.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", *columns)


def top_catalogued(files: DataFrame, entities: DataFrame, time_col: str, k: int) -> DataFrame:
    """The file catalog rows (files joined to entities) holding the k newest ``time_col``.

    Equal to taking the top k of ``file_catalog``, without joining the whole
    catalog: the newest K files are taken with a per-partition top-K (no
    shuffle), only those K rows are joined to their entities, and K doubles
    while too few of them have an entity.
    """
    order = [F.col(time_col).desc(), F.col("bucket_name").asc(), F.col("object_key").asc(),
             F.col("file_id").asc()]
    take = 2 * k
    while True:
        head = files.orderBy(*order).limit(take)
        joined = file_catalog(head, entities)
        if joined.count() >= k or head.count() < take:
            return joined
        take *= 4


def latest_ingested_files(files: DataFrame, entities: DataFrame, k: int = 15) -> DataFrame:
    """The k most recently ingested files, newest first."""
    cat = top_catalogued(files, entities, "ingested_at", k).withColumn(
        "checksum_prefix", C.checksum_prefix("checksum_sha256"))
    return _top_k(cat, "ingested_at", k,
                  ["entity_id", "entity_name", "bucket_name", "object_key", "file_type",
                   "size_bytes", "checksum_prefix", "internal_url"])


def latest_created_files(files: DataFrame, entities: DataFrame, k: int = 10) -> DataFrame:
    """The k files first catalogued most recently; a re-ingest does not move a file up."""
    return _top_k(top_catalogued(files, entities, "created_at", k), "created_at", k,
                  ["entity_id", "entity_name", "bucket_name", "object_key", "file_type",
                   "size_bytes", "internal_url"])


def entity_file_inventory(files: DataFrame, entities: DataFrame) -> DataFrame:
    """Per (entity, file type): file count, bytes and the latest ingestion.

    Aggregates before joining, so the join sees one row per group and a hot
    entity is reduced by the map-side partial aggregation.
    """
    per_group = (files.groupBy("entity_id", "file_type")
                 .agg(F.count(F.lit(1)).alias("files"),
                      F.coalesce(F.sum(F.when(F.col("size_bytes") >= 0, F.col("size_bytes"))),
                                 F.lit(0)).cast("long").alias("bytes"),
                      F.max("ingested_at").alias("last_ingested_at")))
    names = entities.select("entity_id", F.col("name").alias("entity_name"))
    return (per_group.join(names, "entity_id", "left")
            .select("entity_id", "entity_name", "file_type", "files", "bytes",
                    "last_ingested_at"))


def catalog_changes_since(files: DataFrame, since: dt.datetime) -> DataFrame:
    """Rows inserted or updated strictly after ``since``, as an incremental feed."""
    ts = F.lit(since).cast("timestamp")
    return (files.filter(F.col("updated_at") > ts)
            .select("file_id", "bucket_name", "object_key",
                    F.when(F.col("created_at") > ts, F.lit("insert"))
                    .otherwise(F.lit("update")).alias("change"),
                    "updated_at", "size_bytes", "checksum_sha256"))


def approx_size_quantiles(files: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of file sizes per file type.

    ``percentile_approx`` keeps a mergeable sketch per group, so the whole
    catalog is summarised in one pass with partial aggregation; an accuracy
    of 10000 bounds the rank error to 1/10000 of the group size.
    """
    q = F.percentile_approx("size_bytes", [0.5, 0.9, 0.99], accuracy)
    return (files.filter(F.col("size_bytes") >= 0)
            .groupBy("file_type")
            .agg(F.count(F.lit(1)).alias("files"), q.alias("q"))
            .select("file_type", "files", F.col("q")[0].cast("long").alias("p50"),
                    F.col("q")[1].cast("long").alias("p90"),
                    F.col("q")[2].cast("long").alias("p99")))


def retention_expiry(files: DataFrame, zones: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Catalogued files whose zone retention has run out by ``as_of``.

    ``zones`` is configuration (one row per bucket and file type), small by
    construction; repeated identical rows are removed before the join.
    """
    policy = (zones.select("bucket_name", "file_type", "retention_days")
              .filter(F.col("retention_days").isNotNull()).dropDuplicates())
    joined = files.join(policy, ["bucket_name", "file_type"], "inner")
    expires = F.timestamp_add("DAY", F.col("retention_days"), F.col("ingested_at"))
    return (joined.withColumn("expires_at", expires)
            .filter(F.col("expires_at") <= F.lit(as_of).cast("timestamp"))
            .select("file_id", "bucket_name", "object_key", "file_type", "ingested_at",
                    "expires_at"))
