"""Object-store analytics: reconciliation, orphans, usage, duplicates, sketches.

Object bytes are reduced to (size, SHA-256) in the scan stage; everything that
follows moves 100-byte descriptors, not content.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeward.sources import objects as obj


def reconcile_catalog_objects(files: DataFrame, objects: DataFrame) -> DataFrame:
    """Each catalog row against the object at its location: missing, resized, changed or ok."""
    actual = obj.inventory(objects).select(
        "bucket_name", "object_key", F.col("size_bytes").alias("actual_size"),
        F.col("checksum_sha256").alias("actual_checksum"), F.lit(True).alias("_present"))
    joined = files.select("file_id", "bucket_name", "object_key",
                          F.col("size_bytes").alias("stored_size"),
                          F.col("checksum_sha256").alias("stored_checksum")) \
        .join(actual, ["bucket_name", "object_key"], "left")
    state = (F.when(F.col("_present").isNull(), F.lit("missing"))
             .when(F.col("stored_size").isNotNull()
                   & (F.col("stored_size") != F.col("actual_size")), F.lit("size_mismatch"))
             .when(F.col("stored_checksum").isNotNull()
                   & (F.col("stored_checksum") != F.col("actual_checksum")),
                   F.lit("checksum_mismatch"))
             .otherwise(F.lit("ok")))
    return joined.select("file_id", "bucket_name", "object_key", state.alias("state"),
                         "stored_size", "actual_size", "actual_checksum")


def find_orphan_uploads(objects: DataFrame, files: DataFrame, candidates: DataFrame) -> DataFrame:
    """Stored objects no catalog row describes: temporary, pending or orphan."""
    stored = objects.select("bucket_name", "object_key", "modified_at",
                            F.octet_length("content").cast("long").alias("size_bytes"))
    catalogued = files.select("bucket_name", "object_key")
    pending = candidates.select("bucket_name", "object_key").distinct() \
        .withColumn("_pending", F.lit(True))
    orphans = stored.join(catalogued, ["bucket_name", "object_key"], "left_anti") \
        .join(pending, ["bucket_name", "object_key"], "left")
    last = F.substring_index("object_key", "/", -1)
    kind = (F.when(last.endswith(".part") | last.contains("_tmp"), F.lit("temporary"))
            .when(F.col("_pending"), F.lit("pending"))
            .otherwise(F.lit("orphan")))
    return orphans.select("bucket_name", "object_key", kind.alias("kind"), "size_bytes",
                          "modified_at")


def zone_storage_usage(files: DataFrame, objects: DataFrame, zones: DataFrame) -> DataFrame:
    """Bytes per (zone, file type) as catalogued and as stored, plus uncatalogued bytes."""
    stored = obj.sizes(objects)
    key = ["bucket_name", "object_key"]
    amounts = ["catalogued_files", "catalogued_bytes", "stored_bytes"]

    def part(rows: DataFrame, **given) -> DataFrame:
        return rows.select("bucket_name", "file_type", *[given.get(a, F.lit(0)).cast("long").alias(a) for a in amounts])

    # Every row adds to one (bucket, file type); grouping, unlike a join, keeps NULL types together.
    no_type = F.lit(None).cast("string")
    parts = [
        part(zones),
        part(files, catalogued_files=F.lit(1), catalogued_bytes=F.when(F.col("size_bytes") >= 0, F.col("size_bytes"))),
        part(files.select("bucket_name", "file_type", "object_key").distinct().join(stored, key), stored_bytes=F.col("size_bytes")),
        part(stored.select("bucket_name").distinct().withColumn("file_type", no_type)),
        part(stored.join(files.select(*key), key, "left_anti").withColumn("file_type", no_type), stored_bytes=F.col("size_bytes"))]
    return reduce(DataFrame.unionByName, parts).groupBy("bucket_name", "file_type").agg(
        *[F.coalesce(F.sum(a), F.lit(0)).alias(a) for a in amounts])


def duplicate_content(objects: DataFrame) -> DataFrame:
    """Objects whose bytes equal another object's, with the size of their group.

    Group sizes come from a grouped count (combined map-side) joined back on
    the checksum; a very common content, such as the empty object, is split
    across tasks by the adaptive skew-join handling instead of being sorted
    in one window partition.
    """
    inv = obj.inventory(objects).select("checksum_sha256", "bucket_name", "object_key",
                                        "size_bytes")
    groups = (inv.groupBy("checksum_sha256").agg(F.count(F.lit(1)).alias("copies"))
              .filter(F.col("copies") >= 2))
    return inv.join(groups, "checksum_sha256", "inner").select(
        "checksum_sha256", "bucket_name", "object_key", "size_bytes", "copies")


def approx_distinct_checksums(objects: DataFrame, rsd: float = 0.01,
                              exact_below: int = 1000) -> DataFrame:
    """Objects and approximate distinct contents per bucket.

    A HyperLogLog++ sketch per bucket (relative standard deviation ``rsd``)
    summarises the whole store in one aggregation.  Buckets whose estimate is
    below ``exact_below`` are recounted exactly; a distinct count there is
    cheap because map-side de-duplication leaves few hashes per task.
    """
    hashed = objects.select("bucket_name", F.sha2("content", 256).alias("h"))
    est = hashed.groupBy("bucket_name").agg(
        F.count(F.lit(1)).alias("objects"),
        F.approx_count_distinct("h", rsd).alias("approx"))
    small = est.filter(F.col("approx") < exact_below).select("bucket_name")
    exact = (hashed.join(small, "bucket_name", "left_semi")
             .groupBy("bucket_name").agg(F.count_distinct("h").alias("exact")))
    return (est.join(exact, "bucket_name", "left")
            .select("bucket_name", F.col("objects").cast("long"),
                    F.coalesce("exact", "approx").cast("long").alias("distinct_contents")))
