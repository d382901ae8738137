"""The object store as a table: inventory, zones and folder listings.

Objects are rows of (bucket_name, object_key, modified_at, content).  Every
reader here replaces ``content`` by its size and SHA-256 inside the scan
stage, so object bytes never enter a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeward.functions import columns as C


def inventory(objects: DataFrame) -> DataFrame:
    """Every object with its byte size and SHA-256; the bytes themselves dropped."""
    return objects.select("bucket_name", "object_key",
                          C.content_size("content").alias("size_bytes"),
                          C.content_sha256("content").alias("checksum_sha256"),
                          "modified_at")


def sizes(objects: DataFrame) -> DataFrame:
    """(bucket_name, object_key, size_bytes) without reading more than needed."""
    return objects.select("bucket_name", "object_key",
                          C.content_size("content").alias("size_bytes"))


def list_zones(zones: DataFrame, objects: DataFrame) -> DataFrame:
    """Every bucket of the configuration and of the store, with its object count."""
    configured = zones.select("bucket_name").distinct().withColumn("configured", F.lit(True))
    counts = objects.groupBy("bucket_name").agg(F.count(F.lit(1)).alias("objects"))
    return (configured.join(counts, "bucket_name", "full_outer")
            .select("bucket_name", F.coalesce("configured", F.lit(False)).alias("configured"),
                    F.coalesce("objects", F.lit(0)).cast("long").alias("objects")))


def list_prefix(objects: DataFrame) -> DataFrame:
    """Immediate children of every folder prefix, as a delimiter listing shows them.

    Each key yields one (prefix, child) pair per segment, so the expansion is
    bounded by key depth; the listing is then a grouped count and sum.
    """
    segs = sizes(objects).withColumn("_segs", F.split("object_key", "/", -1))
    exploded = segs.select("bucket_name", "size_bytes", "_segs",
                           F.posexplode("_segs").alias("_pos", "_seg"))
    depth = F.size("_segs")
    prefix = F.when(F.col("_pos") == 0, F.lit("")).otherwise(
        F.concat(F.array_join(F.slice("_segs", 1, F.col("_pos")), "/"), F.lit("/")))
    name = F.when(F.col("_pos") < depth - 1, F.concat("_seg", F.lit("/"))).otherwise(F.col("_seg"))
    return (exploded.select("bucket_name", prefix.alias("prefix"), name.alias("name"),
                            "size_bytes")
            .groupBy("bucket_name", "prefix", "name")
            .agg(F.count(F.lit(1)).alias("objects"),
                 F.coalesce(F.sum("size_bytes"), F.lit(0)).cast("long").alias("size_bytes"))
            .select("bucket_name", "prefix", "name", F.col("name").endswith("/").alias("is_dir"),
                    "objects", "size_bytes"))


def list_tree(objects: DataFrame) -> DataFrame:
    """Every folder prefix of every bucket with its depth and number of keys below."""
    segs = objects.select("bucket_name", F.split("object_key", "/", -1).alias("_segs"))
    depths = F.when(F.size("_segs") > 1, F.sequence(F.lit(1), F.size("_segs") - 1))
    folders = segs.select("bucket_name", "_segs", F.explode(depths).alias("depth"))
    prefix = F.concat(F.array_join(F.slice("_segs", 1, F.col("depth")), "/"), F.lit("/"))
    return (folders.select("bucket_name", prefix.alias("prefix"), F.col("depth").cast("int"))
            .groupBy("bucket_name", "prefix", "depth")
            .agg(F.count(F.lit(1)).alias("objects"))
            .select("bucket_name", "prefix", "depth", "objects"))
