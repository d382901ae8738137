"""Fetch and register the official artwork that the catalog lacks."""

from __future__ import annotations

import datetime as dt
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeward import config
from lakeward._executor import ship_module
from lakeward.functions import columns as C
from lakeward.operators import merge as mg
from lakeward.operators.artifacts import object_key_for
from lakeward.operators.numbering import sequential_ids
from lakeward.operators.zones import lit_or_null, load_zones, zone_for
from lakeward.plans.lake import Lake
from lakeward.plans.register import last_log_id
from lakeward.session import ensure_checkpoint_dir, fresh_path
from lakeward.sinks.objects import filesystem_of, store_object

ship_module(__name__)

FILE_TYPE = "official_artwork"


def download(url: str, timeout: float = 30.0) -> bytes:
    """The bytes at a URL; any answer but a success raises."""
    with urllib.request.urlopen(url, timeout=timeout) as answer:
        return answer.read()


def _fetcher(root: str, fetch: Callable[[str], bytes]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Fetch and store each row's image; what goes wrong with one becomes its ``problem``."""
    def fetch_and_store(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, base = filesystem_of(root)
        for batch in batches:
            sizes, digests, problems = [], [], list(batch["problem"])
            for place, row in enumerate(batch.itertuples(index=False)):
                size = digest = None
                if problems[place] is None:
                    try:
                        size, digest = store_object(filesystem, base, row.bucket_name, row.object_key, fetch(row.source_url))
                    except Exception as error:  # whatever a fetcher or a filesystem raises concerns this one image
                        problems[place] = f"{type(error).__name__}: {error}"
                sizes.append(size)
                digests.append(digest)
            yield batch.assign(problem=problems, size_bytes=pd.array(sizes, "Int64"), checksum_sha256=digests)
    return fetch_and_store


def missing_artwork(lake: Lake, zones: DataFrame, stamp: str, layout: config.Layout = config.DEFAULT_LAYOUT) -> DataFrame:
    """The entities without catalogued artwork, with its URL and future location, or the ``problem`` with that."""
    zone = zone_for(load_zones(zones), FILE_TYPE)
    catalog = lake.catalog()
    have = catalog.filter(F.col("file_type") == FILE_TYPE).select("entity_id")
    located = (lake.entities().select("entity_id", "name", F.lit(stamp).alias("stamp")).join(have, "entity_id", "left_anti")
               .select("entity_id", C.provenance_artwork_url("entity_id", layout).alias("source_url"),
                       F.lit(zone.bucket_name).alias("bucket_name"), object_key_for(zone.key_template).alias("object_key")))
    # A key template without an id can give two entities one key, which then belongs to the first.
    first = located.groupBy(*mg.KEY).agg(F.min("entity_id").alias("_first"))
    taken = mg.rows_for_keys(catalog, located).select(*mg.KEY).distinct().withColumn("_taken", F.lit(True))
    problem = (F.when(F.col("object_key").isNull(), "no object key")
               .when(C.unsafe_key_reason("object_key").isNotNull(), F.concat(F.lit("unsafe key: "), C.unsafe_key_reason("object_key")))
               .when(F.col("_taken") | (F.col("entity_id") != F.col("_first")), "another file has this key"))
    return located.join(first, mg.KEY, "left").join(taken, mg.KEY, "left").select(
        "entity_id", "source_url", *mg.KEY, problem.alias("problem"))


def ingest_missing_artwork(lake: Lake, zones: DataFrame, stamp: str, now: dt.datetime,
                           fetch: Callable[[str], bytes] = download,
                           layout: config.Layout = config.DEFAULT_LAYOUT) -> DataFrame:
    """Fetch, store and register the official artwork of every entity that has none in the catalog.

    ``fetch`` returns the bytes at a URL or raises.  It runs in the tasks, which store what they get at once, so no
    image is shuffled.  Each entity leaves one log row, 'success' or 'failed'.  Those that failed stay missing, and
    the next run tries them again.  Returns one row per image stored.
    """
    spark = lake.spark
    ensure_checkpoint_dir(spark)
    zone = zone_for(load_zones(zones), FILE_TYPE)
    missing = missing_artwork(lake, zones, stamp, layout)
    # Written once, so that nothing is fetched again when the outcome is read again.
    path = fresh_path(spark, "artwork")
    missing.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "entity_id").mapInPandas(
        _fetcher(lake.root, fetch), "entity_id long, source_url string, bucket_name string, object_key string, problem string, "
        "size_bytes long, checksum_sha256 string").write.parquet(path)
    fetched = spark.read.parquet(path).withColumns({
        "file_name": C.last_segment("object_key"), "file_type": F.lit(FILE_TYPE), "mime_type": lit_or_null(zone.mime_type),
        "source": F.lit(zone.source_label), "metadata_json": F.lit("{}"), "run_id": F.lit(0).cast("long")})
    stored, failed = fetched.filter(F.col("problem").isNull()), fetched.filter(F.col("problem").isNotNull())

    catalog = lake.catalog()
    changes = mg.merge_changes(catalog, stored, now).checkpoint()
    outcome = (F.lit("success").alias("status"), C.log_message("file_type", layout).alias("message"))
    columns = ["entity_id", *mg.KEY, "file_name", "size_bytes", "checksum_sha256"]
    rows = changes.select("file_id", *columns, *outcome).unionByName(failed.select(
        F.lit(None).cast("string").alias("file_id"), "entity_id", "bucket_name", F.coalesce("object_key", F.lit("")).alias("object_key"),
        F.coalesce("file_name", F.lit("")).alias("file_name"), "size_bytes", "checksum_sha256", F.lit("failed").alias("status"),
        F.col("problem").alias("message")))
    logged = rows.withColumns({"processed_at": mg.ts(now), "created_at": mg.ts(now), "source": F.lit(layout.batch_log_source),
                               "workflow_run_id": F.lit(stamp)})
    lake.publish(catalog=mg.apply_changes(catalog, changes),
                 log_rows=sequential_ids(logged, ["entity_id"], last_log_id(lake.log()), "log_id"))
    return stored.select("entity_id", "source_url", *mg.KEY, "file_name", "mime_type", "source", "size_bytes", "checksum_sha256")
