"""API responses, object listings and sketches, audit log queries."""

import datetime as dt
import hashlib
import json
import os

from pyspark.sql import functions as F

from lakeward import schemas
from lakeward.operators import audit as au
from lakeward.operators import storage as st
from lakeward.sources import objects as obj
from tests.conftest import data_root

T = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def responses(spark, rows):
    out = [(i + 1, run, f"https://api.example.org/v2/entity/{i}", i, T + dt.timedelta(seconds=s),
            status, "application/json", body) for i, (run, s, status, body) in enumerate(rows)]
    return spark.createDataFrame(out, schemas.API_RESPONSES)


# Made-up API bodies covering the ways a stored response can be unusable.
# Invented response bodies, some of them damaged on purpose.
BODIES = [
    (1, 0, 429, '{"detail":"Too many requests."}'),
    (1, 5, 200, '{"id":613,"name":"mosshorn","height":38,"types":[{"t":1},{"t":2}],"weight":207.0}'),
    (1, 9, 200, '{"id":613,"name":"mosshorn","height":38,"types":[{"t":1},{"t":2}],"weight":207.0}'),
    (2, 1, 200, '{"id":7,"id":8}'),
    (2, 2, 200, '{"id":7} tail'),
    (2, 3, 200, '<html></html>'),
    (2, 4, 200, '{"name":"noid"}'),
    (3, 1, 200, '\ufeff{"id":3,"name":"bom","height":null,"types":null}'),
    (4, 1, 404, '{"detail":"Not found."}'),
    (5, 1, 200, '{"id":5.0,"name":7,"base_experience":1}'),
]


def objects(spark, keys):
    return spark.createDataFrame([("b", k, T, c) for k, c in keys], schemas.LAKE_OBJECTS)


KEYS = [("a/b/c.json", b"x"), ("a/b/d.json", b"yy"), ("a/e", b""), ("top", b"zzz"),
        ("a//f", b"q"), ("a/b/c.json.part", b"x")]


def brute_listing(keys):
    out = {}
    for key, content in keys:
        segs = key.split("/")
        for pos in range(len(segs)):
            prefix = "" if pos == 0 else "/".join(segs[:pos]) + "/"
            name = segs[pos] + ("/" if pos < len(segs) - 1 else "")
            n, s = out.get((prefix, name), (0, 0))
            out[(prefix, name)] = (n + 1, s + len(content))
    return out


def test_list_prefix_matches_brute_force(spark):
    got = {(r.prefix, r.name): (r.objects, r.size_bytes)
           for r in obj.list_prefix(objects(spark, KEYS)).collect()}
    assert got == brute_listing(KEYS)


def test_list_tree_depths(spark):
    got = {r.prefix: (r.depth, r.objects) for r in obj.list_tree(objects(spark, KEYS)).collect()}
    assert got == {"a/": (1, 5), "a/b/": (2, 3), "a//": (2, 1)}


def test_duplicate_content_groups(spark):
    got = {r.object_key: r.copies for r in st.duplicate_content(objects(spark, KEYS)).collect()}
    assert got == {"a/b/c.json": 2, "a/b/c.json.part": 2}


def test_approx_distinct_is_exact_when_small_and_close_when_large(spark):
    small = objects(spark, KEYS)
    assert st.approx_distinct_checksums(small).first().distinct_contents == 5
    big = spark.range(0, 200000).select(
        F.lit("b").alias("bucket_name"), F.col("id").cast("string").alias("object_key"),
        F.lit(T).cast("timestamp").alias("modified_at"),
        F.encode((F.col("id") % 150000).cast("string"), "UTF-8").alias("content"))
    est = st.approx_distinct_checksums(big).first().distinct_contents
    assert abs(est - 150000) / 150000 < 0.05


def test_heavy_hitters_match_exact_counts(spark):
    log = spark.read.parquet(os.path.join(data_root(), "odd", "ingestion_log.parquet"))
    got = au.heavy_hitter_entities(log, 5).collect()
    exact = (log.filter("entity_id IS NOT NULL").dropDuplicates(["log_id"])
             .groupBy("entity_id").count().orderBy(F.desc("count"), "entity_id").limit(5).collect())
    assert [(r.entity_id, r.est_rows) for r in got] == [(r.entity_id, r["count"]) for r in exact]
    assert [r.rank for r in got] == [1, 2, 3, 4, 5]


def test_latest_log_entries_count_copies_once(spark):
    rows = [(i, None, 1, "f", "b", "k", T, "s", "success", None, 1, None, "w", T)
            for i in (1, 2, 3, 3, 3, 3, 4)]
    log = spark.createDataFrame(rows, schemas.INGESTION_LOG)
    assert [r.log_id for r in au.latest_log_entries(log, 3).collect()] == [4, 3, 2]
