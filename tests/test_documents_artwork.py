"""Entities rebuilt from raw documents, and artwork fetched for entities without any, on made-up rows."""

import datetime as dt
import hashlib
import os
import tempfile

from pyspark.sql import functions as F

from lakeward import schemas
from lakeward.plans.artwork import ingest_missing_artwork
from lakeward.plans.lake import Lake
from lakeward.plans.maintenance import rebuild_entities_from_raw
from lakeward.sources.lake_root import list_lake_root

NOW = dt.datetime(2026, 7, 3, tzinfo=dt.timezone.utc)
ZONES = [("raw", "raw_json", "application/json", "{id}.json", "s", None), ("raw-old", "raw_json", None, "{id}.json", "s", None),
         ("art", "official_artwork", "image/png", "art/{id}/{name}_{stamp}.png", "copied", 5)]


def new_lake(spark):
    return Lake(spark, tempfile.mkdtemp(prefix="lakeward-lake-"))


def test_entities_come_from_their_latest_usable_document(spark):
    documents = [
        ("raw", "1/a.json", 1, b'{"id":1,"name":"old","height":7}'),
        ("raw", "1/b.json", 3, '﻿ {"id":1,"name":" Néw ","height":"7","weight":1.5,"base_experience":null,"types":["a"]}\n'.encode()),
        ("raw-old", "1/b.json", 2, b'{"id":1,"name":"older"}'),
        ("raw", "2/a", 1, b'{"id":9,"id":2,"name":"x","types":[{"type":{"name":"p"}},{"type":{"name":"q"}},"r"]}'),
        ("raw", "2/b", 1, b'{"id":2.0,"name":"tie","height":3,"types":[5,{"type":"q"}]}'),
        ("raw", "3/a", 1, b'{"id":9223372036854775807,"name":""}'),
        ("raw", "bad/a", 9, b'{"id":1,"name":"\xff"}'), ("raw", "bad/b", 9, b'{"id":1,"name":"x"} x'), ("raw", "bad/c", 9, b'[1]'),
        ("raw", "bad/d", 9, b'{"id":9223372036854775808,"name":"x"}'), ("raw", "bad/e", 9, b'{"id":"1","name":"x"}'),
        ("raw", "bad/f", 9, b'{"id":1,"name":5}'), ("raw", "bad/g", 9, b''), ("raw", "bad/h", 9, b'{"id":1,"name":"x"'),
        ("raw", "1/c.part", 9, b'{"id":1,"name":"x"}'), ("raw", "1/c_tmp.json", 9, b'{"id":1,"name":"x"}'),
        ("raw", "_tmp/c.json", 0, b'{"id":4,"name":"x"}'), ("other", "1/a", 9, b'{"id":1,"name":"x"}')]
    objects = spark.createDataFrame([(b, k, NOW + dt.timedelta(days=d), c) for b, k, d, c in documents], schemas.LAKE_OBJECTS)
    lake, zones = new_lake(spark), spark.createDataFrame(ZONES, schemas.LAKE_ZONES)
    got = {r.entity_id: tuple(r)[1:] for r in rebuild_entities_from_raw(lake, objects, zones).collect()}
    assert got == {
        1: (" Néw ", None, 1.5, None, "a", None, "raw", "1/b.json", 3),
        2: ("tie", 3.0, None, None, None, None, "raw", "2/b", 2),
        9223372036854775807: ("", None, None, None, None, None, "raw", "3/a", 1),
        4: ("x", None, None, None, None, None, "raw", "_tmp/c.json", 1)}
    unusable = lake.extra("unusable_documents", "object_key string, reason string").collect()
    assert {r.object_key[-1]: r.reason for r in unusable} == {
        "a": "not_utf8", "b": "trailing_text", "c": "not_json", "d": "no_id", "e": "no_id", "f": "no_name", "g": "not_json", "h": "not_json"}
    assert rebuild_entities_from_raw(lake, objects.limit(0), zones).count() == 0


def test_only_missing_artwork_is_fetched(spark):
    lake, zones = new_lake(spark), spark.createDataFrame(ZONES[2:], schemas.LAKE_ZONES)
    names = {1: "has", 2: "new", 3: "a/../b", 4: "down", 5: "é x", 6: "other"}
    stored = [("f1", 1, "art", "1.png", "1.png", "official_artwork"), ("f6", 6, "art", "6.svg", "6.svg", "sprite")]
    lake.publish(entities=spark.createDataFrame([(i, n, 1, "p", None, NOW) for i, n in names.items()], schemas.ENTITIES),
                 catalog=spark.createDataFrame([(*f, None, 1, "0" * 64, "s", None, None, NOW, NOW, NOW) for f in stored],
                                               schemas.CATALOG_FILES))
    asked = tempfile.mkdtemp(prefix="lakeward-asked-")

    def fetch(url, down=("4",)):
        """Made-up bytes; each call leaves a file, so that calls in tasks can be counted."""
        name = url.rsplit("/", 1)[1].removesuffix(".png")
        tempfile.mkstemp(prefix=f"{name}-", dir=asked)
        if name in down:
            raise OSError("no answer")
        return url.encode() if name != "5" else b""

    got = {r.entity_id: r for r in ingest_missing_artwork(lake, zones, "S", NOW, fetch).collect()}
    assert set(got) == {2, 5, 6}
    url = "https://assets.example.org/artwork/2.png"
    assert tuple(got[2])[1:] == (url, "art", "art/2/new_S.png", "new_S.png", "image/png", "copied", len(url),
                                 hashlib.sha256(url.encode()).hexdigest())
    with open(os.path.join(lake.root, "art/art/2/new_S.png"), "rb") as image:
        assert image.read() == url.encode()
    assert {(r.object_key, r.size_bytes) for r in list_lake_root(spark, lake.root).collect()} == {
        (r.object_key, r.size_bytes) for r in got.values()}
    assert sorted(f.split("-")[0] for f in os.listdir(asked)) == ["2", "4", "5", "6"]
    log = {r.entity_id: (r.status, r.file_id is None, r.workflow_run_id) for r in lake.log().collect()}
    assert log == {2: ("success", False, "S"), 5: ("success", False, "S"), 6: ("success", False, "S"), 3: ("failed", True, "S"),
                   4: ("failed", True, "S")}
    assert lake.catalog().filter(F.col("file_type") == "official_artwork").count() == 4 and lake.catalog().count() == 5

    again = ingest_missing_artwork(lake, zones, "T", NOW, lambda url: fetch(url, ())).collect()
    assert [r.entity_id for r in again] == [4]
    assert lake.log().count() == lake.log().select("log_id").distinct().count() == 7
