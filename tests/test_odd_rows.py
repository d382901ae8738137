"""Rows that tables seldom hold, with the expected results written out; all values are made up."""

import datetime as dt
import json
import os

import pytest

from lakeward import schemas
from lakeward.functions.jsontext import inspect_text, pretty_json_text
from lakeward.operators import audit, storage
from lakeward.plans import maintenance
from lakeward.plans.lake import Lake
from lakeward.session import ensure_checkpoint_dir, fresh_path
from lakeward.sources.http import UrllibTransport, fetch_http_json

NOW = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)


def table(spark, schema, rows):
    """Rows given as dicts; columns left out are null."""
    return spark.createDataFrame([tuple(r.get(c) for c in schema.fieldNames()) for r in rows], schema)


def test_history_keeps_rows_without_bucket_or_time(spark):
    at = lambda day: dt.datetime(2026, 1, day, tzinfo=dt.timezone.utc)
    rows = [(1, None, "k", at(1), "a"), (2, None, "k", at(9), "b"), (3, "x", "k", None, "a"), (4, "x", "k", at(2), "a"), (5, "x", None, None, None)]
    log = table(spark, schemas.INGESTION_LOG, [
        {"log_id": i, "bucket_name": b, "object_key": k, "processed_at": t, "checksum_sha256": c} for i, b, k, t, c in rows])
    got = {r.log_id: (r.seq, r.prev_checksum, r.changed) for r in audit.file_history(log).collect()}
    assert got == {1: (1, None, False), 2: (2, "a", True), 3: (1, None, False), 4: (2, "a", False), 5: (1, None, False)}


def test_two_rows_of_one_file_id_and_location_become_one(spark):
    ensure_checkpoint_dir(spark)
    lake = Lake(spark, fresh_path(spark, "odd-rows"))
    same = {"file_id": "f", "bucket_name": "b", "object_key": "k", "entity_id": 1, "created_at": NOW, "ingested_at": NOW}
    lake.publish(catalog=table(spark, schemas.CATALOG_FILES, [same, same]),
                 log_rows=table(spark, schemas.INGESTION_LOG, [{"log_id": 1, "file_id": "f"}]))
    got = maintenance.merge_double_catalogued_files(lake, NOW).collect()
    assert [(r.file_id, r.log_rows) for r in got] == [("f", 1)] and lake.catalog().count() == 1


def test_usage_of_files_without_a_type(spark):
    files = table(spark, schemas.CATALOG_FILES, [
        {"file_id": "1", "bucket_name": "b", "object_key": "k", "size_bytes": 5}, {"file_id": "2", "bucket_name": "b", "object_key": "l", "size_bytes": -1},
        {"file_id": "3", "bucket_name": "b", "object_key": "m", "file_type": "t", "size_bytes": 7}])
    objects = table(spark, schemas.LAKE_OBJECTS, [
        {"bucket_name": "b", "object_key": "k", "content": b"1234"}, {"bucket_name": "b", "object_key": "loose", "content": b"12"}])
    zones = table(spark, schemas.LAKE_ZONES, [{"bucket_name": "c", "file_type": "t"}])
    got = sorted(tuple(r) for r in storage.zone_storage_usage(files, objects, zones).fillna("", subset=["file_type"]).collect())
    assert got == [("b", "", 2, 5, 6), ("b", "t", 1, 7, 0), ("c", "t", 0, 0, 0)]


def test_a_file_id_stored_twice_has_one_status(spark):
    files = table(spark, schemas.CATALOG_FILES, [{"file_id": "f"}, {"file_id": "f"}, {"file_id": "g"}])
    log = table(spark, schemas.INGESTION_LOG, [{"log_id": 1, "file_id": "f", "status": "failed", "processed_at": NOW}])
    got = sorted(tuple(r) for r in audit.latest_status_per_file(log, files).select("file_id", "status", "events").collect())
    assert got == [("f", "failed", 1), ("g", None, 0)]


def test_urls_that_cannot_be_asked_give_rows(spark, tmp_path):
    (tmp_path / "a.json").write_text("{}")
    urls = ["not a url", "http://a b/", "", f"file://{tmp_path}/a.json", f"file://{tmp_path}/missing"]
    got = fetch_http_json(spark.createDataFrame([(u,) for u in urls], "url string"), UrllibTransport, max_attempts=2, backoff=0.0)
    assert {r.url: r.body for r in got.collect()} == {u: "{}" if u.endswith("a.json") else None for u in urls}


@pytest.mark.parametrize("number", ["1e5000", "-1.5E+4001", "1e-5000", "9" * 5000, "-" + "1" * 700])
def test_numbers_beyond_a_float_keep_their_digits(number):
    parsed, is_object, _, trailing, numeric_id, compact = inspect_text(f' {{"id": {number}, "a": [{number}, 0.50, "é"]}}')
    assert parsed and is_object and numeric_id and not trailing
    assert compact == f'{{"id":{number},"a":[{number},0.5,"é"]}}'
    assert pretty_json_text(f"[{number}]") == f"[\n  {number}\n]"


def test_numbers_within_a_float_print_as_before():
    assert pretty_json_text("[1e2,0.0,0e-9999,-0.10]") == "[\n  100,\n  0,\n  0,\n  -0.1\n]"
    assert json.loads(inspect_text('{"a":1e2}')[-1]) == {"a": 100}
