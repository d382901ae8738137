"""Keys that several runs or catalog rows share, and queries over small made-up tables."""

import datetime as dt
import hashlib
import os

import pandas as pd
import pytest

from lakeward import schemas
from lakeward.operators import catalog, merge, quality
from lakeward.operators.artifacts import assemble_report, report_rows
from lakeward.plans import maintenance
from lakeward.plans.lake import Lake
from lakeward.session import ensure_checkpoint_dir, fresh_path

NOW = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)


def day(n):
    return dt.datetime(2026, 1, n, tzinfo=dt.timezone.utc)


def table(spark, schema, rows):
    """Rows given as dicts; columns left out are null."""
    return spark.createDataFrame([tuple(r.get(c) for c in schema.fieldNames()) for r in rows], schema)


def candidate(i, run, key, **more):
    return {"candidate_id": i, "run_id": run, "entity_id": run, "bucket_name": "raw", "object_key": key,
            "file_name": f"run{run}", "file_type": "raw_json", "size_bytes": run * 10, "source": "made-up",
            "metadata_json": "{}"} | more


@pytest.fixture()
def lake(spark):
    ensure_checkpoint_dir(spark)
    lake = Lake(spark, fresh_path(spark, "repairs"))
    files = [("a", "x", 1, 5, 30), ("b", "x", 2, 3, 20), ("c", "X", 3, 3, 10), ("d", "x", 4, 9, None)]
    lake.publish(
        catalog=table(spark, schemas.CATALOG_FILES, [
            {"file_id": i, "bucket_name": "raw", "object_key": k, "file_name": i, "entity_id": n, "size_bytes": size,
             "created_at": day(10 - n), "ingested_at": day(seen + 10), "updated_at": day(30)}
            for i, k, n, seen, size in files]),
        log_rows=table(spark, schemas.INGESTION_LOG, [
            {"log_id": n, "file_id": i} for n, i in ((1, "a"), (2, "b"), (2, "b"), (3, "c"), (4, None), (5, "d"))]),
        entities=table(spark, schemas.ENTITIES, [{"entity_id": n, "name": str(n)} for n in (1, 2, 3)]))
    return lake


def test_double_catalog_rows_become_one_and_the_log_follows(lake):
    first = {r.file_id: r for r in maintenance.merge_double_catalogued_files(lake, NOW).collect()}
    assert set(first) == {"c", "d"}
    kept = first["d"]
    assert (kept.entity_id, kept.file_name, kept.size_bytes, kept.log_rows) == (4, "d", None, 3)
    assert kept.created_at < first["c"].created_at < kept.ingested_at < first["c"].updated_at < kept.updated_at
    assert sorted((r.log_id, r.file_id) for r in lake.log().collect() if r.file_id) == [
        (1, "d"), (2, "d"), (2, "d"), (3, "c"), (5, "d")]
    commits = lake.latest()
    again = {r.file_id: r for r in maintenance.merge_double_catalogued_files(lake, day(1)).collect()}
    assert again == first and lake.latest() == commits


def test_candidates_list_every_rule_they_break(spark, lake):
    good = hashlib.sha256(b"").hexdigest()
    rows = [candidate(1, 1, "ok", checksum_sha256=good), candidate(2, 1, "/up", size_bytes=-1, checksum_sha256=good.upper()),
            candidate(3, 2, "k", file_type="RAW_JSON"), candidate(4, 2, "k", metadata_json="{"), candidate(5, 1, "n", entity_id=99),
            candidate(6, 1, "s", source=None)]
    got = {r.candidate_id: r.rules for r in quality.validate_candidates(
        table(spark, schemas.CANDIDATE_FILES, rows), lake.entities()).collect()}
    assert got == {2: ["size", "checksum", "unsafe_key"], 3: ["enum", "repeated_key"], 4: ["metadata", "repeated_key"],
                   5: ["unknown_entity"], 6: ["not_null"]}


def test_size_quantiles_skip_unknown_sizes(spark):
    rows = [{"file_type": "other", "size_bytes": n} for n in range(1, 101)] + [
        {"file_type": "other", "size_bytes": -5}, {"file_type": "other"}, {"file_type": "raw_json"}]
    got = catalog.approx_size_quantiles(table(spark, schemas.CATALOG_FILES, rows)).collect()
    assert [tuple(r) for r in got] == [("other", 100, 50, 90, 99)]


def test_records_name_new_entities_and_rename_known_ones(spark, lake):
    records = spark.createDataFrame([(1, 1, 1, "old", "a"), (2, 1, 1, "new", "b,c"), (1, 2, 8, "eight", "d"), (1, 3, None, "none", "e")],
                                    "run_id long, line_no int, entity_id long, name string, types_csv string")
    got = {r.entity_id: (r.name, r.primary_type, r.secondary_type)
           for r in merge.register_entities_from_records(lake.entities(), records, NOW).collect()}
    assert got[1] == ("new", "b", "c") and got[8] == ("eight", "d", None) and set(got) == {1, 2, 3, 8}
