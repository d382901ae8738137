"""Whole jobs against a lake root: commits, atomic registration, idempotence."""

import hashlib
import os
import tempfile
import datetime as dt

from lakeward import schemas
from lakeward.jobs._tables import Tables
from lakeward.plans import  maintenance
from lakeward.plans.lake import Lake
from tests.conftest import data_root

NOW = dt.datetime(2026, 7, 3, tzinfo=dt.timezone.utc)


def fresh_root():
    return tempfile.mkdtemp(prefix="lakeward-lake-")


def small():
    return os.path.join(data_root(), "sf0.001")


def mid():
    return os.path.join(data_root(), "sf0.01")


def test_uncommitted_outputs_stay_invisible(spark):
    lake = Lake(spark, fresh_root(), base=small())
    empty = spark.createDataFrame([], schemas.CATALOG_FILES)
    empty.write.parquet(f"{lake.meta}/catalog/v=1")
    assert lake.latest() == 0 and lake.catalog().count() > 0


def test_init_lake_is_idempotent(spark):
    root = fresh_root()
    t = Tables(spark, small())
    first = sorted(maintenance.init_lake(spark, root, t.lake_zones, t.entities).collect())
    commits = Lake(spark, root).latest()
    second = sorted(maintenance.init_lake(spark, root, t.lake_zones, t.entities).collect())
    assert first == second and Lake(spark, root).latest() == commits == 1
    assert {(r.kind, r.name) for r in first} >= {("table", "catalog_files"), ("zone", "reports")}
    assert all(os.path.isdir(os.path.join(root, r.name)) for r in first if r.kind == "zone")


def test_resume_twice_registers_once(spark):
    t = Tables(spark, small())
    lake = Lake(spark, fresh_root(), base=small())
    first = {r.run_id: r for r in maintenance.resume_stopped_runs(
        lake, t.ingest_runs, t.candidate_files, t.lake_objects, NOW).collect()}
    log_after_first = lake.log().count()
    second = {r.run_id: r for r in maintenance.resume_stopped_runs(
        lake, t.ingest_runs, t.candidate_files, t.lake_objects, NOW).collect()}
    assert set(first) == set(second)
    assert all(r.registered == 0 for r in second.values())
    assert lake.log().count() == log_after_first


def odd():
    return os.path.join(data_root(), "odd")
