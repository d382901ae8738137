"""Commits after a crash, resumed runs, and odd values that must not stop a job."""

import datetime as dt
import json
import xml.dom.minidom
from decimal import Decimal

from pyspark.sql import functions as F

from lakeward.functions import columns as C
from lakeward.functions.jsontext import inspect_text, pretty_json_text
from lakeward.jobs._tables import Tables
from lakeward.operators.artifacts import badge_content
from lakeward.plans import maintenance
from lakeward.plans.lake import Lake, make_dirs
from lakeward.session import fresh_path


def test_commit_succeeds_after_one_that_stopped_at_any_step(spark, sf_small):
    lake = Lake(spark, fresh_path(spark, "crash"), base=sf_small)
    runs = spark.createDataFrame([(1, dt.datetime(2026, 7, 3))], "run_id long, finished_at timestamp")
    first = lake.publish(runs=runs)
    for i, place in enumerate(("catalog/v", "entities/v", "log/commit", "runs/commit", "commits/commit"), 1):
        make_dirs(spark, f"{lake.meta}/{place}={first + i}/_temporary")
    second = lake.publish(runs=runs, catalog=lake.catalog())
    assert second > first + 5 and lake.latest() == second
    assert lake.completed_runs().count() == 2
    assert lake.catalog().count() == Tables(spark, sf_small).catalog_files.count()


def test_resumed_runs_register_every_candidate_once(spark, sf_small):
    t = Tables(spark, sf_small)
    lake = Lake(spark, fresh_path(spark, "resume"), base=sf_small)
    now = dt.datetime(2026, 7, 3, tzinfo=dt.timezone.utc)
    resume = lambda: maintenance.resume_stopped_runs(lake, t.ingest_runs, t.candidate_files, t.lake_objects, now)
    done = {r.run_id: r.registered for r in resume().collect() if r.resumed}
    keys = {r.run_id: r.n for r in t.candidate_files.groupBy("run_id").agg(
        F.count_distinct("bucket_name", "object_key").alias("n")).collect()}
    assert done and all(n == keys[run] for run, n in done.items())
    assert not any(r.registered for r in resume().collect())


def test_stamp_does_not_depend_on_the_session_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        # 02:30 is skipped and 05:30 and 06:30 are one local hour on these days.
        seconds = [(1772937000,), (1793511000,), (1793514600,)]
        got = spark.createDataFrame(seconds, "s long").select(C.run_stamp(F.timestamp_seconds("s"))).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [r[0] for r in got] == [dt.datetime.fromtimestamp(s, dt.timezone.utc).strftime("%Y%m%dT%H%M%SZ") for s, in seconds]


def test_badge_with_a_control_character_is_xml(spark):
    row = spark.createDataFrame([(7, "a\x01b", "#000000", "#ffffff")],
                                "entity_id long, name string, primary_color string, secondary_color string")
    assert "A\ufffdB" in xml.dom.minidom.parseString(row.select(badge_content()).first()[0].encode()).toxml()


def test_odd_json_affects_only_its_own_row():
    # Texts damaged on purpose: half a surrogate pair, a huge number, deep nesting.
    half, huge, deep = '{"a":"\\ud800","a":1}', '{"a":1,"a":1e999}', "[" * 100_000
    assert pretty_json_text('{"a":"\\ud800"}') == '{\n  "a": "\\ud800"\n}'
    assert json.loads(pretty_json_text('{"a":1e999}'), parse_float=Decimal)["a"] == 10 ** 999
    assert pretty_json_text(deep) is None and not inspect_text(deep)[0]
    assert inspect_text(half)[0] and inspect_text(huge)[2]
