from pyspark.sql import functions as F

from lakeward.jobs import catalog as jobs
from lakeward.jobs.sql import reference_sql
from tests.oracle import assert_same

SQL = reference_sql()


def test_file_catalog_matches_sql(spark, sf_small):
    assert_same(jobs.file_catalog(spark, sf_small), SQL["file_catalog"], sf_small)


def test_latest_ingested_files_matches_sql(spark, sf_mid):
    assert_same(jobs.latest_ingested_files(spark, sf_mid), SQL["latest_ingested_files"], sf_mid)


def test_latest_created_files_matches_sql(spark, odd_dir):
    assert_same(jobs.latest_created_files(spark, odd_dir), SQL["latest_created_files"], odd_dir)


def test_top_k_is_a_limit_plan(spark, sf_small):
    plan = jobs.latest_ingested_files(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan or "TopK" in plan or "Limit" in plan


def test_run_stamp_truncates_and_ignores_session_zone(spark):
    import datetime as dt
    from lakeward.functions.columns import run_stamp
    df = spark.createDataFrame(
        [(dt.datetime(2026, 6, 18, 14, 36, 22, 999999, tzinfo=dt.timezone.utc),)], "ts timestamp")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert df.select(run_stamp("ts")).first()[0] == "20260618T143622Z"
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_internal_url_and_prefix_keep_nulls(spark):
    from lakeward.functions import columns as C
    df = spark.createDataFrame([("b", None, "ABCDEF0123456789"), ("b", "k", "abc")],
                               "b string, k string, c string")
    rows = df.select(C.internal_url("b", "k"), C.checksum_prefix("c")).collect()
    assert rows[0][0] is None and rows[0][1] == "ABCDEF012345"
    assert rows[1][0] == "s3://b/k" and rows[1][1] == "abc"
