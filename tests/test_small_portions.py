"""Large documents reach Python a few at a time, and large tables stay where they lie."""

from pyspark.sql import functions as F
from pyspark.util import PythonEvalType

from lakeward.functions import jsontext
from lakeward.operators.merge import split_by_hash
from lakeward.sources.http import fetch_http_json


def test_json_helpers_take_few_documents_at_once():
    helpers = (jsontext.inspect_json_udf, jsontext.pretty_json_udf, jsontext.canonical_json_udf)
    assert {helper.evalType for helper in helpers} == {PythonEvalType.SQL_BATCHED_UDF}


class CountingTransport:
    """Answers each URL with the number of URLs asked for at once."""

    def fetch_many(self, urls, attempt):
        return [(200, "text/plain", str(len(urls))) for _ in urls]


def test_answers_are_fetched_in_portions(spark):
    urls = spark.range(1200).select(F.concat(F.lit("u"), "id").alias("url"))
    got = fetch_http_json(urls, CountingTransport, partitions=1).collect()
    assert len({r.url for r in got}) == len(got) == 1200 and max(int(r.body) for r in got) <= 500


def test_rows_are_split_by_few_hashes_without_a_shuffle(spark):
    rows = spark.range(1000).select("id", F.when(F.col("id") != 7, F.col("id").cast("string")).alias("name"))
    hashes = rows.where("id < 3 or id = 7").select(F.xxhash64("name").alias("_hash"))
    found, others = split_by_hash(rows, ["name"], hashes)
    assert sorted(r.id for r in found.collect()) == [0, 1, 2, 7] and others.count() == 996
    assert all("hashpartitioning" not in part._jdf.queryExecution().toString() for part in (found, others))
