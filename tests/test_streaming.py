"""Streaming: audit totals where late rows count and copies do not, and rows staged while their run is open."""

import datetime as dt
import os
import tempfile

from lakeward import schemas
from lakeward.operators.audit import run_outcomes
from lakeward.streaming import log_totals

T = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)


def row(log_id, run, status="success", file_id="f", size=10, late=0):
    return (log_id, file_id, 1, "n", "b", f"k{log_id}", T + dt.timedelta(hours=run), "batch-script",
            status, None, size, None, f"run-{run}", T + dt.timedelta(hours=run, minutes=late))


def test_stream_totals_equal_batch_totals_across_a_restart(spark):
    base = tempfile.mkdtemp(prefix="lakeward-stream-")
    first = [row(1, 1), row(2, 1, file_id="g"), row(3, 2, "failed", None, None), row(2, 1, file_id="g")]
    second = [row(4, 1, "skipped"), row(5, 3, file_id="h", size=7), row(1, 1), row(6, 1, file_id="f")]
    runs = spark.createDataFrame(
        [(r, f"run-{r}", "batch", "S", T, T + dt.timedelta(hours=r), T, 25) for r in (1, 2, 3, 4)],
        schemas.INGEST_RUNS)
    candidates = spark.createDataFrame([], schemas.CANDIDATE_FILES)
    for part in (first, second):
        spark.createDataFrame(part, schemas.INGESTION_LOG).coalesce(1).write.mode("append") \
            .parquet(f"{base}/source")
        query = log_totals.start_log_run_totals(spark, f"{base}/source", f"{base}/totals",
                                                f"{base}/checkpoint")
        query.awaitTermination()
    got = log_totals.run_totals_view(spark, f"{base}/totals", runs, candidates)
    full = spark.createDataFrame(first + second, schemas.INGESTION_LOG)
    want = run_outcomes(runs, full, candidates)
    assert sorted(got.collect()) == sorted(want.collect())
    one = {r.run_id: r for r in got.collect()}
    assert (one[1].succeeded, one[1].skipped, one[1].files, one[1].bytes) == (3, 1, 2, 30)
