"""A lake root: stored objects, catalog snapshots, an append-only log and commits.

Layout under the root::

    <bucket>/<key>                  stored objects (one file each)
    _lake/catalog/v=<n>/            catalog snapshot written by commit n
    _lake/entities/v=<n>/           entity snapshot written by commit n
    _lake/log/commit=<n>/           audit rows appended by commit n
    _lake/runs/commit=<n>/          run completions recorded by commit n
    _lake/commits/commit=<n>/       the commit marker (one small JSON file)

A registration writes its new snapshot and log rows to fresh paths, then the
marker; readers see only what a marker names.  A job that dies before the
marker leaves nothing visible, and no path that a reader may be reading is
ever overwritten.  The lake may start from a read-only folder of tables
(``base``), which acts as commit 0.  One writer at a time is assumed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward import schemas
from lakeward.sources.tables import read_table


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def make_dirs(spark: SparkSession, path: str) -> None:
    p, fs = _hadoop_path(spark, path)
    fs.mkdirs(p)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies right in a folder (none when it does not exist)."""
    p, fs = _hadoop_path(spark, path)
    return [status.getPath().getName() for status in fs.listStatus(p)] if fs.exists(p) else []


class Lake:
    """Catalog, log and entities of one lake root, as of its latest commit."""

    def __init__(self, spark: SparkSession, root: str, base: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = base
        self.meta = f"{self.root}/_lake"

    # -- commits ----------------------------------------------------------
    def commits(self) -> DataFrame | None:
        path = f"{self.meta}/commits"
        if not path_exists(self.spark, path):
            return None
        return self.spark.read.schema(
            "commit long, catalog long, entities long, log boolean, runs boolean, "
            "extras array<string>").json(path)

    def _markers(self) -> list:
        commits = self.commits()
        return [] if commits is None else commits.orderBy("commit").collect()

    def latest(self) -> int:
        markers = self._markers()
        return markers[-1].commit if markers else 0

    def _snapshot(self, name: str, base_name: str, schema) -> DataFrame:
        versions = [m[name] for m in self._markers() if m[name] is not None]
        if versions:
            return self.spark.read.schema(schema).parquet(f"{self.meta}/{name}/v={versions[-1]}")
        if self.base:
            return read_table(self.spark, self.base, base_name).select(*schema.fieldNames())
        return self.spark.createDataFrame([], schema)

    def catalog(self) -> DataFrame:
        return self._snapshot("catalog", "catalog_files", schemas.CATALOG_FILES)

    def entities(self) -> DataFrame:
        return self._snapshot("entities", "entities", schemas.ENTITIES)

    def _appended(self, name: str, field: str, schema) -> DataFrame | None:
        done = [m.commit for m in self._markers() if m[field]]
        if not done:
            return None
        paths = [f"{self.meta}/{name}/commit={c}" for c in done]
        return self.spark.read.schema(schema).parquet(*paths)

    def log(self) -> DataFrame:
        """The latest log snapshot (or the base log) followed by every later append.

        A commit with a ``log_snapshot`` extra rewrites the log as a whole,
        for example without the copies of rows appended twice.
        """
        markers = self._markers()
        rewrites = [m.commit for m in markers if m.extras and "log_snapshot" in m.extras]
        since = rewrites[-1] if rewrites else 0
        parts = []
        if rewrites:
            parts.append(self.appended_extra("log_snapshot", since, schemas.INGESTION_LOG))
        elif self.base:
            parts.append(read_table(self.spark, self.base, "ingestion_log")
                         .select(*schemas.INGESTION_LOG.fieldNames()))
        done = [m.commit for m in markers if m.log and m.commit > since]
        if done:
            parts.append(self.spark.read.schema(schemas.INGESTION_LOG).parquet(
                *[f"{self.meta}/log/commit={c}" for c in done]))
        if not parts:
            return self.spark.createDataFrame([], schemas.INGESTION_LOG)
        return reduce(lambda a, b: a.unionByName(b), parts)

    def appended_log(self, commit: int) -> DataFrame:
        """The audit rows appended by one commit."""
        return self.spark.read.schema(schemas.INGESTION_LOG).parquet(
            f"{self.meta}/log/commit={commit}")

    def completed_runs(self) -> DataFrame:
        """Runs marked finished by lake jobs: (run_id, finished_at)."""
        schema = "run_id long, finished_at timestamp"
        appended = self._appended("runs", "runs", schema)
        return appended if appended is not None else self.spark.createDataFrame([], schema)

    # -- publishing -------------------------------------------------------
    def extra(self, name: str, schema) -> DataFrame:
        """Union of the ``name`` tables written by every commit that has one."""
        done = [m.commit for m in self._markers() if m.extras and name in m.extras]
        if not done:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(
            *[f"{self.meta}/{name}/commit={c}" for c in done])

    def appended_extra(self, name: str, commit: int, schema) -> DataFrame:
        """The ``name`` table of one commit."""
        return self.spark.read.schema(schema).parquet(f"{self.meta}/{name}/commit={commit}")

    def publish(self, catalog: DataFrame | None = None, log_rows: DataFrame | None = None,
                entities: DataFrame | None = None, runs: DataFrame | None = None,
                extras: dict | None = None) -> int:
        """Write the given outputs to fresh paths, then the commit marker.

        ``extras`` are further tables (name -> DataFrame) that become visible
        with this commit and no earlier, such as the results of a job.
        A commit that stopped half-way leaves folders that no marker names;
        their number is skipped.  One job commits to a lake at a time.
        """
        n = self.latest() + 1
        written = [f"{name}/commit" for name in ("commits", "log", "runs", *(extras or {}))]
        while any(path_exists(self.spark, f"{self.meta}/{place}={n}")
                  for place in ["catalog/v", "entities/v", *written]):
            n += 1
        for name, df in (extras or {}).items():
            df.write.mode("errorifexists").parquet(f"{self.meta}/{name}/commit={n}")
        if catalog is not None:
            catalog.select(*schemas.CATALOG_FILES.fieldNames()).write.mode("errorifexists") \
                .parquet(f"{self.meta}/catalog/v={n}")
        if entities is not None:
            entities.select(*schemas.ENTITIES.fieldNames()).write.mode("errorifexists") \
                .parquet(f"{self.meta}/entities/v={n}")
        if log_rows is not None:
            log_rows.select(*schemas.INGESTION_LOG.fieldNames()).write.mode("errorifexists") \
                .parquet(f"{self.meta}/log/commit={n}")
        if runs is not None:
            runs.select("run_id", "finished_at").write.mode("errorifexists") \
                .parquet(f"{self.meta}/runs/commit={n}")
        marker = self.spark.createDataFrame(
            [(n if catalog is not None else None, n if entities is not None else None,
              log_rows is not None, runs is not None, sorted(extras or {}))],
            "catalog long, entities long, log boolean, runs boolean, extras array<string>")
        marker.coalesce(1).write.mode("errorifexists").json(f"{self.meta}/commits/commit={n}")
        return n

    def zone_path(self, bucket: str) -> str:
        return f"{self.root}/{bucket}"
