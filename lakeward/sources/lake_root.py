"""Read the objects that lie as files below a lake root.

Spark's own file sources hide empty files and names that start with '_' or
'.', and they list every file on the driver.  Here tasks list the folders, one
level at a time, and then read the objects, so the driver sees neither names nor bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward._executor import ship_module
from lakeward.session import ensure_checkpoint_dir
from lakeward.sinks.objects import TEMPORARY, filesystem_of, stored_name

ship_module(__name__)

# The folder below a root that holds the lake's own tables.
TABLES_FOLDER = "_lake"
# Rows and bytes that a task hands over at once, and bytes that it reads at once of one object.
_ROWS, _BYTES, _READ = 10_000, 64 << 20, 8 << 20


def _lister(root: str) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """For each folder: its files, but for unfinished writes, and the folders right below it."""
    def list_folders(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs
        filesystem, base = filesystem_of(root)
        for batch in batches:
            for folder in batch["path"]:
                found = filesystem.get_file_info(fs.FileSelector(f"{base}/{folder}".rstrip("/"), allow_not_found=True))
                found = [i for i in found if not (i.base_name.startswith(TEMPORARY[0]) and i.base_name.endswith(TEMPORARY[1]))]
                for start in range(0, len(found), _ROWS):
                    part = found[start:start + _ROWS]
                    yield pd.DataFrame({
                        "path": (paths := [i.path[len(base):].lstrip("/") for i in part]),
                        "name": [stored_name(path) for path in paths],
                        "is_folder": [i.type == fs.FileType.Directory for i in part],
                        "size_bytes": pd.array([i.size for i in part], "Int64"),
                        "modified_at": pd.to_datetime([i.mtime for i in part], utc=True)})
    return list_folders


def _spread(df: DataFrame, rows: int) -> DataFrame:
    """Deal ``rows`` small rows, each of which may mean much work, over the session's usual number of tasks."""
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(min(rows, tasks), 1), "path")


def _list_files(spark: SparkSession, root: str) -> DataFrame:
    """Every object below a lake root, with the ``path`` at which it lies there."""
    ensure_checkpoint_dir(spark)
    folders, count, levels = spark.createDataFrame([("",)], "path string"), 1, []
    while count:
        found = _spread(folders, count).mapInPandas(
            _lister(root), "path string, name string, is_folder boolean, size_bytes long, modified_at timestamp").checkpoint()
        levels.append(found.where("not is_folder and contains(path, '/')"))
        folders = found.where(F.col("is_folder") & (F.col("path") != TABLES_FOLDER)).select("path")
        count = folders.count()
    files = reduce(DataFrame.union, levels)
    return files.select(F.substring_index("name", "/", 1).alias("bucket_name"),
                        F.substr("name", F.instr("name", "/") + 1).alias("object_key"), "size_bytes", "modified_at", "path")


def list_lake_root(spark: SparkSession, root: str) -> DataFrame:
    """``bucket_name, object_key, size_bytes, modified_at`` of every object below a lake root.

    The first folder below the root is the bucket.  A root that does not exist has no objects.
    """
    return _list_files(spark, root).drop("path")


def _read_listed(listed: DataFrame, reader: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]], schema: str) -> DataFrame:
    return _spread(listed, listed.count()).mapInPandas(reader, schema)


def scan_lake_root(spark: SparkSession, root: str) -> DataFrame:
    """``bucket_name, object_key, size_bytes, checksum_sha256, modified_at`` of every object below a lake root.

    Objects are read piece by piece where their task runs, and only the descriptors leave it.
    An object that is deleted during the scan is left out.
    """
    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, base = filesystem_of(root)
        for batch in batches:
            rows = []
            for row in batch.itertuples(index=False):
                total, size = hashlib.sha256(), 0
                try:
                    with filesystem.open_input_stream(f"{base}/{row.path}") as source:
                        while piece := source.read(_READ):
                            total.update(piece)
                            size += len(piece)
                except FileNotFoundError:
                    continue
                rows.append((row.bucket_name, row.object_key, size, total.hexdigest(), row.modified_at))
            yield pd.DataFrame(rows, columns=["bucket_name", "object_key", "size_bytes", "checksum_sha256", "modified_at"])

    return _read_listed(_list_files(spark, root), digest,
                        "bucket_name string, object_key string, size_bytes long, checksum_sha256 string, modified_at timestamp")


def read_lake_root(spark: SparkSession, root: str) -> DataFrame:
    """The objects below a lake root as an object table: ``bucket_name, object_key, modified_at, content``."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, base = filesystem_of(root)
        columns = ["bucket_name", "object_key", "modified_at", "content"]
        for batch in batches:
            rows, held = [], 0
            for row in batch.itertuples(index=False):
                try:
                    with filesystem.open_input_stream(f"{base}/{row.path}") as source:
                        content = source.read()
                except FileNotFoundError:
                    continue
                rows.append((row.bucket_name, row.object_key, row.modified_at, content))
                held += len(content)
                if held >= _BYTES:
                    yield pd.DataFrame(rows, columns=columns)
                    rows, held = [], 0
            yield pd.DataFrame(rows, columns=columns)

    return _read_listed(_list_files(spark, root), read,
                        "bucket_name string, object_key string, modified_at timestamp, content binary")
