"""Lazy access to the lake tables of one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeward.sources.tables import read_table


class Tables:
    """Attribute access to the tables of a folder, read on first use."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.tables_dir, name)
        return self._cache[name]
