"""API responses and the raw objects of the API path."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeward import config
from lakeward.jobs._tables import Tables
from lakeward.operators import payload as pl


def parse_api_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usability, rejection reason and the chosen response of every run."""
    return pl.parse_api_responses(Tables(spark, tables_dir).api_responses)


def type_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of types in every successful JSON object response."""
    return pl.type_count(Tables(spark, tables_dir).api_responses)


def extract_payload_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entity id, name and catalog metadata of every run's chosen response."""
    return pl.extract_payload_metadata(pl.chosen_responses(Tables(spark, tables_dir).api_responses))


def reserialize_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every run's chosen response pretty-printed for the raw zone."""
    return pl.reserialize_json(pl.chosen_responses(Tables(spark, tables_dir).api_responses))


def prepare_raw_object(spark: SparkSession, tables_dir: str,
                       layout: config.Layout = config.DEFAULT_LAYOUT) -> DataFrame:
    """The raw object and catalog descriptor of every API run."""
    t = Tables(spark, tables_dir)
    return pl.prepare_raw_object(pl.chosen_responses(t.api_responses), t.ingest_runs,
                                 t.lake_zones, layout)
