"""Zone configuration: which bucket, key template, MIME type and label each
artifact kind uses.

``lake_zones`` is configuration, a handful of rows per lake.  It is read once
on the driver, checked, and turned into literal column expressions, so the
routing of billions of artifacts needs no join at all.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeward import config

# A configuration table larger than this is not configuration; refuse it.
MAX_ZONE_ROWS = 10_000


@dataclass(frozen=True)
class Zone:
    bucket_name: str
    file_type: str
    mime_type: str | None
    key_template: str
    source_label: str
    retention_days: int | None


class ZoneConfigError(ValueError):
    """The zone configuration is ambiguous or too large."""


def load_zones(zones: DataFrame) -> dict[str, Zone]:
    """The zones by file type; identical repeated rows count once.

    A file type configured by two different rows is an error.
    """
    rows = (zones.select("bucket_name", "file_type", "mime_type", "key_template",
                         "source_label", "retention_days")
            .dropDuplicates().limit(MAX_ZONE_ROWS + 1).collect())
    if len(rows) > MAX_ZONE_ROWS:
        raise ZoneConfigError(f"lake_zones holds more than {MAX_ZONE_ROWS} rows")
    by_type: dict[str, Zone] = {}
    for r in rows:
        if r.file_type in by_type:
            raise ZoneConfigError(f"file type {r.file_type!r} has two lake_zones rows")
        by_type[r.file_type] = Zone(**r.asDict())
    return by_type


def zone_for(zones: dict[str, Zone], file_type: str) -> Zone:
    if file_type not in zones:
        raise ZoneConfigError(f"no lake_zones row for file type {file_type!r}")
    return zones[file_type]


def route_zone(zones: DataFrame) -> DataFrame:
    """One row per artifact kind: bucket, file type, MIME type and source label."""
    by_type = load_zones(zones)
    rows = []
    for kind, file_type in config.KIND_FILE_TYPES.items():
        zone = by_type.get(file_type)
        source = config.API_SOURCE if kind == "api_raw" else (zone.source_label if zone else None)
        rows.append((kind, zone.bucket_name if zone else None, file_type,
                     zone.mime_type if zone else None, source))
    return zones.sparkSession.createDataFrame(
        rows, "kind string, bucket_name string, file_type string, mime_type string, source string")


def lit_or_null(value, dtype: str = "string") -> Column:
    return F.lit(value).cast(dtype)
