"""Batch artifacts: raw JSON documents, SVG badges, report rows and reports.

Rendering is a narrow projection of built-in string functions over the
records, so documents are produced where the records are, with no shuffle.
Only the report needs a grouping (one CSV text per run).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeward import config
from lakeward.functions import columns as C
from lakeward.operators.zones import load_zones, zone_for
from lakeward.sources.records import scan_delimited_records

# Default badge: a 256x256 SVG with the primary colour as background, the
# secondary colour as emblem, the display name and '#id' as captions.  Slots:
# {primary_color}, {secondary_color}, {display_name}, {entity_ref}.
DEFAULT_BADGE_TEMPLATE = (
    '<svg xmlns="http://www.w3.org/2000/svg" width="256" height="256" viewBox="0 0 256 256">\n'
    '  <rect width="256" height="256" rx="24" fill="{primary_color}"/>\n'
    '  <polygon points="128,36 214,178 42,178" fill="{secondary_color}" stroke="#1f1f1f" '
    'stroke-width="6"/>\n'
    '  <circle cx="128" cy="128" r="22" fill="#fafafa"/>\n'
    '  <circle cx="128" cy="128" r="9" fill="#1f1f1f"/>\n'
    '  <line x1="70" y1="196" x2="186" y2="196" stroke="#1f1f1f" stroke-width="4"/>\n'
    '  <text x="128" y="222" font-family="sans-serif" font-size="22" text-anchor="middle">'
    '{display_name}</text>\n'
    '  <text x="128" y="246" font-family="sans-serif" font-size="16" text-anchor="middle">'
    '{entity_ref}</text>\n'
    '  <desc>generated badge</desc>\n'
    '  <title>badge</title>\n'
    '</svg>\n')

BADGE_SLOTS = ("primary_color", "secondary_color", "display_name", "entity_ref")


def batch_records(lines: DataFrame, runs: DataFrame, complete_only: bool = True) -> DataFrame:
    """Parsed records of batch runs with their run's stamp and report owner.

    With ``complete_only`` the records must have all four numbers, as the raw
    document needs them.
    """
    records = scan_delimited_records(lines)
    if complete_only:
        records = records.filter(F.col("entity_id").isNotNull() & F.col("height").isNotNull()
                                 & F.col("weight").isNotNull()
                                 & F.col("base_experience").isNotNull())
    batch = runs.filter(F.col("path") == "batch").select("run_id", "stamp", "owner_entity_id")
    return records.join(batch, "run_id", "inner")


def raw_json_content(layout: config.Layout = config.DEFAULT_LAYOUT) -> Column:
    """The 13-line raw document of a record (columns of ``batch_records``)."""
    artwork = F.concat(F.lit(layout.artwork_base.rstrip("/") + "/"),
                       F.col("entity_id").cast("string"), F.lit(".png"))
    return F.concat(
        F.lit('{\n  "id": '), F.col("entity_id").cast("string"),
        F.lit(',\n  "name": '), C.json_string("name"),
        F.lit(',\n  "height": '), F.col("height").cast("string"),
        F.lit(',\n  "weight": '), F.col("weight").cast("string"),
        F.lit(',\n  "base_experience": '), F.col("base_experience").cast("string"),
        F.lit(',\n  "types": '), C.list_to_json_array("types_csv"),
        F.lit(',\n  "sprites": {\n    "official_artwork": '), C.json_string(artwork),
        F.lit('\n  },\n  "source": '), C.json_string(F.lit(layout.raw_source)),
        F.lit(',\n  "generated_at": '), C.json_string("stamp"),
        F.lit("\n}\n"))


def render_raw_json(records: DataFrame, layout: config.Layout = config.DEFAULT_LAYOUT) -> DataFrame:
    """Raw document bytes (as UTF-8 text), size and SHA-256 per record."""
    return (records.withColumn("content", raw_json_content(layout))
            .select("line_id", "run_id", "entity_id", "content",
                    C.content_size("content").alias("size_bytes"),
                    C.content_sha256("content").alias("checksum_sha256")))


def badge_content(template: str = DEFAULT_BADGE_TEMPLATE) -> Column:
    """Badge text from a template; name and id XML-escaped, colours verbatim."""
    values = {
        "primary_color": F.col("primary_color"),
        "secondary_color": F.col("secondary_color"),
        "entity_ref": C.xml_escape(F.concat(F.lit("#"), F.col("entity_id").cast("string"))),
        "display_name": C.xml_escape(C.display_name("name")),
    }
    return C.fill_template(F.lit(template), values, last="display_name")


def render_badge_svg(records: DataFrame, template: str = DEFAULT_BADGE_TEMPLATE) -> DataFrame:
    """SVG badge per record, with its unescaped display name and byte size."""
    return (records.withColumn("content", badge_content(template))
            .select("line_id", "run_id", "entity_id",
                    C.display_name("name").alias("display_name"), "primary_color",
                    "secondary_color", "content", C.content_size("content").alias("size_bytes")))


def object_key_for(template: str) -> Column:
    """Fill a zone key template with the record's id, name (verbatim) and stamp."""
    return C.fill_template(F.lit(template),
                           {"id": F.col("entity_id").cast("string"), "stamp": F.col("stamp"),
                            "name": F.col("name")}, last="name")


def derive_object_key(records: DataFrame, zones: DataFrame) -> DataFrame:
    """Bucket, object key and file name of each record's raw document and badge."""
    by_type = load_zones(zones)
    raw, badge = zone_for(by_type, "raw_json"), zone_for(by_type, "sprite")
    kinds = F.array(
        F.struct(F.lit("raw").alias("kind"), F.lit(raw.bucket_name).alias("bucket_name"),
                 object_key_for(raw.key_template).alias("object_key")),
        F.struct(F.lit("badge").alias("kind"), F.lit(badge.bucket_name).alias("bucket_name"),
                 object_key_for(badge.key_template).alias("object_key")))
    return (records.select("line_id", F.inline(kinds))
            .select("line_id", "kind", "bucket_name", "object_key",
                    C.last_segment("object_key").alias("file_name")))


def report_key(zones: dict, stamp: Column) -> Column:
    zone = zone_for(zones, "report_csv")
    return C.fill_template(F.lit(zone.key_template), {"stamp": stamp})


def artifacts(records: DataFrame, zones: DataFrame,
              template: str = DEFAULT_BADGE_TEMPLATE,
              layout: config.Layout = config.DEFAULT_LAYOUT) -> DataFrame:
    """Raw document and badge of every record, rendered and routed.

    One row per (record, kind) with run, position (raw 2i-1, badge 2i for the
    record's rank i in line order), descriptor columns and ``content``.
    Positions are ranked per run on the grouped minimum of line numbers, so
    even a very large run is numbered without a single-task sort.
    """
    by_type = load_zones(zones)
    raw, badge = zone_for(by_type, "raw_json"), zone_for(by_type, "sprite")
    from lakeward.operators.numbering import dense_rank_within
    ranked = dense_rank_within(records, "run_id", ["line_no", "line_id"], "record_pos")
    kinds = F.array(
        F.struct(F.lit("raw").alias("kind"), F.lit(0).alias("kind_pos"),
                 F.lit(raw.bucket_name).alias("bucket_name"),
                 object_key_for(raw.key_template).alias("object_key"),
                 F.lit(raw.file_type).alias("file_type"),
                 F.lit(raw.mime_type).cast("string").alias("mime_type"),
                 F.lit(raw.source_label).alias("source"),
                 C.provenance_source_url("name", layout).alias("source_url"),
                 raw_json_content(layout).alias("text")),
        F.struct(F.lit("badge").alias("kind"), F.lit(1).alias("kind_pos"),
                 F.lit(badge.bucket_name).alias("bucket_name"),
                 object_key_for(badge.key_template).alias("object_key"),
                 F.lit(badge.file_type).alias("file_type"),
                 F.lit(badge.mime_type).cast("string").alias("mime_type"),
                 F.lit(badge.source_label).alias("source"),
                 F.lit(None).cast("string").alias("source_url"),
                 badge_content(template).alias("text")))
    out = ranked.select("run_id", "line_id", "line_no", "entity_id", "name", "types_csv",
                        "primary_color", "stamp", "owner_entity_id", "record_pos",
                        F.inline(kinds))
    return out.select(
        "run_id", "line_id", "entity_id", F.col("name").alias("entity_name"), "types_csv",
        "primary_color", "stamp", "owner_entity_id",
        ((F.col("record_pos") - 1) * 2 + 1 + F.col("kind_pos")).cast("int").alias("position"),
        "kind", "bucket_name", "object_key", C.last_segment("object_key").alias("file_name"),
        "file_type", "mime_type", "source", "source_url",
        F.encode("text", "UTF-8").alias("content"),
        C.content_size("text").alias("size_bytes"),
        C.content_sha256("text").alias("checksum_sha256"))


def report_rows(artifact_rows: DataFrame) -> DataFrame:
    """The report rows of each run: one per raw document and badge, in order."""
    return artifact_rows.select(
        "run_id", "position", "entity_id", "entity_name", "bucket_name", "object_key",
        "file_name", "file_type", "size_bytes", "checksum_sha256",
        F.lit("success").alias("status"), F.col("stamp").alias("processed_at"))


def csv_field(value: Column) -> Column:
    """One CSV field: quoted, with quotes doubled, when it holds , " CR or LF."""
    text = F.coalesce(value.cast("string"), F.lit(""))
    return F.when(text.rlike('[,"\r\n]'),
                  F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
                  ).otherwise(text)


def report_line() -> Column:
    """A report row as one line of CSV, without its end."""
    return F.concat_ws(",", *[csv_field(F.col(c)) for c in config.REPORT_HEADER])


def assemble_report(rows: DataFrame) -> DataFrame:
    """One CSV text per run: header, then the rows in position order, LF-terminated.

    A report is one value by definition, so each run's rows meet in one
    group; only the short CSV lines (no object bytes) are collected.
    """
    per_line = rows.select("run_id", "position", report_line().alias("line"))
    header = ",".join(config.REPORT_HEADER) + "\n"
    ordered = F.transform(F.array_sort(F.collect_list(F.struct("position", "line"))),
                          lambda x: F.concat(x["line"], F.lit("\n")))
    return (per_line.groupBy("run_id")
            .agg(F.count(F.lit(1)).alias("_rows"), F.array_join(ordered, "").alias("_body"))
            .select("run_id", (F.col("_rows") + 1).cast("long").alias("lines"),
                    F.concat(F.lit(header), F.col("_body")).alias("content"))
            .withColumn("size_bytes", C.content_size("content")))


def artifact_metadata(kind: Column, types_csv: Column, primary_color: Column,
                      entity_count: Column) -> Column:
    """metadata_json of a raw document, badge or report, by kind."""
    raw = F.to_json(F.struct(F.lit(True).alias("demo"),
                             C.split_type_list(types_csv).alias("types"),
                             F.lit(config.RAW_RETENTION_NOTE).alias("retention")))
    badge = F.to_json(F.struct(F.lit(True).alias("demo"),
                               F.lit(config.BADGE_ASSET_TYPE).alias("asset_type"),
                               primary_color.alias("primary_color")),
                      {"ignoreNullFields": "false"})
    report = F.to_json(F.struct(F.lit(True).alias("demo"),
                                F.lit(config.REPORT_TYPE).alias("report_type"),
                                entity_count.cast("long").alias("entity_count")))
    return (F.when(kind == "raw", raw).when(kind == "badge", badge)
            .when(kind == "report", report))
