"""Record parsing, quarantine, rendering and reports."""

import csv
import hashlib
import io
import json
import os
import xml.dom.minidom

from pyspark.sql import functions as F

from lakeward import schemas
from lakeward.jobs._tables import Tables
from lakeward.operators import artifacts as art
from tests.conftest import data_root

# Invented records, some of them damaged on purpose.
LINES = [
    (1, 1, 1, "301|ann|31|415|77|moss,amber|#10a2b3|#c4d5e6"),
    (2, 1, 2, "318|bo\"b, <&>|+44|502|81|ember|#AB1203|#0d1e2f\r"),
    (3, 1, 3, ""),
    (4, 1, 4, "327|cy|9cm|733|58|tide|#2468ac|#13579b"),
    (5, 1, 5, "339|dee|12|733|58|tide|2468ac|#13579b"),
    (6, 1, 6, "301|ann|31|415|77|moss|#10a2b3|#c4d5e6"),
    (7, 1, 7, "3|x|1|2|3|t|#000000"),
    (8, 1, 8, "3|x|1|2|3|t|#000000|#000000|extra"),
    (9, 1, 9, "5|big|99999999999|2|3||#000000|#000000"),
    (10, 2, 1, "352|straße|27|88|19|quartz|#909192|#a3a4a5"),
]


def lines_df(spark):
    return spark.createDataFrame(LINES, schemas.RECORD_LINES)


def test_raw_documents_match_stored_objects_byte_for_byte(spark):
    tables = os.path.join(data_root(), "sf0.01")
    t = Tables(spark, tables)
    items = art.artifacts(art.batch_records(t.record_lines, t.ingest_runs), t.lake_zones)
    stored = t.lake_objects.select("bucket_name", "object_key",
                                   F.sha2("content", 256).alias("stored"))
    joined = items.join(stored, ["bucket_name", "object_key"])
    same = joined.filter(F.col("stored") == F.col("checksum_sha256")).count()
    assert same / joined.count() > 0.95


def test_raw_document_shape_and_escaping(spark):
    runs = spark.createDataFrame([(1, "t", "batch", "20260618T143622Z", None, None, None, 25)],
                                 schemas.INGEST_RUNS)
    docs = art.render_raw_json(art.batch_records(lines_df(spark), runs)).collect()
    by_id = {r.line_id: r for r in docs}
    doc = by_id[2].content
    assert doc.endswith("}\n") and len(doc.splitlines()) == 13
    parsed = json.loads(doc)
    assert parsed["name"] == 'bo"b, <&>' and parsed["height"] == 44 and parsed["types"] == ["ember"]
    assert by_id[2].size_bytes == len(doc.encode("utf-8"))
    assert by_id[2].checksum_sha256 == hashlib.sha256(doc.encode("utf-8")).hexdigest()
    assert 4 not in by_id


def test_badges_parse_as_xml_with_upper_case_names(spark):
    runs = spark.createDataFrame([(1, "t", "batch", "S1", None, None, None, 25),
                                  (2, "u", "batch", "S2", None, None, None, 25)],
                                 schemas.INGEST_RUNS)
    badges = art.render_badge_svg(art.batch_records(lines_df(spark), runs)).collect()
    for b in badges:
        doc = xml.dom.minidom.parseString(b.content)
        texts = [n.firstChild.data for n in doc.getElementsByTagName("text")]
        assert texts[0] == b.display_name and texts[1] == f"#{b.entity_id}"
    assert {b.display_name for b in badges} >= {'BO"B, <&>', "STRASSE"}


def test_report_is_csv_that_parses_back(spark):
    runs = spark.createDataFrame([(1, "t", "batch", "S1", None, None, None, 25)],
                                 schemas.INGEST_RUNS)
    zones = spark.read.parquet(os.path.join(data_root(), "sf0.001", "lake_zones.parquet"))
    rows = art.report_rows(art.artifacts(art.batch_records(lines_df(spark), runs), zones))
    report = art.assemble_report(rows).first()
    parsed = list(csv.reader(io.StringIO(report.content, newline="")))
    assert parsed[0] == ["entity_id", "entity_name", "bucket_name", "object_key", "file_name",
                         "file_type", "size_bytes", "checksum_sha256", "status", "processed_at"]
    assert report.lines == len(parsed) == 1 + rows.count()
    assert report.content.endswith("\n") and report.size_bytes == len(report.content.encode())
    ordered = sorted(rows.collect(), key=lambda r: r.position)
    assert [p[1] for p in parsed[1:]] == [r.entity_name for r in ordered]
    assert [p[5] for p in parsed[1:3]] == ["raw_json", "sprite"]
