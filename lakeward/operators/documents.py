"""Raw JSON documents kept in the lake, read back as entities.

A document's bytes are reduced to a few fields where they are scanned, so that
only these are shuffled to find each entity's latest document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeward.functions import columns as C
from lakeward.functions import jsontext
from lakeward.operators.payload import payload_entity_id, payload_entity_name, strip_bom

NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"
MEASURES = ["height", "weight", "base_experience"]
ENTITY_FIELDS = ["name", *MEASURES, "primary_type", "secondary_type", "bucket_name", "object_key"]


def _kind(doc: Column, path: str) -> Column:
    return F.schema_of_variant(F.variant_get(doc, path, "variant"))


def _number(doc: Column, name: str) -> Column:
    return F.when(_kind(doc, f"$.{name}").rlike(NUMBER_TYPES), F.try_variant_get(doc, f"$.{name}", "double"))


def _type_name(doc: Column, place: int) -> Column:
    """An element of ``types``: the string itself, or an object's ``type.name``."""
    plain, nested = f"$.types[{place}]", f"$.types[{place}].type.name"
    text = lambda path: F.when(_kind(doc, path) == "STRING", F.try_variant_get(doc, path, "string"))
    return F.coalesce(text(plain), text(nested))


def raw_documents(objects: DataFrame, zones: DataFrame) -> DataFrame:
    """The objects of the raw JSON zones but for unfinished uploads ('.part' or '_tmp' names)."""
    buckets = zones.filter("file_type = 'raw_json'").select("bucket_name").distinct()
    name = C.last_segment("object_key")
    return objects.join(F.broadcast(buckets), "bucket_name", "left_semi").filter(~(name.endswith(".part") | name.contains("_tmp")))


def read_documents(documents: DataFrame) -> DataFrame:
    """Each document's location, entity id and fields, or the ``reason`` why it can't be used.

    Reasons: 'not_utf8', 'not_json' (also JSON that is no object), 'trailing_text', 'no_id' (none that is an
    integer of 64 bits) and 'no_name' (none that is a string).  Of a repeated key the last value counts.
    """
    text = F.col("content").cast("string")
    bodies = documents.select("bucket_name", "object_key", "modified_at", F.is_valid_utf8(text).alias("_utf8"),
                              strip_bom(F.make_valid_utf8(text)).alias("_body"))
    inspected = jsontext.inspect_json(bodies, "_body", "_i").withColumn("_doc", F.try_parse_json("_i.compact"))
    doc = F.col("_doc")
    fields = inspected.withColumns({
        "entity_id": payload_entity_id(doc), "name": payload_entity_name(doc), **{m: _number(doc, m) for m in MEASURES},
        "primary_type": _type_name(doc, 0), "secondary_type": _type_name(doc, 1)})
    reason = (F.when(~F.col("_utf8"), "not_utf8").when(~F.col("_i.parsed") | ~F.col("_i.is_object"), "not_json")
              .when(F.col("_i.trailing_text"), "trailing_text").when(F.col("entity_id").isNull(), "no_id")
              .when(F.col("name").isNull(), "no_name"))
    return fields.select("entity_id", *ENTITY_FIELDS, "modified_at", reason.alias("reason"))


def latest_entities(read: DataFrame) -> DataFrame:
    """One row per entity id: all fields of its latest usable document, and the number of usable ones.

    Documents of one time go by the greatest bucket name, then object key.
    """
    latest = F.max_by(F.struct(*ENTITY_FIELDS), F.struct("modified_at", "bucket_name", "object_key"))
    return (read.filter(F.col("reason").isNull()).groupBy("entity_id")
            .agg(latest.alias("latest"), F.count(F.lit(1)).alias("documents")).select("entity_id", "latest.*", "documents"))
