"""Constraint checks that return the offending rows.

Parquet enforces no NOT NULL, CHECK, primary or foreign key, so each catalog
constraint becomes a job that lists its violations.  Row-local rules are
narrow projections; key rules aggregate (with map-side partial aggregation)
or anti-join against the parent's distinct keys, so a hot key never reaches
one task whole.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeward import config
from lakeward.functions import columns as C
from lakeward.functions import jsontext

CATALOG = "catalog_files"
CANDIDATES = "candidate_files"
LOG = "ingestion_log"
ENTITIES = "entities"
OBJECTS = "lake_objects"

# Columns a writer must fill, per table.
REQUIRED = {
    CATALOG: ["file_id", "entity_id", "bucket_name", "object_key", "file_name", "file_type",
              "source", "metadata_json", "ingested_at", "created_at", "updated_at"],
    CANDIDATES: ["entity_id", "bucket_name", "object_key", "file_name", "file_type", "source",
                 "metadata_json"],
    LOG: ["log_id", "file_name", "bucket_name", "object_key", "processed_at", "source",
          "status", "created_at"],
}

# The column that identifies a row of each table in a violation report.
ROW_ID = {CATALOG: "file_id", CANDIDATES: "candidate_id", LOG: "log_id"}


def _row_id(table: str) -> Column:
    return F.col(ROW_ID[table]).cast("string").alias("row_id")


def _union(frames: list) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def not_null_violations(df: DataFrame, table: str, required: list | None = None) -> DataFrame:
    """(table_name, row_id, column_name) for every required column that is NULL."""
    required = required or REQUIRED[table]
    names = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in required]))
    return (df.select(_row_id(table), F.explode(names).alias("column_name"))
            .select(F.lit(table).alias("table_name"), "row_id", "column_name")
            .distinct())


def check_not_null(catalog: DataFrame, candidates: DataFrame, log: DataFrame) -> DataFrame:
    return _union([not_null_violations(catalog, CATALOG),
                   not_null_violations(candidates, CANDIDATES),
                   not_null_violations(log, LOG)])


def enum_violations(df: DataFrame, table: str, column: str, labels) -> DataFrame:
    """Rows whose ``column`` is set but not one of ``labels`` (exact match)."""
    bad = F.col(column).isNotNull() & ~F.col(column).isin(*labels)
    return (df.filter(bad)
            .select(F.lit(table).alias("table_name"), _row_id(table),
                    F.lit(column).alias("column_name"), F.col(column).alias("value"))
            .dropDuplicates(["table_name", "row_id"]))


def check_enum(catalog: DataFrame, candidates: DataFrame, log: DataFrame) -> DataFrame:
    return _union([enum_violations(catalog, CATALOG, "file_type", config.FILE_TYPES),
                   enum_violations(candidates, CANDIDATES, "file_type", config.FILE_TYPES),
                   enum_violations(log, LOG, "status", config.STATUSES)])


def size_violations(df: DataFrame, table: str) -> DataFrame:
    return (df.filter(F.col("size_bytes") < 0)
            .select(F.lit(table).alias("table_name"), _row_id(table), "size_bytes")
            .dropDuplicates(["table_name", "row_id"]))


def check_size(catalog: DataFrame, candidates: DataFrame, log: DataFrame) -> DataFrame:
    return _union([size_violations(catalog, CATALOG), size_violations(candidates, CANDIDATES),
                   size_violations(log, LOG)])


def checksum_violations(df: DataFrame, table: str) -> DataFrame:
    bad = F.col("checksum_sha256").isNotNull() & ~C.is_valid_checksum("checksum_sha256")
    return (df.filter(bad)
            .select(F.lit(table).alias("table_name"), _row_id(table), "checksum_sha256")
            .dropDuplicates(["table_name", "row_id"]))


def check_checksum_format(catalog: DataFrame, candidates: DataFrame, log: DataFrame) -> DataFrame:
    return _union([checksum_violations(catalog, CATALOG),
                   checksum_violations(candidates, CANDIDATES),
                   checksum_violations(log, LOG)])


def missing_references(child: DataFrame, key: str, parent: DataFrame,
                       parent_key: str | None = None) -> DataFrame:
    """Child rows whose non-NULL ``key`` has no parent row.

    The child's distinct keys are anti-joined with the parent's first; only the
    missing keys are joined back to the child rows, so a hot key that does
    exist never crosses the join.
    """
    parent_key = parent_key or key
    keys = child.select(key).filter(F.col(key).isNotNull()).distinct()
    parents = parent.select(F.col(parent_key).alias(key)).filter(F.col(key).isNotNull()).distinct()
    missing = keys.join(parents, key, "left_anti")
    return child.join(missing, key, "left_semi")


def fk_violations(child: DataFrame, table: str, key: str, parent: DataFrame,
                  parent_key: str | None = None) -> DataFrame:
    return (missing_references(child, key, parent, parent_key)
            .select(F.lit(table).alias("table_name"), _row_id(table),
                    F.lit(key).alias("column_name"), F.col(key).cast("string").alias("value"))
            .distinct())


def check_foreign_keys(catalog: DataFrame, candidates: DataFrame, log: DataFrame,
                       entities: DataFrame) -> DataFrame:
    return _union([
        fk_violations(catalog, CATALOG, "entity_id", entities),
        fk_violations(candidates, CANDIDATES, "entity_id", entities),
        fk_violations(log, LOG, "entity_id", entities),
        fk_violations(log, LOG, "file_id", catalog),
    ])


def repeated_values(df: DataFrame, table: str, key_name: str, value: Column) -> DataFrame:
    """Key values that occur more than once, with their number of occurrences."""
    return (df.select(value.alias("key_value"))
            .groupBy("key_value").agg(F.count(F.lit(1)).alias("n"))
            .filter(F.col("n") > 1)
            .select(F.lit(table).alias("table_name"), F.lit(key_name).alias("key_name"),
                    "key_value", "n"))


def check_unique_keys(entities: DataFrame, catalog: DataFrame, log: DataFrame) -> DataFrame:
    location = F.concat(F.col("bucket_name"), F.lit("/"), F.col("object_key"))
    return _union([
        repeated_values(entities, ENTITIES, "entity_id", F.col("entity_id").cast("string")),
        repeated_values(entities, ENTITIES, "name", F.col("name")),
        repeated_values(catalog, CATALOG, "file_id", F.col("file_id")),
        repeated_values(catalog.filter(F.col("bucket_name").isNotNull()
                                       & F.col("object_key").isNotNull()),
                        CATALOG, "bucket_name,object_key", location),
        repeated_values(log, LOG, "log_id", F.col("log_id").cast("string")),
    ])


def key_safety_violations(df: DataFrame, table: str) -> DataFrame:
    reason = C.unsafe_key_reason("object_key")
    return (df.select("bucket_name", "object_key")
            .withColumn("reason", reason)
            .filter(F.col("reason").isNotNull())
            .select(F.lit(table).alias("table_name"), "bucket_name", "object_key", "reason")
            .distinct())


def check_key_safety(catalog: DataFrame, candidates: DataFrame, objects: DataFrame) -> DataFrame:
    return _union([key_safety_violations(catalog, CATALOG),
                   key_safety_violations(candidates, CANDIDATES),
                   key_safety_violations(objects, OBJECTS)])


# Which tables each check covers, in report order.
AUDIT_COVERAGE = [
    ("not_null", [CATALOG, CANDIDATES, LOG]),
    ("enum", [CATALOG, CANDIDATES, LOG]),
    ("size", [CATALOG, CANDIDATES, LOG]),
    ("checksum_format", [CATALOG, CANDIDATES, LOG]),
    ("foreign_keys", [CATALOG, CANDIDATES, LOG]),
    ("unique_keys", [ENTITIES, CATALOG, LOG]),
    ("key_safety", [CATALOG, CANDIDATES, OBJECTS]),
]


def catalog_integrity_audit(entities: DataFrame, catalog: DataFrame, candidates: DataFrame,
                            log: DataFrame, objects: DataFrame) -> DataFrame:
    """Violation counts per (table, rule) across every check, zero counts included."""
    spark = catalog.sparkSession
    checks = {
        "not_null": check_not_null(catalog, candidates, log),
        "enum": check_enum(catalog, candidates, log),
        "size": check_size(catalog, candidates, log),
        "checksum_format": check_checksum_format(catalog, candidates, log),
        "foreign_keys": check_foreign_keys(catalog, candidates, log, entities),
        "unique_keys": check_unique_keys(entities, catalog, log),
        "key_safety": check_key_safety(catalog, candidates, objects),
    }
    counts = _union([df.groupBy("table_name").agg(F.count(F.lit(1)).alias("violations"))
                     .withColumn("rule", F.lit(rule)) for rule, df in checks.items()])
    sizes = _union([df.select(F.lit(name).alias("table_name")).groupBy("table_name")
                    .agg(F.count(F.lit(1)).alias("rows"))
                    for name, df in ((ENTITIES, entities), (CATALOG, catalog),
                                     (CANDIDATES, candidates), (LOG, log),
                                     (OBJECTS, objects.select("bucket_name")))])
    grid = spark.createDataFrame([(t, r) for r, tables in AUDIT_COVERAGE for t in tables],
                                 "table_name string, rule string")
    return (grid.join(counts, ["table_name", "rule"], "left")
            .join(sizes, "table_name", "left")
            .select("table_name", "rule",
                    F.coalesce("violations", F.lit(0)).cast("long").alias("violations"),
                    F.coalesce("rows", F.lit(0)).cast("long").alias("rows")))


# Rule names of a proposed catalog row, in report order.
CANDIDATE_RULES = ["not_null", "enum", "size", "checksum", "metadata", "repeated_key",
                   "unknown_entity", "unsafe_key"]


def candidate_rule_flags(candidates: DataFrame, entities: DataFrame) -> DataFrame:
    """Every candidate with one boolean column per rule it breaks (``bad_<rule>``).

    Row-local rules are projections.  Repeated keys are counted per
    (run, bucket, key) and unknown entities come from an anti-join of the
    candidates' distinct entity ids, both joined back on small key sets.
    """
    required = REQUIRED[CANDIDATES]
    df = candidates.withColumns({
        "bad_not_null": reduce(lambda a, b: a | b, [F.col(c).isNull() for c in required]),
        "bad_enum": F.coalesce(~F.col("file_type").isin(*config.FILE_TYPES), F.lit(False)),
        "bad_size": F.coalesce(F.col("size_bytes") < 0, F.lit(False)),
        "bad_checksum": F.coalesce(F.col("checksum_sha256").isNotNull()
                                   & ~C.is_valid_checksum("checksum_sha256"), F.lit(False)),
        "bad_unsafe_key": C.unsafe_key_reason("object_key").isNotNull(),
    })
    meta = jsontext.inspect_json(df.filter(F.col("metadata_json").isNotNull())
                                 .select("candidate_id", "metadata_json"), "metadata_json")
    bad_meta = (meta.filter(~F.col("inspection.parsed") | F.col("inspection.trailing_text"))
                .select("candidate_id", F.lit(True).alias("bad_metadata")))
    repeated = (df.filter(F.col("bucket_name").isNotNull() & F.col("object_key").isNotNull())
                .groupBy("run_id", "bucket_name", "object_key")
                .agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
                .select("run_id", "bucket_name", "object_key",
                        F.lit(True).alias("bad_repeated_key")))
    unknown = (missing_references(df.select("candidate_id", "entity_id"), "entity_id", entities)
               .select("candidate_id", F.lit(True).alias("bad_unknown_entity")))
    out = (df.join(bad_meta, "candidate_id", "left")
           .join(repeated, ["run_id", "bucket_name", "object_key"], "left")
           .join(unknown, "candidate_id", "left"))
    return out.fillna(False, subset=["bad_metadata", "bad_repeated_key", "bad_unknown_entity"])


def broken_rules() -> Column:
    """The names of the rules whose flag is set, in report order."""
    return F.array_compact(F.array(*[F.when(F.col(f"bad_{r}"), F.lit(r)) for r in CANDIDATE_RULES]))


def validate_candidates(candidates: DataFrame, entities: DataFrame) -> DataFrame:
    """Candidates breaking at least one rule, with the rule names in report order."""
    flags = candidate_rule_flags(candidates, entities)
    return (flags.select("candidate_id", "run_id", broken_rules().alias("rules"))
            .filter(F.size("rules") > 0))
