"""Keyed merges without MERGE INTO: entities, catalog files and their ids.

Parquet tables have no MERGE, so each upsert is a join of the current table
with the incoming rows plus a presence flag (an incoming NULL overwrites),
followed by a rewrite of the table.  Incoming rows are small next to the
table, so the adaptive planner broadcasts them when their measured size
allows and falls back to a sort-merge join otherwise.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeward import config
from lakeward.functions import columns as C
from lakeward.session import ensure_checkpoint_dir

KEY = ["bucket_name", "object_key"]
REPLACED = ["size_bytes", "checksum_sha256", "source", "source_url", "metadata_json"]
KEPT = ["file_id", "entity_id", "file_name", "file_type", "mime_type", "created_at"]
CATALOG_COLUMNS = ["file_id", "entity_id", "bucket_name", "object_key", "file_name", "file_type",
                   "mime_type", "size_bytes", "checksum_sha256", "source", "source_url",
                   "metadata_json", "ingested_at", "created_at", "updated_at"]
ENTITY_COLUMNS = ["entity_id", "name", "generation", "primary_type", "secondary_type",
                  "created_at"]


def ts(value) -> Column:
    """A timestamp column from a datetime, or the column itself."""
    if isinstance(value, Column):
        return value
    return F.lit(value).cast("timestamp")


# ---------------------------------------------------------------------------
# Entities

def insert_if_absent(entities: DataFrame, updates: DataFrame) -> DataFrame:
    """Add the ids not yet present from their earliest update; keep existing rows."""
    first = (updates.groupBy("entity_id")
             .agg(F.min(F.struct("received_at", "update_id", "name", "generation",
                                 "primary_type", "secondary_type")).alias("u")))
    new = (first.join(entities.select("entity_id"), "entity_id", "left_anti")
           .select("entity_id", "u.name", "u.generation", "u.primary_type", "u.secondary_type",
                   F.col("u.received_at").alias("created_at")))
    return entities.select(*ENTITY_COLUMNS).unionByName(new)


def _batch_order(updates: DataFrame) -> DataFrame:
    """Per batch: its position key (earliest received_at, batch_id) and whether an
    entity id repeats inside it."""
    per_entity = updates.groupBy("batch_id", "entity_id").agg(F.count(F.lit(1)).alias("_n"))
    repeats = (per_entity.groupBy("batch_id")
               .agg(F.max(F.col("_n") > 1).alias("repeats")))
    first = updates.groupBy("batch_id").agg(F.min("received_at").alias("batch_ts"))
    return first.join(repeats, "batch_id").select(
        "batch_id", "batch_ts", F.struct("batch_ts", "batch_id").alias("ord"), "repeats")


def _collisions(entities: DataFrame, rows: DataFrame, status: DataFrame) -> DataFrame:
    """Batches that would give one of their names to two ids, given ``status``.

    ``rows``: update rows with their batch's ``ord``.  A name version is a
    row of the original table (ordered before every batch) or an update row
    of an applied batch; it is current for a batch B when it is the entity's
    latest version ordered before B.  B collides when a row of B carries a
    name that another id holds in a current version (and B does not rename
    that id), or when two rows of B carry the same name.
    """
    floor = F.struct(F.lit(dt.datetime(1, 1, 1)).cast("timestamp").alias("batch_ts"),
                     F.lit("").alias("batch_id"))
    applied = rows.join(status.filter("applied").select("batch_id"), "batch_id", "left_semi")
    # Only names some update carries can collide: the rest of the table is
    # never joined, so a round costs a pass over the updates, not the entities.
    names = rows.select("name").distinct()
    touched = (entities.select("entity_id", "name").join(names, "name", "left_semi")
               .select("entity_id").distinct())
    versions = (entities.join(touched, "entity_id", "left_semi")
                .select("entity_id", "name", floor.alias("ord"))
                .unionByName(applied.select("entity_id", "name", "ord")))
    per_entity = Window.partitionBy("entity_id").orderBy("ord")
    versions = versions.withColumn("next_ord", F.lead("ord").over(per_entity))
    r = rows.select("batch_id", F.col("entity_id").alias("r_entity"), F.col("name").alias("r_name"),
                    F.col("ord").alias("r_ord"))
    hits = (r.join(versions, r.r_name == versions.name, "inner")
            .filter((F.col("entity_id") != F.col("r_entity")) & (F.col("ord") < F.col("r_ord"))
                    & (F.col("next_ord").isNull() | (F.col("next_ord") > F.col("r_ord"))))
            .select("batch_id", "entity_id"))
    members = rows.select("batch_id", "entity_id")
    outside = hits.join(members, ["batch_id", "entity_id"], "left_anti").select("batch_id")
    inside = (rows.groupBy("batch_id", "name").agg(F.count_distinct("entity_id").alias("_ids"))
              .filter(F.col("_ids") > 1).select("batch_id"))
    return outside.unionByName(inside).distinct()


def upsert_entities(entities: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply the update batches in order; a batch with a repeated id or a name
    collision applies nothing.

    Whether a batch applies depends only on the batches before it.  Every
    round evaluates all batches at once against the statuses of the previous
    round; after round i the first i batches are final, and in practice the
    statuses stop changing after two or three rounds, which is detected and
    ends the loop.  Each round's status table (one row per batch) is
    checkpointed to keep the plan short.
    """
    ensure_checkpoint_dir(entities.sparkSession)
    batches = _batch_order(updates)
    rows = updates.join(batches.select("batch_id", "ord", "batch_ts"), "batch_id")
    status = batches.select("batch_id", (~F.col("repeats")).alias("applied")).checkpoint()
    while True:
        failed = _collisions(entities, rows, status).withColumn("_collides", F.lit(True))
        nxt = (batches.join(failed, "batch_id", "left")
               .select("batch_id", (~F.col("repeats") & F.col("_collides").isNull())
                       .alias("applied"))
               .checkpoint())
        changed = (nxt.alias("n").join(status.alias("s"), "batch_id")
                   .filter(F.col("n.applied") != F.col("s.applied")).limit(1).count())
        status = nxt
        if changed == 0:
            break
    good = rows.join(status.filter("applied").select("batch_id"), "batch_id", "left_semi")
    latest = (good.groupBy("entity_id")
              .agg(F.max(F.struct("ord", "name", "generation", "primary_type",
                                  "secondary_type")).alias("u"),
                   F.min("batch_ts").alias("first_ts")))
    current = entities.select(*ENTITY_COLUMNS)
    merged = current.join(latest, "entity_id", "full_outer")
    present = F.col("u").isNotNull()
    return merged.select(
        "entity_id",
        F.when(present, F.col("u.name")).otherwise(F.col("name")).alias("name"),
        F.when(present, F.col("u.generation")).otherwise(F.col("generation")).alias("generation"),
        F.when(present, F.col("u.primary_type")).otherwise(F.col("primary_type"))
        .alias("primary_type"),
        F.when(present, F.col("u.secondary_type")).otherwise(F.col("secondary_type"))
        .alias("secondary_type"),
        F.coalesce(F.col("created_at"), F.col("first_ts")).alias("created_at"))


def register_entities_from_records(entities: DataFrame, records: DataFrame,
                                   now: dt.datetime) -> DataFrame:
    """Upsert the entities named by records: the latest record per id wins."""
    types = C.split_type_list("types_csv")
    latest = (records.filter(F.col("entity_id").isNotNull())
              .groupBy("entity_id")
              .agg(F.max(F.struct("run_id", "line_no", "name", "types_csv")).alias("r")))
    incoming = latest.select("entity_id", F.col("r.name").alias("in_name"),
                             F.col("r.types_csv").alias("types_csv"))
    incoming = incoming.select("entity_id", "in_name",
                               F.try_element_at(types, F.lit(1)).alias("in_primary"),
                               F.try_element_at(types, F.lit(2)).alias("in_secondary"))
    present = F.col("_in").isNotNull()
    merged = entities.select(*ENTITY_COLUMNS).join(incoming.withColumn("_in", F.lit(True)),
                                                   "entity_id", "full_outer")
    known = F.col("created_at").isNotNull()
    return merged.select(
        "entity_id",
        F.when(present, F.col("in_name")).otherwise(F.col("name")).alias("name"),
        F.when(known, F.col("generation")).otherwise(F.lit(1).cast("smallint")).alias("generation"),
        F.when(present, F.col("in_primary")).otherwise(F.col("primary_type")).alias("primary_type"),
        F.when(present, F.col("in_secondary")).otherwise(F.col("secondary_type"))
        .alias("secondary_type"),
        F.when(known, F.col("created_at")).otherwise(ts(now)).alias("created_at"))


# ---------------------------------------------------------------------------
# Catalog files

def latest_run(candidates: DataFrame) -> DataFrame:
    """Candidate rows of the run with the largest run_id (a scalar subquery)."""
    top = candidates.select(F.max("run_id")).scalar()
    return candidates.filter(F.col("run_id") == top)


def without_repeated_keys(incoming: DataFrame, unit: str = "run_id") -> DataFrame:
    """Drop every run in which a (bucket, key) occurs twice: such a run merges nothing."""
    bad = (incoming.groupBy(unit, *KEY).agg(F.count(F.lit(1)).alias("_n"))
           .filter(F.col("_n") > 1).select(unit).distinct())
    return incoming.join(bad, unit, "left_anti")


def rows_for_keys(catalog: DataFrame, keys: DataFrame) -> DataFrame:
    """The catalog rows at the given locations.

    A semi-join whose build side is the (usually small) key set, so the
    catalog is scanned once and never shuffled for a merge of a few runs.
    """
    return catalog.join(keys.select(*KEY).distinct(), KEY, "left_semi")


def assign_file_ids(keys: DataFrame, catalog: DataFrame) -> DataFrame:
    """(bucket, key, file_id, existing) for distinct keys.

    A catalogued key keeps its stored id (the smallest if two rows hold it).
    A new key gets a UUID-form id hashed from its location, so reruns and
    retried tasks agree; an id that happens to equal a catalogued one is
    re-derived with a salt.
    """
    distinct = keys.select(*KEY).distinct()
    stored = (rows_for_keys(catalog, distinct).groupBy(*KEY)
              .agg(F.min("file_id").alias("stored_id")))
    joined = distinct.join(stored, KEY, "left")
    fresh = joined.filter(F.col("stored_id").isNull()).select(
        *KEY, C.assign_file_id("bucket_name", "object_key").alias("file_id"))
    taken = (catalog.select("file_id").join(fresh.select("file_id"), "file_id", "left_semi")
             .distinct().withColumn("_taken", F.lit(True)))
    fresh = (fresh.join(taken, "file_id", "left")
             .select(*KEY, F.when(F.col("_taken").isNull(), F.col("file_id"))
                     .otherwise(C.assign_file_id("bucket_name", "object_key", F.lit(1)))
                     .alias("file_id"), F.lit(False).alias("existing")))
    old = joined.filter(F.col("stored_id").isNotNull()).select(
        *KEY, F.col("stored_id").alias("file_id"), F.lit(True).alias("existing"))
    return old.unionByName(fresh)


def merge_changes(catalog: DataFrame, incoming: DataFrame, now) -> DataFrame:
    """The catalog rows the incoming rows produce, as they will be stored.

    One row per (incoming row, matching catalog row); a key held by two file
    ids yields two rows.  Columns: the 15 catalog columns as stored after the
    merge, ``inserted``, the incoming ``in_entity_id``/``in_file_name`` and
    ``run_id``.  Incoming rows must already be free of repeated keys.  ``now``
    is a datetime, or a column of ``incoming`` for a per-run clock.
    """
    current = catalog.select(*KEY, *[F.col(c).alias(f"cur_{c}") for c in KEPT])
    clock = now if isinstance(now, Column) else ts(now)
    inc = incoming.select("run_id", *KEY, "entity_id", "file_name", "file_type", "mime_type",
                          *REPLACED, clock.alias("_now"))
    joined = inc.join(current, KEY, "left")
    matched = F.col("cur_file_id").isNotNull()
    # Runs that share a new key: the first inserts it, the others update what an update replaces.
    first = inc.groupBy(*KEY).agg(F.min_by(
        F.struct("entity_id", "file_name", "file_type", "mime_type", "_now"), "run_id").alias("ins"))
    new_ids = assign_file_ids(inc, catalog).filter(~F.col("existing")) \
        .select(*KEY, F.col("file_id").alias("new_file_id")).join(first, KEY)
    joined = joined.join(new_ids, KEY, "left")
    now_c = F.col("_now")
    return joined.select(
        F.when(matched, F.col("cur_file_id")).otherwise(F.col("new_file_id")).alias("file_id"),
        F.when(matched, F.col("cur_entity_id")).otherwise(F.col("ins.entity_id")).alias("entity_id"),
        *KEY,
        F.when(matched, F.col("cur_file_name")).otherwise(F.col("ins.file_name")).alias("file_name"),
        F.when(matched, F.col("cur_file_type")).otherwise(F.col("ins.file_type")).alias("file_type"),
        F.when(matched, F.col("cur_mime_type")).otherwise(F.col("ins.mime_type")).alias("mime_type"),
        *REPLACED,
        now_c.alias("ingested_at"),
        F.when(matched, F.col("cur_created_at")).otherwise(F.col("ins._now")).alias("created_at"),
        now_c.alias("updated_at"),
        (~matched).alias("inserted"),
        F.col("entity_id").alias("in_entity_id"), F.col("file_name").alias("in_file_name"),
        "run_id")


def apply_changes(catalog: DataFrame, changes: DataFrame) -> DataFrame:
    """The catalog after the changes: touched keys replaced, new keys added.

    When several runs change one key, the run with the largest run_id wins.
    """
    final = (changes.groupBy("file_id", *KEY)
             .agg(F.max_by(F.struct(*[c for c in CATALOG_COLUMNS if c not in ("file_id", *KEY)]),
                           "run_id").alias("c")))
    touched = final.select(*KEY).distinct()
    untouched = catalog.select(*CATALOG_COLUMNS).join(touched, KEY, "left_anti")
    replaced = final.select("file_id", *KEY, "c.*").select(*CATALOG_COLUMNS)
    return untouched.select(*CATALOG_COLUMNS).unionByName(replaced)


def upsert_files(catalog: DataFrame, incoming: DataFrame, now: dt.datetime) -> DataFrame:
    """Merge incoming candidate rows into the catalog by (bucket, key)."""
    changes = merge_changes(catalog, without_repeated_keys(incoming), now)
    return apply_changes(catalog, changes)


def upsert_returning(catalog: DataFrame, incoming: DataFrame, now: dt.datetime) -> DataFrame:
    """The stored form of every incoming row (per catalog match), with ``inserted``."""
    changes = merge_changes(catalog, without_repeated_keys(incoming), now)
    return changes.select("file_id", "entity_id", *KEY, "file_name", "file_type", "size_bytes",
                          "checksum_sha256", "inserted")


def split_by_hash(df: DataFrame, columns: list[str], hashes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows whose ``columns`` hash to one of ``hashes`` (``_hash``), and the others.

    The hashes of few keys are sent to all tasks, so that a large table stays where it lies.
    The first part can hold a few rows of other keys with an equal hash.
    """
    side = F.broadcast(hashes) if hashes.count() <= config.BROADCAST_MAX_HASHES else hashes
    hashed = df.withColumn("_hash", F.xxhash64(*columns))
    return hashed.join(side, "_hash", "left_semi").select(df.columns), hashed.join(side, "_hash", "left_anti").select(df.columns)


def merge_double_rows(catalog: DataFrame, now: dt.datetime) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The catalog with one row per (bucket, key), the ids given up (file_id, kept_id), and the keys that had several rows.

    Rows at one location become the earliest created one, as if the others had
    updated it: the replaceable columns come from the latest ingestion.  Equal
    times go to the smallest file id.  All other rows stay as they are.
    """
    catalog = catalog.select(*CATALOG_COLUMNS)
    repeated = (catalog.groupBy(F.xxhash64(*KEY).alias("_hash")).agg(F.count(F.lit(1)).alias("_n"))
                .filter("_n > 1").select("_hash").checkpoint())
    alike, single = split_by_hash(catalog, KEY, repeated)
    alike = alike.checkpoint()
    double = alike.groupBy(*KEY).agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1").select(*KEY)
    rows = alike.join(double, KEY, "left_semi")
    replaced = [*REPLACED, "ingested_at"]
    merged = rows.groupBy(*KEY).agg(
        F.min(F.struct("created_at", "file_id", "entity_id", "file_name", "file_type", "mime_type")).alias("k"),
        F.min_by(F.struct(*replaced), F.struct(-F.unix_micros("ingested_at"), "file_id")).alias("r"))
    kept = merged.select(*KEY, "k.*", "r.*", ts(now).alias("updated_at")).select(*CATALOG_COLUMNS)
    given_up = (rows.select("file_id", *KEY).join(merged.select(*KEY, F.col("k.file_id").alias("kept_id")), KEY)
                .filter("file_id != kept_id").select("file_id", "kept_id"))
    others = alike.join(double, KEY, "left_anti").select(*CATALOG_COLUMNS)
    return single.unionByName(others).unionByName(kept), given_up, double


def touch_updated_at(catalog: DataFrame, incoming: DataFrame, now: dt.datetime) -> DataFrame:
    """updated_at = now for every catalog row whose key a successful merge touches."""
    keys = without_repeated_keys(incoming).select(*KEY).distinct() \
        .withColumn("_touched", F.lit(True))
    # A left join keeps every catalog row; the key set is the small side.
    return (catalog.join(keys, KEY, "left")
            .select("file_id",
                    F.when(F.col("_touched"), ts(now)).otherwise(F.col("updated_at"))
                    .alias("updated_at"), "created_at"))


def apply_defaults(df: DataFrame, now: dt.datetime,
                   defaults: dict | None = None) -> DataFrame:
    """Add the columns a writer omitted with their defaults; explicit NULLs stay."""
    defaults = defaults or {"metadata_json": F.lit("{}"), "ingested_at": ts(now),
                            "created_at": ts(now), "updated_at": ts(now)}
    missing = {c: v for c, v in defaults.items() if c not in df.columns}
    return df.withColumns(missing) if missing else df


def log_rows(changes: DataFrame, mode: Column | str, run_tags: DataFrame, last_id: Column,
             layout: config.Layout = config.DEFAULT_LAYOUT) -> DataFrame:
    """One audit row per change, numbered above ``last_id``, stamped with the
    change's registration time.

    ``mode`` is 'batch' (entity and file name as stored, message by stored
    file type) or 'api' (incoming entity and file name, the workflow message),
    either a constant or a column per row.
    """
    from lakeward.operators.numbering import sequential_ids
    mode_c = F.lit(mode) if isinstance(mode, str) else mode
    api = mode_c == "api"
    rows = changes.join(run_tags, "run_id", "left").select(
        "file_id",
        F.when(api, F.col("in_entity_id")).otherwise(F.col("entity_id")).alias("entity_id"),
        F.when(api, F.col("in_file_name")).otherwise(F.col("file_name")).alias("file_name"),
        *KEY,
        F.col("ingested_at").alias("processed_at"),
        F.when(api, F.lit(layout.api_source)).otherwise(F.lit(layout.batch_log_source))
        .alias("source"),
        F.lit("success").alias("status"),
        F.when(api, F.lit(layout.api_log_message)).otherwise(C.log_message("file_type", layout))
        .alias("message"),
        "size_bytes", "checksum_sha256", F.col("run_tag").alias("workflow_run_id"),
        F.col("ingested_at").alias("created_at"), "run_id")
    numbered = sequential_ids(rows, ["run_id", "file_id", "bucket_name", "object_key"],
                              last_id, "log_id")
    return numbered.select("log_id", "file_id", "entity_id", "file_name", *KEY, "processed_at",
                           "source", "status", "message", "size_bytes", "checksum_sha256",
                           "workflow_run_id", "created_at")
