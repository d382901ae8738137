"""Keyed merges: catalog upserts, entity batches and ids, on small built tables."""

import datetime as dt

from lakeward import schemas
from lakeward.operators import merge as mg

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
NOW = dt.datetime(2026, 7, 3, tzinfo=dt.timezone.utc)


def catalog(spark, rows):
    full = []
    for r in rows:
        base = dict(file_id=None, entity_id=1, bucket_name="b", object_key=None, file_name="f",
                    file_type="raw_json", mime_type="application/json", size_bytes=1,
                    checksum_sha256="0" * 64, source="s", source_url="u", metadata_json="{}",
                    ingested_at=T0, created_at=T0, updated_at=T0)
        base.update(r)
        full.append(tuple(base[c] for c in schemas.CATALOG_FILES.fieldNames()))
    return spark.createDataFrame(full, schemas.CATALOG_FILES)


def candidates(spark, rows):
    full = []
    for i, r in enumerate(rows):
        base = dict(candidate_id=i + 1, run_id=9, entity_id=2, bucket_name="b", object_key=None,
                    file_name="new", file_type="sprite", mime_type="image/svg+xml",
                    size_bytes=5, checksum_sha256="1" * 64, source="t", source_url=None,
                    metadata_json='{"a":1}')
        base.update(r)
        full.append(tuple(base[c] for c in schemas.CANDIDATE_FILES.fieldNames()))
    return spark.createDataFrame(full, schemas.CANDIDATE_FILES)


def by_key(df):
    return {(r.bucket_name, r.object_key, r.file_id): r for r in df.collect()}


def test_upsert_replaces_only_replaceable_columns_and_null_overwrites(spark):
    cat = catalog(spark, [{"file_id": "id-1", "object_key": "k1"},
                          {"file_id": "id-2", "object_key": "k2"},
                          {"file_id": "id-3", "object_key": "twice"},
                          {"file_id": "id-4", "object_key": "twice"}])
    inc = candidates(spark, [{"object_key": "k1"}, {"object_key": "k3"},
                             {"object_key": "twice", "source_url": None}])
    out = by_key(mg.upsert_files(cat, inc, NOW))
    assert len(out) == 5
    k1 = out[("b", "k1", "id-1")]
    assert (k1.entity_id, k1.file_name, k1.file_type, k1.mime_type) == (1, "f", "raw_json",
                                                                         "application/json")
    assert (k1.size_bytes, k1.checksum_sha256, k1.source, k1.source_url, k1.metadata_json) == \
        (5, "1" * 64, "t", None, '{"a":1}')
    assert k1.created_at == T0.replace(tzinfo=None) and k1.updated_at == NOW.replace(tzinfo=None)
    assert out[("b", "k2", "id-2")].updated_at == T0.replace(tzinfo=None)
    assert out[("b", "twice", "id-3")].size_bytes == 5 and out[("b", "twice", "id-4")].size_bytes == 5
    new = [r for (b, k, i), r in out.items() if k == "k3"][0]
    assert new.entity_id == 2 and new.file_type == "sprite"
    assert new.created_at == new.ingested_at == new.updated_at == NOW.replace(tzinfo=None)


def test_repeated_incoming_key_merges_nothing(spark):
    cat = catalog(spark, [{"file_id": "id-1", "object_key": "k1"}])
    inc = candidates(spark, [{"object_key": "k1"}, {"object_key": "k1", "size_bytes": 9},
                             {"object_key": "k2"}])
    assert mg.upsert_returning(cat, inc, NOW).count() == 0
    out = mg.upsert_files(cat, inc, NOW).collect()
    assert len(out) == 1 and out[0].size_bytes == 1


def test_returning_one_row_per_match_and_stable_new_ids(spark):
    cat = catalog(spark, [{"file_id": "id-3", "object_key": "twice"},
                          {"file_id": "id-4", "object_key": "twice"}])
    inc = candidates(spark, [{"object_key": "twice"}, {"object_key": "fresh"}])
    rows = mg.upsert_returning(cat, inc, NOW).collect()
    assert sorted((r.object_key, r.inserted) for r in rows) == \
        [("fresh", True), ("twice", False), ("twice", False)]
    again = mg.upsert_returning(cat, inc, NOW).filter("inserted").first().file_id
    assert again == [r.file_id for r in rows if r.inserted][0]


def test_touch_stamps_every_touched_row(spark):
    cat = catalog(spark, [{"file_id": "id-1", "object_key": "k1"},
                          {"file_id": "id-2", "object_key": "k2"}])
    inc = candidates(spark, [{"object_key": "k1"}])
    got = {r.file_id: r.updated_at for r in mg.touch_updated_at(cat, inc, NOW).collect()}
    assert got == {"id-1": NOW.replace(tzinfo=None), "id-2": T0.replace(tzinfo=None)}


def test_assign_file_ids_keeps_smallest_stored_id(spark):
    cat = catalog(spark, [{"file_id": "id-9", "object_key": "k"}, {"file_id": "id-2", "object_key": "k"}])
    inc = candidates(spark, [{"object_key": "k"}, {"object_key": "n"}, {"object_key": "n"}])
    got = {r.object_key: (r.file_id, r.existing) for r in mg.assign_file_ids(inc, cat).collect()}
    assert got["k"] == ("id-2", True) and got["n"][1] is False and len(got) == 2


def entities(spark, rows):
    return spark.createDataFrame(
        [(i, n, 1, "p", None, T0) for i, n in rows], schemas.ENTITIES)


def updates(spark, rows):
    return spark.createDataFrame(
        [(u, b, i, n, 2, "q", None, T0 + dt.timedelta(hours=h)) for u, b, i, n, h in rows],
        schemas.ENTITY_UPDATES)


def brute_force_entities(ents, ups):
    """Apply the batches one at a time in order, as the contract states."""
    state = {e: dict(name=n, created=T0) for e, n in ents}
    batches = {}
    for u, b, i, n, h in ups:
        batches.setdefault(b, []).append((u, i, n, h))
    for b in sorted(batches, key=lambda k: (min(x[3] for x in batches[k]), k)):
        rows = batches[b]
        ids = [i for _, i, _, _ in rows]
        if len(ids) != len(set(ids)):
            continue
        trial = {k: dict(v) for k, v in state.items()}
        first = min(h for *_, h in rows)
        for _, i, n, h in rows:
            if i in trial:
                trial[i]["name"] = n
            else:
                trial[i] = dict(name=n, created=T0 + dt.timedelta(hours=first))
        names = [(i, trial[i]["name"]) for _, i, _, _ in rows]
        if any(v["name"] == n and k != i for i, n in names for k, v in trial.items()):
            continue
        state = trial
    return {k: v["name"] for k, v in state.items()}


def test_entity_batches_apply_in_order_with_failures(spark):
    ents = [(1, "ann"), (2, "bob"), (3, "cy")]
    ups = [(1, "b1", 1, "zed", 1), (2, "b1", 4, "new", 1),          # applies
           (3, "b2", 2, "zed", 2),                                  # collides with 1 -> fails
           (4, "b3", 1, "amy", 3), (5, "b4", 2, "zed", 4),          # 1 renamed, then 2 takes zed
           (6, "b5", 3, "x", 5), (7, "b5", 3, "y", 5),              # repeated id -> fails
           (8, "b6", 5, "dup", 6), (9, "b6", 6, "dup", 6)]          # same name twice -> fails
    got = mg.upsert_entities(entities(spark, ents), updates(spark, ups)).collect()
    names = {r.entity_id: r.name for r in got}
    assert names == brute_force_entities(ents, ups)
    assert names == {1: "amy", 2: "zed", 3: "cy", 4: "new"}
    created = {r.entity_id: r.created_at for r in got}
    assert created[1] == T0.replace(tzinfo=None)
    assert created[4] == (T0 + dt.timedelta(hours=1)).replace(tzinfo=None)


def test_insert_if_absent_takes_earliest_update(spark):
    ents = entities(spark, [(1, "ann")])
    ups = updates(spark, [(1, "b1", 1, "other", 1), (3, "b1", 2, "late", 5), (2, "b2", 2, "early", 2)])
    got = {r.entity_id: (r.name, r.created_at) for r in mg.insert_if_absent(ents, ups).collect()}
    assert got[1][0] == "ann" and got[2] == ("early", (T0 + dt.timedelta(hours=2)).replace(tzinfo=None))
