"""Registration of the good rows of every run, against a plain loop over runs."""

import datetime as dt
import json
import os
import re
import tempfile
from collections import Counter, defaultdict

import pytest

from lakeward import config
from lakeward.functions.jsontext import canonical_json_text

NOW = dt.datetime(2026, 7, 3, tzinfo=dt.timezone.utc)
REPLACED = ["size_bytes", "checksum_sha256", "source", "source_url", "metadata_json"]
REQUIRED = ["entity_id", "bucket_name", "object_key", "file_name", "file_type", "source", "metadata_json"]


def is_json(text):
    try:
        json.loads(text, parse_constant=int)
    except ValueError:
        return False
    return True


def held(row):
    """What a merge would replace, with metadata as a Python value."""
    text = row["metadata_json"]
    return [row[c] for c in REPLACED[:-1]] + [json.loads(text) if text is not None and is_json(text) else text]


def loop_over_runs(candidates, catalog, entities):
    """Status and rules of each candidate, and the catalog's replaceable columns by key, one run after another."""
    files = defaultdict(list)
    for row in catalog:
        files[row["bucket_name"], row["object_key"]].append(row)
    runs, out = defaultdict(list), {}
    for row in candidates:
        runs[row["run_id"]].append(row)
    for run in sorted(runs):
        times = Counter((r["bucket_name"], r["object_key"]) for r in runs[run])
        for row in runs[run]:
            key = row["bucket_name"], row["object_key"]
            parts = row["object_key"].split("/")
            broken = {
                "not_null": any(row[c] is None for c in REQUIRED),
                "enum": row["file_type"] not in config.FILE_TYPES,
                "size": row["size_bytes"] is not None and row["size_bytes"] < 0,
                "checksum": row["checksum_sha256"] is not None and not re.fullmatch("[0-9a-f]{64}", row["checksum_sha256"]),
                "metadata": row["metadata_json"] is not None and not is_json(row["metadata_json"]),
                "repeated_key": times[key] > 1,
                "unknown_entity": row["entity_id"] is not None and row["entity_id"] not in entities,
                "unsafe_key": bool({"", ".", ".."} & set(parts))}
            rules = [name for name, bad in broken.items() if bad]
            if rules:
                out[row["candidate_id"]] = "failed", rules
            elif files[key] and all(held(f) == held(row) for f in files[key]):
                out[row["candidate_id"]] = "skipped", []
            else:
                out[row["candidate_id"]] = "success", []
                files[key] = [f | {c: row[c] for c in REPLACED} for f in files[key]] or [row]
    return out, {k: sorted(map(str, map(held, v))) for k, v in files.items() if v}


@pytest.mark.parametrize("one, other, equal", [
    ('{"a":1,"b":[]}', ' {"b" : [ ],"a":1.0}', True), ("1e400", "10E399", True), ("-0", "0.0", True), ("1", '"1"', False),
    ("true", "1", False), ('"\\u00e9"', '"é"', True), ('{"a":1,"a":2}', '{"a":2}', True), ("[1,2]", "[2,1]", False),
    ("9" * 5000, "9" * 5000 + ".0", True), ("9" * 5000, "9" * 4999 + "8", False), ("{", "{ ", False), ("NaN", "null", False)])
def test_documents_compare_by_value(one, other, equal):
    assert (canonical_json_text(one) == canonical_json_text(other)) is equal
