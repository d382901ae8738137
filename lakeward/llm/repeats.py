"""Remove passages that repeat anywhere in the corpus, exactly.

Prefix-free parsing cuts every text where a rolling hash triggers, into phrases
that overlap by a passage's length; each passage of ``LENGTH`` bytes lies in one
phrase, and equal passages lie in phrases with equal triggers, as far before
them.  Copied text gives the same phrases again, so most repeats are settled by
counting phrases.  Only different phrases with one trigger and one anchor, a
longer string around the trigger, are compared passage by passage, one example
of each phrase.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeward._executor import ship_module
from lakeward.llm.packed_text import pack, unpack
from lakeward.session import fresh_path

ship_module(__name__)

LENGTH, TRIGGER_BYTES = 200, 32
# Passages are told apart by how far their trigger stands from their start: ``BLOCKS`` blocks of ``STEP`` places.
# All passages of a block hold the anchor, so many bytes from ``STEP`` times the block's number before the trigger.
BLOCKS, STEP, ANCHOR_BYTES = 4, 42, 144
# Bytes of short texts that are parsed together, and passages of a long text that are parsed at a time.
BATCH, CHUNK = 1 << 16, 1 << 19
# Enough for a place in a batch and a chunk.
_PLACE_BITS = np.uint64(21)
_FACTOR = 0x9E3779B97F4A7C15
_BYTE_NAMES = np.random.default_rng(20240229).integers(1, 2 ** 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _mixed(x: np.ndarray) -> np.ndarray:
    """A finaliser that spreads 64-bit integers evenly."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_AWAY = _mixed(np.arange(1, LENGTH + 1, dtype=np.uint64))


def rolling_hashes(data: np.ndarray, sizes: tuple[int, ...]) -> list[np.ndarray]:
    """For each size, the polynomial hash of every string of so many bytes, built from strings of powers of two."""
    found = [(None, 0)] * len(sizes)
    power, width = _BYTE_NAMES[data], 1
    while width <= max(sizes):
        for i, size in enumerate(sizes):
            if size & width:
                head, done = found[i]
                if head is None:
                    found[i] = (power, width)
                else:
                    # The longer part stands first: what is built so far follows it.
                    n = len(data) - width - done + 1
                    step = np.uint64(pow(_FACTOR, done, 2 ** 64))
                    found[i] = (power[:n] * step + head[width:width + n], width + done)
        step = np.uint64(pow(_FACTOR, width, 2 ** 64))
        power, width = power[:-width] * step + power[width:], 2 * width
        if not len(power):
            break
    return [_mixed(h) for h, _ in found]


def _least(values: np.ndarray, size: int) -> np.ndarray:
    """The smallest of every ``size`` neighbouring values."""
    width = 1
    while 2 * width <= size:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    rest = size - width
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def parse(texts: list[np.ndarray]) -> dict[str, np.ndarray]:
    """Phrases of texts of at least ``LENGTH`` bytes each.

    Each has its text's number, the place of its first passage, its number of
    passages, its trigger and how far that stands behind the first passage's
    start (``ahead``), its name, and 16 bits for the anchor of each block that
    it has passages in.
    """
    data, lengths = np.concatenate(texts), np.array([len(t) for t in texts])
    offsets = np.cumsum(lengths) - lengths
    # Passages that run over the end of a text are left out.
    within = np.ones(len(data), bool)
    for end in offsets + lengths:
        within[end - LENGTH + 1:end] = False
    places = np.flatnonzero(within)
    triggers, anchors, passages = rolling_hashes(data, (TRIGGER_BYTES, ANCHOR_BYTES, LENGTH))
    # A passage's trigger is its smallest hash, and of equal ones the first: the place stands in the lower bits.
    placed = (triggers >> _PLACE_BITS << _PLACE_BITS) | np.arange(len(triggers), dtype=np.uint64)
    least = _least(placed, LENGTH - TRIGGER_BYTES + 1)[places]
    firsts = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
    sizes, starts = np.diff(np.append(firsts, len(places))), places[firsts]
    at = (least[firsts] & ((np.uint64(1) << _PLACE_BITS) - np.uint64(1))).astype(np.int64)
    ahead = at - starts
    away = np.repeat(at, sizes) - places
    names = _mixed(np.add.reduceat(_mixed(passages[places] + _AWAY[away]), firsts))
    text = np.searchsorted(offsets, starts, "right") - 1
    packed = np.zeros(len(starts), np.uint64)
    for block in range(BLOCKS):
        first, last = block_places(ahead, sizes, block)
        anchor = anchors[np.clip(at - STEP * block, 0, len(anchors) - 1)] >> np.uint64(48) | np.uint64(1)
        packed |= np.where(first < last, anchor, np.uint64(0)) << np.uint64(16 * block)
    return {"text": text, "start": starts - offsets[text], "size": sizes, "ahead": ahead, "trigger": _signed(triggers[at]), "phrase": _signed(names),
            "anchors": _signed(packed)}


def block_places(ahead: np.ndarray, sizes: np.ndarray, block: int) -> tuple[np.ndarray, np.ndarray]:
    """First and end place, within each phrase, of its passages that belong to a block; none if the end is not larger."""
    furthest = STEP * (block + 1) - 1 if block < BLOCKS - 1 else LENGTH
    return np.maximum(ahead - furthest, 0), np.minimum(ahead - STEP * block + 1, sizes)


def _bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode(), np.uint8)


def _signed(x: np.ndarray) -> np.ndarray:
    return x.view(np.int64)


def _table(doc_ids: list, sizes: list[int], **columns: list[np.ndarray]) -> pd.DataFrame:
    """One frame of many documents' arrays, each document's id beside its rows."""
    return pd.DataFrame({"doc_id": np.repeat(np.array(doc_ids, np.int64), sizes)} | {
        name: np.concatenate(arrays) for name, arrays in columns.items()})


def _batches(rows: pd.DataFrame) -> Iterator[tuple[list, list[int], list[np.ndarray]]]:
    """Ids, offsets and bytes of whole short texts and chunks of long ones, some at a time."""
    doc_ids, offsets, parts, size = [], [], [], 0
    for doc_id, text in zip(rows["doc_id"], rows["text"]):
        data = _bytes(text)
        for at in range(0, len(data) - LENGTH + 1, CHUNK):
            doc_ids.append(doc_id)
            offsets.append(at)
            parts.append(data[at:at + CHUNK + LENGTH - 1])
            size += len(parts[-1])
            if size >= BATCH:
                yield doc_ids, offsets, parts
                doc_ids, offsets, parts, size = [], [], [], 0
    if parts:
        yield doc_ids, offsets, parts


def _phrases(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        found = []
        for doc_ids, offsets, parts in _batches(rows):
            phrases = parse(parts)
            text = phrases.pop("text")
            phrases["start"] += np.array(offsets)[text]
            found.append(pd.DataFrame({"doc_id": np.array(doc_ids, np.int64)[text]} | phrases))
        if found:
            yield pd.concat(found)


def _passages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        for start in range(0, len(rows), 500):
            part, found = rows[start:start + 500], []
            for doc_id, packed, probes in zip(part["doc_id"], part["packed"], part["probes"]):
                passages = _signed(rolling_hashes(np.frombuffer(unpack(packed), np.uint8), (LENGTH,))[0])
                for p in probes:
                    first, last = block_places(p["ahead"], p["size"], p["block"])
                    at = np.arange(p["start"] + first, p["start"] + last)
                    found.append((doc_id, at, np.full(len(at), p["trigger"]), passages[at], np.full(len(at), p["phrases"])))
            doc_ids, places, triggers, hashed, phrases = (list(x) for x in zip(*found))
            yield _table(doc_ids, [len(x) for x in places], start=places, trigger=triggers, passage=hashed, phrases=phrases)


def _remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        out = []
        for doc_id, packed, repeated in zip(rows["doc_id"], rows["packed"], rows["repeated"]):
            data = np.frombuffer(unpack(packed), np.uint8)
            edge = np.zeros(len(data) + 1, np.int64)
            for r in repeated if repeated is not None else ():
                edge[r["start"]] += 1
                edge[r["start"] + r["size"] + LENGTH - 1] -= 1
            gone = np.cumsum(edge)[:-1] > 0
            spans = int((gone & ~np.append(False, gone[:-1])).sum()) if len(gone) else 0
            kept = data[~gone].tobytes()
            out.append((doc_id, len(data), int(gone.sum()), spans, sha256(kept).hexdigest(), kept))
        yield pd.DataFrame(out, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def _saved(rows: DataFrame) -> DataFrame:
    """The rows as a written table, which takes far less room than a checkpoint."""
    path = fresh_path(rows.sparkSession, "repeats")
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept`` of every document.

    Every byte goes that a string of ``LENGTH`` bytes covers which also starts
    anywhere else, in this document or another; so no copy of a repeated
    passage stays.  ``kept`` holds the other bytes.  Shorter, empty and null
    texts lose nothing.  ``doc_id`` is unique.
    """
    docs = docs.select("doc_id", "text")
    phrases = docs.mapInPandas(
        _phrases, "doc_id long, start int, size int, ahead int, trigger long, phrase long, anchors long")
    shared = phrases.groupBy("trigger").agg(
        F.count("*").alias("n"), (F.min("phrase") != F.max("phrase")).alias("differ")).where("n > 1")
    found = _saved(phrases.join(shared.drop("n"), "trigger"))
    # The first values of a group come from one row, which stands for all phrases of that name.
    example = ("doc_id", "start", "size", "ahead", "anchors", "differ")
    counted = _saved(found.groupBy("trigger", "phrase").agg(F.count("*").alias("phrases"), *[F.first(c).alias(c) for c in example]))

    anchors = F.transform(F.sequence(F.lit(0), F.lit(BLOCKS - 1)), lambda i: F.struct(
        i.alias("block"), F.get(F.array(*[F.shiftrightunsigned("anchors", 16 * k) for k in range(BLOCKS)]), i)
        .bitwiseAND(65535).alias("anchor")))
    blocks = counted.where("differ").withColumn("at", F.explode(anchors)).select("*", "at.*").drop("at").where("anchor != 0")
    alike = blocks.groupBy("trigger", "block", "anchor").agg(F.count("*").alias("n")).where("n > 1")
    examples = blocks.join(alike, ["trigger", "block", "anchor"], "left_semi").groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "size", "ahead", "block", "trigger", "phrases")).alias("probes"))
    packed = docs.select("doc_id", pack("text").alias("packed"))
    passages = _saved(packed.join(examples, "doc_id").mapInPandas(
        _passages, "doc_id long, start int, trigger long, passage long, phrases long"))
    again = passages.groupBy("trigger", "passage").agg(F.sum("phrases").alias("n")).where("n > 1")
    # Phrases that occur again are removed whole, so single passages matter only in the others.
    single = passages.where("phrases = 1").join(again, ["trigger", "passage"], "left_semi").select(
        "doc_id", "start", F.lit(1).alias("size"))
    whole = found.join(counted.where("phrases > 1"), ["trigger", "phrase"], "left_semi").select("doc_id", "start", "size")
    repeated = whole.union(single).groupBy("doc_id").agg(F.collect_list(F.struct("start", "size")).alias("repeated"))
    return packed.join(repeated, "doc_id", "left").mapInPandas(
        _remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
