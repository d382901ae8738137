"""Document fingerprints by locally consistent parsing.

Deterministic coin tossing cuts a text into phrases by looking at a few
neighbouring symbols only; phrases get names, and the sequence of names is
parsed again.  Equal passages so get equal phrase names inside, wherever they
stand.  The smallest hashed names of the upper levels are the fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeward._executor import ship_module
from lakeward.llm.packed_text import pack, unpack

ship_module(__name__)

NAMES, LOWEST_LEVEL, LEVELS = 48, 2, 8
# Few enough that the arrays stay in the processor's cache.
_BATCH_CHARS = 50_000
# So many documents are unpacked at once to be compared.
_COMPARED = 500


def _mixed(x: np.ndarray) -> np.ndarray:
    """A finaliser that spreads 64-bit integers evenly."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_PLACES = _mixed(np.arange(1, 1025, dtype=np.uint64))


def _joined(names: np.ndarray, text: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names and texts of the phrases that begin at ``starts``."""
    at = np.flatnonzero(starts)
    place = np.arange(len(names)) - np.repeat(at, np.diff(np.append(at, len(names))))
    return _mixed(np.add.reduceat(_mixed(names + _PLACES[place & (len(_PLACES) - 1)]), at)), text[at]


def _toss(labels: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The lowest bit in which a label differs from the one before it, and that bit's value, in one byte."""
    before = np.concatenate([labels[:1], labels[:-1]])
    one = labels.dtype.type(1)
    differ = np.where(first, one, labels ^ before)
    bit = np.bitwise_count(~differ & (differ - one))
    return bit * np.uint8(2) + ((labels >> bit) & one).astype(np.uint8)


def _parse(names: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One level: runs of a symbol become one symbol, then phrases start at local maxima of tossed labels."""
    first = np.append(True, text[1:] != text[:-1])
    names, text = _joined(names, text, first | np.append(True, names[1:] != names[:-1]))
    first = np.append(True, text[1:] != text[:-1])
    labels = names
    for _ in range(3):
        labels = _toss(labels, first)
    last = np.append(first[1:], True)
    rises = np.append(False, labels[1:] > labels[:-1]) & ~first
    falls = np.append(labels[:-1] > labels[1:], True) & ~last
    return _joined(names, text, first | (rises & falls))


def fingerprints(texts: list[str]) -> list[np.ndarray]:
    """The sorted smallest names of each text; none for an empty text."""
    sizes = [len(t) for t in texts]
    text = np.repeat(np.arange(len(texts)), sizes)
    if not len(text):
        return [np.zeros(0, np.uint64) for _ in texts]
    names = _mixed(np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32).astype(np.uint64))
    found = []
    for level in range(1, LEVELS + 1):
        names, text = _parse(names, text)
        if level >= LOWEST_LEVEL:
            found.append((text, names))
    text, names = (np.concatenate(x) for x in zip(*found))
    order = np.argsort(names)
    order = order[np.argsort(text[order].astype(np.min_scalar_type(len(texts))), kind="stable")]
    text, names = text[order], names[order]
    new = np.append(True, (text[1:] != text[:-1]) | (names[1:] != names[:-1]))
    text, names = text[new], names[new]
    cuts = np.searchsorted(text, np.arange(len(texts) + 1))
    return [names[a:min(b, a + NAMES)] for a, b in zip(cuts[:-1], cuts[1:])]


def likeness(one: np.ndarray, other: np.ndarray) -> float:
    """Estimated share of common names, 0 to 1; two empty texts are alike, an empty one is like no other."""
    if not len(one) or not len(other):
        return float(len(one) == len(other))
    least = np.union1d(one, other)[:NAMES]
    return float((np.isin(least, one) & np.isin(least, other)).mean())


def in_parts(texts: Iterable[str]) -> list[np.ndarray]:
    """Fingerprints of many texts, computed for a bounded number of characters at a time."""
    out, part, size = [], [], 0
    for text in texts:
        part.append(text)
        size += len(text)
        if size >= _BATCH_CHARS:
            out += fingerprints(part)
            part, size = [], 0
    return out + fingerprints(part)


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """``doc_id, text, fingerprint`` (the names as bytes); a null text counts as empty."""
    @F.pandas_udf("binary")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([f.tobytes() for f in in_parts(texts)], dtype=object)

    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", text.alias("text")).withColumn("fingerprint", fingerprint("text"))


def with_next(rows: DataFrame, parts: int) -> DataFrame:
    """``rows`` with ``next``, a struct of the row of the next smaller ``doc_id``; the smallest is followed by the largest.

    Rows are dealt into ranges of ids; the first row of a range is copied into
    the range that needs it, so each text is shuffled once.
    """
    cuts = rows.agg(F.percentile_approx("doc_id", [i / parts for i in range(1, parts)] or [0.5])).first()[0] or []
    cuts = sorted(set(cuts))
    dealt = F.size(F.filter(F.array(*[F.lit(c).cast("long") for c in cuts]), lambda c: c < F.col("doc_id")))
    highest = dict(rows.groupBy(dealt.alias("part")).agg(F.max("doc_id")).collect())  # a row for each range
    if not highest:
        return rows.withColumn("next", F.struct(*rows.columns))
    order = sorted(highest)
    needed = {highest[order[i - 1]]: part for i, part in enumerate(order)}
    also = F.create_map(*[F.lit(x) for pair in needed.items() for x in pair])[F.col("doc_id")]
    places = F.array_compact(F.array(F.struct(dealt.alias("part"), F.lit(0).alias("copy")),
                                     F.when(also.isNotNull(), F.struct(also.cast("int").alias("part"), F.lit(1).alias("copy")))))
    placed = rows.withColumn("_at", F.explode(places))
    window = Window.partitionBy("_at.part").orderBy("_at.copy", F.desc("doc_id"))
    return placed.withColumn("next", F.lead(F.struct(*rows.columns)).over(window)).where("_at.copy = 0").drop("_at")


def compare_edited(docs: DataFrame) -> DataFrame:
    """Fingerprint every document and a copy whose second half comes from the next document.

    Repeated rows are all compared, each with the row after it; a null text counts as empty, and an empty table
    gives no rows.
    """
    spark = docs.sparkSession
    packed = fingerprint_documents(docs).select("doc_id", pack("text").alias("packed"), "fingerprint")
    paired = with_next(packed, int(spark.conf.get("spark.sql.shuffle.partitions")))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        read = lambda b: np.frombuffer(b, np.uint64)
        for rows in (batch[i:i + _COMPARED] for batch in batches for i in range(0, len(batch), _COMPARED)):
            texts, following = ([unpack(p).decode() for p in rows[c]] for c in ("packed", "next_packed"))
            halves = [len(t) // 2 for t in texts]
            edited = [t[:len(t) - h] + n[:h] for t, n, h in zip(texts, following, halves)]
            own, changed = [read(b) for b in rows["fingerprint"]], in_parts(edited)
            yield pd.DataFrame({
                "doc_id": rows["doc_id"], "n_chars": [len(t) for t in texts],
                "edited_sha256": [sha256(t.encode()).hexdigest() for t in edited],
                "fingerprint": [f.astype(">u8").tobytes().hex() for f in own],
                "edited_fingerprint": [f.astype(">u8").tobytes().hex() for f in changed],
                "near_edited": [likeness(a, b) for a, b in zip(own, changed)],
                "near_next": [likeness(a, read(b)) for a, b in zip(own, rows["next_fingerprint"])]})

    return paired.select("doc_id", "packed", "fingerprint", F.col("next.packed").alias("next_packed"),
                         F.col("next.fingerprint").alias("next_fingerprint")).mapInPandas(
        compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
                 "near_edited double, near_next double")
