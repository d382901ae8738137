"""Language-model scores by Katz back-off.

Counts of all word pairs, with Good-Turing discounts, give the probability of a
word after the one before it; an exactly normalised back-off weight leads to
single-word probabilities where a pair is unseen.  Blocks of texts are sent as
pairs of short word codes to buckets of contexts, where pairs are counted and
scored; each bucket returns one packed row to a block, with the sums of its
documents.  The pairs of the most frequent contexts are spread over all buckets,
so that no task has to gather all places of a common word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeward._executor import ship_module
from lakeward.session import fresh_path

ship_module(__name__)

# At most so many words are sent to every task; the others are joined.  A bucket gets about so many training pairs.
HELD_WORDS, HELD_PAIRS = 1 << 18, 1 << 21
# There are at least so many buckets.  A block has about so many bytes of text for each of them, and at most so many in all.
_LEAST_BUCKETS, _SHARE, _BLOCK = 16, 1 << 17, 1 << 23
# Pair counts above this need no discount.
RELIABLE = 7
# Ends every text, and is the context of its first word.
END = np.uint64(xxhash.xxh64_intdigest(b"end of text"))


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct hashed words of some texts, which of them stands at each place, and how many places each text has.

    A-Z are lower-cased, words are apart at ASCII white space, and every text closes with one end.
    """
    # The space added to a text leaves an empty word after its last one.
    closed = pc.binary_join_element_wise(pc.ascii_lower(pc.fill_null(texts, "")), " ", "")
    split = pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(closed))
    places = split.flatten().dictionary_encode()
    words = [xxhash.xxh64_intdigest(w, 1) if w else END for w in places.dictionary.cast(pa.binary()).to_pylist()]
    return np.array(words, np.uint64), places.indices.to_numpy(), pc.list_value_length(split).to_numpy()


def _blocks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Runs of rows with about ``size`` bytes of text."""
    for rows in batches:
        block = np.cumsum(pc.fill_null(pc.binary_length(rows["text"]), 0).to_numpy(), dtype=np.int64) // size
        starts = np.flatnonzero(np.diff(block, prepend=-1))
        for start, end in zip(starts, [*starts[1:], rows.num_rows]):
            yield rows.slice(start, end - start)


def _pair_keys(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    return (contexts << np.uint64(1) | contexts >> np.uint64(63)) ^ words


def _written(rows: DataFrame, label: str) -> DataFrame:
    path = fresh_path(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _count_words(docs: DataFrame) -> DataFrame:
    """(word, times) over all texts; each block is summed before it is shuffled."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _blocks(batches, 2 * _BLOCK):
            words, at, _ = tokens(rows["text"])
            yield pa.RecordBatch.from_pydict({"word": words.view(np.int64), "times": np.bincount(at)})

    return docs.select("text").mapInArrow(count, "word long, times long").groupBy("word").agg(F.sum("times").alias("times"))


def _levels(counted: DataFrame) -> dict[int, int]:
    """How many rows have each ``n``; above ``RELIABLE`` + 1, counts up to the next power of two are one level."""
    n = F.col("n")
    level = F.when(n <= RELIABLE + 1, n).otherwise(
        F.greatest(F.lit(RELIABLE + 2), F.pow(F.lit(2.0), F.floor(F.log2(n)))).cast("long"))
    return {r["level"]: r["count"] for r in counted.groupBy(level.alias("level")).count().collect()}


def _held_from(levels: dict[int, int], limit: int) -> int:
    """The lowest level at and above which there are at most ``limit`` rows."""
    lowest, rows = 1 << 62, 0
    for level in sorted(levels, reverse=True):
        rows += levels[level]
        if rows > limit:
            break
        lowest = level
    return lowest


def discounts(levels: dict[int, int]) -> np.ndarray:
    """Good-Turing factors for pair counts 0 to ``RELIABLE``, as Katz rescales them.

    ``levels`` tells how many pairs have each count.  Where they are too few to
    tell, half an occurrence is taken off instead.
    """
    of = np.array([levels.get(n, 0) if n else 0 for n in range(RELIABLE + 2)], float)
    r = np.arange(RELIABLE + 1)
    with np.errstate(all="ignore"):
        beyond = (RELIABLE + 1) * of[RELIABLE + 1] / of[1]
        found = ((r + 1) * of[1:] / (r * of[:-1]) - beyond) / (1 - beyond)
    good = np.isfinite(found) & (found > 0) & (found < 1)
    return np.where(good, found, 1 - 0.5 / np.maximum(r, 1))


def _places(words: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Place of each word in the sorted array ``known``, else its length."""
    order, at = np.argsort(words), np.zeros(len(words), np.int64)
    at[order] = np.searchsorted(known, words[order])  # much faster in order
    return np.where(known[np.minimum(at, len(known) - 1)] == words, at, len(known)) if len(known) else at


def _pack(values: np.ndarray) -> bytes:
    """64-bit values, compressed with equal bytes of all values side by side, after their size."""
    planes = values.view(np.uint8).reshape(-1, 8).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def _unpack(packed: bytes) -> np.ndarray:
    planes = pa.decompress(packed[8:], int.from_bytes(packed[:8], "little"), "zstd", asbytes=True)
    return np.frombuffer(planes, np.uint8).reshape(8, -1).T.copy().view(np.uint64).ravel()


class _Codes:
    """Short codes of the most frequent words, from 0 by falling frequency; any other word is its own code."""

    def __init__(self, words: np.ndarray, times: np.ndarray):
        order = np.argsort(-times, kind="stable")
        self.words, self.times = np.append(words[order], np.uint64(0)), times[order]
        self.code = np.argsort(self.words[:-1]).astype(np.uint64)
        self.known = self.words[:-1][self.code.astype(np.int64)]

    def encode(self, words: np.ndarray) -> np.ndarray:
        at = _places(words, self.known)
        return np.where(at < len(self.known), np.append(self.code, np.uint64(0))[at], words)

    def decode(self, codes: np.ndarray) -> np.ndarray:
        held = codes < len(self.times)
        return np.where(held, self.words[np.where(held, codes, 0).astype(np.int64)], codes)


def _route(shared, buckets: int, wide: int, asked: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Sends each place of a pair to the bucket of its context; the first ``wide`` codes have their pairs in all buckets.

    Where scores are ``asked`` for, places tell their document's number in the block, and the first row of a block
    lists its documents.
    """
    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _blocks(batches, min(_SHARE * buckets, _BLOCK)):
            words, at, places = tokens(rows["text"])
            codes, after = shared.value.encode(words), np.roll(at, 1)  # each text follows an end
            bucket = (words % np.uint64(buckets)).astype(np.min_scalar_type(buckets))[after]
            common = np.flatnonzero((codes < wide)[after])
            bucket[common] = (words[after[common]] ^ words[at[common]]) % np.uint64(buckets)
            order = np.argsort(bucket, kind="stable")
            sizes = np.bincount(bucket, minlength=buckets)
            filled, ends = np.flatnonzero(sizes), np.cumsum(sizes[sizes > 0])
            sent = {"contexts": codes[after], "words": codes[at]}
            if asked:
                sent["docs"] = np.repeat(np.arange(rows.num_rows), places)
            parts = {name: [_pack(v) for v in np.split(values[order], ends[:-1])] for name, values in sent.items()}
            if asked:
                none = [None] * (len(filled) - 1)
                parts["block"] = [rows["row"][0].as_py()] * len(filled)
                parts["doc_id"] = pa.array([rows["doc_id"].to_pylist(), *none], pa.list_(pa.int64()))
                parts["n_tokens"] = pa.array([places, *none], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_pydict({"bucket": filled, **parts})
    return route


_PAIRS = "bucket long, contexts binary, words binary"
_ASKED = _PAIRS + ", docs binary, block long, doc_id array<long>, n_tokens array<long>"
_SUMS = "block long, docs binary, doc_id array<long>, n_tokens array<long>, sums binary"


def _add_up(rows: pa.Table) -> pa.Table:
    """The documents of a block, with their sums over all buckets."""
    doc_id, n_tokens = (rows[name].combine_chunks().flatten() for name in ("doc_id", "n_tokens"))
    total = np.zeros((3, len(doc_id)))
    for docs, sums in zip(rows["docs"].to_pylist(), rows["sums"].to_pylist()):
        total[:, _unpack(docs).astype(np.int64)] += _unpack(sums).view(float).reshape(3, -1)
    return pa.table({"doc_id": doc_id, "n_tokens": n_tokens, "n_known": total[0].astype(np.int64),
                     "base_score": total[1], "score": total[2]})


def score_documents(docs: DataFrame, training: DataFrame) -> DataFrame:
    """``doc_id, n_tokens, n_known, train_tokens, base_score, score`` of every document.

    ``score`` is the back-off model's log10 probability of the text and
    ``base_score`` that of add-one smoothed single words; both spread over the
    words of ``training`` and one unseen word.  Null and empty texts are one
    end.  Rows that share a ``doc_id`` are scored apart.  Without training texts all words are unseen.
    """
    sums, n_train = sum_places(docs, training)
    return sums.groupBy("block").applyInArrow(
        _add_up, "doc_id long, n_tokens long, n_known long, base_score double, score double").select(
        "doc_id", "n_tokens", "n_known", F.lit(n_train).cast("long").alias("train_tokens"), "base_score", "score")


def sum_places(docs: DataFrame, training: DataFrame) -> tuple[DataFrame, int]:
    """What each bucket adds to the documents of each block, one row for both, and the number of training tokens."""
    counted = _written(_count_words(training), "words")
    n_train, n_words = counted.agg(F.coalesce(F.sum("times"), F.lit(0)), F.count("*")).first()
    log_spread, spread = float(np.log10(n_train + n_words + 1)), float(n_train + n_words + 1)
    words_from = _held_from(_levels(counted.select(F.col("times").alias("n"))), HELD_WORDS)
    words, times = (c.to_numpy() for c in counted.where(F.col("times") >= words_from).toArrow().columns)
    codes = _Codes(words.view(np.uint64), times)
    shared = docs.sparkSession.sparkContext.broadcast(codes)
    buckets = max(_LEAST_BUCKETS, n_train // HELD_PAIRS)
    wide = int((codes.times * 4 * buckets > n_train).sum())

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        """The pairs of a bucket by context, and those whose words or contexts need counts from elsewhere."""
        codes = shared.value
        contexts, words = (np.concatenate([_unpack(v) for v in rows[c]]) for c in ("contexts", "words"))
        _, first, n = np.unique(_pair_keys(codes.decode(contexts), codes.decode(words)), return_index=True, return_counts=True)
        order = np.argsort(contexts[first], kind="stable")
        contexts, words, n = contexts[first][order], words[first][order], n[order]
        spread_out = contexts < wide
        rare = np.unique(words[~spread_out & (words >= len(codes.times))])
        asked = np.concatenate([codes.decode(words[spread_out]), rare]).view(np.int64)
        return pd.DataFrame({
            "bucket": rows["bucket"].iloc[:1], "contexts": [_pack(contexts)], "words": [_pack(words)], "n": [_pack(n)],
            "levels": [np.bincount(np.minimum(n, RELIABLE + 2), minlength=RELIABLE + 3)], "asked": [asked],
            "after": [np.append(contexts[spread_out].view(np.int64), np.full(len(rare), -1))],
            "seen": [np.append(n[spread_out], np.zeros(len(rare), np.int64))]})

    routed = training.select("text").mapInArrow(_route(shared, buckets, wide, False), _PAIRS)
    pairs = _written(routed.groupBy("bucket").applyInPandas(
        count, "bucket long, contexts binary, words binary, n binary, levels array<long>, asked array<long>, after array<long>, "
               "seen array<long>"), "word-pairs")
    levels = pairs.select(F.posexplode("levels").alias("n", "pairs")).groupBy("n").agg(F.sum("pairs")).collect()
    factors = np.append(discounts({n: found for n, found in levels if n <= RELIABLE + 1}), 1.0)

    told = _written(pairs.select("bucket", F.inline(F.arrays_zip("asked", "after", "seen"))).withColumnRenamed("asked", "word").join(
        counted, "word"), "pair-words")
    n = F.col("seen")
    discounted = n * F.get(F.array(*[F.lit(float(f)) for f in factors]), F.least(n, F.lit(RELIABLE + 1)).cast("int"))
    sums = told.where("after >= 0").groupBy("after").agg(
        F.sum(n).cast("double"), F.min(n).cast("double"), F.sum(discounted), F.sum(F.col("times") + 1).cast("double")).collect()

    def weigh(total: np.ndarray, least: np.ndarray, kept: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Of contexts: the logarithms of their counts, and of what their seen pairs leave to the unseen ones over
        the single-word probability of those."""
        # A context without any discounted pair counts one occurrence more, so that unseen pairs stay possible.
        total = total + (least > RELIABLE)
        return np.log10(total), np.log10((1 - kept / total) / (1 - weight / spread))

    wide_total, wide_back_off = weigh(*np.array([row[1:] for row in sorted(sums)], float).reshape(-1, 4).T)

    def score(rows: pa.Table, rare: pa.Table) -> pa.Table:
        """Sums over the places that each document has in a bucket.  Every word is a context once, and counted there."""
        codes = shared.value
        counts, asked = rows.filter(pc.is_valid(rows["n"])), rows.filter(pc.is_null(rows["n"]))
        contexts, words, n = (np.concatenate([np.zeros(0, np.uint64), *map(_unpack, counts[c].to_pylist())])
                              for c in ("contexts", "words", "n"))
        n = n.astype(np.int64)
        rare_words, rare_times = rare["word"].to_numpy().view(np.uint64), rare["times"].to_numpy()
        order = np.argsort(rare_words)
        held = words < len(codes.times)
        times = np.empty(len(words))
        times[held] = codes.times[words[held].astype(np.int64)]
        times[~held] = rare_times[order][_places(words[~held], rare_words[order])]
        kept = n * factors[np.minimum(n, RELIABLE + 1)]

        narrow = slice(np.searchsorted(contexts, np.uint64(wide)), None)
        own, first, of = np.unique(contexts[narrow], return_index=True, return_inverse=True)
        total = np.bincount(of, n[narrow], len(own))
        least = np.minimum.reduceat(n[narrow], first) if len(own) else total
        log_total, back_off = weigh(total, least, np.bincount(of, kept[narrow], len(own)), np.bincount(of, times[narrow] + 1, len(own)))
        known = np.concatenate([np.arange(wide, dtype=np.uint64), own])
        log_total, back_off = np.append(wide_total, log_total), np.concatenate([wide_back_off, back_off, [0.0]])
        base = np.log10(np.concatenate([codes.times[:wide], total, [0]]) + 1) - log_spread

        # How much more a seen pair says than backing off from it would.
        at = np.searchsorted(known, contexts)
        gain = np.log10(kept) - log_total[at] - back_off[at] - np.log10(times + 1) + log_spread
        keys = _pair_keys(codes.decode(contexts), codes.decode(words))
        order = np.argsort(keys)
        keys, gain, context = keys[order], np.append(gain[order], 0.0), np.append(at[order], 0)

        sums, docs = [], []
        for row in asked.select(["contexts", "words", "docs"]).to_pylist():
            contexts, words, doc = map(_unpack, row.values())
            pair = _places(_pair_keys(codes.decode(contexts), codes.decode(words)), keys)
            at, new = context[pair], np.flatnonzero(pair == len(keys))
            at[new] = _places(contexts[new], known)
            first = np.flatnonzero(np.diff(doc.view(np.int64), prepend=-1))
            single = base[at]
            of_places = np.stack([at < len(known), single, single + back_off[at] + gain[pair]])
            sums.append(_pack(np.add.reduceat(of_places, first, axis=1)))
            docs.append(_pack(doc[first]))
        return pa.table({"block": asked["block"], "docs": pa.array(docs, pa.binary()), "doc_id": asked["doc_id"],
                         "n_tokens": asked["n_tokens"], "sums": pa.array(sums, pa.binary())})

    numbered = docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row"))
    places = numbered.mapInArrow(_route(shared, buckets, wide, True), _ASKED).withColumn("n", F.lit(None).cast("binary"))
    places = places.unionByName(pairs.select("bucket", "contexts", "words", "n"), allowMissingColumns=True)
    rare = told.where(F.col("times") < words_from).select("bucket", "word", "times")
    return places.groupBy("bucket").cogroup(rare.groupBy("bucket")).applyInArrow(score, _SUMS), n_train
