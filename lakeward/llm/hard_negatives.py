"""Hard negatives for contrastive training, found by segment summaries.

Scores are integer inner products.  Each vector is cut into segments, of which the mean and
the deviation (the length of what the mean leaves) are stored.  For two vectors, the products of
their means, plus or minus the products of their deviations, bound the score.  So most rows
are ruled out by a few summaries, those left by summaries of shorter segments, and only
the last ones are scored exactly.

Anchors are a stated set of queries.  They and the rows are packed in blocks, and each task
compares one block of queries with one of rows and passes on a few rows a query.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeward._executor import ship_module
from lakeward.llm.vectors import as_integers, is_finite

ship_module(__name__)

SCALE = 256
# Segments of a vector at each level of its summaries.
LEVELS = (4, 16)
# Rows and queries of a block, and the queries that a task compares at once.
BLOCK, AT_ONCE = 8192, 128
# Summaries are stored in single precision; bounds are widened by this part of the vectors' lengths.
SLACK = 1e-5


def summarise(x: np.ndarray, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """Each row's segment means, times the root of the segment's length, and the deviations from them."""
    cuts = np.unique(np.linspace(0, x.shape[1], segments + 1).astype(int))
    sizes = np.diff(cuts)
    total = np.add.reduceat(x, cuts[:-1], axis=1)
    apart = np.add.reduceat((x - np.repeat(total / sizes, sizes, axis=1)) ** 2, cuts[:-1], axis=1)
    return (total / np.sqrt(sizes)).astype(np.float32), np.sqrt(apart).astype(np.float32)


def _kth(values: np.ndarray, k: int) -> np.ndarray:
    """The k-th largest value of each row; minus infinity where there are fewer."""
    if values.shape[1] < k:
        return np.full((len(values), 1), -np.inf)
    return np.partition(values, values.shape[1] - k, axis=1)[:, -k, None]


def best_in_range(queries: dict, rows: dict, k: int, same_label: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Up to ``k`` rows for each query, as arrays of queries, rows and scores.

    These have the query's label, or another one unless ``same_label``, and the highest scores between
    its ``low`` and ``high``; of equal scores, the first rows.  A query never finds its own id.
    """
    lengths = [np.sqrt((side["x"].astype(float) ** 2).sum(axis=1)) for side in (queries, rows)]
    exact = float if lengths[0].max() * lengths[1].max() < 2 ** 53 else np.int64
    codes = np.unique(np.concatenate([queries["labels"], rows["labels"]]), return_inverse=True)[1]
    x, found = rows["x"].astype(exact), []
    for start in range(0, len(queries["ids"]), AT_ONCE):
        of = slice(start, start + AT_ONCE)
        low, high = queries["low"][of, None], queries["high"][of, None]
        slack = SLACK * (lengths[0][of, None] * lengths[1].max() + 1)
        left = (codes[:len(queries["ids"])][of, None] == codes[None, len(queries["ids"]):]) == same_label
        left &= queries["ids"][of, None] != rows["ids"][None, :]
        columns = np.arange(len(x))
        for (mean, deviation), (row_mean, row_deviation) in zip(queries["levels"], rows["levels"], strict=True):
            middle, spread = mean[of] @ row_mean[columns].T, deviation[of] @ row_deviation[columns].T + slack
            left &= (middle + spread >= low) & (middle - spread <= high)
            inside = left & (middle - spread >= low) & (middle + spread <= high)
            left &= middle + spread >= _kth(np.where(inside, middle - spread, -np.inf), k)
            kept = left.any(axis=0)
            left, columns = left[:, kept], columns[kept]
        scores = queries["x"][of].astype(exact) @ x[columns].T
        left &= (scores >= low) & (scores <= high)
        left &= scores >= _kth(np.where(left, scores, -np.inf), k)
        query, place = np.nonzero(left)
        order = np.lexsort((place, -scores[query, place], query))
        query, place = query[order], place[order]
        first = np.arange(len(query)) - np.searchsorted(query, query) < k
        query, place = query[first], place[first]
        found.append((query + start, columns[place], scores[query, place].astype(np.int64)))
    return tuple(np.concatenate(part) for part in zip(*found, strict=True))


def _pack(rows: pd.DataFrame) -> pd.DataFrame:
    """One row with the vectors of a block, their summaries, and what else is known of them."""
    rows = rows.sort_values([c for c in ("id", "of") if c in rows], kind="stable")
    x = np.stack(rows["x"])
    kind = next(t for t in (np.int16, np.int32, np.int64) if np.abs(x).max() <= np.iinfo(t).max)
    packed = {"ids": rows["id"].to_numpy(np.int64), "labels": rows["label"].to_numpy(str), "x": x.astype(kind),
              "levels": [summarise(x.astype(float), n) for n in LEVELS]}
    packed |= {c: rows[c].to_numpy(np.int64) for c in ("of", "low", "high") if c in rows}
    return rows[["length", "block"]].head(1).assign(packed=pickle.dumps(packed))


def _blocks(rows: DataFrame) -> DataFrame:
    """``length, block, packed``: the rows in blocks of about BLOCK vectors of one length."""
    count = max(-(-rows.count() // BLOCK), 1)
    dealt = rows.withColumns({"length": F.size("x"), "block": F.pmod(F.xxhash64("id"), F.lit(count))})
    return dealt.repartition(count, "block").groupBy("length", "block").applyInPandas(
        _pack, "length int, block long, packed binary").checkpoint()


def _search(queries: DataFrame, blocks: DataFrame, k: int, same_label: bool) -> DataFrame:
    """``id, of, found, score, rank``: the best rows in range for each query (``id, of, label, x, low, high``)."""
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for one, other in zip(batch["packed"], batch["packed_rows"], strict=True):
                asked, rows = pickle.loads(one), pickle.loads(other)
                query, row, score = best_in_range(asked, rows, k, same_label)
                yield pd.DataFrame({"id": asked["ids"][query], "of": asked["of"][query], "found": rows["ids"][row], "score": score})

    asked = _blocks(queries)
    pairs = asked.join(blocks.select("length", F.col("block").alias("row_block"), F.col("packed").alias("packed_rows")), "length")
    found = pairs.repartition(max(asked.count() * blocks.count(), 1), "block", "row_block").mapInPandas(
        compare, "id long, of long, found long, score long")
    rank = F.row_number().over(Window.partitionBy("id", "of").orderBy(F.desc("score"), "found"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, low_percent: int = 50,
                        high_percent: int = 95, id_column: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    For each row that ``is_anchor`` holds for, its positives are the ``positives`` other rows of its label with the highest
    scores.  For each of these, the result has the ``negatives`` best rows of other labels that score
    between ``low_percent`` and ``high_percent`` of the positive's score.  Ties go to the smaller id.

    A score is the inner product of the vectors' entries times 256, rounded down.  Rows take no part if their id, label or
    vector is null, if the vector is empty, has null, infinite or undefined entries, or is so long that scores would not fit
    in 64 bits.  Vectors of different lengths are never compared.  Repeated rows of one id count once (of
    different rows, the first in sort order).  An empty table gives no rows.
    """
    usable = F.col(id_column).isNotNull() & F.col(label).isNotNull() & is_finite(F.col(vector))
    length = F.aggregate("row.x", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    once = (rows.where(usable).select(
                F.col(id_column).cast("long").alias("id"),
                F.struct(F.col(label).cast("string").alias("label"), as_integers(F.col(vector), SCALE).alias("x"),
                         F.coalesce(is_anchor, F.lit(False)).alias("anchor")).alias("row"))
            .groupBy("id").agg(F.min("row").alias("row")).where(length < 2.0 ** 62).select("id", "row.*").checkpoint())
    blocks = _blocks(once.select("id", "label", "x"))
    anchors = once.where("anchor").select("id", "label", "x")

    any_score = {"of": F.lit(0).cast("long"), "low": F.lit(-2 ** 63), "high": F.lit(2 ** 63 - 1)}
    best = _search(anchors.withColumns(any_score), blocks, positives, same_label=True).select(
        "id", F.col("found").alias("of"), F.col("score").alias("positive_score")).checkpoint()
    # No score lies between two parts of a negative one.
    score = F.col("positive_score").cast("decimal(38,0)")
    ranges = best.where("positive_score >= 0").select(
        "id", "of", F.ceil(score * low_percent / 100).cast("long").alias("low"), F.floor(score * high_percent / 100).cast("long").alias("high"))
    found = _search(anchors.join(ranges, "id"), blocks, negatives, same_label=False)
    return found.join(best, ["id", "of"]).select(
        F.col("id").alias("anchor_id"), F.col("of").alias("positive_id"), "rank", F.col("found").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
