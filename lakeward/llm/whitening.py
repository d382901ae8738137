"""Whitening of embeddings by the covariance of their distinct vectors.

1. Entries become integers, and equal vectors are grouped with their counts, so a
   vector that a third of all rows share is one row from here on.
2. Tasks add up the vectors and then the products of the centred ones; the driver
   sees one dimensions-by-dimensions matrix, whatever the number of rows.
3. Each distinct vector is whitened once and joined back to its rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeward._executor import ship_module
from lakeward.llm.vectors import as_integers, is_finite

ship_module(__name__)

SCALE = 256
# Components whose variance is a smaller part of the whole than this have none but rounding errors.
NO_VARIANCE = 1e-12
_LARGEST = 2 ** 63 - 1


def _sum_over(distinct: DataFrame, part: Callable[[np.ndarray, np.ndarray], np.ndarray], kind: str) -> list:
    """The sum of ``part(vectors, weights)``, an array of fixed length, over all blocks of vectors."""
    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for rows in batches:
            if len(rows):
                one = part(np.stack(rows["x"]), rows["weight"].to_numpy())
                total = one if total is None else total + one
        if total is not None:
            yield pd.DataFrame({"part": [total]})

    sums = distinct.select("x", "weight").mapInPandas(add, f"part array<{kind}>")
    return [r[1] for r in sums.select(F.posexplode("part")).groupBy("pos").agg(F.sum("col")).orderBy("pos").collect()]


def _deviations(x: np.ndarray, n: int, sums: np.ndarray) -> list[int | None]:
    """The exact sum of (n * x - sums)^2 over each row of ``x``; None where it needs more than 64 bits."""
    largest = float(np.abs(x).max()) * n + float(np.abs(sums).max())
    if largest ** 2 * x.shape[1] < _LARGEST / 2:
        return ((n * x - sums) ** 2).sum(axis=1).tolist()
    exact = ((n * x.astype(object) - sums.astype(object)) ** 2).sum(axis=1)
    return [int(v) if v <= _LARGEST else None for v in exact]


def whiten(rows: DataFrame, id_column: str = "vec_id", vector: str = "embedding", components: int = 4,
           by_count: bool = False) -> DataFrame:
    """One row per usable vector and leading component.

    Returns ``id_column, component, n, deviation, whitened, explained, identity_error``: the
    component's number from 1, the weight of all vectors fitted, the exact sum of
    (n * x - S)^2 over the dimensions with S the sums of the vectors fitted, the whitened
    value, the component's share of the variance, and how far the whitened values'
    covariance is from the identity.

    Every distinct vector weighs one in the fit, or with ``by_count`` as much as it has rows.
    Left out are rows whose vector is null, empty or has null, infinite or undefined
    entries, and those of another length than most vectors (of equally many, the longer).
    Repeated rows are all returned.  Components without variance have a null ``whitened``, and a
    ``deviation`` that 64 bits can't hold is null.  An empty table gives no rows.
    """
    integers = rows.where(is_finite(F.col(vector))).select(F.col(id_column), as_integers(F.col(vector), SCALE).alias("x"))
    weight = F.col("times") if by_count else F.lit(1).cast("long")
    distinct = integers.groupBy("x").agg(F.count("*").alias("times")).withColumn("weight", weight).checkpoint()
    length = distinct.groupBy(F.size("x").alias("length")).agg(F.sum("times").alias("times")).orderBy(
        F.desc("times"), F.desc("length")).first()
    if length is None:
        kinds = {"component": "int", "n": "long", "deviation": "long", "whitened": "double", "explained": "double",
                 "identity_error": "double"}
        return integers.select(id_column, *[F.lit(None).cast(kind).alias(c) for c, kind in kinds.items()])
    distinct = distinct.where(F.size("x") == length["length"])

    n, *sums = _sum_over(distinct, lambda x, w: np.concatenate([[w.sum()], w @ x]), "long")
    sums = np.array(sums, np.int64)
    mean = sums / n

    def products(x: np.ndarray, w: np.ndarray) -> np.ndarray:
        centred = x - mean
        return ((centred * w[:, None]).T @ centred).ravel()

    covariance = np.array(_sum_over(distinct, products, "double")).reshape(len(mean), -1) / n
    values, vectors = np.linalg.eigh((covariance + covariance.T) / 2)
    values, vectors = values[::-1][:components], vectors[:, ::-1][:, :components]
    varied = int((values > NO_VARIANCE * max(covariance.trace(), 1e-300)).sum())
    turn = vectors[:, :varied] / np.sqrt(values[:varied])
    explained = [float(v) if i < varied else 0.0 for i, v in enumerate(values / (covariance.trace() or 1.0))]

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in batches:
            if len(block):
                x = np.stack(block["x"])
                yield pd.DataFrame({"x": block["x"], "weight": block["weight"], "whitened": list((x - mean) @ turn),
                                    "deviation": pd.array(_deviations(x, n, sums), "Int64")})

    done = distinct.select("x", "weight").mapInPandas(
        project, "x array<long>, weight long, whitened array<double>, deviation long").checkpoint()
    error = _identity_error(done, varied, n)
    listed = F.explode(F.array(*[
        F.struct(F.lit(i + 1).alias("component"), F.get("whitened", F.lit(i)).alias("whitened"), F.lit(share).alias("explained"))
        for i, share in enumerate(explained)]))
    return (integers.join(done, "x").select(id_column, "deviation", listed.alias("of"))
            .select(id_column, "of.component", F.lit(n).cast("long").alias("n"), "deviation", "of.whitened", "of.explained",
                    F.lit(error).cast("double").alias("identity_error")))


def _identity_error(done: DataFrame, varied: int, n: int) -> float | None:
    """The largest entry, sign aside, of the whitened values' weighted covariance minus the identity."""
    if not varied:
        return None
    value = lambda i: F.get("whitened", F.lit(i))
    means = done.agg(*[F.sum(value(i) * F.col("weight")) / n for i in range(varied)]).first()
    pairs = [(i, j) for i in range(varied) for j in range(i, varied)]
    found = done.agg(*[F.sum((value(i) - means[i]) * (value(j) - means[j]) * F.col("weight")) / n for i, j in pairs]).first()
    return max(abs(v - (i == j)) for v, (i, j) in zip(found, pairs, strict=True))
