"""Near-duplicate embeddings by small-world graphs, one for each shard.

1. Equal vectors of a label are one vector with a count, so exact copies cost nothing.
2. A label's vectors are dealt over shards of bounded size, and each shard gets a graph.
3. Every vector is looked up in the graph of every shard of its label.  Walks widen until
   an audit against the whole shard finds (nearly) all links, and for vectors that have more links
   than a walk can hold.  Where a walk would visit much of the shard, the whole shard is scored.
4. Cosines are verified in double precision.  A task passes on one row a vector: its number
   of links and the smallest vector that it is joined with.  These rows are united over all shards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeward._executor import ship_module
from lakeward.llm.components import connected_components
from lakeward.llm.vector_graph import VectorGraph
from lakeward.llm.vectors import is_finite

ship_module(__name__)

# Vectors of a shard; a task holds two shards and one bit, as a byte, for each pair of their vectors.
SHARD = 8192
# Width of the first walks, and the part of a shard from which on scoring all of it costs less than wider walks.
WIDTH, WHOLE = 32, 8
# Queries of the audit, and the part of their links that walks must find.
AUDITED, RECALL = 1024, 0.99
# The graph compares in single precision; pairs this close below the limit are verified, too.
MARGIN = 1e-4
_BLOCK = 512


def _scored(one: np.ndarray, other: np.ndarray, similarity: float) -> np.ndarray:
    """Which pairs of unit vectors are links, from all their cosines."""
    return np.concatenate([one[i:i + _BLOCK] @ other.T >= similarity for i in range(0, len(one), _BLOCK)])


def find_links(queries: np.ndarray, points: np.ndarray, graph: VectorGraph, similarity: float) -> np.ndarray:
    """A matrix that says which of ``points`` each query is linked with, found by walks through their graph."""
    links = np.zeros((len(queries), len(points)), bool)
    todo, width = np.arange(len(queries)), WIDTH
    audited = np.unique(np.linspace(0, len(queries) - 1, AUDITED).astype(int))
    while len(todo) and width * WHOLE <= len(points):
        ids, near = graph.nearest(queries[todo], width)
        rows, places = np.nonzero((near >= similarity - MARGIN) & (ids >= 0))
        rows, columns = todo[rows], ids[rows, places]
        for i in range(0, len(rows), _BLOCK * _BLOCK):
            r, c = rows[i:i + _BLOCK * _BLOCK], columns[i:i + _BLOCK * _BLOCK]
            links[r, c] = np.einsum("ij,ij->i", queries[r], points[c]) >= similarity
        full = todo[(near >= similarity - MARGIN).all(axis=1)]
        if len(audited):
            settled = np.setdiff1d(audited, full)
            wanted = _scored(queries[settled], points, similarity) if len(settled) else links[:0]
            if (wanted & links[settled]).sum() >= RECALL * wanted.sum():
                audited = audited[:0]
        todo, width = (todo if len(audited) else full), width * 2
    if len(todo):
        links[todo] = _scored(queries[todo], points, similarity)
    return links


def _joined(links: np.ndarray, ids: np.ndarray, other_ids: np.ndarray) -> np.ndarray:
    """The smallest id that each vector of both sides reaches by links between them."""
    root, n = np.concatenate([ids, other_ids]), len(ids)
    for i in np.flatnonzero(links.any(axis=1)):
        met = np.unique(np.append(root[n:][links[i]], root[i]))
        if len(met) > 1:
            root[np.isin(root, met)] = met[0]
    return root


def _link_shards(batches: Iterator[pd.DataFrame], similarity: float) -> Iterator[pd.DataFrame]:
    """For pairs of shards of one label: each vector's links in the other shard, and what it is joined with."""
    for batch in batches:
        for pair in batch.itertuples():
            (ids, times, points, graph), (ids_b, times_b, points_b, graph_b) = [
                (np.frombuffer(i, np.int64), np.frombuffer(t, np.int64), np.frombuffer(p).reshape(len(i) // 8, -1), VectorGraph.from_bytes(g))
                for i, t, p, g in ((pair.ids, pair.times, pair.points, pair.graph), (pair.ids_b, pair.times_b, pair.points_b, pair.graph_b))]
            links = find_links(points, points_b, graph_b, similarity)
            if pair.shard == pair.shard_b:
                links |= links.T
                np.fill_diagonal(links, True)
                ids_b, times_b = ids_b[:0], times_b[:0]
                root = _joined(links, ids, ids)[:len(ids)]
                counts = np.concatenate([links[i:i + _BLOCK] @ times for i in range(0, len(ids), _BLOCK)])
            else:
                links |= find_links(points_b, points, graph, similarity).T
                root = _joined(links, ids, ids_b)
                counts = np.concatenate([links[i:i + _BLOCK] @ times_b for i in range(0, len(ids), _BLOCK)] +
                                        [times @ links[:, i:i + _BLOCK] for i in range(0, len(ids_b), _BLOCK)])
            found = pd.DataFrame({"id": np.concatenate([ids, ids_b]), "links": counts, "root": root})
            yield found[found["links"] > 0]


def _build_shard(rows: pd.DataFrame) -> pd.DataFrame:
    """One row with a shard's ids, counts, unit vectors and graph."""
    rows = rows.sort_values("id").sample(frac=1, random_state=0)
    points = np.stack(rows["vector"]).astype(float)
    points /= np.abs(points).max(axis=1, keepdims=True)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    out = rows[["label", "length", "shard"]].head(1)
    return out.assign(ids=rows["id"].to_numpy(np.int64).tobytes(), times=rows["times"].to_numpy(np.int64).tobytes(),
                      points=points.tobytes(), graph=VectorGraph.build(points).to_bytes())


def group_near_duplicates(rows: DataFrame, similarity: float = 0.93, id_column: str = "vec_id",
                          vector: str = "embedding", label: str = "label") -> DataFrame:
    """``id_column, n_links, component_id`` of every vector.

    Vectors of one label are linked when their cosine is at least ``similarity``;
    ``n_links`` counts the others linked directly, and ``component_id`` is the smallest id
    that links reach.  A vector is linked with nothing if it or its label is null, if it is empty or
    zero, or if it has null, infinite or undefined entries.  Vectors of different lengths are never
    linked.  Repeated rows of one id count once (of different rows, the first in sort order), and rows
    without an id are left out.  An empty table gives no rows.
    """
    kind = rows.schema[label].dataType.simpleString()
    once = (rows.where(F.col(id_column).isNotNull()).groupBy(F.col(id_column).cast("long").alias("id"))
            .agg(F.min(F.struct(F.col(label).alias("label"), F.col(vector).alias("vector"))).alias("row"))
            .select("id", "row.*").withColumn("usable", F.coalesce(
                F.col("label").isNotNull() & is_finite(F.col("vector")) & F.exists("vector", lambda x: x != 0), F.lit(False)))
            .checkpoint())
    distinct = once.where("usable").groupBy("label", "vector").agg(
        F.min("id").alias("id"), F.count("*").alias("times")).withColumn("length", F.size("vector")).checkpoint()

    sizes = distinct.groupBy("label", "length").agg(F.ceil(F.count("*") / SHARD).alias("shards")).checkpoint()
    n_shards, n_pairs = sizes.agg(F.coalesce(F.sum("shards"), F.lit(0)), F.coalesce(F.sum(
        F.expr("shards * (shards + 1) div 2")), F.lit(0))).first()
    # Labels of one shard need no entry, so this table has at most one row for SHARD vectors.
    dealt = distinct.join(sizes.where("shards > 1"), ["label", "length"], "left").withColumn(
        "shard", F.pmod(F.xxhash64("id"), F.coalesce("shards", F.lit(1))))
    keys = ["label", "length", "shard"]
    shards = (dealt.select(*keys, "id", "times", "vector").repartition(max(n_shards, 1), *keys).groupBy(*keys).applyInPandas(
        _build_shard, f"label {kind}, length int, shard long, ids binary, times binary, points binary, graph binary").checkpoint())
    other = shards.select("label", "length", *[F.col(c).alias(f"{c}_b") for c in ("shard", "ids", "times", "points", "graph")])
    pairs = shards.join(other, ["label", "length"]).where("shard <= shard_b").repartition(max(n_pairs, 1), *keys, "shard_b")
    linked = pairs.mapInPandas(lambda batches: _link_shards(batches, similarity), "id long, links long, root long").checkpoint()

    counts = linked.groupBy("id").agg(F.sum("links").alias("links"))
    roots = connected_components(linked.select(F.col("id").alias("a"), F.col("root").alias("b"))).toDF("id", "root")
    found = distinct.join(counts, "id").join(roots, "id", "left").select(
        "label", "vector", (F.col("links") - 1).alias("n_links"), F.coalesce("root", "id").alias("component_id"))
    alone = once.where("not usable").select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return once.where("usable").join(found, ["label", "vector"]).select("id", "n_links", "component_id").union(alone).withColumnRenamed(
        "id", id_column)
