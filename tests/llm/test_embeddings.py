"""Embedding operators against brute force on small made-up vectors, odd rows included."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakeward.llm import embedding_duplicates, hard_negatives, queries, whitening
from lakeward.llm.vector_graph import VectorGraph
from lakeward.session import ensure_checkpoint_dir

SCHEMA = "vec_id long, embedding array<float>, label int, x string, weight string, id string"


@pytest.fixture(scope="module")
def vectors(spark):
    """900 vectors of three labels, among them exact and near copies, and rows that must not count."""
    ensure_checkpoint_dir(spark)
    pick = np.random.default_rng(3)
    plain = pick.normal(size=(900, 12)) / 4
    plain[300:420] = plain[0] + pick.normal(size=(120, 12)) * 0.03
    plain[500:560] = plain[1]
    rows = [(i, [float(x) for x in v], int(i % 3 == 0) + int(i % 5 == 0), "x", "w", "i") for i, v in enumerate(plain.astype(np.float32))]
    ones = [1.0] * 12
    odd = [(900, None, 1), (901, [math.nan] + ones[1:], 1), (902, [math.inf] + ones[1:], 1), (903, [None] + ones[1:], 1),
           (904, [], 1), (905, ones, None)]
    frame = spark.createDataFrame([*rows, *[(*r, None, None, None) for r in odd], rows[0]], SCHEMA)
    return frame, {r[0]: (np.array(r[1]), r[2]) for r in rows}


def components(ids, linked):
    """The smallest id that each id reaches."""
    root = np.array(ids)
    while True:
        new = np.minimum(root, np.where(linked, root[None, :], root.max() + 1).min(axis=1))
        if (new == root).all():
            return root.tolist()
        root = new


@pytest.mark.parametrize("shard", [100, embedding_duplicates.SHARD])
def test_near_duplicate_embeddings_equal_brute_force(vectors, monkeypatch, shard):
    monkeypatch.setattr(embedding_duplicates, "SHARD", shard)
    frame, plain = vectors
    zero = frame.limit(1).withColumns({"vec_id": F.lit(906).cast("long"), "embedding": F.array(*[F.lit(0.0).cast("float")] * 12)})
    short = frame.limit(1).withColumns({"vec_id": F.lit(907).cast("long"), "embedding": F.array(F.lit(1.0).cast("float"))})
    got = {r.vec_id: (r.n_links, r.component_id) for r in embedding_duplicates.group_near_duplicates(
        frame.union(zero).union(short)).collect()}
    unit = np.stack([v / np.linalg.norm(v) for v, _ in plain.values()])
    labels = np.array([label for _, label in plain.values()])
    linked = (unit @ unit.T >= 0.93) & (labels[:, None] == labels[None, :])
    np.fill_diagonal(linked, False)
    wanted = dict(zip(plain, zip(linked.sum(axis=1).tolist(), components(list(plain), linked), strict=True), strict=True))
    assert linked.sum(axis=1).max() > 32
    assert got == wanted | {i: (0, i) for i in range(900, 908)}
    assert embedding_duplicates.group_near_duplicates(frame.where("false")).count() == 0


def test_walks_find_the_nearest_points():
    points = np.random.default_rng(5).normal(size=(3000, 16))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    graph = VectorGraph.from_bytes(VectorGraph.build(points).to_bytes())
    ids, near = graph.nearest(points[:500], 64)
    best = np.argsort(-(points[:500] @ points.T), axis=1)[:, :10]
    assert np.mean([len(set(a) & set(b)) / 10 for a, b in zip(ids.tolist(), best.tolist(), strict=True)]) > 0.95
    assert np.allclose(near[0], points[ids[0]] @ points[0], atol=1e-5)


@pytest.mark.parametrize("by_count", [False, True])
def test_whitening_equals_numpy(vectors, by_count):
    frame, plain = vectors
    got = whitening.whiten(frame.where("vec_id != 905"), by_count=by_count).collect()
    x = np.floor(np.stack([v for v, _ in plain.values()] + [plain[0][0]]).astype(float) * 256).astype(int)
    fitted = x if by_count else np.unique(x, axis=0)
    n, sums = len(fitted), fitted.sum(axis=0)
    values, turn = np.linalg.eigh(np.cov(fitted.T, bias=True))
    values, turn = values[::-1], turn[:, ::-1]
    whitened = (x - sums / n) @ turn[:, :4] / np.sqrt(values[:4])
    ids = [*plain, 0]
    assert len(got) == 4 * len(ids)
    by_place = {(r.vec_id, r.component): r for r in got}
    for place, i in enumerate(ids):
        for c in range(4):
            r = by_place[i, c + 1]
            assert (r.n, r.deviation) == (n, ((n * x[place] - sums) ** 2).sum())
            assert abs(r.whitened) == pytest.approx(abs(whitened[place, c]), abs=1e-8)
            assert r.explained == pytest.approx(values[c] / values.sum()) and r.identity_error < 1e-9


def test_whitening_without_variance_or_rows(vectors):
    frame, _ = vectors
    one = whitening.whiten(frame.where("vec_id in (0, 900)")).collect()
    assert [(r.component, r.n, r.deviation, r.whitened, r.explained) for r in one[:4]] == [(c, 1, 0, None, 0.0) for c in range(1, 5)]
    assert len(one) == 8 and whitening.whiten(frame.where("false")).count() == 0


@pytest.mark.parametrize("block", [150, hard_negatives.BLOCK])
def test_hard_negatives_equal_brute_force(vectors, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "BLOCK", block)
    frame, plain = vectors
    ids, labels = np.array(list(plain)), np.array([label for _, label in plain.values()])
    x = np.floor(np.stack([v for v, _ in plain.values()]).astype(float) * 256).astype(int)
    wanted = set()
    for anchor in range(0, 900, 50):
        scores = x @ x[anchor]
        order = np.lexsort((ids, -scores))
        for positive in [i for i in order if i != anchor and labels[i] == labels[anchor]][:5]:
            fits = [i for i in order if labels[i] != labels[anchor] and 50 * scores[positive] <= 100 * scores[i] <= 95 * scores[positive]]
            wanted |= {(anchor, int(positive), rank, int(i), int(scores[positive]), int(scores[i])) for rank, i in enumerate(fits[:3], 1)}
    got = queries.embedding_hard_negatives(frame).collect()
    assert len(got) == len(wanted) > 100 and {tuple(r) for r in got} == wanted
    assert queries.embedding_hard_negatives(frame.where("false")).count() == 0
