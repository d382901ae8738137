"""Near-duplicate documents by SetSketch registers, verified on whole shingle sets.

1. Every document becomes its set of word shingles and, from it, a SetSketch: registers
   that hold exponentially spaced, truncated minima.
2. Equal sets are merged.  Each band of register values is a bucket key.
3. In each bucket, members are first compared with one leader, and then with a few
   others that are in another component.  Those
   then still in different components are compared where they differ from the
   first leader in the same rare shingles.  So a bucket of thousands of copies
   costs thousands of comparisons, not millions.
4. A joint likelihood of two sketches drops hopeless pairs; the others are
   confirmed on their whole sets.  Confirmed links give the components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from lakeward._executor import ship_module
from lakeward.llm.components import connected_components

ship_module(__name__)

WORDS = 5
BANDS, ROWS = 28, 5
REGISTERS = BANDS * ROWS
# SetSketch parameters: base of the register scale, rate, and the largest register.
BASE, RATE, TOP = 1.001, 20.0, 65_535
# Pairs this many times less likely at the wanted similarity than at the best one are dropped.
HOPELESS = 14.0
# Members of a bucket that all its others are compared with first.
LEADERS = 8
# New links are few when there are so many times more old ones.
FEW_LINKS = 100
_BLOCK = 4096


def _mixed(x: np.ndarray) -> np.ndarray:
    """A finaliser that spreads 64-bit integers evenly."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_ODD = _mixed(np.arange(1, WORDS + 1, dtype=np.uint64)) | np.uint64(1)
_TIMES = _mixed(np.arange(100, 100 + REGISTERS, dtype=np.uint64)) | np.uint64(1)
_PLUS = _mixed(np.arange(900, 900 + REGISTERS, dtype=np.uint64))


def shingles(text: str | None) -> np.ndarray:
    """Distinct hashed shingles of a text: A-Z lower-cased, words apart at ASCII white space.

    A text of fewer words is one shingle; one without words has none.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashed = np.array([xxhash.xxh64_intdigest(w) for w in words], np.uint64)
    if len(hashed) < WORDS:
        padded = np.concatenate([hashed, np.zeros(WORDS - len(hashed), np.uint64)])
        return _mixed((padded * _ODD).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(hashed)))
    n = len(hashed) - WORDS + 1
    total = np.zeros(n, np.uint64)
    for i in range(WORDS):
        total += hashed[i:i + n] * _ODD[i]
    return np.unique(_mixed(total))


def registers(items: np.ndarray) -> np.ndarray:
    """The SetSketch of a set; sketches of two sets merge by taking the larger registers."""
    least = np.full(REGISTERS, np.iinfo(np.uint64).max)
    for start in range(0, len(items), _BLOCK):
        part = items[None, start:start + _BLOCK] * _TIMES[:, None] + _PLUS[:, None]
        least = np.minimum(least, part.min(axis=1))
    times = -np.log1p(-(least.astype(np.float64) + 0.5) / 2.0 ** 64 * (1 - 1e-15)) / RATE
    return np.clip(np.floor(1 - np.log(times) / np.log(BASE)), 0, TOP).astype(np.uint16)


def likely(one: np.ndarray, other: np.ndarray, n_one: np.ndarray, n_other: np.ndarray, similarity: float) -> np.ndarray:
    """Whether pairs of sketches (rows) may come from sets of at least this Jaccard similarity."""
    more, less = (one > other).sum(axis=1)[:, None], (one < other).sum(axis=1)[:, None]
    u = (n_one / (n_one + n_other))[:, None]
    v = 1 - u
    grid = np.linspace(0, 1, 41)[None, :] * np.minimum(u / v, v / u)
    wanted = np.minimum(np.maximum(similarity, np.linspace(similarity, 1, 11)[None, :]), np.minimum(u / v, v / u))
    p = lambda x: -np.log1p(-np.clip(x, 1e-9, 1) * (BASE - 1) / BASE) / np.log(BASE)

    def fit(j: np.ndarray) -> np.ndarray:
        up, down = p(u - v * j), p(v - u * j)
        return more * np.log(up) + less * np.log(down) + (REGISTERS - more - less) * np.log(np.maximum(1 - up - down, 1e-9))

    return fit(wanted).max(axis=1) >= fit(grid).max(axis=1) - HOPELESS


def sketch_documents(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, set_id, keys, sketch`` of every document; the last three are null without shingles."""
    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            out = []
            for text in rows["text"]:
                items = shingles(text)
                if not len(items):
                    out.append((0, None, None, None))
                    continue
                found = registers(items)
                keys = [xxhash.xxh64_intdigest(b.tobytes(), seed=i) for i, b in enumerate(found.reshape(BANDS, ROWS))]
                out.append((len(items), xxhash.xxh3_128_digest(items.tobytes()), np.array(keys, np.uint64).view(np.int64),
                            found.tobytes()))
            frame = pd.DataFrame(out, columns=["n_shingles", "set_id", "keys", "sketch"])
            frame.insert(0, "doc_id", rows["doc_id"].to_numpy())
            yield frame

    return docs.select("doc_id", "text").mapInPandas(
        sketch, "doc_id long, n_shingles long, set_id binary, keys array<long>, sketch binary")


@F.pandas_udf(ArrayType(LongType()))
def _shingle_set(texts: pd.Series) -> pd.Series:
    return pd.Series([shingles(t).view(np.int64) for t in texts])


def _confirm(pairs: DataFrame, sets: DataFrame, whole: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole shingle sets are similar enough."""
    @F.pandas_udf("boolean")
    def may_match(one: pd.Series, other: pd.Series, n_one: pd.Series, n_other: pd.Series) -> pd.Series:
        stack = lambda s: np.frombuffer(b"".join(s), np.uint16).reshape(len(s), REGISTERS)
        return pd.Series(likely(stack(one), stack(other), n_one.to_numpy(float), n_other.to_numpy(float), percent / 100))

    side = lambda x: sets.select(F.col("id").alias(x), F.col("sketch").alias(f"sketch_{x}"), F.col("n").alias(f"n_{x}"))
    hopeful = (pairs.join(side("a"), "a").join(side("b"), "b")
               .where(may_match("sketch_a", "sketch_b", "n_a", "n_b")).select("a", "b").checkpoint())
    both = (hopeful.join(whole.toDF("a", "items_a"), "a").join(whole.toDF("b", "items_b"), "b")
            .withColumn("shared", F.size(F.array_intersect("items_a", "items_b"))))
    union = F.size("items_a") + F.size("items_b") - F.col("shared")
    return both.where(F.col("shared") * 100 >= union * percent).select("a", "b").checkpoint()


def _pairs_around_pivots(rest: DataFrame, whole: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of different roots around one pivot that may be similar enough.

    ``rest`` has ``pivot, pivot_root, id, n, root``: texts, each with a text to compare it with.

    Texts around a pivot share most shingles, so only what sets each apart from the
    pivot is compared.  Similar sets differ in few shingles; two that are not both linked to the
    pivot must then share ``least`` of their differences.  So they share one even when each
    leaves out its ``least - 1`` most frequent differences, which are those that would match everywhere.
    No similar pair is lost, however many texts lie around a pivot.
    """
    apart = F.concat(F.array_except("items", "pivot_items"), F.array_except("pivot_items", "items"))
    gap = F.floor(F.col("n") * (100 - percent) / percent)
    differences = (rest.join(whole.toDF("id", "items"), "id").join(whole.toDF("pivot", "pivot_items"), "pivot")
                   .select(*rest.columns, gap.alias("gap"), apart.alias("apart"))
                   .select(*rest.columns, "gap", F.size("apart").alias("distance"), F.explode("apart").alias("item"))
                   .checkpoint())
    common = differences.groupBy("pivot", "item").agg(F.count("*").alias("times")).where("times > 1")
    of_text = Window.partitionBy("pivot", "id")
    # Differences that no other text has come first; they match nothing and are only counted.
    place = F.row_number().over(of_text.orderBy("times", "item")) + F.col("distance") - F.count("*").over(of_text)
    rarest = differences.join(common, ["pivot", "item"]).withColumn("place", place).where("place <= gap + 1").checkpoint()
    near = rarest.where(F.col("place") <= F.floor(F.col("gap") / 2) + 1)
    far = rarest.select("pivot", "item", *[F.col(c).alias(f"other_{c}") for c in ("id", "n", "root", "distance", "place")])
    apart_at_most = F.floor((F.col("n") + F.col("other_n")) * (100 - percent) / (100 + percent))
    least = F.greatest(F.ceil((F.col("distance") + F.col("other_distance") - apart_at_most) / 2), F.lit(1))
    pairs = (near.join(far, ["pivot", "item"])
             .where(F.struct("distance", "id") < F.struct("other_distance", "other_id")).where("root != other_root")
             .where(F.least("n", "other_n") * 100 >= F.greatest("n", "other_n") * percent)
             .where((F.col("place") <= F.col("distance") - least + 1) & (F.col("other_place") <= F.col("other_distance") - least + 1))
             .select("id", "other_id"))
    with_pivot = differences.where("root != pivot_root and distance <= gap").select("id", "pivot")
    return pairs.union(with_pivot).select(F.least("id", "other_id").alias("a"), F.greatest("id", "other_id").alias("b")).distinct()


def group_near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every document.

    Documents are linked when their sets of five-word shingles have a Jaccard
    similarity of at least ``percent`` per cent; a component is named by its
    smallest id.  ``docs`` has unique ``doc_id`` and ``text``; repeated rows of
    one id count once.  Documents without words are linked with nothing.
    """
    docs = docs.select("doc_id", "text")
    sketched = sketch_documents(docs).checkpoint()
    groups = sketched.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("id"))
    sets = (sketched.join(groups.select(F.col("id").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"])
            .select(F.col("doc_id").alias("id"), F.col("n_shingles").alias("n"), "keys", "sketch").checkpoint())

    placed = sets.select("id", "n", F.explode("keys").alias("key"))
    shared = placed.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
    members = placed.join(shared, "key").checkpoint()
    whole = docs.join(members.select(F.col("id").alias("doc_id")).distinct(), "doc_id", "left_semi").dropDuplicates(
        ["doc_id"]).select("doc_id", _shingle_set("text").alias("items")).checkpoint()
    # A bucket's leaders are the members whose buckets are fullest: the texts in the middle of a group of copies.
    middle = members.groupBy("id").agg(F.sum("members").alias("weight"))
    rank = F.row_number().over(Window.partitionBy("key").orderBy(F.desc("weight"), "id"))
    leaders = members.join(middle, "id").withColumn("rank", rank).where(F.col("rank") <= LEADERS).select(
        "key", "rank", "weight", F.struct("id", "n").alias("leader")).checkpoint()
    alike = lambda a, b: F.least(a, b) * 100 >= F.greatest(a, b) * percent
    ordered = lambda a, b: (F.least(a, b).alias("a"), F.greatest(a, b).alias("b"))
    with_leaders = lambda rows, of, where: (
        rows.join(of, "key").where("id != leader.id").where(where).where(alike(F.col("n"), F.col("leader.n")))
        .select(*ordered(F.col("id"), F.col("leader.id"))).distinct())
    # The first leader of a bucket joins most of its members.  The other leaders are compared only with members
    # that are still in another component.
    central = with_leaders(members, leaders.where("rank = 1"), F.lit(True)).checkpoint()
    links = _confirm(central, sets, whole, percent)
    roots = connected_components(links).toDF("id", "root")
    placed = members.join(roots, "id", "left").withColumn("root", F.coalesce("root", "id"))
    others = leaders.where("rank > 1").select("key", "leader", "leader.id").join(roots, "id", "left").select(
        "key", "leader", F.coalesce("root", "id").alias("leader_root"))
    apart = with_leaders(placed, others, F.expr("root != leader_root")).join(central, ["a", "b"], "left_anti").checkpoint()
    first, new = central.union(apart), _confirm(apart, sets, whole, percent)
    # A few new links wait for the last search: they would spare fewer comparisons than a search costs.
    if new.count() * FEW_LINKS > links.count():
        roots, new = connected_components(new.union(roots)).toDF("id", "root"), new.limit(0)

    # What no leader has joined: members of one bucket that are still in different components.  A
    # bucket with at most one member that is no leader has nothing left to compare.  Buckets whose
    # first leaders are in one component share a pivot, the most central of these leaders.
    first_leaders = leaders.where("rank = 1").select("key", "weight", "leader.id").join(roots, "id", "left").select(
        "key", F.struct("weight", "id").alias("central"), F.coalesce("root", "id").alias("pivot_root"))
    pivots = first_leaders.groupBy("pivot_root").agg(F.max("central")["id"].alias("pivot"))
    pivots = first_leaders.join(pivots, "pivot_root").select("key", "pivot", "pivot_root")
    rooted = (members.where(F.col("members") > LEADERS + 1).join(pivots, "key").join(roots, "id", "left")
              .select("pivot", "pivot_root", "id", "n", F.coalesce("root", "id").alias("root")).distinct().checkpoint())
    rest = rooted.join(rooted.where("root != pivot_root").select("pivot").distinct(), "pivot", "left_semi").where("id != pivot")
    second = _pairs_around_pivots(rest, whole, percent).join(first, ["a", "b"], "left_anti")
    new = new.union(_confirm(second, sets, whole, percent))
    if not new.isEmpty():
        roots = connected_components(new.union(roots)).toDF("id", "root")

    groups = groups.join(roots, "id", "left").select(
        "set_id", F.coalesce("root", "id").alias("component_id"))
    return sketched.select("doc_id", "n_shingles", "set_id").dropDuplicates(["doc_id"]).join(groups, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_one_of_each(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``docs`` with one document, the one of the smallest id, from each group of near duplicates."""
    kept = group_near_duplicates(docs, percent).where("doc_id = component_id").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi")
