"""Benchmark decontamination by question templates.

A word of a text becomes a template token: a number, a unit after a number, a
name (neighbouring words with capital letters), or else the word itself in lower
case without its outer punctuation.  Documents that share template windows with
a benchmark item are candidates; the values behind the placeholders must then
correspond one to one over the whole match.  So a question is found again with
other numbers and names, but not a text that only has the same shape.  Windows
of plain lower-case words also count, which finds copies in other letter case.
Everything is built from DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeward import config

WINDOW = 8
MIN_SHARE = 0.5
# A window made mostly of placeholders says nothing.
MIN_LITERALS = 4
UNITS = ("mm", "cm", "m", "km", "mg", "g", "kg", "t", "ml", "l", "s", "min", "h", "ms", "kb", "mb", "gb", "%",
         "°c", "°f", "k", "v", "w", "kw", "kwh", "j", "n", "pa", "hz", "mph", "km/h", "$", "€", "£", "ft", "in", "lb",
         "oz", "seconds", "minutes", "hours", "days", "weeks", "months", "years", "meters", "metres", "miles",
         "dollars", "euros", "percent")
PUNCTUATION = ".,;:!?()[]{}<>\"'`*_~#&@|/\\-–—…«»„“”‘’¿¡"
IN_WORD = r"[^\s" + "".join("\\" + mark for mark in PUNCTUATION) + "]"
NUMBER, UNIT, NAME = "<number>", "<unit>", "<name>"


def _words(text: Column) -> Column:
    """Words without outer punctuation; a unit written onto its number is a word of its own."""
    apart = F.when(text.rlike("[0-9]"), F.regexp_replace(
        text, r"(?<![\p{L}\p{N}])([0-9][0-9.,]*)(?=[\p{L}%°$€£])", "$1 ")).otherwise(text)
    return F.filter(F.transform(F.split(apart, r"\s+"), lambda w: F.btrim(w, F.lit(PUNCTUATION))), lambda w: w != "")


def _is_number(word: Column) -> Column:
    return (word >= "0") & (word < ":") & word.rlike("^[0-9][0-9.,]*$")


def _tokens(words: str) -> Column:
    def token(word: Column, i: Column) -> Column:
        low = F.lower(word)
        return (F.when(_is_number(word), NUMBER)
                .when(_is_number(F.get(words, i - 1)) & low.isin(*UNITS), UNIT)
                .when(low != word, NAME).otherwise(low))
    return F.transform(words, token)


def _hashes(tokens: str | Column) -> Column:
    """Each token as a number, so that the windows it is in do not hash its text again."""
    return F.transform(tokens, lambda t: F.xxhash64(t))


def _texts(rows: DataFrame, id_col: str) -> DataFrame:
    """(id, words, tokens) of texts with any word."""
    # The first character of a word tells; a condition on the words would have Spark split every text twice.
    words = rows.where(F.col("text").rlike(IN_WORD)).select(id_col, _words(F.col("text")).alias("words"))
    return words.select(id_col, "words", _tokens("words").alias("tokens"))


def _goes_on(token: Column, i: Column) -> Column:
    """Whether a token belongs to the name before it."""
    return (token == NAME) & (i > 0) & F.coalesce(F.get("tokens", i - 1) == NAME, F.lit(False))


def _merged() -> Column:
    return F.filter("tokens", lambda t, i: ~_goes_on(t, i))


def _forms(texts: DataFrame, id_col: str) -> DataFrame:
    """(id, template, tokens, said): each text as template and as plain words, with the words behind each token."""
    starts = F.filter(F.transform("tokens", lambda t, i: F.when(~_goes_on(t, i), i)), lambda i: i.isNotNull())
    merged = texts.select(id_col, "words", _merged().alias("tokens"), starts.alias("starts"))
    end = lambda k: F.coalesce(F.get("starts", k + 1), F.size("words"))
    said = F.transform("starts", lambda at, k: F.array_join(F.slice("words", at + 1, end(k) - at), " "))
    return merged.select(id_col, F.lit(True).alias("template"), "tokens", said.alias("said")).union(
        texts.select(id_col, F.lit(False), F.transform("words", F.lower), "words"))


def _starts(tokens: str, size: int) -> Column:
    """Where windows start; a shorter text is one window."""
    return F.sequence(F.lit(0), F.greatest(F.size(tokens) - size, F.lit(0)))


def _one_to_one(slots: Column) -> Column:
    """Whether each value of the item stands for one value in the document and the other way round."""
    distinct = lambda side: F.size(F.array_distinct(F.transform(slots, lambda s: F.struct(s["kind"], s[side]))))
    return (distinct("item") == F.size(slots)) & (distinct("doc") == F.size(slots))


def _covered(starts: str | Column) -> Column:
    """How many tokens lie in the windows of ``size`` tokens at ``starts``, less those that one window needs to begin."""
    return F.size(F.array_distinct(F.flatten(F.transform(
        starts, lambda at: F.sequence(at, at + F.col("size") - 1))))) - F.col("size") + 1


def find_contamination(docs: DataFrame, benchmark: DataFrame, min_share: float = MIN_SHARE) -> DataFrame:
    """(doc_id, item_id, share): documents that hold at least ``min_share`` of an item.

    ``docs`` has ``doc_id, text``; ``benchmark`` has ``item_id, text``.  Windows
    count together where their offsets of item to document differ by no more
    than a window, as after a word more or less, and only where each placeholder
    value of the item stands for one value in the document and the other way
    round.  Items shorter than a window match by their whole text; items of
    fewer than ``MIN_LITERALS`` words never match, nor do null and empty texts.
    Repeated rows give one result row.
    """
    items = _forms(_texts(benchmark.where(F.col("item_id").isNotNull()).dropDuplicates(["item_id"]), "item_id"), "item_id")
    part = lambda of: F.slice(of, F.col("at") + 1, F.lit(WINDOW))
    item_windows = items.select("*", F.explode(_starts("tokens", WINDOW)).alias("at")).select(
        "item_id", "template", "at", part("tokens").alias("window"), part("said").alias("values"))
    literals = F.size(F.filter("window", lambda t: ~t.isin(NUMBER, UNIT, NAME)))
    item_windows = item_windows.where(
        (F.size("window") >= MIN_LITERALS) & (~F.col("template") | (literals >= MIN_LITERALS))).select(
        "*", F.size("window").alias("size"), F.xxhash64(_hashes("window")).alias("key")).checkpoint()
    totals = item_windows.groupBy("item_id", "template", "size").agg(F.collect_set("at").alias("all")).select(
        "item_id", "template", "size", F.size("all").alias("windows"), _covered("all").alias("coverable"))
    sizes = [tuple(r) for r in item_windows.select("template", "size").distinct().collect()]  # at most 2 * WINDOW
    if not sizes:
        return docs.select("doc_id").where(F.lit(False)).select(
            "doc_id", F.lit(None).cast(benchmark.schema["item_id"].dataType).alias("item_id"), F.lit(0.0).alias("share"))

    docs = docs.where(F.col("doc_id").isNotNull())
    hashed = _texts(docs, "doc_id").select(
        "doc_id", _hashes(_merged()).alias("template"), _hashes(F.transform("words", F.lower)).alias("plain"))

    def keys(template: bool, size: int) -> Column:
        tokens = "template" if template else "plain"
        return F.transform(_starts(tokens, size), lambda i: F.xxhash64(F.slice(tokens, i + 1, F.lit(size))))

    suspects = hashed.select("doc_id", F.explode(F.concat(*[keys(*s) for s in sizes])).alias("key")).join(
        item_windows.select("key").distinct(), "key", "left_semi").select("doc_id").distinct().checkpoint()

    # The ids of few suspects go to every task, so that no text is shuffled to pick out theirs.
    picked = F.broadcast(suspects) if suspects.count() <= config.BROADCAST_MAX_KEYS else suspects
    again = _forms(_texts(docs.join(picked, "doc_id", "left_semi"), "doc_id"), "doc_id").select(
        "doc_id", "template", "said", _hashes("tokens").alias("tokens")).checkpoint()
    matched = None
    for template, size in sizes:
        places = again.where(F.col("template") == template).select("*", F.posexplode(F.transform(
            _starts("tokens", size), lambda i: F.xxhash64(F.slice("tokens", i + 1, F.lit(size))))).alias("doc_at", "key"))
        found = places.join(item_windows.where(F.col("size") == size), ["template", "key"]).select(
            "doc_id", "item_id", "template", "at", (F.col("doc_at") - F.col("at")).alias("offset"), "window", "values",
            F.slice("said", F.col("doc_at") + 1, F.lit(size)).alias("doc_values"))
        matched = found if matched is None else matched.union(found)
    slots = F.filter(F.arrays_zip(F.col("window").alias("kind"), F.col("values").alias("item"),
                                  F.col("doc_values").alias("doc")), lambda s: s["kind"].isin(NUMBER, UNIT, NAME))
    aligned = matched.groupBy("doc_id", "item_id", "template", "offset").agg(
        F.collect_set("at").alias("found"), F.array_distinct(F.flatten(F.collect_set(slots))).alias("slots")).where(
        _one_to_one(F.col("slots")))

    # Parts at nearby offsets join the match, the nearest first, as long as their values agree with it.
    nearby = Window.partitionBy("doc_id", "item_id", "template").orderBy("offset").rangeBetween(-WINDOW, WINDOW)
    parts = aligned.withColumn("parts", F.collect_list(F.struct("offset", "found", "slots")).over(nearby))
    nearest = F.array_sort(F.transform("parts", lambda p: F.struct(
        F.abs(p["offset"] - F.col("offset")).alias("far"), p["found"].alias("found"), p["slots"].alias("slots"))))

    def join_part(match: Column, more: Column) -> Column:
        both = F.array_union(match["slots"], more["slots"])
        return F.when(_one_to_one(both), F.struct(
            F.array_union(match["found"], more["found"]).alias("found"), both.alias("slots"))).otherwise(match)

    whole = parts.select("doc_id", "item_id", "template", F.aggregate(nearest, F.struct("found", "slots"), join_part)["found"].alias("found"))
    share = F.greatest(F.size("found") / F.col("windows"), _covered("found") / F.col("coverable"))
    return (whole.join(totals, ["item_id", "template"]).select("doc_id", "item_id", share.alias("share"))
            .where(F.col("share") >= min_share).groupBy("doc_id", "item_id").agg(F.max("share").alias("share")))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, min_share: float = MIN_SHARE) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item."""
    return docs.join(find_contamination(docs, benchmark, min_share), "doc_id", "left_anti")
