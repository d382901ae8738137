"""URL filter: host and path rules, and a learned verdict where no rule fits.

The learned part is a logistic regression on hashed character n-grams of host
and path, fitted on a small labelled table of URLs.  Features, fit and scores
are DataFrame operations; no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host_path(url: Column) -> tuple[Column, Column]:
    """Lower-cased host and the path; both empty without ``://`` or for null."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise("")
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), UPPER, LOWER)
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def longest_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """The longest fitting (verdict, ``host/path``) rule as a struct, else null.

    A rule fits its host and all subdomains when the path starts with the
    rule's; among rules of one length the first listed wins.
    """
    found = F.lit(None).cast("struct<verdict:string,rule:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        name, _, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith("/" + start)
        found = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(found)
    return found


def _ngrams(text: str, mark: str, sizes: range) -> Column:
    """Character n-grams of a column, with start and end marks, each named by its part."""
    def grams(n: int) -> Column:
        last = F.greatest(F.size(text) - n, F.lit(0))
        return F.transform(F.sequence(F.lit(0), last), lambda i: F.concat(
            F.lit(mark), *[F.coalesce(F.get(text, i + k), F.lit("")) for k in range(n)]))
    return F.concat(*[grams(n) for n in sizes])


def _features(urls: DataFrame, sizes: range, buckets: int) -> DataFrame:
    marked = lambda c: F.split(F.concat(F.lit("^"), c, F.lit("$")), "")
    chars = urls.withColumns({"_host_chars": marked(F.col("_host")), "_path_chars": marked(F.col("_path"))})
    grams = chars.withColumn("_grams", F.concat(_ngrams("_host_chars", "h", sizes), _ngrams("_path_chars", "p", sizes)))
    hashed = HashingTF(numFeatures=buckets, binary=True, inputCol="_grams", outputCol="_features").transform(grams)
    return hashed.drop("_host_chars", "_path_chars", "_grams")


def filter_urls(pages: DataFrame, labelled: DataFrame, rules: list[tuple[str, str]] = (), url_col: str = "url",
                threshold: float = 0.5, sizes: range = range(3, 6), buckets: int = 1 << 16,
                max_labelled: int = 20_000) -> DataFrame:
    """``pages`` with ``host, path, rule, verdict, block_score``.

    ``labelled`` has ``url`` and ``blocked`` (0 or 1).  At most ``max_labelled``
    of its distinct rows train the model, those with the smallest URL hash.
    ``verdict`` is the longest fitting rule's, else ``block`` where the model's
    ``block_score`` reaches ``threshold``, else ``allow``.  Null and malformed
    URLs have an empty host and path and are scored like any other.  With
    labels of one kind only, the score is that kind; without labels it is 0.
    Columns of ``pages`` named like a result column are replaced.
    """
    host, path = url_host_path(F.col("url"))
    train = (labelled.where(F.col("blocked").isNotNull()).select("url", F.col("blocked").cast("double").alias("label"))
             .distinct().orderBy(F.xxhash64("url"), "url", "label").limit(max_labelled)
             .select("label", host.alias("_host"), path.alias("_path")))
    kinds = train.agg(F.min("label"), F.max("label")).first()

    host, path = url_host_path(F.col(url_col))
    parted = pages.withColumns({"_host": host, "_path": path})
    if kinds[0] == kinds[1]:
        scored = parted.withColumn("block_score", F.lit(float(kinds[0] or 0)))
    else:
        fit = LogisticRegression(featuresCol="_features", regParam=0.001, maxIter=50, probabilityCol="_probability",
                                 rawPredictionCol="_raw", predictionCol="_predicted")
        model = fit.fit(_features(train, sizes, buckets))
        scored = model.transform(_features(parted, sizes, buckets)).withColumn(
            "block_score", vector_to_array("_probability")[1])
    ruled = scored.withColumn("_rule", longest_rule(F.col("_host"), F.col("_path"), rules))
    learned = F.when(F.col("block_score") >= threshold, "block").otherwise("allow")
    return ruled.withColumns({
        "host": F.col("_host"), "path": F.col("_path"), "rule": F.col("_rule.rule"),
        "verdict": F.coalesce("_rule.verdict", learned),
    }).drop("_host", "_path", "_rule", "_features", "_raw", "_probability", "_predicted")
