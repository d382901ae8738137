"""The corpus operators applied to the tables of a folder.

Each function takes ``(spark, tables_dir)`` and returns one row per document,
page or conversation.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.llm import (
    chat, decontaminate, embedding_duplicates, fingerprints, hard_negatives, language_model, near_duplicates, pieces, pii,
    quality, repeats, urls, whitening)
from lakeward.session import ensure_checkpoint_dir

HOST_RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"),
              ("block", "net/es/"), ("block", "net/fr/")]

PIECE_MODEL = "piece_bpe_32k.model"
MIN_QUALITY = 0.3


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def page_verdicts(pages: DataFrame, labelled: DataFrame) -> DataFrame:
    """Host, path, deciding rule and verdict of every page."""
    judged = urls.filter_urls(pages.select("page_id", "url"), labelled, HOST_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "block_score")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """What reading each formatted conversation back gives: its turns and its learned text."""
    read = chat.format_conversations(turns).select(
        "conv_id", chat.read_turns(F.col("formatted")).alias("turns"),
        chat.read_learned_text(F.col("segments")).alias("learned"), F.length("formatted").cast("long").alias("formatted_chars"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"), "formatted_chars")


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = pii.find_personal_data(_read(spark, tables_dir, "documents").select("doc_id", "text"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("base_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *[count(k) for k in pii.BASE_KINDS],
                        F.sha2(listed("base_spans"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and the share of it found."""
    return decontaminate.find_contamination(
        _read(spark, tables_dir, "documents").select("doc_id", "text"), _read(spark, tables_dir, "benchmark"))


def id_remainder(parts: int) -> Column:
    """A document's place among ``parts`` folds: the CRC-32 of its id as text."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned without the fifth of ids held out."""
    docs = _read(spark, tables_dir, "documents").select("doc_id", "text")
    model = quality.learn_quality(docs, _read(spark, tables_dir, "labels").where(id_remainder(5) != 0))
    return quality.score_quality(docs, model).select(
        "doc_id", (id_remainder(5) == 0).alias("held_out"), "score",
        (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted"))


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as subword pieces, and whether they give its text back."""
    codec = pieces.PieceCodec.load(os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL))
    return pieces.encode_documents(_read(spark, tables_dir, "documents"), codec)


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near duplicates of every document, and whether it is the one to keep."""
    found = near_duplicates.group_near_duplicates(_read(spark, tables_dir, "documents"), percent=85)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike they are."""
    return fingerprints.compare_edited(_read(spark, tables_dir, "documents"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probabilities of every document, learned without the seventh of ids held out."""
    docs = _read(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = id_remainder(7) == 2
    return language_model.score_documents(docs, docs.where(~held_out)).withColumn("held_out", held_out)


def texts_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats elsewhere, and a digest of the rest."""
    return repeats.remove_repeats(_read(spark, tables_dir, "documents")).drop("kept")


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four leading whitened components of every embedding, fitted on the distinct ones."""
    return whitening.whiten(_read(spark, tables_dir, "embeddings"))


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near duplicates of every embedding, and whether it is the one to keep."""
    found = embedding_duplicates.group_near_duplicates(_read(spark, tables_dir, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def embedding_hard_negatives(vectors: DataFrame) -> DataFrame:
    """Hard negatives for the positives of every fiftieth id."""
    return hard_negatives.mine_hard_negatives(vectors, F.col("vec_id") % 50 == 0)
