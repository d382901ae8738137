"""Prepare a corpus for training: five stages, each over what the one before it kept.

``run`` applies them to the documents of a folder; each stage's result is
written to the shared work folder and read again, so that a lost executor costs
one stage at most.

A null text counts as an empty one: the classifier judges it, and no later stage
drops it.  Repeated rows of one document stay or go together.  An empty table
gives an empty result, and without labels or benchmark items nothing is dropped
for them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.llm import decontaminate, near_duplicates, pieces, pii, quality
from lakeward.llm.queries import MIN_QUALITY, PIECE_MODEL
from lakeward.session import ensure_checkpoint_dir, fresh_path


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = quality.learn_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return quality.score_quality(docs, model).where(F.col("score") >= MIN_QUALITY).select(docs.columns)


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    ensure_checkpoint_dir(spark)
    return near_duplicates.keep_one_of_each(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    ensure_checkpoint_dir(spark)
    return decontaminate.remove_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts, and count their characters anew."""
    return pii.redact(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as subword pieces."""
    codec = pieces.PieceCodec.load(os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL))
    return pieces.encode_documents(docs, codec)


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_distinct),
    ("decontamination", keep_uncontaminated),
    ("personal_data", redact_personal_data),
    ("pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = fresh_path(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
