"""The corpus pipeline over small made-up tables."""

import os
import random

import corpus_pipeline
import numpy as np
import pytest

from lakeward.llm.pieces import PieceCodec
from lakeward.llm.queries import PIECE_MODEL

WORDS = [a + b for a in ("ba", "ke", "lo", "mi", "nu", "so") for b in ("ran", "tel", "vis", "dor", "pum")]
ITEM = "a train with 40 wagons leaves the town at noon and each of the wagons carries 12 kg of grain"


def text(seed):
    return " ".join(random.Random(seed).choices(WORDS, k=80))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Folders with good and bad texts, a near copy, a benchmark item, an address and odd rows; and with no rows."""
    good = {i: text(i) for i in range(100, 140)}
    bad = {i: " ".join(w + "!!" for w in text(i).upper().split()) for i in range(200, 240)}
    other = {300: good[100].replace(" ", " changed ", 1), 301: f"{text(301)} {ITEM} {text(302)}",
             302: text(303) + " write to ann@example.org", 303: None, 304: ""}
    docs = [(i, t, None, None, len(t or "")) for i, t in (good | bad | other).items()]
    rows = {"documents": (docs + docs[1:2], "doc_id long, text string, lang string, source string, n_chars long"),
            "labels": ([(i, int(i in good), None) for i in good | bad] + [(303, 1, 0), (304, 1, 0), (None, None, None)],
                       "doc_id long, quality int, toxic int"),
            "benchmark": ([(1, ITEM), (2, None)], "item_id long, text string")}
    folders = [str(tmp_path_factory.mktemp(name)) for name in ("some", "none")]
    for name, (values, schema) in rows.items():
        spark.createDataFrame(values, schema).write.parquet(f"{folders[0]}/{name}.parquet")
        spark.createDataFrame([], schema).write.parquet(f"{folders[1]}/{name}.parquet")
    return folders


def test_each_stage_drops_and_changes_what_it_should(spark, tables):
    codec = PieceCodec.load(os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL))
    found = corpus_pipeline.run(spark, tables[0]).collect()
    texts = {r.doc_id: codec.decode(np.array(r.pieces, np.int32)) for r in found}
    kept = {i: text(i) for i in range(100, 140)} | {302: text(303) + " write to [email]"}
    assert {i: t for i, t in texts.items() if i not in (303, 304)} == kept
    assert len([r for r in found if r.doc_id == 101]) == 2 and all(r.restored for r in found)
    assert (303 in texts) == (304 in texts)


def test_empty_tables_give_an_empty_result(spark, tables):
    assert corpus_pipeline.run(spark, tables[1]).count() == 0
