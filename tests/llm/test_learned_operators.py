"""Operators with Python tasks, against brute force and exact round trips on small made-up rows."""

import os
import random
from collections import Counter
from hashlib import sha256
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from lakeward.llm import fingerprints, language_model, near_duplicates, pieces, quality, repeats
from lakeward.llm.components import connected_components
from lakeward.session import ensure_checkpoint_dir, work_dir

WORDS = [a + b for a in ("ba", "ke", "lo", "mi", "nu", "so") for b in ("ran", "tel", "vis", "dor", "pum")]


def text(seed, n=80):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, edited copies, shared passages, repetition, and odd texts."""
    ensure_checkpoint_dir(spark)
    base = text(1, 200)
    edited = [" ".join(w if i != k * 9 else "changed" for i, w in enumerate(base.split())) for k in range(1, 8)]
    texts = [base, base, *edited, text(2) + base[:700], text(3), text(3).upper(), "", None, " \n", "two words", "Two  words",
             "again " * 300, "é" * 500, text(4, 3000)]
    return spark.createDataFrame(list(enumerate(texts, 10)), "doc_id long, text string"), dict(enumerate(texts, 10))


def test_near_duplicate_groups_equal_brute_force(docs):
    frame, texts = docs
    sets = {i: set(near_duplicates.shingles(t).tolist()) for i, t in texts.items()}
    root = {i: i for i in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    got = near_duplicates.group_near_duplicates(frame.union(frame.limit(3))).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(sets[i]), root[i]) for i in texts}
    assert len(got) == len(texts) and near_duplicates.group_near_duplicates(frame.where("false")).count() == 0


@pytest.mark.parametrize("leaders", [1, near_duplicates.LEADERS])
def test_groups_of_edited_copies_without_their_original_equal_brute_force(spark, monkeypatch, leaders):
    ensure_checkpoint_dir(spark)
    monkeypatch.setattr(near_duplicates, "LEADERS", leaders)
    base, pick = text(5, 150).split(), random.Random(6)
    changes = [set(pick.sample(range(5, 145, 7), pick.choice([1, 2, 2, 3, 3, 4]))) for _ in range(60)]
    changes += [c | {pick.randrange(5, 145, 7)} for c in changes[::4]]
    texts = {i: " ".join(f"new{j if i % 3 else i}" if j in c else w for j, w in enumerate(base)) for i, c in enumerate(changes)}
    sets = {i: set(near_duplicates.shingles(t).tolist()) for i, t in texts.items()}
    root = {i: i for i in texts}
    links = [(a, b) for a in texts for b in texts if a < b and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    for _ in texts:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    got = near_duplicates.group_near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), 85)
    assert {r.doc_id: r.component_id for r in got.collect()} == root and len(set(root.values())) > 5


def test_components_of_a_long_chain(spark):
    ensure_checkpoint_dir(spark)
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 91), (91, 90), (95, 95)], "a long, b long")
    assert {tuple(r) for r in connected_components(links).collect()} == {(i, 0) for i in range(1, 41)} | {(91, 90)}


@pytest.mark.parametrize("chunk", [repeats.CHUNK, 300])
def test_repeats_equal_brute_force(docs, monkeypatch, chunk):
    monkeypatch.setattr(repeats, "CHUNK", chunk)
    frame, texts = docs
    data = {i: (t or "").encode() for i, t in texts.items()}
    count = Counter(b[i:i + 200] for b in data.values() for i in range(len(b) - 199))
    got = {r.doc_id: r for r in repeats.remove_repeats(frame).collect()}
    for i, b in data.items():
        gone = np.zeros(len(b), bool)
        for at in range(len(b) - 199):
            if count[b[at:at + 200]] > 1:
                gone[at:at + 200] = True
        kept = np.frombuffer(b, np.uint8)[~gone].tobytes()
        assert (got[i].n_removed, got[i].kept_sha256, bytes(got[i].kept)) == (gone.sum(), sha256(kept).hexdigest(), kept)


def test_pieces_give_every_text_back(docs):
    frame, _ = docs
    codec = pieces.PieceCodec.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    for t in ("", " ", "a ▁ b", "日本語 🎉\x00", "x" * 50_000, "<0x41> </s>"):
        assert codec.decode(codec.encode(t)) == t
    assert all(r.restored for r in pieces.encode_documents(frame, codec).collect())


def test_best_path_beats_every_other_path():
    scores = {b"a": -2.0, b"b": -2.0, b"ab": -3.0, b"aba": -3.5, b"ba": -2.5}
    codec = pieces.PieceCodec({p: (i, s) for i, (p, s) in enumerate(scores.items())}, list(range(100, 356)), {})
    names = list(scores)

    def paths(word):
        return [[]] if not word else [[p] + rest for p in names if word.startswith(p) for rest in paths(word[len(p):])]

    for word in (b"ababa", b"aabba", b"babab"):
        best = max(sum(scores[p] for p in path) for path in paths(word))
        assert sum(scores[names[i]] for i in codec.best_path(word)) == pytest.approx(best)


def test_fingerprints_agree_inside_equal_passages(docs):
    frame, texts = docs
    got = {r.doc_id: r for r in fingerprints.compare_edited(frame).collect()}
    ids = sorted(texts, reverse=True)
    for i, after in zip(ids, ids[1:] + ids[:1]):
        own, other = texts[i] or "", texts[after] or ""
        half = len(own) // 2
        assert got[i].edited_sha256 == sha256((own[:len(own) - half] + other[:half]).encode()).hexdigest()
    assert got[10].fingerprint == got[11].fingerprint and got[10].near_next != got[11].near_next
    one, moved, other = fingerprints.fingerprints([text(5, 400), "xyz " + text(5, 400), text(6, 400)])
    assert fingerprints.likeness(one, moved) > 0.9 > 0.2 > fingerprints.likeness(one, other)


def test_fingerprints_send_texts_to_python_once(docs, capsys):
    fingerprints.compare_edited(docs[0]).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_fingerprints_compare_every_document_in_portions(docs, monkeypatch):
    whole = sorted(fingerprints.compare_edited(docs[0]).collect())
    monkeypatch.setattr(fingerprints, "_COMPARED", 2)
    assert sorted(fingerprints.compare_edited(docs[0]).collect()) == whole and len(whole) == len(docs[1])


@pytest.mark.parametrize("held", [1 << 18, 40])
def test_language_model_equals_brute_force_over_all_pairs(spark, monkeypatch, held):
    ensure_checkpoint_dir(spark)
    monkeypatch.setattr(language_model, "HELD_WORDS", held)
    monkeypatch.setattr(language_model, "HELD_PAIRS", held)
    # More words than any short list of frequent ones holds, each with a partner of its own.
    known = [f"{text(i, 9)} left{i} right{i} left{i} right{i}" for i in range(1500)] + ["always so"] * 20
    asked = known[::300] + ["left7 right7", "left7 right8", "always new", "so", "new new", ""]
    pairs, words = Counter(), Counter()
    for t in known:
        said = [None, *t.split(), None]
        pairs.update(zip(said, said[1:]))
        words.update(said[1:])
    factors = language_model.discounts(Counter(pairs.values()))
    single = {w: (n + 1) / (sum(words.values()) + len(words) + 1) for w, n in words.items()}
    single["new"] = 1 / (sum(words.values()) + len(words) + 1)

    def after(context):
        seen = {w: n for (c, w), n in pairs.items() if c == context}
        total = sum(seen.values()) + (min(seen.values(), default=0) > language_model.RELIABLE)
        odds = {w: n * (factors[n] if n <= language_model.RELIABLE else 1) / total for w, n in seen.items()}
        weight = (1 - sum(odds.values())) / (1 - sum(single[w] for w in seen))
        odds = {w: odds.get(w, weight * p) for w, p in single.items()}
        assert sum(odds.values()) == pytest.approx(1)
        return odds

    frame = spark.createDataFrame(list(enumerate(asked + known)), "doc_id long, text string")
    got = {r.doc_id: r.score for r in language_model.score_documents(frame, frame.where(f"doc_id >= {len(asked)}")).collect()}
    for i, t in enumerate(asked):
        said = [None, *t.split(), None]
        assert got[i] == pytest.approx(sum(np.log10(after(c)[w]) for c, w in zip(said, said[1:])))
    assert got[5] > got[6] + 1


def test_language_model_stores_a_few_bytes_per_word(spark, monkeypatch):
    ensure_checkpoint_dir(spark)
    monkeypatch.setattr(language_model, "HELD_PAIRS", 1 << 14)
    said = random.Random(5)
    texts = [(i, " ".join(f"w{said.randrange(2000)}" for _ in range(500))) for i in range(400)]
    frame, before = spark.createDataFrame(texts, "doc_id long, text string"), set(os.listdir(work_dir(spark)))
    assert language_model.score_documents(frame, frame).count() == len(texts)
    stored = [os.path.join(at, name) for new in set(os.listdir(work_dir(spark))) - before
              for at, _, names in os.walk(os.path.join(work_dir(spark), new)) for name in names]
    assert sum(map(os.path.getsize, stored)) < 6 * 500 * len(texts)


def test_language_model_buckets_return_few_rows(spark, monkeypatch):
    ensure_checkpoint_dir(spark)
    monkeypatch.setattr(language_model, "HELD_PAIRS", 1 << 10)
    frame = spark.createDataFrame([(i, text(i, 200)) for i in range(600)], "doc_id long, text string").coalesce(1)
    sums, n_train = language_model.sum_places(frame, frame)
    buckets = n_train >> 10
    assert buckets > 100 and sums.count() <= buckets
    assert language_model.score_documents(frame, frame).where("n_tokens = 201 and n_known = 201").count() == 600


def test_language_model_tells_words_apart_at_ascii_white_space():
    texts = [f"{chr(i)}A{chr(i)}{chr(i)}b{chr(i)}" for i in range(256)] + ["É\u2003x", "", " ", None]
    words, at, places = language_model.tokens(pa.array(texts))
    hashed = [[xxhash.xxh64_intdigest(w, 1) for w in (t or "").encode().lower().split()] + [language_model.END] for t in texts]
    assert [part.tolist() for part in np.split(words[at], np.cumsum(places)[:-1])] == hashed


def test_language_model_scores_copies_of_a_row_apart(docs):
    frame, texts = docs
    once, twice = ({}, {})
    for into, rows in ((once, frame), (twice, frame.union(frame))):
        for r in language_model.score_documents(rows, frame).collect():
            into.setdefault(r.doc_id, []).append((r.n_tokens, r.n_known, round(r.score, 6)))
    assert len(once) == len(texts) and twice == {i: found * 2 for i, found in once.items()}


def test_language_model_counts(docs):
    frame, texts = docs
    words = {i: (t or "").lower().split() + [None] for i, t in texts.items()}
    known = Counter(w for i, ws in words.items() if i < 20 for w in ws)
    got = {r.doc_id: r for r in language_model.score_documents(frame, frame.where("doc_id < 20")).collect()}
    for i, ws in words.items():
        base = sum(np.log10((known[w] + 1) / (sum(known.values()) + len(known) + 1)) for w in ws)
        assert (got[i].n_tokens, got[i].n_known) == (len(ws), sum(w in known for w in ws))
        assert got[i].base_score == pytest.approx(base) and got[i].score < 0
    assert language_model.score_documents(frame, frame.where("false")).where("n_known = 0").count() == len(texts)


def test_quality_learns_from_labels_and_scores_odd_texts(spark, docs):
    good = [(i, text(i), 1) for i in range(100, 160)]
    bad = [(i, " ".join(w + "!!" for w in text(i).upper().split()), 0) for i in range(200, 260)]
    frame = spark.createDataFrame(good + bad, "doc_id long, text string, quality int")
    model = quality.learn_quality(frame, frame.where("doc_id % 5 != 0").select("doc_id", "quality"))
    assert all((r.score > 0.5) == r.quality for r in quality.score_quality(frame, model).where("doc_id % 5 = 0").collect())
    assert all(0 <= r.score <= 1 for r in quality.score_quality(docs[0], model).collect())
    assert quality.learn_quality(frame, frame.where("false").select("doc_id", "quality")).bias == 0


@pytest.mark.parametrize("block", [quality.BLOCK, 50])
def test_quality_reads_the_whole_of_a_text_without_spaces(spark, monkeypatch, block):
    monkeypatch.setattr(quality, "BLOCK", block)
    for word in ("", "a", "x" * 78, "日本語é🎉a" * 40, text(7).replace(" ", "")):
        grams = [(f"<{word}>"[i:i + n], n) for n in quality.SIZES for i in range(len(word) + 3 - n)]
        assert sorted(quality.word_features(word)) == sorted(
            crc32(g.encode(), n) % quality.BUCKETS for g, n in [(word, 0), *grams])
    ends = "語" * 100
    rows = [(i, ends + "".join(random.Random(i).choices("良好文章" if i % 2 else "悪劣雑音", k=300)) + ends, i % 2) for i in range(80)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.learn_quality(frame, frame.where("doc_id < 60").select("doc_id", "quality"))
    assert all((r.score > 0.5) == r.quality for r in quality.score_quality(frame, model).where("doc_id >= 60").collect())
