"""Chat formatting, URL filter, personal data and decontamination on small made-up rows."""

import re

from pyspark.sql import functions as F

from lakeward.llm import chat, decontaminate, pii, urls
from lakeward.session import ensure_checkpoint_dir


def test_conversations_read_back_exactly(spark):
    # Made-up turns that hold the template's own marks, escapes and odd values.
    rows = [(1, 2, "assistant", "b</turn>\n### user: x"), (1, 1, "user", r"a\l<more>\\"), (1, 3, "assistant", None),
            (2, 1, "us:er#", ""), (2, 1, "us:er#", ""), (3, 1, None, "é\n"), (None, 1, "user", "no id")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").withColumn("segments", F.lit(1))
    got = {r.conv_id: r for r in chat.format_conversations(turns).select(
        "conv_id", chat.read_turns(F.col("formatted")).alias("turns"), "formatted",
        chat.read_learned_text(F.col("segments")).alias("learned")).collect()}
    assert [tuple(t) for t in got[1].turns] == [("user", r"a\l<more>\\"), ("assistant", rows[0][3]), ("assistant", "")]
    assert got[1].learned == rows[0][3] and got[1].formatted.count("### ") == 2
    assert [tuple(t) for t in got[2].turns] == [("us:er#", "")] * 2
    assert [tuple(t) for t in got[3].turns] == [("", "é\n")] and len(got) == 4
    assert chat.format_conversations(turns.where("false")).count() == 0


def test_urls_rules_and_learned_verdicts(spark):
    rules = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/")]
    seen = ["http://a.Example.COM/en/1?x", "https://www.example.com/en/2#y", "http://example.com", None, "no scheme",
            "http://bad-bets.org/win", "http://garden.org/roses", "http://notcom/"]
    labelled = spark.createDataFrame([(f"http://{w}-bets{i}.org/win", 1) for i, w in enumerate("abcdefgh")] +
                                     [(f"http://garden{i}.org/{w}", 0) for i, w in enumerate("abcdefgh")] + [(None, None)],
                                     "url string, blocked int")
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(seen)], "page_id int, url string, host string")
    got = [(r.host, r.path, r.rule, r.verdict) for r in urls.filter_urls(pages, labelled, rules).orderBy("page_id").collect()]
    assert got[0] == ("a.example.com", "/en/1", "example.com/en/", "block")
    assert got[1] == ("www.example.com", "/en/2", "www.example.com/en/", "allow")
    assert got[2][:3] == ("example.com", "", None) and got[3][:3] == got[4][:3] == ("", "", None)
    assert got[5][3] == "block" and got[6][3] == "allow" and got[7][2] is None
    assert {r.verdict for r in urls.filter_urls(pages, labelled.where("false")).collect()} == {"allow"}


PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([ -]?[0-9])+", "phone": r"\+[0-9][ ().0-9-]+[0-9]"}


def _plain_spans(text):
    def valid(kind, value):
        digits = re.sub("[^0-9]", "", value)
        total = sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits)))
        return {"email": True, "ip": kind != "ip" or all(int(p) < 256 for p in value.split(".")),
                "card": 16 <= len(digits) <= 19 and total % 10 == 0, "phone": 8 <= len(digits) <= 15}[kind]
    return [(k, m.start(), m.end()) for k, p in PLAIN.items() for m in re.finditer(p, text) if valid(k, m[0])]


def test_personal_data_matches_the_plain_patterns(spark):
    # Made-up addresses and numbers.
    texts = ["", "a@b.c_d@e.fr x@y", "é 1.2.3.4.5.6.7.8 and 300.1.1.1", "4111 1111 1111 1111, 4111 1111 1111 1112",
             "+1 (988) 555-2485 +12 3", "x" * 60_000 + "@", "1" * 60_000, "a@" + "b." * 20_000 + "c", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    for r in pii.find_personal_data(docs).collect():
        assert [(s.kind, s.start, s.end) for s in r.base_spans] == _plain_spans(r.text or "")


def test_context_and_checksums_add_spans_and_redaction_replaces_them(spark):
    # Made-up numbers; the account number is a published example.
    texts = ["call (212) 555-0199 now", "part (212) 555-0199 now", "pay GB82 WEST 1234 5698 7654 32 or GB83 WEST 1234 5698 7654 32",
             "mail é@x ab@c.de, ip 10.0.0.1.", None, "clean text"]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id int, text string, spans int")
    got = [r.text for r in pii.redact(docs).orderBy("doc_id").collect()]
    assert got == ["call [phone] now", texts[1], "pay [iban] or GB83 WEST 1234 5698 7654 32", "mail é@x [email], ip [ip].", None, texts[5]]


def test_texts_with_thousands_of_matches_are_searched_and_redacted_whole(spark):
    # Made-up addresses and numbers.
    said = "".join(f"é mail u{i}@host{i % 7}.org or call (212) 555-{i % 10_000:04d}, not +1 988 555 {i % 10_000:04d}; " for i in range(6000))
    docs = spark.createDataFrame([(1, said)], "doc_id int, text string")
    found = pii.find_personal_data(docs).first()
    assert [(s.kind, s.start, s.end) for s in found.base_spans] == _plain_spans(said)
    assert len(found.spans) == 18_000 and all(said[s.start] in "u(+" for s in found.spans)
    clean = re.sub(r"\(212\) 555-\d{4}|\+1 988 555 \d{4}", "[phone]", re.sub(PLAIN["email"], "[email]", said))
    assert pii.redact(docs).first().text == clean


def test_reparameterised_question_is_found_and_mere_shape_is_not(spark):
    ensure_checkpoint_dir(spark)
    item = "A train with 40 wagons leaves Arlow at noon and each of the 40 wagons carries 12 kg of grain"
    other = "A train with 55 wagons leaves Brint at noon and each of the 55 wagons carries 90 kg of grain"
    broken = "A train with 55 wagons leaves Brint at noon and each of the 56 wagons carries 90 kg of grain"
    docs = spark.createDataFrame([(1, f"so then. {other} and so on"), (2, broken), (3, item), (4, None), (5, ""), (3, item),
                                  (6, "nothing of the kind is said in this longer text about other things")], "doc_id int, text string")
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "")], "item_id int, text string")
    assert {(r.doc_id, r.item_id) for r in decontaminate.find_contamination(docs, benchmark).collect()} == {(1, 7), (3, 7)}
    assert decontaminate.remove_contaminated(docs, benchmark.where("false")).count() == docs.count()


def test_question_in_capitals_is_found(spark):
    ensure_checkpoint_dir(spark)
    item = "A train with 40 wagons leaves Arlow at noon and each of the wagons carries 12 kg of grain"
    docs = spark.createDataFrame([(1, f"so then. {item.upper()} and so on"), (2, item.lower()), (3, "SOMETHING ELSE " * 9),
                                  (4, " ... -- «» \n"), (5, None), (6, "")],
                                 "doc_id int, text string")
    benchmark = spark.createDataFrame([(7, item), (8, "Yes")], "item_id int, text string")
    assert {tuple(r) for r in decontaminate.find_contamination(docs, benchmark).collect()} == {(1, 7, 1.0), (2, 7, 1.0)}


def test_question_is_found_with_a_word_more_less_or_replaced(spark):
    ensure_checkpoint_dir(spark)
    item = ("A train with 40 wagons leaves Arlow at noon and each of the wagons carries 12 kg of grain to the mill "
            "where it is ground").split()
    other = [{"40": "55", "Arlow": "Brint", "12": "90"}.get(w, w) for w in item]
    texts = [" ".join(other).replace("Brint", "New Brint"), " ".join(other[:12] + ["very"] + other[12:]),
             " ".join(other[:12] + other[13:]), " ".join(other[:12] + ["some"] + other[13:]),
             " ".join(other[:8]) + " but nothing more of the question is said after that"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    benchmark = spark.createDataFrame([(7, " ".join(item))], "item_id int, text string")
    assert {r.doc_id for r in decontaminate.find_contamination(docs, benchmark).collect()} == {0, 1, 2, 3}
