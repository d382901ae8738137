"""Column functions and the strict JSON helpers, on small built rows."""

import json
import re
import xml.dom.minidom

from pyspark.sql import functions as F

from lakeward.functions import columns as C
from lakeward.functions import jsontext


def one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v"))).first()[0]


def test_type_lists(spark):
    cases = {"": "[]", "a,": '["a"]', "a,,b": '["a","","b"]', ",": '[""]', "a": '["a"]',
             "a,b,": '["a","b"]', 'q"u,\\': '["q\\"u","\\\\"]', " a ,B": '[" a ","B"]'}
    for text, want in cases.items():
        assert one(spark, C.list_to_json_array, text) == want, text
        assert json.loads(want) == ([] if text == "" else
                                    (text.split(",")[:-1] if text.endswith(",") else text.split(",")))


def test_json_string_escapes_and_keeps_unicode(spark):
    for text in ['plain', 'quo"te', 'back\\slash', 'tab\tnew\nline', 'ctl\x01', 'é ß 名', '</tag>']:
        encoded = one(spark, C.json_string, text)
        assert json.loads(encoded) == text
        assert "é" not in text or "é" in encoded
    assert one(spark, C.json_string, None) is None


def test_xml_escape_parses_whatever_the_name(spark):
    for text in ['a&b', '<script>', 'say "hi"', "it's", 'plain']:
        escaped = one(spark, C.xml_escape, text)
        doc = xml.dom.minidom.parseString(f"<t a=\"{escaped}\">{escaped}</t>")
        assert doc.documentElement.getAttribute("a") == text
        assert doc.documentElement.firstChild.data == text


def test_display_name_full_case_mapping(spark):
    assert one(spark, C.display_name, "straße") == "STRASSE"
    assert one(spark, C.display_name, "  mixed Case, é ") == "  MIXED CASE, É "
    assert one(spark, C.display_name, None) is None


def test_fill_template_null_and_injection(spark):
    df = spark.createDataFrame([(5, "{stamp}x", "S"), (None, "n", "S"), (7, None, "S")],
                               "id long, name string, stamp string")
    expr = C.fill_template(F.lit("p/{id}/{name}_{stamp}"),
                           {"id": F.col("id"), "name": F.col("name"), "stamp": F.col("stamp")},
                           last="name")
    assert [r[0] for r in df.select(expr).collect()] == ["p/5/{stamp}x_S", None, None]
    unused = C.fill_template(F.lit("r/{stamp}"), {"id": F.col("id"), "stamp": F.col("stamp")})
    assert [r[0] for r in df.select(unused).collect()] == ["r/S", "r/S", "r/S"]


def test_assign_file_id_is_uuid_shaped_and_stable(spark):
    df = spark.createDataFrame([("b", "k1"), ("b", "k2"), ("b", "k1")], "b string, k string")
    ids = [r[0] for r in df.select(C.assign_file_id("b", "k")).collect()]
    pattern = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-8[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$")
    assert all(pattern.match(i) for i in ids)
    assert ids[0] == ids[2] != ids[1]


def test_unsafe_key_reasons(spark):
    cases = {"": "empty", "/abs": "absolute", "a//b": "empty_segment", "a/": "empty_segment",
             "a/./b": "dot_segment", "../x": "dot_segment", "a/b..c/.d": None,
             "sp ace/é.json": None}
    for key, want in cases.items():
        assert one(spark, C.unsafe_key_reason, key) == want, key


def test_checksum_format_rejects_case_length_and_newline(spark):
    good = "a" * 64
    for value, ok in [(good, True), ("A" * 64, False), ("a" * 63, False), (good + "\n", False),
                      (" " + good, False), ("g" * 64, False)]:
        assert one(spark, C.is_valid_checksum, value) is ok, repr(value)


def test_run_stamp_drops_fraction(spark):
    import datetime as dt
    ts = dt.datetime(2026, 6, 18, 23, 59, 59, 999999, tzinfo=dt.timezone.utc)
    assert one(spark, C.run_stamp, ts, "timestamp") == "20260618T235959Z"


def test_inspect_text_rules():
    assert jsontext.inspect_text('{"a":1}')[:5] == (True, True, False, False, False)
    assert jsontext.inspect_text('{"a":{"b":1,"b":2}}')[2] is True
    assert jsontext.inspect_text('{"a":1}  \n')[3] is False
    assert jsontext.inspect_text('{"a":1} x')[3] is True
    assert jsontext.inspect_text('{"id": 3.5}')[4] is True
    assert jsontext.inspect_text('{"id": "3"}')[4] is False
    assert jsontext.inspect_text('NaN')[0] is False
    assert jsontext.inspect_text('[1,2]')[1] is False
    assert json.loads(jsontext.inspect_text('{"a":1,"a":2}')[5]) == {"a": 2}


def test_inspect_json_agrees_between_jvm_and_python(spark):
    # Made-up metadata documents, clean and dirty.
    texts = ['{"demo":true}', '{"demo":true} trailing', '{"a":1,"a":2}', '  [1, 2] ', 'nope',
             '{"x":{"y":[]}}', '{"a":1}]', '{"a":1}}', '5', '"s"', '{"a":1},{"b":2}']
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.inspection for r in jsontext.inspect_json(df, "t").collect()}
    for i, text in enumerate(texts):
        want = jsontext.inspect_text(text)
        g = got[i]
        assert (g.parsed, g.is_object, g.duplicate_key, g.trailing_text) == want[:4], text
        if want[0]:
            assert json.loads(g.compact) == json.loads(want[5])


def test_pretty_printing_round_trips_and_formats_numbers():
    body = '{"b":1,"a":[{"x":60.0,"y":1.5e-7,"z":0.00001}],"e":{},"l":[],"s":"é\\"","n":null}'
    text = jsontext.pretty_json_text(body)
    assert json.loads(text) == json.loads(body)
    assert text.splitlines()[0] == "{" and not text.endswith("\n")
    assert '"x": 60,' in text and '"y": 1.5e-7,' in text and '"z": 0.00001' in text
    assert '"e": {},' in text and '"l": [],' in text
    assert list(json.loads(text)) == ["b", "a", "e", "l", "s", "n"]
    assert jsontext.pretty_json_text("\ufeff[1]") == "[\n  1\n]"
