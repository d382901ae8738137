"""Strict JSON validation, normalisation and pretty-printing.

Spark's ``try_parse_json`` rejects duplicate keys and silently ignores text
after the value.  The lake's rules are different: a catalog metadata document
with a repeated key is valid (the last occurrence wins) while trailing text
makes it invalid, and an API body with either is unusable.  The JVM decides
the common case (a clean document); only the rows it cannot decide reach a
small Python classifier.

The Python helpers take rows a few at a time, since documents can be large.
"""

from __future__ import annotations

import json
import math
import sys
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from lakeward._executor import ship_module

ship_module(__name__)

JSON_WHITESPACE = " \t\n\r"

# Outcome of inspecting one text: does a JSON value start it, is that value an
# object, does any object repeat a key, does anything but white space follow,
# is there a numeric top-level "id", and the value re-written compactly (last
# occurrence of a repeated key wins).
INSPECTION = StructType([
    StructField("parsed", BooleanType()), StructField("is_object", BooleanType()),
    StructField("duplicate_key", BooleanType()), StructField("trailing_text", BooleanType()),
    StructField("numeric_id", BooleanType()), StructField("compact", StringType()),
])


def _reject_constant(name):
    raise ValueError(f"not JSON: {name}")


class Digits(str):
    """A number that no float or integer of Python's usual size can hold, as the digits it was written with."""


def _read_float(digits: str) -> float | Digits:
    """A number with a fraction or exponent."""
    value = float(digits)
    lost = math.isinf(value) or value == 0 and digits.lower().partition("e")[0].strip("-0.")
    return Digits(digits) if lost else value


def _read_int(digits: str) -> int | Digits:
    return int(digits) if len(digits) <= sys.int_info.str_digits_check_threshold else Digits(digits)


def _compact(value) -> str:
    """Like ``json.dumps`` without spaces, for values that hold ``Digits``."""
    if isinstance(value, dict):
        return "{" + ",".join(f"{json.dumps(k, ensure_ascii=False)}:{_compact(v)}" for k, v in value.items()) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(_compact, value)) + "]"
    return str(value) if isinstance(value, Digits) else json.dumps(value, ensure_ascii=False)


def _quoted(text: str) -> str:
    """A JSON string; half of a surrogate pair, which UTF-8 cannot hold, stays escaped."""
    try:
        text.encode("utf-8")
    except UnicodeEncodeError:
        return json.dumps(text)
    return json.dumps(text, ensure_ascii=False)


def inspect_text(text):
    """Inspect one text; see ``INSPECTION`` for the fields."""
    if text is None:
        return (False, False, False, False, False, None)
    seen_duplicate, long_numbers = [], []

    def pairs_hook(pairs):
        obj = {}
        for key, value in pairs:
            if key in obj:
                seen_duplicate.append(key)
                del obj[key]
            obj[key] = value
        return obj

    def number(read):
        def noted(digits):
            value = read(digits)
            if isinstance(value, Digits):
                long_numbers.append(value)
            return value
        return noted

    decoder = json.JSONDecoder(object_pairs_hook=pairs_hook, parse_constant=_reject_constant,
                               parse_float=number(_read_float), parse_int=number(_read_int))
    start = 0
    while start < len(text) and text[start] in JSON_WHITESPACE:
        start += 1
    try:
        value, end = decoder.raw_decode(text, start)
    except (ValueError, RecursionError):
        return (False, False, False, False, False, None)
    trailing = text[end:].strip(JSON_WHITESPACE) != ""
    is_object = isinstance(value, dict)
    numeric_id = (is_object and isinstance(value.get("id"), (int, float, Digits))
                  and not isinstance(value.get("id"), bool))
    try:
        compact = _compact(value) if long_numbers else json.dumps(value, ensure_ascii=False, separators=(",", ":"))
        compact.encode("utf-8")  # a lone surrogate is no text
    except (ValueError, RecursionError):
        return (False, False, False, False, False, None)
    return (True, is_object, bool(seen_duplicate), trailing, numeric_id, compact)


inspect_json_udf = F.udf(inspect_text, INSPECTION, useArrow=False)


def clean_json(text: Column) -> Column:
    """True when the JVM alone can tell the text is one JSON value, no repeated
    key and nothing but white space after it."""
    return (F.try_parse_json(text).isNotNull()
            & (F.array_size(F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), text,
                                                                         F.lit("]"))),
                                              "$", "array<variant>")) == 1)
            & F.try_parse_json(F.concat(F.lit('{"k":'), text, F.lit("}"))).isNotNull())


def inspect_json(df: DataFrame, text_col: str, out_col: str = "inspection") -> DataFrame:
    """Add an ``INSPECTION`` struct for ``text_col``.

    Clean documents are inspected inside the JVM; the rest, typically a small
    fraction, go through the Python classifier.  Both halves keep every input
    column, so the union has one row per input row.
    """
    text = F.col(text_col)
    ok = F.coalesce(clean_json(text), F.lit(False))
    variant = F.try_parse_json(text)
    id_type = F.schema_of_variant(F.variant_get(variant, "$.id", "variant"))
    jvm = F.struct(
        F.lit(True).alias("parsed"),
        F.startswith(F.schema_of_variant(variant), F.lit("OBJECT")).alias("is_object"),
        F.lit(False).alias("duplicate_key"), F.lit(False).alias("trailing_text"),
        F.coalesce(id_type.rlike(r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"),
                   F.lit(False)).alias("numeric_id"),
        F.to_json(variant).alias("compact"))
    fast = df.filter(ok).withColumn(out_col, jvm)
    slow = df.filter(~ok).withColumn(out_col, inspect_json_udf(text))
    return fast.unionByName(slow)


# ---------------------------------------------------------------------------
# Pretty printing in the raw zone's style: two-space indent, '"key": value',
# keys in their original order, no final newline, integral numbers without a
# fraction and other numbers in shortest round-trip form.

def _number(value) -> str:
    """A JSON number in the shortest form that reads back as the same value.

    Integers print exactly; floats with an integral value print without a
    fraction; other floats use the shortest round-trip digits, in fixed
    notation for exponents from -6 to 20 and exponential notation beyond.
    """
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, int):
        return str(value)
    if math.isnan(value) or math.isinf(value):
        return "null"
    if value == 0:
        return "0"
    sign = "-" if value < 0 else ""
    digits_text, _, exp_text = repr(abs(value)).partition("e")
    exp = int(exp_text) if exp_text else 0
    whole, _, frac = digits_text.partition(".")
    digits = (whole + frac).lstrip("0")
    # value = 0.digits * 10**point
    point = len(whole.lstrip("0")) + exp if whole.strip("0") else exp - (len(frac) - len(frac.lstrip("0")))
    digits = digits.rstrip("0") or "0"
    k = len(digits)
    if k <= point <= 21:
        return sign + digits + "0" * (point - k)
    if 0 < point <= 21:
        return sign + digits[:point] + "." + digits[point:]
    if -6 < point <= 0:
        return sign + "0." + "0" * (-point) + digits
    e = point - 1
    mantissa = digits[0] + ("." + digits[1:] if k > 1 else "")
    return f"{sign}{mantissa}e{'+' if e > 0 else '-'}{abs(e)}"


def _pretty(value, indent: str, out: list) -> None:
    step = "  "
    if isinstance(value, dict):
        if not value:
            out.append("{}")
            return
        out.append("{\n")
        items = list(value.items())
        for i, (key, item) in enumerate(items):
            out.append(indent + step + _quoted(key) + ": ")
            _pretty(item, indent + step, out)
            out.append(",\n" if i < len(items) - 1 else "\n")
        out.append(indent + "}")
    elif isinstance(value, list):
        if not value:
            out.append("[]")
            return
        out.append("[\n")
        for i, item in enumerate(value):
            out.append(indent + step)
            _pretty(item, indent + step, out)
            out.append(",\n" if i < len(value) - 1 else "\n")
        out.append(indent + "]")
    elif value is None:
        out.append("null")
    elif isinstance(value, Digits):
        out.append(value)
    elif isinstance(value, str):
        out.append(_quoted(value))
    else:
        out.append(_number(value))


def pretty_json_text(text: str | None) -> str | None:
    """Re-write one JSON text in the raw zone's indented style."""
    if text is None:
        return None
    if text.startswith("\ufeff"):
        text = text[1:]
    try:
        value = json.loads(text, parse_constant=_reject_constant, parse_float=_read_float, parse_int=_read_int)
        out: list = []
        _pretty(value, "", out)
    except (ValueError, RecursionError):
        return None
    return "".join(out)


pretty_json_udf = F.udf(pretty_json_text, StringType(), useArrow=False)


# ---------------------------------------------------------------------------
# Comparing documents by value.

def _canonical(value) -> str:
    if isinstance(value, dict):
        return "{" + ",".join(f"{json.dumps(k)}:{_canonical(value[k])}" for k in sorted(value)) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(_canonical, value)) + "]"
    if isinstance(value, Decimal):
        sign, digits, exponent = value.as_tuple()
        text = "".join(map(str, digits)).lstrip("0")
        kept = text.rstrip("0")
        return f"{'-' * sign}{kept}e{exponent + len(text) - len(kept)}" if kept else "0"
    return json.dumps(value)


def canonical_json_text(text: str | None) -> str | None:
    """One spelling for all documents of equal value; a text that is no JSON value stands for itself.

    Key order, white space, escapes and the spelling of numbers don't matter, and of
    repeated keys the last one counts.
    """
    if text is None:
        return None
    try:
        return _canonical(json.loads(text, parse_constant=_reject_constant, parse_float=Decimal, parse_int=Decimal))
    except (ValueError, ArithmeticError, RecursionError):
        return "not JSON: " + text


canonical_json_udf = F.udf(canonical_json_text, StringType(), useArrow=False)
