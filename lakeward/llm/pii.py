"""Personal data: find spans of it in texts, and redact them.

Regular expressions propose spans, checksums and ranges confirm them (Luhn for
cards, mod 97 for bank accounts), and words nearby raise the score of kinds
that are ambiguous on their own.  Everything is built from Spark expressions.

The patterns never try the middle of a run of characters that failed at its
start, so that very long words cost linear time; the matches are those of the
plain patterns given beside them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Kinds with a fixed pattern, in reporting order, then those the score decides.
BASE_KINDS = ("email", "ip", "card", "phone")
SCORED_KINDS = ("phone", "iban", "ssn")
KINDS = ("email", "ip", "card", "phone", "iban", "ssn")

PATTERNS = {
    # [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    # [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    # [0-9]([ -]?[0-9])+
    "card": r"[0-9](?:[ -]?[0-9])++",
    # \+[0-9][ ().0-9-]+[0-9]
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# Patterns of the scored kinds, their score alone, and the words that add CONTEXT_GAIN.
SCORED = {
    "phone": (r"(?<![0-9+(.-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9-])", 0.3,
              "phone|tel|telephone|call|mobile|cell|fax|telefon|teléfono|téléphone"),
    "iban": (r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])", 0.6,
             "iban|account|konto|compte|cuenta"),
    "ssn": (r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])", 0.4,
            "ssn|social|security|taxpayer"),
}
CONTEXT_GAIN, THRESHOLD, CONTEXT_CHARS = 0.4, 0.5, 40
PIECE_CHARS = 4096

_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
_SPANS = "array<struct<kind:string,start:int,end:int,score:double>>"


def luhn(digits: Column) -> Column:
    """Whether a string of ASCII digits passes the Luhn check."""
    def add(total: Column, i: Column) -> Column:
        digit = F.ascii(F.substr(digits, F.length(digits) - i, F.lit(1))) - 48
        twice = digit * 2
        return total + F.when(i % 2 == 0, digit).when(twice > 9, twice - 9).otherwise(twice)
    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add) % 10 == 0


def mod97(account: Column) -> Column:
    """Whether an account number of A-Z and 0-9 leaves 1 modulo 97, its first four characters moved last."""
    moved = F.concat(F.substr(account, F.lit(5)), F.substr(account, F.lit(1), F.lit(4)))
    def add(rest: Column, char: Column) -> Column:
        code = F.ascii(char)
        return F.when(code < 58, rest * 10 + code - 48).otherwise(rest * 100 + code - 55) % 97
    return F.aggregate(F.filter(F.split(moved, ""), lambda c: c != ""), F.lit(0), add) == 1


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    if kind == "card":
        return F.when(F.length(digits).between(16, 19), luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(8, 15)
    if kind == "iban":
        return mod97(F.replace(value, F.lit(" "), F.lit("")))
    return F.lit(True)


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _block_size(items: Column) -> Column:
    """Items that are gathered at a time, so that many of them do not copy one long array again and again."""
    return F.ceil(F.sqrt(F.size(items))).cast("int")


def _located(text: Column, pattern: str) -> Column:
    """All matches of a pattern as (start, end, value), in code points.

    The parts that a split leaves between the matches give their places, first
    within a block of matches and then in the text.
    """
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"))
    found_type = "array<struct<start:int,end:int,value:string>>"

    def span(start: Column, end: Column, value: Column) -> Column:
        return F.struct(start.alias("start"), end.alias("end"), value.alias("value"))

    def place(done: Column, pair: Column) -> Column:
        start = done["at"] + F.length(pair["gap"])
        end = start + F.length(pair["value"])
        return F.when(pair["value"].isNull(), done).otherwise(
            F.struct(end.alias("at"), F.concat(done["found"], F.array(span(start, end, pair["value"]))).alias("found")))

    def add_block(done: Column, block: Column) -> Column:
        moved = F.transform(block["found"], lambda m: span(m["start"] + done["at"], m["end"] + done["at"], m["value"]))
        return F.struct((done["at"] + block["at"]).alias("at"), F.concat(done["found"], F.array(moved)).alias("found"))

    def begin(of: str) -> Column:
        return F.struct(F.lit(0).alias("at"), F.array().cast(of).alias("found"))

    def in_blocks(pairs: Column) -> Column:
        size = _block_size(pairs)
        blocks = F.transform(F.sequence(F.lit(1), F.size(pairs), size), lambda i: F.aggregate(
            F.slice(pairs, i, size), begin(found_type), place))
        return F.aggregate(blocks, begin(f"array<{found_type}>"), add_block, lambda x: F.flatten(x["found"]))

    return _bound(pairs, in_blocks)


def _pieces(text: Column) -> Column:
    """A text in pieces of ``PIECE_CHARS``, so that a part of it is found without a walk from the text's start."""
    return F.when(F.length(text) <= PIECE_CHARS, F.array(text)).otherwise(
        F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PIECE_CHARS}}}"), F.lit(0)))


def _part(pieces: str, start: Column, length: Column) -> Column:
    """``length`` code points of a text in pieces, from ``start`` (0 for the first)."""
    first, last = (F.floor(at / PIECE_CHARS).cast("int") for at in (start, start + length))
    return F.substr(F.array_join(F.slice(pieces, first + 1, last - first + 1), ""), start % PIECE_CHARS + 1, length)


def _spans(kind: str, found: Column, score: Column) -> Column:
    return F.transform(found, lambda m: F.struct(
        F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end"), score.alias("score")))


def find_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``base_spans`` and ``spans``: arrays of (kind, start, end, score).

    ``base_spans`` holds the matches of the fixed patterns that pass their
    checks, leftmost and non-overlapping within a kind.  ``spans`` adds those of
    the scored kinds that reach the threshold and touch no base span.  Both are
    in the order of ``KINDS``, then by place; ends are exclusive, in code
    points.  Null and empty texts have no spans.  Columns named like a result
    are replaced.
    """
    text, empty = F.coalesce(F.col(text_col), F.lit("")), F.array().cast(_SPANS)
    docs = docs.withColumn("_kinds", F.struct(
        F.contains(text, F.lit("@")).alias("email"), text.rlike("[0-9]").alias("digits")))

    def base(kind: str) -> Column:
        found = F.filter(_located(text, PATTERNS[kind]), lambda m: _valid(kind, m["value"]))
        given = F.col("_kinds.email" if kind == "email" else "_kinds.digits")
        return F.when(given, _spans(kind, found, F.lit(1.0))).otherwise(empty)

    def scored(kind: str) -> Column:
        pattern, alone, words = SCORED[kind]

        def score(m: Column) -> Column:
            start = F.greatest(m["start"] - CONTEXT_CHARS, F.lit(0))
            near = _part("_pieces", start, m["end"] - start + CONTEXT_CHARS)
            return F.lit(alone) + F.when(near.rlike(rf"(?i)(?<!\p{{L}})(?:{words})(?!\p{{L}})"), CONTEXT_GAIN).otherwise(0.0)

        valid = F.filter(_located(text, pattern), lambda m: _valid(kind, m["value"]))
        spans = F.transform(valid, lambda m: F.struct(
            F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end"), score(m).alias("score")))
        touch = lambda s, b: (b["start"] < s["end"]) & (s["start"] < b["end"])
        free = lambda s: (s["score"] >= THRESHOLD) & ~F.exists(
            "_blocks", lambda b: touch(s, b) & F.exists(b["spans"], lambda base: touch(s, base)))
        return F.when(F.col("_kinds.digits"), F.filter(spans, free)).otherwise(empty)

    def block(i: Column) -> Column:
        spans = F.slice("base_spans", i, _block_size(F.col("base_spans")))
        return F.struct(F.array_min(spans["start"]).alias("start"), F.array_max(spans["end"]).alias("end"), spans.alias("spans"))

    found = docs.withColumn("base_spans", F.concat(*[base(k) for k in BASE_KINDS]))
    # Spans lie in order within a kind, so few blocks of them touch any one place.
    found = found.withColumn("_blocks", F.when(F.size("base_spans") > 0, F.transform(
        F.sequence(F.lit(1), F.size("base_spans"), _block_size(F.col("base_spans"))), block)).otherwise(F.array()))
    found = found.withColumn("_pieces", F.when(F.col("_kinds.digits"), _pieces(text)))
    found = found.withColumn("_added", F.concat(*[scored(k) for k in SCORED_KINDS]))
    rank = lambda s: F.array_position(F.array(*[F.lit(k) for k in KINDS]), s["kind"])
    order = lambda a, b: F.when(rank(a) != rank(b), (rank(a) - rank(b)).cast("int")).otherwise(a["start"] - b["start"])
    both = F.concat("base_spans", "_added")
    return found.withColumn("spans", F.when(F.size("_added") == 0, F.col("base_spans")).otherwise(
        F.array_sort(both, order))).drop("_kinds", "_added", "_blocks", "_pieces")


def redact(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with each span of personal data replaced by its kind, as ``[email]``.

    Overlapping spans are replaced once, by the kind of the first.  Texts
    without personal data, null texts included, stay as they are.
    """
    found = find_personal_data(docs, text_col).withColumn(
        "_cuts", F.array_sort(F.transform("spans", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))))
    text, last_end = F.col(text_col), lambda cuts: F.coalesce(F.array_max(cuts["end"]), F.lit(0))
    found = found.withColumn("_pieces", F.when(F.size("_cuts") > 0, _pieces(text)))

    def cut(done: Column, s: Column) -> Column:
        kept = _part("_pieces", done["at"], s["start"] - done["at"])
        more = F.when(s["start"] < done["at"], F.array().cast("array<string>")).otherwise(
            F.array(F.concat(kept, F.lit("["), s["kind"], F.lit("]"))))
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), F.concat(done["parts"], more).alias("parts"))

    def cut_block(i: Column) -> Column:
        start = F.struct(last_end(F.slice("_cuts", F.lit(1), i - 1)).alias("at"), F.array().cast("array<string>").alias("parts"))
        return F.aggregate(F.slice("_cuts", i, _block_size(F.col("_cuts"))), start, cut, lambda d: F.array_join(d["parts"], ""))

    blocks = F.transform(F.sequence(F.lit(1), F.size("_cuts"), _block_size(F.col("_cuts"))), cut_block)
    clean = F.concat(F.array_join(blocks, ""), _part("_pieces", last_end(F.col("_cuts")), F.length(text)))
    return found.withColumn(text_col, F.when(F.size("_cuts") > 0, clean).otherwise(text)).select(docs.columns)
