"""Scalar column functions: checksums, sizes, stamps, URLs, names and JSON text.

Each function takes and returns a ``Column`` built from ``pyspark.sql.functions``
so that it stays inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeward import config

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def content_sha256(content: ColumnOrName) -> Column:
    """Lower-case hex SHA-256 of the bytes as stored."""
    return F.sha2(_col(content), 256)


def content_size(content: ColumnOrName) -> Column:
    """Size in bytes (not characters) of a binary or string value."""
    return F.octet_length(_col(content)).cast("long")


def utf8_chars(content: ColumnOrName) -> Column:
    """Number of Unicode characters of binary content, NULL when not valid UTF-8."""
    text = _col(content).cast("string")
    return F.when(F.is_valid_utf8(text), F.char_length(text)).cast("long")


def run_stamp(ts: ColumnOrName) -> Column:
    """Compact UTC stamp ``yyyyMMddTHHmmssZ``; the fraction of a second is dropped."""
    since_epoch = F.make_dt_interval(secs=F.unix_seconds(_col(ts)))
    utc = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + since_epoch
    return F.concat(F.translate(utc.cast("string"), " -:", "T"), F.lit("Z"))


def internal_url(bucket: ColumnOrName, key: ColumnOrName) -> Column:
    """``s3://bucket/key``; NULL when either part is NULL."""
    return F.concat(F.lit("s3://"), _col(bucket), F.lit("/"), _col(key))


def checksum_prefix(checksum: ColumnOrName, n: int = 12) -> Column:
    """The first ``n`` characters of a checksum as stored."""
    return F.substring(_col(checksum), 1, n)


def display_name(name: ColumnOrName) -> Column:
    """Upper-case display name with full Unicode case mapping (``ß`` gives ``SS``)."""
    return F.upper(_col(name))


def is_valid_checksum(checksum: ColumnOrName) -> Column:
    """True for exactly 64 lower-case hex digits (no surrounding white space)."""
    return _col(checksum).rlike(r"\A[0-9a-f]{64}\z")


def split_type_list(csv: ColumnOrName) -> Column:
    """Split a comma list: '' gives [], one trailing empty element is dropped."""
    c = _col(csv)
    parts = F.split(c, ",", -1)
    return (F.when(c == "", F.array().cast("array<string>"))
            .when(F.element_at(parts, -1) == "", F.slice(parts, 1, F.size(parts) - 1))
            .otherwise(parts))


def list_to_json_array(csv: ColumnOrName) -> Column:
    """Compact JSON array of the comma-separated list, in order."""
    return F.to_json(split_type_list(csv))


def json_string(text: ColumnOrName) -> Column:
    """The value as a quoted, escaped JSON string literal (NULL stays NULL)."""
    c = _col(text)
    encoded = F.to_json(F.array(c))
    return F.when(c.isNotNull(), F.substring(encoded, 2, F.length(encoded) - 2))


def xml_escape(text: ColumnOrName) -> Column:
    """Escape ``& < > " '`` for XML text and attribute values; characters XML forbids become U+FFFD."""
    c = F.regexp_replace(_col(text), r"[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFE}\x{FFFF}]", "\ufffd")
    for raw, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"),
                        ('"', "&quot;"), ("'", "&apos;")):
        c = F.replace(c, F.lit(raw), F.lit(entity))
    return c


def fill_template(template: ColumnOrName, values: Mapping[str, Column],
                  last: str | None = None) -> Column:
    """Fill ``{slot}`` placeholders of a template column.

    A slot used by the template whose value is NULL makes the result NULL.
    The ``last`` slot is filled after the others, so text it brings in is
    never taken for a placeholder.
    """
    t = _col(template)
    out = t
    null_used = F.lit(False)
    order = [k for k in values if k != last] + ([last] if last in values else [])
    for slot in order:
        token = "{" + slot + "}"
        value = values[slot].cast("string")
        used = F.instr(t, token) > 0
        null_used = null_used | (used & value.isNull())
        out = F.replace(out, F.lit(token), F.coalesce(value, F.lit("")))
    return F.when(~null_used, out)


def last_segment(key: ColumnOrName) -> Column:
    """The part of a key after its last '/'."""
    return F.substring_index(_col(key), "/", -1)


def assign_file_id(bucket: ColumnOrName, key: ColumnOrName, salt: Column | None = None) -> Column:
    """Deterministic UUID-form id derived from a catalog location.

    The id is the SHA-256 of the internal URL laid out as an RFC 9562
    version-8 UUID, so a rerun or a retried task gives the same id.
    """
    source = internal_url(bucket, key)
    if salt is not None:
        source = F.concat(source, F.lit("#"), salt.cast("string"))
    h = F.sha2(source, 256)
    variant = F.substring(F.lit("89ab89ab89ab89ab"),
                          F.conv(F.substring(h, 17, 1), 16, 10).cast("int") + 1, 1)
    return F.concat(F.substring(h, 1, 8), F.lit("-"), F.substring(h, 9, 4), F.lit("-8"),
                    F.substring(h, 14, 3), F.lit("-"), variant, F.substring(h, 18, 3),
                    F.lit("-"), F.substring(h, 21, 12))


def log_message(file_type: ColumnOrName, layout: config.Layout = config.DEFAULT_LAYOUT) -> Column:
    """Audit message for a stored file type (exact, case-sensitive match)."""
    ft = _col(file_type)
    expr = None
    for label, message in layout.log_messages.items():
        expr = (F.when(ft == label, F.lit(message)) if expr is None
                else expr.when(ft == label, F.lit(message)))
    return expr.otherwise(F.lit(layout.default_log_message))


def unsafe_key_reason(key: ColumnOrName) -> Column:
    """Why an object key would escape or corrupt the layout, NULL when safe.

    The first of 'empty', 'absolute', 'empty_segment', 'dot_segment'.
    """
    k = _col(key)
    segments = F.split(k, "/", -1)
    return (F.when(k.isNull(), F.lit(None).cast("string"))
            .when(k == "", F.lit("empty"))
            .when(k.startswith("/"), F.lit("absolute"))
            .when(F.array_contains(segments, ""), F.lit("empty_segment"))
            .when(F.array_contains(segments, ".") | F.array_contains(segments, ".."),
                  F.lit("dot_segment")))


def provenance_source_url(name: ColumnOrName,
                          layout: config.Layout = config.DEFAULT_LAYOUT) -> Column:
    """API base + '/entity/' + name; NULL name gives NULL."""
    return F.concat(F.lit(layout.source_url_prefix()), _col(name))


def provenance_artwork_url(entity_id: ColumnOrName,
                           layout: config.Layout = config.DEFAULT_LAYOUT) -> Column:
    """Artwork base + '/' + id + '.png'."""
    return F.concat(F.lit(layout.artwork_base.rstrip("/") + "/"),
                    _col(entity_id).cast("string"), F.lit(".png"))
