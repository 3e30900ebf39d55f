"""Text helpers shared by ingest, enrichment and reporting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Models read at most this many code points of a post.
MODEL_TEXT_LIMIT = 512

# Characters that count as white space for the blank test: the 29 code points Python's
# str.strip removes: U+0009-U+000D, U+001C-U+001F, U+0020, U+0085, U+00A0, U+1680,
# U+2000-U+200A, U+2028, U+2029, U+202F, U+205F, U+3000. Written as a Java regex class.
BLANK_CHARS = (
    r"\x{09}-\x{0D}\x{1C}-\x{1F}\x{20}\x{85}\x{A0}\x{1680}"
    r"\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)
CONTENT_PATTERN = f"[^{BLANK_CHARS}]"


def model_input_text(text: Column, limit: int = MODEL_TEXT_LIMIT) -> Column:
    """The first ``limit`` code points of ``text`` (code points, so surrogate pairs stay whole)."""
    return F.substring(text, 1, limit)


def has_content(text: Column, limit: int = MODEL_TEXT_LIMIT) -> Column:
    """True when the model's view of ``text`` holds a non-white-space character.

    Truncation comes first, so 512 spaces followed by words is blank. Null text is blank.
    """
    return F.coalesce(model_input_text(text, limit).rlike(CONTENT_PATTERN), F.lit(False))


def headline_text(title: Column, description: Column) -> Column:
    """Title, one space, description ('' when null). The space stays when there is none."""
    return F.concat(title, F.lit(" "), F.coalesce(description, F.lit("")))


def url_fingerprint(url: Column) -> Column:
    """Lower-case hex MD5 of the URL's UTF-8 bytes, taken exactly; null hashes as ''."""
    return F.md5(F.coalesce(url, F.lit("")).cast("binary"))


def utc_text(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` of an instant in UTC, whatever the session time zone.

    Counting microseconds from the epoch on a zone-less timestamp keeps the session zone out.
    """
    epoch = F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")
    return F.date_format(F.timestamp_add("MICROSECOND", F.unix_micros(ts), epoch), "yyyy-MM-dd HH:mm:ss")


def shortest_double_text(x: Column) -> Column:
    """A double as the shortest decimal that reads back as the same value, e.g. 0.5, 0.9876, 0.0.

    Spark's cast to string writes the shortest round-trip digits but switches to an exponent
    below 1e-3 and from 1e7; those values are spelled out positionally from an exact decimal.
    """
    s = x.cast("string")
    small = F.regexp_replace(x.try_cast("decimal(38,30)").cast("string"), r"(\.\d*?[0-9])0+$", "$1")
    large = F.regexp_replace(x.try_cast("decimal(38,8)").cast("string"), r"(\.\d*?[0-9])0+$", "$1")
    spelled = F.when(F.abs(x) < 1, small).otherwise(large)
    return F.when(s.contains("E"), F.coalesce(spelled, s)).otherwise(s)
