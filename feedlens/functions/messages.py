"""Decoding and encoding of log records.

Records are UTF-8 JSON objects. Decoding is permissive: a value that is not one JSON object
decodes to all-null fields, and a mistyped field (a string or fraction where an int belongs,
an int that overflows) nulls only itself. Both parse steps stay in the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.schemas import ENRICHED_POST, RECORD_COLUMNS, WINDOW_METRIC

END_MARK = "_end"


def value_text(value: Column | str = "value") -> Column:
    """The record value as text (UTF-8)."""
    return F.col(value).cast("string") if isinstance(value, str) else value.cast("string")


def _text_keys(kind: T.DataType) -> set[str]:
    """Names of all string fields in ``kind``, nested ones included."""
    if isinstance(kind, T.ArrayType):
        return _text_keys(kind.elementType)
    fields = kind.fields if isinstance(kind, T.StructType) else []
    return {f.name for f in fields if isinstance(f.dataType, T.StringType)}.union(*(_text_keys(f.dataType) for f in fields))


def _quote_fractions(text: Column, schema: T.StructType) -> Column:
    """``text`` with fractional numbers in string fields quoted, so that 1.50 keeps its digits.

    A name between two plain quotes and before a colon is a key: inside a string, quotes are escaped.
    Few texts have such a number, so a simpler search first tells whether one follows any key but those
    of the number fields.
    """
    names = _text_keys(schema)
    if not names:
        return text
    keys, others = ("|".join(sorted(x)) for x in (names, {f.name for f in schema.fields} - names))
    number = r"-?(?:0|[1-9]\d*)(?:\.\d+(?:[eE][+-]?\d+)?|[eE][+-]?\d+)"
    quoted = F.regexp_replace(text, rf'(?<!\\)("(?:{keys})"\s*:\s*)({number})(?=\s*[,}}])', '$1"$2"')
    other = rf'(?<!"(?:{others})")' if others else ""
    return F.when(text.rlike(rf'"{other}\s*:\s*-?\d+[.eE]'), quoted).otherwise(text)


def parse_object(text: Column, schema: T.StructType) -> Column:
    """``text`` as a struct of ``schema`` if it is exactly one JSON object, else null.

    The text is parsed once, as the first of two array elements: anything before, after or instead
    of one object leaves the array without its end mark in second place. Single quotes and bare or
    quoted NaN are no JSON. A mistyped field nulls only itself.
    """
    pair = T.ArrayType(T.StructType([*schema.fields, T.StructField(END_MARK, T.BooleanType())]))
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    parsed = F.from_json(F.concat(F.lit("["), _quote_fractions(text, schema), F.lit(f',{{"{END_MARK}":true}}]')), pair, strict)
    whole = lambda x: F.when((F.size(x) == 2) & F.get(x, F.lit(1))[END_MARK], F.get(x, F.lit(0)))
    return F.get(F.transform(F.array(parsed), whole), F.lit(0))


def is_json_object(text: Column) -> Column:
    """True when ``text`` is one well-formed JSON object; false for arrays, scalars, broken JSON."""
    return parse_object(text, T.StructType([])).isNotNull()


def decode_fields(
    df: DataFrame, schema: T.StructType, keep_flag: bool = False, fields: Sequence[str] | None = None
) -> DataFrame:
    """Decode ``value`` of an envelope frame into the fields of ``schema`` (or only ``fields``).

    Adds the record columns topic_name, partition, offset and ingest_ts (the record time).
    With ``keep_flag`` a boolean column ``is_object`` tells whether the value was one JSON object.

    The parse sits inside a one-row generator, so later filters on decoded fields cannot be
    pushed below it and re-parse the text once per tested field; each value is parsed once.
    Asking for fewer ``fields`` lets the parser skip the rest.
    """
    wanted = T.StructType([f for f in schema.fields if fields is None or f.name in fields])
    tmp = df.select(
        F.col("topic").alias("topic_name"),
        F.col("partition"),
        F.col("offset"),
        F.col("timestamp").alias("ingest_ts"),
        F.inline(F.array(F.struct(parse_object(value_text("value"), wanted).alias("d")))),
    )
    flag = [F.col("d").isNotNull().alias("is_object")] if keep_flag else []
    return tmp.select(*RECORD_COLUMNS, *[F.col("d")[f.name].alias(f.name) for f in wanted.fields], *flag)


def decode_posts(df: DataFrame, keep_flag: bool = False, fields: Sequence[str] | None = None) -> DataFrame:
    """Decode post records (raw or enriched) into the fourteen post fields (or ``fields``)."""
    return decode_fields(df, ENRICHED_POST, keep_flag, fields)


def decode_metrics(df: DataFrame, keep_flag: bool = False) -> DataFrame:
    """Decode window-metric records into the six metric fields."""
    return decode_fields(df, WINDOW_METRIC, keep_flag)


def encode_json(cols: Sequence[str], keep_nulls: bool) -> Column:
    """One JSON object of ``cols``; null fields are written as null or left out."""
    options = {"ignoreNullFields": "false" if keep_nulls else "true"}
    return F.to_json(F.struct(*[F.col(c) for c in cols]), options)
