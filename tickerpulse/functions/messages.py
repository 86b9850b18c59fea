"""Decoding and encoding of JSON message values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def value_text(value: Column) -> Column:
    """Message bytes as text (no validation)."""
    return value.cast("string")


#: A JSON number outside strings, after everything before it: strings are skipped whole.
NUMBER = (
    r'\G((?:[^"0-9-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)(?=[\s,}\]])"
)
END = "end-of-message"


def decode_object(value: Column, schema: T.StructType) -> Column:
    """Parse UTF-8 JSON bytes into a one-element array of ``schema``, every field read as text.

    The text is parsed as the first member of a JSON array whose second is a
    mark, so a second object, or anything else after the first, is noticed.
    The element is NULL unless exactly the object and the mark are found; see
    :func:`is_json_object`. Numbers keep the digits with which they were sent.
    """
    strict = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    name = schema.names[0]
    text = value_text(value)
    # Numbers become texts, which the parser passes on unchanged.
    text = F.when(text.rlike(r'"\s*:\s*-?[0-9]'), F.regexp_replace(text, NUMBER, '$1"$2"')).otherwise(text)
    members = F.from_json(F.concat(F.lit("["), text, F.lit(f',{{"{name}":"{END}"}}]')), T.ArrayType(schema), strict)
    return F.transform(F.array(members), lambda found: F.when((F.size(found) == 2) & (F.get(found, F.lit(1))[name] == END), F.get(found, F.lit(0))))


def is_json_object(value: Column, decoded: Column) -> Column:
    """True when ``value`` is valid UTF-8 text holding exactly one JSON object."""
    text = F.btrim(value_text(value), F.lit(" \t\r\n"))
    return value.isNotNull() & F.is_valid_utf8(text) & decoded.isNotNull() & text.startswith("{") & text.endswith("}")


def integer_text(text: Column) -> Column:
    """Integer of a text holding an optionally signed integer, else NULL."""
    return F.when(text.rlike(r"^-?[0-9]+$"), text.try_cast("int"))


def finite_number(text: Column) -> Column:
    """Double of a numeric text when finite, else NULL (NaN, infinity, junk)."""
    written = text.rlike(r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$")
    number = F.when(written, F.regexp_replace(text, r"\s", "").try_cast("double"))
    return F.when(~F.isnan(number) & (F.abs(number) != F.lit(float("inf"))), number)


def encode_object(*cols: Column | str) -> Column:
    """JSON text of the given columns as one object; NULL fields are omitted."""
    return F.to_json(F.struct(*cols))
