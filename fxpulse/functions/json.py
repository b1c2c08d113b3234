"""JSON typing on Spark variants.

``try_parse_json`` keeps the JSON type of every value, which ``from_json``
loses (it turns the number 12 and the text "12" into the same string).
Python writers emit the bare tokens NaN, Infinity and -Infinity, which the
variant parser rejects; a text that fails to parse is parsed again with those
tokens read as an out-of-range number, so they still type as numbers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A bare NaN/Infinity token in value position (after ':', ',' or '[').
NON_FINITE_TOKEN = r"(?<lead>[:,\[]\s*)(?<sign>-?)(?:NaN|Infinity)(?=\s*[,}\]])"

NUMBER_TYPE = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


#: A quoted string, or text up to the next one (or a stray quote).
STRING_OR_REST = r'(?s)"(?:[^"\\]++|\\.)*+"|[^"]++|"'


def parse_json_relaxed(text: Column) -> Column:
    """Variant of ``text``, or null when it is not JSON even with NaN tokens.
    Strings keep what they hold, also if it looks like such a token."""
    pieces = F.regexp_extract_all(text, F.lit(STRING_OR_REST), F.lit(0))
    relax = lambda x: F.when(x.startswith('"'), x).otherwise(F.regexp_replace(x, NON_FINITE_TOKEN, "${lead}${sign}1e999"))
    return F.coalesce(F.try_parse_json(text), F.try_parse_json(F.array_join(F.transform(pieces, relax), "")))


def needed_relaxing(text: Column) -> Column:
    """True when ``text`` parses only after NaN/Infinity tokens are read."""
    return F.try_parse_json(text).isNull()


def json_type(value: Column) -> Column:
    """Upper-case JSON type name of a variant: OBJECT<...>, ARRAY<...>, STRING,
    BIGINT, DECIMAL(p,s), DOUBLE, BOOLEAN, VOID for JSON null; null if absent."""
    return F.schema_of_variant(value)


def field(doc: Column, name: str) -> Column:
    """A top-level field of a JSON object as a variant (null when absent)."""
    return F.try_variant_get(doc, f"$.{name}", "variant")


def is_object(value: Column) -> Column:
    return F.coalesce(json_type(value).startswith("OBJECT"), F.lit(False))


def is_json_null(value: Column) -> Column:
    return F.coalesce(F.is_variant_null(value), F.lit(False))


def is_absent_or_null(value: Column) -> Column:
    return value.isNull() | is_json_null(value)


def is_number(value: Column) -> Column:
    return F.coalesce(json_type(value).rlike(NUMBER_TYPE), F.lit(False))


def is_string(value: Column) -> Column:
    return F.coalesce(json_type(value) == F.lit("STRING"), F.lit(False))


def as_text(value: Column) -> Column:
    """A string or number variant as text (numbers in their JSON spelling)."""
    return F.try_variant_get(value, "$", "string")
