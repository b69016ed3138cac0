"""Strict JSON reading and writing with built-in expressions.

Text is parsed once into Spark's VARIANT type.  Each field is then taken only
when its JSON type fits: a number where text is expected, or text where a
number is expected, reads as null instead of being coerced.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from storebridge.functions.text import strip_ws

# The four characters JSON allows between tokens: space, tab, line feed, carriage return.
JSON_WHITE_SPACE = " \t\n\r"

_NUMERIC = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(.*\))$"


def parse_strict(text: Column) -> Column:
    """VARIANT of ``text`` when it is one complete JSON value, else null.

    Raw control characters inside strings and duplicate keys make the text
    malformed.  The parser stops after the first value, so the text is read once
    as the only element of an array and once as a member of an object: whatever
    follows the value (``{"a":1} junk``, ``{"a":1}}``, a second value) breaks one of them.
    """
    listed = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))), "$", "array<variant>")
    member = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    return F.when(F.size(listed) == 1, F.variant_get(member, "$.v", "variant"))


def is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def _field(v: Column, key: str) -> Column:
    return F.variant_get(v, f"$.{key}", "variant")


def _json_type(v: Column, key: str) -> Column:
    return F.schema_of_variant(_field(v, key))


def text_field(v: Column, key: str) -> Column:
    """A JSON string member as text; any other JSON type gives null."""
    return F.when(_json_type(v, key) == "STRING", F.try_variant_get(v, f"$.{key}", "string"))


def number_field(v: Column, key: str, spark_type: str) -> Column:
    """A JSON number member cast to ``spark_type``; any other JSON type gives null."""
    return F.when(_json_type(v, key).rlike(_NUMERIC), F.try_variant_get(v, f"$.{key}", spark_type))


def any_field(v: Column, key: str, spark_type: str) -> Column:
    """A member cast to ``spark_type`` whatever its JSON type (null when it does not cast)."""
    return F.try_variant_get(v, f"$.{key}", spark_type)


def clean_text(c: Column) -> Column:
    """Trim white space; an empty result becomes null."""
    return F.nullif(strip_ws(c), F.lit(""))


def to_json_keep_nulls(struct: Column) -> Column:
    """Serialise a struct to JSON text, writing null members as JSON null.

    Quotes, backslashes and control characters are escaped; other Unicode is
    written as is.
    """
    return F.to_json(struct, {"ignoreNullFields": "false"})


__all__ = ["JSON_WHITE_SPACE", "parse_strict", "is_object", "text_field", "number_field", "any_field",
           "clean_text", "to_json_keep_nulls"]
