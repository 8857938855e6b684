"""JSON columns: object checks, keys and typed lookups.

Payloads are stored as JSON text.  ``json_object_keys`` is null for anything
that is not a JSON object, which gives a cheap object test.  Typed lookups go
through Spark's VARIANT type: the text is parsed once and
``schema_of_variant`` tells a JSON string from a number, object or null.
``from_json`` to ``map<string,string>`` keeps keys whose value is null and
renders nested values as JSON text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STRING_MAP = "map<string,string>"


def json_path(key: str) -> str:
    """A JSON path addressing one top-level key, quoted."""
    escaped = key.replace("\\", "\\\\").replace("'", "\\'")
    return f"$['{escaped}']"


def is_json_object(c: Column) -> Column:
    """True when the whole text is one JSON object (false for null, for
    anything else and for an object with text after it).

    The JSON functions stop at the end of the first value.  Text after it
    shows when the text stands inside an array, which then has no length or
    another one, or inside an object, which then has no keys or more."""
    alone = (F.json_array_length(F.concat(F.lit("["), c, F.lit("]"))) == 1) & (
        F.size(F.json_object_keys(F.concat(F.lit('{"v":'), c, F.lit("}")))) == 1
    )
    return F.coalesce(F.json_object_keys(c).isNotNull() & alone, F.lit(False))


def object_keys(c: Column) -> Column:
    """Top-level keys of a JSON object, in document order; null otherwise."""
    return F.json_object_keys(c)


def as_map(c: Column) -> Column:
    """Object as map<string,string>; null unless the text is a JSON object."""
    return F.when(is_json_object(c), F.from_json(c, STRING_MAP))


def variant_of(c: Column) -> Column:
    """The text parsed as a VARIANT (null when invalid)."""
    return F.try_parse_json(c)


def value_kind(v: Column, key: str) -> Column:
    """Type name of a top-level value of a VARIANT object (STRING, BIGINT,
    OBJECT<...>, ARRAY<...>, VOID for JSON null); null when the key is absent."""
    return F.schema_of_variant(F.try_variant_get(v, json_path(key), "variant"))


def string_value(v: Column, key: str) -> Column:
    """The value of ``key`` when it is a JSON string, else null."""
    return F.when(value_kind(v, key) == F.lit("STRING"), F.try_variant_get(v, json_path(key), "string"))


def value_text(v: Column, key: str) -> Column:
    """The value of ``key`` as text (JSON text for objects and arrays)."""
    return F.try_variant_get(v, json_path(key), "string")


def has_content(v: Column, key: str) -> Column:
    """Key present with a value that is not null, '' or {}."""
    kind = value_kind(v, key)
    text = F.try_variant_get(v, json_path(key), "string")
    return F.coalesce(
        kind.isNotNull()
        & (kind != F.lit("VOID"))
        & ~((kind == F.lit("STRING")) & (text == F.lit("")))
        & (kind != F.lit("OBJECT<>")),
        F.lit(False),
    )
