"""Decoding JSON payloads through Spark's VARIANT type.

VARIANT keeps the JSON value type, so a quoted ``"7"`` and a bare ``7`` can both
be read as integers while ``7.5`` or ``true`` are rejected.  (A plain
``try_variant_get(v, path, 'bigint')`` would silently truncate ``7.5`` to 7
and turn ``true`` into 1, which is why integers are checked on their text.)
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_TEXT = r"^-?[0-9]+\z"


def parse(payload: Column | str) -> Column:
    """VARIANT of a JSON text; NULL when the text is not valid JSON."""
    col = F.col(payload) if isinstance(payload, str) else payload
    return F.try_parse_json(col)


def parse_once(payload: Column | str) -> Column:
    """``parse`` for a ``select``, giving one row for each payload.

    Spark moves a filter on parsed fields below a plain column and then parses the text again for every field
    that the filter names. It does not move filters below ``explode``.
    """
    return F.explode(F.array(parse(payload)))


def is_object_text(payload: Column | str) -> Column:
    """True when the (already parsed) text holds a JSON object, not an array or scalar."""
    col = F.col(payload) if isinstance(payload, str) else payload
    return col.rlike(r"^\s*\{")


def field(v: Column, path: str) -> Column:
    """Sub-VARIANT at a JSON path (NULL when absent)."""
    return F.try_variant_get(v, path, "variant")


def type_of(v: Column, path: str) -> Column:
    """VARIANT type name at a path, such as STRING, BIGINT, OBJECT<...> or VOID (JSON null)."""
    return F.schema_of_variant(field(v, path))


def text(v: Column, path: str) -> Column:
    """The value at a path as text: strings unquoted, numbers as written, JSON null as NULL."""
    return F.try_variant_get(v, path, "string")


def string_value(v: Column, path: str) -> Column:
    """The value at a path only when it is a JSON string, else NULL."""
    return F.when(type_of(v, path) == F.lit("STRING"), text(v, path))


def integer(v: Column, path: str) -> Column:
    """A whole number given bare (``7``) or quoted as digits (``"7"``); NULL otherwise.

    Decimals, exponents, booleans and out-of-range values give NULL.
    """
    t = text(v, path)
    return F.when(t.rlike(_INTEGER_TEXT), t.try_cast("bigint"))


def money(v: Column, path: str) -> Column:
    """An amount in yuan, bare or quoted, exact to the cent as decimal(16,2)."""
    t = text(v, path)
    return F.when(t.rlike(r"^-?[0-9]+(\.[0-9]+)?$"), t.try_cast("decimal(16,2)"))


def is_object(v: Column, path: str) -> Column:
    """True when the value at a path is a JSON object (an empty one included)."""
    return F.coalesce(type_of(v, path).startswith("OBJECT"), F.lit(False))


def is_array(v: Column, path: str) -> Column:
    return F.coalesce(type_of(v, path).startswith("ARRAY"), F.lit(False))


def to_text(v: Column) -> Column:
    """Serialise a VARIANT back to JSON text."""
    return F.to_json(v)
