"""Type tests on parsed JSON (``VARIANT``) values, as column expressions.

``try_parse_json`` keeps every JSON type, so the checks below can tell a number from a numeric
string, which a typed ``from_json`` would silently convert.  An absent key gives SQL NULL; a JSON
null gives a variant whose type is ``VOID``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def vget(v: Column, path: str, target: str = "variant") -> Column:
    return F.try_variant_get(v, path, target)


def vtype(x: Column) -> Column:
    return F.schema_of_variant(x)


def is_present(x: Column) -> Column:
    return x.isNotNull()


def is_json_null(x: Column) -> Column:
    return x.isNotNull() & (vtype(x) == "VOID")


def is_object(x: Column) -> Column:
    return F.coalesce(vtype(x).startswith("OBJECT"), F.lit(False))


def is_array(x: Column) -> Column:
    return F.coalesce(vtype(x).startswith("ARRAY"), F.lit(False))


def is_string(x: Column) -> Column:
    return F.coalesce(vtype(x) == "STRING", F.lit(False))


def is_number(x: Column) -> Column:
    t = vtype(x)
    return F.coalesce(t.isin("BIGINT", "DOUBLE", "FLOAT") | t.startswith("DECIMAL"), F.lit(False))


def as_double(x: Column) -> Column:
    return F.try_variant_get(x, "$", "double")


def is_integer(x: Column) -> Column:
    """An integral JSON number (5 and 5.0 both count, as in JSON Schema)."""
    d = as_double(x)
    return is_number(x) & F.coalesce(d == F.floor(d), F.lit(False))


def as_long(x: Column) -> Column:
    return F.when(is_integer(x), F.try_variant_get(x, "$", "decimal(38,0)").cast("long"))


def as_map(x: Column) -> Column:
    return F.when(is_object(x), F.try_variant_get(x, "$", "map<string,variant>"))


def as_array(x: Column) -> Column:
    return F.when(is_array(x), F.try_variant_get(x, "$", "array<variant>"))


def as_text(x: Column) -> Column:
    return F.when(is_string(x), F.try_variant_get(x, "$", "string"))
