"""Encoded (BSON) sizes as Spark column expressions, derived from a schema.

The published BSON layout: a document or array costs 5 bytes plus its elements; an element costs
1 type byte + its name as a NUL-terminated string + its payload, i.e. ``2 + len(name) + payload``;
array elements are named "0", "1", ...  Payload bytes by type are below.  Sizes are computed from
the values, never by encoding, so they run inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

OBJECT_ID_BYTES = 12
# Fixed payload bytes per Spark type: int32 4, int64 8, double 8, boolean 1, datetime 8, decimal128 16.
_FIXED = {
    T.ByteType: 4, T.ShortType: 4, T.IntegerType: 4, T.LongType: 8, T.FloatType: 8,
    T.DoubleType: 8, T.BooleanType: 1, T.TimestampType: 8, T.TimestampNTZType: 8,
    T.DateType: 8, T.DecimalType: 16,
}


def _utf8_len(name: str) -> int:
    return len(name.encode("utf-8"))


def element_size(name: str, payload: Column) -> Column:
    return F.lit(2 + _utf8_len(name)) + payload


def bson_value_size(c: Column, dtype: T.DataType) -> Column:
    """Payload bytes of a value of ``dtype``; a null value has no payload."""
    for cls, size in _FIXED.items():
        if isinstance(dtype, cls):
            return F.when(c.isNull(), F.lit(0)).otherwise(F.lit(size)).cast("long")
    if isinstance(dtype, T.StringType):
        payload = F.octet_length(c) + 5
    elif isinstance(dtype, T.BinaryType):
        payload = F.length(c) + 5
    elif isinstance(dtype, T.StructType):
        payload = _struct_size(c, dtype)
    elif isinstance(dtype, T.ArrayType):
        payload = _array_size(c, dtype.elementType)
    elif isinstance(dtype, T.MapType):
        payload = _map_size(c, dtype.valueType)
    else:
        raise TypeError(f"no BSON size rule for {dtype.simpleString()}")
    return F.when(c.isNull(), F.lit(0)).otherwise(payload).cast("long")


def _struct_size(c: Column, dtype: T.StructType) -> Column:
    total = F.lit(5).cast("long")
    for f in dtype.fields:
        total = total + element_size(f.name, bson_value_size(c[f.name], f.dataType))
    return total


def _array_size(c: Column, elem: T.DataType) -> Column:
    sizes = F.transform(c, lambda x: bson_value_size(x, elem))
    return (F.lit(5).cast("long") + F.aggregate(sizes, F.lit(0).cast("long"), lambda a, b: a + b)
            + 2 * F.size(c).cast("long") + index_digits_total(F.size(c)))


def _map_size(c: Column, value_type: T.DataType) -> Column:
    entries = F.transform(
        F.map_entries(c),
        lambda e: F.octet_length(e["key"]) + 2 + bson_value_size(e["value"], value_type))
    return F.lit(5).cast("long") + F.aggregate(entries, F.lit(0).cast("long"), lambda a, b: a + b)


def index_digits_total(n: Column) -> Column:
    """Total characters of the array index names "0" .. str(n - 1): sum of len(str(i)) for i < n."""
    n = n.cast("long")
    total = F.least(n, F.lit(10))
    for d in range(2, 12):
        lo = 10 ** (d - 1)
        total = total + F.greatest(F.least(n - lo, F.lit(9 * lo)), F.lit(0)) * d
    return F.greatest(total, F.lit(0)).cast("long")


def bson_document_size(df_schema: T.StructType, columns: list[str] | None = None,
                       with_object_id: bool = True) -> Column:
    """Encoded bytes of a top-level document made of ``columns`` (all by default) in their order,
    led by an ``_id`` ObjectId when ``with_object_id``."""
    names = columns or [f.name for f in df_schema.fields]
    by_name = {f.name: f.dataType for f in df_schema.fields}
    total = F.lit(5).cast("long")
    if with_object_id:
        total = total + element_size("_id", F.lit(OBJECT_ID_BYTES))
    for name in names:
        total = total + element_size(name, bson_value_size(F.col(name), by_name[name]))
    return total.cast("long")


def array_element_overhead(count: Column) -> Column:
    """Bytes an array adds around ``count`` element payloads: its 5-byte frame, a type byte and a
    NUL per element, and the index names."""
    return 5 + 2 * count.cast("long") + index_digits_total(count)
