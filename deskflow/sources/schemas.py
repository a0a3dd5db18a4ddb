"""Explicit schemas built without a Spark session, so modules can declare them at import."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import types as T

_SIMPLE = {
    "string": T.StringType(),
    "boolean": T.BooleanType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "array<string>": T.ArrayType(T.StringType()),
}


def struct(fields: Iterable[tuple[str, str]]) -> T.StructType:
    """A nullable StructType from (name, type name) pairs."""
    return T.StructType([T.StructField(n, _SIMPLE[t], True) for n, t in fields])
