"""Declared schemas: an ordered list of (name, type) becomes a Spark StructType.

Bronze is never inferred.  A spec entry is `(name, type)` or
`(name, type, nullable)`; type names are case-insensitive.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Type names a schema spec may use.
TYPE_NAMES: dict[str, DataType] = {
    "string": StringType(),
    "double": DoubleType(),
    "integer": IntegerType(),
    "int": IntegerType(),
    "long": LongType(),
    "bigint": LongType(),
    "boolean": BooleanType(),
    "timestamp": TimestampType(),
    "date": DateType(),
}


def schema_from_spec(spec: Sequence[tuple]) -> StructType:
    """StructType of a declared spec; an unknown type name raises ValueError."""
    fields = []
    for entry in spec:
        name, type_name = entry[0], entry[1]
        nullable = entry[2] if len(entry) > 2 else True
        data_type = TYPE_NAMES.get(str(type_name).lower())
        if data_type is None:
            raise ValueError(f"unsupported type {type_name!r} for column {name!r}")
        fields.append(StructField(name, data_type, nullable))
    return StructType(fields)
