"""Schemas written as ``name TYPE`` lists, built without a running session."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TYPES: dict[str, DataType] = {
    "STRING": StringType(),
    "INT": IntegerType(),
    "BIGINT": LongType(),
    "BINARY": BinaryType(),
    "BOOLEAN": BooleanType(),
    "TIMESTAMP": TimestampType(),
    "ARRAY<STRING>": ArrayType(StringType()),
}


def flat_schema(columns: str) -> StructType:
    """``"id INT, name STRING"`` as a StructType; types are the flat ones listed above."""
    fields = []
    for column in columns.split(","):
        name, type_name = column.split()
        fields.append(StructField(name, _TYPES[type_name.upper()]))
    return StructType(fields)
