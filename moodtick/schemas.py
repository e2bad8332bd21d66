"""Fixed schemas written as flat ``name type`` lists, usable before a session exists."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TYPES: dict[str, DataType] = {
    "string": StringType(),
    "timestamp": TimestampType(),
    "bigint": LongType(),
    "double": DoubleType(),
    "int": IntegerType(),
    "boolean": BooleanType(),
}


def flat_schema(ddl: str) -> StructType:
    """``"a string, b bigint"`` as a nullable StructType (flat types only)."""
    fields = []
    for part in ddl.split(","):
        name, type_name = part.split()
        fields.append(StructField(name, _TYPES[type_name.lower()], True))
    return StructType(fields)
