"""Flat schemas written as ``name TYPE, ...`` text, usable before any
session exists (Spark's own DDL parsing needs a running session)."""

from __future__ import annotations

from pyspark.sql.types import (DataType, DateType, DoubleType, IntegerType, LongType,
                               StringType, StructField, StructType, TimestampType)

TYPES: dict[str, DataType] = {
    "BIGINT": LongType(), "INT": IntegerType(), "STRING": StringType(),
    "DOUBLE": DoubleType(), "DATE": DateType(), "TIMESTAMP": TimestampType(),
}


def schema(text: str, **nested: DataType) -> StructType:
    """``"a BIGINT, b STRING"`` as a StructType; ``nested`` supplies the type
    of any column written with the placeholder type ``NESTED``."""
    fields = []
    for part in text.split(","):
        name, type_name = part.split()
        data_type = nested[name] if type_name == "NESTED" else TYPES[type_name.upper()]
        fields.append(StructField(name, data_type, True))
    return StructType(fields)
