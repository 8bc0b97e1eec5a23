"""Struct types that gain fields: the wider type of two, and values in that type.

Fields are matched by name, whatever their case, at any depth within structs, arrays and map values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructField, StructType


def widened(stored: DataType, new: DataType) -> DataType:
    """``stored`` with the fields that only ``new`` has added at the end of their structs; other types stay."""
    if isinstance(stored, StructType) and isinstance(new, StructType):
        added = {f.name.lower(): f for f in new.fields}
        fields = []
        for f in stored.fields:
            other = added.pop(f.name.lower(), None)
            fields.append(StructField(f.name, widened(f.dataType, other.dataType) if other else f.dataType, True, f.metadata))
        return StructType(fields + [StructField(f.name, f.dataType, True) for f in added.values()])
    if isinstance(stored, ArrayType) and isinstance(new, ArrayType):
        return ArrayType(widened(stored.elementType, new.elementType), True)
    if isinstance(stored, MapType) and isinstance(new, MapType):
        return MapType(stored.keyType, widened(stored.valueType, new.valueType), True)
    return stored


def has_struct(kind: DataType) -> bool:
    """Whether a type holds a struct at any depth."""
    if isinstance(kind, ArrayType):
        return has_struct(kind.elementType)
    return isinstance(kind, StructType) or isinstance(kind, MapType) and has_struct(kind.valueType)


def conformed(value: Column, have: DataType, want: DataType) -> Column:
    """A value of type ``have`` as ``want``: fields that it lacks are NULL, a NULL struct stays NULL."""
    if not has_struct(want) or type(have) is not type(want):
        return value.cast(want)
    if isinstance(want, StructType):
        held = {f.name.lower(): f for f in have.fields}
        fields = []
        for f in want.fields:
            own = held.get(f.name.lower())
            field = conformed(value.getField(own.name), own.dataType, f.dataType) if own else F.lit(None).cast(f.dataType)
            fields.append(field.alias(f.name))
        return F.when(value.isNotNull(), F.struct(*fields))
    if isinstance(want, ArrayType):
        return F.transform(value, lambda item: conformed(item, have.elementType, want.elementType))
    return F.transform_values(value, lambda _, item: conformed(item, have.valueType, want.valueType))
