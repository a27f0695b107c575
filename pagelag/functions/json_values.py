"""JSON serialization for responses. Nulls are preserved; bytes, dates, times and decimals become strings."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    IntegralType,
    MapType,
    StringType,
    StructField,
    StructType,
)

_NATIVE_TYPES = (BooleanType, IntegralType, FloatType, DoubleType)


def decode_bytes(value: Column) -> Column:
    """Decode bytes as strict UTF-8, returning null if they are invalid."""
    return F.try_validate_utf8(value.cast("string"))


def to_json_value(value: Column, data_type: DataType) -> Column:
    """Recursively convert values that have no native JSON type to strings.

    Invalid UTF-8 becomes null, except in map keys, where it fails the query because keys cannot be null.
    """
    if isinstance(data_type, _NATIVE_TYPES):
        return value
    if isinstance(data_type, BinaryType | StringType):
        return decode_bytes(value)
    if isinstance(data_type, ArrayType):
        return F.transform(
            value, lambda element: to_json_value(element, data_type.elementType)
        )
    if isinstance(data_type, MapType):
        with_string_keys = F.transform_keys(
            value, lambda key, _: F.validate_utf8(key.cast("string"))
        )
        return F.transform_values(
            with_string_keys,
            lambda _, map_value: to_json_value(map_value, data_type.valueType),
        )
    if isinstance(data_type, StructType):
        # Field names may be duplicated, so access the fields by position.
        positional = value.cast(
            StructType(
                [StructField(f"_{i}", f.dataType) for i, f in enumerate(data_type)]
            )
        )
        fields = (
            to_json_value(positional[f"_{i}"], f.dataType).alias(f.name)
            for i, f in enumerate(data_type)
        )
        return F.when(value.isNotNull(), F.struct(*fields))
    return value.cast("string")


def to_json_object(fields: Iterable[Column]) -> Column:
    """Serialize named columns as a single-line JSON object, including null fields."""
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
