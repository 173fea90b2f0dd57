"""Strict JSON parsing: standard syntax only, with no type coercion.

``from_json`` ignores trailing text, coerces any value to a string, and reports type mismatches the
same way as syntax errors. Input is therefore parsed as variants, which preserve JSON types.

Long input that fails to parse is retried with its oversized parts replaced.
Objects with duplicate keys are rejected.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    explode,
    lit,
    octet_length,
    schema_of_variant,
    struct,
    transform,
    trim,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from tallywake.functions.oversized_json import STRING_CHUNKS_KEY, fit_to_parser_limits

_END_SENTINEL = secrets.randbits(63)
_MIN_OVERSIZED_LENGTH = 1_000


def with_json_object(
    df: DataFrame, name: str, text: Column, schema_ddl: str
) -> DataFrame:
    """Parse ``text`` into the struct column ``name``; null unless it is exactly one JSON object.

    ``schema_ddl`` declares the struct, e.g. ``"id bigint, page struct<path: string>"``. It may use
    ``string``, ``bigint`` (a number without fraction or exponent), ``variant`` (any value), structs
    and arrays. Keys are case-sensitive. Missing values and type mismatches become null.
    """
    schema = StructType.fromDDL(schema_ddl)
    trimmed = trim(text, lit(" \t\r\n"))
    may_be_oversized = (
        (octet_length(text) > _MIN_OVERSIZED_LENGTH)
        & trimmed.startswith("{")
        & trimmed.endswith("}")
    )
    wrapped = coalesce(
        _wrap_with_sentinel(text),
        when(may_be_oversized, _wrap_with_sentinel(fit_to_parser_limits(text))),
    )
    is_single_value = try_variant_get(name, "$[1]", "bigint") == _END_SENTINEL
    untyped = try_variant_get(name, "$[0]", _with_variant_leaves(schema).simpleString())
    return (
        df.withColumn(name, wrapped).withColumn(name, when(is_single_value, untyped))
        # explode blocks predicate pushdown, which would reparse the JSON for every filter.
        .withColumn(name, explode(array(_cast_variant_leaves(col(name), schema))))
    )


def may_have_key(text: Column, key: str) -> Column:
    """Cheaply prefilter for JSON containing ``key`` (a plain word), with no false negatives."""
    return text.contains(f'"{key}"') | text.contains("\\u")


def _wrap_with_sentinel(text: Column) -> Column:
    """Parse ``[text, sentinel]`` to detect trailing content, which the parser otherwise ignores.

    The sentinel is random, so it is the second element only if nothing follows the first value.
    """
    return try_parse_json(concat(lit("["), text, lit(f",{_END_SENTINEL}]")))


def _with_variant_leaves(data_type: DataType) -> DataType:
    if isinstance(data_type, StructType):
        return StructType(
            [StructField(f.name, _with_variant_leaves(f.dataType)) for f in data_type]
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(_with_variant_leaves(data_type.elementType))
    return VariantType()


def _cast_variant_leaves(value: Column, data_type: DataType) -> Column:
    """Cast a value with variant leaves to ``data_type``, using null for JSON type mismatches."""
    if data_type == _with_variant_leaves(data_type):
        return value
    if isinstance(data_type, StructType):
        fields = (
            _cast_variant_leaves(value[f.name], f.dataType).alias(f.name)
            for f in data_type
        )
        return when(value.isNotNull(), struct(*fields))
    if isinstance(data_type, ArrayType):
        return transform(
            value, lambda element: _cast_variant_leaves(element, data_type.elementType)
        )
    if data_type not in (StringType(), LongType()):
        raise ValueError(f"JSON values cannot be read as {data_type.simpleString()}")
    strict_cast = when(
        schema_of_variant(value) == data_type.simpleString().upper(),
        value.try_cast(data_type),
    )
    if data_type == LongType():
        return strict_cast
    chunks = try_variant_get(value, f"$.{STRING_CHUNKS_KEY}", "array<string>")
    return strict_cast.otherwise(array_join(chunks, ""))
