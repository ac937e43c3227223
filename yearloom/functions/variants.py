"""JSON parsing that tolerates schema drift.

A value is parsed into Spark's ``VARIANT`` type and then split: fields declared in the schema become
typed fields, and every struct gains an ``undeclared`` field holding the rest of its object. Merging
the two restores the original value, including any changes made to the typed fields.
Schemas may contain structs, arrays, strings, booleans and numbers.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    create_map,
    flatten,
    forall,
    is_valid_utf8,
    is_variant_null,
    lit,
    map_entries,
    map_filter,
    map_zip_with,
    md5,
    parse_json,
    regexp_extract,
    schema_of_variant,
    size,
    struct,
    to_variant_object,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    FractionalType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from yearloom.functions.columns import let

UNDECLARED = "undeclared"

_MEMBERS = "map<string, variant>"
_ELEMENTS = "array<variant>"

# Patterns for the ``schema_of_variant`` results accepted for each declared type.
_JSON_KINDS = {
    StringType: "STRING",
    BooleanType: "BOOLEAN",
    IntegralType: r"BIGINT|DECIMAL\([0-9]+,0\)",
    FractionalType: "BIGINT|DECIMAL.*|DOUBLE",
}


def parse_object(text: Column) -> Column:
    """Parse text as a variant; return null unless it is one JSON object with no duplicate keys."""
    # Spark's parser stops after the first value. To detect trailing content, wrap the text in an
    # array with a sentinel it cannot contain, and check that the sentinel is the second element.
    sentinel = md5(text)
    wrapped = try_parse_json(concat(lit("["), text, lit(',"'), sentinel, lit('"]')))

    def extract_single_value(values: Column) -> Column:
        is_single_value = try_variant_get(values, "$[1]", "string") == sentinel
        return when(is_single_value, try_variant_get(values, "$[0]", "variant"))

    return when(
        text.rlike(r"\A\s*+\{") & is_valid_utf8(text),
        let(wrapped, extract_single_value),
    )


def conforms_to_schema(value: Column, schema: DataType) -> Column:
    """Check whether every declared field of a variant is missing, null or of its declared type.

    Types are not coerced: "7" is not a number, 7 is not a string, and 7.5 is not an integer.
    """
    if isinstance(schema, StructType):

        def members_conform(members: Column) -> Column:
            checks = (
                conforms_to_schema(member, field.dataType)
                for field, member in _iter_declared_fields(members, schema)
            )
            return reduce(Column.__and__, checks, members.isNotNull())

        matches = let(value.try_cast(_MEMBERS), members_conform)
    elif isinstance(schema, ArrayType):
        matches = forall(
            value.try_cast(_ELEMENTS),
            lambda item: conforms_to_schema(item, schema.elementType),
        )
    else:
        pattern = next(
            (
                pattern
                for spark_type, pattern in _JSON_KINDS.items()
                if isinstance(schema, spark_type)
            ),
            None,
        )
        if pattern is None:
            raise ValueError(f"JSON has no values of the type {schema.simpleString()}")
        type_matches = schema_of_variant(value).rlike(rf"\A(?:{pattern})\z")
        matches = type_matches & value.try_cast(schema).isNotNull()
    return value.isNull() | is_variant_null(value) | coalesce(matches, lit(False))


def split(value: Column, schema: DataType) -> Column:
    """Convert a variant that passes :func:`conforms_to_schema` to a typed value.

    Each struct's ``undeclared`` field holds its extra fields, or null if empty. Declared fields
    that are explicitly null are stored there too, to distinguish them from missing fields.
    """
    if isinstance(schema, ArrayType):
        return transform(
            value.try_cast(_ELEMENTS), lambda item: split(item, schema.elementType)
        )
    if not isinstance(schema, StructType):
        return value.try_cast(schema)
    if UNDECLARED in map(str.lower, schema.names):
        raise ValueError(f"a declared field may not be named {UNDECLARED}")

    def build_struct(members: Column) -> Column:
        typed = (
            split(member, f.dataType).alias(f.name)
            for f, member in _iter_declared_fields(members, schema)
        )
        remaining = map_filter(
            members, lambda key, member: ~key.isin(schema.names) | _is_null(member)
        )
        undeclared = let(
            remaining, lambda fields: when(size(fields) > 0, to_variant_object(fields))
        )
        return when(members.isNotNull(), struct(*typed, undeclared.alias(UNDECLARED)))

    return let(value.try_cast(_MEMBERS), build_struct)


def restore_variant(typed: Column, schema: DataType) -> Column:
    """Convert a typed value from :func:`split` back to a variant, preserving null."""
    if isinstance(schema, ArrayType):
        items = transform(typed, lambda item: restore_variant(item, schema.elementType))
        return to_variant_object(items)
    if not isinstance(schema, StructType):
        return typed.cast("variant")
    pairs = (
        (lit(field.name), restore_variant(typed[field.name], field.dataType))
        for field in schema
    )
    declared = create_map(*(part for pair in pairs for part in pair)).cast(_MEMBERS)
    merged = map_zip_with(
        declared,
        _undeclared_members(typed),
        lambda _, left, right: coalesce(left, right),
    )
    present = map_filter(merged, lambda _, member: member.isNotNull())
    return when(typed.isNotNull(), to_variant_object(present))


def undeclared_fields(typed: Column, schema: DataType, prefix: str = "") -> Column:
    """List the dotted ``field`` path and JSON ``type`` of a split value's undeclared fields."""
    empty_array = array().cast("array<struct<field: string, type: string>>")
    if isinstance(schema, ArrayType):
        per_item = transform(
            typed, lambda item: undeclared_fields(item, schema.elementType, prefix)
        )
        return coalesce(flatten(per_item), empty_array)
    if not isinstance(schema, StructType):
        return empty_array

    def describe_field(entry: Column) -> Column:
        json_type = regexp_extract(schema_of_variant(entry["value"]), r"\A\w+", 0)
        return struct(
            concat(lit(prefix), entry["key"]).alias("field"), json_type.alias("type")
        )

    top_level = map_entries(
        map_filter(_undeclared_members(typed), lambda key, _: ~key.isin(schema.names))
    )
    nested = (
        undeclared_fields(typed[f.name], f.dataType, f"{prefix}{f.name}.")
        for f in schema
    )
    return concat(transform(top_level, describe_field), *nested)


def _iter_declared_fields(
    members: Column, schema: StructType
) -> Iterator[tuple[StructField, Column]]:
    return ((field, try_element_at(members, lit(field.name))) for field in schema)


def _is_null(member: Column) -> Column:
    return member.isNull() | is_variant_null(member)


def _undeclared_members(typed: Column) -> Column:
    return coalesce(typed[UNDECLARED], parse_json(lit("{}"))).cast(_MEMBERS)
