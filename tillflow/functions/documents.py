"""Parse and serialize JSON objects without losing numeric precision."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat,
    concat_ws,
    create_map,
    explode,
    from_json,
    get,
    is_variant_null,
    lit,
    map_entries,
    map_filter,
    regexp_count,
    replace,
    size,
    sort_array,
    struct,
    to_json,
    to_variant_object,
    transform,
    transform_values,
    try_parse_json,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    MapType,
    StructType,
    VariantType,
)

from tillflow.functions.numbers import try_cast_strict
from tillflow.schemas import ROW_IMAGE, TEXT, TEXT_FIELDS, build_schema

JSON_WRITE_OPTIONS = {
    "ignoreNullFields": "true",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}
_STRICT_READ_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "mismatch",
}
_SENTINEL_FIELD = "_seal"


def prevent_inlining(value: Column) -> Column:
    """Wrap `value` in a generator so downstream filters reuse the result instead of recomputing it."""
    return explode(array(value))


def parse_json_object(text: Column, schema: StructType | MapType) -> Column:
    """Parse a JSON string with `schema`, returning null unless it is exactly one JSON object.

    Field names are case-sensitive. A type mismatch sets only the affected field to null.
    """

    # from_json is fast, but one type mismatch can also null out neighbouring fields. Those few rows
    # fall back to the slower variant parser, which casts each field independently.
    def payload_or_fallback(result: Column) -> Column:
        is_valid = result["mismatch"].isNull() & _has_valid_sentinels(
            result["parts"], text
        )
        return when(is_valid, _extract_payload(result["parts"], schema)).otherwise(
            _parse_leniently(text, schema)
        )

    read_schema = build_schema(_envelope_schema(schema), mismatch=TEXT)
    parsed = _bind_once(
        from_json(_wrap_with_sentinels(text), read_schema, _STRICT_READ_OPTIONS),
        payload_or_fallback,
    )
    return when(text.rlike(r"^[ \t\r\n]*\{"), parsed)


def to_untyped_schema(schema: StructType) -> StructType:
    """Return a read schema for a flat record that accepts both quoted and unquoted numbers."""
    return build_schema(
        **{
            f.name: VariantType() if isinstance(f.dataType, DecimalType) else TEXT
            for f in schema
        }
    )


def cast_field(parsed: Column, name: str, data_type: DataType = TEXT) -> Column:
    """Cast a field of a row image or untyped record to `data_type`; null if missing or invalid."""
    return try_cast_strict(parsed[name].cast("string"), data_type)


def cast_fields(parsed: Column, schema: StructType) -> list[Column]:
    """Extract one typed column per field of `schema` from a row image or untyped record."""
    return [
        cast_field(parsed, field.name, field.dataType).alias(field.name)
        for field in schema
    ]


def parse_row_image(text: Column) -> Column:
    """Parse a JSON object into a map of its non-null fields; empty if the input is not an object."""
    non_null = map_filter(
        parse_json_object(text, ROW_IMAGE),
        lambda _, value: value.isNotNull() & ~is_variant_null(value),
    )
    return coalesce(non_null, create_map().cast(ROW_IMAGE))


def to_string_map(image: Column) -> Column:
    """Cast a row image's values to unquoted strings, preserving the digits of numbers."""
    return image.cast(TEXT_FIELDS)


def format_row_image(image: Column) -> Column:
    """Format a row image for comparison as `name=value` pairs, sorted by name and joined by `|`."""
    entries = sort_array(map_entries(to_string_map(image)))
    return array_join(
        transform(entries, lambda entry: concat_ws("=", entry.key, entry.value)), "|"
    )


def replace_nested_field(
    text: Column, parent: str, name: str, old: str, new: str
) -> Column:
    """Set `parent.name` to `new` in the JSON object `text`. Assumes its current value is `old`."""

    def update_field(nested: Column) -> Column:
        value = lit(new).cast("variant")
        fields = transform_values(
            nested.try_cast(ROW_IMAGE), lambda k, v: when(k == name, value).otherwise(v)
        )
        return to_variant_object(fields)

    updated = transform_values(
        _parse_leniently(text, ROW_IMAGE),
        lambda k, v: when(k == parent, update_field(v)).otherwise(v),
    )
    # String replacement is safe if the field name occurs once and no Unicode escape could encode a duplicate.
    old_pair, new_pair = (lit(f'"{name}":"{value}"') for value in (old, new))
    can_replace = text.contains(old_pair) & (
        regexp_count(text, lit(rf"\Q{name}\E|\\u")) == 1
    )
    return when(can_replace, replace(text, old_pair, new_pair)).otherwise(
        to_json(updated)
    )


def encode_json(*columns: Column | str) -> Column:
    """Serialize columns as a JSON object, with nulls omitted and microsecond-precision timestamps."""
    return to_json(struct(*columns), JSON_WRITE_OPTIONS)


def _wrap_with_sentinels(text: Column) -> Column:
    """Wrap the input in a JSON array between two sentinels containing its hash.

    Spark's parsers ignore trailing content after a complete value. Inside the array, such content causes a
    parse error, an extra element or early termination. Input cannot forge a sentinel without containing its own hash.
    """
    sentinel = concat(lit(f'{{"{_SENTINEL_FIELD}":"'), _sentinel_hash(text), lit('"}'))
    return concat(
        lit('{"parts":['), sentinel, lit(","), text, lit(","), sentinel, lit("]}")
    )


def _sentinel_hash(text: Column) -> Column:
    return xxhash64(text).cast("string")


def _envelope_schema(schema: StructType | MapType) -> StructType:
    return build_schema(
        parts=ArrayType(
            schema
            if isinstance(schema, MapType)
            else build_schema(schema, **{_SENTINEL_FIELD: TEXT})
        )
    )


def _has_valid_sentinels(parts: Column, text: Column) -> Column:
    first, last = (
        get(parts, index)[_SENTINEL_FIELD].cast("string") for index in (0, 2)
    )
    return (size(parts) == 3) & (first == _sentinel_hash(text)) & (last == first)


def _extract_payload(parts: Column, schema: StructType | MapType) -> Column:
    return (
        get(parts, 1)
        if isinstance(schema, MapType)
        else get(parts, 1).dropFields(_SENTINEL_FIELD)
    )


def _parse_leniently(text: Column, schema: StructType | MapType) -> Column:
    parts = try_parse_json(_wrap_with_sentinels(text)).try_cast(
        _envelope_schema(schema)
    )["parts"]
    return _bind_once(
        parts,
        lambda parsed: when(
            _has_valid_sentinels(parsed, text), _extract_payload(parsed, schema)
        ),
    )


def _bind_once(value: Column, function: Callable[[Column], Column]) -> Column:
    """Return `function(value)`, evaluating `value` once regardless of how often it is referenced."""
    return transform(array(value), function)[0]
