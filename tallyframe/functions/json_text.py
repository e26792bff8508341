"""Strict parsing and serialization of JSON objects in string columns.

Spark's JSON functions are lenient: they accept single quotes, ``NaN``, input truncated after the
requested value, and trailing content after the first object. Here, anything other than exactly one
valid JSON object parses to null. Keys are case-sensitive, and duplicate keys take the last value.
"""

import secrets
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    concat,
    element_at,
    format_string,
    from_json,
    get,
    get_json_object,
    lit,
    map_entries,
    map_keys,
    regexp_replace,
    replace,
    reverse,
    schema_of_variant,
    size,
    struct,
    substr,
    to_json,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
    VariantType,
)

from tallyframe.functions.columns import (
    ColumnOrName,
    all_of,
    column,
    bind_once,
    quote_name,
)
from tallyframe.functions.numbers import is_integer_text

JsonPath = Sequence[str | int]

# Keys of the envelope that wraps the input. They are randomized so the input cannot spoof them.
_ENVELOPE, _END, _DAMAGE = (f"_{secrets.token_hex(8)}" for _ in range(3))
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _DAMAGE,
}
_STRING_TOKEN = r'(?s)"((?:[^"\\]++|\\.)*+"?)'
_STRING_TAG = "s"
_NUMBER_TAG = "n"
_UP_TO_NUMBER = r'(?s)\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++)*+)([0-9.eE+-]++)'
_TAGGED_TOKEN = rf'"{_NUMBER_TAG}([^"]*+)"|("){_STRING_TAG}((?:[^"\\]++|\\.)*+")'
# Matches numbers that Spark may have reformatted by converting them to a double.
_MAYBE_REFORMATTED_NUMBER = r"[0-9]\.[0-9]|Infinity"
# Matches the start of a non-string value read as a string. Spark quotes infinite numbers.
_MAYBE_NON_STRING = r'\A(?:[-0-9\[{"]|true|false)'


def to_json_object(members: Mapping[str, ColumnOrName]) -> Column:
    """Serialize columns as a compact JSON object, preserving key order and omitting nulls."""
    record = struct(*[column(value).alias(key) for key, value in members.items()])
    return to_json(record, {"ignoreNullFields": "true"})


def extract_json_values(text: ColumnOrName, paths: Mapping[str, JsonPath]) -> Column:
    """Extract the named paths into a struct of strings; null unless the input is one JSON object.

    A path is a top-level key followed by any nested keys and zero-based array indices. Strings are
    decoded; other values are returned as compact JSON with their original number formatting. JSON
    nulls and missing paths yield null.
    """
    text = column(text)

    def extract_value(path: JsonPath, parsed: Column) -> Column:
        value = (
            parsed[path[0]]
            if len(path) == 1
            else _extract_at_path(text, path, StringType())
        )
        return bind_once(
            value, lambda extracted: _restore_original_text(text, path, extracted)
        )

    def build_struct(parsed: Column) -> Column:
        return struct(
            *[extract_value(path, parsed).alias(name) for name, path in paths.items()]
        )

    top_level_types = {
        path[0]: StringType() for path in paths.values() if len(path) == 1
    }
    return _parse_single_object(text, _build_struct_type(top_level_types), build_struct)


def parse_json_struct(text: ColumnOrName, schema: StructType) -> Column:
    """Parse a JSON object using ``schema``; null for an invalid object or a type mismatch.

    Missing keys become null and extra keys are ignored. String fields accept only JSON strings, and
    integer fields only numbers without a fraction or exponent. Arrays and structs may be nested to
    any depth, but their leaf types must be numeric or boolean.
    """
    text = column(text)
    string_keys = [
        field.name for field in schema if isinstance(field.dataType, StringType)
    ]
    if not all(
        field.name in string_keys or _is_type_enforced(field.dataType)
        for field in schema
    ):
        raise ValueError(
            "only numbers and truth values can be nested, and texts at the top"
        )

    def is_string_or_null(key: str, value: Column) -> Column:
        return (
            value.isNull() | ~value.rlike(_MAYBE_NON_STRING) | _is_string(text, [key])
        )

    def validate_record(parsed: Column) -> Column:
        is_valid = all_of(is_string_or_null(key, parsed[key]) for key in string_keys)
        return when(is_valid, parsed.dropFields(quote_name(_END)))

    field_types = {field.name: field.dataType for field in schema}
    return _parse_single_object(text, _build_struct_type(field_types), validate_record)


def is_json_object(text: ColumnOrName) -> Column:
    """Check whether the input is exactly one valid JSON object; false for null."""
    return _parse_single_object(
        column(text), _build_struct_type({}), lambda parsed: parsed
    ).isNotNull()


def json_members(text: ColumnOrName) -> Column:
    """Return the object's members as an array, for :func:`member_key` and :func:`member_kind`."""
    map_type = MapType(StringType(), StringType())
    return _parse_single_object(_tag_strings(text), map_type, _deduplicate_map_entries)


def member_key(member: ColumnOrName) -> Column:
    """Return the key of a :func:`json_members` entry."""
    return _strip_tag(column(member)["key"])


def member_kind(member: ColumnOrName) -> Column:
    """Return the type name of a member's value, or null for a JSON null.

    The name is ``string``, ``integer``, ``double``, ``boolean``, ``array`` or ``struct``.
    """
    value = column(member)["value"]
    return (
        when(value.startswith(_STRING_TAG), "string")
        .when(value.startswith("["), "array")
        .when(value.startswith("{"), "struct")
        .when(value.isin("true", "false"), "boolean")
        .when(is_integer_text(value), "integer")
        .when(value.isNotNull(), "double")
    )


def _is_type_enforced(data_type: DataType) -> bool:
    """Check whether Spark rejects mismatched values for this type. Strings accept any value."""
    if isinstance(data_type, StructType):
        return all(_is_type_enforced(field.dataType) for field in data_type)
    if isinstance(data_type, ArrayType):
        return _is_type_enforced(data_type.elementType)
    return isinstance(data_type, (NumericType, BooleanType))


def _restore_original_text(text: Column, path: JsonPath, value: Column) -> Column:
    """Undo Spark's reformatting of a value read as a string. Few values need a second parse."""
    needs_reparse = value.rlike(_MAYBE_NON_STRING) & (
        value.rlike(_MAYBE_REFORMATTED_NUMBER) | text.rlike(r"-0(?![0-9])")
    )
    exact_value = when(
        needs_reparse, _extract_preserving_numbers(text, path)
    ).otherwise(value)
    return bind_once(
        exact_value, lambda extracted: _decode_surrogate_pairs(text, path, extracted)
    )


def _extract_preserving_numbers(text: Column, path: JsonPath) -> Column:
    """Extract the value at ``path``, quoting numbers as tagged strings to keep their formatting."""
    tagged_json = regexp_replace(
        _tag_strings(text), _UP_TO_NUMBER, f'$1"{_NUMBER_TAG}$2"'
    )
    tagged_path = [
        segment if isinstance(segment, int) else _STRING_TAG + segment
        for segment in path
    ]

    def remove_tags(value: Column) -> Column:
        is_tagged_scalar = value.startswith(_STRING_TAG) | value.startswith(_NUMBER_TAG)
        nested = regexp_replace(value, _TAGGED_TOKEN, "$1$2$3")
        return when(is_tagged_scalar, _strip_tag(value)).otherwise(nested)

    return bind_once(
        _extract_at_path(tagged_json, tagged_path, StringType()), remove_tags
    )


def _is_string(text: Column, path: JsonPath) -> Column:
    """Check for a JSON string at ``path``. Reparses the input, so use only for ambiguous values."""
    return schema_of_variant(_extract_at_path(text, path, VariantType())).eqNullSafe(
        "STRING"
    )


def _decode_surrogate_pairs(text: Column, path: JsonPath, value: Column) -> Column:
    """Decode the surrogate pairs (e.g. emoji) that Spark escapes inside arrays and objects.

    All other escape sequences are double-escaped so that string decoding preserves them.
    """
    escaped = regexp_replace(value, r"(\\uD[89A-F])|(\\\\?)", "$1$2$2")
    quoted = format_string('["%s"]', replace(escaped, lit('"'), lit('\\"')))
    needs_decoding = value.contains("\\uD") & ~_is_string(text, path)
    return when(needs_decoding, get_json_object(quoted, "$[0]")).otherwise(value)


def _tag_strings(text: ColumnOrName) -> Column:
    """Prefix all strings, including keys, with a tag so "12" and 12 stay distinct once parsed."""
    return regexp_replace(column(text), _STRING_TOKEN, f'"{_STRING_TAG}$1')


def _strip_tag(tagged: Column) -> Column:
    return substr(tagged, lit(len(_STRING_TAG) + 1))


def _build_struct_type(field_types: Mapping[str, DataType]) -> StructType:
    schema = StructType().add(_END, StringType())
    for key, data_type in field_types.items():
        schema.add(key, data_type)
    return schema


def _parse_single_object(
    text: Column, schema: StructType | MapType, transform: Callable[[Column], Column]
) -> Column:
    """Parse exactly one JSON object and apply ``transform`` to it; null for invalid input.

    The input is wrapped in an array and followed by a sentinel. The sentinel is parsed as the
    second element only if the input is a single complete value.
    """
    wrapped = concat(lit(f'{{"{_ENVELOPE}":['), text, lit(f',{{"{_END}":""}}]}}'))
    envelope_schema = (
        StructType().add(_ENVELOPE, ArrayType(schema)).add(_DAMAGE, StringType())
    )

    def unwrap(parsed: Column) -> Column:
        payload = get(parsed[_ENVELOPE], 0)
        sentinel = get(parsed[_ENVELOPE], 1)
        is_pair = (
            (size(parsed[_ENVELOPE]) == 2)
            & payload.isNotNull()
            & sentinel[_END].isNotNull()
        )
        is_valid = parsed[_DAMAGE].isNull() & is_pair
        return when(is_valid, transform(payload))

    return bind_once(from_json(wrapped, envelope_schema, _STRICT_JSON_OPTIONS), unwrap)


def _extract_at_path(text: Column, path: JsonPath, data_type: DataType) -> Column:
    """Extract the value at ``path`` using a schema, to avoid traversing JSON-encoded strings."""
    schema = data_type
    for segment in reversed(path):
        schema = (
            ArrayType(schema)
            if isinstance(segment, int)
            else StructType().add(segment, schema)
        )
    value = from_json(text, schema, _STRICT_JSON_OPTIONS)
    for segment in path:
        value = get(value, segment) if isinstance(segment, int) else value[segment]
    return value


def _deduplicate_map_entries(members: Column) -> Column:
    """Return a parsed map's entries, keeping only the last occurrence of each key."""
    keys = map_keys(members)
    entries = map_entries(members)
    unique_keys = array_distinct(keys)
    deduped_entries = F.transform(
        unique_keys,
        lambda key: element_at(
            entries, -array_position(reverse(keys), key).cast("int")
        ),
    )
    return when(size(unique_keys) == size(keys), entries).otherwise(deduped_entries)
