"""Expressions for JSON with schema drift in field names and types.

Documents are parsed against a declared schema. Fields whose JSON type matters are declared as
variants, which preserve the type and so distinguish `100` from `"100"` and `true`.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

ANY_OBJECT = "struct<>"

_SENTINEL = uuid.uuid4().hex
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}


def parse_json_document(text: Column, as_type: str) -> Column:
    """Parse a JSON string into a struct, setting values that do not match the schema to null.

    Returns null if the input is not a JSON object, is truncated, or has trailing content.
    Spark's streaming parser handles documents that fully match the schema. The rest fall back to
    variant parsing, which is half as fast. Maps may contain duplicate keys; the last entry takes precedence.
    """
    schema = StructType.fromDDL(as_type)
    element_type = StructType(
        [*schema, StructField("_seal", StringType())]
    ).simpleString()

    def unwrap_document(parsed: Column) -> Column:
        leading, document, trailing = (
            F.get(parsed["envelope"], index) for index in range(3)
        )
        is_valid = (
            parsed["misfit"].isNull()
            & (leading["_seal"] == _SENTINEL)
            & (trailing["_seal"] == _SENTINEL)
        )
        return F.when(
            is_valid & document.isNotNull(),
            F.struct(*(document[name].alias(name) for name in schema.names)),
        )

    parsed = F.from_json(
        _wrap_with_sentinels(text),
        f"envelope array<{element_type}>, misfit string",
        _STRICT_JSON_OPTIONS,
    )
    return F.coalesce(
        _evaluate_once(parsed, unwrap_document), _cast_document(text, as_type)
    )


def first_array_field(text: Column, element_type: str) -> Column:
    """Return the first array-valued field of a JSON object, in document order."""
    arrays_by_key = _cast_document(text, f"map<string, array<{element_type}>>")
    ordered_arrays = _evaluate_once(
        arrays_by_key,
        lambda arrays: F.transform(F.json_object_keys(text), lambda key: arrays[key]),
    )
    return F.get(F.array_compact(ordered_arrays), 0)


def field(value: Column, name: str, as_type: str = "variant") -> Column:
    """Extract a field from a JSON object; null if it is missing or cannot be cast."""
    return F.try_variant_get(value, f"$.{name}", as_type)


def as_text(value: Column) -> Column:
    """Return strings unchanged and serialize other values as JSON; null for JSON null."""
    return _try_cast_variant(value, "string")


def is_object(value: Column) -> Column:
    """Return whether the value is a JSON object, including an empty one. Never null."""
    return _try_cast_variant(value, ANY_OBJECT).isNotNull()


def is_string(value: Column) -> Column:
    """Return whether the value is a JSON string."""
    return F.schema_of_variant(value) == "STRING"


def elements(value: Column) -> Column:
    """Cast a JSON array to an array of variants; null for other types."""
    return _try_cast_variant(value, "array<variant>")


def entries(value: Column) -> Column:
    """Cast a JSON object to a map of variants; null for other types."""
    return _try_cast_variant(value, "map<string, variant>")


def json_type(value: Column) -> Column:
    """Return the JSON type name: null, boolean, number, string, array or object."""
    return (
        F.when(is_object(value), "object")
        .when(_array_length(value).isNotNull(), "array")
        .when(F.is_variant_null(value), "null")
        .when(is_string(value), "string")
        .when(F.schema_of_variant(value) == "BOOLEAN", "boolean")
        .otherwise("number")
    )


def number(value: Column, as_type: str = "double") -> Column:
    """Cast a JSON number to `as_type`; null for other types. A plain cast would also accept `"100"` and `true`."""
    return F.to_json(value).try_cast(as_type)


def whole_number(value: Column) -> Column:
    """Cast a JSON number to a long, rounding half away from zero."""
    return number(value, "decimal(18,0)").cast("long")


def first_number_or_zero(*values: Column) -> Column:
    """Return the first JSON number rounded to a long, defaulting to 0. An explicit 0 is not skipped."""
    return F.coalesce(*map(whole_number, values), F.lit(0))


def first_non_empty(*values: Column) -> Column:
    """Return the first value that is not null, `""`, `[]` or `{}`; null if there is none."""
    return F.coalesce(*(F.when(_length(value) > 0, value) for value in values))


def first_non_empty_text(*values: Column) -> Column:
    """Return `first_non_empty` as a string, converting each value only once."""

    def non_empty_text(value: Column) -> Column:
        return _evaluate_once(
            as_text(value),
            lambda text: F.when(
                (text != "") & (~text.isin("[]", "{}") | is_string(value)), text
            ),
        )

    return F.coalesce(*map(non_empty_text, values))


def _cast_document(text: Column, as_type: str) -> Column:
    """Parse a JSON string as a variant and cast it field by field; null where parsing or casting fails."""

    def unwrap_document(parsed: Column) -> Column:
        leading, trailing = (
            F.try_variant_get(parsed, f"$.envelope[{index}]._seal", "string")
            for index in (0, 2)
        )
        return F.when(
            (leading == _SENTINEL) & (trailing == _SENTINEL),
            F.try_variant_get(parsed, "$.envelope[1]", as_type),
        )

    return _evaluate_once(F.try_parse_json(_wrap_with_sentinels(text)), unwrap_document)


def _wrap_with_sentinels(text: Column) -> Column:
    """Wrap the input in an array between two sentinels, because Spark ignores content after the first JSON value.

    The sentinel is random, so it appears first and third only if the input is exactly one JSON value.
    """
    sentinel_json = f'{{"_seal":"{_SENTINEL}"}}'
    return F.concat(
        F.lit(f'{{"envelope":[{sentinel_json},'), text, F.lit(f",{sentinel_json}]}}")
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once no matter how often `func` references it."""
    return F.transform(F.array(value), func)[0]


def _try_cast_variant(value: Column, as_type: str) -> Column:
    return F.try_variant_get(value, "$", as_type)


def _array_length(value: Column) -> Column:
    return F.array_size(_try_cast_variant(value, f"array<{ANY_OBJECT}>"))


def _length(value: Column) -> Column:
    """Return the size of an array or object, or the byte length of a scalar as a string; null for JSON null."""
    keys = F.map_keys(_try_cast_variant(value, f"map<string, {ANY_OBJECT}>"))
    return F.coalesce(
        _array_length(value), F.array_size(keys), F.octet_length(as_text(value))
    )
