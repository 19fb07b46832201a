"""Strict JSON parsing: complete documents only, with no string-to-number coercion."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

from marketloom.functions.numeric import finite_or_null
from marketloom.schemas import BIGINT, STRING, build_schema

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
_STRING_LITERAL = r'"(?:[^"\\]++|\\.)*+"'


def parse_json_strict(text: Column, schema: DataType) -> Column:
    """Parse one complete JSON value with the given schema; null for anything else.

    `from_json` ignores trailing text and may return partial results for malformed input. To detect both, the
    input is wrapped in an envelope that must end with a checksum field, which the input cannot spoof.
    """
    checksum = F.xxhash64(text)
    envelope_json = F.concat(
        F.lit('{"body":'), text, F.lit(',"seal":'), checksum.cast("string"), F.lit("}")
    )
    envelope = F.from_json(
        envelope_json,
        build_schema(body=schema, seal=BIGINT, corrupt=STRING),
        _STRICT_JSON_OPTIONS,
    )
    # Bind the envelope in a lambda so that all three field accesses share one parse.
    bodies = F.transform(
        F.array(envelope),
        lambda e: F.when((e["seal"] == checksum) & e["corrupt"].isNull(), e["body"]),
    )
    return F.when(F.size(F.json_object_keys(envelope_json)) == 2, bodies[0])


def extract_json_objects(array_json: Column) -> Column:
    """Return the JSON text of each object in a JSON array, with null for non-object elements.

    Elements are parsed as strings, so a string value could be mistaken for an object. The type check therefore
    uses a copy in which all string literals are emptied.
    """
    masked_json = F.regexp_replace(array_json, _STRING_LITERAL, '""')
    elements, masked_elements = (
        F.from_json(text, ArrayType(STRING)) for text in (array_json, masked_json)
    )
    return F.zip_with(
        elements,
        masked_elements,
        lambda element, masked: F.when(masked.startswith("{"), element),
    )


def json_text(variant: Column) -> Column:
    """Return the variant as a decoded string; null for JSON null."""
    return variant.try_cast("string")


def json_number(variant: Column) -> Column:
    """Return the variant as a double if it is a finite JSON number, otherwise null."""
    is_number = F.schema_of_variant(variant).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    return finite_or_null(F.when(is_number, variant.try_cast("double")))


def json_integer(variant: Column) -> Column:
    """Return the variant as a bigint if it is a JSON integer that fits in 64 bits, otherwise null."""
    return F.when(F.schema_of_variant(variant) == "BIGINT", variant.try_cast("bigint"))
