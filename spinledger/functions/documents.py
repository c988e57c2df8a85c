"""Decoding and encoding of JSON documents."""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damaged",
}

# Randomized so that it cannot collide with a key in the input.
_SENTINEL = f"seal_{uuid.uuid4().hex}"


def decode_json(text: Column, schema: str) -> Column:
    """Parse `text` with `schema`, returning null unless all of it is a single valid JSON value.

    A value of the wrong type becomes null and leaves the rest of the document intact.

    `from_json` alone would accept trailing text, coerce a single object to an array and return
    partial results for malformed input. To prevent this, the text is wrapped in an array inside a
    map whose second key is a sentinel. Input that closes the array early either adds a key or
    drops the sentinel.

    A document that does not match the schema is reparsed as a variant to distinguish syntax
    errors from type mismatches. Variants reject duplicate keys, so such documents fall back to
    the result of the first parse once their syntax has been validated.
    """
    envelope = F.concat(
        F.lit(f'{{"{_SENTINEL}":{{"values":['), text, F.lit(f'],"{_SENTINEL}":[]}}}}')
    )

    def build_envelope_schema(element_type: str) -> str:
        return f"struct<{_SENTINEL} map<string, array<{element_type}>>, damaged string>"

    def reparse_if_corrupt(parsed: Column) -> Column:
        variant_result = F.try_variant_get(
            F.try_parse_json(envelope), "$", build_envelope_schema(schema)
        )
        is_valid = F.from_json(
            envelope, build_envelope_schema("string"), _STRICT_JSON_OPTIONS
        )["damaged"].isNull()
        fallback = F.coalesce(variant_result, F.when(is_valid, parsed))
        return F.when(parsed["damaged"].isNull(), parsed).otherwise(fallback)[_SENTINEL]

    def extract_single_value(entries: Column) -> Column:
        is_envelope_intact = (F.size(entries) == 2) & entries[_SENTINEL].isNotNull()
        return F.when(
            is_envelope_intact & (F.size(entries["values"]) == 1), entries["values"][0]
        )

    # Wrap the result in a one-element array so that it is evaluated once, not per reference.
    parsed = F.array(
        F.from_json(envelope, build_envelope_schema(schema), _STRICT_JSON_OPTIONS)
    )
    return F.transform(F.transform(parsed, reparse_if_corrupt), extract_single_value)[0]


def encode_json(document: Column) -> Column:
    """Serialize a struct as compact JSON, writing null fields instead of omitting them."""
    return F.to_json(document, {"ignoreNullFields": "false", "timeZone": "UTC"})


def get_first_present(record: Column, keys: Sequence[str], default: str = "") -> Column:
    """Return the string value of the first of `keys` present in a record of variants.

    A JSON null counts as present.
    """
    value = F.coalesce(*(record[key] for key in keys))
    return F.when(value.isNull(), default).otherwise(value.try_cast("string"))


def parse_json_boolean(value: Column) -> Column:
    """Cast a JSON boolean variant to boolean. Anything else, even the string "true", gives null."""
    return F.when(F.schema_of_variant(value) == "BOOLEAN", value.try_cast("boolean"))
