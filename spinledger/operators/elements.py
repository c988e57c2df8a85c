"""Extract the raw text of each element of a JSON array, even if the array is truncated.

Spark's JSON functions cannot do this: they re-serialize values, losing precision in long numbers,
and return nothing for truncated input. A small Python UDF finds the element boundaries instead.
"""

import json
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spinledger.session import ship_package

# One of these suffixes completes any truncated string, escape, number or keyword in valid JSON.
_COMPLETION_SUFFIXES = (
    "",
    '"',
    'n"',
    '0000"',
    "0",
    "rue",
    "ue",
    "e",
    "alse",
    "lse",
    "se",
    "ull",
    "ll",
    "l",
)
_SEPARATORS = re.compile(r"[ \t\n\r,:]*")


def with_elements(
    objects: DataFrame, key: str | None, cut_short: bool = False
) -> DataFrame:
    """Replace `body` with the `elements` of the array under `key`, or the top-level array if None.

    Bodies must be valid JSON. With `cut_short`, any body is accepted, but only truncated JSON yields
    elements: the complete ones, plus a JSON null for an incomplete last one that is not an object.
    """
    ship_package(objects.sparkSession)

    def extract_elements(bodies: pa.Array) -> pa.Array:
        texts = (body.as_py().decode(errors="replace") for body in bodies)
        element_lists = [
            elements(text, key) if not cut_short or is_cut(text) else []
            for text in texts
        ]
        return pa.array(element_lists, pa.list_(pa.string()))

    body = F.coalesce("body", F.lit("")).cast("binary")
    # Mark the UDF nondeterministic so Spark does not evaluate it again for a filter on its result.
    extract_udf = F.arrow_udf(extract_elements, "array<string>").asNondeterministic()
    return objects.withColumn("elements", extract_udf(body)).drop("body")


def as_body(raw_elements: Column, key: str | None) -> Column:
    """Build a JSON body from raw array elements. Inverse of `with_elements`."""
    prefix, suffix = (f'{{"{key}":[', "]}") if key else ("[", "]")
    return F.concat(F.lit(prefix), F.array_join(raw_elements, ","), F.lit(suffix))


def is_cut(text: str) -> bool:
    """Return whether `text` is a truncated but otherwise valid JSON object or array."""
    for suffix in _COMPLETION_SUFFIXES:
        try:
            _DECODER.decode(text + suffix)
        except json.JSONDecodeError as error:
            if error.pos == len(error.doc):
                return True
        except (ValueError, RecursionError):
            break
    return False


def elements(text: str, key: str | None) -> list[str]:
    """Return the raw array elements of valid or truncated JSON. If `key` repeats, use the last."""
    position = _skip_separators(text, 0)
    raw_elements = []
    if key is None:
        return _parse_array(text, position)[0] if text.startswith("[", position) else []
    if not text.startswith("{", position):
        return []
    position += 1
    try:
        while True:
            name, position = _DECODER.raw_decode(text, _skip_separators(text, position))
            position = _skip_separators(text, position)
            if name == key and text.startswith("[", position):
                raw_elements, position = _parse_array(text, position)
            else:
                raw_elements = [] if name == key else raw_elements
                _, position = _DECODER.raw_decode(text, position)
    except json.JSONDecodeError:
        # No more members: reached the end of the object or of the input.
        return raw_elements


def _parse_array(text: str, array_start: int) -> tuple[list[str], int]:
    """Return the raw elements of the array at `array_start` and the position just past its end."""
    raw_elements = []
    start = _skip_separators(text, array_start + 1)
    while start < len(text) and text[start] != "]":
        try:
            _, end = _DECODER.raw_decode(text, start)
        except json.JSONDecodeError:
            return (
                raw_elements if text[start] == "{" else [*raw_elements, "null"]
            ), len(text)
        raw_elements.append(text[start:end])
        start = _skip_separators(text, end)
    return raw_elements, start + 1


def _skip_separators(text: str, position: int) -> int:
    return _SEPARATORS.match(text, position).end()


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON.")


_DECODER = json.JSONDecoder(
    parse_int=str, parse_float=str, parse_constant=_reject_constant
)
